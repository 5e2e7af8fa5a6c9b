"""Stop words, which are frequent in natural prose but rare in lists, menus and spam."""

# The most common articles, prepositions, conjunctions, pronouns and auxiliaries of each language.
STOP_WORDS_BY_LANGUAGE = {
    "en": """a an and are as at be been but by for from had has have he her his if in is it its not
        of on or she that the their there they this to was we were which will with would you""",
    "de": """als am an auch auf aus bei das dass dem den der des die ein eine einen er es für hat
        ich im in ist mit nach nicht oder sich sie sind und von war wie wir wird zu zum""",
    "es": """a al como con de del el en es esta este fue ha la las le lo los más no o para pero por
        que se si sin sobre son su sus un una y ya""",
    "fr": """à au aux avec ce cette dans de des du elle en est et il ils je la le les mais ne nous
        on ont ou par pas plus pour que qui se son sont sur un une vous""",
}

STOP_WORDS = frozenset(
    word for words in STOP_WORDS_BY_LANGUAGE.values() for word in words.split()
)

# Leading and trailing punctuation to strip from words.
PUNCTUATION = ".,;:!?\"'()[]¡¿«»‘’“”„…"
