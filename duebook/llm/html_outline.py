"""Locate the main article region of an HTML page.

Reader comments, notices and sidebars can read like article prose, so text-based heuristics cannot
separate them from the article. Their position relative to the title is used instead.
"""

import re
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

from duebook.llm.html_blocks import HEADINGS, Block

# Article markup is trusted if it contains the title or at least this fraction of the text.
MIN_ARTICLE_FRACTION = 0.25
# About 100 words: longer than a notice or the summary below a title.
MIN_ARTICLE_CHARS = 600

# Comment section headings in English, German, Spanish and French.
_COMMENTS_HEADING = re.compile(
    r"""(?:\d+\s|readers?['’]?\s|user\s)?(?:comments?|kommentare?|comentarios?|commentaires?)
        (?:\s?\(\d+\))?:?
    | \d+\s(?:comments?|responses?|replies|reply)(?:\s(?:on|to)\s["“].*)?
    | leave\sa\s(?:comment|reply)""",
    re.IGNORECASE | re.VERBOSE,
)


@dataclass(frozen=True)
class Region:
    """The candidate blocks that contain the article.

    ``is_marked`` is true if the page structure identifies the blocks as the article.
    ``is_enclosed`` is true if an enclosing element separates them from the rest of the page.
    """

    blocks: Sequence[Block]
    is_marked: bool = False
    is_enclosed: bool = False

    def belong_together(self, left: Block, right: Block) -> bool:
        """Return whether the page layout places two blocks in the same body of text."""
        if self.is_marked or left.place.container == right.place.container:
            return True
        return self.is_enclosed and left.place.family == right.place.family


def find_article_region(blocks: Sequence[Block]) -> Region:
    """Return the narrowest article region that the page's markup and title identify."""
    content_blocks = _exclude_comment_sections(blocks)
    if titled_article := _find_titled_article(content_blocks.values()):
        return Region(titled_article, is_marked=True)

    title, candidates = _find_region_around_title(blocks, content_blocks)
    if marked := _find_marked_article(candidates, title):
        first_element = marked[0].place
        lacks_title = (
            title and title not in marked and first_element.block_tag not in HEADINGS
        )
        return Region([title, *marked] if lacks_title else marked, is_marked=True)
    return Region(
        candidates, is_enclosed=bool(title) and candidates[-1] is not blocks[-1]
    )


def _count_prose_chars(blocks: Iterable[Block]) -> float:
    return sum(len(block.text) * (1 - block.link_density) for block in blocks)


def _count_prose_chars_by(group_attr: str, blocks: Iterable[Block]) -> Counter:
    """Count the prose characters directly inside each container or box, as set by ``group_attr``."""
    char_counts = Counter()
    for block in blocks:
        char_counts[getattr(block.place, group_attr)] += _count_prose_chars([block])
    return char_counts


def _exclude_comment_sections(blocks: Sequence[Block]) -> dict[int, Block]:
    """Return the blocks keyed by position, excluding sections under a reader comments heading.

    A comment section ends with its enclosing element or at the next heading of equal or higher rank.
    """
    content_blocks = {}
    section_end = 0
    heading_tag = ""
    for i, block in enumerate(blocks):
        tag = block.place.block_tag
        if i < section_end and not (tag in HEADINGS and tag <= heading_tag):
            continue
        if tag in HEADINGS and tag != "h1" and _COMMENTS_HEADING.fullmatch(block.text):
            ends = (
                element.end for element in block.place.outwards() if element.end > i + 1
            )
            section_end, heading_tag = next(ends, 0), tag
        else:
            content_blocks[i], section_end = block, 0
    return content_blocks


def _find_titled_article(blocks: Iterable[Block]) -> Sequence[Block]:
    """Return the blocks of the first article element with an ``h1``, unless that is its only block."""
    article_blocks = [block for block in blocks if block.place.article]
    article = next(
        (b.place.article for b in article_blocks if b.place.block_tag == "h1"), None
    )
    titled_article = [
        block for block in article_blocks if block.place.article == article
    ]
    return titled_article if len(titled_article) > 1 else []


def _find_title_position(
    content_blocks: dict[int, Block], chars_before: Sequence[float]
) -> int | None:
    """Return the position of the ``h1`` that is the article title, or None.

    ``chars_before`` holds the cumulative prose length before each position. Headings followed by
    little prose, or located below a marked article, are skipped as site or box headings.
    """
    min_chars = MIN_ARTICLE_FRACTION * chars_before[-1]
    headings = []
    article_chars = 0
    for i, block in content_blocks.items():
        if block.place.block_tag == "h1" and article_chars < min_chars:
            headings.append(i)
        article_chars += _count_prose_chars([block]) if block.place.article else 0
    section_chars = {
        i: chars_before[end] - chars_before[i + 1]
        for i, end in pairwise([*headings, -1])
    }
    candidates = (
        i for i in headings if section_chars[i] >= min(min_chars, MIN_ARTICLE_CHARS)
    )
    return max(
        candidates, key=lambda i: min(section_chars[i], MIN_ARTICLE_CHARS), default=None
    )


def _find_region_around_title(
    blocks: Sequence[Block], content_blocks: dict[int, Block]
) -> tuple[Block | None, Sequence[Block]]:
    """Return the title and the blocks of the smallest element containing both it and a body of text.

    The region starts at the title's box. A body needs ``MIN_ARTICLE_CHARS``, or as much prose as
    the largest box below the title. A ``section`` element only ever counts as part of a body. If
    there is no title, all content blocks are returned.
    """
    chars = (
        _count_prose_chars([block]) if i in content_blocks else 0
        for i, block in enumerate(blocks)
    )
    chars_before = list(accumulate(chars, initial=0))
    if (title_idx := _find_title_position(content_blocks, chars_before)) is None:
        return None, list(content_blocks.values())

    box_chars = _count_prose_chars_by(
        "box", (block for i, block in content_blocks.items() if i > title_idx)
    )
    threshold = chars_before[title_idx] + min(
        max(box_chars.values(), default=0), MIN_ARTICLE_CHARS
    )
    ends = (
        element.end
        for element in blocks[title_idx].place.outwards()
        if element.tag != "section"
    )
    end = next(
        (end for end in ends if end > title_idx + 1 and chars_before[end] >= threshold),
        len(blocks),
    )
    start = title_idx
    while start and blocks[start - 1].place.box == blocks[title_idx].place.box:
        start -= 1
    return blocks[title_idx], [
        block for i, block in content_blocks.items() if start <= i < end
    ]


def _find_title_container(
    blocks: Sequence[Block], title: Block | None
) -> Sequence[Block]:
    """Return the blocks of the title's container, unless another directly contains more prose."""
    container = title and title.place.container
    char_counts = _count_prose_chars_by("container", blocks)
    indices = [
        i for i, block in enumerate(blocks) if block.place.container == container
    ]
    is_largest = (
        container
        and len(indices) > 1
        and char_counts[container] == max(char_counts.values())
    )
    return blocks[indices[0] : indices[-1] + 1] if is_largest else []


def _find_marked_article(
    blocks: Sequence[Block], title: Block | None
) -> Sequence[Block]:
    """Return the blocks that the page structure marks as the article, or an empty list."""
    article_blocks = [block for block in blocks if block.place.article]
    main_blocks = [block for block in blocks if block.place.in_main]
    for marked in (article_blocks, _find_title_container(blocks, title), main_blocks):
        if marked and _count_prose_chars(
            marked
        ) >= MIN_ARTICLE_FRACTION * _count_prose_chars(blocks):
            return marked
    return []
