"""Compare the backtracking encoder with sequential BPE merges and the tokenizers library."""

import json
import os
import random
from hashlib import sha256

import pytest
import tokenizers

from duebook.llm.backtracking_bpe import BacktrackingEncoder
from duebook.llm.jobs import TOKENIZER_FILE, token_round_trip
from duebook.llm.tokenization import Tokenizer
from tests.compare import to_sorted_tuples, collect_columns
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_from_texts,
    make_edge_case_documents,
    collect_edge_case_results,
    read_parquet_records,
)

TOKENIZER_FILES = (TOKENIZER_FILE, "byte_bpe_50k.json")


def get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def run_reference_tokenizer(
    name: str, texts: list[str | None]
) -> list[tuple[list[int], str]]:
    reference = tokenizers.Tokenizer.from_file(get_tokenizer_path(name))
    encoded = (
        reference.encode(text or "", add_special_tokens=False).ids for text in texts
    )
    return [(ids, reference.decode(ids, skip_special_tokens=False)) for ids in encoded]


def apply_bpe_merges(word: str, merges: list[tuple[str, str]]) -> list[str]:
    tokens = list(word)
    for pair in merges:
        for i in range(len(tokens)):
            if tuple(tokens[i : i + 2]) == pair:
                tokens[i : i + 2] = ["".join(pair)]
    return tokens


@pytest.mark.parametrize("seed", range(20))
def test_encoder_matches_sequential_bpe_with_unreachable_merges(seed):
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 25:
        pair = rng.choice(tokens), rng.choice(tokens)
        if "".join(pair) not in tokens and len("".join(pair)) < 7:
            merges.append(pair)
            tokens.append("".join(pair))
    encoder = BacktrackingEncoder({token: i for i, token in enumerate(tokens)}, merges)
    for word in ("".join(rng.choices("aab", k=rng.randrange(30))) for _ in range(100)):
        assert [
            tokens[token_id] for token_id in encoder.encode(word)
        ] == apply_bpe_merges(word, merges)
    with pytest.raises(ValueError, match="lacks a symbol"):
        encoder.encode("abc")


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_random_text_and_long_words_match_reference_tokenizer(spark, name):
    rng = random.Random(0)
    symbols = [
        *"aeinrst '\n\t1.!éΣİ́\xa0　\x1f中\U0001f600",
        "<|endoftext|>",
        "</w>",
        "'ll",
    ]
    texts = ["".join(rng.choices(symbols, k=rng.randrange(60))) for _ in range(2000)]
    texts += ["a" * 100_001, "".join(rng.choices("aeinrst", k=100_000))]
    texts.append(" ".join(f"x{chr(code_point)}" for code_point in range(1, 0xD800, 7)))
    texts += [
        "A{0}b {0}1{0}.{0}{0}'{0}".format(chr(code_point))
        for code_point in range(0x2100)
    ]
    encoded_df = Tokenizer(spark, get_tokenizer_path(name)).encode(
        make_documents_from_texts(spark, texts), and_decode=True
    )
    actual = [
        (row["token_ids"], row["decoded"])
        for row in collect_sorted_by_id(encoded_df.coalesce(1))
    ]
    assert actual == run_reference_tokenizer(name, texts)


def test_byte_level_round_trip_is_lossless(spark):
    tokenizer = Tokenizer(spark, get_tokenizer_path("byte_bpe_50k.json"))
    decoded_df = tokenizer.decode(
        tokenizer.encode(make_edge_case_documents(spark).coalesce(1))
    )
    rows = collect_edge_case_results(decoded_df, replaced=["token_ids"])
    assert [row["decoded"] for row in rows] == [text or "" for text in EDGE_CASE_TEXTS]


def test_handles_edge_case_rows_invalid_token_ids_and_empty_input(spark):
    tokenizer = Tokenizer(spark, get_tokenizer_path(TOKENIZER_FILE))
    encoded_df = tokenizer.encode(
        make_edge_case_documents(spark).coalesce(1), and_decode=True
    )
    actual = [
        (row["token_ids"], row["decoded"])
        for row in collect_edge_case_results(encoded_df, ["token_ids"])
    ]
    assert actual == run_reference_tokenizer(TOKENIZER_FILE, EDGE_CASE_TEXTS)
    token_ids_df = spark.sql(
        "VALUES (NULL), (array()), (array(-1, 0, NULL, 99999, 1)) AS t(token_ids)"
    )
    assert collect_columns(tokenizer.decode(token_ids_df.coalesce(1)), "decoded") == [
        ("",),
        ("",),
        ('! "',),
    ]
    assert tokenizer.encode(make_documents_from_texts(spark, [])).isEmpty()


def test_rejects_tokenizer_config_with_dropout(spark, tmp_path):
    with open(get_tokenizer_path(TOKENIZER_FILE), encoding="utf-8") as file:
        config = json.load(file)
    config["model"]["dropout"] = 0.1
    (tmp_path / "random.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="dropout"):
        Tokenizer(spark, str(tmp_path / "random.json"))


def test_round_trip_job_digests_match_reference_tokenizer(spark, small_book):
    def hash_text(text: str) -> str:
        return sha256(text.encode()).hexdigest()

    docs = read_parquet_records(small_book, "documents")
    expected = run_reference_tokenizer(TOKENIZER_FILE, [doc["text"] for doc in docs])
    assert to_sorted_tuples(token_round_trip(spark, small_book)) == [
        (
            doc["doc_id"],
            len(ids),
            hash_text(" ".join(map(str, ids))),
            hash_text(decoded),
        )
        for doc, (ids, decoded) in zip(docs, expected)
    ]
