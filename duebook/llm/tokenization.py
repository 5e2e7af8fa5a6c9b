"""Encode text to token ids and decode it back, using a byte-level BPE tokenizer file."""

import json
import re
import unicodedata
from array import array
from collections.abc import Iterable
from functools import cached_property, partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, make_valid_utf8

from duebook.llm.arrays import flatten_to_bytes
from duebook.llm.backtracking_bpe import BacktrackingEncoder, BoundedCache
from duebook.llm.columns import text_or_empty
from duebook.llm.tasks import with_arrow_columns

# Limits for each worker's cache of encoded words, which uses about 70 MB at most.
MAX_CACHED_WORDS = 340_000
MAX_CACHED_WORD_LENGTH = 32

# Latin letters and common symbols. Their letter classification and lowercase mappings are the same
# in all Unicode versions, and NFC normalization leaves them unchanged.
_LATIN_RANGES = (
    b"\t\n\r",
    range(0x20, 0x7F),
    range(0xA0, 0x180),
    range(0x2010, 0x2028),
)
_LATIN = "".join(map(chr, chain(*_LATIN_RANGES)))
_NON_LATIN = re.compile(f"[^{re.escape(_LATIN)}]")
_COLLAPSE_SPACES = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}


def _build_symbol_to_byte_map() -> dict[str, int]:
    """Map byte-level BPE symbols to byte values.

    Printable Latin-1 bytes represent themselves; the rest use code points from 256 upward.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted(set(range(256)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(256 + n): b for n, b in enumerate(non_printable)
    }


def _latin_chars_in_category(named: re.Match) -> str:
    return re.escape(
        "".join(c for c in _LATIN if unicodedata.category(c).startswith(named[1]))
    )


def _latin_word_pattern(settings: dict) -> re.Pattern | None:
    """Return a regex that pre-tokenizes lowercased ``_LATIN`` text.

    Returns None if the configured normalizer and pre-tokenizer cannot be reduced to such a regex.
    """
    expected_normalizers = [{"type": "NFC"}, _COLLAPSE_SPACES, {"type": "Lowercase"}]
    match settings["pre_tokenizer"].get("pretokenizers"):
        case [
            {
                "type": "Split",
                "behavior": "Removed",
                "invert": True,
                "pattern": {"Regex": pattern},
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ] if settings["normalizer"] == {
            "type": "Sequence",
            "normalizers": expected_normalizers,
        }:
            if r"\p" not in re.sub(r"\[.*?\]", "", pattern):
                return re.compile(
                    re.sub(r"\\p\{([A-Z][a-z]?)\}", _latin_chars_in_category, pattern)
                )
    return None


class _PreTokenizer:
    """Normalizes text and splits it into words.

    Falls back to the ``tokenizers`` library wherever its Unicode tables could affect the result.
    The fallback is loaded without the vocabulary or merges.
    """

    def __init__(self, settings: dict):
        empty_model = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        self._rules = tokenizers.Tokenizer.from_str(json.dumps(settings | empty_model))
        self._as_bytes = str.maketrans(_build_symbol_to_byte_map())
        ignores_whitespace = self._by_library(" a \n b") == ["a", "b"]
        self._pattern = _latin_word_pattern(settings) if ignores_whitespace else None

    def words(self, text: str) -> Iterable[str]:
        if not self._pattern:
            return self._by_library(text)
        return chain.from_iterable(map(self._line_words, text.split("\n")))

    def _line_words(self, line: str) -> list[str]:
        if _NON_LATIN.search(line):
            return self._by_library(line)
        return self._pattern.findall(line.lower())

    def _by_library(self, text: str) -> list[str]:
        if self._rules.normalizer:
            text = self._rules.normalizer.normalize_str(text)
        pre_tokens = self._rules.pre_tokenizer.pre_tokenize_str(text)
        return [
            word.translate(self._as_bytes).encode("latin-1").decode()
            for word, _ in pre_tokens
        ]


class _Encoder:
    """Encodes texts to token ids, stored internally as packed 32-bit integers."""

    def __init__(self, settings: dict):
        model = settings["model"]
        merges = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        suffix = model.get("end_of_word_suffix") or ""
        self._bpe = BacktrackingEncoder(model["vocab"], merges, suffix)
        self._as_symbols = {
            byte: symbol for symbol, byte in _build_symbol_to_byte_map().items()
        }
        self._splitter = _PreTokenizer(settings)
        self._ids_of = BoundedCache(
            self._encode_word,
            MAX_CACHED_WORDS,
            lambda word: len(word) <= MAX_CACHED_WORD_LENGTH,
        )
        self._added = {
            token["content"]: token["id"] for token in settings["added_tokens"]
        }
        longest_first = map(re.escape, sorted(self._added, key=len, reverse=True))
        self._around_added = re.compile(f"({'|'.join(longest_first) or '(?!)'})").split

    def encode(self, texts: pa.Array) -> pa.ListArray:
        packed = pa.array(map(self._encode_text, texts.to_pylist()), pa.large_binary())
        data, offsets = flatten_to_bytes(packed)
        return pa.ListArray.from_arrays(
            (offsets // 4).astype(np.int32), data.view(np.int32)
        )

    def _encode_text(self, text: str) -> bytes:
        ids = array("i")
        for part in self._around_added(text):
            if part in self._added:
                ids.append(self._added[part])
            else:
                ids.frombytes(
                    b"".join(map(self._ids_of.__getitem__, self._splitter.words(part)))
                )
        return ids.tobytes()

    def _encode_word(self, word: str) -> bytes:
        symbols = word.encode().decode("latin-1").translate(self._as_symbols)
        return array("i", self._bpe.encode(symbols)).tobytes()


class _Decoder:
    """Decodes token ids using a contiguous buffer of token bytes and an offset table."""

    def __init__(self, settings: dict):
        id_to_token = {
            token_id: text for text, token_id in settings["model"]["vocab"].items()
        }
        added_tokens = {
            token["id"]: token["content"] for token in settings["added_tokens"]
        }
        # With no decoder configured, tokens are emitted verbatim, separated by spaces.
        self._gap = b"" if settings["decoder"] else b" "
        if settings["decoder"]:
            symbol_to_byte = _build_symbol_to_byte_map()
            id_to_bytes = {
                token_id: bytes(map(symbol_to_byte.get, text))
                for token_id, text in id_to_token.items()
            }
        else:
            id_to_bytes = {
                token_id: text.encode() for token_id, text in id_to_token.items()
            }
        id_to_bytes |= {
            token_id: text.encode() for token_id, text in added_tokens.items()
        }
        # The last entry is an empty sentinel for out-of-vocabulary ids.
        self._unknown = max(id_to_bytes) + 1
        entries = (
            self._gap + id_to_bytes[n] if n in id_to_bytes else b""
            for n in range(self._unknown + 1)
        )
        self._table = pa.array(entries, pa.large_binary())

    def decode(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        lookup_ids = np.where(
            (flat_ids < 0) | (flat_ids > self._unknown), self._unknown, flat_ids
        )
        data, token_offsets = flatten_to_bytes(self._table.take(lookup_ids))
        row_offsets = np.cumulative_sum(
            pc.list_value_length(ids).to_numpy(), include_initial=True
        )
        bounds = token_offsets[row_offsets].tolist()
        view = memoryview(data)
        separator_length = len(self._gap)
        texts = (
            view[start + separator_length : end]
            for start, end in zip(bounds, bounds[1:])
        )
        return pa.array((str(text, "utf-8", "replace") for text in texts), pa.string())


class _TokenizerTables:
    """Lookup tables for a tokenizer file, built once per Python worker and reused across tasks."""

    def __init__(self, content: str):
        self._content = content

    @cached_property
    def encoder(self) -> _Encoder:
        return _Encoder(json.loads(self._content))

    @cached_property
    def decoder(self) -> _Decoder:
        return _Decoder(json.loads(self._content))


def _encode(
    tables: Broadcast, and_decode: bool, texts: pa.Array
) -> dict[str, pa.Array]:
    ids = tables.value.encoder.encode(texts)
    return {"token_ids": ids} | (_decode(tables, ids) if and_decode else {})


def _decode(tables: Broadcast, ids: pa.ListArray) -> dict[str, pa.Array]:
    return {"decoded": tables.value.decoder.decode(ids)}


def _validate_settings(settings: dict) -> None:
    model = settings["model"]
    added_tokens = settings["added_tokens"]
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "byte_fallback",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip", "normalized")
    unsupported = [name for name in model_options if model.get(name)]
    unsupported += [
        name for name in token_options if any(token[name] for token in added_tokens)
    ]
    if model["type"] != "BPE" or '"ByteLevel"' not in json.dumps(
        settings["pre_tokenizer"]
    ):
        unsupported.append("a model other than byte-level BPE")
    if settings["decoder"] and settings["decoder"]["type"] != "ByteLevel":
        unsupported.append(f"the decoder {settings['decoder']['type']}")
    if unsupported:
        raise ValueError(f"the tokenizer file uses {', '.join(unsupported)}")


class Tokenizer:
    """Loads a ``tokenizers`` file and reproduces that library's token ids and decoded text.

    The file is read on the driver and broadcast. Rows are processed independently, without a
    shuffle: duplicate rows get identical results, and empty input gives an empty result. Other
    columns pass through, including nulls, unless an output column has the same name.
    """

    def __init__(self, spark: SparkSession, path: str):
        content = Path(path).read_text(encoding="utf-8")
        _validate_settings(json.loads(content))
        self._tables = spark.sparkContext.broadcast(_TokenizerTables(content))

    def encode(
        self, docs: DataFrame, text: str = "text", and_decode: bool = False
    ) -> DataFrame:
        """Add ``token_ids`` for each full text; null or empty text gives an empty array.

        No tokens are inserted, and there is no truncation or padding. Special tokens that appear
        in the text map to their ids. ``and_decode`` also adds ``decoded`` in the same pass.
        """
        schema = "token_ids ARRAY<INT>" + ", decoded STRING" * and_decode
        content = make_valid_utf8(text_or_empty(text))
        return with_arrow_columns(
            docs, partial(_encode, self._tables, and_decode), schema, content
        )

    def decode(self, df: DataFrame, ids: str = "token_ids") -> DataFrame:
        """Add ``decoded``, the text for each array of token ids, including special tokens.

        Null and unknown ids are skipped, and a null or empty array decodes to an empty string.
        """
        token_ids = coalesce(col(ids), F.array()).cast("array<int>")
        return with_arrow_columns(
            df, partial(_decode, self._tables), "decoded STRING", token_ids
        )
