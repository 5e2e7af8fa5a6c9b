"""Remove boilerplate lines that appear on many different sites.

A line repeated on every page of one site may be real content, whereas a line shared by many sites
is typically a cookie notice or licence footer. Distinct sites per line are estimated with a
HyperLogLog sketch, whose size stays small regardless of line frequency. Exact counts are computed
only for lines whose estimate is too close to the threshold to be reliable.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    length,
    lit,
    posexplode,
    sequence,
    split,
    transform,
    when,
    xxhash64,
)

from duebook.llm.columns import (
    TEXT_HASH_COLUMNS,
    pack_row,
    hash_text,
    text_or_empty,
    unpack_row,
)
from duebook.llm.copied_lines import filter_by_independent_sites
from duebook.llm.tasks import with_arrow_columns
from duebook.operators.lookup import lookup_join
from duebook.operators.rows import select_with_pushdown_barrier
from duebook.storage import materialize

MIN_SITES = 5
# Each sketch has 2 ** SKETCH_BITS registers.
SKETCH_BITS = 10
# Estimates within five standard errors of the threshold are verified with an exact count.
SKETCH_ERROR_MARGIN = 5 * 1.04 / 2 ** (SKETCH_BITS / 2)
# Maximum number of line hashes to broadcast to the executors (32 MB).
MAX_BROADCAST_LINES = 4_000_000

WHITE_SPACE = " \t\x0b\x0c\r"


def _line_hash(line: Column) -> Column:
    return xxhash64(btrim(line, lit(WHITE_SPACE)))


def _line_hashes(text: Column) -> Column:
    return transform(split(text, "\n"), _line_hash)


def find_frequent_lines(
    docs: DataFrame,
    min_sites: int = MIN_SITES,
    site: str = "source",
    text: str = "text",
) -> DataFrame:
    """Return the ``line_hash`` and ``sites`` count of each line found on at least ``min_sites`` sites.

    The ``exact`` column indicates whether the count is exact or estimated.
    """
    lines = docs.select(
        xxhash64(site).alias("site"),
        explode(_line_hashes(text_or_empty(text))).alias("line_hash"),
    )
    occurrences = materialize(lines.where(col("line_hash") != _line_hash(lit(""))))
    margin = SKETCH_ERROR_MARGIN * min_sites + 1
    estimates = materialize(
        occurrences.groupBy("line_hash")
        .agg(hll_sketch_estimate(hll_sketch_agg("site", SKETCH_BITS)).alias("sites"))
        .where(col("sites") >= min_sites - margin)
    )
    above_margin = col("sites") > min_sites + margin
    exact_counts = (
        lookup_join(
            occurrences, estimates.where(~above_margin), ["line_hash"], "left_semi"
        )
        .groupBy("line_hash")
        .agg(count_distinct("site").alias("sites"), lit(True).alias("exact"))
        .where(col("sites") >= min_sites)
    )
    return materialize(
        exact_counts.union(
            estimates.where(above_margin).withColumn("exact", lit(False))
        )
    )


def remove_boilerplate(
    docs: DataFrame,
    min_sites: int = MIN_SITES,
    spare_copies: bool = False,
    site: str = "source",
    text: str = "text",
    most_broadcast_lines: int = MAX_BROADCAST_LINES,
) -> DataFrame:
    """Remove the lines found by ``find_frequent_lines``, and add ``n_lines`` and ``n_removed``.

    Each full text is split on line feeds, and lines are compared by a 64-bit hash after trimming
    whitespace. Retained lines keep their order and exact bytes, and blank lines are always kept.
    With ``spare_copies``, copies of a text count as a single site, so an article republished on
    many sites is left for near-duplicate removal. All other frequent lines are removed from every
    text, regardless of how much of it they make up.

    A null text stays null and has no lines; a text containing only boilerplate becomes empty. Rows
    with a null site count as one site, and duplicate rows do not increase site counts. Every input
    row is returned, and empty input produces empty output. Other columns pass through unless an
    output column has the same name.

    Texts are shuffled (once) only if there are more than ``most_broadcast_lines`` lines to remove.
    ``spare_copies`` doubles that cost and also shuffles the texts it needs to compare.
    """
    boilerplate = find_frequent_lines(docs, min_sites, site, text).select("line_hash")
    raw_text = col("row")[text].cast("string")
    flagged = _split_and_flag_lines(docs, raw_text, boilerplate, most_broadcast_lines)
    if spare_copies:
        boilerplate = filter_by_independent_sites(
            _select_docs_with_boilerplate(flagged, raw_text, site), min_sites
        )
        flagged = _split_and_flag_lines(
            docs, raw_text, boilerplate, most_broadcast_lines
        )

    lines = col("lines")
    drop_indices = col("doomed")
    keep_indices = array_except(sequence(lit(0), array_size(lines) - 1), drop_indices)
    cleaned_text = array_join(transform(keep_indices, lambda i: lines[i]), "\n")
    cleaned = flagged.withColumn(
        "remainder", when(array_size(drop_indices) > 0, cleaned_text)
    )

    is_modified = col("remainder").isNotNull()
    output_columns = {
        text: when(is_modified, col("remainder")).otherwise(raw_text),
        "n_lines": when(raw_text != "", array_size(lines)).otherwise(0).cast("bigint"),
        "n_removed": when(is_modified, array_size(drop_indices))
        .otherwise(0)
        .cast("bigint"),
    }
    return unpack_row(cleaned, **output_columns)


def _split_and_flag_lines(
    docs: DataFrame, text: Column, boilerplate: DataFrame, broadcast_limit: int
) -> DataFrame:
    """Return each packed ``row`` with its ``lines`` and the boilerplate line indices (``doomed``)."""
    flag_lines = (
        _flag_lines_by_broadcast
        if boilerplate.count() <= broadcast_limit
        else _flag_lines_by_join
    )
    flagged = flag_lines(pack_row(docs), coalesce(text, lit("")), boilerplate)
    return select_with_pushdown_barrier(
        flagged.withColumn("lines", split(text, "\n")), ["row", "doomed"], ["lines"]
    )


def _select_docs_with_boilerplate(
    flagged: DataFrame, text: Column, site: str
) -> DataFrame:
    """Select documents with flagged lines, in the schema ``filter_by_independent_sites`` expects."""
    shared_lines = transform("doomed", lambda i: col("lines")[i])
    return flagged.where(array_size("doomed") > 0).select(
        text.alias("text"),
        xxhash64(col("row")[site]).alias("site"),
        col("doomed").alias("numbers"),
        array_distinct(transform(shared_lines, _line_hash)).alias("line_hashes"),
        length(array_join(shared_lines, "")).alias("shared_chars"),
    )


def _flag_lines_by_broadcast(
    rows: DataFrame, text: Column, boilerplate: DataFrame
) -> DataFrame:
    """Add the boilerplate line indices (``doomed``) using a broadcast array of sorted hashes."""
    hashes = np.sort(boilerplate.toArrow()["line_hash"].to_numpy())
    flag_batch = partial(
        _flag_lines_batch, rows.sparkSession.sparkContext.broadcast(hashes)
    )
    return with_arrow_columns(rows, flag_batch, "doomed ARRAY<INT>", _line_hashes(text))


def _flag_lines_batch(
    boilerplate: Broadcast, lines: pa.ListArray
) -> dict[str, pa.Array]:
    lookup = boilerplate.value
    hashes = lines.flatten().to_numpy()
    matches = np.flatnonzero(
        np.searchsorted(lookup, hashes, "right") > np.searchsorted(lookup, hashes)
    )
    line_offsets = np.cumulative_sum(
        pc.list_value_length(lines).to_numpy(), include_initial=True
    )
    match_offsets = np.searchsorted(matches, line_offsets)
    indices = matches - np.repeat(line_offsets[:-1], np.diff(match_offsets))
    return {
        "doomed": pa.ListArray.from_arrays(
            match_offsets.astype(np.int32), indices.astype(np.int32)
        )
    }


def _flag_lines_by_join(
    rows: DataFrame, text: Column, boilerplate: DataFrame
) -> DataFrame:
    """Add the boilerplate line indices (``doomed``) using joins, which scale past the broadcast limit."""
    keyed = rows.select("row", *hash_text(text))
    lines = keyed.select(
        *TEXT_HASH_COLUMNS, posexplode(_line_hashes(text)).alias("number", "line_hash")
    )
    matches = lookup_join(materialize(lines), boilerplate, ["line_hash"], "left_semi")
    indices_by_text = matches.groupBy(*TEXT_HASH_COLUMNS).agg(
        collect_set("number").alias("doomed")
    )
    return lookup_join(keyed, indices_by_text, TEXT_HASH_COLUMNS)
