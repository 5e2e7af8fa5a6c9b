"""Mix sources to target weights using weighted sampling without replacement.

Each source contributes as many full epochs as fit within its target. To fill the remainder, each
document is assigned an exponential random key divided by its quality (Efraimidis and Spirakis,
"Weighted Random Sampling with a Reservoir", 2006), and documents are selected in key order until
the budget is exhausted.

To avoid sorting an entire source, sizes are first aggregated into key bands, and only the band in
which the budget runs out is sorted. This yields one cutoff per source, which each document's key is
compared against within its existing partition.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    ln,
    make_valid_utf8,
    nanvl,
    sequence,
    sqrt,
    try_divide,
    when,
)

from duebook.llm.arrays import split_words
from duebook.llm.columns import pack_row, text_or_empty, unpack_row
from duebook.llm.sampling import uniform
from duebook.llm.stop_words import PUNCTUATION
from duebook.llm.tasks import with_arrow_columns
from duebook.operators.lookup import lookup_join
from duebook.operators.rows import create_literal_df
from duebook.storage import materialize

# Quality scores are clamped to this range so that every sampling key is finite.
LEAST_QUALITY, MOST_QUALITY = 1e-12, 1e12


def _compute_size_and_quality(texts: pa.Array) -> dict[str, np.ndarray]:
    words, text_indices = split_words(texts)
    trimmed = pc.utf8_trim(words, PUNCTUATION)
    is_plain_word = np.asarray(
        pc.and_not(pc.utf8_is_alpha(trimmed), pc.utf8_is_upper(trimmed))
    )
    size = np.bincount(text_indices, minlength=len(texts))
    return {
        "size": size,
        "quality": (np.bincount(text_indices, is_plain_word, len(texts)) + 1)
        / (size + 1),
    }


def with_size_and_quality(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the columns required by ``mix_sources`` to a corpus without token counts or scores.

    ``size`` is the word count of the full text, or 0 if it is null. ``quality`` is the smoothed
    fraction of words that are alphabetic and not all uppercase.
    """
    schema = "size BIGINT, quality DOUBLE"
    return with_arrow_columns(
        docs, _compute_size_and_quality, schema, make_valid_utf8(text_or_empty(text))
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame | Mapping[str | None, float],
    total: float | None = None,
    max_epochs: int = 3,
    seed: int = 0,
    source: str = "source",
    size: str = "size",
    quality: str = "quality",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Add ``source_size``, the source's ``target``, and each row's ``copies`` and size ``taken``.

    ``weights`` is a mapping from source to weight, or a DataFrame with those two columns. ``total``
    (the corpus size by default) is allocated to sources by weight. Each target is capped at
    ``max_epochs`` times the source size, and the excess is redistributed to the other sources.
    Documents are never split, so a source may miss its target by up to half a document. The result
    is deterministic for the same rows and ``seed``.

    Null is treated as a regular source. Sources without a positive weight and documents with a null
    or zero size contribute nothing. Documents with a null, NaN or non-positive quality are sampled
    last. Rows with the same id, size and quality tie, and are selected or skipped as a unit. Empty
    input produces empty output. Other columns pass through unless an output column has the same
    name.
    """
    doc_size = greatest(col(size).cast("bigint"), lit(0))
    doc_quality = nanvl(col(quality).cast("double"), lit(0.0))
    doc_quality = least(greatest(doc_quality, lit(LEAST_QUALITY)), lit(MOST_QUALITY))
    exponential = -ln(uniform(lit(seed), col(doc_id), doc_size, doc_quality))
    packed = pack_row(
        docs,
        source=_source_key(col(source)),
        size=doc_size,
        key=exponential / doc_quality,
    )

    sampling_keys = materialize(packed.drop("row"))
    sources = _with_targets(
        _join_source_weights(sampling_keys, weights), total, max_epochs
    )
    sampling_plan = materialize(
        sources.join(_compute_cutoffs(sampling_keys, sources), "source", "left")
    )

    extra_copy = expr(
        "coalesce(key < first_refused, key <= last_considered, false)"
    ).cast("int")
    copies = when(col("size") > 0, col("epochs") + extra_copy).otherwise(0)
    return unpack_row(
        lookup_join(packed, sampling_plan, ["source"], key_source=sampling_keys),
        source_size=col("source_size"),
        target=col("target"),
        taken=copies * col("size"),
        copies=copies,
    )


def explode_epochs(mixed: DataFrame) -> DataFrame:
    """Explode the output of ``mix_sources`` to one row per copy, with a zero-based ``epoch``."""
    epochs = explode(sequence(lit(0), col("copies") - 1))
    return mixed.where("copies > 0").withColumn("epoch", epochs)


def _source_key(source: Column) -> Column:
    """Build a null-safe join key that keeps the null source distinct from all named sources."""
    return coalesce(concat(lit("="), source.cast("string")), lit(""))


def _join_source_weights(
    sampling_keys: DataFrame, weights: DataFrame | Mapping
) -> DataFrame:
    if isinstance(weights, Mapping):
        records = [
            {"source": name, "weight": weight} for name, weight in weights.items()
        ]
        weights = create_literal_df(
            sampling_keys.sparkSession, records, "source STRING, weight DOUBLE"
        )
    valid_weights = (
        weights.toDF("name", "weight")
        .where("weight > 0 AND NOT isnan(weight)")
        .groupBy(_source_key(col("name")).alias("source"))
        .agg(expr("double(sum(weight)) AS weight"))
    )
    sizes = sampling_keys.groupBy("source").agg(
        expr("sum(size) AS source_size"), expr("count(*) AS documents")
    )
    return materialize(
        sizes.join(valid_weights, "source", "left").fillna(0.0, "weight")
    )


def _with_targets(
    sources: DataFrame, total: float | None, max_epochs: int
) -> DataFrame:
    """Add each source's ``target``, full ``epochs`` and remaining ``budget`` by water-filling.

    The size per unit of weight is increased until the excess from capped sources is redistributed.
    """
    weight = col("weight")
    capacity = col("source_size") * float(max_epochs)
    target_total = F.sum("source_size") if total is None else lit(total)
    scale, prev_n_capped = 0.0, None
    while True:
        is_capped = capacity <= scale * weight
        remaining = target_total - F.sum(when(is_capped, capacity).otherwise(0.0))
        n_capped, next_scale = sources.agg(
            count_if(is_capped), try_divide(remaining, F.sum(when(~is_capped, weight)))
        ).first()
        if n_capped == prev_n_capped or next_scale is None:
            break
        scale = max(scale, next_scale)
        prev_n_capped = n_capped
    return sources.withColumn("target", least(capacity, scale * weight)).selectExpr(
        "*",
        "int(zeroifnull(floor(try_divide(target, source_size)))) AS epochs",
        "target - epochs * source_size AS budget",
    )


def _with_cumulative_size(df: DataFrame, order_by: str) -> DataFrame:
    """Sum sizes by source and ``order_by``, and add the exclusive running total as ``before``."""
    sums = df.groupBy("source", "budget", order_by).agg(F.sum("size").alias("size"))
    running_total = F.sum("size").over(Window.partitionBy("source").orderBy(order_by))
    return sums.withColumn("before", running_total - col("size"))


def _compute_cutoffs(sampling_keys: DataFrame, sources: DataFrame) -> DataFrame:
    """Compute the cutoff keys at which each source's budget is exhausted.

    A document is selected if at least half of it fits. The density of the log of a key is below
    0.37 for any quality distribution. For n documents, a band therefore holds at most about
    sqrt(n) of them, and a source has a few tens of times sqrt(n) bands.
    """
    budgets = sources.where("budget > 0").select("source", "documents", "budget")
    band = floor(ln("key") * sqrt("documents"))
    banded = lookup_join(sampling_keys, budgets, ["source"], "inner").withColumn(
        "band", band
    )
    eligible_bands = (
        _with_cumulative_size(banded, "band").where("before < budget").groupBy("source")
    )
    cutoff_bands = materialize(
        eligible_bands.agg(F.max("band").alias("band"), F.max("before").alias("spent"))
    )
    candidates = lookup_join(banded, cutoff_bands, ["source", "band"], "inner")
    cumulative = _with_cumulative_size(
        candidates.withColumn("budget", expr("budget - spent")), "key"
    )
    return cumulative.groupBy("source").agg(
        expr("min(if(before + size / 2 > budget, key, NULL)) AS first_refused"),
        expr("max(key) AS last_considered"),
    )
