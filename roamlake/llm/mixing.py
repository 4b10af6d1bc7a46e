"""Mix sources to target weights using systematic sampling (Madow, 1949).

The documents of a source are assigned consecutive intervals whose lengths equal their expected copy counts. The
intervals are shifted by one random offset, and a document is sampled once for each integer in its interval. Because
documents are sorted by size, the sampled word count differs from the target by less than the source's largest document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roamlake.llm.columns import WORD_PATTERN, temp_column_name, text_or_empty
from roamlake.llm.documents import document_key, look_up
from roamlake.operators.timeline import Timeline, with_running_sum
from roamlake.scratch import materialize
from roamlake.session import get_shuffle_partitions

# Decimal arithmetic gives adjacent documents exactly the same interval boundary, even across tasks.
COPIES_TYPE = "decimal(16, 12)"
OFFSET_STEPS = 10**9


def cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling through ``pattern``, in code point order with nulls last."""
    sorted_sources = (
        docs.select("source").distinct().orderBy(F.asc_nulls_last("source"))
    )
    # These ids follow the sort order but have gaps between partitions, so use a running count for consecutive ranks.
    sources = materialize(
        sorted_sources.withColumn("id", F.monotonically_increasing_id())
    )
    ranked = with_running_sum(
        sources, Timeline.of_positions("id", keys=[]), F.lit(1), "place"
    )
    weight = F.get(
        F.lit([float(value) for value in pattern]),
        ((F.col("place") - 1) % len(pattern)).cast("int"),
    )
    return ranked.select("source", weight.alias("weight"))


def with_copy_counts(
    docs: DataFrame,
    weights: DataFrame,
    size_ratio: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add ``size`` in words, the ``source_size`` and ``target`` of the row's source, and its sampled ``copies``.

    A budget of ``size_ratio`` times the corpus word count is split across sources by their ``weight`` in ``weights``.
    Each target is capped at ``max_copies`` times the source size, and the excess is redistributed to the other sources.
    Sampling is deterministic for a given seed.

    Null text has size 0, and a null source is treated as its own source. A source with no words or no positive weight
    has target 0 and no copies. All rows are counted, including those with null or duplicate ids; rows with the same id,
    text and source get the same copy count. Empty input gives empty output. Other columns pass through unless their
    names collide with an output column.
    """
    plan = _build_sampling_plan(docs, weights, size_ratio, max_copies, seed)
    return look_up(
        docs,
        document_key("source"),
        plan,
        lambda match: {name: match[name] for name in plan.columns[1:]},
    )


def mix(
    docs: DataFrame,
    weights: DataFrame,
    size_ratio: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return the mixed corpus, emitting each row unchanged as many times as ``with_copy_counts`` specifies."""
    plan = _build_sampling_plan(docs, weights, size_ratio, max_copies, seed)
    copies_col = temp_column_name()
    with_counts = look_up(
        docs,
        document_key("source"),
        plan,
        lambda match: {copies_col: match["copies"].cast("int")},
    )
    return with_counts.withColumn(
        copies_col, F.explode(F.array_repeat(F.lit(True), copies_col))
    ).drop(copies_col)


def _build_sampling_plan(
    docs: DataFrame, weights: DataFrame, size_ratio: float, max_copies: int, seed: int
) -> DataFrame:
    """Compute the ``with_copy_counts`` columns by document key. The plan has a row per document, so is never broadcast."""
    size = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("bigint")
    sampling_units = materialize(
        docs.groupBy(
            document_key("source").alias("doc"),
            F.struct("source").alias("origin"),
            size.alias("size"),
        )
        .count()
        .select(
            "doc", "origin", "size", (F.col("size") * F.col("count")).alias("words")
        )
    )
    ranked = _rank_within_source(
        sampling_units,
        _compute_source_targets(sampling_units, weights, size_ratio, max_copies),
        seed,
    )
    expected_copies = F.coalesce(F.try_divide("target", "source_size"), F.lit(0)).cast(
        COPIES_TYPE
    )
    offset = (
        F.pmod(F.xxhash64("origin", F.lit(seed)), F.lit(OFFSET_STEPS)) / OFFSET_STEPS
    ).cast(COPIES_TYPE)
    # The expected copy count is constant within a source, so the prefix sum reduces to a product.
    start = F.col("earlier") * expected_copies + offset
    copies = (F.floor(start + expected_copies) - F.floor(start)).cast("bigint")
    return ranked.select(
        "doc", "size", "source_size", "target", copies.alias("copies")
    ).hint("shuffle_hash")


def _compute_source_targets(
    sampling_units: DataFrame, weights: DataFrame, size_ratio: float, max_copies: int
) -> DataFrame:
    """Compute each source's ``source_size`` and ``target`` word count.

    Uses water-filling: each iteration fixes the saturated sources at their cap and splits the remaining budget among
    the others, raising the words per unit of weight until no more sources saturate.
    """
    positive_weights = weights.filter("weight > 0").groupBy(
        F.struct("source").alias("origin")
    )
    sources = materialize(
        sampling_units.groupBy("origin")
        .agg(F.sum("words").alias("source_size"))
        .join(
            positive_weights.agg(F.sum("weight").cast("double").alias("weight")),
            "origin",
            "left",
        )
        .fillna({"weight": 0})
    )
    capacity = F.col("source_size") * max_copies
    weight = F.col("weight")
    words_per_weight = 0.0
    while True:
        is_saturated = capacity <= words_per_weight * weight
        remaining_words = size_ratio * F.sum("source_size") - F.sum(
            F.when(is_saturated, capacity).otherwise(0)
        )
        next_words_per_weight = sources.agg(
            F.try_divide(remaining_words, F.sum(F.when(~is_saturated, weight)))
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            return sources.select(
                "origin",
                "source_size",
                F.least(capacity, words_per_weight * weight).alias("target"),
            )
        words_per_weight = next_words_per_weight


def _rank_within_source(
    sampling_units: DataFrame, targets: DataFrame, seed: int
) -> DataFrame:
    """Add the source's target and ``earlier``, the zero-based rank within the source by size and then seeded hash.

    The rank is summed over three levels (size strata, buckets in a stratum, documents in a bucket), so no task
    processes a whole source. There are about as many buckets as shuffle partitions. Buckets are hash ranges, so their
    number does not affect the ordering.
    """
    stratum_keys = ["origin", "words"]
    bucket_keys = ["origin", "words", "part"]

    def count_preceding(keys: list[str]) -> Column:
        window = Window.partitionBy(*keys[:-1]).orderBy(keys[-1])
        return F.sum("count").over(window) - F.col("count")

    sort_hash = F.xxhash64("doc", F.lit(seed))
    bucket_bits = get_shuffle_partitions(sampling_units.sparkSession).bit_length()
    bucketed = sampling_units.withColumns(
        {"lot": sort_hash, "part": F.shiftright(sort_hash, 64 - bucket_bits)}
    )
    stratum_offsets = (
        bucketed.groupBy(*stratum_keys)
        .count()
        .select(*stratum_keys, count_preceding(stratum_keys).alias("smaller"))
    )
    bucket_offsets = (
        bucketed.groupBy(*bucket_keys)
        .count()
        .select(*bucket_keys, count_preceding(bucket_keys).alias("in_earlier_parts"))
    )
    offsets = bucket_offsets.join(stratum_offsets.join(targets, "origin"), stratum_keys)
    rank_in_bucket = (
        F.row_number().over(Window.partitionBy(*bucket_keys).orderBy("lot", "doc")) - 1
    )
    return bucketed.join(offsets, bucket_keys).withColumn(
        "earlier", F.col("smaller") + F.col("in_earlier_parts") + rank_in_bucket
    )
