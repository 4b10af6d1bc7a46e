"""Intersections and similarity joins over sets stored as distinct (owner, item) rows.

Sets are never collected into arrays, so an owner or item can have any number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roamlake.operators.pairs import add_other_prefix
from roamlake.operators.skew import pair_join, prepare_for_skew_join
from roamlake.operators.timeline import Timeline, with_running_sum
from roamlake.scratch import materialize

BUCKETS_PER_FREQUENCY = 64


def find_common_items(
    pairs: DataFrame, pair_cols: Sequence[str], members: DataFrame, owner_col: str
) -> DataFrame:
    """Return one row for each pair and each item that its two owners share.

    ``pair_cols`` names the two owner columns of ``pairs``. ``members`` is a materialized table in which all
    columns except ``owner_col`` identify the item. Only the smaller set of each pair is expanded, so a very
    large set costs no more than the sets it is paired with, and every join splits its pairs across tasks.
    """
    left_col, right_col = pair_cols
    item_cols = [name for name in members.columns if name != owner_col]
    set_sizes = prepare_for_skew_join(members.groupBy(owner_col).count())
    left_is_smaller = F.col("_left_size") <= F.col("_right_size")
    return (
        pairs.join(set_sizes.toDF(left_col, "_left_size"), left_col)
        .join(set_sizes.toDF(right_col, "_right_size"), right_col)
        .withColumn(
            "_smaller",
            F.when(left_is_smaller, F.col(left_col)).otherwise(F.col(right_col)),
        )
        .withColumn(
            "_larger",
            F.when(left_is_smaller, F.col(right_col)).otherwise(F.col(left_col)),
        )
        .join(members.withColumnRenamed(owner_col, "_smaller"), "_smaller")
        .join(
            members.withColumnRenamed(owner_col, "_larger"),
            ["_larger", *item_cols],
            "left_semi",
        )
        .select(*pairs.columns, *item_cols)
    )


def _rank_items_by_rarity(members: DataFrame, min_shared: int) -> DataFrame:
    """Add each item's ``position`` in its set (rarest first), plus the set's ``size`` and 64-bit ``signature``."""
    item_bit = F.expr("shiftleft(1L, int(pmod(xxhash64(item), 64)))")
    set_stats = members.groupBy("owner").agg(
        F.count("*").alias("size"), F.bit_xor(item_bit).alias("signature")
    )
    # Any ordering shared by all sets is correct. This one bounds the number of timeline slices.
    frequency_class = F.floor(2 * F.log2(F.count("*")))
    rarity = frequency_class * BUCKETS_PER_FREQUENCY + F.pmod(
        F.hash("item"), F.lit(BUCKETS_PER_FREQUENCY)
    )
    item_stats = members.groupBy("item").agg(rarity.alias("rarity"))
    enriched = members.join(prepare_for_skew_join(item_stats), "item").join(
        prepare_for_skew_join(set_stats), "owner"
    )
    timeline = Timeline(["owner"], ["rarity", "item"], F.col("rarity"))
    return with_running_sum(
        enriched.filter(F.col("size") >= min_shared), timeline, F.lit(1), "position"
    ).drop("rarity")


def find_similar_sets(
    members: DataFrame, min_jaccard: Fraction, min_shared: int = 1
) -> DataFrame:
    """Find all pairs of sets with at least ``min_shared`` common items and Jaccard similarity >= ``min_jaccard``.

    ``members`` is a materialized table of (owner, item) rows. Returns ``left`` and ``right`` (with
    ``left < right``), ``left_size``, ``right_size``, ``shared`` and ``jaccard``.

    Similar sets must share one of their rarest items (prefix and positional filtering; Xiao et al., 2008), so
    very common items do not blow up the candidate count. A bitmap filter inside the join prunes most other
    candidates by the Hamming distance of their signatures (Sandes et al., 2017). The filters produce no
    false negatives.
    """
    members = members.toDF("owner", "item")

    def meets_thresholds(overlap: Column, union_size: Column) -> Column:
        return (overlap >= min_shared) & (
            overlap * min_jaccard.denominator >= union_size * min_jaccard.numerator
        )

    size, suffix_size = F.col("size"), F.col("rest")
    ranked = _rank_items_by_rarity(members, min_shared).withColumn(
        "rest", size - F.col("position") + 1
    )
    larger_set_prefixes = materialize(
        ranked.filter(meets_thresholds(suffix_size, size)).drop("position")
    )
    smaller_set_prefixes = larger_set_prefixes.filter(
        meets_thresholds(suffix_size, 2 * size - suffix_size)
    )

    total_size = size + F.col("other_size")
    hamming_distance = F.bit_count(
        F.col("signature").bitwiseXOR(F.col("other_signature"))
    )
    max_overlap = F.least(
        "rest", "other_rest", F.floor((total_size - hamming_distance) / 2)
    )
    owner = F.col("owner")
    other_owner = F.col("other_owner")
    other_size = F.col("other_size")
    is_smaller = (size < other_size) | ((size == other_size) & (owner < other_owner))
    left_size = F.when(owner < other_owner, size).otherwise(other_size)
    candidates = (
        pair_join(
            smaller_set_prefixes,
            add_other_prefix(larger_set_prefixes, ["item"]),
            ["item"],
        )
        .filter(is_smaller & meets_thresholds(max_overlap, total_size - max_overlap))
        .select(
            F.least(owner, other_owner),
            F.greatest(owner, other_owner),
            left_size,
            total_size - left_size,
        )
        .toDF("left", "right", "left_size", "right_size")
        .distinct()
    )
    union_size = F.col("left_size") + F.col("right_size") - F.col("shared")
    return (
        find_common_items(candidates, ["left", "right"], members, "owner")
        .groupBy(*candidates.columns)
        .agg(F.count("*").alias("shared"))
        .filter(meets_thresholds(F.col("shared"), union_size))
        .withColumn("jaccard", F.col("shared") / union_size)
    )
