"""Salted equi-joins that distribute the rows of hot keys across tasks.

Key frequencies are estimated from a hash-based sample, so the inputs are read twice and should be
materialized. The estimate only affects partitioning; the result is identical to a regular join. Salts are
row hashes, so a task retried after executor loss sends each row to the same partition.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roamlake.session import get_shuffle_partitions

SAMPLE_STEP = 32
# Salt only the hottest keys to bound the size of the broadcast table. Other keys are joined unsalted.
MAX_SALTED_KEYS = 10_000
LOOKUP_ROWS_PER_SALT = 100_000
PAIR_ROWS_PER_SALT = 512
BLOCKS_PER_TASK = 4


def _sample_keys(
    df: DataFrame, keys: Sequence[str], weight_col: str, part_rows: int
) -> DataFrame:
    """Sample join keys by row hash. ``weight_col`` holds the rows each sample represents, in units of ``part_rows``."""
    is_sampled = F.pmod(F.xxhash64(*df.columns), F.lit(SAMPLE_STEP)) == 0
    return df.filter(is_sampled).select(
        *keys, F.lit(SAMPLE_STEP / part_rows).alias(weight_col)
    )


def _find_hot_keys(
    key_sizes: DataFrame,
    keys: Sequence[str],
    load: Column,
    salt_counts: Sequence[Column],
) -> DataFrame | None:
    """Return a broadcast table of the keys whose ``load`` exceeds one salt bucket, or ``None`` if there are none."""
    hot_keys = (
        key_sizes.filter(load > 1)
        .orderBy(load.desc())
        .select(*keys, *salt_counts)
        .limit(MAX_SALTED_KEYS)
        .toArrow()
    )
    return (
        F.broadcast(key_sizes.sparkSession.createDataFrame(hot_keys))
        if hot_keys.num_rows
        else None
    )


def _hash_salt(df: DataFrame, salt_count_col: str) -> Column:
    return F.pmod(F.hash(*df.columns), F.coalesce(salt_count_col, F.lit(1)))


def _explode_salts(salt_count_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.coalesce(salt_count_col, F.lit(1)) - 1))


def prepare_for_skew_join(table: DataFrame) -> DataFrame:
    """Rebalance an aggregate so adaptive query execution (AQE) can split hot keys on the other side of a join.

    AQE only handles skew if both sides are shuffled for the join, and a table just grouped by the join key is not.
    This avoids a second pass over the other side, but does not work if the result is grouped by the key again.
    """
    return table.hint("rebalance")


def _parse_bytes(size: str) -> float:
    """Convert a size from a Spark config or query plan to bytes: ``-1``, ``256k``, ``1.5 MiB`` or ``2.1E+21 B``."""
    number, unit = re.match(
        r"(-?[\d.]+(?:e\+\d+)?) ?([kmgtpe]?)", size.lower()
    ).groups()
    return float(number) * 1024 ** "bkmgtpe".index(unit)


def will_be_broadcast(table: DataFrame) -> bool:
    """Check whether the optimizer's size estimate for ``table`` is within the session's broadcast threshold."""
    spark = table.sparkSession
    threshold = _parse_bytes(spark.conf.get("spark.sql.autoBroadcastJoinThreshold"))
    if threshold < 0:
        return False
    [(plan,)] = spark.sql("EXPLAIN COST SELECT * FROM {table}", table=table).collect()
    return _parse_bytes(re.search(r"sizeInBytes=([^,)]+)", plan)[1]) <= threshold


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    part_rows: int = LOOKUP_ROWS_PER_SALT,
    like: DataFrame | None = None,
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a lookup ``table`` with few rows per key.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. If ``df`` is wide or expensive to compute,
    pass ``like`` to be sampled instead: a table with a subset of its columns and a similar key distribution.
    """
    if will_be_broadcast(table):
        return df.join(table, list(keys), how)
    max_salts = BLOCKS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    like = df if like is None else like
    key_sizes = (
        _sample_keys(like, keys, "_load", part_rows)
        .groupBy(*keys)
        .agg(F.sum("_load").alias("_load"))
    )
    salt_count = F.least(F.ceil("_load"), F.lit(max_salts)).alias("_parts")
    hot_keys = _find_hot_keys(key_sizes, keys, F.col("_load"), [salt_count])
    if hot_keys is None:
        return df.join(table, list(keys), how)
    salted = df.join(hot_keys, list(keys), "left").withColumn(
        "_salt", _hash_salt(like, "_parts")
    )
    replicated = table.join(hot_keys, list(keys), "left").withColumn(
        "_salt", _explode_salts("_parts")
    )
    return (
        salted.drop("_parts")
        .join(replicated.drop("_parts"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def pair_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    part_rows: int = PAIR_ROWS_PER_SALT,
) -> DataFrame:
    """Inner join two DataFrames whose keys may be skewed on both sides.

    Adaptive query execution splits partitions by input size, so it misses small inputs that produce a huge
    output. This join salts both sides of a hot key and treats each combination of left and right salt as a
    separate block. Filters on the result are evaluated inside the join.
    """
    left, right, salt_cols = _partition_into_blocks(left, right, keys, part_rows)
    return left.join(right.hint("merge"), [*keys, *salt_cols]).drop(*salt_cols)


def pair_semi_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    condition: Column,
    part_rows: int = PAIR_ROWS_PER_SALT,
) -> DataFrame:
    """Left semi join on ``keys`` and ``condition``, using the same salted blocks as ``pair_join``.

    The search within a block stops at the first match. A left row is returned once per block in which it
    matches, so the result may contain duplicates.
    """
    left, right, salt_cols = _partition_into_blocks(left, right, keys, part_rows)
    right_aliases = {name: f"_their_{name}" for name in [*keys, *salt_cols]}
    join_conditions = [
        *(F.col(name) == F.col(alias) for name, alias in right_aliases.items()),
        condition,
    ]
    return left.join(
        right.withColumnsRenamed(right_aliases).hint("merge"),
        join_conditions,
        "left_semi",
    ).drop(*salt_cols)


def _partition_into_blocks(
    left: DataFrame, right: DataFrame, keys: Sequence[str], part_rows: int
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Repartition both sides by join key and salt, and return them with the salt column names."""
    num_partitions = get_shuffle_partitions(left.sparkSession)
    hot_keys = _estimate_salt_counts(
        left, right, keys, part_rows, BLOCKS_PER_TASK * num_partitions
    )
    salt_cols = [] if hot_keys is None else ["_left_part", "_right_part"]

    def salt_and_repartition(df: DataFrame, side: str, other_side: str) -> DataFrame:
        if hot_keys is not None:
            salts = [
                _hash_salt(df, side).alias(f"{side}_part"),
                _explode_salts(other_side).alias(f"{other_side}_part"),
            ]
            df = df.join(hot_keys, list(keys), "left").select(*df.columns, *salts)
        return df.repartition(num_partitions, *keys, *salt_cols)

    return (
        salt_and_repartition(left, "_left", "_right"),
        salt_and_repartition(right, "_right", "_left"),
        salt_cols,
    )


def _estimate_salt_counts(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    part_rows: int,
    max_blocks: int,
) -> DataFrame | None:
    """Estimate the number of salt buckets (``_left``, ``_right``) for each side of every hot key."""
    sides = ("_left", "_right")
    key_sizes = (
        _sample_keys(left, keys, "_left", part_rows)
        .unionByName(
            _sample_keys(right, keys, "_right", part_rows), allowMissingColumns=True
        )
        .groupBy(*keys)
        .agg(*[F.greatest(F.sum(side), F.lit(1)).alias(side) for side in sides])
    )
    num_blocks = F.expr("_left * _right")
    scale_factor = F.least(F.sqrt(max_blocks / num_blocks), F.lit(1))
    salt_counts = [
        F.least(F.ceil(F.col(side) * scale_factor), F.lit(max_blocks)).alias(side)
        for side in sides
    ]
    return _find_hot_keys(key_sizes, keys, num_blocks, salt_counts)
