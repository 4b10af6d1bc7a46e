"""Helpers for reading documents and joining results computed on narrow tables back to them."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roamlake.llm.columns import temp_column_name
from roamlake.scratch import materialize

BROADCAST_BYTES = 64 << 20
ROW_OVERHEAD_BYTES = 48


def read_documents(spark: SparkSession, directory: str) -> DataFrame:
    return spark.read.parquet(f"{directory}/documents.parquet")


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def document_key(*extra_cols: str) -> Column:
    """Build a non-null join key from the id and a content hash that distinguishes rows with duplicate or null ids."""
    return F.struct("doc_id", F.xxhash64("text", *extra_cols).alias("variant"))


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of the id string modulo ``num_folds`` equals ``fold``. False for null ids."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def broadcast_if_small(df: DataFrame, variable_bytes: Column | int = 0) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if it is small, so a join need not shuffle document text.

    The size is estimated from the data, adding ``variable_bytes`` per row for strings and arrays. Above
    ``BROADCAST_BYTES``, or if broadcasts are disabled, a shuffle hash join is used, which still avoids sorting the text.
    """
    row_bytes = F.lit(ROW_OVERHEAD_BYTES + 8 * len(df.columns)) + variable_bytes
    broadcast_enabled = (
        df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold") != "-1"
    )
    should_broadcast = (
        broadcast_enabled
        and (df.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES
    )
    return df.hint("broadcast" if should_broadcast else "shuffle_hash")


def look_up(
    docs: DataFrame,
    key: Column,
    lookup_df: DataFrame,
    derive: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left join ``docs`` to ``lookup_df`` on ``key`` and add the columns returned by ``derive``.

    ``derive`` receives the matched values as a struct, or null if there is no match. The first column of ``lookup_df``
    must be its unique key. Its column names never collide with those of ``docs``.
    """
    key_col = temp_column_name()
    match_col = temp_column_name()
    lookup_key, *value_cols = lookup_df.columns
    packed = lookup_df.select(
        F.col(lookup_key).alias(key_col), F.struct(*value_cols).alias(match_col)
    )
    return (
        docs.withColumn(key_col, key)
        .join(packed, key_col, "left")
        .withColumns(derive(F.col(match_col)))
        .drop(key_col, match_col)
    )


def deduplicate_by_key(
    docs: DataFrame, key: Column, keep_flags: DataFrame
) -> DataFrame:
    """Return one row per retained key. ``keep_flags`` holds the key (``doc``) and ``kept`` flag of every input row."""
    key_stats = keep_flags.groupBy("doc").agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("rows")
    )
    affected_keys = materialize(key_stats.filter("NOT kept OR rows > 1").drop("rows"))
    keep_col = temp_column_name()
    key_col = temp_column_name()
    flagged = look_up(
        docs,
        key,
        broadcast_if_small(affected_keys),
        lambda row: {keep_col: row["kept"], key_col: key},
    )
    retained = flagged.filter(F.col(keep_col).isNull())
    if not affected_keys.filter("kept").isEmpty():
        retained = retained.union(flagged.filter(keep_col).dropDuplicates([key_col]))
    return retained.drop(keep_col, key_col)


def id_range_boundaries(
    df: DataFrame, num_ranges: int, samples_per_range: int = 16
) -> list[int]:
    """Return ascending lower bounds of at most ``num_ranges`` similarly sized id ranges, starting at the minimum id."""
    count, min_id = df.agg(F.count("doc_id"), F.min("doc_id")).first()
    if not count:
        return []
    sample_size = num_ranges * samples_per_range
    is_sampled = F.pmod(F.xxhash64("doc_id"), F.lit(max(count // sample_size, 1))) == 0
    sample = (
        df.select("doc_id")
        .dropna()
        .filter(is_sampled)
        .distinct()
        .limit(4 * sample_size)
    )
    ids = sorted({min_id, *sample.toArrow()["doc_id"].to_pylist()})
    return sorted({ids[index * len(ids) // num_ranges] for index in range(num_ranges)})
