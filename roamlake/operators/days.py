"""Assign rows to size-bounded tasks by ``date``, so that one shuffle serves both deduplication and partitioned writes.

Row counts and samples affect only task assignment. They need an extra scan, so the input should be materialized.
"""

from __future__ import annotations

import heapq
import itertools
import math
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TASK_COLUMN = "_task"
ROWS_PER_TASK = 400_000
BUCKETS_PER_DATE = 65_536
# Rows sampled per full task. A key is hot if its duplicates would fill a quarter of a task.
SAMPLES_PER_TASK = 100
MAX_HOT_KEYS = 1_000


def hash_bucket(lot: Column) -> Column:
    return F.pmod(lot, F.lit(BUCKETS_PER_DATE))


def count_rows_by_date(df: DataFrame, lot: Column, *keys: Column) -> DataFrame:
    """Count rows by ``date`` and any extra ``keys``. Sampled rows are also grouped by the hash ``lot``, as ``drawn``."""
    sampled_hash = F.when(F.rand(seed=0) < SAMPLES_PER_TASK / ROWS_PER_TASK, lot)
    keyed = df.select("date", sampled_hash.alias("drawn"), *keys)
    return keyed.groupBy(*keyed.columns).count()


def assign_tasks_by_date(
    df: DataFrame, lot: Column, size_factor: int = 1, days: pa.Table | None = None
) -> tuple[DataFrame, int]:
    """Return ``df`` with a task id in ``TASK_COLUMN``, and the number of tasks.

    Small dates share a task, and large ones are split by the ``hash_bucket`` of the hash ``lot``. ``size_factor``
    scales the task size for callers that split tasks further. ``days`` has the ``count`` of each ``date``, if known.
    """
    spark = df.sparkSession
    days = (df.groupBy("date").count().toArrow() if days is None else days).sort_by(
        "date"
    )
    sizes = days["count"].to_pylist()
    max_rows = size_factor * ROWS_PER_TASK
    target_rows = min(
        max_rows, size_factor * sum(sizes) / spark.sparkContext.defaultParallelism
    )
    splits = [math.ceil(size / max_rows) for size in sizes]
    offsets = []
    num_tasks = 0
    capacity = 0
    for size, num_splits in zip(sizes, splits):
        if size > capacity:
            num_tasks = num_tasks + num_splits
            capacity = target_rows
        capacity -= size
        offsets.append(num_tasks - num_splits)
    plan = {
        "_date": days["date"],
        "_first": pa.array(offsets, pa.int32()),
        "_parts": pa.array(splits, pa.int32()),
    }
    task_id = F.zeroifnull(F.col("_first") + hash_bucket(lot) % F.col("_parts")).cast(
        "int"
    )
    joined = df.join(
        F.broadcast(spark.createDataFrame(pa.table(plan))),
        F.expr("date = _date"),
        "left",
    )
    return joined.withColumn(TASK_COLUMN, task_id).drop(*plan), max(num_tasks, 1)


def merge_duplicates_by_date(
    df: DataFrame,
    lot: Column,
    merge: Callable[[DataFrame], DataFrame],
    row_counts: DataFrame | None = None,
) -> DataFrame:
    """Repartition using ``assign_tasks_by_date`` and ``merge`` duplicates, which share the hash ``lot``, in each task.

    ``merge`` must include ``TASK_COLUMN`` in its grouping keys, preserve the columns and accept its own output. Hot
    keys are pre-aggregated before repartitioning, so that they are combined map-side. Pass the materialized result of
    ``count_rows_by_date`` as ``row_counts`` to avoid an extra scan.
    """
    row_counts = count_rows_by_date(df, lot) if row_counts is None else row_counts
    is_hot_key = F.col("drawn").isNotNull() & (F.col("count") > SAMPLES_PER_TASK / 4)
    sorted_hot_keys = F.sort_array(
        F.collect_list(F.when(is_hot_key, F.array("count", "drawn"))), asc=False
    )
    aggregations = [
        F.sum("count").alias("count"),
        F.slice(sorted_hot_keys, 1, MAX_HOT_KEYS).alias("crowds"),
    ]
    days = row_counts.groupBy("date").agg(*aggregations).toArrow()
    assigned, num_tasks = assign_tasks_by_date(df, lot, days=days)
    hot_keys = heapq.nlargest(
        MAX_HOT_KEYS, itertools.chain.from_iterable(days["crowds"].to_pylist())
    )
    if hot_keys:
        has_hot_key = lot.isin([key_hash for _, key_hash in hot_keys])
        assigned = assigned.filter(~has_hot_key).unionByName(
            merge(assigned.filter(has_hot_key))
        )
    return merge(assigned.repartitionById(num_tasks, TASK_COLUMN))


def deduplicate_by_date(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate on ``keys``, which must include ``date``. The result is partitioned by date."""
    return merge_duplicates_by_date(
        df, F.xxhash64(*keys), lambda rows: rows.dropDuplicates([*keys, TASK_COLUMN])
    ).drop(TASK_COLUMN)
