"""Readers and writers for Parquet tables, most with Hive-style partitions such as ``date=2022-05-31``."""

from __future__ import annotations

import secrets
from collections.abc import Collection, Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roamlake.functions.times import DayRange
from roamlake.sources.files import HadoopPath

# Writer options for large event tables: delta encoding for increasing IDs and timestamps, and zstd page compression.
COMPRESSED_PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}
MAX_FILES_PER_PARTITION = 4


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimiser recognises as empty."""
    return spark.createDataFrame([], schema).limit(0)


def read_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a full table with its columns in schema order, even if it is empty."""
    return (
        spark.read.schema(schema).parquet(path).select(StructType.fromDDL(schema).names)
    )


def write_sorted(df: DataFrame, path: str, keys: Sequence[str]) -> None:
    """Overwrite a table with a DataFrame that has been grouped by ``keys``.

    The grouping has already hash-partitioned the rows by key. Each file is sorted by ``keys``, so a lookup
    reads few row groups.
    """
    df.sortWithinPartitions(*keys).write.parquet(path, "overwrite")


def list_partition_values(
    spark: SparkSession, path: str, partition_col: str
) -> list[str]:
    """List partition values from the directory names, without listing any data files."""
    prefix = f"{partition_col}="
    return [
        name.removeprefix(prefix)
        for name in HadoopPath(spark, path).names()
        if name.startswith(prefix)
    ]


def collect_partition_values(df: DataFrame, partition_col: str) -> list[str]:
    """Collect the distinct partition values in ``df``. The result is bounded by the number of dates or buckets."""
    return sorted(
        value
        for (value,) in df.select(F.col(partition_col).cast("string"))
        .distinct()
        .collect()
    )


def read_partitions(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    partition_col: str,
    values: Iterable[str],
) -> DataFrame:
    """Read the given partitions, which must exist, without listing any others."""
    paths = [f"{path}/{partition_col}={value}" for value in values]
    if not paths:
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*paths)


def read_date_partitions(
    spark: SparkSession, path: str, schema: str, days: DayRange
) -> DataFrame:
    """Read the ``date`` partitions in a range, treating missing partitions as empty."""
    return read_partitions(
        spark, path, schema, "date", list_date_partitions(spark, path, days)
    )


def list_date_partitions(spark: SparkSession, path: str, days: DayRange) -> list[str]:
    return [
        day
        for day in list_partition_values(spark, path, "date")
        if date.fromisoformat(day) in days
    ]


def create_partitioned_writer(
    df: DataFrame,
    partition_col: str,
    sort_by: Sequence[str] = (),
    gathered: bool = False,
    **options: str,
) -> DataFrameWriter:
    """Create a writer that produces a few sorted files per partition and splits large partitions across tasks.

    Set ``gathered`` to skip the shuffle when ``df`` is already clustered by the partition column.
    """
    clustered_df = df if gathered else df.hint("rebalance", partition_col)
    return (
        clustered_df.sortWithinPartitions(partition_col, *sort_by)
        .write.partitionBy(partition_col)
        .options(**options)
    )


def is_clustered_by(df: DataFrame, partition_col: str) -> bool:
    """Return whether each partition value spans few scan tasks, as in an ordered log. Expects materialized data."""
    task_partitions_df = df.select(
        F.spark_partition_id().alias("_task"), partition_col
    ).distinct()
    num_files, num_tasks, num_partitions = task_partitions_df.agg(
        F.count("*"), F.count_distinct("_task"), F.count_distinct(partition_col)
    ).first()
    return num_files <= MAX_FILES_PER_PARTITION * max(num_tasks, num_partitions)


def write_folders(
    df: DataFrame,
    path: str,
    partition_col: str,
    sort_by: Sequence[str] = (),
    gathered: bool = False,
    **options: str,
) -> None:
    """Overwrite the entire partitioned table."""
    writer = create_partitioned_writer(df, partition_col, sort_by, gathered, **options)
    writer.option("partitionOverwriteMode", "static").parquet(path, "overwrite")


def overwrite_date_partitions(
    df: DataFrame,
    path: str,
    dates: Collection[str],
    sort_by: Sequence[str] = (),
    gathered: bool = False,
    **options: str,
) -> None:
    """Overwrite the ``date`` partitions present in ``df``, and truncate those in ``dates`` that receive no rows."""
    spark = df.sparkSession
    table_dir = HadoopPath(df.sparkSession, path)
    partition_dirs = [
        table_dir / f"date={day}"
        for day in list_partition_values(spark, path, "date")
        if day in dates
    ]
    file_listings = [partition_dir.names() for partition_dir in partition_dirs]
    writer = create_partitioned_writer(df, "date", sort_by, gathered, **options)
    writer.option("partitionOverwriteMode", "dynamic").parquet(path, "overwrite")
    for partition_dir, previous_files in zip(partition_dirs, file_listings):
        if partition_dir.names() == previous_files:
            create_empty_df(spark, df.schema).drop("date").write.parquet(
                partition_dir.path, "overwrite"
            )


def append_to_partitions(
    df: DataFrame,
    path: str,
    partition_col: str,
    sort_by: Sequence[str] = (),
    gathered: bool = False,
    **options: str,
) -> None:
    """Append ``df`` to a partitioned table.

    Appends normally share one temporary directory, so they would also commit files left there by a killed
    job. A random attempt ID for each append prevents that.
    """
    writer = create_partitioned_writer(df, partition_col, sort_by, gathered, **options)
    writer.option(
        "mapreduce.job.application.attempt.id", 1 + secrets.randbelow(2**30)
    ).parquet(path, "append")
