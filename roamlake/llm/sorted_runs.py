"""An incremental line hash index, stored as the sorted runs of an LSM tree (O'Neil et al., 1996).

Each run is a bucketed, sorted Parquet table, so a batch is shuffled once and merge-joined against the runs without
shuffling them. A run's folder name records its batch range, and the run becomes visible only once fully written. This
makes batch ingestion and compaction idempotent, so both are safe to retry after an interruption.
"""

from __future__ import annotations

import functools
import re
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roamlake.session import get_shuffle_partitions
from roamlake.sources.files import HadoopPath

LINE_HASH_COLUMNS = ["hash_high", "hash_low"]
RUNS_PER_LEVEL = 3
_RUN_NAME_PATTERN = re.compile(r"batches-(\d+)-(\d+)-level-(\d+)-buckets-(\d+)")


class SortedRun(NamedTuple):
    first_batch: int
    last_batch: int
    level: int
    buckets: int

    @property
    def name(self) -> str:
        return "batches-{}-{}-level-{}-buckets-{}".format(*self)

    def supersedes(self, other: SortedRun) -> bool:
        return (
            self.level > other.level
            and self.first_batch <= other.first_batch <= self.last_batch
        )


class LineHashIndex:
    """Maps each line hash seen so far to its owner: the maximum ``doc_id`` in the first batch containing the hash."""

    def __init__(
        self, spark: SparkSession, folder: str, runs_per_level: int = RUNS_PER_LEVEL
    ) -> None:
        if runs_per_level < 2:
            raise ValueError("a level needs room for at least two runs")
        self.spark = spark
        self.folder = HadoopPath(spark, folder)
        self.runs_per_level = runs_per_level

    def runs(self) -> list[SortedRun]:
        """Return the active runs, oldest first. Other folders are superseded or incomplete and can be deleted."""
        all_runs = [
            SortedRun(*map(int, match.groups()))
            for match in map(_RUN_NAME_PATTERN.fullmatch, self.folder.names())
            if match
        ]
        committed = [
            run for run in all_runs if (self.folder / run.name / "_SUCCESS").exists()
        ]
        return sorted(
            run
            for run in committed
            if not any(other.supersedes(run) for other in committed)
        )

    def add(self, batch_id: int, lines: DataFrame) -> None:
        """Insert hashes that are not yet indexed. Batch ids must increase; an already ingested batch is skipped."""
        runs = self.runs()
        if not runs or batch_id > runs[-1].last_batch:
            n_buckets = runs[0].buckets if runs else get_shuffle_partitions(self.spark)
            new_hashes = lines.groupBy(*LINE_HASH_COLUMNS).agg(
                F.max("doc_id").alias("doc_id")
            )
            for run in runs:
                new_hashes = new_hashes.join(
                    self._read(run).hint("merge"), LINE_HASH_COLUMNS, "left_anti"
                )
            self._write(SortedRun(batch_id, batch_id, 0, n_buckets), new_hashes)
        self._compact()

    def repeats(self, lines: DataFrame) -> DataFrame:
        """Return the ``lines`` whose hash is owned by another document. The lines must already have been added."""
        if not (runs := self.runs()):
            return lines
        owner_key = F.struct("doc_id")
        owners = self._union(runs).select(*LINE_HASH_COLUMNS, owner_key.alias("holder"))
        return (
            lines.withColumn("holder", owner_key)
            .join(owners, [*LINE_HASH_COLUMNS, "holder"], "left_anti")
            .drop("holder")
        )

    def _compact(self) -> None:
        """Merge the runs of each full level into a single run at the next level."""
        while True:
            latest_runs = self.runs()[-self.runs_per_level :]
            first, last = latest_runs[0], latest_runs[-1]
            if len(latest_runs) < self.runs_per_level or first.level != last.level:
                return
            self._write(
                SortedRun(
                    first.first_batch, last.last_batch, first.level + 1, first.buckets
                ),
                self._union(latest_runs),
            )

    def _union(self, runs: list[SortedRun]) -> DataFrame:
        return functools.reduce(DataFrame.union, map(self._read, runs))

    # Spark keeps bucketing metadata only in the catalog, so each run is temporarily registered as an external table.

    def _write(self, run: SortedRun, df: DataFrame) -> None:
        table = f"line_run_{uuid.uuid4().hex}"
        writer = (
            df.repartition(run.buckets, *LINE_HASH_COLUMNS)
            .write.bucketBy(run.buckets, *LINE_HASH_COLUMNS)
            .sortBy(*LINE_HASH_COLUMNS)
        )
        writer.saveAsTable(
            table,
            format="parquet",
            mode="overwrite",
            path=(self.folder / run.name).path,
        )
        self.spark.sql(f"DROP TABLE {table}")

    def _read(self, run: SortedRun) -> DataFrame:
        table = f"line_run_{uuid.uuid4().hex}"
        keys = ", ".join(LINE_HASH_COLUMNS)
        self.spark.sql(
            f"CREATE TABLE {table} (hash_high bigint, hash_low bigint, doc_id bigint) USING parquet"
            f" CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {run.buckets} BUCKETS LOCATION :path",
            args={"path": (self.folder / run.name).path},
        )
        df = self.spark.table(table)
        self.spark.sql(f"DROP TABLE {table}")
        return df
