"""Incremental tables in which each batch writes only its changes, to its own partition.

A batch reads the output of earlier batches and overwrites its own partition, so retrying it after a failure
is idempotent.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roamlake.operators.ranking import last_per_group
from roamlake.scratch import materialize
from roamlake.sources.files import HadoopPath
from roamlake.sources.folders import list_partition_values, read_partitions
from roamlake.sources.pruning import (
    SMALL_PAGE_OPTIONS,
    compute_pruning_boxes,
    build_pruning_predicate,
    hash_slot,
)
from roamlake.sources.tables import TableSpec, CopyOnWriteTable

COMPLETE_MARKER = "_COMPLETE"
BATCHES_PER_COMPACTION = 32


class AppendOnlyTable:
    """An append-only table with one ``batch=<id>`` partition per batch."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, sort_by: Sequence[str] = ()
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self._sort_by = sort_by
        self.columns = StructType.fromDDL(schema).names

    def batches(self, before: int | None = None) -> list[int]:
        """Return the batch IDs in ascending order, excluding the last batch if it is incomplete."""
        batch_ids = sorted(
            map(int, list_partition_values(self.spark, self.path, "batch"))
        )
        if batch_ids and not (self._folder(batch_ids[-1]) / COMPLETE_MARKER).exists():
            batch_ids.pop()
        return [
            batch_id for batch_id in batch_ids if before is None or batch_id < before
        ]

    def read(self, batches: Iterable[int] | None = None) -> DataFrame:
        """Read the given batches (all by default), including the ``batch`` column."""
        partition_values = map(str, self.batches() if batches is None else batches)
        return read_partitions(
            self.spark,
            self.path,
            f"{self.schema}, batch bigint",
            "batch",
            partition_values,
        )

    def record(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write a batch and return a DataFrame backed by the written files."""
        batch_dir = self._folder(batch_id)
        df = df.select(self.columns)
        df = df.sortWithinPartitions(*self._sort_by) if self._sort_by else df
        df.write.options(**SMALL_PAGE_OPTIONS).parquet(batch_dir.path, "overwrite")
        (batch_dir / COMPLETE_MARKER).touch()
        return self.spark.read.schema(self.schema).parquet(batch_dir.path)

    def _folder(self, batch_id: int) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.path}/batch={batch_id}")


class MergeOnReadTable:
    """A large keyed table optimised for frequent upserts and deletes.

    The users in a batch are spread across all of the table's files, so in-place updates would rewrite the whole
    table every time. Instead, batches write only their changed rows, which are merged with a base table on read.
    The changes are compacted into the base every ``BATCHES_PER_COMPACTION`` batches. Both are clustered for
    ``pruning`` on the first key column, which must be an integer, so key lookups avoid a full scan.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ) -> None:
        self.path = path
        self.columns = StructType.fromDDL(schema).names
        self._keys = ["slot", *keys]
        base_spec = replace(
            TableSpec.bucketed(f"{schema}, slot int", self._keys),
            options=SMALL_PAGE_OPTIONS,
        )
        self._base = CopyOnWriteTable(spark, f"{path}/base", base_spec)
        self._changes = AppendOnlyTable(
            spark, f"{path}/changes", f"{schema}, slot int, removed boolean", ["slot"]
        )
        self._compactions = HadoopPath(spark, f"{path}/_compactions")

    def read(
        self, before: int | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Read the current snapshot or, for the writer, the snapshot preceding batch ``before``.

        ``among`` limits the read to matching rows. It is a materialized DataFrame containing the first key column
        and optionally others.
        """
        batch_ids = self._unmerged(before)
        base_df = self._base.read() if before is None else self._base.read_for_update()
        changes_df = self._changes.read(batch_ids)
        if among is not None and (batch_ids or self._base.exists()):
            pruning_predicate = build_pruning_predicate(
                compute_pruning_boxes(among, self._keys[1]), by_day=False
            )
            base_df, changes_df = (
                df.filter(pruning_predicate).join(among, among.columns, "left_semi")
                for df in (base_df, changes_df)
            )
        latest_df = (
            last_per_group(changes_df, self._keys, ["batch"])
            if len(batch_ids) > 1
            else changes_df
        )
        unchanged_df = base_df.join(changes_df, self._keys, "left_anti")
        return (
            latest_df.filter(~F.col("removed"))
            .select(self.columns)
            .union(unchanged_df.select(self.columns))
        )

    def last_batch(self) -> int | None:
        return max(self._changes.batches(), default=None)

    def upsert(
        self, batch_id: int, df: DataFrame, removed: Column | bool = False
    ) -> DataFrame:
        """Upsert ``df`` by key, deleting the keys for which ``removed`` is true.

        Returns the written rows. DataFrames previously read from this table must not be used after this call.
        """
        slot = hash_slot(self._keys[1])
        written_df = self._changes.record(
            batch_id, df.withColumns({"removed": F.lit(removed), "slot": slot})
        )
        compactable_batches = self._unmerged(before=batch_id)
        if len(compactable_batches) >= BATCHES_PER_COMPACTION:
            latest_df = materialize(
                last_per_group(
                    self._changes.read(compactable_batches), self._keys, ["batch"]
                )
            )
            self._base.upsert(
                latest_df.filter(~F.col("removed")),
                replacing=latest_df.select(self._keys),
            )
            (self._compactions / str(compactable_batches[-1])).touch()
        return written_df.select(self.columns)

    def _unmerged(self, before: int | None) -> list[int]:
        last_compacted = max(map(int, self._compactions.names()), default=None)
        return [
            batch_id
            for batch_id in self._changes.batches(before)
            if last_compacted is None or batch_id > last_compacted
        ]
