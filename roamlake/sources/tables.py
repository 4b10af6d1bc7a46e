"""Copy-on-write Parquet tables that jobs update in place.

Tables assume a single writer at a time. They are plain partitioned Parquet, so readers do not need this module.
"""

from __future__ import annotations

import itertools
import json
import math
from collections import Counter
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roamlake.operators.changes import DELETE
from roamlake.sources.files import HadoopPath
from roamlake.sources.folders import (
    append_to_partitions,
    list_partition_values,
    create_partitioned_writer,
    create_empty_df,
    read_partitions,
    collect_partition_values,
    write_folders,
)

BUCKETS = 8
MANY_FILES = 64
SMALL_FILE_BYTES = 4 * 2**20


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, key columns and partition column (``folder``).

    If the partition column is not part of the data, ``derive`` computes it from the key and it is hidden on read.
    With ``keeps_replaced``, replaced partitions are retained and each change is written only once. ``options`` are
    the Parquet writer options used for changes.
    """

    schema: str
    keys: Sequence[str]
    folder: str
    derive: Callable[[], Column] | None = None
    keeps_replaced: bool = False
    options: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def bucketed(
        cls, schema: str, keys: Sequence[str], buckets: int = BUCKETS
    ) -> TableSpec:
        """Create a spec partitioned by a hash of the first key. A bucket can have any number of files and write tasks."""
        return cls(
            f"{schema}, bucket int",
            keys,
            "bucket",
            lambda: F.pmod(F.hash(keys[0]), F.lit(buckets)),
            True,
        )


class CopyOnWriteTable:
    """A keyed table in which a change rewrites only the affected partitions.

    Partitions are swapped one at a time, so a failure mid-commit could lose rows. To prevent this, the new data
    is first staged in full under ``_pending``, which lets the next writer complete an interrupted commit.
    A change with a ``label`` (an idempotency key) is applied exactly once, however often it is submitted.

    If the spec sets ``keeps_replaced``, a commit only renames directories: old partitions move to ``_replaced``
    until a storage lifecycle policy expires them. Otherwise Spark overwrites them from ``_pending``, which costs a
    second write but retains no old data. That suits small, frequently updated tables and hard deletes.

    DataFrames passed to the write methods are evaluated more than once and should be materialized.
    """

    def __init__(self, spark: SparkSession, path: str, layout: TableSpec) -> None:
        self.spark = spark
        self.path = path
        self.layout = layout
        self._stored_columns = StructType.fromDDL(layout.schema).names
        self.columns = [
            name
            for name in self._stored_columns
            if not (layout.derive and name == layout.folder)
        ]
        self._pending = HadoopPath(spark, f"{path}/_pending")
        self._applied = HadoopPath(spark, f"{path}/_applied")
        self._replaced = HadoopPath(spark, f"{path}/_replaced")

    def exists(self) -> bool:
        return bool(list_partition_values(self.spark, self.path, self.layout.folder))

    def read(self, folders: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions (all by default). Return an empty DataFrame if the table does not exist yet."""
        existing_partitions = list_partition_values(
            self.spark, self.path, self.layout.folder
        )
        selected_partitions = [
            value
            for value in existing_partitions
            if folders is None or value in folders
        ]
        return read_partitions(
            self.spark,
            self.path,
            self.layout.schema,
            self.layout.folder,
            selected_partitions,
        ).select(self.columns)

    def read_for_update(self, folders: Collection[str] | None = None) -> DataFrame:
        """Recover any interrupted commits, then read the given partitions."""
        self.recover()
        return self.read(folders)

    def folders_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values for the rows in ``df``."""
        return collect_partition_values(self._with_folder(df), self.layout.folder)

    def replace(self, df: DataFrame, label: str | None = None) -> None:
        """Overwrite the entire table with ``df``."""
        write_folders(
            self._as_stored(df), self.path, self.layout.folder, self.layout.keys
        )
        self._note_applied(label)

    def append_missing(
        self,
        df: DataFrame,
        folders: Collection[str],
        among: Column | None = None,
        gathered: Column | None = None,
    ) -> None:
        """Append rows whose keys are not yet in the table. ``df`` must be unique by key and fall within ``folders``.

        ``among`` is a predicate that all input rows satisfy; it narrows the scan of existing rows. Existing files
        are rewritten only to compact a partition with many small files. ``gathered`` is a non-null flag for rows
        already clustered by partition; if all the partitions are new, only the remaining rows are shuffled.
        """
        existing_df = self.read_for_update(folders)
        partition_col = self.layout.folder
        keys = list(self.layout.keys)
        if is_clustered := gathered is not None and not existing_df.inputFiles():
            new_df = df.filter(gathered).union(
                df.filter(~gathered).hint("rebalance", partition_col)
            )
        else:
            new_df = df.join(
                existing_df if among is None else existing_df.filter(among),
                keys,
                "left_anti",
            )
        append_to_partitions(
            self._as_stored(new_df),
            self.path,
            partition_col,
            keys,
            is_clustered,
            **self.layout.options,
        )
        if fragmented_partitions := self._fragmented_folders(existing_df):
            self.rewrite(fragmented_partitions, self.read(fragmented_partitions))

    def upsert(
        self,
        df: DataFrame,
        replacing: DataFrame | None = None,
        label: str | None = None,
    ) -> None:
        """Upsert ``df``, removing the existing rows that match ``replacing`` (by default, the keys of ``df``).

        ``replacing`` must have enough of the table's columns to determine the partition, and cover every row of ``df``.
        """
        delete_keys_df = (
            df.select(*self.layout.keys) if replacing is None else replacing
        )
        partitions = self.folders_of(delete_keys_df)
        unchanged_df = self.read_for_update(partitions).join(
            delete_keys_df, delete_keys_df.columns, "left_anti"
        )
        self.rewrite(
            partitions, unchanged_df.unionByName(df.select(self.columns)), label
        )

    def apply(self, changes_df: DataFrame, label: str | None = None) -> None:
        """Merge the inserts, updates and deletes produced by ``operators.changes.diff`` into the table."""
        self.upsert(
            changes_df.filter(F.col("change") != DELETE),
            changes_df.select(*self.layout.keys),
            label,
        )

    def add(self, deltas_df: DataFrame, label: str) -> None:
        """Add deltas to a table that has only key and count columns, dropping rows whose counts are all zero."""
        count_cols = [name for name in self.columns if name not in self.layout.keys]
        partitions = self.folders_of(deltas_df)
        totals_df = (
            self.read_for_update(partitions)
            .unionByName(deltas_df)
            .groupBy(*self.layout.keys)
            .agg(*[F.sum(name).alias(name) for name in count_cols])
            .filter(" OR ".join(f"{name} != 0" for name in count_cols))
        )
        self.rewrite(partitions, totals_df, label)

    def is_applied(self, label: str) -> bool:
        self.recover()
        return (self._applied / label).exists()

    def rewrite(
        self,
        folders: Sequence[str],
        df: DataFrame,
        label: str | None = None,
        file_bytes: int | None = None,
        gathered: bool = False,
    ) -> None:
        """Overwrite the partitions in ``folders`` with ``df``, which may be derived from the table itself.

        ``file_bytes`` sets an approximate target file size; the file count is estimated from the staged data.
        Set ``gathered`` to skip the rebalance when ``df`` is already clustered by partition.
        """
        if label and self.is_applied(label):
            return
        if not folders:
            return self._note_applied(label)
        change = self._pending.new_folder("change")
        writer = create_partitioned_writer(
            self._as_stored(df), self.layout.folder, self.layout.keys, gathered
        )
        writer.options(**self.layout.options).parquet(f"{change.path}/rows")
        plan = {
            "folders": list(folders),
            "label": label,
            "file_bytes": file_bytes,
            "filled": self._staged(change),
        }
        plan_file = change.new_text_file("plan.json", json.dumps(plan))
        self._install(change)
        plan_file.remove()
        change.remove()

    def recover(self) -> None:
        """Complete any commits that a previous writer left unfinished."""
        for change_id in self._pending.names():
            change = self._pending / change_id
            if (change / "plan.json").exists() and not (
                self._applied / change_id
            ).exists():
                self._install(change)
                (self._applied / change_id).touch()

    def leftovers(self) -> list[CopyOnWriteTable]:
        """Return the replaced partitions and the data staged by interrupted writers as separate tables."""
        self.recover()
        paths = [
            f"{self._replaced.path}/{change_id}" for change_id in self._replaced.names()
        ]
        paths += [
            f"{self._pending.path}/{change_id}/rows"
            for change_id in self._pending.names()
        ]
        return [CopyOnWriteTable(self.spark, path, self.layout) for path in paths]

    def _fragmented_folders(self, existing_df: DataFrame) -> list[str]:
        file_counts = Counter(file.split("/")[-2] for file in existing_df.inputFiles())
        table_dir = HadoopPath(self.spark, self.path)
        return [
            dir_name.partition("=")[2]
            for dir_name, num_files in file_counts.items()
            if num_files >= MANY_FILES
            and (table_dir / dir_name).size_bytes() < num_files * SMALL_FILE_BYTES
        ]

    def _install(self, change: HadoopPath) -> None:
        plan = json.loads((change / "plan.json").read_text())
        if self.layout.keeps_replaced and not plan["file_bytes"]:
            self._rename_in(change, plan["folders"], plan["filled"])
        else:
            self._overwrite_from(
                change, plan["folders"], plan["filled"], plan["file_bytes"]
            )
        self._note_applied(plan["label"])

    def _rename_in(
        self, change: HadoopPath, folders: list[str], filled: list[str]
    ) -> None:
        """Commit by renaming. Partitions in ``filled`` that are no longer staged were swapped by an earlier attempt."""
        table_dir = HadoopPath(self.spark, self.path)
        archive_dir = self._replaced / change.path.rpartition("/")[2]
        staged_partitions = self._staged(change)
        for value in sorted(set(folders).difference(filled).union(staged_partitions)):
            dir_name = f"{self.layout.folder}={value}"
            if (partition_dir := table_dir / dir_name).exists():
                partition_dir.move_to(archive_dir / dir_name)
            if value in staged_partitions:
                (change / f"rows/{dir_name}").move_to(partition_dir)

    def _overwrite_from(
        self,
        change: HadoopPath,
        folders: list[str],
        filled: list[str],
        file_bytes: int | None,
    ) -> None:
        schema = self.layout.schema
        partition_col = self.layout.folder
        staging_dir = change / "rows"
        df = read_partitions(
            self.spark, staging_dir.path, schema, partition_col, filled
        )
        if file_bytes and filled:
            file_counts = [
                math.ceil(
                    (staging_dir / f"{partition_col}={value}").size_bytes() / file_bytes
                )
                for value in filled
            ]
            partition_index = (
                F.array_position(
                    F.lit(filled), F.col(partition_col).cast("string")
                ).cast("int")
                - 1
            )
            offset, num_files = (
                F.get(F.lit(values), partition_index)
                for values in ([0, *itertools.accumulate(file_counts)], file_counts)
            )
            df = df.repartitionById(
                sum(file_counts), offset + F.pmod(F.hash(*self.layout.keys), num_files)
            )
        writer = create_partitioned_writer(
            df, partition_col, self.layout.keys, gathered=True, **self.layout.options
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self.path, "overwrite"
        )
        existing_partitions = list_partition_values(
            self.spark, self.path, partition_col
        )
        for stale_partition in (
            set(folders).intersection(existing_partitions).difference(filled)
        ):
            create_empty_df(self.spark, schema).drop(partition_col).write.parquet(
                f"{self.path}/{partition_col}={stale_partition}", "overwrite"
            )

    def _staged(self, change: HadoopPath) -> list[str]:
        return list_partition_values(
            self.spark, f"{change.path}/rows", self.layout.folder
        )

    def _note_applied(self, label: str | None) -> None:
        if label:
            (self._applied / label).touch()

    def _with_folder(self, df: DataFrame) -> DataFrame:
        return (
            df.withColumn(self.layout.folder, self.layout.derive())
            if self.layout.derive
            else df
        )

    def _as_stored(self, df: DataFrame) -> DataFrame:
        return self._with_folder(df).select(self._stored_columns)
