"""Test crash recovery and write scope for tables, leases and scratch storage."""

from __future__ import annotations

import os
import time
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

from roamlake.jobs.lock import TargetBusyError, exclusive_run
from roamlake.operators.changes import diff
from roamlake.scratch import materialize, scratch_scope, get_checkpoint_dir
from roamlake.sources import ledgers, tables
from roamlake.sources.files import HadoopPath
from roamlake.sources.ledgers import MergeOnReadTable
from roamlake.sources.tables import TableSpec, CopyOnWriteTable
from tests.builders import get_parquet_mtimes, make_df, to_sorted_tuples
from tests.metering import metered
from tests.stops import stopped_at

SCHEMA = "part int, key int, count bigint"
KEYS = ["part", "key"]


@pytest.fixture(params=[False, True], ids=["overwriting", "renaming"])
def table(spark, tmp_path, request) -> CopyOnWriteTable:
    seeded_table = CopyOnWriteTable(
        spark,
        str(tmp_path),
        TableSpec(SCHEMA, KEYS, "part", keeps_replaced=request.param),
    )
    seeded_table.replace(
        make_df(spark, SCHEMA, [(1, 1, 10), (1, 2, 20), (2, 3, 30), (3, 4, 40)])
    )
    return seeded_table


def test_apply_rewrites_only_changed_partitions(spark, table, tmp_path):
    expected = [(1, 1, None), (1, 2, 20), (3, 4, 40), (4, 5, 50)]
    mtimes_before = get_parquet_mtimes(tmp_path / "part=3")
    table.apply(materialize(diff(table.read(), make_df(spark, SCHEMA, expected), KEYS)))
    assert to_sorted_tuples(spark.read.parquet(table.path), *table.columns) == expected
    assert get_parquet_mtimes(tmp_path / "part=3") == mtimes_before


def test_append_compacts_small_files_in_partition(spark, table, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "MANY_FILES", 2)
    file_counts = []
    for key in (5, 6):
        table.append_missing(make_df(spark, SCHEMA, [(3, 4, 0), (3, key, key)]), ["3"])
        file_counts.append(len(get_parquet_mtimes(tmp_path / "part=3")))
    assert file_counts == [2, 1]
    assert to_sorted_tuples(table.read(["3"])) == [(3, 4, 40), (3, 5, 5), (3, 6, 6)]


@pytest.mark.parametrize(
    "after_it", [False, True], ids=["before the swap", "after the swap"]
)
def test_add_is_idempotent_after_crash(spark, table, after_it):
    deltas_df = make_df(spark, SCHEMA, [(1, 1, 5), (2, 3, -30)])
    with stopped_at(CopyOnWriteTable, "_install", after_it=after_it):
        table.add(deltas_df, "first")
    table.add(deltas_df, "first")
    table.add(deltas_df.filter("part = 1"), "second")
    assert to_sorted_tuples(table.read()) == [(1, 1, 20), (1, 2, 20), (3, 4, 40)]


@pytest.mark.parametrize("table", [True], indirect=True)
@pytest.mark.parametrize("move", [1, 2, 3])
def test_rename_swap_resumes_after_crash_without_rewriting(
    spark, table, tmp_path_factory, move
):
    deltas_df = make_df(spark, SCHEMA, [(1, 1, 5), (2, 3, -30), (4, 5, 50)])
    with metered(spark, tmp_path_factory.mktemp("work") / "log") as metrics:
        with stopped_at(HadoopPath, "move_to", call=move, after_it=True):
            table.add(deltas_df, "first")
        table.add(deltas_df, "first")
    assert (
        to_sorted_tuples(table.read())
        == [(1, 1, 15), (1, 2, 20), (3, 4, 40), (4, 5, 50)]
        and metrics.rows_written == 3
    )


def test_merge_on_read_table_is_consistent_across_retries_and_compactions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(ledgers, "BATCHES_PER_COMPACTION", 2)
    mor_table, expected = (
        MergeOnReadTable(spark, str(tmp_path), "key int, value int", ["key"]),
        {},
    )
    for batch_id, changes in enumerate(
        [{1: 1, 2: 2}, {2: None, 3: 3}, {1: None, 2: 4}, {3: 5}, {1: 6, 4: None}]
    ):
        changes_df = make_df(spark, "key int, value int", changes.items())
        with stopped_at(HadoopPath, "touch", call=2 if batch_id in (2, 4) else 1):
            mor_table.upsert(batch_id, changes_df, removed=F.col("value").isNull())
        assert dict(to_sorted_tuples(mor_table.read(before=batch_id))) == expected
        mor_table.upsert(batch_id, changes_df, removed=F.col("value").isNull())
        expected = {
            key: value
            for key, value in (expected | changes).items()
            if value is not None
        }
        assert to_sorted_tuples(mor_table.read()) == sorted(expected.items())
    assert {
        Path(file).parent.name
        for file in mor_table.read().inputFiles()
        if "/changes/" in file
    } == {"batch=4"}


def test_lease_is_renewed_while_run_is_active(spark, tmp_path):
    with exclusive_run(spark, str(tmp_path), lease_seconds=3):
        time.sleep(4)
        with pytest.raises(TargetBusyError), exclusive_run(
            spark, str(tmp_path), lease_seconds=3
        ):
            pass
    with exclusive_run(spark, str(tmp_path)):
        pass


def test_stale_lease_expires(spark, tmp_path):
    lease_file = tmp_path / "_leases" / "1"
    lease_file.parent.mkdir()
    lease_file.touch()
    os.utime(lease_file, (0, time.time() - 3_600))
    with exclusive_run(spark, str(tmp_path)):
        assert lease_file.exists()


def test_materialize_uses_checkpoint_dir_and_cleans_up_on_scope_exit(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    with scratch_scope(spark):
        file = Path(materialize(spark.range(3)).inputFiles()[0].removeprefix("file://"))
        assert file.exists() and file.is_relative_to(checkpoint_dir)
    assert Path(checkpoint_dir).exists() and not file.exists()


def test_checkpoint_dir_is_required_on_cluster():
    mock_spark = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(mock_spark)
