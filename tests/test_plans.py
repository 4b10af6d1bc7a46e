"""Test that physical plans have the properties needed to scale to large inputs."""

from __future__ import annotations

import re
import shutil
from datetime import date

import pytest

from roamlake.functions.times import DayRange
from roamlake.jobs.dimensions import write_zoned_events
from roamlake.operators.graph import MIN_EDGES_PER_TASK, messaging
from roamlake.queries.catalog import QUERIES
from roamlake.queries.snapshot import Snapshot
from roamlake.scratch import materialize
from roamlake.sources.event_log import read_log
from tests.builders import make_message, write_date_partitions
from tests.compare import assert_same_table, run_reference_query


@pytest.fixture
def plan_of(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})

    def get_physical_plan(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan


@pytest.fixture(scope="module")
def snapshot(spark, folders) -> Snapshot:
    return Snapshot(spark, folders["awkward"])


@pytest.mark.parametrize(
    "name",
    [
        "visits",
        "user_sessions",
        "events_position_fill",
        "zone_week_counts",
        "friend_top_suggestions",
    ],
)
def test_plan_avoids_cross_joins_single_partitions_python_udfs_and_message_bodies(
    spark, snapshot, plan_of, no_broadcasts, name
):
    plan = plan_of(QUERIES[name](spark, snapshot.folder))
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition|Python|message:string", plan
    )


@pytest.mark.parametrize(
    "name", ["visits", "user_sessions", "impossible_travel", "message_flows"]
)
def test_shuffles_never_partition_by_user_id_alone(spark, snapshot, plan_of, name):
    shuffle_keys = re.findall(
        r"hashpartitioning\((.*?), \d+\)",
        plan_of(QUERIES[name](spark, snapshot.folder)),
    )
    assert shuffle_keys and not any(
        re.fullmatch(r"user_id#\w+", keys) for keys in shuffle_keys
    )


def test_zone_assignment_needs_no_join_or_shuffle_and_is_computed_once(
    snapshot, plan_of
):
    plan = plan_of(snapshot.zones.assign(snapshot.rows).filter("zone_id = 1"))
    assert "Exchange" not in plan and "Join" not in plan
    assert plan.count("array_position") == 1


def test_queries_ignore_stale_zoned_events_table(spark, snapshot, tmp_path):
    tables_dir = str(shutil.copytree(snapshot.folder, tmp_path / "tables"))
    write_zoned_events(
        spark,
        write_date_partitions(tmp_path / "older", [make_message(1, 1, "2022-05-01")]),
        snapshot.zones,
        tables_dir,
    )
    for name in ("visits", "activity_hotspots", "user_sessions"):
        assert_same_table(
            QUERIES[name](spark, tables_dir), run_reference_query(name, tables_dir)
        )


def test_graph_iterations_do_not_reshuffle_edges(spark, plan_of, no_broadcasts):
    edges = materialize(
        spark.range(3 * MIN_EDGES_PER_TASK).selectExpr("id % 1000 AS src", "id AS dst")
    )
    with messaging(edges) as send_messages:
        node_values = spark.range(1_000).selectExpr("id AS node", "-id AS value")
        assert send_messages(node_values).count() == edges.count()
        assert plan_of(send_messages(node_values)).count("ENSURE_REQUIREMENTS") == 1


def test_type_and_date_filters_are_pushed_down(snapshot, plan_of):
    recent_events = snapshot.events.filter(
        DayRange.lookback(date(2022, 5, 31), 30).covers()
    )
    [pushed_filters] = re.findall(
        r"PushedFilters: (.*), ReadSchema",
        plan_of(recent_events.filter("event_type = 'reaction'")),
    )
    assert (
        "EqualTo(event_type,reaction)" in pushed_filters
        and "GreaterThanOrEqual(date,2022-05-02)" in pushed_filters
    )


def test_read_log_lists_only_partitions_in_date_range(spark, tmp_path):
    source = write_date_partitions(
        tmp_path, [make_message(day, 1, f"2022-05-0{day}") for day in (1, 2, 4, 5)]
    )
    files = read_log(spark, source, DayRange.lookback(date(2022, 5, 4), 3)).inputFiles()
    assert sorted(file.split("/")[-2] for file in files) == [
        "date=2022-05-02",
        "date=2022-05-04",
    ]
