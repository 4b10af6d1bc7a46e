"""Test external data ingestion, log compaction, city history merges and user erasure."""

from __future__ import annotations

import dataclasses
import math
import random
import shutil
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from roamlake.functions.times import DayRange
from roamlake.jobs import erasure, layers, marts
from roamlake.jobs.city_history import CityHistory
from roamlake.jobs.compaction import compact_log
from roamlake.jobs.intake import ingest_city_file, ingest_log
from roamlake.plans.staging import flatten_valid_events
from roamlake.sources.event_log import SchemaError, read_log
from roamlake.sources.tables import CopyOnWriteTable
from tests import awkward_data
from tests.builders import (
    get_parquet_mtimes,
    make_df,
    make_message,
    make_subscription,
    to_sorted_tuples,
    utc,
    write_city_file,
    write_date_partitions,
    write_tables,
)
from tests.compare import parametrize_query, fetch_sql_rows
from tests.stops import stopped_at

MAY_1, MAY_2, MAY_3, MAY_31 = (date(2022, 5, day) for day in (1, 2, 3, 31))


def test_ingests_log_with_string_timestamps_and_no_event_ids(spark, tmp_path):
    duplicates = [make_message(1, 2, "2022-05-01", (math.nan, 0.0))] * 3
    events = [
        make_message(1, 1, "2022-05-01"),
        *duplicates,
        make_message(2, 3, "2022-05-02"),
    ]
    raw_df = read_log(spark, write_date_partitions(tmp_path / "log", events)).drop(
        "event_id"
    )
    lake_dir = str(tmp_path / "lake")

    def write_and_ingest(
        dir_name: str, second_day_ts: str, days: DayRange | None = None
    ) -> list[tuple]:
        message_ts = F.when(F.col("date") == MAY_1, "2022-05-01 12:00:00.5").otherwise(
            second_day_ts
        )
        source_df = raw_df.withColumn(
            "event", F.col("event").withField("message_ts", message_ts)
        )
        source_df.write.parquet(str(tmp_path / dir_name), partitionBy="date")
        ingest_log(spark, str(tmp_path / dir_name), lake_dir, days)
        ingested_df = flatten_valid_events(
            spark.read.parquet(f"{lake_dir}/raw"), "copies"
        )
        return to_sorted_tuples(
            ingested_df, "user_id", "event_ts", "copies", "event_id"
        )

    initial_rows = write_and_ingest("first", "noon")
    expected_ts = utc("2022-05-01 12:00:00.5")
    malformed_df = spark.read.parquet(f"{lake_dir}/raw_faulty")
    assert [row[:3] for row in initial_rows] == [
        (1, expected_ts, 1),
        (2, expected_ts, 3),
    ]
    assert to_sorted_tuples(malformed_df, "event.message_ts", "bad_fields") == [
        ("noon", ["message_ts"])
    ]
    corrected_rows = write_and_ingest(
        "corrected", "2022-05-02 12:00:00", DayRange(MAY_2, MAY_2)
    )
    assert (
        corrected_rows[:2] == initial_rows
        and len({row[-1] for row in corrected_rows}) == 3
    )
    assert (
        spark.read.parquet(f"{lake_dir}/raw_faulty").isEmpty()
        and read_log(spark, f"{lake_dir}/raw").count() == 3
    )

    raw_df.drop("lat").write.parquet(str(tmp_path / "incomplete"))
    with pytest.raises(SchemaError, match="lat is missing"):
        ingest_log(spark, str(tmp_path / "incomplete"), lake_dir)


def test_city_ingest_resolves_columns_by_name_and_preserves_mart_on_invalid_file(
    spark, tmp_path, caplog
):
    log_path = write_date_partitions(
        tmp_path / "log", [make_message(1, 1, "2022-05-10")]
    )
    cities_path = tmp_path / "cities.csv"
    run = marts.MartRun(MAY_31, 30, log_path, str(cities_path), str(tmp_path / "lake"))
    cases = [
        (
            "\N{BYTE ORDER MARK}LNG; city ;note;id;lat\n151,0;Easton;;1;-33,0\n1;Nowhere;;x;1\n",
            None,
            [1, 1, 1],
        ),
        ("id;city;lng;lat\n1;Swapped;-33,0;151,0\n", "yields no valid city", [0, 1, 0]),
        ("id;city;lat;timezone\n1;Half;-33,0;UTC\n", "once: lng", [None] * 3),
        ("", "once: id, city, lat, lng", [None] * 3),
    ]
    for csv_text, expected_error, expected_counts in cases:
        cities_path.write_text(csv_text, encoding="utf-8")
        error, *counts = ingest_city_file(spark, run)
        assert counts == expected_counts and (
            error.endswith(expected_error) if expected_error else error is None
        )
        assert to_sorted_tuples(
            marts.read_mart(spark, run.path("user_mart"), "user_mart"), "act_city"
        ) == [("Easton",)]
    assert "1 cities, 1 rejected rows, 1 cities without a time zone" in caplog.text


def test_compaction_sizes_files_recovers_from_crash_and_skips_compacted_partitions(
    spark, tmp_path
):
    rng = random.Random(8)
    log_path = str(tmp_path)
    target_bytes = 100_000
    events = [
        make_message(event_id, 1, "2022-05-01", message=rng.randbytes(200).hex())
        for event_id in range(1_000)
    ]
    events.append(make_message(1_000, 1, "2022-05-02") | {"event": None})
    for batch_index in range(12):
        write_date_partitions(tmp_path, events[batch_index::12] + events[-50:])
    expected = to_sorted_tuples(read_log(spark, log_path).distinct())
    with stopped_at(CopyOnWriteTable, "_install"):
        compact_log(spark, log_path, target_bytes)
    compact_log(spark, log_path, target_bytes)
    assert to_sorted_tuples(read_log(spark, log_path)) == expected
    file_sizes = [
        Path(file).stat().st_size
        for file in get_parquet_mtimes(tmp_path / "date=2022-05-01")
    ]
    assert (
        1 < len(file_sizes) <= math.ceil(2 * sum(file_sizes) / target_bytes)
        and max(file_sizes) < 2 * target_bytes
    )

    mtimes_before = get_parquet_mtimes(tmp_path / "date=2022-05-01")
    [file] = get_parquet_mtimes(tmp_path / "date=2022-05-02")
    shutil.copy(file, tmp_path / "date=2022-05-02" / "again.parquet")
    assert [compact_log(spark, log_path, target_bytes) for _ in range(2)] == [
        ["2022-05-02"],
        [],
    ]
    assert (
        get_parquet_mtimes(tmp_path / "date=2022-05-01") == mtimes_before
        and to_sorted_tuples(read_log(spark, log_path)) == expected
    )


def test_city_history_merges_each_run_date_once(spark, tmp_path):
    history = CityHistory(spark, str(tmp_path))
    schema = "user_id bigint, act_city string, home_city string"
    rows_by_date = {
        MAY_1: [(1, "A", None), (2, "A", None)],
        MAY_2: [(1, "A", None)],
        MAY_3: [(1, "A", "A"), (2, "A", None)],
    }
    for run_date in (MAY_1, MAY_2, MAY_2, MAY_3, MAY_1):
        history.merge(make_df(spark, schema, rows_by_date[run_date]), run_date)
    assert to_sorted_tuples(history.read()) == [
        (1, MAY_1, MAY_2, "A", None),
        (1, MAY_3, None, "A", "A"),
        (2, MAY_1, MAY_1, "A", None),
        (2, MAY_3, None, "A", None),
    ]
    with pytest.raises(ValueError, match="2022-05-04"):
        history.merge(make_df(spark, schema, []), MAY_31)


def test_erasure_resumes_after_crash_and_removes_all_user_data(spark, tmp_path):
    erased_user_id = 777_001
    lake_dir = str(tmp_path / "lake")
    subscription = make_subscription(4, 2, "2022-05-01", channel=1)
    events = [
        make_message(1, erased_user_id, "2022-05-01"),
        make_message(
            2,
            1,
            "2022-05-01",
            to=erased_user_id,
            filed="2022-05-02",
            message="made-up words for the erased user",
        ),
        make_message(3, 2, "2022-05-03", to=1, message="stays"),
        subscription
        | {"event": subscription["event"] | {"message_from": erased_user_id}},
    ]
    log_path = write_date_partitions(tmp_path / "lake" / "raw", events)
    cities_path = write_city_file(tmp_path / "cities.csv")
    base_run = marts.MartRun(MAY_3, 30, log_path, cities_path, lake_dir)
    layers.load_days(spark, log_path, lake_dir, DayRange())
    for run in (base_run, dataclasses.replace(base_run, depth=1)):
        marts.build_marts(spark, run, ["user_mart"])
    last_day_mtimes = {
        file: mtime
        for file, mtime in get_parquet_mtimes(lake_dir).items()
        if "2022-05-03" in file
    }
    unaffected_mtimes = {
        file: mtime for file, mtime in last_day_mtimes.items() if "depth=30" not in file
    }
    requests = [
        (1, erased_user_id, None),
        (1, erased_user_id, None),
        (2, 2, utc("2022-06-01 00:01")),
        (3, None, None),
    ]
    erasure_args = (
        make_df(spark, erasure.REQUEST_SCHEMA, requests),
        utc("2022-06-01"),
        log_path,
        cities_path,
        lake_dir,
    )
    with stopped_at(erasure, "rebuild_stored_marts"):
        erasure.erase_users(*erasure_args)
    erasure.erase_users(*erasure_args)

    log_rows = to_sorted_tuples(
        read_log(spark, log_path), "event_id", "event.message_to", "event.message"
    )
    assert log_rows == [(2, None, None), (3, 1, "stays")]
    assert to_sorted_tuples(
        layers.detail_layer(spark, lake_dir).read(), "event_id", "message_to"
    ) == [(2, None), (3, 1)]
    assert to_sorted_tuples(
        erasure.completed_requests_ledger(spark, lake_dir).read(), "request_id", "batch"
    ) == [(1, 0)]
    assert (
        len(unaffected_mtimes) == 4
        and unaffected_mtimes.items() <= get_parquet_mtimes(lake_dir).items()
    )
    file_contents = [
        str(pq.ParquetFile(file).read().to_pylist())
        for file in get_parquet_mtimes(lake_dir)
        if "/erasures/" not in file
    ]
    assert not any(
        str(erased_user_id) in text or "made-up" in text for text in file_contents
    )


@parametrize_query("user_erasure", "awkward")
def test_totals_after_erasure_match_rebuild_from_redacted_log(
    result, data_dir, tmp_path
):
    def redact_recipient(row: dict) -> dict:
        has_erased_recipient = (row["event"] or {}).get(
            "message_to"
        ) in awkward_data.ERASED_USER_IDS
        return (
            row | {"event": row["event"] | {"message_to": None}}
            if has_erased_recipient
            else row
        )

    def fetch_control_totals(tables_dir: str) -> dict[tuple, list[int]]:
        sql = """
            SELECT 'log', date, count(*), count(event.message_to) FROM geo_events GROUP BY ALL
            UNION ALL SELECT 'detail', event_ts::DATE, count(*), count(message_to) FROM social_events GROUP BY ALL
            UNION ALL SELECT mart, run_date, row_count, control_total FROM control_totals WHERE run_date = '2022-05-31'
        """
        return {
            (dataset, day): counts
            for dataset, day, *counts in fetch_sql_rows(sql, tables_dir)
        }

    def is_retained(row: dict) -> bool:
        return awkward_data.ERASED_USER_IDS.isdisjoint(
            map((row["event"] or {}).get, ["user", "message_from"])
        )

    retained_rows = filter(is_retained, awkward_data.events())
    before = fetch_control_totals(data_dir)
    after = fetch_control_totals(
        write_tables(
            tmp_path, map(redact_recipient, retained_rows), awkward_data.CITIES
        )
    )
    expected = sorted(
        (*key, counts[0], *after.get(key, (0, 0))) for key, counts in before.items()
    )
    assert [
        row for row in to_sorted_tuples(result) if row[1] != date(2022, 6, 30)
    ] == expected and before != after
