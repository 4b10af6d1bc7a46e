"""Tests for ingestion and correction jobs: stored output, untouched partitions and failure recovery."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from roamlake.functions.times import DayRange
from roamlake.jobs import corrections, dimensions, intake, layers, summaries
from roamlake.jobs.history import IncrementalUserMart
from roamlake.jobs.repair import RepairedZoneMart
from roamlake.plans.corrections import apply_updates, get_latest_updates
from roamlake.plans.friends import SUGGESTION_SCHEMA
from roamlake.plans.sketches import estimate_audiences
from roamlake.plans.staging import flatten_valid_events
from roamlake.plans.zone_mart import zone_mart
from roamlake.sources.event_log import SchemaError, read_log, read_updates
from roamlake.sources.ledgers import MergeOnReadTable
from roamlake.sources.tables import CopyOnWriteTable
from tests.builders import (
    CITIES,
    MIDWAY,
    WESTON,
    get_parquet_mtimes,
    make_df,
    make_message,
    to_sorted_tuples,
    update,
    utc,
    write_city_file,
    write_date_partitions,
    write_rows,
)
from tests.stops import stopped_at

MAY_1, MAY_2, MAY_3 = (DayRange.parse(f"2022-05-0{day}") for day in (1, 2, 3))
EVENTS = [
    make_message(1, 1, "2022-05-01"),
    *[make_message(2, 2, "2022-05-02", WESTON)] * 2,
    make_message(3, 3, "2022-05-01", MIDWAY, filed="2022-05-03"),
    *[make_message(4, None, "2022-05-03", (999.0, 0.0))] * 3,
]


@pytest.fixture
def source(tmp_path) -> str:
    return write_date_partitions(tmp_path / "log", EVENTS)


@pytest.fixture
def lake(tmp_path) -> str:
    return str(tmp_path / "lake")


@pytest.fixture(scope="module")
def zones(spark, tmp_path_factory):
    return dimensions.load_zones(
        spark, write_city_file(tmp_path_factory.mktemp("cities") / "cities.csv")
    )


def test_read_log_rejects_schema_mismatch(spark, source, lake):
    mismatched_df = read_log(spark, source).withColumns(
        {"event": F.col("event").dropFields("user"), "lat": F.lit("1,5")}
    )
    mismatched_df.write.parquet(lake)
    with pytest.raises(
        SchemaError, match="event.user is missing; lat is string, not double"
    ):
        read_log(spark, lake)


def test_timestamp_ntz_is_read_as_utc(spark, source, lake):
    event = F.col("event").withField(
        "message_ts", F.expr("timestamp_ntz '2022-05-01 12:00:00'")
    )
    read_log(spark, source, MAY_1).withColumn("event", event).write.parquet(lake)
    assert to_sorted_tuples(
        flatten_valid_events(read_log(spark, lake)), "event_ts"
    ) == [(utc("2022-05-01 12:00"),)]


def test_generated_event_ids_are_deterministic(spark, source, lake):
    read_log(spark, source).drop("event_id").write.parquet(
        f"{lake}/unnumbered", partitionBy="date"
    )
    id_mappings = []
    for days in (None, MAY_3):
        intake.ingest_log(spark, f"{lake}/unnumbered", lake, days)
        id_mappings.append(
            dict(
                to_sorted_tuples(
                    read_log(spark, f"{lake}/raw"), "event_id", "event.message_from"
                )
            )
        )
    assert id_mappings[0] == id_mappings[1]
    assert len(id_mappings[0]) == 4 and set(id_mappings[0].values()) == {1, 2, 3, None}


def test_staging_and_quarantine_split_the_log_idempotently(spark, source, lake):
    for days in (MAY_3, None):
        staged_df = layers.stage_log(spark, source, lake)
        quarantined_df = layers.quarantine_log(spark, source, lake, days)
    assert to_sorted_tuples(staged_df, "event_id") == [(1,), (2,), (3,)]
    assert to_sorted_tuples(quarantined_df, "event_id", "lat", "copies", "reasons") == [
        (4, 999.0, 3, ["bad_position", "no_user"])
    ]
    assert get_parquet_mtimes(f"{lake}/faulty/date=2022-05-03")


def test_rerun_clears_quarantine_partition_after_source_is_corrected(
    spark, tmp_path, source, lake
):
    assert layers.quarantine_log(spark, source, lake).count() == 1
    corrected_source = write_date_partitions(tmp_path / "corrected", EVENTS[:4])
    layers.quarantine_log(spark, corrected_source, lake, MAY_2)
    assert spark.read.parquet(f"{lake}/faulty").count() == 1
    assert layers.quarantine_log(spark, corrected_source, lake).isEmpty()


def test_late_events_are_appended_once_to_their_event_day_partition(
    spark, source, lake
):
    layers.load_days(spark, source, lake, DayRange(last=MAY_2.last))
    mtimes_before = get_parquet_mtimes(f"{lake}/detail")
    with stopped_at(CopyOnWriteTable, "append_missing"):
        layers.load_days(spark, source, lake, MAY_3)
    for _ in range(2):
        layers.load_days(spark, source, lake, MAY_3)
    stored_rows = to_sorted_tuples(
        layers.detail_layer(spark, lake).read(), "event_id", "event_day"
    )
    assert stored_rows == [(1, MAY_1.first), (2, MAY_2.first), (3, MAY_1.first)]
    [(added_file, _)] = (
        get_parquet_mtimes(f"{lake}/detail").items() ^ mtimes_before.items()
    )
    assert "event_day=2022-05-01" in added_file


def test_text_events_are_parsed_and_quarantine_preserves_raw_values(
    spark, tmp_path, lake
):
    payload = {"message_from": " 007 ", "message_ts": "2022-05-01T00:00:00Z"}
    rows = [
        make_message(event_id, 7, "2022-05-01")
        | {"event": payload, "lat": lat, "lon": "151"}
        for event_id, lat in ((1, "-33,0"), (2, " north "))
    ]
    layers.load_text_events(
        spark, write_rows(tmp_path / "text.parquet", "text_events", rows), lake
    )
    assert to_sorted_tuples(
        flatten_valid_events(read_log(spark, f"{lake}/text_events")),
        "event_id",
        "user_id",
        "lat",
    ) == [(1, 7, -33.0)]
    quarantined_df = spark.read.parquet(f"{lake}/text_faulty")
    assert to_sorted_tuples(
        quarantined_df, "event_id", "message_from", "lat", "bad_fields"
    ) == [(2, " 007 ", " north ", ["lat"])]


def test_invalid_cities_and_places_are_quarantined(spark, tmp_path, lake):
    city_file = write_city_file(
        tmp_path / "cities.csv", [*CITIES, ("4", "Nowhere", "n/a", "1", "")]
    )
    load_result = dimensions.load_cities(spark, city_file, lake)
    assert (load_result.table.count(), load_result.rejected) == (3, 1)

    places_file = write_rows(
        tmp_path / "lines.parquet",
        "place_lines",
        enumerate(["1;Pier;1,5;2;", "1;Dock;3;4;", "2;Hut"]),
    )
    assert to_sorted_tuples(dimensions.load_places(spark, places_file, lake).table) == [
        (1, "Pier", 1.5, 2.0, None)
    ]
    assert to_sorted_tuples(spark.read.parquet(f"{lake}/places_rejected")) == [
        (2, "2;Hut")
    ]


def test_rezoning_updates_both_tables_and_is_idempotent(
    spark, tmp_path, source, lake, zones
):
    dimensions.load_cities(spark, write_city_file(tmp_path / "old.csv"), lake)
    dimensions.write_zoned_events(spark, source, zones, lake)
    revised_cities = [
        CITIES[0],
        ("2", "Port Weston", *CITIES[1][2:]),
        ("9", "New Way", *CITIES[2][2:]),
    ]
    revised_file = write_city_file(tmp_path / "new.csv", revised_cities)
    unaffected_mtimes = get_parquet_mtimes(f"{lake}/zoned/date=2022-05-01")

    assert to_sorted_tuples(dimensions.rezone(spark, revised_file, lake)) == [
        (3, 3, 9, "New Way", 0.0)
    ]
    expected_names = [(1, "Easton"), (2, "Port Weston"), (9, "New Way")]
    assert (
        to_sorted_tuples(
            dimensions.city_table(spark, lake).read(), "city_id", "city_name"
        )
        == expected_names
    )
    assert (
        to_sorted_tuples(
            dimensions.zoned_table(spark, lake).read(), "zone_id", "zone_name"
        )
        == expected_names
    )
    mtimes = get_parquet_mtimes(lake)
    assert unaffected_mtimes.items() <= mtimes.items()
    assert (
        dimensions.rezone(spark, revised_file, lake).isEmpty()
        and get_parquet_mtimes(lake) == mtimes
    )


def test_merge_handles_out_of_order_updates_and_recovers_from_failure(
    spark, tmp_path, source, lake
):
    moved_event = make_message(1, 1, "2022-05-04")
    deleted_event = EVENTS[3]
    batches = [
        [
            update(5, "2022-06-02", moved_event),
            update(6, "2022-06-02", deleted_event, deleted=True),
        ],
        [
            update(7, "2022-06-01", deleted_event),
            update(8, "2022-06-01", make_message(9, 9, "2022-05-04")),
        ],
    ]
    newer_batch, older_batch = (
        read_updates(
            spark, write_rows(tmp_path / f"{batch_id}.parquet", "event_updates", rows)
        )
        for batch_id, rows in enumerate(batches)
    )
    table = corrections.EventLogTable(spark, lake)
    table.create(read_log(spark, source))
    unaffected_mtimes = get_parquet_mtimes(f"{lake}/events/date=2022-05-02")
    with stopped_at(CopyOnWriteTable, "_install"):
        table.merge(newer_batch)
    for batch in (newer_batch, older_batch, newer_batch):
        table.merge(batch)
    may_4 = date(2022, 5, 4)
    expected = [
        (1, may_4, 5),
        (2, MAY_2.first, None),
        (4, MAY_3.first, None),
        (9, may_4, 8),
    ]
    assert (
        to_sorted_tuples(table.events.read(), "event_id", "date", "update_id")
        == expected
    )
    assert get_parquet_mtimes(f"{lake}/events/date=2022-05-02") == unaffected_mtimes


def test_repair_matches_full_rebuild_after_failed_overlapping_and_replayed_batches(
    spark, tmp_path, source, lake, zones
):
    # The first batch empties the May part of a week that began in April, and the second moves a registration.
    first_batch = [
        update(5, "2022-06-02", make_message(1, 1, "2022-04-30")),
        update(6, "2022-06-02", make_message(8, 1, "2022-05-20")),
    ]
    stale_update = update(4, "2022-06-01", make_message(8, 1, "2022-03-01"))
    second_batch = [
        *first_batch,
        update(7, "2022-06-03", EVENTS[0], deleted=True),
        stale_update,
    ]
    first_batch, second_batch = (
        read_updates(
            spark, write_rows(tmp_path / f"{batch_id}.parquet", "event_updates", rows)
        )
        for batch_id, rows in enumerate([first_batch, second_batch])
    )
    raw_df = read_log(spark, source)
    job = RepairedZoneMart(spark, raw_df, zones, lake)
    job.create()
    with stopped_at(CopyOnWriteTable, "apply"):
        job.repair(second_batch)
    for batch, expected_changes in (
        (first_batch, ["delete", "insert", "insert"]),
        (second_batch, ["delete", "update"]),
    ):
        assert [
            change for (change,) in to_sorted_tuples(job.repair(batch), "change")
        ] == expected_changes
        corrected_df = flatten_valid_events(
            apply_updates(raw_df, get_latest_updates(batch))
        )
        assert to_sorted_tuples(job.mart.read()) == to_sorted_tuples(
            zone_mart(corrected_df, zones)
        )
    assert job.repair(first_batch).isEmpty()


def test_publish_suggestions_is_idempotent(spark, lake):
    table = CopyOnWriteTable(spark, lake, corrections.SUGGESTION_LAYOUT)
    new_suggestions = [(1, 2, None), (1, 3, None), (2, 3, 7)]
    table.replace(
        make_df(spark, SUGGESTION_SCHEMA, [(1, 2, None), (1, 3, 7), (1, 4, 7)])
    )
    change_feed = corrections.publish_suggestions(
        table, make_df(spark, SUGGESTION_SCHEMA, new_suggestions)
    )
    assert to_sorted_tuples(change_feed) == [
        (1, 3, "rezoned", 7, None),
        (1, 4, "removed", 7, None),
        (2, 3, "added", None, 7),
    ]
    assert corrections.publish_suggestions(
        table, make_df(spark, SUGGESTION_SCHEMA, new_suggestions)
    ).isEmpty()
    assert to_sorted_tuples(table.read()) == new_suggestions


def test_late_message_in_interrupted_load_splits_home_city_stay(
    spark, tmp_path, lake, zones
):
    events = [
        *[make_message(day, 1, f"2022-04-{day:02}") for day in (1, 2, 20, 30)],
        make_message(31, 1, "2022-04-15", WESTON, filed="2022-05-02"),
        make_message(32, 2, "2022-05-01"),
    ]
    job = IncrementalUserMart(
        spark, write_date_partitions(tmp_path / "log", events), zones, lake
    )
    april = DayRange.parse("2022-04-01..2022-04-30")
    columns = ["user_id", "home_city", "travel_array"]
    job.load(april)
    assert to_sorted_tuples(job.mart.read(), *columns) == [(1, "Easton", ["Easton"])]
    with stopped_at(MergeOnReadTable, "upsert", call=2):
        job.load(MAY_2)
    job.load(MAY_1)
    job.load(april)
    assert job.loaded() == [april, MAY_1, MAY_2]
    assert to_sorted_tuples(job.mart.read(), *columns) == [
        (1, None, ["Easton", "Weston", "Easton"]),
        (2, None, ["Easton"]),
    ]
    assert to_sorted_tuples(
        spark.read.parquet(f"{job.mart.path}/changes/batch=2"), "user_id"
    ) == [(2,)]


def test_audience_summaries_handle_late_events_and_repeated_loads(
    spark, tmp_path, lake, zones
):
    source = write_date_partitions(
        tmp_path / "log",
        [EVENTS[0], make_message(2, 2, "2022-05-01", filed="2022-05-02")],
    )
    for days in (MAY_1, MAY_2, MAY_2):
        summaries.summarise_audience(spark, source, zones, lake, days)
    estimates = estimate_audiences(summaries.audience_summary_table(spark, lake).read())
    assert to_sorted_tuples(estimates, "grain", "users_estimate") == [
        ("all", 2),
        ("month", 2),
        ("week", 2),
    ]
