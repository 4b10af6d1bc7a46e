"""Test that ingestion assigns event IDs and writes the log in one shuffle, with matching IDs in quarantine."""

from __future__ import annotations

from pyspark.sql import functions as F

from roamlake.jobs.intake import ingest_log
from roamlake.operators import days
from roamlake.sources.event_log import read_log
from tests.builders import make_message, to_sorted_tuples, write_date_partitions
from tests.metering import metered


def test_ingest_shuffles_once_and_ids_are_independent_of_partitioning(
    spark, tmp_path, monkeypatch
):
    events = [
        make_message(event_id, event_id % 50, f"2022-05-0{1 + event_id % 3}")
        for event_id in range(3_000)
    ]
    raw_df = read_log(
        spark, write_date_partitions(tmp_path / "raw", events + events[:30])
    )
    source_dir = str(tmp_path / "sent")
    # Corrupt every hundredth latitude.
    lat = F.when(F.col("event_id") % 100 == 0, "north").otherwise(
        F.col("lat").cast("string")
    )
    raw_df.withColumn("lat", lat).drop("event_id").write.parquet(
        source_dir, partitionBy="date"
    )
    with metered(spark, tmp_path / "log") as metrics:
        ingested_df = ingest_log(spark, source_dir, str(tmp_path / "lake"))
    assert metrics.rows_shuffled < 1.2 * len(
        events
    ) and metrics.rows_written < 1.2 * len(events)
    columns = ("event_id", "event.message_id", "copies")
    quarantined_rows = to_sorted_tuples(
        spark.read.parquet(str(tmp_path / "lake" / "raw_faulty")), *columns
    )
    assert len(quarantined_rows) == 30 and quarantined_rows == to_sorted_tuples(
        ingested_df.filter("lat IS NULL"), *columns
    )

    monkeypatch.setattr(days, "ROWS_PER_TASK", 300)
    assert to_sorted_tuples(
        ingest_log(spark, source_dir, str(tmp_path / "again")), *columns
    ) == to_sorted_tuples(ingested_df, *columns)


def test_ingest_scans_twice_and_rereads_only_partitions_with_invalid_rows(
    spark, tmp_path
):
    events = [
        make_message(event_id, event_id % 50, f"2022-05-{1 + event_id % 10:02d}")
        for event_id in range(3_000)
    ]
    raw_df = read_log(spark, write_date_partitions(tmp_path / "raw", events))
    source_dir = str(tmp_path / "sent")
    # Corrupt a single latitude.
    lat = F.when(F.col("event_id") == 7, "north").otherwise(F.col("lat").cast("string"))
    raw_df.withColumn("lat", lat).drop("event_id").write.parquet(
        source_dir, partitionBy="date"
    )
    with metered(spark, tmp_path / "log") as metrics:
        ingested_df = ingest_log(spark, source_dir, str(tmp_path / "lake"))
    assert metrics.rows_read < 2.2 * len(events) and ingested_df.count() == len(events)
    assert to_sorted_tuples(
        spark.read.parquet(str(tmp_path / "lake" / "raw_faulty")), "event.message_id"
    ) == [(7,)]


def test_ingest_deduplicates_rows_with_nulls_and_skewed_invalid_rows_in_bounded_tasks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(days, "ROWS_PER_TASK", 500)
    monkeypatch.setattr(days, "SAMPLES_PER_TASK", 20)
    null_event = make_message(2, 1, "2022-05-02", None) | {
        "event": None,
        "event_type": None,
    }
    events = [
        *[make_message(1, 1, "2022-05-01")] * 2_000,
        null_event,
        null_event,
        make_message(3, None, "2022-05-02", None),
    ]
    raw_df = read_log(spark, write_date_partitions(tmp_path / "raw", events))
    source_dir = str(tmp_path / "sent")
    # Corrupt the latitude of the heavily duplicated event; the other rows have a null latitude.
    raw_df.withColumn("lat", F.when(F.col("event_id") == 1, "north")).drop(
        "event_id"
    ).write.parquet(source_dir)
    with metered(spark, tmp_path / "log") as metrics:
        ingested_df = ingest_log(spark, source_dir, str(tmp_path / "lake"))
    assert to_sorted_tuples(ingested_df, "event.message_id", "lat", "copies") == [
        (1, None, 2_000),
        (3, None, 1),
        (None, None, 2),
    ]
    [(duplicated_event_id,)] = to_sorted_tuples(
        ingested_df.filter("copies = 2000"), "event_id"
    )
    quarantined_df = spark.read.parquet(str(tmp_path / "lake" / "raw_faulty"))
    assert (
        to_sorted_tuples(quarantined_df, "event_id", "lat", "copies")
        == [(duplicated_event_id, "north", 2_000)]
        and metrics.largest_task <= 500
    )
