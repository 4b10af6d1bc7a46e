"""Apply user erasure requests to the stored log, the detail layer and the published marts."""

from __future__ import annotations

import functools
import logging
import operator
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roamlake.jobs.dimensions import load_zones
from roamlake.jobs.layers import detail_layer, staged_layer
from roamlake.jobs.lock import exclusive_run
from roamlake.jobs.marts import MartRules, rebuild_stored_marts
from roamlake.operators.skew import lookup_join, will_be_broadcast
from roamlake.scratch import materialize, scratch_scope
from roamlake.session import run_concurrently
from roamlake.sources.event_log import open_log_table
from roamlake.sources.files import HadoopPath
from roamlake.sources.folders import COMPRESSED_PARQUET_OPTIONS
from roamlake.sources.ledgers import AppendOnlyTable
from roamlake.sources.tables import CopyOnWriteTable

REQUEST_SCHEMA = "request_id bigint, user_id bigint, requested_at timestamp"

log = logging.getLogger(__name__)


def completed_requests_ledger(spark: SparkSession, lake: str) -> AppendOnlyTable:
    """Return the ledger of completed requests, each recorded once under the batch id of its erasure run."""
    return AppendOnlyTable(spark, f"{lake}/erasures", REQUEST_SCHEMA)


def erase_users(
    requests: DataFrame,
    due_by: datetime,
    source: str,
    city_file: str,
    lake: str,
    rules: MartRules = MartRules(),
) -> DataFrame:
    """Erase users whose request is due or has no timestamp from the log in ``source`` and from the ``lake``.

    Rows they sent are deleted. Rows addressed to them are kept with a null recipient and body. Only date partitions
    containing such rows are rewritten, in the log, the staged and detail layers and any leftover copies from earlier
    writes. Only marts whose window includes an affected date are rebuilt; other derived tables are not modified.

    The affected dates are checkpointed first and the log is rewritten after the layers, so an interrupted run can be
    retried.

    Returns the pre-erasure ``row_count`` for each ``store`` (log, staged, detail) and ``day`` scanned.
    """
    spark = requests.sparkSession
    ledger = completed_requests_ledger(requests.sparkSession, lake)
    zones = load_zones(spark, city_file, rules.allow_no_cities)
    with exclusive_run(spark, source), exclusive_run(spark, lake), scratch_scope(spark):
        is_due = F.col("requested_at").isNull() | (
            F.col("requested_at") <= F.lit(due_by)
        )
        due_requests = requests.filter(F.col("user_id").isNotNull() & is_due).distinct()
        users = materialize(due_requests.select("user_id").distinct())
        log_table = open_log_table(spark, source, **COMPRESSED_PARQUET_OPTIONS)
        batch_id = len(ledger.batches())
        marked = _mark_log_for_erasure(log_table.read_for_update(), users)
        delete_by_id = F.col("goes") & (
            F.col("event.message_from") != F.col("event.user")
        )
        counts = materialize(
            _count_rows_by_group(
                marked,
                F.col("date"),
                F.when(delete_by_id, F.col("event_id")).alias("event_id"),
            )
        )
        affected_dates = log_table.folders_of(counts.filter("affected"))
        checkpoint_dir = HadoopPath(spark, f"{ledger.path}/_dates/{batch_id}")
        for day in affected_dates:
            (checkpoint_dir / day).touch()
        log_counts = dict(
            counts.groupBy(F.col("date").cast("string")).sum("row_count").collect()
        )

        deleted_ids = materialize(counts.select("event_id").dropna().distinct())
        layers = (staged_layer(spark, lake), detail_layer(spark, lake))
        for leftover in (
            leftover for layer in layers for leftover in layer.leftovers()
        ):
            _erase_from_table(leftover, _mark_events_for_erasure, users, deleted_ids)
        staged_counts, detail_counts = run_concurrently(
            spark,
            [
                functools.partial(
                    _erase_from_table,
                    layer,
                    _mark_events_for_erasure,
                    users,
                    deleted_ids,
                )
                for layer in layers
            ],
        )
        for leftover in log_table.leftovers():
            _erase_from_table(leftover, _mark_log_for_erasure, users)
        _rewrite_partitions(log_table, affected_dates, marked, users)
        rebuild_stored_marts(
            spark,
            list(map(date.fromisoformat, checkpoint_dir.names())),
            source,
            zones,
            lake,
            rules,
        )
        completed = ledger.record(
            batch_id,
            due_requests.join(ledger.read(range(batch_id)), "request_id", "left_anti"),
        )
    log.info("carried out %d new requests", completed.count())
    return _row_counts(
        spark, {"log": log_counts, "staged": staged_counts, "detail": detail_counts}
    )


def _count_rows_by_group(marked: DataFrame, *keys: Column) -> DataFrame:
    """Return each group's ``row_count`` and whether any of its rows is ``affected``."""
    is_affected = F.col("goes") | F.col("addressed")
    return marked.groupBy(*keys).agg(
        F.count("*").alias("row_count"), F.bool_or(is_affected).alias("affected")
    )


def _erase_from_table(
    table: CopyOnWriteTable, mark: Callable[..., DataFrame], *lists: DataFrame
) -> dict[str, int]:
    """Rewrite the partitions with affected rows and return the pre-erasure row count of every partition."""
    marked = mark(table.read_for_update(), *lists)
    partition_col = F.col(table.layout.folder)
    counts = (
        _count_rows_by_group(marked, partition_col)
        .withColumn("folder", partition_col.cast("string"))
        .collect()
    )
    _rewrite_partitions(
        table, sorted(row.folder for row in counts if row.affected), marked, *lists
    )
    return {row.folder: row.row_count for row in counts}


def _rewrite_partitions(
    table: CopyOnWriteTable,
    folders: Sequence[str],
    marked: DataFrame,
    *lists: DataFrame,
) -> None:
    """Rewrite the partitions without rows marked for deletion, avoiding a shuffle if all ``lists`` are broadcast."""
    if folders:
        retained_rows = marked.filter(
            F.col(table.layout.folder).cast("string").isin(*folders)
        ).filter("NOT goes")
        table.rewrite(
            folders, retained_rows, gathered=all(map(will_be_broadcast, lists))
        )


def _row_counts(
    spark: SparkSession, stores: Mapping[str, Mapping[str, int]]
) -> DataFrame:
    schema = pa.schema(
        {"store": pa.string(), "day": pa.string(), "row_count": pa.int64()}
    )
    rows = [
        dict(zip(schema.names, (store, *entry)))
        for store, counts in stores.items()
        for entry in counts.items()
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema)).withColumn(
        "day", F.col("day").cast("date")
    )


def _mark_log_for_erasure(raw: DataFrame, users: DataFrame) -> DataFrame:
    """Flag raw rows sent by the users for deletion (``goes``), and flag and redact rows ``addressed`` to them."""
    marked = _flag_user_matches(
        _flag_user_matches(raw, ["event.message_from", "event.user"], users, "goes"),
        ["event.message_to"],
        users,
    )
    event = F.col("event")
    for field in {"message_to", "message"}.intersection(
        raw.schema["event"].dataType.names
    ):
        event = event.withField(field, _null_if_addressed(f"event.{field}"))
    return marked.withColumn("event", event)


def _mark_events_for_erasure(
    events: DataFrame, users: DataFrame, gone: DataFrame
) -> DataFrame:
    """Flag flattened events sent by the users for deletion, and flag and redact those addressed to them.

    Flattening keeps only one acting user, so events whose raw row had two are matched by the event ids in ``gone``.
    """
    marked = _flag_user_matches(
        _flag_user_matches(events, ["user_id"], users, "acts"), ["message_to"], users
    )
    return marked.join(
        gone.withColumn("goes", F.lit(True)), "event_id", "left"
    ).withColumns(
        {
            "goes": F.coalesce("goes", "acts"),
            "message_to": _null_if_addressed("message_to"),
        }
    )


def _flag_user_matches(
    df: DataFrame, fields: Sequence[str], users: DataFrame, flag_col: str = "addressed"
) -> DataFrame:
    """Flag rows where any field matches one of the users. Null join keys use a hash of the event id to avoid skew."""
    flagged, conditions = df, []
    for index, field in enumerate(fields):
        keyed = flagged.withColumn("_named", F.coalesce(field, F.xxhash64("event_id")))
        flagged = lookup_join(
            keyed,
            users.toDF("_named").withColumn(f"_is_{index}", F.lit(True)),
            ["_named"],
            "left",
        )
        conditions.append(F.col(field).isNotNull() & F.col(f"_is_{index}").isNotNull())
    return flagged.select(
        *df.columns, functools.reduce(operator.or_, conditions).alias(flag_col)
    )


def _null_if_addressed(field: str) -> Column:
    return F.when(~F.col("addressed"), F.col(field))
