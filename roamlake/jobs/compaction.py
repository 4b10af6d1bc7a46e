"""Compact the small files that repeated loads leave in a log's date partitions."""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import SparkSession

from roamlake.jobs.lock import exclusive_run
from roamlake.operators.days import deduplicate_by_date
from roamlake.sources.event_log import open_log_table
from roamlake.sources.files import HadoopPath
from roamlake.sources.folders import list_partition_values

TARGET_FILE_BYTES = 128 * 2**20

log = logging.getLogger(__name__)


def compact_log(
    spark: SparkSession, path: str, file_bytes: int = TARGET_FILE_BYTES
) -> list[str]:
    """Deduplicate date partitions, rewrite them as files of about ``file_bytes`` and return their dates.

    Event contents are unchanged. A marker records a hash of each compacted partition's file listing, so the partition
    is skipped until a load changes its files. An interrupted partition swap is completed by the next run.
    """

    def get_marker_path(day: str) -> HadoopPath:
        state = " ".join(
            [str(file_bytes), *HadoopPath(spark, f"{path}/date={day}").names()]
        )
        return HadoopPath(
            spark,
            f"{path}/_compacted/{day}-{hashlib.sha256(state.encode()).hexdigest()}",
        )

    with exclusive_run(spark, path):
        table = open_log_table(spark, path)
        table.recover()
        pending_dates = [
            day
            for day in list_partition_values(spark, path, "date")
            if not get_marker_path(day).exists()
        ]
        events = deduplicate_by_date(table.read(pending_dates), ["date", "event_id"])
        table.rewrite(pending_dates, events, file_bytes=file_bytes, gathered=True)
        for day in pending_dates:
            get_marker_path(day).touch()
    log.info("compacted %d folders of %s", len(pending_dates), path)
    return pending_dates
