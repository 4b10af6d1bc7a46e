"""Collect Spark read, write and shuffle metrics from an event log recorded during a ``with`` block."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import SparkSession


@dataclass
class WorkMetrics:
    rows_read: int = 0
    rows_written: int = 0
    rows_shuffled: int = 0
    largest_task: int = 0


@contextmanager
def metered(spark: SparkSession, folder: Path) -> Iterator[WorkMetrics]:
    """Yield metrics that are populated on exit; ``largest_task`` is the most shuffle records read by one task."""
    folder.mkdir(parents=True)
    jvm = spark._jvm
    sc = spark._jsc.sc()
    metrics = WorkMetrics()
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    log_uri = jvm.java.net.URI(folder.as_uri())
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "work", jvm.scala.Option.empty(), log_uri, conf
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield metrics
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    for line in (folder / "work").read_text().splitlines():
        if '"SparkListenerTaskEnd"' in line and (
            task_metrics := json.loads(line).get("Task Metrics")
        ):
            metrics.rows_read += task_metrics["Input Metrics"]["Records Read"]
            metrics.rows_written += task_metrics["Output Metrics"]["Records Written"]
            metrics.rows_shuffled += task_metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            metrics.largest_task = max(
                metrics.largest_task,
                task_metrics["Shuffle Read Metrics"]["Total Records Read"],
            )
