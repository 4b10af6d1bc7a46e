"""Backfill a new streaming job by replaying a stored table in bounded micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamlake.scratch import new_scratch_path
from roamlake.sources.event_log import read_log
from roamlake.sources.files import HadoopPath
from roamlake.sources.folders import list_partition_values
from roamlake.streaming.job import StreamJob


def replay(job: StreamJob, table_path: str, batches: int = 3) -> DataFrame:
    """Replay a table through the job in ``batches`` equal ranges of arrival dates and return the job's result.

    Batch boundaries depend only on the data, not on the table's file layout.
    """
    replay_dir = HadoopPath(job.spark, new_scratch_path(job.spark, "replay"))
    staging_dir = replay_dir / "waiting"
    source_dir = replay_dir / "inbox"
    _write_micro_batches(
        read_log(job.spark, table_path, schema=job.schema),
        staging_dir.path,
        job.arrival_column,
        batches,
    )
    for batch_number in sorted(
        map(int, list_partition_values(job.spark, staging_dir.path, "delivery"))
    ):
        (staging_dir / f"delivery={batch_number}").move_to(
            source_dir / f"delivery={batch_number}"
        )
        job.start(source_dir.path).awaitTermination()
    return job.read()


def _write_micro_batches(
    df: DataFrame, path: str, arrival_column: str, num_batches: int
) -> None:
    arrival_day = F.unix_date(F.col(arrival_column).cast("date"))
    first_day, last_day = df.agg(
        F.zeroifnull(F.min(arrival_day)), F.zeroifnull(F.max(arrival_day))
    ).first()
    batch_number = F.width_bucket(
        arrival_day, F.lit(first_day), F.lit(last_day + 1), num_batches
    )
    df.hint("rebalance").withColumn("delivery", batch_number).write.parquet(
        path, partitionBy="delivery"
    )
