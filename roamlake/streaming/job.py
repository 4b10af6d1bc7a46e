"""Base class for streaming jobs with a file source, a checkpoint and idempotent micro-batches.

Events are accepted however late they arrive, which rules out watermarks. Rather than hold every event ID in the
state store indefinitely, jobs keep their deduplication state in Parquet, where old dates are read only when
a late-arriving row needs them.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from roamlake.jobs.lock import TargetBusyError
from roamlake.plans.cities import Zones
from roamlake.scratch import scratch_scope
from roamlake.sources.event_log import LOG_WITHOUT_TEXTS_SCHEMA, validate_source_schema
from roamlake.sources.files import HadoopPath

# By default, the file source silently skips files more than a week older than the newest one.
MAX_FILE_AGE = "36500d"


class StreamJob(ABC):
    """Incrementally updates the tables under ``target`` from Parquet files arriving in a source directory."""

    schema = LOG_WITHOUT_TEXTS_SCHEMA
    arrival_column = "date"

    def __init__(self, spark: SparkSession, zones: Zones, target: str) -> None:
        self.spark = spark
        self.zones = zones
        self.target = target

    @abstractmethod
    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming query itself, where they can prune the scan."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one transformed micro-batch. Must be idempotent, as an interrupted batch is retried on restart."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's stored output."""

    def start(
        self,
        source: str,
        files_per_batch: int | None = None,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Resume from the checkpoint. Trigger every ``interval`` (e.g. ``1 minute``), or run until caught up if unset."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                self.apply(batch_df, batch_id)

        self._claim_target()
        validate_source_schema(self.spark, source, self.schema)
        reader = self.spark.readStream.schema(self.schema).option(
            "maxFileAge", MAX_FILE_AGE
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.transform(
                reader.parquet(source).select(StructType.fromDDL(self.schema).names)
            )
            .writeStream.foreachBatch(process_batch)
            .outputMode("update")
            .option("checkpointLocation", f"{self.target}/_checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, source: str, files_per_batch: int | None = None) -> DataFrame:
        """Process all currently available files and return the result."""
        self.start(source, files_per_batch).awaitTermination()
        return self.read()

    def _claim_target(self) -> None:
        """Claim the target. Raise if another job type owns it, since reusing that checkpoint would skip files."""
        marker_dir = HadoopPath(self.spark, f"{self.target}/_stream")
        job_type = type(self).__name__
        if other_owners := [name for name in marker_dir.names() if name != job_type]:
            raise TargetBusyError(
                f"{self.target} belongs to a {other_owners[0]}; give each stream its own target"
            )
        (marker_dir / job_type).touch()
