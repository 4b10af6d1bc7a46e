"""SCD Type 2 history of each user's cities, built from the daily user marts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from roamlake.jobs.lock import exclusive_run
from roamlake.plans.city_history import (
    PERIOD_SCHEMA,
    get_changed_periods,
    build_validity_periods,
)
from roamlake.sources.ledgers import MergeOnReadTable


class CityHistory:
    """Validity periods from ``valid_from`` to ``valid_to`` (null while current). Daily merges write only changes."""

    def __init__(self, spark: SparkSession, lake: str) -> None:
        self.spark = spark
        self._periods = MergeOnReadTable(
            spark, f"{lake}/user_city_history", PERIOD_SCHEMA, ["user_id", "valid_from"]
        )

    def read(self) -> DataFrame:
        return self._periods.read()

    def start(self, states: DataFrame, last_run_date: date) -> None:
        """Initialize the history from ``compute_daily_states`` output up to a run date; no-op if it already exists."""
        with exclusive_run(self.spark, self._periods.path):
            if self._periods.last_batch() is None:
                self._periods.upsert(
                    last_run_date.toordinal(),
                    build_validity_periods(states, last_run_date),
                )

    def merge(self, mart: DataFrame, run_date: date) -> None:
        """Merge the next run date's user mart. Already merged dates are skipped; a gap raises ``ValueError``."""
        with exclusive_run(self.spark, self._periods.path):
            batch_id = run_date.toordinal()
            last_batch_id = self._periods.last_batch()
            if last_batch_id is not None and batch_id > last_batch_id + 1:
                raise ValueError(
                    f"merge the mart of {date.fromordinal(last_batch_id + 1)} before that of {run_date}"
                )
            if last_batch_id is None or batch_id > last_batch_id:
                self._periods.upsert(
                    batch_id,
                    get_changed_periods(
                        self._periods.read(before=batch_id), mart, run_date
                    ),
                )
