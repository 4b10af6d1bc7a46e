"""Jobs that build and publish the user, zone and friend marts for a run date."""

from __future__ import annotations

import functools
import logging
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roamlake.functions.times import DayRange, midnight_after
from roamlake.jobs.dimensions import load_zones
from roamlake.jobs.lock import exclusive_run
from roamlake.operators.pairs import PAIR_KEYS, to_bidirectional_edges
from roamlake.operators.skew import lookup_join
from roamlake.plans.cities import Zones
from roamlake.plans.friends import (
    FRIEND_MART_SCHEMA,
    NEARBY_KM,
    friend_mart,
    suggestions,
)
from roamlake.plans.staging import MESSAGE, deduplicate_events, flatten_valid_events
from roamlake.plans.visits import (
    HOME_DAYS,
    USER_MART_SCHEMA,
    is_visit_message,
    user_mart,
    visits,
    build_visits_from_zoned,
)
from roamlake.plans.zone_mart import ZONE_MART_SCHEMA, zone_mart, zone_mart_of_zoned
from roamlake.scratch import materialize, scratch_scope
from roamlake.session import run_concurrently
from roamlake.sources.event_log import read_log
from roamlake.sources.files import HadoopPath
from roamlake.sources.folders import (
    list_partition_values,
    read_table,
    write_folders,
    write_sorted,
)

PUBLISHED_MARKER = "_PUBLISHED"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MartRules:
    """Configurable business rules for the marts.

    A visit longer than ``home_days`` qualifies a city as home. A user's first event among ``registering_types`` is
    their registration. Users within ``nearby_km`` are suggested as friends, with a row per direction if ``symmetric``.
    ``spoof_scores`` is the path to a spoof score table; users it flags as suspicious are excluded.
    A city file with no valid city is rejected unless ``allow_no_cities`` is set, which builds marts without zones.
    """

    home_days: int = HOME_DAYS
    registering_types: Sequence[str] = (MESSAGE,)
    nearby_km: float = NEARBY_KM
    symmetric: bool = False
    spoof_scores: str | None = None
    allow_no_cities: bool = False


@dataclass(frozen=True)
class MartRun:
    """Input paths, output path and rules for a mart run over the ``depth`` days up to ``run_date``."""

    run_date: date
    depth: int
    source: str
    city_file: str
    target: str
    rules: MartRules = MartRules()

    def path(self, mart: str) -> str:
        return f"{self.target}/{mart}/run_date={self.run_date}/depth={self.depth}"

    @property
    def days(self) -> DayRange:
        return DayRange.lookback(self.run_date, self.depth)


@dataclass(frozen=True)
class _MartInputs:
    """Inputs for building a mart.

    ``events`` is a lazy scan, so each mart reads only the rows and columns it needs. If ``are_staged`` is set, the
    events are instead already deduplicated, assigned to zones and materialized for reuse across runs.
    """

    events: DataFrame
    are_staged: bool
    zones: Zones
    rules: MartRules
    processed_at: datetime


def _build_user_mart(inputs: _MartInputs) -> DataFrame:
    if inputs.are_staged:
        visits_df = build_visits_from_zoned(
            inputs.events.filter(is_visit_message() & inputs.zones.has_zone())
        )
    else:
        visits_df = visits(inputs.events, inputs.zones)
    return user_mart(visits_df, inputs.zones, inputs.rules.home_days)


def _build_zone_mart(inputs: _MartInputs) -> DataFrame:
    build_fn = zone_mart_of_zoned if inputs.are_staged else zone_mart
    return build_fn(
        inputs.events.filter(inputs.zones.has_zone()),
        inputs.zones,
        inputs.rules.registering_types,
    )


def _build_friend_mart(inputs: _MartInputs) -> DataFrame:
    suggestions_df = suggestions(inputs.events, inputs.zones, inputs.rules.nearby_km)
    mart = friend_mart(suggestions_df, inputs.zones, inputs.processed_at)
    return to_bidirectional_edges(mart, *PAIR_KEYS) if inputs.rules.symmetric else mart


@dataclass(frozen=True)
class _MartSpec:
    schema: str
    build: Callable[[_MartInputs], DataFrame]
    control_total: str
    sort_by: Sequence[str]
    folder: str | None = None

    def publish(self, df: DataFrame, path: str) -> None:
        """Write the mart. Overwriting removes the published marker, which is recreated only after the write."""
        if self.folder:
            write_folders(df, path, self.folder, self.sort_by)
        else:
            write_sorted(df, path, self.sort_by)
        (HadoopPath(df.sparkSession, path) / PUBLISHED_MARKER).touch()


_MARTS = {
    "user_mart": _MartSpec(
        USER_MART_SCHEMA, _build_user_mart, "sum(travel_count)", ["user_id"]
    ),
    "zone_mart": _MartSpec(
        ZONE_MART_SCHEMA,
        _build_zone_mart,
        "sum(week_message)",
        ["month", "week"],
        folder="zone_id",
    ),
    "friend_mart": _MartSpec(
        FRIEND_MART_SCHEMA, _build_friend_mart, "count(zone_id)", PAIR_KEYS
    ),
}
MARTS = tuple(_MARTS)


class NotPublishedError(LookupError):
    """The requested mart has not been fully written."""


def is_published(spark: SparkSession, path: str) -> bool:
    return (HadoopPath(spark, path) / PUBLISHED_MARKER).exists()


def _drafts_dir(spark: SparkSession, path: str) -> HadoopPath:
    """Return the directory for a mart's drafts, named so that readers of the parent directory ignore it."""
    parent, _, name = path.rstrip("/").rpartition("/")
    return HadoopPath(spark, f"{parent}/_drafts-{name.replace('=', '-')}")


def _list_draft_paths(spark: SparkSession, path: str) -> list[str]:
    """List drafts that are in progress or were left by interrupted runs, newest first."""
    drafts = _drafts_dir(spark, path)
    return [f"{drafts.path}/{name}" for name in reversed(drafts.names())]


def read_mart(spark: SparkSession, path: str, mart: str) -> DataFrame:
    """Read the published mart at ``path``, falling back to its completed draft while it is being overwritten.

    Raises ``NotPublishedError`` if no complete version exists.
    """
    for candidate_path in (path, *_list_draft_paths(spark, path)):
        if is_published(spark, candidate_path):
            return read_table(spark, candidate_path, _MARTS[mart].schema)
    raise NotPublishedError(path)


def _read_events(
    spark: SparkSession, source: str, days: DayRange, rules: MartRules
) -> DataFrame:
    events = flatten_valid_events(read_log(spark, source, days))
    if rules.spoof_scores is None:
        return events
    # Materialize this small table so the planner knows its size and can broadcast it instead of shuffling the log.
    suspicious_users = materialize(
        spark.read.parquet(rules.spoof_scores).filter("suspicious").select("user_id")
    )
    return lookup_join(events, suspicious_users, ["user_id"], "left_anti")


def _replace(mart: _MartSpec, df: DataFrame, path: str) -> None:
    """Publish ``df``. If a version is already published, write a draft first so a complete one is always readable."""
    spark = df.sparkSession
    if not is_published(spark, path):
        return mart.publish(df, path)
    draft = _drafts_dir(spark, path).new_folder(
        f"{len(_list_draft_paths(spark, path)):06d}"
    )
    try:
        mart.publish(df, draft.path)
        mart.publish(read_table(spark, draft.path, mart.schema), path)
    finally:
        if is_published(spark, path):
            draft.remove()


def _publish_marts(
    spark: SparkSession,
    run: MartRun,
    marts: Sequence[str],
    zones: Zones,
    processed_at: datetime | None,
    staged: DataFrame | None = None,
) -> None:
    """Write the marts in order, from the log or from ``staged`` events that cover the run's date range."""
    with scratch_scope(spark):
        events = (
            _read_events(spark, run.source, run.days, run.rules)
            if staged is None
            else staged.filter(run.days.covers())
        )
        inputs = _MartInputs(
            events,
            staged is not None,
            zones,
            run.rules,
            processed_at or datetime.now(timezone.utc),
        )
        for mart in marts:
            _replace(_MARTS[mart], _MARTS[mart].build(inputs), run.path(mart))
            log.info("published %s", run.path(mart))


def _backfill_marts(
    spark: SparkSession, due: Mapping[MartRun, Sequence[str]], zones: Zones
) -> None:
    """Write the marts for runs that share a source log, as if each had run at the end of its run date.

    If their windows overlap, each day is read, deduplicated and assigned to zones once for all runs.
    """
    day_ranges = DayRange.merged(run.days for run in due)
    with scratch_scope(spark):
        staged = None
        if len(day_ranges) < len(due):
            first_run = next(iter(due))
            event_dfs = [
                _read_events(spark, first_run.source, days, first_run.rules)
                for days in day_ranges
            ]
            events = functools.reduce(DataFrame.union, event_dfs)
            staged = materialize(
                zones.assign(deduplicate_events(events)).sortWithinPartitions("date")
            )
        run_concurrently(
            spark,
            [
                functools.partial(
                    _publish_marts,
                    spark,
                    run,
                    marts,
                    zones,
                    midnight_after(run.run_date),
                    staged,
                )
                for run, marts in due.items()
            ],
        )


def build_marts(
    spark: SparkSession,
    run: MartRun,
    marts: Sequence[str] = MARTS,
    processed_at: datetime | None = None,
) -> None:
    """Build the named marts, replacing earlier versions. ``processed_at`` defaults to now."""
    with exclusive_run(spark, run.target):
        _publish_marts(
            spark,
            run,
            marts,
            load_zones(spark, run.city_file, run.rules.allow_no_cities),
            processed_at,
        )


def run_daily(
    spark: SparkSession,
    run: MartRun,
    processed_at: datetime | None = None,
    stop_after: str = MARTS[-1],
) -> list[str]:
    """Publish the missing marts in order, up to and including ``stop_after``, and return their names.

    A failure skips the remaining marts; a rerun resumes from the one that failed.
    """
    with exclusive_run(spark, run.target):
        requested = MARTS[: MARTS.index(stop_after) + 1]
        missing = [
            mart for mart in requested if not is_published(spark, run.path(mart))
        ]
        if missing:
            _publish_marts(
                spark,
                run,
                missing,
                load_zones(spark, run.city_file, run.rules.allow_no_cities),
                processed_at,
            )
    return missing


def backfill(
    spark: SparkSession,
    run_dates: Iterable[date],
    depth: int,
    source: str,
    city_file: str,
    target: str,
    rules: MartRules = MartRules(),
) -> list[MartRun]:
    """Rebuild all marts for ``run_dates`` as if each had run at the end of its day. Other dates are unchanged."""
    runs = [
        MartRun(run_date, depth, source, city_file, target, rules)
        for run_date in sorted(set(run_dates))
    ]
    with exclusive_run(spark, target):
        _backfill_marts(
            spark,
            dict.fromkeys(runs, MARTS),
            load_zones(spark, city_file, rules.allow_no_cities),
        )
    return runs


def rebuild_stored_marts(
    spark: SparkSession,
    dates: Collection[date],
    source: str,
    zones: Zones,
    target: str,
    rules: MartRules,
) -> None:
    """Rebuild every mart and draft, complete or not, covering any of ``dates``. The caller must lock the target."""
    marts_by_run: dict[MartRun, list[str]] = {}
    for mart in MARTS:
        for run_date in list_partition_values(spark, f"{target}/{mart}", "run_date"):
            for depth in list_partition_values(
                spark, f"{target}/{mart}/run_date={run_date}", "depth"
            ):
                run = MartRun(
                    date.fromisoformat(run_date), int(depth), source, "", target, rules
                )
                if any(day in run.days for day in dates):
                    marts_by_run.setdefault(run, []).append(mart)
    _backfill_marts(spark, marts_by_run, zones)
    for run, marts in marts_by_run.items():
        for mart in marts:
            for draft in _list_draft_paths(spark, run.path(mart)):
                _MARTS[mart].publish(read_mart(spark, run.path(mart), mart), draft)


def control_totals(spark: SparkSession, runs: Iterable[MartRun]) -> DataFrame:
    """Return the row count and control total of each published mart in ``runs``, for reconciliation."""
    totals = [
        read_mart(spark, run.path(mart), mart).select(
            F.lit(mart).alias("mart"),
            F.lit(run.run_date).alias("run_date"),
            F.lit(run.depth).alias("depth"),
            F.count("*").alias("row_count"),
            F.zeroifnull(F.expr(_MARTS[mart].control_total)).alias("control_total"),
        )
        for run in runs
        for mart in MARTS
    ]
    return functools.reduce(DataFrame.union, totals)
