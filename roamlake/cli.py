"""Command-line interface. Each command is a function whose parameters define its options."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import SparkSession

from roamlake.functions.times import DayRange
from roamlake.jobs import (
    compaction,
    corrections,
    dimensions,
    erasure,
    intake,
    layers,
    marts,
    summaries,
)
from roamlake.jobs.city_history import CityHistory
from roamlake.jobs.dimensions import load_zones
from roamlake.jobs.history import IncrementalUserMart
from roamlake.jobs.marts import MartRules, MartRun
from roamlake.jobs.repair import RepairedZoneMart
from roamlake.plans.staging import EVENT_TYPES
from roamlake.queries.catalog import QUERIES
from roamlake.session import get_spark_session
from roamlake.sources.event_log import read_log, read_updates
from roamlake.sources.folders import read_table
from roamlake.streaming.alerts import NearbyAlertStream
from roamlake.streaming.counts import CorrectedCounts, SlidingCounts, ZoneMartStream
from roamlake.streaming.friends import FriendMartStream
from roamlake.streaming.ingest import ZonedIngest
from roamlake.streaming.reactions import ReactionMatchStream
from roamlake.streaming.users import LastLocationStream, VisitStream

STREAMS = {
    "zoned-ingest": ZonedIngest,
    "zone-mart": ZoneMartStream,
    "sliding-counts": SlidingCounts,
    "last-location": LastLocationStream,
    "visits": VisitStream,
    "friend-mart": FriendMartStream,
    "reaction-match": ReactionMatchStream,
    "nearby-alerts": NearbyAlertStream,
}


def utc_time(text: str) -> datetime:
    """Parse an ISO timestamp, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


OPTIONS = {
    "run_date": {
        "type": date.fromisoformat,
        "help": "the last day of the window, such as 2022-05-31",
    },
    "run_dates": {
        "type": date.fromisoformat,
        "nargs": "+",
        "help": "the run dates to rebuild",
    },
    "depth": {"type": int, "help": "the number of days in the window"},
    "days": {
        "type": DayRange.parse,
        "help": "raw dates, such as 2022-05-31 or 2022-05-01..2022-05-31",
    },
    "processed_at": {
        "type": utc_time,
        "help": "the time to stamp suggestions with; now by default",
    },
    "source": {"help": "the folder to read"},
    "log": {"help": "the folder of the uncorrected event log"},
    "cities": {"help": "the semicolon-separated city file"},
    "target": {"help": "the folder that holds the tables to write"},
    "source_number": {
        "type": int,
        "help": "0 to 9; logs with different numbers never share an event id",
    },
    "file_bytes": {
        "type": int,
        "help": "the size of file to aim at; 128 MiB by default",
    },
    "requests": {"help": "the table of erasure requests"},
    "due_by": {"type": utc_time, "help": "requests up to this time are carried out"},
    "mart": {"choices": marts.MARTS},
    "job": {"choices": list(STREAMS)},
    "query": {
        "choices": sorted(QUERIES),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "interval": {
        "help": "keep running with a batch this often, such as '1 minute'; else stop when caught up"
    },
    "files_per_batch": {"type": int, "help": "the most files that one batch takes"},
}
# Options for commands that accept ``**rules``.
MART_RULE_OPTIONS = {
    "home_days": {
        "type": int,
        "help": f"a longer stay makes a home; {MartRules.home_days} by default",
    },
    "registering_types": {
        "nargs": "+",
        "choices": EVENT_TYPES,
        "help": "what registers a user; a message by default",
    },
    "nearby_km": {
        "type": float,
        "help": f"the reach of friend suggestions; {MartRules.nearby_km:g} by default",
    },
    "symmetric": {
        "action": "store_true",
        "help": "store each suggestion in both directions",
    },
    "spoof_scores": {
        "help": "a stored location_spoof_scores report, whose suspicious users are left out"
    },
}
COMMANDS: dict[str, Callable[..., None]] = {}


def command(function: Callable[..., None]) -> Callable[..., None]:
    COMMANDS[function.__name__.replace("_", "-")] = function
    return function


@command
def build_mart(
    spark: SparkSession,
    mart,
    run_date,
    depth,
    source,
    cities,
    target,
    processed_at=None,
    **rules,
) -> None:
    """Build one mart for a run date, overwriting any previous version."""
    marts.build_marts(
        spark,
        MartRun(run_date, depth, source, cities, target, MartRules(**rules)),
        [mart],
        processed_at,
    )


@command
def daily(
    spark: SparkSession,
    run_date,
    depth,
    source,
    cities,
    target,
    processed_at=None,
    **rules,
) -> None:
    """Publish any missing user, zone and friend marts for a run date."""
    marts.run_daily(
        spark,
        MartRun(run_date, depth, source, cities, target, MartRules(**rules)),
        processed_at,
    )


@command
def backfill(
    spark: SparkSession, run_dates, depth, source, cities, target, **rules
) -> None:
    """Rebuild all three marts for past run dates."""
    marts.backfill(spark, run_dates, depth, source, cities, target, MartRules(**rules))


@command
def extend_user_mart(spark: SparkSession, days, source, cities, target) -> None:
    """Merge new date partitions into the full-history user mart."""
    IncrementalUserMart(spark, source, load_zones(spark, cities), target).load(days)


@command
def repair_zone_mart(spark: SparkSession, log, source, cities, target) -> None:
    """Apply a batch of corrections to a log's full-history zone mart, building the mart first if needed."""
    zone_mart = RepairedZoneMart(
        spark, read_log(spark, log), load_zones(spark, cities), target
    )
    zone_mart.create()
    zone_mart.repair(read_updates(spark, source)).groupBy("change").count().show()


@command
def publish_suggestions(spark: SparkSession, source, target) -> None:
    """Sync the current suggestions table with one run's friend mart."""
    current = corrections.suggestion_table(spark, target)
    changes = corrections.publish_suggestions(
        current, marts.read_mart(spark, source, "friend_mart")
    )
    changes.groupBy("change").count().show()


@command
def stage(spark: SparkSession, source, target) -> None:
    """Write the whole log as flattened, deduplicated events."""
    layers.stage_log(spark, source, target)


@command
def quarantine(spark: SparkSession, source, target, days=None) -> None:
    """Write the log's invalid rows with their rejection reasons."""
    layers.quarantine_log(spark, source, target, days)


@command
def load_days(spark: SparkSession, days, source, target) -> None:
    """Load raw date partitions into the staged and detail layers."""
    layers.load_days(spark, source, target, days)


@command
def take_in_log(
    spark: SparkSession, source, target, days=None, source_number=0
) -> None:
    """Ingest a log with no event ids and possibly string-typed fields into the schema that all other jobs read."""
    intake.ingest_log(spark, source, target, days, source_number)


@command
def take_in_cities(
    spark: SparkSession, run_date, depth, source, cities, target, **rules
) -> None:
    """Validate a new city file and, if it is accepted, use it to publish the user mart for a run date."""
    run = MartRun(run_date, depth, source, cities, target, MartRules(**rules))
    if rejection_reason := intake.ingest_city_file(spark, run).refusal:
        raise SystemExit(rejection_reason)


@command
def compact_log(
    spark: SparkSession, target, file_bytes=compaction.TARGET_FILE_BYTES
) -> None:
    """Compact the small files in a log's date partitions and drop duplicate rows."""
    compaction.compact_log(spark, target, file_bytes)


@command
def erase_users(
    spark: SparkSession, requests, due_by, source, cities, target, **rules
) -> None:
    """Apply user erasure requests to a log and to the layers and marts built from it."""
    requests_df = read_table(spark, requests, erasure.REQUEST_SCHEMA)
    erasure.erase_users(requests_df, due_by, source, cities, target, MartRules(**rules))


@command
def extend_city_history(spark: SparkSession, run_date, source, target) -> None:
    """Merge the next run date's user mart into the history of each user's current and home city."""
    CityHistory(spark, target).merge(
        marts.read_mart(spark, source, "user_mart"), run_date
    )


@command
def load_text(spark: SparkSession, source, target) -> None:
    """Parse events from a text source into typed columns."""
    layers.load_text_events(spark, source, target)


@command
def load_cities(spark: SparkSession, cities, target) -> None:
    """Validate and store the city list."""
    dimensions.load_cities(spark, cities, target)


@command
def load_places(spark: SparkSession, source, target) -> None:
    """Validate and store the venue list."""
    dimensions.load_places(spark, source, target)


@command
def zone_events(spark: SparkSession, source, cities, target) -> None:
    """Store every event with its nearest city."""
    dimensions.write_zoned_events(spark, source, load_zones(spark, cities), target)


@command
def rezone(spark: SparkSession, cities, target) -> None:
    """Apply a new version of the city list to the stored cities and zoned events."""
    dimensions.rezone(spark, cities, target)


@command
def store_log(spark: SparkSession, source, target) -> None:
    """Store the log as a table that supports merging updates."""
    corrections.EventLogTable(spark, target).create(read_log(spark, source))


@command
def merge_updates(spark: SparkSession, source, target) -> None:
    """Merge a batch of corrections into a stored log."""
    corrections.EventLogTable(spark, target).merge(read_updates(spark, source))


@command
def summarise_audience(spark: SparkSession, source, cities, target, days=None) -> None:
    """Merge raw date partitions into the daily summaries of each city's users."""
    summaries.summarise_audience(spark, source, load_zones(spark, cities), target, days)


@command
def stream(
    spark: SparkSession,
    job,
    source,
    cities,
    target,
    interval=None,
    files_per_batch=None,
) -> None:
    """Run a streaming job that updates a table as event files arrive in a directory."""
    streaming_job = STREAMS[job](spark, load_zones(spark, cities), target)
    streaming_job.start(source, files_per_batch, interval).awaitTermination()


@command
def stream_corrections(
    spark: SparkSession,
    log,
    source,
    cities,
    target,
    interval=None,
    files_per_batch=None,
) -> None:
    """Run a streaming job that corrects a log's daily counts per city as update files arrive in a directory."""
    streaming_job = CorrectedCounts(spark, load_zones(spark, cities), target)
    streaming_job.start_from(read_log(spark, log))
    streaming_job.start(source, files_per_batch, interval).awaitTermination()


@command
def report(
    spark: SparkSession, query, source, target=None, run_date=None, depth=None
) -> None:
    """Run a predefined query on a directory of tables; write the result to the target or show its first rows."""
    window_args = {
        name: value
        for name, value in (("run_date", run_date), ("depth", depth))
        if value is not None
    }
    if unsupported := set(window_args).difference(
        inspect.signature(QUERIES[query]).parameters
    ):
        raise SystemExit(f"{query} does not take {' or '.join(sorted(unsupported))}")
    result = QUERIES[query](spark, source, **window_args)
    if target:
        result.write.parquet(target)
    else:
        result.show(truncate=60)


def _add_options(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    if parameter.kind is parameter.VAR_KEYWORD:
        options = {
            name: option | {"default": argparse.SUPPRESS}
            for name, option in MART_RULE_OPTIONS.items()
        }
    else:
        overrides = (
            {"required": True}
            if parameter.default is parameter.empty
            else {"default": parameter.default}
        )
        options = {parameter.name: OPTIONS[parameter.name] | overrides}
    for name, option in options.items():
        parser.add_argument(f"--{name.replace('_', '-')}", **option)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="roamlake", description="Geo-analytics for a social network's event log."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, function in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            _add_options(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, creating a Spark session if none is given."""
    arguments = vars(build_parser().parse_args(argv))
    name = arguments.pop("command")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    labels = [
        str(arguments[key])
        for key in ("mart", "job", "query", "run_date", "depth")
        if arguments.get(key)
    ]
    COMMANDS[name](spark or get_spark_session("-".join([name, *labels])), **arguments)
