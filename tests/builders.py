"""Builders for test input tables. All users, messages, cities and venues in the tests are synthetic."""

from __future__ import annotations

import math
import os
import time
from collections.abc import Iterable
from datetime import date, datetime, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
PAYLOAD_FIELDS = {
    "message_id": pa.int64(),
    "message_from": pa.int64(),
    "message_to": pa.int64(),
    "message_ts": TIMESTAMP_TYPE,
    "datetime": TIMESTAMP_TYPE,
    "user": pa.int64(),
    "subscription_channel": pa.int64(),
}
LOG_FIELDS = {
    "event_id": pa.int64(),
    "event": pa.struct(
        PAYLOAD_FIELDS | {"reaction_type": pa.string(), "message": pa.string()}
    ),
    "event_type": pa.string(),
    "lat": pa.float64(),
    "lon": pa.float64(),
    "date": pa.date32(),
}
CITY_FIELDS = dict.fromkeys(["id", "city", "lat", "lng", "timezone"], pa.string())
SCHEMAS = {
    "geo_events": LOG_FIELDS,
    "event_updates": {
        "update_id": pa.int64(),
        "received_at": TIMESTAMP_TYPE,
        "deleted": pa.bool_(),
    }
    | LOG_FIELDS,
    "text_events": LOG_FIELDS
    | {
        "event": pa.struct(dict.fromkeys(PAYLOAD_FIELDS, pa.string())),
        "lat": "string",
        "lon": "string",
    },
    "geo_cities": CITY_FIELDS,
    "geo_cities_revised": CITY_FIELDS,
    "place_lines": {"line_id": pa.int64(), "line": pa.string()},
    "erasure_requests": {
        "request_id": pa.int64(),
        "user_id": pa.int64(),
        "requested_at": TIMESTAMP_TYPE,
    },
}

EASTON = (-33.0, 151.0)
WESTON = (-32.0, 116.0)
MIDWAY = (-35.0, 138.5)
CITIES = [
    ("1", "Easton", "-33,0", "151,0", "Australia/Sydney"),
    ("2", "Weston", "-32,0", "116,0", "Australia/Perth"),
    ("3", "Mid Way", "-35,0", "138,5", "Australia/Adelaide"),
]


def utc(moment: str | datetime) -> datetime:
    return (
        datetime.fromisoformat(moment).replace(tzinfo=timezone.utc)
        if isinstance(moment, str)
        else moment
    )


def _make_event(
    event_id: int,
    event_type: str,
    event_ts: datetime,
    where,
    filed: str | None,
    payload: dict,
) -> dict:
    lat, lon = where or (None, None)
    partition_date = date.fromisoformat(filed) if filed else event_ts.date()
    return {
        "event_id": event_id,
        "event": payload,
        "event_type": event_type,
        "lat": lat,
        "lon": lon,
        "date": partition_date,
    }


def make_message(
    event_id, user, event_ts, where=EASTON, to=None, filed=None, **overrides
) -> dict:
    payload = {
        "message_id": event_id,
        "message_from": user,
        "message_to": to,
        "message_ts": utc(event_ts),
    }
    return _make_event(
        event_id, "message", utc(event_ts), where, filed, payload | overrides
    )


def make_reaction(
    event_id, user, event_ts, where=EASTON, message_id=None, filed=None
) -> dict:
    payload = {
        "message_id": message_id,
        "message_from": user,
        "datetime": utc(event_ts),
    }
    return _make_event(event_id, "reaction", utc(event_ts), where, filed, payload)


def make_subscription(
    event_id, user, event_ts, where=EASTON, channel=None, filed=None
) -> dict:
    payload = {"user": user, "subscription_channel": channel, "datetime": utc(event_ts)}
    return _make_event(event_id, "subscription", utc(event_ts), where, filed, payload)


def update(
    update_id: int, received_at: str, event: dict, deleted: bool = False
) -> dict:
    version = (
        {"event_id": event["event_id"], "date": event["date"]} if deleted else event
    )
    return {
        "update_id": update_id,
        "received_at": utc(received_at),
        "deleted": deleted,
    } | version


def write_rows(path: Path, table_name: str, rows: Iterable[dict | tuple]) -> str:
    """Write dicts or tuples to a single Parquet file using the named table's schema."""
    schema = pa.schema(SCHEMAS[table_name])
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)
    return str(path)


def write_tables(folder: Path, geo_events=(), geo_cities=CITIES, **other_tables) -> str:
    """Write all input tables to ``folder``. Tables without supplied rows are written empty."""
    rows_by_table = {"geo_events": geo_events, "geo_cities": geo_cities} | other_tables
    for table_name in SCHEMAS:
        write_rows(
            folder / f"{table_name}.parquet",
            table_name,
            rows_by_table.get(table_name, ()),
        )
    return str(folder)


def write_date_partitions(folder: Path, events: Iterable[dict]) -> str:
    """Write an event log partitioned by date, with file modification times in date order."""
    pq.write_to_dataset(
        pa.Table.from_pylist(list(events), pa.schema(LOG_FIELDS)),
        folder,
        partition_cols=["date"],
    )
    for age, file in enumerate(sorted(folder.rglob("*.parquet"), reverse=True)):
        os.utime(file, (0, time.time() - age))
    return str(folder)


def write_city_file(path: Path, cities=CITIES) -> str:
    path.write_text(
        "\n".join(";".join(row) for row in [tuple(CITY_FIELDS), *cities]) + "\n",
        encoding="utf-8",
    )
    return str(path)


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def to_sorted_tuples(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the rows as sorted tuples, nulls last, with timestamps in UTC."""
    selected = data.select(list(columns)) if columns else data
    table = selected.toArrow() if isinstance(selected, DataFrame) else selected
    rows = zip(*[column.to_pylist() for column in table.columns])
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def north_of(position: tuple[float, float], km: float) -> tuple[float, float]:
    return position[0] + math.degrees(km / 6371), position[1]


def get_parquet_mtimes(folder: Path | str) -> dict[str, int]:
    """Map each Parquet file under ``folder`` to its modification time, so tests can detect rewrites."""
    return {
        str(file): file.stat().st_mtime_ns for file in Path(folder).rglob("*.parquet")
    }
