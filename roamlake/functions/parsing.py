"""Strict parsers for manually entered and exported text. Invalid values become null."""

from __future__ import annotations

import functools

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F

from roamlake.functions.columns import ColumnOrName

ID_PATTERN = r"\A[0-9]{1,18}\z"
DECIMAL_PATTERN = r"\A[+-]?[0-9]+([.,][0-9]+)?\z"
TIME_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,9})?Z?\z"

# Fixed-offset IANA names that Spark accepts although the JVM does not list them.
EXTRA_TIMEZONES = ("EST", "GMT+0", "GMT-0", "HST", "MST")


def trim_to_null(text: ColumnOrName) -> Column:
    """Trim surrounding spaces, returning null if the result is empty."""
    return F.nullif(F.trim(text), F.lit(""))


def _trim_if_matches(text: ColumnOrName, pattern: str) -> Column:
    return F.when(F.trim(text).rlike(pattern), F.trim(text))


def parse_id(text: ColumnOrName) -> Column:
    """Parse an id of 1 to 18 ASCII digits, which always fits in a bigint."""
    return _trim_if_matches(text, ID_PATTERN).try_cast("bigint")


def parse_degrees(text: ColumnOrName, limit: int) -> Column:
    """Parse a plain decimal between ``-limit`` and ``limit``, with a comma or a point as the separator."""
    value = F.translate(_trim_if_matches(text, DECIMAL_PATTERN), ",", ".").try_cast(
        "double"
    )
    return F.when(F.abs(value) <= limit, value)


def parse_utc_time(text: ColumnOrName) -> Column:
    """A real UTC time such as ``2022-05-31 23:59:59`` or ``2022-05-31T23:59:59.5Z``, cut to microseconds."""
    return F.regexp_replace(
        _trim_if_matches(text, TIME_PATTERN), r"([0-9])\z", "$1Z"
    ).try_cast("timestamp")


@functools.cache
def _timezone_names() -> str:
    jvm = SparkContext.getOrCreate()._jvm
    zone_ids = (
        jvm.java.time.ZoneId.getAvailableZoneIds().toString().strip("[]").split(", ")
    )
    return " ".join(
        sorted(
            {name for name in zone_ids if not name.startswith("SystemV/")}.union(
                EXTRA_TIMEZONES
            )
        )
    )


def parse_timezone(text: ColumnOrName) -> Column:
    """Parse a case-sensitive IANA zone name, validated against the JVM's list so it cannot fail a downstream job."""
    return F.when(
        F.array_contains(F.split(F.lit(_timezone_names()), " "), F.trim(text)),
        F.trim(text),
    )
