"""Test edge cases in distance calculations, date arithmetic and strict parsing."""

from __future__ import annotations

import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from roamlake.functions.geo import haversine_km, is_valid_position
from roamlake.functions.parsing import (
    parse_degrees,
    parse_id,
    parse_timezone,
    parse_utc_time,
)
from roamlake.functions.times import DayRange, utc_day, to_local_time, week_start
from tests.builders import make_df, utc


def evaluate(spark, schema: str, rows, expression) -> list:
    input_df = make_df(
        spark, schema, [row if isinstance(row, tuple) else (row,) for row in rows]
    )
    return input_df.select(expression).toArrow()[0].to_pylist()


def test_haversine_distances(spark):
    km_per_degree = 6371 * math.pi / 180
    cases = {
        (-33.5, 151.2, -33.5, 151.2): 0,
        (0.0, 179.5, 0.0, -179.5): km_per_degree,
        (89.5, 0.0, 89.5, 180.0): km_per_degree,
        (12.3, 45.6, -12.3, -134.4): 180 * km_per_degree,
        (None, 1.0, 2.0, 3.0): None,
    }
    actual = evaluate(
        spark, "a double, b double, c double, d double", cases, haversine_km(*"abcd")
    )
    assert actual == pytest.approx(list(cases.values()))


def test_position_bounds_are_inclusive(spark):
    valid = [(90.0, -180.0), (0.0, 0.0)]
    invalid = [(90.01, 0.0), (0.0, 999.0), (math.nan, 0.0), (1.0, None)]
    assert (
        evaluate(spark, "lat double, lon double", valid + invalid, is_valid_position())
        == [True] * 2 + [False] * 4
    )


@pytest.mark.parametrize(
    "parse, accepted, rejected",
    [
        (
            parse_id,
            {" 007 ": 7, "9" * 18: 10**18 - 1},
            ["1" * 19, "-1", "1\n", "١", "", None],
        ),
        (
            lambda text: parse_degrees(text, 90),
            {"-33,5": -33.5, "+90.0": 90},
            ["90,01", ".5", "1e1", "NaN", "1,2,3"],
        ),
        (
            parse_timezone,
            {" Australia/Eucla ": "Australia/Eucla"},
            ["australia/perth", "Australia/Gold Coast", "+10"],
        ),
        (
            parse_utc_time,
            {"2022-03-13T02:30:00.123456789Z": utc("2022-03-13 02:30:00.123456")},
            [
                "2022-02-29 00:00:00",
                "2022-05-31 24:00:00",
                "2022-05-31",
                "2022-05-31 10:00:00+10:00",
            ],
        ),
    ],
    ids=["id", "degrees", "timezone", "time"],
)
def test_parsers(spark, parse, accepted, rejected):
    actual = evaluate(spark, "text string", [*accepted, *rejected], parse("text"))
    assert actual == [*accepted.values(), *[None] * len(rejected)]


def test_weeks_start_on_monday_in_utc(spark):
    timestamps = map(
        utc, ["2022-05-01 23:59:59.999999", "2022-05-02", "1969-12-28 23:59:59.5"]
    )
    mondays = [date(2022, 4, 25), date(2022, 5, 2), date(1969, 12, 22)]
    assert (
        evaluate(spark, "ts timestamp", timestamps, week_start(utc_day("ts")))
        == mondays
    )


def test_local_hour_repeats_when_daylight_saving_ends(spark):
    timestamps = map(utc, ["2022-04-02 15:30", "2022-04-02 16:30"])
    local_times = evaluate(
        spark,
        "ts timestamp",
        timestamps,
        to_local_time("ts", F.lit("Australia/Sydney")),
    )
    assert local_times == [utc("2022-04-03 02:30")] * 2


def test_day_ranges():
    window = DayRange.lookback(date(2022, 5, 31), 30)
    assert (
        window
        == DayRange.parse("2022-05-02..2022-05-31")
        == DayRange.parse(str(window))
    )
    assert not window.overlaps(DayRange.following(window.last, 1))
    june_range = DayRange.parse("2022-06-02..2022-06-09")
    overlapping_range = DayRange.parse("2022-05-31..2022-06-01")
    assert DayRange.merged([june_range, overlapping_range, window, window]) == [
        DayRange(window.first, overlapping_range.last),
        june_range,
    ]
    assert DayRange.of_day_numbers(-(2**31), 2**31) == DayRange()
    with pytest.raises(ValueError):
        DayRange.lookback(window.last, 0)
