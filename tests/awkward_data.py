"""A small synthetic test dataset with deliberately corrupt rows and a high rate of edge cases.

One hot user accounts for a third of the rows. Timestamps are coarse, so they tie and fall exactly on boundaries. Users
share coordinates, are equidistant from two cities, and are located at a pole or on both sides of the antimeridian.
"""

from __future__ import annotations

import math
import random
from datetime import timedelta
from pathlib import Path

from tests.builders import (
    make_message,
    make_reaction,
    make_subscription,
    update,
    utc,
    write_tables,
)

USERS = range(1, 61)
HOT_USER_ID = 7
ERASED_USER_IDS = {3, 12, 20, 99}
DAYS = [
    "03-01",
    "03-28",
    "03-29",
    "04-02",
    "04-26",
    "05-01",
    "05-02",
    "05-03",
    "05-24",
    "05-30",
    "05-31",
    "06-01",
]
BASE_POSITIONS = [
    (-33.0, 151.0),
    (-33.006, 151.004),
    (-30.0, 141.0),
    (-32.0, 116.0),
    (-17.0, 179.9995),
    (89.998, 10.0),
    (0.0, 0.0),
    (-31.7, 128.9),
]
INVALID_POSITIONS = [
    None,
    None,
    None,
    (None, 151.0),
    (math.nan, 151.0),
    (151.0, -33.0),
    (-33.0, 999.0),
]
CITIES = [
    ("1", "Easton", "-33,0", "151,0", "Australia/Sydney"),
    ("9", "Old Easton", "-33.0", "151.0", "Australia/Sydney"),
    (" 02 ", ' "West"; End ', " -32 ", "+116,0", " Australia/Perth "),
    ("4", "Border East", "-30", "142", "Australia/Broken_Hill"),
    ("5", "Border West", "-30", "140", "australia/adelaide"),
    ("5", "Border West", "-30", "140", "Australia/Adelaide"),
    ("6", "Easton", "-17", "-179,5", None),
    ("7", "Île Verte", "-17", "179,5", "Pacific/Fiji"),
    ("7", "Île Verte Nord", "-16", "179,5", "Pacific/Fiji"),
    ("8", "Plains\nHalt", "-31,7", "128,9", "Australia/Eucla"),
    ("id", "city", "lat", "lng", "timezone"),
    ("10", "", "-20", "140", None),
    ("11\n", "Line Break", "-20", "140", None),
    ("12", "Too Far", "-90,5", "140", None),
    ("13", "Exponent", "-2e1", "140", None),
    (None, None, None, None, None),
]
REVISED_CITIES = [
    *CITIES[1:7],
    ("8", "Plains Halt", "-31,6", "128,8", None),
    ("20", "Polar", "90", "0", "UTC"),
]
TEXT_IDS = [
    "17",
    " 0017 ",
    "",
    None,
    "-4",
    "1" * 19,
    "9" * 18,
    "١٢",
    "12\n",
    "1 2",
    "junk",
]
TEXT_TIMESTAMPS = [
    "2022-05-31 23:59:59",
    " 2022-03-13T02:30:00.123456789Z ",
    "2020-02-29 00:00:00.5",
    "2022-02-29 00:00:00",
    "2022-05-31 24:00:00",
    "2022-05-31 23:59:60",
    "2022-05-31t10:00:00z",
    "2022-05-31 10:00:00+10:00",
    "0000-00-00 00:00:00",
    "2022-05-31",
    "  ",
    None,
]
TEXT_COORDINATES = [
    "-33,5",
    "+90",
    "90.0001",
    "-180,0",
    " 1.5 ",
    "1,2,3",
    ".5",
    "5.",
    "NaN",
    "1e1",
    "",
    None,
]


def _generate_position(
    rng: random.Random, user: int, day_index: int
) -> tuple[float, float]:
    home_index = (user + (day_index > 3 and user % 5 == 0)) % len(BASE_POSITIONS)
    is_travelling = (
        user == HOT_USER_ID
        or (user % 4 == 0 and day_index > 2)
        or (user % 2 and day_index == 11)
    )
    lat, lon = (
        rng.choice(BASE_POSITIONS[:4]) if is_travelling else BASE_POSITIONS[home_index]
    )
    if rng.random() < 0.3:
        return lat, lon
    lon_offset = rng.uniform(-180, 180) if lat > 89 else rng.gauss(0, 0.002)
    return (
        min(lat + rng.gauss(0, 0.002), 90 - rng.random() / 1e4),
        (lon + lon_offset + 180) % 360 - 180,
    )


def _generate_event(rng: random.Random, event_id: int) -> dict:
    user = HOT_USER_ID if rng.random() < 1 / 3 else rng.choice(USERS)
    day_index = rng.randrange(len(DAYS))
    quarter_hour = rng.choice([0, 1, 3, 62, 63, 64, 66, 93, 95])
    micros = rng.choice([0, 0, 0, 1, 500_000])
    event_ts = utc(f"2022-{DAYS[day_index]}") + timedelta(
        minutes=15 * quarter_hour, microseconds=micros
    )
    position = (
        rng.choice(INVALID_POSITIONS)
        if user > 54 or rng.random() < 0.15
        else _generate_position(rng, user, day_index)
    )
    partition_date = f"2022-{rng.choice(DAYS)}" if rng.random() < 0.1 else None
    message_id = rng.choice([None, *[1] * 3, *rng.sample(range(2, 300), 8)])
    type_draw = rng.random()
    if type_draw < 0.55:
        recipient = (
            rng.choice(USERS)
            if user == HOT_USER_ID
            else rng.choice([None, HOT_USER_ID, user + rng.randint(-2, 2) * 4])
        )
        ts_overrides = rng.choice(
            [{}] * 6
            + [
                {"datetime": event_ts - timedelta(hours=1)},
                {"datetime": event_ts, "message_ts": None},
            ]
        )
        return make_message(
            event_id,
            user,
            event_ts,
            position,
            recipient,
            partition_date,
            message_id=message_id,
            **ts_overrides,
        )
    if type_draw < 0.8:
        return make_reaction(
            event_id, user, event_ts, position, message_id, partition_date
        )
    channel = rng.choice([None, 1, 1, *range(10 + user % 6 * 3, 15 + user % 6 * 3)])
    return make_subscription(
        event_id,
        user,
        event_ts,
        position,
        rng.randrange(40) if user == HOT_USER_ID else channel,
        partition_date,
    )


def _maybe_corrupt_event(rng: random.Random, event: dict) -> dict:
    corruptions = [
        {"event_type": rng.choice([None, "", "Message", "message "])},
        {"event": None},
        {"event": event["event"] | {"message_from": None, "user": None}},
        {"event": event["event"] | {"message_ts": None, "datetime": None}},
        {"event": event["event"] | {"message_to": 3, "subscription_channel": 2}},
    ]
    return event | rng.choice(corruptions) if rng.random() < 0.05 else event


def events() -> list[dict]:
    rng = random.Random(1)
    rows = [
        _maybe_corrupt_event(rng, _generate_event(rng, event_id))
        for event_id in range(2_500)
    ]
    rows += rng.sample(rows, 100) + [rows[0]] * 300
    rng.shuffle(rows)
    return rows


def updates() -> list[dict]:
    rng = random.Random(2)
    rows = [
        update(
            update_id,
            f"2022-06-0{rng.randint(2, 4)}",
            _maybe_corrupt_event(
                rng, _generate_event(rng, rng.randrange(2_200, 2_550))
            ),
            deleted=rng.random() < 0.3,
        )
        for update_id in range(600)
    ]
    return rows + rng.sample(rows, 40)


def _generate_text_events(rng: random.Random) -> list[dict]:
    def make_row(event_id: int) -> dict:
        id_fields = [
            "message_id",
            "message_from",
            "message_to",
            "user",
            "subscription_channel",
        ]
        pick = rng.choice if event_id % 2 else lambda values: rng.choice(values[:2])
        payload = {name: pick(TEXT_IDS) for name in id_fields}
        payload |= {
            "message_ts": pick(TEXT_TIMESTAMPS),
            "datetime": pick(TEXT_TIMESTAMPS),
        }
        position = {"lat": pick(TEXT_COORDINATES), "lon": pick(TEXT_COORDINATES)}
        return (
            make_message(event_id, 1, "2022-05-31")
            | {"event": payload if event_id % 25 else None}
            | position
        )

    rows = [make_row(event_id) for event_id in range(200)]
    return rows + rows[:10]


def _generate_place_lines(rng: random.Random) -> list[tuple]:
    def make_line(place_id: int) -> str:
        lat, lon = _generate_position(rng, rng.choice([1, 2, 3, 5, 12]), 0)
        return f' {place_id} ;Café "{place_id}";{lat:.7f};{lon:.7f};{rng.choice(["UTC", "Mars/Base", ""])}'

    lines = [
        make_line(rng.randrange(1_500)).replace(".", rng.choice(".,"))
        for _ in range(2_000)
    ]
    return list(
        enumerate(
            [
                None,
                "",
                "id;name;lat;lng;timezone",
                "1;a;2;3",
                "1;a;2;3;;",
                "1; ;2;3;",
                *lines,
            ]
        )
    )


def write(folder: Path) -> str:
    rng = random.Random(3)
    return write_tables(
        folder,
        geo_events=events(),
        geo_cities=CITIES,
        geo_cities_revised=REVISED_CITIES,
        event_updates=updates(),
        text_events=_generate_text_events(rng),
        place_lines=_generate_place_lines(rng),
        erasure_requests=[
            *[
                (user, user, utc("2022-07-01") if user % 2 else None)
                for user in ERASED_USER_IDS
            ]
            * 2,
            (100, HOT_USER_ID, utc("2022-07-01 00:01")),
            (101, None, None),
        ],
    )
