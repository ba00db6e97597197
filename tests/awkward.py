"""Small edge-case tables covering ties, nulls, duplicates, window and day boundaries, poles and malformed JSON.

All data, including the corrupted text, is synthetic.
"""

import json
from datetime import timedelta
from random import Random

from tests.building import at, make_temp_rows

CITY_NAME_SAMPLES = ["Aabrenor"] * 5 + [
    "Oskavel",
    "Oskavel",
    "AABRENOR",
    " Oskavel",
    "",
    "St. `Ives",
    "é",
    "é",
    "～",
    "𝒜",
]
DESCRIPTION_SAMPLES = [
    "rain",
    "rain",
    "rain",
    " RAIN ",
    "fog",
    "Fog",
    "",
    "  ",
    "\tfog",
    None,
]

EDGE_CASE_JSON = [
    "",
    " ",
    "null",
    "7",
    '"text"',
    "{}",
    "[]",
    "<html>",
    '[{"name": "Oskavel", "main": {"temp": 1}}]',
    '{"name": "Oskavel", "main": {"temp": 1',
    '{"name": "Oskavel", "main": {"temp": 1}} and more',
    '{"name": "Oskavel", "main": {"temp": 1}}{}',
    '{"name": "Oskavel", "main": {"temp": 1}}, {}',
    '{"name": "Oskavel", "main": {"temp": 1,}}',
    '{"name": "Oskavel", "main": {"temp": NaN}}',
    "{'name': 'Oskavel', 'main': {'temp': 1}}",
    ' {"name": "Osk\\u0061vel", "main": {"temp": 2e1}, "a.b": [[{"c\\"d": "x\\\\"}], true], "": {"1": -0.5}}\n',
    '{"Name": "Oskavel", "MAIN": {"temp": 1}, "message": 404}',
    '{"message": "city not found"}',
    '{"message": {"code":1}}',
]

EDGE_CASE_FIELDS = [
    {"name": 7},
    {"name": None},
    {"name": True},
    {"main": None},
    {"main": [1]},
    {"main": {"temp": "21.5", "humidity": 60}},
    {"main": {"temp": True, "humidity": 55.0}},
    {"main": {"temp": 3, "humidity": 2**31}},
    {"wind": "calm"},
    {"sys": None},
    {"weather": []},
    {"weather": None},
    {"weather": {"description": "rain"}},
    {"weather": [5, {"description": "rain"}]},
    {"weather": [{"description": "fog"}, 5]},
    {"weather": [{"description": 3}]},
    {"id": "1"},
    {"dt": 1.5},
]


def generate_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every table in a data directory, keyed by table name."""
    rng = Random(seed)
    polled_cities = _generate_roster(rng)
    return {
        "raw_messages": _generate_messages(rng),
        "api_responses": _generate_responses(rng),
        "flat_observations": [_random_observation(rng) for _ in range(500)] * 2
        + [(None,) * 6],
        "archive_objects": _generate_archive_objects(rng),
        "temp_series": _add_mismatched_window_ends(
            _generate_temp_series(rng, [city[1] for city in polled_cities])
        ),
        "count_series": _add_mismatched_window_ends(_generate_count_series(rng)),
        "polled_cities": polled_cities,
    }


def _maybe_null(rng: Random, value):
    return None if rng.random() < 0.06 else value


def _random_temperature(rng: Random) -> float:
    return (
        rng.choice([-999.0, 293.25, -90.0, 60.0])
        if rng.random() < 0.05
        else rng.randrange(20, 100) / 4
    )


def _random_observation(rng: Random) -> tuple:
    return (
        _maybe_null(rng, rng.choice(CITY_NAME_SAMPLES)),
        _maybe_null(rng, rng.choice(["XA", "XB"])),
        _maybe_null(rng, _random_temperature(rng)),
        _maybe_null(rng, rng.choice([-1, 0, 30, 50, 70, 90, 100, 101])),
        _maybe_null(rng, rng.choice([-1.0, 0.0, 1.5, 2.5, 4.0, 9.0])),
        rng.choice(DESCRIPTION_SAMPLES),
    )


def _random_payload(rng: Random) -> str:
    if rng.random() < 0.12:
        return rng.choice(EDGE_CASE_JSON)
    city, country, temperature, humidity, wind, description = _random_observation(rng)
    body = {
        "weather": [{"description": description}],
        "main": {"temp": temperature, "humidity": humidity},
        "wind": {"speed": wind},
        "sys": {"country": country},
        "id": rng.randrange(8),
        "dt": rng.randrange(40),
        "name": city,
    }
    return json.dumps(
        body | (rng.choice(EDGE_CASE_FIELDS) if rng.random() < 0.2 else {}),
        ensure_ascii=bool(humidity),
    )


def _generate_messages(rng: Random) -> list[tuple]:
    rows = []
    for message_id in rng.sample(range(-500, 500), 700):
        delivery_index, delivery = rng.choice(list(enumerate([-3, 2, 9, 10, 11])))
        lateness_s = rng.choice([0] * 8 + [600, 4_000])
        event_time = at(
            -70 + 28 * delivery_index,
            10 * rng.randrange(190) - lateness_s + rng.choice([0, 0, 0, 9.999]),
        )
        payload = (
            rng.choice([None, b'{"name": "\xff"}'])
            if rng.random() < 0.02
            else _random_payload(rng).encode()
        )
        delay = timedelta(seconds=rng.choice([-2, 0, 0.000006, 75]))
        rows.append((message_id, delivery, event_time, event_time + delay, payload))
    return rows


def _generate_responses(rng: Random) -> list[tuple]:
    return [
        (
            response_id,
            at(-5, 15 * rng.randrange(48)),
            rng.choice([*CITY_NAME_SAMPLES, "Nowhere"]),
            rng.choice([200] * 5 + [404, 500, None]),
            _maybe_null(rng, _random_payload(rng)),
            rng.choice([None, None, "", "timed out"]),
        )
        for response_id in rng.sample(range(1_000), 400)
    ]


def _generate_archive_objects(rng: Random) -> list[tuple]:
    fields = [
        "city",
        "country",
        "temperature_c",
        "humidity",
        "wind_speed",
        "weather_description",
    ]
    edge_case_times = [
        "2024-02-30T00:00:00+00:00",
        "2024-01-01T24:00:00+00:00",
        "2024-01-01T00:00:60+00:00",
        None,
        5,
    ]
    edge_case_times += [
        "2024-01-01T00:00:00Z",
        "2024-01-01T00:00:00.123+00:00",
        "2024-01-01T00:00:00+00:00\n",
    ]
    overrides = [{"city": 7}, {"humidity": 55.5}, {"temperature_c": "1"}]
    overrides += [{"event_time": event_time} for event_time in edge_case_times]
    rows = []
    for i in range(700):
        event_time = at(20 * rng.randrange(-72, 144), rng.choice([0, 0, -0.000001]))
        record = dict(zip(fields, _random_observation(rng), strict=True)) | {
            "event_time": f"{event_time.isoformat()}+00:00"
        }
        record |= rng.choice(overrides) if rng.random() < 0.1 else {}
        archived_at = event_time + timedelta(seconds=1)
        prefix = (
            rng.choice(["", "stray/"])
            if i % 50 == 0
            else f"{archived_at:year=%Y/month=%m/day=%d/}"
        )
        rows.append(
            (
                f"{prefix}{i}.json",
                rng.choice(EDGE_CASE_JSON) if i % 23 == 0 else json.dumps(record),
            )
        )
    return rows


def _generate_temp_series(rng: Random, city_names: list[str]) -> list[tuple]:
    rows = []
    for city in [None, *dict.fromkeys(CITY_NAME_SAMPLES)]:
        minute, value, repeats_left = rng.choice([-3_000, -1_500, -120, -40]), 20.0, 0
        for _ in range(rng.choice([1, 2, 90, 150])):
            minute += rng.choice(
                [1] * 60 + [2, 3, 30, 31, 60, 1_440 if minute < -1_000 else 1]
            )
            repeats_left = (
                repeats_left - 1
                if repeats_left
                else rng.choice([0] * 30 + [18, 19, 40])
            )
            value = value if repeats_left else _random_temperature(rng)
            rows.append((min(minute, 200), city, _maybe_null(rng, value)))
    rows += [
        (minute, city, rng.choice([value, value, None, 20.0]))
        for minute, city, value in rows[::17]
    ]
    for city_name in city_names:
        if city_name not in CITY_NAME_SAMPLES and rng.random() < 0.9:
            minute = rng.choice([100] * 6 + [190, 191, 200])
            rows.append(
                (
                    minute,
                    city_name,
                    rng.choice(
                        [5.0, 19.75, 20.0, 20.0, 24.0, 24.0, 28.0, 28.0, 33.0, 33.0]
                    ),
                )
            )
    return make_temp_rows([*rows, (201, "Only nulls", None)])


def _generate_count_series(rng: Random) -> list[tuple]:
    offsets_s = [10 * rng.randrange(-250, 250) for _ in range(400)] + [2_600, 2_600]
    return [
        (at(seconds=offset), at(seconds=offset + 10), rng.randrange(50))
        for offset in offsets_s
    ]


def _add_mismatched_window_ends(windows: list[tuple]) -> list[tuple]:
    """Append a duplicate of every 25th window, with an end time that is inconsistent with its start."""
    return [
        *windows,
        *[
            (start, end + timedelta(minutes=5), *rest)
            for start, end, *rest in windows[::25]
        ],
    ]


def _generate_roster(rng: Random) -> list[tuple]:
    across_date_line = [
        (-14.0 + step / 50, (355.0 + step * 0.4) % 360 - 180) for step in range(25)
    ]
    around_pole = [(rng.uniform(89.3, 90), rng.uniform(-180, 180)) for _ in range(12)]
    dense_cluster = [
        (rng.choice([0.0, 0.2, 0.6]), rng.choice([0.0, -0.0, 0.3])) for _ in range(20)
    ]
    coordinates = [
        *across_date_line,
        *around_pole,
        *dense_cluster,
        (40.0, 40.0),
        (None, 3.0),
        (3.0, None),
    ]
    city_ids = rng.sample(range(1_000), len(coordinates))
    return [
        (
            city_id,
            (
                rng.choice(CITY_NAME_SAMPLES)
                if rng.random() < 0.25
                else f"Place {city_id}"
            ),
            "XA",
            latitude,
            longitude,
            rng.choice([None, -36_000, 0, 19_800, 20_701, 43_200]),
        )
        for city_id, (latitude, longitude) in zip(city_ids, coordinates, strict=True)
    ]
