"""Small input tables covering data quality edge cases. All data, including the corrupt lines, is synthetic.

Keys are skewed: one restaurant has a third of the reviews, and one review ID has hundreds of duplicates.
"""

import json
import math
from datetime import date, datetime, timedelta
from random import Random

NON_FINITE_VALUES = (None, math.nan, math.inf, -math.inf)
EDGE_CASE_TEXTS = (
    *(
        "",
        " ",
        "NA",
        "null",
        "007",
        "7",
        "#1",
        "\\",
        '"',
        '""',
        "it's",
        "a,b",
        'say "hi"',
        "back\\slash",
        '\\"',
    ),
    *(
        " padded ",
        "\ttab\t",
        "two\nlines",
        "two\r\nlines",
        "lone\rreturn",
        "\n",
        "end\r",
        "Café 北京 🍕",
        "x" * 20_000,
    ),
)
EDGE_CASE_DATES = (
    *(
        None,
        "",
        "2015-02-30",
        "2015-2-3",
        "2015",
        "03/04/2015",
        " 2015-03-04",
        "2015-03-4 ",
        "0000-01-01",
    ),
    *(
        "2012-12-31 23:59:59",
        "2013-01-01",
        "2018-12-31T10:00:00",
        "2019-12-30",
        "2019-12-31 23:59:59",
        "2020-01-01",
    ),
    *("2011-12-30 12:00:00", "2016-02-29junk", "1582-10-10", "2999-01-01"),
)
EDGE_CASE_CITIES = (
    *(
        ("philadelphia", "PA"),
        ("Philadelphia ", "PA"),
        ("Philadelphia", "MS"),
        (None, "PA"),
        ("Philadelphia", ""),
    ),
    ("St. Mary's/Été = 100%", "01"),
)
EDGE_CASE_COORDINATES = (
    *(
        (None, -75.16),
        (39.95, None),
        (math.nan, -75.16),
        (math.inf, 0.0),
        (0.0, 0.0),
        (-0.0, 0.0),
        (0.00724, -0.00724),
    ),
    *(
        (10.0, 179.999),
        (10.0, -179.999),
        (90.0, 0.0),
        (89.999, 120.0),
        (95.0, 200.0),
        (95.001, 200.0),
        (1e300, 1e300),
    ),
)
EDGE_CASE_CATEGORIES = (
    *(
        None,
        "",
        "restaurants",
        "Shopping, Pizza",
        "Restaurants",
        "Restaurants,, ,PIZZA, pizza ,Café",
    ),
    *(
        "Food Delivery, Latin American,Restaurants",
        "Restaurants, Korean, İndian",
        "Restaurants,\nThai",
    ),
)
EDGE_CASE_JSON_LINES = (
    *(
        "",
        " \t",
        "\r",
        "42",
        "null",
        "[]",
        '["a"]',
        "{}",
        '{"business_id":"cut",',
        "{'business_id':'single'}",
    ),
    *(
        '{"business_id":"comma",}',
        '{"business_id":"junk"} x',
        '{"business_id":"one"}{"business_id":"two"}',
    ),
    '{"business_id":5,"name":["a"],"stars":"4","review_count":2.5,"hours":{"business_id":"nested"}}',
)
CITY_COORDINATES = {
    ("Philadelphia", "PA"): (39.95, -75.16),
    ("Tampa", "FL"): (27.95, -82.46),
}
WEATHER_HEADERS = {
    "time": "time",
    "temperature_2m_max": "temperature_2m_max",
    "temperature_2m_mean": "temperature_2m_mean",
    "temperature_2m_min": "temperature_2m_min",
    "weather_code": "weather_code (wmo code)",
    "precipitation_sum": "precipitation_sum (inch)",
}
FIRST_DAY, DAYS = date(2017, 6, 1), 950


def generate_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate the rows of all six input tables, in file order."""
    rng = Random(seed)
    business_ids = ["007", "7", " ", "é", "a,b", "B0", *[f"b{i}" for i in range(74)]]
    business_lines = [
        line.encode()
        for line in _generate_json_lines(
            rng, _generate_businesses(rng, [*business_ids[:60], "new"])
        )
    ]
    business_lines += [b'{"business_id":"bytes","name":"a\xff\xe2\x82b"}', b"\xff"]
    archived_reviews = _generate_reviews(rng, business_ids, "r")
    incoming_reviews = _generate_reviews(rng, business_ids, "d") + rng.sample(
        archived_reviews, 100
    )
    return {
        "businesses": _generate_businesses(rng, business_ids),
        "reviews": archived_reviews,
        "weather_days": _generate_weather(rng),
        "business_lines": [{"line": line} for line in business_lines],
        "review_lines": [
            {"line": line}
            for line in _generate_json_lines(
                rng, incoming_reviews, odd_lines=("", " ", "{}")
            )
        ],
        "weather_lines": _generate_weather_lines(rng),
    }


def _maybe_edge_case(
    rng: Random, edge_cases: tuple, default: object, probability: float = 0.05
) -> object:
    return rng.choice(edge_cases) if rng.random() < probability else default


def _generate_businesses(rng: Random, business_ids: list[str]) -> list[dict]:
    rows = []
    for index, business_id in enumerate(
        [*business_ids, *rng.sample(business_ids, 15), None, None, ""]
    ):
        city, (latitude, longitude) = list(CITY_COORDINATES.items())[index % 4 == 3]
        coordinates = (
            latitude + 0.00362 * rng.randrange(6),
            longitude + 0.00362 * rng.randrange(6),
        )
        if 50 <= index < 50 + len(EDGE_CASE_COORDINATES):
            coordinates = EDGE_CASE_COORDINATES[index - 50]
        cuisines = rng.sample(["Pizza", "Thai", "Middle Eastern", "Cafes", "Bars"], 2)
        is_clean = index < 10
        rows.append(
            {
                "business_id": business_id,
                "name": (None, *EDGE_CASE_TEXTS)[index % (len(EDGE_CASE_TEXTS) + 1)],
                **dict(
                    zip(
                        ("city", "state"),
                        _maybe_edge_case(
                            rng, EDGE_CASE_CITIES, city, 0 if is_clean else 0.15
                        ),
                    )
                ),
                **dict(zip(("latitude", "longitude"), coordinates)),
                "stars": _maybe_edge_case(
                    rng,
                    NON_FINITE_VALUES,
                    rng.randint(2, 10) / 2,
                    0 if is_clean else 0.15,
                ),
                "review_count": _maybe_edge_case(
                    rng, (None, 0, -3), rng.randint(1, 500), 0 if is_clean else 0.1
                ),
                "categories": _maybe_edge_case(
                    rng,
                    EDGE_CASE_CATEGORIES,
                    ", ".join(["Restaurants", *cuisines]),
                    0 if is_clean else 0.3,
                ),
            }
        )
    return rows + rows[3:6]


def _generate_reviews(rng: Random, business_ids: list[str], prefix: str) -> list[dict]:
    rows = []
    for i in range(2400):
        written_at = datetime.combine(FIRST_DAY, datetime.min.time()) + timedelta(
            hours=rng.randrange(24 * DAYS)
        )
        business_id = (
            business_ids[0]
            if i % 3 == 0
            else business_ids[int(rng.random() ** 1.5 * (len(business_ids) - 3))]
        )
        review_id = _maybe_edge_case(
            rng, (None, "", f"{prefix}{i // 2}"), f"{prefix}{i}"
        )
        rows.append(
            {
                "review_id": _maybe_edge_case(
                    rng, (f"{prefix}-copied",), review_id, 0.15
                ),
                "business_id": _maybe_edge_case(
                    rng, (None, "", "unknown", "b1 "), business_id
                ),
                "user_id": _maybe_edge_case(
                    rng, (None, *EDGE_CASE_TEXTS[:-1]), f"u{rng.randrange(300)}"
                ),
                "stars": _maybe_edge_case(
                    rng, (*NON_FINITE_VALUES, 4.9, -0.5, 3e9), float(rng.randint(1, 5))
                ),
                "date": _maybe_edge_case(rng, EDGE_CASE_DATES, str(written_at)),
                **{
                    vote: _maybe_edge_case(rng, (None, -1), rng.randrange(3))
                    for vote in ("useful", "funny", "cool")
                },
                "text": _maybe_edge_case(rng, (None, *EDGE_CASE_TEXTS[:-1]), "Fine."),
                "received_at": written_at
                + timedelta(
                    days=_maybe_edge_case(rng, (-2, 6, 9, 13, 14, 200), 0, 0.2)
                ),
            }
        )
    rows += [
        {**row, **rng.choice([{}, {"stars": 1.0}, {"text": "Edited."}])}
        for row in rng.sample(rows, 90)
    ]
    return sorted(
        rows, key=lambda row: row["received_at"] + timedelta(days=rng.randrange(5))
    )


def _generate_weather(rng: Random) -> list[dict]:
    rows = []
    for offset in [*range(200), *range(225, DAYS), *rng.sample(range(DAYS), 60)]:
        mean_temp = _maybe_edge_case(rng, (32.0,), round(rng.uniform(20, 90), 1))
        rows.append(
            {
                "time": _maybe_edge_case(
                    rng, EDGE_CASE_DATES, str(FIRST_DAY + timedelta(offset)), 0.02
                ),
                "temperature_2m_max": _maybe_edge_case(
                    rng, NON_FINITE_VALUES, mean_temp + rng.randrange(12)
                ),
                "temperature_2m_mean": _maybe_edge_case(
                    rng, NON_FINITE_VALUES, mean_temp
                ),
                "temperature_2m_min": _maybe_edge_case(
                    rng, NON_FINITE_VALUES, mean_temp - rng.randrange(12)
                ),
                "weather_code": _maybe_edge_case(
                    rng, (None, -1), rng.choice((0, 3, 61))
                ),
                "precipitation_sum": _maybe_edge_case(
                    rng, NON_FINITE_VALUES, rng.choice((0.0, 0.0, 0.05, 0.1, 0.7))
                ),
            }
        )
    return rows


def _generate_json_lines(
    rng: Random, records: list[dict], odd_lines: tuple = EDGE_CASE_JSON_LINES
) -> list[str]:
    lines = list(odd_lines)
    for record in records:
        fields = [
            (name, value)
            for name, value in record.items()
            if value not in NON_FINITE_VALUES[1:]
        ]
        rng.shuffle(fields)
        text = json.dumps(dict(fields), ensure_ascii=rng.random() < 0.5, default=str)
        lines.append(_maybe_edge_case(rng, (f" {text}\r", f"\u00a0{text}\t"), text))
    rng.shuffle(lines)
    return lines


def _generate_weather_lines(rng: Random) -> list[dict]:
    files = {("Short", "XX"): ["latitude,longitude,elevation"]}
    for location, coordinates in {
        **CITY_COORDINATES,
        EDGE_CASE_CITIES[2]: ("north", 1),
        EDGE_CASE_CITIES[-1]: (0, 0),
    }.items():
        columns = rng.sample([*WEATHER_HEADERS, "wind"], 7)
        if location == EDGE_CASE_CITIES[-1]:
            columns.remove("temperature_2m_max")
        header = ",".join(WEATHER_HEADERS.get(name, name) for name in columns)
        body = [
            ",".join(str(day.get(name, 3)).replace("None", "") for name in columns)
            for day in _generate_weather(rng)
        ]
        body = [
            _maybe_edge_case(
                rng, ("", " ", line[:14], f"{line},extra", f"{line}\r", header), line
            )
            for line in body
        ]
        files[location] = [
            "latitude,longitude,elevation",
            "{},{},12".format(*coordinates),
            "",
            "",
            header,
            *body,
        ]
    indexed_lines = [
        (index, *location, line)
        for location, lines in files.items()
        for index, line in enumerate(lines)
    ]
    return [
        {"city": city, "state": state, "line": line}
        for _, city, state, line in sorted(indexed_lines)
    ]
