"""Generate a small warehouse of edge cases, dense enough that they also occur in combination.

All data is synthetic, and the malformed text is intentional.
"""

import random
from datetime import date, datetime, timedelta

from skyledger.schemas import SOURCE_FIELDS
from tests.support import (
    bronze_row,
    csv_line,
    date_rows,
    digest,
    fact_row,
    raw_flight,
    silver_row,
)

NULL_LIKE_VALUES = [None, "", " ", "NULL", "None", "\tnull ", "n/a"]
RAW_NUMBERS = [
    "0",
    "0.00",
    "1",
    "1.00",
    "1.9",
    "-5.00",
    "+7",
    "14.99",
    "15",
    " 15.00\t",
    "2.",
    ".5",
    "-.9",
    "1e1",
    "1.5e1",
    "1e999",
    "3000000000",
    "99999999999999999999",
    "1,204.00",
    "NaN",
    "Infinity",
    "1d",
    "0x10",
    "--1",
    "١٢",
    ".",
]
RAW_TIMES = [
    "856",
    "08:56",
    "856.00",
    "5",
    "0000",
    "2359",
    "2400",
    "2430",
    "1275",
    "9999",
    "11590",
    " 0856",
    "x12",
    ".5",
]
RAW_DATES = [
    "2024/01/09",
    "1/8/2024",
    "2024-1-8",
    "2024-02-29",
    "2023-02-29",
    "2062-01-08",
    "1979-12-31",
    "1980-01-01",
    " 2024-01-10 ",
    "2024-01-08 00:00",
    "2024-01/08",
    "24-01-08",
    "13/1/2024",
    "2024-00-10",
    "it's",
]
RAW_CODES = [
    "AAA",
    "BBB",
    "aaa",
    " CCC ",
    "Zoë",
    'a "b", c',
    "x||y",
    "12.00",
    "%s",
    "😀",
]
RAW_IDS = [
    "101",
    "102",
    "103.00",
    " 104",
    "0",
    "0.4",
    "1e2",
    "1.05e2",
    "5000000000",
    "-3",
]
RAW_VALUES_BY_FIELD = {
    "flightdate": RAW_DATES,
    **dict.fromkeys(
        ["crsdeptime", "deptime", "crsarrtime", "arrtime", "wheelsoff"], RAW_TIMES
    ),
    **dict.fromkeys(
        [
            "origin",
            "dest",
            "reporting_airline",
            "tail_number",
            "origincityname",
            "div1airport",
        ],
        RAW_CODES,
    ),
    **dict.fromkeys(
        [
            "originairportid",
            "destairportid",
            "dot_id_reporting_airline",
            "originstatefips",
        ],
        RAW_IDS,
    ),
    **dict.fromkeys(
        ["year", "quarter", "month", "dayofmonth", "dayofweek"], RAW_NUMBERS
    ),
    **dict.fromkeys(["cancelled", "diverted", "flights"], RAW_NUMBERS),
    **dict.fromkeys(
        ["arrdel15", "arrdelayminutes", "distance", "carrierdelay"], RAW_NUMBERS
    ),
    **dict.fromkeys(
        ["depdelay", "arrdelay"], [value for value in RAW_NUMBERS if len(value) < 10]
    ),
}
AIRLINES = {1: "ZZ", 2: "07", 5: "zz", 6: "Éa", 9: "NO"}
AIRPORTS = {1: "AAA", 2: "BBB", 4: "BBB", 7: "CCC", 8: "DDD"}
CITIES = {1: "Alder", 2: "Birch", 7: "Cedar"}
ROUTES = {1: "AAA-BBB", 2: "BBB-AAA", 3: "AAA-CCC", 10: "CCC-BBB", 11: "DDD-AAA"}
FIRST_DAY = date(2024, 10, 28)
LOADED_AT = datetime(2025, 1, 1)


def generate_edge_case_tables(seed):
    rng = random.Random(seed)
    return {
        "csv_lines": _make_csv_lines(rng),
        "bronze_manifest": _make_manifest_rows(),
        "bronze_flights": _make_bronze_rows(rng),
        "silver_flights": [
            _make_silver_row(rng, silver_id)
            for silver_id in rng.sample(range(-50, 5000), 250)
        ],
        "fact_flight": _make_fact_rows(rng),
        "dim_date": date_rows(FIRST_DAY, 100),
        "dim_airline": [
            {
                "airline_key": key,
                "reporting_airline": code,
                "dot_id_reporting_airline": key,
            }
            for key, code in AIRLINES.items()
        ],
        "dim_airport": [
            {
                "airport_key": key,
                "airport_id": 100 + key,
                "airport_code": code,
                "city_name": CITIES.get(key),
            }
            for key, code in AIRPORTS.items()
        ],
        "dim_route": [
            {
                "route_key": key,
                "origin_airport_key": key,
                "destination_airport_key": 2,
                "route_code": code,
            }
            for key, code in ROUTES.items()
        ],
        "filter_requests": [
            _make_filter_request(rng, request_id)
            for request_id in rng.sample(range(-99, 9999), 70)
        ],
        "risk_requests": [
            _make_query_request(rng, request_id) for request_id in range(120)
        ],
        "csv_next_delivery": _make_next_delivery(rng),
    }


def _make_dirty_flight(rng):
    overrides = {
        name: rng.choice(values + NULL_LIKE_VALUES)
        for name, values in RAW_VALUES_BY_FIELD.items()
        if rng.random() < 0.2
    }
    return raw_flight(**overrides)


def _make_file_lines(rng, fields, count):
    lines = [csv_line(fields)]
    for _ in range(count):
        flight = _make_dirty_flight(rng)
        line = csv_line(flight.get(field.strip().lower()) for field in fields)
        truncated = line[: rng.randrange(len(line))]
        extra_field = line + "extra,"
        misquoted = line.replace('",', '"x,', 7)
        unquoted = line.replace('"', "")
        variants = [
            "",
            " ",
            truncated,
            extra_field,
            lines[0],
            lines[-1],
            misquoted,
            None,
            unquoted,
            line[:-1],
            line[:-4],
        ]
        lines.append(rng.choice(variants) if rng.random() < 0.3 else line)
    return lines


def _make_csv_lines(rng):
    shuffled = rng.sample(SOURCE_FIELDS[:61], 61)
    files = {
        "flights_2024_01.csv": _make_file_lines(rng, SOURCE_FIELDS, 60),
        "flights_2024_02 [copy] 100%+é.csv": [
            None,
            *_make_file_lines(rng, [field.upper() for field in shuffled], 60),
        ],
        "flights_2024_03.csv": [None, None],
        "flights_2025_01.csv": _make_file_lines(rng, SOURCE_FIELDS, 0),
        "flights_2025_02.csv": _make_file_lines(
            rng, [" Origin ", "", "Unknown", *SOURCE_FIELDS[:50]], 40
        ),
        "flights_2026_01.csv": [None],
        "flights_2027_01.csv": ["", "a,b", ""],
        "flights_2024_04.tmp": _make_file_lines(rng, SOURCE_FIELDS, 3),
        "_late:reports 12345.csv": _make_file_lines(rng, SOURCE_FIELDS[:56], 40),
        "FLIGHTS_2024_05.CSV": _make_file_lines(rng, SOURCE_FIELDS, 3),
    }
    return _to_archive_rows(rng, files)


def _make_next_delivery(rng):
    files = {
        "flights_2024_01.csv": _make_file_lines(rng, SOURCE_FIELDS, 20),
        "flights_2024_03.csv": _make_file_lines(
            rng, [field.lower() for field in SOURCE_FIELDS], 30
        ),
        "flights_2024_04.csv": _make_file_lines(rng, SOURCE_FIELDS, 30),
        "flights_2025_01.csv": _make_file_lines(rng, SOURCE_FIELDS, 10),
        "flights_2025_02.csv": [None],
        "flights_2025_03.tmp": _make_file_lines(rng, SOURCE_FIELDS, 3),
    }
    return _to_archive_rows(rng, files)


def _to_archive_rows(rng, files):
    rows = [
        {"file_name": name, "line_no": 3 * index - 10, "line_text": line}
        for name, lines in files.items()
        for index, line in enumerate(lines)
    ]
    return rng.sample(rows, len(rows))


def _make_manifest_rows():
    entries = [
        ("flights_2024_01.csv", "FAILED", None),
        ("flights_2025_02.csv", "SUCCESS", None),
        ("flights_2025_01.csv", "success", 9),
        ("flights_2026_01.csv", "SUCCESS", 5),
        ("gone.csv", "SUCCESS", 7),
    ]
    # Additional entries for the same files: older ones with higher ids, and a newer one that failed.
    extra_entries = [
        ("gone.csv", "SUCCESS", 8, -1),
        ("flights_2025_02.csv", "SUCCESS", 3, -1),
        ("flights_2025_02.csv", "FAILED", 4, 1),
    ]
    return [
        {
            "file_id": 2 * index,
            "filename": name,
            "status": status,
            "row_count": row_count,
            "ingested_at": LOADED_AT + timedelta(*day_offset),
        }
        for index, (name, status, row_count, *day_offset) in enumerate(
            entries + extra_entries
        )
    ]


def _make_bronze_rows(rng):
    files = [
        "flights_2024_01.csv",
        "flights_2024_03.csv",
        "flights_2025_01.csv",
        "flights_2025_02.csv",
        "unlisted.csv",
    ]
    flights = [_make_dirty_flight(rng) for _ in range(300)]
    flights += [
        raw_flight(div1airport="a||", div1airportid="b"),
        raw_flight(div1airport="a", div1airportid="||b"),
    ]
    flights += [raw_flight(div2airport=""), raw_flight(), *rng.choices(flights, k=40)]
    return [
        bronze_row(
            bronze_id, rng.randrange(1, 400), source_file=rng.choice(files), **flight
        )
        | {"source_year": rng.choice([None, 999, 2024, 2025])}
        for bronze_id, flight in zip(
            rng.sample(range(-20, 9000), len(flights)), flights
        )
    ]


def _value_or_null(rng, value, non_null_rate=0.9):
    return value if rng.random() < non_null_rate else None


def _random_time(rng):
    return _value_or_null(
        rng,
        f"{rng.choice([0, 1, 6, 7, 8, 9, 12, 22, 23]):02d}:{rng.randrange(0, 60, 5):02d}",
    )


def _delay(rng):
    boundary_values = [-45, -30, -16, -1, 0, 0, 5, 14.5, 15, 20, 180, 2000]
    return _value_or_null(
        rng, rng.choice([*boundary_values, rng.randrange(-80, 400) / 4])
    )


def _make_silver_row(rng, silver_id):
    airport_fields = {}
    for prefix in ("origin", "destination"):
        airport_fields[f"{prefix}_airport_id"] = rng.choice(
            [101, 102, 104, 107, 300, 301]
        )
        airport_fields[f"{prefix}_airport_code"] = rng.choice(
            ["AAA", "BBB", "CCC", "ñ"]
        )
        airport_fields[f"{prefix}_city"] = rng.choice([None, "Alder", "alder", "Ålder"])
        airport_fields[f"{prefix}_wac"] = rng.choice([None, 1, 2])
    return silver_row(
        silver_id,
        rng.randrange(340, 600),
        flight_date=FIRST_DAY + timedelta(rng.randrange(-20, 120)),
        reporting_airline=rng.choice(["ZZ", "ZZ", "07", "new", ""]),
        dot_id_reporting_airline=rng.choice([None, 1, 2]),
        iata_code_reporting_airline=rng.choice([None, "ZZ"]),
        route_code=f"{airport_fields['origin_airport_code']}-{airport_fields['destination_airport_code']}",
        scheduled_departure_time=_random_time(rng),
        actual_arrival_time=_random_time(rng),
        departure_delay_minutes=_delay(rng),
        arrival_delay_minutes=_delay(rng),
        arrival_delay_flag=rng.choice([None, 0, 1]),
        **airport_fields,
    )


def _make_fact_row(rng, flight_key):
    def random_foreign_key(*valid_keys):
        return rng.choice([*valid_keys, *valid_keys, *valid_keys, None, 12])

    return fact_row(
        flight_key,
        date_key=rng.choice([None, 500, 5, 6, 6, 7, 64, 65, 65, rng.randrange(100)]),
        airline_key=random_foreign_key(1, 1, 1, 2, 5) if rng.random() < 0.998 else 6,
        origin_airport_key=random_foreign_key(1, 1, 2, 4, 7),
        destination_airport_key=random_foreign_key(1, 1, 2, 4, 8),
        route_key=random_foreign_key(1, 1, 2, 3, 10),
        flight_number=rng.choice([None, "1", "01", ""]),
        tail_number=rng.choice(
            [None, "", "HOT", "HOT", "hot", f"N{rng.randrange(30)}"]
        ),
        scheduled_departure_time=_random_time(rng),
        departure_hour=_value_or_null(rng, rng.choice([0, 5, 6, 11, 12, 18, 23])),
        departure_delay_minutes=_delay(rng),
        arrival_delay_minutes=_delay(rng),
        taxi_out_minutes=rng.choice(
            [None, -1, 0, 5, 10, 15.5, 60, 89.5, 90, 120, 180, 180.5, 30000]
        ),
        scheduled_elapsed_minutes=rng.choice(
            [None, -60, -30, 0, 35, 60, 60.5, 120, 900]
        ),
        distance_miles=rng.choice([None, -1, 0, 249.5, 250, 2499, 2500, 9000]),
        cancelled=rng.choice([0] * 12 + [1, 2]),
        diverted=rng.choice([0] * 12 + [1, 2]),
        cancellation_code=rng.choice([None, None, "A", "B", "C", "D", "a"]),
        carrier_delay_minutes=rng.choice([None, 0, 7.25, 30]),
        weather_delay_minutes=rng.choice([None, 0, 3]),
        late_aircraft_delay_minutes=rng.choice([None, 0, -1, 12.5, 20, 40]),
        dep_del15=rng.choice([None, 0, 0, 1, 2]),
        arr_del15=rng.choice([None, 0, 0, 1, 0.5]),
        arrival_delay_flag=rng.choice([None, 0, 0, 1]),
        source_file=rng.choice([None, "a.csv", "b.csv"]),
        source_row_hash=digest(rng.randrange(540, 3000)),
    )


def _make_fact_rows(rng):
    keys = rng.sample(range(-1000, 5_000_000), 2600)
    facts = [_make_fact_row(rng, flight_key) for flight_key in keys[:2500]]
    return facts + [
        rng.choice(facts[:30]) | {"flight_key": flight_key}
        for flight_key in keys[2500:]
    ]


def _make_filter_request(rng, request_id):
    values = {
        "year": [2024, 2025, 1999, 0],
        "quarter": [1, 4],
        "month": [1, 11, 12],
        "weekday": [1, 3, 6, 7],
        "departure_hour": [0, 6, 23],
        "airline": ["ZZ", "07", "zz", ""],
        "origin": ["AAA", "BBB"],
        "destination": ["AAA", "BBB", "nowhere"],
        "route": list(ROUTES.values()),
    }
    request = {"request_id": request_id}
    for name, choices in values.items():
        request[f"{name}s"] = _value_or_null(
            rng, rng.choices([*choices, None], k=rng.randrange(4)), 0.2
        )
        request[name] = _value_or_null(rng, rng.choice(choices), 0.12)
    return request


def _make_query_request(rng, request_id):
    return {
        "request_id": request_id,
        "airline": rng.choice([None, None, "", "ZZ", "07", " ZZ", "Éa"]),
        "route": rng.choice([None, None, "", "AAA-BBB", "CCC-BBB", "aaa-bbb"]),
        "day_of_week": rng.choice([None, None, 0, 3, 7, 8]),
        "departure_hour": rng.choice([None, None, 0, 6, 24]),
    }
