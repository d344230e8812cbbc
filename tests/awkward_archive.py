"""A small synthetic test archive with edge cases and deliberately malformed rows."""

from __future__ import annotations

import math
import random
from datetime import date, timedelta

from tests.support import (
    HEADER,
    NAN,
    timestamp_at,
    make_daily_lines,
    make_line,
    station,
)

FIRST_STATION = station(1)

DATES = (
    "19500229",
    "20000229",
    "19000229",
    "16991231",
    "17000101",
    "20991231",
    "21000101",
    "19501399",
    "19500100",
)
MALFORMED_DATES = (
    "99",
    " 99 0101",
    "-1990101",
    "+199",
    "1.50",
    "1990-01-05",
    "",
    "DATE",
    "195001011",
    "１９５００１０１",
)
VALUES = (
    "0",
    "-0",
    "00012",
    "99999",
    "-99999",
    "100000",
    "-9999",
    "+5",
    " 7 ",
    "\t8",
    "1e2",
    "27.5",
    "5.",
    ".5",
)
NON_FINITE_VALUES = ("nan", "-NaN", "INF", "-infinity")
INVALID_VALUES = (
    "",
    " ",
    ".",
    "-",
    "n/a",
    "12d",
    "1.5f",
    "0x1p3",
    "1_0",
    "1e",
    "١٢",
    "13°",
    '"5"',
)
LINE_SUFFIXES = (
    "",
    ",",
    ",H",
    ",,",
    ",,I",
    ",, ",
    ",,,",
    ",,,a,0700",
    ",,i,0,",
    ",,,S,0700,extra,fields",
    ',"","",S,',
)


def _make_weather_lines(rng: random.Random) -> list[str]:
    """Generate six years of observations for seven nearby stations, with gaps, spikes and quality flags."""
    lines = []
    for year in (1950, 1951, 1952, 1975, 2009, 2020):
        for number in range(1, 8):
            num_days = 366 if number < 3 else 70
            for offset in range(num_days):
                day = date(year, 1, 1) + timedelta(offset)
                tmax = round(
                    150
                    - 120 * math.cos(offset / 58)
                    + rng.gauss(0, 30)
                    + 250 * (rng.random() < 0.02)
                )
                readings = {
                    "TMAX": tmax,
                    "TMIN": tmax - rng.randint(-5, 120),
                    "PRCP": rng.choice((0, 9, 10, 55)),
                }
                for element, value in readings.items():
                    if rng.random() < (0.9 if element == "TMAX" else 0.3):
                        flag = rng.choice("IKO ") if rng.random() < 0.03 else ""
                        lines.append(
                            make_line(
                                station(number),
                                day,
                                value,
                                element,
                                flag,
                                rng.choice(("S", "a", "")),
                            )
                        )
    return lines


def _make_malformed_lines() -> list[str]:
    return [
        HEADER,
        HEADER,
        "",
        "",
        ",,,",
        FIRST_STATION,
        f"{FIRST_STATION},19500101,TMAX",
        f"{FIRST_STATION},TMAX,19500101,5,,,S,",
        f"{FIRST_STATION},19500101,TMIN,5,,,TMAX,",
        f"{FIRST_STATION},19600101,TMAX,5,,,S,0700,nøte: {'𝔸' * 300}",
        *(
            f"{station_id},19600102,TMAX,5,,,S,"
            for station_id in (
                "",
                " ",
                FIRST_STATION.lower(),
                FIRST_STATION + "9",
                f'"{FIRST_STATION}"',
            )
        ),
        *(
            f"{FIRST_STATION},19600103,{element},5,,,S,"
            for element in ("tmax", "TMAX ", '"TMAX"', "TMAXX", "SNOW", "ZERO")
        ),
        *(
            f"{FIRST_STATION},{raw_date},TMAX,11,,,S,"
            for raw_date in DATES + MALFORMED_DATES
        ),
        *(
            f"{FIRST_STATION},19610101,TMAX,{raw_value},,,S,"
            for raw_value in VALUES + INVALID_VALUES
        ),
        *(
            f"{FIRST_STATION},196201{10 + day},TMAX,{day}{suffix}"
            for day, suffix in enumerate(LINE_SUFFIXES)
        ),
        *(
            f"{FIRST_STATION},{year}0101,TMAX,{raw_value},,,S,"
            for year, raw_value in enumerate(NON_FINITE_VALUES, 1990)
        ),
        f"{FIRST_STATION},19940101,TMAX,inf,,,S,",
        f"{FIRST_STATION},19940102,TMAX,-inf,,,S,",
        f"{FIRST_STATION},19950101,TMAX,1e60,,,S,",
        f"{FIRST_STATION},19960101,TMAX,nan",
        f"{FIRST_STATION},19960102,TMAX,1,,,S,",
        f"{FIRST_STATION},19970101,TMAX,1,,X,S,",
    ]


def _make_pattern_lines() -> list[str]:
    daily_values = [100 + day % 7 for day in range(25)]
    return [
        *make_daily_lines(station(20, "ZZ"), date(1980, 3, 1), daily_values),
        *make_daily_lines(station(21), date(1980, 3, 1), daily_values),
        *make_daily_lines(station(21), date(1979, 5, 1), daily_values),
        *make_daily_lines(station(22), date(1980, 3, 2), daily_values),
        *make_daily_lines(
            station(23),
            date(1980, 12, 29),
            [77] * 5 + [None] + [77] * 4 + [227, 77, 601, -901],
        ),
        *make_daily_lines(
            station(24),
            date(1981, 1, 1),
            [1, *[None] * 5, 2, *[None] * 6, 3, *[None] * 16, 4, 5],
        ),
        *make_daily_lines(
            station(25),
            date(1981, 12, 25),
            [0] * 9 + [9, 10, 30, 500, 10, 11, None, 80, 0],
            "PRCP",
        ),
    ]


def _make_changes(rng: random.Random, archive_lines: list[str]) -> list[tuple]:
    target_lines = rng.sample(archive_lines, 40) + make_daily_lines(
        FIRST_STATION, date(2025, 1, 1), range(380, 700, 20)
    )
    change_types = (
        "insert",
        "insert",
        "insert",
        "update",
        "update",
        "delete",
        "UPDATE",
        "resend",
        None,
    )
    changes = []
    for change_id in range(-5, 300):
        fields = rng.choice(target_lines).split(",")
        line = ",".join(
            [
                *fields[:3],
                str(rng.randint(0, 700)),
                "",
                rng.choice(("", "", "", "X", " ")),
                "S",
                "",
            ]
        )
        changes.append(
            (
                change_id,
                timestamp_at(rng.randrange(60) * 24 + rng.choice((0, 23.999))),
                rng.choice(change_types),
                line,
            )
        )
    changes += [
        (1000 + index, timestamp_at(index), "insert", line)
        for index, line in enumerate([None, *_make_malformed_lines()])
    ]
    changes.append(
        (2000, timestamp_at(5), "delete", f"{FIRST_STATION},17000101,TMAX,11,,,S,")
    )
    changes.append(
        (2001, timestamp_at(900), "delete", f"{FIRST_STATION},20991231,TMAX,11,,,S,")
    )
    changes += rng.choices(changes, k=60)
    rng.shuffle(changes)
    return changes


def _make_result_objects() -> list[tuple]:
    def to_csv(means: dict[int, object]) -> str:
        return "year,avg_temp\n" + "".join(
            f"{year},{mean}\n" for year, mean in means.items()
        )

    constant_means = dict.fromkeys(range(1970, 2002), 20)
    contents_by_key = {
        "loose.csv": to_csv({2000: 1}),
        "/years/part-0.csv": to_csv({2000: 1}),
        "notes/readme.txt": "hello",
        "half/stations/part-0.csv": to_csv(constant_means),
        "half/years/part-0.csv": to_csv(
            constant_means | {1999: 21, 2000: 21, 2001: 21}
        ),
        "edge/stations/part-0.csv": to_csv({2000: 0.05, 2001: 20.05, 2002: 32.05}),
        "edge/years/part-0.csv": to_csv({2000: 0, 2001: 20, 2002: 32}),
        "twice/stations/part-0.csv": "year,avg_temp\n2000,20\n2000,21\n2000,\n2000,NaN\n2000,inf\n,5\n",
        "twice/years/part-0.csv": "\r\navg_temp,x,year,year\r\n20,,2000,1\r\n\r\n 21 ,, 2000 \r\ninf,,2000\r\n5,,\r\n7",
        "apart/stations/part-0.csv": to_csv({1950: 1, 2147483648: 1}),
        "apart/years/part-0.csv": "year,avg_temp\n1975,n/a\n1950.0,1\n",
        "bare/stations/part-0.csv": "year,avg_temp",
        "bare/years/part-0.csv": to_csv({2000: 1}),
        "blank/stations/part-0.csv": "\n\r\n" * 5_000,
        "blank/years/part-0.csv": "\r\r\nyear,avg_temp\n2000,1\n",
        "wide/stations/part-0.csv": "note," * 5_000
        + "year,avg_temp\n"
        + "," * 5_000
        + "2000,1\r",
        "wide/years/part-0.csv": "year,avg_temp\r",
        "marker/stations/_SUCCESS": "",
        "marker/stations-old/part-0.csv": to_csv({2000: 1}),
        "marker/years/part-0.csv": None,
        "stray/stations/a.csv": "year,mean\n2000,1\n",
        "stray/stations/part-0.csv": to_csv({2000: 1}),
        "stray/stations/part-1.CSV": to_csv({2000: 2}),
        "stray/years/_temporary/0/part-0.csv": "",
        "stray/years/part-0.csv": to_csv({2000: 1}),
        "part-run/stations/ø.csv": to_csv({2020: 3}),
        "part-run/years/z.csv": "Year,avg_temp\n2020,3\n",
    }
    return [(key, timestamp_at(0), text) for key, text in contents_by_key.items()]


def _make_stations() -> list[tuple]:
    coordinates = [
        *(
            (5.0, 179.995),
            (5.0, -179.995),
            (5.0, -179.995),
            (5.01, -179.98),
            (4.99, 180.0),
            (4.8, -180.0),
        ),
        *(
            (None, 3.0),
            (90.0, 0.0),
            (90.0, 77.0),
            (89.99, -120.0),
            (-90.0, 5.0),
            (NAN, 1.0),
            (91.0, 0.0),
        ),
        *(
            (0.0, 181.0),
            (0.0, 0.0),
            (-0.0, -0.0),
            (0.0, 0.8993),
            (0.0, -0.8994),
            (None, None),
        ),
    ]
    elevations = (10.0, None, -999.9, NAN, 1500.0)
    return [
        (
            station(number),
            *lat_lon,
            elevations[number % 5],
            None,
            (" Påd ", None)[number % 2],
        )
        for number, lat_lon in enumerate(coordinates, 1)
    ]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    weather = _make_weather_lines(rng)
    year_lines = (
        weather
        + rng.choices(weather, k=80)
        + _make_malformed_lines()
        + _make_pattern_lines()
    )
    station_lines = (
        [line for line in weather if rng.random() < 0.99]
        + _make_malformed_lines()
        + rng.choices(weather, k=30)
    )
    station_lines += make_daily_lines(
        FIRST_STATION, date(1950, 1, 1), [400, 401]
    ) + make_daily_lines(station(30), date(1930, 1, 1), [5])
    return {
        "year_lines": [
            (f"{line[12:16]}.csv" if line[12:15] == "195" else "2020.csv", line)
            for line in year_lines
        ],
        "station_lines": [
            (
                f"{FIRST_STATION}.csv" if FIRST_STATION in line else "a b+c%20=ø.csv",
                line,
            )
            for line in station_lines
        ],
        "line_changes": _make_changes(rng, weather),
        "result_objects": _make_result_objects(),
        "stations": _make_stations(),
        "countries": [("XA", "Examplia"), ("QQ", "Unused"), ("ALL", "Not a total")],
        "element_units": [
            ("TMAX", "highest temperature", "degC", 10),
            ("TMIN", "lowest temperature", "degC", 10),
            ("SNOW", "fresh snow", None, 1),
            ("EVAP", "never reported", "mm", 10),
            ("ZERO", "cannot be scaled", "mm", 0),
        ],
    }
