"""Small flight rows and CSV files built by tests."""

from __future__ import annotations

import os

from wayline.layout import FLIGHT_COLUMNS, FLIGHT_LAYOUT

# A flight invented for the tests, on time and between airports that do not exist;
# each test overrides the fields it cares about.
BASE_ROW = {
    "Year": 2024, "Month": 5, "DayofMonth": 6, "DayOfWeek": 1, "DepTime": "1502",
    "CRSDepTime": 1505, "ArrTime": "1648", "CRSArrTime": 1650, "UniqueCarrier": "QQ",
    "FlightNum": 88, "TailNum": "N0TEST", "ActualElapsedTime": "106", "CRSElapsedTime": 105,
    "AirTime": "84", "ArrDelay": "-2", "DepDelay": "-3", "Origin": "XXA", "Dest": "XXB",
    "Distance": "600", "TaxiIn": "8", "TaxiOut": "14", "Cancelled": 0,
    "CancellationCode": "NA", "Diverted": 0, "CarrierDelay": "NA", "WeatherDelay": "NA",
    "NASDelay": "NA", "SecurityDelay": "NA", "LateAircraftDelay": "NA",
    "IsArrDelayed": "NO", "IsDepDelayed": "NO",
}

SCHEMA_DDL = ", ".join(f"{n} {t}" for n, t in FLIGHT_LAYOUT)


def flight(**overrides) -> tuple:
    row = dict(BASE_ROW)
    row.update(overrides)
    return tuple(row[c] for c in FLIGHT_COLUMNS)


def csv_line(row: tuple) -> str:
    return ",".join("" if v is None else str(v) for v in row)


def write_file(folder: str, relative: str, lines: list[str], trailing_newline: bool = False) -> str:
    path = os.path.join(folder, relative)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    tmp = os.path.join(os.path.dirname(path), "." + os.path.basename(path))  # readers skip hidden files
    with open(tmp, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + ("\n" if trailing_newline else ""))
    os.rename(tmp, path)  # land the file whole, as a mover would
    return path
