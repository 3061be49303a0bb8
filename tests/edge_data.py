"""A small invented dealership: every edge case of the reports, search and intake rules.

All names, ids, passwords and dates here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from forecourt.tables import SCHEMAS

AS_OF = dt.date(2024, 2, 29)

MAKES = [("AL", "Alder"), ("BI", "Birch"), ("CE", "Cedar")]
MODELS = [("a1", "Arc", "AL"), ("a2", "Arc Plus", "AL"), ("b1", "Bolt", "BI"), ("b2", "Breeze", "BI")]
BUYERS = [("k1", "Ira", "Marcus", "0400000001"), ("k2", "Noor", "Vale", "0400000002"),
          ("K2", "Sam", "Oak", "0400000003")]
# Made-up staff logins and plain-text passwords.
STAFF = [("RKim", "Pw1", "Rae", "Kim"), ("tlo", "Pw2", "Tam", "Lo")]


def _d(s):
    return dt.date.fromisoformat(s) if s else None


CARS = [
    (1, "AL", "a1", 2020, 100, Decimal("10000.10"), True, "k2", "RKim", _d("2021-02-28")),
    (2, "AL", "a1", 2019, 200, Decimal("9000.00"), True, "k2", "RKim", _d("2021-02-27")),
    (3, "AL", "a1", 2024, 0, Decimal("20000.00"), False, None, None, None),
    (4, "AL", "a2", 1950, 300, Decimal("0.00"), False, None, None, None),
    (5, "BI", "b1", 2022, 400, Decimal("15000.25"), True, "k1", "tlo", _d("2023-06-01")),
    (6, "BI", "b1", 2021, 500, Decimal("7000.00"), True, None, None, None),
    (7, "AL", "b1", 2021, 600, Decimal("8000.00"), False, None, None, None),
    (8, "BI", "b1", 2021, 700, Decimal("6000.00"), False, None, None, _d("2024-01-01")),
]

LISTING_REQUESTS = [
    (1, "ALDER", "arc", "2024", "0", "0"),
    (2, "Alder", "Arc", "2020", "1.5", "10"),
    (3, "Nope", "Arc", "2020", "1", "-0.001"),
    (4, "Alder", "Arc", "2026", "1", "10"),
    (5, "Alder ", "Arc", "2020", "1", "10"),
    (6, "Alder", "a1", "2020", "1", "10"),
    (7, "Alder", "Arc", "2020", "1", "100000000"),
    (8, "Alder", "Arc", "2020", "2147483648", "10"),
    (9, "Alder", "Arc", "2025", "1", "10"),
    (10, "Alder", "Arc", "1949", "1", "10"),
    (11, "Alder", "Arc", "2020", "1", "nan"),
    (12, "Cedar", "Bolt", "1950", " 7 ", "1.005"),
]

SALE_REQUESTS = [
    (1, "3", "k1", "tlo", "2024-02-29"),
    (2, "3", "\tK1 ", "rkim", "2024-2-1"),
    (3, "3", "k1", "tlo", "2024-03-01"),
    (4, "1", "k2", "TLO", "2010-01-01"),
    (5, "4", "Ira Marcus", "nobody", "2024-01-01"),
    (6, "4", "k1", "nobody", "2024-01-01"),
    (7, "4", "k1", "tlo", "2023-02-29"),
    (8, "4", "k1", "tlo", ""),
    (9, "99", "k1", "tlo", "2024-01-01"),
]


def frames(spark):
    ts = dt.datetime(2024, 2, 1, 9, 0, 0)
    return {
        "car_makes": spark.createDataFrame(MAKES, SCHEMAS["car_makes"]),
        "car_models": spark.createDataFrame(MODELS, SCHEMAS["car_models"]),
        "buyers": spark.createDataFrame(BUYERS, SCHEMAS["buyers"]),
        "salespeople": spark.createDataFrame(STAFF, SCHEMAS["salespeople"]),
        "car_sales": spark.createDataFrame(CARS, SCHEMAS["car_sales"]),
        "listing_requests": spark.createDataFrame(
            [(r[0], ts) + r[1:] for r in LISTING_REQUESTS], SCHEMAS["listing_requests"]),
        "sale_requests": spark.createDataFrame(
            [(r[0], ts) + r[1:] for r in SALE_REQUESTS], SCHEMAS["sale_requests"]),
    }
