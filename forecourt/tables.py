"""Declared schemas of the dealership tables and a reader that enforces them.

Every field is declared nullable: required-value rules are checked by the
quality jobs (``forecourt.plans.quality``), not by the reader, so that broken
rows can be found instead of failing a whole load.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S = T.StringType()

SCHEMAS: dict[str, T.StructType] = {
    "car_makes": T.StructType([
        T.StructField("make_code", _S),
        T.StructField("make_name", _S),
    ]),
    "car_models": T.StructType([
        T.StructField("model_code", _S),
        T.StructField("model_name", _S),
        T.StructField("make_code", _S),
    ]),
    "salespeople": T.StructType([
        T.StructField("username", _S),
        T.StructField("password", _S),
        T.StructField("first_name", _S),
        T.StructField("last_name", _S),
    ]),
    "buyers": T.StructType([
        T.StructField("customer_id", _S),
        T.StructField("first_name", _S),
        T.StructField("last_name", _S),
        T.StructField("mobile", _S),
    ]),
    "car_sales": T.StructType([
        T.StructField("car_sale_id", T.LongType()),
        T.StructField("make_code", _S),
        T.StructField("model_code", _S),
        T.StructField("built_year", T.IntegerType()),
        T.StructField("odometer", T.IntegerType()),
        T.StructField("price", T.DecimalType(10, 2)),
        T.StructField("is_sold", T.BooleanType()),
        T.StructField("buyer_id", _S),
        T.StructField("salesperson_id", _S),
        T.StructField("sale_date", T.DateType()),
    ]),
    "stock_entries": T.StructType([
        T.StructField("car_sale_id", T.LongType()),
        T.StructField("listed_on", T.DateType()),
    ]),
    "listing_requests": T.StructType([
        T.StructField("request_id", T.LongType()),
        T.StructField("submitted_at", T.TimestampType()),
        T.StructField("make_name", _S),
        T.StructField("model_name", _S),
        T.StructField("built_year", _S),
        T.StructField("odometer", _S),
        T.StructField("price", _S),
    ]),
    "sale_requests": T.StructType([
        T.StructField("request_id", T.LongType()),
        T.StructField("submitted_at", T.TimestampType()),
        T.StructField("car_sale_id", _S),
        T.StructField("customer", _S),
        T.StructField("salesperson", _S),
        T.StructField("sale_date", _S),
    ]),
    "login_attempts": T.StructType([
        T.StructField("request_id", T.LongType()),
        T.StructField("attempted_at", T.TimestampType()),
        T.StructField("login", _S),
        T.StructField("password", _S),
    ]),
    "search_requests": T.StructType([
        T.StructField("request_id", T.LongType()),
        T.StructField("username", _S),
        T.StructField("term", _S),
    ]),
}

# Declared text lengths (characters) of the stored dealership tables.
TEXT_LIMITS: dict[str, dict[str, int]] = {
    "salespeople": {"username": 10, "password": 20, "first_name": 50, "last_name": 50},
    "buyers": {"customer_id": 10, "first_name": 50, "last_name": 50, "mobile": 20},
    "car_makes": {"make_code": 5, "make_name": 20},
    "car_models": {"model_code": 10, "model_name": 20, "make_code": 10},
    "car_sales": {"make_code": 10, "model_code": 10, "buyer_id": 10, "salesperson_id": 10},
}

# Primary key of each stored dealership table.
PRIMARY_KEYS: dict[str, str] = {
    "car_makes": "make_code",
    "car_models": "model_code",
    "salespeople": "username",
    "buyers": "customer_id",
    "car_sales": "car_sale_id",
}

# Columns that must hold a value (keys are checked separately).
REQUIRED: list[tuple[str, str]] = [
    ("salespeople", "password"), ("salespeople", "first_name"), ("salespeople", "last_name"),
    ("buyers", "first_name"), ("buyers", "last_name"), ("buyers", "mobile"),
    ("car_makes", "make_name"),
    ("car_models", "model_name"), ("car_models", "make_code"),
    ("car_sales", "make_code"), ("car_sales", "model_code"), ("car_sales", "built_year"),
    ("car_sales", "odometer"), ("car_sales", "price"), ("car_sales", "is_sold"),
]

# References from child columns to parent keys, compared exactly.
FOREIGN_KEYS: list[tuple[str, str, str, str]] = [
    ("car_models", "make_code", "car_makes", "make_code"),
    ("car_sales", "make_code", "car_makes", "make_code"),
    ("car_sales", "model_code", "car_models", "model_code"),
    ("car_sales", "buyer_id", "buyers", "customer_id"),
    ("car_sales", "salesperson_id", "salespeople", "username"),
]

STORED_TABLES = ["car_makes", "car_models", "salespeople", "buyers", "car_sales"]
REQUEST_TABLES = ["listing_requests", "sale_requests", "login_attempts", "search_requests"]

# Snapshot date of the dealership data; jobs use it unless given another date
# or the session sets ``forecourt.as_of``.
DEFAULT_AS_OF = "2025-12-31"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one dealership table from ``folder`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def resolve_as_of(spark: SparkSession, as_of: str | _dt.date | None = None) -> _dt.date:
    """The business date of a run: the argument, the session setting, or the snapshot date."""
    if as_of is None:
        as_of = spark.conf.get("forecourt.as_of", None) or DEFAULT_AS_OF
    if isinstance(as_of, _dt.datetime):
        return as_of.date()
    if isinstance(as_of, _dt.date):
        return as_of
    return _dt.date.fromisoformat(str(as_of))
