"""File sources and sinks: validated Parquet loads and day-first CSV imports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forecourt.session import stored
from forecourt.tables import SCHEMAS, table_path

DEALER_TABLES = ["car_makes", "car_models", "salespeople", "buyers", "car_sales",
                 "listing_requests", "sale_requests", "login_attempts", "search_requests"]


# Stands for a quoted empty field while reading, so that it is not taken for a
# missing value (a private-use character that typed text does not hold).
_QUOTED_EMPTY = "\ue000"


class SchemaMismatch(ValueError):
    """A source file lacks a declared column or holds it under another type."""


def schema_problems(found: T.StructType, declared: T.StructType) -> list[str]:
    """Declared columns that are missing from ``found`` or typed differently there."""
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for f in declared.fields:
        if f.name not in have:
            problems.append(f"missing column {f.name}")
        elif have[f.name] != f.dataType:
            problems.append(f"column {f.name} is {have[f.name].simpleString()}, "
                            f"declared {f.dataType.simpleString()}")
    return problems


def check_source_schemas(spark: SparkSession, folder: str, tables: list[str]) -> None:
    """Raise ``SchemaMismatch`` naming every table whose file differs from its declaration.

    Only file footers are read.
    """
    errors = []
    for name in tables:
        found = spark.read.parquet(table_path(folder, name)).schema
        errors += [f"{name}: {p}" for p in schema_problems(found, SCHEMAS[name])]
    if errors:
        raise SchemaMismatch("; ".join(errors))


def load_dealer_tables(spark: SparkSession, folder: str, target: str,
                       tables: list[str] | None = None) -> DataFrame:
    """Copy the raw tables to ``target/<table>`` with their declared columns and types.

    Every table's schema is checked before anything is written, so a bad file
    fails the whole load.  Undeclared extra columns are dropped; rows,
    repeats and nulls are kept as read.  A rerun replaces the earlier output.
    Returns ``table, rows`` with the row counts read back from ``target``.
    """
    tables = tables or DEALER_TABLES
    check_source_schemas(spark, folder, tables)
    counts = []
    for name in tables:
        df = spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))
        out = f"{target.rstrip('/')}/{name}"
        df.write.mode("overwrite").parquet(out)
        counts.append((name, spark.read.parquet(out).count()))
    return spark.createDataFrame(counts, "table string, rows bigint")


def _car_csv(spark: SparkSession, schema: T.StructType, header: bool, multi_line: bool):
    return (spark.read.schema(schema)
            .option("header", header)
            .option("enforceSchema", False)
            .option("dateFormat", "d/M/yyyy")
            .option("multiLine", multi_line)
            .option("escape", '"')
            .option("emptyValue", _QUOTED_EMPTY)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False))


def _car_columns() -> list[F.Column]:
    return [F.when(F.col(f.name) == _QUOTED_EMPTY, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.StringType) else F.col(f.name)
            for f in SCHEMAS["car_sales"].fields]


def read_car_sales_csv(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Comma-separated car rows with a header and day-first ``d/M/yyyy`` sale dates.

    Quotes inside a quoted field are doubled; a backslash is a character like any other.  Set
    ``multi_line`` only where fields hold line breaks: such files cannot be split over tasks.
    Read with the declared car schema (no inference); an empty field is NULL
    while a quoted empty field (``""``) is empty text;
    a header that names other columns, or a malformed line, fails the read.
    ``read_damaged_car_sales_csv`` sets malformed lines aside instead.
    """
    return (_car_csv(spark, SCHEMAS["car_sales"], True, multi_line).option("mode", "FAILFAST")
            .csv(path).select(*_car_columns()))


def read_damaged_car_sales_csv(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """As ``read_car_sales_csv``, but a broken line becomes a row of its own in ``bad_line``.

    A line is broken if it has too few or too many fields, or if a field is no value of its
    column's type.  Its text is kept unchanged, without the line end, and its car columns are NULL;
    ``bad_line`` is NULL for all good rows.
    """
    schema = T.StructType([*SCHEMAS["car_sales"].fields, T.StructField("bad_line", T.StringType())])
    rows = (_car_csv(spark, schema, header, False).option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", "bad_line")
            .option("columnPruning", False)  # a line is judged by all of its fields, whatever is read later
            .csv(path))
    good = F.col("bad_line").isNull()
    return rows.select(*_car_columns(), "bad_line").select(
        *[F.when(good, F.col(c)).alias(c) for c in SCHEMAS["car_sales"].fieldNames()], "bad_line")


def load_damaged_csv(spark: SparkSession, path: str, target: str, header: bool = True) -> DataFrame:
    """Load a car export with broken lines: ``target/car_sales`` gets the good rows, ``target/rejects``
    the broken lines.  The text is parsed once; returns all its lines as read."""
    lines = stored(read_damaged_car_sales_csv(spark, path, header), "csv-lines")
    good = F.col("bad_line").isNull()
    lines.filter(good).drop("bad_line").write.parquet(f"{target.rstrip('/')}/car_sales")
    lines.filter(~good).select("bad_line").write.parquet(f"{target.rstrip('/')}/rejects")
    return lines


def write_car_sales_csv(cars: DataFrame, path: str) -> None:
    """Write car rows as comma-separated text in the layout ``read_car_sales_csv`` reads."""
    (cars.select(*SCHEMAS["car_sales"].fieldNames())
     .write.mode("overwrite")
     .option("header", True)
     .option("escape", '"')
     .option("dateFormat", "d/M/yyyy")
     .option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def load_dealer_tables_job(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    from forecourt.session import new_work_folder
    return load_dealer_tables(spark, folder, target or new_work_folder(spark, "dealer-tables"))


LOAD_DEALER_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS \"table\", CAST(count(*) AS BIGINT) AS rows FROM {t}" for t in DEALER_TABLES)

BULK_LOAD_CSV_SQL = """
SELECT car_sale_id, make_code, model_code, built_year, odometer, price, is_sold, buyer_id,
       salesperson_id, sale_date FROM car_sales
"""
