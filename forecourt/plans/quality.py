"""Data-quality jobs: the constraints that Parquet tables do not enforce.

Each check returns the offending keys or values.  Checks over several tables
build one small plan per table and union them; ``quality_report`` counts every
check's findings per table, and ``clean_car_sales`` splits the car table into
clean rows and a quarantine that lists every reason a row fails.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.operators.spread import left_join_optional
from forecourt.session import stored
from forecourt.tables import (
    FOREIGN_KEYS, PRIMARY_KEYS, REQUIRED, STORED_TABLES, TEXT_LIMITS, read_table, resolve_as_of)

Tables = dict[str, DataFrame]


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def check_primary_keys(t: Tables) -> DataFrame:
    """Key values that are NULL or carried by two or more rows, per table."""
    parts = []
    for table, key in PRIMARY_KEYS.items():
        parts.append(
            t[table].groupBy(F.col(key).cast("string").alias("key_value"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .filter(F.col("key_value").isNull() | (F.col("rows") > 1))
            .select(F.lit(table).alias("table"), "key_value", "rows"))
    return _union(parts)


UNIQUE_RULES: list[tuple[str, list[str]]] = [
    ("car_makes", ["make_name"]),
    ("car_models", ["model_name"]),
    ("salespeople", ["first_name", "last_name"]),
]


def check_unique(t: Tables) -> DataFrame:
    """Names (and staff name pairs) held by more than one row, compared exactly."""
    parts = []
    for table, cols in UNIQUE_RULES:
        df = t[table].dropna(subset=cols)
        v2 = F.col(cols[1]) if len(cols) > 1 else F.lit(None).cast("string")
        parts.append(
            df.groupBy(F.col(cols[0]).alias("value1"), v2.alias("value2"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .filter(F.col("rows") > 1)
            .select(F.lit(table).alias("table"), "value1", "value2", "rows"))
    return _union(parts)


def check_not_null(t: Tables) -> DataFrame:
    """Missing values in every required column: one scan per table, one row per column."""
    parts = []
    for table in STORED_TABLES:
        cols = [c for tb, c in REQUIRED if tb == table]
        if not cols:
            continue
        counts = t[table].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        stacked = counts.unpivot([], cols, "column", "null_rows")
        parts.append(stacked.select(F.lit(table).alias("table"), "column",
                                    F.col("null_rows").cast("bigint")))
    return _union(parts)


def check_foreign_keys(t: Tables) -> DataFrame:
    """Non-null references without an exactly equal parent key.

    Every table is read once: its rows give the references they hold and the keys they offer.  Both
    meet in one aggregation, combined before the shuffle, so a frequent reference costs no more.
    """
    offered: dict[str, list[Column]] = {}
    for child, col, parent, key in FOREIGN_KEYS:
        for table, c, rows in ((child, col, 1), (parent, key, 0)):
            offered.setdefault(table, []).append(F.when(F.col(c).isNotNull(), F.struct(
                F.lit(f"{child}.{col}").alias("relation"), F.col(c).alias("value"),
                F.lit(rows).cast("bigint").alias("rows"), F.lit(rows == 0).alias("is_key"))))
    values = _union([t[table].select(F.inline(F.array_compact(F.array(*tags)))) for table, tags in offered.items()])
    return (values.groupBy("relation", "value").agg(F.sum("rows").alias("rows"), F.bool_or("is_key").alias("known"))
            .filter(~F.col("known")).drop("known").select("relation", "value", "rows"))


def _year_outside(as_of: _dt.date) -> Column:
    y = F.col("built_year")
    return (y < 1950) | (y > as_of.year)


def check_built_year(cars: DataFrame, as_of: _dt.date) -> DataFrame:
    """(car id, built year) pairs outside 1950 to the as-of year, with their row counts."""
    return (cars.filter(_year_outside(as_of))
            .groupBy("car_sale_id", "built_year").agg(F.count(F.lit(1)).alias("rows")))


def check_type_limits(t: Tables) -> DataFrame:
    """Distinct text values longer than their column's declared length: one scan per table."""
    parts = []
    for table, limits in TEXT_LIMITS.items():
        too_long = [F.when(F.length(c) > n, F.struct(F.lit(c).alias("column"), F.col(c).alias("value")))
                    for c, n in limits.items()]
        # each row gives its violations as an array, mostly an empty one
        found = t[table].select(F.inline(F.array_compact(F.array(*too_long)))).distinct()
        parts.append(found.select(F.lit(table).alias("table"), "column", "value",
                                  F.length("value").cast("int").alias("length")))
    return _union(parts)


CASE_RULES: list[tuple[str, str, str]] = [
    ("car_makes", "make_name", "make_code"),
    ("car_models", "model_name", "model_code"),
    ("salespeople", "username", "username"),
    ("buyers", "customer_id", "customer_id"),
]


def check_case_collisions(t: Tables) -> DataFrame:
    """Values equal ignoring case but spelled differently, with the key a lookup resolves to."""
    parts = []
    for table, col, key in CASE_RULES:
        parts.append(
            t[table].filter(F.col(col).isNotNull())
            .groupBy(F.lower(col).alias("folded"))
            .agg(F.count_distinct(col).alias("spellings"), F.min(key).alias("chosen"))
            .filter(F.col("spellings") > 1)
            .select(F.lit(table).alias("table"), F.lit(col).alias("column"), "folded",
                    "spellings", "chosen"))
    return _union(parts)


def check_make_mismatch(cars: DataFrame, models: DataFrame) -> DataFrame:
    """Cars whose make code differs from their model's make code."""
    m = models.select("model_code", F.col("make_code").alias("model_make_code")).distinct()
    return (cars.select("car_sale_id", F.col("make_code").alias("car_make_code"), "model_code")
            .join(m, "model_code")
            .filter(~F.col("car_make_code").eqNullSafe(F.col("model_make_code"))
                    | F.col("model_make_code").isNull())
            .select("car_sale_id", "car_make_code", "model_code", "model_make_code")
            .distinct())


def _sale_problem() -> Column:
    any_null = (F.col("buyer_id").isNull() | F.col("salesperson_id").isNull()
                | F.col("sale_date").isNull())
    any_set = (F.col("buyer_id").isNotNull() | F.col("salesperson_id").isNotNull()
               | F.col("sale_date").isNotNull())
    return (F.when(F.col("is_sold") & any_null, F.lit("sold_incomplete"))
            .when(~F.col("is_sold") & any_set, F.lit("unsold_with_sale_fields")))


def check_sale_fields(cars: DataFrame) -> DataFrame:
    """Cars whose sold flag disagrees with their buyer, salesperson and date."""
    return (cars.distinct().withColumn("problem", _sale_problem())
            .filter(F.col("problem").isNotNull())
            .groupBy("car_sale_id", "problem").agg(F.count(F.lit(1)).alias("rows")))


CHECK_TABLES: dict[str, list[str]] = {
    "check_primary_keys": list(PRIMARY_KEYS),
    "check_unique": [tb for tb, _ in UNIQUE_RULES],
    "check_not_null": [tb for tb in STORED_TABLES if any(t == tb for t, _ in REQUIRED)],
    "check_foreign_keys": sorted({c for c, *_ in FOREIGN_KEYS}),
    "check_built_year": ["car_sales"],
    "check_type_limits": list(TEXT_LIMITS),
    "check_case_collisions": [tb for tb, _, _ in CASE_RULES],
    "check_make_mismatch": ["car_sales"],
    "check_sale_fields": ["car_sales"],
}


def quality_report(t: Tables, as_of: _dt.date) -> DataFrame:
    """Number of findings per check and table, zero rows included."""
    spark = t["car_sales"].sparkSession
    per = [
        check_primary_keys(t).groupBy("table").agg(F.count(F.lit(1)).alias("v"))
        .withColumn("check", F.lit("check_primary_keys")),
        check_unique(t).groupBy("table").agg(F.count(F.lit(1)).alias("v"))
        .withColumn("check", F.lit("check_unique")),
        check_not_null(t).groupBy("table").agg(F.sum("null_rows").alias("v"))
        .withColumn("check", F.lit("check_not_null")),
        check_foreign_keys(t).groupBy(F.split("relation", r"\.").getItem(0).alias("table"))
        .agg(F.count(F.lit(1)).alias("v")).withColumn("check", F.lit("check_foreign_keys")),
        check_built_year(t["car_sales"], as_of).agg(F.count(F.lit(1)).alias("v"))
        .withColumn("table", F.lit("car_sales")).withColumn("check", F.lit("check_built_year")),
        check_type_limits(t).groupBy("table").agg(F.count(F.lit(1)).alias("v"))
        .withColumn("check", F.lit("check_type_limits")),
        check_case_collisions(t).groupBy("table").agg(F.count(F.lit(1)).alias("v"))
        .withColumn("check", F.lit("check_case_collisions")),
        check_make_mismatch(t["car_sales"], t["car_models"]).agg(F.count(F.lit(1)).alias("v"))
        .withColumn("table", F.lit("car_sales")).withColumn("check", F.lit("check_make_mismatch")),
        check_sale_fields(t["car_sales"]).agg(F.count(F.lit(1)).alias("v"))
        .withColumn("table", F.lit("car_sales")).withColumn("check", F.lit("check_sale_fields")),
    ]
    found = _union([p.select("check", "table", F.col("v").cast("bigint").alias("v")) for p in per])
    grid = spark.createDataFrame([(c, tb) for c, tbs in CHECK_TABLES.items() for tb in tbs],
                                 "check string, table string")
    return (grid.join(found, ["check", "table"], "left")
            .select("check", "table", F.coalesce("v", F.lit(0)).cast("bigint").alias("violations"))
            .orderBy("check", "table"))


def car_sales_violations(t: Tables, as_of: _dt.date) -> DataFrame:
    """Distinct car rows with ``reasons``: every rule the row breaks (empty when clean).

    Rules that compare rows with others are resolved on small sets first, each
    written once: the ids held by more than one distinct row, and the references
    without a parent.  The car rows then meet only those sets, which Spark
    broadcasts when they are small.  Otherwise rows without a reference, such as
    unsold cars, are dealt out over all tasks.
    """
    cars = t["car_sales"].distinct()
    shared_ids = stored(cars.groupBy("car_sale_id").agg(F.count(F.lit(1)).alias("_n"))
                        .filter(F.col("_n") > 1).select("car_sale_id", F.lit(True).alias("_dup_id")), "shared-ids")
    orphans = stored(check_foreign_keys(t).select("relation", "value"), "orphans")
    out = cars.join(shared_ids, "car_sale_id", "left")
    flags: list[Column] = [F.when(F.col("_dup_id").isNotNull() | F.col("car_sale_id").isNull(),
                                  F.lit("shared_or_missing_id"))]
    for c in ("make_code", "model_code", "built_year", "odometer", "price", "is_sold"):
        flags.append(F.when(F.col(c).isNull(), F.lit(f"missing_{c}")))
    for child, col, parent, key in FOREIGN_KEYS:
        if child != "car_sales":
            continue
        missing = (orphans.filter(F.col("relation") == f"{child}.{col}")
                   .select(F.col("value").alias(col), F.lit(True).alias(f"_orphan_{col}")))
        out = left_join_optional(out, missing, col, "car_sale_id")
        flags.append(F.when(F.col(f"_orphan_{col}").isNotNull(), F.lit(f"orphan_{col}")))
    flags.append(F.when(_year_outside(as_of), F.lit("built_year_out_of_range")))
    for col, n in TEXT_LIMITS["car_sales"].items():
        flags.append(F.when(F.length(col) > n, F.lit(f"too_long_{col}")))
    reasons = F.filter(F.array(*flags), lambda x: x.isNotNull())
    return out.withColumn("reasons", reasons).select(*t["car_sales"].columns, "reasons")


def clean_car_sales(t: Tables, as_of: _dt.date) -> tuple[DataFrame, DataFrame]:
    """``(clean rows, quarantine with reasons)`` of the distinct car rows."""
    v = stored(car_sales_violations(t, as_of), "checked-cars")
    clean = v.filter(F.size("reasons") == 0).drop("reasons")
    quarantine = v.filter(F.size("reasons") > 0)
    return clean, quarantine


# ---------------------------------------------------------------------------

def load_stored_tables(spark: SparkSession, folder: str) -> Tables:
    return {n: read_table(spark, folder, n) for n in STORED_TABLES}


def check_primary_keys_job(spark: SparkSession, folder: str) -> DataFrame:
    return check_primary_keys(load_stored_tables(spark, folder))


def check_unique_job(spark: SparkSession, folder: str) -> DataFrame:
    return check_unique(load_stored_tables(spark, folder))


def check_not_null_job(spark: SparkSession, folder: str) -> DataFrame:
    return check_not_null(load_stored_tables(spark, folder))


def check_foreign_keys_job(spark: SparkSession, folder: str) -> DataFrame:
    return check_foreign_keys(load_stored_tables(spark, folder))


def check_built_year_job(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    return check_built_year(read_table(spark, folder, "car_sales"), resolve_as_of(spark, as_of))


def check_type_limits_job(spark: SparkSession, folder: str) -> DataFrame:
    return check_type_limits(load_stored_tables(spark, folder))


def check_case_collisions_job(spark: SparkSession, folder: str) -> DataFrame:
    return check_case_collisions(load_stored_tables(spark, folder))


def check_make_mismatch_job(spark: SparkSession, folder: str) -> DataFrame:
    return check_make_mismatch(read_table(spark, folder, "car_sales"),
                               read_table(spark, folder, "car_models"))


def check_sale_fields_job(spark: SparkSession, folder: str) -> DataFrame:
    return check_sale_fields(read_table(spark, folder, "car_sales"))


def quality_report_job(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    return quality_report(load_stored_tables(spark, folder), resolve_as_of(spark, as_of))


def clean_car_sales_job(spark: SparkSession, folder: str, out_dir: str | None = None,
                        as_of=None) -> DataFrame:
    """Write ``clean`` and ``quarantine`` tables; return the clean rows read back."""
    from forecourt.session import new_work_folder
    clean, quarantine = clean_car_sales(load_stored_tables(spark, folder), resolve_as_of(spark, as_of))
    out = out_dir or new_work_folder(spark, "clean-car-sales")
    clean.write.mode("overwrite").parquet(f"{out}/car_sales_clean")
    quarantine.write.mode("overwrite").parquet(f"{out}/car_sales_quarantine")
    return spark.read.parquet(f"{out}/car_sales_clean")


# ---------------------------------------------------------------------------
# The same checks stated in SQL (DuckDB dialect), for testing.

def _pk_sql(table: str, key: str) -> str:
    return (f"SELECT '{table}' AS \"table\", CAST({key} AS VARCHAR) AS key_value, count(*) AS rows "
            f"FROM {table} GROUP BY {key} HAVING {key} IS NULL OR count(*) > 1")


CHECK_PRIMARY_KEYS_SQL = "\nUNION ALL\n".join(_pk_sql(tb, k) for tb, k in PRIMARY_KEYS.items())

CHECK_UNIQUE_SQL = """
SELECT 'car_makes' AS "table", make_name AS value1, CAST(NULL AS VARCHAR) AS value2, count(*) AS rows
FROM car_makes WHERE make_name IS NOT NULL GROUP BY make_name HAVING count(*) > 1
UNION ALL
SELECT 'car_models', model_name, NULL, count(*) FROM car_models WHERE model_name IS NOT NULL
GROUP BY model_name HAVING count(*) > 1
UNION ALL
SELECT 'salespeople', first_name, last_name, count(*) FROM salespeople
WHERE first_name IS NOT NULL AND last_name IS NOT NULL GROUP BY first_name, last_name HAVING count(*) > 1
"""

CHECK_NOT_NULL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{tb}' AS \"table\", '{c}' AS \"column\", count(*) FILTER (WHERE {c} IS NULL) AS null_rows "
    f"FROM {tb}" for tb, c in REQUIRED)

CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{child}.{col}' AS relation, {col} AS value, count(*) AS rows FROM {child} c "
    f"WHERE {col} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{key} = c.{col}) "
    f"GROUP BY {col}" for child, col, parent, key in FOREIGN_KEYS)

CHECK_BUILT_YEAR_SQL = """
SELECT car_sale_id, built_year, count(*) AS rows FROM car_sales
WHERE built_year < 1950 OR built_year > 2025 GROUP BY car_sale_id, built_year
"""

CHECK_TYPE_LIMITS_SQL = "\nUNION ALL\n".join(
    f"SELECT DISTINCT '{tb}' AS \"table\", '{c}' AS \"column\", {c} AS value, "
    f"CAST(length({c}) AS INTEGER) AS length FROM {tb} WHERE length({c}) > {n}"
    for tb, limits in TEXT_LIMITS.items() for c, n in limits.items())

CHECK_CASE_COLLISIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{tb}' AS \"table\", '{c}' AS \"column\", lower({c}) AS folded, "
    f"count(DISTINCT {c}) AS spellings, min({k}) AS chosen FROM {tb} WHERE {c} IS NOT NULL "
    f"GROUP BY lower({c}) HAVING count(DISTINCT {c}) > 1" for tb, c, k in CASE_RULES)

CHECK_MAKE_MISMATCH_SQL = """
SELECT DISTINCT c.car_sale_id, c.make_code AS car_make_code, c.model_code, m.make_code AS model_make_code
FROM car_sales c JOIN car_models m ON c.model_code = m.model_code
WHERE m.make_code IS NULL OR c.make_code IS DISTINCT FROM m.make_code
"""

CHECK_SALE_FIELDS_SQL = """
WITH p AS (
  SELECT car_sale_id,
         CASE WHEN is_sold AND (buyer_id IS NULL OR salesperson_id IS NULL OR sale_date IS NULL)
                THEN 'sold_incomplete'
              WHEN NOT is_sold AND (buyer_id IS NOT NULL OR salesperson_id IS NOT NULL OR sale_date IS NOT NULL)
                THEN 'unsold_with_sale_fields' END AS problem
  FROM (SELECT DISTINCT * FROM car_sales))
SELECT car_sale_id, problem, count(*) AS rows FROM p WHERE problem IS NOT NULL GROUP BY car_sale_id, problem
"""


def _report_sql() -> str:
    counts = [
        f"SELECT 'check_primary_keys' AS c, \"table\" AS t, count(*) AS v FROM ({CHECK_PRIMARY_KEYS_SQL}) GROUP BY 2",
        f"SELECT 'check_unique', \"table\", count(*) FROM ({CHECK_UNIQUE_SQL}) GROUP BY 2",
        f"SELECT 'check_not_null', \"table\", sum(null_rows) FROM ({CHECK_NOT_NULL_SQL}) GROUP BY 2",
        f"SELECT 'check_foreign_keys', split_part(relation, '.', 1), count(*) FROM ({CHECK_FOREIGN_KEYS_SQL}) GROUP BY 2",
        f"SELECT 'check_built_year', 'car_sales', count(*) FROM ({CHECK_BUILT_YEAR_SQL})",
        f"SELECT 'check_type_limits', \"table\", count(*) FROM ({CHECK_TYPE_LIMITS_SQL}) GROUP BY 2",
        f"SELECT 'check_case_collisions', \"table\", count(*) FROM ({CHECK_CASE_COLLISIONS_SQL}) GROUP BY 2",
        f"SELECT 'check_make_mismatch', 'car_sales', count(*) FROM ({CHECK_MAKE_MISMATCH_SQL})",
        f"SELECT 'check_sale_fields', 'car_sales', count(*) FROM ({CHECK_SALE_FIELDS_SQL})",
    ]
    grid = ", ".join(f"('{c}', '{tb}')" for c, tbs in CHECK_TABLES.items() for tb in tbs)
    return (f"WITH found AS ({' UNION ALL '.join(counts)}), grid(c, t) AS (VALUES {grid}) "
            "SELECT grid.c AS \"check\", grid.t AS \"table\", CAST(COALESCE(found.v, 0) AS BIGINT) AS violations "
            "FROM grid LEFT JOIN found ON found.c = grid.c AND found.t = grid.t ORDER BY 1, 2")


QUALITY_REPORT_SQL = _report_sql()

CLEAN_CAR_SALES_SQL = """
WITH c AS (SELECT DISTINCT * FROM car_sales),
d AS (SELECT car_sale_id FROM c GROUP BY car_sale_id HAVING count(*) > 1)
SELECT c.* FROM c
WHERE c.car_sale_id IS NOT NULL AND c.car_sale_id NOT IN (SELECT car_sale_id FROM d)
  AND c.make_code IS NOT NULL AND c.model_code IS NOT NULL AND c.built_year IS NOT NULL
  AND c.odometer IS NOT NULL AND c.price IS NOT NULL AND c.is_sold IS NOT NULL
  AND EXISTS (SELECT 1 FROM car_makes m WHERE m.make_code = c.make_code)
  AND EXISTS (SELECT 1 FROM car_models m WHERE m.model_code = c.model_code)
  AND (c.buyer_id IS NULL OR EXISTS (SELECT 1 FROM buyers b WHERE b.customer_id = c.buyer_id))
  AND (c.salesperson_id IS NULL OR EXISTS (SELECT 1 FROM salespeople s WHERE s.username = c.salesperson_id))
  AND c.built_year BETWEEN 1950 AND 2025
  AND length(c.make_code) <= 10 AND length(c.model_code) <= 10
  AND COALESCE(length(c.buyer_id), 0) <= 10 AND COALESCE(length(c.salesperson_id), 0) <= 10
"""
