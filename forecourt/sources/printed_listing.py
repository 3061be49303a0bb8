"""Read a printed car listing back into typed car rows.

The listing shows names where the car table has keys, and day-first dates.
Names that fit no key, or several people, leave the key empty; their lines go
to a review table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.parsing import parse_day_first_date
from forecourt.functions.text import full_name
from forecourt.operators.lookup import case_insensitive_lookup
from forecourt.operators.spread import left_join_optional
from forecourt.tables import SCHEMAS


def _people(table: DataFrame, key: str, name: str, found: str) -> DataFrame:
    """The only key behind each full name; names that several keys share are left out."""
    return (table.filter(F.col(key).isNotNull())
            .groupBy(full_name("first_name", "last_name").alias(name))
            .agg(F.min(key).alias(found), F.max(key).alias("_last"))
            .filter(F.col(found) == F.col("_last")).drop("_last"))


def _with_person(lines: DataFrame, people: DataFrame, column: str) -> DataFrame:
    """``lines`` with the key of the person that ``column`` names, a single space being nobody."""
    named = (lines.withColumn("_name", F.when(F.col(column) != " ", F.col(column)))
             .withColumn("_nobody", F.when(F.col(column) == " ", F.col(column))).drop(column))
    return (left_join_optional(named, people, "_name", "car_sale_id")
            .withColumn(column, F.coalesce("_name", "_nobody")).drop("_name", "_nobody"))


def resolve_listing(lines: DataFrame, makes: DataFrame, models: DataFrame, buyers: DataFrame,
                    salespeople: DataFrame) -> DataFrame:
    """One typed car per line, with the printed names and ``unresolved`` beside it.

    ``lines`` has the columns of the car listing as text.  A single space means
    that a sale has no buyer or salesperson.  Repeated lines stay repeated.  Text
    that is no number or date where one belongs gives NULL.
    """
    # Typed first, each name once and codes last: a join by people's names moves every line.
    def read(name: str) -> Column:
        if name == "sale_date":
            return parse_day_first_date(name)
        return F.col(name).try_cast(SCHEMAS["car_sales"][name].dataType)

    values = [read(c).alias(c) for c in SCHEMAS["car_sales"].fieldNames() if c in lines.columns]
    found = lines.select(*values, "make", "model", "buyer", "salesperson")
    found = _with_person(found, _people(buyers, "customer_id", "_name", "buyer_id"), "buyer")
    found = _with_person(found, _people(salespeople, "username", "_name", "salesperson_id"), "salesperson")
    found = (found.withColumn("_make", F.lower("make")).withColumn("_model", F.lower("model"))
             .join(case_insensitive_lookup(makes, "make_name", "make_code", "_make", "make_code"),
                   "_make", "left")
             .join(case_insensitive_lookup(models, "model_name", "model_code", "_model", "model_code"),
                   "_model", "left"))
    unresolved = (F.col("make_code").isNull() | F.col("model_code").isNull()
                  | (F.coalesce("buyer", F.lit(" ")) != " ") & F.col("buyer_id").isNull()
                  | (F.coalesce("salesperson", F.lit(" ")) != " ") & F.col("salesperson_id").isNull())
    return found.select(*SCHEMAS["car_sales"].fieldNames(),
                        "make", "model", "buyer", "salesperson", unresolved.alias("unresolved"))


def import_listing(spark: SparkSession, lines: DataFrame, makes: DataFrame, models: DataFrame,
                   buyers: DataFrame, salespeople: DataFrame, out: str) -> DataFrame:
    """Write ``listing_lines`` and the unresolved ones as ``listing_review``; return the cars."""
    resolve_listing(lines, makes, models, buyers, salespeople) \
        .write.mode("overwrite").parquet(f"{out}/listing_lines")
    done = spark.read.parquet(f"{out}/listing_lines")
    done.filter("unresolved").drop("unresolved").write.mode("overwrite").parquet(f"{out}/listing_review")
    return done.select(*SCHEMAS["car_sales"].fieldNames())
