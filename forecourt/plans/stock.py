"""Cars in stock over time: their age, the monthly ledger and the chance of a sale.

The yard logs a car each time it is put up for sale.  Its earliest logged day is
its listing date, found with one aggregation, so a car that is entered over and
over leaves each partition as one row.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt.session import new_work_folder
from forecourt.tables import read_table, resolve_as_of

# Day from which the chance of a sale is estimated, unless another is given.
CHANCE_AS_OF = "2024-12-31"
# Days listed are told apart by bands of this many days, up to the last band.
BAND_DAYS = 30
LAST_BAND = 24
# Past periods that the sale rates are learned from, each as long as the horizon.
PAST_PERIODS = 6
# Sales, at the usual rate, that a model's own record is weighed against.
USUAL_SALES = 5.0


def listing_dates(entries: DataFrame, until: _dt.date | None = None) -> DataFrame:
    """``car_sale_id, listed_on``: the earliest known listing day, up to ``until`` if given."""
    known = entries.filter(F.col("listed_on").isNotNull())
    if until is not None:
        known = known.filter(F.col("listed_on") <= F.lit(until))
    return known.groupBy("car_sale_id").agg(F.min("listed_on").alias("listed_on"))


def unsold_cars_with_age(cars: DataFrame, entries: DataFrame, as_of: _dt.date) -> DataFrame:
    """Distinct unsold cars with ``days_listed`` on ``as_of`` (NULL without a listing date)."""
    return (cars.filter(~F.col("is_sold")).distinct()
            .join(listing_dates(entries, as_of), "car_sale_id", "left")
            .withColumn("days_listed", F.datediff(F.lit(as_of), "listed_on").cast("bigint")))


def stock_age(unsold: DataFrame, models: DataFrame, makes: DataFrame) -> DataFrame:
    """Count and days listed per model of the rows of ``unsold_cars_with_age``."""
    per_model = unsold.groupBy("model_code").agg(
        F.count(F.lit(1)).alias("available_units"), F.count("days_listed").alias("dated_units"),
        F.avg("days_listed").alias("avg_days"), F.max("days_listed").alias("max_days"))
    names = (models.distinct().join(makes.distinct(), "make_code", "left")
             .select("model_code", F.col("make_name").alias("make"), F.col("model_name").alias("model")))
    return (per_model.join(names, "model_code", "left")
            .select("model_code", "make", "model", "available_units", "dated_units", "avg_days", "max_days"))


def stock_placements(cars: DataFrame, entries: DataFrame) -> DataFrame:
    """Distinct cars with the days they enter and leave stock.

    ``reason`` says why a car cannot be placed: it has no listing date, or it
    was sold on an unknown day or before it was listed.
    """
    left_on = F.when(F.col("is_sold"), F.col("sale_date"))
    reason = (F.when(F.col("listed_on").isNull(), "no_listing_date")
              .when(F.col("is_sold") & F.col("sale_date").isNull(), "no_sale_date")
              .when(left_on < F.col("listed_on"), "sold_before_listed"))
    return (cars.distinct().join(listing_dates(entries), "car_sale_id", "left")
            .select("car_sale_id", "model_code", "listed_on", left_on.alias("left_on"),
                    reason.alias("reason")))


def stock_movements(placements: DataFrame, as_of: _dt.date) -> DataFrame:
    """Opening stock, cars listed, cars sold and closing stock per model and month.

    Movements are counted per month before the running total, so a window holds
    one row per month of one model, however many cars it has.
    """
    def move(day: Column, listed: int, sold: int) -> Column:
        return F.struct(day.alias("day"), F.lit(listed).alias("listed"), F.lit(sold).alias("sold"))

    moves = (placements.filter(F.col("reason").isNull())
             .select("model_code", F.inline(F.array(move(F.col("listed_on"), 1, 0),
                                                    move(F.col("left_on"), 0, 1))))
             .filter(F.col("day") <= F.lit(as_of))
             .groupBy("model_code", F.trunc("day", "month").alias("month"))
             .agg(F.sum("listed").alias("listed_units"), F.sum("sold").alias("sold_units")))
    last = F.trunc(F.lit(as_of), "month")
    following = F.lead("month").over(Window.partitionBy("model_code").orderBy("month"))
    # Each month with movements also stands for the quiet months up to the next one.
    months = F.sequence("month", F.coalesce(F.add_months("_next", -1), last), F.expr("interval 1 month"))
    moved = F.col("at") == F.col("month")
    closing = F.sum(F.col("listed") - F.col("sold")).over(
        Window.partitionBy("model_code").orderBy("at").rowsBetween(Window.unboundedPreceding, 0))
    return (moves.withColumn("_next", following)
            .withColumn("at", F.explode(months))
            .withColumn("listed", F.when(moved, F.col("listed_units")).otherwise(F.lit(0)))
            .withColumn("sold", F.when(moved, F.col("sold_units")).otherwise(F.lit(0)))
            .withColumn("closing_units", closing)
            .select("model_code", F.col("at").alias("month"),
                    (F.col("closing_units") - F.col("listed") + F.col("sold")).alias("opening_units"),
                    F.col("listed").alias("listed_units"), F.col("sold").alias("sold_units"),
                    "closing_units"))


def _band(day: Column) -> Column:
    """Band of the days a car has been listed on ``day``."""
    return F.least(F.floor(F.datediff(day, F.col("listed_on")) / BAND_DAYS), F.lit(LAST_BAND))


def sale_chance(cars: DataFrame, entries: DataFrame, as_of: _dt.date, horizon: int = 90) -> DataFrame:
    """The chance that each car in stock on ``as_of`` sells within ``horizon`` days.

    The stock at the start of each past period shows how often a car sold within
    it, by days listed.  A model's factor is its sales over those that its cars'
    ages let expect, drawn towards 1 while there are few.  The chance is the rate
    of the car's age times the factor of its model; a model never seen before has
    factor 1.  Sales after ``as_of`` count as not yet made.
    """
    day = F.lit(as_of)
    sold_on = F.when(F.col("is_sold") & (F.col("sale_date") <= day), F.col("sale_date"))
    dated = (cars.filter(~F.col("is_sold") | F.col("sale_date").isNotNull())
             .groupBy("car_sale_id")
             .agg(F.min(F.struct("model_code", sold_on.alias("sold_on"))).alias("car"))
             .select("car_sale_id", "car.*")
             .join(listing_dates(entries, as_of), "car_sale_id"))
    starts = F.array(*[F.date_sub(day, horizon * k) for k in range(1, PAST_PERIODS + 1)])
    past = (dated.withColumn("start", F.explode(starts))
            .filter((F.col("listed_on") <= F.col("start"))
                    & (F.col("sold_on").isNull() | (F.col("sold_on") > F.col("start"))))
            .groupBy("model_code", _band(F.col("start")).alias("band"))
            .agg(F.count(F.lit(1)).alias("stock"),
                 F.count_if(F.col("sold_on") <= F.date_add("start", horizon)).alias("sales")))
    rates = past.groupBy("band").agg(((F.sum("sales") + 0.5) / (F.sum("stock") + 1.0)).alias("rate"))
    factors = (past.join(F.broadcast(rates), "band")  # one row per band
               .groupBy("model_code")
               .agg(((F.sum("sales") + USUAL_SALES) / (F.sum(F.col("stock") * F.col("rate")) + USUAL_SALES))
                    .alias("factor")))
    # Without a past stock of that age, the chance is even.
    chance = F.least(F.coalesce("rate", F.lit(0.5)) * F.coalesce("factor", F.lit(1.0)), F.lit(1.0))
    return (dated.filter(F.col("sold_on").isNull())
            .withColumn("band", _band(day))
            .join(F.broadcast(rates), "band", "left")
            .join(factors, "model_code", "left")
            .select("car_sale_id", chance.alias("sale_chance")))


# ---------------------------------------------------------------------------

def stock_age_job(spark: SparkSession, folder: str, out_dir: str | None = None, as_of=None) -> DataFrame:
    """Write ``unsold_cars``, each with its days listed; return their summary per model."""
    cars, entries, models, makes = (read_table(spark, folder, n) for n in
                                    ("car_sales", "stock_entries", "car_models", "car_makes"))
    out = out_dir or new_work_folder(spark, "stock-age")
    unsold_cars_with_age(cars, entries, resolve_as_of(spark, as_of)) \
        .write.mode("overwrite").parquet(f"{out}/unsold_cars")
    return stock_age(spark.read.parquet(f"{out}/unsold_cars"), models, makes)


def stock_movements_job(spark: SparkSession, folder: str, out_dir: str | None = None,
                        as_of=None) -> DataFrame:
    """Write ``stock_placements`` and ``unplaced_cars``; return the monthly stock ledger."""
    out = out_dir or new_work_folder(spark, "stock-movements")
    stock_placements(read_table(spark, folder, "car_sales"), read_table(spark, folder, "stock_entries")) \
        .write.mode("overwrite").parquet(f"{out}/stock_placements")
    placements = spark.read.parquet(f"{out}/stock_placements")
    placements.filter(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{out}/unplaced_cars")
    return stock_movements(placements, resolve_as_of(spark, as_of))


def sale_chance_job(spark: SparkSession, folder: str, as_of=None, horizon: int = 90) -> DataFrame:
    return sale_chance(read_table(spark, folder, "car_sales"), read_table(spark, folder, "stock_entries"),
                       resolve_as_of(spark, as_of or CHANCE_AS_OF), horizon)
