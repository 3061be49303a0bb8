"""Stock age, the monthly ledger, sale chances, sale history and the listing import."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

import edge_data
from forecourt.plans import stock
from forecourt.tables import SCHEMAS, read_table

D = dt.date


@pytest.fixture(scope="module")
def t(spark):
    return edge_data.frames(spark)


def _car(i, model, sold=False, day=None):
    return (i, "AL", model, 2020, 10, Decimal(100), sold, None, None, day)


def _entries(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["stock_entries"])


def test_stock_age(spark, t):
    cars = spark.createDataFrame([_car(1, "a1"), _car(1, "a1"), _car(2, "a1"), _car(3, "a1"),
                                  _car(4, "gone"), _car(5, "a1", True, D(2024, 1, 5))], SCHEMAS["car_sales"])
    entries = _entries(spark, [(1, D(2024, 1, 10)), (1, D(2024, 1, 1)), (1, None), (2, D(2024, 1, 31)),
                               (3, D(2024, 2, 1)), (9, D(2023, 1, 1))])
    unsold = stock.unsold_cars_with_age(cars, entries, D(2024, 1, 31))
    rows = {tuple(r) for r in stock.stock_age(unsold, t["car_models"], t["car_makes"]).collect()}
    assert rows == {("a1", "Alder", "Arc", 3, 2, 15.0, 30), ("gone", None, None, 1, 0, None, None)}


def test_stock_movements(spark):
    cars = spark.createDataFrame(
        [_car(1, "a"), _car(2, "a", True, D(2024, 3, 2)), _car(3, "a", True, D(2024, 6, 1)),
         _car(4, "a"), _car(5, "a", True, None), _car(6, "a", True, D(2023, 1, 1)),
         _car(7, "a", False, D(2020, 1, 1)), _car(7, "a", False, D(2020, 1, 1)), _car(8, "b")],
        SCHEMAS["car_sales"])
    entries = _entries(spark, [(1, D(2024, 1, 5)), (1, D(2024, 4, 5)), (2, D(2024, 1, 31)), (3, D(2024, 3, 1)),
                               (5, D(2024, 1, 1)), (6, D(2024, 1, 1)), (7, D(2024, 4, 30)), (8, D(2024, 5, 1))])
    placed = stock.stock_placements(cars, entries)
    assert {(r.car_sale_id, r.reason) for r in placed.filter("reason is not null").collect()} == {
        (4, "no_listing_date"), (5, "no_sale_date"), (6, "sold_before_listed")}
    rows = [tuple(r) for r in stock.stock_movements(placed, D(2024, 4, 30)).orderBy("month").collect()]
    assert rows == [("a", D(2024, 1, 1), 0, 2, 0, 2), ("a", D(2024, 2, 1), 2, 0, 0, 2),
                    ("a", D(2024, 3, 1), 2, 1, 1, 2), ("a", D(2024, 4, 1), 2, 1, 0, 3)]


def test_sale_chance_ranks_later_sales_and_ignores_them(spark, odd_dir):
    as_of = D(2024, 12, 31)
    cars, entries = read_table(spark, odd_dir, "car_sales"), read_table(spark, odd_dir, "stock_entries")
    got = {r[0]: r[1] for r in stock.sale_chance(cars, entries, as_of).collect()}
    assert got and all(0 <= p <= 1 for p in got.values())
    sold = {r[0] for r in cars.filter(F.col("is_sold") & (F.col("sale_date") > F.lit(as_of))
                                      & (F.col("sale_date") <= F.date_add(F.lit(as_of), 90))).collect()}
    yes, no = [p for i, p in got.items() if i in sold], [p for i, p in got.items() if i not in sold]
    wins = sum((a > b) + (a == b) / 2 for a in yes for b in no)
    assert wins >= 0.65 * len(yes) * len(no)
    # The table as it stood on that day gives the same chances.
    late = F.col("is_sold") & (F.col("sale_date") > F.lit(as_of))
    then = (cars.withColumn("_late", late)
            .withColumn("is_sold", F.col("is_sold") & ~F.coalesce("_late", F.lit(False)))
            .withColumn("sale_date", F.when(F.col("is_sold"), F.col("sale_date"))).drop("_late"))
    before = stock.sale_chance(then, entries.filter(F.col("listed_on") <= F.lit(as_of)), as_of)
    assert {r[0]: r[1] for r in before.collect()} == pytest.approx(got)
