"""Quality checks on small invented tables, with expected rows written by hand."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest
from forecourt.plans import quality
from forecourt.tables import SCHEMAS


@pytest.fixture(scope="module")
def tables(spark):
    car = lambda i, make, model, buyer=None, seller=None: (
        i, make, model, 2020, 10, Decimal("5.00"), buyer is not None, buyer, seller, None)
    rows = {
        "car_makes": [("MK", "Make"), ("LONGER", "A name that is over twenty"), (None, "Nameless")],
        "car_models": [("m1", "Model", "MK"), ("m2", "Other", "mk"), ("m3", "Third", None)],
        "salespeople": [("s1", "pw", "Ann", "B"), ("s2", "pw", "É" * 50, "C" * 51)],
        "buyers": [("b1", "A", "B", "1"), ("b1", "A", "B", "1"), ("b2 is too long", "A", "B", None)],
        "car_sales": [car(1, "MK", "m1", "b1", "s1"), car(2, "MK", "gone", "B1", "s1"), car(2, "MK", "gone", "B1", "s1"),
                      car(3, None, None), car(4, "LONGER", "m1", "b2 is too long", "s1 ")]}
    return {n: spark.createDataFrame(r, SCHEMAS[n]) for n, r in rows.items()}


def test_orphans(tables):
    assert sorted(map(tuple, quality.check_foreign_keys(tables).collect())) == [
        ("car_models.make_code", "mk", 1), ("car_sales.buyer_id", "B1", 2),
        ("car_sales.model_code", "gone", 2), ("car_sales.salesperson_id", "s1 ", 1)]


def test_long_values(tables):
    assert sorted(map(tuple, quality.check_type_limits(tables).collect())) == [
        ("buyers", "customer_id", "b2 is too long", 14), ("car_makes", "make_code", "LONGER", 6),
        ("car_makes", "make_name", "A name that is over twenty", 26),
        ("car_sales", "buyer_id", "b2 is too long", 14), ("salespeople", "last_name", "C" * 51, 51)]


@pytest.mark.parametrize("job, shuffles", [(quality.check_foreign_keys_job, 1), (quality.check_type_limits_job, 5)])
def test_each_table_is_read_once(spark, small_dir, job, shuffles):
    plan = job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 5 and plan.count("Exchange ") == shuffles
