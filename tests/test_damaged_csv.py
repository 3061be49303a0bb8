"""Broken lines of a car export are set aside unchanged."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

from forecourt.sources import files
from forecourt.tables import SCHEMAS

GOOD = ['1,"MK","m ""1""",2020,10,100.50,true,"b1","",1/2/2024', '2,"MK","m1",2020,,,false,,,', "2,MK,m1,2020,,,false,,,"]
BROKEN = ['3,"MK","m1",2020,10,100.50,true,"b1","s1"',  # too few fields
          '4,"MK","m1",2020,10,100.50,true,"b1","s1",1/2/2024,x',  # too many
          '5,"MK","m1",2020,n/a,100.50,true,"b1","s1",1/2/2024', '6,"MK","m1",2020,10,100.50,true,"b1","s1",31/2/2025',
          '7,"MK","m1",2020,10,99999999999.00,true,"b1","s1",1/2/2024', '8,"MK","m1",2020,10,1.00,maybe,"b1","s1",1/2/2024',
          "just words"]


def test_good_lines_load_and_broken_ones_are_kept(spark):
    # made-up lines, deliberately broken in every way
    path = tempfile.mkdtemp(prefix="csv-") + "/cars.csv"
    header = ",".join(SCHEMAS["car_sales"].fieldNames())
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join([header, BROKEN[0], *GOOD, *BROKEN[1:], BROKEN[1]]) + "\n")
    target = tempfile.mkdtemp(prefix="csv-load-")
    rows = files.load_damaged_csv(spark, path, target).collect()
    assert sorted(r.bad_line for r in rows if r.bad_line) == sorted([*BROKEN, BROKEN[1]])
    assert all(v is None for r in rows if r.bad_line for v in r[:-1])
    cars = spark.read.parquet(f"{target}/car_sales")
    assert cars.schema == SCHEMAS["car_sales"]
    unsold = (2, "MK", "m1", 2020, None, None, False, None, None, None)
    assert sorted(map(tuple, cars.collect()), key=repr) == [
        (1, "MK", 'm "1"', 2020, 10, Decimal("100.50"), True, "b1", "", dt.date(2024, 2, 1)), unsold, unsold]
    assert spark.read.parquet(f"{target}/rejects").count() == len(BROKEN) + 1
