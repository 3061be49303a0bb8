"""Jobs without a SQL statement, checked against brute force, round trips or held-out data."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from forecourt.plans import estimates, identity
from forecourt.sources import files
from forecourt.tables import SCHEMAS, read_table


def _union_find_clusters(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    by_key = {}
    for cid, mobile in rows:
        parent.setdefault(cid, cid)
        digits = "".join(ch for ch in (mobile or "") if ch in "0123456789")
        keys = ["i:" + cid.lower()] + (["m:" + digits] if len(digits) >= 8 else [])
        for k in keys:
            if k in by_key:
                union(cid, by_key[k])
            else:
                by_key[k] = cid
    members = {}
    for cid in parent:
        members.setdefault(find(cid), set()).add(cid)
    return {cid: (min(members[find(cid)]), len(members[find(cid)])) for cid in parent}


def test_buyer_clusters_equal_union_find(spark, odd_dir):
    buyers = read_table(spark, odd_dir, "buyers")
    want = _union_find_clusters([(r.customer_id, r.mobile) for r in buyers.collect()
                                 if r.customer_id is not None])
    got = {r.customer_id: (r.cluster_id, r.size)
           for r in identity.buyer_identity_clusters(buyers).collect()}
    assert got == want
    assert any(size > 1 for _, size in got.values())


def test_buyer_clusters_follow_chains(spark):
    # Made-up buyers: a chain a-b (mobile), b-B (case), B-c (mobile), and a loner.
    rows = [("a", "x", "y", "0400 000 001"), ("b", "x", "y", "0400000001"),
            ("B", "x", "y", "(04) 9999 9999"), ("c", "x", "y", "0499999999"),
            ("d", "x", "y", "1234567"), ("e", "x", "y", "1234567"), ("f", "x", "y", None)]
    buyers = spark.createDataFrame(rows, SCHEMAS["buyers"])
    got = {r.customer_id: (r.cluster_id, r.size)
           for r in identity.buyer_identity_clusters(buyers).collect()}
    assert got["a"] == got["b"] == got["B"] == ("B", 4)
    assert got["c"] == ("B", 4)
    assert got["d"] == ("d", 1) and got["e"] == ("e", 1) and got["f"] == ("f", 1)


def test_sample_is_reproducible_and_sized(spark, odd_dir):
    cars = read_table(spark, odd_dir, "car_sales")
    f = 0.01
    a = estimates.sample_cars_for_audit(cars, f, seed=11).collect()
    b = estimates.sample_cars_for_audit(cars.repartition(7), f, seed=11).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    n = cars.distinct().count()
    assert abs(len(a) - f * n) <= 4 * math.sqrt(f * n)
    assert len(a) == len(set(map(tuple, a)))
    assert spark.createDataFrame(a, cars.schema).exceptAll(cars).count() == 0
    other = estimates.sample_cars_for_audit(cars, f, seed=12).collect()
    assert sorted(map(tuple, other)) != sorted(map(tuple, a))


def test_distinct_buyer_estimates_within_five_percent(spark, odd_dir):
    cars = read_table(spark, odd_dir, "car_sales")
    exact = {r.make_code: r.n for r in cars.filter("is_sold and buyer_id is not null")
             .groupBy("make_code").agg(F.count_distinct("buyer_id").alias("n")).collect()}
    got = {r.make_code: r.buyers_estimate
           for r in estimates.approx_distinct_buyers_by_make(cars).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - v) <= 0.05 * v for k, v in exact.items())


def test_price_quantiles_within_rank_error(spark, odd_dir):
    cars = read_table(spark, odd_dir, "car_sales")
    prices = {}
    for r in cars.filter("price is not null").distinct().select("model_code", "price").collect():
        prices.setdefault(r.model_code, []).append(float(r.price))
    got = estimates.approx_price_quantiles_by_model(cars).collect()
    assert len(got) == len(prices)
    for r in got:
        ps = sorted(prices[r.model_code])
        n = len(ps)
        assert r.priced_cars == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            exact_pos = math.ceil(q * n)
            tol = max(1, 0.01 * n)
            positions = [i + 1 for i, p in enumerate(ps) if p == v]
            assert positions, (r.model_code, v)
            assert min(abs(p - exact_pos) for p in positions) <= tol


def test_hot_models_rule(spark, odd_dir):
    cars = read_table(spark, odd_dir, "car_sales")
    n = cars.count()
    counts = {r.model_code: r["count"] for r in cars.groupBy("model_code").count().collect()}
    got = {r.model_code: r.count_estimate for r in estimates.approx_hot_models(cars, 0.01).collect()}
    for code, c in counts.items():
        if code is not None and c >= 0.01 * n:
            assert code in got
    for code, est in got.items():
        assert counts[code] >= 0.005 * n
        assert counts[code] - 0.005 * n <= est <= counts[code]


def test_price_estimate_held_out_accuracy(spark, odd_dir):
    cars = read_table(spark, odd_dir, "car_sales")
    est = estimates.price_estimate(cars)
    unsold_ids = cars.filter(~F.col("is_sold")).select("car_sale_id").distinct().count()
    assert est.count() == unsold_ids
    assert est.filter(~(F.col("estimated_price") > 0)).count() == 0
    scored = (est.join(cars.filter(~F.col("is_sold") & (F.col("price") > 0)), "car_sale_id")
              .select((F.abs(F.col("estimated_price") - F.col("price")) / F.col("price")).alias("e")))
    assert scored.agg(F.median("e")).first()[0] <= 0.25


def test_price_estimate_for_unseen_model(spark):
    # Made-up cars: three models sold, one model only in stock.
    rows = []
    for i in range(60):
        model = ["m1", "m2", "m3"][i % 3]
        rows.append((i, "MK", model, 2010 + i % 10, 10000 * (i % 7), Decimal(20000 - 500 * (i % 10)),
                     True, "b", "s", dt.date(2024, 1, 1)))
    rows.append((100, "MK", "new", 2020, 5000, Decimal("30000.00"), False, None, None, None))
    cars = spark.createDataFrame(rows, SCHEMAS["car_sales"])
    got = estimates.price_estimate(cars).collect()
    assert len(got) == 1 and got[0].estimated_price > 0


def test_csv_round_trip_keeps_values(spark):
    # Made-up cars with awkward text: commas, quotes, a line break, empty text and nulls.
    rows = [(1, "A,B", 'm"1', 2020, 0, Decimal("10.00"), True, "", "s\nx", dt.date(2025, 1, 3)),
            (2, "AB", "m2", None, None, None, False, None, None, None),
            (2, "AB", "m2", None, None, None, False, None, None, None),
            (3, " lead", "trail ", 1950, -5, Decimal("99999999.99"), True, "b", "s", dt.date(2025, 12, 31))]
    cars = spark.createDataFrame(rows, SCHEMAS["car_sales"])
    path = tempfile.mkdtemp(prefix="csv-") + "/cars"
    files.write_car_sales_csv(cars, path)
    text = "".join(open(os.path.join(path, f)).read() for f in os.listdir(path) if f.endswith(".csv"))
    assert "3/1/2025" in text and "31/12/2025" in text
    back = files.read_car_sales_csv(spark, path, multi_line=True).collect()
    assert sorted(map(repr, back)) == sorted(map(repr, cars.collect()))


def test_load_dealer_tables_refuses_mistyped_file(spark, small_dir):
    src = tempfile.mkdtemp(prefix="raw-")
    for name in files.DEALER_TABLES:
        df = read_table(spark, small_dir, name)
        if name == "car_makes":
            df = df.withColumn("make_code", F.length("make_code"))
        df.write.parquet(f"{src}/{name}.parquet")
    target = tempfile.mkdtemp(prefix="loaded-")
    with pytest.raises(files.SchemaMismatch):
        files.load_dealer_tables(spark, src, target)
    assert os.listdir(target) == []


def test_load_dealer_tables_round_trip(spark, odd_dir):
    target = tempfile.mkdtemp(prefix="loaded-")
    counts = {r.table: r.rows for r in files.load_dealer_tables(spark, odd_dir, target).collect()}
    for name in files.DEALER_TABLES:
        src = read_table(spark, odd_dir, name)
        back = spark.read.parquet(f"{target}/{name}")
        assert counts[name] == src.count()
        assert src.exceptAll(back).count() == 0 and back.exceptAll(src).count() == 0


def test_cluster_purchases_equal_brute_force(spark, odd_dir):
    buyers = read_table(spark, odd_dir, "buyers")
    cars = read_table(spark, odd_dir, "car_sales")
    clusters = _union_find_clusters([(r.customer_id, r.mobile) for r in buyers.collect()
                                     if r.customer_id is not None])
    want = {}
    for cid, (cl, _) in clusters.items():
        want.setdefault(cl, [0, 0, Decimal(0), None])[0] += 1
    for r in {tuple(r) for r in cars.collect()}:
        car = dict(zip(cars.columns, r))
        if car["is_sold"] and car["buyer_id"] in clusters:
            w = want[clusters[car["buyer_id"]][0]]
            w[1] += 1
            w[2] += car["price"] or 0
            if car["sale_date"] is not None and (w[3] is None or car["sale_date"] > w[3]):
                w[3] = car["sale_date"]
    got = {r.cluster_id: [r.buyer_ids, r.cars_bought, r.total_spent, r.last_purchase_at]
           for r in identity.cluster_purchases(buyers, cars).collect()}
    assert got == want


def test_overpriced_stock_rule(spark, odd_dir):
    cars = read_table(spark, odd_dir, "car_sales")
    models = read_table(spark, odd_dir, "car_models")
    got = estimates.overpriced_stock(cars, models).collect()
    assert got
    sold = {}
    for r in cars.filter("is_sold and price is not null").distinct().select("model_code", "price").collect():
        sold.setdefault(r.model_code, []).append(float(r.price))
    for r in got:
        ps = sorted(sold[r.model_code])
        assert float(r.price) > r.sold_quantile and r.sold_cars == len(ps)
        positions = [i + 1 for i, p in enumerate(ps) if p == r.sold_quantile]
        assert min(abs(p - math.ceil(0.9 * len(ps))) for p in positions) <= max(1, 0.01 * len(ps))


def test_load_dealer_tables_drops_extra_columns_and_reruns_cleanly(spark, small_dir):
    src = tempfile.mkdtemp(prefix="raw-extra-")
    for name in files.DEALER_TABLES:
        df = read_table(spark, small_dir, name)
        if name == "buyers":
            df = df.withColumn("loyalty_tier", F.lit("gold"))
        df.write.parquet(f"{src}/{name}.parquet")
    target = tempfile.mkdtemp(prefix="loaded-")
    first = {r.table: r.rows for r in files.load_dealer_tables(spark, src, target).collect()}
    again = {r.table: r.rows for r in files.load_dealer_tables(spark, src, target).collect()}
    assert first == again
    back = spark.read.parquet(f"{target}/buyers")
    assert back.columns == SCHEMAS["buyers"].fieldNames()
    assert back.count() == read_table(spark, small_dir, "buyers").count()


def test_prices_round_from_their_text(spark):
    from decimal import ROUND_HALF_UP, Decimal, localcontext
    from forecourt.functions.parsing import rounded_cents
    texts = ["99999999.994999999999999999999", "0e50", "1e-99999999999", "0.005", "0.0049999", "1.005",
             "12.345e2", "12345e-3", ".5", "7.", "00012.3450", "5e-3", "4.9e-3", "99999999.995", "1e9",
             "0.00e-5", "1234567890.125", "0.09e-1", "95e-4"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    with localcontext() as context:
        context.prec = 60
        want = [Decimal("0.00") if "99999999999" in t and "e-" in t else
                Decimal(t).quantize(Decimal("0.01"), ROUND_HALF_UP) for t in texts]
    assert [r[0] for r in rows.select(rounded_cents(F.col("t"))).collect()] == want
    far = spark.createDataFrame([("1e99999999999",), ("12345678901",)], "t string")
    assert [r[0] for r in far.select(rounded_cents(F.col("t"))).collect()] == [None, None]


def test_standard_quoting_survives_a_csv_file(spark):
    path = tempfile.mkdtemp(prefix="csv-") + "/cars.csv"
    with open(path, "w") as f:
        f.write("car_sale_id,make_code,model_code,built_year,odometer,price,is_sold,buyer_id,"
                "salesperson_id,sale_date\n"
                '1,"m""1, y","a\\b",2020,5,10.50,true,c1,s1,3/4/2021\n')
    row = files.read_car_sales_csv(spark, path).first()
    assert (row.make_code, row.model_code, row.sale_date) == ('m"1, y', "a\\b", dt.date(2021, 4, 3))


def test_extreme_cars_get_a_positive_price(spark, small_dir):
    cars = read_table(spark, small_dir, "car_sales")
    odd = cars.where("NOT is_sold").limit(1).withColumns(
        {"car_sale_id": F.lit(-1).cast("bigint"), "odometer": F.lit(2147483647), "built_year": F.lit(1)})
    found = estimates.price_estimate(cars.unionByName(odd)).where("car_sale_id = -1").first()
    assert found.estimated_price > 1
