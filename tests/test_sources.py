"""The JDBC reader's partition predicates cover every key exactly once."""

from __future__ import annotations

from pyspark.sql import functions as F

from forecourt.sources.database import _key_suffix_predicates


def test_key_predicates_partition_every_value(spark):
    # Made-up ids: ordinary, upper case, accented, empty, NULL and punctuation endings.
    keys = ["c000001234", "C000001239", "kto000001", "fleetdesk", "x_", "", None, "abcé", "Z9", "a b"]
    df = spark.createDataFrame([(k,) for k in keys], "customer_id string")
    preds = _key_suffix_predicates("customer_id")
    hits = {k: 0 for k in keys}
    for p in preds:
        for r in df.filter(F.expr(p)).collect():
            hits[r.customer_id] += 1
    assert all(n == 1 for n in hits.values()), hits
    last_digit = [p for p in preds if p.endswith("= '4'")][0]
    assert [r.customer_id for r in df.filter(F.expr(last_digit)).collect()] == ["c000001234"]
