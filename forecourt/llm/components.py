"""Connected components: within one task's arrays, and over a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F

from forecourt.llm.tables import written


class Forest:
    """Groups of the numbers 0 to n - 1; each group is named by its smallest member."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        """Put a[i] and b[i] into one group, for all i."""
        while True:
            left, right = self.root[a], self.root[b]
            apart = left != right
            if not apart.any():
                return
            a, b = a[apart], b[apart]
            low, high = np.minimum(left, right)[apart], np.maximum(left, right)[apart]
            np.minimum.at(self.root, high, low)
            while (up := self.root[self.root]).tobytes() != self.root.tobytes():
                self.root = up


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node of a link.

    ``links`` has columns ``a`` and ``b`` of one ordered type, without nulls. Each round every
    node ties its larger neighbours, then its smaller ones, to the smallest node next to it. The
    links become stars within a few rounds, and never grow in number. Each round is written to the
    shared folder; only a count and a checksum come to Spark's driver.
    """
    stars = written(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        found = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if found == state or not found[0]:
            break
        state = found
        both = stars.union(stars.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select(
            F.col("a").alias("hub"), F.least("a", "low").alias("low"))
        larger = both.join(lowest, both["a"] == lowest["hub"]).where("b > a").select(
            F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low")).withColumnRenamed("a", "hub")
        smaller = larger.join(lowest, larger["a"] == lowest["hub"])
        stars = written(smaller.select(F.col("b").alias("a"), F.col("low").alias("b"))
                        .union(lowest.select("hub", "low")).where("a <> b").distinct(), "links")
    return (stars.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
            .union(stars.select("b", "b").distinct()))
