"""Exact search for the highest inner products on a bit-sliced index.

Each component of the quantised vectors is held as bitmaps, one for each binary digit, with a bit for
each row. A query adds up these bitmaps, shifted by the digits of its own components, for all rows
at once. The sums are again bit slices; the best rows are read off from the highest slice down.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from forecourt.llm.tables import table, written
from forecourt.llm.vectors import matrix, usable

#: Rows and queries that meet in one task.
ROWS, QUERIES = 16_384, 256


class BitSlices:
    """A bit-sliced index over the rows of an integer matrix."""

    def __init__(self, rows: np.ndarray):
        self.rows = rows
        self.low = rows.min(0)
        above = (rows - self.low).astype(np.uint64)
        self.bits = max(1, int(above.max()).bit_length())
        size = -(-len(rows) // 64) * 64
        planes = np.zeros((2, rows.shape[1], self.bits, size // 64), np.uint64)
        for bit in range(self.bits):
            digit = np.zeros((rows.shape[1], size), np.uint8)
            digit[:, :len(rows)] = (above >> np.uint64(bit) & np.uint64(1)).T
            planes[0, :, bit] = np.packbits(digit, axis=1, bitorder="little").view(np.uint64)
        planes[1] = ~planes[0]  # digits of the distance from the top, for negative factors
        self.planes = planes
        self.all = self._bitmap(np.arange(len(rows)))

    def _bitmap(self, places: np.ndarray) -> np.ndarray:
        held = np.zeros(self.planes.shape[-1] * 64, np.uint8)
        held[places] = 1
        return np.packbits(held, bitorder="little").view(np.uint64)

    def sums(self, query: np.ndarray) -> list[np.ndarray]:
        """Bit slices of each row's inner product with the query, plus a constant; lowest first."""
        factor = np.abs(query).astype(np.uint64)
        width = int(factor.max()).bit_length()
        below = (query < 0).astype(np.int64)
        waiting: list[list] = [[] for _ in range(self.bits + width + 1)]
        for shift in range(width):
            use = np.flatnonzero(factor >> np.uint64(shift) & np.uint64(1))
            for bit in range(self.bits):
                waiting[shift + bit].append(self.planes[below[use], use, bit])
        slices, level = [], 0
        while level < len(waiting):
            held = [x for x in waiting[level] if len(x)]
            stack = np.concatenate(held) if held else np.zeros((1, len(self.all)), np.uint64)
            if len(held) and level + 1 == len(waiting):
                waiting.append([])
            while len(stack) > 1:
                third = max(1, len(stack) // 3)
                a, b = stack[:third], stack[third:2 * third]
                odd = a ^ b
                if len(stack) > 2:
                    c = stack[2 * third:3 * third]
                    carry, total = (a & b) | (c & odd), odd ^ c
                    stack = np.concatenate((total, stack[3 * third:]))
                else:
                    carry, stack = a & b, odd
                waiting[level + 1].append(carry)
            slices.append(stack[0])
            level += 1
        return slices

    def best(self, query: np.ndarray, k: int, without: np.ndarray) -> np.ndarray:
        """Rows of the k highest inner products; of equal ones at the boundary, the first rows."""
        sure, maybe = np.zeros_like(self.all), self.all & ~self._bitmap(without)
        if int(np.bitwise_count(maybe).sum()) > k:
            for digits in reversed(self.sums(query)):
                more = sure | (maybe & digits)
                n = int(np.bitwise_count(more).sum())
                if n > k:
                    maybe = maybe & digits
                else:
                    sure, maybe = more, maybe & ~digits
                if n == k:
                    break
        places = lambda bitmap: np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))
        sure = places(sure)
        return np.concatenate((sure, places(maybe)[:k - len(sure)]))


def _search(k: int, scale: float):
    def run(group: pa.Table) -> pa.Table:
        group = group.combine_chunks().sort_by("vec_id")
        whole = np.floor(scale * matrix(group["vector"].combine_chunks()).astype(np.float64)).astype(np.int64)
        asks = group["is_query"].to_numpy()
        ids, queries = group["vec_id"].to_numpy()[~asks], whole[asks]
        found = [np.zeros((3, 0), np.int64)]
        if len(ids) and len(queries):
            index = BitSlices(whole[~asks])
            for query_id, query in zip(group["vec_id"].to_numpy()[asks], queries):
                rows = index.best(query, k, np.flatnonzero(ids == query_id))
                found.append(np.stack((np.full(len(rows), query_id), ids[rows], index.rows[rows] @ query)))
        columns = np.concatenate(found, 1)
        return pa.table({n: pa.array(c) for n, c in zip(("query_id", "vec_id", "score"), columns)})
    return run


def top_products(vectors: DataFrame, is_query, k: int = 10, scale: float = 1024) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's ``k`` best rows.

    Components of ``embedding`` become ``floor(scale * x)``, and a score is the integer inner
    product; equal scores go to the smaller ``vec_id``. Rows for which the column ``is_query`` holds
    are looked up among all others of equal length. Vectors that are null, empty or hold a null or
    non-finite component take no part, nor do rows without an id. Of rows that repeat a ``vec_id``
    one counts. Blocks of rows meet blocks of queries, so a task's size does not depend on the table's.
    """
    valid = written(vectors.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector"),
        F.size("embedding").alias("size"), F.coalesce(is_query, F.lit(False)).alias("asks"))
        .dropDuplicates(["vec_id"]), "search")
    n, asked = valid.agg(F.count("*"), F.count_if("asks")).first()
    row_blocks, query_blocks = max(1, -(-n // ROWS)), max(1, -(-asked // QUERIES))
    place = F.xxhash64("vec_id")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    rows = valid.select("vec_id", "vector", "size", F.lit(False).alias("is_query"),
                        F.pmod(place, F.lit(row_blocks)).cast("int").alias("rows"),
                        each(query_blocks).alias("queries"))
    queries = valid.where("asks").select(
        "vec_id", "vector", "size", F.lit(True).alias("is_query"), each(row_blocks).alias("rows"),
        F.pmod(place, F.lit(query_blocks)).cast("int").alias("queries"))
    best = rows.union(queries).groupBy("size", "rows", "queries").applyInArrow(
        _search(k, scale), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    return top_products(table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)
