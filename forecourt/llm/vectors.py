"""Near-duplicate vectors by spherical-cap filters.

A filter is a random direction; a vector passes it if it lies within a cap around that direction.
Directions are all sums of one codeword from each half of the rotated space, so a vector finds all
filters that it passes from two short lists of scores. Vectors close to each other pass common
filters, and only vectors with a common filter and label are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from forecourt.llm.components import Forest, connected_components
from forecourt.llm.tables import table, written

#: Filters that a vector passes on average, and the vectors that a filter should hold.
PASSED, HELD = 24, 256
#: Vectors of one filter and label beyond this number are compared in slices.
SLICE = 2048


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return F.coalesce((F.size(vector) > 0) & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def matrix(column: pa.Array) -> np.ndarray:
    """Rows of a list column whose lists are equally long."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1) if len(column) else values.reshape(0, 1)


@lru_cache(8)
def _code(size: int, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rng = np.random.default_rng([size, words])
    turn = np.linalg.qr(rng.standard_normal((size, size)))[0]
    parts = []
    for part in np.array_split(np.arange(size), 2):
        code = rng.standard_normal((words, max(1, len(part))))[:, :len(part)]
        length = np.linalg.norm(code, axis=1, keepdims=True)
        parts.append(code / np.where(length > 0, length, 1) * np.sqrt(len(part) / size))
    return turn, *parts


def passed_filters(vectors: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, filter) for each filter that each unit vector passes; few pass none but their best."""
    size = vectors.shape[1]
    turn, left, right = _code(size, words)
    turned = vectors @ turn
    a, b = turned[:, :left.shape[1]] @ left.T, turned[:, left.shape[1]:] @ right.T
    usual = NormalDist().inv_cdf(1 - min(0.5, PASSED / words**2)) / np.sqrt(size)
    best = b.max(1)
    least = np.minimum(usual, 0.85 * (a.max(1) + best))
    row, first = np.nonzero(a + best[:, None] >= least[:, None])
    rows, found = [], []
    for at in range(0, len(row), 20_000):
        r, f = row[at:at + 20_000], first[at:at + 20_000]
        i, second = np.nonzero(b[r] + a[r, f][:, None] >= least[r][:, None])
        rows.append(r[i])
        found.append(f[i] * words + second)
    return np.concatenate(rows), np.concatenate(found)


def _encode(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["vector"].value_lengths().to_numpy(zero_copy_only=False)
            for size in np.unique(sizes):
                same = batch.take(pa.array(np.flatnonzero(sizes == size)))
                for at in range(0, len(same), 1000):
                    part = same.slice(at, 1000)
                    vectors = matrix(part["vector"]).astype(np.float64)
                    length = np.linalg.norm(vectors / np.abs(vectors).max(1, keepdims=True), axis=1)
                    unit = vectors / np.abs(vectors).max(1, keepdims=True) / length[:, None]
                    row, found = passed_filters(unit, words)
                    order = np.lexsort((found, row))
                    ends = np.searchsorted(row[order], np.arange(len(part) + 1)).astype(np.int32)
                    yield pa.RecordBatch.from_arrays(
                        [part["vec_id"], part["label"], part["copies"], pa.array([v.tobytes() for v in unit]),
                         pa.ListArray.from_arrays(pa.array(ends), pa.array(found[order]))],
                        ["vec_id", "label", "copies", "unit", "filters"])
    return run


def _compare(least: float):
    """Links and groups among the vectors of one filter, label and pair of slices.

    A pair that has several filters in common counts at the first of them, and a vector counts as
    often as it has copies.
    """

    def links(rows: pa.RecordBatch) -> pa.RecordBatch | None:
        units = [np.frombuffer(u, np.float64) for u in rows["unit"].to_pylist()]
        one = rows["filter"][0].as_py()
        slices = rows["slice"].to_numpy()
        crossed = slices.min() != slices.max() or rows["low"][0].as_py() != rows["high"][0].as_py()
        sizes = np.fromiter(map(len, units), np.int64, len(units))
        copies, count, forest = rows["copies"].to_numpy().astype(float), np.zeros(len(units)), Forest(len(units))
        for size in np.unique(sizes):
            at = np.flatnonzero(sizes == size)
            vectors = np.stack([units[i] for i in at])
            near = np.triu(vectors @ vectors.T >= least, 1)
            if crossed:
                near &= slices[at][:, None] != slices[at]
            if not near.any():
                continue
            a, b = np.nonzero(near)
            forest.link(at[a], at[b])
            touched = np.flatnonzero(near.any(0) | near.any(1))
            held = rows["filters"].take(pa.array(at[touched]))
            name = held.flatten().to_numpy()
            row = np.repeat(np.arange(len(touched)), held.value_lengths().to_numpy())
            earlier = name < one
            names, column = np.unique(name[earlier], return_inverse=True)
            if len(names):
                has = np.zeros((len(touched), len(names)), np.float32)
                has[row[earlier], column] = 1
                near[np.ix_(touched, touched)] &= has @ has.T == 0
            count[at] += copies[at] @ near + near @ copies[at]
        ids = rows["vec_id"]
        use = np.flatnonzero((count > 0) | (forest.root != np.arange(len(units))))
        return pa.RecordBatch.from_arrays(
            [ids.take(pa.array(use)), pa.array(count[use].astype(np.int64)), ids.take(pa.array(forest.root[use]))],
            ["vec_id", "n_links", "peer"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            if rest is not None:
                batch = pa.concat_batches([rest, batch])
            if not len(batch):
                continue
            keys = np.stack([batch[c].to_numpy() for c in ("label", "filter", "low", "high")])
            cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0)) + 1
            cuts = [0, *cuts.tolist()]
            for a, b in zip(cuts, cuts[1:]):
                if b - a > 1:
                    yield links(batch.slice(a, b - a))
            rest = batch.slice(cuts[-1])
        if rest is not None and len(rest) > 1:
            yield links(rest)

    return run


def link_vectors(vectors: DataFrame, least: float = 0.98) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every ``vec_id``.

    Vectors (``embedding``) link if their ``label`` is the same and their cosine, in double
    precision, is at least ``least``. Those that are null, zero or hold a null or non-finite
    component, and those without a label or id, link with nothing. Vectors of different length
    never link. Of rows that repeat a ``vec_id`` one counts. Equal vectors with one label always
    link; they are compared with others once, however many there are.
    """
    vectors = vectors.select("vec_id", "embedding", "label").dropDuplicates(["vec_id"])
    use = (usable(F.col("embedding")) & F.exists("embedding", lambda x: x != 0)
           & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
    valid = written(vectors.where(use).select(
        "vec_id", F.col("label").cast("long").alias("label"), F.col("embedding").alias("vector")),
        "vectors")
    distinct = written(valid.groupBy("label", "vector").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")), "vectors")
    words = max(16, int(np.ceil(np.sqrt(distinct.count() * PASSED / HELD))))
    id_type = valid.schema["vec_id"].dataType.simpleString()
    coded = written(distinct.mapInArrow(_encode(words), f"vec_id {id_type}, label long, copies long, "
                                        "unit binary, filters array<long>"), "vectors")
    members = coded.select("*", F.explode("filters").alias("filter"))
    large = (coded.select("label", F.explode("filters").alias("filter")).groupBy("label", "filter")
             .count().where(F.col("count") > SLICE))
    slices = F.coalesce(F.ceil(F.col("count") / SLICE), F.lit(1))
    dealt = (members.join(large, ["label", "filter"], "left").withColumn("slices", slices)
             .withColumn("slice", F.pmod(F.xxhash64("vec_id"), "slices"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
             .withColumn("low", F.least("slice", "other"))
             .withColumn("high", F.greatest("slice", "other")))
    keys = ["label", "filter", "low", "high"]
    found = written(dealt.select("vec_id", "copies", "unit", "filters", "slice", *keys)
                    .repartition(*keys).sortWithinPartitions(*keys)
                    .mapInArrow(_compare(least), f"vec_id {id_type}, n_links long, peer {id_type}"),
                    "vectors")
    counts = found.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    groups = connected_components(found.select(F.col("vec_id").alias("a"), F.col("peer").alias("b")))
    named = (distinct.join(counts, "vec_id", "left")
             .join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
             .select("label", "vector", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "vec_id").alias("component_id")))
    linked = valid.join(named, ["label", "vector"]).select("vec_id", "n_links", "component_id")
    return (vectors.select("vec_id").join(linked, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return link_vectors(table(spark, folder, "embeddings"))
