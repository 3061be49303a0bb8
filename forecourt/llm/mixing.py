"""Mixing sources to target weights by systematic sampling, in DataFrame operations only."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from forecourt.llm.tables import table, unused_name, written

WORD = r"[^\x20\x09-\x0D]+"
#: A source's documents are numbered in groups of like size, each dealt over this many parts, so
#: that no task sorts more than a small share of one source.
PARTS = 64


def _scale(size: Column) -> Column:
    """Eight steps for each doubling of the size."""
    return F.floor(F.log2(size + 1) * 8).cast("int")


def _targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Each source's target: its weighted share of the mix, at most ``most`` times its size.

    What a source cannot take goes to the others by weight. With sources ordered by their limit
    per unit of weight, those up to some place are full and the rest share what remains; the
    first that is not full has the highest share per weight. Only one row per source meets here.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy("ratio", F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    after = by_limit.rowsBetween(0, Window.unboundedFollowing)
    every = by_limit.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    ranked = (sizes.withColumn("weight", weight)
              .withColumn("limit", F.col("source_size") * F.lit(float(most)))
              .withColumn("ratio", F.col("limit") / F.col("weight"))
              .withColumn("level", (F.sum("source_size").over(every) * F.lit(float(share))
                                    - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
                          / F.sum("weight").over(after))
              .withColumn("open_level", F.when(F.col("level") < F.col("ratio"), F.col("level"))))
    level = F.max("open_level").over(every)
    return ranked.select("source", "source_size", F.least(
        F.col("limit"), F.coalesce(F.col("weight") * level, F.col("limit"))).alias("target"))


def sample_copies(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5,
                  most: float = 2.0, seed: int = 17) -> DataFrame:
    """How often the mix takes each document: ``doc_id``, ``source``, ``size``, ``source_size``,
    ``target`` and ``copies``, one row per input row.

    Sources, by code point with null last, weigh ``weights`` in turn and share ``share`` of all
    words. Every document of a source is expected ``target / source_size`` times. The running sum
    of these expectations, moved by one random offset per source, passes whole numbers; a document
    is taken once for each that it passes. Half of a source's documents come in rising and the
    other half in falling order of size. Like sizes follow one another, so that what is taken stays
    near the target at any offset. Documents without words count as any
    other; a source without any words takes none. A rerun with the same ``seed`` takes the same.
    """
    size = F.regexp_count(F.coalesce(F.col("text"), F.lit("")), F.lit(WORD)).cast("long")
    order = F.xxhash64("doc_id", F.lit(seed))
    falling = F.pmod(F.shiftright(order, 32), F.lit(2)) == 1
    rows = written(docs.select("doc_id", "source", size.alias("size")).select(
        "*", F.when(falling, -F.col("size")).otherwise(F.col("size")).alias("slope"),
        F.pmod(order, F.lit(PARTS)).cast("int").alias("part")).withColumn(
        "scale", F.when(falling, 1000 - _scale(F.col("size"))).otherwise(_scale(F.col("size")))),
        "mixing")
    groups = rows.groupBy("source", "scale", "part").agg(
        F.count("*").alias("n"), F.sum("size").alias("words"))
    targets = _targets(groups.groupBy("source").agg(F.sum("words").alias("source_size")),
                       weights, share, most)
    earlier = (Window.partitionBy("source").orderBy("scale", "part")
               .rowsBetween(Window.unboundedPreceding, -1))
    groups = groups.select("source", "scale", "part",
                           F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("skipped"))
    keys = ["source", "scale", "part"]
    within = Window.partitionBy(*keys).orderBy("slope", order, "doc_id")
    placed = _same(rows.withColumn("place", F.row_number().over(within)), groups, keys)
    placed = _same(placed, targets, ["source"])
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1 << 20)) / F.lit(float(1 << 20))
    last = F.col("skipped") + F.col("place")
    copies = F.floor(last * rate + offset) - F.floor((last - 1) * rate + offset)
    return placed.select("doc_id", "source", "size", "source_size", "target",
                         copies.cast("long").alias("copies"))


def _same(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Join on keys that may be null; a null equals a null."""
    right = right.withColumnsRenamed({k: f"{k}_" for k in keys})
    equal: Column = F.lit(True)
    for k in keys:
        equal = equal & left[k].eqNullSafe(right[f"{k}_"])
    return left.join(right, equal).drop(*[f"{k}_" for k in keys])


def mix(docs: DataFrame, **options) -> DataFrame:
    """The mixed documents with all their columns, each repeated as often as it is taken.

    Options are those of ``sample_copies``. Rows that share an id are taken alike.
    """
    taken_id, copies = unused_name("taken_id", docs), unused_name("taken_copies", docs)
    taken = sample_copies(docs, **options).groupBy(F.col("doc_id").alias(taken_id)).agg(
        F.max("copies").alias(copies)).where(F.col(copies) > 0)
    return (docs.join(taken, docs["doc_id"].eqNullSafe(taken[taken_id]))
            .withColumn(copies, F.explode(F.sequence(F.lit(1), F.col(copies))))
            .select(*[docs[c] for c in docs.columns]))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, its source's size and target and the words that the mix takes of it."""
    taken = sample_copies(table(spark, folder, "documents"))
    return taken.select("doc_id", "size", "source_size", "target",
                        (F.col("size") * F.col("copies")).alias("taken"))
