"""How far each source's use of words lies from other sources' and from its language's.

Arrow's compute functions split and count the words of each task's texts, so only counts are
shuffled. Shares are whole billionths and all sums are integers: results are exact and do not
depend on how the rows are partitioned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from forecourt.llm.tables import table, written
from forecourt.llm.words import small_parts

#: Everything in ASCII other than letters separates terms.
SEPARATOR = r"[\x00-@\[-`{-\x7F]+"
KEYS = ["lang", "source", "term"]


def _count_part(part: pa.RecordBatch) -> pa.Table:
    """(lang, source, term, n, docs) of a few texts, and one row without a term per text."""
    words = pc.split_pattern_regex(pc.ascii_lower(part["text"]), SEPARATOR)
    terms = pc.list_flatten(words).dictionary_encode()
    found = pa.table({"row": pc.list_parent_indices(words), "code": terms.indices})
    found = found.group_by(["row", "code"], use_threads=False).aggregate([([], "count_all")])
    term = terms.dictionary.take(found["code"])
    found = pa.table({"lang": part["lang"].take(found["row"]), "source": part["source"].take(found["row"]),
                      "term": term, "n": found["count_all"]}).filter(pc.not_equal(term, ""))
    found = found.append_column("docs", pa.repeat(pa.scalar(1, pa.int64()), len(found)))
    none = pa.repeat(pa.scalar(0, pa.int64()), len(part))
    return _merge([found, pa.table({"lang": part["lang"], "source": part["source"],
                                    "term": pa.nulls(len(part), pa.string()), "n": none, "docs": none})])


def _merge(parts: list[pa.Table]) -> pa.Table:
    merged = pa.concat_tables(parts).group_by(KEYS, use_threads=False).aggregate(
        [("n", "sum"), ("docs", "sum")])
    return merged.select([*KEYS, "n_sum", "docs_sum"]).rename_columns([*KEYS, "n", "docs"])


def _count(most_rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, merged = [], 0, 0
        for batch in batches:
            for part in small_parts(batch):
                held.append(_count_part(part))
                size += len(held[-1])
                if size > 2 * merged + 200_000:
                    held = [_merge(held)]
                    size = merged = len(held[0])
                if merged > most_rows:
                    yield from held[0].to_batches(max_chunksize=100_000)
                    held, size, merged = [], 0, 0
        if held:
            yield from _merge(held).to_batches(max_chunksize=100_000)
    return run


def kept_terms(docs: DataFrame, least_docs: int = 30, most_rows: int = 1_000_000) -> DataFrame:
    """``lang``, ``source``, ``term`` and its occurrences ``n``, for terms in enough documents.

    A term is kept where at least ``least_docs`` rows of its language hold it. Each pair of
    language and source also has one row with a null term, so that none is lost. A task holds
    counts for about ``most_rows`` terms before it hands them on.
    """
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    counts = docs.select(text("lang"), text("source"), text("text")).mapInArrow(
        _count(most_rows), "lang string, source string, term string, n long, docs long")
    # dealt by language and term: the sums by source and those by language need no other shuffle
    counts = (counts.repartition("lang", "term").groupBy("lang", "term", "source")
              .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))
    holding = F.sum("docs").over(Window.partitionBy("lang", "term"))
    return (counts.withColumn("holding", holding)
            .where(F.col("term").isNull() | (F.col("holding") >= least_docs)).select(*KEYS, "n"))


def share(n: Column, total: Column, terms: Column) -> Column:
    """A term's smoothed share in billionths, rounded down, plus one. Exact at any count."""
    whole = lambda c: c.cast("decimal(20,0)")
    return F.call_function("div", whole(n + 5) * F.lit(10**9).cast("decimal(10,0)"),
                           whole(total + 5 * terms)) + 1


def _distances(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Summed differences of every two sources over one shard of a language's terms."""
    rows = pa.Table.from_batches(batches)
    absent = rows.filter(pc.is_null(rows["term"])).sort_by("source")
    rows = rows.filter(pc.is_valid(rows["term"]))
    names = absent["source"].combine_chunks()
    terms = rows["term"].combine_chunks().dictionary_encode()
    shares = np.repeat(absent["p"].to_numpy()[:, None], len(terms.dictionary), 1)
    shares[pc.index_in(rows["source"], names).to_numpy(), terms.indices.to_numpy()] = rows["p"].to_numpy()
    for i in range(len(names)):
        others = np.flatnonzero(np.arange(len(names)) != i)
        apart = np.abs(shares - shares[i]).sum(1)[others]
        yield pa.RecordBatch.from_arrays(
            [pa.repeat(key[0], len(others)), pa.repeat(names[i], len(others)),
             names.take(pa.array(others)), pa.array(apart, pa.int64())], ["lang", "source", "item", "value"])


def source_divergence(docs: DataFrame, least_docs: int = 30, top_terms: int = 50,
                      shard_cells: int = 100_000) -> DataFrame:
    """For each language and source: distances to its other sources, and its most overused terms.

    Rows with ``part`` = ``pair`` hold in ``item`` another source of the language and in ``value``
    the summed difference of both sources' shares over all kept terms; those with ``term`` hold a
    term that the source uses more than its language does, and by how much. ``rank`` counts from 1
    by falling value, then by item; only the first ``top_terms`` terms are given.

    Null ``text``, ``lang`` and ``source`` count as empty. Repeated rows count as often as they
    occur, other columns are ignored, and an empty table gives no rows. Languages without a kept
    term have distances of 0. Terms are compared in shards of about ``shard_cells`` shares, so a
    task's memory depends neither on the vocabulary nor on the number of sources.
    """
    kept = written(kept_terms(docs, least_docs), "divergence")
    groups = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    used = kept.where("term IS NOT NULL")
    terms = used.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"))
    langs = terms.groupBy("lang").agg(F.sum("lang_n").alias("lang_total"), F.count("*").alias("terms"))
    sizes = groups.groupBy("lang").agg(F.count("*").alias("sources")).join(langs, "lang", "left").select(
        "lang", "lang_total", F.coalesce("terms", F.lit(0)).alias("terms"),
        F.greatest(F.lit(1), F.ceil(F.col("sources") * F.col("terms") / F.greatest(
            F.lit(shard_cells), F.least(F.col("sources") * F.col("sources"), F.lit(40 * shard_cells))))).alias("shards"))
    groups = groups.join(sizes, "lang")
    used = used.join(groups, ["lang", "source"]).withColumn("p", share(F.col("n"), F.col("total"), F.col("terms")))

    absent = F.when(F.col("terms") > 0, share(F.lit(0), F.col("total"), F.greatest("terms", F.lit(1)))).otherwise(0)
    shards = groups.select("lang", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shards") - 1)).alias("shard"),
                           "source", F.lit(None).cast("string").alias("term"), absent.alias("p"))
    shards = shards.union(used.select("lang", F.pmod(F.xxhash64("term"), F.col("shards")), "source", "term", "p"))
    pairs = (shards.groupBy("lang", "shard").applyInArrow(
        _distances, "lang string, source string, item string, value long")
        .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))

    above = (used.where("n > 0").join(terms, ["lang", "term"])
             .withColumn("value", F.col("p") - share(F.col("lang_n"), F.col("lang_total"), F.col("terms")))
             .where("value > 0"))
    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    part = lambda rows, name: rows.select("lang", "source", F.lit(name).alias("part"), "item", "value",
                                          place.alias("rank"))
    return part(pairs, "pair").union(
        part(above.withColumnRenamed("term", "item"), "term").where(F.col("rank") <= top_terms))


def document_sources_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Divergence of every source of the documents from the others of its language."""
    return source_divergence(table(spark, folder, "documents"))
