"""From raw documents to packed training sequences, in five stages.

Each stage gets the documents that the one before it kept, written as Parquet and read again. All
but the last return the columns of ``documents``. ``run`` applies them in order to a folder's table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from forecourt.llm import mixing, packing, repeats, simhash, toxicity
from forecourt.llm.tables import table, written
from forecourt.llm.token_counts import tokenizer_text


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    dropped = dropped.select(F.col("doc_id").alias("dropped_id"))
    return docs.join(dropped, docs["doc_id"] == dropped["dropped_id"], "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with a toxicity of 0.7 or more go; the rest, also without an id, stay."""
    scores = toxicity.score_toxicity(docs, toxicity.training_labels(spark, folder))
    return _without(docs, scores.where("score >= 0.7"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near duplicates, the document with the smallest id stays."""
    groups = simhash.near_duplicates(docs, shingle_words=3, max_bits=3)
    return _without(docs, groups.where("doc_id <> component_id"))


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Passages of 50 words or more that an earlier document has go; ``n_chars`` follows."""
    found = repeats.remove_repeats(docs)
    if "n_chars" in docs.columns:
        found = found.withColumn("n_chars", F.when(
            F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return found.select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document comes as often as its source's target weight asks for, at most twice."""
    return mixing.mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents, in pieces that fill sequences of 4,096."""
    return packing.pack(docs, tokenizer_text("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed pieces of the folder's documents."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
