"""Near-duplicate documents by SimHash fingerprints at a small bit distance."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from xxhash import xxh64_intdigest

from forecourt.llm.components import Forest, connected_components
from forecourt.llm.tables import table, written

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_LANES = np.uint64(0x0101010101010101)


def fingerprint(text: bytes, words: int) -> int:
    """Bit by bit, the majority of the hashes of all runs of so many words; 0 without words."""
    found = text.translate(LOWER).split()
    if not found:
        return 0
    line = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    last = ends[words - 1:].tolist() or [len(line)]
    starts = [0, *(ends[:len(last) - 1] + 1).tolist()]
    hashes = np.fromiter((xxh64_intdigest(line[a:b], 42) for a, b in zip(starts, last)),
                         np.uint64, len(last))
    # eight counters at a time, one in each byte, summed over at most 255 hashes
    counts = np.zeros((8, 8), np.int64)
    steps = np.arange(0, len(hashes), 255)
    for bit in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(bit)) & _LANES, steps)
        counts[:, bit] = lanes.view(np.uint8).reshape(-1, 8).sum(0, dtype=np.int64)
    bits = np.packbits((counts * 2 > len(hashes)).ravel(), bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (64 bits as a long) of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_buffer().to_pybytes() if t.is_valid else b"", shingle_words)
                     for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.int64())],
                                             ["doc_id", "fingerprint"])

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(
        run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, fingerprint long")


def _variants(radius: int) -> list[tuple[int, int]]:
    """(bits to keep, bits to flip) of every variant that a fingerprint emits.

    Two fingerprints that differ in up to ``radius`` bits differ in at least one of ``radius``
    equal parts of the word, if at all. Without that part they are at most ``radius - 1`` apart, so
    variants within half of that distance of each meet in the middle. For one bit there are two
    parts; for none the whole fingerprint is the only variant.
    """
    import itertools

    if not radius:
        return [((1 << 64) - 1, 0)]
    parts = np.array_split(np.arange(64), max(2, radius))
    half = radius // 2 if radius > 1 else 0
    found = []
    for part in parts:
        bits = [int(b) for b in range(64) if b not in part]
        keep = sum(1 << b for b in bits)
        found += [(keep, sum(1 << b for b in flip))
                  for n in range(half + 1) for flip in itertools.combinations(bits, n)]
    return found


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _close_pairs(radius: int):
    """Links between fingerprints that share a variant and lie within ``radius`` bits.

    Rows come sorted by variant. Each is compared with the next, the one after it, and so on, as
    long as any shares its variant; a link within a group that is joined already is left out.
    """

    def links(keys: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        shared = np.zeros(len(keys), bool)
        same = keys[1:] == keys[:-1]
        shared[1:] |= same
        shared[:-1] |= same
        keys, values = keys[shared], values[shared]
        forest, step, left = Forest(len(keys)), 1, np.arange(len(keys))
        while len(left := left[left + step < len(keys)]):
            left = left[keys[left] == keys[left + step]]
            near = left[np.bitwise_count(values[left] ^ values[left + step]) <= radius]
            near = near[forest.root[near] != forest.root[near + step]]
            if len(near):
                forest.link(near, near + step)
            step += 1
        a, b = values.view(np.int64), values[forest.root].view(np.int64)
        tied = a != b
        return pa.RecordBatch.from_arrays([pa.array(a[tied]), pa.array(b[tied])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, values = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for batch in batches:
            keys = np.concatenate((keys, batch["variant"].to_numpy()))
            values = np.concatenate((values, batch["fingerprint"].to_numpy().view(np.uint64)))
            if len(keys):
                whole = np.searchsorted(keys, keys[-1])  # the last variant may go on
                yield links(keys[:whole], values[:whole])
                keys, values = keys[whole:], values[whole:]
        yield links(keys, values)

    return run


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id`` of every row.

    Documents link where their fingerprints differ in at most ``max_bits`` bits; a component's id
    is its smallest ``doc_id``. Texts that are null or without words have fingerprint 0 and link
    like any other. Equal fingerprints meet once, however many documents share them, so a large
    group of copies is one row in the search. Repeated rows share a component.
    """
    rows = written(fingerprints(docs, shingle_words), "fingerprints")
    distinct = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    value = F.col("fingerprint")
    variants = distinct.repartition(parts, F.xxhash64("fingerprint")).select(value, F.explode(F.array(*[
        value.bitwiseAND(F.lit(_signed(keep))).bitwiseXOR(F.lit(_signed(flip)))
        for keep, flip in _variants(max_bits)])).alias("variant"))
    links = (variants.repartition("variant").sortWithinPartitions("variant")
             .mapInArrow(_close_pairs(max_bits), "a long, b long"))
    groups = connected_components(links)
    named = distinct.join(groups, distinct["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    ids = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = named.join(ids, "component").select("fingerprint", "component_id")
    return rows.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
                        .alias("fingerprint"), "component_id")
