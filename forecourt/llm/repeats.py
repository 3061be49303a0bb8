"""Removing long passages that repeat an earlier document, found by recompression.

Words are renamed in rounds: first runs of two equal words, then pairs of neighbours, get a name
that depends on nothing but what they are made of. Which neighbours pair up is decided by their
names, so equal passages get equal symbols except near their ends, in every document and on every
machine. Names are hashes, so that the rounds need no common dictionary. Every window of words
picks one of the symbols well inside it. Documents that hold a common window pick the same symbol
in it, and only these meet in a shuffle: about one row for each fourteen words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from forecourt.llm.tables import table, unused_name, written
from forecourt.llm.words import Sums, Words, mix, small_parts

#: After one round of runs and two of pairs, a symbol holds up to LONGEST words and depends on up to
#: MARGIN words on either side.
LONGEST = MARGIN = 8


def _merge(names: np.ndarray, starts: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    made = mix(names[at] + np.uint64(3) * mix(names[at + 1]))
    names = names.copy()
    names[at] = made
    stay = np.ones(len(names), bool)
    stay[at + 1] = False
    return names[stay], starts[stay]


def symbols(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of the symbols that the rounds leave of these word hashes, and where they start."""
    names, starts = words, np.arange(len(words))
    equal = np.zeros(len(names) + 1, bool)
    equal[1:-1] = names[1:] == names[:-1]
    names, starts = _merge(names, starts, np.flatnonzero(equal[1:-1] & ~equal[:-2] & ~equal[2:]))
    for turn in (1, 2):
        left = (mix(names + np.uint64(turn)) & np.uint64(1)).astype(bool)
        names, starts = _merge(names, starts, np.flatnonzero(left[:-1] & ~left[1:]))
    return names, starts


def _picked(values: np.ndarray, width: int) -> np.ndarray:
    """For each place, where the least of the next ``width`` values is (the first of equal ones)."""
    best, reach = np.arange(len(values)), 1
    while reach < width:
        step = min(reach, width - reach)
        left, right = best[:-step], best[step:]
        best, reach = np.where(values[left] <= values[right], left, right), reach + step
    return best


def _anchors(found: Words, window: int) -> tuple[np.ndarray, ...]:
    """Groups of successive windows that pick the same symbol: (text, key, context, first, last).

    ``key`` names the picked symbol with the words around it that lie in every such window;
    ``context`` names all words of the group's windows.
    """
    words = found.hashes()
    counts = np.maximum(np.diff(found.bounds) - window + 1, 0)
    text = np.repeat(np.arange(len(counts)), counts)
    begins = np.cumsum(counts) - counts
    at = np.arange(len(text)) - np.repeat(begins - found.bounds[:-1], counts)
    if not len(at):
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    names, starts = symbols(words)
    values = np.full(len(words), 2**64 - 1, np.uint64)
    values[starts] = mix(names)
    choice = _picked(values, window - 2 * MARGIN - LONGEST + 1)[at + MARGIN]
    new = np.ones(len(at), bool)
    new[1:] = (choice[1:] != choice[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(at)) - 1
    choice, text, first, last = choice[first], text[first], at[first], at[last]
    sums = Sums(words)
    key = mix(sums.over(choice - MARGIN, choice + LONGEST + MARGIN) + values[choice])
    context = mix(sums.over(first, last + window) + (choice - first).astype(np.uint64))
    return (text, key.view(np.int64), context.view(np.int64),
            first - found.bounds[text], last - found.bounds[text])


def _find_anchors(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in small_parts(batch):
                text, key, context, first, last = _anchors(Words(part["text"]), window)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].take(pa.array(text)), pa.array(key), pa.array(context),
                     pa.array(first.astype(np.int32)), pa.array(last.astype(np.int32))],
                    ["doc_id", "key", "context", "first", "last"])
    return run


def _find_windows(window: int):
    """One row for each window of the groups in ``suspects``: (key, words, doc_id, at)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in small_parts(batch):
                found = Words(part["text"])
                held = part["suspects"]
                text = np.repeat(np.arange(len(part)), np.diff(held.offsets.to_numpy()))
                first, last, key = (held.flatten().field(i).to_numpy() for i in range(3))
                n = last.astype(np.int64) - first + 1
                at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n - first, n)
                start = at + np.repeat(found.bounds[text], n)
                words = Sums(found.hashes()).over(start, start + window)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(key, n)), pa.array(words.view(np.int64)),
                     part["doc_id"].take(pa.array(np.repeat(text, n))),
                     pa.array(at.astype(np.int32))], ["key", "words", "doc_id", "at"])
    return run


def repeated_windows(docs: DataFrame, window: int = 50) -> DataFrame:
    """``doc_id``, ``first`` and ``last`` window (from 0) of stretches that an earlier document has.

    Every window in them starts in a document with a smaller ``doc_id``, with the same words. Groups
    of windows are compared whole. Only where documents share a symbol but not all words around it
    are single windows compared, and then once for all copies of a group.
    """
    least = 2 * MARGIN + 2 * LONGEST - 1
    if window < least:
        raise ValueError(f"window must hold at least {least} words, not {window}")
    docs = docs.select("doc_id", "text").where("doc_id IS NOT NULL AND text IS NOT NULL")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    anchors = written(docs.mapInArrow(_find_anchors(window), f"doc_id {id_type}, key long, "
                                      "context long, first int, last int"), "anchors")
    # most symbols occur in one document only; they end here
    shared = anchors.groupBy("key").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b"))
    anchors = written(anchors.join(shared.where("a < b").select("key"), "key", "left_semi"),
                      "anchors")
    same = anchors.groupBy("key", "context").agg(F.min("doc_id").alias("owner"))
    keys = same.groupBy("key").agg(F.min("owner").alias("low"), F.max("owner").alias("high"))
    ranked = anchors.join(same, ["key", "context"])
    whole = ranked.where("doc_id > owner").select("doc_id", "first", "last")
    suspects = (ranked.where("doc_id = owner").join(keys.where("low < high"), "key")
                .groupBy(F.col("doc_id").alias("suspect_id"))
                .agg(F.collect_set(F.struct("first", "last", "key")).alias("suspects")))
    windows = written(docs.join(suspects, docs["doc_id"] == suspects["suspect_id"]).select(
        "doc_id", "text", "suspects").mapInArrow(
        _find_windows(window), f"key long, words long, doc_id {id_type}, at int"), "windows")
    first = windows.groupBy("key", "words").agg(F.min("doc_id").alias("owner"))
    single = windows.join(first, ["key", "words"]).where("doc_id > owner").select(
        "doc_id", F.col("at").alias("first"), F.col("at").alias("last"))
    return whole.union(single)


def _cut(window: int, names: list[str]):
    """Take the words covered by the windows in the last column out of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in small_parts(batch):
                found = Words(part["text"])
                held = part.column(len(names))
                counts = np.diff(held.offsets.to_numpy())
                text = np.repeat(np.arange(len(part)), counts)
                first, last = (held.flatten().field(i).to_numpy() for i in range(2))
                change = np.zeros(len(found.starts) + 1, np.int64)
                np.add.at(change, found.bounds[text] + first, 1)
                np.add.at(change, found.bounds[text] + last + window, -1)
                gone = np.cumsum(change[:-1]) > 0
                total = np.concatenate(([0], np.cumsum(gone)))[found.bounds]
                removed = np.diff(total)
                texts = part["text"]
                if removed.any():
                    ends = np.append(found.starts[1:], len(found.data))
                    limit = found.offsets[np.searchsorted(found.offsets, found.starts, "right")]
                    ends = np.minimum(ends, limit)  # with the white space up to the next word
                    edges = np.zeros(len(found.data) + 1, np.int64)
                    np.add.at(edges, found.starts[gone], 1)
                    np.add.at(edges, ends[gone], -1)
                    keep = np.cumsum(edges[:-1]) == 0
                    size = np.concatenate(([0], np.cumsum(keep)))[found.offsets].astype(np.int32)
                    texts = pa.StringArray.from_buffers(
                        len(part), pa.py_buffer(size), pa.py_buffer(found.data[keep]))
                    texts = pc.if_else(part["text"].is_valid(), texts, None)
                columns = [texts if n == "text" else part[n] for n in names]
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array(np.diff(found.bounds)), pa.array(removed)],
                    [*names, "n_words", "n_removed"])
    return run


def remove_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """The documents without the words that repeat an earlier document, and two counts.

    A word goes if a window of ``window`` successive words covers it that also starts in a document
    with a smaller ``doc_id``. Windows are judged on the texts as given. White space between kept
    words stays. ``n_words`` and ``n_removed`` are added, or replace columns of that name. A null
    text stays null and has no words; a document with a null id is kept whole. Rows with one
    ``doc_id`` are copies, and never count as earlier than each other.
    """
    names = [c for c in docs.columns if c not in ("n_words", "n_removed")]
    ranged_id, held = unused_name("ranged_id", docs), unused_name("ranges", docs)
    ranges = (repeated_windows(docs, window).groupBy(F.col("doc_id").alias(ranged_id))
              .agg(F.collect_list(F.struct("first", "last")).alias(held)))
    docs = docs.select(*names)
    none = F.array().cast("array<struct<first:int,last:int>>")
    joined = docs.join(ranges, docs["doc_id"] == ranges[ranged_id], "left").select(
        *[docs[c] for c in names], F.coalesce(held, none).alias(held))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return joined.mapInArrow(_cut(window, names), f"{schema}, n_words long, n_removed long")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Words removed from every document, and a digest of those that stay."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    blank = r"[\x20\x09-\x0D]+"
    kept = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), blank, " "))
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed",
                                       F.sha2(kept, 256).alias("kept_sha256"))
