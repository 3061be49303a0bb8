"""Scoring texts with a context-tree-weighted byte model, beside a word-frequency baseline.

A text is a sequence of lower-case words, each closed by a space, and an empty word at its end.
Each bit of a byte is predicted in the context of the bytes before it: none, one and so on up to
``DEPTH``, also across the ends of words. At every depth there is a Krichevsky-Trofimov estimate,
and weights from how well each did mix them. The counts of all contexts are kept in a distributed
table, so the model grows with the corpus. Tasks that hold all counts of a context build the part of
the tree below it, and exchange only its upper nodes. A byte's probability depends on its context
alone, and is computed once for each. Tasks look frequent ones up by themselves.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from forecourt.llm.simhash import LOWER
from forecourt.llm.tables import table, written
from forecourt.llm.words import Words, mix, small_parts

#: Bytes of context. With the byte that follows they fit one 64-bit number.
DEPTH = 6
#: Contexts of up to so many bytes are rows of tables; longer ones are computed where they are needed.
UPPER = 3
#: So many of the most frequent words and grams are looked up in each task; the others are joined.
COMMON = 2 ** 21
#: Keys of words start here, beyond those of all grams.
WORD = 1 << 61
#: A word's value, log10 of its count and 0.1, is above this if it was met in the texts to learn from.
UNKNOWN = -0.5
_LOWER = np.frombuffer(LOWER, np.uint8)


def lower_words(texts: pa.Array) -> Words:
    """The texts' words, with A to Z in lower case."""
    words = Words(texts)
    words.data = _LOWER[words.data]
    return words


def grams(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """(text, gram) for every byte of the texts' words and their closing spaces.

    A gram is one number: the byte in its lowest eight bits, above it the bytes before it. What
    comes before a text are zeros and a space.
    """
    texts, length = len(words.bounds) - 1, words.ends - words.starts
    text = np.repeat(np.arange(texts), np.diff(words.bounds))
    size = np.bincount(text, length + 1, texts).astype(np.int64) + DEPTH + 1
    line, before = np.full(size.sum(), ord(" "), np.uint8), np.cumsum(length) - length
    byte = np.arange(length.sum())
    to = before + np.arange(len(length)) + text * (DEPTH + 1) + DEPTH
    line[byte + np.repeat(to - before, length)] = words.data[byte + np.repeat(words.starts - before, length)]
    lead = (np.cumsum(size) - size)[:, None] + np.arange(DEPTH)
    line[lead[:, :-1]] = 0
    data = line.astype(np.int64)
    gram = data.copy()
    for back in range(1, DEPTH + 1):
        gram[back:] |= data[:-back] << 8 * back
    own = np.ones(len(data), bool)
    own[lead] = False
    return np.repeat(np.arange(texts), size - DEPTH), gram[own]


def _keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text, key) for every word, end and gram of the texts.

    A gram is its own key. A word's is a hash of 61 bits, the end's is ``WORD``; both are beyond all grams.
    """
    words = lower_words(texts)
    text, gram = grams(words)
    every = np.arange(len(texts))
    word = (words.hashes() >> np.uint64(3)).view(np.int64) | WORD
    return (np.concatenate((np.repeat(every, np.diff(words.bounds)), every, text)),
            np.concatenate((word, np.full(len(texts), WORD), gram)))


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """By Stirling's series, seven steps further up, where it is exact to about ten digits."""
    y = x + 7
    return ((y - 0.5) * np.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y ** 3)
            + 1 / (1260 * y ** 5) - np.log(math.prod(x + i for i in range(7))))


def _log_estimate(zero: np.ndarray, one: np.ndarray) -> np.ndarray:
    """Krichevsky-Trofimov log probability of a sequence with so many zeros and ones."""
    return _log_gamma(zero + 0.5) + _log_gamma(one + 0.5) - _log_gamma(zero + one + 1) - math.log(math.pi)


def _weighed(n: np.ndarray, one: np.ndarray, below: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """What nodes' estimates are worth, from ``n`` bits of which so many were a one.

    That is the log probability of these bits, the weight of the node's own estimate against longer
    contexts, and that estimate that the next bit is a one. ``below`` is the log probability by the
    longer contexts, if there are any. A node without bits leaves all weight to them.
    """
    own = total = _log_estimate(n - one, one)
    stop = np.ones(len(n))
    if below is not None:
        total = np.logaddexp(own, below) - math.log(2)
        stop = np.exp(own - math.log(2) - total)
    return total, np.where(n > 0, stop, 0), (one + 0.5) / (n + 1)


class Subtree:
    """The nodes of the longest contexts, more than ``UPPER`` bytes, for some grams with their counts.

    A node is a context, and below it a one and the bits of the next byte that are known. Every
    gram that shares its last ``UPPER + 1`` bytes of context with one of these has to be among them.
    """

    def __init__(self, gram: np.ndarray, n: np.ndarray):
        bit = np.arange(8)[:, None]
        self.bits = gram >> 7 - bit & 1
        node = (gram & -256 | (gram & 255 | 256) >> 8 - bit).ravel()
        n, one, below = np.tile(n, 8).astype(float), (n * self.bits).ravel().astype(float), None
        self.levels = []
        for depth in range(DEPTH, UPPER, -1):
            node, place = np.unique(node & _node_bits(depth), return_inverse=True)
            n, one = np.bincount(place, n, len(node)), np.bincount(place, one, len(node))
            if below is not None:
                below = np.bincount(place, below, len(node))
            below, stop, chance = _weighed(n, one, below)
            self.levels.append((place, n, stop, chance))
        self.top, place = np.unique(node & _node_bits(UPPER), return_inverse=True)
        self.above = place
        self.sums = [np.bincount(place, x, len(self.top)) for x in (n, one, below)]

    def scores(self, found: np.ndarray, weight: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Log10 probability of each gram's last byte, from what shorter contexts say at ``top``."""
        place = self.above
        for below, n, stop, chance in reversed(self.levels):
            found, weight, last = found[place], weight[place], last[place]
            found, weight, last = found + weight * stop * chance, weight * (1 - stop), np.where(n > 0, chance, last)
            place = below
        one = np.clip(found + weight * last, 1e-12, 1 - 1e-12)[place].reshape(8, -1)
        return np.log10(np.where(self.bits, one, 1 - one)).sum(0)


def _node_bits(depth: int) -> int:
    """The bits of a node that hold so many bytes of its context and the known bits."""
    return (1 << (8 * depth + 8)) - 1


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by ``place``, cut only where it changes.

    Rows whose place is a multiple of 512 come again with each later cut up to the next multiple.
    """
    rest = None
    for batch in batches:
        rest = batch if rest is None else pa.concat_batches([rest, batch])
        if len(rest):
            place = rest["place"].to_numpy()
            whole = int(np.searchsorted(place, place[-1]))  # the last group may go on
            if whole:
                yield rest.slice(0, whole)
                first, end = np.searchsorted(place[:whole], [place[-1] & -512, place[-1] & -512 | 1])
                rest = pa.concat_batches([rest.slice(first, end - first), rest.slice(whole)])
    if rest is not None and len(rest):
        yield rest


def _long_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What grams add to the nodes with ``UPPER`` bytes of context."""
    for rows in _whole_groups(batches):
        tree = Subtree(rows["gram"].to_numpy(), rows["n"].to_numpy())
        yield pa.RecordBatch.from_arrays(list(map(pa.array, (tree.top, *tree.sums))), ["node", "n", "one", "below"])


def _score_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``gram`` and ``score``; a context's nodes come before the grams that end it."""
    for rows in _whole_groups(batches):
        is_node = rows["place"].to_numpy() % 512 == 0
        nodes, grams_ = rows.filter(pa.array(is_node)), rows.filter(pa.array(~is_node))
        if len(grams_):
            tree = Subtree(grams_["gram"].to_numpy(), grams_["n"].to_numpy())
            node = nodes["gram"].to_numpy()
            order = np.argsort(node)
            at = order[np.searchsorted(node, tree.top, sorter=order)]
            score = tree.scores(*(nodes[c].to_numpy()[at] for c in ("found", "weight", "last")))
            yield pa.RecordBatch.from_arrays([grams_["gram"], pa.array(score)], ["gram", "score"])


def _weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = _weighed(*(batch[c].to_numpy() for c in ("n", "one", "below")))
        yield pa.RecordBatch.from_arrays(
            [batch["node"], batch["n"], batch["one"], *map(pa.array, found)],
            ["node", "n", "one", "total", "stop", "chance"])


def _short_contexts(nodes: DataFrame) -> DataFrame:
    """``node``, ``found``, ``weight`` and ``last`` of every context of ``UPPER`` bytes.

    These are the chance of a one by this context and shorter ones, the weight left to longer ones,
    and the chance by the longest context met so far. ``nodes`` has what longer contexts add up to.
    """
    levels = []
    for depth in reversed(range(UPPER + 1)):
        if levels:
            nodes = levels[0].select(_above(depth).alias("node"), "n", "one", F.col("total").alias("below"))
        nodes = nodes.groupBy("node").agg(*(F.sum(c).alias(c) for c in ("n", "one", "below")))
        levels.insert(0, written(nodes.mapInArrow(
            _weigh, "node long, n double, one double, total double, stop double, chance double"), "contexts"))
    found, weight, last = F.lit(0.0), F.lit(1.0), F.lit(0.5)
    mixed = None
    for depth, level in enumerate(levels):
        if mixed is not None:
            level = level.join(mixed.withColumnRenamed("node", "above"), _above(depth - 1) == F.col("above"))
            found, weight, last = F.col("found"), F.col("weight"), F.col("last")
        mixed = level.select(
            "node", (found + weight * F.col("stop") * F.col("chance")).alias("found"),
            (weight * (1 - F.col("stop"))).alias("weight"),
            F.when(F.col("n") > 0, F.col("chance")).otherwise(last).alias("last"))
    return mixed


def _above(depth: int) -> Column:
    """The node with so many bytes of this one's context."""
    return F.col("node").bitwiseAND(F.lit(_node_bits(depth)))


def gram_scores(counts: DataFrame) -> DataFrame:
    """Adds ``score``, the log10 probability of a gram's last byte after the others.

    ``counts`` has each ``gram`` once, with its count ``n`` in the texts to learn from, or 0. Where a
    context was never met there, the longest one that was speaks for it. A task holds the grams of
    one context of ``UPPER + 1`` bytes at a time: at most 2^24, and far fewer in any language.
    """
    context = F.shiftright("gram", 8).bitwiseAND(F.lit((1 << 8 * UPPER) - 1))
    further = F.shiftright("gram", 8 * UPPER + 8).bitwiseAND(F.lit(255))
    placed = counts.select((context * 512 + further + 1).alias("place"), "gram", "n")
    nodes = (placed.repartition("place").sortWithinPartitions("place")
             .mapInArrow(_long_contexts, "node long, n double, one double, below double"))
    none = F.lit(None).cast("double")
    upper = _short_contexts(nodes).select(
        (F.shiftright("node", 8) * 512).alias("place"), F.col("node").alias("gram"), F.lit(0).cast("long").alias("n"),
        "found", "weight", "last")
    rows = upper.union(placed.select("*", none, none, none)).withColumn("context", F.shiftright("place", 9))
    scores = (rows.repartition("context").sortWithinPartitions("place").drop("context")
              .mapInArrow(_score_grams, "gram long, score double"))
    return counts.join(scores, "gram")


def _added_up(key: np.ndarray, *counts: np.ndarray) -> list[np.ndarray]:
    """Each key once, in order, with the sums of its counts."""
    order = np.argsort(key, kind="stable")
    key = key[order]
    first = np.flatnonzero(np.diff(key, prepend=key[:1] - 1))
    return [key[first], *(np.add.reduceat(c[order], first) if len(first) else c for c in counts)]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each key occurs in the rows to learn from, and in all."""

    def rows(sums: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        whole = pa.RecordBatch.from_arrays(list(map(pa.array, sums)), ["key", "n", "seen"])
        return (whole.slice(at, 50_000) for at in range(0, len(whole), 50_000))

    held, size = [[np.zeros(0, np.int64)] * 3], 0
    for batch in batches:
        for part in small_parts(batch, most_bytes=1_000_000):
            text, key = _keys(part["text"])
            key = key << 1 | part["train"].to_numpy(zero_copy_only=False)[text]
            found, seen = np.unique(key, return_counts=True)
            held.append([found >> 1, seen * (found & 1), seen])
            size += len(found)
            if size > 2_500_000:
                held = [_added_up(*map(np.concatenate, zip(*held)))]
                size = len(held[0][0])
                if size > 1_500_000:
                    yield from rows(held.pop())
                    held, size = [[np.zeros(0, np.int64)] * 3], 0
    yield from rows(_added_up(*map(np.concatenate, zip(*held))))


class Lookup:
    """Places of 64-bit numbers among distinct ``keys``; the first keys are found fastest."""

    def __init__(self, keys: np.ndarray):
        self.keys, self.slots = keys, []
        left = np.arange(len(keys), dtype=np.int32)[::-1]
        while len(left):
            slots = np.full(1 << max(10, len(left).bit_length() + 1), -1, np.int32)
            at = self._slot(keys[left], len(self.slots), len(slots))
            slots[at] = left  # of those with the same slot, the last one stays
            left = left[slots[at] != left]
            self.slots.append(slots)

    def _slot(self, values: np.ndarray, step: int, size: int) -> np.ndarray:
        factor = mix(np.array([step + 1], np.uint64)) | np.uint64(1)
        return values.view(np.uint64) * factor >> np.uint64(65 - size.bit_length())

    def __call__(self, values: np.ndarray) -> np.ndarray:
        """-1 for numbers that are no key."""
        found, left = np.full(len(values), -1, np.int32), np.arange(len(values))
        for step, slots in enumerate(self.slots):
            place = slots[self._slot(values[left], step, len(slots))]
            hit = (place >= 0) & (self.keys[place] == values[left])
            found[left[hit]] = place[hit]
            left = left[~hit & (place >= 0)]  # an empty slot would have taken the key
        return found


def _sum_texts(common):
    """A row for each text with the sums over what is common, then one for each other key in it."""
    names = ["row_id", "doc_id", "train", "n_tokens", "key", "known", "base", "model"]
    lookups = []

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, values = common.value
        if not lookups:
            lookups.append(Lookup(keys))
        row_id = TaskContext.get().partitionId() << 33
        for batch in batches:
            for part in small_parts(batch, most_bytes=1_000_000):
                text, key = _keys(part["text"])
                place, word = lookups[0](key), key >= WORD
                ids = row_id + np.arange(len(part))
                row_id += len(part)
                met = place >= 0
                value = values[place[met]] if len(values) else np.zeros(0)
                at, of_word = text[met], word[met]
                known, base, model = (np.bincount(at, x, len(part)) for x in (
                    of_word & (value > UNKNOWN), value * of_word, value * ~of_word))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids), part["doc_id"], part["train"], pa.array(np.bincount(text[word], minlength=len(part))),
                     pa.nulls(len(part), pa.int64()), *map(pa.array, (known, base, model))], names)
                none = lambda kind: pa.nulls(len(text) - len(at), kind)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[text[~met]]), none(part["doc_id"].type), none(pa.bool_()), none(pa.int64()),
                     pa.array(key[~met]), *[none(pa.float64())] * 3], names)
    return run


def _least_seen(values: DataFrame) -> int:
    """The lowest power of two that at most ``COMMON`` keys reach by their count."""
    sizes = dict(values.groupBy(F.length(F.bin("seen"))).count().collect())
    total = 0
    for bits in range(64, 0, -1):
        total += sizes.get(bits, 0)
        if total > COMMON:
            return 1 << bits
    return 1


def score_texts(docs: DataFrame, train) -> DataFrame:
    """``doc_id``, ``train``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``, ``score``.

    The model and the baseline learn from the rows for which the column ``train`` holds, and score
    all rows. Scores are log10 probabilities of the whole text: its words in lower case (A to Z)
    and its end, which counts as a token. ``base_score`` is that of single words by their smoothed
    frequency; words are told apart by 61 bits of hash. A null text is empty. Repeated rows are each
    scored, and learnt from. Without any training row every bit has an even chance.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text", F.coalesce(train, F.lit(False)).alias("train"))
    counts = docs.select("text", "train").mapInArrow(_count, "key long, n long, seen long")
    counts = written(counts.groupBy("key").agg(F.sum("n").alias("n"), F.sum("seen").alias("seen")), "counts")
    words = counts.where(F.col("key") >= WORD)
    tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    scores = gram_scores(counts.where(F.col("key") < WORD).withColumnRenamed("key", "gram"))
    values = written(scores.select(F.col("gram").alias("key"), "seen", F.col("score").alias("value")).union(
        words.select("key", "seen", F.log10(F.col("n") + 0.1))), "values")
    likely = values.where(F.col("seen") >= _least_seen(values)).orderBy(F.desc("seen")).select("key", "value").toArrow()
    common = spark.sparkContext.broadcast((likely["key"].to_numpy(), likely["value"].to_numpy()))
    del likely
    id_type = docs.schema["doc_id"].dataType.simpleString()
    sums = written(docs.mapInArrow(_sum_texts(common), (
        f"row_id long, doc_id {id_type}, train boolean, n_tokens long, key long, known double, base double, "
        "model double")), "scores")
    common.destroy()  # the sums are written, so no task needs it again
    word, value = F.col("key") >= WORD, F.col("value")
    rare = sums.where("key IS NOT NULL").select("row_id", "key").join(values, "key").groupBy("row_id").agg(
        F.count_if(word & (value > UNKNOWN)).alias("rare_known"), F.sum(F.when(word, value)).alias("rare_base"),
        F.sum(F.when(~word, value)).alias("rare_model"))
    part = lambda name: F.col(name) + F.coalesce(f"rare_{name}", F.lit(0))
    smoothed = math.log10(tokens + 0.1 * (distinct + 1))
    return sums.where("key IS NULL").join(rare, "row_id", "left").select(
        "doc_id", "train", "n_tokens", part("known").cast("long").alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (part("base") - F.col("n_tokens") * smoothed).alias("base_score"), part("model").alias("score"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document; a tenth, by checksum of the id, is not learnt from."""
    train = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 != 0
    return score_texts(table(spark, folder, "documents"), train).select(
        "doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
        "base_score", "score")
