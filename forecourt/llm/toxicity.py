"""Toxicity scores by weak supervision: many simple voters, a label model, a linear classifier.

Lexicon voters look for word beginnings that labelled toxic texts have and clean ones lack; pattern
voters look at how a text is written. A generative model estimates from all documents how often
each voter speaks up in either class and which voters merely repeat each other. A logistic
regression is fitted to the labels that it infers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from forecourt.llm.tables import table, written
from forecourt.llm.words import Sums, Words, mix, small_parts

#: Bytes that no word has: ASCII other than letters.
_NO_LETTER = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])
_LETTERS = mix(np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint64) + np.uint64(1))
#: Bytes of the shortest beginning; shorter words count only as a whole.
SHORTEST = 3
LEXICONS = 12
#: Pattern voters: the byte values they count, and the share of a text's bytes from which they speak.
PATTERNS = ((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", 0.5), (b"!?", 0.05), (b"*#$%&@", 0.05), (b"0123456789", 0.2))


def _stems(words: Words, sums: Sums, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(word, hash) of the beginnings of so many bytes; length 0 stands for whole words."""
    at = np.flatnonzero(words.ends - words.starts >= length)
    start = words.starts[at]
    return at, sums.over(start, start + length if length else words.ends[at]) + np.uint64(length == 0)


def _every_stem(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(word, length, hash) of all beginnings of each word, and of the whole word with length 0."""
    size = words.ends - words.starts
    count = np.maximum(size - SHORTEST + 1, 0) + 1
    word = np.repeat(np.arange(len(size)), count)
    length = np.arange(len(word)) - np.repeat(np.cumsum(count) - count, count) + SHORTEST - 1
    length[length < SHORTEST] = 0
    start = words.starts[word]
    end = np.where(length > 0, start + length, words.ends[word])
    return word, length, Sums(_LETTERS[words.data]).over(start, end) + (length == 0).astype(np.uint64)


def _texts_of(words: Words, at: np.ndarray) -> np.ndarray:
    return np.searchsorted(words.bounds, at, "right") - 1


def _once(stem: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Places of the distinct pairs."""
    order = np.lexsort((text, stem))
    stem, text = stem[order], text[order]
    return order[np.append(True, (stem[1:] != stem[:-1]) | (text[1:] != text[:-1]))[:len(stem)]]


def _known(stem: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Places of the stems that a sorted array holds."""
    if not len(known):
        return np.zeros(0, np.int64)
    return np.flatnonzero(known[np.minimum(np.searchsorted(known, stem), len(known) - 1)] == stem)


def _count_stems(known: np.ndarray | None = None):
    """In how many texts each stem occurs, or each of the known ones."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in small_parts(batch):
                words = Words(part["text"], _NO_LETTER)
                word, _, stem = _every_stem(words)
                if known is not None:
                    at = _known(stem, known)
                    word, stem = word[at], stem[at]
                found, n = np.unique(stem[_once(stem, _texts_of(words, word))], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["stem", "n"])
    return run


def _spell_stems(known: np.ndarray):
    """The texts that hold each known stem, and how it is spelt there; a whole word ends with a space."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in small_parts(batch):
                words = Words(part["text"], _NO_LETTER)
                word, length, stem = _every_stem(words)
                at = _known(stem, known)
                text = _texts_of(words, word[at])
                use = _once(stem[at], text)
                start = words.starts[word[at[use]]]
                end = np.where(length[at[use]] > 0, start + length[at[use]], words.ends[word[at[use]]])
                spelt = [words.data[a:b].tobytes().lower() + (b"" if n else b" ")
                         for a, b, n in zip(start, end, length[at[use]])]
                yield pa.RecordBatch.from_arrays(
                    [part["row"].take(pa.array(text[use])), pa.array(spelt, pa.binary())], ["row", "stem"])
    return run


def find_stems(sample: DataFrame, most: int = 96) -> list[bytes]:
    """Word beginnings and whole words that tell toxic from clean texts, the most telling first.

    ``sample`` has a text's number ``row``, its ``text`` and whether it is ``toxic``. Beginnings have
    any length, for words may part ways late; a whole word ends with a space. Each step takes the one
    found in most toxic texts that have fewer than two yet, among those that clean texts have next to
    never. It must be the first in at least three texts and 1.5 % of the toxic ones, or occur in five
    times as many. Only stems that pass these counts leave the tasks, never texts.
    """
    toxic_texts, clean_texts = sample.where("toxic"), sample.where("NOT toxic")
    n_toxic, n_clean = sample.agg(F.count_if("toxic"), F.count_if(~F.col("toxic"))).first()
    least = max(3, int(0.015 * n_toxic))

    def counts(texts: DataFrame, known: np.ndarray | None = None) -> DataFrame:
        found = texts.select("text").mapInArrow(_count_stems(known), "stem long, n long")
        return found.groupBy("stem").agg(F.sum("n").alias("n"))

    common = counts(toxic_texts).where(F.col("n") >= least).toPandas()
    found, count = common["stem"].to_numpy(np.int64).view(np.uint64), common["n"].to_numpy()
    order = np.argsort(found)
    found, count = found[order], count[order]
    seen = counts(clean_texts, found).toPandas()
    clean = np.zeros(len(found), np.int64)
    clean[np.searchsorted(found, seen["stem"].to_numpy(np.int64).view(np.uint64))] = seen["n"]
    telling = found[clean * n_toxic <= 0.01 * count * max(1, n_clean)]
    pairs = toxic_texts.select("row", "text").mapInArrow(_spell_stems(telling), "row long, stem binary").toPandas()
    if pairs.empty:
        return []
    spelt = sorted({bytes(s) for s in pairs["stem"]}, key=lambda s: (len(s), s))
    rank = {s: i for i, s in enumerate(spelt)}
    place = np.array([rank[bytes(s)] for s in pairs["stem"]])
    _, text = np.unique(pairs["row"], return_inverse=True)
    chosen, held = [], np.zeros(text.max() + 1, np.int64)
    common = np.bincount(place, minlength=len(spelt)) >= 5 * least
    while len(chosen) < most and len(place):
        count = np.bincount(place, minlength=len(spelt))
        fresh = np.bincount(place[held[text] == 0], minlength=len(spelt))
        count[(fresh < least) & ~common] = 0
        if not count.any():
            break
        best = np.flatnonzero(count == count.max())[-1]  # of equal ones, the longest
        chosen.append(spelt[best])
        held[text[place == best]] += 1
        similar = np.array([x.startswith(spelt[best]) or spelt[best].startswith(x) for x in spelt])
        stay = (held[text] < 2) & ~similar[place]
        place, text = place[stay], text[stay]
    return chosen


def _stem_hash(stem: bytes) -> np.uint64:
    letters = np.frombuffer(stem.rstrip(b" "), np.uint8)
    found = Sums(_LETTERS[letters]).over(np.array([0]), np.array([len(letters)]))[0]
    return found + np.uint64(stem.endswith(b" "))


def _vote(stems: list[bytes]):
    """``votes``: one bit for each voter. The stems are dealt over the lexicon voters in turn."""
    hashes = np.array([_stem_hash(s) for s in stems], np.uint64)
    order = np.argsort(hashes)
    ranked = hashes[order]
    lists = np.int64(1) << (order % LEXICONS)
    lengths = sorted({0 if s.endswith(b" ") else len(s) for s in stems})
    marks = np.array([[b in values for b in range(256)] for values, _ in PATTERNS])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in small_parts(batch):
                words = Words(part["text"], _NO_LETTER)
                votes = np.zeros(len(part), np.int64)
                sums = Sums(_LETTERS[words.data])
                for length in lengths:
                    at, stem = _stems(words, sums, length)
                    place = np.minimum(np.searchsorted(ranked, stem), len(ranked) - 1)
                    hit = ranked[place] == stem
                    np.bitwise_or.at(votes, _texts_of(words, at[hit]), lists[place[hit]])
                size = np.maximum(np.diff(words.offsets), 1)
                for i, (_, share) in enumerate(PATTERNS):
                    total = np.concatenate(([0], np.cumsum(marks[i][words.data])))[words.offsets]
                    votes |= (np.diff(total) > share * size).astype(np.int64) << (LEXICONS + i)
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(votes)],
                                                 ["doc_id", "votes"])
    return run


def infer_labels(votes: np.ndarray, counts: np.ndarray, labelled: np.ndarray,
                 labelled_weight: float = 30, rounds: int = 40) -> np.ndarray:
    """Share of the toxic class for each distinct row of votes (0 or 1); known labels stand.

    ``counts`` are documents with these votes, ``labelled`` those labelled clean and toxic. A
    labelled document weighs as much as ``labelled_weight`` others, which keeps the classes apart
    where most toxic texts have a single voter against them. Each round estimates how often a voter speaks up in either class, and the correlation of voters
    within a class. A voter that others largely repeat weighs less, by as much as they correlate.
    """
    posterior = np.where(votes[:, :LEXICONS].any(1), 0.9, 0.02)
    free = np.maximum(counts - labelled.sum(1), 0)
    labelled = labelled * labelled_weight
    for _ in range(rounds):
        mass = np.stack([free * (1 - posterior) + labelled[:, 0], free * posterior + labelled[:, 1]])
        total = mass.sum(1, keepdims=True)
        rate = (mass @ votes + 0.01) / (total + 1)
        within = sum((m[:, None] * (votes - r)).T @ (votes - r) for m, r in zip(mass, rate))
        spread = np.sqrt(np.maximum(np.diag(within), 1e-9))
        repeats = within / np.outer(spread, spread)
        repeats[repeats < 0.3] = 0  # voters that only share a language or a topic
        np.fill_diagonal(repeats, 1)
        says = (np.log(rate[1] / rate[0]) * votes
                + np.log((1 - rate[1]) / (1 - rate[0])) * (1 - votes)) @ (1 / repeats.sum(1))
        prior = np.log((total[1] + 1) / (total[0] + 1))
        posterior = 1 / (1 + np.exp(-np.clip(says + prior, -30, 30)))
    return (free * posterior + labelled[:, 1]) / np.maximum(free + labelled.sum(1), 1)


def fit_line(features: np.ndarray, target: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Coefficients of a ridge-penalised logistic regression, by Newton's method."""
    line = np.zeros(features.shape[1])
    ridge = np.eye(len(line))
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(features @ line, -30, 30)))
        slope = features.T @ (weight * (target - p)) - ridge @ line
        bend = (features * (weight * p * (1 - p))[:, None]).T @ features + ridge
        step = np.linalg.solve(bend, slope)
        line += step * min(1, 4 / (np.abs(step).max() + 1e-12))
    return line


def _features(votes: np.ndarray) -> np.ndarray:
    spoken = votes[:, :LEXICONS].any(1)
    return np.column_stack([np.ones(len(votes)), spoken, votes])


def score_toxicity(docs: DataFrame, labels: DataFrame, toxic_sample: int = 2000,
                   clean_sample: int = 6000) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: likelier toxic) of every row.

    ``labels`` has ``doc_id`` and ``toxic`` (1, 0; others are ignored) of the documents to learn
    from. The lexicon is found in at most ``toxic_sample`` and ``clean_sample`` labelled texts,
    drawn by a hash of their ids. The label model sees the votes on all documents. A null or empty
    text gets the score of a text on which no voter speaks up. Repeated rows are each scored.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    labels = labels.where("toxic IN (0, 1)").select(F.col("doc_id").alias("labelled_id"), "toxic")
    draw = F.xxhash64("labelled_id")
    sample = (labels.where("toxic = 1").orderBy(draw).limit(toxic_sample)
              .union(labels.where("toxic = 0").orderBy(draw).limit(clean_sample)))
    texts = (docs.join(F.broadcast(sample), docs["doc_id"] == sample["labelled_id"])
             .where("text IS NOT NULL").groupBy("text").agg((F.max("toxic") == 1).alias("toxic")))
    stems = find_stems(written(texts.withColumn("row", F.xxhash64("text")), "toxic-sample"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    voted = written(docs.mapInArrow(_vote(stems), f"doc_id {id_type}, votes long"), "votes")
    # at most one row for each of 65,536 combinations of votes
    seen = (voted.join(labels, voted["doc_id"] == labels["labelled_id"], "left").groupBy("votes")
            .agg(F.count("*").alias("n"), F.count_if(F.col("toxic") == 0).alias("clean"),
                 F.count_if(F.col("toxic") == 1).alias("toxic")).toPandas())
    votes = (seen["votes"].to_numpy(np.int64)[:, None] >> np.arange(LEXICONS + len(PATTERNS)) & 1).astype(float)
    target = infer_labels(votes, seen["n"].to_numpy(float), seen[["clean", "toxic"]].to_numpy(float))
    line = fit_line(_features(votes), target, seen["n"].to_numpy(float))
    scores = 1 / (1 + np.exp(-_features(votes) @ line))
    scores = spark.createDataFrame(list(zip(seen["votes"].tolist(), scores.tolist())),
                                   "votes long, score double")
    return voted.join(F.broadcast(scores), "votes").select("doc_id", "score")


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Labels to learn from; a third, by checksum of the id, is held out for judging the result."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    return table(spark, folder, "labels").where(~held_out)


def toxicity_scores(spark: SparkSession, folder: str, threshold: float = 0.7) -> DataFrame:
    """Toxicity of every document, and whether its label was held out."""
    scores = score_toxicity(table(spark, folder, "documents"), training_labels(spark, folder))
    return scores.select(
        "doc_id", (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1).alias("held_out"),
        "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
