"""Aligning the tokens that two vocabularies give the same text.

Both token lists cover the same bytes. Where a token of either list ends at the same byte, the text
is cut; tokens between two cuts belong together and are linked with one another. Neither vocabulary
joins a word to the next one over a single space, so each distinct word is aligned once.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from forecourt.llm.bpe import byte_symbols
from forecourt.llm.tables import table, written
from forecourt.llm.token_counts import PIECES, SINGLE_SPACE, UNCOMMON, UNEVEN_SPACE, tokenizer_text
from forecourt.llm.words import small_parts

REMEMBERED = 600_000
REMEMBERED_BYTES = 30_000_000


class Vocabularies:
    """Encodes words by a byte-level and by a piece vocabulary, and knows each token's bytes."""

    def __init__(self, tokenizer_json: str, piece_model: bytes):
        import sentencepiece
        import tiktoken
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(tokenizer_json)
        self.library.encode_special_tokens = True
        byte_of = {s: b for b, s in enumerate(byte_symbols())}
        special = {t.content for t in self.library.get_added_tokens_decoder().values()}
        ranks = {bytes(byte_of[s] for s in token): i
                 for token, i in json.loads(tokenizer_json)["model"]["vocab"].items() if token not in special}
        self.same_ranks = tiktoken.Encoding("bytes", pat_str=PIECES.pattern, mergeable_ranks=ranks,
                                            special_tokens={})
        self.first = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.first[i] = token
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        name = self.pieces.id_to_piece
        self.second = [bytes([int(name(i)[3:5], 16)]) if self.pieces.is_byte(i) else
                       name(i).replace("▁", " ").encode() for i in range(self.pieces.get_piece_size())]

    def encode(self, words: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of a space and each word; none where either list does not spell out just that."""
        # the library's Unicode tables may differ for uncommon characters
        a = [self.library.encode(" " + word, add_special_tokens=False).ids if UNCOMMON.search(word)
             else self.same_ranks.encode_ordinary(" " + word) for word in words]
        b = self.pieces.encode(words, num_threads=1)
        for i, word in enumerate(words):
            data = (" " + word).encode()
            if (b"".join(map(self.first.__getitem__, a[i])) != data
                    or b"".join(map(self.second.__getitem__, b[i])) != data):
                a[i] = b[i] = []
        return a, b


def common_cuts(sizes_a: np.ndarray, sizes_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """After how many tokens of either list the bytes of both end together."""
    ends_a = dict(zip(np.cumsum(sizes_a).tolist(), range(1, len(sizes_a) + 1)))
    ends_b = dict(zip(np.cumsum(sizes_b).tolist(), range(1, len(sizes_b) + 1)))
    common = sorted(ends_a.keys() & ends_b.keys())
    return tuple(np.array(list(map(ends.__getitem__, common)), np.int64) for ends in (ends_a, ends_b))


def _flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    ends = np.cumsum([0, *map(len, lists)])
    return np.fromiter(chain.from_iterable(lists), np.int64, ends[-1]), ends


def _spans(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size."""
    return np.arange(size.sum()) + np.repeat(start - np.cumsum(size) + size, size)


class Aligner:
    """Groups and links of texts; remembers those of the words it has met."""

    def __init__(self, vocabularies: Vocabularies):
        self.vocabularies = vocabularies
        self.second_ids = len(vocabularies.second)
        self.first_size, self.second_size = (np.array(list(map(len, tokens)))
                                             for tokens in (vocabularies.first, vocabularies.second))
        self.names = np.array(list(map(str, range(max(len(self.first_size), self.second_ids)))), object)
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.bytes, self.groups = 0, []
        self.sizes = np.zeros((0, 4), np.int64)  # tokens of either list, groups, links
        self.ends = np.zeros(1, np.int64)  # links of word i: ends[i] to ends[i + 1]
        self.pairs, self.times = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _spelt(self, a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray,
               last: np.ndarray) -> list[str]:
        """The groups of each word as text; ``last`` says which groups end a word."""
        mark = lambda n, ends: np.where(np.diff(np.repeat(np.arange(len(n)), n), append=-1) != 0,
                                        np.repeat(ends, n), ",")
        written = np.empty((len(a) + len(b), 2), object)
        before_a, before_b = np.cumsum(n_a) - n_a, np.cumsum(n_b) - n_b
        for ids, n, start, ends in ((a, n_a, before_a + before_b, np.full(len(n_a), "|", object)),
                                    (b, n_b, before_a + before_b + n_a, np.where(last, "\n", ";").astype(object))):
            at = _spans(start, n)
            written[at, 0], written[at, 1] = self.names[ids], mark(n, ends)
        return "".join(written.ravel().tolist()).split("\n")[:-1]

    def _links(self, a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray):
        """Group, id pair and number of the links within each group."""
        from_a, from_b, size = np.cumsum(n_a) - n_a, np.cumsum(n_b) - n_b, n_a * n_b
        found = []
        for g in np.flatnonzero(size > 1000):  # ids that a long group repeats are counted first
            ids_a, times_a = np.unique(a[from_a[g]:from_a[g] + n_a[g]], return_counts=True)
            ids_b, times_b = np.unique(b[from_b[g]:from_b[g] + n_b[g]], return_counts=True)
            pairs = (ids_a[:, None] * self.second_ids + ids_b).ravel()
            found.append((np.full(len(pairs), g), pairs, np.outer(times_a, times_b).ravel()))
        size = np.where(size > 1000, 0, size)
        group, place = np.repeat(np.arange(len(size)), size), _spans(np.zeros_like(size), size)
        pairs = a[from_a[group] + place // n_b[group]] * self.second_ids + b[from_b[group] + place % n_b[group]]
        found.append((group, pairs, np.ones(len(group), np.int64)))
        group, pairs, times = map(np.concatenate, zip(*found))
        order = np.argsort(group, kind="stable")
        return group[order], pairs[order], times[order]

    def _learn(self, words: list[str]) -> None:
        (a, ends_a), (b, ends_b) = map(_flat, self.vocabularies.encode(words))
        # words lie end to end, so that each ends a group
        cuts_a, cuts_b = common_cuts(self.first_size[a], self.second_size[b])
        n_a, n_b = np.diff(cuts_a, prepend=0), np.diff(cuts_b, prepend=0)
        group, pairs, times = self._links(a, b, n_a, n_b)
        groups_to = np.searchsorted(cuts_a, ends_a, "right")  # groups up to each word's end
        links_to = np.searchsorted(group, groups_to)
        n_links = np.append(0, np.cumsum(n_a * n_b))[groups_to]
        with_tokens = np.diff(ends_a) > 0
        last = np.zeros(len(n_a), bool)
        last[groups_to[1:][with_tokens] - 1] = True
        spelt = iter(self._spelt(a, b, n_a, n_b, last))
        self.groups += [next(spelt) if some else "" for some in with_tokens.tolist()]
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words))))
        self.bytes += sum(map(len, words))
        self.sizes = np.concatenate((self.sizes, np.stack(
            [np.diff(x) for x in (ends_a, ends_b, groups_to, n_links)], 1)))
        self.ends = np.concatenate((self.ends, links_to[1:] + len(self.pairs)))
        self.pairs = np.concatenate((self.pairs, pairs))
        self.times = np.concatenate((self.times, times))

    def _places(self, texts: list[list[str]]) -> list[list[int]]:
        missing = dict.fromkeys(w for words in texts for w in words if w not in self.known)
        if missing:
            self._learn(list(missing))
        return [list(map(self.known.__getitem__, words)) for words in texts]

    def align(self, texts: list[str]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray, np.ndarray]:
        """Sizes and groups of each text, then the ends of its links, their id pairs and numbers."""
        if len(self.known) > REMEMBERED or self.bytes > REMEMBERED_BYTES:
            self._forget()
        places = self._places([[] if not text else SINGLE_SPACE.split(text) if UNEVEN_SPACE.search(text)
                               else text.split(" ") for text in texts])
        # where a word's tokens spell out something else, the text is looked at as a whole
        odd = [i for i, words in enumerate(places) if words and not self.sizes[words, 0].all()]
        for i, whole in zip(odd, self._places([[texts[i]] for i in odd])):
            places[i] = whole
        counts = np.array(list(map(len, places)))
        text = np.repeat(np.arange(len(texts)), counts)
        word = np.array([w for words in places for w in words], np.int64)
        sizes = np.zeros((len(texts), 4), np.int64)
        np.add.at(sizes, text, self.sizes[word])
        groups = [";".join(map(self.groups.__getitem__, words)) for words in places]
        n = self.ends[word + 1] - self.ends[word]
        link = _spans(self.ends[word], n)
        every = len(self.vocabularies.first) * self.second_ids
        keys = np.repeat(text, n) * every + self.pairs[link]
        order = np.argsort(keys)
        keys, times = keys[order], self.times[link][order]
        start = np.flatnonzero(np.diff(keys, prepend=-1))
        times = np.add.reduceat(times, start) if len(start) else times
        ends = np.searchsorted(keys[start] // every, np.arange(len(texts) + 1))
        return sizes, groups, ends, keys[start] % every, times


_aligners: dict[int, Aligner] = {}


def align_tokens(docs: DataFrame, tokenizer_json: str, piece_model: bytes) -> DataFrame:
    """One row per document: its tokens under both vocabularies, in groups that cover the same bytes.

    ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` count tokens, groups and linked token pairs.
    ``groups`` spells the groups out, as ``a1,a2|b1;a3|b2,b3`` in ids. ``pairs`` holds each distinct
    linked id pair, as ``a * (size of the second vocabulary) + b``, and ``times`` how often the text
    links it. ``tokenizer_json`` is a byte-level vocabulary's file and ``piece_model`` that of a
    piece vocabulary that puts a space before the text; the first one is given that space too.

    Special tokens' strings are plain text. A null or empty text, or one that either vocabulary does
    not reproduce byte by byte, has no tokens. Repeated rows each stay; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer_json, piece_model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(shared.value)
        if key not in _aligners:
            _aligners[key] = Aligner(Vocabularies(*shared.value))
        for batch in batches:
            for part in small_parts(batch):
                sizes, groups, ends, pairs, times = _aligners[key].align(part["text"].to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], *map(pa.array, sizes.T), pa.array(groups, pa.string()),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(pairs)),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(times))],
                    ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {id_type}, n_a long, n_b long, n_groups long, n_links long, groups string, "
             "pairs array<long>, times array<long>")


def _look_up(shared):
    """Adds one slice's share to ``n_best`` and ``count_sum``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts, best = shared.value
        for batch in batches:
            lists = batch["pairs"]
            asked, times = lists.flatten().to_numpy(), batch["times"].flatten().to_numpy()
            place = np.minimum(np.searchsorted(pairs, asked), len(pairs) - 1)
            times = np.where(pairs[place] == asked, times, 0)
            row = pc.list_parent_indices(lists).to_numpy()
            columns = {n: batch[n] for n in batch.schema.names}
            for name, value in (("n_best", times * best[place]), ("count_sum", times * counts[place])):
                total = columns[name].to_numpy().copy()
                np.add.at(total, row, value)
                columns[name] = pa.array(total)
            yield pa.RecordBatch.from_pydict(columns)
    return run


def rate_links(aligned: DataFrame, second_ids: int, most_pairs: int = 2_000_000) -> DataFrame:
    """Adds how common each row's links are over all rows: ``n_best`` and ``count_sum``.

    An id pair's count is the number of rows whose ``pairs`` hold it. ``n_best`` is the number of
    links whose count is the highest of their first id, ties included; ``count_sum`` sums the
    counts over all links. The counts reach the tasks in slices of whole first ids, each of at most
    ``most_pairs`` pairs (or one first id's), and every slice takes one pass over the rows.
    """
    spark = aligned.sparkSession
    counts = written(aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(
        F.count("*").alias("n")).withColumn("a", F.floor(F.col("pair") / second_ids)), "link-counts")
    sizes = counts.groupBy("a").count().orderBy("a").collect()  # at most one row per first id
    slices, held = [], 0
    for a, n in sizes:
        if not slices or held + n > most_pairs:
            slices.append([a, a])
            held = 0
        slices[-1][1], held = a, held + n
    rows = aligned.withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")})
    for i, (low, high) in enumerate(slices):
        part = counts.where(F.col("a").between(low, high)).toArrow().sort_by("pair")
        pair, n, a = (part[c].to_numpy() for c in ("pair", "n", "a"))
        start = np.flatnonzero(np.diff(a, prepend=-1))
        highest = np.repeat(np.maximum.reduceat(n, start), np.diff(np.append(start, len(a))))
        rows = written(rows, "rated-links") if i else rows
        rows = rows.mapInArrow(_look_up(spark.sparkContext.broadcast((pair, n, n == highest))), rows.schema)
    return rows


def aligned_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token groups of every document under two vocabularies, and how usual its links are."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        piece_model = f.read()
    aligned = align_tokens(table(spark, folder, "documents"),
                           tokenizer_text("byte_bpe_50k.json", tokenizer_dir), piece_model)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = written(aligned.withColumn("groups_sha256", digest).drop("groups"), "aligned")
    return rate_links(aligned, _piece_count(piece_model)).drop("pairs", "times")


def _piece_count(piece_model: bytes) -> int:
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_proto=piece_model).get_piece_size()
