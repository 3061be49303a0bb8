"""Packing token ids into training sequences of a fixed length, by the harmonic rule.

A document first fills whole sequences. What remains belongs to the class ``k`` if ``k`` such
remainders, but not ``k + 1``, fit into a sequence, and every sequence of that class takes exactly ``k``
of them. The gap left then is filled from the next document, so that full sequences hold no padding.
Each task fills the sequences of its own documents: there is no shuffle, and one source or one long
document holds up no other task. What is open at a task's end is joined, and its last part is cut into
sequences of a power of two, which need no padding.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from forecourt.llm.bpe import Merges
from forecourt.llm.tables import table
from forecourt.llm.token_counts import tokenizer_text

PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
#: Words of other characters, or with a special token's opening, go to the library itself.
UNCOMMON = re.compile(r"[^\x00-\xff]|<\|")
REMEMBERED = 800_000


class WordIds:
    """Token ids of texts under a lower-casing vocabulary that drops white space.

    Such a vocabulary encodes each word alone, so the ids of words already met are remembered.
    Ids are little-endian unsigned 32-bit numbers.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.merges = Merges(tokenizer_json)
        self.known: dict[bytes, bytes] = {}

    def _pieces(self, word: bytes) -> list[bytes] | None:
        """What the vocabulary merges on its own; none for words that only the library can split."""
        if word.isalpha():  # ASCII letters, as most words
            return [word.lower()]
        if word[:-1].isalpha() and word[-1:] in (b".", b","):
            return [word[:-1].lower(), word[-1:]]
        text = word.decode("utf-8", "replace")
        if UNCOMMON.search(text):
            return None
        return [p.encode() for p in PIECES.findall(unicodedata.normalize("NFC", text).lower())]

    def _learn(self, words: list[bytes]) -> None:
        pieces = list(map(self._pieces, words))
        ids, lengths = self.merges.encode([p for ps in pieces if ps for p in ps])
        packed = ids.astype("<u4").tobytes()
        counts = np.cumsum([0, *(len(ps) if ps else 0 for ps in pieces)])
        ends = (np.concatenate(([0], np.cumsum(lengths)))[counts] * 4).tolist()
        self.known.update((w, packed[a:b]) for w, a, b in zip(words, ends, ends[1:]))
        for word, found in zip(words, pieces):
            if found is None:
                ids = self.tokenizer.encode(word.decode("utf-8", "replace"), add_special_tokens=False).ids
                self.known[word] = np.array(ids, "<u4").tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text. Words not known yet are encoded in one batch."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        split = [text.encode().split() for text in texts]
        if missing := set().union(*split).difference(self.known):
            self._learn(list(missing))
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


class Packer:
    """Deals remainders of documents into sequences by how many of them fit."""

    def __init__(self, capacity: int, first_id: int, classes: int = 64):
        self.capacity, self.classes, self.next_id = capacity, classes, first_id
        self.open: dict[int, list] = {}
        self.gap: list = []  # a sequence that took all its remainders but is not full
        self.rows: list = []

    def add(self, doc_id, ids: bytes) -> None:
        total = len(ids) // 4
        start = self._fill_gap(doc_id, ids, total) if self.gap else 0
        while total - start >= self.capacity:
            self._close([self._piece(doc_id, ids, total, start, self.capacity)])
            start += self.capacity
        if start < total:
            size = total - start
            fit = min(self.capacity // size, self.classes)
            held = self.open.setdefault(fit, [])
            held.append(self._piece(doc_id, ids, total, start, size))
            # the last class holds all shorter remainders: its sequences take them while they fit
            if len(held) >= fit and (fit < self.classes
                                     or sum(p[2] for p in held) > self.capacity - self.capacity // fit):
                self.open[fit] = []
                self._leave_gap(held)

    @staticmethod
    def _piece(doc_id, ids: bytes, total: int, start: int, size: int) -> tuple:
        return doc_id, start, size, ids[4 * start:4 * (start + size)], total

    def _leave_gap(self, held: list) -> None:
        if sum(p[2] for p in held) == self.capacity:
            self._close(held)
        else:
            self.gap = held

    def _fill_gap(self, doc_id, ids: bytes, total: int) -> int:
        held, self.gap = self.gap, []
        size = min(total, self.capacity - sum(p[2] for p in held))
        held.append(self._piece(doc_id, ids, total, 0, size))
        self._leave_gap(held)
        return size

    def _close(self, pieces: list) -> None:
        at = 0
        for piece in pieces:
            self.rows.append((*piece, self.next_id, at))
            at += piece[2]
        self.next_id += 1

    def finish(self) -> None:
        """Joins what is open into full sequences, then into ever shorter powers of two."""
        pieces = [*self.gap, *(p for held in self.open.values() for p in held)][::-1]
        left = sum(p[2] for p in pieces)
        while left:
            room = size = min(self.capacity, 1 << (left.bit_length() - 1))
            held = []
            while room:
                doc_id, start, length, ids, total = pieces.pop()
                if length > room:
                    pieces.append((doc_id, start + room, length - room, ids[4 * room:], total))
                    length, ids = room, ids[:4 * room]
                held.append((doc_id, start, length, ids, total))
                room -= length
            self._close(held)
            left -= size
        self.open, self.gap = {}, []


_encoders: dict[int, WordIds] = {}


def pack(docs: DataFrame, tokenizer_json: str, capacity: int = 4096, end_id: int = 2) -> DataFrame:
    """One row per piece of a document: where its ids lie, and the ids themselves.

    ``capacity`` is a power of two. Every document's ids end with ``end_id``; a null or empty
    text holds that id alone. ``ids`` is binary, little-endian unsigned 32-bit. Repeated rows are
    packed as often as they occur. A task holds one batch of texts and at most one open sequence
    of each class.
    """
    if capacity & (capacity - 1):
        raise ValueError(f"capacity must be a power of two, not {capacity}")
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    end = np.array([end_id], "<u4").tobytes()

    def rows_of(packer: Packer, id_type: pa.DataType) -> pa.RecordBatch:
        columns, packer.rows = zip(*packer.rows), []
        schema = pa.schema([("doc_id", id_type), ("start", pa.int64()), ("length", pa.int64()),
                            ("ids", pa.binary()), ("doc_tokens", pa.int64()),
                            ("sequence_id", pa.int64()), ("offset", pa.int64())])
        return pa.RecordBatch.from_arrays(
            [pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(shared.value)
        if key not in _encoders:
            _encoders[key] = WordIds(shared.value)
        encoder, packer = _encoders[key], Packer(capacity, TaskContext.get().partitionId() << 33)
        id_type = None
        for batch in batches:
            id_type = batch.schema.field("doc_id").type
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                found = encoder.encode(part["text"].to_pylist())
                for doc_id, ids in zip(part["doc_id"].to_pylist(), found):
                    packer.add(doc_id, ids + end)
                if packer.rows:
                    yield rows_of(packer, id_type)
        packer.finish()
        if packer.rows:
            yield rows_of(packer, id_type)

    rows = docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {id_type}, start long, length long, ids binary, "
                                 "doc_tokens long, sequence_id long, offset long")


def packed_documents(spark: SparkSession, folder: str,
                     tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's pieces in sequences of at most 4,096 ids, with a checksum of each."""
    pieces = pack(table(spark, folder, "documents"),
                  tokenizer_text("word_bpe_49k.json", tokenizer_dir))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
