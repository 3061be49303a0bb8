"""Token counts of whole texts under a byte-level BPE vocabulary."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, functions as F

from forecourt.llm.bpe import Merges
from forecourt.llm.tables import table

#: The vocabulary's own split of a text into pieces that never merge with one another.
PIECES = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: A single space between two other characters always starts a piece.
SINGLE_SPACE = regex.compile(r"(?<=\S) (?=\S)")
UNEVEN_SPACE = re.compile(r"\s | \s|\A | \Z")
#: Beyond these characters the library's Unicode tables may differ from those of ``regex``.
UNCOMMON = re.compile("[^\x00-ɏ]")
REMEMBERED = 1_000_000


class TokenCounter:
    """Counts the tokens of texts; remembers the counts of up to a million words."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(tokenizer_json)
        self.merges = Merges(tokenizer_json)
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str
        special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        self.known: dict = {}

    def _pieces(self, text: str) -> list[bytes]:
        if UNCOMMON.search(text):
            return [text[a:b].encode() for _, (a, b) in self.split(text)]
        return [piece.encode() for piece in PIECES.findall(text)]

    def _learn(self, words: list) -> None:
        pieces = [self._pieces(w[0] if isinstance(w, tuple) else " " + w) for w in words]
        _, lengths = self.merges.encode([p for ps in pieces for p in ps])
        total = np.concatenate(([0], np.cumsum(lengths)))
        ends = np.cumsum([0, *map(len, pieces)])
        if len(self.known) > REMEMBERED:
            self.known.clear()
        self.known.update(zip(words, np.diff(total[ends]).tolist()))

    def count(self, texts: list[str]) -> np.ndarray:
        words, ends, extra = [], [0], np.zeros(len(texts), np.int64)
        for i, text in enumerate(texts):
            parts = self.special.split(text)
            extra[i] = len(parts) - 1
            for part in filter(None, parts):
                found = SINGLE_SPACE.split(part) if UNEVEN_SPACE.search(part) else part.split(" ")
                found[0] = (found[0],)  # no space before it
                words += found
            ends.append(len(words))
        counts = list(map(self.known.get, words))
        if None in counts:
            missing = list({w for w, n in zip(words, counts) if n is None})
            seen = {w: n for w, n in zip(words, counts) if n is not None} \
                if len(self.known) > REMEMBERED else {}
            self._learn(missing)
            self.known.update(seen)
            counts = list(map(self.known.__getitem__, words))
        total = np.concatenate(([0], np.cumsum(np.array(counts, np.int64))))
        return np.diff(total[ends]) + extra


def tokenizer_text(name: str, folder: str | None = None) -> str:
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


_counters: dict[int, TokenCounter] = {}


def count_tokens(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """One row per input row: ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of the whole text.

    A null text counts as empty and has no tokens. Repeated rows and null ids are kept as they
    are; other columns are ignored. ``tokenizer_json`` is the text of a byte-level vocabulary
    file. Its special tokens count as one token each where a text spells them out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(shared.value)
        if key not in _counters:
            _counters[key] = TokenCounter(shared.value)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                tokens = _counters[key].count(part["text"].to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], part["n_bytes"], pa.array(tokens, pa.int64())],
                    ["doc_id", "n_bytes", "n_tokens"])

    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"),
                       text.alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {id_type}, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, folder: str, context: int = 1024,
                          tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1,024 tokens."""
    counts = count_tokens(table(spark, folder, "documents"),
                          tokenizer_text("byte_bpe_50k.json", tokenizer_dir))
    return counts.withColumn("over_limit", F.col("n_tokens") > context)
