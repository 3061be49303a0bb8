"""Byte-pair encoding of many words at once, on ragged numpy arrays.

All words lie end to end in one array of symbols. In each round every word applies its own
lowest-rank pair, at all places where it occurs, so a batch takes as many rounds as its slowest
word needs merges, not one step per merge. Words without a further pair leave the batch.
"""

from __future__ import annotations

import json

import numpy as np

_MIX = np.uint64(0x9E3779B97F4A7C15)
_NONE = np.int32(2**31 - 1)


def byte_symbols() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte value."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


class Merges:
    """The merge table of a byte-level BPE vocabulary (a ``tokenizers`` JSON file's text)."""

    def __init__(self, text: str):
        model = json.loads(text)["model"]
        vocab, suffix = model["vocab"], model.get("end_of_word_suffix") or ""
        symbols = byte_symbols()
        self.first = np.array([vocab[s] for s in symbols], np.int32)
        self.last = np.array([vocab[s + suffix] for s in symbols], np.int32)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs], np.int64)
        self.bits = 64 - max(8, int(len(keys) * 16).bit_length())
        self.keys = np.full((1 << (64 - self.bits)) + 64, -1, np.int64)
        self.rank = np.full(len(self.keys), _NONE, np.int32)
        self.made = np.array([vocab[a + b] for a, b in pairs] + [0], np.int32)
        for rank, (key, slot) in enumerate(zip(keys.tolist(), self._slots(keys).tolist())):
            while self.keys[slot] not in (-1, key):
                slot += 1
            if self.keys[slot] == -1:
                self.keys[slot], self.rank[slot] = key, rank

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * _MIX) >> np.uint64(self.bits)).astype(np.int64)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each (left, right) pair; the largest int32 where the pair never merges."""
        keys = left.astype(np.int64) << 32 | right
        slots = self._slots(keys)
        found = self.keys[slots]
        out = np.where(found == keys, self.rank[slots], _NONE)
        open_ = np.flatnonzero((found != keys) & (found != -1))
        while len(open_):
            slots[open_] += 1
            found = self.keys[slots[open_]]
            hit = found == keys[open_]
            out[open_[hit]] = self.rank[slots[open_[hit]]]
            open_ = open_[~hit & (found != -1)]
        return out

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words end to end, and the number of ids of each word."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        flat = np.frombuffer(b"".join(words), np.uint8)
        symbols = self.first[flat]
        ends = np.cumsum(lengths)
        filled = lengths > 0
        symbols[ends[filled] - 1] = self.last[flat[ends[filled] - 1]]
        word = np.repeat(np.arange(len(words)), lengths)
        done_word, done_symbols = [], []
        while len(symbols):
            rank = np.full(len(symbols), _NONE, np.int32)
            rank[:-1] = self.ranks(symbols[:-1], symbols[1:])
            starts = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
            rank[starts[1:] - 1] = _NONE
            counts = np.diff(np.append(starts, len(word)))
            lowest = np.repeat(np.minimum.reduceat(rank, starts), counts)
            over = lowest == _NONE
            if over.any():
                done_word.append(word[over])
                done_symbols.append(symbols[over])
                stay = ~over
                symbols, word, rank, lowest = symbols[stay], word[stay], rank[stay], lowest[stay]
            at = np.flatnonzero(rank == lowest)
            if not len(at):
                continue
            # a run such as "aaaa" pairs up from its left end: every second place of it merges
            run = np.flatnonzero(np.concatenate(([True], np.diff(at) != 1)))
            place = np.arange(len(at)) - np.repeat(run, np.diff(np.append(run, len(at))))
            at = at[place % 2 == 0]
            symbols[at] = self.made[rank[at]]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            symbols, word = symbols[keep], word[keep]
        if not done_word:
            return np.zeros(0, np.int32), np.zeros(len(words), np.int64)
        word, symbols = np.concatenate(done_word), np.concatenate(done_symbols)
        order = np.argsort(word, kind="stable")
        return symbols[order], np.bincount(word, minlength=len(words))
