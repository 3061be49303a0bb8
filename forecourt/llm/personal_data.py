"""Finding e-mail addresses, IP addresses, card and phone numbers in texts.

Plain patterns find most of them, but miss numbers that stand next to one another or are written
without their usual marks. A character tagger, trained on what the patterns find, reads every text as
well; what it adds has to pass the same checks of form and check digits.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from forecourt.llm import tagger
from forecourt.llm.tables import table
from forecourt.llm.words import small_parts

KINDS = ("email", "ip", "card", "phone")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: Each match starts at the first digit of a run: a later start in it could not match either.
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: What the tagger may add: a phone number without its plus sign, too.
WHOLE = (re.compile(rf"[A-Za-z0-9._%+-]+{DOMAIN.pattern}"), IP, CARD, re.compile(r"[+(]?[0-9][ ().0-9-]+[0-9]"))
NO_DIGIT = re.compile("[^0-9]+")
Span = tuple[int, int, int]  # start, place of the kind in KINDS, end


def passes_luhn(digits: str) -> bool:
    doubled = sum(int(d) * 2 - 9 * (d > "4") for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def _sound(kind: int, found: str) -> bool:
    """Whether a match of a kind's form also has sound values."""
    if kind == 0:
        return True
    if kind == 1:
        return all(len(p.lstrip("0")) < 4 and int(p[-3:]) <= 255 for p in found.split("."))
    digits = NO_DIGIT.sub("", found)
    return 14 <= len(digits) <= 19 and passes_luhn(digits) if kind == 2 else 10 <= len(digits) <= 15


def pattern_spans(text: str, shapes_only: bool = False) -> list[Span]:
    """What the patterns find: leftmost matches, not overlapping within a kind, in order.

    With ``shapes_only``, a card's length counts but not its check digit.
    """
    spans, last = [], 0
    for m in DOMAIN.finditer(text) if "@" in text else ():
        # an address begins where the characters before the sign stop being those of a name
        from_ = max(last, text.rfind("@", 0, m.start()) + 1)
        start = from_ + len(text[from_:m.start()].rstrip(LOCAL))
        if start < m.start():
            spans.append((start, 0, m.end()))
            last = m.end()
    for kind, form in ((1, IP), (2, CARD), (3, PHONE)):
        for m in form.finditer(text):
            found = m.group()
            if kind == 2 and len(found) < 14:
                continue
            if _sound(kind, found) or (shapes_only and kind == 2 and 14 <= len(NO_DIGIT.sub("", found)) <= 19):
                spans.append((m.start(), kind, m.end()))
    return sorted(spans)


#: The tagger sees letters by case, digits, white space and other characters as one symbol each.
_SYMBOL = np.zeros(129, np.int32)
for _c in range(128):
    _SYMBOL[_c] = (2 if chr(_c).islower() else 3 if chr(_c).isupper() else 4 if chr(_c).isdigit() else
                   5 if chr(_c).isspace() else 6 + "@.+-()_%,:;/\"'=#".find(chr(_c)) if chr(_c) in "@.+-()_%,:;/\"'=#" else 1)
_SYMBOL[128] = 22
SYMBOLS = 23  # 0 stands outside the text


def _symbols(text: str) -> np.ndarray:
    return _SYMBOL[np.minimum(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32), 128)]


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans with their kind, and stretches of text around none (kind -1), at most 100 characters."""
    for batch in batches:
        for part in small_parts(batch):
            kinds, texts = [], []
            for text in part["text"].to_pylist():
                spans = pattern_spans(text, shapes_only=True)
                for start, kind, end in spans[:5]:
                    if end - start <= 60:
                        kinds.append(kind)
                        texts.append(text[start:end])
                free, at = [], 0
                for start, _, end in [*spans, (len(text), 0, 0)]:
                    free.append((at, start))
                    at = max(at, end)
                start, end = max(free, key=lambda x: x[1] - x[0])
                kinds.append(-1)
                texts.append(text[start:min(end, start + 100)])
                digit = next((m.start() for m in re.finditer("[0-9]", text[start:end])), None)
                if digit is not None:  # numbers of other kinds
                    kinds.append(-1)
                    texts.append(text[start + max(0, digit - 30):min(end, start + digit + 60)])
            yield pa.RecordBatch.from_arrays([pa.array(kinds, pa.int32()), pa.array(texts, pa.string())],
                                             ["kind", "text"])


def _batches(examples: list[tuple[int, str]], width: int = 96, length: int = 100):
    """Draws sequences in which spans follow each other or stand in other text, with their labels."""
    spans = {k: [t for kind, t in examples if kind == k] for k in range(len(KINDS))}
    spans = {k: texts for k, texts in spans.items() if texts}
    around = [t for kind, t in examples if kind < 0] or [""]

    def span(rng) -> tuple[str, int]:
        kind = list(spans)[rng.integers(len(spans))]
        text = spans[kind][rng.integers(len(spans[kind]))]
        if kind == 2 and rng.random() < 0.3 and text.isdigit():  # in groups of four, as on the card
            text = "- "[rng.integers(2)].join(text[i:i + 4] for i in range(0, len(text), 4))
        if kind == 3 and rng.random() < 0.2:
            text = text.lstrip("+")
        return text, kind + 1

    def draw(rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
        codes, labels = np.zeros((length, width), np.int64), np.zeros((length, width), np.int64)
        for i in range(width):
            parts = [(around[rng.integers(len(around))][-int(rng.integers(1, 60)):], 0)]
            for _ in range(rng.integers(0, 4)):
                parts += [(" " if rng.random() < 0.7 else (", ", "\n", ": ", "; ")[rng.integers(4)], 0), span(rng)]
            parts += [(" .,\n"[rng.integers(4)], 0), (around[rng.integers(len(around))], 0)]
            text = "".join(t for t, _ in parts)[:length]
            codes[:len(text), i] = _symbols(text)
            labels[:len(text), i] = np.repeat([k for _, k in parts], [len(t) for t, _ in parts])[:length]
        return codes, labels

    return draw if spans else None


def train_tagger(docs: DataFrame, most_texts: int = 20_000, most_examples: int = 8_000,
                 steps: int = 300) -> tagger.Weights | None:
    """A tagger that has learned from what the patterns find; none where they find nothing.

    It learns from at most ``most_texts`` rows, drawn by a hash of their ids, and from at most
    ``most_examples`` pieces of them, each of up to 100 characters.
    """
    order = F.xxhash64("doc_id")
    drawn = docs.where("text IS NOT NULL AND text <> ''").select("doc_id")
    drawn = drawn.orderBy(order).limit(most_texts).select(F.col("doc_id").alias("drawn_id")).distinct()
    texts = docs.join(F.broadcast(drawn), docs["doc_id"] == drawn["drawn_id"]).select("text").where("text <> ''")
    found = texts.mapInArrow(_examples, "kind int, text string")
    rare_first = F.when(F.col("kind") >= 0, 0).otherwise(1)
    rows = found.orderBy(rare_first, F.xxhash64("text"), "text").limit(most_examples // 2).union(
        found.where("kind < 0").orderBy(F.xxhash64("text"), "text").limit(most_examples // 2)).collect()
    draw = _batches(sorted((r.kind, r.text) for r in rows))
    return tagger.train(draw, SYMBOLS, len(KINDS) + 1, steps=steps) if draw else None


def tagged_spans(weights: tagger.Weights, texts: list[str], window: int = 400, margin: int = 50,
                 most_windows: int = 4000) -> list[list[Span]]:
    """Runs of characters that the tagger gives a kind, for each text as a whole.

    A text is read in windows that overlap by twice the ``margin``. Each character has the label of
    the window that sees most around it, and runs are joined across windows.
    """
    codes = [_symbols(t) for t in texts]
    flat = np.concatenate([*codes, np.zeros(0, np.int32)])
    begins = np.cumsum([0, *map(len, codes)])
    step = window - 2 * margin
    counts = np.maximum(1, -(-(np.diff(begins) - 2 * margin) // step))
    text = np.repeat(np.arange(len(texts)), counts)
    place = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    start = begins[text] + place * step
    end = np.minimum(start + window, begins[text + 1])
    keep_from = np.where(place > 0, start + margin, start)
    keep_to = np.where(end < begins[text + 1], end - margin, end)
    labels = np.zeros(len(flat), np.uint8)
    order = np.argsort(end - start, kind="stable")  # windows of like length are read together
    for at in range(0, len(order), most_windows):
        some = order[at:at + most_windows]
        steps = np.arange((end - start)[some].max())[:, None]
        where = start[some] + steps
        inside = where < end[some]
        seen = np.where(inside, flat[np.minimum(where, len(flat) - 1)], 0) if len(flat) else np.zeros((0, 0), int)
        found = tagger.decode(weights, seen)
        own = np.nonzero(found * ((where >= keep_from[some]) & (where < keep_to[some])))
        labels[where[own]] = found[own]
    marked = np.flatnonzero(labels)
    owner = np.searchsorted(begins, marked, "right") - 1
    new = (np.diff(marked, prepend=-2) != 1) | (np.diff(labels[marked].astype(int), prepend=0) != 0) \
        | (np.diff(owner, prepend=-1) != 0)
    first = np.flatnonzero(new)
    spans: list[list[Span]] = [[] for _ in texts]
    for a, b in zip(marked[first].tolist(), marked[np.append(first[1:], len(marked)) - 1].tolist() if len(first) else ()):
        i = int(np.searchsorted(begins, a, "right")) - 1
        spans[i].append((a - int(begins[i]), int(labels[a]) - 1, b + 1 - int(begins[i])))
    return spans


#: Shifts of a tagged span's ends, the smallest first: the tagger may be off by a character.
SHIFTS = sorted(((a, b) for a in range(-2, 3) for b in range(-2, 3)), key=lambda x: (abs(x[0]) + abs(x[1]), x))


def added_spans(text: str, tagged: list[Span], base: list[Span]) -> list[Span]:
    """Tagged spans of the right form and values that touch none of the patterns' spans."""
    added = []
    for start, kind, end in tagged:
        if any(start < b and end > a for a, _, b in base):
            continue
        for a, b in ((max(0, start + i), min(len(text), end + j)) for i, j in SHIFTS):
            if (WHOLE[kind].fullmatch(text, a, b) and _sound(kind, text[a:b])
                    and not text[a - 1:a].isalnum() and not text[b:b + 1].isalnum()
                    and all(b <= c or a >= d for c, _, d in base + added)):
                added.append((a, kind, b))
                break
    return added


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(spans))


def find_personal_data(docs: DataFrame, weights: tagger.Weights | None) -> DataFrame:
    """One row per document: what the patterns find, and all spans with those the tagger adds.

    ``n_email``, ``n_ip``, ``n_card`` and ``n_phone`` count the patterns' spans, which
    ``base_spans`` lists as ``kind:start:end``, joined by commas; ``spans`` lists these and the added
    ones. Positions are in characters, the end excluded, in order of the start. A null or empty text
    has none. Repeated rows each stay; other columns are ignored. Without ``weights`` nothing is added.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in small_parts(batch, most_bytes=1_000_000):
                texts = part["text"].to_pylist()
                base = [pattern_spans(t) for t in texts]
                tagged = tagged_spans(shared.value, texts) if shared.value else [[] for _ in texts]
                counts = [pa.array([sum(s[1] == k for s in spans) for spans in base], pa.int64())
                          for k in range(len(KINDS))]
                every = [b + added_spans(t, g, b) if g else b for t, g, b in zip(texts, tagged, base)]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], *counts, pa.array(map(_listed, base), pa.string()),
                     pa.array(map(_listed, every), pa.string())],
                    ["doc_id", *(f"n_{k}" for k in KINDS), "base_spans", "spans"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        run, f"doc_id {id_type}, {', '.join(f'n_{k} long' for k in KINDS)}, base_spans string, spans string")


def documents_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document, with a checksum of what plain patterns find."""
    docs = table(spark, folder, "documents")
    found = find_personal_data(docs, train_tagger(docs))
    return found.select("doc_id", *(f"n_{k}" for k in KINDS), F.sha2("base_spans", 256).alias("base_sha256"), "spans")
