"""Column functions against independent Python statements of the same rules."""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from forecourt.functions.parsing import decimal_text, integer_text, parse_long, parse_ymd_date
from forecourt.functions.text import (
    contains_pattern, full_name, matches_pattern, pattern_literal, strip_unicode_space)


def like_matches(text: str, term: str) -> bool:
    """Does ``%term%`` match ``text`` in full, ignoring case?  Backslash escapes the next character."""
    pattern = ("%" + term + "%").lower()
    out, i = [], 0
    while i < len(pattern):
        ch = pattern[i]
        if ch == "\\" and i + 1 < len(pattern):
            out.append(re.escape(pattern[i + 1]))
            i += 2
            continue
        out.append(".*" if ch == "%" else "." if ch == "_" else re.escape(ch))
        i += 1
    return re.fullmatch("".join(out), text.lower(), flags=re.S) is not None


ALPHABET = st.sampled_from(list("aAbB%_\\ .é"))
TEXTS = st.text(ALPHABET, max_size=6)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(TEXTS, TEXTS), min_size=1, max_size=25))
def test_pattern_matching_equals_reference(spark, pairs):
    df = spark.createDataFrame(pairs, "name string, term string")
    pat = contains_pattern(F.col("term"))
    got = (df.withColumn("pat", pat).withColumn("lit", pattern_literal(F.col("pat")))
           .select(matches_pattern(F.lower("name"), F.col("pat"), F.col("lit")).alias("m")).collect())
    assert [r.m for r in got] == [like_matches(n, t) for n, t in pairs]


WS = " \t\n  　"


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(st.sampled_from(list("0129+-.eE,_$x" + WS)), max_size=8), min_size=1, max_size=25))
def test_number_text_rules(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select(integer_text("v").alias("i"), decimal_text("v").alias("d"),
                     parse_long("v").alias("n")).collect()
    for v, r in zip(values, rows):
        s = v.strip(WS)
        is_int = re.fullmatch(r"[+-]?[0-9]+", s) is not None
        is_dec = re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", s) is not None
        assert (r.i is not None) == is_int, v
        assert (r.d is not None) == is_dec, v
        if is_int and -(1 << 63) <= int(s) < (1 << 63):
            assert r.n == int(s)


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 2100), st.integers(0, 13), st.integers(0, 32),
                          st.booleans(), st.sampled_from(["-", "/"])), min_size=1, max_size=25))
def test_dates_parse_like_the_calendar(spark, parts):
    texts = [f"{y:04d}{sep}{str(m).zfill(2) if pad else str(m)}{sep}{d}" for y, m, d, pad, sep in parts]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.d for r in df.select(parse_ymd_date("t").alias("d")).collect()]
    for t, g, (y, m, d, _, sep) in zip(texts, got, parts):
        try:
            want = dt.date(y, m, d) if sep == "-" and y >= 1 else None
        except ValueError:
            want = None
        assert g == want, t


def test_strip_and_names(spark):
    # Made-up names and ids with assorted white space.
    df = spark.createDataFrame([("  c1\t\n", "Ann", None), ("x y", None, None)],
                               "v string, f string, l string")
    rows = df.select(strip_unicode_space("v").alias("s"), full_name("f", "l").alias("n")).collect()
    assert [(r.s, r.n) for r in rows] == [("c1", "Ann "), ("x y", " ")]


def test_price_rounding_half_away_from_zero(spark):
    values = ["1.005", " 999.995 ", "0.004", "2.5e-2", "12"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.p for r in df.select(F.round(decimal_text("v").try_cast("decimal(38,18)"), 2)
                                  .cast("decimal(10,2)").alias("p")).collect()]
    want = []
    for v in values:
        try:
            want.append(Decimal(v.strip()).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
        except InvalidOperation:
            want.append(None)
    assert got == want


NAME_CHARS = st.text(st.sampled_from(list("aAb %_\\")), min_size=0, max_size=4)
