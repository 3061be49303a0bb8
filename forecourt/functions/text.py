"""Text column transforms shared by the reports, search and intake jobs.

All are built-in Spark expressions, evaluated inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space characters, the set stripped from typed sale-form fields:
# tab, line feed, vertical tab, form feed, carriage return, space, next line,
# no-break space, ogham space mark, en quad to hair space, line separator,
# paragraph separator, narrow no-break space, medium mathematical space and
# ideographic space.
UNICODE_SPACE_CLASS = (
    "[\\t\\n\\x{0B}\\f\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)


def strip_unicode_space(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (``trim`` removes only spaces)."""
    return F.regexp_replace(
        F.regexp_replace(col, f"^{UNICODE_SPACE_CLASS}+", ""), f"{UNICODE_SPACE_CLASS}+$", ""
    )


def full_name(first: Column | str, last: Column | str) -> Column:
    """First name, a space, last name; a missing part is empty, so an absent person is one space."""
    return F.concat(F.coalesce(F.col(first) if isinstance(first, str) else first, F.lit("")),
                    F.lit(" "),
                    F.coalesce(F.col(last) if isinstance(last, str) else last, F.lit("")))


def contains_pattern(term: Column | str) -> Column:
    """The case-folded LIKE pattern ``%term%`` that a search term stands for.

    ``%`` and ``_`` in the term stay wildcards and a backslash makes the next
    character literal, so a trailing backslash turns the closing ``%`` literal.
    A backslash before an ordinary character is dropped, because Spark's LIKE
    refuses to escape anything but ``%``, ``_`` and the backslash itself.  Several
    ``%`` in a row become one, so terms that mean the same share their pattern.
    """
    wrapped = F.lower(F.concat(F.lit("%"), term, F.lit("%")))
    return F.regexp_replace(wrapped, r"(?s)(\\[\\%_])|\\(.)|(%)%+", "$1$2$3")


def pattern_literal(pattern: Column | str) -> Column:
    """The plain text inside ``%...%`` when the pattern has no other wildcard, else NULL.

    Such patterns match exactly the texts that contain that text, which Spark
    tests with ``contains`` instead of compiling a regular expression per row.
    """
    p = F.col(pattern) if isinstance(pattern, str) else pattern
    inner = F.substring(p, 2, F.greatest(F.length(p) - 2, F.lit(0)))
    plain = (
        p.startswith("%") & p.endswith("%") & (F.length(p) >= 2)
        & ~F.regexp_like(inner, F.lit(r"(?s).*[%_\\].*"))
    )
    return F.when(plain, inner)


def longest_literal(pattern: Column | str) -> Column:
    """The longest text free of wildcards in a LIKE pattern, which every match contains."""
    p = F.col(pattern) if isinstance(pattern, str) else pattern
    # Wildcards end a run; an escaped character does too, which only makes the runs shorter.
    runs = F.split(p, r"\\[\s\S]|[%_]")
    return F.reduce(runs, F.lit(""), lambda best, run: F.when(F.length(run) > F.length(best), run)
                    .otherwise(best))


def matches_pattern(text: Column, pattern: Column, literal: Column) -> Column:
    """``text`` (already lower-cased) matches the LIKE ``pattern`` in full."""
    return F.when(literal.isNotNull(), F.contains(text, literal)).otherwise(
        F.like(text, pattern)
    )
