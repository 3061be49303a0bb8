"""Parsing of typed form values into numbers and dates, without failing a batch.

Spark runs with ANSI mode on, where one bad cast fails the whole job, so every
request column goes through a pattern test and ``try_cast`` / ``try_to_date``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.functions.text import strip_unicode_space

# An optionally signed run of decimal digits.
INTEGER_TEXT = r"^[+-]?[0-9]+$"
# An optionally signed decimal number with an optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Year-month-day with a four-digit year and one- or two-digit month and day.
YMD_TEXT = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def integer_text(c: Column | str) -> Column:
    """The value with surrounding white space removed when it is an integer, else NULL."""
    s = strip_unicode_space(_col(c))
    return F.when(F.regexp_like(s, F.lit(INTEGER_TEXT)), s)


def decimal_text(c: Column | str) -> Column:
    """The value with surrounding white space removed when it is a finite decimal, else NULL."""
    s = strip_unicode_space(_col(c))
    return F.when(F.regexp_like(s, F.lit(DECIMAL_TEXT)), s)


def text_is_negative(num_text: Column) -> Column:
    """A validated number's text denotes a value below zero (``-0`` is not negative)."""
    mantissa = F.regexp_replace(num_text, r"[eE].*$", "")
    return num_text.startswith("-") & F.regexp_like(mantissa, F.lit("[1-9]"))


def integer_magnitude_digits(int_text: Column) -> Column:
    """Number of significant digits of a validated integer's text."""
    digits = F.regexp_replace(F.regexp_replace(int_text, r"^[+-]", ""), "^0+", "")
    return F.length(digits)


def bounded_integer(int_text: Column) -> Column:
    """A validated integer as ``decimal(38,0)``; NULL only when it has over 38 digits."""
    return F.when(integer_magnitude_digits(int_text) <= 38, int_text.try_cast("decimal(38,0)"))


def rounded_cents(number_text: Column) -> Column:
    """A validated number's size rounded to cents, half away from zero, from its text.

    The decimal point moves by the exponent, and what follows the third decimal is cut, which
    leaves the rounding as it is.  NULL when there are over ten digits before the point.
    """
    third = F.abs(F.regexp_replace(number_text, r"(\.[0-9]{3})[0-9]+$", "$1").try_cast("decimal(13,3)"))
    return (F.when(~F.lower(number_text).contains("e"), F.round(third, 2).cast("decimal(13,2)"))
            .otherwise(_rounded_cents_with_exponent(number_text)))


def _rounded_cents_with_exponent(number_text: Column) -> Column:
    plain = F.regexp_replace(number_text, r"^[+-]|[eE].*$", "")
    whole = F.regexp_extract(plain, r"^([0-9]*)", 1)
    digits = F.regexp_replace(plain, r"\.", "")
    kept = F.regexp_replace(digits, "^0+", "")
    power_text = F.regexp_extract(number_text, r"[eE]\+?(-?[0-9]+)$", 1)
    far = F.when(power_text.startswith("-"), -1000000000).otherwise(1000000000)
    power = F.when(power_text == "", F.lit(0)).otherwise(F.coalesce(power_text.try_cast("int"), far))
    point = F.length(whole).cast("long") + power - (F.length(digits) - F.length(kept))
    near = F.greatest(F.least(point, F.lit(10)), F.lit(-3)).cast("int")
    value = F.when(near > 0, F.concat(F.substring(F.rpad(kept, 13, "0"), F.lit(1), near), F.lit("."),
                                      F.substring(F.rpad(kept, 13, "0"), near + 1, F.lit(3)))
                   ).otherwise(F.concat(F.lit("0."), F.substring(
                       F.concat(F.repeat(F.lit("0"), -near), F.rpad(kept, 3, "0")), F.lit(1), F.lit(3))))
    return (F.when(kept == "", F.lit(0).cast("decimal(13,2)"))
            .when(point <= 10, F.round(value.try_cast("decimal(13,3)"), 2).cast("decimal(13,2)")))


def parse_long(c: Column | str) -> Column:
    """An optionally signed integer with surrounding white space as ``bigint``; NULL otherwise."""
    return integer_text(c).try_cast("bigint")


def parse_ymd_date(c: Column | str) -> Column:
    """Dash-separated year-month-day text (unpadded month and day allowed) as a real date.

    The year has four digits and is at least 1; month and day have one or two
    digits and must name a real calendar day.
    """
    s = _col(c)
    parts = F.split(s, "-")
    padded = F.concat_ws(
        "-", parts.getItem(0), F.lpad(parts.getItem(1), 2, "0"), F.lpad(parts.getItem(2), 2, "0")
    )
    # Year 0000 is not a calendar year (the calendar starts at year 1).
    valid = F.regexp_like(s, F.lit(YMD_TEXT)) & (parts.getItem(0) != F.lit("0000"))
    return F.when(valid, F.try_to_date(padded, "yyyy-MM-dd"))


def parse_day_first_date(c: Column | str) -> Column:
    """Text that ``format_day_first`` writes (``dd-MM-yyyy``) as a date; NULL for anything else."""
    s = _col(c)
    return F.when(F.regexp_like(s, F.lit("^[0-9]{2}-[0-9]{2}-[0-9]{4}$")), F.try_to_date(s, "dd-MM-yyyy"))


def format_day_first(d: Column | str) -> Column:
    """A date as ``dd-MM-yyyy``, or empty text when there is none."""
    return F.coalesce(F.date_format(_col(d), "dd-MM-yyyy"), F.lit(""))
