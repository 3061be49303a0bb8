"""Case-insensitive lookups that resolve to one stored key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def case_insensitive_lookup(dim: DataFrame, name_col: str, key_col: str,
                            folded: str, resolved: str) -> DataFrame:
    """One row per lower-cased ``name_col``: the smallest ``key_col`` (byte order) holding it.

    Names are compared without trimming.  Reducing the dimension first keeps a
    join from multiplying requests when several rows share a name ignoring case.
    """
    return (dim.filter(F.col(name_col).isNotNull() & F.col(key_col).isNotNull())
            .groupBy(F.lower(F.col(name_col)).alias(folded))
            .agg(F.min(key_col).alias(resolved)))


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request: rows sharing a ``request_id`` are exact copies of one form.

    ``distinct`` runs as a hash aggregation with map-side combining, so a form
    repeated many times collapses before the shuffle.
    """
    return requests.distinct()
