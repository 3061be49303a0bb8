"""Reading the dealership tables from the application's relational database over JDBC.

Each table is read in parallel: the car table by ranges of its numeric key,
and the text-keyed tables by predicates on the last character of the key
(ids such as ``c000001234`` share their first letters but not their last),
so no single connection reads a whole large table.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession

from forecourt.tables import PRIMARY_KEYS, SCHEMAS, STORED_TABLES


def _key_suffix_predicates(key: str) -> list[str]:
    """Predicates that split text keys by their last character, covering every value."""
    chars = list(string.digits + string.ascii_lowercase)
    last = f"lower(substr({key}, length({key}), 1))"
    preds = [f"{last} = '{c}'" for c in chars]
    listed = ", ".join(f"'{c}'" for c in chars)
    preds.append(f"({key} IS NULL OR {key} = '' OR {last} NOT IN ({listed}))")
    return preds


def read_dealer_database(spark: SparkSession, url: str, properties: dict[str, str],
                         num_partitions: int = 64, table_names: dict[str, str] | None = None
                         ) -> dict[str, DataFrame]:
    """The five stored tables from a JDBC database, with their declared schemas.

    ``table_names`` maps our table names to the database's (default: the same).
    The car table is split into ``num_partitions`` ranges of ``car_sale_id``
    between its smallest and largest key, read by one bounded query first.
    """
    names = table_names or {t: t for t in STORED_TABLES}
    out: dict[str, DataFrame] = {}
    for table in STORED_TABLES:
        db_table = names[table]
        key = PRIMARY_KEYS[table]
        if table == "car_sales":
            bounds = spark.read.jdbc(
                url, f"(SELECT min({key}) AS lo, max({key}) AS hi FROM {db_table}) b",
                properties=properties).first()
            lo, hi = (bounds.lo or 0), (bounds.hi or 0)
            df = spark.read.jdbc(url, db_table, column=key, lowerBound=int(lo),
                                 upperBound=int(hi) + 1, numPartitions=num_partitions,
                                 properties=properties)
        else:
            df = spark.read.jdbc(url, db_table, predicates=_key_suffix_predicates(key),
                                 properties=properties)
        out[table] = df.select(*[df[f.name].cast(f.dataType).alias(f.name)
                                 for f in SCHEMAS[table].fields])
    return out
