"""Batch audit of login attempts against the staff table.

A salesperson matches an attempt when the lower-cased username equals the
lower-cased login and the stored password equals the typed one exactly
(nothing trimmed).  The staff table is first reduced to one row per
(lower-cased username, password) holding the smallest username, so each
attempt meets at most one row and no per-attempt aggregation is needed.
Passwords are never part of any output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.operators.lookup import distinct_requests
from forecourt.tables import read_table


def _credential_index(salespeople: DataFrame) -> DataFrame:
    return (salespeople.filter(F.col("username").isNotNull() & F.col("password").isNotNull())
            .groupBy(F.lower("username").alias("_login_key"), F.col("password").alias("_pw"))
            .agg(F.min(F.struct("username", "first_name", "last_name")).alias("_who")))


def match_credentials(attempts: DataFrame, salespeople: DataFrame) -> DataFrame:
    """``request_id, matched, username, first_name, last_name`` per distinct attempt."""
    idx = _credential_index(salespeople)
    a = distinct_requests(attempts)
    cond = (F.lower(a["login"]) == idx["_login_key"]) & (a["password"] == idx["_pw"])
    return (a.join(idx, cond, "left")
            .select("request_id", F.col("_who").isNotNull().alias("matched"),
                    F.col("_who.username").alias("username"),
                    F.col("_who.first_name").alias("first_name"),
                    F.col("_who.last_name").alias("last_name")))


def login_outcomes(attempts: DataFrame, salespeople: DataFrame, streaming: bool = False) -> DataFrame:
    """Distinct attempts with their time, lower-cased login and ``matched`` flag.

    With ``streaming``, ``attempts`` is a stream already de-duplicated by
    ``request_id`` and the staff table joins it as a static side.
    """
    idx = _credential_index(salespeople).select("_login_key", "_pw", F.lit(True).alias("_hit"))
    a = attempts if streaming else distinct_requests(attempts)
    cond = (F.lower(a["login"]) == idx["_login_key"]) & (a["password"] == idx["_pw"])
    return (a.join(idx, cond, "left")
            .select("request_id", "attempted_at", F.lower("login").alias("login"),
                    F.col("_hit").isNotNull().alias("matched")))


def login_daily_outcomes(attempts: DataFrame, salespeople: DataFrame) -> DataFrame:
    """Matched and unmatched attempts and distinct logins tried, per calendar day."""
    out = login_outcomes(attempts, salespeople)
    return (out.groupBy(F.to_date("attempted_at").alias("day"))
            .agg(F.count_if(F.col("matched")).alias("succeeded"),
                 F.count_if(~F.col("matched")).alias("failed"),
                 F.count_distinct("login").alias("logins")))


def match_credentials_job(spark: SparkSession, folder: str) -> DataFrame:
    return match_credentials(read_table(spark, folder, "login_attempts"),
                             read_table(spark, folder, "salespeople"))


def login_daily_outcomes_job(spark: SparkSession, folder: str) -> DataFrame:
    return login_daily_outcomes(read_table(spark, folder, "login_attempts"),
                                read_table(spark, folder, "salespeople"))


MATCH_CREDENTIALS_SQL = """
WITH a AS (SELECT DISTINCT * FROM login_attempts),
m AS (SELECT a.request_id, min(s.username) AS username
      FROM a JOIN salespeople s ON lower(s.username) = lower(a.login) AND s.password = a.password
      GROUP BY a.request_id)
SELECT a.request_id, m.username IS NOT NULL AS matched, s.username, s.first_name, s.last_name
FROM a LEFT JOIN m ON m.request_id = a.request_id LEFT JOIN salespeople s ON s.username = m.username
"""

LOGIN_DAILY_OUTCOMES_SQL = """
WITH a AS (SELECT DISTINCT * FROM login_attempts),
o AS (SELECT a.request_id, a.attempted_at, lower(a.login) AS login,
             EXISTS (SELECT 1 FROM salespeople s WHERE lower(s.username) = lower(a.login)
                     AND s.password = a.password) AS matched FROM a)
SELECT CAST(attempted_at AS DATE) AS day, count(*) FILTER (WHERE matched) AS succeeded,
       count(*) FILTER (WHERE NOT matched) AS failed, count(DISTINCT login) AS logins
FROM o GROUP BY 1
"""
