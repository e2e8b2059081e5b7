"""Unknown-IP detection over bounded history.

A streaming deployment learns from its own output: every alert is written back to the
known-IP feed, so a pair alerts once. Over a bounded history that feedback loop collapses
to one rule: union the eligible attempts with the registrations, find the first record of
each pair key in arrival order, and alert when that record is an attempt.

"First record per key" is ``row_number() == 1`` over the key ordered by arrival. Spark
plans it with a partial group limit before the shuffle (``WindowGroupLimit``): each map
task keeps only its first row per key, so a hot key (a shared gateway, a sprayed
service account) costs one row per map task in the exchange, never its whole history in
one task. Redelivered copies share a ``seq`` and are identical, so whichever copy wins
gives the same row and no separate de-duplication pass is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from login_watch.functions.keys import (
    KIND_ATTEMPT,
    KIND_REGISTRATION,
    is_eligible,
    pair_key,
)
from login_watch.sources import tables

ALERT_COLUMNS = ["seq", "ts", "user_id", "ip", "result"]


def eligible_attempts(attempts: DataFrame) -> DataFrame:
    """Attempts that may alert: result is anything but exactly FAILURE."""
    return attempts.filter(is_eligible("result"))


def detection_records(attempts: DataFrame, registrations: DataFrame) -> DataFrame:
    """Eligible attempts and all registrations as one record set with kind and pair key.

    Columns: login_key, ts, kind_rank, seq, record_key, user_id, ip, result. A
    registration's ``record_key`` is its message key; an attempt's is null.
    """
    a = eligible_attempts(attempts).select(
        "ts",
        F.lit(KIND_ATTEMPT).alias("kind_rank"),
        "seq",
        F.lit(None).cast("int").alias("record_key"),
        "user_id",
        "ip",
        "result",
    )
    r = registrations.select(
        "ts",
        F.lit(KIND_REGISTRATION).alias("kind_rank"),
        "seq",
        F.col("record_key").cast("int").alias("record_key"),
        "user_id",
        "ip",
        "result",
    )
    return a.unionByName(r).withColumn("login_key", pair_key("user_id", "ip"))


def first_row_per_key(df: DataFrame, key: str, order: list[Column]) -> DataFrame:
    """The first row of each ``key`` by ``order``; all columns kept, one row per key.

    ``row_number() == 1`` lets Spark insert a partial group limit before the exchange,
    so at most one row per key leaves each map task.
    """
    rank = F.row_number().over(Window.partitionBy(key).orderBy(*order))
    return df.withColumn("_first", rank).filter(F.col("_first") == 1).drop("_first")


def first_record_per_key(
    records: DataFrame,
    key: str = "login_key",
    order: tuple[str, ...] = ("ts", "kind_rank", "seq"),
) -> DataFrame:
    """The first record of each key in arrival order (by default ts, kind_rank, seq).

    Every column is carried along, the key and order columns first. One output row per
    key.
    """
    payload = [c for c in records.columns if c != key and c not in order]
    firsts = first_row_per_key(records, key, [F.col(c).asc() for c in order])
    return firsts.select(key, *order, *payload)


def first_records(attempts: DataFrame, registrations: DataFrame) -> DataFrame:
    """First record of every pair key known after a run (registrations and alerts)."""
    return first_record_per_key(detection_records(attempts, registrations))


def detect_unknown_ips(attempts: DataFrame, registrations: DataFrame) -> DataFrame:
    """Alerts: eligible attempts that come first among their key's records.

    Failed attempts neither alert nor teach; registrations of any result teach; a later
    registration never cancels an alert; a pair alerts at most once.
    """
    firsts = first_records(attempts, registrations)
    return firsts.filter(F.col("kind_rank") == KIND_ATTEMPT).select(*ALERT_COLUMNS)


def known_pairs_after_run(attempts: DataFrame, registrations: DataFrame) -> DataFrame:
    """Every pair known after detection, with the record that made it known.

    ``source`` is ``registration`` or ``alert``. This is the state a later incremental
    run starts from.
    """
    firsts = first_records(attempts, registrations)
    return firsts.select(
        "login_key",
        "user_id",
        "ip",
        F.when(F.col("kind_rank") == KIND_REGISTRATION, F.lit("registration"))
        .otherwise(F.lit("alert"))
        .alias("source"),
        F.col("seq").alias("first_seq"),
        F.col("ts").alias("first_ts"),
    )


def run_detect_unknown_ips(spark: SparkSession, root: str) -> DataFrame:
    return detect_unknown_ips(tables.attempts(spark, root), tables.registrations(spark, root))


def run_known_pairs_after_run(spark: SparkSession, root: str) -> DataFrame:
    return known_pairs_after_run(tables.attempts(spark, root), tables.registrations(spark, root))


__all__ = [
    "ALERT_COLUMNS",
    "detect_unknown_ips",
    "detection_records",
    "eligible_attempts",
    "first_record_per_key",
    "first_records",
    "known_pairs_after_run",
]

# Alerts in DuckDB SQL over the tables registered as views under their own names.
DETECT_UNKNOWN_IPS_SQL = """
WITH recs AS (
  SELECT ts, 1 AS kind_rank, seq, user_id, ip, result FROM login_attempts
  WHERE result IS DISTINCT FROM 'FAILURE'
  UNION ALL
  SELECT ts, 0 AS kind_rank, seq, user_id, ip, result FROM known_ip_registrations
), keyed AS (
  SELECT *, coalesce(CAST(user_id AS VARCHAR), 'null') || ':' || coalesce(ip, 'null') AS login_key
  FROM recs
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY login_key ORDER BY ts, kind_rank, seq) AS rn FROM keyed
)
SELECT seq, ts, user_id, ip, result FROM ranked WHERE rn = 1 AND kind_rank = 1
"""

# Pairs known after a run, in DuckDB SQL.
KNOWN_PAIRS_AFTER_RUN_SQL = """
WITH recs AS (
  SELECT ts, 1 AS kind_rank, seq, user_id, ip FROM login_attempts
  WHERE result IS DISTINCT FROM 'FAILURE'
  UNION ALL
  SELECT ts, 0 AS kind_rank, seq, user_id, ip FROM known_ip_registrations
), keyed AS (
  SELECT *, coalesce(CAST(user_id AS VARCHAR), 'null') || ':' || coalesce(ip, 'null') AS login_key
  FROM recs
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY login_key ORDER BY ts, kind_rank, seq) AS rn FROM keyed
)
SELECT login_key, user_id, ip,
       CASE WHEN kind_rank = 0 THEN 'registration' ELSE 'alert' END AS source,
       seq AS first_seq, ts AS first_ts
FROM ranked WHERE rn = 1
"""
