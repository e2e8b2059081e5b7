"""What it would save, and cost, to forget known pairs that are no longer used."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from login_watch.functions.keys import KIND_ATTEMPT, MICROS_PER_DAY
from login_watch.operators import detect
from login_watch.sources import tables

IDLE_DAYS = (7, 30, 60)


def pair_expiry_tradeoff(attempts: DataFrame, registrations: DataFrame, idle_days: tuple[int, ...] = IDLE_DAYS) -> DataFrame:
    """Per idle limit: alerts, alerts more than without a limit, and pairs still known at the end.

    A pair is forgotten when more than ``idle_days`` days pass without a record of it, and alerts again
    on the next login. ``live_pairs`` are those with a record at most the limit older than the last
    record of all.

    Limits are whole days, so only the first record of a key in a day can follow a gap that counts.
    Records are therefore reduced to one row per key and day before the window over a key's days, and all
    limits come from one pass. Without records every figure is 0.
    """
    records = detect.detection_records(attempts, registrations)
    days = records.groupBy("login_key", F.floor(F.unix_micros("ts") / F.lit(MICROS_PER_DAY)).alias("day")).agg(
        F.min(F.struct("ts", "kind_rank")).alias("first"), F.max("ts").alias("last")
    )
    key_days = Window.partitionBy("login_key").orderBy("day")
    gaps = days.select(
        (F.col("first.kind_rank") == KIND_ATTEMPT).alias("is_attempt"),
        (F.unix_micros("first.ts") - F.unix_micros(F.lag("last").over(key_days))).alias("gap"),
        F.lead("day").over(key_days).isNull().alias("is_last"),
        "last",
    )
    greatest = F.unix_micros(records.select(F.max("ts")).scalar())
    figures = []
    for limit in idle_days:
        micros = F.lit(limit * MICROS_PER_DAY)
        again = F.count(F.when(F.col("is_attempt") & (F.col("gap") > micros), True))
        live = F.count(F.when(F.col("is_last") & (greatest - F.unix_micros("last") <= micros), True))
        figures.append(F.struct(F.lit(limit).alias("idle_days"), again.alias("extra_alerts"), live.alias("live_pairs")))
    totals = gaps.agg(F.count(F.when(F.col("is_attempt") & F.col("gap").isNull(), True)).alias("first_alerts"), F.array(*figures).alias("figures"))
    return totals.select("first_alerts", F.inline("figures")).select(
        "idle_days", (F.col("first_alerts") + F.col("extra_alerts")).alias("alerts"), "extra_alerts", "live_pairs"
    )


def run_pair_expiry_tradeoff(spark: SparkSession, root: str) -> DataFrame:
    return pair_expiry_tradeoff(tables.attempts(spark, root), tables.registrations(spark, root))


# DuckDB SQL of the trade-off for limits of 7, 30 and 60 days.
PAIR_EXPIRY_TRADEOFF_SQL = """
WITH recs AS (
  SELECT DISTINCT ts, 1 AS kind_rank, seq, user_id, ip FROM login_attempts
  WHERE result IS DISTINCT FROM 'FAILURE'
  UNION ALL
  SELECT DISTINCT ts, 0 AS kind_rank, seq, user_id, ip FROM known_ip_registrations
), keyed AS (
  SELECT *, coalesce(CAST(user_id AS VARCHAR), 'null') || ':' || coalesce(ip, 'null') AS login_key FROM recs
), gaps AS (
  SELECT *, lag(ts) OVER w AS prev_ts, lead(ts) OVER w IS NULL AS is_last, max(ts) OVER () AS greatest
  FROM keyed WINDOW w AS (PARTITION BY login_key ORDER BY ts, kind_rank, seq)
)
SELECT idle_days,
       count(*) FILTER (WHERE kind_rank = 1 AND (prev_ts IS NULL OR ts - prev_ts > to_days(idle_days))) AS alerts,
       count(*) FILTER (WHERE kind_rank = 1 AND ts - prev_ts > to_days(idle_days)) AS extra_alerts,
       count(*) FILTER (WHERE is_last AND greatest - ts <= to_days(idle_days)) AS live_pairs
FROM (SELECT unnest([7, 30, 60]) AS idle_days) LEFT JOIN gaps ON true
GROUP BY idle_days
"""
