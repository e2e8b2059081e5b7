"""Detection as it is operated: a backfill first, then a run for every period.

Run 0 takes all records before a first cutoff and creates the pair store. Run n takes the n-th
period after it, reads nothing but its own records and the stored pairs, and stores the pairs it
learns. The store is compacted between runs. Since arrival order starts with the record's time, the
alerts of all runs are those of one backfill over everything.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from login_watch.functions.keys import MICROS_PER_DAY
from login_watch.plans import incremental
from login_watch.session import run_folder
from login_watch.sources import batches, tables

FIRST_CUTOFF = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
ALERT_SCHEMA = "seq bigint, ts timestamp, user_id int, ip string, result string, batch_id int"


def periods_with_records(records: list[DataFrame], first_cutoff: dt.datetime, days: int) -> list[int]:
    """Numbers of the periods after the cutoff that hold records, from 1 on."""
    since = (F.unix_micros("ts") - F.unix_micros(F.lit(first_cutoff))) / F.lit(days * MICROS_PER_DAY)
    numbers = [df.filter(F.col("ts") >= F.lit(first_cutoff)).select((F.floor(since) + 1).alias("n")) for df in records]
    return sorted(row["n"] for row in numbers[0].union(numbers[1]).distinct().collect())


def run_period(
    spark: SparkSession,
    attempts: DataFrame,
    registrations: DataFrame,
    store_path: str,
    alerts_path: str,
    number: int,
    first_cutoff: dt.datetime,
    days: int = 7,
) -> None:
    """Process one period: store its new pairs and write its alerts as batch ``number``.

    The period's bounds are filters on ``ts`` that reach the scan. A rerun replaces the alerts and
    stored pairs of this period by the same rows.
    """
    end = first_cutoff + dt.timedelta(days=days * number)
    own = F.col("ts") < F.lit(end)
    if number:
        own &= F.col("ts") >= F.lit(end - dt.timedelta(days=days))
    alerts = incremental.run_incremental_batch(spark, attempts.filter(own), registrations.filter(own), store_path, number)
    batches.write_batch(alerts, alerts_path, number)


def detect_in_runs(
    spark: SparkSession,
    attempts: DataFrame,
    registrations: DataFrame,
    store_path: str,
    alerts_path: str,
    first_cutoff: dt.datetime = FIRST_CUTOFF,
    days: int = 7,
) -> DataFrame:
    """All runs in order, with compaction in between; each alert with the run that raised it."""
    for number in [0, *periods_with_records([attempts, registrations], first_cutoff, days)]:
        if number:
            incremental.compact_store(spark, store_path)
        run_period(spark, attempts, registrations, store_path, alerts_path, number, first_cutoff, days)
    alerts = spark.read.schema(ALERT_SCHEMA).parquet(alerts_path)
    return alerts.select(F.col("batch_id").alias("run"), "seq", "ts", "user_id", "ip", "result")


def run_detect_unknown_ips_in_runs(spark: SparkSession, root: str) -> DataFrame:
    """All stored records in a backfill and weekly runs, with a new pair store."""
    out = run_folder(spark, "scheduled_runs")
    return detect_in_runs(
        spark, tables.attempts(spark, root), tables.registrations(spark, root), f"{out}/pairs", f"{out}/alerts"
    )


# DuckDB SQL: the alerts of one backfill, each with the run whose period holds it.
DETECT_UNKNOWN_IPS_IN_RUNS_SQL = """
WITH recs AS (
  SELECT ts, 1 AS kind_rank, seq, user_id, ip, result FROM login_attempts
  WHERE result IS DISTINCT FROM 'FAILURE'
  UNION ALL
  SELECT ts, 0 AS kind_rank, seq, user_id, ip, result FROM known_ip_registrations
), firsts AS (
  SELECT * FROM recs
  QUALIFY row_number() OVER (PARTITION BY coalesce(CAST(user_id AS VARCHAR), 'null') || ':' || coalesce(ip, 'null')
                             ORDER BY ts, kind_rank, seq) = 1
)
SELECT CAST(greatest(floor((epoch_us(ts) - epoch_us(TIMESTAMPTZ '2026-03-02 00:00:00+00')) / (7 * 86400e6)) + 1, 0) AS INTEGER) AS run,
       seq, ts, user_id, ip, result
FROM firsts WHERE kind_rank = 1
"""
