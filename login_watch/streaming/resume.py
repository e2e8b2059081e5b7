"""Hand over from a batch backfill to continuous detection at a cutoff.

Records before the cutoff are processed as a batch: the pairs they teach are stored as a
table. The stream reads that table as registrations, which all arrive in its first
micro-batch, and only those records that are at or after the cutoff. It delivers its
alerts to both outputs. Because arrival order
starts with ``ts``, every record before the cutoff precedes every record after it, so
the backfill's alerts plus the stream's alerts equal a single backfill over everything.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from login_watch.functions.keys import KIND_REGISTRATION
from login_watch.operators import detect
from login_watch.session import run_folder
from login_watch.sources import tables
from login_watch.streaming.detect_stream import (
    await_caught_up,
    first_records_stream_of,
    read_alerts,
    start_detection,
)

DEFAULT_CUTOFF = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def store_backfill_pairs(attempts: DataFrame, registrations: DataFrame, cutoff: dt.datetime, path: str) -> None:
    """Store the pairs known from records before ``cutoff``."""
    before = F.col("ts") < F.lit(cutoff)
    pairs = detect.known_pairs_after_run(attempts.filter(before), registrations.filter(before))
    pairs.write.mode("overwrite").parquet(path)


def start_from_cutoff(
    spark: SparkSession,
    attempts_stream: DataFrame,
    registrations_stream: DataFrame,
    pairs_path: str,
    cutoff: dt.datetime,
    alerts_path: str,
    known_ips_path: str,
    checkpoint: str,
    available_now: bool = False,
):
    """Start detection on records at or after ``cutoff``, with the stored pairs known.

    The checkpoint remembers which files were read, so a restart does not read the pairs again.
    """
    since = F.col("ts") >= F.lit(cutoff)
    pairs = spark.readStream.schema(spark.read.parquet(pairs_path).schema).parquet(pairs_path)
    learned = pairs.select(
        "login_key",
        F.col("first_ts").alias("ts"),
        F.lit(KIND_REGISTRATION).alias("kind_rank"),
        F.col("first_seq").alias("seq"),
        F.lit(None).cast("int").alias("record_key"),
        "user_id",
        "ip",
        F.lit(None).cast("string").alias("result"),
    )
    later = detect.detection_records(attempts_stream.filter(since), registrations_stream.filter(since))
    firsts = first_records_stream_of(later.unionByName(learned))
    return start_detection(firsts, alerts_path, known_ips_path, checkpoint, available_now=available_now)


def run_resume_detection_from_backfill(
    spark: SparkSession, root: str, cutoff: dt.datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Backfill before the cutoff, stream from it, and return the stream's alerts."""
    out = run_folder(spark, "resume_from_backfill")
    store_backfill_pairs(tables.attempts(spark, root), tables.registrations(spark, root), cutoff, f"{out}/pairs")
    q = start_from_cutoff(
        spark,
        tables.read_table_stream(spark, root, tables.LOGIN_ATTEMPTS),
        tables.read_table_stream(spark, root, tables.KNOWN_IP_REGISTRATIONS),
        f"{out}/pairs",
        cutoff,
        f"{out}/alerts",
        f"{out}/known_ips",
        f"{out}/checkpoint",
        available_now=True,
    )
    await_caught_up(q)
    return read_alerts(spark, f"{out}/alerts")
