"""Continuous unknown-IP detection with learned pairs in checkpointed state.

Both feeds are read as streams and unioned. The state is a streaming aggregation by
pair key, kept in the state store (RocksDB with changelog checkpointing is
recommended): the minimum of a struct led by the arrival order (ts, registrations
first, seq), which is the key's first record, plus the earliest and latest micro-batch
time at which the key was seen. Spark fixes ``current_timestamp()`` per micro-batch and
replays the same value when it recovers a batch, so a key is new in a micro-batch
exactly when both times equal that batch's time. The aggregation runs in the JVM and
combines map-side before its shuffle, so a hot key costs one row per task, and flags
never expire.

In update mode each micro-batch emits the keys it touched; ``new_alerts`` keeps those
first seen in the batch whose first record is an attempt. Delivery writes the alerts of
every micro-batch to both outputs through ``plans.sinks.fan_out``, keyed by the
micro-batch id, so a retried batch rewrites the same partitions. Stopping the query and
restarting it from its checkpoint at any batch boundary neither repeats nor loses an
alert. Micro-batches follow arrival order: a record in a later micro-batch comes after
the records of earlier ones, and an earlier micro-batch always wins.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from login_watch.functions.keys import KIND_ATTEMPT
from login_watch.operators import detect
from login_watch.plans import sinks
from login_watch.session import run_folder
from login_watch.sources import tables

FIRST_RECORD = ["ts", "kind_rank", "seq", "record_key", "user_id", "ip", "result"]


def first_records_stream(attempts: DataFrame, registrations: DataFrame) -> DataFrame:
    """Streaming first record per pair key, with the micro-batch times the key was seen.

    Columns: login_key, first (struct of FIRST_RECORD), first_seen, last_seen. Run it in
    update mode.
    """
    return first_records_stream_of(detect.detection_records(attempts, registrations))


def first_records_stream_of(records: DataFrame) -> DataFrame:
    """``first_records_stream`` over ready detection records (login_key, ts, kind_rank,
    seq, record_key, user_id, ip, result)."""
    recs = records.withColumn("batch_time", F.current_timestamp())
    return recs.groupBy("login_key").agg(
        F.min(F.struct(*FIRST_RECORD)).alias("first"),
        F.min("batch_time").alias("first_seen"),
        F.max("batch_time").alias("last_seen"),
    )


def new_keys(batch: DataFrame) -> DataFrame:
    """Keys of an emitted micro-batch seen for the first time in it, with their first
    record's columns."""
    return batch.filter(F.col("first_seen") == F.col("last_seen")).select("login_key", "first.*")


def new_alerts(batch: DataFrame) -> DataFrame:
    """Alerts of an emitted micro-batch: new keys whose first record is an attempt."""
    return new_keys(batch).filter(F.col("kind_rank") == KIND_ATTEMPT).select(*detect.ALERT_COLUMNS)


def start_detection(
    stream: DataFrame,
    alerts_path: str,
    known_ips_path: str,
    checkpoint: str,
    available_now: bool = False,
    processing_time: str | None = None,
    query_name: str | None = None,
    fan_out: Callable[[DataFrame, str, str, int], None] = sinks.fan_out,
) -> StreamingQuery:
    """Start delivering alerts to both outputs, one fan-out per micro-batch.

    ``stream`` is a ``first_records_stream``; the alerts of each micro-batch are its new
    attempt keys. ``fan_out(alerts, alerts_path, known_ips_path, batch_id)``
    delivers one micro-batch; it must be idempotent per ``batch_id``, since a failed
    micro-batch is delivered again after a restart.
    """
    spark = stream.sparkSession
    sinks.prepare(spark, alerts_path, sinks.ALERT_FEED_SCHEMA)
    sinks.prepare(spark, known_ips_path, sinks.KNOWN_IP_FEED_SCHEMA)

    def deliver(batch: DataFrame, batch_id: int) -> None:
        fan_out(new_alerts(batch), alerts_path, known_ips_path, batch_id)

    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(deliver)
        .option("checkpointLocation", checkpoint)
    )
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def await_caught_up(query: StreamingQuery, timeout_seconds: float | None = None) -> None:
    """Wait for an available-now query to finish; stop it and fail on timeout or error."""
    done = query.awaitTermination(timeout_seconds) if timeout_seconds else query.awaitTermination()
    if done is False:
        query.stop()
        raise TimeoutError(f"streaming query did not finish within {timeout_seconds} s")
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def read_alerts(spark: SparkSession, alerts_path: str) -> DataFrame:
    """All alerts delivered to an alert sink folder."""
    return sinks.read_sink(spark, alerts_path).select(*detect.ALERT_COLUMNS)


def run_detect_unknown_ips_stream(spark: SparkSession, root: str) -> DataFrame:
    """Catch up on both stored feeds read as streams, then return the delivered alerts."""
    out = run_folder(spark, "detect_stream")
    stream = first_records_stream(
        tables.read_table_stream(spark, root, tables.LOGIN_ATTEMPTS),
        tables.read_table_stream(spark, root, tables.KNOWN_IP_REGISTRATIONS),
    )
    q = start_detection(stream, f"{out}/alerts", f"{out}/known_ips", f"{out}/checkpoint", available_now=True)
    await_caught_up(q)
    return read_alerts(spark, f"{out}/alerts")
