"""The latest registration per pair key, maintained from the known-IP feed as a stream.

A streaming aggregation keeps, per key, the maximum of a struct led by (ts, seq): the
last registration wins, a repeated seq changes nothing, and nothing expires. In update
mode each micro-batch emits only the keys it changed; they are written under the
micro-batch id, and the table's current content is the latest row per key over all
batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from login_watch.functions.keys import pair_key
from login_watch.operators import detect
from login_watch.plans import sinks
from login_watch.session import run_folder
from login_watch.sources import batches, tables
from login_watch.streaming.detect_stream import await_caught_up

LATEST_COLUMNS = ["login_key", "seq", "ts", "record_key", "user_id", "ip", "result"]
LATEST_SCHEMA = (
    "login_key string, seq bigint, ts timestamp, record_key int, user_id int, ip string,"
    " result string, batch_id bigint"
)


def latest_registrations_stream(registrations: DataFrame) -> DataFrame:
    """Streaming upsert: the latest registration per key."""
    last = F.max(F.struct("ts", "seq", "record_key", "user_id", "ip", "result")).alias("r")
    return (
        registrations.withColumn("login_key", pair_key())
        .groupBy("login_key")
        .agg(last)
        .select("login_key", "r.seq", "r.ts", "r.record_key", "r.user_id", "r.ip", "r.result")
    )


def start_latest(
    latest: DataFrame, path: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Write the keys changed by each micro-batch under its batch id."""
    sinks.prepare(latest.sparkSession, path, LATEST_SCHEMA)

    def emit(batch: DataFrame, batch_id: int) -> None:
        batches.write_batch(batch, path, batch_id)

    writer = latest.writeStream.outputMode("update").foreachBatch(emit).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_latest(spark: SparkSession, path: str) -> DataFrame:
    """Latest row per key over all emitted batches (first row per key by descending
    ts and seq)."""
    emitted = spark.read.schema(LATEST_SCHEMA).parquet(path).select(*LATEST_COLUMNS)
    return detect.first_row_per_key(emitted, "login_key", [F.col("ts").desc(), F.col("seq").desc()])


def run_known_ips_latest_stream(spark: SparkSession, root: str) -> DataFrame:
    out = run_folder(spark, "known_ips_latest")
    latest = latest_registrations_stream(tables.read_table_stream(spark, root, tables.KNOWN_IP_REGISTRATIONS))
    q = start_latest(latest, f"{out}/latest", f"{out}/checkpoint", available_now=True)
    await_caught_up(q)
    return current_latest(spark, f"{out}/latest")
