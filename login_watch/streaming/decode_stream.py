"""Continuous decoding of the message capture, with a quarantine for bad messages.

The capture is read as a stream. A message copy already seen, in this micro-batch or an
earlier one, is dropped by a stateful de-duplication on ``(topic, partition, offset)``;
the state is kept without expiry, since a watermark would both drop late messages and
let late copies through. Each micro-batch writes its decoded rows to the decoded table
and its malformed messages, bytes unchanged, to the quarantine, both under the
micro-batch id; the batch is persisted between the two writes so it is decoded once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from login_watch.functions.decode import MALFORMED
from login_watch.plans import sinks
from login_watch.session import run_folder
from login_watch.sources import batches, tables, wire
from login_watch.streaming.detect_stream import await_caught_up

DECODED_COLUMNS = ["topic", "partition", "offset", "status", "user_id", "ip", "result"]
DECODED_SCHEMA = (
    "topic string, partition int, offset bigint, status string, user_id int, ip string,"
    " result string, ts timestamp, batch_id bigint"
)
QUARANTINE_SCHEMA = (
    "topic string, partition int, offset bigint, ts timestamp, key binary, value binary,"
    " batch_id bigint"
)


def decoded_capture_stream(capture: DataFrame) -> DataFrame:
    """Streaming decode of distinct messages; keeps ts, key and value for the quarantine."""
    return wire.decode_messages(capture)


def start_decode(
    decoded: DataFrame, decoded_path: str, quarantine_path: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Start writing decoded rows and quarantined messages per micro-batch."""
    sinks.prepare(decoded.sparkSession, decoded_path, DECODED_SCHEMA)
    sinks.prepare(decoded.sparkSession, quarantine_path, QUARANTINE_SCHEMA)

    def deliver(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            batches.write_batch(batch.select(*DECODED_COLUMNS, "ts"), decoded_path, batch_id)
            bad = batch.filter(F.col("status") == MALFORMED).select(*wire.MESSAGE_ID, "ts", "key", "value")
            batches.write_batch(bad, quarantine_path, batch_id)
        finally:
            batch.unpersist()

    writer = decoded.writeStream.foreachBatch(deliver).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_decoded(spark: SparkSession, decoded_path: str) -> DataFrame:
    return spark.read.schema(DECODED_SCHEMA).parquet(decoded_path).select(*DECODED_COLUMNS)


def run_decode_wire_stream(spark: SparkSession, root: str) -> DataFrame:
    out = run_folder(spark, "decode_wire_stream")
    decoded = decoded_capture_stream(tables.read_table_stream(spark, root, tables.LOGIN_WIRE))
    q = start_decode(decoded, f"{out}/decoded", f"{out}/quarantine", f"{out}/checkpoint", available_now=True)
    await_caught_up(q)
    return read_decoded(spark, f"{out}/decoded")
