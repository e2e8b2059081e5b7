"""Detection between message topics: both feeds in, alerts and write-backs out.

The job reads the attempt and known-IP topics, decodes them (bad messages never stop
the query), detects unknown-IP logins with checkpointed pair state and writes every
alert twice: to the alert topic and, keyed by user id, back to the known-IP topic. On a
broker the source and sink are Spark's Kafka connector, which must be on the classpath;
the same job body runs on a folder holding a message capture, with folder "topics" as
the sink, which is how it is exercised without a broker.

Kafka delivery is at-least-once: a retried micro-batch may publish its messages again.
Folder sinks are overwritten per micro-batch id and stay exact.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from login_watch.functions.keys import key_bytes, login_json
from login_watch.plans import sinks
from login_watch.session import run_folder
from login_watch.sources import batches, tables, wire
from login_watch.streaming.detect_stream import await_caught_up, first_records_stream_of, new_alerts

ALERTS_TOPIC = "auth.login.unknown_ip"


def read_topics(
    spark: SparkSession,
    bootstrap_servers: str,
    attempts_topic: str = wire.ATTEMPTS_TOPIC,
    known_ips_topic: str = wire.KNOWN_IPS_TOPIC,
    starting_offsets: str = "earliest",
) -> DataFrame:
    """Both feeds from a broker, in the capture layout."""
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", f"{attempts_topic},{known_ips_topic}")
        .option("startingOffsets", starting_offsets)
        .load()
    )
    return wire.from_kafka_layout(raw)


def first_records_from_capture(capture: DataFrame) -> DataFrame:
    """Streaming first record per pair key from raw messages of both feeds (update
    mode); ``seq`` is the message offset.

    Copies of a message need no removal, since they do not change the first record of a key.
    """
    passed, _ = wire.split_decoded(wire.with_key_check(wire.decoded_rows(capture)))
    recs = wire.detection_records_from_wire(passed).drop("partition")
    return first_records_stream_of(recs)


def messages(alerts: DataFrame) -> DataFrame:
    """Alerts as messages: 4-byte user key, JSON value."""
    return alerts.select(
        key_bytes("user_id").alias("key"), F.encode(login_json(), "UTF-8").alias("value")
    )


def kafka_writer(bootstrap_servers: str) -> Callable[[DataFrame, str, int], None]:
    def write(msgs: DataFrame, topic: str, batch_id: int) -> None:
        (
            msgs.write.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("topic", topic)
            .save()
        )

    return write


def folder_writer(root: str) -> Callable[[DataFrame, str, int], None]:
    def write(msgs: DataFrame, topic: str, batch_id: int) -> None:
        batches.write_batch(msgs, f"{root.rstrip('/')}/{topic}", batch_id)

    return write


def start_topic_delivery(
    first_records: DataFrame,
    write: Callable[[DataFrame, str, int], None],
    checkpoint: str,
    alerts_topic: str = ALERTS_TOPIC,
    known_ips_topic: str = wire.KNOWN_IPS_TOPIC,
    available_now: bool = False,
) -> StreamingQuery:
    """Publish the alerts of each micro-batch to the alert topic and the known-IP topic.

    ``first_records`` is the output of ``first_records_from_capture``.
    """

    def deliver(batch: DataFrame, batch_id: int) -> None:
        msgs = messages(new_alerts(batch)).persist()
        try:
            write(msgs, alerts_topic, batch_id)
            write(msgs, known_ips_topic, batch_id)
        finally:
            msgs.unpersist()

    writer = (
        first_records.writeStream.outputMode("update")
        .foreachBatch(deliver)
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_live_detection(
    spark: SparkSession, bootstrap_servers: str, checkpoint: str, starting_offsets: str = "earliest"
) -> StreamingQuery:
    """The broker-to-broker job."""
    firsts = first_records_from_capture(
        read_topics(spark, bootstrap_servers, starting_offsets=starting_offsets)
    )
    return start_topic_delivery(firsts, kafka_writer(bootstrap_servers), checkpoint)


def run_detect_unknown_ips_live_topics(spark: SparkSession, root: str) -> DataFrame:
    """The job over a stored capture with folder topics; returns the alert topic."""
    out = run_folder(spark, "live_topics")
    sinks.prepare(spark, f"{out}/topics/{ALERTS_TOPIC}", "key binary, value binary, batch_id bigint")
    firsts = first_records_from_capture(tables.read_table_stream(spark, root, tables.LOGIN_WIRE))
    q = start_topic_delivery(firsts, folder_writer(f"{out}/topics"), f"{out}/checkpoint", available_now=True)
    await_caught_up(q)
    sent = spark.read.schema("key binary, value binary").parquet(f"{out}/topics/{ALERTS_TOPIC}")
    return sent.select(
        F.upper(F.hex("key")).alias("key_hex"), F.col("value").cast("string").alias("value")
    )
