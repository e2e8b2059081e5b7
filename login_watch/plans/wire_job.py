"""End-to-end detection on raw messages.

Decodes both feeds of a message capture, sets undecodable messages aside with their
position, detects unknown-IP logins and emits the alert records in message form. The
same job body serves a captured folder and, through ``streaming.live_topics``, live
topics.

Arrival order on the wire is ts, then registrations before attempts, then offset, then
partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from login_watch.functions.keys import KIND_ATTEMPT, key_hex, login_json
from login_watch.operators import detect
from login_watch.plans import sinks
from login_watch.sources import batches, tables, wire

WIRE_ORDER = ("ts", "kind_rank", "seq", "partition")


def wire_alerts(decoded: DataFrame) -> DataFrame:
    """Alerts among decoded messages: columns partition, offset, ts, user_id, ip, result.

    Both feeds come from one decoded pass (no union of two scans); the first record per
    pair key is taken in wire arrival order.
    """
    recs = wire.detection_records_from_wire(decoded).drop("record_key")
    firsts = detect.first_record_per_key(recs, order=WIRE_ORDER)
    return firsts.filter(F.col("kind_rank") == KIND_ATTEMPT).select(
        "partition", F.col("seq").alias("offset"), "ts", "user_id", "ip", "result"
    )


def encoded_alerts(alerts: DataFrame) -> DataFrame:
    """Alerts with their message form: ``key_hex`` and the compact JSON ``payload``."""
    return alerts.select(
        "partition", "offset", "ts", "user_id", "ip", "result",
        key_hex("user_id").alias("key_hex"), login_json().alias("payload"),
    )


def detect_unknown_ips_from_wire(capture: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(alert records, rejected messages)`` for a message capture."""
    passed, rejected = wire.split_malformed(capture)
    return encoded_alerts(wire_alerts(passed)), rejected


def run_wire_job(
    capture: DataFrame, alerts_path: str, known_ips_path: str, quarantine_path: str, batch_id: int = 0
) -> None:
    """Quarantine bad messages, then write alert records to both feeds, all under ``batch_id``.

    The decoded messages are kept while the job runs, so each is decoded once.
    """
    decoded = wire.decode_messages(capture).persist()
    try:
        passed, rejected = wire.split_decoded(decoded)
        batches.write_batch(rejected, quarantine_path, batch_id)
        alerts = wire_alerts(passed).withColumnRenamed("offset", "seq")
        sinks.fan_out(alerts, alerts_path, known_ips_path, batch_id)
    finally:
        decoded.unpersist()


def run_detect_unknown_ips_from_wire(spark: SparkSession, root: str) -> DataFrame:
    return detect_unknown_ips_from_wire(tables.wire(spark, root))[0]
