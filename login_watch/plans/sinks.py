"""The two outputs of detection: the alert feed and the write-back to the known-IP feed.

Both outputs receive the same alerts, keyed by user id. Written as files, each output is
a table with one folder per ``batch_id``; a batch replaces only its own folder (see
``sources.batches``), so retrying a batch replaces what an earlier attempt of it wrote,
also when the retry finds no alerts. Alerts are computed once per batch: the fan-out writes
the alert feed first and then derives the write-back from the rows just written, so the
two sinks can never hold different alerts, and a failure between the writes is mended
by retrying the batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from login_watch.functions.keys import key_bytes, key_hex, login_json
from login_watch.operators import detect
from login_watch.sources import batches, tables

ALERTS_TOPIC = "auth.login.unknown_ip"

# Layout of both sink tables (the alert feed and the known-IP write-back).
ALERT_FEED_SCHEMA = (
    "seq bigint, ts timestamp, user_id int, ip string, result string, key binary, value binary,"
    " batch_id bigint"
)
KNOWN_IP_FEED_SCHEMA = (
    "seq bigint, ts timestamp, record_key int, user_id int, ip string, result string,"
    " key binary, value binary, batch_id bigint"
)


def prepare(spark: SparkSession, path: str, schema: str) -> None:
    """Create an output table folder (no rows) so it can be read before any batch
    writes to it; an existing table is left as it is."""
    spark.createDataFrame([], schema).write.mode("append").partitionBy("batch_id").parquet(path)


def alert_messages(alerts: DataFrame) -> DataFrame:
    """Alert-feed messages: ``seq``, the 4-byte user key as hex and the JSON value.

    Fields beyond user_id, ip and result never reach the message.
    """
    return alerts.select("seq", key_hex("user_id").alias("key_hex"), login_json().alias("value"))


def known_ip_writeback(alerts: DataFrame) -> DataFrame:
    """Alerts as known-IP registrations: keyed by user id, the attempt unchanged."""
    return alerts.select(
        "seq", "ts", F.col("user_id").alias("record_key"), "user_id", "ip", "result"
    )


def known_ip_feed_after(registrations: DataFrame, alerts: DataFrame) -> DataFrame:
    """The known-IP feed once the alerts are written back: outside registrations (each
    seq once) plus one row per alert. Seq values of the two kinds may coincide, so
    ``kind`` is part of a row's identity."""
    regs = registrations.select(
        F.lit("registration").alias("kind"), "seq", "record_key", "user_id", "ip", "result"
    ).distinct()
    back = known_ip_writeback(alerts).select(
        F.lit("alert").alias("kind"), "seq", "record_key", "user_id", "ip", "result"
    )
    return regs.unionByName(back)


def write_alert_feed(alerts: DataFrame, path: str, batch_id: int) -> None:
    """Write alert messages (key and value bytes, plus the alert's columns) for a batch.

    Alerts from a message capture also keep their ``partition``, without which ``seq``, there
    an offset, does not name a message.
    """
    msgs = alerts.select(
        "seq", "ts", "user_id", "ip", "result", *[c for c in alerts.columns if c == "partition"],
        key_bytes("user_id").alias("key"),
        F.encode(login_json(), "UTF-8").alias("value"),
    )
    batches.write_batch(msgs, path, batch_id)


def write_known_ip_feed(alerts: DataFrame, path: str, batch_id: int) -> None:
    """Write the alerts back to the known-IP feed for a batch, keyed by user id."""
    back = known_ip_writeback(alerts).select(
        "seq", "ts", "record_key", "user_id", "ip", "result",
        key_bytes("user_id").alias("key"),
        F.encode(login_json(), "UTF-8").alias("value"),
    )
    batches.write_batch(back, path, batch_id)


def fan_out(alerts: DataFrame, alerts_path: str, known_ips_path: str, batch_id: int) -> None:
    """Deliver one computation of alerts to both sinks.

    The alert feed is written first; the write-back then reads the rows just written, so
    the alerts are never recomputed and both sinks hold the same rows. Rerunning the
    same ``batch_id`` rewrites both folders, which completes a batch whose first
    attempt failed between the two writes.
    """
    spark = alerts.sparkSession
    write_alert_feed(alerts, alerts_path, batch_id)
    written = spark.read.schema(alerts.select(*detect.ALERT_COLUMNS).schema).parquet(
        batches.batch_folder(alerts_path, batch_id)
    )
    write_known_ip_feed(written, known_ips_path, batch_id)


def read_sink(spark: SparkSession, path: str) -> DataFrame:
    """The alert rows held by a sink folder (either sink), all batches."""
    return spark.read.schema(ALERT_FEED_SCHEMA).parquet(path).select(
        "batch_id", "seq", "ts", "user_id", "ip", "result"
    )


def fan_out_rows(alerts_sink: DataFrame, known_ips_sink: DataFrame) -> DataFrame:
    """Contents of both sinks side by side: ``sink``, seq, user_id, ip, result."""
    cols = ["seq", "user_id", "ip", "result"]
    return alerts_sink.select(F.lit("alerts").alias("sink"), *cols).unionByName(
        known_ips_sink.select(F.lit("known_ips").alias("sink"), *cols)
    )


def run_sink_unknown_ip_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Alert-feed messages of a backfill over the stored tables."""
    alerts = detect.run_detect_unknown_ips(spark, root)
    return alert_messages(alerts)


def run_sink_known_ips(spark: SparkSession, root: str) -> DataFrame:
    """The known-IP feed after a backfill writes its alerts back."""
    regs = tables.registrations(spark, root)
    alerts = detect.detect_unknown_ips(tables.attempts(spark, root), regs)
    return known_ip_feed_after(regs, alerts)


# DuckDB SQL of the sink contents; the alerts come from detect.DETECT_UNKNOWN_IPS_SQL.
SINK_UNKNOWN_IP_ALERTS_SQL = (
    "WITH alerts AS (" + detect.DETECT_UNKNOWN_IPS_SQL + """)
SELECT DISTINCT seq,
       CASE WHEN user_id IS NOT NULL
            THEN printf('%08X', CAST(user_id AS BIGINT) & 4294967295) END AS key_hex,
       '{' || concat_ws(',',
                        '"user_id":' || CAST(user_id AS VARCHAR),
                        '"ip":' || CAST(to_json(ip) AS VARCHAR),
                        '"result":' || CAST(to_json(result) AS VARCHAR)) || '}' AS value
FROM alerts
"""
)

SINK_KNOWN_IPS_SQL = (
    "WITH alerts AS (" + detect.DETECT_UNKNOWN_IPS_SQL + """)
SELECT DISTINCT 'registration' AS kind, seq, record_key, user_id, ip, result FROM known_ip_registrations
UNION ALL
SELECT 'alert' AS kind, seq, user_id AS record_key, user_id, ip, result FROM alerts
"""
)

FAN_OUT_ALERTS_SQL = (
    "WITH alerts AS (" + detect.DETECT_UNKNOWN_IPS_SQL + """)
SELECT 'alerts' AS sink, seq, user_id, ip, result FROM alerts
UNION ALL
SELECT 'known_ips' AS sink, seq, user_id, ip, result FROM alerts
"""
)
