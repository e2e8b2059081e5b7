"""Running count of unknown-IP alerts per UTC hour while both feeds stream in.

Each micro-batch of alerts adds its per-hour counts to the counts table, written under
the micro-batch id (a retry rewrites the same partition). The current count of an hour
is the sum over batches, so a late alert still lands in its own hour and no hour is
ever closed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from login_watch.functions.keys import utc_hour_start
from login_watch.plans import sinks
from login_watch.session import run_folder
from login_watch.sources import batches, tables
from login_watch.streaming.detect_stream import await_caught_up, first_records_stream, new_alerts


COUNTS_SCHEMA = "hour_start timestamp, alerts bigint, batch_id bigint"


def hourly_delta(alerts: DataFrame) -> DataFrame:
    return alerts.groupBy(utc_hour_start("ts").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("alerts")
    )


def start_hourly_counts(
    first_records: DataFrame, counts_path: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Start updating the hourly counts table after every micro-batch.

    ``first_records`` is ``detect_stream.first_records_stream`` of the two feeds.
    """
    sinks.prepare(first_records.sparkSession, counts_path, COUNTS_SCHEMA)

    def update(batch: DataFrame, batch_id: int) -> None:
        batches.write_batch(hourly_delta(new_alerts(batch)), counts_path, batch_id)

    writer = (
        first_records.writeStream.outputMode("update")
        .foreachBatch(update)
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def hourly_counts(spark: SparkSession, counts_path: str) -> DataFrame:
    """Current count per hour with at least one alert."""
    return (
        spark.read.schema(COUNTS_SCHEMA).parquet(counts_path)
        .groupBy("hour_start")
        .agg(F.sum("alerts").cast("bigint").alias("alerts"))
        .filter(F.col("alerts") > 0)
    )


def run_alert_counts_hourly_stream(spark: SparkSession, root: str) -> DataFrame:
    out = run_folder(spark, "alert_counts_hourly")
    firsts = first_records_stream(
        tables.read_table_stream(spark, root, tables.LOGIN_ATTEMPTS),
        tables.read_table_stream(spark, root, tables.KNOWN_IP_REGISTRATIONS),
    )
    q = start_hourly_counts(firsts, f"{out}/counts", f"{out}/checkpoint", available_now=True)
    await_caught_up(q)
    return hourly_counts(spark, f"{out}/counts")
