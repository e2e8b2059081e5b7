"""Streaming jobs: results equal the batch results across micro-batches and restarts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from login_watch.operators import detect, lookup
from login_watch.plans import sinks
from login_watch.sources import tables
from login_watch.streaming import detect_stream, hourly_counts, latest_stream, live_topics, resume
from tests.conftest import assert_same_rows, sf_dir


def slice_into_files(df, folder: str, edges: list[dt.datetime], order: str = "ts") -> None:
    """Write ``df`` as one file per time slice, named so files sort in time order."""
    bounds = [None, *edges, None]
    for i in range(len(bounds) - 1):
        lo, hi = bounds[i], bounds[i + 1]
        part = df
        if lo is not None:
            part = part.filter(F.col(order) >= F.lit(lo))
        if hi is not None:
            part = part.filter(F.col(order) < F.lit(hi))
        part.coalesce(1).write.parquet(f"{folder}/slice-{i:03d}")


def stream_of(spark, folder: str, name: str):
    return (
        spark.readStream.schema(tables.SCHEMAS[name])
        .option("maxFilesPerTrigger", "1")
        .option("recursiveFileLookup", "true")
        .parquet(folder)
    )


EDGES = [dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc), dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)]


def test_stream_with_restart_equals_backfill(spark, scratch):
    root = sf_dir("odd")
    a, r = tables.attempts(spark, root), tables.registrations(spark, root)
    src = f"{scratch}/src"
    out, ck = f"{scratch}/out", f"{scratch}/ck"

    def run_once():
        firsts = detect_stream.first_records_stream(
            stream_of(spark, f"{src}/a", tables.LOGIN_ATTEMPTS),
            stream_of(spark, f"{src}/r", tables.KNOWN_IP_REGISTRATIONS),
        )
        q = detect_stream.start_detection(firsts, f"{out}/alerts", f"{out}/known", ck, available_now=True)
        detect_stream.await_caught_up(q, 600)

    # The first two months arrive, the query stops; the rest arrives after the restart.
    early = F.col("ts") < F.lit(EDGES[1])
    slice_into_files(a.filter(early), f"{src}/a", EDGES[:1])
    slice_into_files(r.filter(early), f"{src}/r", EDGES[:1])
    run_once()
    a.filter(~early).coalesce(1).write.parquet(f"{src}/a/slice-900")
    r.filter(~early).coalesce(1).write.parquet(f"{src}/r/slice-900")
    run_once()
    # A restart with nothing new repeats nothing.
    run_once()
    got = detect_stream.read_alerts(spark, f"{out}/alerts").collect()
    want = detect.detect_unknown_ips(a, r).collect()
    assert_same_rows(got, want)
    # Both sinks hold the same alerts.
    back = spark.read.parquet(f"{out}/known").select("seq", "ts", "user_id", "ip", "result").collect()
    assert_same_rows(back, want)


def test_resume_from_backfill_completes_the_backfill(spark, scratch):
    root = sf_dir("sf0.001")
    a, r = tables.attempts(spark, root), tables.registrations(spark, root)
    cutoff = resume.DEFAULT_CUTOFF
    resume.store_backfill_pairs(a, r, cutoff, f"{scratch}/pairs")
    q = resume.start_from_cutoff(
        spark,
        tables.read_table_stream(spark, root, tables.LOGIN_ATTEMPTS),
        tables.read_table_stream(spark, root, tables.KNOWN_IP_REGISTRATIONS),
        f"{scratch}/pairs",
        cutoff,
        f"{scratch}/alerts",
        f"{scratch}/known",
        f"{scratch}/ck",
        available_now=True,
    )
    detect_stream.await_caught_up(q, 600)
    streamed = detect_stream.read_alerts(spark, f"{scratch}/alerts")
    before = F.col("ts") < F.lit(cutoff)
    backfilled = detect.detect_unknown_ips(a.filter(before), r.filter(before))
    everything = detect.detect_unknown_ips(a, r)
    assert_same_rows(streamed.unionByName(backfilled).collect(), everything.collect())


def test_hourly_counts_stream(spark, scratch):
    root = sf_dir("sf0.001")
    a, r = tables.attempts(spark, root), tables.registrations(spark, root)
    slice_into_files(a, f"{scratch}/a", EDGES)
    slice_into_files(r, f"{scratch}/r", EDGES)
    alerts = detect_stream.first_records_stream(
        stream_of(spark, f"{scratch}/a", tables.LOGIN_ATTEMPTS),
        stream_of(spark, f"{scratch}/r", tables.KNOWN_IP_REGISTRATIONS),
    )
    q = hourly_counts.start_hourly_counts(alerts, f"{scratch}/counts", f"{scratch}/ck", available_now=True)
    detect_stream.await_caught_up(q, 600)
    got = hourly_counts.hourly_counts(spark, f"{scratch}/counts").collect()
    want = hourly_counts.hourly_delta(detect.detect_unknown_ips(a, r)).collect()
    assert_same_rows(got, want)


def test_latest_stream_equals_batch(spark, scratch):
    root = sf_dir("odd")
    r = tables.registrations(spark, root)
    slice_into_files(r, f"{scratch}/r", EDGES)
    latest = latest_stream.latest_registrations_stream(
        stream_of(spark, f"{scratch}/r", tables.KNOWN_IP_REGISTRATIONS)
    )
    q = latest_stream.start_latest(latest, f"{scratch}/latest", f"{scratch}/ck", available_now=True)
    detect_stream.await_caught_up(q, 600)
    got = latest_stream.current_latest(spark, f"{scratch}/latest").collect()
    assert_same_rows(got, lookup.known_ips_latest(r).collect())


def test_fan_out_retry_leaves_sinks_equal(spark, scratch):
    root = sf_dir("sf0.001")
    alerts = detect.run_detect_unknown_ips(spark, root)
    a_path, k_path = f"{scratch}/alerts", f"{scratch}/known"
    # A first attempt that fails after writing the alert feed only.
    sinks.write_alert_feed(alerts, a_path, 7)
    # The retry rewrites both partitions of batch 7.
    sinks.fan_out(alerts, a_path, k_path, 7)
    sinks.fan_out(alerts, a_path, k_path, 7)
    got_a = sinks.read_sink(spark, a_path).drop("batch_id").collect()
    got_k = sinks.read_sink(spark, k_path).drop("batch_id").collect()
    want = alerts.collect()
    assert_same_rows(got_a, want)
    assert_same_rows(got_k, want)
    keys = spark.read.parquet(k_path).select(F.hex("key").alias("k"), "user_id").collect()
    assert all((x.user_id is None) == (x.k is None) for x in keys)


def test_micro_batch_failing_between_sinks_is_completed_on_restart(spark, scratch):
    root = sf_dir("sf0.001")
    a, r = tables.attempts(spark, root), tables.registrations(spark, root)
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    failures = {"left": 1}

    def flaky_fan_out(alerts, alerts_path, known_path, batch_id):
        sinks.write_alert_feed(alerts, alerts_path, batch_id)
        if failures["left"]:
            failures["left"] -= 1
            # A made-up failure after the first of the two writes.
            raise RuntimeError("made-up failure between the two sink writes")
        sinks.fan_out(alerts, alerts_path, known_path, batch_id)

    def run_once():
        firsts = detect_stream.first_records_stream(
            tables.read_table_stream(spark, root, tables.LOGIN_ATTEMPTS),
            tables.read_table_stream(spark, root, tables.KNOWN_IP_REGISTRATIONS),
        )
        q = detect_stream.start_detection(
            firsts, f"{out}/alerts", f"{out}/known", ck, available_now=True, fan_out=flaky_fan_out
        )
        detect_stream.await_caught_up(q, 600)

    with pytest.raises(StreamingQueryException):
        run_once()
    run_once()
    want = detect.detect_unknown_ips(a, r).collect()
    assert_same_rows(detect_stream.read_alerts(spark, f"{out}/alerts").collect(), want)
    known = spark.read.parquet(f"{out}/known").select("seq", "ts", "user_id", "ip", "result")
    assert_same_rows(known.collect(), want)


def test_stream_without_alerts_leaves_empty_readable_sinks(spark, scratch):
    ts = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)
    spark.createDataFrame(
        [(1, ts, 0, 5, "10.0.0.1", "FAILURE")], tables.SCHEMAS[tables.LOGIN_ATTEMPTS]
    ).write.parquet(f"{scratch}/a/slice-000")
    spark.createDataFrame(
        [(1, ts, 0, 5, 5, "10.0.0.2", "SUCCESS")], tables.SCHEMAS[tables.KNOWN_IP_REGISTRATIONS]
    ).write.parquet(f"{scratch}/r/slice-000")
    firsts = detect_stream.first_records_stream(
        stream_of(spark, f"{scratch}/a", tables.LOGIN_ATTEMPTS),
        stream_of(spark, f"{scratch}/r", tables.KNOWN_IP_REGISTRATIONS),
    )
    q = detect_stream.start_detection(
        firsts, f"{scratch}/alerts", f"{scratch}/known", f"{scratch}/ck", available_now=True
    )
    detect_stream.await_caught_up(q, 600)
    assert detect_stream.read_alerts(spark, f"{scratch}/alerts").count() == 0
    assert sinks.read_sink(spark, f"{scratch}/known").count() == 0


def test_live_topics_send_the_alerts_of_the_wire_job(spark):
    from login_watch.plans import wire_job

    root = sf_dir("odd")
    sent = live_topics.run_detect_unknown_ips_live_topics(spark, root).collect()
    want = wire_job.run_detect_unknown_ips_from_wire(spark, root).select("key_hex", F.col("payload").alias("value"))
    assert_same_rows(sent, want.collect())
