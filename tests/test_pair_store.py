"""The pair store through runs, reruns, failures, upserts and compaction."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from login_watch.operators import detect
from login_watch.plans import incremental, scheduled_runs, takeovers, versioned
from login_watch.sources import tables
from tests.conftest import assert_same_rows, sf_dir

CUT = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


@pytest.fixture()
def records(spark):
    root = sf_dir("odd")
    return tables.attempts(spark, root), tables.registrations(spark, root)


def split(records, cut=CUT):
    """The records before and from ``cut`` on."""
    early, late = F.col("ts") < F.lit(cut), F.col("ts") >= F.lit(cut)
    return [df.filter(early) for df in records], [df.filter(late) for df in records]


def test_a_run_after_an_upsert_keeps_its_pairs(spark, scratch, records):
    early, late = split(records)
    incremental.run_incremental_batch(spark, *early, scratch, 0)
    incremental.upsert_store(spark, scratch, *late)
    pairs = incremental.read_store(spark, scratch).collect()
    with pytest.raises(ValueError, match="next free one is 2"):
        incremental.run_incremental_batch(spark, *late, scratch, 1)
    incremental.compact_store(spark, scratch)
    with pytest.raises(ValueError, match="next free one is 2"):
        incremental.run_incremental_batch(spark, *late, scratch, 1)
    assert incremental.run_incremental_batch(spark, *late, scratch, 2).count() == 0
    assert_same_rows(incremental.read_store(spark, scratch).collect(), pairs)


def test_a_rerun_that_fails_leaves_the_batch_readable(spark, scratch, records):
    early, late = split(records)
    incremental.run_incremental_batch(spark, *early, scratch, 0)
    alerts = incremental.run_incremental_batch(spark, *late, scratch, 1).collect()
    pairs = incremental.read_store(spark, scratch).collect()

    # Fails on the last record of the slice, when other tasks may have written their files.
    last = late[0].agg(F.max("seq")).first()[0]
    broken = late[0].withColumn("ip", F.when(F.col("seq") == last, F.raise_error(F.lit("lost")).cast("string")).otherwise(F.col("ip")))
    with pytest.raises(Exception, match="lost"):
        incremental.run_incremental_batch(spark, broken, late[1], scratch, 1)
    assert_same_rows(incremental.read_store(spark, scratch).collect(), pairs)
    assert_same_rows(incremental.run_incremental_batch(spark, *late, scratch, 1).collect(), alerts)
    assert_same_rows(incremental.read_store(spark, scratch).collect(), pairs)


def test_half_written_folders_are_not_read(spark, scratch, records):
    early, late = split(records)
    incremental.run_incremental_batch(spark, *early, scratch, 0)
    pairs = incremental.read_store(spark, scratch)
    want = pairs.collect()
    version = incremental.versioned.current_version(spark, scratch)
    unmarked = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    for folder in (f"version={version + 10**9}/batch_id=0", f"changes_of={version}/batch_id=0/try={10**15}"):
        pairs.limit(3).drop("batch_id").write.options(**unmarked).parquet(f"{scratch}/{folder}")
    assert_same_rows(incremental.read_store(spark, scratch).collect(), want)


def test_runs_give_the_alerts_of_one_backfill(spark, scratch, records):
    store, out = f"{scratch}/pairs", f"{scratch}/alerts"
    alerts = scheduled_runs.detect_in_runs(spark, *records, store, out)
    want = alerts.collect()
    assert len({r["run"] for r in want}) > 3
    assert_same_rows([r[1:] for r in want], detect.detect_unknown_ips(*records).collect())
    stored = incremental.read_store(spark, store).collect()
    known = detect.known_pairs_after_run(*records).select("login_key").collect()
    assert sorted(r["login_key"] for r in stored) == sorted(r["login_key"] for r in known)
    for number in (2, 0):
        scheduled_runs.run_period(spark, *records, store, out, number, scheduled_runs.FIRST_CUTOFF)
    assert_same_rows(spark.read.schema(scheduled_runs.ALERT_SCHEMA).parquet(out).select("batch_id", *alerts.columns[1:]).collect(), want)
    assert_same_rows(incremental.read_store(spark, store).collect(), stored)


def test_revoked_pairs_alert_again(spark, scratch):
    attempts, registrations = (read(spark, sf_dir("sf0.001")) for read in (tables.attempts, tables.registrations))
    incremental.store_pairs_after_run(attempts, registrations, scratch)
    revoked = takeovers.revoke_after_takeover(spark, attempts, registrations, scratch).collect()
    assert revoked and any(r["silent_logins"] for r in revoked)
    keys = {f"{'null' if r['user_id'] is None else r['user_id']}:{r['ip']}" for r in revoked}
    known = {r["login_key"] for r in detect.known_pairs_after_run(attempts, registrations).collect()}
    assert {r["login_key"] for r in incremental.read_store(spark, scratch).collect()} == known - keys
    seqs = [r["seq"] for r in revoked]
    again = incremental.run_incremental_batch(spark, attempts.filter(F.col("seq").isin(seqs)), registrations.limit(0), scratch, 1)
    assert sorted(r["seq"] for r in again.collect()) == sorted(seqs)
