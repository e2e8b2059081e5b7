"""Detection rules on small logs built here, run through every form of the detector.

A log is a list of records in arrival order: ``("A", user, ip, result)`` for an attempt
and ``("K", user, ip, result)`` for a registration. Record ``i`` gets ``seq = i`` and a
timestamp ``i`` minutes after a fixed start unless the case gives one.
"""

from __future__ import annotations

import datetime as dt

import pytest

from login_watch.operators import detect
from login_watch.plans import incremental
from login_watch.sources import tables

START = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)
S, F_ = "SUCCESS", "FAILURE"


def build(spark, log, times=None):
    att, reg = [], []
    for i, (kind, user, ip, result) in enumerate(log):
        ts = times[i] if times else START + dt.timedelta(minutes=i)
        if kind == "A":
            att.append((i, ts, 0, user, ip, result))
        else:
            reg.append((i, ts, 0, user, user, ip, result))
    a = spark.createDataFrame(att, tables.SCHEMAS[tables.LOGIN_ATTEMPTS])
    r = spark.createDataFrame(reg, tables.SCHEMAS[tables.KNOWN_IP_REGISTRATIONS])
    return a, r


def alert_seqs(df):
    return sorted(r.seq for r in df.collect())


CASES = {
    # The basic scenarios: a first successful login alerts; the same login again does
    # not; a failed login never alerts.
    "first_success_alerts_once": ([("A", 0, "192.0.2.39", S), ("A", 0, "192.0.2.39", S)], [0]),
    "failure_never_alerts": ([("A", 0, "192.0.2.21", F_)], []),
    "null_result_passes": ([("A", 1, "a", None), ("A", 1, "a", S)], [0]),
    "null_fields_share_a_key": ([("A", None, None, None), ("A", None, None, None)], [0]),
    "null_ip_matches_text_null": ([("A", 1, None, S), ("A", 1, "null", S)], [0]),
    "pairs_are_per_user": ([("A", 1, "a", S), ("A", 2, "a", S), ("A", 1, "b", S)], [0, 1, 2]),
    "no_case_folding": ([("A", 1, "2001:db8::a", S), ("A", 1, "2001:DB8::A", S)], [0, 1]),
    "no_trimming": ([("A", 1, "10.0.0.1", S), ("A", 1, " 10.0.0.1", S)], [0, 1]),
    "failure_does_not_teach": ([("A", 1, "a", F_), ("A", 1, "a", S)], [1]),
    "late_registration_keeps_alert": ([("A", 1, "a", S), ("K", 1, "a", S)], [0]),
    "early_registration_suppresses": ([("K", 1, "a", S), ("A", 1, "a", S)], []),
    "failed_registration_counts": ([("K", 1, "a", F_), ("A", 1, "a", S)], []),
    "negative_user_ids": ([("A", -2, "a", S), ("A", -2, "a", S), ("A", 2, "a", S)], [0, 2]),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_backfill_rules(spark, name):
    log, want = CASES[name]
    a, r = build(spark, log)
    assert alert_seqs(detect.detect_unknown_ips(a, r)) == want


def test_no_expiry(spark):
    log = [("A", 1, "a", S), ("A", 1, "a", S)]
    times = [START, START + dt.timedelta(days=365)]
    a, r = build(spark, log, times)
    assert alert_seqs(detect.detect_unknown_ips(a, r)) == [0]


def test_equal_times_registration_first(spark):
    log = [("A", 1, "a", S), ("K", 1, "a", S)]
    a, r = build(spark, log, [START, START])
    assert alert_seqs(detect.detect_unknown_ips(a, r)) == []


def test_redelivered_copies_count_once(spark):
    log = [("A", 1, "a", S), ("A", 1, "b", S)]
    a, r = build(spark, log)
    twice = a.unionByName(a)
    got = detect.detect_unknown_ips(twice, r).collect()
    assert sorted(x.seq for x in got) == [0, 1]


def test_alert_row_is_the_attempt(spark):
    a, r = build(spark, [("A", 0, "192.0.2.39", S)])
    (row,) = detect.detect_unknown_ips(a, r).collect()
    assert (row.seq, row.user_id, row.ip, row.result) == (0, 0, "192.0.2.39", S)


@pytest.mark.parametrize("name", sorted(CASES))
def test_incremental_in_two_batches_equals_backfill(spark, scratch, name):
    log, want = CASES[name]
    a, r = build(spark, log)
    cut = START + dt.timedelta(minutes=len(log) // 2)
    store = f"{scratch}/pairs"
    first = incremental.run_incremental_batch(
        spark, a.filter(a.ts < cut), r.filter(r.ts < cut), store, batch_id=0
    ).collect()
    second = incremental.run_incremental_batch(
        spark, a.filter(a.ts >= cut), r.filter(r.ts >= cut), store, batch_id=1
    ).collect()
    assert sorted(x.seq for x in first + second) == want
    # A rerun of the same batch adds no alerts and no stored rows.
    stored = incremental.read_store(spark, store).count()
    again = incremental.run_incremental_batch(
        spark, a.filter(a.ts >= cut), r.filter(r.ts >= cut), store, batch_id=1
    ).collect()
    assert sorted(x.seq for x in again) == sorted(x.seq for x in second)
    assert incremental.read_store(spark, store).count() == stored


def test_store_versions_compact_and_upsert(spark, scratch):
    from tests.conftest import sf_dir

    root = sf_dir("sf0.001")
    a, r = tables.attempts(spark, root), tables.registrations(spark, root)
    store = f"{scratch}/store"
    cut = dt.datetime(2026, 2, 15, tzinfo=dt.timezone.utc)
    v0 = incremental.store_pairs_after_run(a.filter(a.ts < cut), r.filter(r.ts < cut), store)
    # A stored copy of every row, as a retried batch leaves behind.
    doubled = incremental.read_store(spark, store)
    v1 = incremental.write_store(doubled.unionByName(doubled), store)
    assert v1 > v0 and incremental.read_store(spark, store).count() == 2 * doubled.count()
    incremental.compact_store(spark, store)
    assert incremental.read_store(spark, store).count() == doubled.count()
    incremental.upsert_store(spark, store, a.filter(a.ts >= cut), r.filter(r.ts >= cut))
    after = incremental.read_store(spark, store)
    everything = detect.known_pairs_after_run(a, r)
    assert after.select("login_key").distinct().count() == after.count() == everything.count()
    assert after.agg({"batch_id": "max"}).first()[0] == 1
    # Rerunning the upsert with the result as the store adds nothing.
    incremental.upsert_store(spark, store, a.filter(a.ts >= cut), r.filter(r.ts >= cut))
    assert incremental.read_store(spark, store).count() == after.count()


def test_backfill_incremental_runs_and_rewrites_share_one_store(spark, scratch):
    from tests.conftest import assert_same_rows, sf_dir

    root = sf_dir("odd")
    a, r = tables.attempts(spark, root), tables.registrations(spark, root)
    store = f"{scratch}/store"
    edges = [dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=d) for d in (20, 40, 60)]

    def part(df, n):
        low = df.ts >= edges[n - 1] if n else df.ts.isNotNull()
        return df.filter(low & (df.ts < edges[n])) if n < len(edges) else df.filter(low)

    alerts = detect.detect_unknown_ips(part(a, 0), part(r, 0)).collect()
    incremental.store_pairs_after_run(part(a, 0), part(r, 0), store)
    alerts += incremental.run_incremental_batch(spark, part(a, 1), part(r, 1), store, 1).collect()
    incremental.compact_store(spark, store)
    found = incremental.detect_unknown_ips_incremental(part(a, 2), part(r, 2), incremental.read_store(spark, store))
    alerts += found.alerts.collect()
    incremental.upsert_store(spark, store, part(a, 2), part(r, 2))
    # An unfinished write: newer rows without the mark of a committed version.
    spark.range(3).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        f"{store}/version=99999999999999"
    )
    alerts += incremental.run_incremental_batch(spark, part(a, 3), part(r, 3), store, 3).collect()
    assert_same_rows(alerts, detect.detect_unknown_ips(a, r).collect())
    stored = incremental.read_store(spark, store)
    assert stored.count() == stored.select("login_key").distinct().count()
    assert stored.count() == detect.known_pairs_after_run(a, r).count()
