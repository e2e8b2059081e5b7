"""Detection against a sequential model, and the approximate reports against exact counts."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from login_watch.operators import detect, reports
from login_watch.sources import tables
from tests.conftest import duck, sf_dir

START = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)

record = st.tuples(
    st.sampled_from(["A", "A", "A", "K"]),
    st.sampled_from([None, 0, 1, 2]),
    st.sampled_from([None, "null", "a", "A", " a"]),
    st.sampled_from([None, "SUCCESS", "FAILURE", "failure"]),
    st.integers(0, 5),
)


def naive_utc(ts):
    """Collected timestamps come back as naive UTC datetimes (session time zone UTC)."""
    return None if ts is None else ts.astimezone(dt.timezone.utc).replace(tzinfo=None)


def sequential_model(log):
    """The streaming rule replayed record by record: a set of known keys."""
    order = sorted(range(len(log)), key=lambda i: (log[i][4], 0 if log[i][0] == "K" else 1, i))
    known, alerts = set(), []
    for i in order:
        kind, user, ip, result, _ = log[i]
        key = f"{'null' if user is None else user}:{'null' if ip is None else ip}"
        if kind == "K":
            known.add(key)
        elif result != "FAILURE" and key not in known:
            known.add(key)
            alerts.append(i)
    return sorted(alerts)


def frames(spark, log):
    att, reg = [], []
    for i, (kind, user, ip, result, minute) in enumerate(log):
        ts = START + dt.timedelta(minutes=minute)
        if kind == "A":
            att.append((i, ts, 0, user, ip, result))
        else:
            reg.append((i, ts, 0, user, user, ip, result))
    return (
        spark.createDataFrame(att, tables.SCHEMAS[tables.LOGIN_ATTEMPTS]),
        spark.createDataFrame(reg, tables.SCHEMAS[tables.KNOWN_IP_REGISTRATIONS]),
    )


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(record, min_size=1, max_size=30))
def test_backfill_equals_sequential_model(spark, log):
    a, r = frames(spark, log)
    got = sorted(x.seq for x in detect.detect_unknown_ips(a, r).collect())
    assert got == sequential_model(log)
    # Without lag the write-back model raises exactly the same alerts.
    lagged = reports.detect_unknown_ips_with_writeback_lag(a, r, lag_seconds=0.0).collect()
    assert sorted(x.seq for x in lagged) == got
    assert not any(x.extra for x in lagged)


def test_writeback_lag_adds_quick_repeats(spark):
    log = [("A", 1, "a", "SUCCESS", 0), ("A", 1, "a", "SUCCESS", 0), ("A", 1, "a", "SUCCESS", 3)]
    a, r = frames(spark, log)
    lagged = reports.detect_unknown_ips_with_writeback_lag(a, r, lag_seconds=60.0).collect()
    assert sorted((x.seq, x.extra) for x in lagged) == [(0, False), (1, True)]


def test_approximate_reports_within_bounds(spark):
    root = sf_dir("sf0.01")
    a, r = tables.attempts(spark, root), tables.registrations(spark, root)
    con = duck(root)
    exact_pairs = con.execute(
        """SELECT count(DISTINCT coalesce(CAST(user_id AS VARCHAR), 'null') || ':' || coalesce(ip, 'null'))
           FROM (SELECT user_id, ip FROM login_attempts WHERE result IS DISTINCT FROM 'FAILURE'
                 UNION ALL SELECT user_id, ip FROM known_ip_registrations)"""
    ).fetchall()[0][0]
    est = reports.approx_distinct_known_pairs(a, r).collect()[0].est_pairs
    assert abs(est - exact_pairs) <= 0.02 * exact_pairs

    exact_ips = dict(
        con.execute(
            """SELECT user_id, count(DISTINCT ip) FROM login_attempts
               WHERE result IS DISTINCT FROM 'FAILURE' AND user_id IS NOT NULL AND ip IS NOT NULL
               GROUP BY user_id"""
        ).fetchall()
    )
    est_ips = {x.user_id: x.est_ips for x in reports.approx_distinct_ips_per_user(a).collect()}
    assert set(est_ips) == set(exact_ips)
    assert all(abs(est_ips[u] - n) <= 0.05 * n for u, n in exact_ips.items())

    counts = con.execute(
        """WITH e AS (SELECT DISTINCT seq, ip FROM login_attempts WHERE result IS DISTINCT FROM 'FAILURE')
           SELECT ip, count(*) AS n, (SELECT count(*) FROM e) AS total FROM e WHERE ip IS NOT NULL GROUP BY ip"""
    ).fetchall()
    heavy = {x.ip: x.est_attempts for x in reports.approx_heavy_ips(a).collect()}
    for ip, n, total in counts:
        if n >= 0.01 * total:
            assert ip in heavy and abs(heavy[ip] - n) <= 0.1 * n
        if n < 0.009 * total:
            assert ip not in heavy


def test_replay_by_offset_marks_differences(spark):
    root = sf_dir("sf0.001")
    a, r = tables.attempts(spark, root), tables.registrations(spark, root)
    replay = reports.replay_alerts_by_offset(a, r)
    rows = replay.collect()
    by_ts = {x.seq for x in detect.detect_unknown_ips(a, r).collect()}
    assert {x.seq for x in rows if x.alert_by_ts} <= by_ts
    assert all(x.processed_ts >= x.ts for x in rows)
    # One alert per pair key in offset order as well.
    keys = replay.select(F.format_string("%d:%s", "user_id", "ip").alias("k"))
    assert keys.distinct().count() == len(rows)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(record, min_size=1, max_size=25), st.lists(st.integers(0, 5), max_size=3))
def test_incremental_batches_equal_backfill(spark, log, cuts):
    import tempfile

    from login_watch.plans import incremental

    a, r = frames(spark, log)
    store = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/pairs"
    edges = [START + dt.timedelta(minutes=c) for c in sorted(set(cuts))]
    bounds = [None, *edges, None]
    got = []
    for b in range(len(bounds) - 1):
        lo, hi = bounds[b], bounds[b + 1]
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("ts") >= F.lit(lo))
        if hi is not None:
            cond = cond & (F.col("ts") < F.lit(hi))
        out = incremental.run_incremental_batch(spark, a.filter(cond), r.filter(cond), store, b)
        got += [x.seq for x in out.collect()]
    assert sorted(got) == sequential_model(log)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(record, min_size=1, max_size=30))
def test_asof_lookup_across_small_buckets_equals_brute_force(spark, log):
    from login_watch.operators import lookup

    a, r = frames(spark, log)
    # One-minute buckets: records spread over minutes, so most carries cross buckets.
    got = {x.seq: (x.known_seq, x.known_ts) for x in lookup.lookup_known_ip_asof(a, r, 60_000_000).collect()}

    def key(user, ip):
        return f"{'null' if user is None else user}:{'null' if ip is None else ip}"

    regs = [(START + dt.timedelta(minutes=m), i, key(u, ip)) for i, (k, u, ip, _, m) in enumerate(log) if k == "K"]
    want = {}
    for i, (kind, user, ip, result, minute) in enumerate(log):
        if kind != "A" or result == "FAILURE":
            continue
        ts = START + dt.timedelta(minutes=minute)
        hits = [(rt, rs) for rt, rs, rk in regs if rk == key(user, ip) and rt <= ts]
        best = max(hits) if hits else (None, None)
        want[i] = (best[1], naive_utc(best[0]))
    assert got == want


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 50)), min_size=1, max_size=40))
def test_running_max_across_small_buckets_equals_brute_force(spark, rows):
    data = [(p, seq, START + dt.timedelta(minutes=m)) for seq, (p, m) in enumerate(rows)]
    df = spark.createDataFrame(data, "partition int, seq bigint, ts timestamp")
    got = {x.seq: x.prev_max for x in reports.running_max_before(df, "partition", "seq", "ts", 4).collect()}
    for p, seq, _ in data:
        before = [t for q, s, t in data if q == p and s < seq]
        assert got[seq] == (naive_utc(max(before)) if before else None)


def test_replay_by_offset_handles_a_late_record_when_it_arrives(spark):
    def t(h, m=0):
        return START.replace(hour=h, minute=m)

    att = spark.createDataFrame(
        [(0, t(10), 0, 1, "a", "SUCCESS"), (1, t(9), 0, 1, "b", "SUCCESS")],
        tables.SCHEMAS[tables.LOGIN_ATTEMPTS],
    )
    reg = spark.createDataFrame(
        [(0, t(9, 30), 0, 1, 1, "b", "SUCCESS")], tables.SCHEMAS[tables.KNOWN_IP_REGISTRATIONS]
    )
    # By timestamp, attempt 1 (09:00) precedes the registration (09:30) and alerts. Read in
    # offset order it arrives after attempt 0, at 10:00, when the pair is already known.
    by_ts = sorted(x.seq for x in detect.detect_unknown_ips(att, reg).collect())
    assert by_ts == [0, 1]
    replay = {x.seq: (x.alert_by_ts, naive_utc(x.processed_ts)) for x in reports.replay_alerts_by_offset(att, reg).collect()}
    assert replay == {0: (True, naive_utc(t(10)))}


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    st.lists(
        st.tuples(st.sampled_from([1, 2]), st.integers(0, 400), st.sampled_from(["a", "b", "c", "d", "e", "f"])),
        min_size=1,
        max_size=30,
    )
)
def test_alert_bursts_equal_brute_force(spark, rows):
    # Each attempt is a first login of its pair unless the pair repeats; minutes spread
    # the alerts over several one-hour buckets.
    log = [("A", user, ip, "SUCCESS", minute) for user, minute, ip in rows]
    att = [(i, START + dt.timedelta(minutes=m), 0, u, ip, res) for i, (_, u, ip, res, m) in enumerate(log)]
    a = spark.createDataFrame(att, tables.SCHEMAS[tables.LOGIN_ATTEMPTS])
    r = spark.createDataFrame([], tables.SCHEMAS[tables.KNOWN_IP_REGISTRATIONS])
    got = {x.user_id: (x.max_alerts_in_window, naive_utc(x.window_end), x.alerts) for x in reports.alert_bursts(a, r, 3600, 2).collect()}
    alerts = [(att[i][3], att[i][1]) for i in sequential_model([(k, u, ip, res, m) for k, u, ip, res, m in log])]
    want = {}
    for user in {u for u, _ in alerts}:
        times = sorted(t for u, t in alerts if u == user)
        best = max(
            ((sum(1 for s in times if t - dt.timedelta(hours=1) < s <= t), -times.index(t), t) for t in times)
        )
        if best[0] >= 2:
            want[user] = (best[0], naive_utc(best[2]), len(times))
    assert got == want


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    st.lists(
        st.tuples(
            st.sampled_from([1, 2]),
            st.integers(0, 300),
            st.sampled_from([None, "a", "b", "c"]),
            st.sampled_from(["SUCCESS", "FAILURE", "FAILURE"]),
        ),
        min_size=1,
        max_size=30,
    )
)
def test_failed_then_new_ip_equals_brute_force(spark, rows):
    log = [("A", user, ip, res, minute) for user, minute, ip, res in rows]
    att = [(i, START + dt.timedelta(minutes=m), 0, u, ip, res) for i, (_, u, ip, res, m) in enumerate(log)]
    a = spark.createDataFrame(att, tables.SCHEMAS[tables.LOGIN_ATTEMPTS])
    r = spark.createDataFrame([], tables.SCHEMAS[tables.KNOWN_IP_REGISTRATIONS])
    got = {x.seq: x.failed_elsewhere for x in reports.failed_then_new_ip(a, r, 3600).collect()}
    want = {}
    for i in sequential_model(log):
        _, ts, _, user, ip, _ = att[i]
        n = sum(
            1
            for _, t2, _, u2, ip2, res2 in att
            if res2 == "FAILURE" and u2 == user and ip2 != ip and ts - dt.timedelta(hours=1) < t2 <= ts
        )
        if n:
            want[i] = n
    assert got == want


def test_failed_then_new_ip_sorts_once_per_task_and_keeps_window_edges(spark, capsys):
    # Made-up attempts of one user: seconds from the start, address, result.
    log = [
        (0, "a", "FAILURE"),  # exactly one window before the alert: too old
        (1, "a", "FAILURE"),
        (2, None, "FAILURE"),
        (3, "new", "FAILURE"),  # the alert's own address
        (3600, "b", "FAILURE"),  # same time, smaller seq
        (3600, "new", "SUCCESS"),
        (3600, "b", "FAILURE"),  # same time, greater seq: came after
        (3602, None, "SUCCESS"),  # the failure without an address has expired
    ]
    att = [(i, START + dt.timedelta(seconds=s), 0, 1, ip, res) for i, (s, ip, res) in enumerate(log)]
    a = spark.createDataFrame(att + att[:3], tables.SCHEMAS[tables.LOGIN_ATTEMPTS])
    r = spark.createDataFrame([], tables.SCHEMAS[tables.KNOWN_IP_REGISTRATIONS])
    found = reports.failed_then_new_ip(a, r, 3600)
    # Every sort of a task keeps its own copy of the rows in memory until the task ends.
    found.explain()
    counting = capsys.readouterr().out.split("Union")[0]
    assert max(stage.count("- Sort [") for stage in counting.split("- Exchange ")) == 1
    assert {x.seq: x.failed_elsewhere for x in found.collect()} == {5: 3, 7: 3}


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(record, min_size=1, max_size=30))
def test_lookups_of_a_hot_key_keep_every_attempt_once(spark, log):
    from login_watch.operators import lookup

    a, r = frames(spark, log * 3)
    flagged = lookup.flag_known(a, r).collect()
    known = {x.login_key for x in lookup.registered_keys(r).collect()}
    eligible = [i for i, (kind, _, _, result, _) in enumerate(log * 3) if kind == "A" and result != "FAILURE"]
    assert sorted(x.seq for x in flagged) == eligible
    assert all(x.is_known == (x.login_key in known) for x in flagged)
