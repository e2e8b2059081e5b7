"""Triage queries on small records made up for the tests, and address ranges against ``ipaddress``."""

from __future__ import annotations

import datetime as dt
import ipaddress
import random

import pytest

from login_watch.functions.networks import network_of
from login_watch.operators import retention, triage
from login_watch.sources import tables

START = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)


def at(hours: float) -> dt.datetime:
    return START + dt.timedelta(hours=hours)


def attempts(spark, *rows):
    """Attempts from (seq, hours, user_id, ip, result)."""
    return spark.createDataFrame([(s, at(h), 0, u, ip, r) for s, h, u, ip, r in rows], tables.SCHEMAS[tables.LOGIN_ATTEMPTS])


def registrations(spark, *rows):
    """Registrations from (seq, hours, record_key, user_id, ip)."""
    return spark.createDataFrame([(s, at(h), 0, k, u, ip, None) for s, h, k, u, ip in rows], tables.SCHEMAS[tables.KNOWN_IP_REGISTRATIONS])


def expected_network(text: str | None) -> str | None:
    text = (text or "").strip(" ")
    if "%" in text or "/" in text or (":" in text and "." in text):
        return None
    try:
        address = ipaddress.ip_address(text)
    except ValueError:
        return None
    if address.version == 4:
        return text.rpartition(".")[0] + ".0/24"
    groups = address.exploded.split(":")[:4]
    return ":".join(f"{int(g, 16):x}" for g in groups) + "::/64"


def test_networks_match_the_standard_library(spark):
    rng = random.Random(1)
    texts = [
        None, "", "null", " 10.1.2.3 ", "10.1.2.3\n", "\t10.1.2.3", "10.1.2", "10.1.2.3.4", "10.1.02.3", "256.1.1.1", "1.2.3.4, 5.6.7.8",
        "::", "::1", "1::", "2001:DB8:0:0007::1", "1:2:3:4:5:6:7:8", "1:2:3:4:5:6:7::", "::2:3:4:5:6:7:8", "1:2:3:4:5:6:7:8::", "1:2:3:4::5:6:7:8",
        "1::2::3", ":::", "1:::2", ":1:2:3:4:5:6:7", "1:2:3:4:5:6:7:", "12345::", "g::", "::ffff:1.2.3.4", "fe80::1%eth0", "2001:db8::1\n", "1:2",
    ]
    for _ in range(3000):
        parts = [rng.choice(["0", "00a", "ffff", "1", "", "2001", "12345", "G"]) for _ in range(rng.randrange(1, 10))]
        texts.append(":".join(parts))
        texts.append(".".join(str(rng.choice([0, 1, 25, 255, 256, "01", ""])) for _ in range(rng.choice([3, 4, 4, 4, 5]))))
    df = spark.createDataFrame([(t,) for t in texts], "ip string").select("ip", network_of("ip").alias("network"))
    assert {r["ip"]: r["network"] for r in df.collect()} == {t: expected_network(t) for t in texts}


def test_spraying_window_ends_after_exactly_a_day(spark):
    a = attempts(
        spark,
        (1, 0, 1, "x", "FAILURE"),
        (2, 0, 2, "x", "FAILURE"),
        (3, 24, 3, "x", None),  # both failures are exactly a day old
        (4, 24.001, 4, "x", None),
        (5, 30, 5, "x", "FAILURE"),
        (7, 30, 6, "x", None),  # same time as a failure with a smaller and one with a greater seq
        (8, 30, 7, "x", "FAILURE"),
        (9, 31, 5, "x", None),  # its own failure does not count
        (10, 32, None, "x", None),
        (11, 33, None, None, "FAILURE"),
        (12, 34, 9, None, None),
    )
    got = {r["seq"]: r["failed_users"] for r in triage.alerts_after_spraying(a, registrations(spark)).collect()}
    assert got == {3: 2, 7: 1, 9: 1, 10: 2}


def test_overlapping_failures_count_a_user_once(spark):
    fails = [(i, i * 5.0, 1, "x", "FAILURE") for i in range(20)]
    a = attempts(spark, *fails, *fails, (50, 60, 2, "x", None), (51, 118.9, 3, "x", None), (52, 119.1, 4, "x", None))
    got = {r["seq"]: r["failed_users"] for r in triage.alerts_after_spraying(a, registrations(spark)).collect()}
    assert got == {50: 1, 51: 1}


def test_context_counts_missing_users_and_addresses(spark):
    a = attempts(
        spark,
        (1, 1, None, "x", "FAILURE"),
        (2, 2, None, "x", None),
        (3, 3, None, None, None),
        (4, 3, 1, "null", None),
        (4, 3, 1, "null", None),
        (5, 200, 1, "x", None),
    )
    r = registrations(spark, (1, 2, 1, 1, "y"), (2, 3, 1, 1, "z"))
    got = {x["seq"]: (x["user_ips_before"], x["ip_users_before"], x["prev_seq"]) for x in triage.alerts_with_context(a, r).collect()}
    assert got == {2: (0, 0, None), 3: (1, 0, 2), 4: (2, 1, None), 5: (3, 1, 4)}


def test_planted_registrations(spark):
    a = attempts(spark, (1, 5, 1, "x", None), (2, 5, 2, "x", None), (3, 5, 3, "x", None), (4, 5, None, "x", None))
    r = registrations(spark, (1, 5, 9, 1, "x"), (2, 6, 9, 2, "x"), (3, 1, 9, 3, "x"), (4, 2, 3, 3, "x"), (5, 1, None, None, "x"))
    rows = triage.alerts_hidden_by_miskeyed_registrations(a, r).collect()
    assert [(x["seq"], x["registration_seq"], x["record_key"]) for x in rows] == [(1, 1, 9)]


def test_expiry_counts_gaps_beyond_the_limit(spark):
    a = attempts(spark, (1, 0, 1, "x", None), (2, 7 * 24, 1, "x", None), (3, 14 * 24 + 1, 1, "x", None), (4, 14 * 24 + 1, 2, "x", None))
    got = {r["idle_days"]: tuple(r)[1:] for r in retention.pair_expiry_tradeoff(a, registrations(spark)).collect()}
    assert got == {7: (3, 1, 2), 30: (2, 0, 2), 60: (2, 0, 2)}


@pytest.mark.parametrize(
    "query",
    [triage.alerts_with_context, triage.alerts_by_network, triage.alerts_after_spraying, triage.alerts_hidden_by_miskeyed_registrations],
)
def test_no_records_give_no_rows(spark, query):
    assert query(attempts(spark), registrations(spark)).count() == 0
    assert [tuple(r)[1:] for r in retention.pair_expiry_tradeoff(attempts(spark), registrations(spark)).collect()] == [(0, 0, 0)] * 3
