"""Reuse scores of alerts: outcomes, no look into the future, and the ranking's quality."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import pytest
from pyspark.sql import functions as F

from login_watch.operators import detect, reuse
from login_watch.sources import tables
from tests.conftest import sf_dir
from tests.test_triage import attempts, registrations

DAY = 24


def test_outcome_needs_a_later_login_within_two_weeks(spark):
    tries = attempts(
        spark,
        (1, 0, 1, "10.0.0.1", "SUCCESS"), (1, 0, 1, "10.0.0.1", "SUCCESS"), (2, 14 * DAY, 1, "10.0.0.1", None),
        (3, 0, 2, "10.0.0.1", "SUCCESS"), (4, 14 * DAY + 1, 2, "10.0.0.1", "SUCCESS"),
        (5, 0, 3, "a", "SUCCESS"), (6, 0, 3, "a", "SUCCESS"), (7, 5, 3, "a", "FAILURE"),
        (8, 20 * DAY, None, None, "SUCCESS"), (9, 30 * DAY, 4, "::1", "SUCCESS"),
    )
    known = registrations(spark, (1, 3, 3, 3, "a"), (2, 0, 5, 5, "b"))
    found = {r["seq"]: r["reused"] for r in reuse.alert_outcomes(tries, known).collect()}
    assert found == {1: True, 3: False, 5: False, 8: None, 9: None}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_scores_use_no_later_records(spark, scale):
    tries, known = tables.attempts(spark, sf_dir(scale)), tables.registrations(spark, sf_dir(scale))
    end = F.lit(dt.datetime(2026, 3, 17, 11, tzinfo=dt.timezone.utc))
    whole = reuse.alert_reuse_scores(tries, known)
    then = reuse.alert_reuse_scores(tries.where(F.col("ts") <= end), known.where(F.col("ts") <= end))
    scores = {r["seq"]: r["reuse_score"] for r in then.collect()}
    assert scores and scores == pytest.approx({r["seq"]: r["reuse_score"] for r in whole.where(F.col("ts") <= end).collect()})
    alerts = detect.detect_unknown_ips(tries, known).where(F.col("ts") >= F.lit(reuse.SCORED_FROM))
    assert sorted(r["seq"] for r in whole.collect()) == sorted(r["seq"] for r in alerts.collect())
    quality = reuse.ranking_quality(whole).first()
    assert quality["reused_alerts"] >= 40 and quality["quality"] >= 0.65


def test_ranking_quality_counts_all_pairs(spark):
    rng = random.Random(2)
    rows = [(rng.choice([0.0, 0.1, 0.1004, 0.1007, 0.5, 1.0, rng.random()]), rng.choice([True, False, False, None])) for _ in range(300)]
    hits = [s for s, reused in rows if reused]
    misses = [s for s, reused in rows if reused is False]
    won = sum((h > m) + (h == m) / 2 for h, m in itertools.product(hits, misses))
    found = reuse.ranking_quality(spark.createDataFrame(rows, "reuse_score double, reused boolean")).first()
    assert tuple(found) == (len(hits) + len(misses), len(hits), pytest.approx(won / len(hits) / len(misses)))


def test_empty_tables_give_no_scores(spark):
    scored = reuse.alert_reuse_scores(attempts(spark), registrations(spark))
    assert scored.count() == 0
    assert tuple(reuse.ranking_quality(scored).first()) == (0, 0, None)
