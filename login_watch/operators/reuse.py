"""How likely a user is to keep using the new address of an alert.

An alert's outcome is known after ``REUSE_DAYS``: the user came back from the address, or did not.
Scores are learned from the outcomes of earlier alerts, day by day, so no score uses what happened
after its alert.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from login_watch.functions.keys import KIND_ATTEMPT, MICROS_PER_DAY, pair_key
from login_watch.operators import detect
from login_watch.operators.triage import keys_before
from login_watch.session import saved
from login_watch.sources import tables

REUSE_DAYS = 14
SCORED_FROM = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
# A trait's rate counts as much as this many alerts of average outcome are added to it.
PRIOR_ALERTS = 20
TRAITS = ["address_block", "addresses_used"]

log = logging.getLogger(__name__)


def _address_block(ip: Column) -> Column:
    """First number of an address, with its separator; empty for texts without one."""
    return F.lower(F.regexp_extract(F.coalesce(ip, F.lit("")), r"^ *([0-9]{1,3}\.|[0-9A-Fa-f]{1,4}:)", 1))


def alert_outcomes(attempts: DataFrame, registrations: DataFrame) -> DataFrame:
    """Alerts with their day, the traits that scores are learned for, and whether they were reused.

    An alert is its key's first attempt, so the next one is the key's second attempt time. ``reused``
    is null for alerts younger than ``REUSE_DAYS`` at the last attempt.
    """
    firsts = saved(
        detect.first_records(attempts, registrations).select("login_key", "ts", "kind_rank", "seq", "user_id", "ip"),
        "first_records",
    )
    times = detect.eligible_attempts(attempts).select(pair_key().alias("login_key"), F.col("ts").alias("next_ts")).distinct()
    place = F.row_number().over(Window.partitionBy("login_key").orderBy("next_ts"))
    second = times.withColumn("_place", place).where("_place = 2").drop("_place")
    wait = F.lit(REUSE_DAYS * MICROS_PER_DAY)
    age = F.unix_micros(attempts.select(F.max("ts")).scalar()) - F.unix_micros("ts")
    came_back = F.coalesce(F.unix_micros("next_ts") - F.unix_micros("ts") <= wait, F.lit(False))
    return (
        firsts.where(F.col("kind_rank") == KIND_ATTEMPT)
        .join(second, "login_key", "left")
        .join(keys_before(firsts, F.col("user_id"), "_addresses"), "seq")
        .select(
            "seq", "ts", "user_id", "ip",
            F.floor(F.unix_micros("ts") / F.lit(MICROS_PER_DAY)).alias("day"),
            _address_block(F.col("ip")).alias("address_block"),
            F.floor(F.log2(F.col("_addresses") + 1)).alias("addresses_used"),
            F.when(age >= wait, came_back).alias("reused"),
        )
    )


def _log_odds(rate: Column) -> Column:
    return F.log(rate / (1 - rate))


def _history(cells: DataFrame, *trait: str) -> DataFrame:
    """Per day and value of ``trait``: earlier alerts whose outcome was known when the day began."""
    known = Window.partitionBy(*trait).orderBy("day").rangeBetween(Window.unboundedPreceding, -REUSE_DAYS - 1)
    days = cells.groupBy("day", *trait).agg(F.sum("alerts").alias("alerts"), F.sum("reused").alias("reused"))
    return days.select(
        "day", *trait, *[F.coalesce(F.sum(c).over(known), F.lit(0)).alias(f"past_{c}") for c in ("alerts", "reused")]
    )


def _cell_scores(outcomes: DataFrame) -> DataFrame:
    """Score per day and combination of traits.

    Starts from the average outcome and adds what each trait changes in its log odds. The window without
    a trait runs over one row per day.
    """
    cells = outcomes.groupBy("day", *TRAITS).agg(F.count("*").alias("alerts"), F.count_if("reused").alias("reused"))
    average = (F.col("past_reused") + 0.5) / (F.col("past_alerts") + 1)
    scores = cells.select("day", *TRAITS).join(_history(cells).select("day", average.alias("average")), "day")
    total = _log_odds(F.col("average"))
    for trait in TRAITS:
        past = _history(cells, trait).withColumnsRenamed({"past_alerts": f"{trait}_alerts", "past_reused": f"{trait}_reused"})
        scores = scores.join(past, ["day", trait])
        rate = (F.col(f"{trait}_reused") + PRIOR_ALERTS * F.col("average")) / (F.col(f"{trait}_alerts") + PRIOR_ALERTS)
        total += _log_odds(rate) - _log_odds(F.col("average"))
    return scores.select("day", *TRAITS, (1 / (1 + F.exp(-total))).alias("reuse_score"))


def alert_reuse_scores(attempts: DataFrame, registrations: DataFrame, since: dt.datetime = SCORED_FROM) -> DataFrame:
    """Alerts from ``since`` on with ``reuse_score``, and ``reused`` where the outcome is known by now.

    Without earlier outcomes the score is 0.5. The scores of the trait combinations are stored before the
    join, so adaptive execution can split a combination that holds many alerts.
    """
    outcomes = saved(alert_outcomes(attempts, registrations), "alert_outcomes")
    scores = saved(_cell_scores(outcomes), "reuse_scores")
    recent = outcomes.where(F.col("ts") >= F.lit(since))
    return recent.join(scores, ["day", *TRAITS]).select("seq", "ts", "user_id", "ip", "reuse_score", "reused")


def ranking_quality(scored: DataFrame) -> DataFrame:
    """One row: alerts with a known outcome, how many were reused, and the ranking's quality.

    ``quality`` is the share of pairs of a reused and another alert in which the reused one has the
    higher score; equal scores count half, and without pairs it is null. Alerts are counted per score,
    then ranked within 1,000 score ranges and across them.
    """
    per_score = (
        scored.where("reused IS NOT NULL")
        .groupBy(F.floor(F.col("reuse_score") * 1000).alias("range"), "reuse_score")
        .agg(F.count_if("reused").alias("hits"), F.count_if(~F.col("reused")).alias("misses"))
    )

    def below(window):
        return F.coalesce(F.sum("misses").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    ranges = per_score.groupBy("range").agg(F.sum("misses").alias("misses"))
    ranges = ranges.select("range", below(Window.orderBy("range")).alias("lower_ranges"))
    inside = below(Window.partitionBy("range").orderBy("reuse_score"))
    ranked = per_score.withColumn("lower", inside).join(ranges, "range")
    won = F.sum(F.col("hits") * (F.col("lower_ranges") + F.col("lower") + F.col("misses") / 2))
    hits, misses = F.coalesce(F.sum("hits"), F.lit(0)), F.coalesce(F.sum("misses"), F.lit(0))
    return ranked.agg(
        (hits + misses).alias("known_alerts"), hits.alias("reused_alerts"), F.try_divide(won, hits * misses).alias("quality")
    )


def run_alert_reuse_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores of recent alerts; logs how well they rank the alerts whose outcome is known."""
    scored = saved(alert_reuse_scores(tables.attempts(spark, root), tables.registrations(spark, root)), "scored_alerts")
    log.info("ranking of alerts by reuse: %s", ranking_quality(scored).first().asDict())
    return scored.drop("reused")


def run_alert_reuse_quality(spark: SparkSession, root: str) -> DataFrame:
    return ranking_quality(alert_reuse_scores(tables.attempts(spark, root), tables.registrations(spark, root)))
