"""Answering account takeovers: forget the pairs that an attacker's login taught.

An attacker's first login from a new address alerts and teaches the pair, so every later one stays
silent. Revoking the pair makes the next login alert again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from login_watch.functions.keys import pair_key
from login_watch.operators import detect, triage
from login_watch.plans import incremental
from login_watch.session import run_folder, saved
from login_watch.sources import tables


def revoke_pairs(spark: SparkSession, store_root: str, revoked: DataFrame) -> int:
    """Take the keys of ``revoked`` (login_key) out of the pair store; returns the new version.

    The store is replaced in one step, so a failed run leaves it as it was.
    """
    rows = incremental.stored_rows(spark, store_root)
    return incremental.write_store(rows.join(revoked.select("login_key"), "login_key", "left_anti"), store_root)


def use_since(takeovers: DataFrame, attempts: DataFrame) -> DataFrame:
    """Each takeover with ``silent_logins``, the other eligible attempts with its pair key, and the
    time of the last of them (null if there is none). ``takeovers`` has one row per key."""
    keys = takeovers.select("login_key", F.col("seq").alias("first_seq"))
    later = (
        detect.eligible_attempts(attempts).select(pair_key().alias("login_key"), "seq", "ts")
        .join(keys, "login_key").filter("seq <> first_seq").select("login_key", "seq", "ts").distinct()
        .groupBy("login_key").agg(F.count("*").alias("silent_logins"), F.max("ts").alias("last_login_ts"))
    )
    return takeovers.join(later, "login_key", "left").fillna(0, ["silent_logins"])


def revoke_after_takeover(spark: SparkSession, attempts: DataFrame, registrations: DataFrame, store_root: str) -> DataFrame:
    """Revoke the pairs of all probable takeovers and return each with how its pair was used since.

    Takeovers are the alerts of ``triage.alerts_after_spraying``. Their keys are revoked also when an
    outside registration followed, since the attacker may have made it.
    """
    alerts = triage.alerts_after_spraying(attempts, registrations).withColumn("login_key", pair_key())
    takeovers = saved(alerts, "takeovers")
    revoke_pairs(spark, store_root, takeovers)
    return use_since(takeovers, attempts).select("seq", "ts", "user_id", "ip", "silent_logins", "last_login_ts")


def run_revoke_pairs_after_takeover(spark: SparkSession, root: str) -> DataFrame:
    """Store the pairs known from all records, then revoke those of takeovers."""
    attempts, registrations = tables.attempts(spark, root), tables.registrations(spark, root)
    store = run_folder(spark, "revoked_pairs")
    incremental.store_pairs_after_run(attempts, registrations, store)
    return revoke_after_takeover(spark, attempts, registrations, store)


# DuckDB SQL of the takeovers and their later use.
REVOKE_PAIRS_AFTER_TAKEOVER_SQL = """
WITH takeovers AS (""" + triage.ALERTS_AFTER_SPRAYING_SQL + """)
SELECT t.seq, t.ts, t.user_id, t.ip, count(DISTINCT a.seq) AS silent_logins, max(a.ts) AS last_login_ts
FROM takeovers t LEFT JOIN login_attempts a
  ON a.user_id IS NOT DISTINCT FROM t.user_id AND coalesce(a.ip, 'null') = t.ip
 AND a.result IS DISTINCT FROM 'FAILURE' AND a.seq <> t.seq
GROUP BY ALL
"""
