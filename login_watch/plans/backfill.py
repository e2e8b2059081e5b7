"""Batch backfill: detect over stored history and deliver to both outputs.

``run_backfill`` is the batch form of the detector. It reads a slice of history,
computes the alerts once and writes them to the alert feed and, keyed by user id, back
to the known-IP feed. Outputs are partitioned by ``batch_id`` and overwritten per
batch, so rerunning a backfill replaces its outputs rather than adding to them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from login_watch.operators import detect
from login_watch.plans import sinks
from login_watch.session import run_folder
from login_watch.sources import tables


@dataclass(frozen=True)
class BackfillOutputs:
    alerts_path: str
    known_ips_path: str


def run_backfill(
    attempts: DataFrame,
    registrations: DataFrame,
    alerts_path: str,
    known_ips_path: str,
    batch_id: int = 0,
) -> BackfillOutputs:
    """Detect over ``attempts`` and ``registrations`` and write both outputs.

    To recompute past alerts, pass only the outside registrations: a known-IP feed that
    already holds this history's written-back alerts would suppress all of them.
    """
    alerts = detect.detect_unknown_ips(attempts, registrations)
    sinks.fan_out(alerts, alerts_path, known_ips_path, batch_id)
    return BackfillOutputs(alerts_path, known_ips_path)


def run_fan_out_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Backfill the stored tables into fresh sink folders and return both sinks' rows."""
    out = run_folder(spark, "fan_out_alerts")
    done = run_backfill(
        tables.attempts(spark, root),
        tables.registrations(spark, root),
        f"{out}/alerts",
        f"{out}/known_ips",
    )
    return sinks.fan_out_rows(
        sinks.read_sink(spark, done.alerts_path), sinks.read_sink(spark, done.known_ips_path)
    )
