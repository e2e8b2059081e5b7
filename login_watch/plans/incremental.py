"""Incremental detection against the stored known-pair table.

The store holds one row per learned pair and batch:
``login_key, user_id, ip, learned_seq, learned_ts, batch_id``. A run of batch ``N``:

1. reads only pairs stored by earlier batches (``batch_id < N``), so a retried run sees
   the same state as its first attempt and cannot suppress its own alerts;
2. finds the first record of each key in the new slice (eligible attempts and
   registrations, arrival order);
3. drops keys already stored (an anti join on the exact key text);
4. alerts on the keys whose first record is an attempt, and stores every new key under
   ``batch_id = N``, in place of what an earlier try of that batch stored.

A backfill, compaction and upsert write the whole store as a new version, and a run writes
one batch (see ``plans.versioned``). Each becomes current in one step, so a failed write is
never read and leaves the earlier rows intact. All of them can follow each other. An upsert
takes the next batch id by itself and marks its rows (``upserted``); a run refuses that id.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from login_watch.functions.keys import KIND_ATTEMPT
from login_watch.operators import detect
from login_watch.plans import versioned
from login_watch.sources import tables

STORE_COLUMNS = ["login_key", "user_id", "ip", "learned_seq", "learned_ts", "batch_id"]
STORE_SCHEMA = tables.SCHEMAS[tables.KNOWN_PAIRS] + ", upserted boolean"


@dataclass(frozen=True)
class IncrementalResult:
    alerts: DataFrame
    new_pairs: DataFrame


def stored_before(store: DataFrame, batch_id: int | None) -> DataFrame:
    """Stored rows of batches earlier than ``batch_id`` (all of them when None)."""
    return store if batch_id is None else store.filter(F.col("batch_id") < batch_id)


def new_pairs_of_slice(
    attempts: DataFrame, registrations: DataFrame, store: DataFrame, batch_id: F.Column | int
) -> DataFrame:
    """First record of each slice key that the store does not hold, in store layout,
    plus ``kind_rank`` to tell alerts from registrations."""
    firsts = detect.first_records(attempts, registrations)
    fresh = firsts.join(store.select("login_key"), "login_key", "left_anti")
    bid = batch_id if isinstance(batch_id, F.Column) else F.lit(batch_id)
    return fresh.select(
        "login_key",
        "user_id",
        "ip",
        F.col("seq").alias("learned_seq"),
        F.col("ts").alias("learned_ts"),
        bid.cast("bigint").alias("batch_id"),
        "kind_rank",
        "seq",
        "ts",
        "result",
    )


def detect_unknown_ips_incremental(
    attempts: DataFrame, registrations: DataFrame, store: DataFrame, batch_id: int | None = None
) -> IncrementalResult:
    """Alerts of a new slice against the pairs stored before ``batch_id``, and the new
    pairs to store."""
    earlier = stored_before(store, batch_id)
    fresh = new_pairs_of_slice(attempts, registrations, earlier, batch_id if batch_id is not None else -1)
    return _alerts_and_pairs(fresh)


def _alerts_and_pairs(fresh: DataFrame) -> IncrementalResult:
    alerts = fresh.filter(F.col("kind_rank") == KIND_ATTEMPT).select(*detect.ALERT_COLUMNS)
    return IncrementalResult(alerts=alerts, new_pairs=fresh.select(*STORE_COLUMNS))


def write_store(pairs: DataFrame, store_root: str) -> int:
    """Write ``pairs`` as the new version of the pair store; returns the version.

    Rows are gathered by batch before the write, with large batches split, so the number
    of files follows the amount of data and not batches times tasks.
    """
    upserted = F.col("upserted") if "upserted" in pairs.columns else F.lit(False).alias("upserted")
    gathered = pairs.select(*STORE_COLUMNS, upserted).hint("rebalance", "batch_id")
    return versioned.write_version(gathered, store_root, partition_by="batch_id")


def stored_rows(spark: SparkSession, store_root: str) -> DataFrame:
    """The current rows of the pair store, with the mark ``upserted``."""
    return versioned.read_batches(spark, store_root, STORE_SCHEMA)


def read_store(spark: SparkSession, store_root: str) -> DataFrame:
    """The pairs that the pair store holds now."""
    return stored_rows(spark, store_root).select(*STORE_COLUMNS)


def run_incremental_batch(
    spark: SparkSession,
    attempts: DataFrame,
    registrations: DataFrame,
    store_path: str,
    batch_id: int,
) -> DataFrame:
    """Process one slice: store its new pairs under ``batch_id`` and return its alerts.

    A store that does not exist yet starts empty. The slice is compared with batches before
    ``batch_id`` alone, so a rerun of the same batch adds no alerts or rows. The new pairs are
    computed once; the alerts are read from the stored batch. Raises ValueError when an upsert
    has taken the batch id, since the run would replace its pairs.
    """
    if versioned.current_version(spark, store_path) is None:
        write_store(spark.createDataFrame([], STORE_SCHEMA), store_path)
    rows = stored_rows(spark, store_path)
    if not rows.filter((F.col("batch_id") == batch_id) & F.col("upserted")).isEmpty():
        greatest = rows.agg(F.max("batch_id")).first()[0]
        raise ValueError(f"an upsert has taken batch id {batch_id}; the next free one is {greatest + 1}")
    fresh = new_pairs_of_slice(attempts, registrations, stored_before(rows, batch_id), batch_id)
    path = versioned.replace_batch(fresh.drop("batch_id"), store_path, batch_id)
    return _alerts_and_pairs(spark.read.schema(fresh.schema).parquet(path)).alerts


def first_stored_rows(store: DataFrame) -> DataFrame:
    """One row per stored key, all columns kept: that of the smallest batch, then smallest seq.

    A partial group limit runs before the exchange.
    """
    return detect.first_row_per_key(store, "login_key", [F.col("batch_id"), F.col("learned_seq")])


def compact_known_pairs(store: DataFrame) -> DataFrame:
    """One row per stored key: the row of the smallest batch, then smallest seq."""
    return first_stored_rows(store).select(*STORE_COLUMNS)


def _with_new_pairs(store: DataFrame, attempts: DataFrame, registrations: DataFrame) -> DataFrame:
    """The compacted rows of ``store`` and, marked as upserted, the new keys of a slice."""
    next_batch = store.select(F.coalesce(F.max("batch_id"), F.lit(-1)) + 1).scalar()
    fresh = new_pairs_of_slice(attempts, registrations, store, next_batch)
    return first_stored_rows(store).unionByName(fresh.select(*STORE_COLUMNS, F.lit(True).alias("upserted")))


def upsert_known_pairs(store: DataFrame, attempts: DataFrame, registrations: DataFrame) -> DataFrame:
    """The compacted store plus the new keys of a slice under the next batch id.

    The next batch id is one more than the greatest stored one (a scalar subquery).
    Rerunning with the result as the store adds nothing.
    """
    rows = store.select(*STORE_COLUMNS, F.lit(False).alias("upserted"))
    return _with_new_pairs(rows, attempts, registrations).select(*STORE_COLUMNS)


def store_pairs_after_run(
    attempts: DataFrame, registrations: DataFrame, store_root: str, batch_id: int = 0
) -> int:
    """Store the pairs known after a backfill as a new version of the pair store, in
    the layout incremental runs read; returns the version."""
    pairs = detect.known_pairs_after_run(attempts, registrations).select(
        "login_key",
        "user_id",
        "ip",
        F.col("first_seq").alias("learned_seq"),
        F.col("first_ts").alias("learned_ts"),
        F.lit(batch_id).cast("bigint").alias("batch_id"),
    )
    return write_store(pairs, store_root)


def compact_store(spark: SparkSession, store_root: str) -> int:
    """Replace the pair store with its compacted rows in one commit; returns the new
    version. A failed run leaves the previous version as the current one."""
    return write_store(first_stored_rows(stored_rows(spark, store_root)), store_root)


def upsert_store(
    spark: SparkSession, store_root: str, attempts: DataFrame, registrations: DataFrame
) -> int:
    """Merge a slice's new pairs into the pair store as one new committed version."""
    return write_store(_with_new_pairs(stored_rows(spark, store_root), attempts, registrations), store_root)


def run_detect_unknown_ips_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Alerts of the stored slice against the whole stored pair table."""
    res = detect_unknown_ips_incremental(
        tables.attempts(spark, root), tables.registrations(spark, root), tables.known_pairs(spark, root)
    )
    return res.alerts


def run_compact_known_pairs(spark: SparkSession, root: str) -> DataFrame:
    return compact_known_pairs(tables.known_pairs(spark, root))


def run_upsert_known_pairs(spark: SparkSession, root: str) -> DataFrame:
    return upsert_known_pairs(
        tables.known_pairs(spark, root), tables.attempts(spark, root), tables.registrations(spark, root)
    )


# DuckDB SQL of the store operations, over the tables registered under their names.
_FIRSTS = """
WITH recs AS (
  SELECT ts, 1 AS kind_rank, seq, user_id, ip, result FROM login_attempts
  WHERE result IS DISTINCT FROM 'FAILURE'
  UNION ALL
  SELECT ts, 0 AS kind_rank, seq, user_id, ip, result FROM known_ip_registrations
), keyed AS (
  SELECT *, coalesce(CAST(user_id AS VARCHAR), 'null') || ':' || coalesce(ip, 'null') AS login_key
  FROM recs
), firsts AS (
  SELECT * FROM keyed
  QUALIFY row_number() OVER (PARTITION BY login_key ORDER BY ts, kind_rank, seq) = 1
)
"""

DETECT_UNKNOWN_IPS_INCREMENTAL_SQL = _FIRSTS + """
SELECT seq, ts, user_id, ip, result FROM firsts
WHERE kind_rank = 1 AND login_key NOT IN (SELECT login_key FROM known_pairs)
"""

COMPACT_KNOWN_PAIRS_SQL = """
SELECT login_key, user_id, ip, learned_seq, learned_ts, batch_id FROM known_pairs
QUALIFY row_number() OVER (PARTITION BY login_key ORDER BY batch_id, learned_seq) = 1
"""

UPSERT_KNOWN_PAIRS_SQL = _FIRSTS + """
SELECT * FROM (""" + COMPACT_KNOWN_PAIRS_SQL + """)
UNION ALL
SELECT login_key, user_id, ip, seq AS learned_seq, ts AS learned_ts,
       (SELECT coalesce(max(batch_id), -1) + 1 FROM known_pairs) AS batch_id
FROM firsts WHERE login_key NOT IN (SELECT login_key FROM known_pairs)
"""
