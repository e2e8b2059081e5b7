"""Lookups of attempts in the known-IP table, without learning.

These operators screen attempts against a table that does not change while they run:
the complete registration feed, its latest row per key, a caller's stored pair table,
or the table as it stood when each attempt arrived (as-of lookup).

Every lookup side is first reduced to one row per pair key (a ``distinct`` or a first row
per key), which Spark reduces before its shuffle, so a heavily registered key never
multiplies attempt rows. Spark broadcasts the reduced side only when its measured size is
under ``spark.sql.autoBroadcastJoinThreshold``; the table grows without bound, so no
broadcast is forced here. In the sort-merge join beyond it, adaptive execution cannot split
a hot key, because the reduction stands between the shuffle and the join. The attempts of a
key are therefore dealt over ``SALTS`` partitions (``join_per_key``). Anti joins need no
reduced side, and adaptive execution splits those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from login_watch.functions.keys import (
    KIND_ATTEMPT,
    KIND_REGISTRATION,
    MICROS_PER_HOUR,
    is_eligible,
    pair_key,
)
from login_watch.operators import detect
from login_watch.operators.records import dedupe_by_seq
from login_watch.sources import tables


SALTS = 16


def join_per_key(attempts: DataFrame, per_key: DataFrame) -> DataFrame:
    """Left join of ``attempts`` (with ``login_key`` and ``seq``) to one row per key.

    Each row of ``per_key`` is repeated for every salt, and an attempt takes its salt from
    ``seq``, so the attempts of one key meet it in ``SALTS`` partitions.
    """
    repeated = per_key.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    salted = attempts.withColumn("salt", F.pmod(F.xxhash64("seq"), F.lit(SALTS)).cast("int"))
    return salted.join(repeated, ["login_key", "salt"], "left").drop("salt")


def keyed_eligible_attempts(attempts: DataFrame, *extra: str) -> DataFrame:
    """Distinct-seq eligible attempts with their pair key."""
    cols = ["seq", *extra, "user_id", "ip", "result"]
    cols = list(dict.fromkeys(cols))
    return dedupe_by_seq(attempts.filter(is_eligible()).select(*cols)).withColumn(
        "login_key", pair_key()
    )


def registered_keys(registrations: DataFrame) -> DataFrame:
    """Distinct pair keys of the registration feed, whatever their result."""
    return registrations.select(pair_key().alias("login_key")).distinct()


def flag_known(attempts: DataFrame, registrations: DataFrame) -> DataFrame:
    """Each eligible attempt with ``is_known``: its key appears in any registration."""
    known = registered_keys(registrations).withColumn("is_known", F.lit(True))
    a = keyed_eligible_attempts(attempts)
    return join_per_key(a, known).select(
        "seq", "login_key", F.coalesce("is_known", F.lit(False)).alias("is_known")
    )


def keep_unknown(attempts: DataFrame, registrations: DataFrame) -> DataFrame:
    """Eligible attempts whose key no registration has; repeats of a pair all stay."""
    a = keyed_eligible_attempts(attempts)
    # No distinct() on the keys: it would keep adaptive execution from splitting a hot key.
    return a.join(registrations.select(pair_key().alias("login_key")), "login_key", "left_anti")


def rekey_by_user(unknown: DataFrame) -> DataFrame:
    """Key unknown attempts by user for delivery; the attempt itself is unchanged."""
    return unknown.select("seq", F.col("user_id").alias("record_key"), "user_id", "ip", "result")


def unknown_ips_against_table(attempts: DataFrame, known_pairs: DataFrame) -> DataFrame:
    """Screen attempts against a caller's fixed pair table; nothing is learned.

    Every eligible attempt whose key is absent from ``known_pairs.login_key`` is
    returned, however often its pair repeats.
    """
    stored = known_pairs.select("login_key")
    a = keyed_eligible_attempts(attempts)
    return rekey_by_user(a.join(stored, "login_key", "left_anti"))


def known_ips_latest(registrations: DataFrame) -> DataFrame:
    """Latest registration per pair key by (ts, seq): an upsert where the last write wins.

    The first row per key in descending (ts, seq), with a partial group limit before the
    exchange.
    """
    keyed = registrations.select(
        pair_key().alias("login_key"), "seq", "ts", "record_key", "user_id", "ip", "result"
    )
    return detect.first_row_per_key(keyed, "login_key", [F.col("ts").desc(), F.col("seq").desc()])


def lookup_known_ip(attempts: DataFrame, registrations: DataFrame) -> DataFrame:
    """Each eligible attempt with the seq of its key's latest registration (or null)."""
    latest = known_ips_latest(registrations).select("login_key", F.col("seq").alias("known_seq"))
    a = keyed_eligible_attempts(attempts)
    return join_per_key(a, latest).select("seq", "login_key", "known_seq")


def lookup_known_ip_asof(
    attempts: DataFrame, registrations: DataFrame, bucket_micros: int = MICROS_PER_HOUR
) -> DataFrame:
    """Each eligible attempt with the last registration of its key that arrived before it.

    A registration counts when its ts is earlier than the attempt's or equal to it
    (registrations come first at equal ts). Attempts never teach here.

    A plain running window over each key would put a hot key's whole history in one
    task. Time is therefore cut into buckets: within a (key, bucket) a running window
    finds the last earlier registration, and the last registration of any earlier bucket
    comes from a running max over a small per-(key, bucket) summary. The work per task is
    bounded by one key's records in one bucket.
    """
    bucket = F.floor(F.unix_micros("ts") / F.lit(bucket_micros)).alias("bucket")
    a = keyed_eligible_attempts(attempts, "ts").select(
        "login_key", "ts", "seq", bucket, F.lit(KIND_ATTEMPT).alias("kind_rank")
    )
    r = registrations.select(
        pair_key().alias("login_key"), "ts", "seq", bucket, F.lit(KIND_REGISTRATION).alias("kind_rank")
    )
    reg_mark = F.when(F.col("kind_rank") == KIND_REGISTRATION, F.struct("ts", "seq"))

    # Last registration of each (key, bucket), and of all buckets before it.
    per_bucket = r.groupBy("login_key", "bucket").agg(F.max(F.struct("ts", "seq")).alias("last_reg"))
    attempt_buckets = a.select("login_key", "bucket").distinct()
    grid = per_bucket.unionByName(
        attempt_buckets.withColumn("last_reg", F.lit(None).cast(per_bucket.schema["last_reg"].dataType))
    )
    before = Window.partitionBy("login_key").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = (
        grid.groupBy("login_key", "bucket")
        .agg(F.max("last_reg").alias("last_reg"))
        .withColumn("carry", F.max("last_reg").over(before))
        .select("login_key", "bucket", "carry")
    )

    # Within the bucket: last registration at or before each attempt in arrival order.
    upto = (
        Window.partitionBy("login_key", "bucket")
        .orderBy("ts", "kind_rank", "seq")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    inside = (
        a.unionByName(r)
        .withColumn("in_bucket", F.max(reg_mark).over(upto))
        .filter(F.col("kind_rank") == KIND_ATTEMPT)
    )
    found = inside.join(carry, ["login_key", "bucket"], "left").withColumn(
        "known", F.coalesce("in_bucket", "carry")
    )
    return found.select(
        "seq", "login_key", F.col("known.seq").alias("known_seq"), F.col("known.ts").alias("known_ts")
    )


def run_flag_known(spark: SparkSession, root: str) -> DataFrame:
    return flag_known(tables.attempts(spark, root), tables.registrations(spark, root))


def run_keep_unknown(spark: SparkSession, root: str) -> DataFrame:
    return keep_unknown(tables.attempts(spark, root), tables.registrations(spark, root)).select(
        "seq", "login_key"
    )


def run_rekey_by_user(spark: SparkSession, root: str) -> DataFrame:
    return rekey_by_user(keep_unknown(tables.attempts(spark, root), tables.registrations(spark, root)))


def run_unknown_ips_against_table(spark: SparkSession, root: str) -> DataFrame:
    return unknown_ips_against_table(tables.attempts(spark, root), tables.known_pairs(spark, root))


def run_known_ips_latest(spark: SparkSession, root: str) -> DataFrame:
    return known_ips_latest(tables.registrations(spark, root))


def run_lookup_known_ip(spark: SparkSession, root: str) -> DataFrame:
    return lookup_known_ip(tables.attempts(spark, root), tables.registrations(spark, root))


def run_lookup_known_ip_asof(spark: SparkSession, root: str) -> DataFrame:
    return lookup_known_ip_asof(tables.attempts(spark, root), tables.registrations(spark, root))


# DuckDB SQL of the lookups, over the tables registered under their own names. The
# shared prefix defines eligible attempts (each seq once) and registrations with keys.
_KEYED = """
WITH att AS (
  SELECT DISTINCT seq, ts, user_id, ip, result,
         coalesce(CAST(user_id AS VARCHAR), 'null') || ':' || coalesce(ip, 'null') AS login_key
  FROM login_attempts WHERE result IS DISTINCT FROM 'FAILURE'
), reg AS (
  SELECT DISTINCT seq, ts, record_key, user_id, ip, result,
         coalesce(CAST(user_id AS VARCHAR), 'null') || ':' || coalesce(ip, 'null') AS login_key
  FROM known_ip_registrations
)
"""

FLAG_KNOWN_SQL = _KEYED + """
SELECT seq, login_key, login_key IN (SELECT login_key FROM reg) AS is_known FROM att
"""

KEEP_UNKNOWN_SQL = _KEYED + """
SELECT seq, login_key FROM att WHERE login_key NOT IN (SELECT login_key FROM reg)
"""

REKEY_BY_USER_SQL = _KEYED + """
SELECT seq, user_id AS record_key, user_id, ip, result FROM att
WHERE login_key NOT IN (SELECT login_key FROM reg)
"""

UNKNOWN_IPS_AGAINST_TABLE_SQL = _KEYED + """
SELECT seq, user_id AS record_key, user_id, ip, result FROM att
WHERE login_key NOT IN (SELECT login_key FROM known_pairs)
"""

KNOWN_IPS_LATEST_SQL = _KEYED + """
SELECT login_key, seq, ts, record_key, user_id, ip, result FROM reg
QUALIFY row_number() OVER (PARTITION BY login_key ORDER BY ts DESC, seq DESC) = 1
"""

LOOKUP_KNOWN_IP_SQL = _KEYED + """
, latest AS (
  SELECT login_key, seq FROM reg
  QUALIFY row_number() OVER (PARTITION BY login_key ORDER BY ts DESC, seq DESC) = 1
)
SELECT a.seq, a.login_key, l.seq AS known_seq FROM att a LEFT JOIN latest l USING (login_key)
"""

LOOKUP_KNOWN_IP_ASOF_SQL = _KEYED + """
, hits AS (
  SELECT a.seq, a.login_key, r.seq AS known_seq, r.ts AS known_ts,
         row_number() OVER (PARTITION BY a.seq ORDER BY r.ts DESC, r.seq DESC) AS rn
  FROM att a LEFT JOIN reg r ON r.login_key = a.login_key AND r.ts <= a.ts
)
SELECT seq, login_key, known_seq, known_ts FROM hits WHERE rn = 1
"""
