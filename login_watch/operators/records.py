"""Record-level operators on the decoded feeds: de-duplication, eligibility, keys,
message encoding and the opt-in audit trail."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from login_watch.functions.keys import is_eligible, key_hex, login_json, pair_key
from login_watch.sources import tables


def dedupe_by_seq(df: DataFrame) -> DataFrame:
    """One row per ``seq``: redelivered copies share a seq and are identical rows.

    Because copies are identical, removing them is ``distinct()``: a hash aggregate
    keyed by the whole row, with no per-column buffers, combined map-side. Its exchange
    is spread by ``seq``, which is nearly unique, so it is never skewed.
    (``dropDuplicates(["seq"])`` would keep the other columns through ``first()``
    buffers and fall back to a sort-based aggregate.)
    """
    return df.distinct()


def dedupe_redelivered_attempts(attempts: DataFrame) -> DataFrame:
    """Each attempt once; rows with different seq stay apart even when otherwise equal."""
    return dedupe_by_seq(attempts).select("seq", "ts", "partition", "user_id", "ip", "result")


def drop_null_and_failed(attempts: DataFrame) -> DataFrame:
    """Attempts that may alert: everything but an exact FAILURE, each seq once."""
    return dedupe_by_seq(attempts.filter(is_eligible("result")).select("seq", "user_id", "ip", "result"))


def key_by_user_ip(attempts: DataFrame, registrations: DataFrame) -> DataFrame:
    """Pair key of every record of both feeds, failed attempts included."""
    a = attempts.select(F.lit("attempts").alias("feed"), "seq", pair_key().alias("login_key"))
    r = registrations.select(F.lit("known_ips").alias("feed"), "seq", pair_key().alias("login_key"))
    return a.unionByName(r).distinct()


def encode_login_records(attempts: DataFrame) -> DataFrame:
    """Message form of each record: 4-byte user key as hex, compact JSON value."""
    return dedupe_by_seq(attempts.select("seq", "user_id", "ip", "result")).select(
        "seq", key_hex("user_id").alias("key_hex"), login_json().alias("value")
    )


def record_line(
    user_id: str = "user_id", ip: str = "ip", result: str = "result"
) -> F.Column:
    """Readable text of a record, ``UserLoginAttempt{userId=U, ip='I', result=R}``.

    A null value prints as ``null``; the result prints only when it is a known name.
    """
    known_result = F.when(F.col(result).isin("SUCCESS", "FAILURE"), F.col(result))
    return F.format_string(
        "UserLoginAttempt{userId=%s, ip='%s', result=%s}",
        F.coalesce(F.col(user_id).cast("string"), F.lit("null")),
        F.coalesce(F.col(ip), F.lit("null")),
        F.coalesce(known_result, F.lit("null")),
    )


def audit_input_records(
    attempts: DataFrame,
    registrations: DataFrame,
    enabled: bool = False,
    observation: Observation | None = None,
) -> DataFrame:
    """One readable line per decoded record of both feeds, before any filtering.

    Off unless ``enabled``; when off the result is empty and nothing is read. Pass an
    ``Observation`` to receive per-feed record counts once the result is computed.
    """
    a = attempts.select(
        F.lit("attempts").alias("feed"),
        "seq",
        F.lit(None).cast("int").alias("record_key"),
        record_line().alias("line"),
    )
    r = registrations.select(
        F.lit("known_ips").alias("feed"),
        "seq",
        F.col("record_key").cast("int").alias("record_key"),
        record_line().alias("line"),
    )
    out = a.unionByName(r).distinct()
    if not enabled:
        return out.limit(0)
    if observation is not None:
        out = out.observe(
            observation,
            F.count(F.when(F.col("feed") == "attempts", True)).alias("attempts"),
            F.count(F.when(F.col("feed") == "known_ips", True)).alias("known_ips"),
        )
    return out


def run_dedupe_redelivered_attempts(spark: SparkSession, root: str) -> DataFrame:
    return dedupe_redelivered_attempts(tables.attempts(spark, root))


def run_drop_null_and_failed(spark: SparkSession, root: str) -> DataFrame:
    return drop_null_and_failed(tables.attempts(spark, root))


def run_key_by_user_ip(spark: SparkSession, root: str) -> DataFrame:
    return key_by_user_ip(tables.attempts(spark, root), tables.registrations(spark, root))


def run_encode_login_records(spark: SparkSession, root: str) -> DataFrame:
    return encode_login_records(tables.attempts(spark, root))


def run_audit_input_records(spark: SparkSession, root: str) -> DataFrame:
    return audit_input_records(tables.attempts(spark, root), tables.registrations(spark, root), enabled=True)


# DuckDB SQL of the record-level operators, over the tables registered under their names.
DEDUPE_REDELIVERED_ATTEMPTS_SQL = """
SELECT DISTINCT seq, ts, partition, user_id, ip, result FROM login_attempts
"""

DROP_NULL_AND_FAILED_SQL = """
SELECT DISTINCT seq, user_id, ip, result FROM login_attempts
WHERE result IS DISTINCT FROM 'FAILURE'
"""

KEY_BY_USER_IP_SQL = """
SELECT DISTINCT 'attempts' AS feed, seq,
       coalesce(CAST(user_id AS VARCHAR), 'null') || ':' || coalesce(ip, 'null') AS login_key
FROM login_attempts
UNION ALL
SELECT DISTINCT 'known_ips' AS feed, seq,
       coalesce(CAST(user_id AS VARCHAR), 'null') || ':' || coalesce(ip, 'null') AS login_key
FROM known_ip_registrations
"""

ENCODE_LOGIN_RECORDS_SQL = """
SELECT DISTINCT seq,
       CASE WHEN user_id IS NOT NULL
            THEN printf('%08X', CAST(user_id AS BIGINT) & 4294967295) END AS key_hex,
       '{' || concat_ws(',',
                        '"user_id":' || CAST(user_id AS VARCHAR),
                        '"ip":' || CAST(to_json(ip) AS VARCHAR),
                        '"result":' || CAST(to_json(result) AS VARCHAR)) || '}' AS value
FROM login_attempts
"""

AUDIT_INPUT_RECORDS_SQL = """
SELECT DISTINCT 'attempts' AS feed, seq, CAST(NULL AS INTEGER) AS record_key,
       'UserLoginAttempt{userId=' || coalesce(CAST(user_id AS VARCHAR), 'null') || ', ip=''' ||
       coalesce(ip, 'null') || ''', result=' ||
       coalesce(CASE WHEN result IN ('SUCCESS', 'FAILURE') THEN result END, 'null') || '}' AS line
FROM login_attempts
UNION ALL
SELECT DISTINCT 'known_ips' AS feed, seq, record_key,
       'UserLoginAttempt{userId=' || coalesce(CAST(user_id AS VARCHAR), 'null') || ', ip=''' ||
       coalesce(ip, 'null') || ''', result=' ||
       coalesce(CASE WHEN result IN ('SUCCESS', 'FAILURE') THEN result END, 'null') || '}' AS line
FROM known_ip_registrations
"""
