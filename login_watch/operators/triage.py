"""Alerts with what an analyst needs to judge them.

- ``alerts_with_context``: what was known about the user and the address before the alert.
- ``alerts_by_network``: whether the address is new or the whole network is.
- ``alerts_after_spraying``: alerts from addresses that had just failed on other accounts.
- ``alerts_hidden_by_miskeyed_registrations``: logins silenced by a suspicious registration.

One user or address may hold a large share of all records. Counts over the earlier records of a
user or address therefore run within (group, hour), and a window over one summary row per hour
carries the total of earlier hours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from login_watch.functions.keys import KIND_ATTEMPT, KIND_REGISTRATION, MICROS_PER_HOUR, is_failure
from login_watch.functions.networks import network_of
from login_watch.operators import detect
from login_watch.session import saved
from login_watch.sources import tables

MICROS_PER_SECOND = 1_000_000


def hour_of(ts: Column | str) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_HOUR))


def sum_before(rows: DataFrame, group: str, order: list[str], value: str) -> DataFrame:
    """``rows`` with ``before``: the sum of ``value`` over the group's rows that come earlier.

    ``order`` begins with the row's timestamp and must tell all rows of a group apart. ``group``
    must not be null.
    """
    rows = rows.withColumn("_hour", hour_of(order[0]))
    earlier_hours = Window.partitionBy(group).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        rows.groupBy(group, "_hour")
        .agg(F.sum(value).alias("_sum"))
        .select(group, "_hour", F.sum("_sum").over(earlier_hours).alias("_carried"))
    )
    inside = Window.partitionBy(group, "_hour").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    total = F.coalesce(F.sum(value).over(inside), F.lit(0)) + F.coalesce("_carried", F.lit(0))
    return rows.join(carried, [group, "_hour"]).withColumn("before", total).drop("_hour", "_carried")


def keys_before(firsts: DataFrame, group: Column, name: str) -> DataFrame:
    """(seq, ``name``) per alert: how many of the group's pair keys began before it.

    Registrations of one instant count as one weighted row, as a bulk import may stamp a whole
    table with the same time.
    """
    rows = firsts.groupBy(
        F.coalesce(group.cast("string"), F.lit("null")).alias("_group"),
        "ts",
        "kind_rank",
        F.when(F.col("kind_rank") == KIND_ATTEMPT, F.col("seq")).alias("seq"),
    ).agg(F.count("*").alias("_keys"))
    counted = sum_before(rows, "_group", ["ts", "kind_rank", "seq"], "_keys")
    return counted.filter(F.col("kind_rank") == KIND_ATTEMPT).select("seq", F.col("before").alias(name))


def _previous_attempts(attempts: DataFrame, alerts: DataFrame) -> DataFrame:
    """(seq, prev) per alert: the (ts, seq) of its user's last eligible attempt before it."""
    columns = [F.coalesce(F.col("user_id").cast("string"), F.lit("null")).alias("_user"), hour_of("ts").alias("_hour"), "ts", "seq"]
    rows = (
        detect.eligible_attempts(attempts).select(*columns, F.lit(False).alias("_alert"))
        .unionByName(alerts.select(*columns, F.lit(True).alias("_alert")))
        .groupBy("_user", "_hour", "ts", "seq")
        .agg(F.max("_alert").alias("_alert"))
    )
    hours = rows.groupBy("_user", "_hour").agg(F.max(F.struct("ts", "seq")).alias("_last"))
    carried = hours.select("_user", "_hour", F.lag("_last").over(Window.partitionBy("_user").orderBy("_hour")).alias("_carried"))
    inside = F.lag(F.struct("ts", "seq")).over(Window.partitionBy("_user", "_hour").orderBy("ts", "seq"))
    found = rows.withColumn("_inside", inside).filter("_alert").join(carried, ["_user", "_hour"])
    return found.select("seq", F.coalesce("_inside", "_carried").alias("prev"))


def alerts_with_context(attempts: DataFrame, registrations: DataFrame) -> DataFrame:
    """Each alert with what came before it.

    - ``user_ips_before``: distinct pair keys among the user's earlier records; 0 marks a first login.
    - ``ip_users_before``: distinct users with an earlier record of the address; many mark a gateway.
    - ``prev_seq``, ``prev_ts``: the user's last eligible attempt before it, null when there is none.

    A missing user counts as one user, and a missing address as the text ``null``. An alert begins its
    pair key, so both counts are its place among the first records of its user's or address's keys.
    These first records are stored once and read for each count.
    """
    firsts = saved(
        detect.first_records(attempts, registrations).select("ts", "kind_rank", "seq", "user_id", "ip"), "first_records"
    )
    alerts = firsts.filter(F.col("kind_rank") == KIND_ATTEMPT).select("seq", "ts", "user_id", "ip")
    return (
        alerts.join(keys_before(firsts, F.col("user_id"), "user_ips_before"), "seq")
        .join(keys_before(firsts, F.col("ip"), "ip_users_before"), "seq")
        .join(_previous_attempts(attempts, alerts), "seq")
        .select(
            "seq", "ts", "user_id", "ip", "user_ips_before", "ip_users_before",
            F.col("prev.seq").alias("prev_seq"), F.col("prev.ts").alias("prev_ts"),
        )
    )


def alerts_by_network(attempts: DataFrame, registrations: DataFrame) -> DataFrame:
    """Alerts per user and network range, and whether the network was new to the user.

    ``new_network`` is true when the user's first record in the network is an attempt: the alerts
    then began with a login from unknown ground. It is false when a registration came first, and null
    for addresses without a network. A network's first record is also the first of its pair key, so
    one aggregate over first records gives both columns.
    """
    firsts = detect.first_records(attempts, registrations).withColumn("network", network_of("ip"))
    first = F.min(F.struct("ts", "kind_rank", "seq"))
    return (
        firsts.groupBy("user_id", "network")
        .agg(F.count(F.when(F.col("kind_rank") == KIND_ATTEMPT, True)).alias("alerts"), first.alias("first"))
        .filter("alerts > 0")
        .select(
            "user_id", "network", "alerts",
            F.when(F.col("network").isNotNull(), F.col("first.kind_rank") == KIND_ATTEMPT).alias("new_network"),
        )
    )


def failure_spans(attempts: DataFrame, window_seconds: int) -> DataFrame:
    """(ip, user_id, start, end): when an address counts as having failed on an account.

    Each failed attempt opens a span of ``window_seconds``; overlapping ones of the same address
    and account are merged, so the spans of a pair are disjoint. ``start`` is the (ts, seq) of the
    first failure, ``end`` the last covered time. Failures are first reduced to one row per hour, in
    which they always overlap, so an account under attack is small before its window.
    """
    failures = attempts.filter(is_failure() & F.col("ip").isNotNull() & F.col("user_id").isNotNull())
    per_hour = failures.groupBy("ip", "user_id", hour_of("ts").alias("hour")).agg(
        F.min(F.struct("ts", "seq")).alias("start"), F.max("ts").alias("last")
    )
    span = F.lit(window_seconds * MICROS_PER_SECOND)
    pair = Window.partitionBy("ip", "user_id").orderBy("hour")
    opens = F.unix_micros("start.ts") - F.unix_micros(F.lag("last").over(pair)) > span
    runs = per_hour.withColumn("run", F.sum(F.coalesce(opens, F.lit(True)).cast("int")).over(pair))
    return runs.groupBy("ip", "user_id", "run").agg(
        F.min("start").alias("start"), F.timestamp_micros(F.unix_micros(F.max("last")) + span).alias("end")
    ).drop("run")


def alerts_after_spraying(attempts: DataFrame, registrations: DataFrame, window_seconds: int = 24 * 3600) -> DataFrame:
    """Alerts from an address that had failed on other users' accounts within ``window_seconds``.

    Such a login is probably credential stuffing that found a working password. ``failed_users`` is
    the number of other users with a failed attempt from the same address (exact text) before the
    alert in order of (ts, seq) and at most the window older. Missing addresses match nothing; for an
    alert without a user, every known user is another one. ``window_seconds`` is at least an hour.

    The number is a running count of open spans per address, less the alert's own user.
    """
    if window_seconds < 3600:
        raise ValueError("window_seconds must be at least 3600")
    spans = failure_spans(attempts, window_seconds)
    alerts = detect.detect_unknown_ips(attempts, registrations).filter("ip is not null").select("seq", "ts", "user_id", "ip")
    # At one time, failures and alerts go by seq, and a span that ends there is still open for all of them.
    events = (
        spans.select("ip", F.col("start.ts").alias("ts"), F.lit(0).alias("closes"), F.col("start.seq").alias("seq"), F.lit(1).alias("change"))
        .unionByName(spans.groupBy("ip", F.col("end").alias("ts")).agg((-F.count("*")).cast("int").alias("change"))
                     .select("ip", "ts", F.lit(1).alias("closes"), F.lit(None).cast("bigint").alias("seq"), "change"))
        .unionByName(alerts.select("ip", "ts", F.lit(0).alias("closes"), "seq", F.lit(0).alias("change")))
    )
    open_spans = sum_before(events, "ip", ["ts", "closes", "seq"], "change").filter("change = 0 and before > 0").select("seq", "before")
    own = (
        alerts.join(spans, ["ip", "user_id"])
        .filter((F.col("start") < F.struct("ts", "seq")) & (F.col("end") >= F.col("ts")))
        .select("seq", F.lit(1).alias("own"))
    )
    counted = alerts.join(open_spans, "seq").join(own, "seq", "left")
    return counted.withColumn("failed_users", F.col("before") - F.coalesce("own", F.lit(0))).filter("failed_users > 0").select(
        "seq", "ts", "user_id", "ip", "failed_users"
    )


def alerts_hidden_by_miskeyed_registrations(attempts: DataFrame, registrations: DataFrame) -> DataFrame:
    """Logins that stayed silent only because of a registration under another user's message key.

    Someone who can write to the registration feed may plant an address for a user; the message key
    then often differs from the user inside. A row is an eligible attempt that would alert if such
    registrations were ignored, with the first of them. Both first records of a pair key come from
    one aggregate.
    """
    order = [F.col("ts"), F.col("kind_rank"), F.col("seq")]
    miskeyed = (F.col("kind_rank") == KIND_REGISTRATION) & ~F.col("record_key").eqNullSafe(F.col("user_id"))
    firsts = detect.detection_records(attempts, registrations).groupBy("login_key").agg(
        F.min(F.when(~miskeyed, F.struct(*order, "user_id", "ip"))).alias("a"),
        F.min(F.when(miskeyed, F.struct(*order, "record_key"))).alias("r"),
    )
    # At equal times the registration comes first.
    hidden = firsts.filter((F.col("a.kind_rank") == KIND_ATTEMPT) & (F.col("r.ts") <= F.col("a.ts")))
    return hidden.select(
        "a.seq", "a.ts", "a.user_id", "a.ip",
        F.col("r.seq").alias("registration_seq"), F.col("r.ts").alias("registration_ts"), "r.record_key",
    )


def run_alerts_with_context(spark: SparkSession, root: str) -> DataFrame:
    return alerts_with_context(tables.attempts(spark, root), tables.registrations(spark, root))


def run_alerts_by_network(spark: SparkSession, root: str) -> DataFrame:
    return alerts_by_network(tables.attempts(spark, root), tables.registrations(spark, root))


def run_alerts_after_spraying(spark: SparkSession, root: str) -> DataFrame:
    return alerts_after_spraying(tables.attempts(spark, root), tables.registrations(spark, root))


def run_alerts_hidden_by_miskeyed_registrations(spark: SparkSession, root: str) -> DataFrame:
    return alerts_hidden_by_miskeyed_registrations(tables.attempts(spark, root), tables.registrations(spark, root))


# DuckDB SQL of the queries above, over the tables registered under their own names.
_RECORDS = """
WITH recs AS (
  SELECT DISTINCT ts, 1 AS kind_rank, seq, NULL::INTEGER AS record_key, user_id, ip FROM login_attempts
  WHERE result IS DISTINCT FROM 'FAILURE'
  UNION ALL
  SELECT DISTINCT ts, 0 AS kind_rank, seq, record_key, user_id, ip FROM known_ip_registrations
), keyed AS (
  SELECT *, coalesce(CAST(user_id AS VARCHAR), 'null') || ':' || coalesce(ip, 'null') AS login_key
  FROM recs
), firsts AS (
  SELECT * FROM keyed
  QUALIFY row_number() OVER (PARTITION BY login_key ORDER BY ts, kind_rank, seq) = 1
)
"""

ALERTS_WITH_CONTEXT_SQL = _RECORDS + """
, counted AS (
  SELECT *,
         row_number() OVER (PARTITION BY user_id ORDER BY ts, kind_rank, seq) - 1 AS user_ips_before,
         row_number() OVER (PARTITION BY coalesce(ip, 'null') ORDER BY ts, kind_rank, seq) - 1 AS ip_users_before
  FROM firsts
), previous AS (
  SELECT seq, lag(seq) OVER w AS prev_seq, lag(ts) OVER w AS prev_ts FROM recs WHERE kind_rank = 1
  WINDOW w AS (PARTITION BY user_id ORDER BY ts, seq)
)
SELECT seq, ts, user_id, ip, user_ips_before, ip_users_before, prev_seq, prev_ts
FROM counted JOIN previous USING (seq) WHERE kind_rank = 1
"""

ALERTS_BY_NETWORK_SQL = _RECORDS + r"""
, texts AS (
  SELECT *, trim(ip, ' ') AS t, '([0-9a-fA-F]{1,4}(:[0-9a-fA-F]{1,4})*)?' AS part FROM firsts
), split AS (
  SELECT *,
         list_filter(string_split(string_split(t, '::')[1], ':'), lambda x: x <> '') AS head,
         list_filter(string_split(coalesce(string_split(t, '::')[2], ''), ':'), lambda x: x <> '') AS tail
  FROM texts
), networks AS (
  SELECT *, CASE
    WHEN regexp_full_match(t, '((25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])(\.|$)){4}') AND NOT ends_with(t, '.')
      THEN regexp_extract(t, '^[0-9]+\.[0-9]+\.[0-9]+') || '.0/24'
    WHEN regexp_full_match(t, part || '::' || part) AND len(head) + len(tail) <= 7
      OR regexp_full_match(t, '[0-9a-fA-F]{1,4}(:[0-9a-fA-F]{1,4}){7}')
      THEN array_to_string(list_transform(
             (head || list_transform(range(8 - len(head) - len(tail)), lambda i: '0') || tail)[1:4],
             lambda g: regexp_replace(lower(g), '^0+(.)', '\1')), ':') || '::/64'
    END AS network
  FROM split
)
SELECT user_id, network, count(*) FILTER (WHERE kind_rank = 1) AS alerts,
       CASE WHEN network IS NOT NULL THEN arg_min(kind_rank, (ts, kind_rank, seq)) = 1 END AS new_network
FROM networks GROUP BY user_id, network HAVING alerts > 0
"""

ALERTS_AFTER_SPRAYING_SQL = _RECORDS + """
SELECT a.seq, a.ts, a.user_id, a.ip, count(DISTINCT f.user_id) AS failed_users
FROM firsts a JOIN login_attempts f
  ON f.ip = a.ip AND f.result = 'FAILURE' AND f.user_id IS DISTINCT FROM a.user_id AND f.user_id IS NOT NULL
 AND (f.ts < a.ts OR f.ts = a.ts AND f.seq < a.seq) AND f.ts >= a.ts - INTERVAL 24 HOUR
WHERE a.kind_rank = 1
GROUP BY ALL
"""

ALERTS_HIDDEN_BY_MISKEYED_REGISTRATIONS_SQL = _RECORDS + """
, marked AS (
  SELECT *, kind_rank = 0 AND record_key IS DISTINCT FROM user_id AS miskeyed FROM keyed
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY login_key, miskeyed ORDER BY ts, kind_rank, seq) AS place FROM marked
)
SELECT a.seq, a.ts, a.user_id, a.ip, r.seq AS registration_seq, r.ts AS registration_ts, r.record_key
FROM ranked a JOIN ranked r USING (login_key)
WHERE NOT a.miskeyed AND a.place = 1 AND a.kind_rank = 1 AND r.miskeyed AND r.place = 1 AND r.ts <= a.ts
"""
