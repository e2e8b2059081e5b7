"""Operational reports built on the detection rules.

Reports never re-implement detection: they start from the first record of each pair key
(``detect.first_records``) or from eligible attempts marked as alert or not
(``mark_alerts``). Counts are per distinct ``seq``; copies (identical rows) are removed by
a ``distinct`` before any per-user, per-day or per-key grouping, so every exchange is
either spread by a nearly unique value or preceded by a map-side partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from login_watch.functions.keys import (
    KIND_ATTEMPT,
    KIND_REGISTRATION,
    is_eligible,
    is_failure,
    pair_key,
    utc_day,
)
from login_watch.operators import detect
from login_watch.operators.lookup import join_per_key
from login_watch.sources import tables

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"


def mark_alerts(attempts: DataFrame, registrations: DataFrame) -> DataFrame:
    """One row per eligible attempt (distinct seq) with ``is_alert``.

    Eligible attempts and the alerts are unioned and grouped by the attempt's columns
    (copies are identical rows), which removes copies and marks alerts in one hash
    aggregate whose exchange is spread by the nearly unique ``seq``.
    """
    alerts = detect.detect_unknown_ips(attempts, registrations).select(
        "seq", "ts", "user_id", "ip", F.lit(1).alias("alert_flag")
    )
    eligible = detect.eligible_attempts(attempts).select(
        "seq", "ts", "user_id", "ip", F.lit(0).alias("alert_flag")
    )
    return (
        eligible.unionByName(alerts)
        .groupBy("seq", "ts", "user_id", "ip")
        .agg((F.max("alert_flag") == 1).alias("is_alert"))
    )


def alert_counts_daily(attempts: DataFrame, registrations: DataFrame) -> DataFrame:
    """Per UTC day with eligible attempts: eligible attempts, alerts, alerted users."""
    marked = mark_alerts(attempts, registrations)
    return marked.groupBy(utc_day("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("eligible_attempts"),
        F.count(F.when(F.col("is_alert"), True)).alias("alerts"),
        F.count_distinct(F.when(F.col("is_alert"), F.col("user_id"))).alias("alert_users"),
    )


def alerts_per_user(attempts: DataFrame, registrations: DataFrame) -> DataFrame:
    """Per user with eligible attempts (null user as its own row): attempts, alerts and
    the first and last alert time."""
    marked = mark_alerts(attempts, registrations)
    alert_ts = F.when(F.col("is_alert"), F.col("ts"))
    return marked.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("eligible_attempts"),
        F.count(F.when(F.col("is_alert"), True)).alias("alerts"),
        F.min(alert_ts).alias("first_alert_ts"),
        F.max(alert_ts).alias("last_alert_ts"),
    )


def rank_top(df: DataFrame, n: int, order: list[Column], rank_name: str = "rank") -> DataFrame:
    """Top ``n`` rows by ``order`` with a gap-free rank starting at 1.

    ``orderBy().limit()`` plans a per-partition top-n followed by a merge of at most ``n``
    rows per partition, so only the winners leave their tasks; the rank is numbered over
    those ``n`` rows alone.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_alerted_users(attempts: DataFrame, registrations: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` users with most alerts, ties by user id; with their distinct alert IPs."""
    alerts = detect.detect_unknown_ips(attempts, registrations).filter(F.col("user_id").isNotNull())
    per_user = alerts.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("alerts"), F.count_distinct("ip").alias("distinct_ips")
    )
    ranked = rank_top(per_user, n, [F.col("alerts").desc(), F.col("user_id").asc()])
    return ranked.select("rank", "user_id", "alerts", "distinct_ips")


def shared_ip_top(attempts: DataFrame, registrations: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` addresses used by the most distinct users, over eligible attempts and
    registrations, with their attempt and registration counts."""
    recs = detect.detection_records(attempts, registrations).filter(F.col("ip").isNotNull())
    # Each record once (copies share kind and seq); then one row per (ip, user) for users.
    once = recs.select("ip", "user_id", "kind_rank", "seq").distinct()
    per_ip = once.groupBy("ip").agg(
        F.count(F.when(F.col("kind_rank") == KIND_ATTEMPT, True)).alias("attempts"),
        F.count(F.when(F.col("kind_rank") == KIND_REGISTRATION, True)).alias("registrations"),
    )
    users = (
        once.filter(F.col("user_id").isNotNull())
        .select("ip", "user_id")
        .distinct()
        .groupBy("ip")
        .agg(F.count(F.lit(1)).alias("users"))
    )
    per_ip = per_ip.join(users, "ip", "left").withColumn("users", F.coalesce("users", F.lit(0)))
    ranked = rank_top(per_ip, n, [F.col("users").desc(), F.col("ip").asc()])
    return ranked.select(
        "rank", "ip", F.col("users").cast("bigint").alias("users"), "attempts", "registrations"
    )


def known_pair_growth_daily(attempts: DataFrame, registrations: DataFrame) -> DataFrame:
    """Pairs learned per UTC day, split by how, with the running total of learned pairs.

    The running total is a window over the per-day rows, one row per day.
    """
    firsts = detect.first_records(attempts, registrations)
    daily = firsts.groupBy(utc_day("ts").alias("day")).agg(
        F.count(F.when(F.col("kind_rank") == KIND_REGISTRATION, True)).alias("from_registrations"),
        F.count(F.when(F.col("kind_rank") == KIND_ATTEMPT, True)).alias("from_alerts"),
    )
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn(
        "total_pairs", F.sum(F.col("from_registrations") + F.col("from_alerts")).over(running)
    )


def running_max_before(
    df: DataFrame, group: str, order: str, value: str, bucket_size: int = 1 << 20
) -> DataFrame:
    """Adds ``prev_max``: the max of ``value`` over rows of the same ``group`` with a
    smaller ``order`` (null when there are none).

    A running window over a whole group would run in one task, and a source partition
    can hold a large share of all records. The order is cut into buckets of
    ``bucket_size``: a window inside each (group, bucket) gives the running max within the
    bucket, and a window over one summary row per (group, bucket) carries the max of all
    earlier buckets.
    """
    bucket = F.floor(F.col(order) / F.lit(bucket_size))
    df = df.withColumn("_bucket", bucket)
    carry = (
        df.groupBy(group, "_bucket")
        .agg(F.max(value).alias("_bucket_max"))
        .withColumn(
            "_carry",
            F.max("_bucket_max").over(
                Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .select(group, "_bucket", "_carry")
    )
    inside = Window.partitionBy(group, "_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        df.withColumn("_inside", F.max(value).over(inside))
        .join(carry, [group, "_bucket"], "left")
        .withColumn("prev_max", F.greatest("_inside", "_carry"))
        .drop("_bucket", "_inside", "_carry")
    )


def late_arrival_report(attempts: DataFrame, bucket_size: int = 1 << 20) -> DataFrame:
    """Per source partition: records, late records (ts earlier than a record with
    smaller seq) and the greatest lateness in seconds."""
    once = attempts.select("partition", "seq", "ts").distinct()
    prev = running_max_before(once, "partition", "seq", "ts", bucket_size)
    late_by = F.when(
        F.col("ts") < F.col("prev_max"),
        (F.unix_micros("prev_max") - F.unix_micros("ts")) / F.lit(1_000_000.0),
    )
    return prev.groupBy("partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(late_by).alias("late"),
        F.coalesce(F.max(late_by), F.lit(0.0)).alias("max_lateness_seconds"),
    )


def first_times(attempts: DataFrame, registrations: DataFrame) -> DataFrame:
    """Per pair key: ``reg_ts``, the time of its earliest registration, and ``first_att``,
    the (ts, seq) of its first eligible attempt; null where there is none."""
    att = detect.eligible_attempts(attempts).select(
        pair_key().alias("login_key"),
        F.lit(None).cast("timestamp").alias("reg_ts"),
        F.struct("ts", "seq").alias("first_att"),
    )
    reg = registrations.select(
        pair_key().alias("login_key"), F.col("ts").alias("reg_ts"), F.lit(None).alias("first_att")
    )
    return att.unionByName(reg).groupBy("login_key").agg(
        F.min("reg_ts").alias("reg_ts"), F.min("first_att").alias("first_att")
    )


def registration_hits_daily(attempts: DataFrame, registrations: DataFrame) -> DataFrame:
    """Per UTC day: eligible attempts spared by an earlier registration (covered), repeats
    of a pair seen earlier, and alerts. The three sum to the day's eligible attempts.

    Both conditions reduce to per-key aggregates (the earliest registration, the first
    eligible attempt), so no running window over a key is needed.
    """
    att = (
        detect.eligible_attempts(attempts)
        .select("seq", "ts", "user_id", "ip")
        .distinct()
        .withColumn("login_key", pair_key())
    )
    j = join_per_key(att, first_times(attempts, registrations))
    covered = F.col("reg_ts").isNotNull() & (F.col("reg_ts") <= F.col("ts"))
    repeat = ~covered & (F.col("first_att") < F.struct("ts", "seq"))
    return j.groupBy(utc_day("ts").alias("day")).agg(
        F.count(F.when(covered, True)).alias("covered"),
        F.count(F.when(repeat, True)).alias("repeat"),
        F.count(F.when(~covered & ~repeat, True)).alias("alerts"),
    )


def fold_ip(ip: Column | str = "ip") -> Column:
    """Address with surrounding spaces removed and ASCII letters lower-cased."""
    c = F.col(ip) if isinstance(ip, str) else ip
    return F.translate(F.trim(c), ASCII_UPPER, ASCII_LOWER)


def ip_text_variants(attempts: DataFrame, registrations: DataFrame) -> DataFrame:
    """Per user and folded address: the exact texts that fold together, when there are
    at least two, and how many records use them."""
    recs = (
        detect.detection_records(attempts, registrations)
        .filter(F.col("user_id").isNotNull() & F.col("ip").isNotNull())
        .select("user_id", "ip", "kind_rank", "seq")
        .distinct()
        .withColumn("folded_ip", fold_ip("ip"))
    )
    grouped = recs.groupBy("user_id", "folded_ip").agg(
        F.array_sort(F.collect_set("ip")).alias("variants"), F.count(F.lit(1)).alias("records")
    )
    return grouped.filter(F.size("variants") >= 2).select("user_id", "folded_ip", "variants", "records")


def login_pair_summary(attempts: DataFrame, registrations: DataFrame) -> DataFrame:
    """Per pair key: eligible, failed and registration counts, and the first record
    among eligible attempts and registrations (null when the key only failed)."""
    a = attempts.select(
        "seq",
        "ts",
        "user_id",
        "ip",
        F.when(is_failure(), F.lit(2)).otherwise(F.lit(KIND_ATTEMPT)).alias("kind_rank"),
    )
    r = registrations.select("seq", "ts", "user_id", "ip", F.lit(KIND_REGISTRATION).alias("kind_rank"))
    # Registration and attempt seq values may coincide, so copies are matched per feed.
    feed = F.when(F.col("kind_rank") == KIND_REGISTRATION, F.lit(0)).otherwise(F.lit(1))
    once = (
        a.unionByName(r)
        .withColumn("feed", feed)
        .distinct()
        .withColumn("login_key", pair_key())
    )
    counts_for = F.when(F.col("kind_rank") != 2, F.struct("ts", "kind_rank", "seq"))
    s = once.groupBy("login_key").agg(
        F.count(F.when(F.col("kind_rank") == KIND_ATTEMPT, True)).alias("eligible_attempts"),
        F.count(F.when(F.col("kind_rank") == 2, True)).alias("failed_attempts"),
        F.count(F.when(F.col("kind_rank") == KIND_REGISTRATION, True)).alias("registrations"),
        F.min(counts_for).alias("first"),
    )
    first_kind = (
        F.when(F.col("first.kind_rank") == KIND_ATTEMPT, F.lit("attempt"))
        .when(F.col("first.kind_rank") == KIND_REGISTRATION, F.lit("registration"))
    )
    return s.select(
        "login_key",
        "eligible_attempts",
        "failed_attempts",
        "registrations",
        first_kind.alias("first_kind"),
        F.col("first.seq").alias("first_seq"),
        F.col("first.ts").alias("first_ts"),
        F.coalesce(F.col("first.kind_rank") == KIND_ATTEMPT, F.lit(False)).alias("alerted"),
    )


def replay_alerts_by_offset(
    attempts: DataFrame, registrations: DataFrame, bucket_size: int = 1 << 20
) -> DataFrame:
    """Alerts recomputed in the order a partition consumer sees records.

    A consumer reads each source partition in offset order, so a record with a late
    timestamp is handled when it arrives: at the greatest ts its partition has shown so
    far (``processed_ts``). Detection then orders records by processed_ts, registrations
    first, then seq. ``alert_by_ts`` tells whether the timestamp-ordered backfill alerts
    the same attempt, so the rows where it is false are the alerts that late
    timestamps create.
    """

    def consumer_time(df: DataFrame) -> DataFrame:
        prev = running_max_before(df, "partition", "seq", "ts", bucket_size)
        return prev.withColumn("processed_ts", F.greatest("ts", "prev_max")).drop("prev_max")

    a = consumer_time(attempts.distinct())
    r = consumer_time(registrations.distinct())
    att =detect.eligible_attempts(a).select(
        F.col("processed_ts").alias("ts"),
        F.lit(KIND_ATTEMPT).alias("kind_rank"),
        "seq",
        F.col("ts").alias("event_ts"),
        "user_id",
        "ip",
        "result",
    )
    reg = r.select(
        F.col("processed_ts").alias("ts"),
        F.lit(KIND_REGISTRATION).alias("kind_rank"),
        "seq",
        F.col("ts").alias("event_ts"),
        "user_id",
        "ip",
        "result",
    )
    firsts = detect.first_record_per_key(att.unionByName(reg).withColumn("login_key", pair_key()))
    by_offset = firsts.filter(F.col("kind_rank") == KIND_ATTEMPT).select(
        "seq", F.col("event_ts").alias("ts"), F.col("ts").alias("processed_ts"), "user_id", "ip", "result"
    )
    by_ts = detect.detect_unknown_ips(attempts, registrations).select(
        "seq", F.lit(True).alias("alert_by_ts")
    )
    return by_offset.join(by_ts, "seq", "left").withColumn(
        "alert_by_ts", F.coalesce("alert_by_ts", F.lit(False))
    )


def detect_unknown_ips_with_writeback_lag(
    attempts: DataFrame, registrations: DataFrame, lag_seconds: float = 1.0
) -> DataFrame:
    """Alerts as the broker round trip produces them: learning lags by ``lag_seconds``.

    The write-back of an alert becomes known only ``lag_seconds`` after the alerting
    attempt. Per pair key, the first eligible attempt alerts unless a registration came
    at or before it; then every further eligible attempt before the earliest
    registration and strictly within the lag of that first alert alerts too. Only the
    first alert's write-back matters, since it lands before any later one. ``extra`` marks
    the alerts a lag-free detector would not raise. All conditions are per-key
    aggregates joined back to the attempts.
    """
    att = (
        detect.eligible_attempts(attempts)
        .select("seq", "ts", "user_id", "ip", "result")
        .distinct()
        .withColumn("login_key", pair_key())
    )
    j = join_per_key(att, first_times(attempts, registrations))
    lag_micros = int(round(lag_seconds * 1_000_000))
    learned_at = F.timestamp_micros(F.unix_micros("first_att.ts") + F.lit(lag_micros))
    not_covered = F.col("reg_ts").isNull() | (F.col("reg_ts") > F.col("ts"))
    first_alerted = F.col("reg_ts").isNull() | (F.col("reg_ts") > F.col("first_att.ts"))
    is_first = F.col("first_att.seq") == F.col("seq")
    alerts = j.filter(not_covered & first_alerted & (is_first | (F.col("ts") < learned_at)))
    return alerts.select("seq", "ts", "user_id", "ip", "result", (~is_first).alias("extra"))


def alert_bursts(
    attempts: DataFrame, registrations: DataFrame, window_seconds: int = 3600, min_alerts: int = 3
) -> DataFrame:
    """Users with at least ``min_alerts`` alerts within ``window_seconds``: a taken-over
    account or a device roaming across networks.

    For every alert of a user, the burst ending there counts the user's alerts with ts in
    (ts - window, ts]. Time is cut into buckets of one window, so each such span touches
    only the alert's bucket and the one before; each alert is also copied into the next
    bucket, and a range window within (user, bucket) counts the span. The work per task
    is bounded by one user's alerts in two buckets. One row per user whose largest burst
    reaches ``min_alerts``: the burst size, the end of its first densest span, and the
    user's total alerts.
    """
    span = int(window_seconds) * 1_000_000
    alerts = (
        detect.detect_unknown_ips(attempts, registrations)
        .filter(F.col("user_id").isNotNull())
        .select("user_id", "ts", F.unix_micros("ts").alias("micros"))
    )
    bucket = F.floor(F.col("micros") / F.lit(span))
    own = alerts.withColumn("bucket", bucket).withColumn("own", F.lit(True))
    carried = alerts.withColumn("bucket", bucket + 1).withColumn("own", F.lit(False))
    within = Window.partitionBy("user_id", "bucket").orderBy("micros").rangeBetween(-(span - 1), 0)
    bursts = (
        own.unionByName(carried)
        .withColumn("burst", F.count(F.lit(1)).over(within))
        .filter(F.col("own"))
    )
    totals = alerts.groupBy("user_id").agg(F.count(F.lit(1)).alias("alerts"))
    densest = detect.first_row_per_key(
        bursts.select("user_id", "burst", "ts"), "user_id", [F.col("burst").desc(), F.col("ts").asc()]
    )
    return (
        densest.filter(F.col("burst") >= min_alerts)
        .join(totals, "user_id")
        .select(
            "user_id",
            F.col("burst").cast("bigint").alias("max_alerts_in_window"),
            F.col("ts").alias("window_end"),
            "alerts",
        )
    )


def failed_then_new_ip(
    attempts: DataFrame, registrations: DataFrame, window_seconds: int = 3600
) -> DataFrame:
    """Alerts preceded by failed attempts of the same user from other addresses within
    ``window_seconds``: guessing from several places, then a success from a new one.

    For each alert, ``failed_elsewhere`` counts the user's failed attempts (result
    exactly FAILURE, each seq once) with ts in (ts - window, ts] that came before it in
    order of (ts, seq) and whose address differs from the alert's (null matches null). It
    is all such failures minus those from the alert's own address. Only alerts with at
    least one such failure are returned.

    Time is cut into buckets of one window. A failure adds one at its own time and takes
    it back one window later, in the next bucket, so one running sum within (user, bucket)
    counts the failures that are still recent. Only alerts with any are then joined to the
    failures of their own address, by bucket. A task sorts its narrow rows once, and at
    most one user's records of two buckets must meet.
    """
    span = int(window_seconds) * 1_000_000
    micros = F.unix_micros("ts").alias("micros")
    bucket = F.floor(F.col("micros") / F.lit(span))
    alerts = (
        detect.detect_unknown_ips(attempts, registrations)
        .filter(F.col("user_id").isNotNull())
        .select("user_id", micros, "seq", F.lit(0).alias("change"), "ip", "result")
    )
    failures = attempts.filter(is_failure() & F.col("user_id").isNotNull()).select(
        "seq", micros, "user_id", "ip"
    )
    once = failures.distinct()
    begun = once.select("user_id", "micros", "seq", F.lit(1).alias("change"))
    # A null seq sorts first: at equal times a failure has expired before an alert is counted.
    expired = once.select(
        "user_id",
        (F.col("micros") + span).alias("micros"),
        F.lit(None).cast("bigint").alias("seq"),
        F.lit(-1).alias("change"),
    )
    changes = (
        alerts.unionByName(begun, allowMissingColumns=True)
        .unionByName(expired, allowMissingColumns=True)
        .withColumn("bucket", bucket)
    )
    # All failures of the bucket before, plus every change up to the row.
    ordered = Window.partitionBy("user_id", "bucket").orderBy("micros", "seq", "change")
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    so_far = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = F.count(F.when(F.col("change") < 0, True)).over(whole)
    preceded = (
        changes.withColumn("failed", carried + F.sum("change").over(so_far))
        .filter((F.col("change") == 0) & (F.col("failed") > 0))
        .withColumn("bucket", F.explode(F.array(F.col("bucket") - 1, F.col("bucket"))))
    )
    own = failures.select(
        F.col("user_id").alias("own_user"),
        F.col("ip").alias("own_ip"),
        F.col("micros").alias("own_micros"),
        F.col("seq").alias("own_seq"),
        bucket.alias("own_bucket"),
    )
    same_address = (
        (F.col("user_id") == F.col("own_user"))
        & F.col("ip").eqNullSafe(F.col("own_ip"))
        & (F.col("bucket") == F.col("own_bucket"))
        & (F.col("own_micros") > F.col("micros") - span)
        & (F.struct("own_micros", "own_seq") < F.struct("micros", "seq"))
    )
    # Copies of a failure are left in until here, where few rows remain.
    same = F.when(F.col("own_user").isNotNull(), F.struct("own_micros", "own_seq"))
    counted = (
        preceded.join(own, same_address, "left")
        .groupBy("seq", "micros", "user_id", "ip", "result", "failed")
        .agg(F.count_distinct(same).alias("failed_same"))
        .withColumn("failed_elsewhere", F.col("failed") - F.col("failed_same"))
    )
    return counted.filter(F.col("failed_elsewhere") > 0).select(
        "seq", F.timestamp_micros("micros").alias("ts"), "user_id", "ip", "result", "failed_elsewhere"
    )


def approx_distinct_known_pairs(attempts: DataFrame, registrations: DataFrame) -> DataFrame:
    """HyperLogLog++ estimate of the number of pairs the detector state holds.

    ``rsd`` 0.5% keeps the estimate well inside 2% of the exact count.
    """
    keys = detect.detection_records(attempts, registrations).select("login_key")
    return keys.agg(F.approx_count_distinct("login_key", rsd=0.005).cast("double").alias("est_pairs"))


def approx_distinct_ips_per_user(attempts: DataFrame) -> DataFrame:
    """Per user, the number of distinct addresses of eligible attempts.

    The figure must hold within 5% for every user, and most users have a handful of
    addresses, where a single HyperLogLog register collision is already off by more
    than that. The count is therefore exact and still cheap: distinct (user, address)
    pairs first, then a count per user, both combined map-side, so a user with
    thousands of addresses is spread over the first exchange.
    """
    rows = attempts.filter(is_eligible() & F.col("user_id").isNotNull() & F.col("ip").isNotNull())
    pairs = rows.select("user_id", "ip").distinct()
    return pairs.groupBy("user_id").agg(F.count(F.lit(1)).cast("double").alias("est_ips"))


def approx_heavy_ips(attempts: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Addresses behind at least ``min_share`` of eligible attempts.

    Counts are exact: a grouped count per address, null included, whose sum is the total of
    eligible attempts. Both uses of the counts share one scan and shuffle.
    """
    once = detect.eligible_attempts(attempts).select("seq", "ip").distinct()
    per_ip = once.groupBy("ip").agg(F.count(F.lit(1)).alias("n"))
    total = per_ip.select(F.sum("n")).scalar()
    return per_ip.filter(F.col("ip").isNotNull() & (F.col("n") >= total * F.lit(min_share))).select(
        "ip", F.col("n").cast("double").alias("est_attempts")
    )


def run_alert_counts_daily(spark: SparkSession, root: str) -> DataFrame:
    return alert_counts_daily(tables.attempts(spark, root), tables.registrations(spark, root))


def run_alerts_per_user(spark: SparkSession, root: str) -> DataFrame:
    return alerts_per_user(tables.attempts(spark, root), tables.registrations(spark, root))


def run_top_alerted_users(spark: SparkSession, root: str) -> DataFrame:
    return top_alerted_users(tables.attempts(spark, root), tables.registrations(spark, root))


def run_shared_ip_top(spark: SparkSession, root: str) -> DataFrame:
    return shared_ip_top(tables.attempts(spark, root), tables.registrations(spark, root))


def run_known_pair_growth_daily(spark: SparkSession, root: str) -> DataFrame:
    return known_pair_growth_daily(tables.attempts(spark, root), tables.registrations(spark, root))


def run_late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    return late_arrival_report(tables.attempts(spark, root))


def run_registration_hits_daily(spark: SparkSession, root: str) -> DataFrame:
    return registration_hits_daily(tables.attempts(spark, root), tables.registrations(spark, root))


def run_ip_text_variants(spark: SparkSession, root: str) -> DataFrame:
    return ip_text_variants(tables.attempts(spark, root), tables.registrations(spark, root))


def run_login_pair_summary(spark: SparkSession, root: str) -> DataFrame:
    return login_pair_summary(tables.attempts(spark, root), tables.registrations(spark, root))


def run_replay_alerts_by_offset(spark: SparkSession, root: str) -> DataFrame:
    return replay_alerts_by_offset(tables.attempts(spark, root), tables.registrations(spark, root))


def run_detect_unknown_ips_with_writeback_lag(spark: SparkSession, root: str) -> DataFrame:
    return detect_unknown_ips_with_writeback_lag(
        tables.attempts(spark, root), tables.registrations(spark, root)
    )


def run_alert_bursts(spark: SparkSession, root: str) -> DataFrame:
    return alert_bursts(tables.attempts(spark, root), tables.registrations(spark, root))


def run_failed_then_new_ip(spark: SparkSession, root: str) -> DataFrame:
    return failed_then_new_ip(tables.attempts(spark, root), tables.registrations(spark, root))


def run_approx_distinct_known_pairs(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_known_pairs(tables.attempts(spark, root), tables.registrations(spark, root))


def run_approx_distinct_ips_per_user(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_ips_per_user(tables.attempts(spark, root))


def run_approx_heavy_ips(spark: SparkSession, root: str) -> DataFrame:
    return approx_heavy_ips(tables.attempts(spark, root))


# DuckDB SQL of the reports, over the tables registered under their own names, with the
# session time zone set to UTC. _ALERTS defines eligible attempts (each seq once) and the
# alerts of the detection rules.
_ALERTS = """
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
), alerts AS (
  SELECT seq, ts, user_id, ip, result FROM firsts WHERE kind_rank = 1
), elig AS (
  SELECT DISTINCT seq, ts, user_id, ip, result,
         coalesce(CAST(user_id AS VARCHAR), 'null') || ':' || coalesce(ip, 'null') AS login_key
  FROM login_attempts WHERE result IS DISTINCT FROM 'FAILURE'
)
"""

ALERT_COUNTS_DAILY_SQL = _ALERTS + """
SELECT CAST(e.ts AS DATE) AS day, count(*) AS eligible_attempts, count(a.seq) AS alerts,
       count(DISTINCT a.user_id) AS alert_users
FROM elig e LEFT JOIN alerts a ON a.seq = e.seq
GROUP BY 1
"""

ALERTS_PER_USER_SQL = _ALERTS + """
SELECT e.user_id, count(*) AS eligible_attempts, count(a.seq) AS alerts,
       min(a.ts) AS first_alert_ts, max(a.ts) AS last_alert_ts
FROM elig e LEFT JOIN alerts a ON a.seq = e.seq
GROUP BY e.user_id
"""

TOP_ALERTED_USERS_SQL = _ALERTS + """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, user_id) AS INTEGER) AS rank,
       user_id, count(*) AS alerts, count(DISTINCT ip) AS distinct_ips
FROM alerts WHERE user_id IS NOT NULL
GROUP BY user_id
QUALIFY rank <= 100
"""

SHARED_IP_TOP_SQL = """
WITH recs AS (
  SELECT DISTINCT 'attempt' AS kind, seq, user_id, ip FROM login_attempts
  WHERE result IS DISTINCT FROM 'FAILURE'
  UNION ALL
  SELECT DISTINCT 'registration' AS kind, seq, user_id, ip FROM known_ip_registrations
), per_ip AS (
  SELECT ip, count(DISTINCT user_id) AS users,
         count(*) FILTER (WHERE kind = 'attempt') AS attempts,
         count(*) FILTER (WHERE kind = 'registration') AS registrations
  FROM recs WHERE ip IS NOT NULL GROUP BY ip
)
SELECT CAST(row_number() OVER (ORDER BY users DESC, ip) AS INTEGER) AS rank,
       ip, users, attempts, registrations
FROM per_ip
QUALIFY rank <= 50
"""

KNOWN_PAIR_GROWTH_DAILY_SQL = _ALERTS + """
, daily AS (
  SELECT CAST(ts AS DATE) AS day,
         count(*) FILTER (WHERE kind_rank = 0) AS from_registrations,
         count(*) FILTER (WHERE kind_rank = 1) AS from_alerts
  FROM firsts GROUP BY 1
)
SELECT day, from_registrations, from_alerts,
       CAST(sum(from_registrations + from_alerts) OVER (ORDER BY day) AS BIGINT) AS total_pairs
FROM daily
"""

LATE_ARRIVAL_REPORT_SQL = """
WITH once AS (SELECT DISTINCT partition, seq, ts FROM login_attempts),
prev AS (
  SELECT *, max(ts) OVER (PARTITION BY partition ORDER BY seq
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
  FROM once
)
SELECT partition, count(*) AS records,
       count(*) FILTER (WHERE ts < prev_max) AS late,
       coalesce(max(CASE WHEN ts < prev_max THEN (epoch_us(prev_max) - epoch_us(ts)) / 1e6 END), 0.0)
         AS max_lateness_seconds
FROM prev GROUP BY partition
"""

REGISTRATION_HITS_DAILY_SQL = _ALERTS + """
, first_reg AS (
  SELECT coalesce(CAST(user_id AS VARCHAR), 'null') || ':' || coalesce(ip, 'null') AS login_key,
         min(ts) AS reg_ts
  FROM known_ip_registrations GROUP BY 1
), marked AS (
  SELECT e.ts, (f.reg_ts IS NOT NULL AND f.reg_ts <= e.ts) AS covered,
         row_number() OVER (PARTITION BY e.login_key ORDER BY e.ts, e.seq) > 1 AS earlier
  FROM elig e LEFT JOIN first_reg f USING (login_key)
)
SELECT CAST(ts AS DATE) AS day,
       count(*) FILTER (WHERE covered) AS covered,
       count(*) FILTER (WHERE NOT covered AND earlier) AS repeat,
       count(*) FILTER (WHERE NOT covered AND NOT earlier) AS alerts
FROM marked GROUP BY 1
"""

IP_TEXT_VARIANTS_SQL = """
WITH recs AS (
  SELECT DISTINCT 'attempt' AS kind, seq, user_id, ip FROM login_attempts
  WHERE result IS DISTINCT FROM 'FAILURE' AND user_id IS NOT NULL AND ip IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'registration' AS kind, seq, user_id, ip FROM known_ip_registrations
  WHERE user_id IS NOT NULL AND ip IS NOT NULL
), folded AS (
  SELECT *, translate(trim(ip, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            AS folded_ip
  FROM recs
)
SELECT user_id, folded_ip, list_sort(list(DISTINCT ip)) AS variants, count(*) AS records
FROM folded GROUP BY user_id, folded_ip
HAVING count(DISTINCT ip) >= 2
"""

LOGIN_PAIR_SUMMARY_SQL = """
WITH recs AS (
  SELECT DISTINCT ts, CASE WHEN result IS NOT DISTINCT FROM 'FAILURE' THEN 2 ELSE 1 END AS kind_rank,
         seq, user_id, ip FROM login_attempts
  UNION ALL
  SELECT DISTINCT ts, 0 AS kind_rank, seq, user_id, ip FROM known_ip_registrations
), keyed AS (
  SELECT *, coalesce(CAST(user_id AS VARCHAR), 'null') || ':' || coalesce(ip, 'null') AS login_key
  FROM recs
), firsts AS (
  SELECT login_key, kind_rank, seq, ts FROM keyed WHERE kind_rank < 2
  QUALIFY row_number() OVER (PARTITION BY login_key ORDER BY ts, kind_rank, seq) = 1
), counts AS (
  SELECT login_key,
         count(*) FILTER (WHERE kind_rank = 1) AS eligible_attempts,
         count(*) FILTER (WHERE kind_rank = 2) AS failed_attempts,
         count(*) FILTER (WHERE kind_rank = 0) AS registrations
  FROM keyed GROUP BY login_key
)
SELECT c.login_key, c.eligible_attempts, c.failed_attempts, c.registrations,
       CASE f.kind_rank WHEN 1 THEN 'attempt' WHEN 0 THEN 'registration' END AS first_kind,
       f.seq AS first_seq, f.ts AS first_ts, coalesce(f.kind_rank = 1, false) AS alerted
FROM counts c LEFT JOIN firsts f USING (login_key)
"""

HOURLY_ALERTS_SQL = _ALERTS + """
SELECT time_bucket(INTERVAL 1 HOUR, ts) AS hour_start, count(*) AS alerts
FROM alerts GROUP BY 1
"""

RESUMED_ALERTS_SQL = _ALERTS + """
SELECT seq, ts, user_id, ip, result FROM alerts WHERE ts >= TIMESTAMPTZ '2026-03-01 00:00:00+00'
"""
