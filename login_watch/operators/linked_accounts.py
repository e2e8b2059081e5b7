"""Groups of accounts that are linked through shared addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from login_watch.operators import detect
from login_watch.operators.components import connected_components, with_group_values
from login_watch.session import saved
from login_watch.sources import tables

MAX_SHARING_USERS = 10


def shared_address_links(attempts: DataFrame, registrations: DataFrame, max_users: int = MAX_SHARING_USERS) -> DataFrame:
    """Links (a, b) from each user of a shared address to the address's smallest user.

    An address with more than ``max_users`` users is a gateway and links nobody. One user more than
    that is enough to tell, so at most ``max_users + 1`` users of an address leave each map task,
    however many use it.
    """
    users = (
        detect.detection_records(attempts, registrations)
        .where("user_id IS NOT NULL AND ip IS NOT NULL")
        .select("ip", F.col("user_id").cast("long").alias("user_id"))
        .distinct()
    )
    rank = F.row_number().over(Window.partitionBy("ip").orderBy("user_id"))
    sharing = (
        users.withColumn("_rank", rank).where(F.col("_rank") <= max_users + 1)
        .groupBy("ip").agg(F.collect_list("user_id").alias("users"))
        .where(F.size("users").between(2, max_users))
    )
    return sharing.select(F.explode("users").alias("a"), F.array_min("users").alias("b")).where("a <> b")


def linked_accounts(attempts: DataFrame, registrations: DataFrame, max_users: int = MAX_SHARING_USERS) -> DataFrame:
    """(user_id, group_id, group_users) of every user who shares an address with another.

    Users are in one group when links connect them over any number of steps. ``group_id`` is the
    group's smallest user. Failed attempts and records without user or address link nobody.
    """
    groups = saved(connected_components(shared_address_links(attempts, registrations, max_users)), "account_groups")
    return with_group_values(groups, "root", groups.count(), group_users=F.count("*")).select(
        F.col("node").cast("int").alias("user_id"), F.col("root").cast("int").alias("group_id"), "group_users"
    )


def run_linked_accounts(spark: SparkSession, root: str) -> DataFrame:
    return linked_accounts(tables.attempts(spark, root), tables.registrations(spark, root))


# DuckDB SQL of the groups: every user reachable from every user.
LINKED_ACCOUNTS_SQL = """
WITH RECURSIVE users AS (
  SELECT ip, user_id FROM login_attempts
  WHERE result IS DISTINCT FROM 'FAILURE' AND ip IS NOT NULL AND user_id IS NOT NULL
  UNION
  SELECT ip, user_id FROM known_ip_registrations WHERE ip IS NOT NULL AND user_id IS NOT NULL
), shared AS (
  SELECT ip FROM users GROUP BY ip HAVING count(*) BETWEEN 2 AND 10
), links AS (
  SELECT DISTINCT x.user_id AS a, y.user_id AS b
  FROM shared JOIN users x USING (ip) JOIN users y USING (ip)
), reach AS (
  SELECT a, b FROM links
  UNION
  SELECT reach.a, links.b FROM reach JOIN links ON reach.b = links.a
)
SELECT a AS user_id, min(b) AS group_id, count(*) AS group_users FROM reach GROUP BY a
"""
