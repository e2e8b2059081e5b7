"""The first pair store, merged from every place where known addresses are kept.

A site that starts to detect by pairs already knows many of them: pairs stored by earlier tools,
registrations, lists of addresses per user, and lists exported as documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from login_watch.functions.decode import MALFORMED, OK
from login_watch.functions.keys import pair_key
from login_watch.operators import ip_lists
from login_watch.plans import incremental, versioned
from login_watch.session import run_folder, saved
from login_watch.sources import tables

SOURCES = ["in_pairs", "in_registrations", "in_lists", "in_docs"]


def merged_pairs(pairs: DataFrame, registrations: DataFrame, lists: DataFrame, documents: DataFrame) -> DataFrame:
    """One row per pair key found in any source, with a column for each that has it.

    ``documents`` are imported ones (user_id, status, ips). Stored pairs count by their key as
    stored, registrations whatever their result, and lists by element, where a null element is a
    missing address. The other columns are those of the pair store.
    """

    def elements(df: DataFrame) -> DataFrame:
        return df.select("user_id", F.explode("ips").alias("ip"))

    def found(df: DataFrame, source: str, seq: str = "null", ts: str = "null", key: F.Column | None = None) -> DataFrame:
        return df.select(
            (pair_key() if key is None else key).alias("login_key"), "user_id", "ip",
            F.expr(f"cast({seq} as bigint)").alias("learned_seq"), F.expr(f"cast({ts} as timestamp)").alias("learned_ts"),
            *[F.lit(name == source).alias(name) for name in SOURCES],
        )

    rows = found(pairs, "in_pairs", "learned_seq", "learned_ts", F.col("login_key"))
    rows = rows.unionByName(found(registrations, "in_registrations", "seq", "ts"))
    rows = rows.unionByName(found(elements(lists), "in_lists")).unionByName(found(elements(documents.filter(F.col("status") == OK)), "in_docs"))
    return rows.groupBy("login_key").agg(
        F.max("user_id").alias("user_id"),
        F.max("ip").alias("ip"),
        F.min("learned_seq").alias("learned_seq"),
        F.min("learned_ts").alias("learned_ts"),
        *[F.max(name).alias(name) for name in SOURCES],
    )


def seed_store(
    pairs: DataFrame, registrations: DataFrame, lists: DataFrame, documents: DataFrame, store_root: str, rejected_path: str
) -> DataFrame:
    """Write the merged pairs as the pair store, and malformed documents as a version of ``rejected_path``.

    Returns (login_key, in_pairs, in_registrations, in_lists, in_docs). The store becomes current in one
    step as batch 0, which later runs read; a rerun replaces it by the same pairs.
    """
    imported = saved(ip_lists.ip_list_json_import(documents), "imported_lists")
    bad = imported.filter(F.col("status") == MALFORMED).select("doc_id")
    versioned.write_version(documents.join(bad, "doc_id", "left_semi"), rejected_path)
    merged = saved(merged_pairs(pairs, registrations, lists, imported), "merged_pairs")
    incremental.write_store(merged.withColumn("batch_id", F.lit(0).cast("bigint")), store_root)
    return merged.select("login_key", *SOURCES)


def run_seed_known_pairs(spark: SparkSession, root: str) -> DataFrame:
    out = run_folder(spark, "seeded_pairs")
    return seed_store(
        tables.known_pairs(spark, root), tables.registrations(spark, root), tables.ip_lists(spark, root),
        tables.ip_list_docs(spark, root), f"{out}/pairs", f"{out}/rejected_documents",
    )
