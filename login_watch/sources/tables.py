"""Readers for the stored tables.

Each table lives at ``<root>/<name>.parquet`` (a file or a folder of files). Readers
return plain DataFrames so that Catalyst can prune columns and push filters into the
Parquet scan; callers select only what they use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LOGIN_ATTEMPTS = "login_attempts"
KNOWN_IP_REGISTRATIONS = "known_ip_registrations"
LOGIN_WIRE = "login_wire"
KNOWN_PAIRS = "known_pairs"
IP_LISTS = "ip_lists"
IP_LIST_EDITS = "ip_list_edits"
IP_LIST_DOCS = "ip_list_docs"

# Column layout of the tables, used when a table is read as a stream (file streams need
# their schema up front) and to build empty inputs.
SCHEMAS = {
    LOGIN_ATTEMPTS: "seq bigint, ts timestamp, partition int, user_id int, ip string, result string",
    KNOWN_IP_REGISTRATIONS: (
        "seq bigint, ts timestamp, partition int, record_key int, user_id int, ip string,"
        " result string"
    ),
    LOGIN_WIRE: "topic string, partition int, offset bigint, ts timestamp, key binary, value binary",
    KNOWN_PAIRS: (
        "login_key string, user_id int, ip string, learned_seq bigint, learned_ts timestamp,"
        " batch_id bigint"
    ),
    IP_LISTS: "list_id bigint, user_id int, ips array<string>, updated_ts timestamp",
    IP_LIST_EDITS: "edit_id bigint, list_id bigint, op string, ip string, ts timestamp",
    IP_LIST_DOCS: "doc_id bigint, user_id int, payload string",
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch read of one stored table."""
    return spark.read.parquet(table_path(root, name))


def read_table_stream(
    spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streaming read of one stored table; new files under the path arrive as new batches.

    The path is given to the file source as a glob pattern (its last character as a
    one-letter class), because a file stream source rejects a plain path that names a
    single file; the pattern matches the table whether it is one file or a folder.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(root, name)
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def attempts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, LOGIN_ATTEMPTS)


def registrations(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, KNOWN_IP_REGISTRATIONS)


def wire(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, LOGIN_WIRE)


def known_pairs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, KNOWN_PAIRS)


def ip_lists(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, IP_LISTS)


def ip_list_edits(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, IP_LIST_EDITS)


def ip_list_docs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, IP_LIST_DOCS)
