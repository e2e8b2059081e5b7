"""A table replaced as a whole, one committed version at a time.

Each write goes to a new ``version=<n>`` folder under the table root. Spark marks a folder
with ``_SUCCESS`` when its write has committed, and readers take the greatest marked
version. Replacing the table is thus a single step, and a failed run leaves the previous
version in place. Earlier versions stay on disk for audit and time travel.

A table of batches can also change one batch at a time, without rewriting the rest. Each try at a batch
goes to a folder of its own, ``changes_of=<version>/batch_id=<n>/try=<k>``, and is current once it is
marked: readers take the greatest marked try of each batch in place of that batch's rows in the
version. A try that fails halfway is never read, and the one before it stays current. The next whole
version takes all changes in. One job at a time may write to a table.

The mark needs ``mapreduce.fileoutputcommitter.marksuccessfuljobs``, which is on by default.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION = "version"
CHANGES = "changes_of"


def _committed(spark: SparkSession, pattern: str) -> list[list[int]]:
    """The numbers in the names (``name=<number>``) of each committed folder that matches."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    marks = jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    folders = [str(mark.getPath().getParent()) for mark in marks.getFileSystem(conf).globStatus(marks) or []]
    levels = pattern.count("=*")
    return [[int(name.partition("=")[2]) for name in folder.split("/")[-levels:]] for folder in folders]


def current_version(spark: SparkSession, root: str) -> int | None:
    """The greatest committed version of the table at ``root``; None when it has none."""
    return max((v for (v,) in _committed(spark, f"{root.rstrip('/')}/{VERSION}=*")), default=None)


def current_tries(spark: SparkSession, root: str) -> dict[int, int]:
    """The current try of each batch that changed since the current version was written."""
    changes = f"{root.rstrip('/')}/{CHANGES}={current_version(spark, root)}"
    return dict(sorted(_committed(spark, f"{changes}/batch_id=*/try=*")))


def replace_batch(df: DataFrame, root: str, batch_id: int) -> str:
    """Make ``df`` (without a ``batch_id`` column) the whole content of one batch; returns its folder."""
    spark = df.sparkSession
    number = max(time.time_ns() // 1_000_000, current_tries(spark, root).get(batch_id, 0) + 1)
    path = f"{root.rstrip('/')}/{CHANGES}={current_version(spark, root)}/batch_id={batch_id}/try={number}"
    df.write.mode("errorifexists").parquet(path)
    return path


def write_version(df: DataFrame, root: str, partition_by: str | None = None) -> int:
    """Write ``df`` as the next version of the table at ``root``; returns the version.

    Versions are milliseconds since the epoch, and always above the current one.
    """
    version = max(time.time_ns() // 1_000_000, (current_version(df.sparkSession, root) or 0) + 1)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(f"{root.rstrip('/')}/{VERSION}={version}")
    return version


def current_path(spark: SparkSession, root: str) -> str:
    """Folder of the latest committed version of the table at ``root``."""
    version = current_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no committed version under {root}")
    return f"{root.rstrip('/')}/{VERSION}={version}"


def read_batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The current rows of a table of batches; ``schema`` includes ``batch_id``."""
    whole, tries = read_current(spark, root, schema), current_tries(spark, root)
    if not tries:
        return whole
    changes = f"{root.rstrip('/')}/{CHANGES}={current_version(spark, root)}"
    paths = [f"{changes}/batch_id={batch}/try={number}" for batch, number in tries.items()]
    changed = spark.read.schema(schema).option("basePath", changes).parquet(*paths)
    return whole.filter(~F.col("batch_id").isin(list(tries))).unionByName(changed.select(*whole.columns))


def read_current(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame:
    """The latest committed version of the table at ``root``."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(current_path(spark, root))
