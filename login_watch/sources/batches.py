"""Tables that grow by batch: every batch owns the folder ``batch_id=<n>``.

Writing a batch replaces that folder alone, also by no rows at all, and touches no other
batch, so a retry replaces its own output and the cost does not grow with earlier batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def batch_folder(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/batch_id={batch_id}"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write ``df`` (without a ``batch_id`` column) as the whole content of one batch."""
    df.write.mode("overwrite").parquet(batch_folder(path, batch_id))
