"""Exact top-k search by inner product, reading sorted lists without random access.

Vectors are packed into blocks. A block has one sorted list per dimension. For a query, all lists
are read from their best end. A vector's score is then at most the sum of its values read so far and,
for the other dimensions, the last value read there. Reading stops when few vectors can still reach the
k best scores known, and only those are scored in full. Only a stated set of queries meets all blocks.

Lists are read to the same depth for all queries of a block, so the bounds of all vectors are one
matrix product over values that are clipped at that depth.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from login_watch.llm.common import table
from login_watch.session import saved

BLOCK_ROWS = 4096
QUERY_ROWS = 256
K = 10
HELD_QUERY_BLOCKS = 1000
SAMPLE_ROWS = 512
DEPTHS = (0.5, 0.75, 0.9)  # parts of the lists after which candidates are counted
CELLS = 64


class SortedLists:
    """One list per dimension over the vectors of a block, greatest value first."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.values = vectors.astype(np.float64)
        self.lists = -np.sort(-self.values, axis=0)

    def candidates(self, query_ids: np.ndarray, queries: np.ndarray, k: int, known: np.ndarray) -> np.ndarray:
        """Whether each vector (row) can be among the k best of each query (column).

        ``known`` has a score per query that k vectors of other blocks reach. The block's first vectors,
        scored in full, may raise it. A query's own vector is no candidate.
        """
        n, weights = len(self.ids), queries.T.astype(np.float64)
        others = self.ids[:, None] != query_ids
        # what rounding may take from a sum of large products
        slack = 4 * np.finfo(np.float64).eps * len(weights) * (np.abs(self.lists[[0, -1]]).max(0) @ np.abs(weights))
        sample = np.where(others[:SAMPLE_ROWS], self.values[:SAMPLE_ROWS] @ weights, -np.inf)
        if len(sample) > k:
            known = np.maximum(known, np.partition(sample, -k, axis=0)[-k] - slack)
        for depth in (max(1, int(n * part)) for part in DEPTHS):
            # Lists of positive weights are read from the greatest value, others from the least.
            bound = np.maximum(self.values, self.lists[depth - 1]) @ np.maximum(weights, 0)
            bound += np.minimum(self.values, self.lists[n - depth]) @ np.minimum(weights, 0)
            can = others & (bound + slack >= known)
            if can.sum() * 16 <= can.size:
                break
        return can


def _top(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:k]
    return scores[order], ids[order]


def _packed(vectors: DataFrame, rows: int) -> DataFrame:
    """Blocks of up to ``rows`` vectors of equal length, as bytes."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list] = {}

        def block(size: int) -> pa.RecordBatch:
            ids, values = zip(*held.pop(size))
            columns = [[size], [np.array(ids, np.int64).tobytes()], [np.array(values, np.int64).tobytes()]]
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["size", "ids", "vectors"])

        for batch in batches:
            for vec_id, vector in zip(batch.column(0).to_pylist(), batch.column(1)):
                values = vector.values.to_numpy(zero_copy_only=False)
                held.setdefault(len(values), []).append((vec_id, values))
                if len(held[len(values)]) == rows:
                    yield block(len(values))
        for size in list(held):
            yield block(size)

    return saved(vectors.mapInArrow(pack, "size long, ids binary, vectors binary"), "vector_blocks")


def integer_vectors(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """(vec_id, vector) with each component x as floor(scale * x).

    Rows with a null id, a null or empty vector, or a null or non-finite component are left out.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return embeddings.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite).select(
        F.col("vec_id").cast("long"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"),
    )


def top_k(queries: DataFrame, vectors: DataFrame, k: int = K, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """(query_id, rank, vec_id, score): the k highest inner products of each query.

    Both tables have vec_id and an integer ``vector``. A query meets every vector of its length
    but those with its own id; ties go to the smaller vec_id. Repeated queries count once, repeated
    vectors each. Scores must fit 64-bit integers.
    """
    # Blocks of vectors are dealt over cells, and every block of queries is sent to each cell.
    cell = F.pmod(F.xxhash64("ids"), F.lit(CELLS))
    asked = _packed(queries.distinct(), QUERY_ROWS).toDF("size", "query_ids", "queries")
    asked = asked.withColumn("cell", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(CELLS - 1).cast("long"))))
    pairs = _packed(vectors, block_rows).withColumn("cell", cell).join(asked, ["size", "cell"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[bytes, list] = {}
        key, lists = None, None

        def results() -> pa.RecordBatch:
            rows = [
                (int(query), int(vec_id), int(score))
                for ids, tops in best.items()
                for query, top in zip(np.frombuffer(ids, np.int64), tops)
                for score, vec_id in zip(*top)
            ]
            best.clear()
            columns = zip(*rows) if rows else ([], [], [])
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

        for batch in batches:
            for i in range(batch.num_rows):
                size, ids, block, query_ids, queries_ = (c[i].as_py() for c in batch.columns)
                if ids != key:
                    key = ids
                    lists = SortedLists(np.frombuffer(ids, np.int64), np.frombuffer(block, np.int64).reshape(-1, size))
                asked_ids = np.frombuffer(query_ids, np.int64)
                none = (np.empty(0, np.int64), np.empty(0, np.int64))
                tops = best.setdefault(query_ids, [none] * len(asked_ids))
                asked_vectors = np.frombuffer(queries_, np.int64).reshape(-1, size)
                known = np.array([scores[-1] if len(scores) == k else -np.inf for scores, _ in tops], np.float64)
                can = lists.candidates(asked_ids, asked_vectors, k, known)
                for q, query in enumerate(asked_vectors):
                    (scores, found), rows = tops[q], np.flatnonzero(can[:, q])
                    tops[q] = _top(np.r_[scores, lists.vectors[rows] @ query], np.r_[found, lists.ids[rows]], k)
                if len(best) >= HELD_QUERY_BLOCKS:
                    yield results()
        yield results()

    found = pairs.select("size", "ids", "vectors", "query_ids", "queries").mapInArrow(
        search, "query_id long, vec_id long, score long"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def run_top_k(spark: SparkSession, root: str) -> DataFrame:
    """The 10 best matches of every hundredth embedding among all others."""
    vectors = integer_vectors(table(spark, root, "embeddings"))
    return top_k(vectors.where("vec_id % 100 = 0"), vectors)
