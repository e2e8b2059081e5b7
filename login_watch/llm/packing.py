"""Documents packed into as few training sequences of fixed length as possible.

Documents are tokenised and ended with a separator; only longer ones are cut. Which pieces share a
sequence depends on their lengths alone, and there are at most ``capacity`` different lengths. So
the packing is planned on the number of pieces of each length, a table whose size does not depend
on the corpus, and Spark then looks up the place of each piece.

The plan first applies Martello and Toth's dominance reduction: it permanently joins pieces where no
other way to fill that sequence can be better. The rest goes by best fit, longest first.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from login_watch.llm.byte_bpe import encode_piece, load_encoding
from login_watch.llm.common import table
from login_watch.session import saved

CAPACITY = 2048
SEPARATOR = 0
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, nth long"


def cut(n_tokens: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of the pieces of a document; the first takes what whole pieces leave."""
    first = n_tokens % capacity or min(n_tokens, capacity)
    return [(0, first), *((start, capacity) for start in range(first, n_tokens, capacity))]


class Plan:
    """Runs of pieces: of one length, with consecutive numbers, in consecutive sequences."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity = capacity
        self.left = np.zeros(capacity + 1, np.int64)
        for length, n in counts.items():
            self.left[length] = n
        self.taken = np.zeros(capacity + 1, np.int64)
        self.runs: list[tuple[int, int, int, int]] = []  # length, first number, first sequence, offset
        self.sequences = 0
        self._reduce()
        self._best_fit()

    def _place(self, length: int, n: int, sequence: int, offset: int) -> None:
        self.runs.append((length, int(self.taken[length]), sequence, offset))
        self.taken[length] += n
        self.left[length] -= n

    def _reduce(self) -> None:
        """Fix the sets that dominate every other set with the same longest piece."""
        changed = True
        while changed:
            changed = False
            for long in range(self.capacity, 0, -1):
                while self.left[long]:
                    room = self.capacity - long
                    self.left[long] -= 1  # the partners of one such piece
                    fitting = np.flatnonzero(self.left[: room + 1])
                    least = fitting[:2].tolist()
                    if least and self.left[least[0]] > 1:
                        least = [least[0]] * 2
                    self.left[long] += 1
                    if not len(fitting):
                        n, partner = int(self.left[long]), 0
                    elif fitting[-1] == room or len(least) < 2 or sum(least) > room:
                        partner = int(fitting[-1])
                        n = int(self.left[long] // 2 if partner == long else min(self.left[long], self.left[partner]))
                    else:
                        break
                    self._place(long, n, self.sequences, 0)
                    if partner:
                        self._place(partner, n, self.sequences, long)
                    self.sequences += n
                    changed = True

    def _best_fit(self) -> None:
        open_: list[list[tuple[int, int]]] = [[] for _ in range(self.capacity + 1)]  # by room: first sequence, count
        for length in range(self.capacity, 0, -1):
            while n := int(self.left[length]):
                room = next((r for r in range(length, self.capacity) if open_[r]), self.capacity)
                each = room // length
                if room == self.capacity:
                    first, count = self.sequences, max(n // each, 1)
                    self.sequences += count
                else:
                    first, count = open_[room].pop()
                whole = min(count, n // each)
                used, per = (whole, each) if whole else (1, n)
                for i in range(per):
                    self._place(length, used, first, self.capacity - room + i * length)
                open_[room - per * length].append((first, used))
                if count > used:
                    open_[room].append((first + used, count - used))

    def lookup(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Sorted keys (length, first number) of the runs, and their numbers, sequences and offsets."""
        runs = np.array(sorted(self.runs), np.int64).reshape(-1, 4)
        return (runs[:, 0] << 48) + runs[:, 1], runs[:, 1], runs[:, 2], runs[:, 3]


def tokenised_pieces(docs: DataFrame, rank_file: str, capacity: int = CAPACITY) -> DataFrame:
    """The pieces of all documents, numbered per length within each task (``task``, ``nth``)."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(rank_file)
        task, seen = TaskContext.get().partitionId(), [0] * (capacity + 1)
        schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()), ("task", pa.int32()), ("nth", pa.int64())])
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(encode_piece(text.as_py() or "", encoding), np.array([SEPARATOR], "<u4"))
                for i, (start, length) in enumerate(cut(len(ids), capacity)):
                    crc = zlib.crc32(ids[start : start + length])
                    rows.append((doc_id, i, start, length, crc, task, seen[length]))
                    seen[length] += 1
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pieces, PIECES)


def pack(docs: DataFrame, rank_file: str, capacity: int = CAPACITY) -> DataFrame:
    """Place every piece of ``docs`` (doc_id, text) in a sequence.

    Null and empty texts are a separator alone. Repeated rows are packed each; other columns are
    ignored; an empty table gives no rows.
    """
    pieces = saved(tokenised_pieces(docs, rank_file, capacity), "pieces")
    counts = pieces.groupBy("task", "length").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("task", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    totals = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    keys, firsts, sequences, offsets = Plan(totals, capacity).lookup()

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, number = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "number"))
            run = np.searchsorted(keys, (length << 48) + number, side="right") - 1
            places = [pa.array(sequences[run] + number - firsts[run]), pa.array(offsets[run])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], *places], names=[*batch.schema.names[:5], "sequence_id", "offset"])

    numbered = pieces.join(before, ["task", "length"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("nth")).alias("number")
    )
    return numbered.mapInArrow(
        locate, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    )


def run_pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack(table(spark, root, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
