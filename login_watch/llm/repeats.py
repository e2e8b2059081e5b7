"""Passages that occur more than once in a corpus, found in suffix trees and removed.

Every word of a text begins a suffix. Two suffixes that share their first ``length`` words are a repeated
passage: they meet in a node of the corpus's suffix tree at that depth or deeper. Nothing below that depth
matters, so the tree is cut there, and a suffix is kept as the fingerprint of its path to that depth.

The tree is built in groups that each fit in memory. A suffix belongs to the group of the word sequence
with the smallest hash in its path, so suffixes that share the path share the group, and neighbours in a text mostly
travel together in one row. Groups that grow too large, such as those of a common line, are split by
a longer prefix, the whole path. In a group, the sorted paths are its subtree's leaves in order, and
equal neighbours meet in a deep node.

A path that repeats within a block of documents is known to be repeated there, and only one of its
suffixes is sent on, for other blocks to find. A passage in very many documents thus costs few rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from login_watch.llm.common import table

LENGTH = 35
SEED_WORDS = 8
GROUP_ROWS = 4096
MAX_SPLIT_GROUPS = 1 << 20
BLOCK_CHARS = 8 << 20
PATH_BYTES = 6
BASE = 0x9E3779B97F4A7C15
ROWS = "key long, row long, text_hash long, start long, end long, paths binary"
SPANS = "row long, text_hash long, start long, end long"


def _mixed(x: np.ndarray) -> np.ndarray:
    """``x`` with every bit depending on all others."""
    for shift, factor in ((33, 0xFF51AFD7ED558CCD), (33, 0xC4CEB9FE1A85EC53)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(33))


def _over(x: np.ndarray, length: int, join) -> np.ndarray:
    """``join`` of each ``length`` neighbours of ``x``, put together from runs of doubling size."""
    runs, size, whole, covered = x, 1, None, 0
    while True:
        if length & size:
            later = runs[covered:]
            whole, covered = later if whole is None else join(whole[: len(later)], later, size), covered + size
        if covered == length:
            return whole
        runs, size = join(runs[:-size], runs[size:], size), 2 * size


def _joined(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    return a * np.uint64(pow(BASE, size, 1 << 64)) + b


def _smaller(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    return np.minimum(a, b)


def suffixes(words: list[list[bytes]], length: int, seed_words: int) -> tuple[np.ndarray, ...]:
    """(text, place, group, path) of each suffix of ``words`` with at least ``length`` words."""
    sizes = np.array([len(w) for w in words], np.int64)
    hashed = np.fromiter((xxhash.xxh3_64_intdigest(w) for text in words for w in text), np.uint64, int(sizes.sum()))
    if len(hashed) < length:
        return tuple(np.empty(0, t) for t in (np.int64, np.int64, np.uint64, np.uint64))
    path = _mixed(_over(hashed, length, _joined))
    group = _over(_mixed(_over(hashed, seed_words, _joined)), length - seed_words + 1, _smaller)
    text = np.repeat(np.arange(len(words)), sizes)[: len(path)]
    place = np.arange(len(path)) - np.repeat(np.cumsum(sizes) - sizes, sizes)[: len(path)]
    inside = place + length <= sizes[text]
    return text[inside], place[inside], group[inside], path[inside]


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, list[list[bytes]]]]:
    """The rows of a batch in blocks of about BLOCK_CHARS, with the words of the texts in the last column."""
    first, words, size = 0, [], 0
    for i, text in enumerate(batch.column(batch.num_columns - 1).cast(pa.binary())):
        text = text.as_py() or b""
        words.append(text.split())
        size += len(text)
        if size >= BLOCK_CHARS or i + 1 == batch.num_rows:
            yield batch.slice(first, i + 1 - first), words
            first, words, size = i + 1, [], 0


def _runs(*same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of rows that are equal in all of ``same`` begin and end."""
    begins = np.ones(len(same[0]) + 1, bool)
    begins[1:-1] = ~np.logical_and.reduce([s[1:] == s[:-1] for s in same])
    places = np.flatnonzero(begins)
    return (places[:-1], places[1:]) if len(same[0]) else (places[:0], places[:0])


def large_groups(docs: DataFrame, length: int, seed_words: int, group_rows: int) -> np.ndarray:
    """The groups with more than ``group_rows`` rows.

    If there are over MAX_SPLIT_GROUPS of them, only the largest are returned and the limit is, in effect,
    higher. The list is thus small for every task, and groups stay below a millionth of all rows.
    """

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, words in _blocks(batch):
                text, _, group, _ = suffixes(words, length, seed_words)
                keys, n = np.unique(group[_runs(text, group)[0]], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], ["key", "n"])

    found = docs.select("text").mapInArrow(sizes, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    largest = found.where(F.col("n") > group_rows).orderBy(F.desc("n")).limit(MAX_SPLIT_GROUPS)
    return largest.select("key").toArrow().column(0).to_numpy()


def _block_rows(block: pa.RecordBatch, words: list[list[bytes]], length: int, seed_words: int, split: np.ndarray) -> pa.RecordBatch:
    """What other blocks need to know of a block, and the spans known to be repeated within it.

    The former hold the packed paths of neighbouring suffixes of one group; the latter have no paths.
    """
    row, text_hash = (block.column(i).to_numpy() for i in range(2))
    text, place, group, path = suffixes(words, length, seed_words)
    order = np.argsort(path, kind="stable")
    as_before = np.zeros(len(path) + 1, bool)
    as_before[1:-1] = path[order[1:]] == path[order[:-1]]
    again, repeated = np.zeros((2, len(path)), bool)
    again[order] = as_before[:-1]  # not the first suffix with its path
    repeated[order] = as_before[:-1] | as_before[1:]

    t, p = text[repeated], place[repeated]
    first, last = _runs(t, p - np.arange(len(p)))
    spans = (path[repeated][first].view(np.int64), row[t[first]], text_hash[t[first]], p[first], p[last - 1] + length)

    t, p, x = text[~again], place[~again], path[~again]
    key = np.where(np.isin(group[~again].view(np.int64), split), x.view(np.int64), group[~again].view(np.int64))
    first, last = _runs(t, p - np.arange(len(p)), key)
    sent = (key[first], row[t[first]], text_hash[t[first]], p[first], p[last - 1] + length)
    packed = x.view(np.uint8).reshape(-1, 8)[:, :PATH_BYTES].tobytes()
    paths = [packed[a * PATH_BYTES : b * PATH_BYTES] for a, b in zip(first.tolist(), last.tolist())]

    columns = [pa.array(np.concatenate(pair).astype(np.int64)) for pair in zip(spans, sent)]
    return pa.RecordBatch.from_arrays([*columns, pa.array([None] * len(spans[0]) + paths, pa.binary())], names=["key", "row", "text_hash", "start", "end", "paths"])


def _deep_nodes(rows: pa.Table, length: int) -> pa.RecordBatch:
    """The spans of whole groups whose paths meet others, and the spans that were known before."""
    key, row, text_hash, start, end = (rows.column(i).to_numpy() for i in range(5))
    paths = rows.column(5).to_pylist()
    sizes = np.array([len(p) // PATH_BYTES if p else 0 for p in paths], np.int64)
    packed = np.frombuffer(b"".join(p for p in paths if p), np.uint8).reshape(-1, PATH_BYTES)
    path = np.zeros((len(packed), 8), np.uint8)
    path[:, :PATH_BYTES] = packed
    path, of = path.view(np.uint64)[:, 0], np.repeat(np.arange(len(key)), sizes)
    place = start[of] + np.arange(len(of)) - np.repeat(np.cumsum(sizes) - sizes, sizes)

    order = np.lexsort((path, key[of]))
    same = np.zeros(len(path) + 1, bool)
    same[1:-1] = (path[order[1:]] == path[order[:-1]]) & (key[of][order[1:]] == key[of][order[:-1]])
    deep = np.zeros(len(path), bool)
    deep[order] = same[:-1] | same[1:]

    of, place = of[deep], place[deep]
    first, last = _runs(of, place - np.arange(len(place)))
    known, found = np.flatnonzero(sizes == 0), of[first]
    columns = [
        np.concatenate([row[known], row[found]]),
        np.concatenate([text_hash[known], text_hash[found]]),
        np.concatenate([start[known], place[first]]),
        np.concatenate([end[known], place[last - 1] + length]),
    ]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["row", "text_hash", "start", "end"])


def repeated_spans(docs: DataFrame, length: int = LENGTH, seed_words: int = SEED_WORDS, group_rows: int = GROUP_ROWS) -> DataFrame:
    """(row, text_hash, start, end): words of ``docs`` (row, text_hash, text) covered by repeated passages.

    Spans of a text may overlap.
    """
    split = large_groups(docs, length, seed_words, group_rows)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, words in _blocks(batch):
                yield _block_rows(block, words, length, seed_words, split)

    def trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []  # the rows of a group that may go on in the next batch
        for batch in batches:
            if batch.num_rows:
                key = batch.column(0).to_numpy()
                cut = int(np.searchsorted(key, key[-1]))
                if cut or held and held[-1].column(0)[0].as_py() != key[0]:
                    yield _deep_nodes(pa.Table.from_batches([*held, batch.slice(0, cut)]), length)
                    held = []
                held.append(batch.slice(cut))
        if held:
            yield _deep_nodes(pa.Table.from_batches(held), length)

    groups = docs.select("row", "text_hash", "text").mapInArrow(rows, ROWS).repartition("key").sortWithinPartitions("key")
    return groups.mapInArrow(trees, SPANS)


def remove_repeats(docs: DataFrame, length: int = LENGTH, seed_words: int = SEED_WORDS, group_rows: int = GROUP_ROWS) -> DataFrame:
    """(doc_id, text, n_words, n_removed): ``docs`` (doc_id, text) without their repeated passages.

    A passage of ``length`` words goes wherever it stands, if it also begins at any other place of the
    corpus, the same text included. Words are separated by ASCII white space and compared exactly; the
    words left are joined by one space. Null texts have no words. Repeated rows are copies of each
    other, so all their passages go; other columns are ignored.
    """
    doc_id = F.col("doc_id").cast("long")
    # Equal rows have equal spans, so a row is known by its doc_id and text; a null doc_id has a number here.
    rows = docs.select(doc_id.alias("doc_id"), F.coalesce(doc_id, F.lit(-1 << 63)).alias("row"), F.xxhash64("text").alias("text_hash"), "text")
    spans = repeated_spans(rows, length, seed_words, group_rows).groupBy("row", "text_hash").agg(
        F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends")
    )

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, sizes, removed = [], [], []
            for text, starts, ends in zip(*(batch.column(i) for i in range(1, 4))):
                words = (text.as_py() or "").encode().split()
                keep = np.ones(len(words), bool)
                if starts.is_valid:
                    change = np.zeros(len(words) + 1, np.int64)
                    np.add.at(change, starts.values.to_numpy(), 1)
                    np.add.at(change, ends.values.to_numpy(), -1)
                    keep = np.cumsum(change[:-1]) == 0
                texts.append(b" ".join(compress(words, keep)).decode())
                sizes.append(len(words))
                removed.append(len(words) - int(keep.sum()))
            columns = [batch.column(0), pa.array(texts, pa.string()), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text", "n_words", "n_removed"])

    joined = rows.join(spans, ["row", "text_hash"], "left").select("doc_id", "text", "starts", "ends")
    return joined.mapInArrow(cleaned, "doc_id long, text string, n_words long, n_removed long")


def run_remove_repeats(spark: SparkSession, root: str) -> DataFrame:
    """All documents without repeated passages of 35 words, with a digest of what is left."""
    left = remove_repeats(table(spark, root, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
