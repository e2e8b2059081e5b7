"""Near-duplicate documents by SimHash fingerprints and a Gray-order hierarchical index.

A document's fingerprint takes, for each of 64 bits, the majority over the hashes of its word
shingles. Fingerprints that differ in at most ``max_bits`` bits are linked.

The search splits the 64 bits into ``max_bits + 4`` blocks. Two linked fingerprints agree on
at least four blocks, so each fingerprint is filed under every choice of four blocks, and links
are sought only among fingerprints filed together. Those differ in at most 22 bits when
``max_bits`` is 2, which bounds a group at 4 million distinct fingerprints (32 MB) at any corpus
size. Copies share one fingerprint and enter the index once.

Within a group, fingerprints are sorted by Gray rank and gathered into nodes of eight. A node
knows the bits on which all its members agree; two nodes whose agreed bits differ too often are
dropped with everything below them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from login_watch.llm.common import table
from login_watch.operators.components import connected_components
from login_watch.session import saved

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
FAN_OUT = 8
SHARED_BLOCKS = 4
PAIRS_AT_ONCE = 1 << 14


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The signed 64-bit SimHash of a whole text; 0 when it holds no word."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, n, 1 << 16):
        hashes = np.fromiter(
            (
                xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle_words]), SEED)
                for i in range(start, min(n, start + (1 << 16)))
            ),
            np.uint64,
        )
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The position of each unsigned 64-bit code in reflected Gray order."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the sets of a[i] and b[i]; ``root`` maps each member to its set's smallest one."""
    while True:
        ra, rb = root[a], root[b]
        apart = ra != rb
        if not apart.any():
            return
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
        while not np.array_equal(up := root[root], root):
            root[:] = up


def link_groups(group: np.ndarray, codes: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (code, smallest-placed code of its set) between codes of equal group.

    The links span every set of codes that steps of at most ``max_bits`` differing bits join
    within a group; there are fewer of them than codes.
    """
    order = np.lexsort((gray_rank(codes), group))
    group, codes = group[order], codes[order]
    fresh = np.r_[True, group[1:] != group[:-1]][: len(group)]
    first = np.flatnonzero(fresh)
    sizes = np.diff(np.r_[first, len(group)])
    several = np.repeat(sizes > 1, sizes)
    codes, place = codes[several], (np.arange(len(group)) - np.repeat(first, sizes))[several]
    if not len(codes):
        return codes, codes
    # levels[k]: bits set in all members, bits set in any member, first and last child
    levels = [(codes, codes, None, None)]
    while place.any():
        starts = np.flatnonzero(place % FAN_OUT == 0)
        every, some = levels[-1][:2]
        ends = np.r_[starts[1:], len(place)]
        levels.append((np.bitwise_and.reduceat(every, starts), np.bitwise_or.reduceat(some, starts), starts, ends))
        place = place[starts] // FAN_OUT
    root = np.arange(len(codes))
    top = np.arange(len(place))
    stack = [(len(levels) - 1, top, top)]
    while stack:
        level, a, b = stack.pop()
        if len(a) > PAIRS_AT_ONCE:
            stack.append((level, a[PAIRS_AT_ONCE:], b[PAIRS_AT_ONCE:]))
            a, b = a[:PAIRS_AT_ONCE], b[:PAIRS_AT_ONCE]
        _, _, starts, ends = levels[level]
        wide = ends[b] - starts[b]
        count = (ends[a] - starts[a]) * wide
        pair = np.repeat(np.arange(len(a)), count)
        nth = np.arange(len(pair)) - np.repeat(np.cumsum(count) - count, count)
        a, b = starts[a][pair] + nth // wide[pair], starts[b][pair] + nth % wide[pair]
        every, some = levels[level - 1][:2]
        differ = (every[a] & ~some[b]) | (every[b] & ~some[a])
        near = (np.bitwise_count(differ) <= max_bits) & ((a < b) if level == 1 else (a <= b))
        a, b = a[near], b[near]
        if level == 1:
            _merge(root, a, b)
        elif len(a):
            stack.append((level - 1, a, b))
    linked = np.flatnonzero(root != np.arange(len(root)))
    return codes[linked], codes[root[linked]]


def fingerprint_links(codes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that join all distinct fingerprints ``code`` within ``max_bits`` bits."""
    n_blocks = max_bits + SHARED_BLOCKS
    edges = [64 * i // n_blocks for i in range(n_blocks + 1)]
    masks = [
        int(np.uint64(sum((1 << edges[i + 1]) - (1 << edges[i]) for i in chosen)).astype(np.int64))
        for chosen in combinations(range(n_blocks), SHARED_BLOCKS)
    ]
    filed = codes.select(
        "code",
        F.explode(
            F.array(*[F.struct(F.lit(i).alias("choice"), F.col("code").bitwiseAND(F.lit(m)).alias("shared")) for i, m in enumerate(masks)])
        ).alias("at"),
    ).select("at.choice", "at.shared", "code")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(parts):
            choice, shared, code = (np.concatenate(x) for x in zip(*parts))
            change = (choice[1:] != choice[:-1]) | (shared[1:] != shared[:-1])
            group = np.r_[0, np.cumsum(change)]
            a, b = link_groups(group, code.view(np.uint64), max_bits)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        held: list[tuple] = []  # rows of the groups not yet searched; the last may go on
        for batch in batches:
            if not batch.num_rows:
                continue
            columns = tuple(c.to_numpy(zero_copy_only=False) for c in batch.columns)
            choice, shared, _ = columns
            last = np.flatnonzero((choice != choice[-1]) | (shared != shared[-1]))
            cut = last[-1] + 1 if len(last) else 0
            if held and (cut or (held[-1][0][-1], held[-1][1][-1]) != (choice[0], shared[0])):
                yield links([*held, tuple(c[:cut] for c in columns)])
                held = []
            elif cut:
                yield links([tuple(c[:cut] for c in columns)])
            held.append(tuple(c[cut:] for c in columns))
        if held:
            yield links(held)

    dealt = filed.repartition("choice", "shared").sortWithinPartitions("choice", "shared")
    return dealt.mapInArrow(search, "a long, b long")


def with_fingerprint(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` as a struct ``doc`` beside the fingerprint ``code`` of its text."""
    code = F.udf(lambda text: fingerprint(text, shingle_words), "long", useArrow=True)
    return docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), code(docs["text"]).alias("code"))


def fingerprint_components(coded: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(code, root, component_id) per distinct fingerprint of ``coded`` (doc_id, code).

    ``root`` names the group of linked fingerprints and ``component_id`` is the smallest
    doc_id in it, null if all are null.
    """
    codes = saved(coded.groupBy("code").agg(F.min("doc_id").alias("least_id")), "fingerprints")
    roots = connected_components(fingerprint_links(codes.select("code"), max_bits)).withColumnRenamed("node", "code")
    rooted = codes.join(roots, "code", "left").withColumn("root", F.coalesce("root", "code"))
    groups = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    return rooted.drop("least_id").join(groups, "root").select("code", "root", "component_id")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs`` (doc_id, text).

    Null, empty and blank texts have fingerprint zero and are linked like any other. Repeated
    rows are returned as often as they occur. Other columns are ignored.
    """
    coded = saved(with_fingerprint(docs.select("doc_id", "text"), shingle_words).select("doc.doc_id", "code"), "coded")
    groups = fingerprint_components(coded, max_bits)
    return coded.join(groups, "code").select(
        "doc_id", F.lpad(F.lower(F.hex("code")), 16, "0").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row of ``docs`` per near-duplicate group, that with the smallest doc_id.

    All columns are kept. Of rows with equal doc_id in a group one stays; a null doc_id stays
    only where a group has no other.
    """

    def row(doc_id: str, text: str) -> Column:
        """What names a row, so that texts need neither a second fingerprint nor gathering by group."""
        return F.struct(F.isnull(doc_id).alias("unnamed"), F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("content"))

    coded = with_fingerprint(docs.select("doc_id", "text"), shingle_words)
    coded = saved(coded.select(row("doc.doc_id", "doc.text").alias("row"), "code"), "coded")
    groups = fingerprint_components(coded.select("row.doc_id", "code"), max_bits)
    per_code = coded.groupBy("code").agg(F.min("row").alias("row"))
    chosen = per_code.join(groups, "code").groupBy("root").agg(F.min("row").alias("row"))
    found = docs.select(row("doc_id", "text").alias("row"), F.struct(*[docs[c] for c in docs.columns]).alias("doc")).join(chosen, "row")
    copies = Window.partitionBy("row").orderBy("row")
    return found.withColumn("nth", F.row_number().over(copies)).where("nth = 1").select("doc.*")


def run_near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents: 3-word shingles, at most 2 differing bits."""
    return near_duplicate_groups(table(spark, root, "documents"))
