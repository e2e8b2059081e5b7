"""Tokens of two tokenizers aligned by the bytes they cover.

Both token lists of a text cover the same bytes. A dictionary per list maps the byte offset where each
token ends to its place; the offsets that both dictionaries hold cut the lists into groups that cover
the same bytes. The two tokens that end a group end together and are linked.

Of two linked tokens, the bytes of the shorter one end the longer one. A token has no more endings
than bytes, so the two vocabularies alone limit how many id pairs can ever be linked (some hundred
thousand). Corpus-wide counts per pair are therefore small enough for every task, however large the corpus.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from login_watch.llm.byte_bpe import encode_piece, load_encoding
from login_watch.llm.common import table
from login_watch.session import saved

SPACE = "▁"
TEXTS_AT_ONCE = 256  # links take several times the memory of their texts
ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, links array<long>"


def common_ends(ends_a: list[int], ends_b: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """The places in both lists of the tokens that end together, in order."""
    places_a, places_b = dict(zip(ends_a, range(len(ends_a)))), dict(zip(ends_b, range(len(ends_b))))
    shared = places_a.keys() & places_b.keys()
    ends = np.fromiter(shared, np.int64, len(shared))
    ends.sort()
    if len(ends) < 2:
        return tuple(np.array([places[e] for e in ends.tolist()], np.int64) for places in (places_a, places_b))
    pick = itemgetter(*ends.tolist())
    return np.array(pick(places_a), np.int64), np.array(pick(places_b), np.int64)


class Aligner:
    """Encodes texts by a byte-level rank file (A) and a SentencePiece model (B), and aligns the tokens."""

    def __init__(self, rank_file: str, model_file: str):
        self.a = load_encoding(rank_file)
        self.b = sentencepiece.SentencePieceProcessor(model_file=model_file)
        lengths = [len(self.a.decode_single_token_bytes(i)) for i in range(self.a.n_vocab)]
        self.lengths_a = np.array(lengths, np.int64)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_b = [
            bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace(SPACE, " ").encode() for i, piece in enumerate(pieces)
        ]
        self.lengths_b = np.array([len(piece) for piece in self.bytes_b], np.int64)
        # Each id as it is written inside and at the end of its part of a group: 1,2|3;4|5
        ids = [f"{i}{mark}" for size, marks in ((len(lengths), ",|"), (len(pieces), ",;")) for i in range(size) for mark in marks]
        width = max(map(len, ids))
        self.written = np.frombuffer("".join(i.ljust(width, "\0") for i in ids).encode(), np.uint8).reshape(-1, width)

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a text by both tokenizers, both with a space before it.

        None when the text is null or empty, or when B's tokens do not spell it, as where it holds
        the character that stands for a space.
        """
        none = np.empty(0, np.int64)
        if not text:
            return none, none
        ids = self.b.encode(text, num_threads=1)
        if b"".join(map(self.bytes_b.__getitem__, ids)) != b" " + text.encode():
            return none, none
        return encode_piece(" " + text, self.a).astype(np.int64), np.array(ids, np.int64)

    def groups(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The last place of each group in both id lists."""
        return common_ends(np.cumsum(self.lengths_a[a]).tolist(), np.cumsum(self.lengths_b[b]).tolist())

    def write(self, a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray) -> bytes:
        """The groups as text, such as ``1,2|3;4|5``."""
        sizes_a, sizes_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
        codes = np.empty(len(a) + len(b), np.int64)
        marked_a, marked_b = a * 2, b * 2 + 2 * len(self.lengths_a)
        marked_a[last_a] += 1
        marked_b[last_b] += 1
        codes[np.arange(len(a)) + np.repeat(last_b + 1 - sizes_b, sizes_a)] = marked_a
        codes[np.arange(len(b)) + np.repeat(last_a + 1, sizes_b)] = marked_b
        letters = self.written[codes].ravel()
        return letters[letters != 0][:-1].tobytes()


def align(docs: DataFrame, rank_file: str, model_file: str) -> DataFrame:
    """Token counts, groups and links of every row of ``docs`` (doc_id, text).

    A link is a pair of ids, as A's id * 2^32 + B's id. ``groups_sha256`` digests the groups' text; it
    is empty for texts without tokens (see ``Aligner.encode``). Repeated rows are aligned each; other columns
    are ignored.
    """

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(rank_file, model_file)
        names = ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "links"]
        for part in (batch.slice(at, TEXTS_AT_ONCE) for batch in batches for at in range(0, batch.num_rows, TEXTS_AT_ONCE)):
            rows = []
            for doc_id, text in zip(part.column(0).to_pylist(), part.column(1)):
                a, b = aligner.encode(text.as_py())
                last_a, last_b = aligner.groups(a, b)
                digest = hashlib.sha256(aligner.write(a, b, last_a, last_b)).hexdigest() if len(a) else ""
                rows.append((doc_id, len(a), len(b), len(last_a), digest, (a[last_a] << 32) + b[last_b]))
            *columns, links = zip(*rows)
            offsets = np.cumsum([0, *map(len, links)]).astype(np.int32)
            arrays = [pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 4 + [pa.string()])]
            yield pa.RecordBatch.from_arrays([*arrays, pa.ListArray.from_arrays(offsets, np.concatenate(links))], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(aligned, ALIGNED)


def link_counts(aligned: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """All linked id pairs in order, and how often each is linked in the whole corpus.

    The vocabularies limit the number of pairs; see the module's description.
    """
    counts = aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count("*").alias("n")).toArrow()
    links, n = (counts.column(i).to_numpy() for i in range(2))
    order = np.argsort(links)
    return links[order], n[order]


def alignment_scores(docs: DataFrame, rank_file: str, model_file: str) -> DataFrame:
    """Per document: tokens, groups and links, and how common its links are in the corpus.

    ``n_best`` counts the links whose pair is the most frequent one of its B id, ties included;
    ``count_sum`` adds up the corpus-wide counts of all links. Texts without tokens have zeros.
    """
    aligned = saved(align(docs, rank_file, model_file), "aligned_tokens")
    pairs, counts = link_counts(aligned)
    highest = np.zeros(1 + (int((pairs & 0xFFFFFFFF).max()) if len(pairs) else 0), np.int64)
    np.maximum.at(highest, pairs & 0xFFFFFFFF, counts)
    best = counts == highest[pairs & 0xFFFFFFFF]

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("links")
            at = np.searchsorted(pairs, lists.flatten().to_numpy())
            ends = np.cumsum(lists.value_lengths().to_numpy())
            sums = [np.concatenate([[0], np.cumsum(values[at], dtype=np.int64)])[np.concatenate([[0], ends])] for values in (best, counts)]
            kept = [batch.column(c) for c in ("doc_id", "n_a", "n_b", "n_groups")]
            added = [pa.array(np.diff(ends, prepend=0)), *(pa.array(np.diff(s)) for s in sums)]
            names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
            yield pa.RecordBatch.from_arrays([*kept, *added, batch.column("groups_sha256")], names)

    return aligned.mapInArrow(
        scored, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    )


def run_align_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents, with the byte-level and the SentencePiece vocabulary in the folder TOKENIZER_DIR."""
    folder = os.environ["TOKENIZER_DIR"]
    return alignment_scores(
        table(spark, root, "documents"), os.path.join(folder, "byte_bpe_50k.tiktoken"), os.path.join(folder, "piece_bpe_32k.model")
    )
