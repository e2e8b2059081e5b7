"""Byte-level BPE encoding and decoding of whole texts, also very long ones.

A long text is cut into overlapping chunks that are split into pre-tokens independently. Two
neighbouring chunks are stitched at the first place in their overlap where both see a pre-token
begin with the white space after a word. No pre-token crosses such a place, so from there on both
see the same pre-tokens.
The pieces between stitches are then encoded on their own. Decoding joins the tokens' bytes.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from login_watch.llm.common import table

# the split pattern that belongs to the rank files
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK = 1 << 16
OVERLAP = 1 << 10
THREADS = 2
# white space of this length is encoded apart, as the pattern's engine can't look past much more
LONG_SPACE = regex.compile(r"\p{White_Space}{100000,}")


def load_encoding(rank_file: str) -> tiktoken.Encoding:
    """The encoding of a rank file, without special tokens."""
    with open(rank_file, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    return tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def _starts(text: str, begin: int, low: int, high: int) -> set[int]:
    """Places in [low, high) where a pre-token begins with the white space after a word, as
    seen by a reader who starts at ``begin``."""
    found = set()
    for match in regex.finditer(PATTERN, text, pos=begin):
        at = match.start()
        if at >= high:
            break
        if at >= low and at > begin and text[at] in " \n" and not text[at - 1].isspace():
            found.add(at)
    return found


def pieces(text: str, pool: ThreadPoolExecutor, chunk: int = CHUNK, overlap: int = OVERLAP) -> list[str]:
    """Cut ``text`` where pre-tokens begin, so that the pieces can be encoded on their own.

    Where an overlap holds no common start, as in one very long word, the chunks stay together.
    """
    if len(text) <= chunk + overlap:
        return [text]

    def stitch(begin: int) -> int | None:
        """A common start in the overlap of the chunks that begin at begin - chunk and begin."""
        end = min(begin + overlap, len(text))
        common = _starts(text, begin - chunk, begin, end) & _starts(text, begin, begin, end)
        return min(common, default=None)

    stitches = [s for s in pool.map(stitch, range(chunk, len(text), chunk)) if s is not None]
    return [text[a:b] for a, b in zip([0, *stitches], [*stitches, len(text)])]


def encode_piece(text: str, encoding: tiktoken.Encoding) -> np.ndarray:
    """The token ids of a text; names of special tokens inside it are plain text."""
    done, ids = 0, []
    for space in LONG_SPACE.finditer(text) if len(text) >= 100_000 else ():
        # Its last character belongs to what follows; the others are one pre-token.
        end = space.end() - (space.end() < len(text))
        ids.append(encoding.encode_to_numpy(text[done : space.start()], disallowed_special=()))
        ids.append(np.array(encoding._encode_single_piece(text[space.start() : end]), np.uint32))
        done = end
    ids.append(encoding.encode_to_numpy(text[done:], disallowed_special=()))
    return np.concatenate(ids).astype("<u4", copy=False) if done else ids[0].astype("<u4", copy=False)


def encode(text: str | None, encoding: tiktoken.Encoding, pool: ThreadPoolExecutor, chunk: int = CHUNK, overlap: int = OVERLAP) -> np.ndarray:
    """The token ids of a whole text; none for null."""
    return np.concatenate(list(pool.map(lambda part: encode_piece(part, encoding), pieces(text or "", pool, chunk, overlap))))


def decode(ids: np.ndarray, encoding: tiktoken.Encoding) -> bytes:
    """The bytes that the ids stand for."""
    return encoding.decode_bytes(ids.tolist())


def encode_documents(docs: DataFrame, rank_file: str) -> DataFrame:
    """Encode and decode every row of ``docs`` (doc_id, text).

    Returns the number of tokens and the digests of the ids and of the decoded bytes. Null counts
    as empty; repeated rows are encoded each; other columns are ignored.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(rank_file)
        names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
        with ThreadPoolExecutor(THREADS) as pool:
            for batch in batches:
                sizes, ids_digests, text_digests = [], [], []
                for text in batch.column(1):
                    ids = encode(text.as_py(), encoding, pool)
                    sizes.append(len(ids))
                    ids_digests.append(hashlib.sha256(ids.tobytes()).hexdigest())
                    text_digests.append(hashlib.sha256(decode(ids, encoding)).hexdigest())
                columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(ids_digests, pa.string()), pa.array(text_digests, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )


def run_encode_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents encoded by the rank file in the folder TOKENIZER_DIR, and decoded."""
    return encode_documents(table(spark, root, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
