"""Text quality by a factorisation machine.

The inputs are hashed words and measures of the text's structure. Beside a weight, each input has
a short vector; the product of two vectors weighs the pair. The sum over all pairs equals half the
squared sum less the sum of squares, so a text is scored in time linear in its inputs.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from login_watch.llm.common import table

WORD_BUCKETS = 4096
RANK = 8
SAMPLE_ROWS = 8000
EPOCHS = 12
BATCH = 128
THRESHOLD = 0.3

MARKS = (re.compile(r"[A-ZÀ-ÖØ-Þ]"), re.compile(r"[0-9]"), re.compile(r"[#*$%&<>@]"), re.compile(r"\|"), re.compile(r"!"), re.compile(r"[.,;:?]"))
N_INPUTS = WORD_BUCKETS + len(MARKS) + 7


def inputs(text: str | None) -> tuple[list[int], list[float]]:
    """Indexes and values of a text's inputs that are not zero."""
    text = text or ""
    words = text.split()
    n = max(len(words), 1)
    lines = [line for line in text.split("\n") if line.strip()]
    counts = Counter(words)
    buckets: Counter[int] = Counter()
    for word, times in counts.items():
        buckets[zlib.crc32(word.lower().encode()) % WORD_BUCKETS] += times
    structure = [
        *(min(len(mark.findall(text)) / n, 4.0) for mark in MARKS),
        math.log1p(len(words)) / 5,
        math.log1p(len(text)) / 7,
        min(sum(map(len, words)) / n / 8, 4.0),
        len(counts) / n,
        len(set(lines)) / max(len(lines), 1),
        min(len(lines) / n, 1.0),
        float(not words),
    ]
    size = math.sqrt(sum(c * c for c in buckets.values())) or 1.0
    at = [*buckets, *range(WORD_BUCKETS, N_INPUTS)]
    return at, [*(c / size for c in buckets.values()), *structure]


def fit(rows: list[tuple[list[int], list[float], int]], seed: int = 7) -> tuple[float, np.ndarray, np.ndarray]:
    """Bias, weights and pair vectors that fit ``rows`` of (indexes, values, label) by Adam.

    Without rows the model is zero and scores 0.5.
    """
    rng = np.random.default_rng(seed)
    # columns of p: weight, pair vector; the last row holds the bias
    p = np.zeros((N_INPUTS + 1, RANK + 1), np.float32)
    if not rows:
        return 0.0, p[:-1, 0], p[:-1, 1:]
    p[:-1, 1:] = rng.normal(0, 0.05, (N_INPUTS, RANK))
    m, s, step = np.zeros_like(p), np.zeros_like(p), 0
    for epoch in range(EPOCHS):
        order = rng.permutation(len(rows))
        for start in range(0, len(rows), BATCH):
            batch = [rows[i] for i in order[start : start + BATCH]]
            x = np.zeros((len(batch), N_INPUTS), np.float32)
            for i, (at, values, _) in enumerate(batch):
                x[i, at] = values
            y = np.array([label for *_, label in batch], np.float32)
            w, v = p[:-1, 0], p[:-1, 1:]
            total, x2 = x @ v, x * x
            raw = p[-1, 0] + x @ w + 0.5 * ((total**2).sum(1) - (x2 @ (v * v)).sum(1))
            error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - y) / len(batch)
            g = np.zeros_like(p)
            g[-1, 0] = error.sum()
            g[:-1, 0] = error @ x
            g[:-1, 1:] = x.T @ (error[:, None] * total) - v * (error @ x2)[:, None]
            g[:-1] += 1e-5 * p[:-1]
            step += 1
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            rate = 0.02 * (1 - epoch / EPOCHS)
            p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    return float(p[-1, 0]), p[:-1, 0].copy(), p[:-1, 1:].copy()


def score(text: str | None, model: tuple[float, np.ndarray, np.ndarray]) -> float:
    """The modelled chance that a whole text is good."""
    bias, w, v = model
    at, values = inputs(text)
    x = np.array(values, np.float32)
    vx = v[at] * x[:, None]
    raw = bias + x @ w[at] + 0.5 * ((vx.sum(0) ** 2).sum() - (vx**2).sum())
    return float(1 / (1 + math.exp(-min(max(float(raw), -30.0), 30.0))))


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from training: a fifth of all, by the CRC-32 of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> tuple[float, np.ndarray, np.ndarray]:
    """Fit a model to at most ``sample_rows`` labelled documents that are not held out.

    ``labels`` has doc_id and quality (0 or 1; rows with null are passed over). The sample goes
    by a hash of doc_id, so it is the same in each run.
    """
    chosen = (
        labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out())
        .groupBy("doc_id")
        .agg(F.max("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample_rows)
    )
    read = F.udf(inputs, "at array<int>, value array<float>", useArrow=True)
    texts = docs.select("doc_id", "text").join(chosen, "doc_id").groupBy("doc_id", "quality").agg(F.max("text").alias("text"))
    sample = texts.select("doc_id", read("text").alias("x"), "quality")
    got = sorted((r["doc_id"], r["x"]["at"], r["x"]["value"], r["quality"]) for r in sample.collect())
    return fit([(at, value, label) for _, at, value, label in got])


def with_score(docs: DataFrame, model: tuple[float, np.ndarray, np.ndarray]) -> DataFrame:
    """``docs`` as a struct ``doc`` beside the ``score`` of its text; null texts count as empty."""
    scored = F.udf(lambda text: score(text, model), "double", useArrow=True)
    return docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), scored(docs["text"]).alias("score"))


def keep_good(docs: DataFrame, model: tuple[float, np.ndarray, np.ndarray], threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that score at least ``threshold``."""
    return with_score(docs, model).where(F.col("score") >= threshold).select("doc.*")


def run_quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality scores of all documents by a model fitted to ``labels``."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    scored = with_score(docs, train(docs, table(spark, root, "labels")))
    return scored.select(
        "doc.doc_id", held_out("doc.doc_id").alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
