"""Quality rules for documents, with a verdict per host.

Each document is measured on its own. It fails the base rules when it is very short or mostly
repeats itself, and the further rules when it is full of symbols, has words of unusual length or
consists of repeated lines. A host whose documents fail too often is rejected as a whole. Failure rates of
small hosts say little, so every rate is shrunk towards the corpus by a beta prior that is
fitted to the rates of all hosts.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from login_watch.llm.common import table
from login_watch.session import saved

SALTS = 16
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
MAX_SYMBOL_PERCENT = 10  # of the number of words
MIN_WORD_LENGTH, MAX_WORD_LENGTH = 2, 10  # on average
MAX_DUP_LINE_PERCENT = 50
MAX_HOST_FAILURE = 0.5

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOL = re.compile(r"[#*$%&|<>]")
# letters of scripts that put no spaces between words: Thai to Tibetan, Burmese, Khmer, Kana, Han
UNSPACED = re.compile(r"[\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\U00020000-\U0003ffff]")
STATS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lines long, n_unspaced long"


def repeated_words(words: list[str], window: int = REPEAT_WINDOW) -> int:
    """How many words lie in windows of ``window`` words that occur at least twice."""
    if len(words) <= window:
        return 0
    numbers: dict[str, int] = {}
    spans = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
    if len(numbers) == len(words):
        return 0
    size = 1
    while size < window:  # name each span of words by its two halves, which may overlap
        step = min(size, window - size)
        pairs = spans[:-step] * (int(spans.max()) + 1) + spans[step:]
        spans, size = np.unique(pairs, return_inverse=True)[1], size + step
    starts = np.bincount(spans)[spans] > 1
    change = np.zeros(len(words) + 1, np.int64)
    change[: len(starts)] += starts
    change[window : window + len(starts)] -= starts
    return int((np.cumsum(change) > 0).sum())


def text_stats(text: str | None) -> tuple[int, int, int, int, int, int, int]:
    """The measures named in ``STATS`` for a whole text; all zero for null."""
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (
        len(words),
        sum(map(len, words)),
        len(SYMBOL.findall(text)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
        0 if text.isascii() else len(UNSPACED.findall(text)),
    )


def _measured(docs: DataFrame) -> DataFrame:
    """``docs`` as a struct ``doc``, its ``source``, its ``stats``, ``base_failed`` and ``failed`` (by any rule)."""
    stats = F.udf(text_stats, STATS, useArrow=True)
    n_words, word_chars = F.col("stats.n_words"), F.col("stats.word_chars")
    base_failed = (n_words < MIN_WORDS) | (100 * F.col("stats.n_repeat_words") > MAX_REPEAT_PERCENT * n_words)
    # word length says nothing about text that is written without spaces
    spaced = 10 * F.col("stats.n_unspaced") <= word_chars
    failed = (
        F.col("base_failed")
        | (100 * F.col("stats.n_symbols") > MAX_SYMBOL_PERCENT * n_words)
        | (spaced & ~word_chars.between(MIN_WORD_LENGTH * n_words, MAX_WORD_LENGTH * n_words))
        | (100 * F.col("stats.n_dup_lines") > MAX_DUP_LINE_PERCENT * F.col("stats.n_lines"))
    )
    return docs.select(
        F.struct(*[docs[c] for c in docs.columns]).alias("doc"), docs["source"], stats(docs["text"]).alias("stats")
    ).withColumn("base_failed", base_failed).withColumn("failed", failed)


def host_verdicts(results: DataFrame, max_failure: float = MAX_HOST_FAILURE) -> DataFrame:
    """(source, n_docs, failure_rate, host_failed) from ``results`` (source, failed).

    The prior Beta(a, b) takes its mean from all documents and its strength from the spread of
    the hosts' rates. Documents without a source belong to no host.
    """
    hosts = (
        results.where("source is not null")
        .groupBy("source")
        .agg(F.count("*").alias("n_docs"), F.count_if("failed").alias("n_failed"))
    )
    totals = hosts.agg(
        (F.sum("n_failed") / F.sum("n_docs")).alias("mean"),
        F.sum("n_docs").alias("docs"),
        F.count("*").alias("hosts"),
        F.sum(F.col("n_failed") * F.col("n_failed") / F.col("n_docs")).alias("squares"),
    ).first()
    mean, strength = totals["mean"] or 0.0, 1.0
    if totals["hosts"] and totals["hosts"] > 1 and 0 < mean < 1:
        # intra-host correlation r by the moments of the beta-binomial; a + b = 1 / r - 1
        between = (totals["squares"] - totals["docs"] * mean**2) / (totals["hosts"] - 1)
        size = totals["docs"] / totals["hosts"]
        within = mean * (1 - mean)
        r = min(max((between / within - 1) / max(size - 1, 1), 1e-4), 0.5)
        strength = 1 / r - 1
    rate = (F.col("n_failed") + mean * strength) / (F.col("n_docs") + strength)
    return hosts.select("source", "n_docs", rate.alias("failure_rate"), (rate > max_failure).alias("host_failed"))


def _join_host(rows: DataFrame, hosts: DataFrame, how: str) -> DataFrame:
    """Join ``rows`` (source, doc_id) to one row per host.

    The documents of a host, and those without one, are dealt over SALTS partitions.
    """
    salts = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long")))
    salted = rows.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)))
    return salted.join(hosts.withColumn("salt", salts), ["source", "salt"], how).drop("salt")


def judge(docs: DataFrame, max_failure: float = MAX_HOST_FAILURE) -> DataFrame:
    """Measures and verdict per row of ``docs`` (doc_id, text, source).

    A null text has no words and fails. Repeated rows are judged and counted each; other
    columns are ignored.
    """
    measured = saved(
        _measured(docs.select("doc_id", "text", "source")).select("doc.doc_id", "source", "stats.*", "base_failed", "failed"),
        "measured",
    )
    kept = ~F.col("failed") & ~F.coalesce("host_failed", F.lit(False))
    return _join_host(measured, host_verdicts(measured, max_failure), "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", kept.alias("kept")
    )


def keep_good(docs: DataFrame, max_failure: float = MAX_HOST_FAILURE) -> DataFrame:
    """The rows of ``docs`` that pass all rules and whose host is not rejected.

    Texts are measured once; the verdicts are stored with their rows until the hosts are judged.
    """
    results = saved(_measured(docs).select("doc", "source", "doc.doc_id", "failed"), "measured")
    # Stored, so that Spark knows the size of the rejected hosts and need not shuffle texts to join a few.
    bad = saved(host_verdicts(results, max_failure).where("host_failed").select("source"), "rejected_hosts")
    return _join_host(results.where("not failed"), bad, "left_anti").select("doc.*")


def run_host_rules(spark: SparkSession, root: str) -> DataFrame:
    """Rule measures and verdicts for all documents."""
    return judge(table(spark, root, "documents"))
