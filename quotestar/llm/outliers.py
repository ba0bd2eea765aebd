"""Quality rules for documents: plain limits first, then outliers of their language and source.

The second rule describes each text by a few shares (capitals, punctuation, symbols, word
length) and asks how far it lies from the bulk of its group. Centre and covariance come from the
minimum covariance determinant: the estimates over that majority of texts which varies least, so
that junk in a group doesn't bend the measure it is held against.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotestar.llm.storage import materialise
from quotestar.llm.words import shingle_bounds
from quotestar.llm.workers import ship_library

SPACE = b" \t\n\r\x0b\f"
SYMBOLS = b"#*$%&|<>"
PUNCTUATION = bytes(sorted(set(string.punctuation.encode()) - set(SYMBOLS)))
CAPITALS = string.ascii_uppercase.encode()
CONTINUATION = bytes(range(0x80, 0xC0))  # bytes of a character after its first

FEATURES = ["capitals", "punctuation", "symbols", "word_length"]
# Spread that every group is granted per feature: shares of characters, and log of word length.
TOLERANCE = np.array([0.02, 0.02, 0.01, 0.1])
# Share of a group's texts that must fit together; the others may be junk.
MAJORITY = 0.75
# Squared distance from which a text is rejected. Far above what clean texts reach (their 99.99 %
# quantile is about 20), since a wrongly rejected text is lost.
CUTOFF = 40.0
# Shares over few words vary by chance: a distance counts in full only for texts much longer.
# Higher values let short junk pass.
STEADY_WORDS = 20

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def repeated_words(words: list[bytes], window: int = 5) -> int:
    """Words inside runs of ``window`` words that occur twice or more in the text."""
    if len(words) <= window:
        return 0
    joined, starts, ends = shingle_bounds(words, window)
    runs = [joined[start:end] for start, end in zip(starts, ends, strict=True)]
    if len(set(runs)) == len(runs):
        return 0
    times = Counter(runs)
    repeated = np.flatnonzero([times[run] > 1 for run in runs])
    edges = np.zeros(len(words) + 1, np.int64)
    edges[repeated] += 1
    edges[repeated + window] -= 1
    return int((np.cumsum(edges) > 0).sum())


def text_statistics(text: bytes) -> tuple[int | float, ...]:
    """The counts of ``COUNTS`` and the values of ``FEATURES``."""

    def count(characters: bytes) -> int:
        return len(text) - len(text.translate(None, characters))

    words = text.split()
    characters = len(text) - count(CONTINUATION) - count(SPACE)
    lines = [line for line in text.split(b"\n") if line.strip()]
    symbols, per = count(SYMBOLS), max(1, characters)
    counts = len(words), characters, symbols, len(lines) - len(set(lines)), repeated_words(words)
    shares = count(CAPITALS) / per, count(PUNCTUATION) / per, symbols / per
    return *counts, *shares, math.log(per / max(1, len(words)))


def least_varying_majority(points: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Centre and inverse covariance of the majority with the smallest covariance determinant.

    ``points`` stand for ``weights`` texts each. From a robust start, every step keeps the
    ``MAJORITY`` nearest to the last estimates and estimates anew; the determinant never grows.
    """
    tolerance = np.diag(TOLERANCE**2)
    needed = math.ceil(MAJORITY * weights.sum())

    def nearest(centre: np.ndarray, spread: np.ndarray) -> np.ndarray:
        away = points - centre
        order = np.argsort(np.einsum("ij,jk,ik->i", away, np.linalg.inv(spread), away), kind="stable")
        before = np.cumsum(weights[order]) - weights[order]
        taken = np.zeros(len(points))
        taken[order] = np.clip(needed - before, 0, weights[order])
        return taken

    def estimate(taken: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        centre = taken @ points / taken.sum()
        away = points - centre
        return centre, (away * taken[:, None]).T @ away / taken.sum() + tolerance

    def median(column: np.ndarray) -> float:
        order = np.argsort(column)
        return column[order][np.searchsorted(np.cumsum(weights[order]), weights.sum() / 2)]

    found = []
    for start in (np.array([median(column) for column in points.T]), points[np.argmax(weights)]):
        centre, spread = start, tolerance
        for _ in range(50):
            last = spread
            centre, spread = estimate(nearest(centre, spread))
            if np.allclose(last, spread, rtol=1e-9, atol=0):
                break
        found.append((np.linalg.det(spread), centre, np.linalg.inv(spread)))
    return min(found, key=lambda fit: fit[0])[1:]


def group_estimates(statistics: DataFrame) -> DataFrame:
    """One row per language and source: ``centre`` and ``precision`` (row by row) of its features.

    Texts are first counted on a grid as fine as ``TOLERANCE``, which Spark does before it
    shuffles. A group then has a row per occupied cell, however many texts it holds.
    """
    cells = [F.round(F.col(name) / step).alias(name) for name, step in zip(FEATURES, TOLERANCE.tolist(), strict=True)]
    grid = statistics.groupBy("lang", "source", *cells).agg(F.count(F.lit(1)).alias("texts"))

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        centre, precision = least_varying_majority(
            group[FEATURES].to_numpy() * TOLERANCE, group["texts"].to_numpy(float)
        )
        return group[["lang", "source"]].head(1).assign(centre=[centre], precision=[precision.ravel()])

    schema = "lang string, source string, centre array<double>, precision array<double>"
    return grid.groupBy("lang", "source").applyInPandas(fit, schema)


def quality_verdicts(documents: DataFrame) -> DataFrame:
    """``doc_id``, the counts of ``COUNTS``, ``base_failed``, ``distance`` and ``kept`` per document.

    ``base_failed``: fewer than 10 words, or over 20 % of them in repeated runs of five.
    ``distance``: squared Mahalanobis distance from the bulk of the same ``lang`` and ``source``;
    ``kept`` needs the base passed and a distance up to ``CUTOFF``.

    Reads ``doc_id``, ``text``, ``lang`` and ``source``. A null text has no words and fails; null
    languages or sources form groups of their own; repeated rows are judged one by one, alike. An
    empty table gives an empty result.
    """
    ship_library(documents.sparkSession)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [text_statistics(text.as_py()) for text in batch["text"]]
            kinds = [pa.int64()] * len(COUNTS) + [pa.float64()] * len(FEATURES)
            columns = [pa.array([row[n] for row in rows], kind) for n, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["lang"], batch["source"], *columns],
                names=["doc_id", "lang", "source", *COUNTS, *FEATURES],
            )

    text = F.coalesce("text", F.lit("")).cast("binary").alias("text")
    kinds = [f"{name} long" for name in COUNTS] + [f"{name} double" for name in FEATURES]
    schema = ", ".join(["doc_id long, lang string, source string", *kinds])
    statistics = materialise(documents.select("doc_id", "lang", "source", text).mapInArrow(measure, schema))

    fits = group_estimates(statistics).withColumnsRenamed({"lang": "fit_lang", "source": "fit_source"})
    same_group = F.col("lang").eqNullSafe(F.col("fit_lang")) & F.col("source").eqNullSafe(F.col("fit_source"))
    away = [F.col(name) - F.col("centre")[n] for n, name in enumerate(FEATURES)]
    squared = sum(
        a * b * F.col("precision")[len(away) * i + j] for i, a in enumerate(away) for j, b in enumerate(away)
    )
    distance = squared * F.col("n_words") / (F.col("n_words") + STEADY_WORDS)
    base_failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    judged = statistics.join(fits, same_group).withColumn("distance", distance).withColumn("base_failed", base_failed)
    kept = ~F.col("base_failed") & (F.col("distance") <= CUTOFF)
    return judged.select("doc_id", *COUNTS, "base_failed", "distance", kept.alias("kept"))
