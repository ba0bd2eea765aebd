"""A text classifier: logistic regression over hashed word n-grams, trained by follow the regularised leader.

Texts become sparse vectors of unit length: how often each n-gram occurs (as its square root, so that one
frequent n-gram doesn't drown the others), in 2^18 hashed places. Each training text then updates, for the
places it holds, the sum of gradients and of their squares. The weights follow from these sums, and a place
whose gradients don't add up to much keeps a weight of exactly zero.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotestar.llm.workers import ship_library

# Words, and marks one by one.
TOKEN = re.compile(r"\w+|[^\w\s]")
LONGEST_GRAM = 2
PLACES = 1 << 18
# Stands for a word that repeats the one before it, whichever it is.
AGAIN = 1
# How fast weights move, and what gradients must add up to before a place gets a weight.
RATE, STEADINESS, LEAST_SUM, SHRINKAGE = 2.0, 1.0, 0.1, 0.0001
PASSES = 8


def text_vector(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The places of a text's n-grams, ascending, and their values; place 0 is 1 in every text."""
    words = np.array([zlib.crc32(word.encode()) for word in TOKEN.findall(text.lower())], np.uint64)
    words[1:][words[1:] == words[:-1]] = AGAIN
    grams, found = words, [words]
    for size in range(2, LONGEST_GRAM + 1):
        grams = grams[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[size - 1 :] + np.uint64(size)
        found.append(grams ^ grams >> np.uint64(32))
    every = np.concatenate(found) % np.uint64(PLACES - 1) + np.uint64(1)
    places, counts = np.unique(every.astype(np.int32), return_counts=True)
    values = np.sqrt(counts / max(counts.sum(), 1))
    return np.concatenate([[0], places]), np.concatenate([[1.0], values])


def probability(margin: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(margin, -35, 35))))


def learned_weights(examples: list[tuple[np.ndarray, np.ndarray, int]]) -> np.ndarray:
    """One weight per place, from vectors with their labels 0 or 1, taken in the order given."""
    sums, squares = np.zeros(PLACES), np.zeros(PLACES)

    def weights(at) -> np.ndarray:
        total = sums[at]
        beyond = np.sign(total) * np.maximum(np.abs(total) - LEAST_SUM, 0)
        return -beyond / ((STEADINESS + np.sqrt(squares[at])) / RATE + SHRINKAGE)

    for _ in range(PASSES):
        for places, values, label in examples:
            now = weights(places)
            gradient = (probability(now @ values) - label) * values
            before = squares[places]
            squares[places] = before + gradient**2
            sums[places] += gradient - (np.sqrt(squares[places]) - np.sqrt(before)) / RATE * now
    return weights(slice(None))


def train_classifier(documents: DataFrame, labels: DataFrame, most_rows: int = 20_000) -> np.ndarray:
    """Weights learned from labelled texts.

    ``labels`` holds ``doc_id`` and ``label`` (0 or 1). At most ``most_rows`` labelled ids are learned
    from, picked by a hash of the id; this bounds what the one training task holds. Of several texts or
    labels under one id the smallest counts. Rows with a null id, label or text teach nothing.
    """
    ship_library(documents.sparkSession)
    known = labels.where("doc_id is not null and label is not null").groupBy("doc_id").agg(F.min("label").alias("label"))
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows)
    texts = documents.select("doc_id", "text").join(F.broadcast(known), "doc_id")
    texts = texts.groupBy("doc_id", "label").agg(F.min("text").alias("text")).where("text is not null")

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text_vector(text.as_py()) for text in batch["text"]]
            columns = [pa.array([one[n].astype(kind) for one in found], pa.list_(pa.from_numpy_dtype(kind)))
                       for n, kind in enumerate((np.int32, np.float32))]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["label"], *columns],
                                             names=["doc_id", "label", "places", "values"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = []
        for batch in batches:
            columns = batch["places"], batch["values"], batch["label"]
            examples += [(places.values.to_numpy(), values.values.to_numpy(), label.as_py())
                         for places, values, label in zip(*columns, strict=True)]
        weights = learned_weights(examples)
        used = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(weights[used])], names=["place", "weight"])

    examples = texts.select("doc_id", F.col("label").cast("int"), "text").mapInArrow(
        vectors, "doc_id long, label int, places array<int>, values array<float>")
    ordered = examples.repartition(1).sortWithinPartitions(F.xxhash64("doc_id"), "doc_id")
    weights = np.zeros(PLACES)
    for row in ordered.mapInArrow(learn, "place long, weight double").collect():  # PLACES rows at most
        weights[row["place"]] = row["weight"]
    return weights


def score_texts(documents: DataFrame, weights: np.ndarray) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1: how likely label 1 is) of every whole text.

    Null and empty texts get the score of a text without words; null ids and repeated rows stay.
    """
    spark = documents.sparkSession
    ship_library(spark)
    shared = spark.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = (text_vector(text.as_py()) for text in batch["text"])
            scores = [probability(shared.value[places] @ values) for places, values in vectors]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores, pa.float64())], names=["doc_id", "score"])

    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(run, "doc_id long, score double")
