"""The text classifier on labelled texts that it has not seen. All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from quotestar.llm import classifier


def test_held_out_texts_are_told_apart(spark):
    draw = random.Random(3)

    def prose(junk: bool) -> str:
        words = ["".join(draw.choices("abcdefghij", k=draw.randint(2, 8))) for _ in range(draw.randint(15, 80))]
        if junk and draw.random() < 0.5:
            words = [word for word in words[:8] for _ in range(6)]
        elif junk:
            words = [word + draw.choice(["%%", "$$"]) for word in words]
        return " ".join(words)

    rows = [(n, prose(n % 4 == 0), int(n % 4 != 0)) for n in range(600)]
    odd = [(None, "text", 1), (None, None, None), (1001, None, 0), (1002, "", 1), (1003, "word " * 50_000, None), rows[1]]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, label int").repartition(3)
    learned = docs.where("doc_id < 400 or doc_id > 1000 or doc_id is null").select("doc_id", "label")
    weights = classifier.train_classifier(docs.withColumn("values", F.lit(1)), learned)
    scores = classifier.score_texts(docs, weights).collect()
    assert len(scores) == len(rows) + len(odd) and all(0 <= row["score"] <= 1 for row in scores)
    held_out = [(row["score"] >= 0.5) == (row["doc_id"] % 4 != 0) for row in scores if row["doc_id"] in range(400, 600)]
    assert np.mean(held_out) > 0.95


def test_without_labels_nothing_is_learned(spark):
    docs = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id long, text string")
    weights = classifier.train_classifier(docs, docs.select("doc_id", F.lit(None).cast("int").alias("label")))
    assert [row["score"] for row in classifier.score_texts(docs, weights).collect()] == [0.5, 0.5]
    assert classifier.score_texts(docs.limit(0), weights).collect() == []


def test_weights_follow_from_the_rows_alone(spark):
    rows = [(n, f"word{n % 7} other{n % 5}", n % 2) for n in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    both = [classifier.train_classifier(docs.repartition(parts), docs, most_rows=40) for parts in (1, 5)]
    assert np.array_equal(*both) and np.count_nonzero(both[0])
