"""The corpus pipeline's stages on rows that ids don't tell apart. All texts are made up for the tests."""

from __future__ import annotations

import random

import corpus_pipeline


def test_rows_with_shared_or_null_ids_are_judged_one_by_one(spark):
    draw = random.Random(5)

    def prose(count: int = 60) -> str:
        return " ".join("".join(draw.choices("abcdefghijklmnop", k=draw.randint(3, 8))) for _ in range(count))

    passage, junk, repeated, nameless = prose(30), "too short", prose(), prose()
    first, cut, other = f"{prose()} {passage}", prose(), prose()
    rows = [
        (1, first), (2, f"{cut} {passage}"), (2, other), (2, junk),
        (3, repeated), (3, repeated), (None, nameless), (None, nameless), (None, junk), (None, f"{passage} {prose()}"),
    ]
    docs = spark.createDataFrame([(doc_id, text, "en", "web", len(text), "x", "y") for doc_id, text in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long, left string, kept string")
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, "").checkpoint()
    assert docs.drop("row_id").columns == columns
    left = docs.collect()
    assert sorted((r.doc_id or 0, r.text.strip()) for r in left if r.doc_id) == sorted(
        [(1, first), (2, cut), (2, other), (3, repeated)]
    )
    nulls = [r.text for r in left if r.doc_id is None]
    assert len(nulls) == 2 and nameless in nulls and not any(passage in text for text in nulls)
    assert {(r.left, r.kept) for r in left} == {("x", "y")} and all(r.n_chars == len(r.text) for r in left)
