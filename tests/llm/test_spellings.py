"""Spelling variants against a brute-force search over all pairs. All words are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from quotestar.llm import spellings

ALPHABET = "abcdeéö"


def edits(word: str) -> set[str]:
    """Everything one inserted, deleted or replaced letter away."""
    found = {word[:at] + word[at + 1 :] for at in range(len(word))}
    found |= {word[:at] + letter + word[at + 1 :] for at in range(len(word)) for letter in ALPHABET}
    found |= {word[:at] + letter + word[at:] for at in range(len(word) + 1) for letter in ALPHABET}
    return found - {word}


def made_up_words(seed: int, count: int = 250) -> Counter:
    """Random words with few letters, and misspelt ones; many are near one another or hold one letter only."""
    draw = random.Random(seed)
    words = ["".join(draw.choices(ALPHABET[: draw.randint(1, 7)], k=draw.randint(7, 14))) for _ in range(count)]
    for word in words[:count]:
        words += draw.sample(sorted(edits(word)), 3)
    return Counter({word: draw.choice([2, 3, 20, 30, 300, 3000]) for word in words if len(word) >= 7})


@pytest.mark.parametrize("seed", [1, 2])
def test_prevailing_spellings_equal_brute_force(spark, seed):
    counts = made_up_words(seed)
    rows = spark.createDataFrame([(word, n, "x") for word, n in counts.items()], "word string, n long, near string")
    near = {word: edits(word) & counts.keys() for word in counts}
    forms = {}
    for word, n in counts.items():
        best = min(near[word], key=lambda other: (-counts[other], other), default=None)
        forms[word] = best if best and counts[best] >= 10 * n else None

    def last(word: str) -> str:
        return last(forms[word]) if forms[word] else word

    expected = {(word, forms[word], last(word), n, len(near[word]), counts.get(forms[word])) for word, n in counts.items()}
    found = spellings.prevailing_spellings(rows.repartition(5)).collect()
    assert {tuple(row) for row in found} == expected and len(found) == len(expected)
    assert any(forms[forms[word]] for word in forms if forms[word])  # some forms have a form of their own


def test_words_are_counted_over_whole_texts(spark):
    texts = ["Größere GRÖSSERE größere,größere", None, "", "x" * 70000 + " größere", "a1bcdefgh1abcdefgh", "abcdefgh", "größere"]
    docs = spark.createDataFrame([(text, n) for n, text in enumerate(texts)], "text string, n long")
    lower = [re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "") for text in texts]
    expected = Counter(word for text in lower for word in re.findall("[A-Za-zÀ-ÿ]+", text) if len(word) >= 7)
    found = {row["word"]: row["n"] for row in spellings.count_words(docs).collect()}
    assert found == {word: n for word, n in expected.items() if n >= 2} and found["größere"] == 5
    assert spellings.spelling_variants(docs.limit(0)).collect() == []
