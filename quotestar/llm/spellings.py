"""Spelling variants: words one edit apart, each led back to the spelling that prevails.

Two words are near if one inserted, deleted or replaced character turns one into the other. They are
found through pivotal grams:

* Every word lists its bigrams from the rarest on. Its three rarest (with ties) are its gram prefix.
* Two disjoint ones of these, the rarest pair by dynamic programming, are its pivots. One edit spoils
  one pivot at most. So of two near words, the one whose prefix ends with the rarer gram has a pivot
  that stands in the other's prefix too.
* The edit lies on one side of that pivot. The other side is equal, which fixes the pivot's position,
  and so is the first or the second half of the side with the edit. Pivots are looked up under the
  pivot, its equal side and that half, together with the other word's length, so that few pairs meet
  by chance, however many words share a rare gram.

Pairs that meet are verified by their edit distance.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotestar.llm.storage import materialise
from quotestar.llm.workers import ship_library

# Letters of words. These 90 make 8,100 bigrams at most, so a table of them is small whatever the corpus.
LETTERS = r"[A-Za-zÀ-ÿ]"
# With two characters to a gram and one edit, this many of the rarest grams always hold two disjoint ones.
PREFIX_GRAMS = 3
SHORTEST = PREFIX_GRAMS + 1


def count_words(documents: DataFrame, shortest: int = 7, least_count: int = 2) -> DataFrame:
    """``word`` and ``n``, its occurrences, of all maximal runs of letters in whole texts.

    A-Z are lower-cased. Words of fewer than ``shortest`` characters or ``least_count`` occurrences are
    left out. Null texts hold no words.
    """
    text = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    runs = F.regexp_extract_all(text, F.lit(f"{LETTERS}{{{shortest},}}"), F.lit(0))
    counts = documents.select(F.explode(runs).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    return counts.where(F.col("n") >= least_count)


def rarest_disjoint_pair(places: list[int], costs: list[int]) -> tuple[int, int]:
    """The two places, at least two apart, with the least total cost; ``places`` ascend.

    For each second place, the cheapest first one before it is known from the step before.
    """
    best, cheapest, waiting = None, None, 0
    for place, cost in zip(places, costs, strict=True):
        while places[waiting] <= place - 2:
            if cheapest is None or costs[waiting] < cheapest[0]:
                cheapest = costs[waiting], places[waiting]
            waiting += 1
        if cheapest and (best is None or cheapest[0] + cost < best[0]):
            best = cheapest[0] + cost, cheapest[1], place
    return best[1], best[2]


def half_keys(side: str, word: str, stem: int, length: int) -> Iterator[int]:
    """What a word's first ``stem`` characters, and half of the rest, look like in a word of ``length``.

    One edit after the stem leaves the first or the second half of the other word's rest as it is here.
    """
    rest = length - stem
    half = rest // 2
    if stem + half <= len(word):
        yield xxhash.xxh3_64_intdigest(f"{side}{length} {stem} {word[: stem + half]}")
    if rest - half <= len(word) - stem:
        yield xxhash.xxh3_64_intdigest(f"{side}{length}:{stem} {word[:stem]} {word[len(word) - rest + half :]}")


def word_keys(word: str, counts: dict[str, int]) -> tuple[int, list[int], list[int]]:
    """The count of the last gram in a word's prefix, the keys of its pivots and those of its prefix.

    Grams are ordered by their counts alone, so a prefix takes in all grams as frequent as its last.
    """
    costs = [counts[word[at : at + 2]] for at in range(len(word) - 1)]
    last = sorted(costs)[PREFIX_GRAMS - 1]
    prefix = [at for at, cost in enumerate(costs) if cost <= last]
    first, second = rarest_disjoint_pair(prefix, [costs[at] for at in prefix])
    size, mirrored = len(word), word[::-1]
    pivots = []
    for length in (size - 1, size, size + 1):
        pivots += half_keys(">", word, first + 2, length)  # the edit comes after the first pivot
        pivots += half_keys("<", mirrored, size - second, length)  # or before the second one
    grams = []
    for at in prefix:
        grams += half_keys(">", word, at + 2, size)
        grams += half_keys("<", mirrored, size - at, size)
    return last, pivots, grams


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of distinct words exactly one edit apart, each pair both ways round: ``word`` and ``near``.

    ``words`` holds distinct words of at least four characters out of ``LETTERS`` in a column ``word``.
    """
    spark = words.sparkSession
    ship_library(spark)
    grams = F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda at: F.substring("word", at, F.lit(2)))
    # Bounded by the alphabet: at most 8,100 rows.
    table = words.select(F.explode(F.array_distinct(grams)).alias("gram")).groupBy("gram").count().collect()
    counts = spark.sparkContext.broadcast({row["gram"]: row["count"] for row in table})

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [], [], [], []
            for word in batch["word"].to_pylist():
                last, pivots, grams = word_keys(word, counts.value)
                for is_pivot, found in ((True, pivots), (False, grams)):
                    for column, value in zip(rows, (found, [is_pivot] * len(found), [last] * len(found),
                                                    [word] * len(found)), strict=True):
                        column += value
            kinds = pa.uint64(), pa.bool_(), pa.int64(), pa.string()
            columns = [pa.array(column, kind) for column, kind in zip(rows, kinds, strict=True)]
            columns[0] = columns[0].view(pa.int64())
            yield pa.RecordBatch.from_arrays(columns, names=["key", "is_pivot", "last", "word"])

    keyed = words.select("word").mapInArrow(keys, "key long, is_pivot boolean, last long, word string")
    keyed = materialise(keyed)
    pivots = keyed.where("is_pivot").select("key", F.col("last").alias("pivot_last"), F.col("word").alias("near"))
    met = keyed.where("not is_pivot").join(pivots, "key").where("pivot_last <= last and word <> near")
    pairs = met.where(F.levenshtein("word", "near", 1) == 1).select(
        F.least("word", "near").alias("a"), F.greatest("word", "near").alias("b")).distinct()
    both = F.explode(F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("near")),
                             F.struct(F.col("b").alias("word"), F.col("a").alias("near"))))
    return pairs.select(both.alias("pair")).select("pair.*")


def prevailing_spellings(words: DataFrame, times: int = 10) -> DataFrame:
    """Each word with the spelling that prevails over it, if any.

    ``words`` holds distinct ``word`` values as :func:`near_words` takes them, and their counts ``n``.
    Returns ``word``, ``form`` (its near word with the most occurrences, the smallest of equals, where
    these are at least ``times`` its own; else null), ``root`` (the last form reached from it, or the
    word itself), ``n``, ``n_near`` (near words) and ``form_n`` (occurrences of ``form``, else null).
    An empty table gives an empty result.
    """
    if times < 2:
        raise ValueError("a form must occur more often than its word, or forms could lead in circles")
    words = materialise(words.select("word", "n"))
    near = near_words(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    counted = words.join(best, "word", "left")
    prevails = -F.col("best.less") >= times * F.col("n")
    forms = materialise(counted.select(
        "word", F.when(prevails, F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(prevails, -F.col("best.less")).alias("form_n")))
    roots = last_forms(forms.where("form is not null").select("word", F.col("form").alias("root")))
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def last_forms(roots: DataFrame) -> DataFrame:
    """Where the links from ``word`` to ``root`` end at last; each step doubles how far a link leads.

    A form occurs at least twice as often as its word, so a path has at most 63 links: six steps.
    """
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = materialise(roots.join(further, "root", "left").select("word", "root", "further"))
        if longer.where("further is not null").isEmpty():
            return longer.select("word", "root")
        roots = longer.select("word", F.coalesce("further", "root").alias("root"))


def spelling_variants(documents: DataFrame) -> DataFrame:
    """:func:`prevailing_spellings` of the words of seven letters or more that whole texts hold twice or more."""
    return prevailing_spellings(count_words(documents))
