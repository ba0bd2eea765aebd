"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Candidates come from an inverted index on the bytes of a fingerprint and their positions. Two
64-bit fingerprints that differ in at most ``d`` bits share at least ``8 - d`` of their eight
positional bytes, so pairs with fewer shared bytes are dropped by count and only the rest are
compared bit by bit. A posting list is keyed by three positions at once: twenty such triples are
enough for any four shared positions to include one, and the lists stay short.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotestar.llm.graph import component_labels
from quotestar.llm.storage import materialise
from quotestar.llm.words import shingle_bounds
from quotestar.llm.workers import ship_library

# Fingerprints of a posting list that one task compares; a longer list is dealt out in blocks,
# every two of which meet in some task.
BLOCK = 8192
SHINGLES_AT_A_TIME = 1 << 16


def position_triples() -> list[tuple[int, int, int]]:
    """Triples of byte positions of which any four positions contain at least one.

    Deal the positions to three groups; take each triple within a group, and each that has two
    positions in a group and the third in the next.
    """
    return [
        triple
        for triple in combinations(range(8), 3)
        for groups in [sorted(p % 3 for p in triple)]
        if groups in ([0, 0, 0], [1, 1, 1], [2, 2, 2], [0, 0, 1], [1, 1, 2], [0, 2, 2])
    ]


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Unsigned 64-bit SimHash of a text's word shingles, repeats included.

    Words are separated by ASCII white space and compared in ASCII lower case. A text with fewer
    words than a shingle is one shingle; one without words has the fingerprint zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined, starts, ends = shingle_bounds(words, shingle_words)
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(starts), SHINGLES_AT_A_TIME):
        spans = zip(starts[at : at + SHINGLES_AT_A_TIME], ends[at : at + SHINGLES_AT_A_TIME], strict=True)
        hashes = np.array([digest(joined[start:end], 42) for start, end in spans], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id`` and ``print`` (the fingerprint's bits as a long) of every whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(text.as_py(), shingle_words) for text in batch["text"]], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(prints.view(np.int64))], names=["doc_id", "print"]
            )

    ship_library(documents.sparkSession)
    text = F.coalesce("text", F.lit("")).cast("binary").alias("text")
    return documents.select("doc_id", text).mapInArrow(run, "doc_id long, print long")


def postings(prints: DataFrame) -> DataFrame:
    """The inverted index: each fingerprint under its twenty keys, long lists dealt out in blocks."""

    def byte(position: int):
        return F.shiftrightunsigned("print", 8 * position).bitwiseAND(255)

    keys = [
        F.lit(n << 24) + F.shiftleft(byte(a), 16) + F.shiftleft(byte(b), 8) + byte(c)
        for n, (a, b, c) in enumerate(position_triples())
    ]
    index = prints.select("print", F.explode(F.array(*keys)).alias("key"))
    long_lists = index.groupBy("key").count().where(F.col("count") > BLOCK)
    blocks = F.coalesce(F.ceil(F.col("count") / BLOCK), F.lit(1)).alias("blocks")
    dealt = index.join(long_lists, "key", "left").select("print", "key", blocks)
    own = F.pmod(F.xxhash64("print"), F.col("blocks"))
    meetings = F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1),
        lambda other: F.struct(F.least(own, other).alias("low"), F.greatest(own, other).alias("high")),
    )
    return dealt.select("print", "key", F.explode(meetings).alias("cell")).select(
        F.xxhash64("key", "cell.low", "cell.high").alias("cell"), "print"
    )


def merge(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked members ``a`` and ``b`` one label, the lowest of their component, in place."""
    while True:
        low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
        apart = low != high
        if not apart.any():
            return
        np.minimum.at(label, high[apart], low[apart])
        while (flat := label[label]).tobytes() != label.tobytes():
            label[:] = flat


def linked(cells: np.ndarray, prints: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the close fingerprints of each cell: one per member, not one per pair."""
    members, index = np.unique(prints, return_inverse=True)
    label, rows = np.arange(len(members)), np.arange(len(prints))
    for shift in count(1):
        rows = rows[rows + shift < len(prints)]
        rows = rows[cells[rows] == cells[rows + shift]]
        if not len(rows):
            break
        differing = prints[rows] ^ prints[rows + shift]
        shared_bytes = (differing.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
        near = rows[shared_bytes >= 8 - max_distance]
        near = near[np.bitwise_count(prints[near] ^ prints[near + shift]) <= max_distance]
        merge(label, index[near], index[near + shift])
    moved = np.flatnonzero(label != np.arange(len(members)))
    return members[moved], members[label[moved]]


def near_links(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints; they connect whatever lies within reach."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells, held = np.zeros(0, np.int64), np.zeros(0, np.uint64)

        def links(upto: int) -> pa.RecordBatch:
            pairs = linked(cells[:upto], held[:upto], max_distance)
            return pa.RecordBatch.from_arrays([pa.array(side.view(np.int64)) for side in pairs], names=["a", "b"])

        for batch in batches:
            cells = np.concatenate([cells, batch["cell"].to_numpy()])
            held = np.concatenate([held, batch["print"].to_numpy().view(np.uint64)])
            if len(cells):  # the last cell may go on in the next batch
                whole = int(np.flatnonzero(cells != cells[-1]).max(initial=-1)) + 1
                yield links(whole)
                cells, held = cells[whole:], held[whole:]
        yield links(len(cells))

    index = postings(prints)
    return index.repartition("cell").sortWithinPartitions("cell").mapInArrow(run, "a long, b long")


def near_duplicates(documents: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every document.

    Documents whose fingerprints differ in at most ``max_distance`` bits (0 to 4) are linked;
    ``component_id`` is the smallest ``doc_id`` reachable over links, the document's own
    included. Reads only ``doc_id`` and ``text``. Null, empty and blank texts share the
    fingerprint zero and are linked like any other. A null ``doc_id`` keeps its row but never
    names a component unless all its members are null. Repeated rows stay; an empty table gives
    an empty result. Equal fingerprints are compared once, however many documents share them.
    """
    if not 0 <= max_distance <= 4:
        raise ValueError("max_distance must be from 0 to 4")
    printed = materialise(fingerprints(documents, shingle_words))
    distinct = materialise(printed.groupBy("print").agg(F.min("doc_id").alias("first_id")))
    labels = component_labels(near_links(distinct.select("print"), max_distance))
    labels = labels.withColumnRenamed("node", "print")
    rooted = distinct.join(labels, "print", "left").withColumn("label", F.coalesce("label", "print"))
    smallest = rooted.groupBy("label").agg(F.min("first_id").alias("component_id"))
    named = rooted.select("print", "label").join(smallest, "label").select("print", "component_id")
    digits = F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint")
    return printed.join(named, "print").select("doc_id", digits, "component_id")
