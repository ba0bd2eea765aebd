"""Removing passages that repeat anywhere in a corpus, byte for byte.

Every text position starts a suffix. As in a radix sort that reads the most significant digit
first and stops at a depth, suffixes are dealt into groups digit by digit, and those still equal
after ``length`` bytes are exactly the repeated windows. A suffix alone in its group leaves the
sort at once, which is what happens to nearly all text on the first digit.

* First digit: the hashed run of ``GRAM`` bytes that ranks lowest among those inside the window.
  Neighbouring suffixes mostly share it, so they travel as one row, a *run* of suffixes.
* Second digit: all bytes under the run. Runs equal in both repeat whole, and the earliest stays.
* Last digit: for runs that agree on the first digit only, each suffix's own ``length`` bytes.

Before each shuffle a batch keeps one row per digit and settles the others itself, so a passage
in a third of all documents sends as many rows as there are batches, not documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotestar.llm.storage import materialise
from quotestar.llm.workers import ship_library

# Longer grams agree by chance, or in lines shorter than a window, less often; shorter ones make
# longer runs. Of 32, 40, 48 and 64 bytes, 48 left the fewest rows in all.
GRAM = 48
# Bytes hashed at a time: the arrays of one step then stay in the processor's cache.
BLOCK = 1 << 18
MULTIPLIER = 0x9E3779B97F4A7C15
BYTE_CODES = np.random.default_rng(20).integers(0, 1 << 64, 256, np.uint64)

# Rows are kept narrow, since a good part of them is shuffled once; a text is shorter than 2^31 bytes.
# Runs under one first digit share a long string, so only all 64 bits of ``rest`` tell them apart
# safely. ``suffixes`` is negative in
# settled rows. ``tag`` tells texts apart that share a ``doc``; it is zero, and so takes up next to
# nothing when compressed, where none do.
ROW = "digit long, rest long, doc long, tag long, place int, suffixes int"
ROW_NAMES = [column.split()[0] for column in ROW.split(", ")]
NO_ID = -(1 << 63)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread polynomial hashes over all bits, so that their order is as good as random."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def rolling_hashes(data: np.ndarray, *lengths: int) -> list[np.ndarray]:
    """Hashes of the next so many bytes from each position on, for each length, by doubling."""
    level, size = BYTE_CODES[data], 1
    found, covered = [np.zeros(len(data), np.uint64) for _ in lengths], [0 for _ in lengths]
    while size <= max(lengths):
        power = np.uint64(pow(MULTIPLIER, size, 1 << 64))
        for n, length in enumerate(lengths):
            if length & size:
                further = level[covered[n] :]
                found[n] = found[n][: len(further)] * power + further
                covered[n] += size
        level = level[:-size] * power + level[size:]
        size *= 2
    return found


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    size, low = 1, values
    while 2 * size <= width:
        low = np.minimum(low[:-size], low[size:])
        size *= 2
    return np.minimum(low[: len(values) - width + 1], low[width - size :])


def text_buffer(texts: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a batch end to end, and where each text starts (and the last one ends)."""
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(data or b"", np.uint8), starts


def suffix_runs(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """First digit, second digit, position and number of suffixes of every run of a batch."""
    found = []
    for at in range(int(starts[0]), int(starts[-1]) - length + 1, BLOCK):
        stop = min(at + BLOCK + length - 1, int(starts[-1]))
        grams, whole = rolling_hashes(data[at:stop], GRAM, length)
        grams = mixed(grams)
        digit = sliding_minimum(grams, length - GRAM + 1)
        inside = np.ones(len(digit), bool)
        first, last = np.searchsorted(starts, [at, stop], "right")
        for end in starts[first : last + 1] - at:
            inside[max(0, end - length + 1) : max(0, end)] = False
        # A run ends where its lowest gram leaves the window or gives way to a lower one. So each
        # run has one gram, and two window hashes cover all its bytes.
        turns = ~inside[:-1] | ~inside[1:] | (digit[1:] != digit[:-1]) | (grams[: len(digit) - 1] == digit[:-1])
        low = np.flatnonzero(inside & np.concatenate([[True], turns]))
        high = np.flatnonzero(inside & np.concatenate([turns, [True]]))
        rest = mixed(whole[low] * np.uint64(3) + mixed(whole[high]) + (high - low).astype(np.uint64))
        found.append((digit[low], rest, low + at, high - low + 1))
    if not found:
        found = [(np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 2]
    return tuple(map(np.concatenate, zip(*found, strict=True)))


def earliest(*digits: np.ndarray, doc: np.ndarray, tag: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, ...]:
    """The order by digits, document and place; which rows in it open a group, and which repeat it.

    A row at the very place of its group's first row is the same text read twice, not a repeat.
    """
    order = np.lexsort((place, tag, doc, *digits[::-1]))
    opens = np.ones(len(order), bool)
    opens[1:] = np.any([digit[order][1:] != digit[order][:-1] for digit in digits], axis=0)
    first = order[np.flatnonzero(opens)][np.cumsum(opens) - 1]
    return order, opens, np.any([key[first] != key[order] for key in (doc, tag, place)], axis=0)


def record(digit, rest, doc, tag, place, suffixes, settled: bool) -> pa.RecordBatch:
    kinds = [np.int64, np.int64, np.int64, np.int64, np.int32, np.int32]
    columns = digit, rest, doc, tag, place, -suffixes if settled else suffixes
    arrays = [pa.array(column.astype(kind)) for column, kind in zip(columns, kinds, strict=True)]
    return pa.RecordBatch.from_arrays(arrays, names=ROW_NAMES)


def joined_spans(doc, tag, place, suffixes) -> tuple[np.ndarray, ...]:
    """Merge runs that follow one another in a text, in order of texts and places."""
    order = np.lexsort((place, tag, doc))
    doc, tag, place, suffixes = doc[order], tag[order], place[order], suffixes[order]
    follows = np.zeros(len(doc), bool)
    follows[1:] = (doc[1:] == doc[:-1]) & (tag[1:] == tag[:-1]) & (place[:-1] + suffixes[:-1] == place[1:])
    heads = np.flatnonzero(~follows)
    return doc[heads], tag[heads], place[heads], np.add.reduceat(suffixes, heads) if len(heads) else suffixes


def settle_runs(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """A batch's runs, with what the batch can tell by itself already settled.

    Rows that aren't settled go to the group of their first digit, at most one per digit: the run
    itself or, where the batch holds several under that digit, an empty one that stands for them.
    A settled row with a digit is a run whose suffixes must be compared one by one, and one
    without is a repeated span.
    """
    for batch in batches:
        data, starts = text_buffer(batch["text"])
        digit, rest, at, suffixes = suffix_runs(data, starts, length)
        text = np.searchsorted(starts, at, "right") - 1
        doc, tag, place = batch["doc"].to_numpy()[text], batch["tag"].to_numpy()[text], at - starts[text]
        order, opens, repeats = earliest(digit, rest, doc=doc, tag=tag, place=place)
        repeated = order[repeats]
        spans = joined_spans(doc[repeated], tag[repeated], place[repeated], suffixes[repeated])
        none = np.zeros(len(spans[0]), np.int64)
        yield record(none, none, *spans, True)
        order = order[opens]
        digit, rest, doc, tag, place, suffixes = (x[order] for x in (digit, rest, doc, tag, place, suffixes))
        alone = np.ones(len(digit), bool)
        alone[1:] &= digit[1:] != digit[:-1]
        heads = alone.copy()
        alone[:-1] &= digit[1:] != digit[:-1]
        yield record(*(x[~alone] for x in (digit, rest, doc, tag, place, suffixes)), True)
        standing = heads & ~alone
        yield record(
            digit[heads], np.where(standing, 0, rest)[heads], doc[heads], tag[heads], place[heads],
            np.where(standing, 0, suffixes)[heads], False,
        )


def settle_suffixes(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Single suffixes of the runs marked in each text: one per digit, and the batch's own repeats."""
    for batch in batches:
        data, starts = text_buffer(batch["text"])
        rows = []
        for n, runs in enumerate(batch["runs"].to_pylist()):
            text = data[starts[n] : starts[n + 1]]
            for at in range(0, len(text) - length + 1, BLOCK):
                near = [r for r in runs if r["start"] < at + BLOCK and r["start"] + r["suffixes"] > at]
                if not near:
                    continue
                (whole,) = rolling_hashes(text[at : at + BLOCK + length - 1], length)
                for run in near:
                    spots = np.arange(max(run["start"], at), min(run["start"] + run["suffixes"], at + len(whole), at + BLOCK))
                    rows.append((whole[spots - at], np.full(len(spots), run["digit"]), np.full(len(spots), n), spots))
        if not rows:
            continue
        whole, digit, n, place = map(np.concatenate, zip(*rows, strict=True))
        doc, tag = batch["doc"].to_numpy()[n], batch["tag"].to_numpy()[n]
        order, opens, repeats = earliest(whole, digit, doc=doc, tag=tag, place=place)
        one, repeated = np.ones(opens.sum(), np.int64), order[repeats]
        yield record(*(x[order[opens]] for x in (whole, digit, doc, tag, place)), one, False)
        spans = joined_spans(doc[repeated], tag[repeated], place[repeated], np.ones(len(repeated), np.int64))
        none = np.zeros(len(spans[0]), np.int64)
        yield record(none, none, *spans, True)


def settle_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Settle rows that come ordered by digit: repeated spans, and runs to compare one by one.

    Rows settled before come along and pass.
    """
    held: tuple[np.ndarray, ...] = ()

    def compared(rows: tuple[np.ndarray, ...]) -> pa.RecordBatch:
        digit, rest, doc, tag, place, suffixes = rows
        order, opens, repeats = earliest(digit, rest, doc=doc, tag=tag, place=place)
        digit, rest, doc, tag, place, suffixes = (x[order] for x in rows)
        group = np.cumsum(np.concatenate([[True], digit[1:] != digit[:-1]])[: len(digit)]) - 1
        several = np.bincount(group, opens)[group] > 1 if len(group) else opens
        told = (suffixes > 0) & (opens & several | repeats)
        digit = np.where(repeats, 0, digit)
        return record(*(x[told] for x in (digit, rest, doc, tag, place, suffixes)), True)

    for batch in batches:
        settled_before = batch["suffixes"].to_numpy() < 0
        yield batch.filter(pa.array(settled_before))
        rows = tuple(batch[name].to_numpy()[~settled_before] for name in ROW_NAMES)
        held = tuple(map(np.concatenate, zip(held, rows, strict=True))) if held else rows
        whole = int(np.flatnonzero(held[0] != held[0][-1]).max(initial=-1)) + 1 if len(held[0]) else 0
        yield compared(tuple(column[:whole] for column in held))
        held = tuple(column[whole:] for column in held)
    if held:
        yield compared(held)


def settle(rows: DataFrame) -> DataFrame:
    """Bring unsettled rows together by digit; settled ones go wherever their text's hash says."""
    target = F.when(F.col("suffixes") < 0, F.xxhash64("doc", "place")).otherwise(F.col("digit"))
    return rows.repartition(target).sortWithinPartitions("digit").mapInArrow(settle_groups, ROW)


def by_text(rows: DataFrame) -> DataFrame:
    """Rows gathered per text, as structs of start, suffixes and digit (zero: a repeated span)."""
    run = F.struct(F.col("place").cast("long").alias("start"), F.abs("suffixes").cast("long").alias("suffixes"), "digit")
    return rows.groupBy("doc", "tag").agg(F.collect_list(run).alias("runs"))


def without_repeats(documents: DataFrame, length: int = 100, whole_characters: bool = False,
                    carried: str | None = None) -> DataFrame:
    """``doc_id``, ``kept`` (bytes) and ``spans`` of every document without what repeats from earlier.

    ``spans`` are the maximal byte ranges (``start``, ``stop``) covered by ``length``-byte strings
    that also start earlier: in a document with a smaller ``doc_id``, or before in the same one.
    ``kept`` is the rest, end to end. With ``whole_characters`` a span's edges move inwards to the
    next character, so that ``kept`` stays valid UTF-8.

    Strings never cross documents and are judged on the input. Reads only ``doc_id``, ``text`` and, if
    named, one further column of any type, which comes along as ``carried``.
    A null text is empty; a null ``doc_id`` comes before all others. Repeated rows (the same id
    and text) count as one document and get the same spans; different texts under one id are told
    apart, in an order of their own. An empty table gives an empty result.
    """
    if length < 2 * GRAM:
        raise ValueError(f"length must be at least {2 * GRAM} bytes")
    ship_library(documents.sparkSession)
    text = F.coalesce("text", F.lit(""))
    doc = F.coalesce("doc_id", F.lit(NO_ID)).alias("doc")
    unique_ids = documents.groupBy(doc).count().where("count > 1").isEmpty()
    columns = (doc, (F.lit(0).cast("long") if unique_ids else F.xxhash64(text)).alias("tag"),
               text.cast("binary").alias("text"))
    texts = documents.select(*columns)
    # Both joins below take the same columns of the documents, so they share one shuffle of them.
    whole = documents.select(*columns, F.col(carried).alias("carried")) if carried else texts
    runs = materialise(by_text(settle(texts.mapInArrow(lambda batches: settle_runs(batches, length), ROW))))
    unclear = runs.withColumn("runs", F.filter("runs", lambda run: run["digit"] != 0)).where(F.size("runs") > 0)
    suffixes = whole.join(unclear, ["doc", "tag"]).mapInArrow(lambda batches: settle_suffixes(batches, length), ROW)
    repeats = settle(suffixes).where("digit = 0")
    known = runs.select("doc", "tag", F.filter("runs", lambda run: run["digit"] == 0).alias("runs"))
    known = known.union(by_text(repeats)).groupBy("doc", "tag").agg(F.flatten(F.collect_list("runs")).alias("runs"))
    found = whole.join(known.where(F.size("runs") > 0), ["doc", "tag"], "left")

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            spans = [merged_spans(runs or [], length) for runs in batch["runs"].to_pylist()]
            if whole_characters:
                spans = [character_spans(text, found) for text, found in zip(texts, spans, strict=True)]
            kept = [kept_parts(text, found) for text, found in zip(texts, spans, strict=True)]
            ids = [None if doc == NO_ID else doc for doc in batch["doc"].to_pylist()]
            kind = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
            columns = [pa.array(ids, pa.int64()), pa.array(kept, pa.binary()), pa.array(spans, kind)]
            columns += [batch["carried"]] if carried else []
            yield pa.RecordBatch.from_arrays(columns, names=names)

    kinds = T._parse_datatype_string("doc_id long, kept binary, spans array<struct<start:long,stop:long>>")
    if carried:
        kinds.add("carried", whole.schema["carried"].dataType)
    names = kinds.names
    return found.mapInArrow(report, kinds)


def merged_spans(runs: list[dict], length: int) -> list[dict]:
    """The byte ranges that runs of repeated suffixes cover, joined where they touch or overlap."""
    spans: list[dict] = []
    for run in sorted(runs, key=lambda run: run["start"]):
        start, stop = run["start"], run["start"] + run["suffixes"] + length - 1
        if spans and start <= spans[-1]["stop"]:
            spans[-1]["stop"] = max(stop, spans[-1]["stop"])
        else:
            spans.append({"start": start, "stop": stop})
    return spans


def kept_parts(text: bytes, spans: list[dict]) -> bytes:
    """The bytes outside the spans, end to end."""
    edges = [0, *(edge for span in spans for edge in (span["start"], span["stop"])), len(text)]
    return b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))


def character_spans(text: bytes, spans: list[dict]) -> list[dict]:
    """The spans without the bytes of characters that they cover only in part."""
    found = []
    for span in spans:
        start, stop = span["start"], span["stop"]
        while start < stop and text[start] & 0xC0 == 0x80:
            start += 1
        while start < stop < len(text) and text[stop] & 0xC0 == 0x80:
            stop -= 1
        if start < stop:
            found.append({"start": start, "stop": stop})
    return found
