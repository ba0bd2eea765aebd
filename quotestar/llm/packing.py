"""Packing tokenised documents into training sequences with little padding.

Each window of ``capacity`` tokens is filled by minimum bin slack: a bitset dynamic programme
over the lengths still to be placed finds the multiset whose sum comes closest to the capacity,
and backtracking tells how many pieces of each length it takes.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotestar.llm.bytepair import encoder_of, share_definition
from quotestar.llm.storage import materialise

# Windows' worth of tokens that are packed together. One window of a bin may stay part empty,
# so this bounds the padding to about one part in a thousand; it also bounds a task's memory.
BIN_WINDOWS = 1000

PIECE = "doc_id long, start long, length long, ids_crc32 long, head_crc32 long, tail_crc32 long, doc_tokens long"
PLACED = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def fullest_subset(counts: Counter, capacity: int) -> Counter:
    """How many pieces of each length fill ``capacity`` best, the longest piece included.

    Bit ``s`` of ``reached`` is set if some multiset sums to ``s``. Lengths enter from the
    longest down, ``1, 2, 4, ...`` pieces at a time, until the capacity itself is reached.
    """
    lengths = sorted((length for length, n in counts.items() if n), reverse=True)
    longest, within = lengths[0], (1 << capacity + 1) - 1
    reached, steps = 1 << longest, []
    for length in lengths:
        left, copies = counts[length] - (length == longest), 1
        while left and copies * length <= capacity and not reached >> capacity:
            taken = min(copies, left)
            steps.append((length, taken, reached))
            reached |= reached << taken * length & within
            left, copies = left - taken, copies * 2
        if reached >> capacity:
            break
    total, chosen = reached.bit_length() - 1, Counter([longest])
    for length, taken, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] += taken
            total -= taken * length
    return chosen


def fill_windows(lengths: list[int], capacity: int, exact: bool) -> tuple[list[list[int]], list[int]]:
    """Windows as lists of indices into ``lengths``, and the indices left over.

    With ``exact``, it stops at the first window that can't be filled to the brim.
    """
    by_length = defaultdict(list)
    for index, length in enumerate(lengths):
        by_length[length].append(index)
    counts = Counter({length: len(indices) for length, indices in by_length.items()})
    windows = []
    while counts:
        chosen = fullest_subset(counts, capacity)
        if exact and sum(length * n for length, n in chosen.items()) < capacity:
            break
        for _ in range(min(counts[length] // n for length, n in chosen.items())):
            windows.append([by_length[length].pop() for length, n in chosen.items() for _ in range(n)])
            counts -= chosen
    return windows, [index for indices in by_length.values() for index in indices]


def pack_bin(pieces: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """Place one bin's pieces. Pieces are cut at half a window only once whole ones fill no more."""
    pieces = pieces.sort_values(["doc_id", "start"], ignore_index=True)
    windows, rest = fill_windows(pieces["length"].tolist(), capacity, exact=True)
    placed = pieces.iloc[[i for window in windows for i in window]].copy()
    left = pieces.iloc[sorted(rest)]
    half = capacity // 2
    long = left[left["length"] > half]
    heads = long.assign(length=half, ids_crc32=long["head_crc32"])
    tails = long.assign(start=long["start"] + half, length=long["length"] - half, ids_crc32=long["tail_crc32"])
    short = pd.concat([left[left["length"] <= half], heads, tails], ignore_index=True)
    last, _ = fill_windows(short["length"].tolist(), capacity, exact=False)
    placed = pd.concat([placed, short.iloc[[i for window in last for i in window]]], ignore_index=True)
    first_id = int(pieces["bin"].iloc[0]) << 32
    placed["sequence_id"] = [first_id + n for n, window in enumerate(windows + last) for _ in window]
    placed["offset"] = placed.groupby("sequence_id")["length"].cumsum() - placed["length"]
    return placed[["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]]


def document_pieces(documents: DataFrame, tokenizer_file: str, capacity: int, end_id: int) -> DataFrame:
    """Each document's ids and ``end_id``, cut into whole windows and a remainder, with checksums.

    ``head_crc32`` and ``tail_crc32`` are those of the remainder cut at half a window, so that
    packing may still cut it there without its ids.
    """
    definition = share_definition(documents.sparkSession, tokenizer_file)
    half = capacity // 2

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(definition.value)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids = encoder.encode(text.as_py())
                ids.append(end_id)
                for start in range(0, len(ids), capacity):
                    piece = ids[start : start + capacity]
                    head, tail = (zlib.crc32(part.tobytes()) for part in (piece[:half], piece[half:]))
                    rows.append((doc_id, start, len(piece), zlib.crc32(piece.tobytes()), head, tail, len(ids)))
            columns = [pa.array(column, pa.int64()) for column in zip(*rows, strict=True)]
            if rows:
                yield pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in PIECE.split(", ")])

    return documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(cut, PIECE)


def pack_documents(documents: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 1) -> DataFrame:
    """Place every token of every document in a sequence of at most ``capacity`` tokens.

    One row per piece: ``start`` and ``length`` in its document's ids, the CRC-32 of those ids,
    its ``sequence_id`` and its ``offset`` there. Reads only ``doc_id`` and ``text``; a null text
    is empty and gives the end id alone. Repeated rows are packed once each, null ``doc_id``
    values stay null, and an empty table gives no sequences.

    Only the pieces' lengths and checksums are shuffled, to bins of about ``BIN_WINDOWS``
    windows picked by hash, so no bin grows with the corpus.
    """
    pieces = materialise(document_pieces(documents, tokenizer_file, capacity, end_id))
    tokens = pieces.agg(F.sum("length")).first()[0] or 0
    bins = max(1, math.ceil(tokens / (capacity * BIN_WINDOWS)))
    dealt = pieces.withColumn("bin", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(bins)))
    return dealt.groupBy("bin").applyInPandas(lambda bin_pieces: pack_bin(bin_pieces, capacity), PLACED)
