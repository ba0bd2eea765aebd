"""SentencePiece ids of texts of any length, and texts from ids, for byte-pair piece models.

Encoding is a Viterbi search over the pieces that end at each character. A byte-pair model gives
no scores to add up. Instead, of all pieces that end at a character exactly one continues the best
path to where it starts: the one that merging would keep apart from the piece before it. The
search runs as a stream. It remembers the characters since the last boundary that all surviving
paths share, and commits the pieces before such a boundary; paths survive for as many characters
as the longest piece has.
"""

from __future__ import annotations

import re
from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotestar.llm.workers import ship_library

# Encoded parts that a worker remembers, which bounds its memory. It keeps the first ones it meets:
# common words come early, and those that come later are mostly rare.
REMEMBERED = 150_000
# Characters at a part's start whose best paths a worker remembers: many words start alike.
START = 7
NO_PIECE = -1
TEXTS_AT_ONCE = 500


def read_vocabulary(model_file: str) -> tuple[dict[str, int], dict[int, bytes]]:
    """The ids of the model's pieces that merging can make, best first, and every id's bytes."""
    with open(model_file, "rb") as file:
        model = sentencepiece.SentencePieceProcessor(model_proto=file.read())
    pieces, texts = {}, {}
    for number in range(model.get_piece_size()):
        piece = model.id_to_piece(number).replace("▁", " ")
        if model.is_byte(number):
            texts[number] = bytes([int(piece[3:5], 16)])
        elif model.is_control(number):
            texts[number] = b""
        elif model.is_unknown(number):
            texts[number] = " ⁇ ".encode()
        else:
            pieces[piece], texts[number] = number, piece.encode()
    best_first = sorted(pieces, key=lambda piece: -model.get_score(pieces[piece]))
    return {piece: pieces[piece] for piece in best_first}, texts


class PieceEncoder:
    def __init__(self, pieces: dict[str, int], texts: dict[int, bytes]):
        made = set(pieces.values())
        self.bytes = {text[0]: number for number, text in texts.items() if len(text) == 1 and number not in made}
        self.order = {piece: rank for rank, piece in enumerate(pieces)}
        self.longest = max(map(len, pieces))
        self.pieces = {piece: number for piece, number in pieces.items() if self.merged(piece) == [piece]}
        self.names = {number: piece for piece, number in self.pieces.items()}
        lengths = defaultdict(set)
        for piece in self.pieces:
            lengths[piece[-3:]].add(len(piece))
        # By the last three characters, how long a piece may be; one or two are always tried.
        self.lengths = {ending: sorted(found | {1, 2}, reverse=True) for ending, found in lengths.items()}
        self.part = self.part_pattern()
        self.pairs: dict[int, bool] = {}
        self.starts: dict[str, list[int]] = {}
        self.parts: dict[str, bytes] = {}

    def part_pattern(self) -> re.Pattern:
        """Parts that are encoded alike in every text, as no piece reaches from one into the next.

        Pieces hold spaces at their start only, and none holds a line feed. A part also ends between
        a letter or digit and a mark that follows neither in any piece, such as a comma.
        """
        pairs = {pair for piece in self.pieces for pair in zip(piece, piece[1:])}
        joined = {b for a, b in pairs if re.match(r"\w", a) and re.match(r"[^\w \n]", b)}
        run = r"[^\w \n]*\w*"
        more = f"(?:[{re.escape(''.join(sorted(joined)))}]{run})*" if joined else ""
        return re.compile(rf"\n|(?!\Z) *{run}{more}")

    def merged(self, text: str) -> list[str]:
        """The pieces of a short text by merging neighbours, the best piece first."""
        parts = list(text)
        while len(parts) > 1:
            made = [self.order.get(a + b, len(self.order)) for a, b in zip(parts, parts[1:])]
            best = min(made)
            if best == len(self.order):
                break
            at = made.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def apart(self, before: int, piece: int) -> bool:
        """Whether merging leaves two neighbouring pieces as they are."""
        if len(self.pairs) >= REMEMBERED:
            self.pairs.clear()
        pair = [self.names[before], self.names[piece]]
        known = self.pairs[before << 32 | piece] = self.merged("".join(pair)) == pair
        return known

    def extend(self, text: str, last: list[int]) -> None:
        """Continue the best paths to the end of ``text``.

        ``last`` holds the piece that ends at each character boundary: NO_PIECE for a character
        outside the vocabulary, which merges with nothing, and at the start of a text.
        """
        pieces, pairs, lengths = self.pieces, self.pairs, self.lengths
        for end in range(len(last), len(text) + 1):
            for length in lengths.get(text[end - 3 if end > 2 else 0 : end], (2, 1)):
                start = end - length
                if start < 0:
                    continue
                piece = pieces.get(text[start:end])
                if piece is None:
                    continue
                before = last[start]
                if before != NO_PIECE:
                    apart = pairs.get(before << 32 | piece)
                    if apart is None:
                        apart = self.apart(before, piece)
                    if not apart:
                        continue
                last.append(piece)
                break
            else:
                last.append(NO_PIECE)

    def stream(self, text: str) -> Iterator[list[int]]:
        """The text's ids, committed as soon as no later character can change them."""
        start = text[:START]
        last = self.starts.get(start)
        if last is None:
            last = [NO_PIECE]
            self.extend(start, last)
            if len(self.starts) < REMEMBERED:
                self.starts[start] = last
        last, window, step = last.copy(), "", 4 * self.longest
        for at in range(0, len(text), step):
            window += text[at : at + step]
            self.extend(window, last)
            boundary = len(window) if at + step >= len(text) else self.meeting(last)
            yield self.committed(window, last, boundary)
            window, last = window[boundary:], last[boundary:]

    def back(self, last: list[int], end: int) -> int:
        """Where the piece that ends at a boundary starts."""
        piece = last[end]
        return end - (1 if piece == NO_PIECE else len(self.names[piece]))

    def meeting(self, last: list[int]) -> int:
        """The latest boundary that the best paths to all places where a later piece may start share."""
        end = len(last) - 1
        alive = set(range(max(0, end - self.longest + 1), end + 1))
        while len(alive) > 1:  # step the furthest path back until all meet
            furthest = max(alive)
            alive.remove(furthest)
            alive.add(self.back(last, furthest))
        return alive.pop()

    def committed(self, window: str, last: list[int], end: int) -> list[int]:
        """The ids on the best path to a boundary."""
        ids, names = [], self.names
        while end:
            piece = last[end]
            if piece == NO_PIECE:
                end -= 1
                ids.extend(self.bytes[byte] for byte in reversed(window[end].encode()))
            else:
                ids.append(piece)
                end -= len(names[piece])
        ids.reverse()
        return ids

    def encode(self, text: str) -> np.ndarray:
        if not text:
            return np.zeros(0, np.int32)
        known, found = self.parts, []
        for part in self.part.findall(" " + text.replace("▁", " ")):
            ids = known.get(part)
            if ids is None:
                ids = b"".join([array("i", some).tobytes() for some in self.stream(part)])
                if len(known) < REMEMBERED and len(part) <= 4 * self.longest:
                    known[part] = ids
            found.append(ids)
        return np.frombuffer(b"".join(found), np.int32)

    def encode_all(self, texts: pa.StringArray) -> pa.ListArray:
        ids = [self.encode(text.as_py()) for text in texts]
        offsets = np.concatenate([[0], np.cumsum([len(one) for one in ids])]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, np.int32), *ids])))


class PieceDecoder:
    """The bytes that every id spells, end to end in one table."""

    def __init__(self, texts: dict[int, bytes]):
        self.spellings = pa.array([texts.get(number) for number in range(max(texts) + 1)], pa.large_binary())

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The texts that lists of ids spell, looked up for all lists at once."""
        spelled = self.spellings.take(ids.values)
        _, ends, data = spelled.buffers()
        bounds = np.frombuffer(ends, np.int64)[ids.offsets.to_numpy()].tolist()
        data = memoryview(data or b"")
        texts = [str(data[start:end], "utf-8", "replace") for start, end in zip(bounds, bounds[1:])]
        return pa.array([text.removeprefix(" ") for text in texts], pa.string())


# One of each per worker process, kept between tasks.
@lru_cache(maxsize=1)
def encoder_of(model: tuple) -> PieceEncoder:
    pieces, texts = model
    return PieceEncoder(dict(pieces), dict(texts))


@lru_cache(maxsize=1)
def decoder_of(model: tuple) -> PieceDecoder:
    return PieceDecoder(dict(model[1]))


def share_model(spark: SparkSession, model_file: str):
    """Send the vocabulary (of fixed size) to the executors once."""
    ship_library(spark)
    return spark.sparkContext.broadcast(tuple(tuple(part.items()) for part in read_vocabulary(model_file)))


def encode_pieces(documents: DataFrame, model_file: str) -> DataFrame:
    """``doc_id`` and ``ids`` of every whole text, without begin or end ids.

    Null and empty texts have no ids; null ``doc_id`` values and repeated rows stay; other columns
    are ignored. Characters outside the vocabulary become the ids of their bytes.
    """
    model = share_model(documents.sparkSession, model_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(model.value)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["doc_id"], encoder.encode_all(batch["text"])], names=["doc_id", "ids"])

    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(run, "doc_id long, ids array<int>")


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """``encoded`` (``doc_id``, ``ids``) with the ``text`` that its ids spell; null ids spell nothing."""
    model = share_model(encoded.sparkSession, model_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = decoder_of(model.value)
        for batch in batches:
            columns = [batch["doc_id"], batch["ids"], decoder.decode(batch["ids"])]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")


def piece_round_trips(documents: DataFrame, model_file: str) -> DataFrame:
    """:func:`encode_pieces` and :func:`decode_pieces` in one pass over the texts, by one worker per task.

    Texts go by a few hundred at a time, so that few ids and decoded texts are in memory at once.
    """
    model = share_model(documents.sparkSession, model_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, decoder = encoder_of(model.value), decoder_of(model.value)
        for batch in batches:
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                some = batch.slice(at, TEXTS_AT_ONCE)
                ids = encoder.encode_all(some["text"])
                columns = [some["doc_id"], ids, decoder.decode(ids)]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "ids", "text"])

    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(run, "doc_id long, ids array<int>, text string")
