"""Token counts of whole documents, merging only the words that are not tokens themselves."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotestar.llm.bytepair import UNCOMMON, BytePairEncoder, encoder_of, share_definition

# Counts of merged pre-tokens kept by a worker before it starts afresh: bounds its memory.
REMEMBERED = 500_000
# Code points of a text that are split at a time.
SLICE = 1 << 20


def whole_tokens(encoder: BytePairEncoder) -> list[str]:
    """The vocabulary strings proven to encode alone as exactly one token.

    A string qualifies if the pre-tokenizer keeps it whole and the library encodes it to its own
    id; such a pre-token needs no merging wherever it stands in a text.
    """
    found = []
    for token, rank in encoder.ranks.items():
        try:
            text = token.decode("utf-8")
        except UnicodeDecodeError:
            continue
        if encoder.pre_tokens.fullmatch(text) and encoder.pre_tokens.findall(text) == [text]:
            found.append((text, rank))
    ids = encoder.library.encode_batch([text for text, _ in found], add_special_tokens=False)
    return [text for (text, rank), got in zip(found, ids, strict=True) if got.ids == [rank]]


class TokenCounter(dict):
    """Token count per pre-token: one for whole tokens, by merging for any other."""

    def __init__(self, encoder: BytePairEncoder, whole: Iterable[str]):
        super().__init__(dict.fromkeys(whole, 1))
        self.encoder, self.whole = encoder, len(self)

    def __missing__(self, pre_token: str) -> int:
        count = self[pre_token] = len(self.encoder.merger.encode_ordinary(pre_token))
        return count

    def count(self, text: str) -> int:
        if UNCOMMON.search(text):
            return len(self.encoder.encode(text))
        if len(self) > self.whole + REMEMBERED:
            for pre_token in list(self)[self.whole :]:
                del self[pre_token]
        total = 0
        for part in self.encoder.parts(text):
            if part in self.encoder.special:
                total += 1
                continue
            for piece in slices(part):
                total += sum(map(self.__getitem__, self.encoder.pre_tokens.findall(piece)))
        return total


def slices(text: str) -> Iterator[str]:
    """Cut a long text where a word meets white space: no pre-token crosses such a place."""
    start = 0
    while len(text) - start > SLICE:
        end = start + SLICE
        while end < len(text) and not (text[end].isspace() and not text[end - 1].isspace()):
            end += 1
        yield text[start:end]
        start = end
    yield text[start:]


def count_tokens(documents: DataFrame, tokenizer_file: str, limit: int) -> DataFrame:
    """UTF-8 bytes and tokens of each document's whole text, and whether it exceeds ``limit``.

    Reads only ``doc_id`` and ``text``; other columns are ignored whatever their names. A null
    text counts as empty (no bytes, no tokens), a repeated row is counted again, a null
    ``doc_id`` stays null, and an empty table gives an empty result. Special strings inside a
    text count as one token, as the tokenizer's library treats them; none are added.
    """
    spark = documents.sparkSession
    definition = share_definition(spark, tokenizer_file)
    with open(tokenizer_file, encoding="utf-8") as file:
        whole = spark.sparkContext.broadcast(whole_tokens(BytePairEncoder(file.read())))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(encoder_of(definition.value), whole.value)
        for batch in batches:
            counts = [counter.count(text) for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["n_bytes"], pa.array(counts, pa.int64())],
                names=["doc_id", "n_bytes", "n_tokens"],
            )

    text = F.coalesce("text", F.lit(""))
    rows = documents.select("doc_id", text.alias("text"), F.octet_length(text).cast("long").alias("n_bytes"))
    counted = rows.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
