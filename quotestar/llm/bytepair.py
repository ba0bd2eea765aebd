"""Byte-level BPE token ids as a ``tokenizer.json`` file defines them, fast enough for a corpus.

The file's own library is exact but slow on long texts. The same vocabulary read as merge
ranks gives the same ids several times faster, as long as both sides split a text alike. They
do so on the code points of ``COMMON``; a text with any other code point (scripts that newer
Unicode versions added to or reclassified) is encoded by the library itself.
"""

from __future__ import annotations

import json
import re
from array import array
from functools import lru_cache

import regex
import tiktoken
from pyspark.broadcast import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from quotestar.llm.workers import ship_library

# The split pattern of the byte-level pre-tokenizer (public, fixed by the vocabulary).
PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# Latin, Greek and Cyrillic, general punctuation, kana, common ideographs, Hangul, emoji.
COMMON = "\0-ԯḀ- ぁ-ゖ゠-ヿ一-龥가-힣\U0001f300-\U0001f64f"
UNCOMMON = re.compile(f"[^{COMMON}]")


def byte_of_character() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairEncoder:
    """Encodes whole texts; special strings inside a text become their own single token."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        self.library = Tokenizer.from_str(definition)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_parts = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        to_byte = byte_of_character()
        self.ranks = {
            bytes(map(to_byte.__getitem__, token)): rank
            for token, rank in spec["model"]["vocab"].items()
            if token not in self.special
        }
        self.pre_tokens = regex.compile(PRE_TOKEN)
        self.merger = tiktoken.Encoding(
            "ranks", pat_str=PRE_TOKEN, mergeable_ranks=self.ranks, special_tokens={}
        )

    def parts(self, text: str) -> list[str]:
        """The text cut at special strings, which stay as parts of their own."""
        if self.special_parts is None or not self.special_parts.search(text):
            return [text]
        return self.special_parts.split(text)

    def encode(self, text: str) -> array:
        """The text's token ids as unsigned 32-bit numbers."""
        if UNCOMMON.search(text):
            return array("I", self.library.encode(text, add_special_tokens=False).ids)
        ids = array("I")
        for part in self.parts(text):
            if part in self.special:
                ids.append(self.special[part])
            else:
                ids.extend(self.merger.encode_ordinary(part))
        return ids


def share_definition(spark: SparkSession, tokenizer_file: str) -> Broadcast:
    """Send the definition (a file of fixed size, about 2 MB) to the executors once."""
    ship_library(spark)
    with open(tokenizer_file, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


@lru_cache(maxsize=2)
def encoder_of(definition: str) -> BytePairEncoder:
    """One encoder per worker process, kept between tasks."""
    return BytePairEncoder(definition)
