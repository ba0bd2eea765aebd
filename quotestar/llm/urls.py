"""Allow and block lists for URLs, looked up through a Bloom filter.

Most URLs match no listed entry. A blocked Bloom filter of the entries' keys (each key sets its
bits in one 512-bit block, so a lookup touches one cache line) lets those URLs pass without a
shuffle. Possible hits go to an exact hash join with the list, which removes false positives.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotestar.llm.workers import ship_library

# Size of the filter, whatever the length of the lists: 2**17 blocks of 64 bytes are 8 MB, enough
# for some six million entries at one false positive in a hundred. Longer lists stay exact; more
# URLs then reach the join.
BLOCKS = 1 << 17
WORDS = 8  # of 64 bits per block
PROBES = 6

# Path of a rule that covers an exact canonical URL only: no such path begins with a tab.
EXACT = "\t"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty if it is null or has no ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^?#]*)", 1)
    host = F.translate(F.substring_index(rest, "/", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.substring(rest, F.length(host) + 1, F.length(rest))


def canonical_page(host: Column, path: Column) -> Column:
    """One name for the addresses of a page: no scheme, query or fragment, ``www.`` or last slash."""
    return F.concat(F.regexp_replace(host, r"^www\.", ""), F.regexp_replace(path, r"/+$", ""))


def probes(keys: np.ndarray) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Each 64-bit key's block, and the word and mask of its bits there."""
    bits = [(keys >> np.uint64(9 * n)) & np.uint64(511) for n in range(PROBES)]
    block = ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)) % np.uint64(BLOCKS)
    return block.astype(np.int64), [
        ((bit >> np.uint64(6)).astype(np.int64), np.uint64(1) << (bit & np.uint64(63))) for bit in bits
    ]


def bloom_filter(entries: DataFrame) -> np.ndarray:
    """The filter over the entries' ``key`` column, built in parallel and merged block by block."""

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = np.zeros((BLOCKS, WORDS), np.uint64)
        for batch in batches:
            keys = np.array([xxhash.xxh64_intdigest(key.as_py()) for key in batch["key"]], np.uint64)
            block, places = probes(keys)
            for word, mask in places:
                np.bitwise_or.at(part, (block, word), mask)
        used = np.flatnonzero(part.any(axis=1))
        words = [pa.array(part[used, n].view(np.int64)) for n in range(WORDS)]
        yield pa.RecordBatch.from_arrays([pa.array(used), *words], names=["block", *(f"w{n}" for n in range(WORDS))])

    schema = ", ".join(["block long", *(f"w{n} long" for n in range(WORDS))])
    parts = entries.select("key").mapInArrow(fill, schema)
    merged = parts.groupBy("block").agg(*(F.bit_or(f"w{n}").alias(f"w{n}") for n in range(WORDS))).toPandas()
    whole = np.zeros((BLOCKS, WORDS), np.uint64)
    whole[merged["block"]] = merged.drop(columns="block").to_numpy(np.int64).view(np.uint64)
    return whole


def judge_urls(urls: DataFrame, rules: DataFrame, pages: DataFrame, id_column: str, url_column: str) -> DataFrame:
    """The id, ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``) of every URL.

    ``rules`` (``host``, ``path``, ``verdict``) fit their host and all its subdomains, for paths
    that start with theirs. The longest fitting rule decides (host and path together; on a tie
    ``block``) and is named in ``rule``. URLs without one are blocked if ``pages`` (``host``,
    ``path``) lists them, compared by canonical address, and else allowed.

    A null URL, or one without ``://``, has an empty host and path and is allowed. Null parts of
    rules count as empty. Repeated ids and rows are judged once each; no rules, no pages or no
    URLs are fine. Other columns are ignored.
    """
    spark = urls.sparkSession
    ship_library(spark)
    host, path = url_parts(F.col(url_column))
    parts = urls.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"), host.alias("host"), path.alias("path")
    )

    prefix = rules.select(*(F.coalesce(name, F.lit("")).alias(name) for name in ("host", "path")), "verdict")
    prefix = prefix.withColumn("rule", F.concat("host", "path"))
    listed = pages.select(
        canonical_page(*(F.coalesce(name, F.lit("")) for name in ("host", "path"))).alias("host"),
        F.lit(EXACT).alias("path"), F.lit("block").alias("verdict"), F.lit(None).cast("string").alias("rule"),
    )
    key = F.concat("host", F.lit("\n"), "path").alias("key")
    entries = prefix.union(listed).select(key, "verdict", "rule")
    entries = entries.groupBy("key").agg(F.max("verdict").alias("verdict"), F.first("rule").alias("rule"))
    # Path lengths that occur in rules: a handful, as rules name sections of sites.
    lengths = [row[0] for row in prefix.select(F.length("path")).distinct().collect()]
    shared = spark.sparkContext.broadcast(bloom_filter(entries))

    labels = F.split("host", r"\.")
    suffixes = F.transform(
        F.sequence(F.lit(1), F.size(labels)),
        lambda n: F.array_join(F.slice(labels, n, F.size(labels)), "."),
    )

    def prefix_keys(length: int) -> Column:
        start = F.concat(F.lit("\n"), F.substring("path", 1, length))
        return F.when(F.length("path") >= length, F.transform(suffixes, lambda suffix: F.concat(suffix, start)))

    page = F.array(F.concat(canonical_page(F.col("host"), F.col("path")), F.lit("\n" + EXACT)))
    every = reduce(F.concat, [F.coalesce(prefix_keys(n), F.array().cast("array<string>")) for n in lengths], page)

    def possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["keys"]
            texts = lists.flatten()
            hashes = np.array([xxhash.xxh64_intdigest(key.as_py()) for key in texts], np.uint64)
            block, places = probes(hashes)
            hit = np.ones(len(hashes), bool)
            for word, mask in places:
                hit &= shared.value[block, word] & mask != 0
            row = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())[hit]
            sizes = np.bincount(row, minlength=len(lists))
            offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))
            kept = pa.ListArray.from_arrays(offsets, texts.filter(pa.array(hit)))
            yield pa.RecordBatch.from_arrays(
                [*(batch[name] for name in ("row", "id", "host", "path")), kept],
                names=["row", "id", "host", "path", "keys"],
            )

    id_type = dict(parts.dtypes)["id"]
    asked = parts.withColumn("keys", every).mapInArrow(
        possible, f"row long, id {id_type}, host string, path string, keys array<string>"
    )
    hits = asked.withColumn("key", F.explode("keys")).join(entries, "key", "left")
    rank = F.struct(F.length("rule").alias("length"), "verdict", "rule")
    best = hits.groupBy("row", "id", "host", "path").agg(F.max(F.when(F.col("verdict").isNotNull(), rank)).alias("best"))
    verdict = F.coalesce(F.col("best.verdict"), F.lit("allow")).alias("verdict")
    judged = best.select(F.col("id").alias(id_column), "host", "path", F.col("best.rule").alias("rule"), verdict)
    # Most URLs have no possible hit. They are allowed as they are read, without a join or shuffle.
    free = asked.where(F.size("keys") == 0).select(
        F.col("id").alias(id_column), "host", "path", F.lit(None).cast("string").alias("rule"), F.lit("allow").alias("verdict"))
    return judged.union(free)
