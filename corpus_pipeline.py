"""From raw documents to packed training sequences, stage by stage.

Each stage reads what the one before it kept, as Parquet in the cluster's shared folder, so a
lost executor costs a task and not the stages before it.

The first stage numbers the rows (``row_id``), and all stages decide by these numbers: a ``doc_id``
may be null, stand on several rows or belong to different texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotestar.llm import jobs, outliers, packing, repeats, simhash
from quotestar.session import scratch_dir


def numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents with a unique ``row_id`` that rises with ``doc_id``, null ids last.

    They are written before they are used, as numbers could differ when computed again.
    """
    folder = scratch_dir(spark, "corpus-rows")
    ordered = docs.orderBy(F.asc_nulls_last("doc_id"), F.xxhash64("text"))
    ordered.withColumn("row_id", F.monotonically_increasing_id()).write.parquet(folder)
    return spark.read.parquet(folder)


def by_row(docs: DataFrame) -> DataFrame:
    """The documents as operators shall tell them apart: by row."""
    return docs.withColumn("doc_id", F.col("row_id"))


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Number the rows and drop documents that fail the quality rules."""
    docs = numbered(spark, docs)
    return without(docs, outliers.quality_verdicts(by_row(docs)).where("not kept"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of every group of near-duplicates, repeated rows included, keep the one with the smallest id."""
    groups = simhash.near_duplicates(by_row(docs), shingle_words=4, max_distance=4)
    return without(docs, groups.where("doc_id <> component_id"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages of 100 bytes or more that stand in an earlier document or place. Null texts become empty."""
    others = [name for name in docs.columns if name != "text"]
    rows = docs.select(F.col("row_id").alias("doc_id"), "text", F.struct(*others).alias("others"))
    left = repeats.without_repeats(rows, length=100, whole_characters=True, carried="others")
    text = F.col("kept").cast("string")
    changed = {"text": text, "n_chars": F.length(text).cast("long")}
    return left.select(*(changed.get(name, F.col("carried").getField(name)).alias(name) for name in docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every token in a training sequence of up to 2,048."""
    return packing.pack_documents(docs, jobs.tokenizer_file("byte_bpe_50k.json"), 2048, end_id=1)


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose ``row_id`` isn't among the ``doc_id`` values that an operator rejected."""
    return docs.join(rejected.select(F.col("doc_id").alias("row_id")), "row_id", "left_anti").select(docs.columns)


STAGES = [
    ("quality rules", keep_good_documents),
    ("SimHash near-dedup", keep_one_of_near_copies),
    ("suffix-array dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; returns the packed pieces."""
    docs = jobs.read_documents(spark, sf_dir)
    for number, (_, stage) in enumerate(STAGES):
        folder = scratch_dir(spark, f"corpus-stage-{number}")
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
