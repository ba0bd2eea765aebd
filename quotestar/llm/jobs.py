"""Corpus jobs over a folder of Parquet tables, each a function of the session and the folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotestar.llm import classifier, licences, outliers, packing, pieces, repeats, simhash, token_counts, winnowing


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, which defaults to the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are near-copies of one another, by SimHash over shingles of four words."""
    return simhash.near_duplicates(read_documents(spark, data_dir), shingle_words=4, max_distance=4)


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SentencePiece ids and the text that they decode to."""
    return pieces.piece_round_trips(read_documents(spark, data_dir), tokenizer_file("piece_bpe_32k.model"))


def fingerprint_edit_resistance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's winnowed fingerprint, and how it withstands an edit of half the text."""
    return winnowing.edit_resistance(read_documents(spark, data_dir))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens per document, and which documents exceed a context of 1,024."""
    return token_counts.count_tokens(read_documents(spark, data_dir), tokenizer_file("byte_bpe_50k.json"), limit=1024)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts of every document and whether the quality rules keep it."""
    return outliers.quality_verdicts(read_documents(spark, data_dir))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's tokens go in training sequences of up to 2,048."""
    return packing.pack_documents(read_documents(spark, data_dir), tokenizer_file("byte_bpe_50k.json"), 2048, end_id=1)


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which licences each document states, and in which sentences."""
    return licences.scan_licences(read_documents(spark, data_dir))


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document once passages of 100 bytes seen earlier are removed."""
    left = repeats.without_repeats(read_documents(spark, data_dir), length=100)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["stop"] - span["start"])
    return left.select(
        "doc_id",
        (F.octet_length("kept") + removed).alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is a good one, learned from two thirds of the labelled ones.

    ``held_out`` documents are never learned from, whether they are labelled or not.
    """
    docs = read_documents(spark, data_dir)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    scores = classifier.score_texts(docs, classifier.train_classifier(docs, labels.where(~held_out)))
    predicted = (F.col("score") >= 0.5).cast("int")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted"))
