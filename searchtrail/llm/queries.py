"""The operators applied to whole tables of a folder, as (spark, folder) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import byte_pairs, decontamination, filter_audit, main_text, near_duplicates, packing, quality, secrets, source_divergence, warc

#: Documents are split into four folds by id; labels of this one are never learnt from.
HELD_OUT_FOLD = 2
GOOD_SCORE = 0.7


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Places of all documents in training sequences."""
    return packing.pack_documents(_table(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats passages of the benchmark."""
    return decontamination.contamination_report(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents. The labels of one fold are left out of the
    fit, so that they can test it."""
    documents = _table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == HELD_OUT_FOLD, F.lit(False))
    model = quality.fit_quality(documents, _table(spark, folder, "labels").where(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where documents hold secrets."""
    return secrets.secret_report(_table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to WARC archives, and what the archives say of them."""
    return warc.archive_pages(_table(spark, folder, "pages"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of all pages."""
    return main_text.main_text_report(_table(spark, folder, "pages"))


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents by shingles of four words."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"), shingle=4)


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five filters remove from each language, in every order of applying them."""
    return filter_audit.audit_filters(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of all documents' token ids and of the texts that these decode to."""
    return byte_pairs.round_trip_report(_table(spark, folder, "documents"))


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in their words, and by which words."""
    return source_divergence.source_divergence(_table(spark, folder, "documents"))
