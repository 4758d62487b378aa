"""From crawled documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder) and works on all documents that the one before
kept; all but the last return the columns of ``documents``. ``run`` writes what each
stage returns as Parquet in the cluster's shared folder and hands it to the next one.

    from corpus_pipeline import run
    sequences = run(spark, "/data/corpus")   # documents, labels and benchmark as Parquet
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchtrail.llm import decontamination, near_duplicates, packing, quality, secrets
from searchtrail.session import written

#: Documents that are likelier bad than good are rejected.
LEAST_QUALITY = 0.5


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = quality.fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.where(model.score(F.col("text")) >= LEAST_QUALITY)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that repeat passages of the benchmark."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts by a mask; no document goes."""
    return secrets.mask_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Deal the documents' tokens out to training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_copies),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name)
    return docs
