"""Streaming jobs equal their batch forms for any split into micro-batches and
across a restart from the checkpoint."""

import os
import random
import tempfile

import pytest

from compare import rows_of_spark
from searchtrail.plans import jobs
from searchtrail.streaming import ingest

TABLES = ["visitedlinks", "bookmarks", "keystrokes", "search_queries", "app_events", "metric_feed",
          "visit_changes"]


@pytest.fixture(scope="module")
def split_folder(spark, data_root):
    """The sf0.001 topic tables rewritten as folders of several files each, with
    rows shuffled so that later files hold earlier records."""
    src = os.path.join(data_root, "sf0.001")
    out = tempfile.mkdtemp(prefix="split-")
    from pyspark.sql import functions as F
    for t in TABLES:
        df = spark.read.parquet(os.path.join(src, f"{t}.parquet"))
        df.withColumn("_r", F.rand(11)).orderBy("_r").drop("_r").repartition(3).write.parquet(
            os.path.join(out, f"{t}.parquet"))
    return out


def same(a, b):
    cols = a.columns
    assert rows_of_spark(a, cols) == rows_of_spark(b, cols)


def test_restart_neither_loses_nor_repeats(spark, split_folder, data_root):
    src = os.path.join(split_folder, "visitedlinks.parquet")
    files = sorted(f for f in os.listdir(src) if f.endswith(".parquet"))
    live = tempfile.mkdtemp(prefix="live-")
    out, ckpt = tempfile.mkdtemp(prefix="out-"), tempfile.mkdtemp(prefix="ckpt-")
    random.Random(3).shuffle(files)
    for i, name in enumerate(files):
        os.link(os.path.join(src, name), os.path.join(live, name))
        # Each round is a fresh start of the query from the same checkpoint.
        ingest.run_ingest(spark, {"visit": live}, out, ckpt)
    got = ingest.ingested_table(spark, out, "visit")
    want = jobs.ingest_visited_links(spark, os.path.join(data_root, "sf0.001"))
    same(got.select(*want.columns), want)
