"""Stateful streaming jobs: live page cover, one-minute cover windows, the
first-wins study, the metric snapshot and first-query timers.

Two patterns are used:

* Built-in streaming state where the metric is an order-free aggregate: distinct
  (participant, url) pairs, counts, minima. These queries run in update mode and
  each micro-batch appends the rows that changed to a keyed table, whose newest rows
  are the result, however input is split into batches and in whatever order it comes.
* Recomputation per participant for the first-query timers: each micro-batch's search
  rows are stored once, and the ticks of the participants it touched are worked out
  from those rows with the batch operators, replacing their earlier ticks.

All nine metrics together are in ``participants``.

Every write is keyed by the batch id and merges read only what earlier batches wrote,
so a replayed batch after a failure writes the same output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import KIND_RANK, is_page_url
from ..plans.audits import windowed_cover_of
from ..plans.search_timer import AS_OF_MS, episodes_of, first_query_ticks, select_search_rows
from ..sources import metric_feed, topics
from .common import (KeyedTable, append_batch, read_batches, read_latest, run_until_caught_up, topic_stream,
                     write_version)
from .ingest import unseen_rows


def _valid(stream: DataFrame, kind: str) -> DataFrame:
    parsed = topics.parse_topic(stream, topics.SPECS[kind])
    return parsed.where("valid")


def _start(df: DataFrame, fn, checkpoint: str, mode: str = "update"):
    return (df.writeStream.outputMode(mode).foreachBatch(fn)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


# --- study capture ------------------------------------------------------------------------

def study_updates(spark: SparkSession, sources: dict, max_files_per_trigger=None) -> DataFrame:
    """Streaming first-wins study per participant (min over the timeline order)."""
    parts = []
    for kind, src in sources.items():
        rows = _valid(topic_stream(spark, src, max_files_per_trigger), kind)
        if kind == "visit":
            rows = rows.where(is_page_url("url"))
        parts.append(rows.select("user_id", F.struct(
            "event_ms", F.lit(KIND_RANK[kind]).alias("rank"), "partition", "offset", "study_id").alias("f")))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy("user_id").agg(F.min("f").alias("f"))


def _keep(changes: DataFrame, path: str, keys: list[str], checkpoint: str) -> DataFrame:
    """Run an aggregate in update mode until caught up. Each batch appends a row for every
    key whose value changed; returns the newest row of every key."""
    table = KeyedTable(path, keys, changes.schema)
    run_until_caught_up(_start(changes, table.upsert, checkpoint))
    return table.read(changes.sparkSession)


def run_study(spark, sources, out_dir, checkpoint_dir, max_files_per_trigger=None) -> DataFrame:
    """Keep the captured study table up to date; returns (user_id, study_id)."""
    kept = _keep(study_updates(spark, sources, max_files_per_trigger), f"{out_dir}/study", ["user_id"], f"{checkpoint_dir}/study")
    return kept.select("user_id", F.col("f.study_id").alias("study_id"))


# --- page cover ---------------------------------------------------------------------------

def run_total_cover(spark, visits_source, out_dir, checkpoint_dir, max_files_per_trigger=None) -> DataFrame:
    """Distinct page urls per participant, kept by streaming dedup and count state.
    Returns (user_id, value) as merged so far."""
    pages = _valid(topic_stream(spark, visits_source, max_files_per_trigger), "visit") \
        .where(is_page_url("url")).select("user_id", "url")
    counts = pages.dropDuplicates(["user_id", "url"]).groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    kept = _keep(counts, f"{out_dir}/cover", ["user_id"], f"{checkpoint_dir}/cover")
    return kept.select("user_id", F.col("n").cast("double").alias("value"))


def run_first_visits(spark, visits_source, out_dir, checkpoint_dir, max_files_per_trigger=None) -> DataFrame:
    """First visit record per (participant, page url), kept as a streaming minimum."""
    pages = _valid(topic_stream(spark, visits_source, max_files_per_trigger), "visit").where(is_page_url("url"))
    firsts = pages.groupBy("user_id", "url").agg(
        F.min(F.struct("event_ms", "partition", "offset", "state")).alias("f"))
    rows = _keep(firsts, f"{out_dir}/first_visits", ["user_id", "url"], f"{checkpoint_dir}/first_visits")
    return rows.select("user_id", "url", "f.state", "f.event_ms", "f.partition", "f.offset")


def run_windowed_cover(spark, visits_source, out_dir, checkpoint_dir, max_files_per_trigger=None) -> DataFrame:
    return windowed_cover_of(run_first_visits(spark, visits_source, out_dir, checkpoint_dir,
                                              max_files_per_trigger))


# --- metric snapshot from the feed ---------------------------------------------------------

def run_snapshot_upsert(spark, feed_source, out_dir, checkpoint, max_files_per_trigger=None) -> DataFrame:
    """Merge each micro-batch of the metric feed into the snapshot state table."""
    path = f"{out_dir}/snapshot_state"
    state_schema = metric_feed.snapshot_state(
        spark.createDataFrame([], topic_stream(spark, feed_source).schema)).schema

    def merge(batch: DataFrame, batch_id: int) -> None:
        old = read_latest(batch.sparkSession, path, state_schema, before=batch_id)
        write_version(metric_feed.merge_snapshot_state(old, metric_feed.snapshot_state(batch)), path, batch_id)

    stream = topic_stream(spark, feed_source, max_files_per_trigger)
    q = (stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    run_until_caught_up(q)
    return metric_feed.snapshot_from_state(read_latest(spark, path, state_schema))


# --- per-participant recomputation ------------------------------------------------------------

def _replace_users(path: str, fresh: DataFrame, users: DataFrame, batch_id: int, schema) -> None:
    """New version of a per-participant table: earlier rows of other participants
    plus the freshly computed rows of the participants touched by this batch."""
    spark = fresh.sparkSession
    old = read_latest(spark, path, schema, before=batch_id)
    kept = old.join(users, "user_id", "left_anti")
    write_version(kept.unionByName(fresh.select(*schema.fieldNames())), path, batch_id)


def run_first_query_ticks(spark, visits_source, out_dir, checkpoint, as_of_ms: int = AS_OF_MS,
                          max_files_per_trigger=None) -> DataFrame:
    """Live first-query timers: search rows are stored once each, and the ticks of
    every participant with new search rows are recomputed and replaced."""
    rows_path, ticks_path = f"{out_dir}/search_rows", f"{out_dir}/ticks"
    cols = ["user_id", "url", "event_ms", "partition", "offset"]

    def step(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        rows = select_search_rows(topics.parse_topic(batch, topics.VISITS).where("valid"), as_of_ms) \
            .select(*cols).dropDuplicates(["partition", "offset"])
        rows = unseen_rows(s, rows, rows_path, batch_id, ["partition", "offset"]).persist()
        try:
            append_batch(rows, rows_path, batch_id)
            users = rows.select("user_id").distinct()
            stored = read_batches(s, rows_path, rows.schema, before=batch_id + 1).join(users, "user_id", "left_semi")
            ticks = first_query_ticks(episodes_of(stored), as_of_ms)
            _replace_users(ticks_path, ticks, users, batch_id, ticks.schema)
        finally:
            rows.unpersist()

    stream = topic_stream(spark, visits_source, max_files_per_trigger)
    q = (stream.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    run_until_caught_up(q)
    schema = first_query_ticks(episodes_of(spark.createDataFrame([], topics.decoded_schema(topics.VISITS))
                                           .select(*cols))).schema
    return read_latest(spark, ticks_path, schema)
