"""Continuous ingest of the activity topics and of the visit change events.

Each micro-batch is decoded with the batch decoders, copies inside the batch are
dropped, and records already stored by earlier batches are removed with an
anti-join. The anti-join reads only the offset range the batch covers, which
parquet statistics prune to few row groups. Valid rows are appended to one table
per topic and invalid ones to a quarantine table, both keyed by batch id, so a
replayed batch replaces its own output: restarts neither lose nor repeat rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources import change_events, topics
from .common import append_batch, read_batches, run_until_caught_up, topic_stream

def unseen_rows(spark: SparkSession, rows: DataFrame, table: str, batch_id: int, keys: list[str]) -> DataFrame:
    """Rows whose keys were not stored by an earlier batch."""
    if rows.isEmpty():
        return rows
    bounds = rows.agg(F.min("offset").alias("lo"), F.max("offset").alias("hi")).first()
    stored = read_batches(spark, table, rows.select(*keys).schema, before=batch_id)
    stored = stored.select(*keys).where(F.col("offset").between(bounds["lo"], bounds["hi"]))
    return rows.join(stored, keys, "left_anti")


def ingest_topic_batch(batch: DataFrame, batch_id: int, kind: str, out_dir: str) -> None:
    """Decode one micro-batch of a topic into its table and the quarantine."""
    spark = batch.sparkSession
    spec = topics.SPECS[kind]
    table = topics.TABLE_OF_KIND[kind]
    parsed = topics.parse_topic(batch, spec).dropDuplicates(topics.COORDS).persist()
    try:
        good = parsed.where("valid").select(*topics.decoded_columns(spec))
        bad = parsed.where(~F.col("valid")).select("topic", "partition", "offset", "key", "value",
                                                   "record_ms", "reason")
        good = unseen_rows(spark, good, f"{out_dir}/{table}", batch_id, ["partition", "offset"])
        bad = unseen_rows(spark, bad, f"{out_dir}/quarantine/{table}", batch_id, ["topic", "partition", "offset"])
        append_batch(good, f"{out_dir}/{table}", batch_id)
        append_batch(bad, f"{out_dir}/quarantine/{table}", batch_id)
    finally:
        parsed.unpersist()


def start_topic_ingest(spark: SparkSession, kind: str, source, out_dir: str, checkpoint: str,
                       available_now: bool = True, max_files_per_trigger: int | None = None):
    """Start the ingest stream of one topic; returns the StreamingQuery."""
    stream = topic_stream(spark, source, max_files_per_trigger)
    writer = (stream.writeStream
              .foreachBatch(lambda df, bid: ingest_topic_batch(df, bid, kind, out_dir))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def ingested_table(spark: SparkSession, out_dir: str, kind: str) -> DataFrame:
    spec = topics.SPECS[kind]
    schema = topics.decoded_schema(spec)
    return read_batches(spark, f"{out_dir}/{topics.TABLE_OF_KIND[kind]}", schema)


def run_ingest(spark: SparkSession, sources: dict, out_dir: str, checkpoint_dir: str,
               max_files_per_trigger: int | None = None) -> None:
    """Run the ingest of several topics (kind -> source) until caught up."""
    queries = [start_topic_ingest(spark, kind, src, out_dir, f"{checkpoint_dir}/{kind}",
                                  max_files_per_trigger=max_files_per_trigger)
               for kind, src in sources.items()]
    for q in queries:
        run_until_caught_up(q)


def ingested_union(spark: SparkSession, out_dir: str, kinds) -> DataFrame:
    """The ingested rows of several topics as one table with their kind."""
    parts = [ingested_table(spark, out_dir, k).select(
        F.lit(k).alias("kind"), "user_id", "study_id", "url", "event_ms", "partition", "offset")
        for k in kinds]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- change events -----------------------------------------------------------------------

def ingest_change_batch(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    spark = batch.sparkSession
    parsed = change_events.parse_change_events(batch).persist()
    try:
        rows = change_events.decode_change_events_parsed(parsed)
        bad = change_events.quarantine_change_events_parsed(parsed)
        rows = unseen_rows(spark, rows, f"{out_dir}/visit_changes", batch_id, ["partition", "offset"])
        bad = unseen_rows(spark, bad, f"{out_dir}/quarantine/visit_changes", batch_id,
                          ["topic", "partition", "offset"])
        append_batch(rows, f"{out_dir}/visit_changes", batch_id)
        append_batch(bad, f"{out_dir}/quarantine/visit_changes", batch_id)
    finally:
        parsed.unpersist()


def run_change_ingest(spark: SparkSession, source, out_dir: str, checkpoint: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    stream = topic_stream(spark, source, max_files_per_trigger)
    q = (stream.writeStream.foreachBatch(lambda df, bid: ingest_change_batch(df, bid, out_dir))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_until_caught_up(q)
    return read_batches(spark, f"{out_dir}/visit_changes", change_events.DECODED_SCHEMA)
