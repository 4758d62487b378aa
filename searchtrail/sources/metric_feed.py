"""The published metric topics read back: typed rows, feed statistics and the
current-value snapshot maintained from the changelog.

Each topic is keyed by participant id and carries
``{"userId", "value", "type", "metadata": {"studyId"}}``; a null value is a
tombstone that deletes the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .topics import is_whole_json

BODY = T.StructType([T.StructField("value", T.DoubleType()),
                     T.StructField("metadata", T.StructType([T.StructField("studyId", T.StringType())]))])

SNAPSHOT_COLUMNS = ["type", "user_id", "value", "study_id", "record_ms"]


def feed_records(raw: DataFrame) -> DataFrame:
    """Each (topic, partition, offset) once, parsed, with ``ok`` for JSON objects."""
    rec = raw.dropDuplicates(["topic", "partition", "offset"])
    return rec.select("topic", "partition", "offset", "key", "value",
                      F.unix_millis("timestamp").alias("record_ms"),
                      (F.json_object_keys("value").isNotNull() & is_whole_json("value")).alias("ok"),
                      F.from_json("value", BODY).alias("_b"))


def read_metric_feed(raw: DataFrame) -> DataFrame:
    """Typed metric rows: type (topic), user_id (key), value, study_id, record_ms."""
    rec = feed_records(raw).where("ok")
    return rec.select(F.col("topic").alias("type"), F.col("key").alias("user_id"),
                      F.col("_b.value").alias("value"), F.col("_b.metadata.studyId").alias("study_id"),
                      "record_ms", "partition", "offset")


def metric_feed_stats(raw: DataFrame) -> DataFrame:
    """Per topic: distinct records, tombstones, users, first and last record time and
    the average rate between them."""
    rec = raw.dropDuplicates(["topic", "partition", "offset"]) \
        .withColumn("record_ms", F.unix_millis("timestamp"))
    agg = rec.groupBy("topic").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("tombstones"),
        F.countDistinct("key").alias("users"),
        F.min("record_ms").alias("first_ms"), F.max("record_ms").alias("last_ms"))
    span = (F.col("last_ms") - F.col("first_ms")) / 1000.0
    return agg.withColumn("rate_per_s", F.when(span > 0, F.col("records") / span))


def snapshot_state(raw: DataFrame) -> DataFrame:
    """Mergeable per-(topic, key, partition) state of the changelog.

    Keeps the record with the highest offset and the record with the highest
    (timestamp, partition, offset). Both are maxima, so the state of two portions
    of a feed merges into the state of the whole by taking maxima again.
    """
    rec = feed_records(raw).withColumn("_rec", F.struct(
        "record_ms", "partition", "offset", "ok", F.col("_b.value").alias("value"),
        F.col("_b.metadata.studyId").alias("study_id"), F.col("value").isNull().alias("tombstone")))
    return rec.groupBy(F.col("topic").alias("type"), F.col("key").alias("user_id"), "partition").agg(
        F.max_by("_rec", "offset").alias("by_offset"),
        F.max(F.struct("record_ms", "partition", "offset", "_rec")).alias("by_time"))


def merge_snapshot_state(existing: DataFrame, update: DataFrame) -> DataFrame:
    """Merge two snapshot states (for example a stored table and a new portion)."""
    both = existing.unionByName(update)
    return both.groupBy("type", "user_id", "partition").agg(
        F.max_by("by_offset", F.col("by_offset.offset")).alias("by_offset"),
        F.max("by_time").alias("by_time"))


def snapshot_from_state(state: DataFrame) -> DataFrame:
    """Current value per (type, user): the latest record of the key, unless it is a
    tombstone or does not parse. A key seen in one partition takes its highest
    offset; a key seen in several takes the highest (timestamp, partition, offset)."""
    per_key = state.groupBy("type", "user_id").agg(
        F.count(F.lit(1)).alias("_parts"),
        F.max_by("by_offset", F.col("by_offset.offset")).alias("_one"),
        F.max("by_time").alias("_many"))
    latest = F.when(F.col("_parts") == 1, F.col("_one")).otherwise(F.col("_many._rec"))
    rows = per_key.select("type", "user_id", latest.alias("_l"))
    live = rows.where(~F.col("_l.tombstone") & F.col("_l.ok"))
    return live.select("type", "user_id", F.col("_l.value").alias("value"),
                       F.col("_l.study_id").alias("study_id"), F.col("_l.record_ms").alias("record_ms"))


# --- reference SQL (DuckDB) over the raw ``metric_feed`` table -------------------------

_FEED_DISTINCT_SQL = """(SELECT DISTINCT ON (topic, partition, "offset") *,
      epoch_ms(timestamp) AS record_ms, CASE WHEN json_valid(value) THEN value END AS d
    FROM metric_feed ORDER BY topic, partition, "offset")"""

READ_METRIC_FEED_SQL = f"""
SELECT topic AS type, key AS user_id,
  CASE WHEN json_type(d, '$.value') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract(d, '$.value')::DOUBLE END AS value,
  json_extract_string(d, '$.metadata.studyId') AS study_id, record_ms, partition, "offset"
FROM {_FEED_DISTINCT_SQL} WHERE json_type(d) = 'OBJECT'"""

METRIC_FEED_STATS_SQL = f"""
SELECT topic, count(*) AS records, count(*) FILTER (WHERE value IS NULL) AS tombstones,
  count(DISTINCT key) AS users, min(record_ms) AS first_ms, max(record_ms) AS last_ms,
  CASE WHEN max(record_ms) > min(record_ms) THEN count(*) / ((max(record_ms) - min(record_ms)) / 1000.0) END AS rate_per_s
FROM {_FEED_DISTINCT_SQL} GROUP BY topic"""

UPSERT_METRIC_SNAPSHOT_SQL = f"""
SELECT type, user_id, value, study_id, record_ms FROM (
  SELECT *, row_number() OVER (PARTITION BY type, user_id ORDER BY
      CASE WHEN parts = 1 THEN "offset" END DESC NULLS LAST, record_ms DESC, partition DESC, "offset" DESC) AS rn
  FROM (
    SELECT topic AS type, key AS user_id, partition, "offset", value IS NULL AS tomb,
      coalesce(json_type(d) = 'OBJECT', false) AS ok,
      CASE WHEN json_type(d, '$.value') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract(d, '$.value')::DOUBLE END AS value,
      json_extract_string(d, '$.metadata.studyId') AS study_id, record_ms,
      count(DISTINCT partition) OVER (PARTITION BY topic, key) AS parts
    FROM {_FEED_DISTINCT_SQL}))
WHERE rn = 1 AND NOT tomb AND ok"""
