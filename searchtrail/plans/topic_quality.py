"""Quality of the raw activity topics, day by day: volume, copies, tombstones, bad records,
missing studies and how late records arrive."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import epoch_ms, floor_div
from ..operators.ranks import values_at
from ..sources import topics

DAY_MS = 86_400_000


def _judged(raw: DataFrame, spec: topics.TopicSpec) -> DataFrame:
    """Every delivered row with what the report needs of it; the messages stay behind."""
    day = F.date_from_unix_date(floor_div(epoch_ms("timestamp"), DAY_MS).cast("int"))
    delay = F.col("record_ms") - F.col("event_ms") if spec.client_time else F.lit(None).cast("long")
    parsed = topics.parse_topic(raw, spec)
    record_day = F.date_from_unix_date(floor_div("record_ms", DAY_MS).cast("int"))
    valid = F.col("valid")
    body = parsed.select(*topics.COORDS, record_day.alias("day"), F.lit(0).alias("tombstone"), (~valid).cast("int").alias("invalid"),
                         (valid & F.col("study_id").isNull()).cast("int").alias("no_study"),
                         F.when(valid, F.col("user_id")).alias("user_id"), F.when(valid, delay).alias("delay_ms"))
    gone = raw.where("value IS NULL").select(*topics.COORDS, day.alias("day"), F.lit(1).alias("tombstone"), F.lit(0).alias("invalid"),
                                             F.lit(0).alias("no_study"), F.lit(None).cast("string").alias("user_id"),
                                             F.lit(None).cast("long").alias("delay_ms"))
    return body.unionByName(gone)


def topic_quality_report(raws: dict[str, DataFrame]) -> DataFrame:
    """One row per topic and UTC day of the records' broker time. A record delivered again
    counts in ``deliveries`` alone. The delay of a record is its broker time less its
    client time; records without client time have none."""
    rows = reduce(DataFrame.unionByName, [_judged(raw, topics.SPECS[kind]) for kind, raw in raws.items()])
    facts = ["day", "tombstone", "invalid", "no_study", "user_id", "delay_ms"]
    records = rows.groupBy(*topics.COORDS).agg(F.count(F.lit(1)).alias("deliveries"), *[F.first(c).alias(c) for c in facts])
    # By participant first, which counts each once and spreads a day with many records.
    by_user = records.groupBy("topic", "day", "user_id").agg(
        F.count(F.lit(1)).alias("records"), *[F.sum(c).alias(c) for c in ("deliveries", "tombstone", "invalid", "no_study")])
    days = by_user.groupBy("topic", "day").agg(
        F.sum("deliveries").alias("deliveries"), F.sum("records").alias("records"), F.sum("tombstone").alias("tombstones"),
        F.sum("invalid").alias("invalid"), F.sum("no_study").alias("no_study"), F.count("user_id").alias("users"))
    delays = values_at(records, ["topic", "day"], "delay_ms", {"p50_delay_ms": 50, "p99_delay_ms": 99})
    return days.join(delays, ["topic", "day"], "left")


def _topic_sql(kind: str, table: str) -> str:
    delay = "record_ms - event_ms" if topics.SPECS[kind].client_time else "NULL::BIGINT"
    return f"""
SELECT d.*, coalesce(v.invalid, 0) AS invalid, coalesce(v.no_study, 0) AS no_study, coalesce(v.users, 0) AS users,
  v.delays[(v.n + 1) // 2] AS p50_delay_ms, v.delays[(99 * v.n + 99) // 100] AS p99_delay_ms
FROM (SELECT topic, (timestamp AT TIME ZONE 'UTC')::DATE AS day, count(*) AS deliveries, count(DISTINCT (partition, "offset")) AS records,
             count(DISTINCT (partition, "offset")) FILTER (WHERE value IS NULL) AS tombstones FROM {table} GROUP BY ALL) d
LEFT JOIN (SELECT topic, (make_timestamp(record_ms * 1000))::DATE AS day, count(*) FILTER (WHERE _valid) AS n,
             count(*) FILTER (WHERE NOT _valid) AS invalid, count(*) FILTER (WHERE _valid AND study_id IS NULL) AS no_study,
             count(DISTINCT user_id) FILTER (WHERE _valid) AS users, list({delay} ORDER BY {delay}) FILTER (WHERE _valid) AS delays
           FROM ({topics.parsed_topic_sql(kind)}) GROUP BY ALL) v USING (topic, day)"""


TOPIC_QUALITY_REPORT_SQL = " UNION ALL ".join(_topic_sql(kind, table) for kind, table in topics.TABLE_OF_KIND.items())
