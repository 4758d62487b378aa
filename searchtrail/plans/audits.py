"""Inspection queries over the intermediate state of the metrics: the as-of
boundary of each keystroke, boundary lists, latest keystrokes, distinct links,
one-minute cover windows and the merged per-participant timeline."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.sequence import DEFAULT_BUCKET_MS, Position, RunningMax, scan
from .inputs import Activity, tagged, timeline
from .metrics import TIMELINE_ORDER, first_page_visits, typing_timeline

WINDOW_MS = 60_000


def keystroke_last_boundary(act: Activity, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """As-of lookup: for each typing key, the latest boundary strictly before it, or 0.

    On the merged timeline boundaries at a key's own millisecond sort after it, so
    the running maximum of boundary times up to the key is exactly the latest
    boundary with a smaller time.
    """
    tl = typing_timeline(act).withColumn(
        "_b", F.when(F.col("kind") != "keystroke", F.col("event_ms")))
    run = scan(tl, ["user_id"], TIMELINE_ORDER, [RunningMax("_m", "_b")], bucket_ms)
    return run.where(F.col("kind") == "keystroke").select(
        "user_id", "event_ms", "partition", "offset",
        F.coalesce(F.col("_m"), F.lit(0)).cast("long").alias("boundary_ms"))


def reference_times(act: Activity) -> DataFrame:
    """Per participant, the ascending list of typing-boundary times, repeats kept.

    This is an inspection view: its size per row grows with the participant's
    activity, so the metrics never depend on it.
    """
    bounds = tagged(act.queries, "query").unionByName(tagged(act.page_visits, "visit"))
    return bounds.groupBy("user_id").agg(F.sort_array(F.collect_list("event_ms")).alias("times"))


def last_keystroke_time(act: Activity) -> DataFrame:
    """Time of each participant's latest typing key."""
    last = F.max(F.struct("event_ms", "partition", "offset")).alias("_l")
    return act.typing_keys.groupBy("user_id").agg(last).select(
        "user_id", F.col("_l.event_ms").alias("last_ms"))


def distinct_links(act: Activity) -> DataFrame:
    """Distinct urls per participant with no page filter."""
    per_url = act.visits.groupBy("user_id", "url").agg(F.lit(1).alias("_one"))
    return per_url.groupBy("user_id").agg(F.count(F.lit(1)).alias("value"))


def windowed_cover_of(first_visits: DataFrame, window_ms: int = WINDOW_MS) -> DataFrame:
    """Tumbling-window counts of first page visits, windows aligned to the epoch."""
    start = F.col("event_ms") - F.pmod(F.col("event_ms"), F.lit(window_ms))
    return (first_visits.groupBy("user_id", start.alias("window_start_ms"))
            .agg(F.count(F.lit(1)).alias("value"))
            .select("user_id", "window_start_ms",
                    (F.col("window_start_ms") + window_ms).alias("window_end_ms"), "value"))


def windowed_cover(act: Activity, window_ms: int = WINDOW_MS) -> DataFrame:
    """Per participant and one-minute window, the first visits to new page urls."""
    return windowed_cover_of(first_page_visits(act), window_ms)


def user_event_timeline(act: Activity, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """All five decoded streams merged, with each row's 1-based timeline position."""
    tl = timeline(act)
    pos = scan(tl, ["user_id"], TIMELINE_ORDER, [Position("pos")], bucket_ms)
    return pos.select("kind", "user_id", "event_ms", "partition", "offset", "url", "pos")


# --- reference SQL (DuckDB), after the shared activity CTEs ---------------------------

KEYSTROKE_LAST_BOUNDARY_SQL = """
SELECT k.user_id, k.event_ms, k.partition, k."offset",
  coalesce((SELECT max(b.event_ms) FROM typing_tl b
            WHERE b.kind <> 'keystroke' AND b.user_id = k.user_id AND b.event_ms < k.event_ms), 0) AS boundary_ms
FROM typing_keys k"""

REFERENCE_TIMES_SQL = """
SELECT user_id, list_sort(list(event_ms)) AS times FROM (
  SELECT user_id, event_ms FROM decoded_query UNION ALL SELECT user_id, event_ms FROM page_visits)
GROUP BY user_id"""

LAST_KEYSTROKE_TIME_SQL = """
SELECT user_id, arg_max(event_ms, (event_ms, partition, "offset")) AS last_ms FROM typing_keys GROUP BY user_id"""

DISTINCT_LINKS_SQL = "SELECT user_id, count(DISTINCT url) AS value FROM decoded_visit GROUP BY user_id"

WINDOWED_COVER_SQL = f"""
SELECT user_id, event_ms - (event_ms % {WINDOW_MS}) AS window_start_ms,
       event_ms - (event_ms % {WINDOW_MS}) + {WINDOW_MS} AS window_end_ms, count(*) AS value
FROM first_visits GROUP BY ALL"""

USER_EVENT_TIMELINE_SQL = """
SELECT kind, user_id, event_ms, partition, "offset", url,
       row_number() OVER (PARTITION BY user_id ORDER BY event_ms, rank, partition, "offset") AS pos
FROM (
  SELECT 'keystroke' AS kind, 0 AS rank, user_id, event_ms, partition, "offset", url FROM decoded_keystroke
  UNION ALL SELECT 'app_event', 1, user_id, event_ms, partition, "offset", url FROM decoded_app_event
  UNION ALL SELECT 'visit', 2, user_id, event_ms, partition, "offset", url FROM decoded_visit
  UNION ALL SELECT 'query', 3, user_id, event_ms, partition, "offset", url FROM decoded_query
  UNION ALL SELECT 'bookmark', 4, user_id, event_ms, partition, "offset", url FROM decoded_bookmark)"""

STUDY_CONFLICTS_SQL = """
SELECT r.user_id, s.study_id AS kept_study, count(DISTINCT r.study_id) AS studies,
       count(*) FILTER (WHERE s.study_id IS NULL OR r.study_id <> s.study_id) AS records_off
FROM (
  SELECT user_id, study_id FROM decoded_keystroke UNION ALL SELECT user_id, study_id FROM decoded_app_event
  UNION ALL SELECT user_id, study_id FROM decoded_visit UNION ALL SELECT user_id, study_id FROM decoded_query
  UNION ALL SELECT user_id, study_id FROM decoded_bookmark) r
LEFT JOIN user_study s USING (user_id)
WHERE r.study_id IS NOT NULL
GROUP BY r.user_id, s.study_id HAVING count(DISTINCT r.study_id) >= 2"""
