"""The nine per-participant metrics, as snapshots (latest value) and changelogs
(one row per update, as the live service published them).

Every function takes an :class:`Activity` and returns a DataFrame. Ordered logic
runs through :func:`searchtrail.operators.sequence.scan`, which stays balanced
when one participant holds a large share of the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import (BOOKMARK, CHALLENGE_TYPES, PAGE_ENTER, PAGE_EXIT, UNBOOKMARK,
                                 guarded_ratio, has_quotes)
from ..operators.sequence import DEFAULT_BUCKET_MS, Lag, Position, RunningSum, scan
from ..operators.toggles import (PAIR_BUCKET_MS, STREAM_ORDER, accepted_toggles, first_occurrence,
                                 pair_enter_exit)
from .inputs import Activity, tagged
from .study import user_study, user_study_with_setter, with_study, with_study_as_of

TIMELINE_ORDER = ["event_ms", "rank", "partition", "offset"]


# --- challenge starts and quotes: one row per record ---------------------------------

def challenge_started(act: Activity) -> DataFrame:
    """1.0 for every challenge-start event; repeated starts are kept."""
    starts = act.app_events.where(F.col("type").isin(*CHALLENGE_TYPES))
    rows = starts.select("user_id", "event_ms", "partition", "offset", F.lit(1.0).alias("value"))
    return with_study(rows, user_study(act)).select(
        "user_id", "study_id", "event_ms", "partition", "offset", "value")


def if_quotes(act: Activity) -> DataFrame:
    """Per submitted query, 1.0 when it holds an ASCII quote or apostrophe."""
    rows = act.queries.select("user_id", "event_ms", "partition", "offset",
                              has_quotes("query").alias("value"))
    return with_study(rows, user_study(act)).select(
        "user_id", "study_id", "event_ms", "partition", "offset", "value")


# --- page cover ------------------------------------------------------------------------

def total_cover(act: Activity) -> DataFrame:
    """Distinct page urls per participant (a lone exit counts)."""
    return with_study(page_counts(act), user_study(act)).select("user_id", "study_id", "value")


def page_counts(act: Activity) -> DataFrame:
    """Distinct page urls per participant, without the study."""
    per_url = act.page_visits.groupBy("user_id", "url").agg(F.lit(1).alias("_one"))
    return per_url.groupBy("user_id").agg(F.count(F.lit(1)).cast("double").alias("value"))


def first_page_visits(act: Activity) -> DataFrame:
    """Each participant's first visit record to every page url."""
    return act.shared("first-visits", lambda: first_occurrence(
        act.page_visits, ["user_id", "url"], STREAM_ORDER, ["state"]).select(
            "user_id", "url", "state", "event_ms", "partition", "offset"))


def total_cover_changelog(act: Activity, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """The running distinct-page count at each first visit to a page url."""
    firsts = first_page_visits(act)
    counted = scan(firsts, ["user_id"], STREAM_ORDER, [Position("_n")], bucket_ms)
    rows = counted.select("user_id", "event_ms", "partition", "offset",
                          F.col("_n").cast("double").alias("value"))
    return with_study_as_of(rows, user_study_with_setter(act), "event_ms", 2, "partition", "offset") \
        .select("user_id", "study_id", "event_ms", "partition", "offset", "value")


# --- relevant bookmarks ----------------------------------------------------------------

def relevant_user_bookmarks(act: Activity) -> DataFrame:
    """Bookmark actions flagged relevant and user-made (null flags count as false)."""
    return act.bookmarks.where(F.coalesce(F.col("relevant"), F.lit(False))
                               & F.coalesce(F.col("user_made"), F.lit(False)))


def accepted_bookmark_actions(act: Activity, bucket_ms: int = PAIR_BUCKET_MS) -> DataFrame:
    """Bookmark actions that change the relevant set: adds when inactive, removals when active."""
    return act.shared(f"accepted-bookmarks-{bucket_ms}", lambda: accepted_toggles(
        relevant_user_bookmarks(act), ["user_id", "url"], "action", BOOKMARK, UNBOOKMARK, bucket_ms=bucket_ms).select(
            "user_id", "url", "action", "event_ms", "partition", "offset"))


def _delta(action: str = "action"):
    return F.when(F.col(action) == BOOKMARK, F.lit(1)).otherwise(F.lit(-1))


def relevant_bookmarks(act: Activity) -> DataFrame:
    """Relevant, user-made bookmarks active per participant after all accepted actions."""
    return with_study(bookmark_counts(act), user_study(act)).select("user_id", "study_id", "value")


def bookmark_counts(act: Activity) -> DataFrame:
    """Active relevant bookmarks per participant, without the study."""
    return accepted_bookmark_actions(act).groupBy("user_id").agg(F.sum(_delta()).cast("double").alias("value"))


def relevant_bookmarks_changelog(act: Activity, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """The running relevant-bookmark count after every accepted action."""
    acc = accepted_bookmark_actions(act).withColumn("_d", _delta())
    run = scan(acc, ["user_id"], STREAM_ORDER, [RunningSum("_v", "_d")], bucket_ms)
    rows = run.select("user_id", "url", "action", "event_ms", "partition", "offset",
                      F.col("_v").cast("double").alias("value"))
    return with_study_as_of(rows, user_study_with_setter(act), "event_ms", 4, "partition", "offset") \
        .select("user_id", "study_id", "url", "action", "event_ms", "partition", "offset", "value")


# --- precision -------------------------------------------------------------------------

def bookmark_precision(act: Activity) -> DataFrame:
    """Relevant active bookmarks / pages covered, 0.0 if either is zero; both must exist."""
    return with_study(precisions(act), user_study(act)).select("user_id", "study_id", "value")


def precisions(act: Activity) -> DataFrame:
    """Precision per participant, without the study."""
    cover = page_counts(act).withColumnRenamed("value", "_c")
    marks = bookmark_counts(act).withColumnRenamed("value", "_b")
    return cover.join(marks, "user_id").select("user_id", guarded_ratio("_b", "_c").alias("value"))


def precision_changelog(act: Activity, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Precision re-emitted on every cover or bookmark update once both counts exist.

    Cover updates are new distinct pages (+1 each) and bookmark updates are
    accepted actions (+1 or -1), so the latest counts at any update are running
    sums over the merged updates, computed in one scan.
    """
    firsts = first_page_visits(act).select(
        "user_id", "event_ms", "partition", "offset", F.lit("visit").alias("source"),
        F.lit(2).alias("rank"), F.lit(1).alias("_dc"), F.lit(0).alias("_db"), F.lit(0).alias("_nb"))
    acc = accepted_bookmark_actions(act).select(
        "user_id", "event_ms", "partition", "offset", F.lit("bookmark").alias("source"),
        F.lit(4).alias("rank"), F.lit(0).alias("_dc"), _delta().alias("_db"), F.lit(1).alias("_nb"))
    merged = firsts.unionByName(acc)
    run = scan(merged, ["user_id"], TIMELINE_ORDER,
               [RunningSum("_c", "_dc"), RunningSum("_b", "_db"), RunningSum("_bn", "_nb")], bucket_ms)
    rows = run.where((F.col("_c") > 0) & (F.col("_bn") > 0)).select(
        "user_id", "source", "event_ms", "partition", "offset", "rank",
        guarded_ratio("_b", "_c").alias("value"))
    return with_study_as_of(rows, user_study_with_setter(act), "event_ms", "rank", "partition", "offset") \
        .select("user_id", "study_id", "source", "event_ms", "partition", "offset", "value")


# --- writing time ----------------------------------------------------------------------

def typing_timeline(act: Activity) -> DataFrame:
    """Typing keys merged with their boundaries (queries and page visits)."""
    keys = tagged(act.typing_keys, "keystroke")
    bounds = tagged(act.queries, "query").unionByName(tagged(act.page_visits, "visit"))
    return keys.unionByName(bounds)


def typing_gaps(act: Activity, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Positive gaps between a typing key and the timeline row before it, when that
    row is also a typing key. One row per gap, on the key that ends it."""
    def build() -> DataFrame:
        lagged = scan(typing_timeline(act), ["user_id"], TIMELINE_ORDER,
                      [Lag("_pk", "kind"), Lag("_pt", "event_ms")], bucket_ms)
        gaps = lagged.where((F.col("kind") == "keystroke") & (F.col("_pk") == "keystroke")) \
            .withColumn("gap_ms", F.col("event_ms") - F.col("_pt"))
        return gaps.where(F.col("gap_ms") > 0).select("user_id", "event_ms", "partition", "offset", "gap_ms")

    return act.shared(f"typing-gaps-{bucket_ms}", build)


def writing_time(act: Activity) -> DataFrame:
    """Seconds spent typing per participant: the sum of positive uninterrupted gaps."""
    return with_study(typing_seconds(act), user_study(act)).select("user_id", "study_id", "value")


def typing_seconds(act: Activity) -> DataFrame:
    """Seconds spent typing per participant, without the study."""
    return typing_gaps(act).groupBy("user_id").agg((F.sum("gap_ms") / 1000.0).alias("value"))


def writing_time_changelog(act: Activity, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """The running typing total after every counted gap."""
    run = scan(typing_gaps(act, bucket_ms), ["user_id"], STREAM_ORDER,
               [RunningSum("_s", "gap_ms")], bucket_ms)
    rows = run.select("user_id", "event_ms", "partition", "offset", "gap_ms",
                      (F.col("_s") / 1000.0).alias("value"))
    return with_study_as_of(rows, user_study_with_setter(act), "event_ms", 0, "partition", "offset") \
        .select("user_id", "study_id", "event_ms", "partition", "offset", "gap_ms", "value")


def compat_writing_time(act: Activity) -> DataFrame:
    """Writing time as the legacy service summed it: its reduce kept the first gap
    in milliseconds and added later gaps in seconds."""
    gaps = typing_gaps(act)
    agg = gaps.groupBy("user_id").agg(
        F.min(F.struct("event_ms", "partition", "offset", "gap_ms")).alias("_first"),
        F.sum("gap_ms").alias("_total"))
    first = F.col("_first.gap_ms")
    return agg.select("user_id", (first + (F.col("_total") - first) / 1000.0).alias("value"))


# --- page stay -------------------------------------------------------------------------

def closed_page_visits(act: Activity) -> DataFrame:
    """Enter/exit pairs per (participant, page url), zero-length ones included."""
    return act.shared("closed-visits", lambda: pair_enter_exit(
        act.page_visits.where(F.col("state").isin(PAGE_ENTER, PAGE_EXIT)), PAGE_ENTER, PAGE_EXIT))


def page_stay(act: Activity) -> DataFrame:
    """Seconds of each completed page visit of positive length."""
    closed = closed_page_visits(act).where(F.col("exit_ms") > F.col("enter_ms"))
    rows = closed.select("user_id", "url", "enter_ms", "exit_ms",
                         ((F.col("exit_ms") - F.col("enter_ms")) / 1000.0).alias("value"))
    return with_study(rows, user_study(act)).select(
        "user_id", "study_id", "url", "enter_ms", "exit_ms", "value")


def total_page_stay(act: Activity) -> DataFrame:
    """Seconds of all completed page visits per participant."""
    return with_study(stay_seconds(act), user_study(act)).select("user_id", "study_id", "value")


def stay_seconds(act: Activity) -> DataFrame:
    """Seconds and number of completed page visits per participant, without the study."""
    closed = closed_page_visits(act).where(F.col("exit_ms") > F.col("enter_ms"))
    return closed.groupBy("user_id").agg(
        (F.sum(F.col("exit_ms") - F.col("enter_ms")) / 1000.0).alias("value"), F.count(F.lit(1)).alias("visits"))


def total_page_stay_changelog(act: Activity, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """The running page-stay total after every completed visit, in exit order."""
    closed = closed_page_visits(act).where(F.col("exit_ms") > F.col("enter_ms")) \
        .withColumn("_stay", F.col("exit_ms") - F.col("enter_ms"))
    run = scan(closed, ["user_id"], ["exit_ms", "exit_partition", "exit_offset"],
               [RunningSum("_s", "_stay")], bucket_ms)
    rows = run.select("user_id", "url", "exit_ms", "exit_partition", "exit_offset",
                      (F.col("_s") / 1000.0).alias("value"))
    return with_study_as_of(rows, user_study_with_setter(act), "exit_ms", 2,
                            "exit_partition", "exit_offset") \
        .select("user_id", "study_id", "url", "exit_ms", "value")


def last_page_stay(act: Activity) -> DataFrame:
    """Length in ms of each participant's latest closed page visit, zero included."""
    closed = closed_page_visits(act)
    last = F.max(F.struct("exit_ms", "exit_partition", "exit_offset", "enter_ms")).alias("_l")
    return closed.groupBy("user_id").agg(last).select(
        "user_id", (F.col("_l.exit_ms") - F.col("_l.enter_ms")).alias("stay_ms"))


# --- reference SQL (DuckDB), each after the shared activity CTEs ------------------------

def _as_of(ms, rank, part, off):
    from .inputs import study_as_of_sql
    return study_as_of_sql(ms, rank, part, off)


USER_STUDY_SQL = "SELECT user_id, study_id FROM user_study"

CHALLENGE_STARTED_SQL = """
SELECT e.user_id, s.study_id, e.event_ms, e.partition, e."offset", 1.0::DOUBLE AS value
FROM decoded_app_event e LEFT JOIN user_study s USING (user_id)
WHERE e.type IN ('ChallengeStarted', 'FirstChallengeStarted')"""

IF_QUOTES_SQL = """
SELECT q.user_id, s.study_id, q.event_ms, q.partition, q."offset",
       CASE WHEN contains(q.query, '"') OR contains(q.query, '''') THEN 1.0 ELSE 0.0 END::DOUBLE AS value
FROM decoded_query q LEFT JOIN user_study s USING (user_id)"""

TOTAL_COVER_SQL = """
SELECT v.user_id, any_value(s.study_id) AS study_id, count(DISTINCT v.url)::DOUBLE AS value
FROM page_visits v LEFT JOIN user_study s USING (user_id) GROUP BY v.user_id"""

FIRST_PAGE_VISITS_SQL = "SELECT * FROM first_visits"

TOTAL_COVER_CHANGELOG_SQL = f"""
SELECT f.user_id, CASE WHEN {_as_of('f.event_ms', '2', 'f.partition', 'f."offset"')} THEN s.study_id END AS study_id,
       f.event_ms, f.partition, f."offset",
       (row_number() OVER (PARTITION BY f.user_id ORDER BY f.event_ms, f.partition, f."offset"))::DOUBLE AS value
FROM first_visits f LEFT JOIN user_study s USING (user_id)"""

ACCEPTED_BOOKMARK_ACTIONS_SQL = "SELECT * FROM accepted_bm"

RELEVANT_BOOKMARKS_SQL = """
SELECT a.user_id, any_value(s.study_id) AS study_id,
       sum(CASE WHEN a.action = 'Bookmark' THEN 1 ELSE -1 END)::DOUBLE AS value
FROM accepted_bm a LEFT JOIN user_study s USING (user_id) GROUP BY a.user_id"""

RELEVANT_BOOKMARKS_CHANGELOG_SQL = f"""
SELECT a.user_id, CASE WHEN {_as_of('a.event_ms', '4', 'a.partition', 'a."offset"')} THEN s.study_id END AS study_id,
       a.url, a.action, a.event_ms, a.partition, a."offset",
       (sum(CASE WHEN a.action = 'Bookmark' THEN 1 ELSE -1 END) OVER (
          PARTITION BY a.user_id ORDER BY a.event_ms, a.partition, a."offset"
          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::DOUBLE AS value
FROM accepted_bm a LEFT JOIN user_study s USING (user_id)"""

BOOKMARK_PRECISION_SQL = f"""
SELECT c.user_id, s.study_id,
       CASE WHEN c.value = 0 OR b.value = 0 THEN 0.0 ELSE b.value / c.value END AS value
FROM ({TOTAL_COVER_SQL}) c JOIN ({RELEVANT_BOOKMARKS_SQL}) b USING (user_id)
LEFT JOIN user_study s USING (user_id)"""

PRECISION_CHANGELOG_SQL = f"""
SELECT u.user_id, CASE WHEN {_as_of('u.event_ms', 'u.rank', 'u.partition', 'u."offset"')} THEN s.study_id END AS study_id,
       u.source, u.event_ms, u.partition, u."offset",
       CASE WHEN u.c = 0 OR u.b = 0 THEN 0.0 ELSE u.b::DOUBLE / u.c END AS value
FROM (
  SELECT *, sum(dc) OVER w AS c, sum(db) OVER w AS b, sum(nb) OVER w AS bn FROM (
    SELECT user_id, 'visit' AS source, 2 AS rank, event_ms, partition, "offset", 1 AS dc, 0 AS db, 0 AS nb FROM first_visits
    UNION ALL
    SELECT user_id, 'bookmark', 4, event_ms, partition, "offset", 0,
           CASE WHEN action = 'Bookmark' THEN 1 ELSE -1 END, 1 FROM accepted_bm)
  WINDOW w AS (PARTITION BY user_id ORDER BY event_ms, rank, partition, "offset"
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) u
LEFT JOIN user_study s USING (user_id)
WHERE u.c > 0 AND u.bn > 0"""

WRITING_TIME_SQL = """
SELECT g.user_id, any_value(s.study_id) AS study_id, sum(g.gap_ms) / 1000.0 AS value
FROM typing_gaps g LEFT JOIN user_study s USING (user_id) GROUP BY g.user_id"""

WRITING_TIME_CHANGELOG_SQL = f"""
SELECT g.user_id, CASE WHEN {_as_of('g.event_ms', '0', 'g.partition', 'g."offset"')} THEN s.study_id END AS study_id,
       g.event_ms, g.partition, g."offset", g.gap_ms,
       (sum(g.gap_ms) OVER (PARTITION BY g.user_id ORDER BY g.event_ms, g.partition, g."offset"
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) / 1000.0 AS value
FROM typing_gaps g LEFT JOIN user_study s USING (user_id)"""

COMPAT_WRITING_TIME_SQL = """
SELECT user_id, arg_min(gap_ms, (event_ms, partition, "offset")) + (sum(gap_ms) - arg_min(gap_ms, (event_ms, partition, "offset"))) / 1000.0 AS value
FROM typing_gaps GROUP BY user_id"""

PAGE_STAY_SQL = """
SELECT c.user_id, s.study_id, c.url, c.enter_ms, c.exit_ms, (c.exit_ms - c.enter_ms) / 1000.0 AS value
FROM closed_visits c LEFT JOIN user_study s USING (user_id) WHERE c.exit_ms > c.enter_ms"""

TOTAL_PAGE_STAY_SQL = """
SELECT c.user_id, any_value(s.study_id) AS study_id, sum(c.exit_ms - c.enter_ms) / 1000.0 AS value
FROM closed_visits c LEFT JOIN user_study s USING (user_id) WHERE c.exit_ms > c.enter_ms GROUP BY c.user_id"""

TOTAL_PAGE_STAY_CHANGELOG_SQL = f"""
SELECT c.user_id, CASE WHEN {_as_of('c.exit_ms', '2', 'c.exit_partition', 'c.exit_offset')} THEN s.study_id END AS study_id,
       c.url, c.exit_ms,
       (sum(c.exit_ms - c.enter_ms) OVER (PARTITION BY c.user_id ORDER BY c.exit_ms, c.exit_partition, c.exit_offset
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) / 1000.0 AS value
FROM closed_visits c LEFT JOIN user_study s USING (user_id) WHERE c.exit_ms > c.enter_ms"""

LAST_PAGE_STAY_SQL = """
SELECT user_id, arg_max(exit_ms - enter_ms, (exit_ms, exit_partition, exit_offset)) AS stay_ms
FROM closed_visits GROUP BY user_id"""
