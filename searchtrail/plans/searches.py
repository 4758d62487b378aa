"""What participants' searches led to: outcomes of each query, metrics of each search
task, how queries are reworded, and the pages that studies found.

Activity is credited to the last query or task start before it. That mark is carried
forward along the participant's timeline by the balanced scan, so a participant with a
large share of all rows is never sorted whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import BOOKMARK, CHALLENGE_TYPES, KIND_RANK, PAGE_ENTER
from ..operators.ranks import values_at
from ..operators.sequence import Lag, RunningMax, scan
from ..operators.toggles import STREAM_ORDER
from ..sources import sinks
from .inputs import Activity
from .metrics import TIMELINE_ORDER, accepted_bookmark_actions, closed_page_visits, typing_gaps
from .study import user_study, with_study

#: A task start comes before everything else that happens in its millisecond.
START_RANK = -1
_PLACE = ["user_id", "event_ms", "partition", "offset"]


def with_last_mark(rows: DataFrame, marks: DataFrame, mark: str) -> DataFrame:
    """``rows`` with the struct ``mark`` of the participant's last row of ``marks`` before
    them, null before the first. Both sides hold the timeline's order columns, and the
    struct's own order is that of the marks in time."""
    both = rows.withColumn("_row", F.lit(True)).unionByName(marks, allowMissingColumns=True)
    carried = scan(both, ["user_id"], TIMELINE_ORDER, [RunningMax("_last", mark)])
    return carried.where("_row").drop("_row", mark).withColumnRenamed("_last", mark)


def _items(df: DataFrame, kind: str, rank: int, at: str = "event_ms", url: str | None = None,
           amount: Column | None = None, partition: str = "partition", offset: str = "offset") -> DataFrame:
    """Activity to be credited, in one shape: ``url`` and ``amount`` as the kind needs them."""
    return df.select("user_id", F.col(at).alias("event_ms"), F.lit(rank).alias("rank"), F.col(partition).alias("partition"),
                     F.col(offset).alias("offset"), F.lit(kind).alias("kind"),
                     (F.col(url) if url else F.lit(None).cast("string")).alias("url"),
                     (F.lit(0) if amount is None else amount).cast("long").alias("amount"))


def _stays(act: Activity) -> DataFrame:
    """Completed page visits of positive length, placed at their enter."""
    closed = closed_page_visits(act).where("exit_ms > enter_ms")
    return _items(closed, "stay", KIND_RANK["visit"], "enter_ms", "url", F.expr("exit_ms - enter_ms"), "exit_partition", "exit_offset")


def _sum_of(kind: str) -> Column:
    return F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("amount"))), F.lit(0)).alias(kind)


# --- what each query led to -----------------------------------------------------------------

def query_outcomes(act: Activity) -> DataFrame:
    """One row per submitted query: distinct pages entered before the participant's next
    query, seconds to the first of them, seconds spent on pages entered then, and
    relevant bookmarks made. Activity before a participant's first query has no row."""
    queries = act.queries.select(*_PLACE, "query")
    marks = queries.select(*_PLACE, F.lit(KIND_RANK["query"]).alias("rank"), F.struct("event_ms", "partition", "offset").alias("asked"))
    enters = _items(act.page_visits.where(F.col("state") == PAGE_ENTER), "page", KIND_RANK["visit"], url="url")
    added = accepted_bookmark_actions(act).where(F.col("action") == BOOKMARK)
    items = enters.unionByName(_stays(act)).unionByName(_items(added, "bookmark", KIND_RANK["bookmark"], amount=F.lit(1)))
    credited = with_last_mark(items, marks, "asked").where("asked IS NOT NULL")
    # First by url, which counts each page once and spreads a query with many rows.
    by_url = credited.groupBy("user_id", "asked", "kind", "url").agg(F.sum("amount").alias("amount"), F.min("event_ms").alias("first_ms"))
    page = F.col("kind") == "page"
    led_to = by_url.groupBy("user_id", "asked").agg(
        F.count(F.when(page, 1)).alias("pages"), F.min(F.when(page, F.col("first_ms"))).alias("first_ms"),
        _sum_of("stay"), _sum_of("bookmark")).select("user_id", "asked.*", "pages", "first_ms", "stay", "bookmark")
    out = queries.join(led_to, _PLACE, "left")
    none = F.lit(0).cast("long")
    return out.select("user_id", "partition", "offset", "event_ms", "query", F.coalesce("pages", none).alias("pages"),
                      ((F.col("first_ms") - F.col("event_ms")) / 1000.0).alias("first_page_s"),
                      (F.coalesce("stay", none) / 1000.0).alias("stay_s"), F.coalesce("bookmark", none).alias("bookmarks"))


# --- search tasks ---------------------------------------------------------------------------

def _task_starts(act: Activity) -> DataFrame:
    starts = act.app_events.where(F.col("type").isin(*CHALLENGE_TYPES))
    return starts.select(*_PLACE, F.lit(START_RANK).alias("rank"), F.struct("event_ms").alias("task"))


def search_tasks(act: Activity) -> DataFrame:
    """The main metrics of each search task: what a participant did from one challenge
    start to the next. Activity before the first start is a row without start."""
    gaps, marks = typing_gaps(act), accepted_bookmark_actions(act)
    items = (_items(act.queries, "queries", KIND_RANK["query"], amount=F.lit(1))
             .unionByName(_items(act.page_visits, "page", KIND_RANK["visit"], url="url"))
             .unionByName(_items(gaps, "typing", KIND_RANK["keystroke"], amount=F.col("gap_ms")))
             .unionByName(_stays(act))
             .unionByName(_items(marks, "bookmarks", KIND_RANK["bookmark"], amount=F.when(F.col("action") == BOOKMARK, 1).otherwise(-1))))
    placed = with_last_mark(items, _task_starts(act), "task").withColumn("start_ms", F.col("task.event_ms"))
    by_url = placed.groupBy("user_id", "start_ms", "kind", "url").agg(F.sum("amount").alias("amount"))
    tasks = by_url.groupBy("user_id", "start_ms").agg(
        F.count(F.when(F.col("kind") == "page", 1)).alias("total_cover"), *map(_sum_of, ("queries", "typing", "stay", "bookmarks")))
    order = Window.partitionBy("user_id", F.col("start_ms").isNull()).orderBy("start_ms")
    number = F.when(F.col("start_ms").isNotNull(), F.row_number().over(order)).cast("long")
    return with_study(tasks.withColumn("task_no", number), user_study(act)).select(
        "user_id", "study_id", "start_ms", "task_no", "queries", "total_cover", (F.col("typing") / 1000.0).alias("writing_time"),
        (F.col("stay") / 1000.0).alias("total_page_stay"), F.col("bookmarks").alias("relevant_bookmarks"))


TASK_METRICS = ["queries", "total_cover", "writing_time", "total_page_stay", "relevant_bookmarks"]


def task_summary(tasks: DataFrame) -> DataFrame:
    """Participants and mean metrics per study and number of the task."""
    return tasks.groupBy("study_id", "task_no").agg(
        F.count(F.lit(1)).alias("participants"), *[F.avg(c).alias(f"mean_{c}") for c in TASK_METRICS])


def search_task_report(act: Activity, out_dir: str) -> DataFrame:
    """Write the table of tasks and its summary under ``out_dir``; return the tasks. A rerun
    replaces both."""
    tasks = sinks.write_table(search_tasks(act), f"{out_dir}/tasks")
    sinks.write_table(task_summary(tasks), f"{out_dir}/summary")
    return tasks


# --- how queries are reworded -----------------------------------------------------------------

def _terms(text: Column) -> Column:
    """Distinct pieces of a lower-cased text between white space and double quotes."""
    return F.array_distinct(F.array_remove(F.split(F.lower(text), r'(?U)[\s"]+'), ""))


def _quoted_terms(text: Column) -> Column:
    """Terms between the first and second double quote, the third and fourth, and so on."""
    parts = F.split(text, '"')
    inside = F.filter(parts, lambda _, i: (i % 2 == 1) & (i < F.size(parts) - 1))
    return _terms(F.array_join(inside, '"'))


def query_reformulations(act: Activity) -> DataFrame:
    """Each query with the one before it in the same search task: terms added, removed and
    newly put in quotes, in ascending order."""
    queries = act.queries.select(*_PLACE, F.lit(KIND_RANK["query"]).alias("rank"), "query")
    placed = with_last_mark(queries, _task_starts(act), "task").withColumn("said", F.struct("query", "task"))
    pairs = scan(placed, ["user_id"], STREAM_ORDER, [Lag("before", "said")]).where(
        F.col("before").isNotNull() & F.col("before.task").eqNullSafe(F.col("task")))
    now, earlier = F.col("query"), F.col("before.query")

    def beyond(one: Column, other: Column, name: str) -> Column:
        return F.array_sort(F.array_except(one, other)).alias(name)

    return pairs.select("user_id", "partition", "offset", "event_ms", earlier.alias("previous_query"), "query",
                        beyond(_terms(now), _terms(earlier), "added"), beyond(_terms(earlier), _terms(now), "removed"),
                        beyond(_quoted_terms(now), _quoted_terms(earlier), "quoted"))


# --- pages found by studies ---------------------------------------------------------------------

def study_page_report(act: Activity) -> DataFrame:
    """Per study and page: participants who visited it, their completed stays, and those who
    hold it as a relevant bookmark, with or without a visit. No study is a group too."""
    last = F.max_by("action", F.struct("event_ms", "partition", "offset"))
    held = accepted_bookmark_actions(act).groupBy("user_id", "url").agg(last.alias("action")).where(F.col("action") == BOOKMARK)
    visited = act.page_visits.select("user_id", "url").distinct()
    stays = _stays(act)
    per_stay = stays.groupBy("user_id", "url").agg(F.count(F.lit(1)).alias("stays"), F.sum("amount").alias("stay_ms"))
    study = user_study(act).select("user_id", F.col("study_id").isNull().alias("no_study"), F.coalesce("study_id", F.lit("")).alias("study"))
    users = visited.withColumn("visited", F.lit(1)).join(held.select("user_id", "url", F.lit(1).alias("holds")), ["user_id", "url"], "full") \
        .join(per_stay, ["user_id", "url"], "left").join(study, "user_id")
    group = ["no_study", "study", "url"]
    unseen = F.when(F.col("visited").isNull(), 1)
    none = F.lit(0).cast("long")
    pages = users.groupBy(*group).agg(
        F.count("visited").alias("visitors"), F.coalesce(F.sum("stays"), none).alias("stays"),
        (F.coalesce(F.sum("stay_ms"), none) / 1000.0).alias("total_stay_s"),
        F.count("holds").alias("bookmarked_by"), F.count(unseen).alias("bookmarked_unseen"))
    middle = values_at(stays.join(study, "user_id"), group, "amount", {"median_ms": 50})
    return pages.join(middle, group, "left").select(
        F.when(~F.col("no_study"), F.col("study")).alias("study_id"), "url", "visitors", "stays", "total_stay_s",
        (F.col("median_ms") / 1000.0).alias("median_stay_s"), "bookmarked_by", "bookmarked_unseen")


# --- reference SQL (DuckDB), after the shared activity CTEs ---------------------------------------

QUERY_OUTCOMES_SQL = """
, items AS (
  SELECT user_id, event_ms, 2 AS rank, partition, "offset", 'page' AS kind, url, 0 AS amount FROM page_visits WHERE state = 'PageEnter'
  UNION ALL SELECT user_id, enter_ms, 2, 0, 0, 'stay', url, exit_ms - enter_ms FROM closed_visits WHERE exit_ms > enter_ms
  UNION ALL SELECT user_id, event_ms, 4, partition, "offset", 'bookmark', url, 1 FROM accepted_bm WHERE action = 'Bookmark'),
credited AS (
  SELECT i.*, (SELECT max((q.event_ms, q.partition, q."offset")) FROM decoded_query q
               WHERE q.user_id = i.user_id AND (q.event_ms < i.event_ms OR (q.event_ms = i.event_ms AND i.rank = 4))) AS asked
  FROM items i)
SELECT q.user_id, q.partition, q."offset", q.event_ms, q.query,
  count(DISTINCT c.url) FILTER (WHERE c.kind = 'page') AS pages,
  (min(c.event_ms) FILTER (WHERE c.kind = 'page') - q.event_ms) / 1000.0 AS first_page_s,
  coalesce(sum(c.amount) FILTER (WHERE c.kind = 'stay'), 0) / 1000.0 AS stay_s,
  count(*) FILTER (WHERE c.kind = 'bookmark') AS bookmarks
FROM decoded_query q LEFT JOIN credited c ON c.user_id = q.user_id AND c.asked = (q.event_ms, q.partition, q."offset")
GROUP BY q.user_id, q.partition, q."offset", q.event_ms, q.query"""

_STARTS_SQL = "SELECT user_id, event_ms FROM decoded_app_event WHERE type IN ('ChallengeStarted', 'FirstChallengeStarted')"

SEARCH_TASKS_SQL = f"""
, starts AS ({_STARTS_SQL}),
items AS (
  SELECT user_id, event_ms, 'query' AS kind, NULL AS url, 1 AS amount FROM decoded_query
  UNION ALL SELECT user_id, event_ms, 'page', url, 0 FROM page_visits
  UNION ALL SELECT user_id, event_ms, 'typing', NULL, gap_ms FROM typing_gaps
  UNION ALL SELECT user_id, enter_ms, 'stay', NULL, exit_ms - enter_ms FROM closed_visits WHERE exit_ms > enter_ms
  UNION ALL SELECT user_id, event_ms, 'bookmark', NULL, CASE WHEN action = 'Bookmark' THEN 1 ELSE -1 END FROM accepted_bm),
placed AS (SELECT i.*, (SELECT max(s.event_ms) FROM starts s WHERE s.user_id = i.user_id AND s.event_ms <= i.event_ms) AS start_ms FROM items i),
tasks AS (
  SELECT user_id, start_ms, count(*) FILTER (WHERE kind = 'query') AS queries, count(DISTINCT url) AS total_cover,
    coalesce(sum(amount) FILTER (WHERE kind = 'typing'), 0) / 1000.0 AS writing_time,
    coalesce(sum(amount) FILTER (WHERE kind = 'stay'), 0) / 1000.0 AS total_page_stay,
    coalesce(sum(amount) FILTER (WHERE kind = 'bookmark'), 0)::BIGINT AS relevant_bookmarks
  FROM placed GROUP BY user_id, start_ms)
SELECT t.*, s.study_id,
  CASE WHEN start_ms IS NOT NULL THEN rank() OVER (PARTITION BY t.user_id ORDER BY start_ms NULLS LAST) END AS task_no
FROM tasks t LEFT JOIN user_study s USING (user_id)"""

STUDY_PAGE_REPORT_SQL = """
, stays AS (SELECT user_id, url, exit_ms - enter_ms AS ms FROM closed_visits WHERE exit_ms > enter_ms),
held AS (SELECT user_id, url FROM accepted_bm GROUP BY user_id, url HAVING sum(CASE WHEN action = 'Bookmark' THEN 1 ELSE -1 END) = 1),
seen AS (SELECT DISTINCT user_id, url FROM page_visits),
users AS (
  SELECT s.study_id, url, seen.user_id AS seen_by, held.user_id AS held_by
  FROM seen FULL JOIN held USING (user_id, url) JOIN user_study s USING (user_id)),
lengths AS (SELECT s.study_id, url, count(*) AS n, sum(ms) AS total, list(ms ORDER BY ms) AS sorted FROM stays JOIN user_study s USING (user_id) GROUP BY ALL)
SELECT u.study_id, u.url, count(seen_by) AS visitors, coalesce(any_value(l.n), 0) AS stays, coalesce(any_value(l.total), 0) / 1000.0 AS total_stay_s,
  any_value(l.sorted[(l.n + 1) // 2]) / 1000.0 AS median_stay_s, count(held_by) AS bookmarked_by,
  count(held_by) FILTER (WHERE seen_by IS NULL) AS bookmarked_unseen
FROM users u LEFT JOIN lengths l ON l.url = u.url AND l.study_id IS NOT DISTINCT FROM u.study_id GROUP BY u.study_id, u.url"""
