"""Idle expiry: dedup entries that expire, counts that restart after idle time,
and the expiry audit of the published metric feed.

The live service expired a dedup entry a fixed age after its insertion (repeats
never refreshed it) and cleared a participant's metric state once it had not
changed for over an hour. Here expiry is exact in event time, with the age as a
parameter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import BOOKMARK, UNBOOKMARK, guarded_ratio
from ..operators.sequence import DEFAULT_BUCKET_MS, Lag, Runs, RunningSum, scan
from ..operators.toggles import PAIR_BUCKET_MS, STREAM_ORDER
from ..sources.metric_feed import read_metric_feed
from .inputs import Activity
from .metrics import TIMELINE_ORDER, closed_page_visits, relevant_user_bookmarks, typing_gaps

MAX_AGE_MS = 3_600_000
AS_OF_MS = 1774828800000
EXPIRING_TYPES = ["totalcover", "bmrelevant", "precision", "writingtime", "pagestay"]

def _idle_runs(df: DataFrame, keys: list[str], order: list[str], max_age_ms: int, bucket_ms: int) -> DataFrame:
    """Number the runs of each key: a run starts at the key's first row and at every
    row more than ``max_age_ms`` after the previous row."""
    return scan(df, keys, order, [Runs("run", max_age_ms)], bucket_ms)


def dedup_with_ttl(rows: DataFrame, max_age_ms: int = MAX_AGE_MS, bucket_ms: int = PAIR_BUCKET_MS,
                   by: tuple[str, ...] = ("user_id", "url")) -> DataFrame:
    """Rows accepted as new per key ``by`` when the earlier acceptance is older
    than ``max_age_ms``; repeats inside the age never refresh it.

    Acceptance is a recurrence (each accepted row sets the next cut-off), which no
    window function expresses. The sequence is first cut into idle runs, whose
    first rows are always accepted and which are independent of each other. A run
    no longer than the age accepts only its first row, found by an aggregate; only
    the rows of longer runs are walked in order, by a JVM-side ``aggregate`` over
    the run's sorted times that keeps at most one accepted row per age interval.
    """
    base = rows.select(*by, "event_ms", "partition", "offset")
    keys = [*by, "run"]
    runs = _idle_runs(base, list(by), STREAM_ORDER, max_age_ms, bucket_ms)
    spans = runs.groupBy(*keys).agg(
        F.min(F.struct("event_ms", "partition", "offset")).alias("_first"),
        (F.max("event_ms") - F.min("event_ms")).alias("_span"))
    short = spans.where(F.col("_span") <= max_age_ms).select(
        *by, "_first.event_ms", "_first.partition", "_first.offset")
    long_runs = runs.join(spans.where(F.col("_span") > max_age_ms).select(*keys), keys, "left_semi")

    seq = F.sort_array(F.collect_list(F.struct("event_ms", "partition", "offset")))
    start = F.struct(F.lit(None).cast("long").alias("last"),
                     F.array().cast("array<struct<event_ms:bigint,partition:int,offset:bigint>>").alias("kept"))

    def step(acc, x):
        take = acc["last"].isNull() | (x["event_ms"] - acc["last"] > max_age_ms)
        return F.when(take, F.struct(x["event_ms"].alias("last"),
                                     F.array_append(acc["kept"], x).alias("kept"))).otherwise(acc)

    walked = (long_runs.groupBy(*keys).agg(F.aggregate(seq, start, step)["kept"].alias("_kept"))
              .select(*by, F.explode("_kept").alias("_a"))
              .select(*by, "_a.event_ms", "_a.partition", "_a.offset"))
    return short.unionByName(walked)


def first_page_visits_ttl(act: Activity, max_age_ms: int = MAX_AGE_MS) -> DataFrame:
    """Page visits accepted as new again once the earlier acceptance has expired."""
    return dedup_with_ttl(act.page_visits, max_age_ms)


def total_cover_expiring(act: Activity, max_age_ms: int = MAX_AGE_MS,
                         bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Page cover that restarts after an idle hour: the accepted visits of each
    participant's last run, the number of runs and the last accepted time."""
    acc = first_page_visits_ttl(act, max_age_ms)
    runs = _idle_runs(acc, ["user_id"], STREAM_ORDER, max_age_ms, bucket_ms)
    per_run = runs.groupBy("user_id", "run").agg(F.count(F.lit(1)).alias("n"),
                                                 F.max("event_ms").alias("last"))
    return per_run.groupBy("user_id").agg(
        F.max_by("n", "run").cast("double").alias("value"),
        F.max("run").cast("long").alias("runs"),
        F.max("last").alias("last_ms"))


def expire_idle_metrics_of(feed: DataFrame, max_age_ms: int = MAX_AGE_MS, as_of_ms: int = AS_OF_MS,
                           bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Per (participant, metric type) of a typed feed: updates, last update, idle
    gaps longer than the age (resets) and whether the entry has expired by as_of."""
    rows = feed.where(F.col("type").isin(*EXPIRING_TYPES)).where(F.col("user_id").isNotNull())
    lagged = scan(rows, ["user_id", "type"], ["record_ms", "partition", "offset"],
                  [Lag("_prev", "record_ms")], bucket_ms)
    agg = lagged.groupBy("user_id", "type").agg(
        F.count(F.lit(1)).alias("updates"), F.max("record_ms").alias("last_ms"),
        F.count(F.when(F.col("record_ms") - F.col("_prev") > max_age_ms, 1)).alias("resets"))
    return agg.withColumn("expired", F.lit(as_of_ms) - F.col("last_ms") > max_age_ms)


def expire_idle_metrics(raw_feed: DataFrame, max_age_ms: int = MAX_AGE_MS,
                        as_of_ms: int = AS_OF_MS) -> DataFrame:
    return expire_idle_metrics_of(read_metric_feed(raw_feed), max_age_ms, as_of_ms)


def expiring_bookmark_actions(act: Activity, max_age_ms: int = MAX_AGE_MS, bucket_ms: int = PAIR_BUCKET_MS) -> DataFrame:
    """Bookmark actions that count when an added bookmark is forgotten after ``max_age_ms``.

    A page can then be added anew, and its removal counts only while the bookmark is
    remembered. Removals cut the actions on a page into stretches. Within one, adds are
    accepted like expiring page visits, and the removal that ends it looks at the last.
    Returns user_id, the time columns and ``delta``, 1 or -1.
    """
    actions = relevant_user_bookmarks(act).where(F.col("action").isin(BOOKMARK, UNBOOKMARK))
    removal = F.col("action") == UNBOOKMARK
    # A removal still belongs to the stretch that it ends.
    cut = scan(actions, ["user_id", "url"], STREAM_ORDER, [RunningSum("_removals", removal.cast("int"))], bucket_ms) \
        .withColumn("stretch", F.col("_removals") - removal.cast("int"))
    stretch = ("user_id", "url", "stretch")
    added = dedup_with_ttl(cut.where(~removal), max_age_ms, bucket_ms, stretch)
    last = added.groupBy(*stretch).agg(F.max("event_ms").alias("_added_ms"))
    removed = cut.where(removal).join(last, list(stretch)).where(F.col("event_ms") - F.col("_added_ms") <= max_age_ms)
    return added.withColumn("delta", F.lit(1)).select("user_id", *STREAM_ORDER, "delta").unionByName(
        removed.select("user_id", *STREAM_ORDER, F.lit(-1).alias("delta")))


def _expiring_precision(updates: DataFrame, per_run: DataFrame, max_age_ms: int, bucket_ms: int) -> DataFrame:
    """Precision at every update of cover or bookmarks while both totals are remembered.

    A total's expiry is an event of its own, which takes back what the run had reached, so
    running sums over all events are what is remembered at any time.
    """
    both = F.col("type").isin("totalcover", "bmrelevant")
    cover = F.col("type") == "totalcover"
    mark = F.when(cover, 0).otherwise(1)

    def event(df: DataFrame, at, rank: int, partition, offset, change, alive) -> DataFrame:
        return df.select(
            "user_id", at.alias("event_ms"), F.lit(rank).alias("rank"), partition.alias("partition"), offset.cast("long").alias("offset"),
            F.when(cover, change).otherwise(0).alias("_dc"), F.when(cover, 0).otherwise(change).alias("_db"),
            F.when(cover, alive).otherwise(0).alias("_ac"), F.when(cover, 0).otherwise(alive).alias("_ab"))

    runs, none = per_run.where(both), F.lit(0)
    begun = event(runs, F.col("first"), 1, mark, F.col("run"), none, F.lit(1))
    gone = event(runs, F.col("last") + max_age_ms + 1, 0, mark, F.col("run"), -F.col("total"), F.lit(-1))
    # Updates of both kinds may share partition and offset, so the kind is part of their rank.
    changes = event(updates.where(both & cover), F.col("event_ms"), 2, F.col("partition"), F.col("offset"), F.col("delta"), none) \
        .unionByName(event(updates.where(both & ~cover), F.col("event_ms"), 4, F.col("partition"), F.col("offset"), F.col("delta"), none))
    state = scan(begun.unionByName(gone).unionByName(changes), ["user_id"], TIMELINE_ORDER,
                 [RunningSum(out, change) for out, change in (("_c", "_dc"), ("_b", "_db"), ("_lc", "_ac"), ("_lb", "_ab"))], bucket_ms)
    return state.where((F.col("rank") >= 2) & (F.col("_lc") > 0) & (F.col("_lb") > 0)).select(
        "user_id", "event_ms", "rank", "partition", "offset", guarded_ratio("_b", "_c").alias("value"))


def metrics_with_idle_expiry(act: Activity, max_age_ms: int = MAX_AGE_MS, as_of_ms: int = AS_OF_MS,
                             bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Totals recomputed with idle expiry, one row per (participant, metric).

    Each metric keeps its own clock: its state is cleared when it has not changed
    for more than ``max_age_ms``, so the total restarts with the next update. Pages and
    bookmarks seen before are forgotten separately, that long after they were taken in:
    a page counts again, and removing a forgotten bookmark does nothing. Writing
    time also forgets the last keystroke and boundaries, so a gap longer than the
    age is not counted. Precision relates the totals remembered at its last update.
    ``value`` is the value of the current run, ``runs`` the number of restarts plus one
    and ``expired`` whether the state is gone by as_of.
    """
    cover = first_page_visits_ttl(act, max_age_ms).select(
        "user_id", *STREAM_ORDER, F.lit(1).alias("delta"), F.lit("totalcover").alias("type"))
    bm = expiring_bookmark_actions(act, max_age_ms).withColumn("type", F.lit("bmrelevant"))
    wt = typing_gaps(act).where(F.col("gap_ms") <= max_age_ms).select(
        "user_id", *STREAM_ORDER, F.col("gap_ms").alias("delta"), F.lit("writingtime").alias("type"))
    stay = closed_page_visits(act).where(F.col("exit_ms") > F.col("enter_ms")).select(
        "user_id", F.col("exit_ms").alias("event_ms"), F.col("exit_partition").alias("partition"),
        F.col("exit_offset").alias("offset"), (F.col("exit_ms") - F.col("enter_ms")).alias("delta"),
        F.lit("totalpagestay").alias("type"))
    updates = act.shared(f"expiring-updates-{max_age_ms}", lambda: cover.unionByName(bm).unionByName(wt).unionByName(stay))
    runs = _idle_runs(updates, ["user_id", "type"], STREAM_ORDER, max_age_ms, bucket_ms)
    per_run = runs.groupBy("user_id", "type", "run").agg(
        F.sum("delta").alias("total"), F.min("event_ms").alias("first"), F.max("event_ms").alias("last"))
    scale = F.when(F.col("type").isin("writingtime", "totalpagestay"), F.lit(1000.0)).otherwise(F.lit(1.0))
    totals = per_run.groupBy("user_id", "type").agg(
        (F.max_by("total", "run") / F.first(scale)).alias("value"), F.max("run").alias("runs"), F.max("last").alias("last_ms"))
    ratios = _idle_runs(_expiring_precision(updates, per_run, max_age_ms, bucket_ms), ["user_id"], TIMELINE_ORDER,
                        max_age_ms, bucket_ms)
    precision = ratios.groupBy("user_id").agg(
        F.max_by("value", F.struct(*TIMELINE_ORDER)).alias("value"), F.max("run").alias("runs"), F.max("event_ms").alias("last_ms"))
    return totals.unionByName(precision.withColumn("type", F.lit("precision"))).select(
        "user_id", "type", "value", F.col("runs").cast("long").alias("runs"), "last_ms",
        (F.lit(as_of_ms) - F.col("last_ms") > max_age_ms).alias("expired"))


# --- reference SQL (DuckDB) ---------------------------------------------------------------

FIRST_PAGE_VISITS_TTL_SQL = f"""
SELECT user_id, url, event_ms, partition, "offset" FROM (
  WITH RECURSIVE seq AS (
    SELECT user_id, url, event_ms, partition, "offset",
           row_number() OVER (PARTITION BY user_id, url ORDER BY event_ms, partition, "offset") AS i
    FROM page_visits),
  walk AS (
    SELECT user_id, url, i, event_ms AS acc_ms, true AS accepted FROM seq WHERE i = 1
    UNION ALL
    SELECT s.user_id, s.url, s.i,
           CASE WHEN s.event_ms - w.acc_ms > {MAX_AGE_MS} THEN s.event_ms ELSE w.acc_ms END,
           s.event_ms - w.acc_ms > {MAX_AGE_MS}
    FROM walk w JOIN seq s ON s.user_id = w.user_id AND s.url = w.url AND s.i = w.i + 1)
  SELECT s.* FROM walk w JOIN seq s USING (user_id, url, i) WHERE w.accepted)"""

TOTAL_COVER_EXPIRING_SQL = f"""
SELECT user_id, (count(*) FILTER (WHERE run = runs))::DOUBLE AS value, max(runs) AS runs, max(event_ms) AS last_ms FROM (
  SELECT *, max(run) OVER (PARTITION BY user_id) AS runs FROM (
    SELECT *, sum(st) OVER (PARTITION BY user_id ORDER BY event_ms, partition, "offset"
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM (
      SELECT *, CASE WHEN lag(event_ms) OVER (PARTITION BY user_id ORDER BY event_ms, partition, "offset") IS NULL
                       OR event_ms - lag(event_ms) OVER (PARTITION BY user_id ORDER BY event_ms, partition, "offset") > {MAX_AGE_MS}
                     THEN 1 ELSE 0 END AS st
      FROM ({FIRST_PAGE_VISITS_TTL_SQL}))))
GROUP BY user_id"""

EXPIRE_IDLE_METRICS_SQL = """
SELECT user_id, type, count(*) AS updates, max(record_ms) AS last_ms,
  count(*) FILTER (WHERE record_ms - prev > {age}) AS resets, {as_of} - max(record_ms) > {age} AS expired
FROM (SELECT *, lag(record_ms) OVER (PARTITION BY user_id, type ORDER BY record_ms, partition, "offset") AS prev
      FROM ({feed}) WHERE type IN ('totalcover', 'bmrelevant', 'precision', 'writingtime', 'pagestay'))
GROUP BY user_id, type"""
