"""The published metric feed: every update of the nine metrics as one long table,
its keyed JSON messages, the current-value table and the whole batch job."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import KIND_RANK
from ..operators.sequence import RunningSum, scan
from ..operators.toggles import STREAM_ORDER
from ..sources import sinks, topics
from .inputs import Activity
from .metrics import (challenge_started, if_quotes, page_stay, precision_changelog,
                      relevant_bookmarks_changelog, total_cover_changelog,
                      total_page_stay_changelog, typing_gaps, writing_time_changelog)
from .search_timer import episodes_with_next, first_query_ticks, first_query_time
from .study import SETTER, user_study, user_study_with_setter, with_study

FEED_COLUMNS = ["user_id", "type", "value", "study_id", "event_ms"]
#: A rank after those of all records, for what happens at the end of a millisecond.
AFTER_RECORDS = 9
CURRENT_SCHEMA = "user_id string, type string, value double, study_id string"


def _rows(df: DataFrame, type_name: str, event_ms: str, rank=0, text=None, seq=True) -> DataFrame:
    """Project one metric's rows to the feed, with a uniform ordering struct."""
    zero = F.lit(0).cast("long")
    order = F.struct(F.col(event_ms).cast("long").alias("t"),
                     (F.col(rank) if isinstance(rank, str) else F.lit(rank)).cast("long").alias("r"),
                     (F.col(text) if text else F.lit("")).alias("s"),
                     (F.col("partition").cast("long") if seq else zero).alias("p"),
                     (F.col("offset") if seq else zero).alias("o"))
    return df.select("user_id", F.lit(type_name).alias("type"), "value", "study_id",
                     F.col(event_ms).alias("event_ms"), order.alias("_order"))


def updates_by_metric(act: Activity) -> dict[str, DataFrame]:
    """The updates of each metric with ``_order``, the within-metric position that decides which
    update of a (participant, metric) is the latest."""
    act.decode_all()
    prec = precision_changelog(act).withColumn(
        "_r", F.when(F.col("source") == "visit", 2).otherwise(4))
    return {
        "challengestarted": _rows(challenge_started(act), "challengestarted", "event_ms"),
        "totalcover": _rows(total_cover_changelog(act), "totalcover", "event_ms"),
        "bmrelevant": _rows(relevant_bookmarks_changelog(act), "bmrelevant", "event_ms"),
        "precision": _rows(prec, "precision", "event_ms", rank="_r"),
        "writingtime": _rows(writing_time_changelog(act), "writingtime", "event_ms"),
        "pagestay": _rows(page_stay(act), "pagestay", "exit_ms", text="url", seq=False),
        "totalpagestay": _rows(total_page_stay_changelog(act), "totalpagestay", "exit_ms", text="url", seq=False),
        "ifquotes": _rows(if_quotes(act), "ifquotes", "event_ms"),
        "firstquerytime": _rows(first_query_time(act), "firstquerytime", "tick_ms", seq=False),
    }


def metric_updates_with_order(act: Activity) -> DataFrame:
    """All updates in one table (see ``updates_by_metric``)."""
    return reduce(DataFrame.unionByName, updates_by_metric(act).values())


def all_metric_updates(act: Activity) -> DataFrame:
    """Every update of all nine metrics, as published (one row per update)."""
    return metric_updates_with_order(act).select(*FEED_COLUMNS)


def current_values(updates_with_order: DataFrame) -> DataFrame:
    """The latest update per (participant, metric): a partial-aggregating max, so a
    participant with very many updates never meets one task whole.

    Most updates are ticks of search timers. A timer's last tick is found first, by an
    aggregate of numbers alone, which needs no sort.
    """
    ticking = F.col("type") == "firstquerytime"
    started = (F.col("event_ms") - F.round(F.col("value") * 1000).cast("long")).alias("_started")
    timers = updates_with_order.where(ticking).groupBy("user_id", "type", started).agg(
        F.max("event_ms").alias("event_ms"), F.max("value").alias("value"))
    ticks = _rows(timers.withColumn("study_id", F.lit(None).cast("string")), "firstquerytime", "event_ms", seq=False)
    columns = ["user_id", "type", "value", "_order"]
    rows = updates_with_order.where(~ticking).select(*columns).unionByName(ticks.select(*columns))
    latest = F.max(F.struct(F.col("_order").alias("o"), "value")).alias("_l")
    return rows.groupBy("user_id", "type").agg(latest).select(
        "user_id", "type", F.col("_l.value").alias("value"))


def metric_snapshot(act: Activity) -> DataFrame:
    """Current value of every (participant, metric) with the captured study."""
    return current_with_study(metric_updates_with_order(act), act)


def current_with_study(updates_with_order: DataFrame, act: Activity) -> DataFrame:
    """``current_values`` with the participant's captured study."""
    return with_study(current_values(updates_with_order), user_study(act)).select("user_id", "type", "value", "study_id")


def publish_metrics(act: Activity) -> DataFrame:
    """Every update encoded as a keyed JSON message for its metric's topic."""
    return sinks.metric_messages(all_metric_updates(act))


def messages_by_metric(act: Activity) -> dict[str, DataFrame]:
    """The messages of ``publish_metrics`` by metric."""
    return {kind: sinks.metric_messages(rows) for kind, rows in updates_by_metric(act).items()}


def search_metrics_job(act: Activity, out_dir: str) -> DataFrame:
    """The whole batch job. Writes, under ``out_dir``, the five decoded tables, the
    quarantine, every update (one folder per metric type, as keyed JSON messages)
    and the current-value table; a rerun replaces each (see ``sinks.write_table``).
    Returns the current-value table as written.

    Each stage reads what the previous one wrote: metrics read the decoded tables,
    and both the messages and the current values read the written updates, so no
    metric is computed twice and a lost executor costs at most one stage.
    """
    decoded = Activity.from_decoded({
        kind: sinks.write_table(topics.decode_topic(act.raw[kind], spec), f"{out_dir}/decoded/{topics.TABLE_OF_KIND[kind]}")
        for kind, spec in topics.SPECS.items()}, materialize=True)
    sinks.write_table(topics.quarantine_bad_records(act.raw), f"{out_dir}/quarantine")
    by_metric = updates_by_metric(decoded)
    updates = sinks.write_parts(by_metric, f"{out_dir}/updates", "type")
    sinks.write_parts({kind: sinks.metric_messages(updates.where(F.col("type") == kind)) for kind in by_metric},
                      f"{out_dir}/published", "topic")
    return sinks.write_table(current_with_study(updates, decoded), f"{out_dir}/current")


def compat_updates(act: Activity) -> DataFrame:
    """The updates as the legacy service published them.

    Three slips are reproduced: single page stays went out under ``totalpagestay``
    and running totals under ``pagestay``; writing time kept its first gap in
    milliseconds; metadata captured from a bookmark, query or keystroke held the
    participant id as its study.
    """
    setter = compat_study_with_setter(act)
    # Every update of a record follows the one that set the study, so it carries that study.
    parts = updates_by_metric(act.with_study(setter))
    names = {kind: kind for kind in parts if kind not in ("writingtime", "firstquerytime")}
    names |= {"pagestay": "totalpagestay", "totalpagestay": "pagestay"}
    ups = [parts[kind].withColumn("type", F.lit(name)).select(*FEED_COLUMNS) for kind, name in names.items()]
    # The search timer ticks by itself and looks the study up each time.
    timers = episodes_with_next(act).join(setter, "user_id", "left")
    now = F.struct(F.col("tick_ms").alias("event_ms"), F.lit(AFTER_RECORDS).alias("rank"), F.lit(0).alias("partition"),
                   F.lit(0).cast("long").alias("offset"))
    ticks = first_query_ticks(timers).withColumn("study_id", F.when(F.col(SETTER) <= now, F.col("study_id")))
    gaps = typing_gaps(act)
    first = gaps.groupBy("user_id").agg(F.min(F.struct(*STREAM_ORDER, "gap_ms"))["gap_ms"].alias("_first"))
    run = scan(gaps, ["user_id"], STREAM_ORDER, [RunningSum("_s", "gap_ms")])
    typed = run.join(first.join(setter, "user_id", "left"), "user_id").withColumn(
        "value", F.col("_first") + (F.col("_s") - F.col("_first")) / 1000.0)
    ups += [rows.withColumns({"type": F.lit(kind), "event_ms": F.col(at)}).select(*FEED_COLUMNS)
            for rows, kind, at in ((ticks, "firstquerytime", "tick_ms"), (typed, "writingtime", "event_ms"))]
    return reduce(DataFrame.unionByName, ups)


def compat_study_with_setter(act: Activity) -> DataFrame:
    """First-wins study capture where bookmarks, queries and keystrokes contribute
    the participant id instead of their study."""
    own = F.col(SETTER)["rank"].isin(*[KIND_RANK[kind] for kind in ("bookmark", "query", "keystroke")])
    return user_study_with_setter(act).withColumn("study_id", F.when(own, F.col("user_id")).otherwise(F.col("study_id")))


def compat_published_metrics(act: Activity) -> DataFrame:
    """Messages exactly as the legacy service published them."""
    return sinks.metric_messages(compat_updates(act))
