"""Runnable jobs: each takes a SparkSession and the folder holding the topic
tables (``<name>.parquet``) and returns the job's result DataFrame.

These are the entry points a scheduler or notebook calls; the functions they
wrap take DataFrames and can be composed freely.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import file_states, output_dir
from ..sources import change_events, metric_feed, topics
from ..sources.sinks import read_table, write_parts, write_table
from . import audits, expiry, feed, metrics, reports, search_styles, search_timer, searches, state_queries, study, topic_quality
from .inputs import Activity, table_path


#: The activity that the last job worked on, by session and state of its files.
_latest: dict[tuple, Activity] = {}


def _act(spark: SparkSession, folder: str) -> Activity:
    """The activity in ``folder``. Jobs that follow each other in one session share what
    they decode and derive, as long as no file of the topics changes."""
    files = tuple(file_states(spark, table_path(folder, table)) for table in topics.TABLE_OF_KIND.values())
    key = (spark.sparkContext.applicationId, files)
    if key not in _latest:
        _latest.clear()
        _latest[key] = Activity.from_folder(spark, folder, materialize=True)
    return _latest[key]


def _raw(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, table))


# --- ingest: tables that a rerun replaces, in the output folder of the input ---------------

def _ingested(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    """Write one topic's valid records and its quarantine; return the valid ones."""
    table, spec, out = topics.TABLE_OF_KIND[kind], topics.SPECS[kind], output_dir(spark, folder)
    raw = _raw(spark, folder, table)
    write_table(topics.quarantine_topic(raw, spec), f"{out}/rejected/{table}")
    return write_table(topics.decode_topic(raw, spec), f"{out}/decoded/{table}")


def ingest_visited_links(spark, folder):
    return _ingested(spark, folder, "visit")


def ingest_keystrokes(spark, folder):
    return _ingested(spark, folder, "keystroke")


def ingest_search_queries(spark, folder):
    return _ingested(spark, folder, "query")


def ingest_app_events(spark, folder):
    return _ingested(spark, folder, "app_event")


def ingest_bookmarks(spark, folder):
    return _ingested(spark, folder, "bookmark")


def quarantine_bad_records(spark, folder):
    return write_table(topics.quarantine_bad_records(_act(spark, folder).raw), f"{output_dir(spark, folder)}/quarantine")


def decode_change_events(spark, folder):
    out, parsed = output_dir(spark, folder), change_events.parse_change_events(_raw(spark, folder, "visit_changes"))
    write_table(change_events.quarantine_change_events_parsed(parsed), f"{out}/rejected/visit_changes")
    return write_table(change_events.decode_change_events_parsed(parsed), f"{out}/decoded/visit_changes")


def visit_collection_snapshot(spark, folder):
    """Merge the change events into the collection kept from earlier runs and set bad
    records aside; events seen before change nothing."""
    out = output_dir(spark, folder)
    events = change_events.ordered_events(change_events.parse_change_events(_raw(spark, folder, "visit_changes")))
    write_table(change_events.quarantine_change_events_parsed(events), f"{out}/rejected/visit_collection")
    state, earlier = change_events.collection_state(events), read_table(spark, f"{out}/visit_collection")
    if earlier is not None:
        state = change_events.merge_collection_states(earlier, state)
    return change_events.visit_collection(write_table(state, f"{out}/visit_collection"))


def read_metric_feed(spark, folder):
    return metric_feed.read_metric_feed(_raw(spark, folder, "metric_feed"))


def upsert_metric_snapshot(spark, folder):
    """Merge the feed into the snapshot kept from earlier runs; records seen before change nothing."""
    path = f"{output_dir(spark, folder)}/snapshot_state"
    state = metric_feed.snapshot_state(_raw(spark, folder, "metric_feed"))
    earlier = read_table(spark, path)
    if earlier is not None:
        state = metric_feed.merge_snapshot_state(earlier, state)
    return metric_feed.snapshot_from_state(write_table(state, path))


def metric_feed_stats(spark, folder):
    return metric_feed.metric_feed_stats(_raw(spark, folder, "metric_feed"))


def expire_idle_metrics(spark, folder):
    return expiry.expire_idle_metrics(_raw(spark, folder, "metric_feed"))


# --- metrics --------------------------------------------------------------------------

def user_study(spark, folder):
    return study.user_study(_act(spark, folder))


def study_conflicts(spark, folder):
    return study.study_conflicts(_act(spark, folder))


def challenge_started(spark, folder):
    return metrics.challenge_started(_act(spark, folder))


def if_quotes(spark, folder):
    return metrics.if_quotes(_act(spark, folder))


def total_cover(spark, folder):
    return metrics.total_cover(_act(spark, folder))


def total_cover_changelog(spark, folder):
    return metrics.total_cover_changelog(_act(spark, folder))


def first_page_visits(spark, folder):
    return metrics.first_page_visits(_act(spark, folder))


def relevant_bookmarks(spark, folder):
    return metrics.relevant_bookmarks(_act(spark, folder))


def relevant_bookmarks_changelog(spark, folder):
    return metrics.relevant_bookmarks_changelog(_act(spark, folder))


def accepted_bookmark_actions(spark, folder):
    return metrics.accepted_bookmark_actions(_act(spark, folder))


def bookmark_precision(spark, folder):
    return metrics.bookmark_precision(_act(spark, folder))


def precision_changelog(spark, folder):
    return metrics.precision_changelog(_act(spark, folder))


def writing_time(spark, folder):
    return metrics.writing_time(_act(spark, folder))


def writing_time_changelog(spark, folder):
    return metrics.writing_time_changelog(_act(spark, folder))


def compat_writing_time(spark, folder):
    return metrics.compat_writing_time(_act(spark, folder))


def page_stay(spark, folder):
    return metrics.page_stay(_act(spark, folder))


def total_page_stay(spark, folder):
    return metrics.total_page_stay(_act(spark, folder))


def total_page_stay_changelog(spark, folder):
    return metrics.total_page_stay_changelog(_act(spark, folder))


def last_page_stay(spark, folder):
    return metrics.last_page_stay(_act(spark, folder))


def first_query_time(spark, folder):
    return search_timer.first_query_time(_act(spark, folder))


def search_episodes(spark, folder):
    return search_timer.search_episodes(_act(spark, folder))


def search_episode_outcomes(spark, folder):
    return search_timer.search_episode_outcomes(_act(spark, folder))


# --- audits ---------------------------------------------------------------------------

def keystroke_last_boundary(spark, folder):
    return audits.keystroke_last_boundary(_act(spark, folder))


def reference_times(spark, folder):
    return audits.reference_times(_act(spark, folder))


def last_keystroke_time(spark, folder):
    return audits.last_keystroke_time(_act(spark, folder))


def distinct_links(spark, folder):
    return audits.distinct_links(_act(spark, folder))


def windowed_cover(spark, folder):
    return audits.windowed_cover(_act(spark, folder))


def user_event_timeline(spark, folder):
    return audits.user_event_timeline(_act(spark, folder))


# --- expiry ---------------------------------------------------------------------------

def first_page_visits_ttl(spark, folder):
    return expiry.first_page_visits_ttl(_act(spark, folder))


def total_cover_expiring(spark, folder):
    return expiry.total_cover_expiring(_act(spark, folder))


def metrics_with_idle_expiry(spark, folder):
    return expiry.metrics_with_idle_expiry(_act(spark, folder))


# --- feed, job and reports --------------------------------------------------------------

def all_metric_updates(spark, folder):
    return feed.all_metric_updates(_act(spark, folder))


def publish_metrics(spark, folder):
    """Write every update as a message, one folder per metric type; return the messages."""
    return write_parts(feed.messages_by_metric(_act(spark, folder)), f"{output_dir(spark, folder)}/messages", "topic")


def compat_published_metrics(spark, folder):
    return feed.compat_published_metrics(_act(spark, folder))


def search_metrics_job(spark, folder):
    return feed.search_metrics_job(_act(spark, folder), f"{output_dir(spark, folder)}/search_metrics")


def user_metric_wide(spark, folder):
    return reports.user_metric_wide(_act(spark, folder))


def study_summary(spark, folder):
    return reports.study_summary(_act(spark, folder))


def search_style_groups(spark, folder):
    return search_styles.search_style_groups(reports.user_metric_wide(_act(spark, folder)), f"{output_dir(spark, folder)}/search_styles")


def approx_total_cover(spark, folder):
    return reports.approx_total_cover(_act(spark, folder))


def study_metric_quantiles(spark, folder):
    return reports.study_metric_quantiles(_act(spark, folder))


# --- searches and their outcomes -------------------------------------------------------------

def query_outcomes(spark, folder):
    return searches.query_outcomes(_act(spark, folder))


def search_task_report(spark, folder):
    return searches.search_task_report(_act(spark, folder), f"{output_dir(spark, folder)}/search_tasks")


def query_reformulations(spark, folder):
    return searches.query_reformulations(_act(spark, folder))


def study_page_report(spark, folder):
    return searches.study_page_report(_act(spark, folder))


def topic_quality_report(spark, folder):
    return topic_quality.topic_quality_report(_act(spark, folder).raw)


# --- state lookups -----------------------------------------------------------------------

def lookup_metric(spark, folder):
    return state_queries.lookup_metric(_act(spark, folder), _raw(spark, folder, "state_requests"))


def scan_state(spark, folder):
    return state_queries.scan_state(_act(spark, folder), _raw(spark, folder, "state_requests"))


def fetch_windows(spark, folder):
    return state_queries.fetch_windows(_act(spark, folder), _raw(spark, folder, "state_requests"))


def fetch_all_windows(spark, folder):
    return state_queries.fetch_all_windows(_act(spark, folder), _raw(spark, folder, "state_requests"))
