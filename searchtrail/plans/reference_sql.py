"""Complete DuckDB statements of the reference SQL kept beside each query.

Each statement runs over the raw tables registered as views under their own
names (``visitedlinks``, ``bookmarks``, ``keystrokes``, ``search_queries``,
``app_events``, ``metric_feed``, ``visit_changes``, ``state_requests``). They state
independently what the Spark jobs compute and are used by the tests.
"""

from __future__ import annotations

from ..sources import change_events, metric_feed, topics
from . import audits, expiry, metrics as m, reports, search_timer, searches, state_queries, topic_quality
from .inputs import activity_ctes_sql


def _stores_ctes() -> str:
    return state_queries.stores_cte_sql(
        m.TOTAL_COVER_SQL, m.RELEVANT_BOOKMARKS_SQL, m.BOOKMARK_PRECISION_SQL, m.WRITING_TIME_SQL,
        m.TOTAL_PAGE_STAY_SQL, m.LAST_PAGE_STAY_SQL, audits.LAST_KEYSTROKE_TIME_SQL,
        audits.WINDOWED_COVER_SQL)


def _wide_ctes() -> str:
    return reports.wide_cte_sql(
        m.TOTAL_COVER_SQL, m.RELEVANT_BOOKMARKS_SQL, m.BOOKMARK_PRECISION_SQL, m.WRITING_TIME_SQL,
        m.TOTAL_PAGE_STAY_SQL, m.IF_QUOTES_SQL, m.PAGE_STAY_SQL, m.CHALLENGE_STARTED_SQL)


def statements() -> dict[str, str]:
    act = activity_ctes_sql()
    out = {
        "ingest_visited_links": topics.decoded_topic_sql("visit"),
        "ingest_keystrokes": topics.decoded_topic_sql("keystroke"),
        "ingest_search_queries": topics.decoded_topic_sql("query"),
        "ingest_app_events": topics.decoded_topic_sql("app_event"),
        "ingest_bookmarks": topics.decoded_topic_sql("bookmark"),
        "quarantine_bad_records": topics.QUARANTINE_BAD_RECORDS_SQL_BODY,
        "decode_change_events": change_events.DECODE_CHANGE_EVENTS_SQL,
        "read_metric_feed": metric_feed.READ_METRIC_FEED_SQL,
        "metric_feed_stats": metric_feed.METRIC_FEED_STATS_SQL,
        "upsert_metric_snapshot": metric_feed.UPSERT_METRIC_SNAPSHOT_SQL,
        "expire_idle_metrics": expiry.EXPIRE_IDLE_METRICS_SQL.format(
            age=expiry.MAX_AGE_MS, as_of=expiry.AS_OF_MS, feed=metric_feed.READ_METRIC_FEED_SQL),
    }
    out["topic_quality_report"] = topic_quality.TOPIC_QUALITY_REPORT_SQL
    after_act = {
        "user_study": m.USER_STUDY_SQL,
        "study_conflicts": audits.STUDY_CONFLICTS_SQL,
        "challenge_started": m.CHALLENGE_STARTED_SQL,
        "if_quotes": m.IF_QUOTES_SQL,
        "total_cover": m.TOTAL_COVER_SQL,
        "first_page_visits": m.FIRST_PAGE_VISITS_SQL,
        "total_cover_changelog": m.TOTAL_COVER_CHANGELOG_SQL,
        "accepted_bookmark_actions": m.ACCEPTED_BOOKMARK_ACTIONS_SQL,
        "relevant_bookmarks": m.RELEVANT_BOOKMARKS_SQL,
        "relevant_bookmarks_changelog": m.RELEVANT_BOOKMARKS_CHANGELOG_SQL,
        "bookmark_precision": m.BOOKMARK_PRECISION_SQL,
        "precision_changelog": m.PRECISION_CHANGELOG_SQL,
        "writing_time": m.WRITING_TIME_SQL,
        "writing_time_changelog": m.WRITING_TIME_CHANGELOG_SQL,
        "compat_writing_time": m.COMPAT_WRITING_TIME_SQL,
        "page_stay": m.PAGE_STAY_SQL,
        "total_page_stay": m.TOTAL_PAGE_STAY_SQL,
        "total_page_stay_changelog": m.TOTAL_PAGE_STAY_CHANGELOG_SQL,
        "last_page_stay": m.LAST_PAGE_STAY_SQL,
        "search_episodes": search_timer.SEARCH_EPISODES_SQL,
        "search_episode_outcomes": search_timer.SEARCH_EPISODE_OUTCOMES_SQL,
        "first_query_time": search_timer.FIRST_QUERY_TIME_SQL,
        "keystroke_last_boundary": audits.KEYSTROKE_LAST_BOUNDARY_SQL,
        "reference_times": audits.REFERENCE_TIMES_SQL,
        "last_keystroke_time": audits.LAST_KEYSTROKE_TIME_SQL,
        "distinct_links": audits.DISTINCT_LINKS_SQL,
        "windowed_cover": audits.WINDOWED_COVER_SQL,
        "user_event_timeline": audits.USER_EVENT_TIMELINE_SQL,
        "query_outcomes": searches.QUERY_OUTCOMES_SQL,
        "search_task_report": searches.SEARCH_TASKS_SQL,
        "study_page_report": searches.STUDY_PAGE_REPORT_SQL,
        "first_page_visits_ttl": expiry.FIRST_PAGE_VISITS_TTL_SQL,
        "total_cover_expiring": expiry.TOTAL_COVER_EXPIRING_SQL,
    }
    out.update({k: act + v for k, v in after_act.items()})
    stores = act + _stores_ctes()
    for name, body in [("lookup_metric", state_queries.LOOKUP_METRIC_SQL),
                       ("scan_state", state_queries.SCAN_STATE_SQL),
                       ("fetch_windows", state_queries.FETCH_WINDOWS_SQL),
                       ("fetch_all_windows", state_queries.FETCH_ALL_WINDOWS_SQL)]:
        out[name] = stores + body
    wide = act + _wide_ctes()
    out["user_metric_wide"] = wide + reports.USER_METRIC_WIDE_SQL
    out["study_summary"] = wide + reports.STUDY_SUMMARY_SQL
    return out
