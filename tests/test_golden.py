"""A hand-worked session and edge cases, built as small topic rows."""

import pytest
from searchtrail.plans import  metrics


def values(df, order=("event_ms",)):
    rows = df.orderBy(*order).collect()
    return [r["value"] for r in rows]


def test_current_values_equal_snapshots(spark, data_root):
    """The job's current-value table agrees with each snapshot query."""
    import os
    import tempfile

    from compare import rows_of_spark
    from searchtrail.plans import feed as feed_plans
    from searchtrail.plans.inputs import Activity

    act = Activity.from_folder(spark, os.path.join(data_root, "sf0.001"), materialize=True)
    current = feed_plans.search_metrics_job(act, tempfile.mkdtemp(prefix="job-"))
    for type_name, fn in [("totalcover", metrics.total_cover), ("bmrelevant", metrics.relevant_bookmarks),
                          ("precision", metrics.bookmark_precision), ("writingtime", metrics.writing_time),
                          ("totalpagestay", metrics.total_page_stay)]:
        got = current.where(f"type = '{type_name}'").select("user_id", "study_id", "value")
        want = fn(act)
        assert rows_of_spark(got, want.columns) == rows_of_spark(want, want.columns), type_name
