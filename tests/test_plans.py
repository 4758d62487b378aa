"""Physical plans of the batch metrics stay on built-in operators."""

import os

import pytest

from searchtrail.plans import jobs
from searchtrail.plans.inputs import Activity


@pytest.fixture(autouse=True)
def whole_plans(monkeypatch):
    """Leave shared results unwritten, so that a plan reaches from the raw topics to the result."""
    monkeypatch.setattr(jobs, "_act", Activity.from_folder)


CORE = ["total_cover", "relevant_bookmarks", "bookmark_precision", "writing_time", "page_stay",
        "total_page_stay", "precision_changelog", "first_query_time", "keystroke_last_boundary",
        "user_metric_wide", "fetch_all_windows", "lookup_metric"]


@pytest.mark.parametrize("name", CORE)
def test_no_python_udf_or_nested_loop(spark, data_root, name):
    df = getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for bad in ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]:
        assert bad not in plan, f"{name} plan uses {bad}"


def test_scan_prunes_columns_and_pushes_filters(spark, data_root):
    df = jobs.total_cover(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    schemas = [line.split("ReadSchema: ")[1] for line in plan.splitlines() if "ReadSchema: " in line]
    assert schemas and all("topic" not in s for s in schemas)
    assert "PushedFilters: [IsNotNull(value)]" in plan


def test_ordered_scans_do_not_sort_a_participant_in_one_task(spark, data_root):
    """Ordered per-participant logic is partitioned by (participant, time bucket)."""
    df = jobs.writing_time(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    windows = [line for line in plan.splitlines() if "Window [" in line and "user_id" in line]
    assert windows
    for line in windows:
        # Row windows partition by (user, bucket); the carry window over bucket
        # summaries partitions by user and orders by bucket.
        spec = line.split("windowspecdefinition(")[1]
        assert "_seq_bucket" in spec.split(" ASC")[0], line
