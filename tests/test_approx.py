"""Approximate queries against exact brute-force answers."""

import math
import os

import pytest

from searchtrail.plans import metrics, reports
from searchtrail.plans.inputs import Activity
from searchtrail.plans.study import user_study


@pytest.fixture(scope="module")
def act(spark, data_root):
    return Activity.from_folder(spark, os.path.join(data_root, "sf0.01"), materialize=True)


def test_approx_total_cover_within_error(act):
    exact = {r["user_id"]: r["value"] for r in metrics.total_cover(act).collect()}
    est = {r["user_id"]: r["estimate"] for r in reports.approx_total_cover(act).collect()}
    assert set(est) == set(exact)
    for user, value in exact.items():
        assert abs(est[user] - value) <= 0.05 * value + 1
        if value <= 100:
            assert abs(est[user] - value) <= 1


def test_quantiles_within_rank_tolerance(act):
    study = {r["user_id"]: r["study_id"] for r in user_study(act).collect()}
    groups = {}
    for name, fn in [("total_cover", metrics.total_cover), ("writing_time", metrics.writing_time),
                     ("total_page_stay", metrics.total_page_stay)]:
        for r in fn(act).collect():
            groups.setdefault((study.get(r["user_id"]), name), []).append(r["value"])
    rows = reports.study_metric_quantiles(act).collect()
    assert {(r["study_id"], r["metric"]) for r in rows} == set(groups)
    for r in rows:
        values = sorted(groups[(r["study_id"], r["metric"])])
        n = len(values)
        assert r["users"] == n
        for q, got in [(0.5, r["p50"]), (0.9, r["p90"])]:
            target = math.ceil(q * n)
            slack = max(1, math.ceil(0.01 * n))
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= slack
