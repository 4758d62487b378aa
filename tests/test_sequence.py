"""The balanced two-level scan equals a plain sequential computation."""

import random

import pandas as pd
import pytest

from searchtrail.operators.sequence import Lag, Position, RunningMax, RunningSum, Runs, scan


def brute(rows):
    df = pd.DataFrame(rows, columns=["k", "t", "o", "v"]).sort_values(["k", "t", "o"])
    df["prev_v"] = df.groupby("k")["v"].shift(1)
    df["sum_v"] = df.groupby("k")["v"].cumsum()
    df["max_v"] = df.groupby("k")["v"].cummax()
    df["pos"] = df.groupby("k").cumcount() + 1
    return {(r.k, r.t, r.o): (None if pd.isna(r.prev_v) else int(r.prev_v), int(r.sum_v), int(r.max_v), int(r.pos))
            for r in df.itertuples()}


@pytest.mark.parametrize("bucket_ms", [1, 7, 100, 10_000_000])
def test_scan_matches_sequential(spark, bucket_ms):
    rnd = random.Random(bucket_ms)
    rows = []
    for i in range(600):
        key = "hot" if rnd.random() < 0.4 else f"k{rnd.randrange(12)}"
        rows.append((key, rnd.randrange(0, 500), i, rnd.randrange(-5, 20)))
    df = spark.createDataFrame(rows, "k string, t long, o long, v long")
    out = scan(df, ["k"], ["t", "o"], [Lag("prev_v", "v"), RunningSum("sum_v", "v"),
                                       RunningMax("max_v", "v"), Position("pos")], bucket_ms)
    got = {(r.k, r.t, r.o): (r.prev_v, r.sum_v, r.max_v, r.pos) for r in out.collect()}
    assert got == brute(rows)


@pytest.mark.parametrize("bucket_ms", [1, 7, 10_000])
def test_runs_are_numbered_across_buckets_in_one_scan(spark, bucket_ms):
    rnd = random.Random(bucket_ms)
    rows = [(f"k{rnd.randrange(9)}", rnd.randrange(600), i) for i in range(400)]
    want, last, run = {}, None, 0
    for k, t, o in sorted(rows):
        run = 1 if not last or last[0] != k else run + (t - last[1] > 12)
        want[k, t, o], last = run, (k, t)
    out = scan(spark.createDataFrame(rows, "k string, t long, o long"), ["k"], ["t", "o"], [Runs("run", 12)], bucket_ms)
    assert {(r.k, r.t, r.o): r.run for r in out.collect()} == want


def test_negative_times_and_single_rows(spark):
    rows = [("a", -5, 1, 3), ("a", -1, 2, 4), ("b", 7, 3, 1)]
    df = spark.createDataFrame(rows, "k string, t long, o long, v long")
    out = scan(df, ["k"], ["t", "o"], [Lag("prev_v", "v"), Position("pos")], 2)
    got = sorted((r.k, r.t, r.prev_v, r.pos) for r in out.collect())
    assert got == [("a", -5, None, 1), ("a", -1, 3, 2), ("b", 7, None, 1)]


@pytest.mark.parametrize("name", ["total_cover_changelog", "accepted_bookmark_actions",
                                  "relevant_bookmarks_changelog", "precision_changelog",
                                  "writing_time_changelog", "total_page_stay_changelog"])
def test_metric_results_do_not_depend_on_bucket_width(spark, data_root, name):
    import os

    from compare import rows_of_spark
    from searchtrail.plans import metrics
    from searchtrail.plans.inputs import Activity

    act = Activity.from_folder(spark, os.path.join(data_root, "sf0.001"), materialize=True)
    fine = getattr(metrics, name)(act, bucket_ms=1000)
    whole = getattr(metrics, name)(act, bucket_ms=10 ** 13)
    assert rows_of_spark(fine, fine.columns) == rows_of_spark(whole, fine.columns)
