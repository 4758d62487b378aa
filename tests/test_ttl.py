"""Expiring dedup against a brute-force walk on random sequences."""

import random
from searchtrail.plans import expiry


def walk(times, age):
    accepted, last = [], None
    for t in sorted(times):
        if last is None or t - last > age:
            accepted.append(t)
            last = t
    return accepted


def test_idle_expiry_without_expiry_equals_plain_totals(spark, data_root):
    """With an age longer than the data, expiring totals equal the plain snapshots."""
    import os

    from compare import rows_of_spark
    from searchtrail.plans import metrics
    from searchtrail.plans.inputs import Activity

    act = Activity.from_folder(spark, os.path.join(data_root, "sf0.001"), materialize=True)
    out = expiry.metrics_with_idle_expiry(act, max_age_ms=10 ** 13)
    assert out.where("runs != 1 OR expired").count() == 0
    for type_name, fn in [("totalcover", metrics.total_cover), ("precision", metrics.bookmark_precision), ("bmrelevant", metrics.relevant_bookmarks),
                          ("writingtime", metrics.writing_time), ("totalpagestay", metrics.total_page_stay)]:
        got = out.where(f"type = '{type_name}'").select("user_id", "value")
        want = fn(act).select("user_id", "value")
        assert rows_of_spark(got, ["user_id", "value"]) == rows_of_spark(want, ["user_id", "value"]), type_name


def _plain_expiry(rows, age):
    """Cover, bookmarks and precision of one participant, walked in time order: rows of
    (ms, kind, url, adds)."""
    seen, marked, totals, runs, last, value = {}, {}, {}, {}, {}, {}

    def change(kind, at, by=None, to=None):
        fresh = kind not in last or at - last[kind] > age
        runs[kind] = runs.get(kind, 0) + fresh
        totals[kind] = to if by is None else by + (0 if fresh else totals[kind])
        last[kind], value[kind] = at, totals[kind]

    for at, kind, url, adds in rows:
        if kind == "totalcover":
            if url in seen and at - seen[url] <= age:
                continue
            seen[url] = at
            change(kind, at, 1)
        else:
            held = url in marked and at - marked[url] <= age
            if not adds:
                marked.pop(url, None)
            if held == adds:
                continue
            if adds:
                marked[url] = at
            change(kind, at, 1 if adds else -1)
        if all(k in last and at - last[k] <= age for k in ("totalcover", "bmrelevant")):
            c, b = totals["totalcover"], totals["bmrelevant"]
            change("precision", at, to=b / c if b and c else 0.0)
    return {k: (float(value[k]), runs[k], last[k]) for k in value}


def _kept(session, spark):
    """The activity with shared results written, as the jobs run it."""
    act = session.activity(spark)
    act.materialize = True
    return act
