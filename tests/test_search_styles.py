"""Groups of participants by how they search. All metrics are made up."""

import math
import random
import tempfile

from searchtrail.plans import search_styles

COLUMNS = "user_id string, " + ", ".join(f"{m} double" for m in search_styles.METRICS)


def _features(rows):
    logs = [[math.log1p(v or 0) for v in row[1:]] for row in rows]
    scaled = []
    for column in zip(*logs, strict=True):
        mean = sum(column) / len(column)
        deviation = math.sqrt(sum((v - mean) ** 2 for v in column) / len(column))
        scaled.append([(v - mean) / deviation if max(column) > min(column) else 0.0 for v in column])
    return {row[0]: x for row, x in zip(rows, zip(*scaled, strict=True), strict=True)}


def _check(rows, got):
    x = _features(rows)
    members = {}
    for user, (group, _) in got.items():
        members.setdefault(group, []).append(x[user])
    means = {g: [sum(c) / len(c) for c in zip(*m, strict=True)] for g, m in members.items()}
    for user, (group, distance) in got.items():
        assert abs(distance - math.dist(x[user], means[group])) < 1e-6
        assert distance <= 1.01 * min(math.dist(x[user], m) for m in means.values()) + 1e-6
    return members


def test_few_different_participants_are_groups_of_their_own(spark):
    rows = [(f"u{i}", float(i % 3), *[7.0] * 5) for i in range(10)]
    found = search_styles.search_style_groups(spark.createDataFrame(rows, COLUMNS), tempfile.mkdtemp(prefix="styles-"))
    got = {r.user_id: (r.group_no, r.distance) for r in found.collect()}
    assert len(_check(rows, got)) == 3 and all(distance < 1e-9 for _, distance in got.values())
