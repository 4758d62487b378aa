"""Records that must not stop a job: times beyond a long, and text after a JSON value.

All rows are made up for these tests.
"""

import datetime as dt

from searchtrail.sources import topics

COLUMNS = "key string, value string, topic string, partition int, offset long, timestamp timestamp"
AT = dt.datetime(2026, 2, 2, 12)


def _raw(spark, topic, values):
    return spark.createDataFrame([("u1", v, topic, 0, i, AT) for i, v in enumerate(values)], COLUMNS)


def test_huge_time_and_trailing_text_are_quarantined(spark):
    flat = '{"url": "/page/d1", "state": "PageEnter", "localTimestamp": %s, "userId": "u1", "studyId": "s"}'
    raw = _raw(spark, "visitedlinks", [flat % "1.77E12", flat % "1.0E30", flat % "1.77E12" + " x", flat % "1.77E12" + "{}"])
    parsed = {r["offset"]: r["reason"] for r in topics.parse_topic(raw, topics.VISITS).collect()}
    assert parsed[0] is None
    assert parsed[1] == "flat time missing or not a number"
    assert parsed[2] == parsed[3] == "value is not a JSON object"
    assert [r["offset"] for r in topics.decode_topic(raw, topics.VISITS).collect()] == [0]
