"""The visit collection against a plain walk through its change events. All events are made up."""

import json
import random
from datetime import datetime, timezone

from pyspark.sql import functions as F

from searchtrail.plans import jobs

NOW = datetime(2026, 2, 3, tzinfo=timezone.utc)


def _event(kind, doc, t, i=0, data="a", **fields):
    event = {"_id": {"_data": data}, "operationType": kind, "documentKey": {"_id": {"$oid": doc}},
             "clusterTime": {"$timestamp": {"t": t, "i": i}}}
    if fields or kind == "insert":
        event["fullDocument"] = fields
    return event


def _records(events):
    values = [e if e is None or isinstance(e, str) else json.dumps({"payload": json.dumps(e)}) for e in events]
    return [("k", v, "changes", n % 3, n, NOW) for n, v in enumerate(values)]


def test_rerun_changes_nothing(spark, data_root):
    first = jobs.visit_collection_snapshot(spark, f"{data_root}/sf0.001")
    again = jobs.visit_collection_snapshot(spark, f"{data_root}/sf0.001")
    assert first.count() > 0 and first.exceptAll(again).isEmpty() and again.exceptAll(first).isEmpty()
    assert again.groupBy("document_id").count().where(F.col("count") > 1).isEmpty()
