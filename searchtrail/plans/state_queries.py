"""Answers to logged state lookups, served from the metric snapshots.

The live service answered point lookups, whole-store scans and window-range
lookups over HTTP from its local state stores. Here the request log is a table
and each kind of request is answered by a distributed join against the
snapshots, so a log of any size is answered in one job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import floor_div, window_label
from .audits import last_keystroke_time, windowed_cover
from .inputs import Activity
from .metrics import bookmark_counts, last_page_stay, page_counts, precisions, stay_seconds, typing_seconds
from .study import user_study

WINDOW_STORE = "windowed_cover_store"
RANGE_BUCKET_MS = 3_600_000


def state_stores(act: Activity) -> DataFrame:
    """All key-value stores as one long table: store, key, value, value_text."""
    def numeric(df: DataFrame, store: str, col: str = "value") -> DataFrame:
        return df.select(F.lit(store).alias("store"), F.col("user_id").alias("key"),
                         F.col(col).cast("double").alias("value"),
                         F.lit(None).cast("string").alias("value_text"))

    act.decode_all()
    parts = [numeric(page_counts(act), "totalcover_store"),
             numeric(bookmark_counts(act), "bmrelevant_store"),
             numeric(precisions(act), "precision_store"),
             numeric(typing_seconds(act), "writing_time_store"),
             numeric(stay_seconds(act), "total_page_stay_store"),
             numeric(last_page_stay(act), "page_stay_store", "stay_ms"),
             numeric(last_keystroke_time(act), "last_keystroke_store", "last_ms"),
             user_study(act).select(F.lit("metadata_store").alias("store"), F.col("user_id").alias("key"),
                                    F.lit(None).cast("double").alias("value"),
                                    F.col("study_id").alias("value_text"))]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def requests_of(log: DataFrame, route: str) -> DataFrame:
    """Distinct requests (a retried request is logged twice) of one route."""
    return log.where(F.col("route") == route).dropDuplicates(["request_id"])


def lookup_metric(act: Activity, log: DataFrame) -> DataFrame:
    """Point lookups: the current value of one key in one store, null when absent."""
    req = requests_of(log, "keyvalue").select("request_id", "store", "key")
    stores = state_stores(act)
    return req.join(stores, ["store", "key"], "left").select(
        "request_id", "store", "key", "value", "value_text")


def scan_state(act: Activity, log: DataFrame) -> DataFrame:
    """Whole-store scans: every key and value of the requested store."""
    req = requests_of(log, "keyvalues").select("request_id", "store")
    return req.join(state_stores(act), "store", "inner").select(
        "request_id", "store", "key", "value", "value_text")


def _window_rows(act: Activity) -> DataFrame:
    return windowed_cover(act).select("user_id", "window_start_ms", "value")


def _windows_in_range(requests: DataFrame, windows: DataFrame, keys: list[str], bucket_ms: int) -> DataFrame:
    """Windows starting within [from_ms, to_ms] of each request, with equal ``keys``.

    A range condition alone would compare every request with every window. Instead both
    sides get an hour bucket: each request is expanded to the buckets its range covers,
    clipped to the span of the windows that exist, and joined on the bucket. That also
    spreads the requests for a participant whom many ask for.
    """
    windows = windows.withColumn("_b", floor_div("window_start_ms", bucket_ms))
    span = windows.agg(F.min("window_start_ms").alias("lo"), F.max("window_start_ms").alias("hi")).first()
    if span["lo"] is None:  # no windows, so no span to clip to
        requests = requests.limit(0)
    lo, hi = F.greatest("from_ms", F.lit(span["lo"]).cast("long")), F.least("to_ms", F.lit(span["hi"]).cast("long"))
    ranged = requests.where("from_ms <= to_ms").where(lo <= hi).withColumn(
        "_b", F.explode(F.sequence(floor_div(lo, bucket_ms), floor_div(hi, bucket_ms))))
    joined = ranged.join(windows, [*keys, "_b"]).where(F.col("window_start_ms").between(F.col("from_ms"), F.col("to_ms")))
    return joined.select("request_id", "user_id", "window_start_ms",
                         window_label("user_id", "window_start_ms").alias("label"), "value")


def fetch_windows(act: Activity, log: DataFrame, bucket_ms: int = RANGE_BUCKET_MS) -> DataFrame:
    """One participant's one-minute cover windows starting within [from, to], per request."""
    req = requests_of(log, "windowed").where(F.col("store") == WINDOW_STORE) \
        .select("request_id", F.col("key").alias("user_id"), "from_ms", "to_ms")
    return _windows_in_range(req, _window_rows(act), ["user_id"], bucket_ms)


def fetch_all_windows(act: Activity, log: DataFrame, bucket_ms: int = RANGE_BUCKET_MS) -> DataFrame:
    """All participants' windows starting within [from, to], per request."""
    req = requests_of(log, "windowed_all").where(F.col("store") == WINDOW_STORE) \
        .select("request_id", "from_ms", "to_ms")
    return _windows_in_range(req, _window_rows(act), [], bucket_ms)


def read_state_requests(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


# --- reference SQL (DuckDB), after the shared activity CTEs plus ``stores`` ---------------

def stores_cte_sql(cover_sql: str, bm_sql: str, prec_sql: str, wt_sql: str, tps_sql: str,
                   lps_sql: str, lks_sql: str, windows_sql: str) -> str:
    """Extra CTEs naming the long store table ``stores`` and the windows ``windows``."""
    return f""",
stores AS (
  SELECT 'totalcover_store' AS store, user_id AS key, value::DOUBLE AS value, NULL::VARCHAR AS value_text FROM ({cover_sql})
  UNION ALL SELECT 'bmrelevant_store', user_id, value, NULL FROM ({bm_sql})
  UNION ALL SELECT 'precision_store', user_id, value, NULL FROM ({prec_sql})
  UNION ALL SELECT 'writing_time_store', user_id, value, NULL FROM ({wt_sql})
  UNION ALL SELECT 'total_page_stay_store', user_id, value, NULL FROM ({tps_sql})
  UNION ALL SELECT 'page_stay_store', user_id, stay_ms::DOUBLE, NULL FROM ({lps_sql})
  UNION ALL SELECT 'last_keystroke_store', user_id, last_ms::DOUBLE, NULL FROM ({lks_sql})
  UNION ALL SELECT 'metadata_store', user_id, NULL, study_id FROM user_study),
windows AS ({windows_sql}),
requests AS (SELECT DISTINCT ON (request_id) * FROM state_requests ORDER BY request_id)
"""


LOOKUP_METRIC_SQL = """
SELECT r.request_id, r.store, r.key, s.value, s.value_text
FROM requests r LEFT JOIN stores s ON s.store = r.store AND s.key = r.key
WHERE r.route = 'keyvalue'"""

SCAN_STATE_SQL = """
SELECT r.request_id, r.store, s.key, s.value, s.value_text
FROM requests r JOIN stores s ON s.store = r.store WHERE r.route = 'keyvalues'"""

FETCH_WINDOWS_SQL = """
SELECT r.request_id, w.user_id, w.window_start_ms, w.user_id || '@' || w.window_start_ms::VARCHAR AS label, w.value
FROM requests r JOIN windows w ON w.user_id = r.key
WHERE r.route = 'windowed' AND r.store = 'windowed_cover_store'
  AND w.window_start_ms BETWEEN r.from_ms AND r.to_ms"""

FETCH_ALL_WINDOWS_SQL = """
SELECT r.request_id, w.user_id, w.window_start_ms, w.user_id || '@' || w.window_start_ms::VARCHAR AS label, w.value
FROM requests r JOIN windows w ON w.window_start_ms BETWEEN r.from_ms AND r.to_ms
WHERE r.route = 'windowed_all' AND r.store = 'windowed_cover_store'"""
