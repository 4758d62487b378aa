"""Analysis reports for researchers: one wide row per participant, per-study
summaries, approximate distinct counts and approximate quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import CHALLENGE_TYPES, guarded_ratio, has_quotes
from .inputs import Activity
from .metrics import bookmark_counts, page_counts, stay_seconds, typing_seconds
from .study import user_study, with_study

APPROX_RSD = 0.01
QUANTILE_ACCURACY = 10000


def user_metric_wide(act: Activity) -> DataFrame:
    """One row per participant with every current metric and activity counts.

    Every input is already aggregated per participant, so the joins are between
    tables of one row per participant.
    """
    act.decode_all()
    q = act.queries.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("queries"), F.count(F.when(has_quotes("query") == 1.0, 1)).alias("quoted_queries"))
    stays = stay_seconds(act).withColumnsRenamed({"value": "total_page_stay", "visits": "page_visits"})
    starts = act.app_events.where(F.col("type").isin(*CHALLENGE_TYPES)) \
        .groupBy("user_id").agg(F.count(F.lit(1)).alias("challenge_starts"))
    wide = user_study(act)
    for part in [page_counts(act).withColumnRenamed("value", "total_cover"),
                 bookmark_counts(act).withColumnRenamed("value", "relevant_bookmarks"),
                 typing_seconds(act).withColumnRenamed("value", "writing_time"), stays, q, starts]:
        wide = wide.join(part, "user_id", "left")
    both = F.col("total_cover").isNotNull() & F.col("relevant_bookmarks").isNotNull()
    wide = wide.withColumn("precision", F.when(both, guarded_ratio("relevant_bookmarks", "total_cover")))
    counts = ["queries", "quoted_queries", "page_visits", "challenge_starts"]
    return wide.select("user_id", "study_id", "total_cover", "relevant_bookmarks", "precision",
                       "writing_time", "total_page_stay",
                       *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts])


def study_summary(act: Activity) -> DataFrame:
    """Per study (null is its own group): users, mean metrics and activity totals."""
    wide = user_metric_wide(act)
    return wide.groupBy("study_id").agg(
        F.count(F.lit(1)).alias("users"),
        F.avg("total_cover").alias("mean_total_cover"), F.avg("precision").alias("mean_precision"),
        F.avg("writing_time").alias("mean_writing_time"), F.avg("total_page_stay").alias("mean_total_page_stay"),
        F.sum("queries").cast("long").alias("queries"), F.sum("challenge_starts").cast("long").alias("challenge_starts"))


#: Estimates up to this are replaced by a count; true values up to 100 lie well below.
COUNTED_EXACTLY = 150


def approx_total_cover(act: Activity, rsd: float = APPROX_RSD) -> DataFrame:
    """Distinct page urls per participant: exact for small counts, else a HyperLogLog++
    estimate, whose memory doesn't grow with the number of visits."""
    pages = act.page_visits
    estimates = pages.groupBy("user_id").agg(F.approx_count_distinct("url", rsd).cast("double").alias("estimate"))
    few = estimates.where(F.col("estimate") <= COUNTED_EXACTLY).select("user_id")
    exact = pages.join(few, "user_id", "left_semi").groupBy("user_id").agg(F.count_distinct("url").cast("double").alias("exact"))
    return estimates.join(exact, "user_id", "left").select("user_id", F.coalesce("exact", "estimate").alias("estimate"))


def study_metric_quantiles(act: Activity, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile per study of page cover, writing time
    and total page stay (Greenwald-Khanna sketches, merged per group)."""
    longs = []
    for name, df in [("total_cover", page_counts(act)), ("writing_time", typing_seconds(act)),
                     ("total_page_stay", stay_seconds(act))]:
        longs.append(df.select("user_id", F.lit(name).alias("metric"), "value"))
    values = with_study(longs[0].unionByName(longs[1]).unionByName(longs[2]), user_study(act))
    q = F.percentile_approx("value", [0.5, 0.9], accuracy)
    agg = values.groupBy("study_id", "metric").agg(F.count(F.lit(1)).alias("users"), q.alias("_q"))
    return agg.select("study_id", "metric", "users", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


# --- reference SQL (DuckDB), after the shared activity CTEs plus ``wide`` ------------------

def wide_cte_sql(cover_sql, bm_sql, prec_sql, wt_sql, tps_sql, quotes_sql, stay_sql, starts_sql) -> str:
    return f""",
wide AS (
  SELECT u.user_id, u.study_id, c.value AS total_cover, b.value AS relevant_bookmarks, p.value AS precision,
         w.value AS writing_time, t.value AS total_page_stay,
         coalesce(q.n, 0) AS queries, coalesce(q.quoted, 0) AS quoted_queries,
         coalesce(v.n, 0) AS page_visits, coalesce(s.n, 0) AS challenge_starts
  FROM user_study u
  LEFT JOIN ({cover_sql}) c USING (user_id) LEFT JOIN ({bm_sql}) b USING (user_id)
  LEFT JOIN ({prec_sql}) p USING (user_id) LEFT JOIN ({wt_sql}) w USING (user_id)
  LEFT JOIN ({tps_sql}) t USING (user_id)
  LEFT JOIN (SELECT user_id, count(*) AS n, count(*) FILTER (WHERE value = 1.0) AS quoted
             FROM ({quotes_sql}) GROUP BY user_id) q USING (user_id)
  LEFT JOIN (SELECT user_id, count(*) AS n FROM ({stay_sql}) GROUP BY user_id) v USING (user_id)
  LEFT JOIN (SELECT user_id, count(*) AS n FROM ({starts_sql}) GROUP BY user_id) s USING (user_id))
"""


USER_METRIC_WIDE_SQL = "SELECT * FROM wide"

STUDY_SUMMARY_SQL = """
SELECT study_id, count(*) AS users, avg(total_cover) AS mean_total_cover, avg(precision) AS mean_precision,
       avg(writing_time) AS mean_writing_time, avg(total_page_stay) AS mean_total_page_stay,
       sum(queries) AS queries, sum(challenge_starts) AS challenge_starts
FROM wide GROUP BY study_id"""
