"""Groups of participants who search alike, from their current metrics."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import written
from ..sources import sinks

METRICS = ["total_cover", "precision", "writing_time", "total_page_stay", "queries", "quoted_queries"]
GROUPS = 5
#: Clustering starts this often from other points; the closest groups count.
STARTS = 8
ROUNDS = 100


def _scaled(wide: DataFrame) -> DataFrame:
    """Participants with their metrics, and as ``x_*`` their logarithms scaled to mean 0 and
    deviation 1. A metric that is the same for all is 0."""
    rows = wide.select("user_id", *[F.coalesce(F.col(m).cast("double"), F.lit(0.0)).alias(m) for m in METRICS])
    logs = [F.log1p(m) for m in METRICS]
    spread = rows.agg(*[F.avg(x).alias(f"mean_{m}") for m, x in zip(METRICS, logs, strict=True)],
                      *[F.stddev_pop(x).alias(f"dev_{m}") for m, x in zip(METRICS, logs, strict=True)],
                      *[(F.min(m) < F.max(m)).alias(f"varies_{m}") for m in METRICS]).first()
    return rows.select("*", *[((x - spread[f"mean_{m}"]) / spread[f"dev_{m}"] if spread[f"varies_{m}"] else F.lit(0.0)).alias(f"x_{m}")
                              for m, x in zip(METRICS, logs, strict=True)])


def _grouped(points: DataFrame, groups: int) -> DataFrame:
    """``points`` (distinct, with how many participants share each) with their ``group_no``."""
    if points.count() <= groups:  # every point is a group, so this window holds a few rows
        return points.withColumn("group_no", F.row_number().over(Window.orderBy(*METRICS)) - 1)
    vectors = VectorAssembler(inputCols=[f"x_{m}" for m in METRICS], outputCol="_x").transform(points).cache()
    best, least = None, None
    for start in range(STARTS):
        model = KMeans(k=groups, seed=start, featuresCol="_x", predictionCol="group_no", weightCol="participants", maxIter=ROUNDS,
                       tol=1e-9, initMode="random" if start % 2 else "k-means||").fit(vectors)
        # Groups that ended up without members count as further off than any full set.
        sizes = model.summary.clusterSizes
        cost = (groups - sum(size > 0 for size in sizes), model.summary.trainingCost)
        if least is None or cost < least:
            best, least = model, cost
    found = written(best.transform(vectors).drop("_x"), "style-points")
    vectors.unpersist()
    return found


def search_style_groups(wide: DataFrame, out_dir: str, groups: int = GROUPS) -> DataFrame:
    """Per participant of ``wide`` (a row each with all metrics), the group and the distance
    to its mean. Writes the size and mean metrics of each group under ``out_dir``.

    Participants with equal metrics are one point to the clustering, so they share a group.
    """
    people = written(_scaled(wide), "search-styles")
    axes = [f"x_{m}" for m in METRICS]
    points = people.groupBy(*METRICS, *axes).agg(F.count(F.lit(1)).cast("double").alias("participants"))
    placed = people.join(_grouped(points, groups).select(*METRICS, "group_no"), METRICS)
    middle = placed.groupBy("group_no").agg(*[F.avg(x).alias(f"m{x}") for x in axes])
    apart = sum(((F.col(x) - F.col(f"m{x}")) ** 2 for x in axes), F.lit(0.0))
    out = written(placed.join(F.broadcast(middle), "group_no").withColumn("distance", F.sqrt(apart)), "style-groups")
    sinks.write_table(out.groupBy("group_no").agg(
        F.count(F.lit(1)).alias("participants"), *[F.avg(m).alias(f"mean_{m}") for m in METRICS]), f"{out_dir}/profiles")
    return out.select("user_id", F.col("group_no").cast("int").alias("group_no"), "distance")
