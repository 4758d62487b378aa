"""Exact order statistics of groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .sequence import RunningSum, scan

#: Values that one sort holds: groups are cut by value into buckets of this width.
VALUE_BUCKET = 60_000


def values_at(df: DataFrame, keys: list[str], value: str, percents: dict[str, int]) -> DataFrame:
    """Per group, for each name in ``percents``, the value at position ceil(percent / 100 * n)
    of its n non-null values in ascending order. Groups without values have no row.

    ``value`` is a long and no key is null. Equal values are counted first, and running
    counts over the distinct ones then find each position, so no task sorts or holds a
    group whole.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    reached = scan(counts, keys, [value], [RunningSum("_upto", "_n")], VALUE_BUCKET)
    reached = reached.join(counts.groupBy(*keys).agg(F.sum("_n").alias("_all")), keys)

    def at(percent: int):
        position = F.floor((F.lit(percent) * F.col("_all") + 99) / 100) if percent < 100 else F.col("_all")
        return F.min(F.when(F.col("_upto") >= position, F.col(value)))

    return reached.groupBy(*keys).agg(*[at(percent).alias(name) for name, percent in percents.items()])
