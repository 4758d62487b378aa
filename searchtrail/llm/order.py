"""The following row of a table in the order of a key, without a global sort."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


#: Accuracy of the range limits; it bears on how even the ranges are, not on results.
ACCURACY = 20_000


def _range_of(key: Column, limits: list[int]) -> Column:
    """The number of ``limits`` (ascending) that are at most ``key``, by halving."""
    steps = [1 << k for k in range(len(limits).bit_length() - 1, -1, -1)]
    chart = F.split(F.lit(",".join(map(str, limits))), ",").cast("array<bigint>")
    found = F.aggregate(F.array(*map(F.lit, steps)), F.lit(0), lambda at, step: F.when(
        (at + step <= len(limits)) & (F.get(chart, at + step - 1) <= key), at + step).otherwise(at))
    return F.when(key.isNull(), F.lit(-1)).otherwise(found)


def with_next(rows: DataFrame, key: str, columns: list[str], out: str = "next") -> DataFrame:
    """``rows`` with a struct ``out``: ``columns`` of the row that follows by ascending
    ``key``, a long; the first row follows the last. Null keys come first, and rows
    with the same key are ordered by a hash of ``columns``.

    Rows are dealt to ranges of the key, as many as there are shuffle partitions. A
    range finds its own neighbours, and its last row gets the first of the next range.
    """
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = F.array(*[F.lit(i / n) for i in range(1, n)]) if n > 1 else F.array(F.lit(1.0))
    limits = rows.agg(F.percentile_approx(key, shares, ACCURACY)).first()[0] or []
    tie = F.xxhash64(*columns)
    dealt = rows.withColumn("_range", _range_of(F.col(key), sorted(set(limits)))).withColumn("_tie", tie)
    own = F.struct(*columns)
    order = [F.col(key).asc_nulls_first(), F.col("_tie")]
    rank = F.struct(F.col(key).isNotNull(), key, "_tie")
    firsts = dealt.groupBy("_range").agg(F.min_by(own, rank).alias("_first"))
    # One row per range, so this window is small at any size of the table.
    ranges = Window.orderBy("_range")
    whole = ranges.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    after = firsts.select("_range", F.coalesce(F.lead("_first").over(ranges), F.first("_first").over(whole)).alias("_after"))
    within = dealt.withColumn(out, F.lead(own).over(Window.partitionBy("_range").orderBy(*order)))
    return within.join(after, "_range").withColumn(out, F.coalesce(out, "_after")).drop("_range", "_tie", "_after")


