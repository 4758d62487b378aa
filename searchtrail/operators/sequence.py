"""Order-dependent scans over per-key sequences that stay balanced under skew.

A plain ``Window.partitionBy(key).orderBy(...)`` sorts every row of a key in
one task. One shared lab account can hold a large share of all rows, so these
scans run in two levels instead:

1. Rows are grouped by (key, time bucket), where the bucket is the leading
   order column divided by ``bucket_ms``. Lags, running sums and running
   maxima are computed inside each bucket with ordinary window functions.
2. Each bucket is reduced to one summary row (its last row, its sum, its max).
   A window over the summaries of a key (one row per non-empty bucket, so
   small even for the hottest key) carries the state of all earlier buckets,
   and one equi-join on (key, bucket) patches it into the rows.

The result is exact for any bucket width; the width only trades the size of
the summary table against the size of the largest sort. The leading order
column must be non-null.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import floor_div

DEFAULT_BUCKET_MS = 60_000
BUCKET = "_seq_bucket"


@dataclass(frozen=True)
class Lag:
    """``out`` = value of ``col`` on the previous row of the key (null on the first)."""

    out: str
    col: str


@dataclass(frozen=True)
class RunningSum:
    """``out`` = sum of ``col`` over the key's rows up to and including this one."""

    out: str
    col: str | Column


@dataclass(frozen=True)
class RunningMax:
    """``out`` = greatest non-null ``col`` up to and including this row."""

    out: str
    col: str | Column


@dataclass(frozen=True)
class Position:
    """``out`` = 1-based position of the row in its key's sequence."""

    out: str


@dataclass(frozen=True)
class Runs:
    """``out`` = number of the row's run, from 1: a run starts at the key's first row and
    at every row more than ``gap_ms`` after the previous one."""

    out: str
    gap_ms: int


def scan(df: DataFrame, keys: list[str], order: list[str], specs: list,
         bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Add the columns described by ``specs`` (Lag, RunningSum, RunningMax, Position, Runs).

    ``order`` must make rows of a key unique and start with a non-null long
    (event time); rows are ordered by it ascending.
    """
    lead = order[0]
    part = keys + [BUCKET]
    data = df.withColumn(BUCKET, floor_div(lead, bucket_ms))
    w = Window.partitionBy(*part).orderBy(*order)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    values: dict[str, Column] = {}
    for i, s in enumerate(specs):
        if isinstance(s, (RunningSum, RunningMax)):
            name = f"_seq_v{i}"
            expr = F.col(s.col) if isinstance(s.col, str) else s.col
            data = data.withColumn(name, expr)
            values[s.out] = F.col(name)

    inner = data.withColumn("_seq_rn", F.row_number().over(w))
    lag_cols = [s.col for s in specs if isinstance(s, Lag)]
    for s in specs:
        if isinstance(s, Lag):
            inner = inner.withColumn(s.out, F.lag(s.col).over(w))
        elif isinstance(s, RunningSum):
            inner = inner.withColumn(s.out, F.sum(values[s.out]).over(upto))
        elif isinstance(s, RunningMax):
            inner = inner.withColumn(s.out, F.max(values[s.out]).over(upto))
        elif isinstance(s, Position):
            inner = inner.withColumn(s.out, F.col("_seq_rn"))
        elif isinstance(s, Runs):
            # Whether the bucket's first row starts a run is known only with the buckets before.
            inner = inner.withColumn("_seq_gap", F.col(lead) - F.lag(lead).over(w))
            inner = inner.withColumn(s.out, F.count(F.when(F.col("_seq_gap") > s.gap_ms, 1)).over(upto))

    summary_aggs = [F.count(F.lit(1)).alias("_seq_n")]
    if lag_cols:
        summary_aggs.append(F.max_by(F.struct(*[F.col(c) for c in dict.fromkeys(lag_cols)]),
                                     F.struct(*[F.col(c) for c in order])).alias("_seq_last"))
    for s in specs:
        if isinstance(s, RunningSum):
            summary_aggs.append(F.sum(values[s.out]).alias(f"_seq_t_{s.out}"))
        elif isinstance(s, RunningMax):
            summary_aggs.append(F.max(values[s.out]).alias(f"_seq_t_{s.out}"))
        elif isinstance(s, Runs):
            summary_aggs += [F.max(s.out).alias(f"_seq_t_{s.out}"), F.min(lead).alias("_seq_from"), F.max(lead).alias("_seq_to")]
    summary = inner.groupBy(*part).agg(*summary_aggs)

    wb = Window.partitionBy(*keys).orderBy(BUCKET)
    before = wb.rowsBetween(Window.unboundedPreceding, -1)
    carried = [*part]
    carry = summary
    if lag_cols:
        carry = carry.withColumn("_seq_prev", F.lag("_seq_last").over(wb))
        carried.append("_seq_prev")
    if any(isinstance(s, Position) for s in specs):
        carry = carry.withColumn("_seq_before_n", F.coalesce(F.sum("_seq_n").over(before), F.lit(0)))
        carried.append("_seq_before_n")
    for s in specs:
        if isinstance(s, RunningSum):
            carry = carry.withColumn(f"_seq_c_{s.out}", F.sum(f"_seq_t_{s.out}").over(before))
            carried.append(f"_seq_c_{s.out}")
        elif isinstance(s, RunningMax):
            carry = carry.withColumn(f"_seq_c_{s.out}", F.max(f"_seq_t_{s.out}").over(before))
            carried.append(f"_seq_c_{s.out}")
        elif isinstance(s, Runs):
            joined = F.coalesce(F.col("_seq_from") - F.lag("_seq_to").over(wb) <= s.gap_ms, F.lit(False))
            carry = carry.withColumn("_seq_opens", F.when(joined, 0).otherwise(1))
            through = wb.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            earlier = F.coalesce(F.sum(f"_seq_t_{s.out}").over(before), F.lit(0))
            carry = carry.withColumn(f"_seq_c_{s.out}", F.sum("_seq_opens").over(through) + earlier)
            carried.append(f"_seq_c_{s.out}")
    carry = carry.select(*carried)

    out = inner.join(carry, part, "left")
    for s in specs:
        if isinstance(s, Lag):
            out = out.withColumn(s.out, F.when(F.col("_seq_rn") == 1, F.col("_seq_prev")[s.col])
                                 .otherwise(F.col(s.out)))
        elif isinstance(s, RunningSum):
            c = F.col(f"_seq_c_{s.out}")
            out = out.withColumn(s.out, F.when(c.isNull(), F.col(s.out))
                                 .otherwise(F.coalesce(F.col(s.out), F.lit(0)) + c))
        elif isinstance(s, RunningMax):
            out = out.withColumn(s.out, F.greatest(F.col(s.out), F.col(f"_seq_c_{s.out}")))
        elif isinstance(s, Position):
            out = out.withColumn(s.out, (F.col(s.out) + F.col("_seq_before_n")).cast("long"))
        elif isinstance(s, Runs):
            out = out.withColumn(s.out, F.col(s.out) + F.coalesce(f"_seq_c_{s.out}", F.lit(1)))
    helper = [c for c in out.columns if c.startswith("_seq_")] + [BUCKET]
    return out.drop(*helper)
