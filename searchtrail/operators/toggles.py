"""Dedup, toggle and pairing operators over per-(participant, url) sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .sequence import Lag, scan

STREAM_ORDER = ["event_ms", "partition", "offset"]

# Sequences of one (participant, url) are sparse: most hold a few rows spread over
# hours, so minute buckets would make the carry table as large as the data. Hour
# buckets keep it small while a hot (participant, url) still splits by hour.
PAIR_BUCKET_MS = 3_600_000


def first_occurrence(df: DataFrame, keys: list[str], order: list[str] = STREAM_ORDER,
                     carry: list[str] = ()) -> DataFrame:
    """The first row per key in ``order``, with the ``carry`` columns of that row.

    A hash aggregate of ``min(struct(order..., carry...))``: partial aggregation
    on the map side keeps a hot key from reaching one reducer with all its rows.
    """
    first = F.min(F.struct(*[F.col(c) for c in [*order, *carry]])).alias("_first")
    return df.groupBy(*keys).agg(first).select(*keys, *[F.col(f"_first.{c}").alias(c)
                                                        for c in [*order, *carry]])


def accepted_toggles(df: DataFrame, keys: list[str], state: str, on: str, off: str,
                     order: list[str] = STREAM_ORDER,
                     bucket_ms: int = PAIR_BUCKET_MS) -> DataFrame:
    """Rows that switch a two-state key: ``on`` only when off, ``off`` only when on.

    Every key starts off. After any ``on`` row the key is on (whether or not that
    row was accepted) and after any ``off`` row it is off, so a row is accepted
    exactly when its state differs from the previous row's state. Rows with
    other states are dropped first.
    """
    two = df.where(F.col(state).isin(on, off))
    lagged = scan(two, keys, order, [Lag("_prev_state", state)], bucket_ms)
    return lagged.where(F.col(state) != F.coalesce(F.col("_prev_state"), F.lit(off))).drop("_prev_state")


def pair_enter_exit(visits: DataFrame, enter: str = "PageEnter", exit_: str = "PageExit",
                    keys: list[str] = ("user_id", "url"),
                    bucket_ms: int = PAIR_BUCKET_MS) -> DataFrame:
    """Closed visits per key: the first enter of a run is paired with the next exit.

    Repeated enters and exits with no open visit are ignored. Returns keys,
    ``enter_ms``, ``exit_ms``, ``exit_partition``, ``exit_offset``.
    """
    keys = list(keys)
    accepted = accepted_toggles(visits, keys, "state", enter, exit_, bucket_ms=bucket_ms)
    paired = scan(accepted, keys, STREAM_ORDER, [Lag("_enter_ms", "event_ms")], bucket_ms)
    return paired.where(F.col("state") == exit_).select(
        *keys, F.col("_enter_ms").alias("enter_ms"), F.col("event_ms").alias("exit_ms"),
        F.col("partition").alias("exit_partition"), F.col("offset").alias("exit_offset"))
