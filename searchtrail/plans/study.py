"""Per-participant study capture: first study-bearing record wins, never overwritten."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import is_page_url
from .inputs import Activity, tagged, timeline

SETTER = "_study_setter"


def study_candidates(act: Activity) -> DataFrame:
    """Records that can set a participant's study: every app event, bookmark,
    keystroke and query, and visits to page urls only."""
    pages = act.records("visit").where(is_page_url("url"))
    out = tagged(pages, "visit")
    for kind in ("keystroke", "app_event", "query", "bookmark"):
        out = out.unionByName(tagged(act.records(kind), kind))
    return out


def user_study_with_setter(act: Activity) -> DataFrame:
    """user_id, study_id and the timeline position of the record that set it."""
    return act.shared("study", lambda: first_study(study_candidates(act)))


def first_study(candidates: DataFrame) -> DataFrame:
    """The first candidate of each participant in timeline order."""
    first = F.min(F.struct("event_ms", "rank", "partition", "offset", "study_id")).alias("_f")
    agg = candidates.groupBy("user_id").agg(first)
    return agg.select("user_id", F.col("_f.study_id").alias("study_id"),
                      F.struct(F.col("_f.event_ms").alias("event_ms"), F.col("_f.rank").alias("rank"),
                               F.col("_f.partition").alias("partition"),
                               F.col("_f.offset").alias("offset")).alias(SETTER))


def user_study(act: Activity) -> DataFrame:
    """One row per participant: the study of their first candidate record, even if null."""
    return user_study_with_setter(act).select("user_id", "study_id")


def with_study(df: DataFrame, study: DataFrame) -> DataFrame:
    """Attach the participant's captured study (left join on user_id)."""
    return df.join(study.select("user_id", "study_id"), "user_id", "left")


def with_study_as_of(df: DataFrame, study_with_setter: DataFrame, event_ms: str, rank,
                     partition: str, offset: str) -> DataFrame:
    """Attach the study only where it was captured at or before the row in timeline order."""
    rank_col = F.lit(rank) if isinstance(rank, int) else F.col(rank)
    row_pos = F.struct(F.col(event_ms).alias("event_ms"), rank_col.alias("rank"),
                       F.col(partition).alias("partition"), F.col(offset).alias("offset"))
    joined = df.join(study_with_setter, "user_id", "left")
    return joined.withColumn("study_id", F.when(F.col(SETTER) <= row_pos, F.col("study_id"))).drop(SETTER)


def study_conflicts(act: Activity) -> DataFrame:
    """Participants whose records name two or more studies, with the kept study.

    ``records_off`` counts records with a non-null study that differs from the
    kept one (every study-bearing record when the kept study is null).
    """
    tl = timeline(act).where(F.col("study_id").isNotNull())
    per_study = tl.groupBy("user_id", "study_id").agg(F.count(F.lit(1)).alias("n"))
    kept = user_study(act).withColumnRenamed("study_id", "kept_study")
    joined = per_study.join(kept, "user_id", "left")
    off = F.when(F.col("kept_study").isNull() | (F.col("study_id") != F.col("kept_study")), F.col("n")) \
        .otherwise(F.lit(0))
    return (joined.groupBy("user_id", "kept_study")
            .agg(F.count(F.lit(1)).alias("studies"), F.sum(off).cast("long").alias("records_off"))
            .where(F.col("studies") >= 2)
            .select("user_id", "kept_study", "studies", "records_off"))
