"""The decoded activity streams every metric job starts from."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import KIND_RANK, is_page_url, is_search_url
from ..session import written
from ..sources import topics

TOPIC_TABLES = ["visitedlinks", "bookmarks", "keystrokes", "search_queries", "app_events"]


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


class _OtherStudy(ChainMap):
    """Shared results with another study. Results added here are shared too."""

    def __init__(self, shared: dict, study: DataFrame):
        super().__init__({"study": study}, shared)

    def __setitem__(self, name: str, result: DataFrame) -> None:
        self.maps[1][name] = result


@dataclass
class Activity:
    """Raw topic tables and their decoded forms, built lazily.

    ``raw`` maps kind (``visit``, ``bookmark``, ``keystroke``, ``query``,
    ``app_event``) to a Kafka-shaped DataFrame.
    """

    raw: dict
    _cache: dict = field(default_factory=dict)
    materialize: bool = False

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, materialize: bool = False) -> "Activity":
        """Activity over the topic tables ``<folder>/<table>.parquet``.

        With ``materialize`` each decoded stream and each result that several metrics
        build on is written to the shared folder the first time it is used (see
        ``shared``).
        """
        raw = {kind: topics.read_topic(spark, table_path(folder, table))
               for kind, table in topics.TABLE_OF_KIND.items()}
        return cls(raw, materialize=materialize)

    @classmethod
    def from_decoded(cls, decoded: dict[str, DataFrame], materialize: bool = False) -> "Activity":
        """Activity over streams decoded earlier, by kind."""
        return cls({}, dict(decoded), materialize)

    def shared(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """A result that several metrics read, built once.

        With ``materialize`` it is written and read back. That keeps the plans of the
        metrics small, lets Spark split a hot participant in joins on it, and a lost
        executor costs no more than the current step.
        """
        if name not in self._cache:
            self._cache[name] = written(build(), name) if self.materialize else build()
        return self._cache[name]

    def decoded(self, kind: str) -> DataFrame:
        return self.shared(kind, lambda: topics.decode_topic(self.raw[kind], topics.SPECS[kind]))

    def with_study(self, study: DataFrame) -> "Activity":
        """The same activity and shared results, with another captured study (see
        ``plans.study.user_study_with_setter``)."""
        return Activity(self.raw, _OtherStudy(self._cache, study), self.materialize)

    def decode_all(self) -> "Activity":
        """Decode all streams now, for jobs that read each of them."""
        for kind in topics.SPECS:
            self.decoded(kind)
        return self

    def records(self, kind: str) -> DataFrame:
        """Valid records of a stream for uses that re-delivered copies can't change: the
        decoded ones if they are there already, else parsed without removing copies."""
        if kind in self._cache:
            return self._cache[kind]
        return topics.parse_topic(self.raw[kind], topics.SPECS[kind]).where("valid")

    @property
    def visits(self) -> DataFrame:
        return self.decoded("visit")

    @property
    def bookmarks(self) -> DataFrame:
        return self.decoded("bookmark")

    @property
    def keystrokes(self) -> DataFrame:
        return self.decoded("keystroke")

    @property
    def queries(self) -> DataFrame:
        return self.decoded("query")

    @property
    def app_events(self) -> DataFrame:
        return self.decoded("app_event")

    @cached_property
    def page_visits(self) -> DataFrame:
        """Visits whose url holds ``page``, any state."""
        return self.visits.where(is_page_url("url"))

    @cached_property
    def typing_keys(self) -> DataFrame:
        """Keystrokes on search urls."""
        return self.keystrokes.where(is_search_url("url"))


def tagged(df: DataFrame, kind: str, extra: list[str] = ()) -> DataFrame:
    """Rows of one stream with ``kind`` and its timeline ``rank``."""
    return df.select(F.lit(kind).alias("kind"), F.lit(KIND_RANK[kind]).alias("rank"),
                     "user_id", "study_id", "url", "event_ms", "partition", "offset", *extra)


def timeline(act: Activity) -> DataFrame:
    """All valid records of the five streams with kind and rank, unordered."""
    parts = [tagged(act.keystrokes, "keystroke"), tagged(act.app_events, "app_event"),
             tagged(act.visits, "visit"), tagged(act.queries, "query"),
             tagged(act.bookmarks, "bookmark")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def activity_ctes_sql() -> str:
    """DuckDB ``WITH`` clause over the raw topic tables: the decoded streams, page
    visits, typing keys, each participant's captured study and the shared
    sequences that reference SQL of the metrics builds on."""
    return topics.decoded_ctes_sql() + """,
page_visits AS (SELECT * FROM decoded_visit WHERE contains(url, 'page')),
typing_keys AS (SELECT * FROM decoded_keystroke WHERE contains(url, 'search')),
study_candidates AS (
  SELECT user_id, study_id, event_ms, 0 AS rank, partition, "offset" FROM decoded_keystroke
  UNION ALL SELECT user_id, study_id, event_ms, 1, partition, "offset" FROM decoded_app_event
  UNION ALL SELECT user_id, study_id, event_ms, 2, partition, "offset" FROM page_visits
  UNION ALL SELECT user_id, study_id, event_ms, 3, partition, "offset" FROM decoded_query
  UNION ALL SELECT user_id, study_id, event_ms, 4, partition, "offset" FROM decoded_bookmark),
user_study AS (
  SELECT user_id, study_id, event_ms AS s_ms, rank AS s_rank, partition AS s_part, "offset" AS s_off
  FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY event_ms, rank, partition, "offset") AS rn
        FROM study_candidates) WHERE rn = 1),
first_visits AS (
  SELECT user_id, url, state, event_ms, partition, "offset" FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, url ORDER BY event_ms, partition, "offset") AS rn
    FROM page_visits) WHERE rn = 1),
accepted_bm AS (
  SELECT user_id, url, action, event_ms, partition, "offset" FROM (
    SELECT *, lag(action) OVER (PARTITION BY user_id, url ORDER BY event_ms, partition, "offset") AS pa
    FROM decoded_bookmark
    WHERE coalesce(relevant, false) AND coalesce(user_made, false) AND action IN ('Bookmark', 'Unbookmark'))
  WHERE action <> coalesce(pa, 'Unbookmark')),
accepted_visits AS (
  SELECT * FROM (
    SELECT *, lag(state) OVER (PARTITION BY user_id, url ORDER BY event_ms, partition, "offset") AS ps
    FROM page_visits WHERE state IN ('PageEnter', 'PageExit'))
  WHERE state <> coalesce(ps, 'PageExit')),
closed_visits AS (
  SELECT * FROM (
    SELECT user_id, url, state, event_ms AS exit_ms, partition AS exit_partition, "offset" AS exit_offset,
           lag(event_ms) OVER (PARTITION BY user_id, url ORDER BY event_ms, partition, "offset") AS enter_ms
    FROM accepted_visits) WHERE state = 'PageExit'),
typing_tl AS (
  SELECT 'keystroke' AS kind, 0 AS rank, user_id, event_ms, partition, "offset" FROM typing_keys
  UNION ALL SELECT 'visit', 2, user_id, event_ms, partition, "offset" FROM page_visits
  UNION ALL SELECT 'query', 3, user_id, event_ms, partition, "offset" FROM decoded_query),
typing_gaps AS (
  SELECT user_id, event_ms, partition, "offset", gap_ms FROM (
    SELECT *, event_ms - lag(event_ms) OVER w AS gap_ms, lag(kind) OVER w AS pk FROM typing_tl
    WINDOW w AS (PARTITION BY user_id ORDER BY event_ms, rank, partition, "offset"))
  WHERE kind = 'keystroke' AND pk = 'keystroke' AND gap_ms > 0)
"""


def study_as_of_sql(ms: str, rank: str, part: str, off: str) -> str:
    """SQL condition: the captured study was set at or before the given timeline position."""
    return (f"(s_ms < {ms} OR (s_ms = {ms} AND (s_rank < {rank} OR (s_rank = {rank} AND "
            f"(s_part < {part} OR (s_part = {part} AND s_off <= {off}))))))")
