"""All nine metrics kept up to date per participant, for records in any order.

Each participant's state lives in Spark's state store as many small entries, and a record
touches only those around its own time. A record that arrives late changes what it would
have changed in time: the typing gap it falls into, the page visit it closes or opens, the
bookmark state if nothing newer decided it. So the state after any records is the same in
whatever order and portions they came, and a batch costs what its records cost, however
long the history.

A participant's records of one batch meet one task, a slice at a time. The state of a busy
account is never read whole.
"""

from __future__ import annotations

import json
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from ..functions.columns import BOOKMARK, CHALLENGE_TYPES, KIND_RANK, PAGE_ENTER, PAGE_EXIT, RESULT_FRAGMENT, SEARCH_PAGE, UNBOOKMARK
from ..plans import feed
from ..plans.search_timer import AS_OF_MS, MAX_AGE_MS, TICK_MS
from ..sources import sinks, topics
from .common import KeyedTable, run_until_caught_up, topic_stream

#: Time that one node of a sequence spans, level by level; one more node tops them all.
SPANS = (60_000, 3_600_000, 64 * 3_600_000)
METRICS = ("challengestarted", "totalcover", "bmrelevant", "precision", "writingtime", "pagestay", "totalpagestay", "ifquotes",
           "firstquerytime")
OUTPUT = "user_id string, type string, value double, study_id string, event_ms long, current boolean"
STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class Nodes:
    """A participant's state as named JSON values, read when first needed and written
    back together."""

    def __init__(self, store):
        self.store, self.held, self.changed = store, {}, set()

    def get(self, name: str, default):
        if name not in self.held:
            self.held[name] = json.loads(self.store.getValue((name,))[0]) if self.store.containsKey((name,)) else default
        return self.held[name]

    def put(self, name: str, value) -> None:
        self.held[name] = value
        self.changed.add(name)

    def save(self) -> None:
        for name in self.changed:
            self.store.updateValue((name,), (json.dumps(self.held[name]),))


class Sequence:
    """Rows ``[ms, ...]`` in ascending order, spread over a tree of nodes by time.

    The lowest nodes hold the rows of a minute, those above the numbers of the nodes
    below that hold any. Finding a neighbour or adding a row reads one node per level.
    """

    def __init__(self, nodes: Nodes, name: str):
        self.nodes, self.name = nodes, name

    def _node(self, level: int, number: int) -> list:
        return self.nodes.get(f"{self.name}/{level}/{number}", [])

    def _numbers(self, row: list) -> list[int]:
        return [row[0] // span for span in SPANS] + [0]

    def _put(self, level: int, number: int, values: list) -> None:
        self.nodes.put(f"{self.name}/{level}/{number}", values)

    def add(self, row: list) -> bool:
        """Whether ``row`` was new."""
        item, numbers = row, self._numbers(row)
        for level, number in enumerate(numbers):
            values = self._node(level, number)
            at = bisect_left(values, item)
            if at < len(values) and values[at] == item:
                return level > 0
            insort(values, item)
            self._put(level, number, values)
            item = number
        return True

    def remove(self, row: list) -> None:
        item = row
        for level, number in enumerate(self._numbers(row)):
            values = self._node(level, number)
            values.remove(item)
            self._put(level, number, values)
            if values:
                return
            item = number

    def _end(self, level: int, number: int, last: bool) -> list:
        while level >= 0:
            number = self._node(level, number)[-1 if last else 0]
            level -= 1
        return number

    def before(self, row: list) -> list | None:
        item = row
        for level, number in enumerate(self._numbers(row)):
            values = self._node(level, number)
            at = bisect_left(values, item)
            if at:
                return self._end(level - 1, values[at - 1], last=True)
            item = number
        return None

    def after(self, row: list) -> list | None:
        item = row
        for level, number in enumerate(self._numbers(row)):
            values = self._node(level, number)
            at = bisect_right(values, item)
            if at < len(values):
                return self._end(level - 1, values[at], last=False)
            item = number
        return None

    def first(self) -> list | None:
        return self._end(len(SPANS), 0, last=False) if self._node(len(SPANS), 0) else None

    def last(self) -> list | None:
        return self._end(len(SPANS), 0, last=True) if self._node(len(SPANS), 0) else None


class Participant:
    """The metrics of one participant. ``updates`` collects what each record changed."""

    def __init__(self, nodes: Nodes):
        self.nodes = nodes
        self.totals = nodes.get("totals", {"pages": 0, "marks": None, "typing": 0, "stay": 0, "quotes": None, "started": False, "study": None, "told": [None, {}]})
        self.updates: list[tuple[str, float, int]] = []
        self.starts: list[list] = []

    def _emit(self, kind: str, value: float, at: int) -> None:
        self.updates.append((kind, float(value), at))

    def apply(self, r) -> None:
        """Take in one record; one that was taken in before changes nothing."""
        at, place = int(r.event_ms), [int(r.event_ms), int(r.partition), int(r.offset)]
        row = [at, int(r.rank), *place[1:]]
        page = "page" in r.url
        if r.kind != "visit" or page:
            study = self.totals["study"]
            if study is None or row < study[0]:
                self.totals["study"] = [row, r.study_id if isinstance(r.study_id, str) else None]
        if r.kind == "app_event":
            if r.word in CHALLENGE_TYPES and Sequence(self.nodes, "started").add(place):
                self.totals["started"] = True
                self._emit("challengestarted", 1, at)
        elif r.kind == "query":
            if self._type(row, None):
                quoted = float('"' in r.word or "'" in r.word)
                self.totals["quotes"] = max(self.totals["quotes"] or [place, quoted], [place, quoted])
                self._emit("ifquotes", quoted, at)
        elif r.kind == "keystroke":
            if "search" in r.url:
                self._type(row, at)
        elif r.kind == "bookmark":
            if r.counts and r.word in (BOOKMARK, UNBOOKMARK):
                self._bookmark(r.url, place, r.word == BOOKMARK)
        elif r.kind == "visit":
            if page:
                self._visit(r.url, r.word, row, place)
            if r.word == PAGE_ENTER and at <= AS_OF_MS and (r.url == SEARCH_PAGE or RESULT_FRAGMENT in r.url):
                search = [*place, r.url == SEARCH_PAGE]
                if Sequence(self.nodes, "search").add(search) and search[3]:
                    self.starts.append(search)

    def _type(self, row: list, at: int | None) -> bool:
        """Place a key press or what interrupts typing; whether it is new."""
        timeline = Sequence(self.nodes, "typing")
        if not timeline.add(row):
            return False
        before, after = timeline.before(row), timeline.after(row)

        def gap(one, other) -> int:
            typed = one and other and one[1] == other[1] == KIND_RANK["keystroke"]
            return other[0] - one[0] if typed else 0

        change = gap(before, row) + gap(row, after) - gap(before, after)
        if change or gap(before, row):
            self.totals["typing"] += change
            self._emit("writingtime", self.totals["typing"] / 1000, row[0])
        return True

    def _bookmark(self, url: str, place: list, adds: bool) -> None:
        name = f"mark/{url}"
        last = self.nodes.get(name, None)
        first_ever = self.totals["marks"] is None and adds
        if first_ever:
            self.totals["marks"] = 0
        if last is None or place > last[0]:
            self.nodes.put(name, [place, adds])
            change = int(adds) - int(bool(last and last[1]))
            if change or first_ever:
                self.totals["marks"] += change
        elif not first_ever:
            return
        else:
            change = 0
        if change or first_ever:
            self._emit("bmrelevant", self.totals["marks"], place[0])
            self._precision(place[0])

    def _precision(self, at: int) -> None:
        if self.totals["pages"] and self.totals["marks"] is not None:
            self._emit("precision", self.totals["marks"] / self.totals["pages"], at)

    def _visit(self, url: str, state: str, row: list, place: list) -> None:
        if not self.nodes.get(f"page/{url}", False):
            self.nodes.put(f"page/{url}", True)
            self.totals["pages"] += 1
            self._emit("totalcover", self.totals["pages"], row[0])
            self._precision(row[0])
        self._type(row, None)
        enters, exits = Sequence(self.nodes, f"enter/{url}"), Sequence(self.nodes, f"exit/{url}")
        if state not in (PAGE_ENTER, PAGE_EXIT):
            return
        earlier, later = exits.before(place), exits.after(place)

        def stay(left: list | None, closed: list | None) -> list | None:
            """The visit that ``closed`` ends when ``left`` is the exit before it."""
            entered = enters.after(left) if left else enters.first()
            return [closed[0], url, closed[0] - entered[0]] if closed and entered and entered < closed else None

        old = [stay(earlier, later)]
        if not (enters if state == PAGE_ENTER else exits).add(place):
            return
        new = [stay(earlier, later)] if state == PAGE_ENTER else [stay(earlier, place), stay(place, later)]
        if old != new:
            self._stays([s for s in old if s and s[2]], [s for s in new if s and s[2]])

    def _stays(self, old: list, new: list) -> None:
        """Replace completed visits; those of no length don't count."""
        closed = Sequence(self.nodes, "stays")
        for visit in old:
            # Visits of one page may end together, so equal ones are counted.
            self._count(closed, visit, -1)
        for visit in new:
            self._count(closed, visit, 1)
            if visit not in old:
                self._emit("pagestay", visit[2] / 1000, visit[0])
                self._emit("totalpagestay", self.totals["stay"] / 1000, visit[0])

    def _count(self, closed: Sequence, visit: list, change: int) -> None:
        name = f"stay/{json.dumps(visit)}"
        n = self.nodes.get(name, 0) + change
        self.nodes.put(name, n)
        self.totals["stay"] += change * visit[2]
        if n == 0:
            closed.remove(visit)
        elif n == 1 and change == 1:
            closed.add(visit)

    def _ticks(self, start: list, following: list | None) -> range:
        """When the timer of a search-page entry ticks."""
        until = min(start[0] + MAX_AGE_MS, AS_OF_MS, following[0] - 1 if following else AS_OF_MS)
        return range(-(-start[0] // TICK_MS) * TICK_MS, until + 1, TICK_MS)

    def finish(self) -> dict[str, float | None]:
        """Publish the ticks of new timers and save. Returns the current values that differ
        from those told before, or all of them if the study does; None for one that is gone."""
        search = Sequence(self.nodes, "search")
        for start in self.starts:
            for tick in self._ticks(start, search.after(start)):
                self._emit("firstquerytime", (tick - start[0]) / 1000, tick)
        t, latest, following, current = self.totals, search.last(), None, {}
        while latest and "firstquerytime" not in current:
            ticks = self._ticks(latest, following) if latest[3] else ()
            if len(ticks):
                current["firstquerytime"] = (ticks[-1] - latest[0]) / 1000
            latest, following = search.before(latest), latest
        if t["started"]:
            current["challengestarted"] = 1.0
        if t["quotes"]:
            current["ifquotes"] = t["quotes"][1]
        if t["pages"]:
            current["totalcover"] = float(t["pages"])
        if t["marks"] is not None:
            current["bmrelevant"] = float(t["marks"])
            if t["pages"]:
                current["precision"] = t["marks"] / t["pages"]
        if t["typing"]:
            current["writingtime"] = t["typing"] / 1000
        if t["stay"]:
            current["totalpagestay"] = t["stay"] / 1000
            current["pagestay"] = Sequence(self.nodes, "stays").last()[2] / 1000
        study, (told_study, told) = (t["study"] or [None, None])[1], t["told"]
        changed = {k: current.get(k) for k in {**told, **current} if study != told_study or told.get(k) != current.get(k)}
        t["told"] = [study, current]
        self.nodes.put("totals", t)
        self.nodes.save()
        return changed


class MetricsProcessor(StatefulProcessor):
    """Applies each batch's records to the participants they belong to."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.store = handle.getMapState("metrics", "name string", "value string")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        participant = Participant(Nodes(self.store))
        for part in rows:
            for r in part.sort_values(["event_ms", "rank", "partition", "offset"]).itertuples(index=False):
                participant.apply(r)
            yield from self._frame(key[0], participant, {})
        changed = participant.finish()
        yield from self._frame(key[0], participant, changed)

    def _frame(self, user: str, participant: Participant, changed: dict[str, float | None]) -> Iterator[pd.DataFrame]:
        study = (participant.totals["study"] or [None, None])[1]
        out = [(user, kind, value, study, at, False) for kind, value, at in participant.updates]
        out += [(user, kind, value, study, None, True) for kind, value in changed.items()]
        participant.updates.clear()
        if out:
            frame = pd.DataFrame(out, columns=["user_id", "type", "value", "study_id", "event_ms", "current"])
            yield frame.astype({"event_ms": "Int64", "value": "float64"})

    def close(self) -> None:
        pass


def applicable(parsed: DataFrame, kind: str) -> DataFrame:
    """Valid records of one topic in the shape that ``Participant.apply`` takes: ``word`` is
    the state, action, event type or query text, ``counts`` marks relevant bookmarks."""
    word = {"visit": "state", "bookmark": "action", "query": "query", "app_event": "type"}.get(kind)
    mine = F.coalesce(F.col("relevant") & F.col("user_made"), F.lit(False)) if kind == "bookmark" else F.lit(False)
    return parsed.where("valid").select(
        "user_id", "study_id", "url", "event_ms", F.lit(KIND_RANK[kind]).alias("rank"), "partition", "offset", F.lit(kind).alias("kind"),
        (F.col(word) if word else F.lit(None).cast("string")).alias("word"), mine.alias("counts"))


def metric_changes(streams: dict[str, DataFrame]) -> DataFrame:
    """Updates and current values of all metrics for streams of raw topic rows by kind."""
    rows = None
    for kind, stream in streams.items():
        part = applicable(topics.parse_topic(stream, topics.SPECS[kind]), kind)
        rows = part if rows is None else rows.unionByName(part)
    return rows.groupBy("user_id").transformWithStateInPandas(MetricsProcessor(), OUTPUT, "Update", "None")


def run_all_metrics(spark: SparkSession, sources: dict, out_dir: str, checkpoint: str, max_files_per_trigger=None) -> DataFrame:
    """Run until caught up; returns the current-value table.

    Every update goes out as a keyed message into its metric's folder below
    ``published``, and changed current values into the table ``current``.
    """
    current = KeyedTable(f"{out_dir}/current", ["user_id", "type"], feed.CURRENT_SCHEMA)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            messages = sinks.metric_messages(batch.where("NOT current"))
            # One folder after the other, since a write to several sorts each task's rows first.
            for kind in METRICS:
                messages.where(F.col("topic") == kind).drop("topic").write.mode("overwrite").parquet(
                    f"{out_dir}/published/topic={kind}/batch={batch_id}")
            current.upsert(batch.where("current"), batch_id)
        finally:
            batch.unpersist()

    changes = metric_changes({kind: topic_stream(spark, source, max_files_per_trigger) for kind, source in sources.items()})
    before = spark.conf.get(STORE_KEY)
    spark.conf.set(STORE_KEY, STORE)  # the only store that keeps many entries per key
    try:
        query = (changes.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True).start())
        run_until_caught_up(query)
    finally:
        spark.conf.set(STORE_KEY, before)
    return current.read(spark).where("value IS NOT NULL")
