"""Benchmark decontamination: where documents repeat passages of test items.

Every test item is cut into windows of ``window`` consecutive words; an item with
fewer words, but not none, is one window. The search for all windows at once
follows Wu and Manber, with words in place of characters: a table tells for each
hashed block of words how far a search may jump, only blocks that end some window
select the windows to test, and those are confirmed by comparing their words.

Null or empty texts have no words and no hits. Repeated rows are judged one by one.
A test item without an id can mark words but is not listed among the items.
"""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import written
from .words import ALPHANUMERIC, Words, mix, split_words, window_hashes

WINDOW = 10
#: Test items are held in memory by every task, this much text of them at a time.
PART_BYTES = 32 * 2**20
#: Windows that one search position passes before the next one starts.
_LANE = 64
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
HITS = "n_words long, spans array<int>, items array<string>"


@dataclass
class WindowSearch:
    """Tables to find all windows of one length."""

    size: int
    shifts: np.ndarray
    hashes: np.ndarray
    phrases: list[tuple[bytes, ...]]
    items: list[list[str]]

    @classmethod
    def build(cls, size: int, windows: dict[tuple[bytes, ...], set[str]]) -> WindowSearch:
        phrases = list(windows)
        flat = pa.array([b" ".join(p).decode() for p in phrases])
        words = np.concatenate([w.hashes for w in split_words(flat, ALPHANUMERIC)]).reshape(-1, size)
        block = min(2, size)
        bits = min(24, max(12, int(math.log2(len(phrases) * size)) + 6))
        shifts = np.full(1 << bits, size - block + 1, dtype=np.int64)
        for end in range(block - 1, size):
            np.minimum.at(shifts, _block_slots(words[:, :end + 1], bits), size - 1 - end)
        whole = np.array([window_hashes(row, size)[0] for row in words], dtype=np.uint64)
        order = np.argsort(whole)
        return cls(size, shifts, whole[order], [phrases[i] for i in order], [sorted(windows[phrases[i]]) for i in order])

    def occurrences(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """First words of all occurrences, and the window that each one is."""
        none = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        counts = np.maximum(np.diff(words.first) - self.size + 1, 0)
        lanes = -(-counts // _LANE)
        if not lanes.sum():
            return none
        text = np.repeat(np.arange(len(counts)), lanes)
        step = np.arange(len(text)) - np.repeat(np.cumsum(lanes) - lanes, lanes)
        at = words.first[text] + self.size - 1 + step * _LANE
        stop = np.minimum(at + _LANE, words.first[text + 1])
        h = words.hashes
        slots = h if self.size == 1 else np.concatenate([h[:1], h[:-1] * _SPREAD + h[1:]])
        slots = mix(slots) >> np.uint64(64 - int(math.log2(len(self.shifts))))
        found = []
        while len(at):
            jump = self.shifts[slots[at]]
            found.append(at[jump == 0])
            at = at + np.maximum(jump, 1)
            going = at < stop
            at, stop = at[going], stop[going]
        last = np.sort(np.concatenate(found))
        if not len(last):
            return none
        first = last - self.size + 1
        whole = h[first].copy()
        for k in range(1, self.size):
            whole = whole * _SPREAD + h[first + k]
        whole = mix(whole)
        near = np.minimum(np.searchsorted(self.hashes, whole), len(self.hashes) - 1)
        likely = self.hashes[near] == whole
        first, near = first[likely], near[likely]
        data = words.data
        same = [all(data[words.start[i + k]:words.end[i + k]].tobytes().lower() == w
                    for k, w in enumerate(self.phrases[p])) for i, p in zip(first, near, strict=True)]
        keep = np.array(same, dtype=bool)
        return first[keep], near[keep]


def _block_slots(words: np.ndarray, bits: int) -> np.ndarray:
    """Table slots of the blocks that end with the last given word."""
    value = words[:, -1] if words.shape[1] == 1 else words[:, -2] * _SPREAD + words[:, -1]
    return mix(value) >> np.uint64(64 - bits)


def build_searches(items: list[tuple[str | None, str | None]], window: int = WINDOW) -> list[WindowSearch]:
    """Searches for the windows of (item id, text) pairs, one for each window length."""
    by_size: dict[int, dict[tuple[bytes, ...], set[str]]] = defaultdict(lambda: defaultdict(set))
    at = 0
    for words in split_words(pa.array([text for _, text in items], pa.string()), ALPHANUMERIC):
        raw = words.data.tobytes().lower()
        for a, b in zip(words.first[:-1], words.first[1:], strict=True):
            own = [raw[s:e] for s, e in zip(words.start[a:b], words.end[a:b], strict=True)]
            name, size = items[at][0], min(window, len(own))
            for i in range(len(own) - size + 1 if own else 0):
                by_size[size][tuple(own[i:i + size])].update([name] if name is not None else [])
            at += 1
    return [WindowSearch.build(size, windows) for size, windows in sorted(by_size.items())]


def _search(searches: list[WindowSearch], texts: pa.Array, earlier: pa.Array | None = None) -> pa.Array:
    before = earlier.to_pylist() if earlier is not None else None
    n_words, spans, items = [], [], []
    at = 0
    for words in split_words(texts, ALPHANUMERIC):
        found: dict[int, list[tuple[int, int]]] = defaultdict(list)
        named: dict[int, set[str]] = defaultdict(set)
        for search in searches:
            first, which = search.occurrences(words)
            text = np.searchsorted(words.first, first, side="right") - 1
            for t, i, p in zip(text.tolist(), (first - words.first[text]).tolist(), which.tolist(), strict=True):
                found[t].append((i, i + search.size))
                named[t].update(search.items[p])
        for t, n in enumerate(np.diff(words.first).tolist()):
            old = before[at] if before else None
            if old:
                found[t] += zip(old["spans"][::2], old["spans"][1::2], strict=True)
                named[t].update(old["items"])
            n_words.append(n)
            spans.append(_merged(found[t]) if t in found else [])
            items.append(sorted(named[t]) if t in named else [])
            at += 1
    return pa.StructArray.from_arrays(
        [pa.array(n_words, pa.int64()), pa.array(spans, pa.list_(pa.int32())), pa.array(items, pa.list_(pa.string()))],
        ["n_words", "spans", "items"])


def _merged(ranges: list[tuple[int, int]]) -> list[int]:
    """Start and end of each stretch of words inside any range, one after another."""
    out: list[int] = []
    for a, b in sorted(ranges):
        if out and a <= out[-1]:
            out[-1] = max(out[-1], b)
        else:
            out += [a, b]
    return out


def with_benchmark_hits(documents: DataFrame, benchmark: DataFrame, text: str = "text", out: str = "hits",
                        window: int = WINDOW, part_bytes: int = PART_BYTES) -> DataFrame:
    """``documents`` with a struct ``out``: n_words; spans, the start and end of each
    stretch of words that lies inside occurrences; and items, the ids found.

    ``benchmark`` has item_id and text. Test sets beyond ``part_bytes`` of text are
    searched part by part, each pass adding to what the earlier ones found. A column
    of the name ``out`` is replaced.
    """
    rows = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, math.ceil(total / part_bytes))
    result = documents
    for k in range(parts):
        part = rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == k)
        searches = build_searches([tuple(r) for r in part.distinct().collect()], window)
        result = result.withColumn(out, _hits_column(searches, F.col(text), F.col(out) if k else None))
        if k < parts - 1:
            result = written(result, "benchmark-hits")
    return result


def _hits_column(searches: list[WindowSearch], text: Column, earlier: Column | None) -> Column:
    if earlier is None:
        @F.arrow_udf(HITS)
        def search(texts: pa.Array) -> pa.Array:
            return _search(searches, texts)

        return search(text)

    @F.arrow_udf(HITS)
    def search_on(texts: pa.Array, before: pa.Array) -> pa.Array:
        return _search(searches, texts, before)

    return search_on(text, earlier)


def hit_words(hits: Column) -> Column:
    """The number of words inside occurrences."""
    return F.aggregate(F.transform(hits["spans"], lambda at, i: F.when(i % 2 == 0, -at).otherwise(at)),
                       F.lit(0).cast("long"), lambda total, x: total + x)


def contamination_report(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: words, words inside benchmark passages, and the items found."""
    hits = F.col("hits")
    found = with_benchmark_hits(documents.select("doc_id", "text"), benchmark)
    return found.select(
        "doc_id", hits["n_words"].alias("n_words"), hit_words(hits).alias("n_hit"),
        F.size(hits["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(hits["items"], ","), 256).alias("items_sha256"),
        (F.size(hits["spans"]) > 0).alias("contaminated"))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without those that repeat a benchmark passage."""
    marked = with_benchmark_hits(documents, benchmark, out="_benchmark_hits")
    return marked.where(F.size("_benchmark_hits.spans") == 0).select(*documents.columns)
