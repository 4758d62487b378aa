"""Packing documents into training sequences of a fixed number of tokens.

``token_pieces`` encodes texts and cuts those beyond the sequence length;
``pack`` puts pieces into sequences by minimum bin slack: for each sequence, a
subset-sum search over the lengths still at hand finds the fullest combination,
which is then taken away. Only the number of pieces of each length matters for
this, a table no longer than a sequence, so the search runs on these counts, takes
a combination as often as it can, and Spark deals the pieces out to the places.

Null and empty texts become a single end token. Repeated rows are packed each.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import written
from .tokens import encoder

SEQUENCE_TOKENS = 1024
END_TOKEN = 2
#: Pieces of one length are numbered in groups of about this many rows.
GROUP_ROWS = 100_000


def token_pieces(documents: DataFrame, vocabulary: str | None = None, size: int = SEQUENCE_TOKENS,
                 end_token: int = END_TOKEN, keep_ids: bool = True) -> DataFrame:
    """Per piece: doc_id, piece, start, length, ids_crc32 and, if asked for, input_ids.

    A document is its ids and the end token. One longer than ``size`` is cut into
    pieces of that size, of which the first may be shorter.
    """
    fields = [("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())]
    fields += [("input_ids", pa.list_(pa.int32()))] if keep_ids else []

    @F.arrow_udf("array<struct<start:long,length:long,ids_crc32:long" + (",input_ids:array<int>" if keep_ids else "") + ">>")
    def cut(texts: pa.Array) -> pa.Array:
        encode = encoder(vocabulary)
        rows = []
        for text in texts:
            ids = np.array([*encode(text.as_py() or ""), end_token], dtype="<u4")
            row, at = [], 0
            while at < len(ids):
                to = at + ((len(ids) - at) % size or size)
                part = ids[at:to]
                row.append({"start": at, "length": to - at, "ids_crc32": zlib.crc32(part.tobytes())}
                           | ({"input_ids": part.astype(np.int32)} if keep_ids else {}))
                at = to
            rows.append(row)
        return pa.array(rows, pa.list_(pa.struct(fields)))

    pieces = documents.select("doc_id", F.posexplode(cut(F.col("text"))).alias("piece", "at"))
    return pieces.select("doc_id", "piece", "at.*")


def fullest_combinations(counts: dict[int, int], size: int) -> Iterator[tuple[dict[int, int], int]]:
    """Combinations of lengths to fill sequences with, and how often to take each.

    Each starts from the longest length at hand. A set of reachable sums, kept as
    the bits of a number and grown from long to short lengths, then shows how full
    the rest can get, and the combination is read back with few short pieces.
    """
    left = {length: n for length, n in counts.items() if n}
    while left:
        seed = max(left)
        room = size - seed
        mask = (1 << (room + 1)) - 1
        sums, steps = 1, []
        for length in sorted((x for x in left if x <= room), reverse=True):
            most = min(left[length] - (length == seed), room // length)
            steps.append((length, most, sums))
            taken = 1
            while most:
                step = min(taken, most)
                sums |= (sums << (length * step)) & mask
                most -= step
                taken *= 2
            if sums >> room & 1:
                break
        used = {seed: 1}
        target = sums.bit_length() - 1
        for length, most, before in reversed(steps):
            n = next(k for k in range(most + 1) if target >= k * length and before >> (target - k * length) & 1)
            if n:
                used[length] = used.get(length, 0) + n
                target -= n * length
        times = min(left[length] // n for length, n in used.items())
        yield used, times
        for length, n in used.items():
            left[length] -= n * times
            if not left[length]:
                del left[length]


def _places(counts: dict[int, int], size: int) -> dict[int, np.ndarray]:
    """For each length, rows (first rank, pieces per sequence, first sequence, offset)."""
    places: dict[int, list[tuple[int, int, int, int]]] = {length: [] for length in counts}
    dealt = dict.fromkeys(counts, 0)
    sequence = 0
    for used, times in fullest_combinations(counts, size):
        offset = 0
        for length, n in used.items():
            places[length].append((dealt[length], n, sequence, offset))
            dealt[length] += n * times
            offset += n * length
        sequence += times
    return {length: np.array(rows, dtype=np.int64) for length, rows in places.items()}


def _numbered(pieces: DataFrame, order: list[str], total: int) -> DataFrame:
    """Number the pieces of each length from 0, as ``_rank``, in groups of even size."""
    groups = max(1, math.ceil(total / GROUP_ROWS))
    grouped = pieces.withColumn("_group", F.pmod(F.xxhash64(*order), F.lit(groups)))
    sizes = grouped.groupBy("length", "_group").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("length", "_group", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    own = F.row_number().over(Window.partitionBy("length", "_group").orderBy(*order))
    return (grouped.withColumn("_own", own).join(sizes, ["length", "_group"])
            .withColumn("_rank", F.col("_before") + F.col("_own") - 1).drop("_group", "_own", "_before"))


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` (doc_id, piece, length, ...) with sequence_id and offset.

    The pieces of a sequence lie one after another from offset 0. ``length`` is
    from 1 to ``size``.
    """
    kept = written(pieces, "pieces")
    counts = {r["length"]: r["count"] for r in kept.groupBy("length").count().collect()}
    places = _places(counts, size)

    @F.arrow_udf("sequence_id long, offset long")
    def place(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        length, rank = lengths.to_numpy(zero_copy_only=False), ranks.to_numpy(zero_copy_only=False)
        sequence, offset = np.zeros(len(length), np.int64), np.zeros(len(length), np.int64)
        for one in np.unique(length):
            own, rows = length == one, places[int(one)]
            row = rows[np.searchsorted(rows[:, 0], rank[own], side="right") - 1]
            since = rank[own] - row[:, 0]
            sequence[own] = row[:, 2] + since // row[:, 1]
            offset[own] = row[:, 3] + since % row[:, 1] * one
        return pa.StructArray.from_arrays([pa.array(sequence), pa.array(offset)], ["sequence_id", "offset"])

    order = [c for c in ("doc_id", "piece", "start", "ids_crc32") if c in pieces.columns]
    placed = _numbered(kept, order, sum(counts.values())).withColumn("_place", place(F.col("length"), F.col("_rank")))
    return placed.select(*kept.columns, "_place.*")


def pack_documents(documents: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Where each piece of each document goes, without its token ids."""
    placed = pack(token_pieces(documents, vocabulary, keep_ids=False))
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
