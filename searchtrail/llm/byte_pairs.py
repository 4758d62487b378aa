"""Token ids of texts under a byte-level BPE vocabulary of ranks, and back.

A text is cut into pieces by the vocabulary's split pattern. A piece that is a token
is taken as it is. In any other piece the neighbouring tokens whose union has the
lowest rank merge first, the leftmost of equals, until no union is a token. A segment
tree over the piece's byte positions keeps that pair at its root: each merge changes
three leaves and the nodes above them, so a piece of a million equal bytes takes
n log n steps where a search for the next pair would take n squared.

Ids are packed as little-endian unsigned 32-bit integers, four bytes each, the form in
which token files are stored. A null or empty text gives no ids, and no text is cut.
Special tokens that a text spells out are ordinary text. ``with_token_ids`` keeps the
number of rows and all columns but the one it writes; an empty table stays empty.
"""

from __future__ import annotations

import base64
import functools
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"

#: Letters and numbers younger than Unicode 16. The vocabulary's splitter takes them for
#: symbols, so they must not join a run of letters or numbers here either.
YOUNG_LETTERS = (
    r"\u0558\u058B-\u058C\u088F\u0C5C\u0CDC\u208F\u209D-\u209F\uA7CE-\uA7CF\uA7D2\uA7D4\uA7DD\uA7E2\uA7F1"
    r"\uAB6C-\uAB6D\U000107BB-\U000107BF\U00010940-\U00010959\U00010EC5-\U00010EC7\U00010ED9-\U00010EEE"
    r"\U00011B0A\U00011DB0-\U00011DDB\U00011DF1\U00016EA0-\U00016EB8\U00016EBB-\U00016ED3\U00016FF2-\U00016FF3"
    r"\U000187F8-\U000187FF\U00018CD6-\U00018CDA\U00018D09-\U00018D20\U00018D80-\U00018DF2\U00018E00-\U00019191"
    r"\U000191A0-\U000191D2\U0001B123-\U0001B128\U0001B168\U0001D6A6\U0001DF1F-\U0001DF24\U0001DF2B-\U0001DF81"
    r"\U0001DF90-\U0001DF96\U0001DFCD-\U0001DFFF\U0001E6C0-\U0001E6DE\U0001E6E0-\U0001E6E2\U0001E6E4-\U0001E6E5"
    r"\U0001E6E7-\U0001E6ED\U0001E6F0-\U0001E6F4\U0001E6FE-\U0001E6FF\U0002B73A-\U0002B73F\U0002B81E"
    r"\U0002CEA2-\U0002CEAD\U000323B0-\U00033479\U0003D000-\U0003FC3F")
YOUNG_NUMBERS = r"\U00011DE0-\U00011DE9\U0001246F\U00012475-\U0001247F\U00012550-\U00012686\U00016FF4-\U00016FF6"
_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?{letter}+| ?{number}+| ?{symbol}+|\s+(?!\S)|\s+"
SPLIT = regex.compile(_PATTERN.format(letter=r"\p{L}", number=r"\p{N}", symbol=r"[^\s\p{L}\p{N}]"))
SPLIT_YOUNG = regex.compile(_PATTERN.format(
    letter=rf"[\p{{L}}--[{YOUNG_LETTERS}]]", number=rf"[\p{{N}}--[{YOUNG_NUMBERS}]]",
    symbol=rf"(?:[^\s\p{{L}}\p{{N}}]|[{YOUNG_LETTERS}{YOUNG_NUMBERS}])"), regex.V1)
_HAS_YOUNG = re.compile(f"[{YOUNG_LETTERS}{YOUNG_NUMBERS}]")

#: Pieces up to this many bytes are merged many at a time and remembered, at most this many.
SHORT_PIECE = 32
REMEMBERED = 500_000
#: Characters of text whose pieces are held at once.
SLICE_CHARS = 2_000_000
_NO_PAIR = 1 << 62


class PairTree:
    """The lowest-ranked neighbouring pair of one sequence, by segment tree.

    Leaf ``i`` stands for the pair that starts at byte ``i`` and holds its rank and
    position as one number, so that the smallest number at the root is the leftmost
    pair of the lowest rank.
    """

    def __init__(self, ranks: list[int | None]):
        self.size = 1 << max(1, (len(ranks) - 1).bit_length())
        leaves = [_NO_PAIR if r is None else r * self.size + i for i, r in enumerate(ranks)]
        nodes = [_NO_PAIR] * self.size + leaves + [_NO_PAIR] * (self.size - len(leaves))
        for i in range(self.size - 1, 0, -1):
            nodes[i] = min(nodes[2 * i], nodes[2 * i + 1])
        self.nodes = nodes

    def first(self) -> int | None:
        """Where the pair to merge next starts, None if no pair is left."""
        return None if self.nodes[1] == _NO_PAIR else self.nodes[1] % self.size

    def put(self, at: int, rank: int | None) -> None:
        nodes, i = self.nodes, at + self.size
        nodes[i] = _NO_PAIR if rank is None else rank * self.size + at
        while i > 1:
            low = min(nodes[i], nodes[i ^ 1])
            i >>= 1
            if nodes[i] == low:
                break
            nodes[i] = low


class Vocabulary:
    """Encodes and decodes texts; remembers the ids of short pieces."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file) if token}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.known: dict[str, bytes] = {}
        self._bytes = np.array([self.ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        # All ways to put a token together from two, as one sorted number per pair.
        self._base = max(self.tokens) + 1
        pairs = sorted((self.ranks[t[:i]] * self._base + self.ranks[t[i:]], rank) for t, rank in self.ranks.items()
                       for i in range(1, len(t)) if t[:i] in self.ranks and t[i:] in self.ranks)
        self._pairs, self._unions = np.array([*pairs, (_NO_PAIR, _NO_PAIR)], dtype=np.int64).T.copy()

    def merge(self, piece: bytes) -> list[int]:
        """The ids of one piece of any length."""
        ranks, n = self.ranks, len(piece)
        if piece in ranks:
            return [ranks[piece]]
        # The token that starts at byte i ends before after[i] and follows the one at before[i].
        after, before = list(range(1, n + 1)), list(range(-1, n))
        tree = PairTree([ranks.get(piece[i:i + 2]) for i in range(n - 1)])
        while (at := tree.first()) is not None:
            gone = after[at]
            end = after[at] = after[gone]
            before[end] = at
            if gone < n - 1:
                tree.put(gone, None)
            tree.put(at, ranks.get(piece[at:after[end]]) if end < n else None)
            if at:
                tree.put(before[at], ranks.get(piece[before[at]:end]))
        ids, at = [], 0
        while at < n:
            ids.append(ranks[piece[at:after[at]]])
            at = after[at]
        return ids

    def _union(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The ranks of the tokens that pairs of tokens make, _NO_PAIR for none."""
        pair = left * self._base + right
        at = np.searchsorted(self._pairs, pair)
        return np.where(self._pairs[at] == pair, self._unions[at], _NO_PAIR)

    def merge_short(self, pieces: list[bytes], width: int) -> list[bytes]:
        """Packed ids of pieces of 2 to ``width`` bytes, a power of two.

        The same segment tree as in ``merge``, one per row of an array. Each round
        merges the first pair of every piece that still has one.
        """
        size = np.array([len(p) for p in pieces])
        text = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), dtype=np.uint8).reshape(-1, width)
        place = np.arange(width)
        ids = np.where(place < size[:, None], self._bytes[text], -1)
        nodes = np.full((len(pieces), 2 * width), _NO_PAIR)
        first = self._union(ids[:, :-1], ids[:, 1:])
        nodes[:, width:-1] = np.where((first < _NO_PAIR) & (ids[:, 1:] >= 0), first * width + place[:-1], _NO_PAIR)
        level = width
        while level > 1:
            level //= 2
            nodes[:, level:2 * level] = nodes[:, 2 * level:4 * level].reshape(len(pieces), level, 2).min(axis=2)
        after, before = np.tile(place + 1, (len(pieces), 1)), np.tile(np.arange(-1, width - 1), (len(pieces), 1))
        # One number addresses a row's byte in the flat arrays, twice it a node of its tree.
        ids_at, after_at, before_at, tree = (a.reshape(-1) for a in (ids, after, before, nodes))
        row, end_of = np.arange(len(pieces)) * width, size
        while True:
            top = tree[2 * row + 1]
            some = top < _NO_PAIR
            if not some.all():
                row, end_of, top = row[some], end_of[some], top[some]
            if not len(row):
                break
            token, at = top // width, top % width
            here = row + at
            gone = after_at[here]
            end = after_at[row + gone]
            after_at[here] = end
            ids_at[here], ids_at[row + gone] = token, -1
            inner = end < end_of
            follower = row + np.where(inner, end, at)
            before_at[follower[inner]] = at[inner]
            earlier = np.maximum(before_at[here], 0)
            right = np.where(inner, self._union(token, ids_at[follower]), _NO_PAIR)
            left = np.where(at > 0, self._union(ids_at[row + earlier], token), _NO_PAIR)
            root, spots = 2 * row, [gone + width, earlier + width, at + width]
            tree[root + spots[0]] = _NO_PAIR
            for spot, rank in zip(spots[1:], (left, right), strict=True):
                tree[root + spot] = np.where(rank < _NO_PAIR, rank * width + spot - width, _NO_PAIR)
            for _ in range(width.bit_length() - 1):
                spots = [spot >> 1 for spot in spots]
                for spot in spots:
                    below = root + 2 * spot
                    tree[root + spot] = np.minimum(tree[below], tree[below + 1])
        live = ids >= 0
        packed = ids[live].astype("<u4").tobytes()
        ends = 4 * np.cumsum(live.sum(axis=1))
        return [packed[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)]

    def _learn(self, pieces: set[str]) -> list[str]:
        """Have the ids of all ``pieces`` in ``known``; return the long ones, to be forgotten."""
        new = [p for p in pieces if p not in self.known]
        if len(self.known) + len(new) > REMEMBERED:
            self.known.clear()
            new = list(pieces)
        whole = self.ranks.get
        short: dict[int, list[str]] = {}
        long = []
        for piece in new:
            data = piece.encode()
            rank = whole(data)
            if rank is not None:
                self.known[piece] = rank.to_bytes(4, "little")
            elif len(data) > SHORT_PIECE:
                self.known[piece] = np.array(self.merge(data), dtype="<u4").tobytes()
                long.append(piece)
            else:
                short.setdefault((len(data) - 1).bit_length(), []).append(piece)
        for bits, group in short.items():
            self.known.update(zip(group, self.merge_short([p.encode() for p in group], 1 << max(2, bits)), strict=True))
        return long

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The packed ids of each text."""
        held: list[list[str]] = []
        chars = 0
        for text in texts:
            held.append(_split(text) if text else [])
            chars += len(text or "")
            if chars > SLICE_CHARS:
                yield from self._joined(held)
                held, chars = [], 0
        yield from self._joined(held)

    def _joined(self, texts: list[list[str]]) -> Iterator[bytes]:
        long = self._learn(set().union(*texts))
        for pieces in texts:
            yield b"".join(map(self.known.__getitem__, pieces))
        for piece in long:
            del self.known[piece]

    def decode(self, ids: bytes | None) -> bytes:
        """The bytes that packed ids stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids or b"", dtype="<u4").tolist()))


def _split(text: str) -> list[str]:
    try:  # Latin-1 has no young letters, and encoding is quicker than looking for them.
        text.encode("latin-1")
        young = None
    except UnicodeEncodeError:
        young = _HAS_YOUNG.search(text)
    return (SPLIT_YOUNG if young else SPLIT).findall(text)


@functools.lru_cache(maxsize=2)
def vocabulary(path: str | None = None) -> Vocabulary:
    """The vocabulary at ``path``, read once per worker. Without a path it is looked up
    in the folder that the environment variable TOKENIZER_DIR names."""
    return Vocabulary(path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))


def token_ids(text: Column, path: str | None = None) -> Column:
    """The packed ids of a text column."""
    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        return pa.array(vocabulary(path).encode(t.as_py() for t in texts), pa.binary())

    return encode(text)


def decoded(ids: Column, path: str | None = None) -> Column:
    """The UTF-8 bytes that a column of packed ids stands for."""
    @F.arrow_udf("binary")
    def decode(packed: pa.Array) -> pa.Array:
        known = vocabulary(path)
        return pa.array([known.decode(p.as_py()) for p in packed], pa.binary())

    return decode(ids)


def with_token_ids(documents: DataFrame, path: str | None = None, text: str = "text", out: str = "ids") -> DataFrame:
    """``documents`` with the packed ids of their texts in column ``out``."""
    return documents.withColumn(out, token_ids(F.col(text), path))


def round_trip_report(documents: DataFrame, path: str | None = None) -> DataFrame:
    """Per document, the number and digest of its ids and the digest of what they decode to."""
    encoded = with_token_ids(documents.select("doc_id", "text"), path).select("doc_id", "ids")
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2(decoded(F.col("ids"), path), 256).alias("decoded_sha256"))
