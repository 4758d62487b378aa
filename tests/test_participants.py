"""The per-participant state of the metrics stream. All activity is made up."""

import os
import random
import tempfile
from collections import namedtuple

import pytest
from searchtrail.functions.columns import KIND_RANK
from searchtrail.streaming import participants

Record = namedtuple("Record", "kind url study_id event_ms rank partition offset word counts")


class Store(dict):
    """The part of a map state that the metrics use."""

    containsKey, getValue, updateValue = dict.__contains__, dict.__getitem__, dict.__setitem__


def _records(rng):
    words = {"visit": ["PageEnter", "PageExit", "pageenter"], "bookmark": ["Bookmark", "Unbookmark", "Other"],
             "query": ["plain", "it's"], "app_event": ["ChallengeStarted", "Scroll"], "keystroke": [None]}
    for offset in range(rng.randint(1, 40)):
        kind = rng.choice(list(KIND_RANK))
        at = rng.choice([rng.randrange(20) * 500, rng.randrange(10**9), -rng.randrange(10**6)])
        yield Record(kind, rng.choice(["/page/a", "/page/b", "/session/search", "/search-result"]), rng.choice(["s1", None]),
                     at, KIND_RANK[kind], 0, offset, rng.choice(words[kind]), rng.random() < 0.8)


def _state_after(portions):
    store = Store()
    for portion in portions:
        participant = participants.Participant(participants.Nodes(store))
        for record in portion:
            participant.apply(record)
        participant.finish()
    return participant.totals["told"], participant.totals["study"]


def test_order_portions_and_copies_do_not_matter():
    rng = random.Random(1)
    for _ in range(300):
        records = list(_records(rng))
        want = _state_after([sorted(records, key=lambda r: (r.event_ms, r.rank, r.offset))])
        shuffled = records + rng.choices(records, k=5)
        rng.shuffle(shuffled)
        cut = rng.randrange(len(shuffled))
        assert _state_after([shuffled[:cut], shuffled[cut:]]) == want


def test_sequence_finds_neighbours():
    rng, nodes, rows = random.Random(2), participants.Nodes(Store()), []
    sequence = participants.Sequence(nodes, "s")
    for _ in range(600):
        row = [rng.choice([rng.randrange(100_000), rng.randrange(10**12)]), rng.randrange(3)]
        if row in rows and rng.random() < 0.7:
            sequence.remove(row)
            rows.remove(row)
        else:
            assert sequence.add(row) == (row not in rows)
            rows = sorted([*rows, row]) if row not in rows else rows
        other = rng.choice([row, [rng.randrange(10**12), 0]])
        assert sequence.before(other) == max((r for r in rows if r < other), default=None)
        assert sequence.after(other) == min((r for r in rows if r > other), default=None)
        assert (sequence.first(), sequence.last()) == ((rows[0], rows[-1]) if rows else (None, None))


def _files(session, folder):
    for kind, raw in session.raw.items():
        raw.coalesce(1).write.mode("append").parquet(os.path.join(folder, kind))
    return {kind: os.path.join(folder, kind) for kind in session.raw}
