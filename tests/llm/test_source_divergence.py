"""Source divergence against a plain version that compares every pair term by term.
All texts are made up."""

import random
import re
from collections import Counter, defaultdict

from searchtrail.llm import source_divergence

LOWER = {i: i + 32 for i in range(65, 91)}


def plain_divergence(rows, least, top):
    uses, holders = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = [t.translate(LOWER) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        uses[lang or "", source or ""].update(terms)
        holders[lang or ""].update(set(terms))
    out = []
    for lang in holders:
        kept = [t for t, n in holders[lang].items() if n >= least]
        counts = {source: c for (own, source), c in uses.items() if own == lang}

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 5) // (total + 5 * len(kept)) for t in kept}

        whole = shares(sum(counts.values(), Counter()))
        own = {source: shares(c) for source, c in counts.items()}
        for source, p in own.items():
            pairs = {o: sum(abs(p[t] - q[t]) for t in kept) for o, q in own.items() if o != source}
            more = {t: p[t] - whole[t] for t in kept if counts[source][t] and p[t] > whole[t]}
            for part, values, most in (("pair", pairs, len(pairs)), ("term", more, top)):
                ranked = sorted(values.items(), key=lambda v: (-v[1], v[0].encode()))[:most]
                out += [(lang, source, part, item, value, rank) for rank, (item, value) in enumerate(ranked, 1)]
    return sorted(out)


def _rows():
    rng = random.Random(7)
    words = ["Apple", "apple", "PEAR", "é", "É", "中文", "x1y", "don't", "plum", "fig", "Ünder"]
    rows = [(rng.choice(["en", "de", None, ""]), f"s{rng.randrange(6)}", " ".join(rng.choices(words, k=rng.randrange(9))))
            for _ in range(300)]
    return rows + [("en", None, None), ("en", "quiet", "123 $$"), ("lone", "s1", "apple"), ("en", "s1", "pear " * 20000)] + rows[:3]


def test_equals_plain_comparison(spark, monkeypatch):
    rows = _rows()
    documents = spark.createDataFrame(rows, "lang string, source string, text string").selectExpr("*", "1 AS n", "2 AS value")
    for least, top, block in ((1, 3, 10**6), (30, 50, 4)):
        got = source_divergence.source_divergence(documents, least, top, block)
        assert sorted(map(tuple, got.collect())) == plain_divergence(rows, least, top)
    monkeypatch.setattr(source_divergence, "STRIPE_PAIRS", 10)
    monkeypatch.setattr(source_divergence, "HELD_TERMS", 5)
    got = source_divergence.source_divergence(documents, 2, 50, 7)
    assert sorted(map(tuple, got.collect())) == plain_divergence(rows, 2, 50)


def test_no_documents(spark):
    empty = spark.createDataFrame([], "lang string, source string, text string")
    assert source_divergence.source_divergence(empty).count() == 0
