"""How far the word use of sources differs, from each other and from their language.

Each language keeps the terms that enough of its documents hold. A group (one source in
one language), and the language as a whole, gives every kept term a share in billionths,
smoothed so that a term that the group never uses has a small share too, its baseline.
Two groups differ by the sum, over all kept terms, of how far their shares lie apart.

That sum is a sparse matrix product, worked out row by row. The terms of a language are
dealt to blocks. Inside a block an index lists, for each term, the groups that use it,
and each group scatters its own terms through that index into one dense array with a
place per other group. So no pair of uses of a term is ever emitted, only one sum per
block and pair of groups. The index holds only terms that a group uses; what both
baselines add for the others follows from counts.

All arithmetic is exact. Null texts, languages and sources are empty ones, and a group
without terms still has its baselines. Repeated rows count one by one. An empty table
gives an empty report.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import written

#: A language keeps terms that at least this many of its documents hold.
LEAST_DOCUMENTS = 30
SMOOTHING = 5
#: Terms listed for each group.
TOP_TERMS = 50
#: Uses of terms by groups that one block holds, about.
BLOCK_USES = 500_000
#: Pairs of groups that one task of a block works out at most, about.
STRIPE_PAIRS = 2_000_000
#: Different terms that a task counts before it passes them on.
HELD_TERMS = 400_000
COUNTS = "lang string, source string, term string, n long, docs long"
#: Lower-cases A-Z and turns every other byte that no term holds into a space.
_TERM_BYTES = bytes(b + 32 if 0x41 <= b <= 0x5A else b if 0x61 <= b <= 0x7A or b >= 0x80 else 0x20 for b in range(256))


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of terms by group, and the documents that hold them, added up as far
    as one task's memory goes. A group's row without a term says that it exists."""
    uses: dict[tuple, Counter] = defaultdict(Counter)
    holders: dict[tuple, Counter] = defaultdict(Counter)

    def rows() -> pa.RecordBatch:
        table = [(*group, term, n, holders[group][term]) for group, terms in uses.items() for term, n in terms.items()]
        table += [(*group, None, 0, 0) for group in uses]
        uses.clear()
        holders.clear()
        lang, source, term, n, docs = zip(*table, strict=True) if table else ((),) * 5
        return pa.RecordBatch.from_arrays(
            [pa.array(lang, pa.string()), pa.array(source, pa.string()), pa.array(term, pa.binary()).cast(pa.string()),
             pa.array(n, pa.int64()), pa.array(docs, pa.int64())], ["lang", "source", "term", "n", "docs"])

    for batch in batches:
        for lang, source, text in zip(*(batch.column(c) for c in ("lang", "source", "text")), strict=True):
            terms = text.as_buffer().to_pybytes().translate(_TERM_BYTES).split() if text.is_valid else []
            group = lang.as_py() or "", source.as_py() or ""
            uses[group].update(terms)
            holders[group].update(set(terms))
        if sum(map(len, uses.values())) > HELD_TERMS:
            yield rows()
    yield rows()


def term_counts(documents: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs) of all terms: runs of letters and of characters
    beyond ASCII, A-Z lower-cased. Each group has one row with a null term as well."""
    texts = documents.select(F.col("lang").cast("string"), F.col("source").cast("string"), "text")
    return texts.mapInArrow(_counted, COUNTS).groupBy("lang", "source", "term").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _share(n: Column, total: Column, terms: Column) -> Column:
    """A term's share in billionths, from 1 up. Decimals hold products that overflow a long."""
    part = (n + SMOOTHING).cast("decimal(19,0)") * F.lit(10**9).cast("decimal(10,0)")
    whole = (total + SMOOTHING * terms).cast("decimal(19,0)")
    return F.call_function("div", part, whole) + 1


def _block_sums(key: tuple, uses: pd.DataFrame, groups: pd.DataFrame) -> pd.DataFrame:
    """What the terms of one block add to the distances of one stripe of a language's
    groups to all others. Summed over blocks and both directions this is their distance.

    Terms that no group of a pair uses add the distance of the two baselines, which
    block 0 counts for every kept term. A term's users correct that: for a term that one
    group uses, by its share's distance to the other's baseline, and once more where
    both do.
    """
    lang, block, stripe = key
    groups = groups.sort_values("source", ignore_index=True)
    base, size = groups["base"].to_numpy(), len(groups)
    group = pd.Index(groups["source"]).get_indexer(uses["source"])
    term, share = pd.factorize(uses["term"])[0], uses["share"].to_numpy()
    # The index by term, and the rows by group.
    by_term = np.argsort(term, kind="stable")
    at = np.searchsorted(term[by_term], np.arange(term.max(initial=-1) + 2))
    users, shares = group[by_term], share[by_term]
    by_group = np.argsort(group, kind="stable")
    rows = np.searchsorted(group[by_group], np.arange(size + 1))
    found = []
    for g in range(stripe, size, int(groups["stripes"].iloc[0])):
        own = by_group[rows[g]:rows[g + 1]]
        between = np.abs(base - base[g])
        # All own terms against all baselines, from running sums of the sorted shares.
        ordered = np.sort(share[own])
        sums = np.concatenate([[0], np.cumsum(ordered)])
        below = np.searchsorted(ordered, base)
        apart = sums[-1] - 2 * sums[below] + (2 * below - len(own)) * base - len(own) * between
        # Own terms through the index to the later groups that use each as well.
        first, count = at[term[own]], at[term[own] + 1] - at[term[own]]
        places = np.arange(count.sum()) + np.repeat(first - np.cumsum(count) + count, count)
        later = users[places] > g
        peer, theirs, mine = users[places][later], shares[places][later], np.repeat(share[own], count)[later]
        np.add.at(apart, peer, np.abs(mine - theirs) - np.abs(mine - base[peer]) - np.abs(base[g] - theirs) + between[peer])
        if block == 0:
            apart[g + 1:] += groups["terms"].iloc[0] * between[g + 1:]
        found.append((np.full(size - 1, g), np.delete(np.arange(size), g), np.delete(apart, g)))
    g, peer, value = (np.concatenate(c) for c in zip(*found, strict=True))
    names = groups["source"].to_numpy()
    return pd.DataFrame({"lang": lang, "one": names[np.minimum(g, peer)], "other": names[np.maximum(g, peer)], "value": value})


def source_divergence(documents: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS,
                      block_uses: int = BLOCK_USES) -> DataFrame:
    """(lang, source, part, item, value, rank): for each group, part ``pair`` holds its
    distance to every other source of the language, and part ``term`` the terms that it
    uses more than the language does, up to ``top_terms`` of them."""
    counts = written(term_counts(documents), "term-counts")
    terms = written(counts.where("term IS NOT NULL").groupBy("lang", "term").agg(
        F.sum("n").alias("lang_n"), F.sum("docs").alias("docs")).where(F.col("docs") >= least_documents).drop("docs"), "terms")
    kept = counts.join(terms, ["lang", "term"])
    totals = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("lang_n").alias("lang_total"))
    sums = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("uses"))
    none = F.lit(0).cast("long")
    groups = counts.where("term IS NULL").select("lang", "source").join(sums, ["lang", "source"], "left") \
        .join(totals, "lang", "left").select(
            "lang", "source", *[F.coalesce(c, none).alias(c) for c in ("total", "uses", "terms", "lang_total")])
    lang = Window.partitionBy("lang")
    groups = written(groups.select(
        "lang", "source", "total", "terms", "lang_total",
        F.greatest(F.ceil(F.sum("uses").over(lang) / block_uses), F.lit(1)).alias("blocks"),
        F.ceil(F.count(F.lit(1)).over(lang) ** 2 / STRIPE_PAIRS).alias("stripes"),
        F.when(F.col("terms") > 0, _share(none, F.col("total"), F.col("terms"))).otherwise(none).alias("base")), "groups")

    shares = written(kept.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", F.pmod(F.xxhash64("term"), "blocks").alias("block"), "stripes",
        _share(F.col("n"), F.col("total"), F.col("terms")).alias("share"),
        _share(F.col("lang_n"), F.col("lang_total"), F.col("terms")).alias("lang_share")), "shares")
    more = shares.where("share > lang_share").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("share") - F.col("lang_share")).alias("value"))

    # Every block of a language meets all of its groups, also those that use none of its terms.
    stripe = F.explode(F.sequence(none, F.col("stripes") - 1)).alias("stripe")
    peers = groups.withColumn("block", F.explode(F.sequence(none, F.col("blocks") - 1))).select(
        "lang", "block", stripe, "source", "base", "terms", "stripes")
    uses = shares.select("lang", "block", stripe, "source", "term", "share")
    key = ["lang", "block", "stripe"]
    pairs = uses.groupBy(*key).cogroup(peers.groupBy(*key)).applyInPandas(
        _block_sums, "lang string, one string, other string, value long").groupBy("lang", "one", "other").agg(F.sum("value").alias("value"))
    both_ways = F.explode(F.array(F.struct(F.col("one").alias("source"), F.col("other").alias("item")),
                                  F.struct(F.col("other").alias("source"), F.col("one").alias("item"))))
    pairs = pairs.select("lang", "value", both_ways.alias("_p")).select(
        "lang", "_p.source", F.lit("pair").alias("part"), "_p.item", "value")

    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = pairs.withColumn("rank", F.row_number().over(order))
    return ranked.unionByName(more.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms))
