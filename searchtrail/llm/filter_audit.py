"""How filters of a corpus interact: what each removes under every order of applying them.

Filters run one after another, so a document that fails several is removed by whichever
comes first, and a filter's own count depends on its place. Documents are reduced to how
many fail each combination of filters. The rest is small matrices: one row per
combination that holds 0 for each filter it fails and infinity for the others, and one
row per filter with its place in each order. Their min-plus product is the step at which
each combination is removed under each order, and all counts follow from it.

Documents that no filter fails are never removed. Repeated rows count one by one. A null
part is the empty string. An empty table gives an empty report.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REPORT = ("part string, filter_order string, step int, kept long, removed long, redundant long, "
          "unique_fails long, good_lost long, toxic_lost long, shapley long")
SPACE = r"[\x20\x09-\x0D]+"
LEAST_WORDS = 100
LEAST_DISTINCT_PERCENT = 80
MOST_CAPITALS_PERCENT = 10
MARKUP = r"[#$%&*|]"
#: The filter that looks for copies, after those that judge a text by itself.
COPY = "E"
#: More filters than this have too many orders to list.
MOST_FILTERS = 7


def text_filters(text: Column) -> dict[str, Column]:
    """Whether a text fails each filter that looks at it alone: too few words, too few
    distinct words, too many capitals, and characters of markup."""
    words = F.array_remove(F.split(text, SPACE), "")
    distinct = F.size(F.array_distinct(words))
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {"A": F.size(words) < LEAST_WORDS,
            "B": F.lit(100) * distinct < F.lit(LEAST_DISTINCT_PERCENT) * F.size(words),
            "C": F.lit(100) * capitals.cast("long") > F.lit(MOST_CAPITALS_PERCENT) * F.length(text).cast("long"),
            "D": text.rlike(MARKUP)}


def failure_counts(documents: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """How many documents of each ``part`` fail which filters: (part, fails, good, toxic, n).

    ``fails`` has a bit per filter, the first filter lowest. Texts are read once and leave
    their task only as a digest. Among equal texts all but those of the smallest doc_id
    are copies, a null id being the largest. Equal texts fail the same other filters, so
    they are first counted by digest and id, which spreads even a text that a third of
    the documents share; only one row per digest, part and label is then compared.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    alone = text_filters(text)
    bits = sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(alone.values())), F.lit(0))
    judged = documents.select("doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
                              bits.alias("fails"), F.unhex(F.sha2(text, 256)).alias("digest"))
    marks = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("good"),
        F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("toxic"))
    judged = judged.join(marks, "doc_id", "left").select(
        "part", "fails", "digest", F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id").alias("id"),
        F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic"))
    kind = ["digest", "part", "fails", "good", "toxic"]
    by_id = judged.groupBy(*kind, "id").agg(F.count(F.lit(1)).alias("n"))
    by_kind = by_id.groupBy(*kind).agg(F.sum("n").alias("n"), F.min(F.struct("id", "n")).alias("first"))
    smallest = by_kind.groupBy("digest").agg(F.min("first.id").alias("smallest"))
    originals = F.when(F.col("first.id") == F.col("smallest"), F.col("first.n")).otherwise(0)
    split = by_kind.join(smallest, "digest").select("part", "good", "toxic", F.explode(F.array(
        F.struct("fails", originals.alias("n")),
        F.struct((F.col("fails") + (1 << len(alone))).alias("fails"), (F.col("n") - originals).alias("n")))).alias("c"))
    counts = split.groupBy("part", F.col("c.fails").alias("fails"), "good", "toxic").agg(F.sum("c.n").alias("n"))
    return counts.where("n > 0")


def removal_steps(fails: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Min-plus product of ``fails`` (combinations x filters, true where failed) with
    ``places`` (filters x orders): the step that removes each combination under each
    order, one beyond the last step for none."""
    never = len(places)
    masks = np.where(fails, 0, never)
    return np.minimum((masks[:, :, None] + places[None]).min(axis=1), never)


def interaction_report(counts: DataFrame, filters: str) -> DataFrame:
    """One row per part, order of ``filters`` (a letter each) and step, from the result of
    ``failure_counts``. A part comes to one task as one row per combination and label."""
    k = len(filters)
    if not 0 < k <= MOST_FILTERS or len(set(filters)) != k:
        raise ValueError(f"name 1 to {MOST_FILTERS} different filters")
    orders = np.array(list(permutations(range(k))))
    places = np.argsort(orders, axis=1).T
    names = ["".join(filters[i] for i in order) for order in orders]

    def report(rows: pd.DataFrame) -> pd.DataFrame:
        fails = rows["fails"].to_numpy()[:, None] >> np.arange(k) & 1 == 1
        n = rows["n"].to_numpy()
        weights = np.stack([n, n * rows["good"].to_numpy(), n * rows["toxic"].to_numpy()])
        steps = removal_steps(fails, places)
        # Scatter the weights of all combinations to the step that removes them.
        lost = np.zeros((3, len(orders), k + 1), dtype=np.int64)
        which = np.broadcast_to(np.arange(len(orders)), steps.shape)
        for total, weight in zip(lost, weights, strict=True):
            np.add.at(total, (which, steps), np.broadcast_to(weight[:, None], steps.shape))
        removed = lost[0, :, :k]
        failing = (fails * n[:, None]).sum(axis=0)
        unique = (fails * (n * (fails.sum(axis=1) == 1))[:, None]).sum(axis=0)
        shapley = np.zeros(k, dtype=np.int64)
        np.add.at(shapley, orders, removed)
        table = {"kept": n.sum() - removed.cumsum(axis=1), "removed": removed, "redundant": failing[orders] - removed,
                 "unique_fails": unique[orders], "good_lost": lost[1, :, :k], "toxic_lost": lost[2, :, :k],
                 "shapley": shapley[orders]}
        return pd.DataFrame({"part": rows["part"].iloc[0], "filter_order": np.repeat(names, k),
                             "step": np.tile(np.arange(1, k + 1), factorial(k)), **{c: v.ravel() for c, v in table.items()}})

    return counts.groupBy("part").applyInPandas(report, REPORT)


def audit_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The interactions of the text filters and the copy filter, by language."""
    letters = "".join(text_filters(F.lit("")))
    return interaction_report(failure_counts(documents, labels), letters + COPY)
