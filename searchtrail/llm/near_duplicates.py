"""Near-duplicate documents: groups linked by the similarity of their word shingles.

1. Equal shingle sets count as one. Each set gets a SetSketch of its shingles.
2. Sets that agree in a band of registers are candidates. In small bands these are
   all pairs. In a larger band only pairs with its hub are, the set that shares most
   bands with others, so that a huge group of copies costs one pair per copy.
3. Candidates that the sketches call unlikely are dropped, with a wide margin; the
   others are linked or not by their full sets.
4. Copies that no hub of a group links to it can still be linked to some of the group
   or to each other. Such a pair must share some of what sets both apart from the
   group's centre, so it is found through the rare ones of those differences.
5. Groups are the connected components of the links.

A text without words has an empty set and no links; null counts as such a text. A
text with fewer words than a shingle has its whole sequence as its only shingle.
Rows without a doc_id are linked with nothing: their component is null and they are
kept. Repeated rows get the same answer each.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType

from ..session import written
from .components import connected_components
from .setsketch import REGISTERS, band_keys, likely_similarity, sketch
from .words import NON_SPACE, mix, shingle_sets, split_words

SHINGLE_WORDS = 5
#: Least similarity of linked documents, in percent.
PERCENT = 80
#: Bands with at most so many sets compare all pairs; larger ones go through a hub.
SMALL_BAND = 16
#: Margins for estimates from sketches, whose standard error is below 0.04: a set that
#: looks less similar than the first two isn't 0.8 or 0.6 similar, and one that looks
#: more similar than the last is linked to its hub, so that no stranger can be near it.
LINK_ESTIMATE, HUB_ESTIMATE, LOOSE_ESTIMATE = 0.64, 0.44, 0.94


def _node(shingles: np.ndarray) -> int:
    """A 64-bit name for a set of shingles."""
    return int(mix(mix(shingles).sum(keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0])


def _summaries(shingle: int):
    @F.arrow_udf("n_shingles long, node long, registers binary")
    def summarise(texts: pa.Array) -> pa.Array:
        sizes, nodes, registers = [], [], []
        for words in split_words(texts, NON_SPACE):
            for shingles in shingle_sets(words, shingle):
                sizes.append(len(shingles))
                nodes.append(_node(shingles))
                registers.append(sketch(shingles).tobytes())
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), pa.array(registers, pa.binary())],
            ["n_shingles", "node", "registers"])

    return summarise


def _full_sets(shingle: int):
    @F.arrow_udf("node long, elements array<long>")
    def full(texts: pa.Array) -> pa.Array:
        sets = [s for words in split_words(texts, NON_SPACE) for s in shingle_sets(words, shingle)]
        return pa.StructArray.from_arrays(
            [pa.array([_node(s) for s in sets], pa.int64()),
             pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))], ["node", "elements"])

    return full


def _registers(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype="<u2").reshape(len(column), REGISTERS)


@F.arrow_udf(ArrayType(LongType()))
def _bands(registers: pa.Array) -> pa.Array:
    keys = band_keys(_registers(registers)).view(np.int64)
    return pa.array(list(keys), pa.list_(pa.int64()))


@F.arrow_udf(DoubleType())
def _estimate(a: pa.Array, b: pa.Array, size_a: pa.Array, size_b: pa.Array) -> pa.Array:
    return pa.array(likely_similarity(_registers(a), _registers(b), size_a.to_numpy(), size_b.to_numpy()))


def _counts(one: str, other: str) -> tuple[Column, Column]:
    """The sum of the sizes of two sets, and the number of elements only one has."""
    both = F.size(one) + F.size(other)
    return both, both - 2 * F.size(F.array_intersect(one, other))


def _linked(both: Column, apart: Column, percent: int) -> Column:
    """Whether sets are similar, from the sum of their sizes and the number of
    elements that only one of them has."""
    return 100 * (both - apart) >= percent * (both + apart)


def _grouped(documents: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Per row of ``documents``: doc_id, digest of the text, n_shingles, and for sets
    that can be linked the set that stands for the group and its smallest doc_id."""
    rows = written(documents.select("doc_id", F.xxhash64("text").alias("digest"), _summaries(shingle)(F.col("text")).alias("s"))
                   .select("doc_id", "digest", "s.*"), "summaries")
    known = rows.where("doc_id is not null and n_shingles > 0")
    labels = known.groupBy("node").agg(F.min("doc_id").alias("label"))
    sets = known.select("node", "n_shingles", "registers").dropDuplicates(["node"])
    components = connected_components(_links(documents, sets, labels, shingle, percent))
    smallest = components.join(labels, "node").groupBy("component").agg(F.min("label").alias("smallest"))
    linked = components.join(smallest, "component").select("node", "component", "smallest")
    groups = written(labels.join(linked, "node", "left").select(
        "node", F.coalesce("component", "node").alias("group"), F.coalesce("smallest", "label").alias("smallest")), "groups")
    joined = rows.select("doc_id", "digest", "n_shingles", "node").join(groups, "node", "left")
    free = F.col("doc_id").isNull() | (F.col("n_shingles") == 0)
    return joined.select("doc_id", "digest", "n_shingles", F.when(~free, F.col("group")).alias("group"),
                         F.when(~free, F.col("smallest")).alias("smallest"))


def near_duplicates(documents: DataFrame, shingle: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """Per row of ``documents`` (doc_id, text): doc_id, n_shingles, component_id, the
    smallest doc_id of its group, and kept, whether this is the row's own.

    Bands are laid out for similarities from 80 percent on.
    """
    component = F.coalesce("smallest", "doc_id")
    return _grouped(documents, shingle, percent).select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def drop_near_duplicates(documents: DataFrame, shingle: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """``documents`` with one row of each group, that with the smallest doc_id. Rows
    without an id or without words all stay, and so does every further column, whatever
    its name."""
    grouped = _grouped(documents, shingle, percent).where("group is not null")
    chosen = grouped.groupBy("group").agg(F.min(F.struct("doc_id", "digest")).alias("row")).select("row.*").distinct()
    marked = documents.select("doc_id", "text", F.xxhash64("text").alias("digest"), F.struct(*map(_quoted, documents.columns)).alias("row"))
    free = F.col("doc_id").isNull() | ~F.coalesce(F.col("text"), F.lit("")).rlike(r"[^\x20\x09-\x0D]")
    stay = marked.where(~free).drop("text").join(chosen, ["doc_id", "digest"], "left_semi").dropDuplicates(["doc_id", "digest"])
    return stay.select("row.*").union(documents.where(free))


def _quoted(name: str) -> Column:
    """The column of exactly this name, dots and quotes included."""
    return F.col("`" + name.replace("`", "``") + "`")


def _links(documents: DataFrame, sets: DataFrame, labels: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Pairs (a, b) of sets whose links connect all that are similar enough."""
    keyed = sets.select("node", F.explode(_bands("registers")).alias("band"))
    shared = written(keyed.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "shared-bands")
    members = written(keyed.join(shared, "band"), "band-members")
    large = members.where(F.col("n") > SMALL_BAND)
    reach = members.groupBy("node").agg(F.sum("n").alias("reach"))
    hubs = written(large.join(reach, "node").groupBy("band")
                   .agg(F.max_by("node", F.struct("reach", "node")).alias("hub")), "hubs")
    spokes = written(large.join(hubs, "band").where("hub <> node").select("band", "hub", "node"), "spokes")

    around = written(_with_estimates(spokes.select(F.col("hub").alias("a"), F.col("node").alias("b")).distinct(), sets),
                     "hub-estimates")
    spread = spokes.join(around.select(F.col("a").alias("hub"), F.col("b").alias("node"), "estimate"), ["hub", "node"])
    strangers = spread.where(F.col("estimate") < HUB_ESTIMATE).select("band", "node")
    loose = spread.where(F.col("estimate") < LOOSE_ESTIMATE).select("band", "node")
    small = members.where(F.col("n") <= SMALL_BAND).select("band", "node")
    direct = _pairs(small, small).union(_pairs(strangers, loose)).distinct()
    likely = _with_estimates(direct, sets).where(F.col("estimate") >= LINK_ESTIMATE)
    pairs = written(around.where(F.col("estimate") >= HUB_ESTIMATE).select("a", "b", F.lit(True).alias("hub"))
                    .union(likely.select("a", "b", F.lit(False))), "pairs")
    full = _elements(documents, pairs, labels, shingle)
    links = written(_with_sets(pairs, full).where(_linked(*_counts("a_set", "b_set"), percent)).select("a", "b"), "links")
    close = pairs.where("hub").select(F.col("a").alias("hub"), F.col("b").alias("node"))
    around = _around_centres(close, connected_components(links), reach)
    return links.union(_links_past_centres(_with_sets(around, full), percent))


def _pairs(some: DataFrame, others: DataFrame) -> DataFrame:
    """Pairs of sets that share a band, one of them from either side."""
    right = others.select("band", F.col("node").alias("other"))
    return some.join(right, "band").where("node <> other").select(
        F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct()


def _with_estimates(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    one, other = (sets.select(F.col("node").alias(x), F.col("n_shingles").alias(f"{x}_n"),
                              F.col("registers").alias(f"{x}_registers")) for x in "ab")
    return pairs.join(one, "a").join(other, "b").select(
        "a", "b", _estimate("a_registers", "b_registers", "a_n", "b_n").alias("estimate"))


def _elements(documents: DataFrame, pairs: DataFrame, labels: DataFrame, shingle: int) -> DataFrame:
    """The full sets of all nodes in ``pairs``, made again from one text of each."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(labels, "node")
    texts = documents.select("doc_id", "text").join(wanted.select(F.col("label").alias("doc_id")).distinct(), "doc_id")
    full = texts.select(_full_sets(shingle)(F.col("text")).alias("s")).select("s.*")
    return written(full.dropDuplicates(["node"]), "full-sets")


def _with_sets(pairs: DataFrame, full: DataFrame) -> DataFrame:
    one, other = (full.select(F.col("node").alias(x), F.col("elements").alias(f"{x}_set")) for x in "ab")
    return pairs.join(one, "a").join(other, "b")


def _around_centres(close: DataFrame, groups: DataFrame, reach: DataFrame) -> DataFrame:
    """Pairs (a, b) of a group's centre and a set b that was compared with any hub of
    the group, for groups that left some of these out; with b's own group.

    The centre is the hub that shares most bands with others. In a group of edited
    copies that is the original or close to it, so few sets differ from it alike.
    """
    groups = written(groups, "first-groups")
    of = lambda node: groups.select(F.col("node").alias(node), F.col("component").alias(f"{node}_group"))
    met = written(close.join(of("hub"), "hub", "left").join(of("node"), "node", "left").select(
        "hub", "node", F.coalesce("hub_group", "hub").alias("group"), F.coalesce("node_group", "node").alias("own")), "met")
    centres = met.join(reach.withColumnRenamed("node", "hub"), "hub").groupBy("group").agg(
        F.max_by("hub", F.struct("reach", "hub")).alias("a"), F.max(F.col("own") != F.col("group")).alias("open"))
    centres = written(centres.where("open").select("group", "a"), "centres")
    return (met.select("group", F.col("node").alias("b"), "own").distinct().join(centres, "group").where("a <> b")
            .select("a", "b", "own", (F.col("own") != F.col("group")).alias("outside")))


def _links_past_centres(pairs: DataFrame, percent: int) -> DataFrame:
    """Links of sets outside a group with its centre ``a`` and with all sets around it.

    A set x differs from the centre h in D(x), elements that only one of them has. Then
    x and y differ in |D(x)| + |D(y)| - 2 |D(x) & D(y)| elements, of which a link allows
    r (|x| + |y|), where r = (100 - percent) / (100 + percent). So for a link of y with an
    x that isn't linked to the centre, D(x) and D(y) share

    * more than (|D(y)| - r (|y| - |h|)) / 2 elements, since |D(x)| > r (|x| + |h|), and
    * at least |D(x)| - (100 / percent - 1) |x|, since |D(y)| isn't less than what is shared.

    Where so many are shared, one of them is among the rarest of either set, of which only
    the others can be left out. An edit that many copies have in common thus counts only
    for copies that have little else. And where the first of the shared ones, by rarity,
    stands late in D(x), too few can follow: from there on, D(x) must have half the sum of
    both sets' excess, |D(x)| - r |x|, which bounds the excess of y.
    """
    ratio = (100 - percent) / (100 + percent)
    slack = 1e-6
    n = F.size("apart")
    shared_y = F.floor((n - ratio * (F.col("size") - F.col("hub_size"))) / 2 - slack) + 1
    shared_x = F.ceil(n - (100 / percent - 1) * F.col("size") - slack)
    rare = lambda shared: F.greatest(n - F.greatest(shared, F.lit(1)) + 1, F.lit(0)).cast("int")
    around = pairs.select(
        F.col("a").alias("hub"), F.col("b").alias("node"), "own", "outside", F.size("a_set").alias("hub_size"),
        F.size("b_set").alias("size"), F.concat(F.array_except("a_set", "b_set"), F.array_except("b_set", "a_set")).alias("apart"))
    around = around.withColumn("linked", _linked(F.col("hub_size") + F.col("size"), n, percent))
    around = around.withColumn("excess", n - ratio * F.col("size"))
    around = written(around.select("*", F.when(F.col("outside") & ~F.col("linked"), rare(shared_x)).otherwise(0).alias("rare_x"),
                                   rare(shared_y).alias("rare_y")), "around-centres")

    marks = written(_rare_marks(around), "rare-marks")
    first = F.col("first").alias("x"), F.col("node").alias("y")
    met = written(_confirmed(marks.where("own <> first_own").select("hub", *first), around, percent), "links-by-mark")
    near = marks.join(met.select("hub", F.col("x").alias("first"), F.col("y").alias("node"), F.lit(True).alias("met")),
                      ["hub", "first", "node"], "left")
    near = near.withColumn("far", F.col("met").isNull() & (F.col("own") != F.col("first_own")))
    # Sets linked to the first one of their mark are linked to each other through it.
    def side(x: str, which: str) -> DataFrame:
        named = [F.col(c).alias(f"{x}_{c}") for c in ("own", "excess", "most")]
        return near.where(f"as_{x} and {which}").select("hub", "element", F.col("node").alias(x), *named)

    fits = "x_own <> y_own and x_excess <= y_most and y_excess <= x_most"
    rest = [side("x", one).join(side("y", other), ["hub", "element"]).where(fits).select("hub", "x", "y")
            for one, other in (("far", "true"), ("not far", "far"))]
    found = met.union(_confirmed(rest[0].union(rest[1]), around, percent)).select(F.col("x").alias("a"), F.col("y").alias("b"))
    return found.union(around.where("outside and linked").select("hub", "node"))


def _rare_marks(around: DataFrame) -> DataFrame:
    """The rarest differences of each set from its centre that sets of other groups have
    too: (hub, element, node, own), whether they count for the set as the x or the y of a
    link, its excess and the most that the other set's may be, and ``first``, the set with
    the same element that is closest to the centre."""
    about = ["hub", "node", "own", "excess", "rare_x", "rare_y"]
    differences = around.select(*about, F.explode("apart").alias("element"))
    often = differences.groupBy("hub", "element").agg(F.count(F.lit(1)).alias("times"))
    ranked = (differences.join(often, ["hub", "element"]).groupBy(*about)
              .agg(F.array_sort(F.collect_list(F.struct("times", "element"))).alias("found")))
    rarest = ranked.select(*about, F.size("found").alias("n"), F.posexplode(
        F.slice("found", F.lit(1), F.greatest("rare_x", "rare_y"))).alias("at", "e")).where("e.times > 1")
    marks = written(rarest.select(
        "hub", F.col("e.element").alias("element"), "node", "own", "n", "excess", (2 * (F.col("n") - F.col("at")) - F.col("excess") + 1e-6).alias("most"),
        (F.col("at") < F.col("rare_x")).alias("as_x"), (F.col("at") < F.col("rare_y")).alias("as_y")), "marks")
    least = marks.groupBy("hub", "element").agg(*[F.min(F.when(F.col(f"as_{x}"), F.col("excess"))).alias(f"least_{x}") for x in "xy"])
    fit = marks.join(least, ["hub", "element"]).withColumns({
        f"as_{x}": F.col(f"as_{x}") & F.coalesce(F.col(f"least_{y}") <= F.col("most"), F.lit(False)) for x, y in ("xy", "yx")})
    fit = written(fit.where("as_x or as_y").drop("least_x", "least_y"), "fitting-marks")
    shared = fit.groupBy("hub", "element").agg(
        F.min_by(F.struct("node", "own"), F.struct("n", "node")).alias("f"), F.bool_or("as_x").alias("open"),
        (F.min("own") != F.max("own")).alias("mixed")).where("open and mixed")
    return fit.drop("n").join(shared.select("hub", "element", F.col("f.node").alias("first"), F.col("f.own").alias("first_own")),
                              ["hub", "element"])


def _confirmed(candidates: DataFrame, around: DataFrame, percent: int) -> DataFrame:
    """The ``candidates`` (hub, x, y) that are linked, by what sets both apart from the hub."""
    one, other = (around.select("hub", F.col("node").alias(x), F.col("size").alias(f"{x}_size"), F.col("apart").alias(f"{x}_apart"))
                  for x in "xy")
    apart = F.size("x_apart") + F.size("y_apart") - 2 * F.size(F.array_intersect("x_apart", "y_apart"))
    return (candidates.distinct().join(one, ["hub", "x"]).join(other, ["hub", "y"])
            .where(_linked(F.col("x_size") + F.col("y_size"), apart, percent)).select("hub", "x", "y"))
