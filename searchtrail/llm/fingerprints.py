"""Document fingerprints by SpotSigs: short chains of content words after common words.

Common words are spread evenly over running text but rare in menus and lists, so the
chains that follow them mark the text itself. A text's signatures are the distinct
hashes of such chains; its fingerprint is their sorted list, and two fingerprints are
as alike as the sets overlap (Jaccard).

Where no such chain is near, as in lists and menus, every word starts one. This depends
only on the words around it, so an edit changes no signatures elsewhere in the text. A
text without words has a single one from its characters. Null and empty texts have none; they are like
each other and like nothing else.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .columns import let

#: Frequent function words of English, German, French and Spanish.
COMMON_WORDS = """
a an and are as at be but by for from had has have he her his i in is it its not of on or she that the their they this
to was we were which with you
als am auch auf aus bei das dem den der des die ein eine einen einer er es für hat ich im ist mit nach nicht sich sie
sind und von war wie wir zu zum zur
au aux avec ce cette dans de des du elle en est et il je la le les leur lui mais ne nous on ou par pas plus pour qu que
qui sa se ses son sont sur un une vous
al como con del el ella ellos en era esta este fue ha la las lo los más me muy no o para pero por se sin su sus sí una
uno y ya yo
""".split()
#: Where this many words hold no word that follows a common one, every word starts a chain.
REACH = 8


def signatures(text: Column) -> Column:
    """The sorted distinct signatures of a text, as integers."""
    text = F.coalesce(text, F.lit(""))
    common = sorted(set(COMMON_WORDS))
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    # Content words are odd hashes, common words even ones.
    coded = F.transform(words, lambda w: F.when(w.isin(common), F.xxhash64(w).bitwiseAND(F.lit(-2))).otherwise(F.xxhash64(w).bitwiseOR(F.lit(1))))

    def chains(codes: Column, anchors: Column) -> Column:
        # Words that start a chain are odd numbers now, other content words even ones.
        near = lambda i: reduce(or_, [F.get(anchors, i - k).eqNullSafe(F.lit(True)) for k in range(1, REACH)])
        marked = F.filter(F.transform(codes, lambda c, i: F.when(F.get(anchors, i) | ~near(i), c.bitwiseOR(F.lit(1))).when(c % 2 != 0, c - 1)),
                          lambda c: c.isNotNull())
        return let(marked, lambda m: F.filter(F.transform(m, lambda c, i: F.when(
            c % 2 != 0, F.hash(c, F.get(m, i + 1).bitwiseOR(F.lit(1))))), lambda s: s.isNotNull()))

    def anchors(codes: Column) -> Column:
        return F.transform(codes, lambda c, i: (c % 2 != 0) & F.coalesce(F.get(codes, i - 1) % 2 == 0, F.lit(False)))

    found = let(coded, lambda codes: F.when(F.size(codes) > 0, let(anchors(codes), lambda at: chains(codes, at)))
                .when(text != "", F.array(F.hash(text))).otherwise(F.array().cast("array<int>")))
    return F.array_sort(F.array_distinct(found))


def fingerprint(of: Column) -> Column:
    """Signatures as text."""
    return F.array_join(of.cast("array<string>"), " ")


def likeness(a: Column, b: Column, least: float = 0.02) -> Column:
    """The Jaccard similarity of two sets of signatures.

    It is at most the ratio of their lengths; where that is below ``least``, the sets
    aren't compared and the result is 0.
    """
    shorter, longer = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    common = F.size(F.array_intersect(a, b))
    return (F.when(longer == 0, 1.0).when(shorter < least * longer, 0.0)
            .otherwise(common / (shorter + longer - common)))


def similar_documents(prints: DataFrame, least: float = 0.8) -> DataFrame:
    """Pairs (a, b, likeness) of different fingerprints that are at least that alike.

    ``prints`` has fingerprint and signatures; rows with equal fingerprints count as
    one. Sets are partitioned by length so that alike ones lie in the same or in
    neighbouring partitions, and there only sets that share one of their rarest
    signatures are compared: a set that leaves out so many can't be alike enough.
    """
    sets = prints.where(F.size("signatures") > 0).groupBy("fingerprint").agg(F.first("signatures").alias("signatures"))
    sets = sets.select("fingerprint", "signatures", F.floor(F.log(F.size("signatures")) / F.log(F.lit(1 / least))).alias("part"))
    single = sets.select("fingerprint", "part", F.size("signatures").alias("n"), F.explode("signatures").alias("signature"))
    often = single.groupBy("signature").agg(F.count(F.lit(1)).alias("times"))
    rare = (single.join(often, "signature").groupBy("fingerprint", "part", "n")
            .agg(F.array_sort(F.collect_list(F.struct("times", "signature"))).alias("found"))
            .select("fingerprint", "part", F.explode(F.slice("found", F.lit(1), (F.col("n") - F.ceil(F.col("n") * least) + 1).cast("int"))).alias("s"))
            .select("fingerprint", "part", F.col("s.signature").alias("signature")))
    right = rare.select(F.col("fingerprint").alias("b"), F.explode(F.array(F.col("part"), F.col("part") - 1)).alias("part"), "signature")
    pairs = (rare.withColumnRenamed("fingerprint", "a").join(right, ["part", "signature"]).where("a <> b")
             .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    one, other = (sets.select(F.col("fingerprint").alias(x), F.col("signatures").alias(f"{x}_set")) for x in "ab")
    compared = pairs.join(one, "a").join(other, "b").select("a", "b", likeness(F.col("a_set"), F.col("b_set")).alias("likeness"))
    return compared.where(F.col("likeness") >= least)
