"""Secrets in texts: known shapes, and strings that look random.

Known shapes are passwords and tokens after their names, access keys and long
hexadecimal numbers. Further strings are judged by two Markov models of characters,
one of random strings and one of ordinary identifiers: a string counts as a secret if
the logarithm of the ratio of its likelihoods is high enough. The models are counts of
neighbouring characters in labelled samples.

Positions are code points, ends exclusive. Null and empty texts have no secrets.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .columns import let, table

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
#: Strings that the models judge: long and with letters and digits.
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
MASK = "[SECRET]"
#: Least log likelihood ratio of a secret, in nats, and least ratio per character.
LEAST_RATIO, LEAST_PER_CHARACTER = 15.0, 0.7
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"
#: Documents whose words are samples of ordinary identifiers, and samples of each kind.
SAMPLE_DOCUMENTS, SAMPLES = 500, 5_000
KINDS = ("assign", "access", "hex", "random")


def _spans(text: Column, pattern: str, kind: str, group: int = 0, least: int = 1) -> Column:
    """Matches of a pattern, as an array of (start, kind, end, string); ``group`` of a
    match must have ``least`` characters."""
    whole = F.lit(pattern)
    order = F.lit(KINDS.index(kind))

    def placed(gaps: Column, found: Column, parts: Column) -> Column:
        # Each match starts after all gaps and matches before it.
        begin = F.aggregate(found, F.struct(F.lit(0).alias("i"), F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts")),
                            lambda a, m: F.struct(
                                (a["i"] + 1).alias("i"),
                                (a["at"] + F.length(F.get(gaps, a["i"])) + F.length(m)).alias("at"),
                                F.array_append(a["starts"], a["at"] + F.length(F.get(gaps, a["i"]))).alias("starts")),
                            lambda a: a["starts"])
        spans = F.transform(F.arrays_zip(begin.alias("start"), found.alias("match"), parts.alias("part")), lambda m: F.struct(
            m["start"].alias("start"), order.alias("kind"), (m["start"] + F.length(m["match"])).alias("end"), m["part"].alias("string")))
        return F.filter(spans, lambda m: F.length(m["string"]) >= least)

    none = F.array().cast("array<struct<start:int,kind:int,end:int,string:string>>")
    found = F.regexp_extract_all(text, whole, F.lit(0))
    parts = F.regexp_extract_all(text, whole, F.lit(group))
    return F.when(F.rlike(text, whole), let(
        F.struct(F.split(text, pattern, -1).alias("gaps"), found.alias("found"), parts.alias("parts")),
        lambda m: placed(m["gaps"], m["found"], m["parts"]))).otherwise(none)


def known_secrets(text: Column) -> Column:
    """Secrets of known shapes, by start."""
    text = F.coalesce(text, F.lit(""))
    return F.array_sort(F.concat(_spans(text, ASSIGN, "assign", 2, 6), _spans(text, ACCESS, "access"), _spans(text, HEX, "hex")))


def labelled_samples(documents: DataFrame) -> DataFrame:
    """Samples (string, secret): identifiers made of the words of some documents, and
    digests in hexadecimal and base 64 as random strings."""
    some = documents.select("doc_id", "text").orderBy(F.xxhash64("doc_id", "text")).limit(SAMPLE_DOCUMENTS)
    words = some.select(F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit("[A-Za-z]{4,}"), F.lit(0)))).alias("word"))
    words = words.distinct().orderBy(F.xxhash64("word")).limit(SAMPLES)
    joined = F.concat("word", F.element_at(F.array(*map(F.lit, ("_", "-", "", "="))), (F.pmod(F.xxhash64("word"), F.lit(4)) + 1).cast("int")),
                      F.pmod(F.xxhash64("word"), F.lit(100)).cast("string"))
    digest = F.sha2(F.col("id").cast("string"), 256)
    random = F.when(F.col("id") % 2 == 0, digest).otherwise(F.base64(F.unhex(digest)))
    return (words.select(F.explode(F.array("word", joined)).alias("string"), F.lit(0).alias("secret"))
            .union(documents.sparkSession.range(SAMPLES).select(random, F.lit(1))))


def fit_ratios(samples: DataFrame) -> list[float]:
    """For each pair of neighbouring characters, the log ratio of its chance in random
    strings to that in ordinary ones, from ``samples`` (string, secret)."""
    pairs = samples.select("secret", F.explode(F.sequence(F.lit(1), F.greatest(F.length("string") - 1, F.lit(1)))).alias("at"), "string")
    counted = (pairs.select("secret", F.substring("string", F.col("at"), F.lit(2)).alias("pair"))
               .where(F.col("pair").rlike("^[A-Za-z0-9+/_=-]{2}$")).groupBy("secret", "pair").count().collect())
    n = {(r["secret"], r["pair"]): r["count"] for r in counted}

    def chances(kind: int) -> list[float]:
        out = []
        for a in ALPHABET:
            row = [n.get((kind, a + b), 0) + 0.5 for b in ALPHABET]
            out += [math.log(x / sum(row)) for x in row]
        return out

    return [r - o for r, o in zip(chances(1), chances(0), strict=True)]


def random_strings(text: Column, ratios: list[float]) -> Column:
    """Strings that the models take for secrets, by start."""
    chart, size = table(ratios), len(ALPHABET)

    def ratio(string: Column) -> Column:
        places = F.transform(F.split(string, ""), lambda c: F.instr(F.lit(ALPHABET), c) - 1)
        return let(places, lambda p: F.aggregate(F.sequence(F.lit(1), F.size(p) - 1), F.lit(0.0),
                                                 lambda total, i: total + F.get(chart, F.get(p, i - 1) * size + F.get(p, i))))

    def secret(m: Column) -> Column:
        mixed = F.rlike(m["string"], F.lit("[0-9]")) & F.rlike(m["string"], F.lit("[A-Za-z]"))
        return mixed & let(ratio(m["string"]), lambda r: (r >= LEAST_RATIO) & (r >= LEAST_PER_CHARACTER * F.length(m["string"])))

    return F.filter(_spans(F.coalesce(text, F.lit("")), CANDIDATE, "random"), secret)


def with_secrets(documents: DataFrame, ratios: list[float], text: str = "text") -> DataFrame:
    """``documents`` with _known and _secrets: the known shapes, and these with the
    random strings that don't overlap them, each as (start, kind, end, string)."""
    found = documents.withColumn("_known", known_secrets(F.col(text))).withColumn("_random", random_strings(F.col(text), ratios))
    extra = F.filter("_random", lambda r: ~F.exists("_known", lambda k: (k["start"] < r["end"]) & (r["start"] < k["end"])))
    return found.withColumn("_secrets", F.array_sort(F.concat("_known", extra))).drop("_random")


def _listed(spans: Column) -> Column:
    name = lambda kind: F.element_at(F.array(*map(F.lit, KINDS)), kind + 1)
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", name(s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def secret_report(documents: DataFrame) -> DataFrame:
    """Per document: how many secrets of each known shape it has, and where all are."""
    found = with_secrets(documents.select("doc_id", "text"), fit_ratios(labelled_samples(documents)))
    count = lambda kind: F.size(F.filter("_known", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(_listed(F.col("_known")), 256).alias("base_sha256"), _listed(F.col("_secrets")).alias("spans"))


def mask_secrets(documents: DataFrame) -> DataFrame:
    """``documents`` with every secret in their texts replaced by a mask.

    n_chars, where there is such a column, follows the text.
    """
    found = with_secrets(documents, fit_ratios(labelled_samples(documents)))
    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))
    text = F.col("text")
    masked = F.aggregate("_secrets", start, lambda a, s: F.when(s["start"] < a["at"], F.struct(
        a["done"].alias("done"), F.greatest(a["at"], s["end"]).alias("at"))).otherwise(F.struct(
            F.concat(a["done"], text.substr(a["at"] + 1, s["start"] - a["at"]), F.lit(MASK)).alias("done"), s["end"].alias("at"))),
        lambda a: F.concat(a["done"], text.substr(a["at"] + 1, F.length(text))))
    clean = found.withColumn("text", F.when(F.size("_secrets") > 0, masked).otherwise(text))
    if "n_chars" in documents.columns:
        clean = clean.withColumn("n_chars", F.when(F.size("_secrets") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return clean.select(*documents.columns)
