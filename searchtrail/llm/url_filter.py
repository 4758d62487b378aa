"""URL filter: rules for hosts and paths, and a learnt verdict where no rule fits.

A rule covers its host with all subdomains, and paths that start with its own; the
longest fitting rule wins. Other urls are judged by logistic regression on hashed
character n-grams of host and path, fitted to a small table of labelled urls.

A url without ``://``, or null, has an empty host and path. No rule fits it.
"""

from __future__ import annotations

import json
import string
from collections import defaultdict
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
GRAMS = (1, 3, 4)
FEATURES = 2**13


@dataclass(frozen=True)
class Rule:
    """``site`` is a host and a path in one, as in ``example.org/forum/``."""

    verdict: str
    site: str


def host_of(url: Column) -> Column:
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as (length, site, verdict), or null. Of two rules for
    one site, a block wins."""
    by_host: dict[str, list[dict]] = defaultdict(list)
    for rule in rules:
        own, slash, rest = rule.site.partition("/")
        by_host[own].append({"length": len(rule.site), "site": rule.site, "verdict": rule.verdict, "path": slash + rest})
    book = F.from_json(F.lit(json.dumps(by_host)),
                       "map<string,array<struct<length:int,site:string,verdict:string,path:string>>>")
    labels = F.split(host, r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)),
                        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    found = F.flatten(F.filter(F.transform(above, lambda h: F.try_element_at(book, h)), lambda x: x.isNotNull()))
    return F.array_max(F.filter(found, lambda r: F.startswith(path, r["path"])))


def _grams(host: Column, path: Column) -> Column:
    site = F.concat(F.lit("^"), host, F.lit(" "), path, F.lit("$"))

    def runs(n: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.length(site) - n + 1, F.lit(1)))
        return F.transform(starts, lambda i: F.substring(site, i, F.lit(n)))

    return F.concat(*map(runs, GRAMS))


def _hashed(urls: DataFrame) -> DataFrame:
    grams = urls.withColumn("grams", _grams(F.col("host"), F.col("path")))
    return HashingTF(numFeatures=FEATURES, inputCol="grams", outputCol="features", binary=True).transform(grams)


def fit_url_model(labelled: DataFrame) -> LogisticRegressionModel:
    """Fit on ``labelled`` (url, blocked), where blocked is 0 or 1."""
    urls = labelled.select(F.col("blocked").cast("double").alias("label"), host_of(F.col("url")).alias("host"),
                           path_of(F.col("url")).alias("path"))
    return LogisticRegression(regParam=0.002, maxIter=50, standardization=False).fit(_hashed(urls))


def judge_urls(pages: DataFrame, rules: list[Rule], model: LogisticRegressionModel) -> DataFrame:
    """Per page: page_id, host, path, the rule that fits or null, and the verdict."""
    url = F.col("url")
    urls = pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path"))
    ruled = _hashed(urls.withColumn("found", fitting_rule(F.col("host"), F.col("path"), rules)))
    learnt = F.when(F.col("prediction") == 1, BLOCK).otherwise(ALLOW)
    return model.transform(ruled).select("page_id", "host", "path", F.col("found.site").alias("rule"),
                                         F.coalesce("found.verdict", learnt).alias("verdict"))
