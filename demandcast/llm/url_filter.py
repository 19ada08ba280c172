"""Allow or block URLs: rules first, then gradient-boosted trees on lexical features for all other URLs.

The trees learn from labelled URLs: those that a rule decides, and any further ones the caller has. Features
are lengths, depth, digit ratio, character entropy, parameter counts, and the block rates among the labelled
URLs of the host's top-level domain and of the site section, the first part of the path.
"""

from __future__ import annotations

import math
from collections import Counter
from typing import NamedTuple

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandcast.session import fresh_folder
from demandcast.sources.tables import materialise

FEATURES = ("url_length", "host_length", "path_length", "depth", "subdomains", "digit_ratio", "entropy",
            "parameters", "hyphens", "has_extension", "is_https")


class Rule(NamedTuple):
    """A host with a path, such as ``example.com/en/``; it holds for subdomains and for longer paths."""

    verdict: str
    pattern: str


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty for null or without ``://``."""
    url = F.coalesce(url, F.lit(""))
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"(?s)^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), r"(?s)^[^?#]*", 0)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return lower, path


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as a struct (verdict, pattern); null if none does."""
    found = F.lit(None).cast("struct<verdict:string,pattern:string>")
    for rule in sorted(rules, key=lambda r: len(r.pattern)):  # the last that fits wins
        name, _, start = rule.pattern.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + start)
        found = F.when(fits, F.struct(F.lit(rule.verdict).alias("verdict"), F.lit(rule.pattern).alias("pattern"))).otherwise(found)
    return found


def url_features(url: str) -> list[float]:
    """The values of ``FEATURES`` for one URL."""
    scheme, _, rest = url.partition("://")
    host, slash, tail = rest.partition("/")
    path = tail.partition("?")[0].partition("#")[0]
    n = max(1, len(url))
    return [
        float(len(url)), float(len(host)), float(len(path)), float(path.strip("/").count("/") + bool(path.strip("/"))),
        float(host.count(".")), sum(map(str.isdigit, url)) / n,
        -sum(c / n * math.log2(c / n) for c in Counter(url).values()),
        float(url.count("=")), float(url.count("-")), float("." in path.rpartition("/")[2]), float(scheme.lower() == "https"),
    ]


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def lexical_features(urls: pa.Array) -> pa.Array:
    return pa.array([url_features(u.as_py() or "") for u in urls], pa.list_(pa.float64()))


def _with_rate(urls: DataFrame, labelled: DataFrame, key: str, share: float) -> DataFrame:
    """``urls`` with the block rate of their ``key``, smoothed so that a value seen once says little."""
    rates = labelled.groupBy(key).agg(((F.sum("label") + 5 * share) / (F.count("*") + 5)).alias(f"{key}_rate"))
    return urls.join(rates, key, "left").fillna(share, [f"{key}_rate"])


def judge_urls(pages: DataFrame, rules: list[Rule], threshold: float = 0.5, max_rows: int = 20_000, trees: int = 10) -> DataFrame:
    """One row per page: ``page_id, host, path, rule, verdict, score``.

    The longest rule that fits decides; ``rule`` is null elsewhere and the trees decide: ``block`` at a
    ``score`` of ``threshold`` or more. They learn from at most ``max_rows`` of the URLs with a rule, those
    with the smallest hash. If these have one verdict only, or there are none, their block rate is the score
    of all others. Null URLs have an empty host and path and are judged like any other.
    """
    host, path = host_and_path(F.col("url"))
    judged = (
        pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), host.alias("host"), path.alias("path"))
        .withColumn("fits", matching_rule(F.col("host"), F.col("path"), rules))
        .withColumn("domain", F.substring_index("host", ".", -1))
        .withColumn("section", F.substring_index(F.substring_index("path", "/", 2), "/", -1))
        .withColumn("f", lexical_features("url"))
    )
    judged = materialise(judged, fresh_folder(pages.sparkSession, "urls"))
    label = (F.col("fits.verdict") == "block").cast("double")
    labelled = judged.where("fits is not null").withColumn("label", label)
    overall = labelled.agg(F.avg("label"), F.countDistinct("label")).first()
    share = overall[0] or 0.0
    rated = _with_rate(_with_rate(judged, labelled, "domain", share), labelled, "section", share)
    complete = rated.withColumn("vector", array_to_vector(F.concat("f", F.array("domain_rate", "section_rate"))))
    if overall[1] < 2:
        scored = complete.withColumn("score", F.lit(share))
    else:
        sample = complete.where("fits is not null").select(label.alias("label"), "vector", F.xxhash64("url").alias("h")).orderBy("h").limit(max_rows)
        sample = sample.coalesce(4).persist()
        model = GBTClassifier(featuresCol="vector", labelCol="label", maxIter=trees, maxDepth=4, stepSize=0.3, seed=1).fit(sample)
        sample.unpersist()
        scored = model.transform(complete).withColumn("score", vector_to_array("probability")[1])
    by_trees = F.when(F.col("score") >= threshold, "block").otherwise("allow")
    return scored.select("page_id", "host", "path", F.col("fits.pattern").alias("rule"), F.coalesce("fits.verdict", by_trees).alias("verdict"), "score")
