"""Which URLs to keep: by rules where one fits, else by boosted trees learnt from the URLs with rules.

A rule names a host and the beginning of a path, such as ``example.org/es/``, and
allows or blocks what lies there.  It holds for the host and all its subdomains.  Of
several rules that fit, the longest counts; of equally long ones, the one that blocks.

URLs without a rule are judged by their look alone: length, depth, share of digits,
entropy, number of parameters, and how often URLs of the same host suffix are
blocked.  The trees and the suffix figures are learnt from URLs that have a rule.

Rules are matched to distinct hosts first, so a host with very many pages costs one
row there.  A null URL, or one without ``://``, has an empty host and path.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TREES, DEPTH = 10, 4
#: Labelled URLs that are learnt from, at most about this many.
TRAINING_ROWS = 20_000
#: URLs of average outcome that every host suffix is credited with.
PRIOR_ROWS = 20

ALLOW, BLOCK = "allow", "block"
LOOKS = ["length", "host_length", "depth", "digits", "entropy", "parameters"]


def host_and_path(url: str) -> tuple[Column, Column]:
    """What stands between ``://`` and the path, with A-Z folded, and the path up to the query."""
    rest = F.expr(f"if(locate('://', {url}) > 0, substring({url}, locate('://', {url}) + 3), '')")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def host_rules(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """``(host, rules)``: all rules for each of the distinct ``hosts``, the one that counts first."""
    labels = F.split("host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    rule = F.concat("host", "path")
    # Sorted downwards: longest first, then block before allow.
    rules = rules.where("host != ''").select(F.col("host").alias("site"), F.struct(F.length(rule).alias("size"), "verdict", "path", rule.alias("rule")).alias("r"))
    found = hosts.select("host", F.explode(above).alias("site")).join(rules, "site")
    return found.groupBy("host").agg(F.sort_array(F.collect_set("r"), asc=False).alias("rules"))


def with_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``host``, ``path``, and the ``rule`` that counts with its ``verdict``, or nulls."""
    host, path = host_and_path("url")
    pages = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    known = host_rules(pages.select("host").distinct(), rules)
    first = F.element_at(F.filter("rules", lambda r: F.startswith(F.col("path"), r["path"])), 1)
    first = F.when(F.exists("rules", lambda r: F.startswith(F.col("path"), r["path"])), first)
    found = pages.join(known, "host", "left").withColumn("first", first)
    return found.select("page_id", "url", "host", "path", "first.rule", "first.verdict")


def with_looks(urls: DataFrame) -> DataFrame:
    """``urls`` with the figures of ``LOOKS`` and the last two labels of the host as ``suffix``."""
    url = F.coalesce("url", F.lit(""))
    length = F.greatest(F.length(url), F.lit(1))
    shares = F.transform(F.array_distinct(F.split(url, "")), lambda c: (F.length(url) - F.length(F.replace(url, c, F.lit("")))) / length)
    figures = {
        "length": F.length(url),
        "host_length": F.length("host"),
        "depth": F.length("path") - F.length(F.translate("path", "/", "")),
        "digits": (F.length(url) - F.length(F.translate(url, string.digits, ""))) / length,
        "entropy": F.aggregate(shares, F.lit(0.0), lambda total, p: total - F.when(p > 0, p * F.log2(p)).otherwise(0.0)),
        "parameters": F.length(url) - F.length(F.translate(url, "=", "")),
    }
    return urls.select("*", *[f.cast("double").alias(name) for name, f in figures.items()], F.substring_index("host", ".", -2).alias("suffix"))


@dataclass
class UrlModel:
    """Boosted trees (none, where all labels agree), the share of blocked URLs, and that share by suffix."""

    trees: GBTClassificationModel | None
    share: float
    suffixes: DataFrame

    def blocked(self, urls: DataFrame) -> DataFrame:
        """``urls`` (with looks) and ``p_block``, how likely each is to be blocked."""
        if not self.trees:
            return urls.withColumn("p_block", F.lit(self.share))
        rows = urls.join(self.suffixes, "suffix", "left").fillna(self.share, ["suffix_share"])
        rows = self.trees.transform(VectorAssembler(inputCols=[*LOOKS, "suffix_share"], outputCol="features").transform(rows))
        return rows.withColumn("p_block", vector_to_array("probability")[1])


def fit(labelled: DataFrame) -> UrlModel:
    """Learn from ``url``, ``host``, ``path`` and ``verdict``, on an even sample of at most ``TRAINING_ROWS``."""
    labelled = labelled.where(F.col("verdict").isin(ALLOW, BLOCK))
    part = min(1.0, TRAINING_ROWS / max(labelled.count(), 1))
    sample = labelled.where(F.pmod(F.xxhash64("url"), F.lit(1_000_000)) < F.lit(part * 1_000_000))
    sample = with_looks(sample).select(*LOOKS, "suffix", (F.col("verdict") == BLOCK).cast("double").alias("label")).coalesce(4).checkpoint()
    share = sample.agg(F.avg("label")).first()[0] or 0.0
    smoothed = (F.sum("label") + PRIOR_ROWS * share) / (F.count("*") + PRIOR_ROWS)
    model = UrlModel(None, share, sample.groupBy("suffix").agg(smoothed.alias("suffix_share")).checkpoint())
    if 0 < share < 1:
        table = sample.join(model.suffixes, "suffix")
        table = VectorAssembler(inputCols=[*LOOKS, "suffix_share"], outputCol="features").transform(table).select("features", "label")
        model.trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=1).fit(table.coalesce(4).checkpoint())
    return model


def judge(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``p_block`` for ``(page_id, url)`` under ``(host, path, verdict)``."""
    found = with_rules(pages, rules)
    rated = fit(found).blocked(with_looks(found))
    learnt = F.when(F.col("p_block") > 0.5, BLOCK).otherwise(ALLOW)
    return rated.select("page_id", "host", "path", "rule", F.coalesce("verdict", learnt).alias("verdict"), "p_block")
