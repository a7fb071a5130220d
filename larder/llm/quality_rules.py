"""Text quality from a sparse set of rules over simple statistics.

Small decision trees are fitted to labelled documents.  Every path from a root
becomes a rule, such as "few capitals and many symbols".  A logistic regression
with lasso penalty keeps the rules that matter, and these are compiled into one
Spark column expression: scoring needs no model object and no Python.

Null texts count as empty.  Without labels of both kinds every text gets the share
of good labels (0.5 without any).
"""

from __future__ import annotations

import re
import string

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TREES, DEPTH, PENALTY = 12, 3, 0.002
#: Labelled rows that rules are learnt from, at most about this many.
TRAINING_ROWS = 50_000

KINDS = {
    "capitals": string.ascii_uppercase,
    "small_letters": string.ascii_lowercase,
    "digits": string.digits,
    "blanks": " ",
    "line_ends": "\n",
    "stops": ".,;:?",
    "exclamations": "!",
    "symbols": "#$%&*+<=>@^_`{|}~\\/",
}


def with_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with ``stats``: length, share of each kind of character, and mean lengths of words and lines."""
    text = F.coalesce("text", F.lit(""))
    # Small letters are most of a text: without them the other kinds are counted in a short rest.
    rows = docs.withColumn("rest", F.explode(F.array(F.translate(text, KINDS["small_letters"], ""))))
    left = {name: F.length(F.translate("rest", chars, "")) for name, chars in KINDS.items()}
    counts = {name: F.length("rest") - n for name, n in left.items()} | {"small_letters": F.length(text) - F.length("rest")}
    numbers = F.struct(F.length(text).alias("length"), *[n.alias(name) for name, n in counts.items()])
    rows = rows.withColumn("counts", F.explode(F.array(numbers))).drop("rest")
    length = F.greatest(F.col("counts.length"), F.lit(1))
    shares = [(F.col(f"counts.{name}") / length).alias(name) for name in KINDS]
    means = [(F.col("counts.length") / (F.col(f"counts.{name}") + 1)).alias(f"per_{name}") for name in ("blanks", "line_ends")]
    return rows.withColumn("stats", F.explode(F.array(F.struct(F.log1p("counts.length").alias("length"), *shares, *means)))).drop("counts")


def tree_rules(description: str, names: list[str]) -> list[str]:
    """All paths of the trees in a forest's description, as SQL conditions on ``stats``."""
    rules, path = set(), []
    for line in description.splitlines():
        depth = len(line) - len(line.lstrip())
        if "Tree" in line:
            path = []
        elif m := re.match(r"\s*(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            path = [p for p in path if p[0] < depth] + [(depth, f"stats.{names[int(m[1])]} {m[2]} {float(m[3])!r}D")]
            rules.add(" AND ".join(condition for _, condition in path))
    return sorted(rules)


def fit(labelled: DataFrame) -> Column:
    """An expression over ``stats`` for the probability that ``label`` is 1; learnt from ``stats`` and ``label`` alone."""
    labelled = labelled.select("stats", F.col("label").cast("double").alias("label")).where("label IN (0, 1)").checkpoint()
    share = min(1.0, TRAINING_ROWS / max(labelled.count(), 1))
    labelled = labelled.where(F.pmod(F.xxhash64("stats"), F.lit(1_000_000)) < F.lit(share * 1_000_000))
    mean = labelled.agg(F.avg("label")).first()[0]
    if mean in (None, 0.0, 1.0):
        return F.lit(0.5 if mean is None else mean)
    names = labelled.schema["stats"].dataType.names
    table = VectorAssembler(inputCols=names, outputCol="features").transform(labelled.select("stats.*", "label"))
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=1).fit(table)
    rules = tree_rules(forest.toDebugString, names)
    if not rules:
        return F.lit(mean)
    held = labelled.select("label", *[F.expr(rule).cast("double").alias(f"rule_{i}") for i, rule in enumerate(rules)])
    held = VectorAssembler(inputCols=held.columns[1:], outputCol="features").transform(held)
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, standardization=False).fit(held)
    total = F.lit(float(lasso.intercept))
    for rule, weight in zip(rules, lasso.coefficients.toArray().tolist()):
        if weight:
            total = total + F.when(F.expr(rule), weight).otherwise(0.0)
    return 1 / (1 + F.exp(-total))
