"""Predicting a recipe's difficulty from its ingredient words (Spark ML).

Recipes whose times are known carry a difficulty label; a multinomial naive
Bayes model over hashed ingredient-token counts learns from them and predicts
a difficulty for recipes whose times are missing.  Feature hashing needs no
vocabulary on the driver, and naive Bayes trains in one distributed
aggregation pass, so both grow with the data.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.session import work_root

# Difficulty labels a model learns, in the order of their numeric class.
KNOWN = ("EASY", "MEDIUM", "HARD")


def _label() -> F.Column:
    expr = F.when(F.col("difficulty") == KNOWN[0], 0.0)
    for i, name in enumerate(KNOWN[1:], start=1):
        expr = expr.when(F.col("difficulty") == name, float(i))
    return expr


def difficulty_model(num_features: int = 1 << 18, smoothing: float = 1.0) -> Pipeline:
    """Hashed token counts and multinomial naive Bayes."""
    return Pipeline(
        stages=[
            HashingTF(inputCol="tokens", outputCol="features", numFeatures=num_features),
            NaiveBayes(smoothing=smoothing, modelType="multinomial"),
        ]
    )


def train_difficulty_model(labelled: DataFrame, **params) -> PipelineModel:
    """Fit on recipes with a known difficulty (EASY, MEDIUM or HARD) and tokens."""
    data = labelled.filter(F.col("difficulty").isin(*KNOWN)).select(
        "tokens", _label().alias("label")
    )
    return difficulty_model(**params).fit(data)


def predict_difficulty(model: PipelineModel, recipes: DataFrame) -> DataFrame:
    """Add ``predicted_difficulty`` and its ``confidence`` (posterior probability)."""
    scored = model.transform(recipes)
    names = F.array(*[F.lit(k) for k in KNOWN])
    return scored.withColumn(
        "predicted_difficulty", F.element_at(names, F.col("prediction").cast("int") + 1)
    ).withColumn("confidence", F.array_max(vector_to_array(F.col("probability"))))


def difficulty_from_ingredients(current: DataFrame) -> DataFrame:
    """Train on current recipes with known times; predict for those with missing times.

    The current versions are checkpointed once (to the shared checkpoint
    folder), so training and scoring read them instead of re-deriving them
    from the raw feed on every pass.
    """
    work_root(current.sparkSession)
    current = current.select("url", "line_id", "tokens", "difficulty").checkpoint(eager=True)
    model = train_difficulty_model(current)
    unknown = current.filter(F.col("difficulty") == "UNKNOWN").select("url", "line_id", "tokens")
    return predict_difficulty(model, unknown).select(
        "url", "line_id", "predicted_difficulty", "confidence"
    )


def holdout_accuracy(labelled: DataFrame, test_share: float = 0.2, **params) -> DataFrame:
    """Accuracy on held-out recipes next to the majority-class baseline.

    Recipes are split by a hash of their url, so the split is stable across
    runs.  Returns one row: n_test, accuracy, majority_accuracy.  The
    training set's most common label (one value) is fetched to the driver.
    """
    known = labelled.filter(F.col("difficulty").isin(*KNOWN))
    held_out = F.pmod(F.xxhash64("url"), F.lit(1000)) < int(test_share * 1000)
    train, test = known.filter(~held_out), known.filter(held_out)
    top = train.groupBy("difficulty").count().orderBy(F.desc("count"), "difficulty").first()
    model = train_difficulty_model(train, **params)
    scored = predict_difficulty(model, test)
    majority = F.lit(top["difficulty"] if top else None)
    return scored.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.avg((F.col("predicted_difficulty") == F.col("difficulty")).cast("double")).alias("accuracy"),
        F.avg((F.col("difficulty") == majority).cast("double")).alias("majority_accuracy"),
    )
