"""A click model over labelled samples, fitted, saved and scored with Spark ML.

The saved artefact is the whole pipeline (feature hashing and logistic
regression), so scoring with the loaded model applies exactly the feature
encoding it was trained with. Categories are hashed to a fixed number of
places: the model's size doesn't grow with the number of apps, and no
vocabulary passes through the Spark driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Categorical sample columns used as model inputs.
MODEL_FEATURES = ["site", "categoryid", "position", "dt", "nt", "channel", "hour", "dtbrand",
                  "stype", "pf", "kernel", "browser"]
HASHED_PLACES = 1 << 16


def click_model_pipeline(features: list[str] = MODEL_FEATURES, label: str = "clicked",
                         reg: float = 0.01, iterations: int = 20) -> Pipeline:
    return Pipeline(stages=[
        FeatureHasher(inputCols=features, outputCol="features", numFeatures=HASHED_PLACES),
        LogisticRegression(featuresCol="features", labelCol=label, regParam=reg, maxIter=iterations),
    ])


def _category(col: str):
    """Category text for the hasher, which skips NULL: 'v=<value>', or 'missing'."""
    return F.coalesce(F.concat(F.lit("v="), F.col(col).cast("string")), F.lit("missing")).alias(col)


def fit_and_save(train: DataFrame, path: str, features: list[str] = MODEL_FEATURES,
                 iterations: int = 20) -> None:
    """Fit the pipeline on ``train`` and save it (encoding included) under ``path``.

    The prepared training rows are cached for the duration of the fit (the
    solver passes over them repeatedly) and released afterwards.
    """
    prepared = train.select(*[_category(c) for c in features],
                            F.col("clicked").cast("double")).persist()
    try:
        click_model_pipeline(features, iterations=iterations).fit(prepared).write().overwrite().save(path)
    finally:
        prepared.unpersist()


def score_saved(path: str, rows: DataFrame, keys: list[str],
                features: list[str] = MODEL_FEATURES) -> DataFrame:
    """Click probability of each ``keys`` group of ``rows`` from the model saved at ``path``."""
    model = PipelineModel.load(path)
    prepared = rows.select(*keys, *[_category(c) for c in features])
    scored = model.transform(prepared)
    p1 = F.get(vector_to_array(F.col("probability")), 1)
    return scored.groupBy(*keys).agg(F.avg(p1).alias("probability"))
