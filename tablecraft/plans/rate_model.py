"""Daily-rate model: predicts a listing's daily rate from what the listing says about itself.

A Spark ML pipeline: categorical columns (make, model, fuel, state) are indexed and one-hot
encoded, numeric columns (model year, rating, reviews, trips) are imputed, and a linear
regression is fitted on log(1 + rate), which tames the extreme rates. Training and
evaluation are distributed aggregations; nothing is collected to the driver.

Rows are split into training and held-out sets by a hash of the listing's own values, so
the split is reproducible and repeated copies of a listing always fall on the same side.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CATEGORICAL = ["make", "model", "fuel_type", "state_name"]
NUMERIC = ["model_year", "rating", "review_count", "trips_taken"]
TARGET = "daily_rate"

# Share of listings, in tenths, used for training; the rest is held out.
TRAIN_TENTHS = 8


def _split_column():
    h = F.xxhash64(*[F.col(c) for c in CATEGORICAL + NUMERIC + [TARGET]])
    return F.when(F.pmod(h, F.lit(10)) < TRAIN_TENTHS, "train").otherwise("test")


def prepare_features(r: DataFrame) -> DataFrame:
    """Every rental as it is, with its split and the model's input columns beside its own."""
    labels = {f"{c}_label": F.coalesce(F.col(c), F.lit("(missing)")) for c in CATEGORICAL}
    numbers = {f"{c}_number": F.col(c).cast("double") for c in NUMERIC}
    return r.withColumns({"split": _split_column()} | labels | numbers)


def build_pipeline(reg_param: float = 0.01) -> Pipeline:
    labels = [f"{c}_label" for c in CATEGORICAL]
    numbers = [f"{c}_number" for c in NUMERIC]
    indexed = [f"{c}_index" for c in CATEGORICAL]
    encoded = [f"{c}_vector" for c in CATEGORICAL]
    imputed = [f"{c}_filled" for c in NUMERIC]
    return Pipeline(
        stages=[
            StringIndexer(inputCols=labels, outputCols=indexed, handleInvalid="keep"),
            OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
            Imputer(inputCols=numbers, outputCols=imputed, strategy="median"),
            VectorAssembler(inputCols=encoded + imputed, outputCol="features"),
            LinearRegression(
                featuresCol="features",
                labelCol="log_rate",
                predictionCol="log_prediction",
                regParam=reg_param,
                elasticNetParam=0.0,
            ),
        ]
    )


def train(r: DataFrame, reg_param: float = 0.01) -> PipelineModel:
    """Fits the pipeline on the training share of rentals with a known daily rate.

    The prepared rows are kept on disk while the stages are fitted, so the source is read once.
    """
    prepared = prepare_features(r)
    rows = prepared.where((F.col("split") == "train") & F.col(TARGET).isNotNull())
    rows = rows.withColumn("log_rate", F.log1p(F.greatest(F.col(TARGET), F.lit(0)).cast("double")))
    inputs = [f"{c}_label" for c in CATEGORICAL] + [f"{c}_number" for c in NUMERIC]
    rows = rows.select(*inputs, "log_rate").persist(StorageLevel.DISK_ONLY)
    try:
        return build_pipeline(reg_param).fit(rows)
    finally:
        rows.unpersist()


def score(model: PipelineModel, r: DataFrame) -> DataFrame:
    """Every rental with its own columns unchanged, its split and its predicted daily rate."""
    scored = model.transform(prepare_features(r))
    return scored.select(
        *r.columns,
        "split",
        F.expm1(F.col("log_prediction")).alias("predicted_rate"),
    )


def train_and_score(r: DataFrame) -> DataFrame:
    """Trains on the training share and scores every curated rental."""
    return score(train(r), r)


def held_out_error(scored: DataFrame) -> DataFrame:
    """Mean absolute error on held-out rows, for the model and for predicting the training median."""
    train_median = (
        scored.where(F.col("split") == "train")
        .agg(F.percentile_approx(TARGET, 0.5).alias("median_rate"))
        .first()["median_rate"]
    )
    test = scored.where((F.col("split") == "test") & F.col(TARGET).isNotNull())
    return test.agg(
        F.avg(F.abs(F.col("predicted_rate") - F.col(TARGET))).alias("model_mae"),
        F.avg(F.abs(F.lit(train_median) - F.col(TARGET))).alias("median_mae"),
        F.count(F.lit(1)).alias("test_rows"),
    )
