"""Nightly price model for listings, trained and applied with Spark ML.

Features: room type and borough (one-hot), position, minimum nights, review
count and rate, and availability. The label is log(1 + price), so the model
fits relative rather than absolute errors and the few extreme prices do not
dominate; predictions are mapped back with exp(x) - 1. Training and scoring
are distributed Spark ML stages (a random forest trains from per-partition
histograms aggregated on the cluster).
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.dedup import latest_per_key
from quarry.plans.listings import raw_listings
from quarry.session import shared_dir

CATEGORIES = ["room_type", "neighbourhood_group"]
NUMERIC = ["latitude", "longitude", "minimum_nights", "number_of_reviews", "reviews_per_month",
           "availability_365"]


def features(view: DataFrame) -> DataFrame:
    """Model inputs: categories with NULL as their own level, missing review rate as 0."""
    return view.select(
        "id", "price",
        *[F.coalesce(F.col(c), F.lit("(missing)")).alias(c) for c in CATEGORIES],
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in NUMERIC],
        F.log1p(F.greatest(F.col("price").cast("double"), F.lit(0.0))).alias("label"))


def pipeline(trees: int = 20, depth: int = 7, seed: int = 7) -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORIES]
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORIES],
                            outputCols=[f"{c}_vec" for c in CATEGORIES], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in CATEGORIES] + NUMERIC,
                                outputCol="features")
    forest = RandomForestRegressor(featuresCol="features", labelCol="label", numTrees=trees,
                                   maxDepth=depth, seed=seed)
    return Pipeline(stages=[*indexers, encoder, assembler, forest])


def fit(train: DataFrame, **params) -> PipelineModel:
    return pipeline(**params).fit(features(train))


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """id, price and predicted_price for every row."""
    scored = model.transform(features(rows))
    return scored.select("id", "price", F.expm1(F.col("prediction")).alias("predicted_price"))


def ever_seen(raw: DataFrame) -> DataFrame:
    """Every listing of any snapshot as last scraped, with the columns that the model reads."""
    rows = raw.select("id", "snapshot_date", "scraped_at", "price", *CATEGORIES, *NUMERIC)
    return latest_per_key(rows, ["id"], F.struct("snapshot_date", "scraped_at"))


def price_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train on all listings ever seen and predict the price of each, from its last scrape.

    The listings are written once, since the fit reads them several times.
    """
    shared_dir(spark)
    view = ever_seen(raw_listings(spark, folder)).checkpoint()
    return predict(fit(view), view)
