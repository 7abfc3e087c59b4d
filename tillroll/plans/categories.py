"""Predicting a product's category from its name.

A Spark ML pipeline: the name is split into words, words are hashed into
term counts, and a multinomial naive Bayes model learns the categories.
A seeded fifth of the products, chosen by hashing the product code, is
held out of training to measure accuracy; every product gets a prediction.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans.warehouse import open_warehouse

HOLDOUT_BUCKETS = 5
NUM_FEATURES = 1 << 18


def held_out(seed: int = 42) -> Column:
    """True for the seeded fifth of products kept out of training."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col("product_code")), F.lit(HOLDOUT_BUCKETS)) == 0


def fit_category_model(train: DataFrame) -> PipelineModel:
    indexer = StringIndexer(inputCol="category", outputCol="label")
    stages = [
        indexer,
        RegexTokenizer(inputCol="product_name", outputCol="_words", pattern=r"[^\p{L}\p{N}]+"),
        HashingTF(inputCol="_words", outputCol="_features", numFeatures=NUM_FEATURES),
        NaiveBayes(featuresCol="_features", labelCol="label", predictionCol="_prediction",
                   probabilityCol="_probability", rawPredictionCol="_raw", modelType="multinomial"),
    ]
    model = Pipeline(stages=stages).fit(train)
    labels = model.stages[0].labels
    return PipelineModel(stages=[*model.stages,
                                 IndexToString(inputCol="_prediction", outputCol="predicted_category",
                                               labels=labels)])


def predict_categories(products: DataFrame, seed: int = 42) -> DataFrame:
    """product_code, product_name and the predicted category of every product."""
    labelled = products.select("product_code", "product_name", "category").where(
        F.col("category").isNotNull() & F.col("product_name").isNotNull())
    model = fit_category_model(labelled.where(~held_out(seed)))
    named = products.select("product_code", F.coalesce("product_name", F.lit("")).alias("product_name"),
                            F.lit("").alias("category"))
    scored = PipelineModel(stages=model.stages[1:]).transform(named)
    return scored.select("product_code", F.col("product_name"), "predicted_category")


def predict_product_category(spark: SparkSession, source_dir: str, seed: int = 42,
                             warehouse: str | None = None) -> DataFrame:
    """Learn categories from product names and predict the category of every product."""
    return predict_categories(open_warehouse(spark, source_dir, warehouse).products, seed)
