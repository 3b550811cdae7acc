"""Return-risk model: which sales lines are likely to be returned.

Features are only what is known at the time of sale (product, category,
price tier, store, channel, payment method, quantity, price, discount and
calendar parts), never the status.  A logistic regression over one-hot
encoded categories and scaled numbers is trained with Spark ML on lines
dated before a cut-off date and scores the lines of the following year.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.session import checkpoint_root

CATEGORICAL = ["category", "price_tier", "store_id", "store_type", "region", "source_system",
               "payment_method", "month", "day_of_week"]
NUMERIC = ["quantity", "unit_price", "discount_pct", "log_gross", "gross_margin_pct"]


def model_rows(silver_txn: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Labelled lines with their sale-time features; lines without a label or date are left out."""
    rows = (silver_txn.filter(F.col("is_returned").isNotNull() & F.col("transaction_date").isNotNull())
            .join(products.select("product_id", "category", "price_tier", "gross_margin_pct"),
                  "product_id", "left")
            .join(stores.select("store_id", "store_type", "region"), "store_id", "left"))
    return rows.select(
        "transaction_id", "transaction_date",
        F.col("is_returned").cast("double").alias("label"),
        *[F.coalesce(F.col(c).cast("string"), F.lit("unknown")).alias(c) for c in ["category", "price_tier", "store_id", "store_type", "region",
                                      "source_system", "payment_method"]],
        F.col("txn_month").cast("string").alias("month"),
        F.col("txn_day_of_week").cast("string").alias("day_of_week"),
        F.coalesce(F.col("quantity").cast("double"), F.lit(0.0)).alias("quantity"),
        F.coalesce(F.col("unit_price").cast("double"), F.lit(0.0)).alias("unit_price"),
        F.coalesce(F.col("discount_pct").cast("double"), F.lit(0.0)).alias("discount_pct"),
        F.log1p(F.coalesce(F.col("gross_revenue").cast("double"), F.lit(0.0))).alias("log_gross"),
        F.coalesce(F.col("gross_margin_pct").cast("double"), F.lit(0.0)).alias("gross_margin_pct"),
    )


def build_pipeline(seed: int = 42) -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep",
                              stringOrderType="alphabetAsc") for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL],
                            outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep")
    numeric = VectorAssembler(inputCols=NUMERIC, outputCol="numeric_raw")
    scaler = StandardScaler(inputCol="numeric_raw", outputCol="numeric", withMean=True, withStd=True)
    features = VectorAssembler(inputCols=[f"{c}_vec" for c in CATEGORICAL] + ["numeric"],
                               outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=30, regParam=0.01,
                            elasticNetParam=0.0, standardization=False)
    return Pipeline(stages=[*indexers, encoder, numeric, scaler, features, lr])


@dataclass
class ReturnRiskResult:
    scores: DataFrame
    model: PipelineModel
    auc: float | None


def train_and_score(rows: DataFrame, train_before: dt.date, score_year: int,
                    model_path: str, seed: int = 42) -> ReturnRiskResult:
    """Fit on lines before ``train_before``, save the model, score lines of ``score_year``.

    Scoring uses the model as loaded back from ``model_path``, so the scores
    come from exactly what was saved.

    The feature rows are checkpointed to the shared checkpoint folder first:
    the optimizer passes over them many times, and a reliable checkpoint both
    spares recomputing the silver plan on every pass and survives the loss of
    an executor.
    """
    checkpoint_root(rows.sparkSession)
    rows = rows.checkpoint(eager=True)
    train = rows.filter(F.col("transaction_date") < F.lit(train_before))
    score = rows.filter(F.year("transaction_date") == F.lit(score_year))
    build_pipeline(seed).fit(train).write().overwrite().save(model_path)
    model = PipelineModel.load(model_path)
    scored = model.transform(score).select(
        "transaction_id", "label",
        vector_to_array("probability")[1].alias("return_probability"))
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="return_probability",
                                              labelCol="label", metricName="areaUnderROC")
    auc = evaluator.evaluate(scored) if scored.limit(1).count() else None
    return ReturnRiskResult(scored.select("transaction_id", "return_probability"), model, auc)
