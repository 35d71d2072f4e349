"""Held-out accuracy of the forecast and the credit propensity model."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from starmart.plans import models, warehouse
from starmart.sources import read_erp
from tests.conftest import sf_dir


def test_forecast_beats_seasonal_naive(spark):
    folder = sf_dir("0.01")
    t = warehouse.shared_warehouse(spark, folder).tables()
    monthly = models.brand_month_quantity(t.fact, t.product)
    fc = models.forecast_brand_months(monthly)
    ym = F.col("ym")
    actual = monthly.select("brand", (ym / 100).cast("int").alias("year"), (ym % 100).cast("int").alias("month"),
                            F.col("quantity").alias("actual"))
    naive = monthly.where((ym / 100).cast("int") == 2024).select(
        "brand", (ym % 100).cast("int").alias("month"), F.col("quantity").alias("naive"))
    joined = (fc.join(actual, ["brand", "year", "month"], "left").join(naive, ["brand", "month"], "left")
              .fillna(0.0, ["actual", "naive"]))
    err = joined.agg(F.sum(F.abs(F.col("forecast") - F.col("actual"))).alias("model"),
                     F.sum(F.abs(F.col("naive") - F.col("actual"))).alias("naive"), F.count("*").alias("n")).first()
    assert err["n"] > 0 and err["n"] % 6 == 0
    assert err["model"] <= err["naive"], err


def test_forecast_uses_no_month_after_training(spark):
    # Made-up history: a brand whose quantity jumps after the training window must not move the forecast.
    rows = [("X", 202400 + m, 10.0) for m in range(1, 13)] + [("X", 202500 + m, 10.0) for m in range(1, 7)]
    base = models.forecast_brand_months(spark.createDataFrame(rows, "brand string, ym int, quantity double"))
    leak = models.forecast_brand_months(spark.createDataFrame(
        rows + [("X", 202507, 1e6)], "brand string, ym int, quantity double"))
    assert sorted(base.collect()) == sorted(leak.collect())
    assert {r["forecast"] for r in base.collect()} == {10.0}


def test_credit_propensity_auc(spark):
    folder = sf_dir("0.01")
    scores = models.credit_propensity(spark, folder)
    labels = models.invoice_line_labels(read_erp(spark, folder)).select("doc_entry", "line_num", "label")
    joined = scores.join(labels, ["doc_entry", "line_num"])
    assert joined.count() == scores.count() == scores.select("doc_entry", "line_num").distinct().count()
    assert scores.where((F.col("score") < 0) | (F.col("score") > 1) | F.col("score").isNull()).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(joined)
    assert auc >= 0.65, auc


def test_credit_propensity_scores_stored_features(spark):
    # Fitting runs the plan several times, so its joins must lie behind it: scoring only reads columns.
    plan = models.credit_propensity(spark, sf_dir("0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Exchange" not in plan, plan
