"""Model quality on held-out data, and the shape of the open-ended model outputs."""

from __future__ import annotations

import os
from pyspark.sql import functions as F

from libreta import jobs


def test_category_predictions_are_training_labels(spark, small):
    expenses = jobs.staged_expenses(spark, small)
    labels = {r[0] for r in expenses.filter(F.col("category") != "").select("category")
              .distinct().collect()}
    predicted = jobs.expense_category_classifier(spark, small)
    assert predicted.count() == expenses.filter(F.col("category") == "").count()
    assert {r[0] for r in predicted.select("predicted_category").distinct().collect()} <= labels


def test_churn_scores_are_probabilities(spark, small):
    scores = jobs.churn_model(spark, small)
    stats = scores.agg(F.min("p_return"), F.max("p_return"), F.count("*")).first()
    assert 0.0 <= stats[0] and stats[1] <= 1.0 and stats[2] > 0


def test_forecast_covers_six_months_per_workbook(spark, small):
    fc = jobs.revenue_forecast(spark, small)
    per_wb = fc.groupBy("workbook").agg(F.count("*").alias("n"), F.min("month").alias("first"))
    assert all(r["n"] == 6 and str(r["first"]) == "2026-08-01" for r in per_wb.collect())
    assert fc.filter(F.col("forecast_revenue_clp") < 0).count() == 0


def test_segments_label_every_client(spark, small):
    seg = jobs.client_segments(spark, small)
    churn = jobs.churn_risk(spark, small).filter(F.col("last_visit").isNotNull())
    assert seg.count() == churn.count()
    assert {r[0] for r in seg.select("segment_label").distinct().collect()} <= \
        {"core", "regular", "occasional", "lapsed"}


def test_segments_read_stored_features(spark, small):
    segments = jobs.client_segments(spark, small)
    assert "Exchange" not in segments._jdf.queryExecution().executedPlan().toString()
