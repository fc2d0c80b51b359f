"""The spoilage classifier: held-out quality, save/load equality and the heuristic fallback."""

from __future__ import annotations

import os

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from granary.operators import model as M
from granary.sources.tables import read_table


def test_held_out_quality(spark, sf001):
    rows = M.complete_rows(read_table(spark, sf001, "labelled_features"))
    train, test = rows.randomSplit([0.8, 0.2], seed=7)
    model = M.train_risk_model(train)
    scored = M.spoil_probability(model, test)
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_spoil", labelCol="label").evaluate(scored)
    assert auc >= 0.75
    stats = scored.agg(F.avg(((F.col("p_spoil") >= 0.5).cast("double") == F.col("label")).cast("double")).alias("acc"),
                       F.avg("label").alias("pos")).first()
    majority = max(stats.pos, 1 - stats.pos)
    assert stats.acc >= majority + 0.05


def test_save_and_load_give_equal_predictions(spark, sf001, tmp_path):
    rows = M.complete_rows(read_table(spark, sf001, "labelled_features"))
    model = M.train_risk_model(rows)
    path = os.path.join(str(tmp_path), "model")
    M.save_risk_model(model, path)
    again = M.load_risk_model(path)
    a = M.spoil_probability(model, rows, "a").select("sample_id", "a")
    b = M.spoil_probability(again, rows, "b").select("sample_id", "b")
    diff = a.join(b, "sample_id").where(F.col("a") != F.col("b")).count()
    assert diff == 0


def test_equal_scores_count_half(spark):
    rows = [(0.5, 1.0), (0.5, 0.0), (0.7, 1.0), (0.1, 0.0), (0.1, 1.0)]
    df = spark.createDataFrame(rows, "score double, label double")
    assert M.auc(df, "score") == (0.5 + 1 + 2 + 0.5) / 6
    assert M.auc(df.where("label = 1"), "score") is None


def test_missing_model_and_single_class_fall_back(spark, sf001, tmp_path):
    assert M.load_risk_model(os.path.join(str(tmp_path), "nothing-here")) is None
    rows = read_table(spark, sf001, "labelled_features").withColumn("label", F.lit(0.0))
    assert M.train_risk_model(rows) is None
