"""The spoilage classifier: standardised features and a binary random forest (MLlib).

Training, scoring and persistence are distributed MLlib stages. Scoring
falls back to the heuristic whenever no usable model exists: none given, a
path that does not load, or training data with a single class.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from granary import config
from granary.operators.risk import categorize_risk, feature_columns, heuristic_probability
from granary.session import reliable_checkpoint

FEATURES = list(config.FEATURE_COLUMNS)


def complete_rows(labelled: DataFrame) -> DataFrame:
    """Labelled rows with every feature and the label present."""
    return labelled.dropna(subset=[*FEATURES, "label"])


def risk_pipeline(seed: int = config.FOREST_SEED) -> Pipeline:
    """Assembler, standard scaler (mean 0, unit variance) and the random forest."""
    return Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        RandomForestClassifier(
            featuresCol="features", labelCol="label", numTrees=config.FOREST_TREES,
            maxDepth=config.FOREST_MAX_DEPTH, minInstancesPerNode=config.FOREST_MIN_LEAF,
            featureSubsetStrategy="sqrt", seed=seed),
    ])


def train_risk_model(labelled: DataFrame, seed: int = config.FOREST_SEED) -> PipelineModel | None:
    """Fit the classifier on complete labelled rows; None when the labels hold a single class."""
    rows = complete_rows(labelled)
    classes = rows.select("label").distinct().limit(2).count()
    if classes < 2:
        return None
    return risk_pipeline(seed).fit(rows)


def spoil_probability(model: PipelineModel, df: DataFrame, name: str = "p_spoil") -> DataFrame:
    """Add the model's class-1 probability as ``name``."""
    scored = model.transform(df)
    return scored.withColumn(name, vector_to_array(F.col("probability"))[1]).drop(
        "raw_features", "features", "rawPrediction", "probability", "prediction")


def auc(scored: DataFrame, score: str, label: str = "label") -> float | None:
    """The probability that a random row of label 1 scores above one of label 0, equal scores counting half.

    Rows are counted per score and the counts added up over ranges of scores, so no
    task sorts them all. None when only one label occurs.
    """
    one = F.col(label) == 1
    counts = scored.groupBy(F.col(score).alias("score")).agg(F.count_if(one).alias("ones"), F.count_if(~one).alias("zeros"))
    ranged = reliable_checkpoint(counts.repartitionByRange("score").withColumn("part", F.spark_partition_id()))
    parts = ranged.groupBy("part").agg(F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones")).orderBy("part").collect()
    ones, zeros = (sum(p[c] for p in parts) for c in ("ones", "zeros"))
    if not ones or not zeros:
        return None
    below = F.coalesce(F.sum("zeros").over(Window.partitionBy("part").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    pairs = (F.col("ones") * (2 * below + F.col("zeros"))).alias("pairs")
    within = {r["part"]: r["wins"] for r in ranged.select("part", pairs).groupBy("part").agg(F.sum(F.col("pairs").cast("decimal(38,0)")).alias("wins")).collect()}
    wins, earlier = 0, 0
    for part in parts:
        wins += int(within[part["part"]]) + 2 * earlier * part["ones"]
        earlier += part["zeros"]
    return wins / (2 * ones * zeros)


def evaluate_scorers(labelled: DataFrame, folds: int = 5, seed: int = config.FOREST_SEED) -> DataFrame:
    """How well the classifier and the heuristic tell spoiled windows apart, in one row.

    Complete rows are split at random into ``folds`` parts; the classifier scores each
    part after it was fitted on the others. Where those hold a single label, the
    heuristic stands in for it.
    """
    spark = labelled.sparkSession
    f = {k: F.col(k) for k in FEATURES}
    rule = heuristic_probability(f["avg_temperature"], f["avg_humidity"], f["avg_co2_ppm"], f["temp_variability"])
    rows = complete_rows(labelled).withColumns({"heuristic": rule, "fold": F.pmod(F.xxhash64("sample_id", F.lit(seed)), F.lit(folds))})
    rows = reliable_checkpoint(rows.select("sample_id", "label", "fold", "heuristic", *FEATURES))
    scored = None
    for fold in range(folds):
        model = train_risk_model(rows.where(F.col("fold") != fold), seed)
        own = rows.where(F.col("fold") == fold)
        part = own.withColumn("model", F.col("heuristic")) if model is None else spoil_probability(model, own, "model")
        part = part.select("label", "heuristic", "model")
        scored = part if scored is None else scored.unionByName(part)
    scored = reliable_checkpoint(scored)
    figures = scored.agg(F.count(F.lit(1)).alias("samples"), F.count_if(F.col("label") == 1).alias("spoiled"), *[
        F.avg((F.col(c) - F.col("label")) ** 2).alias(f"{c}_brier") for c in ("heuristic", "model")]).first()
    row = (figures["samples"], figures["spoiled"], auc(scored, "heuristic"), figures["heuristic_brier"], auc(scored, "model"), figures["model_brier"])
    return spark.createDataFrame([row], "samples long, spoiled long, heuristic_auc double, heuristic_brier double, model_auc double, model_brier double")


def save_risk_model(model: PipelineModel, path: str) -> None:
    model.write().overwrite().save(path)


def load_risk_model(path: str | None) -> PipelineModel | None:
    """The model saved at ``path``, or None when it is missing or cannot be loaded."""
    if not path:
        return None
    try:
        return PipelineModel.load(path)
    except Exception:
        return None


def score_windows(sanitized: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Spoilage probability and band per window, from the model or, failing that, the heuristic.

    Adds the ten features, risk_probability, risk_category and scorer ('model' or 'heuristic').
    """
    feats = feature_columns()
    with_features = sanitized.select("*", *[v.alias("_x_" + k) for k, v in feats.items()])
    renamed = with_features
    for k in feats:
        if k in renamed.columns:
            renamed = renamed.withColumnRenamed(k, "_orig_" + k)
        renamed = renamed.withColumnRenamed("_x_" + k, k)
    if model is None:
        f = {k: F.col(k) for k in feats}
        scored = renamed.withColumn("risk_probability", heuristic_probability(
            f["avg_temperature"], f["avg_humidity"], f["avg_co2_ppm"], f["temp_variability"])) \
            .withColumn("scorer", F.lit("heuristic"))
    else:
        scored = spoil_probability(model, renamed, "risk_probability").withColumn("scorer", F.lit("model"))
    for k in feats:
        if "_orig_" + k in scored.columns:
            scored = scored.drop(k).withColumnRenamed("_orig_" + k, k)
    return categorize_risk(scored)
