"""Calibrated boosted churn models on MLlib.

A preset is a GBTClassifier configuration. Calibration follows the
three-fold scheme: train is split into three folds stratified by the label;
for each fold a booster is fitted on the other two and an isotonic map from
its churn probability to the label is fitted on the fold; the calibrated
score is the mean of the three calibrated fold scores.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession, functions as F

from ..session import shared_dir
from . import churn as CH
from .sampling import rank_by_digest, seeded_digest

# Preset a: depth 6, rate 0.08, 800 trees. Preset b: about 63 leaves
# (depth 6), rate 0.05, 1200 trees, 0.9 row and feature sampling.
CHURN_PRESETS = {
    "a": dict(maxDepth=6, stepSize=0.08, maxIter=800),
    "b": dict(maxDepth=6, stepSize=0.05, maxIter=1200, subsamplingRate=0.9, featureSubsetStrategy="0.9"),
}
N_FOLDS = 3
SEED = 42


def assemble(df: DataFrame, features: list[str] = CH.FEATURES) -> DataFrame:
    return VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep").transform(df)


def gbt(preset: str, trees: int | None = None) -> GBTClassifier:
    params = CHURN_PRESETS[preset] | ({"maxIter": trees} if trees else {})
    return GBTClassifier(featuresCol="features", labelCol="label", seed=SEED, maxBins=64, **params)


def fit_booster(rows: DataFrame, preset: str, trees: int | None = None) -> GBTClassificationModel:
    """Fit one booster on all rows, with the preset's number of trees unless `trees` says otherwise."""
    shared_dir(rows.sparkSession)  # with a checkpoint folder set, MLlib cuts the lineage every ten trees
    return gbt(preset, trees).fit(rows)


def churn_probability(model: GBTClassificationModel, df: DataFrame, out: str) -> DataFrame:
    m = model.copy()
    m.setProbabilityCol(f"_prob_{out}").setRawPredictionCol(f"_raw_{out}").setPredictionCol(f"_pred_{out}")
    scored = m.transform(df)
    return scored.withColumn(out, vector_to_array(F.col(f"_prob_{out}"))[1]).drop(f"_prob_{out}", f"_raw_{out}", f"_pred_{out}")


@dataclass
class CalibratedChurnModel:
    """Boosters and isotonic maps, one of each per fold."""

    preset: str
    boosters: list = field(default_factory=list)
    calibrators: list = field(default_factory=list)

    def fold_scores(self, features_df: DataFrame) -> DataFrame:
        """Adds fold_scores (calibrated score per fold) and p_churn (their mean)."""
        df = assemble(features_df)
        names = []
        for i, (b, iso) in enumerate(zip(self.boosters, self.calibrators)):
            df = churn_probability(b, df, f"_raw{i}")
            m = iso.copy()
            m.setFeaturesCol(f"_raw{i}").setPredictionCol(f"_cal{i}")
            df = m.transform(df)
            names.append(f"_cal{i}")
        arr = F.array(*[F.col(n) for n in names])
        out = df.withColumn("fold_scores", arr).withColumn("p_churn", F.aggregate(arr, F.lit(0.0), lambda a, x: a + x) / len(names))
        return out.drop(*names, *[f"_raw{i}" for i in range(len(names))], "features")

    def save(self, spark: SparkSession, path: str) -> None:
        """Write every part under `path`, the description last."""
        for i, (b, iso) in enumerate(zip(self.boosters, self.calibrators)):
            b.write().overwrite().save(f"{path}/booster_{i}")
            iso.write().overwrite().save(f"{path}/isotonic_{i}")
        about = dict(preset=self.preset, parameters=CHURN_PRESETS[self.preset], trees=[b.getNumTrees for b in self.boosters],
                     features=CH.FEATURES, spark_version=spark.version)
        spark.createDataFrame([(json.dumps(about),)], "about string").coalesce(1).write.mode("overwrite").text(f"{path}/about")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "CalibratedChurnModel":
        """Read a saved model; a missing part or another feature order is an error."""
        about = json.loads(spark.read.text(f"{path}/about").first()[0])
        if about["features"] != CH.FEATURES:
            raise ValueError(f"the model at {path} was fitted on other features: {about['features']}")
        folds = range(len(about["trees"]))
        return CalibratedChurnModel(about["preset"], [GBTClassificationModel.load(f"{path}/booster_{i}") for i in folds],
                                    [IsotonicRegressionModel.load(f"{path}/isotonic_{i}") for i in folds])


def assign_folds(train: DataFrame, folds: int = N_FOLDS) -> DataFrame:
    """Stratified folds: rows dealt round-robin in seeded digest order within each class."""
    ranked = rank_by_digest(train, seeded_digest(SEED, F.col("record_id")), ["record_id"], ["label"], "_fr")
    return ranked.withColumn("fold", (F.col("_fr") % folds).cast("int")).drop("_fr")


def fit_isotonic(scored: DataFrame, score: str) -> IsotonicRegressionModel:
    """Isotonic map from a score to the label; equal scores are pooled first, so MLlib gathers distinct scores only."""
    pooled = scored.groupBy(score).agg(F.avg("label").alias("label"), F.count("*").cast("double").alias("weight"))
    return IsotonicRegression(featuresCol=score, labelCol="label", weightCol="weight", isotonic=True).fit(pooled)


def fit_calibrated(train: DataFrame, preset: str, folds: int = N_FOLDS, trees: int | None = None) -> CalibratedChurnModel:
    """Fold boosters, fitted side by side, each with an isotonic map fitted on its held-out fold."""
    data = assemble(assign_folds(train, folds)).select("features", "label", "fold").persist()

    def fit(k: int) -> tuple[GBTClassificationModel, IsotonicRegressionModel]:
        booster = fit_booster(data.where(F.col("fold") != k), preset, trees)
        return booster, fit_isotonic(churn_probability(booster, data.where(F.col("fold") == k), "_score"), "_score")

    try:
        with ThreadPoolExecutor(folds) as pool:
            boosters, calibrators = zip(*pool.map(fit, range(folds)))
    finally:
        data.unpersist()
    return CalibratedChurnModel(preset, list(boosters), list(calibrators))


def importance_table(spark: SparkSession, model: GBTClassificationModel, features: list[str] = CH.FEATURES) -> DataFrame:
    """Normalised split-gain importances ranked 1..k, ties by feature order."""
    imp = model.featureImportances.toArray().tolist()
    total = sum(imp) or 1.0
    rows = [(f, float(v) / total, i) for i, (f, v) in enumerate(zip(features, imp))]
    order = sorted(rows, key=lambda r: (-r[1], r[2]))
    ranked = [(f, v, r + 1) for r, (f, v, _) in enumerate(order)]
    return spark.createDataFrame(ranked, "feature string, importance double, rank int")
