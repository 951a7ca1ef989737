"""Training, calibrating and evaluating churn models on policyholder snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..operators import churn as CH
from ..operators import churn_model as CM
from ..operators import metrics as M
from ..operators.sampling import seeded_digest, stratified_split
from ..session import shared_dir
from ..sources.tables import POLICYHOLDER_TABLE, read_table


def churn_train_test(spark: SparkSession, tables_dir: str):
    """(feature state, labelled features with split) for the 80/20 stratified split."""
    snaps = read_table(spark, tables_dir, POLICYHOLDER_TABLE)
    state = CH.fit_churn_features(snaps)
    feats = state.transform(CH.dedup_keep_last(snaps), keep=["record_id", CH.LABEL]).where(F.col(CH.LABEL).isNotNull())
    feats = feats.withColumn("label", F.col(CH.LABEL).cast("double"))
    split = stratified_split(feats, CH.LABEL, seeded_digest(42, F.col("record_id")), ["record_id"],
                             test_num=20, test_den=100, val_num=0)
    return state, split.persist()


def save_churn_model(spark: SparkSession, path: str, state: CH.ChurnFeatureModel, model: CM.CalibratedChurnModel) -> None:
    """Write the feature state (feature bounds, medians) and the calibrated model under `path`."""
    state.save(spark, f"{path}/features")
    model.save(spark, f"{path}/calibrated")


def train_churn_calibrated(spark: SparkSession, tables_dir: str, models_dir: str | None = None, trees: int | None = None) -> DataFrame:
    """Held-out AUC, average precision and Brier score of the two calibrated presets.

    Each preset's model is saved in a folder of its name under `models_dir`, by default a new shared folder. Boosting is
    sequential: the presets' 6,000 trees take several Spark jobs each, however small the table. `trees` sets another number.
    """
    models_dir = models_dir or shared_dir(spark, "models", "churn", unique=True)
    state, data = churn_train_test(spark, tables_dir)
    train, test = data.where(F.col("split") == "train"), data.where(F.col("split") == "test")
    n_train, n_test = train.count(), test.count()
    out = None
    for preset in CM.CHURN_PRESETS:
        model = CM.fit_calibrated(train, preset, trees=trees)
        save_churn_model(spark, f"{models_dir}/{preset}", state, model)
        scored = model.fold_scores(test).select(F.lit(preset).alias("preset"), "p_churn", F.col(CH.LABEL)).persist()
        g = ["preset"]
        row = (M.binary_auc(scored, g, "p_churn", CH.LABEL).drop("n")
               .join(M.average_precision(scored, g, "p_churn", CH.LABEL), g)
               .join(M.brier(scored, g, "p_churn", CH.LABEL), g))
        row = row.select("preset", F.lit(n_train).cast("bigint").alias("n_train"), F.lit(n_test).cast("bigint").alias("n_test"), "auc", "average_precision", "brier")
        row = spark.createDataFrame(row.collect(), row.schema)
        scored.unpersist()
        out = row if out is None else out.unionByName(row)
    data.unpersist()
    return out


def calibrate_isotonic_cv(spark: SparkSession, tables_dir: str, preset: str = "a", trees: int | None = None) -> DataFrame:
    """Per test row: the three fold-calibrated scores and their mean."""
    _, data = churn_train_test(spark, tables_dir)
    model = CM.fit_calibrated(data.where(F.col("split") == "train"), preset, trees=trees)
    return model.fold_scores(data.where(F.col("split") == "test")).select("record_id", "fold_scores", "p_churn")


def churn_feature_importance(spark: SparkSession, tables_dir: str, preset: str = "a", trees: int | None = None) -> DataFrame:
    """The eight churn features ranked by the uncalibrated booster's split-gain importance."""
    _, data = churn_train_test(spark, tables_dir)
    booster = CM.fit_booster(CM.assemble(data.where(F.col("split") == "train")), preset, trees)
    return CM.importance_table(spark, booster)


def fit_and_save_churn_model(spark: SparkSession, tables_dir: str, path: str | None = None, preset: str = "a", trees: int | None = None) -> str:
    """Fit the feature state and the calibrated model on the train split and save both under ``path``."""
    state, data = churn_train_test(spark, tables_dir)
    model = CM.fit_calibrated(data.where(F.col("split") == "train"), preset, trees=trees)
    path = path or shared_dir(spark, "models", "churn", unique=True)
    save_churn_model(spark, path, state, model)
    data.unpersist()
    return path


def load_churn_model(spark: SparkSession, path: str) -> tuple[CH.ChurnFeatureModel, CM.CalibratedChurnModel]:
    """(feature state, calibrated model); a missing part raises."""
    return CH.ChurnFeatureModel.load(spark, f"{path}/features"), CM.CalibratedChurnModel.load(spark, f"{path}/calibrated")


CASE_FIELDS = [CH.CUSTOMER_KEY] + CH.MEASURES + CH.DATE_COLUMNS


def churn_case_frame(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted cases as snapshot-shaped rows, rejected requests with a reason)."""
    from ..functions.jsontext import json_integer, json_number, json_string, strict_json_object, vtype
    churn = requests.where(F.col("kind") == "churn").withColumn("_v", strict_json_object(F.col("body")))
    v = F.col("_v")
    complete = F.lit(True)
    for k in CASE_FIELDS:
        complete = complete & vtype(v, f"$.values.{k}").isNotNull()
    ok = v.isNotNull() & F.coalesce(vtype(v, "$.values").startswith("OBJECT"), F.lit(False)) & complete
    reason = (F.when(v.isNull(), "not a JSON object").when(~F.coalesce(vtype(v, "$.values").startswith("OBJECT"), F.lit(False)),
                                                            "no values object").otherwise("missing field"))
    accepted = churn.where(ok).select(
        "request_id", json_integer(v, f"$.values.{CH.CUSTOMER_KEY}").alias(CH.CUSTOMER_KEY),
        *[json_number(v, f"$.values.{m}").alias(m) for m in CH.MEASURES],
        *[json_string(v, f"$.values.{d}").alias(d) for d in CH.DATE_COLUMNS])
    rejected = churn.where(~ok).select("request_id", "body", reason.alias("reason"))
    return accepted, rejected


def score_churn_case_rows(state, model, cases: DataFrame) -> DataFrame:
    from ..operators import scoring as SC
    feats = state.transform(cases, keep=["request_id", CH.CUSTOMER_KEY], ref=F.col(CH.EXPIRY)).fillna(0.0, subset=CH.FEATURES)
    scored = model.fold_scores(feats)
    return scored.select("request_id", CH.CUSTOMER_KEY, F.round("p_churn", 6).alias("p_churn"),
                         SC.churn_segment(F.col("p_churn")).alias("churn_segment"),
                         SC.top_magnitude_names([F.col(f) for f in CH.FEATURES], CH.FEATURES).alias("churn_top_reasons"))


def score_churn_cases(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Churn case requests scored by the saved calibrated model, with segment and magnitude reasons."""
    from ..sources.tables import CASE_REQUESTS_TABLE
    path = model_path or fit_and_save_churn_model(spark, tables_dir)
    state, model = load_churn_model(spark, path)
    cases, _ = churn_case_frame(read_table(spark, tables_dir, CASE_REQUESTS_TABLE))
    return score_churn_case_rows(state, model, cases)


def model_roundtrip(spark: SparkSession, tables_dir: str, trees: int = 20) -> DataFrame:
    """Save the fitted churn state and calibrated model, reload them and compare test-split scores.

    This checks saving and loading, not the model, so it fits `trees` trees and not a preset's full number.
    """
    state, data = churn_train_test(spark, tables_dir)
    train, test = data.where(F.col("split") == "train"), data.where(F.col("split") == "test")
    model = CM.fit_calibrated(train, "a", trees=trees)
    path = shared_dir(spark, "models", "churn_roundtrip", unique=True)
    save_churn_model(spark, path, state, model)
    state2, model2 = load_churn_model(spark, path)
    before = model.fold_scores(test).select("record_id", F.col("p_churn").alias("p_before"))
    after = model2.fold_scores(test).select("record_id", F.col("p_churn").alias("p_after"))
    cmp = before.join(after, "record_id").agg(F.count("*").alias("n_rows"), F.max(F.abs(F.col("p_before") - F.col("p_after"))).alias("max_abs_diff"))
    same_state = state2.to_json() == state.to_json()
    return cmp.select(F.lit(path).alias("model_path"), F.lit(same_state).alias("feature_state_equal"), "n_rows", "max_abs_diff")
