"""Evaluation jobs over stored risk and churn predictions, and ensemble combination."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ..functions.numeric import nan_to_null
from ..operators import metrics as M
from ..operators import scoring as SC
from ..operators.churn import latest_per_key
from ..sources.tables import CHURN_PREDICTIONS_TABLE, RISK_PREDICTIONS_TABLE, read_table

NEURAL_MODEL = "tabular_net"
ENSEMBLE_MEMBERS = ["booster_onehot", "booster_categorical", "booster_highcard"]
GROUP = ["model_name", "split"]


def risk_probabilities(preds: DataFrame) -> DataFrame:
    """Stored probabilities, or the member-softmax mean for the neural model."""
    proba = F.when(F.col("model_name") == NEURAL_MODEL, SC.softmax_member_mean(F.col("member_logits"))).otherwise(F.col("proba"))
    return preds.withColumn("proba", proba)


def _labelled_risk(spark, tables_dir):
    df = risk_probabilities(read_table(spark, tables_dir, RISK_PREDICTIONS_TABLE)).where(F.col("y_true").isNotNull())
    return df.withColumn("pred", SC.argmax_class(F.col("proba")))


def softmax_member_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Neural ensemble members' logits turned into one mean probability vector."""
    df = read_table(spark, tables_dir, RISK_PREDICTIONS_TABLE).where(F.col("member_logits").isNotNull())
    return df.select("prediction_id", "policy_id", SC.softmax_member_mean(F.col("member_logits")).alias("proba"))


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """True-by-predicted class counts per model and split, all 100 cells."""
    return M.confusion_counts(_labelled_risk(spark, tables_dir), GROUP, "y_true", "pred")


def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support with macro and weighted averages over ten labels."""
    stats = M.per_class_stats(M.confusion_counts(_labelled_risk(spark, tables_dir), GROUP, "y_true", "pred"), GROUP)
    per = stats.select(*GROUP, F.col("cls").cast("string").alias("label"), "precision", "recall", "f1", "support")
    tot = F.sum("support")
    macro = stats.groupBy(*GROUP).agg(F.lit("macro avg").alias("label"), F.avg("precision").alias("precision"),
                                      F.avg("recall").alias("recall"), F.avg("f1").alias("f1"), tot.alias("support"))
    weighted = stats.groupBy(*GROUP).agg(F.lit("weighted avg").alias("label"),
                                         *[F.coalesce(F.try_divide(F.sum(F.col(m) * F.col("support")), tot), F.lit(0.0)).alias(m)
                                           for m in ("precision", "recall", "f1")], tot.alias("support"))
    return per.unionByName(macro).unionByName(weighted)


def split_metrics_frame(df: DataFrame, groups: list[str], y: str = "y_true", pred: str = "pred") -> DataFrame:
    """Rows, accuracy and macro/weighted precision, recall, F1 over labels present in truth or prediction."""
    stats = M.per_class_stats(M.confusion_counts(df, groups, y, pred), groups).where(
        (F.col("support") > 0) | (F.col("predicted") > 0))
    tot = F.sum("support")
    agg = stats.groupBy(*groups).agg(
        tot.alias("n_samples"), (F.sum("tp") / tot).alias("accuracy"),
        F.avg("precision").alias("precision_macro"), F.avg("recall").alias("recall_macro"), F.avg("f1").alias("f1_macro"),
        *[(F.sum(F.col(m) * F.col("support")) / tot).alias(f"{m}_weighted") for m in ("precision", "recall", "f1")])
    return agg


def split_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy and averaged precision, recall and F1 per model and split."""
    return split_metrics_frame(_labelled_risk(spark, tables_dir), GROUP)


def log_loss_frame(df: DataFrame, groups: list[str], y: str = "y_true") -> DataFrame:
    p = F.element_at(F.col("proba"), F.col(y).cast("int"))
    clipped = F.least(F.greatest(p, F.lit(M.EPS)), F.lit(1 - M.EPS))
    return df.groupBy(*groups).agg(F.count("*").alias("n_samples"), F.avg(-F.log(clipped)).alias("log_loss"))


def log_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean negative log probability of the true class per model and split."""
    return log_loss_frame(_labelled_risk(spark, tables_dir), GROUP)


def auc_ovr_macro_frame(df: DataFrame, groups: list[str], y: str = "y_true", n_classes: int = 10) -> DataFrame:
    long = df.select(*groups, F.col(y).cast("int").alias("_y"), F.posexplode("proba").alias("_i", "_score")).select(
        *groups, (F.col("_i") + 1).alias("cls"), "_score", (F.col("_y") == F.col("_i") + 1).cast("int").alias("_pos"))
    aucs = M.binary_auc(long, [*groups, "cls"], "_score", "_pos")
    agg = aucs.groupBy(*groups).agg(F.count("auc").alias("_ok"), F.count("*").alias("_k"), F.avg("auc").alias("_mean"))
    return agg.select(*groups, F.when((F.col("_ok") == n_classes) & (F.col("_k") == n_classes), F.col("_mean")).alias("roc_auc_ovr_macro"))


def auc_ovr_macro(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of ten one-vs-rest ROC AUCs per model and split; null when a class lacks positives or negatives."""
    return auc_ovr_macro_frame(_labelled_risk(spark, tables_dir), GROUP)


def _churn_rows(spark, tables_dir):
    df = read_table(spark, tables_dir, CHURN_PREDICTIONS_TABLE)
    return df.withColumn("p_churn", nan_to_null(F.col("p_churn"))).where(F.col("p_churn").isNotNull())


def auc_binary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC AUC of stored churn scores per model and split."""
    return M.binary_auc(_churn_rows(spark, tables_dir), GROUP, "p_churn", "Churn_Status")


def average_precision(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Step-wise average precision of stored churn scores per model and split."""
    return M.average_precision(_churn_rows(spark, tables_dir), GROUP, "p_churn", "Churn_Status")


def brier_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean squared error of stored churn scores per model and split."""
    return M.brier(_churn_rows(spark, tables_dir), GROUP, "p_churn", "Churn_Status")


def model_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Churn models ranked on the test split: AUC desc, then Brier asc, then name."""
    test = _churn_rows(spark, tables_dir).where(F.col("split") == "test")
    g = ["model_name"]
    board = (M.binary_auc(test, g, "p_churn", "Churn_Status").drop("n")
             .join(M.average_precision(test, g, "p_churn", "Churn_Status"), g)
             .join(M.brier(test, g, "p_churn", "Churn_Status"), g))
    # One row per model: the ranking window is tiny.
    w = Window.orderBy(F.col("auc").desc_nulls_last(), F.col("brier").asc(), F.col("model_name").asc())
    return board.select("model_name", "auc", "average_precision", "brier", F.row_number().over(w).cast("int").alias("rank"))


def isotonic_calibration_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model, a non-decreasing map of train scores to labels applied to test scores."""
    scores = read_table(spark, tables_dir, CHURN_PREDICTIONS_TABLE).withColumn("p_churn", nan_to_null(F.col("p_churn")))
    models = [r[0] for r in scores.select("model_name").distinct().collect()]
    outs = []
    for m in models:
        train = scores.where((F.col("model_name") == m) & (F.col("split") == "train") & F.col("p_churn").isNotNull())
        test = scores.where((F.col("model_name") == m) & (F.col("split") == "test"))
        iso = IsotonicRegression(featuresCol="p_churn", labelCol="label", isotonic=True).fit(
            train.select(F.col("p_churn"), F.col("Churn_Status").cast("double").alias("label")))
        scored = iso.transform(test.fillna({"p_churn": -1.0}).withColumnRenamed("p_churn", "p_churn_in").withColumn(
            "p_churn", F.col("p_churn_in")))
        outs.append(scored.select("prediction_id", "model_name",
                                  F.when(F.col("p_churn") >= 0, F.col("p_churn")).alias("p_churn"),
                                  F.when(F.col("p_churn") >= 0, F.col("prediction")).alias("p_calibrated")))
    result = outs[0]
    for o in outs[1:]:
        result = result.unionByName(o)
    return result


# ---------------------------------------------------------------- ensemble of stored predictions

def ensemble_members(preds: DataFrame) -> DataFrame:
    """Per policy, the three members' latest probability vectors in member order (all three required)."""
    rows = preds.where(F.col("model_name").isin(*ENSEMBLE_MEMBERS) & F.col("proba").isNotNull())
    latest = latest_per_key(rows.select("policy_id", "model_name", "prediction_id", "proba"), ["policy_id", "model_name"], "prediction_id")
    idx = F.array_position(F.array(*[F.lit(m) for m in ENSEMBLE_MEMBERS]), F.col("model_name"))
    grouped = latest.groupBy("policy_id").agg(F.sort_array(F.collect_list(F.struct(idx.alias("i"), F.col("proba")))).alias("m"))
    return grouped.where(F.size("m") == len(ENSEMBLE_MEMBERS)).select("policy_id", F.transform("m", lambda s: s["proba"]).alias("probas"))


def ensemble_vote(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Majority vote of the three boosted risk models per policy."""
    mem = ensemble_members(read_table(spark, tables_dir, RISK_PREDICTIONS_TABLE))
    votes = F.transform("probas", lambda p: SC.argmax_class(p))
    winner, agreement = SC.majority_vote(F.col("votes"))
    return mem.withColumn("votes", votes).select("policy_id", "votes", winner.alias("risk_class_score"), agreement.alias("agreement"))


def ensemble_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean probabilities of the three boosted risk models, confidence and class map."""
    mem = ensemble_members(read_table(spark, tables_dir, RISK_PREDICTIONS_TABLE))
    mean = SC.elementwise_mean(F.col("probas"))
    votes = F.transform("probas", lambda p: SC.argmax_class(p))
    winner, _ = SC.majority_vote(F.col("votes"))
    out = mem.withColumn("proba", mean).withColumn("votes", votes)
    return out.select("policy_id", "proba", F.array_max("proba").alias("confidence"),
                      SC.class_prob_map(F.col("proba")).alias("class_probs"), winner.alias("risk_class_score"))
