"""Boosted churn models: number of trees, calibration laws, and saving."""

import pytest

from emberwise.operators import churn as CH
from emberwise.operators import churn_model as CM
from emberwise.plans import churn_model_jobs as jobs


@pytest.fixture(scope="module")
def rows(spark):
    """Rows made up for the test: many renewals mean that the customer stays."""
    values = [(i, *[float((i * (j + 3)) % 17) for j in range(len(CH.FEATURES))]) for i in range(240)]
    df = spark.createDataFrame(values, ["record_id", *CH.FEATURES])
    return df.withColumn("label", (df["renewal_count"] < 6).cast("double")).persist()


def test_presets_hold_their_full_number_of_trees(spark):
    assert [CM.gbt(p).getMaxIter() for p in ("a", "b")] == [800, 1200]
    assert not any(CM.gbt(p).isSet("validationIndicatorCol") for p in ("a", "b"))


def test_every_tree_is_fitted_though_the_first_ones_explain_all(rows):
    assert CM.fit_booster(CM.assemble(rows), "a", trees=12).getNumTrees == 12


def test_saved_model_scores_alike_and_scores_are_the_mean_of_the_folds(spark, rows, tmp_path):
    model = CM.fit_calibrated(rows, "a", trees=3)
    model.save(spark, str(tmp_path / "model"))
    again = CM.CalibratedChurnModel.load(spark, str(tmp_path / "model"))
    before, after = ({r.record_id: r for r in m.fold_scores(rows).select("record_id", "label", "fold_scores", "p_churn").collect()} for m in (model, again))
    assert before == after and len(before) == 240
    for r in before.values():
        assert len(r.fold_scores) == 3 and all(0 <= x <= 1 for x in r.fold_scores)
        assert r.p_churn == pytest.approx(sum(r.fold_scores) / 3)
        assert (r.p_churn > 0.5) == (r.label == 1)


def test_a_model_without_its_description_does_not_load(spark, tmp_path):
    with pytest.raises(Exception, match="about"):
        CM.CalibratedChurnModel.load(spark, str(tmp_path))


def test_equal_scores_are_pooled_before_calibration(spark):
    scored = spark.createDataFrame([(0.2, 0.0), (0.2, 1.0), (0.2, 0.0), (0.2, 0.0), (0.9, 1.0)], "s double, label double")
    assert list(CM.fit_isotonic(scored, "s").predictions) == [0.25, 1.0]


def test_roundtrip_of_a_trained_model(spark, sf001):
    row = jobs.model_roundtrip(spark, sf001, trees=2).first()
    assert row.feature_state_equal and row.n_rows > 0 and row.max_abs_diff == 0
