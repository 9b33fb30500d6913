"""Tests for the late-delivery models, using a reference Newton solver, brute-force counts and holdout accuracy."""

import random
import re

import numpy as np
import pandas as pd
import pytest

from orderloom.definitions import load_sql_definition
from orderloom.prediction import assessment, encoding, metrics, scoring
from orderloom.prediction.features import ORDER_TIME, OUTCOME_COLUMNS, FeatureSet
from orderloom.prediction.holdout import holdout_split
from orderloom.prediction.weights import late_model_weights
from tests.comparing import assert_rows_equal, database, physical_plan
from tests.samples import write_data_folder, tables_with_signal


def feature_table(data_dir):
    with database(data_dir) as connection:
        return connection.sql(load_sql_definition("late_feature_table")).df()


@pytest.fixture(scope="module", params=["regular", "awkward"])
def learnable_data(request, tmp_path_factory):
    """Return a data directory in which shipping mode strongly predicts late delivery."""
    if request.param == "regular":
        return request.getfixturevalue("medium_data")
    return write_data_folder(
        tmp_path_factory.mktemp("signal"), **tables_with_signal(seed=1)
    )


@pytest.fixture(scope="module")
def guess_by_mode(learnable_data):
    """Return the accuracy of predicting the majority class per shipping mode, a baseline models should roughly match."""
    labels_by_mode = (
        feature_table(learnable_data).groupby("shipping_mode", dropna=False).is_late
    )
    return (
        np.maximum(
            labels_by_mode.sum(), labels_by_mode.size() - labels_by_mode.sum()
        ).sum()
        / labels_by_mode.size().sum()
    )


@pytest.mark.parametrize("column", OUTCOME_COLUMNS)
def test_feature_set_rejects_outcome_columns(column):
    with pytest.raises(ValueError, match=column):
        FeatureSet(ORDER_TIME.text, (*ORDER_TIME.numbers, column))


def test_training_raises_on_empty_input(spark, empty_data):
    with pytest.raises(ValueError, match="no lines"):
        scoring.logistic_late_scores(spark, empty_data)


def test_random_forest_is_independent_of_shuffle_partitions(
    spark, small_data, configure
):
    def collect_scores(num_partitions):
        configure("spark.sql.shuffle.partitions", num_partitions)
        return scoring.forest_late_scores(spark, small_data).collect()

    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert_rows_equal(collect_scores(4), collect_scores(7))


@pytest.mark.parametrize("data", ["medium_data", "awkward_data"])
def test_weights_minimise_regularised_log_loss(spark, request, data):
    data_dir = request.getfixturevalue(data)
    features_pdf = feature_table(data_dir)
    weights = late_model_weights(spark, data_dir).collect()

    def encode_feature(feature, level):
        if feature in ORDER_TIME.text:
            return (
                features_pdf[feature].isna()
                if level is None
                else features_pdf[feature] == level
            )
        return (
            np.ones(len(features_pdf))
            if feature == "intercept"
            else features_pdf[feature].fillna(0)
        )

    design = np.column_stack(
        [
            np.asarray(encode_feature(row.feature, row.feature_level), float)
            for row in weights
        ]
    )
    labels = features_pdf.is_late.to_numpy()
    penalty_mask = np.array([row.feature != "intercept" for row in weights])

    def compute_loss(coefs):
        return (np.logaddexp(0, design @ coefs) - labels * (design @ coefs)).sum() + (
            penalty_mask * coefs**2
        ).sum() / 2

    newton_coefs = np.zeros(len(weights))
    for _ in range(20):
        probs = 1 / (1 + np.exp(-design @ newton_coefs))
        hessian = design.T * (probs * (1 - probs)) @ design + np.diag(penalty_mask)
        newton_coefs -= np.linalg.solve(
            hessian, design.T @ (probs - labels) + penalty_mask * newton_coefs
        )
    assert compute_loss(np.array([row.weight for row in weights])) == pytest.approx(
        compute_loss(newton_coefs), rel=1e-5
    )

    ranked = sorted(
        (row for row in weights if row.weight_rank), key=lambda row: row.weight_rank
    )
    assert (
        len(ranked)
        == sum(
            features_pdf[feature].nunique(dropna=False) for feature in ORDER_TIME.text
        )
        + 4
    )
    assert [row.weight for row in ranked] == sorted(
        (row.weight for row in ranked), reverse=True
    )
    assert [row.driver for row in ranked] == ["late"] * 6 + [None] * (
        len(ranked) - 12
    ) + ["on time"] * 6


def get_validated_scores(spark, data_dir, job, min_accuracy):
    """Run a scoring job, assert the invariants shared by all models and return the training-set scores."""
    scores_df = job(spark, data_dir)
    assert_rows_equal(
        scores_df.select("order_item_id", "order_id", "is_late", "held_out"),
        holdout_split(spark, data_dir),
    )
    scores_pdf = pd.DataFrame(scores_df.collect(), columns=scores_df.columns)
    assert scores_pdf.late_probability.between(0, 1).all()
    assert (scores_pdf.predicted_late == (scores_pdf.late_probability > 0.5)).all()
    assert (scores_pdf.predicted_late == scores_pdf.is_late)[
        scores_pdf.held_out
    ].mean() >= min_accuracy
    return scores_pdf[~scores_pdf.held_out]


def test_logistic_regression_is_accurate_and_calibrated(
    spark, learnable_data, guess_by_mode
):
    train_pdf = get_validated_scores(
        spark, learnable_data, scoring.logistic_late_scores, guess_by_mode - 0.07
    )
    assert train_pdf.late_probability.mean() == pytest.approx(
        train_pdf.is_late.mean(), abs=0.001
    )


def test_tree_leaf_probability_matches_training_late_rate(
    spark, learnable_data, guess_by_mode
):
    train_pdf = get_validated_scores(
        spark, learnable_data, scoring.tree_late_scores, guess_by_mode - 0.07
    )
    leaf_late_rates = train_pdf.groupby("late_probability").is_late.mean()
    assert len(leaf_late_rates) <= 64 and np.allclose(
        leaf_late_rates, leaf_late_rates.index
    )


def test_random_forest_is_accurate(spark, learnable_data, guess_by_mode):
    get_validated_scores(
        spark, learnable_data, scoring.forest_late_scores, guess_by_mode - 0.11
    )


def test_target_leakage_inflates_accuracy(spark, learnable_data, guess_by_mode):
    comparison_df = assessment.leakage_comparison(spark, learnable_data)
    no_leakage, with_days, with_outcomes = comparison_df.sort("feature_count").collect()
    assert [row.leaks for row in (no_leakage, with_days, with_outcomes)] == [
        False,
        True,
        True,
    ]
    assert no_leakage.test_lines == with_days.test_lines == with_outcomes.test_lines
    assert (
        guess_by_mode - 0.07 <= no_leakage.accuracy < with_days.accuracy
        and with_outcomes.accuracy >= 0.99
    )


@pytest.fixture(scope="module")
def scored_patterns(spark):
    rng = random.Random(0)
    probs = [0.0, 1.0, 0.5, 0.35, *(rng.randrange(200) / 200 for _ in range(120))]
    rows = [(prob, int(rng.random() < prob), rng.randrange(1, 5)) for prob in probs]
    return rows, spark.createDataFrame(
        rows, "late_probability double, is_late int, lines bigint"
    )


def count_confusion_cells(rows, predict_late):
    cells = [(True, 1), (True, 0), (False, 1), (False, 0)]
    return tuple(
        sum(
            line_count
            for prob, label, line_count in rows
            if (predict_late(prob), label) == cell
        )
        for cell in cells
    )


def test_classification_report_matches_reference_metrics(scored_patterns):
    rows, df = scored_patterns
    tp, fp, fn, tn = count_confusion_cells(rows, lambda prob: prob > 0.5)
    total, correct = tp + fp + fn + tn, tp + tn
    late_metrics = np.array(
        [tp / (tp + fp), tp / (tp + fn), 2 * tp / (2 * tp + fp + fn)]
    )
    on_time_metrics = np.array(
        [tn / (tn + fn), tn / (tn + fp), 2 * tn / (2 * tn + fp + fn)]
    )
    weighted_metrics = np.average(
        [late_metrics, on_time_metrics], axis=0, weights=[tp + fn, tn + fp]
    )
    expected = [
        ("late", tp + fn, tp + fp, tp, *late_metrics.tolist()),
        ("on time", tn + fp, tn + fn, tn, *on_time_metrics.tolist()),
        (
            "macro avg",
            total,
            total,
            correct,
            *((late_metrics + on_time_metrics) / 2).tolist(),
        ),
        ("weighted avg", total, total, correct, *weighted_metrics.tolist()),
    ]
    assert_rows_equal(
        metrics.classification_report(metrics.confusion_matrix(df)),
        [(*row, correct / total) for row in expected],
    )


def test_threshold_sweep_flags_lines_at_or_above_threshold(scored_patterns):
    rows, df = scored_patterns
    cells = {
        threshold: count_confusion_cells(rows, threshold.__le__)
        for threshold in (0.5, 0.0, 0.35, 0.351, 1.5)
    }
    expected = [
        (threshold, tp, fp, fn, tn, tp / (tp + fp or 1), tp / (tp + fn))
        for threshold, (tp, fp, fn, tn) in cells.items()
    ]
    assert_rows_equal(metrics.threshold_sweep(df, list(cells)), expected)


def test_min_cost_threshold_breaks_ties_by_highest_threshold(scored_patterns):
    rows, df = scored_patterns
    cells = {
        step / 100: count_confusion_cells(rows, (step / 100).__le__)
        for step in range(100, -1, -1)
    }

    def find_min_cost_row(fn_cost):
        candidates = [
            (fn_cost, threshold, fn_cost * fn + fp, tp, fp, fn, tn)
            for threshold, (tp, fp, fn, tn) in cells.items()
        ]
        return min(candidates, key=lambda candidate: candidate[2])

    fn_costs = [0.0, 0.5, 1.0, 4.0, 1000.0]
    assert_rows_equal(
        metrics.find_min_cost_thresholds(df, fn_costs), map(find_min_cost_row, fn_costs)
    )


def shuffle_keys(df):
    return set(re.findall(r"hashpartitioning\((\w+)#", physical_plan(df)))


def test_min_cost_threshold_does_not_shuffle_by_probability(scored_patterns):
    _, df = scored_patterns
    assert shuffle_keys(
        metrics.find_min_cost_thresholds(df, assessment.FALSE_NEGATIVE_COSTS)
    ) - {"miss_cost"} == {"threshold"}


def test_threshold_sweep_does_not_shuffle_by_probability(scored_patterns):
    _, df = scored_patterns
    assert shuffle_keys(metrics.threshold_sweep(df)) == {"threshold"}
