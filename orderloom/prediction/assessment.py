"""Model evaluation on the holdout set, and the job that trains and saves a model."""

from collections.abc import Sequence
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.concurrency import run_concurrently
from orderloom.jobs import job
from orderloom.operators.frames import alias_columns, union_all
from orderloom.prediction import metrics, models
from orderloom.prediction.features import ORDER_TIME, FeatureSet
from orderloom.prediction.weights import rank_coefficients
from orderloom.schema.star import FACT
from orderloom.sources.warehouse import (
    Input,
    Output,
    Warehouse,
    resolve_input_tables,
    resolve_output_warehouse,
)

# Logistic regression is saved because it performs about as well as the other models and is interpretable.
SAVED_MODEL_NAME = "Logistic Regression"

WITH_ACTUAL_DAYS = FeatureSet(
    ORDER_TIME.text, (*ORDER_TIME.numbers, "days_shipping_real"), allow_leaks=True
)
WITH_OUTCOMES = FeatureSet(
    (*ORDER_TIME.text, "delivery_status"), WITH_ACTUAL_DAYS.numbers, allow_leaks=True
)
FEATURE_SETS = {
    "order_time": ORDER_TIME,
    "with_actual_days": WITH_ACTUAL_DAYS,
    "with_outcomes": WITH_OUTCOMES,
}

FALSE_NEGATIVE_COSTS = (0.5, 1, 2, 4)


def _build_feature_patterns(
    spark: SparkSession, data: Input, features: FeatureSet = ORDER_TIME
) -> DataFrame:
    star = resolve_input_tables(spark, data)
    return models.patterns(
        models.split_lines(star, features), features, star[FACT.name]
    )


def _logistic_test_scores(
    patterns: DataFrame, features: FeatureSet = ORDER_TIME
) -> DataFrame:
    model = models.fit_on_training_side(models.logistic, patterns, features)
    return models.scored(model, patterns.filter("held_out"))


@job
def late_classification_report(spark: SparkSession, data: Input) -> DataFrame:
    """Report the logistic model's counts, precision, recall and F1 per class on the holdout set."""
    return metrics.classification_report(
        metrics.confusion_matrix(
            _logistic_test_scores(_build_feature_patterns(spark, data))
        )
    )


@job
def late_threshold_sweep(
    spark: SparkSession,
    data: Input,
    thresholds: Sequence[float] = metrics.SWEEP_THRESHOLDS,
) -> DataFrame:
    """Report precision and recall for the late class at each decision threshold."""
    return metrics.threshold_sweep(
        _logistic_test_scores(_build_feature_patterns(spark, data)), thresholds
    )


@job
def cheapest_late_threshold(
    spark: SparkSession, data: Input, miss_costs: Sequence[float] = FALSE_NEGATIVE_COSTS
) -> DataFrame:
    """Find the minimum-cost decision threshold for each false negative cost, relative to a false positive."""
    return metrics.find_min_cost_thresholds(
        _logistic_test_scores(_build_feature_patterns(spark, data)), miss_costs
    )


@job
def leakage_comparison(spark: SparkSession, data: Input) -> DataFrame:
    """Measure how much target leakage from outcome columns inflates accuracy, which is why they are excluded."""
    patterns = _build_feature_patterns(spark, data, WITH_OUTCOMES)

    def evaluate_feature_set(name: str) -> DataFrame:
        features = FEATURE_SETS[name]
        metrics_df = metrics.with_classification_metrics(
            metrics.confusion_matrix(_logistic_test_scores(patterns, features))
        )
        metadata = {
            "feature_set": name,
            "feature_count": len(features.columns),
            "leaks": bool(features.leaks),
        }
        test_line_count = sum(map(F.col, metrics.CONFUSION_CELLS))
        return metrics_df.select(
            *alias_columns(metadata), test_line_count.alias("test_lines"), "accuracy"
        )

    return union_all(run_concurrently(spark, evaluate_feature_set, FEATURE_SETS))


def save_model_artifacts(
    target: Warehouse, model: PipelineModel, test_scores: DataFrame
) -> None:
    """Save a logistic model with its encoders, classification report, coefficients and threshold sweep."""
    models.save_model(target, model)
    target.write_all(
        {
            "late_class_report": metrics.classification_report(
                metrics.confusion_matrix(test_scores)
            ),
            "late_model_weights": rank_coefficients(target.spark, model),
            "late_threshold_sweep": metrics.threshold_sweep(test_scores),
        }
    )


@job
def train_and_compare_late_models(
    spark: SparkSession,
    data: Input,
    output: Output = None,
    forest_depth: int = models.FOREST_DEPTH,
    forest_lines: int = models.FOREST_LINES,
) -> DataFrame:
    """Train three classifiers concurrently, compare them on the same holdout set, and save the logistic model."""
    target = resolve_output_warehouse(spark, output)
    patterns = _build_feature_patterns(spark, data)
    learners = {
        SAVED_MODEL_NAME: models.logistic,
        "Decision Tree": models.decision_tree,
        "Random Forest": partial(models.random_forest, depth=forest_depth),
    }

    def train_and_evaluate(name: str) -> DataFrame:
        model = models.fit_on_training_side(
            learners[name], patterns, forest_lines=forest_lines
        )
        test_scores = models.scored(model, patterns.filter("held_out"))
        if name == SAVED_MODEL_NAME:
            save_model_artifacts(target, model, test_scores)
        return metrics.confusion_matrix(test_scores).select(
            F.lit(name).alias("model"), "*"
        )

    comparison = metrics.with_classification_metrics(
        union_all(run_concurrently(spark, train_and_evaluate, learners))
    )
    _, line_count, late_count = models.size_of(patterns)
    return target.write(
        "late_model_comparison",
        comparison.withColumn("base_rate", F.lit(late_count / line_count)),
    )
