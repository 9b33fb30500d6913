"""Score order lines with their probability of late delivery."""

from functools import partial

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.jobs import job
from orderloom.operators.sizing import Workload
from orderloom.plans.etl.cleaning import to_typed_lines
from orderloom.prediction import models
from orderloom.prediction.features import ORDER_TIME
from orderloom.schema.export import ORDER_EXPORT
from orderloom.schema.star import FACT
from orderloom.sources.warehouse import (
    Input,
    Output,
    TableSource,
    resolve_input_tables,
    resolve_output_warehouse,
)


def _score_by_feature_pattern(
    model: PipelineModel, lines: DataFrame, patterns: DataFrame, workload: Workload
) -> DataFrame:
    """Score each distinct feature combination once and join the probabilities back to the lines.

    Features are joined as a struct for null-safe equality. Their hash is the first join key because it sorts faster.
    """
    join_keys = {
        "feature_hash": F.xxhash64(*ORDER_TIME.columns),
        "feature_values": F.struct(*ORDER_TIME.columns),
    }
    scores = models.scored(model, patterns.select(*ORDER_TIME.columns).distinct())
    probabilities = workload.staged(
        scores.withColumns(join_keys).select(*join_keys, "late_probability")
    )
    return (
        lines.withColumns(join_keys)
        .join(probabilities, list(join_keys), "left")
        .drop(*join_keys)
    )


def fit_and_score_lines(
    star: TableSource, learner: models.Learner, forest_lines: int = models.FOREST_LINES
) -> DataFrame:
    """Fit on the training set and score every line. The joined lines are staged for reuse in both steps."""
    workload = Workload(star[FACT.name])
    lines = workload.staged(models.split_lines(star))
    patterns = models.patterns(lines)
    model = models.fit_on_training_side(learner, patterns, forest_lines=forest_lines)
    if workload.is_large and isinstance(
        model.stages[-1], RandomForestClassificationModel
    ):
        # Traversing every tree for each line is far more expensive than a join.
        scores = workload.staged(
            _score_by_feature_pattern(model, lines, patterns, workload).drop(
                *ORDER_TIME.columns
            )
        )
    else:
        scores = models.scored(model, lines).drop(*ORDER_TIME.columns)
    return scores.withColumn("predicted_late", models.predicted_late().cast("int"))


@job
def logistic_late_scores(spark: SparkSession, data: Input) -> DataFrame:
    """Score every line with logistic regression (the saved model type) on order-time features."""
    return fit_and_score_lines(resolve_input_tables(spark, data), models.logistic)


@job
def tree_late_scores(spark: SparkSession, data: Input) -> DataFrame:
    """Score every line with a decision tree of depth six on order-time features."""
    return fit_and_score_lines(resolve_input_tables(spark, data), models.decision_tree)


@job
def forest_late_scores(
    spark: SparkSession,
    data: Input,
    depth: int = models.FOREST_DEPTH,
    max_lines: int = models.FOREST_LINES,
) -> DataFrame:
    """Score every line with a random forest of 100 trees on order-time features.

    Training sets larger than ``max_lines`` are uniformly downsampled to about that size.
    """
    return fit_and_score_lines(
        resolve_input_tables(spark, data),
        partial(models.random_forest, depth=depth),
        max_lines,
    )


@job
def score_export_lines(
    spark: SparkSession,
    data: Input,
    output: Output = None,
    threshold: float = models.DECISION_THRESHOLD,
) -> DataFrame:
    """Score newly exported lines with the output's saved model, and flag those at or above ``threshold``.

    If the output has no saved model, one is first trained on the star schema and saved there.
    """
    source = resolve_input_tables(spark, data)
    target = resolve_output_warehouse(spark, output)
    lines = to_typed_lines(source[ORDER_EXPORT]).select(
        "export_row", "order_item_id", "order_id", *ORDER_TIME.columns
    )
    scores = models.scored(models.kept_model(source, target), lines).drop(
        *ORDER_TIME.columns
    )
    return target.write(
        "scored_export_lines",
        scores.withColumn("flagged", F.col("late_probability") >= threshold),
    )
