"""Classification metrics computed from scored feature patterns. Late is the positive class."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.numbers import as_double, zero_if_null, ratio
from orderloom.operators.frames import create_constant_rows, stack_rows, sums
from orderloom.prediction.models import predicted_late

SWEEP_THRESHOLDS = (0.30, 0.35, 0.40, 0.45, 0.50, 0.55, 0.60)
CONFUSION_CELLS = ("tp", "fp", "fn", "tn")


def _ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return zero_if_null(ratio(numerator, denominator))


def _class_metrics(
    support: Column, predicted: Column, correct: Column
) -> dict[str, Column]:
    return {
        "precision": _ratio_or_zero(correct, predicted),
        "recall": _ratio_or_zero(correct, support),
        "f1": _ratio_or_zero(2 * correct, predicted + support),
    }


def confusion_matrix(scored_df: DataFrame) -> DataFrame:
    """Return a single row with the line count for each cell of the confusion matrix."""
    actual = F.col("is_late") == 1
    predicted = predicted_late()
    cells = {
        "tp": actual & predicted,
        "fp": ~actual & predicted,
        "fn": actual & ~predicted,
        "tn": ~actual & ~predicted,
    }
    return scored_df.agg(
        *(
            zero_if_null(F.sum(F.when(condition, F.col("lines")))).alias(name)
            for name, condition in cells.items()
        )
    )


def with_classification_metrics(counts: DataFrame) -> DataFrame:
    """Add ``accuracy`` and the late class's precision, recall and F1 to confusion counts."""
    tp, fp, fn, tn = map(F.col, CONFUSION_CELLS)
    late_metrics = {
        f"late_{name}": metric
        for name, metric in _class_metrics(tp + fn, tp + fp, tp).items()
    }
    return counts.withColumns(
        {"accuracy": _ratio_or_zero(tp + tn, tp + fp + fn + tn), **late_metrics}
    )


def classification_report(counts: DataFrame) -> DataFrame:
    """Compute per-class precision, recall and F1 from confusion counts, with macro and weighted averages."""
    tp, fp, fn, tn = map(F.col, CONFUSION_CELLS)
    on_time_counts = {"support": tn + fp, "predicted": tn + fn, "correct": tn}
    late_counts = {"support": tp + fn, "predicted": tp + fp, "correct": tp}
    totals = {name: on_time_counts[name] + late_counts[name] for name in late_counts}
    on_time_metrics = _class_metrics(**on_time_counts)
    late_metrics = _class_metrics(**late_counts)

    def build_row(
        label: str, line_counts: dict[str, Column], late_weight: Column | float
    ) -> dict[str, object]:
        metrics = {
            f"class_{name}": late_weight * late_metrics[name]
            + (1 - late_weight) * on_time_metrics[name]
            for name in late_metrics
        }
        return {
            "label": label,
            **line_counts,
            **metrics,
            "accuracy": _ratio_or_zero(totals["correct"], totals["support"]),
        }

    rows = [
        build_row("on time", on_time_counts, late_weight=0),
        build_row("late", late_counts, late_weight=1),
        build_row("macro avg", totals, late_weight=0.5),
        build_row(
            "weighted avg",
            totals,
            late_weight=_ratio_or_zero(late_counts["support"], totals["support"]),
        ),
    ]
    return counts.select(stack_rows(rows))


def confusion_by_threshold(
    scored_df: DataFrame, thresholds: Sequence[float]
) -> DataFrame:
    """Compute confusion counts per ``threshold``, predicting late when the probability is at or above it.

    Each line is counted once, in the bucket of the highest threshold it meets. Cumulative sums over the
    buckets give the counts, so additional thresholds need no extra scans or row duplication.
    """
    threshold_array = F.lit([float(threshold) for threshold in thresholds])
    # Wrap the probability in a generator so Spark evaluates it once rather than once per threshold.
    probabilities = scored_df.select(
        F.explode(F.array("late_probability")).alias("probability"), "is_late", "lines"
    )
    bucketed_df = probabilities.select(
        F.array_max(
            F.filter(
                threshold_array, lambda threshold: threshold <= F.col("probability")
            )
        ).alias("threshold"),
        (F.col("is_late") * F.col("lines")).alias("late"),
        ((1 - F.col("is_late")) * F.col("lines")).alias("other"),
    )
    zero_counts = create_constant_rows(
        scored_df.sparkSession, [{"late": 0, "other": 0}]
    ).withColumn("threshold", F.explode(threshold_array))
    bucket_counts = (
        bucketed_df.unionByName(zero_counts)
        .groupBy("threshold")
        .agg(*sums(["late", "other"]))
    )

    cumulative_window = Window.orderBy(F.desc_nulls_last("threshold"))
    below_threshold_window = cumulative_window.rowsBetween(1, Window.unboundedFollowing)
    return bucket_counts.select(
        "threshold",
        F.sum("late").over(cumulative_window).alias("tp"),
        F.sum("other").over(cumulative_window).alias("fp"),
        zero_if_null(F.sum("late").over(below_threshold_window)).alias("fn"),
        zero_if_null(F.sum("other").over(below_threshold_window)).alias("tn"),
    ).filter("threshold IS NOT NULL")


def threshold_sweep(
    scored_df: DataFrame, thresholds: Sequence[float] = SWEEP_THRESHOLDS
) -> DataFrame:
    """Return confusion counts, precision and recall per threshold."""
    return with_classification_metrics(
        confusion_by_threshold(scored_df, thresholds)
    ).drop("accuracy", "late_f1")


def find_min_cost_thresholds(
    scored_df: DataFrame, miss_costs: Sequence[float]
) -> DataFrame:
    """Find the minimum-cost threshold, in steps of 0.01, for each false negative cost. A false positive costs 1.

    Costs are compared as decimals so that ties are exact. Ties resolve to the highest threshold.
    """
    counts = confusion_by_threshold(scored_df, [step / 100 for step in range(101)])
    candidates = counts.withColumn(
        "miss_cost", F.explode(F.lit([Decimal(str(cost)) for cost in miss_costs]))
    )
    total_cost = F.col("miss_cost") * F.col("fn") + F.col("fp")
    candidate = F.struct(
        "threshold", as_double(total_cost).alias("total_cost"), *CONFUSION_CELLS
    )
    best_df = candidates.groupBy("miss_cost").agg(
        F.min_by(candidate, F.struct(total_cost, -F.col("threshold"))).alias("best")
    )
    return best_df.select(as_double("miss_cost").alias("miss_cost"), "best.*")
