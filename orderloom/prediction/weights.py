"""Extract and rank logistic regression coefficients."""

import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.jobs import job
from orderloom.prediction.encoding import get_vector_layout
from orderloom.prediction.features import build_labelled_lines
from orderloom.prediction.models import fit, logistic, logistic_weights, patterns
from orderloom.schema.star import FACT
from orderloom.sources.warehouse import Input, resolve_input_tables

INTERCEPT = "intercept"
NUM_TOP_FEATURES = 6


def rank_coefficients(
    spark: SparkSession, model: PipelineModel, strongest: int = NUM_TOP_FEATURES
) -> DataFrame:
    """Rank a logistic model's coefficients and label the top drivers of late and on-time predictions."""
    coefficients = logistic_weights(model.stages[-1])
    features, levels = zip(*get_vector_layout(model), (INTERCEPT, None))
    coefficients_df = spark.createDataFrame(
        pa.table(
            {
                "feature": features,
                "feature_level": pa.array(levels, pa.string()),
                "weight": coefficients,
            }
        )
    )

    is_ranked = F.col("feature") != INTERCEPT
    rank = F.when(
        is_ranked,
        F.row_number().over(Window.partitionBy(is_ranked).orderBy(F.desc("weight"))),
    )
    driver_label = F.when(rank <= strongest, "late").when(
        rank >= len(features) - strongest, "on time"
    )
    return coefficients_df.withColumns({"weight_rank": rank, "driver": driver_label})


@job
def late_model_weights(
    spark: SparkSession, data: Input, strongest: int = NUM_TOP_FEATURES
) -> DataFrame:
    """Fit the logistic model to convergence on all lines and rank its coefficients. Positive values raise late risk."""
    star = resolve_input_tables(spark, data)
    all_patterns = patterns(build_labelled_lines(star), fact=star[FACT.name])
    return rank_coefficients(spark, fit(logistic, all_patterns), strongest)
