"""Encode features as a vector: one-hot categorical features followed by unscaled numeric features.

Null is its own category, unseen categories encode as all zeros, and null or non-finite numbers become 0.
Only built-in Spark ML stages are used, so a saved model can be loaded without this package.
"""

from collections.abc import Sequence
from itertools import accumulate, islice

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.jobs import job
from orderloom.operators.frames import alias_columns
from orderloom.operators.sizing import Workload
from orderloom.prediction.features import ORDER_TIME, FeatureSet, build_labelled_lines
from orderloom.schema.export import ORDER_EXPORT, WAREHOUSE_COLUMN_NAMES
from orderloom.schema.star import FACT
from orderloom.sources.warehouse import Input, resolve_input_tables

# StringIndexer cannot index null, so strings are prefixed and null becomes a sentinel that sorts after them.
TEXT_MARK, NULL_MARK = "=", "~"


def _add_suffix(columns: Sequence[str], suffix: str) -> list[str]:
    return [f"{column}_{suffix}" for column in columns]


def _build_preprocessing_stage(features: FeatureSet) -> SQLTransformer:
    """Build the stage that adds a prefixed ``_level`` per categorical and a finite ``_value`` per numeric feature."""
    level_exprs = [
        f"coalesce('{TEXT_MARK}' || {c}, '{NULL_MARK}') AS {c}_level"
        for c in features.text
    ]
    value_exprs = [
        f"if(abs(double({c})) < double('Infinity'), double({c}), 0) AS {c}_value"
        for c in features.numbers
    ]
    return SQLTransformer(
        statement=f"SELECT *, {', '.join(level_exprs + value_exprs)} FROM __THIS__"
    )


def fit_encoder(df: DataFrame, features: FeatureSet) -> PipelineModel:
    """Fit a pipeline that adds the ``features`` vector. Levels are ordered by ascending code point, null last."""
    level_cols, index_cols, vector_cols = (
        _add_suffix(features.text, suffix) for suffix in ("level", "index", "hot")
    )
    stages = [
        _build_preprocessing_stage(features),
        StringIndexer(
            inputCols=level_cols,
            outputCols=index_cols,
            stringOrderType="alphabetAsc",
            handleInvalid="keep",
        ),
        # All unseen levels share the last index, so dropping it encodes them as all zeros.
        OneHotEncoder(inputCols=index_cols, outputCols=vector_cols, dropLast=True),
        VectorAssembler(
            inputCols=vector_cols + _add_suffix(features.numbers, "value"),
            outputCol="features",
        ),
    ]
    return Pipeline(stages=stages).fit(df)


def get_category_levels(model: PipelineModel) -> dict[str, list[str | None]]:
    """Return each categorical feature's levels from a fitted encoder or model, in vector order."""
    _, indexer, *_ = model.stages
    return {
        column.removesuffix("_level"): [
            None if label == NULL_MARK else label.removeprefix(TEXT_MARK)
            for label in labels
        ]
        for column, labels in zip(indexer.getInputCols(), indexer.labelsArray)
    }


def get_vector_layout(model: PipelineModel) -> list[tuple[str, str | None]]:
    """Return the (feature, level) pair for each vector position. The level is None for numeric features."""
    _, _, _, assembler, *_ = model.stages
    levels = get_category_levels(model)
    numeric_layout = [
        (column.removesuffix("_value"), None)
        for column in assembler.getInputCols()[len(levels) :]
    ]
    return [
        (column, level)
        for column, known_levels in levels.items()
        for level in known_levels
    ] + numeric_layout


def with_weighted_sum(
    model: PipelineModel, df: DataFrame, weights: Sequence[float]
) -> DataFrame:
    """Add ``weighted_sum``, the dot product of features and weights, using lookups to avoid building a vector."""
    preprocessor, indexer, _, assembler, *_ = model.stages
    weight_iter, terms = iter(weights), []
    for column, known_levels in get_category_levels(model).items():
        level_weights = F.lit([*islice(weight_iter, len(known_levels)), 0.0])
        terms.append(F.get(level_weights, F.col(f"{column}_index").cast("int")))
    numeric_cols = assembler.getInputCols()[len(terms) :]
    terms += [
        weight * F.col(column)
        for column, weight in zip(numeric_cols, weight_iter, strict=True)
    ]
    return indexer.transform(preprocessor.transform(df)).withColumn(
        "weighted_sum", sum(terms)
    )


@job
def encode_export_features(spark: SparkSession, data: Input) -> DataFrame:
    """Encode each export row using the warehouse's category levels and return its active vector positions."""
    star = resolve_input_tables(spark, data)
    export_df = (
        star[ORDER_EXPORT]
        .withColumnsRenamed(WAREHOUSE_COLUMN_NAMES)
        .select("export_row", *ORDER_TIME.columns)
    )
    combinations = Workload(star[FACT.name]).staged(
        build_labelled_lines(star).select(*ORDER_TIME.text).distinct()
    )
    if combinations.isEmpty():
        # Spark's encoder cannot be fitted with zero levels.
        levels = dict.fromkeys(ORDER_TIME.text, [])
        unseen_indexes = dict.fromkeys(_add_suffix(ORDER_TIME.text, "index"), F.lit(0))
        encoded_df = (
            _build_preprocessing_stage(ORDER_TIME)
            .transform(export_df)
            .withColumns(unseen_indexes)
        )
    else:
        encoder = fit_encoder(
            combinations.withColumns(dict.fromkeys(ORDER_TIME.numbers, F.lit(0))),
            ORDER_TIME,
        )
        levels = get_category_levels(encoder)
        encoded_df = encoder.transform(export_df)

    *offsets, one_hot_size = accumulate(map(len, levels.values()), initial=0)
    positions = {}
    for (column, known_levels), offset in zip(levels.items(), offsets):
        index = F.col(f"{column}_index").cast("int")
        positions[f"{column}_position"] = F.when(
            index < len(known_levels), offset + index
        )

    return encoded_df.select(
        "export_row",
        F.lit(one_hot_size + len(ORDER_TIME.numbers)).alias("vector_size"),
        *alias_columns(positions),
        F.col("days_shipping_scheduled_value").alias("promised_days"),
        F.col("order_item_quantity_value").alias("quantity"),
        F.col("order_item_discount_rate_value").alias("discount_rate"),
        F.col("order_item_product_price_value").alias("unit_price"),
    )
