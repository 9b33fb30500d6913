"""Profitability reports on loss concentration and the impact of discounts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.numbers import (
    cents,
    from_cents,
    mean,
    zero_if_null,
    ratio,
    total,
)
from orderloom.functions.rules import discount_band, is_loss
from orderloom.jobs import job
from orderloom.operators.joins import broadcast_if_small
from orderloom.operators.ranking import with_running_total
from orderloom.schema.star import DIM_CATEGORY, DIM_PRODUCT, FACT
from orderloom.sources.warehouse import Input, resolve_input_tables


@job
def product_loss_concentration(spark: SparkSession, data: Input) -> DataFrame:
    """Rank products by the total loss on their loss-making lines, to measure how concentrated losses are."""
    tables = resolve_input_tables(spark, data)
    lines = tables[FACT.name]
    product_totals = lines.groupBy("product_card_id").agg(
        total("order_item_profit").alias("net_profit"),
        F.count_if(is_loss()).alias("lines_at_loss"),
        F.sum(F.when(is_loss(), -cents("order_item_profit")).otherwise(0)).alias(
            "loss_cents"
        ),
    )
    ranked = with_running_total(
        product_totals,
        [F.desc("loss_cents"), F.asc_nulls_last("product_card_id")],
        "loss_cents",
    )
    return ranked.join(tables[DIM_PRODUCT.name], "product_card_id", "left").select(
        "product_card_id",
        "product_name",
        "net_profit",
        "lines_at_loss",
        from_cents("loss_cents").alias("loss_amount"),
        F.col("rank").alias("loss_rank"),
        ratio("running_total", "grand_total").alias("cumulative_loss_share"),
    )


@job
def discount_effect_by_category(spark: SparkSession, data: Input) -> DataFrame:
    """Compute the least-squares slopes of line profit and quantity against discount rate for each category."""
    tables = resolve_input_tables(spark, data)
    discount_rate = F.col("order_item_discount_rate")
    valid_lines = (
        tables[FACT.name]
        .dropna(subset=["order_item_profit", "order_item_quantity"])
        .filter(discount_rate.between(0, 1))
    )

    def compute_slope(column: str) -> Column:
        return F.when(
            F.min(discount_rate) < F.max(discount_rate),
            F.regr_slope(column, discount_rate),
        )

    lines = valid_lines.join(
        broadcast_if_small(tables[DIM_CATEGORY.name]), "category_id", "left"
    )
    return lines.groupBy("category_name").agg(
        F.count("*").alias("order_lines"),
        mean(discount_rate).alias("avg_discount_rate"),
        compute_slope("order_item_profit").alias("profit_slope"),
        compute_slope("order_item_quantity").alias("quantity_slope"),
    )


@job
def losses_caused_by_discounts(spark: SparkSession, data: Input) -> DataFrame:
    """Split each discount band's loss-making lines by whether they would still make a loss at full price."""
    loss_lines = resolve_input_tables(spark, data)[FACT.name].filter(
        F.col("order_item_profit") < 0
    )
    loss = -cents("order_item_profit")
    loss_at_full_price = F.greatest(
        loss - zero_if_null(cents("order_item_discount")), F.lit(0)
    )
    return loss_lines.groupBy(discount_band().alias("discount_band")).agg(
        F.count_if(loss_at_full_price == 0).alias("lines_sunk_by_discount"),
        F.count_if(loss_at_full_price > 0).alias("lines_losing_anyway"),
        from_cents(F.sum(loss)).alias("loss_amount"),
        from_cents(F.sum(loss_at_full_price)).alias("loss_at_full_price"),
    )
