"""Evaluate measures against the star schema.

Each dimension is joined on the fact table's foreign key, and only if one of its columns is used. Order
lines with no matching dimension row are kept, with nulls for that dimension.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.rules import discount_band
from orderloom.operators.frames import sums, union_all
from orderloom.operators.joins import HotKeys, broadcast_if_small
from orderloom.operators.sizing import Workload
from orderloom.operators.subtotals import Levels, compute_subtotals
from orderloom.schema.star import (
    DIM_DATE,
    DIM_ORDER,
    DIMENSIONS,
    FACT,
    HIGH_CARDINALITY_KEYS,
    Table,
)
from orderloom.semantic.context import (
    TABLE_BY_COLUMN,
    DATE_ROLES,
    QueryContext,
    Filters,
)
from orderloom.semantic.measures import Aggregate, resolve_measure
from orderloom.sources.folders import staged
from orderloom.sources.warehouse import TableSource

# Counts the lines that match every query filter, including filters that an aggregate overrides.
SELECTED_LINES = Aggregate("selected_lines")


def evaluate_measures(
    star: TableSource,
    measures: Sequence[str],
    by: Sequence[str] = (),
    filters: Filters | None = None,
    date_role: str = "order",
    levels: Levels | None = None,
) -> DataFrame:
    """Return one row per non-empty group of the ``by`` columns, with one column per measure.

    ``filters`` maps a column to a value, a list of values (``None`` selects nulls),
    ``{"all_but": [...]}`` or ``{"between": [low, high]}``.

    ``levels`` enables subtotals. It maps each level's name to a subset of ``by``, and the extra
    column ``row_level`` holds that name.
    """
    if not measures:
        raise ValueError("name at least one measure")
    context = QueryContext(list(by), filters or {}, date_role, levels)
    measures_by_name = {name: resolve_measure(name) for name in measures}
    aggregates = {
        agg.name: agg for measure in measures_by_name.values() for agg in measure.totals
    }

    # Aggregates that do not need the order dimension run in a separate pass to avoid a large shuffle.
    passes = defaultdict(list)
    for agg in aggregates.values():
        passes[agg.date_role or date_role, _needs_order_dimension(agg, context)].append(
            agg
        )
    pass_dfs = [
        _AggregationPass(star, aggs, replace(context, date_role=role)).run()
        for (role, _), aggs in passes.items()
    ]

    grouped_df = (
        pass_dfs[0]
        if len(pass_dfs) == 1
        else union_all(pass_dfs).groupBy(*context.keys).agg(*sums(aggregates))
    )
    return grouped_df.select(
        *context.keys,
        *(measure.value().alias(name) for name, measure in measures_by_name.items()),
    )


def _needs_order_dimension(agg: Aggregate, context: QueryContext) -> bool:
    columns = (
        [*context.columns, agg.own_filter.column] if agg.own_filter else context.columns
    )
    return agg.counts_orders or any(
        TABLE_BY_COLUMN[column] is DIM_ORDER for column in columns
    )


class _AggregationPass:
    """A set of aggregates computed in a single pass over the fact table."""

    def __init__(
        self, star: TableSource, aggregates: Sequence[Aggregate], context: QueryContext
    ):
        self.star = star
        self.context = context
        measure_filter_columns = [
            agg.own_filter.column for agg in aggregates if agg.own_filter
        ]
        self.columns = list(dict.fromkeys([*context.columns, *measure_filter_columns]))
        # A query filter that an aggregate overrides must not drop rows. It nulls the other aggregates' inputs instead.
        self.replaced = [
            column for column in context.filters if column in measure_filter_columns
        ]
        self.totals = [*aggregates, SELECTED_LINES] if self.replaced else aggregates
        self.amounts = [agg.name for agg in self.totals if not agg.counts_orders]
        self.order_counts = [agg.name for agg in self.totals if agg.counts_orders]

    def run(self) -> DataFrame:
        """Return one row per group, with one column per aggregate."""
        line_exprs = {agg.name: agg.per_line() for agg in self.totals}
        df = self._restricted(
            self.star[FACT.name].withColumns(
                line_exprs | {"discount_band": discount_band()}
            ),
            FACT,
        )
        for dimension in DIMENSIONS:
            if self._columns_of(dimension) and not dimension.grows:
                df = self._joined(df, dimension)
        grouped_df = self._grouped(self._through_growing_dimensions(df))
        workload = Workload(self.star[FACT.name])
        if self._growing_dimensions() and workload.is_large:
            grouped_df = workload.staged(grouped_df)
        grouped_df = self._across_own_columns(grouped_df)
        return (
            grouped_df.filter(F.col(SELECTED_LINES.name) > 0)
            if self.replaced and self.context.by
            else grouped_df
        )

    def _growing_dimensions(self) -> list[Table]:
        """Return the dimensions that require shuffling the fact rows by their key."""
        return [
            table
            for table in DIMENSIONS
            if table.grows
            and (self._columns_of(table) or (table is DIM_ORDER and self.order_counts))
        ]

    def _through_growing_dimensions(self, df: DataFrame) -> DataFrame:
        """Join the dimensions that cannot be broadcast, and aggregate to order grain if orders are counted.

        Rows are pre-aggregated by the last dimension's key before joining it, which shrinks the join and
        reduces skew. If the rows still include another high-cardinality key, a salted join handles the skew.
        """
        large_dims = self._growing_dimensions()
        if not large_dims:
            return df
        *other_dims, last_dim = large_dims
        for dimension in other_dims:
            df = self._joined(df, dimension, salted=True)

        group_columns = [
            column
            for column in self.context.by
            if TABLE_BY_COLUMN[column] is not last_dim and column != last_dim.key
        ]
        order_flags = [F.max(name).alias(name) for name in self.order_counts]
        df = df.groupBy(last_dim.key, *group_columns).agg(
            *sums(self.amounts), *order_flags
        )
        return (
            self._joined(
                df, last_dim, salted=not HIGH_CARDINALITY_KEYS.isdisjoint(group_columns)
            )
            if self._columns_of(last_dim)
            else df
        )

    def _columns_of(self, table: Table) -> list[str]:
        return [column for column in self.columns if TABLE_BY_COLUMN[column] is table]

    def _joined(
        self, df: DataFrame, dimension: Table, salted: bool = False
    ) -> DataFrame:
        join_key = (
            DATE_ROLES[self.context.date_role]
            if dimension is DIM_DATE
            else dimension.key
        )
        dim_df = self.star[dimension.name].select(
            F.col(dimension.key).alias(join_key), *self._columns_of(dimension)
        )
        hot_keys = HotKeys(self.star[FACT.name], [join_key] if salted else [])
        return self._restricted(hot_keys.join(df, dim_df, join_key, "left"), dimension)

    def _restricted(self, df: DataFrame, table: Table) -> DataFrame:
        """Apply the query filters and measure filters that reference the table's columns."""
        for column in self._columns_of(table):
            conditions = {
                agg.name: agg.own_filter.condition()
                for agg in self._filtering_on(column)
            }
            if column in self.replaced:
                conditions = {
                    agg.name: self.context.condition(column) for agg in self.totals
                } | conditions
            elif column in self.context.filters:
                df = df.filter(self.context.condition(column))
            if conditions:
                df = df.withColumns(
                    {
                        name: F.when(condition, F.col(name))
                        for name, condition in conditions.items()
                    }
                )
        return df

    def _filtering_on(self, column: str) -> list[Aggregate]:
        return [
            agg
            for agg in self.totals
            if agg.own_filter and agg.own_filter.column == column
        ]

    def _grouped(self, df: DataFrame) -> DataFrame:
        by, levels = self.context.by, self.context.levels
        if levels:
            return compute_subtotals(
                df, by, levels, self.amounts, DIM_ORDER.key, self.order_counts
            )
        return df.groupBy(*by).agg(*sums([*self.amounts, *self.order_counts]))

    def _across_own_columns(self, grouped_df: DataFrame) -> DataFrame:
        """Repeat an aggregate that filters on a grouping column across all rows that differ only in that column.

        The column's cardinality is unbounded, so this aggregates and joins back instead of using a window.
        """
        for column in self.context.by:
            if agg_names := [agg.name for agg in self._filtering_on(column)]:
                other_keys = F.struct(
                    F.lit(0), *(key for key in self.context.keys if key != column)
                )
                keyed_df = staged(grouped_df.withColumn("other_keys", other_keys))
                totals_df = broadcast_if_small(
                    keyed_df.groupBy("other_keys").agg(*sums(agg_names))
                )
                grouped_df = (
                    keyed_df.drop(*agg_names)
                    .join(totals_df, "other_keys")
                    .select(*grouped_df.columns)
                )
        return grouped_df
