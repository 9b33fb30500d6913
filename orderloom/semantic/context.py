"""The query context for evaluating measures: grouping columns, filters and a date role."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.operators.subtotals import LEVEL_COLUMN, Levels
from orderloom.schema.star import DIMENSIONS, FACT

# The fact table's foreign key for each role of the role-playing date dimension.
DATE_ROLES = {"order": "order_date_key", "ship": "shipping_date_key"}

# The source table of each column. The fact table comes last so that its keys take precedence.
TABLE_BY_COLUMN = {
    column: table for table in (*DIMENSIONS, FACT) for column in table.attributes
}
TABLE_BY_COLUMN |= {FACT.key: FACT, "discount_band": FACT}

# Filter spec per column: a value, a list of values (None matches nulls), {"all_but": [...]} or {"between": [a, b]}.
Filters = Mapping[str, object]


@dataclass(frozen=True)
class QueryContext:
    """Validated parameters of a measure query."""

    by: Sequence[str]
    filters: Filters
    date_role: str
    levels: Levels | None

    def __post_init__(self) -> None:
        if unknown_columns := [
            column for column in self.columns if column not in TABLE_BY_COLUMN
        ]:
            raise ValueError(f"the star has no column {', '.join(unknown_columns)}")
        if self.date_role not in DATE_ROLES:
            raise ValueError(f"the date role must be one of {', '.join(DATE_ROLES)}")
        if self.levels and not (
            self.by
            and all(set(level) <= set(self.by) for level in self.levels.values())
        ):
            raise ValueError("each level must be a subset of the grouping columns")

    @property
    def columns(self) -> list[str]:
        """The grouping and filter columns."""
        return [*self.by, *self.filters]

    @property
    def keys(self) -> list[str]:
        """The columns that uniquely identify a result row."""
        return [LEVEL_COLUMN, *self.by] if self.levels else list(self.by)

    def condition(self, column: str) -> Column:
        """Return the filter predicate for a column."""
        return _build_filter_condition(F.col(column), self.filters[column])


def _build_filter_condition(column: Column, filter_spec: object) -> Column:
    match filter_spec:
        case {"between": [low, high]}:
            return column.between(low, high)
        case {"all_but": [*excluded]}:
            return column.isNotNull() & ~_build_filter_condition(column, excluded)
        case {}:
            raise ValueError(f"cannot read the filter {filter_spec}")
        case [*selected]:
            in_list = column.isin([value for value in selected if value is not None])
            return in_list | column.isNull() if None in selected else in_list
        case _:
            return _build_filter_condition(column, [filter_spec])
