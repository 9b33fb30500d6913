"""Filter a warehouse to the order lines placed within a date window."""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.plans.etl.yearly import FACT_BY_YEAR
from orderloom.schema.star import DIM_DATE, FACT
from orderloom.sources.warehouse import Warehouse

# First and last order dates of the period with reliable data capture.
CLEAN_FROM = date(2015, 1, 1)
CLEAN_TO = date(2017, 9, 30)


class DateWindow(NamedTuple):
    """An inclusive date range. If ``years_folder`` is set, the year-partitioned fact table is read from there."""

    first_day: date | str
    last_day: date | str
    years_folder: str | None = None


# The window argument of a job: a ``DateWindow``, a list of its fields, or None for no date filter.
OptionalWindow = Sequence | None


class WindowedWarehouse(Warehouse):
    """A warehouse that keeps only the fact rows whose own ``order_date_key`` matches a calendar date in the window.

    Dimensions are not filtered. View names get the suffix ``_in_window`` to avoid replacing the unfiltered views.
    """

    def __init__(self, whole: Warehouse, window: DateWindow):
        super().__init__(whole.spark, whole.root, whole.database)
        start_date, end_date = (
            date.fromisoformat(str(day)) for day in (window.first_day, window.last_day)
        )
        date_filter = f"full_date BETWEEN DATE '{start_date}' AND DATE '{end_date}'"

        # Literal bounds enable partition pruning and row group skipping. They also cover dates added later.
        bounds = {
            "date_key": [int(f"{day:%Y%m%d}") for day in (start_date, end_date)],
            "year": [start_date.year, end_date.year],
        }
        lower_bounds = [
            F.least(F.min(column), F.lit(low)) for column, (low, _) in bounds.items()
        ]
        upper_bounds = [
            F.greatest(F.max(column), F.lit(high))
            for column, (_, high) in bounds.items()
        ]
        min_key, min_year, max_key, max_year = (
            whole[DIM_DATE.name]
            .filter(date_filter)
            .agg(*lower_bounds, *upper_bounds)
            .first()
        )

        conditions = [
            f"order_date_key BETWEEN {min_key} AND {max_key}",
            f"order_date_key IN (SELECT date_key FROM {whole.relation(DIM_DATE.name)} WHERE {date_filter})",
        ]
        fact_relation = whole.relation(FACT.name)
        if window.years_folder:
            fact_relation = Warehouse(whole.spark, window.years_folder).relation(
                FACT_BY_YEAR
            )
            conditions.append(f"order_year BETWEEN {min_year} AND {max_year}")
        self._fact_select = f"SELECT {', '.join(FACT.columns)} FROM {fact_relation} WHERE {' AND '.join(conditions)}"

    def __getitem__(self, name: str) -> DataFrame:
        return (
            self.spark.sql(self._fact_select)
            if name == FACT.name
            else super().__getitem__(name)
        )

    def select(self, name: str) -> str:
        return self._fact_select if name == FACT.name else super().select(name)

    def create_view(self, name: str, query: str) -> str:
        return super().create_view(f"{name}_in_window", query)


def apply_date_window(star: Warehouse, window: OptionalWindow) -> Warehouse:
    """Return the warehouse filtered to the date window, or unchanged if no window is given."""
    return WindowedWarehouse(star, DateWindow(*window)) if window else star
