"""Column expressions for membership tests, value mappings and labels."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def isin_strings(column: str, values: Iterable[str]) -> Column:
    """Return whether a string column's value is in ``values``; false for null."""
    return F.coalesce(F.col(column).isin(*values), F.lit(False))


def isin_integers(column: str, values: Sequence[int]) -> Column:
    """Build an ``IN`` predicate for a long list of integers. ``isin`` would send them to the JVM one by one."""
    return (
        F.expr(f"{column} IN ({', '.join(f'{value:d}' for value in values)})")
        if values
        else F.lit(False)
    )


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the conditions that are true, or an empty string if none are."""
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )


def map_column_values(column: str, mapping: Mapping) -> Column:
    """Look up a column's value in a small mapping; null if the key is missing."""
    if not mapping:
        return F.lit(None)
    return F.try_element_at(
        F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values()))), column
    )


def row_label(keys: Sequence[str]) -> Column:
    """Label a report row by its grouping keys: "all" for none, yyyy-MM for year and month, or a single key's value."""
    match keys:
        case []:
            return F.lit("all")
        case ["year", "month"]:
            return F.when(
                F.isnotnull("year"), F.format_string("%04d-%02d", "year", "month")
            )
        case [key]:
            return F.col(key)
    raise ValueError(f"there is no label for rows by {', '.join(keys)}")
