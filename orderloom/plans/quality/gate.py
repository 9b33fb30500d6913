"""Quality gate: eighteen checks that the star schema must pass before it is used for reporting."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.concurrency import run_concurrently
from orderloom.errors import ConsistencyError
from orderloom.functions.rules import VALUE_BOUNDS
from orderloom.jobs import job
from orderloom.operators.frames import (
    alias_columns,
    create_constant_rows,
    stack_rows,
    sums,
    union_all,
)
from orderloom.plans.quality.integrity import (
    count_duplicate_keys,
    find_missing_references,
)
from orderloom.schema.export import PII_COLUMNS
from orderloom.schema.star import FACT, STAR_TABLES
from orderloom.sources.warehouse import TableSource, Warehouse


def _build_check_result(
    check_name: str, subject: Column | str, violations: Column | int
) -> dict[str, object]:
    return {"check_name": check_name, "subject": subject, "violations": violations}


def _check_duplicate_keys(star: TableSource) -> DataFrame:
    result = _build_check_result(
        "primary_key", F.col("table_name"), F.col("duplicate_keys")
    )
    return count_duplicate_keys(star, STAR_TABLES.values()).select(
        *alias_columns(result)
    )


def _check_foreign_keys(star: TableSource) -> DataFrame:
    fact = star[FACT.name]
    result = _build_check_result(
        "foreign_key", F.col("source_column"), F.col("row_count")
    )
    placeholder_rows = create_constant_rows(
        fact.sparkSession,
        [_build_check_result("foreign_key", key, 0) for key in FACT.foreign_keys],
    )
    return (
        find_missing_references(fact, FACT, star)
        .select(*alias_columns(result))
        .unionByName(placeholder_rows)
    )


def _check_pii_columns(star: TableSource) -> DataFrame:
    pii_column_count = sum(
        column in PII_COLUMNS for name in STAR_TABLES for column in star[name].columns
    )
    return create_constant_rows(
        star[FACT.name].sparkSession,
        [_build_check_result("personal_data", "all_tables", pii_column_count)],
    )


def _check_value_ranges(star: TableSource) -> DataFrame:
    results = [
        _build_check_result(
            "rate_bounds" if bound.ceiling else "negative_value",
            bound.column,
            F.count_if(bound.is_broken()),
        )
        for bound in VALUE_BOUNDS
    ]
    return star[FACT.name].select(stack_rows(results))


def gate_report(star: TableSource) -> DataFrame:
    """Return one row per check and subject, with its ``violations`` count and ``passed`` flag.

    Pass the tables with all their stored columns; otherwise PII columns may go undetected.
    """
    results = union_all(
        check(star)
        for check in (
            _check_duplicate_keys,
            _check_foreign_keys,
            _check_pii_columns,
            _check_value_ranges,
        )
    )
    report = results.groupBy("check_name", "subject").agg(*sums(["violations"]))
    return report.withColumn("passed", F.col("violations") == 0)


def assert_checks_passed(report: DataFrame) -> None:
    """Raise ``ConsistencyError`` listing the report's failed checks, if there are any."""
    failed = [
        row.asDict() for row in report.filter("NOT passed").drop("passed").collect()
    ]
    if failed:
        lines = sorted(
            "  " + ", ".join(f"{name} {value}" for name, value in row.items())
            for row in failed
        )
        raise ConsistencyError("\n".join([f"Failed checks: {len(failed)}", *lines]))


@job
def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the primary key, foreign key, PII and value range checks, and return all results."""
    tables = run_concurrently(spark, Warehouse(spark, data_dir).read, STAR_TABLES)
    return gate_report(dict(zip(STAR_TABLES, tables)))
