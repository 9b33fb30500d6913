"""Restartable pipeline from the flat export to a validated warehouse with published views.

The stages are clean, model, check, load and publish. Intermediate results are checkpointed in a
per-run directory inside the warehouse, so a restarted run skips completed work. Warehouse tables
are not modified until the quality gate has passed.
"""

import hashlib
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.concurrency import run_concurrently
from orderloom.errors import expect_equal
from orderloom.functions.dates import EXPORT_DATE_FORMAT, DateFormats
from orderloom.functions.labels import concat_matching_names
from orderloom.functions.numbers import zero_if_null
from orderloom.functions.rules import VALUE_BOUNDS
from orderloom.jobs import job
from orderloom.operators.frames import union_all
from orderloom.operators.keys import latest_per_key
from orderloom.plans.etl.cleaning import to_typed_lines
from orderloom.plans.etl.star_tables import first_members
from orderloom.plans.quality.gate import gate_report, assert_checks_passed
from orderloom.plans.reports.views import publish_views
from orderloom.schema.export import DATE_COLUMNS, ID_COLUMNS, ORDER_EXPORT
from orderloom.schema.star import DIMENSIONS, FACT, Table
from orderloom.sources.folders import get_path_fingerprint
from orderloom.sources.warehouse import Output, Warehouse, resolve_output_warehouse

log = logging.getLogger(__name__)


def screened_lines(
    export: DataFrame, date_formats: DateFormats = EXPORT_DATE_FORMAT
) -> DataFrame:
    """Return the latest row per line ID and all rows with a null line ID, each with its rejection ``reason``, if any."""
    lines = to_typed_lines(export, date_formats)
    latest = latest_per_key(
        lines.dropna(subset=FACT.key),
        [FACT.key],
        "export_row",
        superseded_rows=F.count("*") - 1,
    )
    checks = {f"missing_{column}": F.isnull(column) for column in ID_COLUMNS}
    checks |= {f"bad_{column}": F.isnull(column) for column in DATE_COLUMNS}
    checks |= {bound.fault: bound.is_broken() for bound in VALUE_BOUNDS}
    return union_all([latest, lines.filter(F.isnull(FACT.key))]).withColumn(
        "reason", concat_matching_names(checks)
    )


class RefreshPipeline:
    """The stages of a warehouse refresh. Reusing a ``run_id`` resumes that run."""

    def __init__(
        self,
        export: DataFrame,
        target: Warehouse,
        run_id: str,
        date_formats: DateFormats,
    ):
        self.export = export
        self.date_formats = date_formats
        self.target = target
        self.run_id = run_id
        self.work = Warehouse(target.spark, f"{target.root}/refresh_runs/{run_id}")

    def run(self) -> dict[str, str]:
        """Run the remaining stages and return the SQL names of the published views."""
        checked_lines = self.clean()
        star = self.model(checked_lines.filter("reason = ''"))
        reconciliation = self.check(checked_lines, star)
        self.load(
            star
            | {
                "quarantined_lines": checked_lines.filter("reason != ''"),
                "export_accounting": reconciliation,
            }
        )
        return self.publish()

    def clean(self) -> DataFrame:
        """Cast, deduplicate and validate the export."""
        return self._once(
            "screened_lines", lambda: screened_lines(self.export, self.date_formats)
        )

    def model(self, lines: DataFrame) -> dict[str, DataFrame]:
        """Build the dimensions. The fact table is a simple projection, so it is not materialized yet."""

        def build_dimension(table: Table) -> tuple[str, DataFrame]:
            return table.name, self._once(
                table.name, lambda: first_members(lines, table)
            )

        return dict(run_concurrently(self.work.spark, build_dimension, DIMENSIONS)) | {
            FACT.name: lines.select(*FACT.columns)
        }

    def check(self, checked_lines: DataFrame, star: dict[str, DataFrame]) -> DataFrame:
        """Fail unless the quality gate passes and the row counts reconcile with the export."""
        assert_checks_passed(self._once("gate_report", lambda: gate_report(star)))
        row_counts = checked_lines.agg(
            F.count_if(F.col("reason") == "").alias("loaded_rows"),
            zero_if_null(F.sum("superseded_rows")).alias("superseded_rows"),
            F.count_if(F.col("reason") != "").alias("quarantined_rows"),
        )
        reconciliation = self._once("export_accounting", lambda: row_counts)
        expect_equal(
            "export rows accounted for",
            sum(reconciliation.first()),
            self.export.count(),
        )
        return reconciliation

    def load(self, tables: dict[str, DataFrame]) -> None:
        """Overwrite the warehouse tables whose current version was not written by this run."""
        outdated = {
            name: df
            for name, df in tables.items()
            if self.target.tag(name) != self.run_id
        }
        self.target.write_all(outdated, tag=self.run_id)

    def publish(self) -> dict[str, str]:
        """Create or replace the reporting views."""
        return publish_views(self.target)

    def _once(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        if name in self.work:
            log.info("%s is finished already", name)
            return self.work[name]
        return self.work.write(name, compute())


@job
def refresh_end_to_end(
    spark: SparkSession,
    data_dir: str,
    output: Output = None,
    run_id: str | None = None,
    date_formats: DateFormats = EXPORT_DATE_FORMAT,
) -> DataFrame:
    """Clean, model, check, load and publish the export in one restartable run; return the monthly view.

    The default ``run_id`` is a hash of the export's file fingerprint and the date formats. Rerunning
    against the same output resumes the run, and a changed export starts a new one.
    """
    source = Warehouse(spark, data_dir)
    if run_id is None:
        fingerprint = (
            f"{get_path_fingerprint(spark, source.path(ORDER_EXPORT))} {date_formats}"
        )
        run_id = hashlib.sha256(fingerprint.encode()).hexdigest()[:16]
    views = RefreshPipeline(
        source[ORDER_EXPORT],
        resolve_output_warehouse(spark, output),
        str(run_id),
        date_formats,
    ).run()
    return spark.table(views["v_monthly_delivery_trend"])
