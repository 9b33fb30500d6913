"""Read and write star schema tables as UTF-8 CSV files with a header, for exchange with external systems."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.schema.star import Table
from orderloom.sources.warehouse import Warehouse

CSV = "csv"
MULTILINE_MARKER = "may-break-lines"

# Escape quotes by doubling them, preserve whitespace, and keep microsecond precision in timestamps.
CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Values may contain line breaks, so files are not splittable on read. This limit keeps each file small.
RECORDS_PER_FILE = 500_000


def write_csv(target: Warehouse, table: Table, df: DataFrame) -> None:
    """Write a table to the folder ``<name>.csv``, overwriting it. Nulls and empty strings become empty fields."""
    writer = df.select(*table.columns).write.options(
        **CSV_DIALECT, maxRecordsPerFile=RECORDS_PER_FILE
    )
    with target.replacing(table.name, CSV, tag=MULTILINE_MARKER) as staging_path:
        writer.csv(staging_path, lineSep="\n", emptyValue="")


def read_csv(source: Warehouse, table: Table, line_breaks: bool = False) -> DataFrame:
    """Read a table from the file or folder ``<name>.csv``, written by ``write_csv`` or an external system.

    Columns may be in any order, and empty fields are null. A missing column or invalid value fails the read.
    External files are split across tasks, unless ``line_breaks`` is set to allow multiline values.
    """
    has_multiline_tag = source.tag(table.name, CSV) == MULTILINE_MARKER
    reader = source.spark.read.options(
        **CSV_DIALECT, multiLine=has_multiline_tag or line_breaks, mode="FAILFAST"
    )
    raw_df = reader.csv(
        source.path(table.name, CSV),
        enforceSchema=False,
        lineSep="\n" if has_multiline_tag else None,
    )
    return raw_df.select(
        *(F.col(field.name).cast(field.sql_type) for field in table.fields)
    )
