"""A folder of named tables, each at the fixed path ``<root>/<name>.parquet`` where any tool can read it.

Each write is staged in a new folder under ``_writes``. Once complete and validated, it gets a commit marker under
``_pending`` and is renamed into place, either as a whole table or partition by partition. As a result, a job that
crashes or fails validation leaves the table unchanged, a merge can read the table it overwrites, and interrupted
renames are completed by the table's next writer. Each table supports only one writer at a time.

Overwritten data is retained in the write's folder. The warehouse owner is responsible for cleaning it up.
"""

from __future__ import annotations

import copy
import hashlib
import logging
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from os import PathLike
from typing import Protocol
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderloom.concurrency import run_concurrently
from orderloom.errors import expect_equal
from orderloom.schema.export import (
    EXPORT_FILES,
    EXPORT_FILES_DDL,
    ORDER_EXPORT,
    ORDER_EXPORT_DDL,
)
from orderloom.schema.star import STAR_TABLES
from orderloom.sources.folders import (
    qualify_path,
    list_folder,
    exists,
    make_folder,
    move,
    new_scratch_path,
    touch,
)

log = logging.getLogger(__name__)

DECLARED_SCHEMAS = {
    ORDER_EXPORT: ORDER_EXPORT_DDL,
    EXPORT_FILES: EXPORT_FILES_DDL,
    **{name: table.ddl for name, table in STAR_TABLES.items()},
}

PARQUET = "parquet"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Partition column prefixes for merged and appended tables, respectively.
KEY_RANGE = "key_range_of_"
STREAM_BATCH = "stream_batch"


class TableSource(Protocol):
    """A lookup from table name to DataFrame, such as a warehouse or a plain dict."""

    def __getitem__(self, name: str, /) -> DataFrame: ...


class Warehouse:
    """A collection of tables under one root folder.

    If ``database`` is set, star schema tables and reporting views are registered in that database of
    the session catalog. Otherwise, they are published as temporary views.
    """

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = qualify_path(spark, str(root))
        self.database = database

    def __contains__(self, name: str) -> bool:
        return exists(self.spark, self.path(name))

    def __getitem__(self, name: str) -> DataFrame:
        """Read a table with its declared schema, or its stored schema if none is declared."""
        return self.read(name, DECLARED_SCHEMAS.get(name))

    def in_session(self, spark: SparkSession) -> Warehouse:
        """Return a copy of this warehouse bound to another session."""
        other = copy.copy(self)
        other.spark = spark
        return other

    def path(self, name: str, kind: str = PARQUET) -> str:
        """Return the path of a table's current data. ``kind`` is the format's extension, such as ``csv``."""
        return f"{self.root}/{name}.{kind}"

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """Read a table without its internal partition columns, using the stored schema by default."""
        df = self.read_partitions(name, schema)
        return df.drop(
            *(
                column
                for column in df.columns
                if column.startswith((KEY_RANGE, STREAM_BATCH))
            )
        )

    def read_partitions(self, name: str, schema: StructType | str | None) -> DataFrame:
        """Read a table including any partition column, so filters on it can prune partitions."""
        return self.spark.read.load(self.path(name), PARQUET, schema)

    def tag(self, name: str, kind: str = PARQUET) -> str | None:
        """Return the table's commit tag, if any. Writers use it to recognize their own commits after a restart."""
        return next(
            map(unquote, list_folder(self.spark, f"{self.path(name, kind)}/_tag")), None
        )

    def superseded_folders(self, name: str, kind: str = PARQUET) -> list[str]:
        """List the folders of a table's committed writes. They hold only overwritten data that no view or job reads."""
        writes_path = f"{self.root}/_writes/{name}.{kind}"
        folders = (
            f"{writes_path}/{write_id}"
            for write_id in list_folder(self.spark, writes_path)
        )
        return [
            folder for folder in folders if exists(self.spark, f"{folder}/finished")
        ]

    @contextmanager
    def replacing(
        self, name: str, kind: str = PARQUET, tag: str = "", whole: bool = True
    ) -> Iterator[str]:
        """Yield a new staging path, and commit it if the block exits without an error.

        Overwrites the entire table if ``whole`` is true, otherwise only the staged partitions.
        """
        self.recover(name, kind)
        write_subpath = f"{name}.{kind}/{uuid.uuid4().hex}"
        staging_path = (
            f"{self.root}/_writes/{write_subpath}/{'table' if whole else 'partitions'}"
        )
        yield staging_path
        if tag:
            make_folder(self.spark, f"{staging_path}/_tag/{quote(tag, safe='')}")
        touch(self.spark, f"{self.root}/_pending/{write_subpath}")
        self.recover(name, kind)
        if self.database and name in STAR_TABLES and kind == PARQUET:
            self.expose(name)

    def recover(self, name: str, kind: str = PARQUET) -> None:
        """Complete a table's pending commit. Writers that depend on the stored rows or tag must call this first."""
        table_path = self.path(name, kind)
        pending_path = f"{self.root}/_pending/{name}.{kind}"
        for write_id in list_folder(self.spark, pending_path):
            write_path = f"{self.root}/_writes/{name}.{kind}/{write_id}"
            destinations = {
                f"partitions/{part}": f"{table_path}/{part}"
                for part in list_folder(self.spark, f"{write_path}/partitions")
            }
            if exists(self.spark, f"{write_path}/table"):
                destinations["table"] = table_path
            for subpath, destination in destinations.items():
                move(self.spark, destination, f"{write_path}/replaced/{subpath}")
                move(self.spark, f"{write_path}/{subpath}", destination)
            move(self.spark, f"{pending_path}/{write_id}", f"{write_path}/finished")

    def write(
        self, name: str, df: DataFrame, expected_rows: int | None = None, tag: str = ""
    ) -> DataFrame:
        """Overwrite a table and read it back. If ``expected_rows`` is set, validate the row count before committing."""
        with self.replacing(name, tag=tag) as staging_path:
            df.write.parquet(staging_path)
            if expected_rows is not None:
                written_df = self.spark.read.schema(df.schema).parquet(staging_path)
                expect_equal(f"rows of {name}", written_df.count(), expected_rows)
        return self.read(name, df.schema)

    def write_all(
        self, tables: Mapping[str, DataFrame], tag: str = ""
    ) -> dict[str, DataFrame]:
        """Overwrite several independent tables concurrently and read them back."""
        written_dfs = run_concurrently(
            self.spark, lambda name: self.write(name, tables[name], tag=tag), tables
        )
        return dict(zip(tables, written_dfs))

    def write_partitions(
        self,
        name: str,
        df: DataFrame,
        column: str,
        keep_others: bool = False,
        tag: str = "",
        cleared: Iterable = (),
    ) -> None:
        """Overwrite a table partitioned by an integer column, or only the written partitions if ``keep_others`` is set.

        Partitions for the ``cleared`` values are overwritten even if the DataFrame has no rows for them.
        """
        with self.replacing(name, tag=tag, whole=not keep_others) as staging_path:
            df.write.partitionBy(column).parquet(staging_path)
            for value in cleared:
                make_folder(
                    self.spark,
                    f"{staging_path}/{column}={NULL_PARTITION if value is None else value}",
                )
            if not keep_others and not list_folder(
                self.spark, staging_path, f"{column}=*"
            ):
                # Write an empty Parquet file so that other readers can still infer the schema.
                df.drop(column).filter("false").write.parquet(
                    f"{staging_path}/{column}={NULL_PARTITION}"
                )

    def create_view(self, name: str, query: str) -> str:
        """Create or replace a SQL view and return its SQL identifier."""
        if not self.database:
            self.spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {query}")
            return name
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(self.database)}"
        )
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {_quote_identifier(self.database)}.{name} AS {query}"
        )
        return f"{_quote_identifier(self.database)}.{name}"

    def relation(self, name: str) -> str:
        """Return a path-based SQL table reference. Spark re-lists it on each use, so it sees any session's writes."""
        return f"{PARQUET}.{_quote_identifier(self.path(name))}"

    def select(self, name: str) -> str:
        """Return the SELECT statement for a star schema table."""
        return (
            f"SELECT {', '.join(STAR_TABLES[name].columns)} FROM {self.relation(name)}"
        )

    def expose(self, name: str) -> str:
        """Register a star table as a view and return its name. Temporary views get a hash suffix to avoid collisions."""
        query = self.select(name)
        digest = hashlib.sha256(query.encode()).hexdigest()[:12]
        return self.create_view(name if self.database else f"{name}_{digest}", query)


Input = TableSource | str
Output = Warehouse | str | None


def resolve_input_tables(spark: SparkSession, data: Input) -> TableSource:
    """Resolve a job's input, either a folder path or DataFrames keyed by table name, to a table source."""
    return Warehouse(spark, data) if isinstance(data, str | PathLike) else data


def resolve_output_warehouse(spark: SparkSession, output: Output) -> Warehouse:
    """Resolve a job's output to a warehouse, defaulting to a new folder in scratch space."""
    if output is None:
        output = new_scratch_path(spark, "output")
        log.info("no output is named, so tables go to %s", output)
    return output if isinstance(output, Warehouse) else Warehouse(spark, output)


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"
