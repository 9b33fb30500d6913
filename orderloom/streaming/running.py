"""Run streaming queries until all available input is processed.

A job's checkpoint is stored in its output directory. Rerunning with the same output reads only new
files and completes any interrupted batch.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.sources.folders import make_folder
from orderloom.sources.warehouse import DECLARED_SCHEMAS, Warehouse

FILES_PER_BATCH = 1000

# By default, Spark skips new files whose timestamp is more than a week older than the newest file's.
MAX_FILE_AGE = "36500d"

SOURCE_MARKER = "source"


@dataclass(frozen=True)
class ParquetStreamSource:
    """Streaming source over a table's existing and newly added Parquet files."""

    source: Warehouse
    name: str
    files_per_batch: int

    def rows(self) -> DataFrame:
        """Read the table as a streaming DataFrame."""
        reader = self.source.spark.readStream.schema(DECLARED_SCHEMAS[self.name])
        # A streaming source path can refer to a single file only if it is a glob.
        pattern = f"{self.source.root}/{{{self.name}.parquet}}"
        return reader.options(
            maxFilesPerTrigger=self.files_per_batch, maxFileAge=MAX_FILE_AGE
        ).parquet(pattern)

    def run(
        self,
        stream: DataFrame,
        target: Warehouse,
        name: str,
        on_batch: Callable[[DataFrame, int], None],
    ) -> None:
        """Call ``on_batch`` for each micro-batch of a stream derived from this source.

        ``on_batch`` must be idempotent, since the last batch may be replayed.
        """
        checkpoints = Warehouse(target.spark, f"{target.root}/checkpoints")
        self._refuse_if_replaced(checkpoints, name)
        writer = stream.writeStream.foreachBatch(on_batch).trigger(availableNow=True)
        writer.start(checkpointLocation=f"{checkpoints.root}/{name}").awaitTermination()

    def _refuse_if_replaced(self, checkpoints: Warehouse, name: str) -> None:
        """Raise if the source table was overwritten, since its old rows would be reprocessed from new files.

        An overwrite is detected when the newest file from the previous run is missing.
        """
        files = self.source.spark.read.format("binaryFile").load(
            self.source.path(self.name)
        )
        fingerprint = F.md5(
            F.concat_ws(
                " ", "_metadata.file_name", "length", F.unix_micros("modificationTime")
            )
        )
        checkpoints.recover(name, SOURCE_MARKER)
        last_seen = checkpoints.tag(name, SOURCE_MARKER)
        latest, is_overwritten = files.agg(
            F.max_by(fingerprint, "modificationTime"), F.every(fingerprint != last_seen)
        ).first()
        if is_overwritten:
            raise ValueError(
                f"{self.name} was replaced, so its rows would count twice; give the stream a new output"
            )
        if latest != last_seen:
            with checkpoints.replacing(name, SOURCE_MARKER, tag=latest) as folder:
                make_folder(checkpoints.spark, folder)


@contextmanager
def persisted(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse and unpersist it on exit. Lost blocks are recomputed."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()
