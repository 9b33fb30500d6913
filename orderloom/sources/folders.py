"""Helpers for Hadoop-compatible file systems and shared scratch space."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

BUCKET_LIMIT_CONFIG_KEYS = ("shuffle.partitions", "sources.bucketing.maxBuckets")


def _on_file_system(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so it resolves identically in every session."""
    file_system, hadoop_path = _on_file_system(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = _on_file_system(spark, path)
    return file_system.exists(hadoop_path)


def list_folder(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Return the sorted names in a folder that match a glob pattern, or an empty list if the folder is missing."""
    file_system, hadoop_path = _on_file_system(spark, f"{folder}/{pattern}")
    return sorted(
        status.getPath().getName()
        for status in file_system.globStatus(hadoop_path) or ()
    )


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, hadoop_path = _on_file_system(spark, path)
    file_system.mkdirs(hadoop_path)


def move(spark: SparkSession, path: str, unused_path: str) -> None:
    """Rename a file or folder if it exists. The destination must not exist."""
    file_system, source = _on_file_system(spark, path)
    if file_system.exists(source):
        _, destination = _on_file_system(spark, unused_path)
        file_system.mkdirs(destination.getParent())
        if file_system.exists(destination) or not file_system.rename(
            source, destination
        ):
            raise OSError(f"cannot move {path} to {unused_path}")


def get_path_fingerprint(spark: SparkSession, path: str) -> str:
    """Return a fingerprint that changes when the file or folder is replaced or files are added."""
    file_system, hadoop_path = _on_file_system(spark, path)
    summary = file_system.getContentSummary(hadoop_path)
    modified_at = file_system.getFileStatus(hadoop_path).getModificationTime()
    return f"{path}:{summary.getFileCount()}:{summary.getLength()}:{modified_at}"


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it does not exist."""
    file_system, hadoop_path = _on_file_system(spark, path)
    file_system.createNewFile(hadoop_path)


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """An unused path in the shared folder that ``spark.checkpoint.dir`` names.

    Only a local session may go without that setting, since executors on other machines could not
    see a temporary folder of this one.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="orderloom-"))
        checkpoint_dir = context.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/orderloom-{purpose}-{uuid.uuid4().hex}"


def staged(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a temporary Parquet table that is deleted when the application exits.

    Unlike cached blocks, the table survives executor loss. Downstream steps benefit from column
    pruning, and Spark knows the actual size when choosing between a broadcast and a shuffle.
    """
    spark = df.sparkSession
    folder = new_scratch_path(spark, "stage")
    df.write.parquet(folder)
    file_system, hadoop_path = _on_file_system(spark, folder)
    file_system.deleteOnExit(hadoop_path)
    return spark.read.schema(df.schema).parquet(folder)


def stage_bucketed(df: DataFrame, key: str) -> DataFrame:
    """Like ``staged``, but with one bucket per shuffle partition, so a join on the key shuffles only the other side.

    Bucketing metadata lives only in the catalog, so the table stays registered until its plan is resolved.
    """
    spark = df.sparkSession
    folder = new_scratch_path(spark, "stage")
    table_name = f"orderloom_stage_{uuid.uuid4().hex}"
    num_buckets = min(
        int(spark.conf.get(f"spark.sql.{setting}"))
        for setting in BUCKET_LIMIT_CONFIG_KEYS
    )
    df.write.bucketBy(num_buckets, key).saveAsTable(
        table_name, "parquet", path=qualify_path(spark, folder)
    )
    file_system, hadoop_path = _on_file_system(spark, folder)
    file_system.deleteOnExit(hadoop_path)
    bucketed_df = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df
