"""Run vectorized text processing inside Spark tasks, in chunks of bounded size."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Texts are processed in chunks of about this size, so that intermediate arrays fit in the CPU cache.
TEXT_CHUNK_BYTES = 2**18
# Larger chunks pre-aggregate more occurrences of each n-gram, so fewer partial counts are returned to Spark.
COUNTING_CHUNK_BYTES = 2**21

MAX_BROADCAST_BYTES = 2**28

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "4m"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to a few megabytes, unless the session already sets a limit.

    The JVM and the Python worker each hold several copies of a batch, and retain that memory after the task ends.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string, and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def chunk_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of consecutive items whose sizes sum to at most ``max_size``. A larger item gets its own slice."""
    offsets, start = np.r_[0, np.cumsum(sizes)], 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def chunk_texts(texts: pa.Array, max_bytes: int = TEXT_CHUNK_BYTES) -> Iterator[slice]:
    """Group non-null texts into slices of at most ``max_bytes`` bytes. Individual texts are never split."""
    return chunk_by_size(pc.binary_length(texts).to_numpy(), max_bytes)


def expand_ranges(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ranges into two parallel arrays: each element's range index and its value."""
    range_ids = np.repeat(np.arange(len(counts)), counts)
    return (
        range_ids,
        np.arange(len(range_ids)) + (starts - np.cumsum(counts) + counts)[range_ids],
    )


def apply_text_udf(
    func: Callable[..., Iterable],
    return_type: str,
    text: Column | str,
    *extra_cols: Column | str,
) -> Column:
    """Apply ``func`` to chunks of ``text`` and ``extra_cols`` in an Arrow UDF, returning a ``return_type`` column."""
    configure_arrow_batch_size(SparkSession.active())
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        results = (
            func(*(column[chunk] for column in columns))
            for chunk in chunk_texts(columns[0])
        )
        return pa.chunked_array(
            [pa.array(values, arrow_type) for values in results], arrow_type
        ).combine_chunks()

    # Mark the UDF as nondeterministic so the optimizer does not duplicate the call in every filter on its result.
    return F.arrow_udf(apply_in_chunks, return_type).asNondeterministic()(
        sanitize_text(text), *extra_cols
    )


def count_ngrams(
    docs: DataFrame, extract_ngrams: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Count the ``occurrences`` of each ``gram`` extracted from ``text`` per ``lang``, which must not be null.

    Counts are pre-aggregated within each task, so a frequent n-gram shuffles no more rows than a rare one.
    """

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                for chunk in chunk_texts(texts, COUNTING_CHUNK_BYTES):
                    ngrams, counts = np.unique(
                        extract_ngrams(texts[chunk]), return_counts=True
                    )
                    languages = pa.repeat(language, len(ngrams))
                    yield pa.record_batch(
                        {
                            "lang": languages,
                            "gram": ngrams.astype(np.int64),
                            "occurrences": counts,
                        }
                    )

    configure_arrow_batch_size(docs.sparkSession)
    texts_by_language = docs.select("lang", sanitize_text("text").alias("text"))
    partial_counts = texts_by_language.mapInArrow(
        count_partition, "lang string, gram bigint, occurrences bigint"
    )
    return partial_counts.groupBy("lang", "gram").agg(
        F.sum("occurrences").alias("occurrences")
    )


@dataclass
class _PickledByValue:
    """Wrapper that unpickles to the object in its payload. A plain broadcast would pickle classes by reference."""

    payload: bytes

    def __reduce__(self) -> tuple:
        return pickle.loads, (self.payload,)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model to the executors. Raises ``ValueError`` if the serialized model is too large."""
    payload = cloudpickle.dumps(model)
    if len(payload) > MAX_BROADCAST_BYTES:
        raise ValueError(
            f"a {type(model).__name__} of {len(payload):,} bytes is too large to broadcast"
        )
    return spark.sparkContext.broadcast(_PickledByValue(payload))
