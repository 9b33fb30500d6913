"""Byte-level BPE that encodes each distinct word in the corpus once.

1. Texts are exploded into pre-tokens, here called words, with their positions.
2. The words are hash-partitioned into buckets, and each distinct word in a bucket is encoded.
3. The token ids are joined back to the positions and concatenated in position order.

One row per occurrence would be ten times the size of the text, and frequent words like "the" would skew the
shuffle. Occurrences are therefore pre-aggregated per block of documents. Each block shuffles only its distinct
words, while its positions are staged in a bucketed table that the token ids are joined back to.
"""

from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache, partial
from itertools import chain, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderloom.llm.tasks import (
    broadcast_model,
    chunk_by_size,
    chunk_texts,
    sanitize_text,
    configure_arrow_batch_size,
)
from orderloom.llm.vocabulary import Vocabulary
from orderloom.sources.folders import stage_bucketed

# Flush a block when total words reach BLOCK_WORDS, or distinct words plus documents reach BLOCK_ENTRIES.
BLOCK_WORDS = 2**21
BLOCK_ENTRIES = 2**18
# LRU cache size per bucket. Evicted words are re-encoded if they occur again.
BUCKET_DISTINCT_WORDS = 2**20
ITEMS_PER_BATCH = 2**18

# This byte never occurs in valid UTF-8.
WORD_SEPARATOR = b"\xff"

OUTPUT_TYPES = {"ids": "array<int>", "packed_ids": "binary", "decoded": "binary"}
WORD_BUCKET_TYPE = "struct<bucket: int, words: binary>"
BLOCK_SCHEMA = f"doc_words binary, occurrences binary, positions binary, parcels array<{WORD_BUCKET_TYPE}>"
ENCODED_SCHEMA = "block bigint, bucket int, sizes binary, ids binary"


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    output_cols: Sequence[str] = ("ids",),
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Tokenize each row's full ``text`` without special tokens, and return ``doc_id`` plus ``output_cols``.

    The available columns are ``ids``, ``packed_ids`` (little-endian uint32) and ``decoded`` (the ids decoded to
    bytes). Requesting ``decoded`` here avoids the second Python worker per task that ``decode`` would need.

    Null or empty text produces no ids. Rows with a null or duplicate ``doc_id`` are encoded normally, and other
    columns are ignored. There is one word bucket per shuffle partition.
    """
    spark = docs.sparkSession
    configure_arrow_batch_size(spark)
    vocab_bc = broadcast_model(spark, vocabulary)
    num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select("doc_id", sanitize_text("text").alias("text"))
    id_type = texts.schema[0].dataType.simpleString()
    block_type = StructType.fromDDL(f"doc_ids array<{id_type}>, {BLOCK_SCHEMA}")
    block_schema = to_arrow_schema(block_type)

    def build_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _iter_block_rows(batches, vocab_bc.value, block_words, num_buckets):
            yield pa.RecordBatch.from_pylist([row], block_schema)

    blocks_with_id = texts.mapInArrow(build_blocks, block_type).withColumn(
        "block", F.monotonically_increasing_id()
    )
    blocks = stage_bucketed(blocks_with_id, "block")
    encoded = (
        blocks.select("block", F.inline("parcels"))
        .repartitionById(num_buckets, "bucket")
        .mapInArrow(
            lambda batches: _encode_word_buckets(batches, vocab_bc.value),
            ENCODED_SCHEMA,
        )
        .groupBy("block")
        .agg(
            F.sort_array(F.collect_list(F.struct("bucket", "sizes", "ids"))).alias(
                "encoded"
            )
        )
    )
    joined = blocks.drop("parcels").join(encoded.hint("merge"), "block", "left")

    def build_output(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        builders = {
            "ids": lambda x: x,
            "packed_ids": _ids_to_bytes,
            "decoded": partial(_decode_ids, vocab_bc.value),
        }
        for doc_ids, ids in _reassemble_documents(batches):
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    **{name: builders[name](ids) for name in output_cols},
                }
            )

    output_ddl = ", ".join(f"{name} {OUTPUT_TYPES[name]}" for name in output_cols)
    return joined.mapInArrow(build_output, f"doc_id {id_type}, {output_ddl}")


def decode(spark: SparkSession, ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to bytes; null if the array is null or contains a null or unknown id.

    The token-byte table is broadcast and joined within each task, which keeps the ids in order without a shuffle.
    """
    vocab_bc = broadcast_model(spark, vocabulary)

    @F.arrow_udf("binary")
    def decoded(id_lists: pa.Array) -> pa.Array:
        chunks = [
            _decode_ids(vocab_bc.value, id_lists[rows])
            for rows in chunk_by_size(_list_lengths(id_lists), ITEMS_PER_BATCH)
        ]
        return pa.chunked_array(chunks, pa.binary()).combine_chunks()

    return decoded(ids)


class _WordBlock:
    """Dictionary-encoded words of consecutive documents: each position stores the index of a distinct word."""

    def __init__(self) -> None:
        self.doc_ids, self.doc_words = [], []
        self.numbers = defaultdict(count().__next__)
        self.positions = array("I")

    def add(self, doc_id: object, words: list[str]) -> None:
        self.doc_ids.append(doc_id)
        self.doc_words.append(len(words))
        self.positions.extend(map(self.numbers.__getitem__, words))

    def as_row(self, num_buckets: int) -> dict:
        """Serialize the block with words grouped by bucket. Positions store frequency ranks, which compress best."""
        by_bucket = defaultdict(list)
        for word in sorted(self.numbers):
            by_bucket[xxhash.xxh32_intdigest(word.encode()) % num_buckets].append(word)
        buckets = sorted(by_bucket.items())
        word_indices = np.fromiter(
            (self.numbers[word] for _, words in buckets for word in words), np.intp
        )

        positions = np.frombuffer(self.positions, np.uint32)
        occurrences = np.bincount(positions, minlength=len(word_indices))[word_indices]
        ranks = np.empty(len(word_indices), np.uint32)
        ranks[word_indices[_argsort_by_frequency(occurrences)]] = np.arange(
            len(word_indices)
        )
        return {
            "doc_ids": self.doc_ids,
            "doc_words": _compress_ints(self.doc_words),
            "occurrences": _compress_ints(occurrences),
            "positions": _compress_ints(ranks[positions]),
            "parcels": [
                (i, zstandard.compress(WORD_SEPARATOR.join(map(str.encode, words))))
                for i, words in buckets
            ],
        }


def _iter_block_rows(
    batches: Iterable[pa.RecordBatch],
    vocabulary: Vocabulary,
    block_words: int,
    num_buckets: int,
) -> Iterator[dict]:
    block = _WordBlock()
    for batch in batches:
        for rows in chunk_texts(batch["text"]):
            for doc_id, text in zip(
                batch["doc_id"][rows].to_pylist(), batch["text"][rows].to_pylist()
            ):
                block.add(doc_id, vocabulary.split(text))
                if (
                    len(block.positions) >= block_words
                    or len(block.numbers) + len(block.doc_ids) >= BLOCK_ENTRIES
                ):
                    yield block.as_row(num_buckets)
                    block = _WordBlock()
    if block.doc_ids:
        yield block.as_row(num_buckets)


def _encode_word_buckets(
    batches: Iterable[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[pa.RecordBatch]:
    """Encode the words in each (block, bucket) row to token ids, preserving their order."""
    encode_cached = lru_cache(BUCKET_DISTINCT_WORDS)(vocabulary.encode_word)
    for batch in batches:
        sizes, ids = [], []
        for payload in batch["words"]:
            encoded = list(
                map(
                    encode_cached,
                    zstandard.decompress(payload.as_py()).split(WORD_SEPARATOR),
                )
            )
            sizes.append(_compress_ints(list(map(len, encoded))))
            ids.append(
                _compress_ints(np.fromiter(chain.from_iterable(encoded), np.uint32))
            )
        encoded_cols = {
            "sizes": pa.array(sizes, pa.binary()),
            "ids": pa.array(ids, pa.binary()),
        }
        yield pa.record_batch(
            {"block": batch["block"], "bucket": batch["bucket"], **encoded_cols}
        )


def _reassemble_documents(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, pa.ListArray]]:
    """Replace the word at each position with its token ids, and yield chunks of (document ids, token id lists)."""
    for block in chain.from_iterable(batch.to_struct_array() for batch in batches):
        buckets = block["encoded"].as_py() or []
        sizes, flat_ids = (
            _decompress_ints(*(bucket[field] for bucket in buckets))
            for field in ("sizes", "ids")
        )
        ids_by_word = pa.ListArray.from_arrays(np.r_[0, np.cumsum(sizes)], flat_ids)
        ids_by_rank = ids_by_word.take(
            _argsort_by_frequency(_decompress_ints(block["occurrences"].as_py()))
        )

        positions = _decompress_ints(block["positions"].as_py())
        doc_lengths = _decompress_ints(block["doc_words"].as_py())
        doc_offsets = np.r_[0, np.cumsum(doc_lengths)]
        for doc_slice in chunk_by_size(doc_lengths, ITEMS_PER_BATCH):
            offsets = doc_offsets[doc_slice.start : doc_slice.stop + 1]
            ids_by_position = ids_by_rank.take(positions[offsets[0] : offsets[-1]])
            ids = pa.ListArray.from_arrays(
                ids_by_position.offsets.take(offsets - offsets[0]),
                ids_by_position.values,
            )
            yield block["doc_ids"].values[doc_slice], ids


def _decode_ids(vocabulary: Vocabulary, id_lists: pa.ListArray) -> pa.Array:
    """Look up each id in the token-byte table and concatenate the bytes for each list."""
    token_bytes = vocabulary.token_bytes
    flat_ids = id_lists.flatten()
    in_vocab = pc.and_(
        pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(token_bytes))
    )
    offsets = np.r_[0, np.cumsum(_list_lengths(id_lists))]
    tokens = token_bytes.take(pc.if_else(in_vocab, flat_ids, None))
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets, tokens, mask=id_lists.is_null()), b""
    )


def _ids_to_bytes(id_lists: pa.ListArray) -> pa.Array:
    return pa.array(
        [ids.values.to_numpy().astype("<u4").tobytes() for ids in id_lists], pa.binary()
    )


def _argsort_by_frequency(occurrences: np.ndarray) -> np.ndarray:
    return np.argsort(-occurrences, kind="stable")


def _list_lengths(lists: pa.Array) -> np.ndarray:
    return lists.value_lengths().fill_null(0).to_numpy()


def _compress_ints(values: np.ndarray | list[int]) -> bytes:
    """Compress 32-bit integers by byte plane, so that the mostly zero high bytes compress well."""
    return zstandard.compress(
        np.asarray(values, "<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1
    )


def _decompress_ints(*buffers: bytes) -> np.ndarray:
    """Decompress buffers produced by ``_compress_ints`` and concatenate their values."""
    planes = [
        np.frombuffer(zstandard.decompress(buffer), np.uint8).reshape(4, -1)
        for buffer in buffers
    ]
    return np.frombuffer(b"".join(plane.T.tobytes() for plane in planes), "<i4")
