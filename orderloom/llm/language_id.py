"""Language identification using bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its n-grams. The filters share hash functions and are stored together, with
one bit per language in each slot. ANDing an n-gram's slots gives a bitmask of all languages that contain it.
The predicted language is the one with the most hits, after correcting for its filter's false positive rate.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.llm.characters import NormalizedTexts, normalize_texts, hash_ngrams
from orderloom.llm.tasks import (
    MAX_BROADCAST_BYTES,
    broadcast_model,
    count_ngrams,
    apply_text_udf,
)
from orderloom.operators.joins import broadcast_if_small
from orderloom.sources.folders import staged

UNDETERMINED_LANGUAGE = "und"

NGRAM_ORDERS = (2, 4)
SLOT_BITS = 22
# One odd multiplier per hash function. Each is below 2^31 so its product with a 32-bit hash fits in a bigint.
SLOT_MULTIPLIERS = (0x2C1B3C6D, 0x297A2D39)

MIN_FREQUENCY = 1e-6
MIN_RELATIVE_FREQUENCY = 0.2
MIN_SCORE = 0.3


@dataclass
class LanguageFilters:
    """Bit-sliced Bloom filters. Bit ``n % 8`` of ``planes[n // 8, slot]`` stores that slot for ``languages[n]``."""

    languages: Sequence[str]
    orders: Sequence[int]
    planes: np.ndarray

    def __post_init__(self) -> None:
        set_bit_counts = [
            np.count_nonzero(self.planes[n // 8] & (1 << n % 8))
            for n in range(len(self.languages))
        ]
        self.false_positive_rates = (
            np.array(set_bit_counts) / self.planes.shape[1]
        ) ** len(SLOT_MULTIPLIERS)

    def predict(self, texts: pa.Array) -> Iterable[tuple[str, float]]:
        """Return each text's predicted language and the estimated fraction of its n-grams found in that language."""
        if not self.languages:
            return [(UNDETERMINED_LANGUAGE, 0.0)] * len(texts)
        normalized = _normalize_letters(texts)
        hits, ngram_counts = self._popcounts(normalized)
        fp_rates = self.false_positive_rates
        scores = (hits / np.maximum(ngram_counts, 1)[:, None] - fp_rates) / np.maximum(
            1 - fp_rates, np.finfo(float).eps
        )
        has_letter = np.diff(normalized.starts) > 1
        return [
            (
                (self.languages[best_index], score)
                if is_scorable
                else (UNDETERMINED_LANGUAGE, 0.0)
            )
            for best_index, score, is_scorable in zip(
                scores.argmax(axis=1), scores.max(axis=1).clip(0, 1), has_letter
            )
        ]

    def _popcounts(self, normalized: NormalizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's filter hits per language and its total n-gram count."""
        text_count = len(normalized.starts) - 1
        shift = 33 - self.planes.shape[1].bit_length()
        mask_counts = np.zeros((len(self.planes), text_count, 256))
        for hashes, text_indices in _iter_ngram_hashes(normalized, self.orders):
            slots = [
                (hashes * np.uint32(multiplier)) >> shift
                for multiplier in SLOT_MULTIPLIERS
            ]
            for plane, counts in zip(self.planes, mask_counts):
                masks = np.bitwise_and.reduce([plane.take(slot) for slot in slots])
                counts += np.bincount(
                    text_indices * 256 + masks, minlength=counts.size
                ).reshape(counts.shape)
        mask_bits = np.arange(256)[:, None] >> np.arange(8) & 1
        return np.hstack(mask_counts @ mask_bits)[
            :, : len(self.languages)
        ], mask_counts[0].sum(axis=1)


def train_language_filters(
    docs: DataFrame,
    orders: Sequence[int] = NGRAM_ORDERS,
    slot_bits: int = SLOT_BITS,
    min_frequency: float = MIN_FREQUENCY,
    min_relative_frequency: float = MIN_RELATIVE_FREQUENCY,
) -> LanguageFilters:
    """Train filters on the full ``text`` of every row with a non-null ``lang``. Duplicate rows are counted each time.

    An n-gram is added to a language's filter if its frequency in that language is at least ``min_frequency`` and
    at least ``min_relative_frequency`` times its highest frequency in any language. This stops foreign-language
    quotations from saturating the filters as the corpus grows. The model uses ``2^slot_bits`` bits per language.
    """

    def extract_hashes(texts: pa.Array) -> np.ndarray:
        return np.concatenate(
            [
                hashes
                for hashes, _ in _iter_ngram_hashes(_normalize_letters(texts), orders)
            ]
        )

    counts = staged(count_ngrams(docs.filter("lang IS NOT NULL"), extract_hashes))
    totals = staged(counts.groupBy("lang").agg(F.sum("occurrences").alias("total")))
    if totals.count() * 2**slot_bits > 8 * MAX_BROADCAST_BYTES:
        raise ValueError(
            f"{totals.count()} languages are too many for filters of 2^{slot_bits} slots"
        )
    languages = [
        row.lang
        for row in sorted(totals.collect(), key=lambda row: (-row.total, row.lang))
    ]

    frequency = F.col("occurrences") / F.col("total")
    max_frequency = F.max(frequency).over(Window.partitionBy("gram"))
    threshold = F.greatest(F.lit(min_frequency), min_relative_frequency * max_frequency)
    candidates = counts.join(broadcast_if_small(totals), "lang").withColumn(
        "enough", threshold
    )
    language_index = (
        F.array_position(F.lit(languages).cast("array<string>"), F.col("lang")).cast(
            "int"
        )
        - 1
    )
    slots = [
        F.shiftright(F.col("gram") * multiplier % 2**32, 32 - slot_bits)
        for multiplier in SLOT_MULTIPLIERS
    ]
    masks = (
        candidates.filter(frequency >= F.col("enough"))
        .select(
            language_index.alias("language_no"),
            F.explode(F.array(*slots)).alias("slot"),
        )
        .groupBy(
            F.shiftright("language_no", 3).alias("plane"),
            F.col("slot").cast("int").alias("slot"),
        )
        .agg(
            F.bit_or(F.expr("shiftleft(1, language_no % 8)"))
            .cast("smallint")
            .alias("mask")
        )
        .toArrow()
    )
    planes = np.zeros(((len(languages) + 7) // 8, 2**slot_bits), np.uint8)
    planes[masks["plane"].to_numpy(), masks["slot"].to_numpy()] = masks[
        "mask"
    ].to_numpy()
    return LanguageFilters(languages, orders, planes)


def save_language_filters(
    spark: SparkSession, filters: LanguageFilters, path: str
) -> None:
    """Write the filters as a single Parquet row. The path must not already exist."""
    planes = [plane.tobytes() for plane in filters.planes]
    table = pa.table(
        {
            "languages": [filters.languages],
            "orders": [filters.orders],
            "planes": [planes],
        }
    )
    spark.createDataFrame(
        table, "languages array<string>, orders array<int>, planes array<binary>"
    ).write.parquet(path)


def load_language_filters(spark: SparkSession, path: str) -> LanguageFilters:
    """Load filters written by ``save_language_filters``."""
    languages, orders, planes = spark.read.parquet(path).first()
    return LanguageFilters(
        languages,
        orders,
        np.array([np.frombuffer(plane, np.uint8) for plane in planes], ndmin=2),
    )


def identify_language(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Return each row's ``doc_id``, ``lang_pred`` and ``score`` (0 to 1), based only on its full ``text``.

    Text that is null or has no letters gets ``und`` with score 0, as does all text if the model has no languages.
    Ties go to the language with the most training text. Other columns are ignored.
    """
    return docs.select(
        "doc_id", _predict_language(docs, filters).alias("prediction")
    ).select("doc_id", "prediction.*")


def filter_by_language_score(
    docs: DataFrame, filters: LanguageFilters, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows whose text matches a trained language with a score of at least ``min_score``. Columns are unchanged."""
    is_accepted = F.exists(
        F.array(_predict_language(docs, filters)),
        lambda prediction: (prediction["lang_pred"] != UNDETERMINED_LANGUAGE)
        & (prediction["score"] >= min_score),
    )
    return docs.filter(is_accepted)


def _predict_language(docs: DataFrame, filters: LanguageFilters) -> Column:
    broadcast_filters = broadcast_model(docs.sparkSession, filters)
    return apply_text_udf(
        lambda texts: broadcast_filters.value.predict(texts),
        "struct<lang_pred: string, score: double>",
        "text",
    )


def _normalize_letters(texts: pa.Array) -> NormalizedTexts:
    return normalize_texts(
        texts.to_pylist(),
        lambda character: character.lower() if character.isalpha() else " ",
    )


def _iter_ngram_hashes(
    normalized: NormalizedTexts, orders: Sequence[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield n-gram hashes and their text indices for each order, skipping n-grams that cross text boundaries."""
    text_indices = normalized.text_numbers()
    for order in orders:
        hashes = hash_ngrams(normalized.codes, order)
        start_text_indices = text_indices[: len(hashes)]
        end_text_indices = text_indices[order - 1 :]
        is_same_text = start_text_indices == end_text_indices
        yield hashes[is_same_text], start_text_indices[is_same_text]
