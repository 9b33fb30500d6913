"""Per-language interpolated modified Kneser-Ney models over UTF-8 bytes, trained in Spark.

Byte-level models need no tokenizer and have no out-of-vocabulary tokens. An n-gram is encoded as an integer, a
leading 1 bit followed by its n bytes, so a shift gives its context and a mask gives its suffix. Each text is
padded on both sides with boundary bytes.

Each n-gram's weight adds the log backoff weight for the next byte and cancels that of its own context. The log
probability of a text is then an order-independent sum of one ``weight`` per n-gram in the text. The model
therefore needs no pruning: frequent n-grams are broadcast in sorted hash arrays, and the rest are joined.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.llm.tasks import broadcast_model, count_ngrams, apply_text_udf
from orderloom.operators.frames import union_all
from orderloom.operators.joins import broadcast_if_small
from orderloom.sources.folders import staged

ORDER = 5
MAX_ORDER = 6
MAX_BROADCAST_NGRAMS = 2_000_000

# This byte never occurs in valid UTF-8.
BOUNDARY = b"\xff"
UNIFORM_PROBABILITY = 1 / 256
UNDETERMINED_LANGUAGE = "und"

# Discounts for counts of 1, 2 and 3+, used when there is too little data to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# Multiplicative hashing spreads keys evenly, and an odd multiplier guarantees no collisions.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
LANGUAGE_SHIFT = 8 * MAX_ORDER + 1


@dataclass(frozen=True)
class KneserNeyModel:
    """A trained model. ``grams`` has one row per ``lang`` and ``gram``.

    Each row holds ``occurrences``, ``weight`` and ``total``, the summed weight of the n-gram and its suffixes.
    """

    order: int
    grams: DataFrame


def train_kneser_ney(docs: DataFrame, order: int = ORDER) -> KneserNeyModel:
    """Train one model per ``lang`` on all n-grams in ``text``.

    Null text is treated as empty and a null language as ``und``. Duplicate rows are counted each time.
    """
    if not 2 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be from 2 to {MAX_ORDER}")
    counts = count_ngrams(
        docs.select(language_or_default("lang"), "text"),
        lambda texts: _extract_ngrams(texts, order)[0],
    )
    discounted = staged(
        _apply_discounts(staged(_with_lower_orders(staged(counts), order)))
    )
    backoffs = staged(
        discounted.groupBy("lang", "n", "context").agg(
            F.max("backoff").alias("next_backoff")
        )
    )

    def get_context_backoffs(n: int) -> DataFrame:
        return backoffs.filter(F.col("n") == n + 1).select(
            "lang", F.col("context").alias("gram"), "next_backoff"
        )

    log_backoff = F.coalesce(F.ln("next_backoff"), F.lit(0.0))
    zero_order_columns = {
        "occurrences": F.lit(2**62),
        "probability": F.lit(UNIFORM_PROBABILITY),
        "weight": log_backoff,
        "total": log_backoff,
    }
    levels = [get_context_backoffs(0).withColumns(zero_order_columns)]
    for n in range(1, order + 1):
        suffixes = levels[-1].selectExpr(
            "lang", "gram AS suffix", "probability AS lower", "total AS lower_total"
        )
        backoff_probability = F.col("backoff") * F.col("lower")
        weight = F.log1p(F.col("share") / backoff_probability) + log_backoff
        level = (
            discounted.filter(F.col("n") == n)
            .join(get_context_backoffs(n), ["lang", "gram"], "left")
            .withColumn("suffix", _ngram_suffix(n - 1))
            .join(suffixes, ["lang", "suffix"])
            .withColumns(
                {"probability": F.col("share") + backoff_probability, "weight": weight}
            )
            .withColumn("total", F.col("lower_total") + F.col("weight"))
        )
        levels.append(staged(level.select("lang", "gram", *zero_order_columns)))
    return KneserNeyModel(
        order,
        union_all(levels).select("lang", "gram", "occurrences", "weight", "total"),
    )


def compute_log_probabilities(
    docs: DataFrame,
    model: KneserNeyModel,
    *passthrough_cols: Column | str,
    broadcast_grams: int = MAX_BROADCAST_NGRAMS,
) -> DataFrame:
    """Return each row's ``lang``, ``n_bytes`` and ``log_probability``, with ``passthrough_cols`` in a ``carried`` struct.

    The full ``text``, including its end padding, is scored with the model for the row's ``lang``. Languages
    without a model fall back to a uniform byte distribution. At most ``broadcast_grams`` n-grams are broadcast;
    this limit does not affect the result.
    """
    frequent_ngrams, rare_ngrams = _split_by_frequency(model.grams, broadcast_grams)
    has_rare = not rare_ngrams.isEmpty()
    lookup = SortedHashArrays(
        frequent_ngrams.select("lang", "gram", "total").toArrow(), model.order
    )
    broadcast_lookup = broadcast_model(docs.sparkSession, lookup)
    partial_scores = apply_text_udf(
        lambda texts, languages: broadcast_lookup.value.score(
            texts, languages, has_rare
        ),
        "struct<n_bytes: bigint, weights: double, missed: array<bigint>>",
        "text",
        language_or_default("lang"),
    )
    rows = docs.select(
        F.struct(*passthrough_cols).alias("carried"),
        language_or_default("lang"),
        partial_scores.alias("sums"),
    )
    scored = staged(
        rows.select(
            "carried", "lang", "sums.*", F.monotonically_increasing_id().alias("row_id")
        )
    )
    weights = F.col("weights")
    if has_rare:
        unmatched = scored.select("row_id", "lang", F.explode("missed").alias("gram"))
        rare_weights = (
            unmatched.join(rare_ngrams, ["lang", "gram"])
            .groupBy("row_id")
            .agg(F.sum("weight").alias("rare_weights"))
        )
        scored = staged(scored.drop("missed").join(rare_weights, "row_id", "left"))
        weights += F.coalesce("rare_weights", F.lit(0.0))
    log_probability = F.col("n_bytes") * math.log(UNIFORM_PROBABILITY) + weights
    return scored.select(
        "carried", "lang", "n_bytes", log_probability.alias("log_probability")
    )


def language_or_default(lang_col: str) -> Column:
    """Return the language used for training and scoring, replacing null with ``und``."""
    return F.coalesce(lang_col, F.lit(UNDETERMINED_LANGUAGE)).alias("lang")


class SortedHashArrays:
    """Lookup table of sorted n-gram hashes and their total weights, indexed by the high bits of the hash."""

    def __init__(self, ngrams: pa.Table, order: int):
        languages = ngrams["lang"].combine_chunks().dictionary_encode()
        self.order = order
        self.language_nos = {
            language: i
            for i, language in enumerate(languages.dictionary.to_pylist(), 1)
        }
        language_ids = languages.indices.to_numpy().astype(np.uint64) + 1
        hashes = self._hashes(language_ids, ngrams["gram"].to_numpy().astype(np.uint64))
        sort_indices = np.argsort(hashes)
        self.hashes = np.append(hashes[sort_indices], np.uint64(2**64 - 1))
        self.totals = np.append(ngrams["total"].to_numpy()[sort_indices], 0.0)
        self.shift = 63 - len(hashes).bit_length()
        self.directory = np.searchsorted(
            self.hashes,
            np.arange(2 ** (64 - self.shift), dtype=np.uint64) << self.shift,
        )

    def score(
        self, texts: pa.Array, languages: pa.Array, collect_misses: bool
    ) -> Iterator[tuple]:
        """Return the length, summed weight and lookup misses for each text.

        The weight sums the totals of the longest matching n-gram at each byte. Longer n-grams that were not
        found are listed only if ``collect_misses`` is set.
        """
        ngrams, lengths = _extract_ngrams(texts, self.order)
        language_ids = np.array(
            [self.language_nos.get(language, 0) for language in languages.to_pylist()],
            np.uint64,
        )
        text_indices = np.repeat(np.arange(len(texts)), lengths)
        weights = np.zeros(len(texts))
        misses = [[] for _ in lengths]
        for n in range(self.order, -1, -1):
            ngrams = ngrams & (256**n - 1) | 256**n
            positions, is_found = self._find(
                self._hashes(language_ids[text_indices], ngrams)
            )
            weights += np.bincount(
                text_indices, self.totals[positions] * is_found, len(texts)
            )
            ngrams = ngrams[~is_found]
            text_indices = text_indices[~is_found]
            if collect_misses:
                for text_misses, new_misses in zip(
                    misses,
                    np.split(
                        ngrams, np.searchsorted(text_indices, np.arange(1, len(texts)))
                    ),
                ):
                    text_misses.extend(new_misses.tolist())
        return zip(lengths, weights, misses)

    @staticmethod
    def _hashes(language_ids: np.ndarray, ngrams: np.ndarray) -> np.ndarray:
        return (language_ids << LANGUAGE_SHIFT | ngrams) * HASH_MULTIPLIER

    def _find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        positions = self.directory[(hashes >> self.shift).view(np.int64)]
        pending = np.flatnonzero(self.hashes[positions] < hashes)
        while len(pending):
            positions[pending] += 1
            pending = pending[self.hashes[positions[pending]] < hashes[pending]]
        return positions, self.hashes[positions] == hashes


def _extract_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each byte, including end padding, and the number of n-grams per text."""
    padding = BOUNDARY * (order - 1)
    encoded_texts = texts.cast(pa.binary()).to_pylist()
    lengths = np.array([len(encoded) + len(padding) for encoded in encoded_texts])
    buffer = padding.join([b"", *encoded_texts, bytes(8)])
    byte_windows = np.ndarray(lengths.sum(), ">u8", buffer, strides=(1,))
    return byte_windows >> 8 * (8 - order) | 256**order, lengths


def _ngram_suffix(n: int) -> Column:
    return F.col("gram").bitwiseAND(256**n - 1).bitwiseOR(256**n)


def _with_lower_orders(counts: DataFrame, order: int) -> DataFrame:
    """Add n-grams of every lower order, whose ``count`` is the continuation count (distinct preceding bytes)."""
    levels = [counts.withColumns({"n": F.lit(order), "count": F.col("occurrences")})]
    for n in range(order - 1, 0, -1):
        by_suffix = levels[-1].groupBy("lang", _ngram_suffix(n).alias("gram"))
        level = by_suffix.agg(
            F.sum("occurrences").alias("occurrences"), F.count("*").alias("count")
        )
        levels.append(level.withColumn("n", F.lit(n)))
    return union_all(levels)


def _apply_discounts(counts: DataFrame) -> DataFrame:
    """Compute each n-gram's discounted probability (``share``) and the ``backoff`` weight of its ``context``."""
    count_of_counts = {k: F.count_if(F.col("count") == k) for k in (1, 2, 3, 4)}
    ratio = F.try_divide(
        count_of_counts[1], count_of_counts[1] + 2 * count_of_counts[2]
    )
    discounts = []
    for k, fallback in enumerate(FALLBACK_DISCOUNTS, 1):
        estimate = k - (k + 1) * ratio * F.try_divide(
            count_of_counts[k + 1], count_of_counts[k]
        )
        discounts.append(
            F.when((estimate > 0) & (estimate < k), estimate).otherwise(fallback)
        )
    discounts_by_order = staged(
        counts.groupBy("lang", "n").agg(F.array(*discounts).alias("discounts"))
    )

    discount = F.element_at("discounts", F.least("count", F.lit(3)).cast("int"))
    # At most 256 distinct bytes can follow a context, which bounds the size of each window partition.
    context_window = Window.partitionBy("lang", "context")
    context_count = F.sum("count").over(context_window)
    return (
        counts.join(broadcast_if_small(discounts_by_order), ["lang", "n"])
        .withColumn("context", F.shiftright("gram", 8))
        .withColumn("share", (F.col("count") - discount) / context_count)
        .withColumn("backoff", F.sum(discount).over(context_window) / context_count)
        .drop("discounts", "count")
    )


def _split_by_frequency(ngrams: DataFrame, limit: int) -> tuple[DataFrame, DataFrame]:
    """Split n-grams into the most frequent (at most ``limit`` rows) and the rest."""
    frequency_bucket = F.floor(F.log2("occurrences"))
    cutoff, cumulative_size = -1, 0
    for bucket, size in sorted(
        ngrams.groupBy(frequency_bucket).count().collect(), reverse=True
    ):
        cumulative_size += size
        if cumulative_size > limit:
            cutoff = bucket
            break
    return ngrams.filter(frequency_bucket > cutoff), ngrams.filter(
        frequency_bucket <= cutoff
    )
