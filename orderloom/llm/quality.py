"""Quality filtering based on length and repetition heuristics and per-language perplexity bounds.

Text with unusually high perplexity for its language is treated as noise, and text with unusually low perplexity
as boilerplate or spam. Both bounds are estimated from the corpus.

A model assigns low perplexity even to noise if it was trained on that noise. So unless a model is provided,
documents are split into two folds by text hash, and each is scored by the model trained on the other fold, which
contains no exact duplicate of it. Each fold mixes all languages so foreign quotations are not mistaken for noise.
"""

import re
import string
from collections import Counter
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.kneser_ney import (
    KneserNeyModel,
    language_or_default,
    compute_log_probabilities,
    train_kneser_ney,
)
from orderloom.llm.tasks import apply_text_udf
from orderloom.operators.joins import broadcast_if_small
from orderloom.sources.folders import staged

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
SYMBOLS = b"#*$%&|<>"

# Punctuation and symbols that are not content: ASCII, plus UTF-8 encoded Latin-1 symbols and U+2000 to U+2BFF.
ASCII_PUNCTUATION = string.punctuation.encode()
UNICODE_PUNCTUATION = re.compile(rb"\xc2[\xa0-\xbf]|\xe2[\x80-\xaf][\x80-\xbf]")

# Allowed range of log perplexity, in standard deviations below and above the language's median.
LOWER_DEVIATIONS = 3.0
UPPER_DEVIATIONS = 4.0
# Interquartile range (IQR) of a normal distribution, in standard deviations.
NORMAL_IQR = 1.349
# The IQR is zero when most documents are identical, so floor the deviation at this fraction of the median.
MIN_RELATIVE_DEVIATION = 0.02

# Languages that are written without spaces between words.
UNSPACED_LANGUAGES = ("zh", "ja", "th", "lo", "km", "my")

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def text_counts(text: Column | str) -> Column:
    """Return a struct of text statistics, splitting words on ASCII whitespace. All counts are 0 for null text.

    ``n_words`` and ``word_chars`` count words and their code points. ``n_symbols`` counts the characters
    ``#*$%&|<>``. ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts
    words covered by a 5-gram that occurs more than once in the text. ``n_content_words`` excludes words made up
    entirely of punctuation or symbols.
    """
    fields = ", ".join(
        f"{name}: bigint" for name in (*COUNT_COLUMNS, "n_content_words")
    )
    return apply_text_udf(
        lambda texts: map(_compute_counts, texts.cast(pa.binary()).to_pylist()),
        f"struct<{fields}>",
        text,
    )


def evaluate_quality(
    docs: DataFrame,
    model: KneserNeyModel | None = None,
    lower_deviations: float = LOWER_DEVIATIONS,
    upper_deviations: float = UPPER_DEVIATIONS,
    unspaced_languages: Sequence[str] = UNSPACED_LANGUAGES,
) -> DataFrame:
    """Return each row's ``doc_id``, text counts, ``base_failed``, ``kept``, ``perplexity`` and perplexity bounds.

    A text fails the base rules if it has fewer than 10 words (including null and empty text) or if over 20% of its
    words are in repeated 5-grams. Otherwise it is kept if its perplexity is between ``min_perplexity`` and
    ``max_perplexity``, inclusive. Perplexity is normalized per content word, counting end of text as one word, or
    per byte for ``unspaced_languages``. Separators such as pipes and bullets therefore raise it instead of diluting it.

    Bounds are set per ``lang`` around the median of all rows with at least one word, including duplicates. A null
    language is treated as ``und``. The bounds widen for texts shorter than the median, whose perplexity is
    noisier. Other columns are ignored.
    """
    n_words = F.col("carried.counts.n_words")
    n_repeat_words = F.col("carried.counts.n_repeat_words")
    n_content_words = F.col("carried.counts.n_content_words")
    n_units = F.when(
        F.col("lang").isin(*unspaced_languages), F.col("n_bytes")
    ).otherwise(n_content_words + 1)
    scored = _score_documents(docs, model).withColumn(
        "log_perplexity", -F.col("log_probability") / n_units
    )

    # Rounding keeps cardinality low, so exact percentiles use little memory regardless of row count.
    quartiles = F.percentile(F.round("log_perplexity", 3), [0.25, 0.5, 0.75]).alias(
        "quartiles"
    )
    median_bytes = F.exp(F.median(F.round(F.ln("n_bytes"), 2))).alias("median_bytes")
    language_stats = (
        scored.filter(n_words > 0).groupBy("lang").agg(quartiles, median_bytes)
    )

    q1, median, q3 = (F.col("quartiles")[i] for i in range(3))
    robust_stddev = F.greatest((q3 - q1) / NORMAL_IQR, MIN_RELATIVE_DEVIATION * median)
    scaled_stddev = robust_stddev * F.sqrt(
        F.greatest(F.col("median_bytes") / F.col("n_bytes"), F.lit(1.0))
    )
    lower_bound = median - lower_deviations * scaled_stddev
    upper_bound = median + upper_deviations * scaled_stddev
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
    )
    return scored.join(
        broadcast_if_small(staged(language_stats)), "lang", "left"
    ).select(
        "carried.doc_id",
        *(f"carried.counts.{name}" for name in COUNT_COLUMNS),
        base_failed.alias("base_failed"),
        (
            ~base_failed & F.col("log_perplexity").between(lower_bound, upper_bound)
        ).alias("kept"),
        F.exp("log_perplexity").alias("perplexity"),
        F.exp(lower_bound).alias("min_perplexity"),
        F.exp(upper_bound).alias("max_perplexity"),
        n_content_words,
    )


def _score_documents(docs: DataFrame, model: KneserNeyModel | None) -> DataFrame:
    rows = docs.select(
        "doc_id", "text", "lang", language_or_default("lang").alias("own_lang")
    )
    if model is None:
        # Models are keyed by ``lang``, so store the fold ID there to train one model per fold.
        fold = F.pmod(F.xxhash64("text"), F.lit(2))
        model = train_kneser_ney(rows.withColumn("lang", fold.cast("string")))
        rows = rows.withColumn("lang", (1 - fold).cast("string"))
    scored = compute_log_probabilities(
        rows, model, "doc_id", "own_lang", text_counts("text").alias("counts")
    )
    return scored.withColumn("lang", F.col("carried.own_lang"))


def _compute_counts(text: bytes) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    n_symbols = len(text) - len(text.translate(None, SYMBOLS))
    word_chars = len(b"".join(words).decode())
    n_dup_lines = len(lines) - len(set(lines))
    content_words = UNICODE_PUNCTUATION.sub(
        b"", text.translate(None, ASCII_PUNCTUATION)
    ).split()
    return (
        len(words),
        word_chars,
        n_symbols,
        n_dup_lines,
        _count_repeated_words(words),
        len(content_words),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    ngrams = list(zip(*(words[offset:] for offset in range(REPEAT_WINDOW))))
    ngram_counts = Counter(ngrams)
    if len(ngram_counts) == len(ngrams):
        return 0
    is_repeated = [ngram_counts[ngram] > 1 for ngram in ngrams]
    return np.count_nonzero(np.convolve(is_repeated, np.ones(REPEAT_WINDOW)))
