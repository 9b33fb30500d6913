"""Tests that the Kneser-Ney model matches a reference implementation and perplexity thresholds keep normal text."""

import math
import random
import re
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql import functions as F

from orderloom.llm.kneser_ney import (
    FALLBACK_DISCOUNTS,
    compute_log_probabilities,
    train_kneser_ney,
)
from orderloom.llm.quality import evaluate_quality
from orderloom.llm.queries import quality_report
from tests.comparing import assert_rows_equal
from tests.llm.corpus import documents, generate_text

NGRAM_ORDER = 4


def extract_ngrams(text):
    padded = (
        b"\xff" * (NGRAM_ORDER - 1)
        + (text or "").encode()
        + b"\xff" * (NGRAM_ORDER - 1)
    )
    return [padded[i : i + NGRAM_ORDER] for i in range(len(padded) - NGRAM_ORDER + 1)]


def reference_kneser_ney_model(texts):
    """Return a function that recursively computes an n-gram's interpolated modified Kneser-Ney probability."""
    counts, counts_by_context, discounts = (
        Counter(ngram for text in texts for ngram in extract_ngrams(text)),
        defaultdict(dict),
        {},
    )
    for n in range(NGRAM_ORDER, 0, -1):
        count_of_counts = Counter(counts.values())
        for k, fallback in enumerate(FALLBACK_DISCOUNTS, 1):
            ratio = count_of_counts[1] / max(
                1, count_of_counts[1] + 2 * count_of_counts[2]
            )
            estimate = (
                k - (k + 1) * ratio * count_of_counts[k + 1] / count_of_counts[k]
                if count_of_counts[k]
                else 0
            )
            discounts[n, k] = estimate if 0 < estimate < k else fallback
        for ngram, count in counts.items():
            counts_by_context[ngram[:-1]][ngram] = count
        counts = Counter(ngram[1:] for ngram in counts)

    @cache
    def probability(ngram):
        lower_order_prob = probability(ngram[1:]) if len(ngram) > 1 else 1 / 256
        ngram_counts = counts_by_context[ngram[:-1]]
        ngram_discounts = {
            other: discounts[len(ngram), min(count, 3)]
            for other, count in ngram_counts.items()
        }
        discounted_count = ngram_counts.get(ngram, 0) - ngram_discounts.get(ngram, 0)
        return (
            (discounted_count + sum(ngram_discounts.values()) * lower_order_prob)
            / sum(ngram_counts.values())
            if ngram_counts
            else lower_order_prob
        )

    return probability


TRAINING_TEXTS = {
    "en": [generate_text(300, 1), generate_text(200, 2), ""],
    "de": [generate_text(300, 3, "de"), None, "ach"],
}


@pytest.fixture(scope="module")
def model(spark):
    texts = [text for pair in zip(*TRAINING_TEXTS.values()) for text in pair]
    return train_kneser_ney(documents(spark, texts, list(TRAINING_TEXTS)), NGRAM_ORDER)


def test_reference_probabilities_sum_to_one():
    probability = reference_kneser_ney_model(TRAINING_TEXTS["en"])
    for context in (b" th", b"zzt", b"zzz", b"\xff\xff\xff"):
        assert sum(
            probability(context + bytes([byte])) for byte in range(256)
        ) == pytest.approx(1)


@pytest.mark.parametrize("broadcast_grams", [1_000_000, 300, 0])
def test_scores_match_reference_for_any_broadcast_size(spark, model, broadcast_grams):
    langs = ["en", "de", "unseen"]
    texts = [
        text
        for text in (
            generate_text(300, 1),
            generate_text(50, 9),
            generate_text(50, 9, "de"),
            "日本語",
            "",
            None,
        )
        for _ in langs
    ]
    reference_models = {
        lang: reference_kneser_ney_model(TRAINING_TEXTS.get(lang, [])) for lang in langs
    }
    scored = compute_log_probabilities(
        documents(spark, texts, langs), model, "text", broadcast_grams=broadcast_grams
    ).collect()
    assert len(scored) == len(texts)
    for row in scored:
        expected = sum(
            math.log(reference_models[row.lang](ngram))
            for ngram in extract_ngrams(row.carried.text)
        )
        assert row.log_probability == pytest.approx(expected, rel=1e-9)


def reference_counts(doc_id, text):
    def split_words(segment):
        return re.findall(r"[^\x20\x09-\x0D]+", segment)

    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    ngram_counts = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    repeat_starts = [
        i for i in range(len(words)) if ngram_counts[tuple(words[i : i + 5])] > 1
    ]
    n_repeated_words = len({i + offset for i in repeat_starts for offset in range(5)})
    counts = (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
    )
    return (
        doc_id,
        *counts,
        n_repeated_words,
        len(words) < 10 or 100 * n_repeated_words > 20 * len(words),
    )


def test_reports_counts_and_kept_flag_for_edge_case_rows(spark, awkward_documents):
    report = quality_report(spark, {"documents": awkward_documents}).collect()
    expected = [
        reference_counts(row.doc_id, row.text or "")
        for row in awkward_documents.collect()
    ]
    assert_rows_equal([row[:7] for row in report], expected)
    assert all(
        row.kept is (False if row.base_failed else bool(row.kept)) for row in report
    )


def test_pretrained_model_scores_documents_by_language_label(spark, model):
    docs = documents(
        spark,
        [
            generate_text(200, 99, "de"),
            *(generate_text(200, seed) for seed in range(10, 40)),
        ],
    )
    assert_rows_equal(
        evaluate_quality(docs, model).filter("NOT kept").select("doc_id"), [(0,)]
    )


def test_rejects_noise_and_filler_and_keeps_good_documents(
    spark, medium_data, given_documents
):
    # Deliberately corrupted text: random characters and stop words. The third text is valid English quoting German.
    rng = random.Random(1)
    noise = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz0123456789     ", k=1500))
    filler = " ".join(rng.choices("the of and to a in is that it for".split(), k=300))
    clean_docs = given_documents.filter("n_chars > 1000 AND NOT text RLIKE '[!|#]'")
    mixed_language_text = (
        clean_docs.filter("lang = 'en'").first().text
        + " "
        + clean_docs.filter("lang = 'de'").first().text[:300]
    )
    injected_docs = spark.createDataFrame(
        [(-1, noise, "en"), (-2, filler, "en"), (-3, mixed_language_text, "en")]
    )
    report = quality_report(
        spark,
        {
            "documents": given_documents.select("doc_id", "text", "lang").union(
                injected_docs
            )
        },
    )

    injected_results = report.filter("doc_id < 0").select(
        "doc_id", "base_failed", "kept", F.expr("perplexity > max_perplexity")
    )
    assert_rows_equal(
        injected_results,
        [(-1, False, False, True), (-2, False, False, False), (-3, False, True, False)],
    )
    labelled = report.filter("NOT base_failed").join(
        spark.read.parquet(f"{medium_data}/labels.parquet"), "doc_id"
    )
    keep_rates = dict(
        labelled.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] > 0.98 and keep_rates[0] < 0.2
    counts = [row[:7] for row in report.filter("doc_id >= 0").collect()]
    assert_rows_equal(
        counts,
        [reference_counts(row.doc_id, row.text) for row in given_documents.collect()],
    )


def test_symbol_padding_does_not_lower_perplexity(spark, model):
    # Deliberately corrupted text: random words, with and without symbol separators.
    rng = random.Random(1)
    random_words = ["".join(rng.choices("bcdfgjkqvwxz", k=20)) for _ in range(100)]
    texts = [
        separator.join(random_words) for separator in (" ", " | ", " • ", " · ", " — ")
    ]
    docs = documents(
        spark,
        [*texts, "| -- • ***", *(generate_text(200, seed) for seed in range(10, 40))],
    )
    unpadded, *padded, symbols_only = (
        evaluate_quality(docs, model).filter("doc_id < 6").orderBy("doc_id").collect()
    )
    assert all(row.perplexity > unpadded.perplexity and not row.kept for row in padded)
    assert {(row.n_words, row.n_content_words) for row in padded} == {(199, 100)}
    assert (symbols_only.n_words, symbols_only.n_content_words, symbols_only.kept) == (
        4,
        0,
        False,
    )
