"""Tests for language identification on held-out text, including with undersized Bloom filters."""

import random

import pytest
from pyspark.sql import functions as F

from orderloom.llm.language_id import (
    identify_language,
    filter_by_language_score,
    load_language_filters,
    save_language_filters,
    train_language_filters,
)
from orderloom.llm.queries import language_predictions
from tests.comparing import assert_rows_equal
from tests.llm.corpus import SYLLABLES, documents, generate_text

LANGUAGES = list(SYLLABLES)


def random_text(first_code_point, alphabet_size, length, seed):
    return "".join(
        random.Random(seed).choices(
            [" ", *(chr(first_code_point + i) for i in range(alphabet_size))], k=length
        )
    )


@pytest.fixture(scope="module")
def filters(spark):
    return train_language_filters(
        documents(
            spark,
            [generate_text(500, i, LANGUAGES[i % 3]) for i in range(30)],
            LANGUAGES,
        )
    )


def test_identifies_held_out_documents_without_label_leakage(spark, given_documents):
    predictions = language_predictions(spark, {"documents": given_documents})
    held_out = predictions.filter("held_out").join(given_documents, "doc_id")
    row_count, accuracy = held_out.agg(
        F.count("*"), F.avg(F.expr("int(lang = lang_pred)"))
    ).first()
    assert row_count > 250 and accuracy > 0.99

    masked_lang = F.when(F.expr("crc32(string(doc_id)) % 3 = 1"), "xx").otherwise(
        F.col("lang")
    )
    relabelled = given_documents.withColumns(
        {"lang": masked_lang, "source": F.lit("other")}
    )
    assert_rows_equal(
        language_predictions(spark, {"documents": relabelled}), predictions
    )


def test_predicts_language_only_for_rows_with_letters(spark, awkward_documents):
    predictions = language_predictions(spark, {"documents": awkward_documents})
    rows = awkward_documents.collect()
    expected = [
        (row.doc_id, "en" if any(map(str.isalpha, row.text or "")) else "und")
        for row in rows
    ]
    assert_rows_equal(
        predictions.filter("score BETWEEN 0 AND 1").select("doc_id", "lang_pred"),
        expected,
    )


def test_prediction_uses_full_text(spark, filters):
    text = generate_text(2000, 100, "de") + " " + generate_text(6000, 101, "ru").upper()
    assert (
        identify_language(documents(spark, [text]), filters).first().lang_pred == "ru"
    )


def test_save_and_load_preserves_predictions(spark, tmp_path, filters):
    docs = documents(spark, [generate_text(20, 100, lang) for lang in LANGUAGES])
    save_language_filters(spark, filters, str(tmp_path / "filters"))
    loaded = load_language_filters(spark, str(tmp_path / "filters"))
    assert_rows_equal(identify_language(docs, loaded), identify_language(docs, filters))


def test_score_filter_keeps_only_trained_languages(spark, filters):
    docs = documents(
        spark,
        [generate_text(12, 100, "de"), random_text(ord("α"), 20, 300, 1), "1234", None],
        awkward=True,
    )
    expected = [row for row in docs.collect() if row.text and row.doc_id not in (1, 2)]
    assert_rows_equal(filter_by_language_score(docs, filters), expected)


def test_score_corrects_for_false_positives_of_saturated_filter(spark):
    training_docs = documents(
        spark,
        [random_text(ord("a"), 26, 2000, 1), "ra vo ko ra ko vo ko"],
        ["noise", "small"],
    )
    undersized_filters = train_language_filters(training_docs, orders=[4], slot_bits=11)
    assert undersized_filters.false_positive_rates[0] > 0.6
    text = "ra vo ko " * 100 + random_text(ord("α"), 20, 4000, 2)
    prediction = identify_language(documents(spark, [text]), undersized_filters).first()
    assert prediction.lang_pred == "small" and prediction.score == pytest.approx(
        900 / 4900, abs=0.02
    )


def test_supports_more_than_eight_languages(spark):
    langs = [f"lang{i}" for i in range(11)]

    def make_documents(length, seed):
        return documents(
            spark,
            [random_text(0x4E00 + 10 * i, 5, length, seed) for i in range(11)],
            langs,
        )

    predictions = identify_language(
        make_documents(50, 1), train_language_filters(make_documents(3000, 2))
    )
    assert_rows_equal(predictions.drop("score"), enumerate(langs))


def test_breaks_ties_by_training_size_and_returns_und_when_untrained(spark):
    docs = documents(spark, ["alpha", "alpha alpha"], ["few", "many"])
    assert {
        row.lang_pred
        for row in identify_language(docs, train_language_filters(docs)).collect()
    } == {"many"}
    empty_filters = train_language_filters(documents(spark, ["alpha"], [None]))
    assert_rows_equal(
        identify_language(docs, empty_filters), [(0, "und", 0.0), (1, "und", 0.0)]
    )
