"""Tests that attributing tokens to sections matches a token-by-token span overlap reference."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from orderloom.llm import token_counts
from orderloom.llm.queries import sentence_token_counts
from tests.comparing import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text

SECTIONS_TYPE = "array<struct<name: string, start: int, end: int>>"


def reference_token_allocation(tokenizer, text, spans, rule):
    """Return the total, span-crossing and unattributed token counts, followed by the per-span counts."""
    byte_to_char_index = [
        i for i, character in enumerate(text) for _ in character.encode()
    ]
    counts_by_span = Counter()
    n_crossing = 0
    byte_offset = 0
    for token in tokenizer.decode_tokens_bytes(tokenizer.encode_ordinary(text)):
        char_indices = set(byte_to_char_index[byte_offset : byte_offset + len(token)])
        byte_offset += len(token)
        overlaps = {
            i: len(char_indices & set(range(*span)))
            for i, span in enumerate(spans)
            if None not in span
        }
        matched_spans = [i for i in overlaps if overlaps[i]] or [None]
        n_crossing += len(matched_spans) > 1
        counts_by_span[
            {
                "first": matched_spans[0],
                "last": matched_spans[-1],
                "largest": max(matched_spans, key=overlaps.get),
            }[rule]
        ] += 1
    return (
        counts_by_span.total(),
        n_crossing,
        counts_by_span[None],
        [counts_by_span[i] for i in range(len(spans))],
    )


@pytest.mark.parametrize("rule", token_counts.ATTRIBUTION_RULES)
def test_span_token_counts_match_reference(spark, vocabulary, tokenizer, rule):
    spans = [
        (0, 2),
        (2, 3),
        (3, 3),
        (3, 16),
        (16, 17),
        (20, 45),
        (25, 27),
        (9, 4),
        (None, 8),
        (60, 10_000),
        (-5, 1),
    ]
    texts = [
        *EDGE_CASE_TEXTS[:9],
        generate_text(40, 1, "ru"),
        generate_text(40, 2, "de"),
    ]
    rows = [
        (doc_id, text, [(f"s{i}", *span) for i, span in enumerate(spans)])
        for doc_id, text in enumerate(texts)
    ]
    docs = spark.createDataFrame(
        rows, f"doc_id int, text string, sections {SECTIONS_TYPE}"
    )
    for doc_id, *totals, sections in token_counts.count_tokens_by_span(
        docs, vocabulary, rule=rule
    ).collect():
        expected = reference_token_allocation(
            tokenizer, texts[doc_id] or "", spans, rule
        )
        assert (*totals, [section.n_tokens for section in sections]) == expected


def test_null_sections_leave_tokens_unattributed(spark, vocabulary):
    rows = [(1, "two words", None), (2, "two words", [None])]
    docs = spark.createDataFrame(
        rows, f"doc_id int, text string, sections {SECTIONS_TYPE}"
    )
    assert_rows_equal(
        token_counts.count_tokens_by_span(docs, vocabulary).drop("sections"),
        [(1, 2, 0, 2), (2, 2, 0, 2)],
    )


@pytest.mark.parametrize(
    ("rule", "expected"),
    [("first", [1, 1, 0]), ("last", [0, 2, 0]), ("largest", [0, 2, 0])],
)
def test_token_crossing_field_boundary_is_counted_once(
    spark, vocabulary, rule, expected
):
    records = spark.createDataFrame(
        [(1, "he", "llo world", None)],
        "doc_id int, title string, text string, end string",
    )
    result = token_counts.count_tokens_by_field(
        records, vocabulary, ["title", "text", "end"], "", rule
    ).first()
    assert (result.n_tokens, result.n_crossing) == (2, 1)
    assert [(field.name, field.n_tokens) for field in result.sections] == list(
        zip(["title", "text", "end"], expected)
    )


def test_detects_line_and_sentence_boundaries(spark, vocabulary):
    docs = documents(spark, ["Pi is 3.14. Really?!  Yes\n\nno end"])
    for pattern, ends in (
        (token_counts.SENTENCE_PATTERN, [12, 22, 27, 33]),
        (token_counts.LINE_PATTERN, [26, 27, 33]),
    ):
        sections = (
            token_counts.count_tokens_by_pattern(docs, vocabulary, pattern)
            .first()
            .sections
        )
        assert [(section.start, section.end) for section in sections] == list(
            zip([0, *ends], ends)
        )


def test_sentence_token_counts_sum_to_document_total(
    spark, awkward_documents, tokenizer
):
    result = sentence_token_counts(spark, {"documents": awkward_documents})
    sentence_total = F.aggregate(
        "sentence_tokens", F.lit(0).cast("bigint"), lambda acc, count: acc + count
    )
    doc_totals = [
        (row.doc_id, len(tokenizer.encode_ordinary(row.text or "")))
        for row in awkward_documents.collect()
    ]
    expected = [(doc_id, n_tokens, n_tokens, 0) for doc_id, n_tokens in doc_totals]
    assert_rows_equal(
        result.select("doc_id", "n_tokens", sentence_total, "n_unattributed"), expected
    )


def test_rejects_unknown_attribution_rule(spark, vocabulary):
    with pytest.raises(ValueError, match="largest, first, last"):
        token_counts.count_tokens_by_pattern(
            documents(spark, []), vocabulary, rule="nearest"
        )
