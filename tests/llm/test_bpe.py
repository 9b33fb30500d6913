"""Tests that BPE encoding matches tiktoken and that decoding restores the original text."""

import struct
from hashlib import sha256
from itertools import batched

import pytest
import regex
from hypothesis import given
from hypothesis import strategies as st

from orderloom.llm import bpe
from orderloom.llm.queries import bpe_round_trip
from orderloom.llm.vocabulary import load_vocabulary
from tests.comparing import assert_rows_equal, physical_plan
from tests.llm.corpus import documents


@given(st.text() | st.text(" \n'aeilnrst01é€"))
def test_encode_word_matches_tiktoken(vocabulary, tokenizer, text):
    words = regex.findall(vocabulary.pattern, text)
    assert [
        token_id for word in words for token_id in vocabulary.encode_word(word.encode())
    ] == tokenizer.encode_ordinary(text)


def test_pretokenization_matches_tiktoken_across_code_points(
    spark, vocabulary, tokenizer
):
    samples = [
        f"{chr(code_point)}'s "
        for code_point in range(0x34000)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = ["".join(batch) for batch in batched(samples, 64)]
    encoded = (
        bpe.encode(documents(spark, texts), vocabulary)
        .toArrow()
        .sort_by("doc_id")["ids"]
        .to_pylist()
    )
    assert not [
        text[0]
        for text, ids in zip(texts, encoded, strict=True)
        if ids != tokenizer.encode_ordinary(text)
    ]


def test_round_trip_handles_edge_case_documents(spark, awkward_documents, tokenizer):
    def build_expected_row(doc_id, text):
        ids = tokenizer.encode_ordinary(text)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        return (
            doc_id,
            len(ids),
            sha256(packed).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    actual = bpe_round_trip(spark, {"documents": awkward_documents})
    assert_rows_equal(
        actual,
        [
            build_expected_row(row.doc_id, row.text or "")
            for row in awkward_documents.collect()
        ],
    )


def test_multi_block_encoding_matches_tiktoken_and_uses_bucketed_scan(
    given_documents, vocabulary, tokenizer
):
    encoded = bpe.encode(given_documents.repartition(3), vocabulary, block_words=20_000)
    assert "Bucketed: true" in physical_plan(encoded)
    assert_rows_equal(
        encoded,
        [
            (row.doc_id, tokenizer.encode_ordinary(row.text))
            for row in given_documents.collect()
        ],
    )


def test_block_without_words_preserves_documents(spark, vocabulary):
    assert_rows_equal(
        bpe.encode(documents(spark, [None, ""]), vocabulary), [(0, []), (1, [])]
    )


def test_decode_returns_null_only_for_invalid_token_ids(spark, vocabulary):
    cases = [([31373, 995], b"hello world"), ([], b""), ([127], b"\xc3")]
    cases += [(ids, None) for ids in (None, [-1], [995, 50256], [None])]
    df = spark.createDataFrame(cases, "ids array<int>, expected binary")
    assert_rows_equal(df.select("ids", bpe.decode(spark, "ids", vocabulary)), df)


def test_rejects_vocabulary_with_missing_byte_tokens(tmp_path):
    (tmp_path / "ranks").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="lacks a token"):
        load_vocabulary(str(tmp_path / "ranks"))
