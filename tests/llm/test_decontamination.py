"""Tests that q-gram filtering with banded alignment matches a full edit-distance search. All typos are deliberate."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from orderloom.llm import decontamination
from orderloom.llm.decontamination import (
    MatchRule,
    PassageIndex,
    drop_contaminated,
    find_benchmark_passages,
)
from orderloom.llm.queries import contamination_report
from tests.comparing import assert_rows_equal
from tests.llm.corpus import documents, generate_text


def benchmark(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "item_id bigint, text string")


def add_typos(text, count, rng):
    characters = list(text)
    edit_templates = rng.choice([[""], ["q"], ["{}q"], ["", "q", "{}q"]])
    for i in rng.sample(range(len(characters)), min(count, len(characters))):
        characters[i] = rng.choice(edit_templates).format(characters[i])
    return "".join(characters)


def normalize_text(text):
    return " ".join(re.findall(r"[^\W_]+", text.lower()))


def reference_best_matches(item, text, rule):
    """Find the best-matching substrings of ``item`` using full dynamic programming matrices.

    Return the minimum edit distance and the start offsets of the longest matches at that distance,
    or None if nothing matches.
    """
    text_codes = np.array([ord(character) for character in text])
    offsets = np.arange(len(text) + 1)
    item_codes = np.array([ord(character) for character in item])[:, None]
    dp = np.zeros((len(item) + 1, len(text) + 1), int)
    best = None
    for length in range(1, len(item) + 1):
        dp = np.minimum(
            dp[:-1, :-1] + (text_codes != item_codes[length - 1 :]), dp[:-1, 1:] + 1
        )
        dp = (
            np.minimum.accumulate(np.c_[np.full(len(dp), length), dp] - offsets, axis=1)
            + offsets
        )
        is_passage = length >= max(rule.min_chars, min(rule.passage_chars, len(item)))
        edits = dp.min()
        if is_passage and edits <= (best[0] if best else rule.edit_budget(length)):
            best = edits, np.flatnonzero(dp.min(axis=1) == edits)
    return best


@pytest.mark.parametrize(
    ("rule", "hits_at_once"),
    [
        (MatchRule(), 2**19),
        (MatchRule(), 200),
        (MatchRule(40, 20, 0.2, 4), 2**19),
        (MatchRule(50, 32, 0.0), 2**19),
    ],
)
def test_search_has_no_false_negatives_or_false_positives(
    monkeypatch, rule, hits_at_once
):
    monkeypatch.setattr(decontamination, "HITS_AT_ONCE", hits_at_once)
    rng = random.Random(1)
    items = [generate_text(num_words, num_words) for num_words in (2, 8, 14, 30)] + [
        "ab" * 30
    ]
    quotes = [add_typos(rng.choice(items), rng.randint(0, 16), rng) for _ in range(160)]
    excerpts = [
        items[3][rng.randrange(100) :][: rng.randint(35, 110)] for _ in range(80)
    ]
    quotes += [add_typos(excerpt, rng.randint(0, 10), rng) for excerpt in excerpts]
    texts = [
        generate_text(i % 2 * 20, 100 + i) + quote + generate_text(i % 3 * 5, 99)
        for i, quote in enumerate(quotes)
    ]
    actual = PassageIndex(items, rule).search(pa.array(texts))

    for text, matches in zip(texts, actual):
        expected = {
            item_no: best
            for item_no, item in enumerate(items)
            if (
                best := reference_best_matches(
                    normalize_text(item), f" {normalize_text(text)} ", rule
                )
            )
        }
        assert [(match[0], match[2]) for match in matches] == [
            (i, edits) for i, (edits, _) in expected.items()
        ]
        for item_no, item_start, *_ in matches:
            assert (
                len(normalize_text(items[item_no][:item_start] + "x")) - 1
                in expected[item_no][1]
            )
    assert 5 < sum(map(bool, actual)) < len(texts)


@pytest.mark.parametrize("length", [50, 64, 105, 149])
def test_finds_item_substring_at_every_offset(length):
    item = normalize_text(generate_text(70, 7)).replace(" ", "")[:224]
    starts = range(len(item) - length + 1)
    texts = [f"000{item[start : start + length]}000" for start in starts]
    actual = PassageIndex([item], MatchRule()).search(pa.array(texts))
    assert actual == [[(0, start, 0, 3 + length)] for start in starts]


@pytest.mark.parametrize(("typos", "expected"), [(8, [(0, 0, 8, 81)]), (9, [])])
def test_longer_passage_allows_more_consecutive_edits(typos, expected):
    item = normalize_text(generate_text(30, 8)).replace(" ", "")[:81]
    text = item[:36] + "0" * typos + item[36 + typos :]
    assert PassageIndex([item], MatchRule()).search(pa.array([text])) == [expected]


def test_drops_document_quoting_middle_of_item(spark):
    item = normalize_text(generate_text(70, 7))[:224]
    texts = [
        f"{generate_text(20, 1)} {quote} {generate_text(20, 2)}"
        for quote in (item[25:130], item[25:55])
    ]
    assert_rows_equal(
        drop_contaminated(documents(spark, texts), benchmark(spark, [item])).select(
            "doc_id"
        ),
        [(1,)],
    )


def test_matching_ignores_case_and_punctuation_and_respects_document_boundaries(spark):
    item = "Which of the four moons is larger than the planet Mercury"
    noisy_text = "😀 " + item.upper().replace(" ", "!! ")
    docs = documents(spark, [noisy_text + "? No.", item[:30], item[30:]])
    actual = find_benchmark_passages(docs, benchmark(spark, [item]))
    assert_rows_equal(actual, [(0, 0, 0, 0, len(noisy_text))])


def test_multi_block_benchmark_yields_same_matches(spark, medium_data, given_documents):
    items = spark.read.parquet(f"{medium_data}/benchmark.parquet")
    expected = find_benchmark_passages(given_documents, items)
    assert_rows_equal(
        find_benchmark_passages(given_documents, items.union(items), block_chars=4000),
        expected,
    )


def test_report_flags_documents_containing_benchmark_items(
    spark, medium_data, given_documents
):
    items = (
        spark.read.parquet(f"{medium_data}/benchmark.parquet")
        .orderBy("item_id")
        .collect()
    )
    texts = {row.doc_id: row.text.casefold() for row in given_documents.collect()}
    item_ids_by_doc = {
        doc_id: [item.item_id for item in items if item.text.casefold() in text]
        for doc_id, text in texts.items()
    }
    report = contamination_report(spark, medium_data).drop("fewest_edits")
    assert_rows_equal(
        report,
        [
            (doc_id, bool(item_ids), item_ids)
            for doc_id, item_ids in item_ids_by_doc.items()
        ],
    )


def test_drops_only_rows_whose_own_text_is_contaminated(spark, awkward_documents):
    leaks = [
        generate_text(50, 4),
        generate_text(50, 5),
        generate_text(30_000, 2)[-150:],
    ]
    items = benchmark(spark, [*leaks, None, "", "same line"])
    clean_rows = [
        row
        for row in awkward_documents.collect()
        if not any(leak in (row.text or "") for leak in leaks)
    ]
    assert_rows_equal(drop_contaminated(awkward_documents, items), clean_rows)
    report = contamination_report(
        spark, {"documents": awkward_documents, "benchmark": items}
    )
    assert report.count() == awkward_documents.count()


def test_empty_benchmark_drops_no_rows(spark, awkward_documents):
    assert_rows_equal(
        drop_contaminated(awkward_documents, benchmark(spark, [])), awkward_documents
    )


def test_rejects_rule_that_makes_qgram_filter_lossy():
    with pytest.raises(ValueError, match="intact"):
        MatchRule(error_rate=0.2)
