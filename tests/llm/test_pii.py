"""Tests for PII detection against reference regexes. All addresses and numbers are synthetic test data."""

import random
import re
from hashlib import sha256

import pytest

from orderloom.llm.pii import find_pii, redact_pii
from orderloom.llm.queries import personal_data_report
from tests.comparing import assert_rows_equal, physical_plan
from tests.llm.corpus import documents


def extract_digits(value):
    return [int(character) for character in value if character.isdigit()]


def is_card(value):
    weighted_digits = [
        digit * (1 + i % 2) for i, digit in enumerate(reversed(extract_digits(value)))
    ]
    return (
        12 <= len(weighted_digits) <= 19
        and sum(sum(divmod(number, 10)) for number in weighted_digits) % 10 == 0
    )


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: all(int(octet) <= 255 for octet in value.split(".")),
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_report(doc_id, text):
    """Return PII counts and a span digest. Text without a dot skips the email and IP regexes, which take minutes on a long word."""
    spans = sorted(
        (match.start(), kind_index, match.end(), kind)
        for kind_index, (kind, (pattern, is_valid)) in enumerate(
            REFERENCE_PII_RULES.items()
        )
        if "." in text or kind in ("card", "phone")
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    )
    serialized = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in spans)
    return (
        doc_id,
        *(sum(span[3] == kind for span in spans) for kind in REFERENCE_PII_RULES),
        sha256(serialized.encode()).hexdigest(),
    )


def assert_matches_reference(spark, docs):
    actual = personal_data_report(spark, {"documents": docs}).drop("spans")
    assert_rows_equal(
        actual, [reference_report(row.doc_id, row.text or "") for row in docs.collect()]
    )


def test_report_and_redaction_handle_edge_case_rows(spark, awkward_documents):
    assert_matches_reference(spark, awkward_documents)
    assert_rows_equal(redact_pii(awkward_documents), awkward_documents)


def test_report_matches_reference_and_redaction_avoids_udfs_and_shuffles(
    spark, given_documents
):
    assert_matches_reference(spark, given_documents)
    assert not re.search(
        "Python|Arrow|Exchange", physical_plan(redact_pii(given_documents))
    )


def test_adjacent_and_overlapping_spans_match_reference(spark):
    fragments = [
        "a@b.c",
        "_x",
        "@",
        ".",
        "-",
        " ",
        "+",
        "(",
        ")",
        "1",
        "00",
        "256",
        "1.2.3.4",
        "é",
        "😀",
        "\n",
    ]
    fragments += [
        "4111 1111 1111 1111",
        "000000000000",
        "+1 (202) 555-0100",
        "99999999999.1.1.1",
        "0000000000001.1.1.1",
    ]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 14))) for _ in range(3000)]
    long_texts = [
        "1 " * 20_000,
        "a@b" + ".c" * 20_000,
        "+1" + "(" * 20_000,
        "x@y.z 1.2.3.4, " * 5000,
    ]
    assert_matches_reference(spark, documents(spark, texts + long_texts))


CASES = {
    "pay DE89 3704 0044 0532 0130 00 NOW": [("iban", 0.9)],
    "bank GB82WEST12345698765432": [("iban", 1.0)],
    "bank GB83WEST12345698765432": [],
    "card 4111-1111-1111-1111": [("card", 1.0)],
    "order 4111-1111-1111-1111": [("card", 0.6)],
    "card 4111-1111-1111-1112": [],
    "version 10.0.0.1": [("ip", 0.5)],
    "SSN 219-09-9999": [("ssn", 0.8)],
    "SSN 666-09-9999": [],
    "invoice 219-09-9999": [],
    "call (202) 555-0100": [("local_phone", 0.6)],
    "recall (202) 555-0100": [],
    "call" + " " * 50 + "(202) 555-0100": [],
    "call +1 (202) 555-0100": [("phone", 1.0)],
    "routing 123456780": [("routing_number", 0.6)],
    "routing 123456789": [],
}


@pytest.fixture(scope="module")
def found(spark):
    return find_pii(documents(spark, list(CASES))).collect()


@pytest.mark.parametrize("text", CASES)
def test_validates_checksums_and_scores_by_context(found, text):
    assert [
        (row.kind, row.score) for row in found if row.doc_id == list(CASES).index(text)
    ] == CASES[text]


def test_fully_redacts_overlapping_spans(spark):
    docs = documents(spark, ["😀 ann@10.0.0.1 and 4111111111111111@example.org.", None])
    assert_rows_equal(
        redact_pii(docs).select("text"), [("😀 [EMAIL] and [EMAIL].",), (None,)]
    )
