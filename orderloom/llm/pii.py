"""PII detection and redaction using only column expressions.

For each kind of PII, a regex finds candidate spans, a validator checks them, and context words raise or lower
their score. The patterns use possessive quantifiers and lookbehinds to prevent catastrophic backtracking and
stack overflows. No shuffle is required.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.expressions import let, find_regex_matches, replace_spans, total

MIN_SCORE = 0.5
CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.3
CONTEXT_PENALTY = 0.2

# Context words that suggest a nearby number or address is not PII.
NEGATIVE_CONTEXT_WORDS = "example|sample|dummy|test|version|release|build|serial|invoice|order|tracking|sku|isbn"

SPANS_TYPE = (
    "array<struct<start: int, kind_no: int, end: int, kind: string, score: double>>"
)

# Country codes grouped by IBAN length.
IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB PL",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT",
}


def passes_luhn(value: Column) -> Column:
    """Check whether the digits in a value pass the Luhn (mod 10) checksum."""

    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    return total(F.transform(F.reverse(_extract_digits(value)), weight_digit)) % 10 == 0


def passes_mod_97(iban: Column) -> Column:
    """Check whether an IBAN passes the mod 97 checksum.

    The remainder must be 1 after moving the first four characters to the end and mapping A-Z to 10-35.
    """

    def update_remainder(remainder: Column, character: Column) -> Column:
        number = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(number < 10, 10).otherwise(100) + number) % 97

    rotated = F.concat(F.substr(iban, F.lit(5)), F.left(iban, F.lit(4)))
    return (
        F.aggregate(
            F.regexp_extract_all(rotated, F.lit("[A-Z0-9]"), 0),
            F.lit(0),
            update_remainder,
        )
        == 1
    )


def _extract_digits(value: Column) -> Column:
    return F.regexp_extract_all(value, F.lit("[0-9]"), 0).cast("array<int>")


def _has_digit_count(value: Column, min_digits: int, max_digits: int) -> Column:
    return F.length(F.regexp_replace(value, "[^0-9]", "")).between(
        min_digits, max_digits
    )


def _is_ip(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_issued_ssn(value: Column) -> Column:
    return ~value.rlike("^(000|666|9)|-00-|-0000$")


def _is_routing_number(value: Column) -> Column:
    weighted_digits = F.transform(
        _extract_digits(value), lambda digit, index: digit * F.lit([3, 7, 1])[index % 3]
    )
    return total(weighted_digits) % 10 == 0


def _iban_pattern() -> str:
    """Build an IBAN regex with an exact length per country, so a match cannot extend into the next word."""
    alternatives = [
        f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
        for length, countries in IBAN_COUNTRIES_BY_LENGTH.items()
    ]
    return rf"(?=[A-Z]{{2}}[0-9])\b(?:{'|'.join(alternatives)})\b"


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of PII. ``hint`` is a cheap prefilter regex that must match before ``pattern`` runs."""

    kind: str
    hint: str
    pattern: str
    is_valid: Callable[[Column], Column]
    score: float
    context_words: str


# Kinds with a base score of 0.7 or more are reported in any context. Those below 0.5 need a context word nearby.
RECOGNIZERS = (
    Recognizer(
        "email",
        hint="@",
        pattern=r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        is_valid=F.isnotnull,
        score=0.8,
        context_words="e-?mail|mailto|contact|courriel|correo|kontakt",
    ),
    Recognizer(
        "ip",
        hint=r"[0-9]\.[0-9]",
        pattern=r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        is_valid=_is_ip,
        score=0.7,
        context_words="ip|address|host|client|server|login|adresse",
    ),
    Recognizer(
        "card",
        hint="[0-9][0-9 -]{11}",
        pattern="[0-9](?:[ -]?[0-9])++",
        is_valid=lambda value: _has_digit_count(value, 12, 19) & passes_luhn(value),
        score=0.8,
        context_words="card|credit|debit|visa|mastercard|amex|cvv|carte|tarjeta|kreditkarte",
    ),
    Recognizer(
        "phone",
        hint=r"\+[0-9]",
        pattern=r"\+[0-9][ ().0-9-]+[0-9]",
        is_valid=lambda value: _has_digit_count(value, 9, 15),
        score=0.7,
        context_words="phone|tel|call|mobile|cell|fax|téléphone|teléfono|telefon",
    ),
    Recognizer(
        "iban",
        hint="[A-Z][A-Z][0-9][0-9]",
        pattern=_iban_pattern(),
        is_valid=passes_mod_97,
        score=0.9,
        context_words="iban|account|bank|transfer|compte|cuenta|konto",
    ),
    Recognizer(
        "ssn",
        hint="-[0-9][0-9]-",
        pattern=r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        is_valid=_is_issued_ssn,
        score=0.5,
        context_words="ssn|social security|taxpayer",
    ),
    Recognizer(
        "routing_number",
        hint="[0-9][0-9]{8}",
        pattern=r"(?<![\w.-])[0-9]{9}(?![\w-])",
        is_valid=_is_routing_number,
        score=0.3,
        context_words="routing|aba|bank|wire",
    ),
    Recognizer(
        "local_phone",
        hint="[0-9][ .-][0-9]{4}",
        pattern=r"(?=[(2-9])(?<![\w+.-])(?<![0-9] )(?:\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}[ .-])[0-9]{3}[ .-][0-9]{4}\b",
        is_valid=lambda value: _extract_digits(value)[3] >= 2,
        score=0.3,
        context_words="phone|tel|call|mobile|cell|fax",
    ),
)


def detect_pii_spans(
    text: Column,
    min_score: float = MIN_SCORE,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> Column:
    """Return validated PII spans scoring at least ``min_score``, sorted by ``start`` and then by recognizer order.

    Each span also has ``end``, ``kind`` and ``score``. Matches of the same kind are leftmost and non-overlapping,
    and substrings of a match that fails validation are not retried. Spans of different kinds may overlap.
    Null text returns an empty array.
    """
    empty_spans = F.array().cast(SPANS_TYPE)
    spans_by_kind = [
        F.when(
            text.rlike(recognizer.hint),
            _find_scored_spans(text, recognizer, kind_index),
        ).otherwise(empty_spans)
        for kind_index, recognizer in enumerate(recognizers)
    ]
    return F.sort_array(
        F.filter(F.concat(*spans_by_kind), lambda span: span["score"] >= min_score)
    )


def find_pii(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Return one row per PII span in ``text``, with ``doc_id``, ``kind``, ``start``, ``end`` and ``score``.

    Duplicate input rows produce duplicate spans. Other columns are ignored.
    """
    spans = docs.select("doc_id", F.inline(detect_pii_spans(F.col("text"), min_score)))
    return spans.select("doc_id", "kind", "start", "end", "score")


def redact_pii(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    All rows and columns are preserved, and null text stays null.
    """
    text = F.col("text")
    redacted = replace_spans(
        text,
        detect_pii_spans(text, min_score),
        lambda span: F.format_string("[%S]", span["kind"]),
    )
    return docs.withColumn("text", redacted)


def _find_scored_spans(text: Column, recognizer: Recognizer, kind_index: int) -> Column:
    def compute_score(context: Column) -> Column:
        bonus = F.when(
            context.rlike(rf"(?iU)\b(?:{recognizer.context_words})\b"), CONTEXT_BONUS
        ).otherwise(0.0)
        penalty = F.when(
            context.rlike(rf"(?iU)\b(?:{NEGATIVE_CONTEXT_WORDS})\b"), CONTEXT_PENALTY
        ).otherwise(0.0)
        return F.least(F.round(recognizer.score + bonus - penalty, 2), F.lit(1.0))

    def build_span(match: Column) -> Column:
        return F.struct(
            match["start"].alias("start"),
            F.lit(kind_index).alias("kind_no"),
            match["end"].alias("end"),
            F.lit(recognizer.kind).alias("kind"),
            let(F.concat_ws(" ", match["before"], match["after"]), compute_score).alias(
                "score"
            ),
        )

    candidates = find_regex_matches(text, recognizer.pattern, CONTEXT_CHARS)
    return F.transform(
        F.filter(candidates, lambda match: recognizer.is_valid(match["value"])),
        build_span,
    )
