"""Count tokens per section or field from a single encoding of the whole document.

Encoding sections separately gives counts that differ from what a model sees, because tokenization changes at the
boundaries. Instead, the whole document is encoded, each token is mapped to its character span, and these spans are
interval-joined to the sections. A token that overlaps several sections is attributed to exactly one, by ``rule``:

- ``largest``: the section with the largest character overlap, with ties going to the first;
- ``first``: the first overlapping section in list order;
- ``last``: the last overlapping section in list order.

Every function returns one row per input row: ``doc_id``, ``n_tokens``, ``n_crossing`` (tokens that overlap several
sections), ``n_unattributed`` (tokens that overlap no section) and ``sections``, each with its ``name``, ``start``,
``end`` and ``n_tokens``. The section counts and ``n_unattributed`` sum to ``n_tokens``. Null text is treated as
empty, and other columns are ignored. No shuffle is required.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.tasks import (
    broadcast_model,
    expand_ranges,
    apply_text_udf,
    sanitize_text,
)
from orderloom.llm.vocabulary import Vocabulary

ATTRIBUTION_RULES = ("largest", "first", "last")

# These patterns cover the text without gaps: lines include their newline, and sentences their trailing whitespace.
LINE_PATTERN = r"(?P<line>[^\n]*+\n|[^\n]++)"
SENTENCE_PATTERN = r"(?P<sentence>(?=[\s\S])(?:[^.!?\n]++|[.!?]++(?=\S))*+[.!?]*+\s*+)"

SECTION_FIELDS = "name: string, start: bigint, end: bigint"
COUNTS_TYPE = f"""struct<
    n_tokens: bigint, n_crossing: bigint, n_unattributed: bigint,
    sections: array<struct<{SECTION_FIELDS}, n_tokens: bigint>>
>"""

Section = tuple[str | None, int | None, int | None]


@dataclass
class _TokenCounter:
    vocabulary: Vocabulary
    rule: str

    def __post_init__(self) -> None:
        if self.rule not in ATTRIBUTION_RULES:
            raise ValueError(f"the rule must be one of {', '.join(ATTRIBUTION_RULES)}")

    @cached_property
    def encoding(self) -> tiktoken.Encoding:
        ranks = self.vocabulary.ranks
        pattern = self.vocabulary.pattern
        return tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )

    @cached_property
    def characters(self) -> tuple[np.ndarray, np.ndarray]:
        """The number of characters that start in each token and the number it overlaps, indexed by token id."""
        tokens = [token or b" " for token in self.vocabulary.token_bytes.to_pylist()]
        continuation_bytes = bytes(range(0x80, 0xC0))
        chars_started = np.array(
            [len(token.translate(None, continuation_bytes)) for token in tokens]
        )
        return chars_started, chars_started + [
            token[0] in continuation_bytes for token in tokens
        ]

    def count(self, text: str, sections: Sequence[Section]) -> tuple:
        token_ids = self.encoding.encode_to_numpy(text, disallowed_special=())
        chars_started, chars_spanned = self.characters
        token_ends = np.cumsum(chars_started[token_ids])
        token_starts = token_ends - chars_spanned[token_ids]

        spans = [
            (0, 0) if start is None or end is None else (start, end)
            for _, start, end in sections
        ]
        starts, ends = np.array(spans, np.int64).reshape(-1, 2).T
        first_idx = np.searchsorted(token_ends, starts, "right")
        section, token = expand_ranges(
            first_idx,
            np.where(starts < ends, np.searchsorted(token_starts, ends) - first_idx, 0),
        )

        sections_per_token = np.bincount(token, minlength=len(token_ids))
        is_crossing = sections_per_token[token] > 1
        counts = np.bincount(section[~is_crossing], minlength=len(sections))
        section = section[is_crossing]
        token = token[is_crossing]
        overlap = np.minimum(token_ends[token], ends[section]) - np.maximum(
            token_starts[token], starts[section]
        )
        priority_order = np.lexsort(
            [
                {"largest": -overlap, "first": section, "last": -section}[self.rule],
                token,
            ]
        )
        crossing_tokens, best_match_idx = np.unique(
            token[priority_order], return_index=True
        )
        counts += np.bincount(
            section[priority_order[best_match_idx]], minlength=len(sections)
        )

        section_counts = [
            (*fields, n_tokens) for fields, n_tokens in zip(sections, counts.tolist())
        ]
        return (
            len(token_ids),
            len(crossing_tokens),
            len(token_ids) - np.count_nonzero(sections_per_token),
            section_counts,
        )


def count_tokens_by_span(
    docs: DataFrame,
    vocabulary: Vocabulary,
    sections: Column | str = "sections",
    rule: str = "largest",
) -> DataFrame:
    """Count the tokens of ``text`` per section, given as an array of structs of ``name``, ``start`` and ``end``.

    Sections may overlap or leave gaps. A section that is empty, reversed or has a null offset gets no tokens. A null
    array is treated as empty.
    """
    counter = broadcast_model(docs.sparkSession, _TokenCounter(vocabulary, rule))

    def count_chunk(texts: pa.Array, section_lists: pa.Array) -> Iterator[tuple]:
        for text, doc_sections in zip(texts.to_pylist(), section_lists.to_pylist()):
            yield counter.value.count(
                text, [tuple(section.values()) for section in doc_sections or ()]
            )

    spans = F.transform(
        sections,
        lambda section: F.struct(section["name"], section["start"], section["end"]),
    )
    return _unnested(
        docs,
        apply_text_udf(
            count_chunk,
            COUNTS_TYPE,
            "text",
            spans.cast(f"array<struct<{SECTION_FIELDS}>>"),
        ),
    )


def count_tokens_by_pattern(
    docs: DataFrame,
    vocabulary: Vocabulary,
    pattern: str = SENTENCE_PATTERN,
    rule: str = "largest",
) -> DataFrame:
    """Count the tokens of ``text`` per regex match. Each section is named after the capture group that matched it."""
    counter = broadcast_model(docs.sparkSession, _TokenCounter(vocabulary, rule))
    compiled = regex.compile(pattern)

    def count_chunk(texts: pa.Array) -> Iterator[tuple]:
        for text in texts.to_pylist():
            yield counter.value.count(
                text,
                [(match.lastgroup, *match.span()) for match in compiled.finditer(text)],
            )

    return _unnested(docs, apply_text_udf(count_chunk, COUNTS_TYPE, "text"))


def count_tokens_by_field(
    records: DataFrame,
    vocabulary: Vocabulary,
    fields: Sequence[str],
    separator: str = "\n\n",
    rule: str = "largest",
) -> DataFrame:
    """Concatenate ``fields`` with ``separator`` and count the tokens per field. Null fields are treated as empty."""
    values = [sanitize_text(F.col(field).cast("string")) for field in fields]
    sections, start = [], F.lit(0)
    for field, value in zip(fields, values):
        end = start + F.length(value)
        sections.append(
            F.struct(F.lit(field).alias("name"), start.alias("start"), end.alias("end"))
        )
        start = end + len(separator)
    docs = records.select(
        "doc_id",
        F.concat_ws(separator, *values).alias("text"),
        F.array(*sections).alias("sections"),
    )
    return count_tokens_by_span(docs, vocabulary, "sections", rule)


def _unnested(docs: DataFrame, counts: Column) -> DataFrame:
    return docs.select("doc_id", counts.alias("counts")).select("doc_id", "counts.*")
