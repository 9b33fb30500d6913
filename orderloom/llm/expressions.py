"""Column expressions for text spans. They require no shuffle and run in near-linear time in the text length."""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The UTF-32 decoder strips one leading byte order mark, so prepend one to each slice to preserve its content.
BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Using it directly in a lambda would evaluate it per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def total(numbers: Column) -> Column:
    """Sum an array of integers."""
    return F.aggregate(numbers, F.lit(0), lambda acc, x: acc + x)


def prefix_scan(
    numbers: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Compute an inclusive scan (prefix sums by default) of non-negative numbers, doubling the stride each pass."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            acc, lambda x, i: combine(x, F.coalesce(F.get(acc, i - stride), F.lit(0)))
        )

    def scan(values: Column) -> Column:
        last_step = F.log2(F.greatest(F.size(values), F.lit(1))).cast("int")
        return F.aggregate(F.sequence(F.lit(0), last_step), values, scan_step)

    return let(numbers, scan)


def find_regex_matches(text: Column, pattern: str, context_chars: int) -> Column:
    """Return the leftmost non-overlapping matches of ``pattern``, which must not match the empty string.

    Each match has ``start``, ``end`` and ``value``, plus ``before`` and ``after`` context, truncated at
    ``context_chars`` or at the adjacent match.
    """

    def build_matches(values: Column, gaps: Column) -> Column:
        ends = prefix_scan(
            F.transform(values, lambda value, i: F.length(gaps[i]) + F.length(value))
        )
        return F.transform(
            ends,
            lambda end, i: F.struct(
                (end - F.length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                F.right(gaps[i], F.lit(context_chars)).alias("before"),
                F.left(gaps[i + 1], F.lit(context_chars)).alias("after"),
            ),
        )

    def locate_matches(values: Column) -> Column:
        return let(
            F.when(F.size(values) > 0, F.split(text, pattern)),
            lambda gaps: build_matches(values, gaps),
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace text spans, which must be sorted by ``start``. Overlapping spans merge and use the first replacement."""

    # Slicing UTF-8 requires a scan from the start of the string. UTF-32 is fixed-width, so it allows random access.
    def substr(utf32: Column, start: Column, end: Column) -> Column:
        return F.decode(
            F.concat(
                F.lit(BYTE_ORDER_MARK),
                F.substring(utf32, 4 * start + 1, 4 * (end - start)),
            ),
            "UTF-32",
        )

    def rewrite(bound_spans: Column, utf32: Column) -> Column:
        def join_segments(max_ends: Column) -> Column:
            def build_segment(span: Column, i: Column) -> Column:
                pos = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
                return F.when(
                    span["start"] >= pos,
                    F.concat(substr(utf32, pos, span["start"]), replacement(span)),
                )

            suffix = substr(utf32, F.element_at(max_ends, -1), F.length(text))
            return F.concat(
                F.array_join(F.transform(bound_spans, build_segment), ""), suffix
            )

        return let(prefix_scan(bound_spans["end"], F.greatest), join_segments)

    def apply_replacements(bound_spans: Column) -> Column:
        rewritten = let(
            F.encode(text, "UTF-32"), lambda utf32: rewrite(bound_spans, utf32)
        )
        return F.when(F.size(bound_spans) > 0, rewritten).otherwise(text)

    return let(spans, apply_replacements)
