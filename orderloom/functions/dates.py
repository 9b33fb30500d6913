"""Export date parsing and calendar attributes, independent of the session time zone."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

DateFormats = Sequence[str] | str

EXPORT_DATE_FORMAT = "M/d/yyyy H:mm"
ISO_DATE_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Supported date format tokens and their regex patterns. Year 0 is invalid.
FORMAT_TOKEN_PATTERNS = {
    "yyyy": r"(?!0000)\d{4}",
    **dict.fromkeys(["MM", "dd", "HH", "mm", "ss"], r"\d{2}"),
    **dict.fromkeys(["M", "d", "H"], r"\d{1,2}"),
}


def parse_export_timestamp(
    text: Column | str, formats: DateFormats = EXPORT_DATE_FORMAT
) -> Column:
    """Parse a string as ``timestamp_ntz`` using the first matching format; null for malformed or invalid dates.

    ``try_to_timestamp`` would shift times that fall in a daylight saving gap, and it raises on strings
    that only its legacy parser accepts. Instead, the string is rewritten in ISO order and cast. The
    regex's second alternative discards non-matching input, so that the cast returns null.
    """
    rewrites = map(
        _build_iso_rewrite, [formats] if isinstance(formats, str) else formats
    )
    candidates = [
        F.regexp_replace(text, rf"\A{pattern}\z|(?s).+", replacement)
        for pattern, replacement in rewrites
    ]
    return F.coalesce(
        *(candidate.try_cast("timestamp_ntz") for candidate in candidates)
    )


def _build_iso_rewrite(date_format: str) -> tuple[str, str]:
    """Return the regex and replacement string that rewrite dates from ``date_format`` to ISO order."""
    pattern, group_refs = "", {}
    for match in re.finditer(r"'([^']+)'|([A-Za-z])\2*|.", date_format):
        quoted, letter = match.groups()
        if not letter:
            pattern += rf"\Q{quoted or match[0]}\E"
        elif match[0] in FORMAT_TOKEN_PATTERNS and letter not in group_refs:
            pattern += f"({FORMAT_TOKEN_PATTERNS[match[0]]})"
            group_refs[letter] = f"${len(group_refs) + 1}"
        else:
            raise ValueError(
                f"the date format {date_format} may hold, once each, only {', '.join(FORMAT_TOKEN_PATTERNS)}"
            )
    if not group_refs.keys() >= set("yMd"):
        raise ValueError(
            f"the date format {date_format} needs a year, a month and a day"
        )
    return pattern, "{y}-{M}-{d} {H}:{m}:{s}".format_map(
        dict.fromkeys("Hms", "0") | group_refs
    )


def date_key(date_col: Column | str) -> Column:
    """Return the yyyymmdd integer key for a date or timestamp."""
    return (F.year(date_col) * 10000 + F.month(date_col) * 100 + F.day(date_col)).cast(
        "bigint"
    )


def week_start(date_col: Column | str) -> Column:
    """Return the Monday of the week containing a date or timestamp."""
    return F.date_sub(date_col, F.weekday(date_col))


def calendar_attributes(date_col: Column) -> dict[str, Column]:
    """Return the date dimension columns for a date. Spark's month and day names are always in English."""
    midnight = date_col.cast("timestamp_ntz")
    return {
        "date_key": date_key(date_col),
        "full_date": date_col,
        "year": F.year(date_col),
        "quarter": F.quarter(date_col),
        "month": F.month(date_col),
        "month_name": F.date_format(midnight, "MMMM"),
        "day": F.day(date_col),
        "day_of_week": F.date_format(midnight, "EEEE"),
        "is_weekend": F.weekday(date_col) >= 5,
    }
