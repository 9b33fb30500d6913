"""Column expressions for tokenizing raw CSV lines.

Spark's CSV reader binds fields by position and needs one schema for all files, but each export file
has its own header. These expressions split a line without a schema, so that its fields can be
reordered before Spark parses it.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# A quoted, unquoted or empty field and its trailing comma. Possessive quantifiers avoid stack overflow on long text.
FIELD_PATTERN = r'\G("[^"]*+(?:""[^"]*+)*+"[^,]*+|[^",][^,]*+|),'
QUOTED_PATTERN = r'\A"([^"]*+(?:""[^"]*+)*+)"'

# End-of-line sentinel. The character is outside Latin-1, so it cannot collide with a field value.
END_MARK = "\N{END OF PROOF}"

# Annotations in raw header names, mapped to their replacements in the column name.
HEADER_REMARKS = {"(DateOrders)": "", "(real)": "real", "(scheduled)": "scheduled"}


def append_end_mark(line: Column | str) -> Column:
    """Append ``END_MARK`` as an extra field. After an unclosed quote, it becomes part of the quoted field."""
    return F.concat(line, F.lit(f",{END_MARK}"))


def tokens(line: Column | str) -> Column:
    """Split a line into fields, preserving quotes. The last token is ``END_MARK`` if all quotes are closed."""
    return F.regexp_extract_all(
        F.concat(append_end_mark(line), F.lit(",")), F.lit(FIELD_PATTERN), 1
    )


def has_closed_quotes(line_tokens: Column | str) -> Column:
    """Return whether tokenization reached ``END_MARK``, meaning all quotes are closed."""
    return F.try_element_at(line_tokens, F.lit(-1)).eqNullSafe(END_MARK)


def unquoted(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape its doubled quotes."""
    unescaped = F.replace(
        F.regexp_replace(field, QUOTED_PATTERN, "$1"), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unescaped).otherwise(field)


def parse_header_names(line: Column | str) -> Column:
    """Return the raw names in a header line, including blank ones."""
    return F.transform(F.array_remove(tokens(line), END_MARK), unquoted)


def column_name(raw_name: Column | str) -> Column:
    """Normalize a raw header name, or several newline-separated names, to snake_case."""
    for annotation, replacement in HEADER_REMARKS.items():
        raw_name = F.replace(raw_name, F.lit(annotation), F.lit(replacement))
    underscored = F.regexp_replace(raw_name, r"[^A-Za-z0-9\n]+", "_")
    return F.translate(
        F.regexp_replace(underscored, "(?m)^_|_$", ""), ascii_uppercase, ascii_lowercase
    )


def column_names(header: Column | str) -> Column:
    """Return a header line's column names. Normalizing them as one string is faster than one by one."""
    return F.split(column_name(F.array_join(parse_header_names(header), "\n")), "\n")
