"""Column expressions for parsing a single CSV line.

``from_csv`` pads or truncates lines to fit a schema. Ingestion needs the actual field count, so lines
are split here instead. A quote opens a quoted value only at the start of a field, embedded quotes
are escaped by doubling, and an unclosed quote extends to the end of the line.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    left,
    length,
    lit,
    lower,
    ltrim,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    split,
    transform,
    trim,
    when,
)

_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf',((?:"{_QUOTED_TEXT_PATTERN})?+[^,]*+)'
_QUOTED_FIELD_PATTERN = rf'(?s)\A"({_QUOTED_TEXT_PATTERN})"?(.*)'


def is_blank(line: Column) -> Column:
    """Check whether the line is empty or contains only spaces, ignoring the line ending."""
    return ltrim(line).isin("", "\r")


def strip_carriage_return(text: Column) -> Column:
    """Strip the trailing CR of a CRLF ending from a line or its last field."""
    return when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Lines without quotes skip the quote-aware regex."""
    return when(line.contains('"'), _split_quoted_fields(line)).otherwise(
        split(line, ",")
    )


def count_fields(line: Column) -> Column:
    """Count the fields in a line. For lines without quotes, count commas to avoid splitting."""
    comma_count = octet_length(line) - octet_length(replace(line, lit(",")))
    return when(line.contains('"'), size(_split_quoted_fields(line))).otherwise(
        comma_count + 1
    )


def unquoted(field: Column) -> Column:
    unescaped = replace(
        regexp_extract(field, _QUOTED_FIELD_PATTERN, 1), lit('""'), lit('"')
    )
    suffix = regexp_extract(field, _QUOTED_FIELD_PATTERN, 2)
    return when(field.startswith('"'), concat(unescaped, suffix)).otherwise(field)


def parse_header_names(line: Column) -> Column:
    """Parse a header line into column names, trimmed and lowercased for comparison."""
    return transform(
        split_fields(strip_carriage_return(line)),
        lambda field: lower(trim(unquoted(field))),
    )


def may_be_header(line: Column, first_column: str) -> Column:
    """Cheaply prefilter for headers starting with ``first_column``, however quoted, with few false positives."""
    return line.rlike(r'(?iu)\A[ "]*+' + '"?'.join(map(re.escape, first_column)))


def _split_quoted_fields(line: Column) -> Column:
    return regexp_extract_all(concat(lit(","), line), lit(_FIELD_PATTERN))
