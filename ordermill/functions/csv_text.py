"""Regex-based parsing of the order file CSV dialect from a string column.

Records end at LF, CR or CRLF, and lines containing only spaces and tabs are skipped. A field that
starts with a double quote may contain commas, line breaks and doubled quotes up to its closing
quote. Other quotes and backslashes are treated as literals.

All quantifiers are possessive, so matching takes linear time and constant stack space for fields
of any length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    format_string,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    replace,
    split,
    transform,
    when,
)

BYTE_ORDER_MARK = "\ufeff"

_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_CLOSED_FIELD = rf'(?:"{_INSIDE_QUOTES}"|(?!"))[^,\r\n]*+'
_FIELD = rf'(?:"{_INSIDE_QUOTES}"?+)?+[^,\r\n]*+'
_BLANK_LINES = r"(?:[ \t]*+[\r\n])*+"

_NEXT_RECORD = (
    rf"\G(?:\A{BYTE_ORDER_MARK})?+{_BLANK_LINES}(?![ \t]*+\z)({_FIELD}(?:,{_FIELD})*+)"
)
_NEXT_FIELD = rf"\G({_FIELD}),"
_CLOSED_RECORD = rf"\A{_CLOSED_FIELD}(?:,{_CLOSED_FIELD})*+\z"
_QUOTED_FIELD = rf'(?s)\A"({_INSIDE_QUOTES})"(.*)'


def split_records(text: Column) -> Column:
    """Split CSV text into records. An unclosed quote extends its record to the end of the text."""
    return regexp_extract_all(text, lit(_NEXT_RECORD), 1)


def is_blank(line: Column) -> Column:
    """Check whether a line has only spaces and tabs, short-circuiting the regex for most lines."""
    return (line < "!") & line.rlike(r"\A[ \t]*+\z")


def has_unclosed_quote(record: Column) -> Column:
    """Check whether ``record`` ends inside a quoted field."""
    return record.contains('"') & ~record.rlike(_CLOSED_RECORD)


def is_well_formed(text: Column, max_fields: Column) -> Column:
    """Check that all quoted fields are closed and no record has more than ``max_fields`` fields."""
    record_pattern = rf"{_CLOSED_FIELD}(?:,{_CLOSED_FIELD}){{0,%1$d}}+"
    text_pattern = (
        rf"\A{BYTE_ORDER_MARK}?+(?:{record_pattern}[\r\n])*+{record_pattern}\z"
    )
    return regexp_like(text, format_string(text_pattern, max_fields - 1))


def split_fields(record: Column) -> Column:
    """Split a record into unquoted fields."""
    fields = regexp_extract_all(concat(record, lit(",")), lit(_NEXT_FIELD), 1)
    unquoted = transform(fields, _unquote)
    return when(record.contains('"'), unquoted).otherwise(split(record, ","))


def _unquote(field: Column) -> Column:
    content = replace(regexp_extract(field, _QUOTED_FIELD, 1), lit('""'), lit('"'))
    suffix = regexp_extract(field, _QUOTED_FIELD, 2)
    return when(field.startswith('"'), concat(content, suffix)).otherwise(field)
