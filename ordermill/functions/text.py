"""Cleaning and comparing text fields."""

from __future__ import annotations

from collections.abc import Collection, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    btrim,
    call_function,
    coalesce,
    lit,
    sha2,
    substring,
    unhex,
    when,
)

# Characters trimmed from fields: Unicode White_Space and the separators U+001C to U+001F.
WHITE_SPACE = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Tokens that spreadsheets and DataFrame libraries write to CSV for missing values.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def trim_white_space(text: Column) -> Column:
    """Trim leading and trailing whitespace. Spark's default ``trim`` removes only U+0020.

    Trimming by a character set is slow, so it is skipped when both ends are visible ASCII.
    """
    last_byte = substring(text.cast("binary"), -1, 1)
    is_trimmed = text.between("!", "~") & last_byte.between(b"!", b"~")
    return when(is_trimmed, text).otherwise(btrim(text, lit(WHITE_SPACE)))


def clean_text(value: Column) -> Column:
    """Cast ``value`` to a trimmed string, returning null if it is blank."""
    trimmed = trim_white_space(value.cast("string"))
    # Referencing the trim twice in the condition makes it a common subexpression, which Spark
    # compiles to a separate method. Ten inlined trims would exceed the JIT's method size limit.
    return when(trimmed.isNotNull() & (trimmed != ""), trimmed)


def is_in(text: Column, allowed: Collection[str] | Column) -> Column:
    """Check whether ``text`` is in a fixed set or an array column. Never returns null."""
    if isinstance(allowed, Column):
        found = array_contains(allowed, text)
    else:
        found = text.isin(list(allowed))
    return coalesce(found, lit(False))


def digest(columns: Iterable[Column]) -> Column:
    """Compute the 32-byte SHA-256 digest of a sequence of string columns.

    The bytes FE and FF never occur in UTF-8, so they are an unambiguous null marker and separator.
    """
    null_marker, separator = (lit(byte).cast("string") for byte in (b"\xfe", b"\xff"))
    joined = call_function(
        "concat_ws", separator, *(coalesce(col, null_marker) for col in columns)
    )
    return unhex(sha2(joined, 256))
