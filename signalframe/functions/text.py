"""Strict CSV field parsing and reversible escaping for names written to files."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's casts also accept padding, partial dates, "NaN" and "inf", so fields must match these patterns first.
_DATE_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"
_NUMBER_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"

# Percent-encodings for characters that are unsafe in a one-name-per-line file. The escape character must come first.
_LINE_ESCAPES = (
    ("%", "%25"),
    ("\0", "%00"),
    ("\n", "%0A"),
    ("\r", "%0D"),
    ("\ufeff", "%EF%BB%BF"),
)


def parse_date(field: Column) -> Column:
    """Parse a yyyy-MM-dd calendar date, returning null if invalid."""
    return F.when(field.rlike(_DATE_PATTERN), field.try_cast("date"))


def parse_number(field: Column) -> Column:
    """Parse a finite decimal number as a double, returning null if invalid."""
    value = F.when(field.rlike(_NUMBER_PATTERN), field).try_cast("double")
    return F.nullif(F.nullif(value, F.lit(math.inf)), F.lit(-math.inf))


def parse_whole_number(field: Column) -> Column:
    """Parse an integral value such as 1200 or 1200.0 as a bigint, returning null otherwise."""
    value = F.when(field.rlike(_NUMBER_PATTERN), field).try_cast("decimal(38,19)")
    int_value = value.try_cast("bigint")
    return F.when(int_value.cast("decimal(38,19)") == value, int_value)


def escape_line(name: Column) -> Column:
    """Percent-encode ``name`` so it can be written on a single line. Ordinary names are unchanged."""
    for character, code in _LINE_ESCAPES:
        name = F.replace(name, F.lit(character), F.lit(code))
    return name


def unescape_line(line: Column) -> Column:
    """Decode a line escaped by :func:`escape_line`."""
    for character, code in reversed(_LINE_ESCAPES):
        line = F.replace(line, F.lit(code), F.lit(character))
    return line


def quote_field(field: Column) -> Column:
    """Quote a CSV field if it is empty or contains a comma or a quote."""
    quoted = F.concat(F.lit('"'), F.replace(field, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(field.rlike(r'[,"]|\A\z'), quoted).otherwise(field)


def unquote_field(field: Column) -> Column:
    """Remove the quoting applied by :func:`quote_field`."""
    return F.replace(F.regexp_replace(field, r'\A"|"\z', ""), F.lit('""'), F.lit('"'))
