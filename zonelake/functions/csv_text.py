"""Splitting delivered CSV lines into fields with Spark's regex functions.

A line is split at commas outside double quotes. A quoted field loses its outer
quotes and a doubled quote inside it becomes one; a quote left open runs to the
end of the line. Everything stays in the JVM: one ``regexp_extract_all`` finds
the fields and one ``transform`` unquotes them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A field starts at the line start or right after a comma. It is either a closed
# quoted field with any text up to the next comma, a quoted field left open to the
# line end, or plain text up to the next comma. Possessive repeats keep the regex
# engine from recursing once per character of a long field.
_FIELD = r'(?<=^|,)("(?:[^"]|"")*+"[^,]*|"(?:[^"]|"")*+$|[^,]*)'


def strip_line(line: Column) -> Column:
    """Remove one trailing carriage return."""
    return F.regexp_replace(line, r"\r$", "")


def strip_header(line: Column) -> Column:
    """Remove a leading byte-order mark and a trailing carriage return."""
    return F.regexp_replace(strip_line(line), "^\ufeff", "")


def raw_fields(line: Column, sep: str = ",") -> Column:
    """The still-quoted field texts of a line, as ``array<string>``. ``sep`` is one character."""
    return F.regexp_extract_all(line, F.lit(_FIELD.replace(",", f"\\x{{{ord(sep):x}}}")), 1)


def unquote(field: Column) -> Column:
    """Drop a quoted field's outer quotes and turn doubled quotes into one.

    A field opened by a quote and never closed runs to the line end and loses
    its opening quote; any other field (including one with text after its
    closing quote) is kept as it is.
    """
    closed = r'^"((?:[^"]|"")*+)"$'
    opened = r'^"((?:[^"]|"")*+)$'
    return (F.when(field.rlike(closed), _undouble(F.regexp_extract(field, closed, 1)))
            .when(field.rlike(opened), _undouble(F.regexp_extract(field, opened, 1)))
            .otherwise(field))


def _undouble(text: Column) -> Column:
    return F.replace(text, F.lit('""'), F.lit('"'))


def split_fields(line: Column) -> Column:
    """Fields of a CSV line as ``array<string>``, unquoted, no trimming."""
    return F.transform(raw_fields(line), unquote)


def empty_to_null(field: Column) -> Column:
    return F.when(field != F.lit(""), field)
