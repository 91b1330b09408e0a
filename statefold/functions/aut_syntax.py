"""Parse and format lines of the AUT text format.

A line is blank, a header ``des (initial,edge count,state count)``, an edge ``(src,"label",dst)`` or
malformed. Any token may be padded with ASCII whitespace, and numbers must fit in a signed 64-bit integer.
A quoted label extends from the first quote to the last, with no escaping. An unquoted label is trimmed
and cannot contain commas or quotes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    col,
    concat,
    format_string,
    length,
    lit,
    substring_index,
    when,
)

BLANK = "blank"
HEADER = "header"
EDGE = "edge"
MALFORMED = "malformed"

WHITE_SPACE = " \t\n\x0b\f\r"

# Full-line patterns. Possessive quantifiers keep matching linear-time on long runs of whitespace.
BLANK_LINE = r"\A\s*+\z"
HEADER_LINE = r"\A\s*+des\s*+\(\s*+\d++\s*+,\s*+\d++\s*+,\s*+\d++\s*+\)\s*+\z"
EDGE_LINE = r'(?s)\A\s*+\(\s*+\d++\s*+,\s*+(?:".*"\s*+|[^",]*+),\s*+\d++\s*+\)\s*+\z'


def classify_line(text: Column) -> Column:
    """Return the line type of ``text`` based on syntax alone, without checking numbers for overflow."""
    return (
        when(text.rlike(EDGE_LINE), EDGE)
        .when(text.rlike(HEADER_LINE), HEADER)
        .when(text.rlike(BLANK_LINE), BLANK)
        .otherwise(MALFORMED)
    )


def parse_line_fields(text: Column) -> tuple[Column, Column, Column]:
    """Split a header or edge line at its first and last comma into three trimmed fields."""
    head = substring_index(text, ",", 1)
    tail = substring_index(text, ",", -1)
    middle = text.substr(
        length(head) + 2, length(text) - length(head) - length(tail) - 2
    )
    trim_chars = lit(WHITE_SPACE)
    return (
        btrim(substring_index(head, "(", -1), trim_chars),
        btrim(middle, trim_chars),
        btrim(substring_index(tail, ")", 1), trim_chars),
    )


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes, if any, from the label field of an edge line."""
    return when(
        field.startswith('"'), field.substr(lit(2), length(field) - 2)
    ).otherwise(field)


def has_line_break(label: str = "label") -> Column:
    """Return whether the label contains a newline or carriage return."""
    return col(label).contains("\n") | col(label).contains("\r")


def format_header_line(
    initial: str = "initial", n_edges: str = "n_edges", n_states: str = "n_states"
) -> Column:
    """Format the given columns as the header line ``des (initial,n_edges,n_states)``."""
    return format_string("des (%d,%d,%d)", initial, n_edges, n_states)


def format_edge_line(quoted: bool = True) -> Column:
    """Format the ``src``, ``label`` and ``dst`` columns as ``(src,"label",dst)``, or ``(src,label,dst)`` if unquoted."""
    quote = '"' if quoted else ""
    return concat(
        lit("("), "src", lit(f",{quote}"), "label", lit(f"{quote},"), "dst", lit(")")
    )
