"""Parsing for the edge-list text format.

A line is skipped if it is blank or its very first character is ``#``. Any other line is split on
Unicode whitespace. It is an edge if its first two tokens are signed 64-bit decimal integers, and
malformed otherwise. Additional tokens are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    expr,
    inline,
    regexp_extract,
    struct,
    substring_index,
    when,
)

IS_EDGE = "kind = 'edge'"
IS_MALFORMED = "kind IN ('too_few_tokens', 'not_integer', 'out_of_range')"

# (?U) makes \s match Unicode whitespace. Possessive quantifiers keep matching linear on long lines.
_ANY_TOKEN = r"(?U)\S"
_TWO_TOKENS = r"(?U)^\s*+\S++\s++\S"
_TWO_INTEGERS = r"(?U)^\s*+([+-]?[0-9]++)\s++([+-]?[0-9]++)(?!\S)"

# Fast path: most lines are two numbers separated by one tab or space, and can be split at half the cost.
_PLAIN_EDGE = r"^[0-9]++[\t ][0-9]++\z"


def has_content(line: Column) -> Column:
    """Return whether a line is neither blank nor a comment."""
    return line.rlike(_ANY_TOKEN) & ~line.startswith("#")


def classify_lines(lines_df: DataFrame) -> DataFrame:
    """Parse ``line_text``, adding ``src``, ``dst`` and ``kind``.

    ``kind`` is ``edge``, ``blank``, ``comment``, or the reason why the line is malformed:
    ``too_few_tokens``, ``not_integer`` or ``out_of_range``. Only edges have both ``src`` and ``dst`` non-null.
    """
    line = col("line_text")
    endpoints = when(
        line.rlike(_PLAIN_EDGE),
        _to_edge_struct(_extract_plain_token(line, 1), _extract_plain_token(line, -1)),
    ).when(
        ~line.startswith("#"),
        _to_edge_struct(
            *(regexp_extract(line, _TWO_INTEGERS, group) for group in (1, 2))
        ),
    )
    kind = (
        when(expr("src IS NOT NULL AND dst IS NOT NULL"), "edge")
        .when(line.startswith("#"), "comment")
        .when(~line.rlike(_ANY_TOKEN), "blank")
        .when(~line.rlike(_TWO_TOKENS), "too_few_tokens")
        .when(~line.rlike(_TWO_INTEGERS), "not_integer")
        .otherwise("out_of_range")
    )
    # The inline generator blocks predicate pushdown, so downstream filters cannot re-evaluate the regexes.
    return lines_df.select("*", inline(array(endpoints))).withColumn("kind", kind)


def _extract_plain_token(line: Column, token_index: int) -> Column:
    return substring_index(substring_index(line, "\t", token_index), " ", token_index)


def _to_edge_struct(src_token: Column, dst_token: Column) -> Column:
    return struct(
        src_token.try_cast("bigint").alias("src"),
        dst_token.try_cast("bigint").alias("dst"),
    )
