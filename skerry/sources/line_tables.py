"""Parse, profile and export edge lists ingested as a table of raw lines ``(line_id, file_path, line_text)``."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from skerry.functions.edge_text import IS_EDGE, IS_MALFORMED, classify_lines
from skerry.plans.frames import create_local_df

_READABLE_NAME_LENGTH = 80


def parse_edges(lines_df: DataFrame) -> DataFrame:
    """Return ``(line_id, file_path, src, dst)`` for each valid edge line."""
    return (
        classify_lines(lines_df)
        .where(IS_EDGE)
        .selectExpr("line_id", "file_path", "src", "dst")
    )


def find_malformed_lines(lines_df: DataFrame) -> DataFrame:
    """Return ``(line_id, file_path, line_text, reason)`` for lines that are not edges, comments or blank."""
    return (
        classify_lines(lines_df)
        .where(IS_MALFORMED)
        .selectExpr("line_id", "file_path", "line_text", "kind AS reason")
    )


def load_with_quarantine(lines_df: DataFrame, output_dir: str) -> DataFrame:
    """Write edges to ``<output_dir>/edges`` and malformed lines to ``<output_dir>/quarantine``; return the latter."""
    parse_edges(lines_df).write.parquet(f"{output_dir}/edges")
    malformed_df = find_malformed_lines(lines_df)
    malformed_df.write.parquet(f"{output_dir}/quarantine")
    return lines_df.sparkSession.read.schema(malformed_df.schema).parquet(
        f"{output_dir}/quarantine"
    )


def profile_files(lines_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Count lines by kind for every ``file_path`` that appears in ``lines_df`` or ``catalog_df``."""
    catalog_entries_df = catalog_df.selectExpr(
        "file_path", "bigint(NULL) AS line_id", "'listing' AS kind"
    )
    return (
        classify_lines(lines_df)
        .selectExpr("file_path", "line_id", "kind")
        .unionByName(catalog_entries_df)
        .groupBy("file_path")
        .agg(
            expr("bool_or(kind = 'listing') AS catalogued"),
            expr("count_if(kind = 'blank') AS blank_lines"),
            expr("count_if(kind = 'comment') AS comment_lines"),
            expr(f"count_if({IS_MALFORMED}) AS malformed_lines"),
            expr(f"count_if({IS_EDGE}) AS edges"),
            expr(f"min(IF({IS_MALFORMED}, line_id, NULL)) AS first_malformed_id"),
        )
    )


def export_files(
    lines_df: DataFrame, file_paths: Iterable[str], output_dir: str
) -> dict[str, str]:
    """Write the lines of the given files as text, without a shuffle, and return each file's output path.

    Each file becomes a directory of part files directly under the new ``output_dir``, whatever characters its
    ``file_path`` contains. No output is created for a file with no lines.
    """
    partition_names = {
        path: f"{index}-{re.sub(r'[^A-Za-z0-9.]+', '_', path)[-_READABLE_NAME_LENGTH:]}"
        for index, path in enumerate(sorted(set(file_paths)))
    }
    files_df = create_local_df(
        lines_df.sparkSession, partition_names.items(), "file_path string, file string"
    )
    # Text readers strip a byte-order mark at the start of a file. Prepending a space preserves the line's tokens.
    text_col = when(
        col("line_text").startswith("\ufeff"), expr("' ' || line_text")
    ).otherwise(col("line_text"))
    lines_df.join(files_df, "file_path").select("file", text_col).write.partitionBy(
        "file"
    ).text(output_dir)
    return {path: f"{output_dir}/file={name}" for path, name in partition_names.items()}
