"""Read and write edge-list text files in the format defined by ``skerry.functions.edge_text``."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, expr, lit

from skerry.functions.edge_text import IS_EDGE, IS_MALFORMED, classify_lines
from skerry.operators.edges import drop_null_edges
from skerry.plans import files
from skerry.plans.frames import create_local_df, ensure_min_partitions, union_all
from skerry.plans.scratch import StoredFrame, store

log = logging.getLogger(__name__)

_UNSPLITTABLE_EXTENSIONS = (".gz", ".zst", ".lz4", ".snappy", ".deflate")
_MALFORMED_LINE = f"IF({IS_MALFORMED}, line_text, NULL) AS malformed"


class EdgeListError(ValueError):
    """Raised when an edge list is missing, cannot be fully read, has no lines or contains a malformed line."""


@dataclass(frozen=True)
class LoadedGraphs:
    """The edges ``(graph_name, src, dst)`` of a catalog's valid graphs, and a rejection reason per invalid graph."""

    edges: StoredFrame
    refused: Mapping[str, str]


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file or directory into a ``line_text`` column. If ``path`` does not exist, it is treated as a glob.

    Spark skips files whose names start with ``_`` or ``.``, so a hidden data file raises ``EdgeListError``.
    """
    pattern = files.escape_glob(path) if files.exists(spark, path) else path
    if not (entries := files.glob(spark, pattern)):
        raise EdgeListError(f"{path} is missing")
    if not all(entry.is_file for entry in entries):
        entries += _list_hidden_entries(spark, pattern)
    if hidden_files := sorted(entry.name for entry in entries if entry.is_hidden_data):
        raise EdgeListError(
            f"{path} cannot be read in full: Spark skips the hidden file {hidden_files[0]}"
        )
    lines_df = spark.read.text(pattern, recursiveFileLookup=True).toDF("line_text")
    # An unsplittable file is decompressed by a single task, so repartition to process its lines in parallel.
    return (
        ensure_min_partitions(lines_df)
        if any(
            name.endswith(_UNSPLITTABLE_EXTENSIONS) for name in lines_df.inputFiles()
        )
        else lines_df
    )


def read_edge_list(spark: SparkSession, path: str) -> DataFrame:
    """Lazily read edges as ``(src, dst)``. An action that hits a malformed line fails and reports that line."""
    checked_edge = "IF(malformed IS NULL, struct(src, dst), raise_error('Malformed edge line: ' || malformed))"
    # Validate inside a generator so every line is checked. As a filter, it could be reordered after a later filter.
    return _parse_lines(read_lines(spark, path)).selectExpr(
        f"inline(array({checked_edge}))"
    )


def load_edge_list(
    spark: SparkSession, path: str, allow_no_lines: bool = False
) -> StoredFrame:
    """Parse and materialize an edge list for reuse. Raises ``EdgeListError`` if any line is malformed.

    A file with no lines is treated as a failed upload unless ``allow_no_lines`` is set. A file containing
    only comments is an empty graph.
    """
    lines_df = read_lines(spark, path)
    parsed = store(_parse_lines(lines_df), malformed="min(malformed)")
    if parsed.metrics["malformed"] is not None:
        raise EdgeListError(_format_load_error(path, parsed.metrics["malformed"]))
    if not parsed.rows and not allow_no_lines and lines_df.isEmpty():
        raise EdgeListError(_format_load_error(path, None))
    return parsed.view(parsed.frame.drop("malformed"))


def load_graphs(spark: SparkSession, catalog: Mapping[str, str]) -> LoadedGraphs:
    """Load the edge lists in ``{graph name: path}`` in one pass, validating every line.

    Graphs whose file is missing, hidden, empty or malformed are logged and skipped; the rest are still loaded.
    """
    rejected = {}
    line_dfs = [create_local_df(spark, [], "line_text string, graph_name string")]
    for name, path in catalog.items():
        try:
            line_dfs.append(read_lines(spark, path).withColumn("graph_name", lit(name)))
        except EdgeListError as error:
            rejected[name] = str(error)
    parsed = store(
        classify_lines(union_all(line_dfs)).selectExpr(
            "graph_name", "src", "dst", _MALFORMED_LINE
        )
    )
    malformed_by_graph = dict(
        parsed.frame.groupBy("graph_name").agg(expr("min(malformed)")).collect()
    )
    for name, path in catalog.items():
        if name not in malformed_by_graph or malformed_by_graph[name] is not None:
            rejected.setdefault(
                name, _format_load_error(path, malformed_by_graph.get(name))
            )
    for name, reason in rejected.items():
        log.warning("Refused graph %s: %s", name, reason)
    valid_df = drop_null_edges(parsed.frame).where(
        ~col("graph_name").isin(list(rejected))
    )
    return LoadedGraphs(parsed.view(valid_df.drop("malformed")), rejected)


def write_edge_list(edges_df: DataFrame, path: str) -> None:
    """Overwrite the directory ``path`` with ``src<TAB>dst`` text files. Edges with a null endpoint are dropped."""
    drop_null_edges(edges_df).select(concat_ws("\t", "src", "dst")).write.mode(
        "overwrite"
    ).text(path)


def _list_hidden_entries(
    spark: SparkSession, dir_pattern: str
) -> Iterator[files.FileEntry]:
    """Yield hidden entries in the directories matching a glob, recursing into non-hidden subdirectories."""
    while files.glob_exists(spark, dir_pattern):
        yield from files.glob(spark, f"{dir_pattern}/{{[_.]*,*._COPYING_}}")
        dir_pattern += "/[!_.]*"


def _parse_lines(lines_df: DataFrame) -> DataFrame:
    return (
        classify_lines(lines_df)
        .where(f"{IS_EDGE} OR {IS_MALFORMED}")
        .selectExpr("src", "dst", _MALFORMED_LINE)
    )


def _format_load_error(path: str, line: str | None) -> str:
    return (
        f"{path} has no lines"
        if line is None
        else f"{path} has the malformed line {line!r}"
    )
