"""Shared job helpers: output folder resolution and reusable SQL CTEs."""

from __future__ import annotations

import logging

from pyspark.sql import SparkSession

from skerry.plans.scratch import new_folder

log = logging.getLogger(__name__)


def resolve_output_folder(spark: SparkSession, output: str | None, purpose: str) -> str:
    """Return ``output`` if given, otherwise a new shared folder, and log the path."""
    folder = output or new_folder(spark, purpose)
    log.info("Writing %s to %s", purpose, folder)
    return folder


ADJACENCY_CTE = """
    complete AS (SELECT src, dst FROM web_links WHERE src IS NOT NULL AND dst IS NOT NULL),
    adjacency AS (SELECT src AS node, dst AS nbr FROM complete UNION ALL SELECT dst, src FROM complete)"""

SIMPLE_GRAPH_CTE = """
    simple AS (SELECT DISTINCT least(src, dst) AS src, greatest(src, dst) AS dst FROM web_links WHERE src <> dst),
    neighbors AS (SELECT src AS node, dst AS nbr FROM simple UNION ALL SELECT dst, src FROM simple),
    degrees AS (SELECT node, count(*) AS degree FROM neighbors GROUP BY node)"""

EVENTS_CTE = """
    counted AS (
        SELECT DISTINCT *, CAST(timezone('UTC', event_ts) AS DATE) AS event_day FROM link_events
        WHERE op IN ('add', 'remove') AND event_ts IS NOT NULL AND src IS NOT NULL AND dst IS NOT NULL),
    adds AS (SELECT * FROM counted WHERE op = 'add' AND src <> dst)"""

LINES_CTE = r"""
    tokenized AS (SELECT *, regexp_extract_all(line_text, '[^\t-\r\x85\pZ]+') AS tokens FROM edge_lines),
    lines AS (
        SELECT line_id, file_path, line_text,
               try_cast(tokens[1] AS BIGINT) AS src, try_cast(tokens[2] AS BIGINT) AS dst,
               CASE WHEN len(tokens) = 0 THEN 'blank'
                    WHEN starts_with(line_text, '#') THEN 'comment'
                    WHEN len(tokens) = 1 THEN 'too_few_tokens'
                    WHEN NOT regexp_full_match(tokens[1], '[+-]?[0-9]+')
                      OR NOT regexp_full_match(tokens[2], '[+-]?[0-9]+') THEN 'not_integer'
                    WHEN src IS NULL OR dst IS NULL THEN 'out_of_range'
                    ELSE 'edge' END AS kind,
               kind NOT IN ('blank', 'comment', 'edge') AS is_malformed
        FROM tokenized)"""

VALID_GRAPHS_CTE = f"""{LINES_CTE},
    sound AS (
        SELECT graph_name, file_path FROM graph_catalog JOIN lines USING (file_path)
        GROUP BY ALL HAVING NOT bool_or(is_malformed)),
    sound_edges AS (SELECT graph_name, src, dst FROM sound JOIN lines USING (file_path) WHERE kind = 'edge')"""


def components_cte(name: str, edge_table: str, graph_key: str = "0") -> str:
    """Build a recursive CTE ``name(graph, node, component)`` that labels every endpoint in ``edge_table``.

    Uses minimum-label propagation. ``graph_key`` is a SQL expression that partitions the edges into independent graphs.
    """
    return f"""
    {name}_arcs AS (
        SELECT DISTINCT {graph_key} AS graph, unnest([src, dst]) AS node, unnest([dst, src]) AS nbr FROM {edge_table}),
    {name}(graph, node, component) USING KEY (graph, node) AS (
        SELECT DISTINCT graph, node, node FROM {name}_arcs
        UNION ALL
        SELECT arc.graph, arc.nbr, min(sent.component)
        FROM {name} sent
        JOIN {name}_arcs arc ON arc.graph = sent.graph AND arc.node = sent.node
        JOIN recurring.{name} held ON held.graph = arc.graph AND held.node = arc.nbr
        WHERE sent.component < held.component
        GROUP BY arc.graph, arc.nbr)"""


LABELLED_GRAPH_CTE = f"{SIMPLE_GRAPH_CTE}, {components_cte('labelled', 'simple')}"


def trace_cte(edge_table: str, graph_key: str = "0") -> str:
    """Build recursive CTEs that define ``trace(graph, iteration, new_pairs, distinct_pairs)`` for non-empty graphs."""
    adjacency_sql = """
        SELECT *, min(nbr) OVER (PARTITION BY graph, iteration, node) AS min_nbr
        FROM (SELECT graph, iteration, unnest([src, dst]) AS node, unnest([dst, src]) AS nbr FROM pairs)"""
    return f"""
    pairs(graph, iteration, src, dst) AS (
        SELECT {graph_key}, CAST(1 AS BIGINT), src, dst FROM {edge_table}
        UNION ALL
        SELECT DISTINCT graph, iteration + 1, if(nbr = min_nbr, node, nbr), min_nbr
        FROM ({adjacency_sql}) WHERE min_nbr < node
        QUALIFY bool_or(nbr <> min_nbr) OVER (PARTITION BY graph)),
    trace AS (
        SELECT graph, iteration, count(*) FILTER (min_nbr < node AND nbr <> min_nbr) AS new_pairs,
               count(DISTINCT (if(nbr = min_nbr, node, nbr), min_nbr)) FILTER (min_nbr < node) AS distinct_pairs
        FROM ({adjacency_sql}) GROUP BY graph, iteration)"""
