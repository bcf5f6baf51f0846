"""Schemas and reader for the input Parquet tables, each stored at ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "web_links": "src bigint, dst bigint",
    "web_nodes": "node_id bigint, host string, page_bytes bigint, is_spam boolean",
    "link_events": "event_id bigint, event_ts timestamp, op string, src bigint, dst bigint",
    "pair_probes": "probe_id bigint, node_a bigint, node_b bigint",
    "edge_lines": "line_id bigint, file_path string, line_text string",
    "graph_catalog": "graph_name string, file_path string",
    "graph_specs": "graph_name string, kind string, num_nodes bigint, num_edges bigint",
    "chain_links": "src bigint, dst bigint",
    "record_matches": (
        "match_id bigint, left_key string, right_key string, score double,"
        " name_sim double, place_sim double, same_contact boolean, verdict boolean"
    ),
    "lineitem": "l_orderkey bigint, l_partkey bigint, l_quantity double",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table listed in ``SCHEMAS``. The explicit schema avoids a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
