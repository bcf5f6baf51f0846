"""Tests for edge-list files, graph generators and keyed table upserts. The malformed lines are synthetic."""

from __future__ import annotations

import gzip
import json
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from skerry import (
    EdgeListError,
    connected_components,
    path_graph,
    read_edge_list,
    scale_free_graph,
    write_edge_list,
)
from skerry.comparison import compare_methods, build_edge_list_loaders
from skerry.functions.edge_text import classify_lines
from skerry.jobs import edge_files
from skerry.plans.frames import create_local_df
from skerry.plans.scratch import get_app_checkpoint_dir
from skerry.sources.catalog import label_catalog
from skerry.sources.edge_lists import load_edge_list
from skerry.sources.keyed_table import KeyedTable
from tests import brute
from tests.helpers import (
    LARGEST_ID,
    SMALLEST_ID,
    row_counts,
    rows_by_key,
    rows,
    settings,
    read_table_rows,
    edge_case_graph,
)

LINES = {
    "1\t2": (1, 2),
    "\t1   2  ": (1, 2),
    "6 7 # note": (6, 7),
    "6\t7\t0.5": (6, 7),
    "-8 +9": (-8, 9),
    "010 11": (10, 11),
    "1\u00a02\u2028x": (1, 2),
    "1\x852": (1, 2),
    f"{SMALLEST_ID} {LARGEST_ID} {'note ' * 5000}": (SMALLEST_ID, LARGEST_ID),
    "": "blank",
    " \t\u3000": "blank",
    "# header": "comment",
    "#1 2": "comment",
    "7": "too_few_tokens",
    "1,2": "too_few_tokens",
    "1\u200b2": "too_few_tokens",
    " # indented": "not_integer",
    "1.5 2": "not_integer",
    "1_000 2": "not_integer",
    "1 2L": "not_integer",
    "- 2": "not_integer",
    "\u0661 2": "not_integer",
    f"{LARGEST_ID + 1} x": "not_integer",
    f"{LARGEST_ID + 1} 1": "out_of_range",
    f"1 {SMALLEST_ID - 1}": "out_of_range",
}


class TestEdgeLists:
    def test_classifies_every_line(self, spark):
        lines = classify_lines(
            spark.createDataFrame([(line,) for line in LINES], "line_text string")
        )
        assert {
            line: (src, dst) if kind == "edge" else kind
            for line, src, dst, kind in rows(lines)
        } == LINES

    def test_write_round_trips_and_overwrites_existing_edges(
        self, spark, graph, tmp_path
    ):
        edges = edge_case_graph()
        output_dir = str(tmp_path / "edges")
        write_edge_list(graph([(1, 1)] * 5), output_dir)
        write_edge_list(graph(edges), output_dir)
        assert row_counts(read_edge_list(spark, output_dir)) == Counter(
            edge for edge in edges if None not in edge
        )

    def test_reads_crlf_line_endings_and_gzip_files(self, spark, tmp_path):
        (tmp_path / "a.txt").write_bytes(b"# from to\r\n1 2\r\n\r\n")
        (tmp_path / "b.txt.gz").write_bytes(gzip.compress(b"3\t4"))
        assert sorted(rows(read_edge_list(spark, str(tmp_path)))) == [(1, 2), (3, 4)]

    def test_repartitions_gzip_file_in_directory(self, spark, tmp_path):
        (tmp_path / "crawl.txt.gz").write_bytes(gzip.compress(b"1 2\n" * 1000))
        by_partition = (
            read_edge_list(spark, str(tmp_path))
            .selectExpr("spark_partition_id() AS task")
            .groupBy("task")
        )
        counts = rows_by_key(by_partition.count())
        assert (
            len(counts) == spark.sparkContext.defaultParallelism
            and sum(counts.values()) == 1000
        )

    @pytest.mark.parametrize("name", ["_more", ".more", "more._COPYING_"])
    def test_rejects_hidden_file_at_any_depth(self, spark, tmp_path, name):
        for file in ("2025/03/edges", "2025/_temporary/0/_draft"):
            (tmp_path / file).parent.mkdir(parents=True)
            (tmp_path / file).write_text("1 2\n")
        assert rows(read_edge_list(spark, str(tmp_path))) == [(1, 2)]
        (tmp_path / "2025/03" / name).write_text("3 4\n")
        with pytest.raises(EdgeListError, match=f"hidden file {name}"):
            read_edge_list(spark, str(tmp_path))

    def test_error_reports_malformed_line_regardless_of_query(
        self, spark, scratch, tmp_path
    ):
        (tmp_path / "bad.txt").write_text("1 2\nthree four\n")
        edges = read_edge_list(spark, str(tmp_path / "bad.txt"))
        for query in (
            edges.count,
            edges.where("src < dst").collect,
            lambda: connected_components(edges),
        ):
            with pytest.raises(
                (PySparkException, Py4JJavaError),
                match="Malformed edge line: three four",
            ):
                query()
        with pytest.raises(EdgeListError, match="three four"):
            load_edge_list(spark, str(tmp_path / "bad.txt"))

    def test_label_catalog_skips_invalid_graphs_and_overwrites_labels(
        self, spark, tmp_path
    ):
        file_contents = {
            "one.txt": "2 1\n",
            "parts/a": "1 5\n",
            "parts/b": "5 2\n",
            "bad.txt": "1 2\noops\n",
        }
        (tmp_path / "parts").mkdir()
        for name, text in file_contents.items():
            (tmp_path / name).write_text(text)
        paths = {
            "file": "one.txt",
            "a/folder": "parts",
            "bad": "bad.txt",
            "lost": "lost.txt",
        }
        output = tmp_path / "output"

        label_catalog(spark, {"stale": str(tmp_path / "one.txt")}, str(output))
        labels = label_catalog(
            spark,
            {name: str(tmp_path / path) for name, path in paths.items()},
            str(output),
        )

        assert sorted(rows(labels)) == [
            ("a/folder", 2, 1),
            ("a/folder", 5, 1),
            ("file", 2, 1),
        ]
        assert json.loads((output / "refused.json").read_text()) == {
            "bad": f"{tmp_path}/bad.txt has the malformed line 'oops'",
            "lost": f"{tmp_path}/lost.txt is missing",
        }

    def test_edge_case_files_are_fully_read_or_rejected_with_file_name(
        self, spark, scratch, tmp_path
    ):
        file_contents = dict.fromkeys(
            ("_edges.txt", ".edges", "g[1].txt", "parts/_more", "parts/a"), "1 2\n3 4\n"
        )
        file_contents |= {
            "g1.txt": "8 9\n",
            "zero.txt": "",
            "comments.txt": "# nothing yet\n",
        }
        (tmp_path / "parts").mkdir()
        for name, text in file_contents.items():
            (tmp_path / name).write_text(text)
        catalog = {
            name: str(tmp_path / name)
            for name in (*file_contents, "parts", "g[0-9].txt")
            if "/" not in name
        }
        hidden_files = {
            "_edges.txt": "_edges.txt",
            ".edges": ".edges",
            "parts": "_more",
        }

        for name, file in hidden_files.items():
            with pytest.raises(EdgeListError, match=f"hidden file {file}"):
                read_edge_list(spark, catalog[name])
        component_counts = {
            "g[1].txt": 2,
            "g1.txt": 1,
            "g[0-9].txt": 1,
            "comments.txt": 0,
        }
        assert {
            name: read_edge_list(spark, catalog[name]).count()
            for name in component_counts
        } == component_counts

        labels = label_catalog(spark, catalog, str(tmp_path / "output"))
        assert Counter(name for name, *_ in rows(labels)) == +Counter(component_counts)
        rejected = json.loads((tmp_path / "output/refused.json").read_text())
        assert rejected.keys() == {*hidden_files, "zero.txt"} and rejected[
            "zero.txt"
        ].endswith("zero.txt has no lines")

        records = compare_methods(
            spark,
            build_edge_list_loaders(spark, catalog),
            str(tmp_path / "report"),
            ["contraction"],
        )
        assert rows_by_key(
            records.select("graph", "status", "components")
        ) == dict.fromkeys(rejected, ("Failed", None)) | {
            name: ("Success", count) for name, count in component_counts.items()
        }

    def test_parsing_logs_dropped_malformed_lines(self, spark, tables, caplog):
        input_dir = tables(
            edge_lines=[
                (1, "a", "1 2"),
                (2, "a", "oops"),
                (3, "a", "# note"),
                (4, "a", "1 x"),
            ]
        )
        assert rows(edge_files.edge_lines_parse(spark, input_dir)) == [(1, "a", 1, 2)]
        assert "Left out 2 malformed lines; the first has line_id 2" in caplog.text

    def test_exported_text_files_are_deleted_after_load(self, spark, scratch, data_dir):
        assert edge_files.edge_list_read(spark, data_dir).count()
        assert not list(
            Path(urlparse(get_app_checkpoint_dir(spark)).path).glob("edge_lists-*")
        )

    def test_every_line_is_skipped_loaded_or_quarantined(
        self, spark, data_dir, tmp_path
    ):
        quarantined = rows_by_key(
            edge_files.edge_lines_quarantine(spark, data_dir, str(tmp_path))
        )
        loaded = rows_by_key(spark.read.parquet(str(tmp_path / "edges")))
        data_line_ids = [
            line_id
            for line_id, _, text in read_table_rows(data_dir, "edge_lines")
            if text.strip() and text[0] != "#"
        ]
        assert sorted([*quarantined, *loaded]) == sorted(data_line_ids)


class TestGenerators:
    @pytest.mark.parametrize(
        ("nodes", "edges"), [(0, []), (1, []), (4, [(1, 2), (2, 3), (3, 4)])]
    )
    def test_path_graph(self, spark, nodes, edges):
        assert sorted(rows(path_graph(spark, nodes))) == edges

    @pytest.mark.parametrize(("nodes", "m"), [(1000, 1), (1000, 5), (4000, 20)])
    def test_scale_free_graphs_are_connected_and_heavy_tailed(self, spark, nodes, m):
        edges = rows(scale_free_graph(spark, nodes, nodes * m + 1))
        assert len(set(edges)) == len(edges) and all(src > dst for src, dst in edges)
        assert 0.95 <= len(edges) / (m * (nodes - m)) <= 1
        assert brute.components(edges) == dict.fromkeys(range(nodes), 0)
        assert sorted(edge for edge in edges if edge[0] <= m) == [
            (leaf, 0) for leaf in range(1, m + 1)
        ]
        assert max(Counter(src for src, _ in edges).values()) == m
        high_degree_count = sum(
            len(nbrs) >= 2 * m for nbrs in brute.neighbors(edges).values()
        )
        assert high_degree_count / nodes == pytest.approx(
            (m + 1) / (4 * m + 2), abs=0.05
        )

    def test_scale_free_graph_depends_on_seed_but_not_partitioning(self, spark):
        edges = row_counts(scale_free_graph(spark, 300, 900))
        assert row_counts(scale_free_graph(spark, 300, 900, seed=1)) != edges
        with settings(spark, {"spark.skerry.taskRows": "100"}):
            assert row_counts(scale_free_graph(spark, 300, 900)) == edges

    def test_scale_free_graph_rejects_too_many_edges(self, spark):
        with pytest.raises(ValueError, match="cannot carry"):
            scale_free_graph(spark, 6, 90)

    def test_jobs_write_returned_edges_with_conventional_file_names(
        self, spark, data_dir, tmp_path
    ):
        node_count = len(read_table_rows(data_dir, "web_nodes"))
        link_count = len(read_table_rows(data_dir, "web_links"))
        for job, name in [
            (edge_files.gen_path_graph, f"LineGraph_{node_count}.txt"),
            (
                edge_files.gen_scale_free_graph,
                f"SmallWorld_{node_count}_{link_count}.txt",
            ),
        ]:
            edges = rows(job(spark, data_dir, str(tmp_path)))
            lines = [
                line
                for file in (tmp_path / name).glob("part-*")
                for line in file.read_text().splitlines()
            ]
            assert len(edges) >= node_count - 1
            assert sorted(lines) == sorted(f"{src}\t{dst}" for src, dst in edges)


class TestKeyedTable:
    SCHEMA = "id bigint, value string"

    @pytest.mark.parametrize(
        "base_rows", [3, 500], ids=["changes outgrow the base", "changes stay small"]
    )
    def test_merge_upserts_and_deletes_across_compaction_and_restarts(
        self, spark, tmp_path, base_rows
    ):
        expected = dict.fromkeys(range(base_rows), "base")
        KeyedTable(spark, str(tmp_path), self.SCHEMA, ["id"]).merge(
            create_local_df(spark, expected.items(), self.SCHEMA)
        )
        for step in range(10):
            table = KeyedTable(spark, str(tmp_path), self.SCHEMA, ["id"])
            changes = [
                (step % 2, f"v{step}", False),
                (-1 - step, None, False),
                (step + 2, None, True),
            ]
            table.merge(
                create_local_df(spark, changes, f"{self.SCHEMA}, deleted boolean")
            )
            expected |= {key: value for key, value, _ in changes}
            del expected[step + 2]
            if step in (0, 4, 8, 9):
                assert rows_by_key(table.read()) == expected
        version_dirs = {
            file.split("/")[-2].rsplit("-", 1)[0] for file in table.read().inputFiles()
        }
        assert version_dirs == {"table-9", "table-10"} | (
            {"table-0"} if base_rows == 500 else set()
        )

    def test_reads_are_snapshots_and_versions_are_write_once(self, spark, tmp_path):
        table = KeyedTable(spark, str(tmp_path), self.SCHEMA, ["id"])
        assert (table.version, rows(table.read())) == (-1, [])
        table.merge(spark.createDataFrame([(1, "old")], self.SCHEMA), version=3)
        snapshot_df = table.read()
        table.merge(spark.createDataFrame([(1, "new")], self.SCHEMA))
        assert (rows(snapshot_df), rows(table.read()), table.version) == (
            [(1, "old")],
            [(1, "new")],
            4,
        )
        with pytest.raises(ValueError, match="not newer"):
            table.merge(snapshot_df, version=4)

    def test_long_running_writer_deletes_only_its_own_compacted_versions(
        self, spark, tmp_path
    ):
        KeyedTable(spark, str(tmp_path), self.SCHEMA, ["id"]).merge(
            create_local_df(spark, [(0, "earlier")], self.SCHEMA)
        )
        table = KeyedTable(spark, str(tmp_path), self.SCHEMA, ["id"])
        for version in range(1, 19):
            snapshot_df = table.read()
            table.merge(
                create_local_df(spark, [(version % 2, str(version))], self.SCHEMA)
            )
        assert (rows_by_key(snapshot_df), rows_by_key(table.read())) == (
            {0: "16", 1: "17"},
            {0: "18", 1: "17"},
        )
        assert {
            int(version_dir.name.split("-")[1])
            for version_dir in tmp_path.glob("table-*")
        } == {0, *range(9, 19)}
