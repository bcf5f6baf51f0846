from __future__ import annotations

import csv
from collections import Counter

import pytest

from skerry import comparison
from skerry.cli import build_parser
from skerry.comparison import GraphRequest
from skerry.jobs.comparisons import synthetic_graph_sweep
from skerry.plans.scratch import store
from tests.helpers import rows_by_key, rows


def read_csv_records(output_dir) -> list[dict]:
    [file] = (output_dir / "results").glob("*.csv")
    return list(csv.DictReader(file.read_text().splitlines()))


def test_unknown_method_returns_failed_record(graph):
    record = comparison.run_method(store(graph([(1, 2)])), "pair", "fastest")
    assert record._replace(seconds=0) == ("pair", "fastest", "Failed", 0, None, None)


def test_sweep_records_failures_and_continues(spark, tmp_path):
    (tmp_path / "runs.log").write_text("an earlier log\n")
    specs = [
        GraphRequest("overfull", "scale_free", 6, 90),
        GraphRequest("unsized", "scale_free", 6),
        GraphRequest("grid", "grid", 6),
        GraphRequest("dot", "line", 1),
        GraphRequest("line", "line", 3),
        GraphRequest("star", "scale_free", 4, 12),
    ]
    loaders = comparison.build_synthetic_loaders(spark, specs, str(tmp_path))
    records = comparison.compare_methods(
        spark, loaders, str(tmp_path), ["vanilla", "optimised"]
    )

    outcomes = dict.fromkeys(["overfull", "unsized", "grid"], ("Failed", None, None))
    outcomes |= {
        "dot": ("Success", 1, 0),
        "line": ("Success", 3, 1),
        "star": ("Success", 1, 1),
    }
    expected = [
        (name, method, *outcomes[name])
        for name in outcomes
        for method in ("vanilla", "optimised")
    ]
    assert rows(records.drop("seconds")) == expected
    assert [
        (row["graph"], row["method"], row["status"])
        for row in read_csv_records(tmp_path)
    ] == [row[:3] for row in expected]
    log_lines = (tmp_path / "runs.log").read_text().splitlines()
    assert len(log_lines) == 1 + len(expected) and log_lines[0].startswith(
        "Comparison started"
    )
    assert (tmp_path / "LineGraph_3.txt").is_dir() and (
        tmp_path / "SmallWorld_4_12.txt"
    ).is_dir()


def test_sweep_job_runs_three_methods_per_graph_spec(spark, tables, tmp_path):
    input_dir = tables(
        graph_specs=[("hubs", "scale_free", 12, 24), ("none", "scale_free", 0, 5)]
    )
    records = rows(synthetic_graph_sweep(spark, input_dir, str(tmp_path)))
    assert [record[:3] + record[5:] for record in records] == [
        (name, method, *outcome)
        for name, outcome in {"hubs": ("Success", 1), "none": ("Failed", None)}.items()
        for method in ("vanilla", "sec_sort_naive", "optimised")
    ]
    assert len({iterations for *_, iterations, _ in records[:3]}) == 1


def test_interrupted_comparison_resumes_only_missing_runs(
    spark, graph, tmp_path, monkeypatch
):
    load_counts = Counter()
    original_run_method = comparison.run_method

    def load_graph(name):
        load_counts[name] += 1
        if name == "a":
            raise OSError("unreadable")
        return store(graph([(1, 2)]))

    def interrupt_on_last_method(edges, name, method):
        if method == "optimised":
            raise KeyboardInterrupt
        return original_run_method(edges, name, method)

    loaders = {name: lambda name=name: load_graph(name) for name in "ba"}
    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(comparison, "run_method", interrupt_on_last_method)
        comparison.resume_comparison(spark, loaders, str(tmp_path))
    assert not (tmp_path / "results").exists()

    records = comparison.resume_comparison(spark, loaders, str(tmp_path))
    assert sorted(rows(records.select("graph", "method", "status", "attempt"))) == [
        ("a", "optimised", "Failed", 1),
        ("a", "sec_sort_naive", "Failed", 1),
        ("a", "vanilla", "Failed", 1),
        ("b", "optimised", "Success", 2),
        ("b", "sec_sort_naive", "Success", 1),
        ("b", "vanilla", "Success", 1),
    ]
    assert load_counts == {"a": 1, "b": 2}
    assert len(read_csv_records(tmp_path)) == 6


class TestCommandLine:
    @pytest.fixture
    def run(self, spark, scratch):
        def run_command(*argv):
            args = build_parser().parse_args([str(arg) for arg in argv])
            args.run(spark, args)

        return run_command

    def test_commands_run_end_to_end_on_generated_graph(self, spark, run, tmp_path):
        run("generate", "line", 3, "--output", tmp_path)
        graph_path = tmp_path / "LineGraph_3.txt"

        run("label", graph_path, "--include-roots", "--output", tmp_path / "a")
        assert rows_by_key(spark.read.parquet(str(tmp_path / "a/labels"))) == {
            1: 1,
            2: 1,
            3: 1,
        }
        run("resume", graph_path, "--output", tmp_path / "b")
        assert rows_by_key(spark.read.parquet(str(tmp_path / "b/labels"))) == {
            2: 1,
            3: 1,
        }
        run("catalog", "--graph", f"line={graph_path}", "--output", tmp_path / "c")
        assert rows_by_key(spark.read.parquet(str(tmp_path / "c/labels"))) == {
            2: (1, "line"),
            3: (1, "line"),
        }
        run(
            "compare",
            "--graph",
            f"line={graph_path}",
            "--methods",
            "contraction",
            "--output",
            tmp_path / "d",
        )
        assert [row["components"] for row in read_csv_records(tmp_path / "d")] == ["1"]

    def test_job_writes_files_and_result_to_output_dir(self, run, data_dir, tmp_path):
        run("job", "edge_list_write", data_dir, "--output", tmp_path)
        assert sorted(path.name for path in tmp_path.iterdir()) == [
            "result",
            "web_links.txt",
        ]

    def test_help_lists_jobs(self, capsys):
        with pytest.raises(SystemExit):
            build_parser().parse_args(["job", "--help"])
        assert "bridge_edges\n      Find the single edges" in capsys.readouterr().out
