"""Benchmark the labelling methods and record the result of every run."""

from __future__ import annotations

import json
import logging
import time
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from skerry.operators.components import connected_components, count_components
from skerry.plans import files
from skerry.plans.frames import create_local_df
from skerry.plans.scratch import Scratch, StoredFrame
from skerry.sources.edge_lists import load_edge_list, write_edge_list
from skerry.sources.generators import graph_file_name, generate_graph

log = logging.getLogger(__name__)

COMPARED_METHODS = ("vanilla", "sec_sort_naive", "optimised")
RECORD_SCHEMA = "graph string, method string, status string, seconds double, iterations bigint, components bigint"

# Graphs are loaded lazily, so that a load error is recorded as a failure of that graph only.
GraphLoaders = Mapping[str, Callable[[], StoredFrame]]


class RunRecord(NamedTuple):
    """The result of running one method on one graph. ``components`` excludes single-node components."""

    graph: str
    method: str
    status: str
    seconds: float
    iterations: int | None = None
    components: int | None = None

    def __str__(self) -> str:
        summary = (
            f"{self.graph} by {self.method}: {self.status} after {self.seconds:.2f} s"
        )
        if self.status == "Failed":
            return summary
        return f"{summary}, {self.iterations} iterations, {self.components} components"


class GraphRequest(NamedTuple):
    """Parameters of a synthetic graph. ``kind`` is ``line`` or ``scale_free``; ``line`` does not need ``edges``."""

    name: str
    kind: str
    nodes: int
    edges: int | None = None


def build_edge_list_loaders(
    spark: SparkSession, catalog: Mapping[str, str]
) -> GraphLoaders:
    """Return a loader for each edge list in a ``{graph name: path}`` mapping."""
    return {
        name: partial(load_edge_list, spark, path) for name, path in catalog.items()
    }


def build_synthetic_loaders(
    spark: SparkSession, requests: Sequence[GraphRequest], folder: str
) -> GraphLoaders:
    """Return loaders that generate each graph, write it to ``folder`` as an edge list and read it back."""

    def generate_and_load(spec: GraphRequest) -> StoredFrame:
        edges = generate_graph(spark, spec.kind, spec.nodes, spec.edges)
        path = f"{folder}/{graph_file_name(spec.kind, spec.nodes, spec.edges)}"
        write_edge_list(edges, path)
        return load_edge_list(spark, path, allow_no_lines=True)

    return {spec.name: partial(generate_and_load, spec) for spec in requests}


def run_method(edges: StoredFrame, graph: str, method: str) -> RunRecord:
    """Time labelling and counting components. Any error, including an unknown method, returns a ``Failed`` record."""
    start_time = time.perf_counter()
    try:
        with Scratch(edges.frame.sparkSession):
            result = connected_components(edges, method=method)
            num_components = count_components(result.labels).collect()[0].components
            seconds = round(time.perf_counter() - start_time, 2)
        return RunRecord(
            graph, method, "Success", seconds, result.iterations, num_components
        )
    except Exception as error:
        log.warning("%s by %s failed: %s", graph, method, error)
        return RunRecord(
            graph, method, "Failed", round(time.perf_counter() - start_time, 2)
        )


def run_methods_on_graph(
    spark: SparkSession,
    graph: str,
    load: Callable[[], StoredFrame],
    methods: Sequence[str],
    on_record: Callable[[RunRecord], None],
) -> None:
    """Load a graph once and run each method, calling ``on_record`` after each run. A load error fails every run."""
    with Scratch(spark):
        try:
            edges = load()
        except Exception as error:
            log.warning("Could not load %s: %s", graph, error)
            edges = None
        for method in methods:
            record = (
                run_method(edges, graph, method)
                if edges
                else RunRecord(graph, method, "Failed", 0.0)
            )
            log.info("%s", record)
            on_record(record)


def compare_methods(
    spark: SparkSession,
    graphs: GraphLoaders,
    folder: str,
    methods: Sequence[str] = COMPARED_METHODS,
) -> DataFrame:
    """Run every method on every graph, sequentially so that the timings are comparable.

    ``<folder>/runs.log`` is reset at the start, and a line is added after each run. The records are
    written to ``<folder>/results`` as CSV, overwriting any previous results, and returned.
    """
    header = f"Comparison started at {datetime.now(UTC):%Y-%m-%d %H:%M:%S} UTC"
    records = []

    def write_log(*new_records: RunRecord) -> None:
        records.extend(new_records)
        # Rewrite the whole file: object stores do not support appends, and the log is small.
        files.write_text(
            spark,
            f"{folder}/runs.log",
            "".join(f"{line}\n" for line in (header, *records)),
        )

    write_log()
    for graph, load in graphs.items():
        run_methods_on_graph(spark, graph, load, methods, write_log)
    return _write_results(create_local_df(spark, records, RECORD_SCHEMA), folder)


def resume_comparison(
    spark: SparkSession,
    graphs: GraphLoaders,
    folder: str,
    methods: Sequence[str] = COMPARED_METHODS,
    max_graphs: int | None = None,
) -> DataFrame:
    """Run the (graph, method) pairs that have no record in ``folder`` yet, ordered by graph name.

    Each record is saved with its ``attempt`` number as soon as the run ends. Failed runs are also
    recorded and are not retried. An attempt processes at most ``max_graphs`` graphs, and writes
    ``<folder>/results`` as CSV if no runs remain pending. Returns all saved records.
    """
    attempt = len(files.list_names(spark, f"{folder}/attempts")) + 1
    files.write_text_atomically(
        spark, f"{folder}/attempts", str(attempt), datetime.now(UTC).isoformat()
    )
    records_dir = f"{folder}/records"
    records = [
        json.loads(files.read_text(spark, f"{records_dir}/{name}"))
        for name in files.list_names(spark, records_dir)
    ]

    def save_record(record: RunRecord) -> None:
        records.append(record._asdict() | {"attempt": attempt})
        files.write_text_atomically(
            spark, records_dir, f"{len(records)}.json", json.dumps(records[-1])
        )

    completed = {(record["graph"], record["method"]) for record in records}
    pending_methods = {
        graph: [method for method in methods if (graph, method) not in completed]
        for graph in sorted(graphs)
    }
    pending_graphs = [graph for graph in pending_methods if pending_methods[graph]]
    for graph in pending_graphs[:max_graphs]:
        run_methods_on_graph(
            spark, graph, graphs[graph], pending_methods[graph], save_record
        )

    records_df = create_local_df(
        spark, (record.values() for record in records), f"{RECORD_SCHEMA}, attempt int"
    )
    return (
        _write_results(records_df, folder)
        if pending_graphs[:max_graphs] == pending_graphs
        else records_df
    )


def _write_results(records_df: DataFrame, folder: str) -> DataFrame:
    records_df.coalesce(1).write.mode("overwrite").csv(f"{folder}/results", header=True)
    return records_df
