"""Check jobs against hand-computed results on a small, multi-file dataset, using large-graph settings.

The web graph consists of a triangle with a pendant edge, an isolated edge, and a star whose hub is a hot key.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from skerry import Scratch
from skerry.jobs.registry import JOBS
from skerry.sources.tables import SCHEMAS
from tests.conftest import LARGE_GRAPH_SETTINGS
from tests.datasets import march_timestamp, write_tables
from tests.helpers import row_counts, settings

LEAVES = range(101, 202)
MATCHES = [
    ("a", "b", 0.8, None),
    ("b", "c", 0.55, True),
    ("a", "c", 0.95, False),
    ("d", "e", 0.79, None),
    ("e", "unknown", 1.0, True),
    ("f", "d", math.nan, None),
]
# The malformed line is synthetic.
LINES = [
    ("x", text) for text in ("1 2", "2 1", "# note", "", "5 6", "6 7", "oops", "9 9")
] + [("y", "1 2")]
TABLES = {
    "web_links": [
        (1, 2),
        (2, 1),
        (1, 2),
        (2, 3),
        (3, 1),
        (3, 4),
        (10, 11),
        (7, 7),
        (8, None),
    ]
    + [(leaf, 100) for leaf in LEAVES],
    "web_nodes": [
        (1, "A", 10, True),
        (2, "a", 20, False),
        (3, "b", None, None),
        (4, "a", 5, True),
    ]
    + [(10, None, 7, None), (50, "c", 1, None)],
    "pair_probes": [(1, 1, 4), (2, 4, 11), (3, 99, 99), (4, None, 2)],
    "link_events": [
        (1, march_timestamp(3), "remove", 3, 4),
        (2, march_timestamp(3), "add", 4, 10),
        (3, march_timestamp(3), "add", 60, 61),
    ],
    "record_matches": [
        (key, *row[:3], None, None, None, row[3]) for key, row in enumerate(MATCHES, 1)
    ],
    "edge_lines": [(key, *line) for key, line in enumerate(LINES, 1)],
    "graph_catalog": [("X", "x"), ("Z", "z")],
}

DEGREES = {1: 2, 2: 2, 3: 3, 4: 1, 10: 1, 11: 1, 100: 101} | dict.fromkeys(LEAVES, 1)
LABELS_WITH_SIZES = [
    (node, *((1, 4) if node < 10 else (10, 2) if node < 100 else (100, 102)))
    for node in DEGREES
]
NODES_BY_DEGREE = {
    "in": {0: 102, 1: 4, 2: 1, 101: 1},
    "out": {0: 3, 1: 103, 2: 2},
    "any": {1: 104, 2: 2, 3: 1, 101: 1},
}

EXPECTED = {
    "edge_table_audit": [(110, 1, 108, 1, 1, 109, 1, 104, 1)],
    "degree_distribution": [
        (
            direction,
            degree,
            num_nodes,
            sum(
                count
                for other_degree, count in counts.items()
                if other_degree >= degree
            )
            / 108,
        )
        for direction, counts in NODES_BY_DEGREE.items()
        for degree, num_nodes in counts.items()
    ],
    "degree_power_law_fit": [
        (
            min_degree,
            1,
            1 + 1 / math.log(101 / (min_degree - 0.5)),
            1 / math.log(101 / (min_degree - 0.5)),
        )
        for min_degree in (5, 10, 20, 50)
    ],
    "node_clustering": [(1, 2, 1, 1.0), (2, 2, 1, 1.0), (3, 3, 1, 1 / 3)]
    + [(node, degree, 0, 0.0) for node, degree in DEGREES.items() if node > 3],
    "component_stats": [
        (1, 4, 4, 1, 2 / 3, 3, 3),
        (10, 2, 1, 0, 1.0, 1, 10),
        (100, 102, 101, 0, 1 / 51, 101, 100),
    ],
    "component_size_distribution": [
        (2, 1, 2 / 108, 2 / 108),
        (4, 1, 4 / 108, 6 / 108),
        (102, 1, 102 / 108, 1.0),
    ],
    "largest_components": [
        (100, 1, 102, 0, 0, 0, None),
        (1, 2, 4, 35, 2, 2, "a"),
        (10, 3, 2, 7, 0, 0, None),
    ],
    "hub_removal_curve": [(0, 0, 3, 0, 102), (1, 1, 2, 101, 4), (10, 2, 2, 102, 2)]
    + [(50, 6, 0, 102, 0), (100, 11, 0, 97, 0), (200, 22, 0, 86, 0)],
    "match_clusters": [(key, "a", 3) for key in "abc"]
    + [(key, key, 1) for key in "def"],
    "match_cluster_conflicts": [(3, "a", "c", "a", 3)],
    "match_threshold_sweep": [(percent, 2, 5, 3, 1, 1) for percent in (50, 60, 70)]
    + [(80, 1, 3, 3, 1, 1), (90, 1, 2, 2, 0, 1)],
    "components_all_nodes": LABELS_WITH_SIZES
    + [(node, node, 1) for node in (7, 8, 50)],
    "components_without_hubs": [
        (node, DEGREES[node], label)
        for node, label, _ in LABELS_WITH_SIZES
        if node < 100
    ]
    + [(100, 101, None), *((leaf, 1, leaf) for leaf in LEAVES)],
    "components_per_host": [("a", 3, 2, 2), ("b", 1, 1, 1), ("c", 1, 1, 1)],
    "host_graph_components": [("a", 1, "a", 2), ("b", 1, "a", 2), ("c", 0, "c", 1)],
    "pair_connectivity": [
        (1, 1, 1, True),
        (2, 1, 10, False),
        (3, 99, 99, True),
        (4, None, 1, None),
    ],
    "component_lineage": [
        (1, 1, 3, True, False),
        (1, 4, 1, True, True),
        (10, 4, 2, False, True),
    ]
    + [(None, 60, 2, False, False), (100, 100, 102, False, False)],
    "component_successors": [
        (1, 3, 1, 3),
        (4, 3, 10, 2),
        (60, 2, None, 0),
        (100, 102, 100, 102),
    ],
    "label_vote_communities": LABELS_WITH_SIZES,
    "edge_file_profile": [
        ("x", True, 1, 1, 1, 5, 7),
        ("y", False, 0, 0, 0, 1, None),
        ("z", True, 0, 0, 0, 0, None),
    ],
    "catalog_connectivity_summary": [
        ("X", 5, 3, 2, 3, 2, 0.6),
        ("Z", 0, 0, 0, 0, 0, None),
    ],
    "simple_graph_edges": [
        (1, 2, 2, 1, True),
        (1, 3, 0, 1, False),
        *((100, leaf, 0, 1, False) for leaf in LEAVES),
    ]
    + [(*edge, 1, 0, False) for edge in ((2, 3), (3, 4), (10, 11))],
}


@pytest.fixture(scope="module")
def runs(request, spark, sample_dirs, tmp_path_factory):
    """Yield futures for the selected tests' jobs, which run concurrently."""
    single_file_dir = write_tables(
        sample_dirs / "sf0.001", tmp_path_factory.mktemp("whole"), TABLES
    )
    multi_file_dir = tmp_path_factory.mktemp("split")
    for name in SCHEMAS:
        table = pq.read_table(f"{single_file_dir}/{name}.parquet")
        (multi_file_dir / f"{name}.parquet").mkdir()
        for part in range(3):
            row_indices = pa.array(range(part, len(table), 3), pa.int64())
            pq.write_table(
                table.take(row_indices),
                multi_file_dir / f"{name}.parquet/{part}.parquet",
            )

    def run_job(name):
        with Scratch(spark):
            return JOBS[name](spark, str(multi_file_dir)).toArrow()

    selected_jobs = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    with settings(spark, LARGE_GRAPH_SETTINGS), ThreadPoolExecutor(
        max_workers=4
    ) as pool:
        yield {name: pool.submit(run_job, name) for name in selected_jobs}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXPECTED)
def test_job_matches_hand_computed_rows(runs, name):
    result = runs[name].result()
    expected = pa.table(list(map(list, zip(*EXPECTED[name]))), result.column_names)
    assert row_counts(result) == row_counts(expected)
