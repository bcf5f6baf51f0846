"""Shared test utilities."""

from __future__ import annotations

import random
from collections import Counter
from contextlib import contextmanager
from itertools import pairwise

import pyarrow as pa
import pyarrow.parquet as pq

SMALLEST_ID, LARGEST_ID = -(2**63), 2**63 - 1


@contextmanager
def settings(spark, values):
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def rows(result) -> list[tuple]:
    """Collect a DataFrame or Arrow table as hashable tuples, rounding floats to ten significant digits."""

    def normalize(value):
        if isinstance(value, float):
            return float(f"{value:.10g}")
        return tuple(value) if isinstance(value, list) else value

    table = result if isinstance(result, pa.Table) else result.toArrow()
    return list(
        zip(
            *(map(normalize, column.to_pylist()) for column in table.columns),
            strict=True,
        )
    )


def row_counts(result) -> Counter:
    return Counter(rows(result))


def rows_by_key(result) -> dict:
    """Index rows by their first column, which must be unique. A single value column is unwrapped from its tuple."""
    collected_rows = rows(result)
    mapping = {row[0]: row[1] if len(row) == 2 else row[1:] for row in collected_rows}
    assert len(mapping) == len(collected_rows), "a key occurs twice"
    return mapping


def read_table_rows(data_dir, name: str) -> list[tuple]:
    return rows(pq.read_table(f"{data_dir}/{name}.parquet"))


def path(nodes) -> list[tuple]:
    return list(pairwise(nodes))


def shuffled(values, seed: int = 0) -> list:
    values = list(values)
    random.Random(seed).shuffle(values)
    return values


def random_edges(nodes, num_edges: int, seed: int) -> list[tuple]:
    rng, nodes = random.Random(seed), list(nodes)
    return [(rng.choice(nodes), rng.choice(nodes)) for _ in range(num_edges)]


def edge_case_graph(seed: int = 0) -> list[tuple]:
    """Build a sparse random graph with a hub, a cycle, a path, extreme ids, duplicates, self-loops and null endpoints."""
    edges = random_edges(range(-20, 130), 150, seed)
    edges += [(leaf, 77) for leaf in range(200, 280)] + [(77, 201), (202, 203)]
    edges += path([300, 305, 301, 304, 302, 303, 300]) + path(
        [77, *shuffled(range(400, 412), seed)]
    )
    edges += [
        (SMALLEST_ID, LARGEST_ID),
        (LARGEST_ID, 500),
        (600, 600),
        (None, 3),
        (601, None),
        (None, None),
    ]
    return shuffled(
        edges + edges[:20] + [(dst, src) for src, dst in edges[20:40]], seed
    )
