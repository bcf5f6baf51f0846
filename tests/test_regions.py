"""Deep graphs that span many regions: right results, in far fewer steps than they have hops."""

from __future__ import annotations

import logging
from collections import Counter

import pytest

from skerry.operators import cores, strong, traversal
from skerry.operators.regions import cut_into_regions
from tests import brute
from tests.helpers import row_counts, rows_by_key, path, rows, settings, shuffled

NODES = 1200
BLOCK_ROWS = 1000


@pytest.fixture(autouse=True)
def small_blocks(spark):
    with settings(
        spark,
        {"spark.skerry.blockRows": BLOCK_ROWS, "spark.sql.shuffle.partitions": "3"},
    ):
        yield


@pytest.fixture
def one_region_per_task(monkeypatch):
    """Keep tasks from packing regions together, and list the steps over regions."""
    steps = []

    def apply(edges, function, schema, **arguments):
        steps.append(function.__name__)
        return edges.groupBy("region").applyInArrow(
            lambda block: function(block, **arguments), schema.toNullable()
        )

    for module in ("regions", "cores", "strong"):
        monkeypatch.setattr(f"skerry.operators.{module}.map_regions", apply)
    return steps


def test_regions_are_bounded_and_follow_a_path_even_beside_a_hub(graph, scratch):
    nodes = shuffled(range(NODES))
    edges = path(nodes) + [(node, -1) for node in nodes] + [(-2, -3)]
    regions = cut_into_regions(scratch.store(graph(edges)))
    placed = {
        (src, dst): region
        for src, dst, region in rows(regions.edges.frame["src", "dst", "region"])
    }
    assert row_counts(regions.edges.frame.drop("region")) == Counter(edges)
    assert max(Counter(placed.values()).values()) <= BLOCK_ROWS
    assert sum(placed[one] != placed[other] for one, other in path(path(nodes))) < 20


def test_a_search_crosses_a_region_per_step(graph, one_region_per_task):
    nodes = [-1, *shuffled(range(NODES))]
    forest = rows_by_key(traversal.shortest_path_forest(graph(path(nodes))).frame)
    assert forest == {
        node: (-1, hops, nodes[hops - 1] if hops else None)
        for hops, node in enumerate(nodes)
    }
    assert 2 < len(one_region_per_task) < 12


def test_labels_are_corrected_when_a_shorter_way_arrives_later(
    spark, graph, one_region_per_task
):
    ids = shuffled(range(900))
    grid = [
        (ids[at], ids[at + step])
        for at in range(900)
        for step in (1, 30)
        if at + step < 900 and (at + step) % 31
    ]
    seeds = [ids[0], ids[500], ids[890]]
    reach = {seed: brute.bfs_distances(brute.neighbors(grid), seed) for seed in seeds}
    found = traversal.find_nearest_seed(
        graph(grid), spark.createDataFrame(zip(seeds), "node bigint")
    )
    assert rows_by_key(found) == {
        node: min((reach[seed][node], seed) for seed in seeds)
        for node in reach[seeds[0]]
    }


def test_long_rings_are_found_with_and_without_the_pivot(graph, one_region_per_task):
    first = list(range(600))
    second = shuffled(range(600, NODES))
    edges = path([*first, 0]) + path([*second, second[0]]) + [(5, 700)]
    assert rows_by_key(strong.strong_components(graph(edges))) == {
        node: (node - node % 600, 600) for node in range(NODES)
    }
    assert len(one_region_per_task) < 25


def test_a_strip_is_peeled_a_region_per_step(graph, one_region_per_task):
    ids = shuffled(range(NODES))
    strip = [(ids[at], ids[at + step]) for at in range(NODES - 2) for step in (1, 2)]
    edges = strip + [(ids[-1], ids[-2]), (ids[-1], ids[-4])]
    assert rows_by_key(cores.label_k_core_components(graph(edges), 3)) == dict.fromkeys(
        ids[-4:], (3, min(ids[-4:]))
    )
    assert 2 < len(one_region_per_task) < 30


def test_steps_stay_few_without_broadcasts(spark, graph, as_if_large, caplog):
    with settings(spark, {"spark.skerry.blockRows": "200"}), caplog.at_level(
        logging.INFO, "skerry.operators.regions"
    ):
        found = traversal.search(graph(path(range(200))), spark.range(1).toDF("node"))
    assert rows_by_key(found.frame.select("node", "hops")) == {
        node: node for node in range(200)
    }
    assert 0 < sum(record.name.endswith("regions") for record in caplog.records) < 10
