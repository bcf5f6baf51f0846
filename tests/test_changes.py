from __future__ import annotations

import random
from collections import Counter
from datetime import UTC, datetime

from skerry.jobs import changes
from skerry.operators import history, incremental
from skerry.sources.keyed_table import KeyedTable
from skerry.sources.tables import SCHEMAS
from tests import brute
from tests.datasets import march_timestamp
from tests.helpers import row_counts, rows_by_key, random_edges, rows, read_table_rows


def make_events_df(spark, events):
    return spark.createDataFrame(events, SCHEMAS["link_events"]).coalesce(1)


def test_stale_late_arriving_events_produce_no_upserts(spark, graph, tmp_path):
    table = KeyedTable(spark, str(tmp_path), incremental.LINK_SCHEMA, ["src", "dst"])
    table.merge(incremental.build_initial_links(graph([(1, 2), (1, 2), (2, 1)])))
    first_batch_df = make_events_df(
        spark,
        [(5, march_timestamp(9), "remove", 1, 2), (6, march_timestamp(9), "add", 3, 4)],
    )
    table.merge(incremental.compute_link_upserts(table.read(), first_batch_df))

    late_batch_df = make_events_df(
        spark,
        [(7, march_timestamp(8), "add", 1, 2), (4, march_timestamp(9), "remove", 3, 4)],
    )
    assert (
        rows(
            incremental.compute_link_upserts(
                table.read(), first_batch_df.union(late_batch_df)
            )
        )
        == []
    )
    assert sorted(rows(table.read().where("is_present").select("src", "dst"))) == [
        (2, 1),
        (3, 4),
    ]


def test_incremental_add_is_idempotent(spark, scratch, data_dir, tmp_path):
    assert rows(changes.components_incremental_add(spark, data_dir, str(tmp_path)))
    assert (
        rows(changes.components_incremental_add(spark, data_dir, str(tmp_path))) == []
    )

    added_edges = [
        (src, dst)
        for _, event_time, op, src, dst in read_table_rows(data_dir, "link_events")
        if op == "add" and event_time
    ]
    table = KeyedTable(
        spark, str(tmp_path / "labels"), incremental.LABEL_SCHEMA, ["node"]
    )
    assert rows_by_key(table.read()) == brute.components(
        read_table_rows(data_dir, "web_links") + added_edges
    )


def test_recompute_splits_merges_and_deletes_only_affected_components(spark, graph):
    links = [(1, 2), (2, 3), (3, 4), (10, 11), (11, 10), (20, 21), (30, 31)]
    # Node 31 has a deliberately wrong stored label, which would only be corrected if its component were relabelled.
    stored_labels_df = spark.createDataFrame(
        list((brute.components(links) | {31: 31}).items()), incremental.LABEL_SCHEMA
    )
    events = [
        ("remove", 2, 3),
        ("remove", 10, 11),
        ("remove", 20, 21),
        ("add", 4, 11),
        ("add", 40, 1),
    ]
    label_changes_df = incremental.recompute_affected_labels(
        stored_labels_df,
        graph(links),
        make_events_df(
            spark,
            [
                (event_id, march_timestamp(3), *event)
                for event_id, event in enumerate(events)
            ],
        ),
    )
    upserts = {
        node: (label, False)
        for node, label in {3: 3, 4: 3, 10: 3, 11: 3, 40: 1}.items()
    }
    assert rows_by_key(label_changes_df) == upserts | {
        20: (None, True),
        21: (None, True),
    }


def test_skips_relabelling_when_no_edge_is_removed_and_no_components_merge(
    spark, graph
):
    links = [(1, 2), (2, 1), (2, 3), (3, 4), (4, 5)]
    # Node 5 has a deliberately wrong stored label, which would only be corrected if its component were relabelled.
    stored_labels_df = spark.createDataFrame(
        list((brute.components(links) | {5: 5}).items()), incremental.LABEL_SCHEMA
    )
    events = [
        ("add", 2, 3),
        ("add", 1, 3),
        ("remove", 1, 4),
        ("remove", 2, 1),
        ("remove", 3, 4),
        ("add", 4, 3),
    ]
    events_df = make_events_df(
        spark,
        [
            (event_id, march_timestamp(3), *event)
            for event_id, event in enumerate(events)
        ],
    )
    assert (
        rows(
            incremental.recompute_affected_labels(
                stored_labels_df, graph(links), events_df
            )
        )
        == []
    )


def test_label_history_and_growth_stats_when_stages_span_multiple_passes(
    spark, scratch
):
    rng, last_stage = random.Random(1), 35
    edges = [
        (*edge, rng.choice([0, *range(2, last_stage)]))
        for edge in random_edges(range(120), 130, seed=2)
    ]
    label_history = history.compute_label_history(
        spark.createDataFrame(edges, "src bigint, dst bigint, stage int"), last_stage
    )

    snapshots = [
        brute.components(edge[:2] for edge in edges if edge[2] <= stage)
        for stage in range(last_stage + 1)
    ]
    assert row_counts(label_history.frame) == Counter(
        (node, label, stage)
        for stage, labels in enumerate(snapshots)
        for node, label in labels.items()
        if stage == 0 or snapshots[stage - 1].get(node) != label
    )
    assert rows_by_key(
        history.compute_growth_stats(label_history.frame, last_stage)
    ) == {
        stage: (
            len(labels),
            len(set(labels.values())),
            max(Counter(labels.values()).values()),
        )
        for stage, labels in enumerate(snapshots)
    }


def test_pair_first_connected_matches_brute_force(spark, scratch, data_dir):
    min_timestamp = datetime.min.replace(tzinfo=UTC)
    timestamped_edges = [
        (*label, min_timestamp)
        for label in brute.components(read_table_rows(data_dir, "web_links")).items()
    ]
    timestamped_edges += [
        (src, dst, event_time)
        for _, event_time, op, src, dst in read_table_rows(data_dir, "link_events")
        if op == "add" and event_time
    ]
    probes = read_table_rows(data_dir, "pair_probes")
    connection_times = brute.bottlenecks(timestamped_edges, probes)

    def get_expected_result(probe_id, a, b):
        if None in (a, b):
            return "invalid", None
        if a == b or connection_times.get(probe_id) == min_timestamp:
            return "already", None
        return (
            ("later", connection_times[probe_id])
            if probe_id in connection_times
            else ("never", None)
        )

    expected = {probe[0]: get_expected_result(*probe) for probe in probes}
    assert len({status for status, _ in expected.values()}) == 4
    assert rows_by_key(changes.pair_first_connected(spark, data_dir)) == expected
