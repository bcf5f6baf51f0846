from __future__ import annotations

from collections import defaultdict
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import spark_partition_id

from skerry import Scratch, connected_components
from skerry.jobs.registry import JOBS
from skerry.operators.communities import run_label_propagation
from skerry.operators.edges import join_node_attributes
from skerry.plans import skew
from skerry.plans.ordering import add_row_index, add_group_offsets
from skerry.plans.scratch import get_app_checkpoint_dir
from skerry.plans.skew import RepeatedJoin, join_skewed, split_hot_keys
from tests.helpers import row_counts, rows_by_key, rows, settings, shuffled


def exists_on_disk(table) -> bool:
    return all(Path(urlparse(path).path).exists() for path in table.paths)


def get_explain_output(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


class TestScratch:
    def test_store_collects_metrics_during_write(self, spark, scratch):
        words_df = spark.createDataFrame(
            [("ab", [1, 2]), ("\u00e9", None), (None, [])],
            "word string, numbers array<int>",
        )
        table = scratch.store(words_df, longest="max(length(word))")
        table_copy = scratch.store(table.frame, like=table)
        assert (table.rows, table.extra_bytes, table.metrics) == (
            3,
            2 + 2 + 16,
            {"longest": 2},
        )
        assert (table_copy.rows, table_copy.extra_bytes, table_copy.checkpoints) == (
            3,
            20,
            1,
        )

    def test_only_kept_tables_are_promoted_to_parent_scope(self, spark):
        with Scratch(spark):
            with Scratch(spark) as inner:
                temp_table = inner.store(spark.range(3))
                retained_table = inner.keep(
                    inner.store(temp_table.frame, like=temp_table)
                )
            assert exists_on_disk(retained_table) and not exists_on_disk(temp_table)
        assert not exists_on_disk(retained_table)

    def test_scope_does_not_delete_tables_it_does_not_own(self, spark, scratch):
        table = scratch.store(spark.range(3))
        with Scratch(spark) as inner:
            inner.drop(table)
        assert exists_on_disk(table)

    def test_scope_cleans_up_job_checkpoints_on_exit(self, spark, graph):
        checkpoint_dir = Path(urlparse(get_app_checkpoint_dir(spark)).path)
        paths_before = set(checkpoint_dir.iterdir())
        with Scratch(spark):
            assert (
                connected_components(
                    graph([(1, 2), (2, 3)]), method="join"
                ).labels.count()
                == 2
            )
        assert set(checkpoint_dir.iterdir()) == paths_before

    def test_iterative_self_joins_keep_checkpoint_count_bounded(self, spark, scratch):
        state = scratch.store(spark.range(4))
        for _ in range(12):
            state = scratch.advance(state, state.frame.join(state.lookup(), "id"))
            assert state.checkpoints <= 4
        assert state.rows == 4

    def test_local_session_falls_back_to_warehouse_dir(self):
        checkpoint_dirs = [None]
        context = SimpleNamespace(
            getCheckpointDir=lambda: checkpoint_dirs[-1],
            setCheckpointDir=checkpoint_dirs.append,
            master="local",
        )
        session = SimpleNamespace(
            sparkContext=context, conf={"spark.sql.warehouse.dir": "file:/warehouse"}
        )
        assert get_app_checkpoint_dir(session) == "file:/warehouse/skerry-checkpoints"

    def test_cluster_session_requires_checkpoint_dir(self):
        context = SimpleNamespace(getCheckpointDir=lambda: None, master="yarn")
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            get_app_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


class TestJoins:
    def test_table_is_not_broadcast_when_auto_broadcast_is_disabled(
        self, spark, scratch
    ):
        table = scratch.store(spark.range(0))
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            assert not table.is_small

    def test_string_length_counts_toward_broadcast_threshold(self, spark, scratch):
        short_strings = scratch.store(spark.range(10).selectExpr("string(id) AS node"))
        long_strings = scratch.store(
            spark.range(10).selectExpr("repeat(string(id), 1000) AS node")
        )
        with settings(spark, {"spark.skerry.broadcastBytes": "1000"}):
            assert short_strings.is_small and not long_strings.is_small

    def test_hub_is_spread_across_partitions_when_node_table_is_not_broadcast(
        self, spark, scratch
    ):
        edges = spark.range(0, 300_000, numPartitions=6).selectExpr(
            "id AS src", "IF(id % 2 = 0, 7, id) AS dst"
        )
        nodes = scratch.store(
            spark.range(300_000).selectExpr("id AS node", "id DIV 10 AS component")
        )
        with settings(
            spark,
            {
                "spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.enabled": "false",
            },
        ):
            partition_ids = join_node_attributes(edges, nodes, "component").selectExpr(
                "spark_partition_id() AS task"
            )
            partition_sizes = rows_by_key(
                partition_ids.groupBy("task").count()
            ).values()
        assert sum(partition_sizes) == 300_000
        assert max(partition_sizes) < 1.25 * 300_000 / 8

    def test_skewed_join_balances_100_hot_keys_without_aqe(self, spark, scratch):
        left = spark.range(0, 600_000, numPartitions=6).selectExpr(
            "id % 100 AS node", "id"
        )
        table = scratch.store(spark.range(1000).selectExpr("id AS node"))
        base_conf = {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
        with settings(
            spark,
            base_conf
            | {"spark.sql.shuffle.partitions": "50", "spark.skerry.hotKeyRows": "2000"},
        ):
            partition_sizes = rows_by_key(
                join_skewed(left, table, "node").groupBy(spark_partition_id()).count()
            ).values()
        assert sum(partition_sizes) == 600_000
        assert max(partition_sizes) < 1.25 * 600_000 / 50

    def test_label_propagation_samples_adjacency_once_across_iterations(
        self, graph, scratch, as_if_large, monkeypatch
    ):
        sample_calls, original_sample = [], skew._sample
        monkeypatch.setattr(
            skew,
            "_sample",
            lambda *args: sample_calls.append(1) or original_sample(*args),
        )
        labels = run_label_propagation(
            scratch.store(graph([(0, leaf) for leaf in range(1, 200)])), 10
        )
        assert rows_by_key(labels.frame) == dict.fromkeys(range(200), 0)
        assert len(sample_calls) == 1

    def test_repeated_join_does_not_reshuffle_cached_side(
        self, spark, scratch, as_if_large
    ):
        left = spark.range(400).selectExpr("least(id, 200) AS node", "id")
        table = scratch.store(spark.range(300).selectExpr("id AS node"))
        with RepeatedJoin(left, "node") as repeated_join:
            joined = repeated_join.join(table)
            assert row_counts(joined) == row_counts(left)
            plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan[: plan.index("InMemoryTableScan")]

    @pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
    def test_salted_join_matches_unsalted_join(self, spark, scratch, as_if_large, how):
        key_expr = "int(CASE id % 4 WHEN 0 THEN 2 WHEN 1 THEN 3 WHEN 2 THEN NULL ELSE id - 1 END) AS node"
        left = spark.range(400).selectExpr(key_expr, "id % 5 AS payload")
        table = scratch.store(
            spark.range(200).selectExpr("id - id % 2 AS node", "id AS value")
        )
        assert row_counts(join_skewed(left, table, "node", how)) == row_counts(
            left.join(table.frame, "node", how)
        )

    @pytest.mark.parametrize(
        "name", ["grouped_step", "sorted_step", "window_step", "propagation_step"]
    )
    def test_propagation_step_uses_native_operators_and_predicate_pushdown(
        self, spark, scratch, data_dir, capsys, name
    ):
        plan = get_explain_output(JOBS[name](spark, data_dir), capsys)
        assert "PushedFilters: [IsNotNull(src), IsNotNull(dst)]" in plan
        assert not any(
            keyword in plan
            for keyword in (
                "Python",
                "Arrow",
                "Cartesian",
                "NestedLoop",
                "SinglePartition",
            )
        )


def test_split_hot_keys_isolates_all_rows_of_hot_key(spark, scratch):
    df = spark.range(600_000).selectExpr("IF(id % 3 = 0, -1, id) AS node")
    regular_df, hot_df = split_hot_keys(df, "node")
    assert rows_by_key(hot_df.groupBy("node").count()) == {-1: 200_000}
    assert rows(regular_df.selectExpr("count(1)", "min(node)")) == [(400_000, 1)]


def test_split_hot_keys_handles_more_keys_than_filter_limit(
    spark, scratch, as_if_large
):
    regular_df, hot_df = split_hot_keys(
        spark.range(20_000).selectExpr("IF(id < 15000, id % 150, id) AS node"), "node"
    )
    assert (regular_df.count(), hot_df.count(), hot_df.distinct().count()) == (
        5000,
        15_000,
        150,
    )


def test_row_index_is_sequential_across_partitions(spark, scratch, at_any_size):
    values = shuffled((i % 7, i // 2) for i in range(300))
    indexed = add_row_index(
        spark.createDataFrame(values, "a int, b int"), ["a", "b"], "place"
    )
    assert sorted(rows(indexed.frame)) == [
        (*value, index) for index, value in enumerate(sorted(values))
    ]


def test_group_offsets_have_no_gaps_or_overlaps(spark, scratch, at_any_size):
    table = scratch.store(
        spark.range(400).selectExpr(
            "least(id % 9, 3) AS family", "id", "1 + id % 5 AS size"
        )
    )
    positions_by_group = defaultdict(list)
    for group, _, size, start in rows(
        add_group_offsets(table, ["family"], "id", "size", "start")
    ):
        positions_by_group[group] += range(start, start + size)
    assert len(positions_by_group) == 4
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_group.values()
    )
