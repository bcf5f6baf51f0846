"""Streaming tests for late events, redeliveries in later batches, and a crash between batch write and commit."""

from __future__ import annotations

from functools import partial

import pytest

from skerry.sources.tables import SCHEMAS
from skerry.streaming.components import DailyComponents, LiveComponents, MergeAlerts
from skerry.streaming.links import EdgeIngest, HubAlerts, LinkState, NeighborState
from skerry.streaming.replay import replay
from tests.datasets import march_timestamp
from tests.helpers import rows, settings

FIRST_BATCH = [
    (1, march_timestamp(3, 10), "add", 5, 6),
    (2, march_timestamp(3, 10, 20), "add", 7, 8),
    (3, march_timestamp(4), "remove", 5, 6),
    (4, march_timestamp(4), "add", 9, 9),
    (5, march_timestamp(4), "recheck", 1, 2),
]
SECOND_BATCH = [
    FIRST_BATCH[0],
    (6, march_timestamp(3, 10, 40), "add", 7, 6),
    (7, march_timestamp(3, 10, 50), "add", 5, 6),
    (8, march_timestamp(4), "add", 8, 1),
    (9, None, "add", 2, 3),
]


@pytest.fixture
def run(spark, scratch, tmp_path):
    """Process each batch with a new job instance, then delete the last commit so that its batch is reprocessed."""

    def run_batches(make_job, batches=(FIRST_BATCH, SECOND_BATCH), table="link_events"):
        def run_new_job():
            job = make_job(spark, str(tmp_path / "job"))
            job.catch_up(
                spark.readStream.schema(SCHEMAS[table]).parquet(
                    str(tmp_path / "landing")
                )
            )
            return job

        for batch in batches:
            spark.createDataFrame(batch, SCHEMAS[table]).coalesce(1).write.parquet(
                str(tmp_path / "landing"), "append"
            )
            run_new_job()
        commits = list(tmp_path.glob(f"job/checkpoints/*/commits/*{len(batches) - 1}*"))
        assert commits
        for commit in commits:
            commit.unlink()
        return sorted(rows(run_new_job().result()))

    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield run_batches


def test_link_state(run):
    assert run(LinkState) == [
        (5, 6, False, march_timestamp(3, 10), march_timestamp(4), 3),
        (7, 6, True, march_timestamp(3, 10, 40), march_timestamp(3, 10, 40), 1),
        (7, 8, True, march_timestamp(3, 10, 20), march_timestamp(3, 10, 20), 1),
        (8, 1, True, march_timestamp(4), march_timestamp(4), 1),
        (9, 9, True, march_timestamp(4), march_timestamp(4), 1),
    ]


def test_neighbor_state(run):
    assert run(NeighborState) == [(1, 8, 1), (5, 6, 1), (6, 5, 2), (7, 6, 2), (8, 1, 2)]


def test_late_events_raise_hub_alerts_for_past_windows(run):
    assert run(partial(HubAlerts, min_sources=2)) == [
        (march_timestamp(3, 9, 45), 6, 2),
        (march_timestamp(3, 10), 6, 2),
        (march_timestamp(3, 10, 15), 6, 2),
        (march_timestamp(3, 10, 30), 6, 2),
    ]


def test_live_components_relabel_nodes_from_earlier_batches(run):
    assert run(LiveComponents) == [(1, 1), (5, 1), (6, 1), (7, 1), (8, 1)]


def test_late_events_update_daily_components(run):
    assert run(DailyComponents) == [
        (march_timestamp(3).date(), 5, 4, 4),
        (march_timestamp(4).date(), 1, 2, 1),
    ]


def test_merge_alerts_are_stateless_and_emitted_once(spark, run, graph, tmp_path):
    links = graph([(5, 50), (6, 60), (60, 61), (7, 8)])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert run(partial(MergeAlerts, links=links)) == [
            (1, 5, 6, 2),
            (6, 7, 6, 2),
            (7, 5, 6, 2),
        ]
    assert not list(tmp_path.glob("job/checkpoints/table/state/*"))


def test_replay_runs_multiple_batches_and_sizes_state_partitions_from_archive(
    spark, tmp_path
):
    archive = spark.createDataFrame(FIRST_BATCH + SECOND_BATCH, SCHEMAS["link_events"])
    with settings(spark, {"spark.sql.shuffle.partitions": "500"}):
        degrees = replay(
            archive, "event_id", NeighborState(spark, str(tmp_path)), deliveries=2
        ).drop("min_nbr")
        assert spark.conf.get("spark.sql.shuffle.partitions") == "500"
    assert sorted(rows(degrees)) == [(1, 1), (5, 1), (6, 2), (7, 2), (8, 2)]
    assert len(list(tmp_path.glob("checkpoints/table/commits/[0-9]"))) == 2
    assert (
        len(list(tmp_path.glob("checkpoints/table/state/0/[0-9]*")))
        == spark.sparkContext.defaultParallelism
    )


def test_outlier_id_does_not_skew_replay_batch_sizes(spark, tmp_path):
    lines = spark.range(900).selectExpr(
        "IF(id = 0, 1000000000000, id) AS line_id", "'a' file_path", "'1 2' line_text"
    )
    assert replay(lines, "line_id", EdgeIngest(spark, str(tmp_path))).count() == 900
    batch_sizes = [
        spark.read.parquet(str(batch_dir)).count()
        for batch_dir in tmp_path.glob("landing/delivery-*")
    ]
    assert batch_sizes == pytest.approx([300] * 3, abs=5)


@pytest.mark.parametrize("chosen", [None, "HDFSBackedStateStoreProvider"])
def test_state_store_defaults_to_rocksdb_unless_configured(spark, tmp_path, chosen):
    provider_key = "spark.sql.streaming.stateStore.providerClass"
    archive = spark.createDataFrame(FIRST_BATCH, SCHEMAS["link_events"])
    with settings(
        spark,
        (
            {provider_key: f"org.apache.spark.sql.execution.streaming.state.{chosen}"}
            if chosen
            else {}
        ),
    ):
        replay(archive, "event_id", LinkState(spark, str(tmp_path)), deliveries=1)
    assert (chosen or "RocksDBStateStoreProvider") in (
        tmp_path / "checkpoints/table/offsets/0"
    ).read_text()
    assert spark.conf.get(provider_key, None) is None


def test_edge_ingest_appends_each_line_exactly_once(spark, run, tmp_path):
    # The malformed line is synthetic.
    batches = [
        [(1, "a", "1 2"), (2, "a", "# note")],
        [(3, "a", "1 2"), (4, "a", "oops"), (5, "a", "3 3")],
    ]
    assert run(EdgeIngest, batches, "edge_lines") == [
        (1, "a", 1, 2),
        (3, "a", 1, 2),
        (5, "a", 3, 3),
    ]
    assert rows(spark.read.parquet(str(tmp_path / "job/quarantine"))) == [
        (4, "a", "oops", "too_few_tokens")
    ]
