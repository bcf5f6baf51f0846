from __future__ import annotations

import json

import pytest
from pyspark.sql.functions import expr

from skerry.jobs.matching import match_model_clusters
from skerry.jobs.structure import spam_node_model
from skerry.models.classifier import (
    EvaluationMetrics,
    fit_and_score,
    train_test_split_exprs,
)
from skerry.models.matches import cluster_predicted_matches
from skerry.models.spam import score_pages
from skerry.sources.tables import read_table
from tests import brute
from tests.helpers import rows_by_key, read_table_rows


def area_under_roc(scores: dict, labels: dict) -> float:
    positive = [scores[key] for key, label in labels.items() if label]
    negative = [scores[key] for key, label in labels.items() if not label]
    return sum((a > b) + (a == b) / 2 for a in positive for b in negative) / (
        len(positive) * len(negative)
    )


def with_held_out_flipped(df, id_col: str, label_col: str):
    return df.withColumn(
        label_col, expr(f"IF({id_col} % 5 = 0, NOT {label_col}, {label_col})")
    )


class TestMatchModel:
    def test_meets_and_reports_holdout_metrics(
        self, spark, scratch, sample_dirs, tmp_path
    ):
        input_dir = str(sample_dirs / "sf0.01")
        scores = rows_by_key(
            match_model_clusters(spark, input_dir, str(tmp_path)).drop("cluster_key")
        )
        verdicts = {
            row[0]: row[-1] for row in read_table_rows(input_dir, "record_matches")
        }
        held_out = {
            key: verdicts[key]
            for key in scores
            if key % 5 == 0 and verdicts[key] is not None
        }
        accuracy = sum(
            (scores[key] >= 0.5) == verdict for key, verdict in held_out.items()
        ) / len(held_out)

        assert area_under_roc(scores, held_out) >= 0.88 and accuracy >= 0.8
        metrics = EvaluationMetrics(
            **json.loads((tmp_path / "quality.json").read_text())
        )
        assert metrics.accuracy == pytest.approx(accuracy)
        assert metrics.area_under_roc == pytest.approx(area_under_roc(scores, held_out))

    def test_clusters_edge_case_rows_without_label_leakage(
        self, spark, scratch, data_dir
    ):
        matches = read_table(spark, data_dir, "record_matches")
        predictions = rows_by_key(cluster_predicted_matches(matches).rows)
        record_pairs = {
            row[0]: row[1:3] for row in read_table_rows(data_dir, "record_matches")
        }
        assert set(predictions) == {
            key
            for key, pair in record_pairs.items()
            if not set(pair) & {None, "", "unknown"}
        }
        labels = brute.components_with_self_loops(
            [record_pairs[key] for key, (prob, _) in predictions.items() if prob >= 0.5]
        )
        for key, (prob, cluster) in predictions.items():
            assert 0 <= prob <= 1
            assert cluster == (labels[record_pairs[key][0]] if prob >= 0.5 else None)
        assert (
            rows_by_key(
                cluster_predicted_matches(
                    with_held_out_flipped(matches, "match_id", "verdict")
                ).rows
            )
            == predictions
        )


class TestSpamModel:
    def test_meets_holdout_auc_without_label_leakage(self, spark, scratch, sample_dirs):
        input_dir = str(sample_dirs / "sf0.01")
        pages = read_table(spark, input_dir, "web_nodes")
        links = read_table(spark, input_dir, "web_links")
        scores = rows_by_key(score_pages(pages, links).rows.drop("component_size"))
        held_out = {
            row[0]: row[3]
            for row in read_table_rows(input_dir, "web_nodes")
            if row[0] % 5 == 0 and row[3] is not None
        }
        assert area_under_roc(scores, held_out) >= 0.9

        flipped_result = score_pages(
            with_held_out_flipped(pages, "node_id", "is_spam"), links
        )
        assert rows_by_key(flipped_result.rows.drop("component_size")) == pytest.approx(
            scores
        )

    def test_returns_score_and_component_size_for_every_page(
        self, spark, scratch, data_dir
    ):
        predictions = rows_by_key(spam_node_model(spark, data_dir))
        labels = brute.components(read_table_rows(data_dir, "web_links"))
        component_ids = list(labels.values())
        expected_sizes = {
            node: component_ids.count(labels.get(node)) or 1
            for node, *_ in read_table_rows(data_dir, "web_nodes")
        }
        assert {node: size for node, (size, _) in predictions.items()} == expected_sizes
        assert all(0 <= prob <= 1 for _, prob in predictions.values())


def test_single_class_labels_yield_constant_probability(spark, scratch):
    labelled_df = spark.range(1, 5).selectExpr(
        "id", *train_test_split_exprs("id", "IF(id < 3, true, NULL)")
    )
    prediction = fit_and_score(labelled_df, {"size": "id"}, "id")
    assert rows_by_key(prediction.rows) == dict.fromkeys(range(1, 5), 0.75)
    assert prediction.quality == EvaluationMetrics(0, 0, None, None)
