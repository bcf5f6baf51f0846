"""Tests for the corpus jobs and pipeline on sample tables with added edge-case rows, and on empty tables."""

from __future__ import annotations

import hashlib
import html
import re

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from skerry.llm import jobs
from skerry.llm.bpe import decode
from skerry.llm.jobs import JOBS
from skerry.llm.tables import DOCUMENT_COLUMNS
from tests.helpers import row_counts, rows_by_key, rows, read_table_rows
from tests.llm.samples import EDGE_CASE_TEXTS, generate_text

EDGE_CASE_ROWS = {
    "documents": [
        {"doc_id": 1000 + i, "text": text} for i, text in enumerate(EDGE_CASE_TEXTS)
    ],
    "pages": [{"page_id": 1000}],
    "embeddings": [
        {"vec_id": 1000},
        {"vec_id": 1020, "embedding": [float("nan")] * 64},
    ],
    "benchmark": [{"item_id": 1000}, {"item_id": 1001, "text": "a B"}],
}


def write_tables(source_dir, output_dir, extra_rows, keep_sample):
    for name in EDGE_CASE_ROWS:
        sample = pq.read_table(source_dir / f"{name}.parquet")
        extra = pa.Table.from_pylist(extra_rows.get(name, []), sample.schema)
        pq.write_table(
            pa.concat_tables([sample, extra]) if keep_sample else extra,
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


@pytest.fixture(scope="module")
def folder(sample_dirs, tmp_path_factory):
    return write_tables(
        sample_dirs / "sf0.001",
        tmp_path_factory.mktemp("corpus"),
        EDGE_CASE_ROWS,
        keep_sample=True,
    )


@pytest.mark.parametrize(
    "name", [name for name in JOBS if hasattr(jobs, f"{name.upper()}_SQL")]
)
def test_job_matches_reference_sql(spark, scratch, folder, name):
    with duckdb.connect() as conn:
        for table_name in EDGE_CASE_ROWS:
            conn.read_parquet(f"{folder}/{table_name}.parquet").create_view(table_name)
        expected = conn.sql(getattr(jobs, f"{name.upper()}_SQL")).to_arrow_table()
    result_df = JOBS[name](spark, folder)
    assert result_df.columns == expected.column_names
    assert row_counts(result_df) == row_counts(expected)


@pytest.mark.parametrize("job", [*JOBS.values(), corpus_pipeline.run])
def test_empty_input_returns_no_rows(spark, scratch, sample_dirs, tmp_path, job):
    assert (
        job(
            spark,
            write_tables(sample_dirs / "sf0.001", tmp_path, {}, keep_sample=False),
        ).collect()
        == []
    )


def test_tokenization_round_trips(spark, scratch, folder):
    texts = {
        doc_id: text or "" for doc_id, text, *_ in read_table_rows(folder, "documents")
    }
    expected = {
        doc_id: hashlib.sha256(text.encode()).hexdigest()
        for doc_id, text in texts.items()
    }
    assert (
        rows_by_key(
            jobs.token_digests(spark, folder).select("doc_id", "decoded_sha256")
        )
        == expected
    )


def test_extracts_article_as_main_text_of_sample_pages(spark, scratch, folder):
    expected = {}
    for page_id, url, page_html in read_table_rows(folder, "pages"):
        blocks = re.split(
            "</?(?:p|h1)>",
            "".join(re.findall("(?s)<article>(.*)</article>", page_html or "")),
        )
        blocks = [
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        ]
        text = "\n\n".join(filter(None, blocks))
        expected[page_id] = (url, text, len(text))
    assert rows_by_key(jobs.main_texts(spark, folder)) == expected


def test_language_prediction_accuracy_on_held_out_documents(spark, scratch, folder):
    labels = {
        doc_id: language
        for doc_id, _, language, *_ in read_table_rows(folder, "documents")
        if language
    }
    predictions = rows_by_key(
        jobs.language_predictions(spark, folder)
        .where("held_out")
        .select("doc_id", "lang_pred")
    )
    is_correct = [
        predictions[doc_id] == labels[doc_id]
        for doc_id in predictions.keys() & labels.keys()
    ]
    assert len(is_correct) > 30 and sum(is_correct) >= 0.95 * len(is_correct)


def test_language_models_are_fit_on_training_split_only(spark, scratch, folder):
    checks_df = jobs.language_model_scores(spark, folder).selectExpr(
        "count(1)",
        "max(train_tokens) = sum(IF(held_out, 0, n_tokens))",
        "bool_and(held_out OR n_known = n_tokens) AND bool_or(n_known < n_tokens)",
        "bool_and(score < 0 AND base_score < 0)",
    )
    assert rows(checks_df) == [
        (len(read_table_rows(folder, "documents")), True, True, True)
    ]


def test_pipeline_applies_every_stage(spark, scratch, sample_dirs, tmp_path, tokenizer):
    clean_docs = {
        doc_id: (generate_text(120, doc_id, language), language)
        for doc_id, language in enumerate(["en", "de", "fr", "es"] * 10)
    }
    raw_docs = {
        doc_id: (f"{text}\nAll pages end like this", language)
        for doc_id, (text, language) in clean_docs.items()
    }
    raw_docs |= {
        50: ("12345 ?!", "en"),
        51: (None, None),
        52: (f"{clean_docs[0][0]} and a little more", "en"),
        53: (
            f"{generate_text(60, 53)} {generate_text(15, 99)} {generate_text(60, 54)}",
            "en",
        ),
        54: ("All pages end like this", "en"),
        55: (generate_text(120, 55, "fr"), None),
    }
    documents = [
        dict(zip(DOCUMENT_COLUMNS, (doc_id, *row, "site", None)))
        for doc_id, row in raw_docs.items()
    ]
    input_rows = {
        "documents": documents + documents[1:2] * 20,
        "benchmark": [{"item_id": 1, "text": generate_text(15, 99)}],
    }
    result_df = corpus_pipeline.run(
        spark,
        write_tables(sample_dirs / "sf0.001", tmp_path, input_rows, keep_sample=False),
    )
    expected = clean_docs | {55: (raw_docs[55][0], "fr")}
    actual = rows_by_key(
        decode(result_df, tokenizer).select("doc_id", "text", "lang", "n_chars")
    )
    assert actual == {
        doc_id: (text, language, len(text))
        for doc_id, (text, language) in expected.items()
    }
