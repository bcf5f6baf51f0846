"""Corpus pipeline: language identification, boilerplate removal, near-deduplication, decontamination and tokenization.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but
the last return the columns of the ``documents`` table and ignore any others. See each stage's operator
for how it handles nulls, empty or long texts, duplicate rows and empty tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from skerry.llm.bpe import Tokenizer, encode
from skerry.llm.decontamination import decontaminate
from skerry.llm.jaccard import drop_near_duplicates
from skerry.llm.language import fit_language_model, identify_languages
from skerry.llm.lines import drop_boilerplate_lines
from skerry.llm.tables import DOCUMENT_COLUMNS, read_columns, read_repartitioned
from skerry.plans.scratch import Scratch

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the labelled documents and set ``lang`` to the predicted language.

    Documents with no letters or a low-confidence prediction are dropped. If none is labelled, all are dropped.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    confident_df = identify_languages(docs, fit_language_model(docs)).where(
        col("lang_score") >= MIN_LANGUAGE_SCORE
    )
    return confident_df.withColumn("lang", col("lang_pred")).select(*DOCUMENT_COLUMNS)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines per source, and drop documents that become blank as a result.

    Duplicate documents are counted once here, so that the next stage can keep one copy.
    """
    cleaned_df = drop_boilerplate_lines(
        docs.select(*DOCUMENT_COLUMNS), "source", copies_count_once=True
    )
    filtered_df = cleaned_df.where((col("n_dropped") == 0) | col("text").rlike(r"\S"))
    return filtered_df.withColumn("n_chars", length("text").cast("long")).select(
        *DOCUMENT_COLUMNS
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop whole documents that contain a ``benchmark`` passage, since the surrounding text may leak the answer."""
    benchmark_df = read_columns(spark, sf_dir, "benchmark", "item_id", "text")
    flagged_df = decontaminate(
        docs.select(*DOCUMENT_COLUMNS), benchmark_df, max_coverage=0.0
    )
    return flagged_df.where("NOT rejected").select(*DOCUMENT_COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``n_tokens`` and ``token_ids``, using the default vocabulary of ``Tokenizer.load``."""
    return encode(docs.select(*DOCUMENT_COLUMNS), Tokenizer.load())


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_boilerplate),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to the ``documents`` table, materializing each stage's output as Parquet for the next."""
    docs = read_repartitioned(spark, sf_dir, "documents", *DOCUMENT_COLUMNS)
    previous_results = []
    with Scratch(spark) as scratch:
        for _, stage in STAGES:
            with Scratch(spark) as stage_scratch:
                result = stage_scratch.keep(
                    stage_scratch.store(stage(spark, docs, sf_dir))
                )
            scratch.drop(*previous_results)
            docs, previous_results = result.frame, [result]
        return scratch.keep(result).frame
