"""Predefined corpus jobs. Each applies one operator to a full table in a data directory and returns per-row results."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, length, lit, monotonically_increasing_id

from skerry.jobs.common import components_cte
from skerry.llm.bpe import Tokenizer, encode
from skerry.llm.decontamination import decontaminate
from skerry.llm.extraction import extract_main_text
from skerry.llm.jaccard import Similarity, label_similarity_components
from skerry.llm.language import fit_language_model, identify_languages
from skerry.llm.lines import BOILERPLATE_RATIO, MIN_PAGES, drop_boilerplate_lines
from skerry.llm.repeats import remove_repeats
from skerry.llm.scoring import fit_attention, score_attention, subword_reader
from skerry.llm.search import quantise, top_inner_products
from skerry.llm.tables import read_columns, read_repartitioned
from skerry.llm.unigram import (
    finalize_unigram_scores,
    fit_unigrams,
    frequent_word_reader,
)
from skerry.llm.urls import Rule, filter_urls
from skerry.llm.words import read_words
from skerry.plans.scratch import store

URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)

_LOWER_CASE_SQL = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)


def token_digests(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and SHA-256 digests of its token IDs and decoded text."""
    documents = read_repartitioned(spark, data_dir, "documents", "doc_id", "text")
    return encode(documents, Tokenizer.load(vocabulary), decoded=True).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each page as plain text."""
    extracted = extract_main_text(
        read_repartitioned(spark, data_dir, "pages", "page_id", "url", "html")
    )
    return extracted.pages.withColumn("n_chars", length("text").cast("long"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap with benchmark items, with a digest of the matched item IDs."""
    documents = read_repartitioned(spark, data_dir, "documents", "doc_id", "text")
    return decontaminate(
        documents, read_columns(spark, data_dir, "benchmark", "item_id", "text")
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


BENCHMARK_OVERLAP_SQL = rf"""
    WITH split AS (
        SELECT *, regexp_extract_all({_LOWER_CASE_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
        FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)),
    items AS (SELECT *, least(len(words), 10) AS size FROM split WHERE item_id IS NOT NULL AND len(words) > 0),
    runs AS (
        SELECT doc_id, item_id, size, unnest(range(len(words) - size + 1)) AS start,
               unnest([array_to_string(words[i + 1 : i + size], ' ') FOR i IN range(len(words) - size + 1)]) AS run
        FROM (FROM items UNION ALL FROM split, (SELECT DISTINCT size FROM items) WHERE doc_id IS NOT NULL)),
    hits AS (
        SELECT doc.doc_id, CAST(item.item_id AS VARCHAR) AS item, unnest(range(doc.start, doc.start + doc.size)) AS word
        FROM runs doc JOIN runs item USING (run) WHERE doc.doc_id IS NOT NULL AND item.item_id IS NOT NULL)
    SELECT doc_id, len(words) AS n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
           sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, n_hit > 0 AS contaminated
    FROM split LEFT JOIN hits USING (doc_id) WHERE doc_id IS NOT NULL GROUP BY 1, 2"""


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for each embedding whose ID is divisible by 20.

    Vectors are quantised in steps of 1/64, and a query is excluded from its own results.
    """
    embeddings = read_columns(spark, data_dir, "embeddings", "vec_id", "embedding")
    vectors = embeddings.select(
        "vec_id", quantise(col("embedding"), 64).alias("vector")
    )
    return top_inner_products(vectors.where("vec_id % 20 = 0"), vectors, 20)


NEAREST_EMBEDDINGS_SQL = """
    WITH vectors AS (
        SELECT vec_id, [floor(64 * CAST(x AS DOUBLE)) FOR x IN embedding] AS vector FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
    scores AS (
        SELECT asking.vec_id AS query_id, other.vec_id,
               CAST(list_inner_product(asking.vector, other.vector) AS BIGINT) AS score
        FROM vectors asking JOIN vectors other ON asking.vec_id <> other.vec_id WHERE asking.vec_id % 20 = 0)
    SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INTEGER) AS rank,
           vec_id, score
    FROM scores QUALIFY rank <= 20"""


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates into connected components, using Jaccard similarity >= 0.9 on three-word shingles."""
    documents = read_repartitioned(spark, data_dir, "documents", "doc_id", "text")
    return label_similarity_components(
        documents, Similarity(shingle_words=3, threshold=0.9)
    )


NEAR_DUPLICATE_COMPONENTS_SQL = rf"""
    WITH RECURSIVE split AS (
        SELECT doc_id, regexp_extract_all({_LOWER_CASE_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents),
    shingles AS (
        SELECT DISTINCT doc_id,
               unnest([array_to_string(words[i + 1 : i + 3], ' ') FOR i IN range(greatest(len(words) - 2, 1))]) AS gram
        FROM split WHERE len(words) > 0),
    sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
    links AS (
        SELECT a.doc_id AS src, b.doc_id AS dst FROM sized a JOIN sized b ON a.gram = b.gram AND a.doc_id < b.doc_id
        GROUP BY src, dst, a.size, b.size HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))),
    {components_cte("labelled", "links")}
    SELECT doc_id, coalesce(size, 0) AS n_shingles, coalesce(component, doc_id) AS component_id,
           count(*) OVER (PARTITION BY component_id) AS component_size
    FROM documents LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id)
    LEFT JOIN labelled ON node = doc_id"""


def boilerplate_free_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines from each document, detecting them per source."""
    return drop_boilerplate_lines(
        read_columns(spark, data_dir, "documents", "doc_id", "source", "text"), "source"
    )


BOILERPLATE_FREE_TEXTS_SQL = f"""
    WITH pages AS (
        SELECT *, string_split(text, chr(10)) AS lines, count(text) OVER (PARTITION BY source) AS total FROM documents),
    numbered AS (SELECT doc_id, source, total, unnest(lines) AS line, unnest(range(len(lines))) AS place FROM pages),
    judged AS (
        SELECT doc_id, line, place, trim(line, ' ' || chr(9) || chr(13)) AS trimmed,
               count(DISTINCT doc_id) OVER (PARTITION BY source, trimmed) AS holders,
               trimmed <> '' AND holders >= {MIN_PAGES} AND holders / total > {BOILERPLATE_RATIO} AS dropped
        FROM numbered)
    SELECT doc_id, source,
           coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), min(line[:0])) AS text,
           count(line) AS n_lines, count(line) FILTER (dropped) AS n_dropped
    FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id, source"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using ``URL_RULES``, falling back to similarity to the URLs that match a rule."""
    return filter_urls(
        read_columns(spark, data_dir, "pages", "page_id", "url"), URL_RULES
    ).drop("url")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's spans of 100+ bytes that duplicate earlier text, with a digest of the remaining text."""
    return remove_repeats(
        read_repartitioned(spark, data_dir, "documents", "doc_id", "text")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Return each document's log10 probability under a self-attention model and a word unigram baseline.

    About one seventh of the documents are marked ``held_out`` and excluded from training both models.
    """
    documents = read_repartitioned(
        spark, data_dir, "documents", "doc_id", "text"
    ).withColumn("held_out", _is_holdout(7))
    tokenizer = Tokenizer.load(vocabulary)
    unigrams = fit_unigrams(documents.where("NOT held_out"))
    tokenized_df = read_words(
        documents, "text", subword_reader(tokenizer), frequent_word_reader(unigrams)
    )
    indexed_df = store(
        tokenized_df.withColumn("serial", monotonically_increasing_id())
    ).frame
    model = fit_attention(indexed_df.where("NOT held_out"), tokenizer)
    return (
        score_attention(
            indexed_df.select("serial", "doc_id", "held_out", "subwords"), model
        )
        .join(finalize_unigram_scores(indexed_df, unigrams).lookup(), "serial")
        .withColumn("train_tokens", lit(unigrams.tokens).cast("long"))
        .select(
            "doc_id",
            "held_out",
            "n_tokens",
            "n_known",
            "train_tokens",
            "base_score",
            "score",
            "n_subwords",
        )
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. About a quarter are marked ``held_out`` and excluded from training."""
    documents = read_repartitioned(
        spark, data_dir, "documents", "doc_id", "text", "lang"
    ).withColumn("held_out", _is_holdout(4))
    model = fit_language_model(documents.where("NOT held_out"))
    predictions_df = identify_languages(documents.drop("lang"), model)
    return predictions_df.selectExpr(
        "doc_id", "held_out", "lang_pred", "lang_score AS score", "lang_family"
    )


def _is_holdout(num_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the holdout fold out of ``num_folds``. Null IDs are never held out."""
    return expr(f"crc32(string(doc_id)) % {num_folds} <=> 2")


JOBS = {
    job.__name__: job
    for job in (
        main_texts,
        url_verdicts,
        language_predictions,
        boilerplate_free_texts,
        near_duplicate_components,
        repeated_passages,
        benchmark_overlap,
        language_model_scores,
        token_digests,
        nearest_embeddings,
    )
}
