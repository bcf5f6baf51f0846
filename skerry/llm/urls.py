"""Allow or block URLs by rule, falling back to character-level language models, in pure Spark SQL.

URLs that match a rule are the training examples. One variable-order Markov model is trained on the allowed
URLs and another on the blocked URLs, each interpolating its orders with Witten-Bell smoothing. A URL's *ratio*
is the difference between its two per-character log-likelihoods. Held-out examples are used to calibrate
the ratio into a probability. The models are stored as n-gram count tables, built without sampling.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    lit,
    ln,
    md5,
    regexp_extract,
    regexp_extract_all,
    sort_array,
    struct,
    tanh,
    translate,
    unhex,
    when,
)

from skerry.llm.columns import column, pack_columns, unpack_columns
from skerry.plans.scratch import Scratch, StoredFrame
from skerry.plans.skew import join_skewed

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_START, _END = "\x02", "\x03"
_UNSEEN_PROBABILITY = 1 / 256
_CALIBRATION_FOLDS = 5
_MIN_VARIANCE = 1e-4

# Log ratios are summed as fixed-point integers so that verdicts do not depend on row order.
_FIXED_POINT_SCALE = 1e9


class Rule(NamedTuple):
    """An allow or block rule for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    url_col: str = "url",
    *,
    order: int = 4,
    block_above: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``ratio`` and ``block_probability`` to every row.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lower-cased, and the
    path from there to the next ``?`` or ``#``. Both are empty for a null URL or one without ``://``. The
    longest matching rule applies, with ties going to the first. Unmatched URLs are blocked if their
    probability exceeds ``block_above``. The probability is 0 unless the rules yield examples of both classes.

    A null URL is scored as an empty string, and long URLs are not truncated. Duplicate URLs count as one
    example and get the same verdict. Other columns pass through unless their names collide with an output column.
    Empty input produces empty output. ``order`` is the maximum context length, in characters.
    """
    with_rules = _apply_rules(
        pack_columns(pages, url=coalesce(column(url_col).cast("string"), lit(""))),
        rules,
    )
    with Scratch(pages.sparkSession) as scratch:
        distinct = with_rules.selectExpr(
            "url", "ruling.verdict = 'block' AS blocked"
        ).distinct()
        urls = scratch.store(
            distinct.selectExpr(
                "*", f"pmod(xxhash64(url), {_CALIBRATION_FOLDS}) = 0 AS held_out"
            )
        )
        # Each character is exploded into a row, so size partitions by character count rather than file size.
        num_partitions = min(
            scratch.limits.tasks_for(urls.extra_bytes),
            scratch.limits.shuffle_partitions,
        )
        ngrams = _extract_ngrams(urls.frame.repartition(num_partitions, "url"), order)
        ngram_counts = ngrams.groupBy("gram").agg(
            expr("count_if(NOT held_out AND NOT blocked) AS allowed"),
            expr("count_if(NOT held_out AND blocked) AS blocked"),
        )
        scored = join_skewed(
            ngrams, _compute_log_ratios(scratch.store(ngram_counts), order), "gram"
        )
        ratio = expr(f"sum(log_ratio) / count(1) / {_FIXED_POINT_SCALE} AS ratio")
        ratios = scratch.keep(
            scratch.store(scored.groupBy("key", "blocked", "held_out").agg(ratio))
        )
    probability = _calibrated_probability(ratios.frame)
    model_verdict = when(probability > block_above, "block").otherwise("allow")
    return unpack_columns(
        join_skewed(
            with_rules.withColumn("key", _key()), ratios.select("key", "ratio"), "key"
        ),
        host=col("host"),
        path=col("path"),
        rule=col("ruling.rule"),
        verdict=coalesce("ruling.verdict", model_verdict),
        ratio=col("ratio"),
        block_probability=probability,
    )


def extract_host(url: Column) -> Column:
    """Return the URL's host with A-Z lower-cased, or an empty string if the URL is null or has no host."""
    host = regexp_extract(coalesce(url.cast("string"), lit("")), _HOST_AND_PATH, 1)
    return translate(host, ascii_uppercase, ascii_lowercase)


def _apply_rules(urls: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    rule_exprs = [
        when(
            concat(lit("."), "host").endswith(f".{rule.host}")
            & col("path").startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    matched_rule = coalesce(
        *rule_exprs, lit(None).cast("struct<rule: string, verdict: string>")
    )
    url_parts = {
        "host": extract_host(col("url")),
        "path": regexp_extract("url", _HOST_AND_PATH, 2),
    }
    return urls.withColumns(url_parts).withColumn("ruling", matched_rule)


def _key() -> Column:
    """Hash the URL into a compact join key, to avoid repeating the full URL on every n-gram row."""
    return unhex(md5("url"))


def _extract_ngrams(urls: DataFrame, order: int) -> DataFrame:
    """Explode URLs into n-grams: each character and the end marker, with the preceding ``order`` characters."""
    chars = regexp_extract_all(
        concat(lit(_START * order), "url", lit(_END)), lit("(?s)."), 0
    )
    tokenized = urls.select(
        _key().alias("key"), "blocked", "held_out", chars.alias("letters")
    )
    ngrams = f"transform(sequence(1, size(letters) - {order}), at -> array_join(slice(letters, at, {order + 1}), ''))"
    return tokenized.selectExpr(
        "key", "blocked", "held_out", f"explode_outer({ngrams}) AS gram"
    )


def _compute_log_ratios(ngram_counts: StoredFrame, order: int) -> StoredFrame:
    """Return ``(gram, log_ratio)``: the blocked-to-allowed log-likelihood ratio of each n-gram's last character."""
    with Scratch(ngram_counts.frame.sparkSession) as scratch:
        suffixes = ngram_counts.frame.selectExpr(
            "*", f"explode(sequence(0, {order})) AS depth"
        ).selectExpr(
            "*",
            "right(gram, depth + 1) AS ending",
            "left(right(gram, depth + 1), depth) AS context",
        )
        models = ("allowed", "blocked")
        grouped = suffixes.where("allowed + blocked > 0").groupBy("ending", "context")
        counts = scratch.store(
            grouped.agg(*(F.sum(model).alias(f"{model}_count") for model in models))
        )
        contexts = scratch.store(
            counts.frame.groupBy("context").agg(
                *(expr(f"sum({model}_count) AS {model}_total") for model in models),
                *(
                    expr(f"count_if({model}_count > 0) AS {model}_kinds")
                    for model in models
                ),
            )
        )
        joined = join_skewed(
            suffixes.drop(*models),
            counts.select("* EXCEPT (context)"),
            "ending",
            "left",
        )
        joined = join_skewed(joined, contexts, "context", "left", keys_from=suffixes)
        stat_cols = (
            f"{model}_{name}"
            for model in models
            for name in ("count", "total", "kinds")
        )
        levels = joined.groupBy("gram").agg(
            sort_array(collect_list(struct("depth", *stat_cols))).alias("levels")
        )
        log_ratio = F.round(
            _FIXED_POINT_SCALE
            * ln(
                _interpolated_probability("blocked")
                / _interpolated_probability("allowed")
            )
        ).cast("long")
        return scratch.keep(
            scratch.store(levels.select("gram", log_ratio.alias("log_ratio")))
        )


def _interpolated_probability(model: str) -> Column:
    """Apply Witten-Bell interpolation from the shortest context to the longest, skipping unseen contexts."""

    def interpolate(acc: Column, level: Column) -> Column:
        count, total, num_types = (
            level[f"{model}_{name}"] for name in ("count", "total", "kinds")
        )
        return when(
            total > 0, (coalesce(count, lit(0)) + num_types * acc) / (total + num_types)
        ).otherwise(acc)

    return aggregate("levels", lit(_UNSEEN_PROBABILITY), interpolate)


def _calibrated_probability(ratios: DataFrame) -> Column:
    """Return the block probability, from two Gaussians with pooled variance fitted to the ratios.

    A class with no held-out examples falls back to its training examples.
    """
    moments = (
        ratios.where("blocked IS NOT NULL")
        .groupBy("blocked", "held_out")
        .agg(
            expr("count(1) AS size"),
            expr("avg(ratio) AS mean"),
            expr("var_pop(ratio) AS variance"),
        )
    )
    class_stats = {
        row.blocked: row
        for row in sorted(moments.collect(), key=lambda row: row.held_out)
    }
    if len(class_stats) < 2:
        return lit(0.0)
    allowed = class_stats[False]
    blocked = class_stats[True]
    variance = (allowed.size * allowed.variance + blocked.size * blocked.variance) / (
        allowed.size + blocked.size
    )
    slope = max(0.0, blocked.mean - allowed.mean) / max(variance, _MIN_VARIANCE)
    log_odds = slope * (col("ratio") - (allowed.mean + blocked.mean) / 2) + math.log(
        blocked.size / allowed.size
    )
    return F.round(0.5 + 0.5 * tanh(log_odds / 2), 9)
