"""Hierarchical language identification: predict the family, then the language within that family.

Both stages use one-vs-one linear support vector machines (SVMs) over hashed byte n-grams of the
full text. Each binary SVM is trained in its own Spark group, on a bounded sample of the labelled rows.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count_distinct, expr

from skerry.llm.arrays import matrix_to_binary_array, flatten_bytes
from skerry.llm.columns import add_arrow_columns, column
from skerry.plans.frames import create_local_df

UNDETERMINED = "und"

# ISO 639-1 codes of closely related languages. Any other label forms its own family.
FAMILIES = {
    "Germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "Romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "Slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "Indo-Aryan": ("bn", "hi", "mr", "ne", "ur"),
    "Turkic": ("az", "kk", "tr", "uz"),
    "Finnic": ("et", "fi"),
    "Malayic": ("id", "ms"),
}

MAX_LANGUAGES = 100

_FEATURE_BITS = 12
_NUM_FEATURES = (1 << _FEATURE_BITS) + 1
_BIAS_FEATURE = 0.1
_NGRAM_BYTES = (2, 3, 4)
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_TEXTS_PER_BATCH = 128
_BYTES_PER_BATCH = 1 << 20
_SVM_COST = 10.0
_EPOCHS = 12
_MARGIN_SLOPE = 4.0


@dataclass(frozen=True)
class OneVsOneClassifier:
    """One binary SVM per pair of ``labels``, in ``combinations`` order. A positive margin favours the first label."""

    labels: Sequence[str]
    weights: np.ndarray

    def decide(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's predicted label index and confidence.

        The label with the most pairwise votes wins. Its minimum margin breaks ties and determines the confidence.
        """
        num_labels = len(self.labels)
        first, second = np.triu_indices(num_labels, 1)
        margins = np.full((len(features), num_labels, num_labels), np.inf, np.float32)
        margins[:, first, second] = features @ self.weights.T
        margins[:, second, first] = -margins[:, first, second]
        confidence = 0.5 + 0.5 * np.tanh(_MARGIN_SLOPE / 2 * margins.min(axis=2))
        predictions = ((margins > 0).sum(axis=2) + confidence / 2).argmax(axis=1)
        return predictions, confidence[np.arange(len(features)), predictions]


@dataclass(frozen=True)
class LanguageModel:
    """A family classifier and one language classifier per family, in the order of ``families.labels``."""

    families: OneVsOneClassifier
    languages: Sequence[OneVsOneClassifier]


def fit_language_model(
    labelled_df: DataFrame,
    text_col: str = "text",
    label_col: str = "lang",
    *,
    rows_per_language: int = 1000,
    families: Mapping[str, Sequence[str]] = FAMILIES,
) -> LanguageModel:
    """Train the classifiers on at most ``rows_per_language`` full texts per language, sampled by text hash.

    Rows with a null label, null text or no letters are ignored, and texts are deduplicated per language.
    If no valid rows remain, the model has no languages. To bound the model size, more than
    ``MAX_LANGUAGES`` distinct labels raises ``ValueError``.
    """
    spark = labelled_df.sparkSession
    valid_df = (
        labelled_df.select(
            column(text_col).cast("string").alias("text"),
            column(label_col).cast("string").alias("language"),
        )
        .where(col("language").isNotNull() & col("text").rlike(r"\p{L}"))
        .withColumn("draw", expr("xxhash64(text) / pow(2, 64) + 0.5"))
    )
    language_counts = dict(
        valid_df.groupBy("language")
        .agg(count_distinct("draw"))
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(language_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"The column {label_col} has more than {MAX_LANGUAGES} different labels"
        )
    family_by_language = {
        language: family
        for family, languages in families.items()
        for language in languages
    }
    family_members: dict[str, list[str]] = {}
    for language in sorted(language_counts):
        family_members.setdefault(
            family_by_language.get(language, language), []
        ).append(language)

    # Each classifier has a list of classes, and each class is a list of languages that split its row quota.
    class_sets = [
        list(family_members.values()),
        *([[language] for language in family] for family in family_members.values()),
    ]
    assignments = [
        (
            language,
            classifier_id,
            pair_id,
            sign,
            max(1, rows_per_language // len(class_languages)),
        )
        for classifier_id, classes in enumerate(class_sets)
        for pair_id, pair in enumerate(combinations(classes, 2))
        for sign, class_languages in zip((1, -1), pair)
        for language in class_languages
    ]
    assignments = create_local_df(
        spark,
        assignments,
        "language string, contest int, duel int, sign int, quota int",
    )
    svms_df = (
        add_arrow_columns(
            _sample(valid_df, language_counts, rows_per_language),
            _extract_packed_features,
            ["text"],
            "features binary",
            ["text"],
        )
        .join(broadcast(assignments), "language")
        .where("place <= quota")
        .groupBy("contest", "duel")
        .applyInArrow(_fit_binary_svm, "contest int, duel int, weights binary")
    )
    weights = [bytearray() for _ in class_sets]
    for classifier_id, _, svm_weights in sorted(svms_df.collect()):
        weights[classifier_id] += svm_weights
    family_weights, *language_weights = (
        np.frombuffer(packed, np.float32).reshape(-1, _NUM_FEATURES)
        for packed in weights
    )
    return LanguageModel(
        OneVsOneClassifier(list(family_members), family_weights),
        list(map(OneVsOneClassifier, family_members.values(), language_weights)),
    )


def identify_languages(
    documents: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, ``lang_family`` and ``lang_score`` (a confidence from 0 to 1), based only on the text.

    Null texts and texts without letters get ``und``, a null family and a score of 0, as do all texts if the
    model has no languages. Texts are never truncated, identical texts get identical predictions, and ties
    resolve to the first label. Other columns are preserved unless they share a name with an output column.
    Empty input produces empty output.
    """
    output_schema = "lang_pred string, lang_family string, lang_score double"
    return add_arrow_columns(
        documents, partial(_predict_languages, model), [text_col], output_schema
    )


def _sample(
    df: DataFrame, language_counts: Mapping[str, int], max_rows: int
) -> DataFrame:
    """Return the ``max_rows`` lowest-hash texts per language, prefiltering to about twice that before ranking."""
    fractions = [
        (language, 2 * max_rows / count) for language, count in language_counts.items()
    ]
    fractions = create_local_df(
        df.sparkSession, fractions, "language string, share double"
    )
    sampled_df = (
        df.join(broadcast(fractions), "language")
        .where("draw <= share")
        .dropDuplicates(["language", "draw"])
    )
    rank_expr = "row_number() OVER (PARTITION BY language ORDER BY draw) AS place"
    return sampled_df.selectExpr("language", "text", rank_expr).where(
        f"place <= {max_rows}"
    )


def _fit_binary_svm(examples: pa.Table) -> pa.Table:
    """Minimise the class-balanced squared hinge loss by dual coordinate descent (Hsieh et al., 2008)."""
    order = pc.sort_indices(
        examples, [("place", "ascending"), ("language", "ascending")]
    ).to_numpy()
    rows = [
        np.frombuffer(packed.as_buffer(), np.float32) for packed in examples["features"]
    ]
    signs = examples["sign"].to_pylist()
    regularisation = {
        sign: count / (_SVM_COST * len(signs)) for sign, count in Counter(signs).items()
    }
    weights = np.zeros(_NUM_FEATURES, np.float32)
    duals = [0.0] * len(rows)
    rng = np.random.default_rng(0)
    for _ in range(_EPOCHS):
        for index in rng.permutation(order):
            row, sign = rows[index], signs[index]
            gradient = (
                sign * float(row @ weights) - 1 + regularisation[sign] * duals[index]
            )
            step = max(
                -duals[index], -gradient / (1 + _BIAS_FEATURE**2 + regularisation[sign])
            )
            if step:
                duals[index] += step
                weights += step * sign * row
    return (
        examples.select(["contest", "duel"])
        .slice(0, 1)
        .append_column("weights", pa.array([weights.tobytes()]))
    )


def _predict_languages(model: LanguageModel, texts: pa.Array) -> list:
    texts = texts.cast(pa.large_string())
    language = np.full(len(texts), UNDETERMINED, object)
    family = np.full(len(texts), None)
    score = np.zeros(len(texts))
    has_letter = (
        pc.match_substring_regex(texts, r"\pL")
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )
    valid_indices = np.flatnonzero(has_letter & bool(model.languages))
    for start in range(0, len(valid_indices), _TEXTS_PER_BATCH):
        batch_indices = valid_indices[start : start + _TEXTS_PER_BATCH]
        features = _extract_features(texts.take(batch_indices))
        family_ids, score[batch_indices] = model.families.decide(features)
        for family_id in np.unique(family_ids):
            classifier = model.languages[family_id]
            in_family = family_ids == family_id
            predictions, confidence = classifier.decide(features[in_family])
            family[batch_indices[in_family]] = model.families.labels[family_id]
            language[batch_indices[in_family]] = np.array(classifier.labels, object)[
                predictions
            ]
            score[batch_indices[in_family]] *= confidence
    return [language, family, score.round(4)]


def _extract_packed_features(texts: pa.Array) -> list:
    batches = [
        _extract_features(texts.slice(start, _TEXTS_PER_BATCH))
        for start in range(0, len(texts), _TEXTS_PER_BATCH)
    ]
    return [matrix_to_binary_array(np.concatenate(batches))]


def _extract_features(texts: pa.Array) -> np.ndarray:
    """Return the square roots of each text's hashed n-gram frequencies (a unit vector), plus a bias feature."""
    space, empty = (pa.scalar(text, pa.large_string()) for text in (" ", ""))
    padded = pc.binary_join_element_wise(
        space, pc.utf8_lower(texts.cast(pa.large_string())), space, empty
    )
    data, offsets = flatten_bytes(padded)
    counts = np.zeros(len(texts) * _NUM_FEATURES, np.int64)
    for start in range(0, len(data), _BYTES_PER_BATCH):
        chunk = data[start : start + _BYTES_PER_BATCH + max(_NGRAM_BYTES)]
        lengths = np.diff(offsets.clip(start, start + len(chunk)))
        row_offsets = np.repeat(
            np.arange(len(texts), dtype=np.uint32) * _NUM_FEATURES, lengths
        )
        ngrams = chunk.astype(np.uint32)
        for size in _NGRAM_BYTES:
            ngrams = ngrams[:-1] << 8 | chunk[size - 1 :]
            buckets = ngrams * _HASH_MULTIPLIER >> 32 - _FEATURE_BITS
            # Discard n-grams that cross a text boundary by counting them in the bias bucket, which is overwritten.
            buckets[row_offsets[: len(ngrams)] != row_offsets[size - 1 :]] = (
                _NUM_FEATURES - 1
            )
            counts += np.bincount(
                (buckets + row_offsets[: len(ngrams)])[:_BYTES_PER_BATCH],
                minlength=len(counts),
            )
    features = counts.reshape(-1, _NUM_FEATURES).astype(np.float32)
    features = np.sqrt(features / features[:, :-1].sum(axis=1, keepdims=True))
    features[:, -1] = _BIAS_FEATURE
    return features
