"""Two-stage language identification: predict the family, then the language within it.

Both stages use linear SVMs on hashed character n-grams. Families are classified one-vs-rest.
Closely related languages share most n-grams, so they are classified one-vs-one, which lets each SVM
focus on the features that distinguish its pair.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stoplag.llm.arrays import get_parent_indices, sums
from stoplag.llm.corpus import collect_training_sample
from stoplag.llm.texts import (
    SPACE,
    Columns,
    to_code_points,
    normalize_char,
    iter_slices,
    translate,
    with_text_columns,
)

UNDETERMINED = "und"
# A text split evenly between two known languages scores about 0.5 and passes this threshold.
MIN_SCORE = 0.4
MAX_SAMPLE_ROWS = 3000
MAX_SAMPLE_BYTES = 16 * 2**20

# ISO 639-1 codes by family. An unlisted language is treated as its own family.
LANGUAGE_FAMILIES = {
    "Baltic": ("lt", "lv"),
    "Celtic": ("br", "cy", "ga", "gd"),
    "Finnic": ("et", "fi"),
    "Germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "Indo-Aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "Malayic": ("id", "ms"),
    "Romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "Slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "Turkic": ("az", "kk", "ky", "tr", "uz"),
}

_FEATURE_BITS = 12
_MAX_NGRAM_LENGTH = 3
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_EXCERPT_LENGTH = 60
_SVM_COST = 0.3
_EPOCHS = 8
# Log-odds assigned to a text that lies exactly on an SVM's margin.
_MARGIN_LOG_ODDS = 4.0


class FamilyClassifier(NamedTuple):
    """One-vs-one classifier. ``duels`` holds one weight row per pair of ``languages``, in order."""

    name: str
    languages: list[str]
    duels: np.ndarray


class LanguageModel(NamedTuple):
    """Classifiers for the language ``families``, with one row of one-vs-rest ``weights`` each."""

    families: list[FamilyClassifier]
    weights: np.ndarray


def train_language_model(
    docs: DataFrame,
    families: Mapping[str, Sequence[str]] = LANGUAGE_FAMILIES,
    max_rows: int = MAX_SAMPLE_ROWS,
    max_bytes: int = MAX_SAMPLE_BYTES,
) -> LanguageModel:
    """Fit on full texts sampled evenly across ``lang``, capped at ``max_rows`` and ``max_bytes``.

    Rows with a null language or no letters are excluded, and texts are deduplicated. A short
    excerpt of each text is added as an extra example so that the margins also hold for short texts.
    """
    labeled_df = docs.select("text", F.col("lang").alias("label")).filter(
        F.col("text").rlike(r"\p{L}")
    )
    sample = collect_training_sample(labeled_df, lambda rows: rows, max_rows, max_bytes)
    texts = sample["text"].combine_chunks()
    excerpts = pa.array(
        (_get_middle_excerpt(text.as_py()) for text in texts), pa.string()
    )
    features = np.empty((2 * len(texts), 2**_FEATURE_BITS), np.float32)
    offset = 0
    for batch in (*iter_slices(texts), *iter_slices(excerpts)):
        features[offset : offset + len(batch)] = _extract_features(batch)[0]
        offset += len(batch)
    languages = np.array(sample["label"].to_pylist() * 2, object)

    family_by_language = {
        code: name for name, codes in families.items() for code in codes
    }
    languages_by_family: dict[str, list[str]] = {}
    for language in sorted(set(languages)):
        languages_by_family.setdefault(
            family_by_language.get(language, language), []
        ).append(language)

    def fit_svms(label_arrays: list[np.ndarray]) -> np.ndarray:
        weights = [_fit_svm(features, labels) for labels in label_arrays]
        return np.array(weights, np.float32).reshape(-1, features.shape[1])

    def fit_one_vs_one(family_languages: list[str]) -> np.ndarray:
        pairs = combinations(family_languages, 2)
        return fit_svms([(languages == a) * 1 - (languages == b) for a, b in pairs])

    return LanguageModel(
        [
            FamilyClassifier(name, codes, fit_one_vs_one(codes))
            for name, codes in languages_by_family.items()
        ],
        fit_svms(
            [
                np.isin(languages, codes) * 2 - 1
                for codes in languages_by_family.values()
            ]
        ),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add each text's ``family``, its ``lang_pred`` and a ``score`` from 0 to 1.

    The language with the most one-vs-one votes is predicted, with ties broken by minimum margin and
    then by name. The score is the family confidence times the winner's lowest pairwise confidence.

    Null texts and texts without letters get ``und``, a null family and a score of 0, as do all
    texts if the model is empty. Texts are never truncated, rows are classified independently, and
    existing columns with the same names as the output columns are overwritten.
    """
    schema = "family string, lang_pred string, score double"
    return with_text_columns(docs, lambda texts: _predict(texts, model), schema)


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows whose language :func:`identify_languages` detects with at least ``min_score``.

    Rows are returned unchanged. An empty model cannot score texts, so in that case only texts
    without letters are dropped.
    """
    if not model.families:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    scored_df = with_text_columns(
        docs, lambda texts: _predict(texts, model)[2:], "_score double"
    )
    return scored_df.filter(
        (F.col("_score") > 0) & (F.col("_score") >= min_score)
    ).drop("_score")


def _predict(texts: pa.Array, model: LanguageModel) -> Columns:
    family_names = np.full(len(texts), None)
    languages = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    if model.families:
        features, has_letter = _extract_features(texts)
        odds = np.exp(_MARGIN_LOG_ODDS / 2 * _compute_margins(features, model.weights))
        for family_idx, family in enumerate(model.families):
            rows = np.flatnonzero(has_letter & (odds.argmax(axis=1) == family_idx))
            winners, min_margins = _vote_one_vs_one(features[rows], family)
            family_names[rows], languages[rows] = (
                family.name,
                np.array(family.languages, object)[winners],
            )
            family_probs = odds[rows, family_idx] / odds[rows].sum(axis=1)
            scores[rows] = family_probs / (1 + np.exp(-_MARGIN_LOG_ODDS * min_margins))
    return [
        pa.array(family_names, pa.string()),
        pa.array(languages, pa.string()),
        scores,
    ]


def _vote_one_vs_one(
    features: np.ndarray, family: FamilyClassifier
) -> tuple[np.ndarray, np.ndarray]:
    n_languages = len(family.languages)
    margins = np.full((len(features), n_languages, n_languages), np.inf)
    first, second = np.triu_indices(n_languages, 1)
    margins[:, first, second] = _compute_margins(features, family.duels)
    margins[:, second, first] = -margins[:, first, second]
    votes = (margins > 0).sum(axis=2)
    min_margins = margins.min(axis=2)
    winners = np.where(
        votes == votes.max(axis=1, keepdims=True), min_margins, -np.inf
    ).argmax(axis=1)
    return winners, min_margins[np.arange(len(features)), winners]


def _compute_margins(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute SVM margins row by row so that, unlike matmul, rounding is batch-independent."""
    return np.vecdot(features[:, None], weights).astype(np.float64)


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the square roots of each text's n-gram frequencies and whether it has a letter."""
    code_points, offsets = to_code_points(texts)
    encoded = translate(
        code_points, lambda c: 2 * normalize_char(c) + c.isalpha(), np.uint32
    )
    padding = _MAX_NGRAM_LENGTH - 1
    padded_chars = np.insert(encoded >> 1, np.repeat(offsets, padding), SPACE)
    row_offsets = (
        get_parent_indices(offsets + padding * np.arange(len(offsets))) << _FEATURE_BITS
    )

    counts = np.zeros(len(texts) << _FEATURE_BITS, np.int64)
    hashes = np.zeros(len(row_offsets), np.uint32)
    is_blank = np.ones(len(row_offsets), bool)
    for lag in range(_MAX_NGRAM_LENGTH):
        lagged_chars = padded_chars[padding - lag : len(padded_chars) - lag]
        hashes = (hashes ^ hashes >> 15 ^ lagged_chars) * _HASH_MULTIPLIER
        is_blank = is_blank & (lagged_chars == SPACE)
        flat_indices = row_offsets + (hashes >> 32 - _FEATURE_BITS)
        counts += np.bincount(flat_indices[~is_blank], minlength=len(counts))
    count_matrix = counts.reshape(len(texts), -1).astype(np.float32)
    frequencies = count_matrix / np.maximum(count_matrix.sum(axis=1, keepdims=True), 1)
    return np.sqrt(frequencies), sums(encoded & 1, offsets) > 0


def _get_middle_excerpt(text: str) -> str:
    start = max(0, (len(text) - _EXCERPT_LENGTH) // 2)
    return text[start : start + _EXCERPT_LENGTH]


def _fit_svm(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a linear SVM with balanced class weights on the rows labeled 1 or -1.

    Uses the dual coordinate descent method of Hsieh et al. (2008) with squared hinge loss.
    """
    rows = np.flatnonzero(labels)
    regularization = {
        label: float((labels[rows] == label).mean()) / _SVM_COST for label in (-1, 1)
    }
    weights = np.zeros(features.shape[1], np.float32)
    duals = [0.0] * len(labels)
    rng = np.random.default_rng(0)
    for _ in range(_EPOCHS):
        for row in rng.permutation(rows).tolist():
            label, example = int(labels[row]), features[row]
            gradient = (
                label * float(example @ weights)
                - 1
                + regularization[label] * duals[row]
            )
            if delta := max(-gradient / (1 + regularization[label]), -duals[row]):
                duals[row] += delta
                weights += delta * label * example
    return weights
