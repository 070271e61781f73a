"""Toxicity classification with multiple-instance learning.

A document is a bag of sentences and is toxic if any sentence is. A logistic model scores each
sentence, and the noisy-OR of those scores is fitted to document-level labels. The sentence scores
then locate the toxic content without requiring sentence-level labels.

Features are words and word prefixes. Weights are non-negative, so adding benign text cannot mask
toxic content. Features with weaker evidence are regularized more strongly, so words that appear in
a few toxic documents by chance do not displace predictive ones.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stoplag.llm.arrays import (
    HASH_MULTIPLIER,
    SortedKeyIndex,
    to_list_array,
    lengths_to_offsets,
    factorize,
    get_parent_indices,
    sums,
)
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

MAX_SAMPLE_ROWS = 20_000
MAX_SAMPLE_BYTES = 32 * 2**20
TOXIC_SENTENCE_THRESHOLD = 0.3

_SENTENCE_TERMINATORS = ".!?\n。！？"
_STEM_LENGTHS = (4, 5)
_MAX_FEATURES = 4096
_MIN_LOG_LIKELIHOOD_RATIO = 3.5
_TRAINING_STEPS = 400
# Penalty for a feature at the minimum log-likelihood ratio (LLR). It scales with 1 / LLR**2.
_L2_PENALTY = 0.3
_NOISY_OR_LEAK = 1e-3
_INITIAL_BIAS = -8.0


class ToxicityModel(NamedTuple):
    """Logistic model: a sentence's logit is ``bias`` plus the ``weights`` of matched ``cues``."""

    cues: SortedKeyIndex
    weights: np.ndarray
    bias: float


class _ParsedSentences(NamedTuple):
    """Sentence spans with per-text offsets (``bounds``), and features with a ``sentence`` index."""

    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    features: np.ndarray
    sentence: np.ndarray


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_SAMPLE_ROWS,
    max_bytes: int = MAX_SAMPLE_BYTES,
) -> ToxicityModel:
    """Train on a sample of untruncated, labelled texts, capped at ``max_rows`` and ``max_bytes``.

    Labels are joined on ``doc_id``. Null ``toxic`` values are ignored, conflicting labels resolve
    to toxic, and texts are deduplicated. Without toxic examples, the model has no features and
    scores every text 0.
    """
    doc_labels = labels.groupBy("doc_id").agg(F.max(F.col("toxic") > 0).alias("label"))
    docs = docs.select("doc_id", "text")
    sample = collect_training_sample(
        docs, lambda df: df.join(doc_labels, "doc_id"), max_rows, max_bytes
    )
    texts = sample["text"].combine_chunks()
    is_toxic = sample["label"].to_numpy()
    if not is_toxic.any():
        return ToxicityModel(
            SortedKeyIndex(np.zeros(0, np.uint64)), np.zeros(0), -np.inf
        )
    return _fit_noisy_or(
        texts, is_toxic, sample["weight"].to_numpy(), *_select_features(texts, is_toxic)
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    offending_score: float = TOXIC_SENTENCE_THRESHOLD,
) -> DataFrame:
    """Add each text's toxicity probability (``score``) and toxic sentence spans (``offending``).

    Each span has a ``start`` and an exclusive ``end`` in code points, and a ``score`` of at least
    ``offending_score``. Null texts and texts without letters have no sentences and score 0. Texts
    are never truncated, rows are scored independently, and existing columns with the output names
    are overwritten.
    """

    def score_slice(texts: pa.Array) -> Columns:
        parsed = _parse_sentences(texts)
        sentence_idx, feature_idx = _match_features(parsed, model.cues)
        logits = model.bias + np.bincount(
            sentence_idx, model.weights[feature_idx], len(parsed.starts)
        )
        hazards = np.logaddexp(0, logits)
        probabilities = -np.expm1(-hazards)
        is_offending = probabilities >= offending_score
        spans = {"start": parsed.starts, "end": parsed.ends, "score": probabilities}
        offending_spans = pa.record_batch(spans).filter(is_offending).to_struct_array()
        return [
            1 - np.exp(-sums(hazards, parsed.bounds)),
            to_list_array(
                offending_spans, lengths_to_offsets(is_offending)[parsed.bounds]
            ),
        ]

    schema = (
        "score double, offending array<struct<start: long, end: long, score: double>>"
    )
    return with_text_columns(docs, score_slice, schema)


def _parse_sentences(texts: pa.Array) -> _ParsedSentences:
    code_points, offsets = to_code_points(texts)
    normalized = translate(
        code_points,
        lambda c: 0 if c in _SENTENCE_TERMINATORS else normalize_char(c),
        np.uint64,
    )
    is_letter = np.concatenate([[False], normalized > SPACE, [False]])
    in_word = is_letter[:-1] & is_letter[1:]
    in_word[offsets] = False
    starts = np.flatnonzero(is_letter[1:] & ~in_word)
    ends = np.flatnonzero(is_letter[:-1] & ~in_word)

    word_offsets = np.unique(
        np.searchsorted(starts, np.append(np.flatnonzero(normalized == 0), offsets))
    )
    sentence_starts = starts[word_offsets[:-1]]
    sentence_ends = ends[word_offsets[1:] - 1]
    sentence_offsets = np.searchsorted(sentence_starts, offsets)
    text_starts = offsets[get_parent_indices(sentence_offsets)]

    # Polynomial rolling hash: any span's hash can be derived by subtracting two prefix hashes.
    rolling_hash = np.append(
        np.uint64(0),
        np.cumsum(normalized * np.cumprod(np.full(len(normalized), HASH_MULTIPLIER))),
    )
    inv_powers = np.cumprod(
        np.full(len(normalized), pow(int(HASH_MULTIPLIER), -1, 2**64), np.uint64)
    )
    sentence_idx = get_parent_indices(word_offsets)
    feature_groups = [
        ((rolling_hash[ends] - rolling_hash[starts]) * inv_powers[starts], sentence_idx)
    ]
    for length in _STEM_LENGTHS:
        has_stem = ends - starts >= length
        pos = starts[has_stem]
        feature_groups.append(
            (
                ~((rolling_hash[pos + length] - rolling_hash[pos]) * inv_powers[pos]),
                sentence_idx[has_stem],
            )
        )
    features, sentence_idx = map(np.concatenate, zip(*feature_groups))
    return _ParsedSentences(
        sentence_offsets,
        sentence_starts - text_starts,
        sentence_ends - text_starts,
        features,
        sentence_idx,
    )


def _match_features(
    parsed: _ParsedSentences, vocab: SortedKeyIndex
) -> tuple[np.ndarray, np.ndarray]:
    feature_idx = vocab.find(parsed.features)
    return parsed.sentence[feature_idx >= 0], feature_idx[feature_idx >= 0]


def _select_features(
    texts: pa.Array, is_toxic: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features overrepresented in toxic texts and their log-likelihood ratios."""

    def extract_unique_features(text_slice: pa.Array) -> np.ndarray:
        parsed = _parse_sentences(text_slice)
        codes, unique_features = factorize(parsed.features)
        pairs = factorize(
            codes * len(text_slice) + get_parent_indices(parsed.bounds)[parsed.sentence]
        )[1]
        return unique_features.to_numpy()[pairs.to_numpy() // len(text_slice)]

    toxic_features = np.concatenate(
        [
            extract_unique_features(text_slice)
            for text_slice in iter_slices(texts.filter(is_toxic))
        ]
    )
    features, toxic_counts = np.unique(toxic_features, return_counts=True)
    vocab = SortedKeyIndex(features)
    clean_counts = np.zeros(len(features), np.int64)
    n_clean = 1
    for text_slice in iter_slices(texts.filter(~is_toxic)):
        feature_idx = vocab.find(extract_unique_features(text_slice))
        clean_counts += np.bincount(
            feature_idx[feature_idx >= 0], minlength=len(features)
        )
        n_clean += len(feature_idx)
    expected = len(toxic_features) / (len(toxic_features) + n_clean)
    observed = toxic_counts / (toxic_counts + clean_counts)
    llr = toxic_counts * np.log(observed / expected)
    llr += clean_counts * np.log(
        np.where(clean_counts, (1 - observed) / (1 - expected), 1)
    )
    candidates = np.flatnonzero(
        (observed > expected) & (llr >= _MIN_LOG_LIKELIHOOD_RATIO) & (toxic_counts > 1)
    )
    selected = candidates[np.argsort(-llr[candidates], kind="stable")[:_MAX_FEATURES]]
    return features[selected], llr[selected]


def _fit_noisy_or(
    texts: pa.Array,
    is_toxic: np.ndarray,
    sample_weights: np.ndarray,
    features: np.ndarray,
    llr: np.ndarray,
) -> ToxicityModel:
    """Maximize the L2-regularized noisy-OR likelihood with resilient backpropagation (Rprop)."""
    vocab = SortedKeyIndex(features)
    matches = []
    n_sentences = []
    sentence_offset = 0
    for parsed in map(_parse_sentences, iter_slices(texts)):
        sentence_idx, feature_idx = _match_features(parsed, vocab)
        matches.append((sentence_idx + sentence_offset, feature_idx))
        n_sentences.append(np.diff(parsed.bounds))
        sentence_offset += len(parsed.starts)
    sentence_idx, feature_idx = map(np.concatenate, zip(*matches))
    offsets = lengths_to_offsets(np.concatenate(n_sentences))
    # Sentences with no matched features all score the same, so only their count per text is needed.
    matched_sentences, sentence_idx = np.unique(sentence_idx, return_inverse=True)
    text_idx = get_parent_indices(offsets)[matched_sentences]
    n_unmatched = np.diff(offsets) - np.bincount(text_idx, minlength=len(texts))
    sample_weights = sample_weights / sample_weights.min()
    penalties = _L2_PENALTY * (_MIN_LOG_LIKELIHOOD_RATIO / llr) ** 2

    params = np.append(np.zeros(len(features)), _INITIAL_BIAS)
    step_sizes = np.full(len(params), 0.1)
    prev_grad = np.zeros(len(params))
    for _ in range(_TRAINING_STEPS):
        weights, bias = params[:-1], params[-1]
        hazards = np.logaddexp(
            0,
            bias
            + np.bincount(sentence_idx, weights[feature_idx], len(matched_sentences)),
        )
        base_hazard = np.logaddexp(0, bias)
        text_hazards = (
            _NOISY_OR_LEAK
            + n_unmatched * base_hazard
            + np.bincount(text_idx, hazards, len(texts))
        )
        text_grad = sample_weights * np.where(
            is_toxic, np.exp(-text_hazards) / np.expm1(-text_hazards), 1
        )
        sentence_grad = text_grad[text_idx] * -np.expm1(-hazards)
        grad = np.append(
            np.bincount(feature_idx, sentence_grad[sentence_idx], len(weights))
            + penalties * weights,
            sentence_grad.sum() + text_grad @ n_unmatched * -np.expm1(-base_hazard),
        )
        sign_changed = grad * prev_grad < 0
        step_sizes = np.clip(step_sizes * np.where(sign_changed, 0.5, 1.2), 1e-4, 0.2)
        prev_grad = np.where(sign_changed, 0, grad)
        params = params - step_sizes * np.sign(prev_grad)
        params[:-1] = np.maximum(params[:-1], 0)
    is_active = params[:-1] > 0
    return ToxicityModel(
        SortedKeyIndex(features[is_active]), params[:-1][is_active], float(params[-1])
    )
