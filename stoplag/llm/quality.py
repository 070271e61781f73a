"""Rule-based document quality checks and host-level filtering.

If most of a host's documents fail, its remaining documents are rejected too. Small samples give
noisy estimates, so each host's failure rate is first shrunk towards the mean across hosts
(empirical Bayes). The variance between hosts determines the amount of shrinkage.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stoplag.functions.common import ColumnOrName, to_column
from stoplag.llm.arrays import flatten, factorize, get_parent_indices, sums
from stoplag.llm.texts import Columns, to_utf8, with_text_columns, split_words
from stoplag.sources.tables import materialize

MAX_HOST_FAILURE_RATE = 0.5
METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
)
BASE_RULES = ("too_short", "repeated_phrases")

_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
# Bounds on the prior's effective sample size, in documents. The minimum matches a uniform prior.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 1000.0
_NUM_STDDEVS = 2


class BetaPrior(NamedTuple):
    """A beta prior on host failure rates: ``mean`` and effective sample size (``strength``)."""

    mean: float
    strength: float


def default_rules() -> dict[str, Column]:
    """Return the default failure conditions on the metric columns, keyed by rule name."""
    n_words = F.col("n_words")
    return {
        "too_short": n_words < 50,
        "repeated_phrases": 2 * F.col("n_repeat_words") > n_words,
        "repeated_lines": 2 * F.col("n_dup_lines") > F.col("n_lines"),
        "symbols": 4 * F.col("n_symbols") > n_words,
    }


def extract_host(url: ColumnOrName) -> Column:
    """Return the URL's lowercase host without a leading "www.", or null if it cannot be parsed."""
    return F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")


def evaluate_quality(
    docs: DataFrame,
    host: ColumnOrName = "source",
    rules: Mapping[str, Column] | None = None,
    max_host_rate: float = MAX_HOST_FAILURE_RATE,
) -> DataFrame:
    """Replace each row's ``text`` with quality metrics, ``failed_rules`` and a ``kept`` flag.

    A document is kept if it passes every rule and is not ``host_rejected``. A host is rejected if
    its smoothed failure rate ``host_rate`` exceeds ``max_host_rate`` and is more than two posterior
    standard deviations above the mean across hosts.

    Null and empty texts have no words and fail as too short. Rows with a null host are evaluated
    on the rules alone and have a null rate. Duplicate rows are counted separately, and texts are
    never truncated. Existing output columns are overwritten. Empty input returns no rows.
    """
    rules = default_rules() if rules is None else rules
    schema = ",".join(f"{name} long" for name in METRIC_COLUMNS)
    with_metrics = with_text_columns(
        docs.withColumn("_host", to_column(host)), measure, schema
    )
    failed_rules = F.array(
        *(F.when(condition, name) for name, condition in rules.items())
    ).cast("array<string>")
    evaluated = with_metrics.withColumn("failed_rules", F.array_compact(failed_rules))
    evaluated = materialize(evaluated.drop("text", "host_rate", "host_rejected"))

    passes_rules = F.size("failed_rules") == 0
    hosts = evaluated.dropna(subset="_host").groupBy("_host")
    hosts = materialize(
        hosts.agg(F.count("*").alias("n"), F.count_if(~passes_rules).alias("failures"))
    )
    host_results = _evaluate_hosts(hosts, fit_prior(hosts), max_host_rate)
    joined = evaluated.join(host_results, "_host", "left").fillna(
        {"host_rejected": False}
    )
    return joined.withColumn("kept", passes_rules & ~F.col("host_rejected")).drop(
        "_host"
    )


def fit_prior(hosts: DataFrame) -> BetaPrior:
    """Fit a beta-binomial model to each host's ``failures`` out of ``n`` documents.

    Uses Kleinman's method-of-moments estimator with equal host weights, so that a very large host
    cannot dominate the prior it is evaluated against.
    """
    rate = F.col("failures") / F.col("n")
    mean, variance, mean_inverse_n = hosts.agg(
        F.avg(rate), F.var_samp(rate), F.avg(1 / F.col("n"))
    ).first()
    if not variance or mean_inverse_n == 1:
        return BetaPrior(mean or 0.0, _STRONGEST_PRIOR)
    correlation = (variance / (mean * (1 - mean)) - mean_inverse_n) / (
        1 - mean_inverse_n
    )
    strength = 1 / correlation - 1 if correlation > 0 else _STRONGEST_PRIOR
    return BetaPrior(mean, min(max(strength, _WEAKEST_PRIOR), _STRONGEST_PRIOR))


def measure(texts: pa.Array) -> Columns:
    """Compute the ``METRIC_COLUMNS`` for each text.

    In order, these count words, code points in words, the symbols ``#*$%&|<>``, non-blank lines
    that duplicate an earlier line, words covered by repeated trigrams, and non-blank lines.
    """
    words, word_offsets = split_words(texts)
    data, byte_offsets = to_utf8(texts)
    n_lines, n_distinct_lines = _count_lines(texts)
    return [
        np.diff(word_offsets),
        sums(pc.utf8_length(words).to_numpy(), word_offsets),
        sums(_IS_SYMBOL[data], byte_offsets),
        n_lines - n_distinct_lines,
        sums(_mark_repeated_ngrams(words, word_offsets), word_offsets),
        n_lines,
    ]


def _evaluate_hosts(
    hosts: DataFrame, prior: BetaPrior, max_host_rate: float
) -> DataFrame:
    effective_n = F.col("n") + prior.strength
    rate = (F.col("failures") + prior.mean * prior.strength) / effective_n
    is_outlier = (
        rate - _NUM_STDDEVS * F.sqrt(rate * (1 - rate) / (effective_n + 1)) > prior.mean
    )
    is_rejected = (rate > max_host_rate) & is_outlier
    return hosts.select(
        "_host", rate.alias("host_rate"), is_rejected.alias("host_rejected")
    )


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    lines, offsets = flatten(pc.split_pattern(texts, "\n"))
    is_nonblank = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0
    line_keys = get_parent_indices(offsets) * len(lines) + factorize(lines)[0]
    text_indices = np.unique(line_keys[is_nonblank]) // len(lines)
    return sums(is_nonblank, offsets), np.bincount(text_indices, minlength=len(texts))


def _mark_repeated_ngrams(words: pa.Array, offsets: np.ndarray) -> np.ndarray:
    word_ids = factorize(words)[0]
    text_indices = get_parent_indices(offsets)
    starts = np.flatnonzero(text_indices[:-2] == text_indices[2:])
    ngram_ids = text_indices[starts]
    for position in range(3):
        ngram_ids = factorize(ngram_ids * len(word_ids) + word_ids[starts + position])[
            0
        ]
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    is_covered = np.zeros(len(word_ids), bool)
    is_covered[starts[:, None] + np.arange(3)] = True
    return is_covered
