"""Rule-based URL filtering, with a character-level classifier for URLs that match no rule.

One Markov model is trained on the URLs that the rules allow, and another on those they block.
A URL's score is its per-character log-likelihood ratio under the two models. Platt scaling,
fitted on held-out URLs, converts the score into the probability that the rules' author would
block the URL.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    exp,
    lit,
    pmod,
    regexp_extract,
    shiftright,
    struct,
    when,
    xxhash64,
)

from dealvault.functions.text import ascii_lower
from dealvault.llm.runtime import (
    Batches,
    to_id_column,
    map_batches,
    map_texts,
    collect_most_frequent,
    iter_text_blocks,
    to_text_column,
)
from dealvault.llm.words import buffers, bounds_to_group_ids, sum_by_group
from dealvault.session import materialize

HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"

# An n-gram packs up to seven symbols into one integer, the last in the lowest bits. Byte b is symbol b + 1.
SYMBOL_BITS = 9
END, START = 257, 258
MAX_ORDER = 6
# Labelled URLs are split into this many folds, one of which is held out of training for calibration.
CALIBRATION_FOLDS = 5
SCORE_DECIMALS = 2


class UrlRule(NamedTuple):
    """A rule that matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


@dataclass(frozen=True)
class MarkovSettings:
    """Settings for a Markov model with up to ``order`` characters of context, backing off where data is sparse.

    N-grams are counted over all training URLs. Those seen fewer than ``min_count`` times, or outside the
    ``max_grams`` most frequent, are then pruned, and their probability mass goes to the next shorter
    context. This bounds the broadcast size, at 32 bytes per n-gram.
    """

    order: int = 5
    min_count: int = 2
    max_grams: int = 1_000_000

    def __post_init__(self) -> None:
        if not 0 <= self.order <= MAX_ORDER:
            raise ValueError(f"the order must be from 0 to {MAX_ORDER}")


class MarkovModel:
    """A variable-order byte-level Markov model with Witten-Bell smoothing. Uniform if it has no n-grams."""

    def __init__(self, ngrams: pa.Table, order: int):
        ngrams = ngrams.sort_by("gram")
        self._order = order
        self._grams = ngrams["gram"].to_numpy()
        self._shares = ngrams["share"].to_numpy()
        self._contexts, context_ids = np.unique(
            self._grams >> SYMBOL_BITS, return_inverse=True
        )
        self._claimed = np.bincount(context_ids, self._shares)

    def mean_log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return each text's log-likelihood (natural log), averaged over its bytes and the end symbol."""
        ngrams_by_order, bounds = _grams(texts, self._order)
        probability = np.full(bounds[-1], 1 / END)
        for ngrams in ngrams_by_order:
            backoff_weight = 1 - _lookup_sorted(
                ngrams >> SYMBOL_BITS, self._contexts, self._claimed
            )
            probability = (
                _lookup_sorted(ngrams, self._grams, self._shares)
                + backoff_weight * probability
            )
        return sum_by_group(np.log(probability), bounds) / np.diff(bounds)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    block_threshold: float = 0.5,
    settings: MarkovSettings = MarkovSettings(),
) -> DataFrame:
    """Classify each row of ``pages``, returning page_id, host, path, rule, verdict, score and block_probability.

    The longest matching rule applies, and block rules win ties. A URL that matches no rule is blocked if
    its probability exceeds ``block_threshold``. If the calibration set lacks either class, the probability
    is null and unmatched URLs are allowed. A null URL, or one without ``://``, has an empty host and path,
    and null is scored as an empty string. URLs are deduplicated for training but not in the output.
    Null ids are preserved, extra columns are ignored, and empty input produces empty output.
    """
    rule_results = apply_rules(pages, rules)
    labelled = materialize(
        rule_results.filter("rule IS NOT NULL").select("text", "blocked").distinct()
    )
    is_holdout = pmod(xxhash64("text"), lit(CALIBRATION_FOLDS)) == 0
    models_bc = pages.sparkSession.sparkContext.broadcast(
        train_models(labelled.filter(~is_holdout), settings)
    )

    def score_batch(texts: pa.Array) -> dict:
        allow_model, block_model = models_bc.value
        return {
            "score": block_model.mean_log_likelihoods(texts)
            - allow_model.mean_log_likelihoods(texts)
        }

    probability = _calibrate_scores(
        map_texts(labelled.filter(is_holdout), score_batch, "score double")
    )
    verdict = when(
        coalesce("blocked", probability > block_threshold), "block"
    ).otherwise("allow")
    return map_texts(rule_results, score_batch, "score double").select(
        "page_id",
        "host",
        "path",
        "rule",
        verdict.alias("verdict"),
        "score",
        probability.alias("block_probability"),
    )


def apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Return each page's page_id, URL (as ``text``), host, path, matching ``rule`` and ``blocked`` flag."""

    def build_rule_expr(rule: UrlRule) -> Column:
        if rule.verdict not in ("allow", "block"):
            raise ValueError(f"a rule must allow or block: {rule}")
        host_matches = concat(lit("."), "host").endswith(
            ascii_lower(lit(f".{rule.host}"))
        )
        result = struct(
            lit(rule.host + rule.path).alias("rule"),
            lit(rule.verdict == "block").alias("blocked"),
        )
        return when(host_matches & col("path").startswith(rule.path), result)

    rules_by_priority = sorted(
        rules, key=lambda rule: (len(rule.host + rule.path), rule.verdict), reverse=True
    )
    best_match = coalesce(
        *map(build_rule_expr, rules_by_priority),
        lit(None).cast("struct<rule: string, blocked: boolean>"),
    )
    host, path = (
        regexp_extract("text", HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    parsed_urls = pages.select(
        to_id_column("page_id"), to_text_column("url")
    ).withColumns({"host": ascii_lower(host), "path": path})
    return parsed_urls.withColumn("fitting", best_match).select(
        *parsed_urls.columns, "fitting.*"
    )


def train_models(
    labelled: DataFrame, settings: MarkovSettings
) -> tuple[MarkovModel, MarkovModel]:
    """Train one model per value of the ``blocked`` label and return ``(allow_model, block_model)``."""

    def count_ngrams(batches: Batches) -> Batches:
        for batch in iter_text_blocks(batches):
            for blocked in (False, True):
                ngrams_by_order, _ = _grams(
                    batch["text"].filter(pc.equal(batch["blocked"], blocked)),
                    settings.order,
                )
                ngrams, counts = np.unique(
                    np.concatenate(ngrams_by_order), return_counts=True
                )
                yield pa.record_batch(
                    {
                        "blocked": np.full(len(ngrams), blocked),
                        "gram": ngrams,
                        "count": counts,
                    }
                )

    partial_counts = map_batches(
        labelled, count_ngrams, "blocked boolean, gram bigint, count bigint"
    )
    counts = partial_counts.groupBy("blocked", "gram").agg(
        F.sum("count").alias("count")
    )
    # Window partitions stay small: each context has at most one row per symbol.
    context_window = Window.partitionBy("blocked", shiftright("gram", SYMBOL_BITS))
    probabilities = counts.withColumn(
        "share", col("count") / F.sum(col("count") + 1).over(context_window)
    )
    ngrams = collect_most_frequent(
        materialize(probabilities.filter(col("count") >= settings.min_count)),
        settings.max_grams,
    )
    allow_ngrams, block_ngrams = (
        ngrams.filter(pc.equal(ngrams["blocked"], blocked)) for blocked in (False, True)
    )
    return MarkovModel(allow_ngrams, settings.order), MarkovModel(
        block_ngrams, settings.order
    )


def fit_logistic(
    scores: np.ndarray, positives: np.ndarray, negatives: np.ndarray
) -> np.ndarray:
    """Fit a slope and intercept by Platt scaling. Target smoothing keeps them finite on separable scores."""
    totals = positives + negatives
    targets = positives * (positives.sum() + 1) / (positives.sum() + 2) + negatives / (
        negatives.sum() + 2
    )
    features = np.column_stack([scores, np.ones(len(scores))])

    def loss(weights: np.ndarray) -> float:
        return totals @ np.logaddexp(0, features @ weights) - targets @ (
            features @ weights
        )

    weights = np.zeros(2)
    for _ in range(50):
        predicted = (1 + np.tanh(features @ weights / 2)) / 2
        hessian = (
            features.T * totals * predicted * (1 - predicted)
        ) @ features + 1e-9 * np.eye(2)
        newton_step = np.linalg.solve(
            hessian, features.T @ (totals * predicted - targets)
        )
        weights = min(
            (weights - newton_step / 2**halvings for halvings in range(10)), key=loss
        )
    return weights


def _calibrate_scores(scored: DataFrame) -> Column:
    """Return an expression for P(``blocked`` | ``score``), fitted to a histogram of the rounded scores."""
    histogram = (
        scored.groupBy(F.round("score", SCORE_DECIMALS))
        .agg(count_if("blocked"), count("*"))
        .collect()
    )
    scores, blocked_counts, totals = np.array(sorted(histogram), float).reshape(-1, 3).T
    if not 0 < blocked_counts.sum() < totals.sum():
        return lit(None).cast("double")
    slope, intercept = fit_logistic(
        scores, blocked_counts, totals - blocked_counts
    ).tolist()
    return 1 / (1 + exp(-(slope * col("score") + intercept)))


def _grams(texts: pa.Array, order: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the n-grams ending at each byte and end symbol (one array per context length) and the text bounds."""
    data, offsets = buffers(texts)
    symbols = np.insert(data.astype(np.int64) + 1, offsets[1:], END)
    bounds = offsets + np.arange(len(offsets))
    position = np.arange(len(symbols)) - bounds[bounds_to_group_ids(bounds)]
    ngrams_by_order = [symbols]
    for lag in range(1, order + 1):
        lagged_symbols = np.where(position >= lag, np.roll(symbols, lag), START)
        ngrams_by_order.append(
            ngrams_by_order[-1] | lagged_symbols << SYMBOL_BITS * lag
        )
    return ngrams_by_order, bounds


def _lookup_sorted(
    queries: np.ndarray, keys: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Look up each query in the sorted ``keys`` and return its value, or 0 if it is missing."""
    if not len(keys):
        return np.zeros(len(queries))
    indices = np.minimum(np.searchsorted(keys, queries), len(keys) - 1)
    return np.where(keys[indices] == queries, values[indices], 0)
