"""Rule-based quality filtering for documents and their hosts.

Documents that are too short or too repetitive are always dropped. The other rules only contribute to
the host's failure rate. That rate is shrunk towards the corpus mean using a beta prior fitted to all
hosts, so two bad pages do not block a small host, while a thousand do block a large one.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    struct,
    xxhash64,
)

from dealvault.llm.runtime import to_id_column, map_texts, to_text_column
from dealvault.llm.words import (
    Words,
    buffers,
    make_byte_class,
    match_byte_class,
    bounds_to_group_ids,
    sum_by_group,
    hash_windows,
)
from dealvault.operators.joins import MaterializedLookup, anti_join
from dealvault.session import materialize

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOL_BYTE_CLASS = make_byte_class(b"#*$%&|<>")
REPEAT_WINDOW = 5
# Minimum and maximum prior strength (alpha + beta), as an equivalent number of documents.
PRIOR_STRENGTH_BOUNDS = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityRules:
    """Document quality thresholds, and the smoothed failure rate above which a host is blocked."""

    min_words: int = 10
    max_repeat_percent: int = 20
    max_symbol_percent: int = 10
    max_dup_lines_per_100_words: int = 2
    mean_word_chars: tuple[int, int] = (2, 15)
    max_host_failure_rate: float = 0.5

    def failures(self) -> dict[str, Column]:
        """Map each rule name to its failure condition over ``METRIC_COLUMNS``."""
        word_count = col("n_words")
        char_count = col("word_chars")
        min_mean_chars, max_mean_chars = self.mean_word_chars
        return {
            "too_short": word_count < self.min_words,
            "repetitive": 100 * col("n_repeat_words")
            > self.max_repeat_percent * word_count,
            "many_symbols": 100 * col("n_symbols")
            > self.max_symbol_percent * char_count,
            "repeated_lines": 100 * col("n_dup_lines")
            > self.max_dup_lines_per_100_words * word_count,
            "odd_words": ~char_count.between(
                min_mean_chars * word_count, max_mean_chars * word_count
            ),
        }

    def any_failure(self) -> Column:
        return greatest(*self.failures().values())


def judge_documents(
    docs: DataFrame, host: str | Column = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Evaluate the quality rules for each input row.

    Returns doc_id, the ``METRIC_COLUMNS``, base_failed, kept, rule_failed, host, host_rate and host_blocked.

    ``host`` is a column name or an expression, such as the domain of a URL. A document is kept unless it
    fails a base rule (too short, repetitive) or its host is blocked. Null text has no words and therefore
    fails. Null hosts are never scored or blocked. Duplicate rows are counted separately, null ids are
    passed through, extra columns are ignored, and empty input produces empty output.
    """
    return _judged(docs, host, rules).drop("row_hash")


def drop_low_quality_documents(
    docs: DataFrame, host: str | Column = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that ``judge_documents`` marks as kept, with all columns unchanged."""
    join_key = coalesce(to_id_column(), lit(0)).alias("key")
    rejected = (
        _judged(docs, host, rules).filter("NOT kept").select(join_key, "row_hash")
    )
    return anti_join(
        docs.select(join_key, _row_hash(host), struct("*").alias("row")), rejected
    ).select("row.*")


def score_hosts(
    doc_metrics: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each host's document count, failure counts by rule, smoothed failure rate and blocked flag.

    ``doc_metrics`` must contain a host column and the ``METRIC_COLUMNS``.
    """
    rule_failure_counts = (
        count_if(failed).alias(rule) for rule, failed in rules.failures().items()
    )
    host_stats = materialize(
        doc_metrics.filter("host IS NOT NULL")
        .groupBy("host")
        .agg(
            count("*").alias("documents"),
            count_if(rules.any_failure()).alias("failures"),
            *rule_failure_counts,
        )
    )
    alpha, beta = fit_beta_prior(host_stats)
    smoothed_rate = (col("failures") + alpha) / (col("documents") + alpha + beta)
    return host_stats.withColumns(
        {
            "host_rate": smoothed_rate,
            "host_blocked": smoothed_rate > rules.max_host_failure_rate,
        }
    )


def fit_beta_prior(host_stats: DataFrame) -> tuple[float, float]:
    """Fit a beta prior (alpha, beta) to host failure rates by the method of moments (Kleinman, 1973).

    The greater the overdispersion of the observed rates, the weaker the prior.
    """
    num_hosts, num_docs, num_failures, sum_squared_sizes, weighted_squared_rates = (
        host_stats.selectExpr(
            "count(*)",
            "sum(documents)",
            "sum(failures)",
            "sum(pow(documents, 2))",
            "sum(pow(failures, 2) / documents)",
        ).first()
    )
    min_strength, max_strength = PRIOR_STRENGTH_BOUNDS
    if not num_hosts:
        return min_strength / 2, min_strength / 2
    mean = num_failures / num_docs
    excess_var = (
        weighted_squared_rates
        - num_failures * mean
        - mean * (1 - mean) * (num_hosts - 1)
    )
    max_excess_var = (
        mean * (1 - mean) * (num_docs - sum_squared_sizes / num_docs - (num_hosts - 1))
    )
    strength = (
        min(max(max_excess_var / excess_var - 1, min_strength), max_strength)
        if min(excess_var, max_excess_var) > 0
        else max_strength
    )
    return mean * strength, (1 - mean) * strength


def measure_texts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the ``METRIC_COLUMNS`` for a block of texts."""
    words = Words.of(texts)
    data, offsets = buffers(texts)
    continuation_bytes = np.diff(offsets) - pc.utf8_length(texts).to_numpy()
    return {
        "n_words": words.counts,
        "word_chars": sum_by_group(words.ends - words.starts, words.bounds)
        - continuation_bytes,
        "n_symbols": np.diff(
            np.searchsorted(
                np.flatnonzero(match_byte_class(data, SYMBOL_BYTE_CLASS)), offsets
            )
        ),
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": _count_repeated_words(words),
    }


def _judged(docs: DataFrame, host: str | Column, rules: QualityRules) -> DataFrame:
    texts = docs.select(
        to_id_column(), _row_hash(host), _to_host_column(host), to_text_column()
    )
    doc_metrics = materialize(
        map_texts(
            texts, measure_texts, ", ".join(f"{name} bigint" for name in METRIC_COLUMNS)
        )
    )
    host_scores = MaterializedLookup(
        score_hosts(doc_metrics, rules).select("host", "host_rate", "host_blocked")
    )
    failures = rules.failures()
    base_failed = failures["too_short"] | failures["repetitive"]
    is_blocked = col("host_blocked").eqNullSafe(True)
    return host_scores.add_to(doc_metrics, ["host"]).select(
        "doc_id",
        *METRIC_COLUMNS,
        base_failed.alias("base_failed"),
        (~base_failed & ~is_blocked).alias("kept"),
        rules.any_failure().alias("rule_failed"),
        "host",
        "host_rate",
        is_blocked.alias("host_blocked"),
        "row_hash",
    )


def _to_host_column(host: str | Column) -> Column:
    return (col(host) if isinstance(host, str) else host).cast("string").alias("host")


def _row_hash(host: str | Column) -> Column:
    """Hash the text and host to distinguish rows with the same id but different quality results."""
    return xxhash64(
        to_text_column(), _to_host_column(host).isNull(), _to_host_column(host)
    ).alias("row_hash")


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    """Count the non-blank lines in each text that duplicate an earlier line."""
    lines = pc.split_pattern(texts, "\n")
    is_non_blank = pc.match_substring_regex(lines.flatten(), r"[^\x20\x09-\x0D]")
    text_ids = pc.list_parent_indices(lines).filter(is_non_blank).to_numpy()
    line_ids = (
        lines.flatten().filter(is_non_blank).dictionary_encode().indices.to_numpy()
    )
    pairs = np.sort(text_ids << 32 | line_ids)
    return np.bincount(pairs[1:][pairs[1:] == pairs[:-1]] >> 32, minlength=len(texts))


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words covered by n-grams that repeat within each text. N-grams are compared by 64-bit hash."""
    text_ids = bounds_to_group_ids(words.bounds)
    ngram_hashes = hash_windows(words.hashes(), REPEAT_WINDOW)
    starts = np.flatnonzero(
        text_ids[: len(ngram_hashes)] == text_ids[REPEAT_WINDOW - 1 :]
    )
    keys = ngram_hashes[starts] + text_ids[starts].astype(np.uint64)
    order = np.argsort(keys)
    duplicate_indices = np.flatnonzero(np.diff(keys[order]) == 0)
    repeated_starts = starts[
        order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    ]
    is_covered = np.zeros(len(text_ids), bool)
    for offset in range(REPEAT_WINDOW):
        is_covered[repeated_starts + offset] = True
    return sum_by_group(is_covered, words.bounds)
