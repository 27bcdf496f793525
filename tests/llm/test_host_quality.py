"""Test quality metrics against a Python reference implementation, and host blocking decisions."""

from collections import Counter
from random import Random

import pyarrow as pa
import pytest

from dealvault.llm.host_quality import (
    METRIC_COLUMNS,
    drop_low_quality_documents,
    fit_beta_prior,
    judge_documents,
    measure_texts,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_fuzz_texts,
    generate_zipf_text,
    with_conflicting_columns,
    split_words,
)
from tests.support.results import to_multiset


def plain_measures(text):
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference_implementation():
    rng = Random(0)
    repetitive_texts = [
        "".join(rng.choices(["a ", "a ", "b ", "A\n", "\n", "#\r\n"], k=size))
        for size in range(200)
    ]
    for texts in (
        EDGE_CASE_TEXTS[1:] * 2 + generate_fuzz_texts(200) + repetitive_texts,
        [""],
        ["a b c"],
    ):
        metrics = measure_texts(pa.array(texts))
        assert list(zip(*(metrics[name].tolist() for name in METRIC_COLUMNS))) == [
            *map(plain_measures, texts)
        ]


def test_base_rule_thresholds_are_exact(spark):
    def make_text(num_words):
        return " ".join(f"word{i}" for i in range(num_words))

    repeated_ngram = "a1 b2 c3 d4 e5 " * 2
    texts = [
        make_text(9),
        make_text(10),
        repeated_ngram + make_text(39),
        repeated_ngram + make_text(40),
        None,
    ]
    results = collect_by_id(judge_documents(documents(spark, texts, source=[None] * 5)))
    assert [results[doc_id]["base_failed"] for doc_id in range(5)] == [
        True,
        False,
        True,
        False,
        True,
    ]
    assert [results[doc_id]["kept"] for doc_id in range(5)] == [
        False,
        True,
        False,
        True,
        False,
    ]


@pytest.fixture(scope="module")
def hosted(spark):
    """Build a corpus with fixed counts of clean and symbol-heavy documents per host."""
    rng = Random(1)
    counts_by_host = {f"fair{i}": (60, 2 + i % 5) for i in range(12)}
    counts_by_host |= {"farm": (10, 50), "newcomer": (1, 2), None: (1, 9)}
    rows = [
        (generate_zipf_text(rng, 40).replace(" ", "### " if i < num_bad else " "), host)
        for host, (num_clean, num_bad) in counts_by_host.items()
        for i in range(num_clean + num_bad)
    ]
    texts, hosts = zip(*rows)
    return documents(spark, texts, source=hosts)


def test_blocks_host_only_with_sufficient_evidence(hosted):
    results = collect_by_id(judge_documents(hosted)).values()
    assert {row["host"] for row in results if not row["kept"]} == {"farm"}
    assert all(row["host_blocked"] == (row["host"] == "farm") for row in results)
    rates = {row["host"]: row["host_rate"] for row in results}
    assert rates["fair0"] < rates["newcomer"] < 0.5 < rates["farm"] < 50 / 60
    assert rates[None] is None


def test_fitted_prior_recovers_beta_parameters(spark):
    rng = Random(2)
    sizes = [rng.randrange(1, 200) for _ in range(4000)]
    host_stats = [
        (size, rng.binomialvariate(size, rng.betavariate(3, 12))) for size in sizes
    ]
    prior = fit_beta_prior(
        spark.createDataFrame(host_stats, "documents bigint, failures bigint")
    )
    assert prior == pytest.approx((3, 12), rel=0.1)


def test_filter_evaluates_rows_with_duplicate_ids_independently(spark):
    clean_text = generate_zipf_text(Random(3), 40)
    docs = documents(
        spark,
        [clean_text, clean_text, "short", clean_text, None],
        ids=[1, 1, 1, None, None],
        source=["a"] * 5,
    )
    docs = with_conflicting_columns(docs, "host", "kept", "row_hash", "n_words")
    filtered = drop_low_quality_documents(docs)
    assert filtered.columns == docs.columns
    assert to_multiset(filtered) == to_multiset(docs.filter(docs.text == clean_text))
