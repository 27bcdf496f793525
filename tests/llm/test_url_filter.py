"""Test URL rules, the Markov models and their calibration. All URLs are fictional."""

import math
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from dealvault.llm.queries import URL_RULES
from dealvault.llm.url_filter import (
    MarkovSettings,
    UrlRule,
    fit_logistic,
    classify_urls,
    train_models,
)
from tests.llm.corpus import (
    collect_by_id,
    collect_rows,
    table,
    with_conflicting_columns,
)

URL_CASES = {
    "https://WWW.Example.COM/en/a?b=/c": (
        "www.example.com",
        "/en/a",
        "www.example.com/en/",
        "allow",
    ),
    "http://a.www.example.com/en/": (
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    "http://awww.example.com/en/#x": (
        "awww.example.com",
        "/en/",
        "example.com/en/",
        "block",
    ),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
    "x://net/fr/\nhttp://b.com/": ("net", "/fr/\nhttp://b.com/", "net/fr/", "block"),
    "http://example.com": ("example.com", "", None),
    "http://example.com?/en/": ("example.com", "", None),
    "http://example.com:80/en/": ("example.com:80", "/en/", None),
    "http://É.net/es": ("É.net", "/es", None),
    "example.com/en/": ("", "", None),
    "": ("", "", None),
    None: ("", "", None),
}


def pages(spark, urls):
    return table(spark, page_id=range(len(urls)), url=urls)


def test_longest_matching_rule_takes_precedence(spark):
    rows_by_id = collect_by_id(
        classify_urls(
            with_conflicting_columns(
                pages(spark, [*URL_CASES]), "host", "text", "blocked"
            ),
            URL_RULES,
        ),
        "page_id",
    )
    for page_id, expected in enumerate(URL_CASES.values()):
        row = rows_by_id[page_id]
        assert (row["host"], row["path"], row["rule"], row["verdict"])[
            : len(expected)
        ] == expected
        assert row["verdict"] in ("allow", "block")


def test_unmatched_urls_are_classified_by_markov_models(spark):
    rng = Random(0)
    keywords = {
        "allow": ["library", "science", "garden", "history"],
        "block": ["casino", "jackpot", "bonus", "pills"],
    }

    def generate_url(label, domain):
        first, second, third = rng.choices(keywords[label], k=3)
        return f"https://{first}-{second}{rng.randrange(99)}.{domain}/{third}/{rng.randrange(999)}"

    labels = rng.choices(list(keywords), k=200)
    urls = [generate_url(label, "test") for label in labels]
    urls += [
        generate_url(*args)
        for args in [("allow", "example"), ("block", "invalid")]
        for _ in range(300)
    ]
    rules = [UrlRule("allow", "example"), UrlRule("block", "invalid")]
    rows_by_id = collect_by_id(classify_urls(pages(spark, urls), rules), "page_id")
    assert all(rows_by_id[page_id]["rule"] is None for page_id in range(200))
    assert (
        sum(
            rows_by_id[page_id]["verdict"] == expected
            for page_id, expected in enumerate(labels)
        )
        >= 195
    )


def test_unmatched_urls_are_allowed_without_examples_of_both_classes(spark):
    urls = [f"http://a.net/fr/{i}" for i in range(20)] + [
        "http://a.net/de/" + "x" * 10**6
    ] * 2
    rows = collect_rows(
        classify_urls(table(spark, page_id=[None] * len(urls), url=urls), URL_RULES)
    )
    verdict_counts = Counter((row["verdict"], row["block_probability"]) for row in rows)
    assert verdict_counts == {("block", None): 20, ("allow", None): 2}


def test_model_matches_witten_bell_interpolation(spark):
    training_texts = ["abracadabra", "cadet", "abé", ""]
    order = 3

    def extract_ngrams(text):
        symbols = ["start"] * order + [*text.encode(), "end"]
        return [
            (tuple(symbols[i - order : i]), symbols[i])
            for i in range(order, len(symbols))
        ]

    transition_counts = defaultdict(Counter)
    for history, symbol in (
        ngram for text in training_texts for ngram in extract_ngrams(text)
    ):
        for length in range(order + 1):
            transition_counts[history[order - length :]][symbol] += 1

    def probability(history, symbol):
        lower_order_prob = probability(history[1:], symbol) if history else 1 / 257
        counts = transition_counts[history]
        return (
            (counts[symbol] + len(counts) * lower_order_prob)
            / (counts.total() + len(counts))
            if counts
            else lower_order_prob
        )

    labelled_df = table(spark, text=training_texts).selectExpr(
        "text", "false AS blocked"
    )
    model, _ = train_models(labelled_df, MarkovSettings(order, min_count=1))
    texts = ["abra", "", "zé\0", "cadabracadet"]
    expected = [
        np.mean([math.log(probability(*ngram)) for ngram in extract_ngrams(text)])
        for text in texts
    ]
    assert model.mean_log_likelihoods(pa.array(texts)) == pytest.approx(expected)


def test_calibration_recovers_logistic_curve_and_stays_finite():
    scores = np.linspace(-3, 3, 61)
    positives = 1e6 / (1 + np.exp(-(2 * scores - 1)))
    assert fit_logistic(scores, positives, 1e6 - positives) == pytest.approx(
        [2, -1], abs=1e-3
    )
    slope, _ = fit_logistic(
        np.array([-1.0, 1.0]), np.array([0.0, 8.0]), np.array([8.0, 0.0])
    )
    assert slope == pytest.approx(math.log(9))
