"""Test exact deduplication against a Python reference implementation."""

import hashlib
from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from dealvault.llm import exact_dedup
from dealvault.llm.exact_dedup import drop_exact_duplicates, folded, mark_copies
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support.results import to_multiset


def make_skewed_texts():
    rng = Random(0)
    shared_prefix_texts = [
        f"the same long opening, then {rng.randrange(300)}" for _ in range(900)
    ]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *shared_prefix_texts,
        *["the same long opening, then 7"] * 500,
        "y" * 10**6,
        "y" * 10**6 + "z",
    ]
    rng.shuffle(texts)
    return texts


def expected_dedup_rows(texts, choose):
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[text or ""].append(doc_id)
    return Counter(
        (
            doc_id,
            choose(ids),
            len(ids),
            doc_id == choose(ids),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in groups.items()
        for doc_id in ids
    )


@pytest.mark.parametrize(("keep", "choose"), [("smallest", min), ("largest", max)])
def test_finds_duplicates_across_range_boundaries(spark, keep, choose):
    texts = make_skewed_texts()
    assert to_multiset(
        mark_copies(documents(spark, texts), keep=keep)
    ) == expected_dedup_rows(texts, choose)


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    xxhash64 = F.xxhash64
    monkeypatch.setattr(F, "xxhash64", lambda *values: pmod(xxhash64(*values), lit(3)))
    texts = make_skewed_texts()
    assert to_multiset(mark_copies(documents(spark, texts))) == expected_dedup_rows(
        texts, min
    )


def test_hot_key_is_spread_across_range_partitions(spark):
    df = spark.range(20_000).selectExpr("struct(id AS doc_id, 'copy' AS text) AS row")
    partitioned = exact_dedup._partition_by_range(
        df, col("row.text").cast("binary"), col("row.doc_id")
    )
    assert partitioned.groupBy("range").count().agg(F.max("count")).first()[0] < 1000


def test_keeps_one_row_per_group_and_prefers_non_null_ids(spark):
    docs = documents(
        spark,
        ["a", "a", "a", "a", "b", "b"],
        ids=[None, 2**63 - 1, 2**63 - 1, -(2**63), None, None],
    )
    marked = mark_copies(docs, keep="largest").select("keep_id", "group_size", "kept")
    max_id = 2**63 - 1
    assert to_multiset(marked) == {
        (max_id, 4, True): 1,
        (max_id, 4, False): 3,
        (None, 2, True): 1,
        (None, 2, False): 1,
    }


def test_dedup_normalises_only_for_comparison_and_preserves_columns(spark):
    docs = with_conflicting_columns(
        documents(spark, ["A  b ", "a\nB", "ab", None]),
        "content",
        "range",
        "kept",
        "run",
    )
    deduplicated = drop_exact_duplicates(docs, normalise=folded)
    assert deduplicated.columns == docs.columns
    assert to_multiset(deduplicated) == to_multiset(docs.filter("doc_id != 1"))
