"""Test the array helpers against plain Python reference implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from dealvault.llm.runtime import collect_most_frequent, iter_text_blocks
from dealvault.llm.words import Words, sum_by_group
from tests.llm.corpus import split_words

small_alphabet_texts = st.lists(
    st.text("ab\0é \n\u00a0", max_size=50), min_size=1, max_size=6
)


@settings(database=None, deadline=None)
@given(small_alphabet_texts)
def test_tokenization_matches_regex_reference(texts):
    words = Words.of(pa.array(["before", *texts, "after"])[1:-1])
    assert words.strings().to_pylist() == [
        word for text in texts for word in split_words(text)
    ]
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]


def test_hashes_are_equal_iff_words_are_equal():
    words = [
        char * length + suffix
        for char in "a\0"
        for length in range(70)
        for suffix in ("a", "b", "\0")
    ] * 2
    hashes = Words.of(pa.array([" ".join(words)])).hashes().tolist()
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


def test_empty_groups_sum_to_zero():
    assert sum_by_group(np.array([1, 2, 3]), np.array([0, 0, 2, 2, 3, 3])).tolist() == [
        0,
        3,
        0,
        3,
        0,
    ]
    assert sum_by_group(np.array([], int), np.array([0, 0])).tolist() == [0]


def test_texts_are_not_split_across_blocks():
    texts = ["a" * size for size in (0, 5, 40, 3, 3, 3, 0)]
    blocks = [
        block["text"].to_pylist()
        for block in iter_text_blocks([pa.record_batch({"text": texts})], 10)
    ]
    assert len(blocks) > 2
    assert sum(blocks, []) == texts


def test_collect_most_frequent_does_not_split_ties(spark):
    counts_df = spark.createDataFrame([(5,), (3,), (3,), (1,)], "count bigint")
    assert [len(collect_most_frequent(counts_df, limit)) for limit in (1, 2, 3, 9)] == [
        1,
        1,
        3,
        4,
    ]
