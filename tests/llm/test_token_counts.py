"""Test chunked and cached tokenization against encoding each text in a single pass."""

import json
from collections import Counter
from random import Random

import pyarrow as pa
import pytest
from tokenizers import Regex, Tokenizer, pre_tokenizers

from dealvault.llm import encoding
from dealvault.llm.encoding import CachingEncoder, load_encoder, find_safe_splits
from dealvault.llm.queries import TOKENIZER
from dealvault.llm.token_counts import count_tokens
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_fuzz_texts,
    generate_zipf_text,
    with_conflicting_columns,
)
from tests.support.results import to_multiset

TOKENIZERS = [TOKENIZER, "byte_bpe_50k.json"]


def reference_token_ids(tokenizer_path, texts):
    encodings = Tokenizer.from_file(str(tokenizer_path)).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoded.ids for encoded in encodings]


@pytest.mark.parametrize("name", TOKENIZERS)
@pytest.mark.parametrize("cramped", [False, True])
def test_caching_preserves_token_ids(tokenizer_dir, monkeypatch, name, cramped):
    if cramped:
        monkeypatch.setattr(encoding, "SLOT_BITS", 3)
        monkeypatch.setattr(encoding, "MEMORY_BYTES", 100_000)
    encoder = load_encoder.__wrapped__((tokenizer_dir / name).read_bytes())
    assert isinstance(encoder, CachingEncoder)
    for texts in (
        EDGE_CASE_TEXTS[1:],
        [""],
        generate_fuzz_texts(1500),
        generate_fuzz_texts(1500, seed=1),
        EDGE_CASE_TEXTS[1:],
    ):
        assert encoder(pa.array(texts)).to_pylist() == reference_token_ids(
            tokenizer_dir / name, texts
        )


def test_unsupported_tokenizer_has_no_safe_splits(tokenizer_dir):
    config = json.loads((tokenizer_dir / TOKENIZER).read_bytes())
    assert (
        find_safe_splits(config | {"normalizer": {"type": "Prepend", "prepend": "_"}})
        is None
    )
    assert find_safe_splits(config | {"pre_tokenizer": None}) is None


@pytest.mark.parametrize("name", TOKENIZERS)
def test_chunked_counts_match_full_text_counts(spark, tokenizer_dir, name):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_zipf_text(Random(0), 5000),
        "<|endoftext|>" * 300,
        "'s" * 900,
        "a" + "\u0323" * 700 + "\u0302 b",
    ]
    texts += ["".join(generate_fuzz_texts(30, seed)) for seed in range(40)]
    rows_by_id = collect_by_id(
        count_tokens(documents(spark, texts), name, chunk_chars=256, overlap_chars=40)
    )
    assert [rows_by_id[doc_id]["n_tokens"] for doc_id in range(len(texts))] == [
        *map(len, reference_token_ids(tokenizer_dir / name, texts))
    ]


def test_widens_overlap_before_dropping_chunk_boundary(spark):
    def make_text_with_boundary_word(word_length):
        return f" {'x' * word_length} ".center(2000, "1")

    docs = documents(
        spark,
        [make_text_with_boundary_word(word_length) for word_length in (1, 300, 900)],
    )
    rows_by_id = collect_by_id(
        count_tokens(docs, TOKENIZER, chunk_chars=1000, overlap_chars=128)
    )
    assert [rows_by_id[doc_id]["n_chunks"] for doc_id in range(3)] == [2, 2, 1]


def test_misaligned_chunks_are_not_merged(spark, tokenizer_dir, tmp_path):
    three_digit_tokenizer = Tokenizer.from_file(
        str(tokenizer_dir / "byte_bpe_50k.json")
    )
    three_digit_tokenizer.pre_tokenizer = pre_tokenizers.Split(
        Regex(r"\d{1,3}"), "isolated"
    )
    three_digit_tokenizer.save(str(tmp_path / "threes.json"))
    texts = [
        "".join(Random(size).choices("0123456789", k=size)) for size in (700, 901, 1300)
    ]
    rows_by_id = collect_by_id(
        count_tokens(documents(spark, texts), "threes.json", str(tmp_path), 256, 128)
    )
    assert [rows_by_id[doc_id]["n_tokens"] for doc_id in range(3)] == [
        *map(len, reference_token_ids(tmp_path / "threes.json", texts))
    ]


def test_rows_with_duplicate_or_null_ids_are_counted_separately(spark, plain_ids):
    texts = ["é b " * 100, "é b " * 100, "c d e " * 100, "f " * 200, None]
    doc_ids = [1, 1, 1, None, None]
    docs = with_conflicting_columns(
        documents(spark, texts, doc_ids), "n_tokens", "seams", "n_bytes"
    )
    result_df = count_tokens(docs, TOKENIZER, chunk_chars=200, overlap_chars=64).drop(
        "n_chunks"
    )
    expected = (
        (doc_id, len((text or "").encode()), len(plain_ids(text)))
        for doc_id, text in zip(doc_ids, texts)
    )
    assert to_multiset(result_df) == Counter(expected)
