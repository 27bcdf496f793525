"""Test the queries and the corpus pipeline on sample and empty tables."""

import zlib
from functools import partial
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet
import pytest

import corpus_pipeline
from dealvault.llm import queries
from dealvault.llm.__main__ import main
from dealvault.llm.shingles import SimilaritySettings
from tests.llm.corpus import (
    collect_by_id,
    documents,
    edited,
    generate_zipf_text,
    collect_rows,
    with_conflicting_columns,
)
from tests.llm.test_jaccard_join import brute_force_groups
from tests.llm.test_packing import assert_gapless
from tests.support.results import to_multiset, prefetch_results


@pytest.fixture(scope="module")
def sample_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def sample(sample_dir):
    return pyarrow.parquet.read_table(f"{sample_dir}/documents.parquet").sort_by(
        "doc_id"
    )


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, sample_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("no_rows")
    for name in ("documents.parquet", "pages.parquet"):
        pyarrow.parquet.write_table(
            pyarrow.parquet.read_table(f"{sample_dir}/{name}")[:0], data_dir / name
        )
    documents(spark, [], repo=[], path=[]).write.parquet(
        str(data_dir / "files.parquet")
    )
    yield from prefetch_results(
        request, lambda query: query(spark, str(data_dir)).collect()
    )


@pytest.mark.parametrize("query", [*queries.QUERIES, corpus_pipeline.run])
def test_empty_input_returns_no_rows(request, on_empty_tables, query):
    assert on_empty_tables[request.node.nodeid].result() == []


def test_cli_writes_query_result(
    spark, sample_dir, sample, plain_ids, tmp_path, monkeypatch
):
    monkeypatch.setattr("dealvault.cli.build_session", lambda master: spark)
    main(
        ["token_counts", "--data-dir", sample_dir, "--output", str(tmp_path / "counts")]
    )
    counts = pyarrow.parquet.read_table(tmp_path / "counts").sort_by("doc_id")
    expected = [len(plain_ids(text)) for text in sample["text"].to_pylist()]
    assert counts["n_tokens"].to_pylist() == expected
    assert counts["over_limit"].to_pylist() == [count > 2048 for count in expected]


def test_exact_duplicates_match_reference_sql(spark, sample_dir, sample):
    with duckdb.connect() as conn:
        expected = (
            conn.register("documents", sample)
            .sql(queries.EXACT_COPIES_SQL)
            .to_arrow_table()
        )
    assert to_multiset(queries.exact_copies(spark, sample_dir)) == to_multiset(expected)


def test_near_duplicates_match_brute_force(spark, sample_dir, sample):
    assert to_multiset(queries.near_copies(spark, sample_dir)) == brute_force_groups(
        sample["text"].to_pylist(), SimilaritySettings(4, 85)
    )


def test_model_beats_baseline_on_held_out_documents(spark, sample_dir):
    rows = collect_rows(queries.language_model_scores(spark, sample_dir))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 7 == 2) for row in rows
    )
    assert {row["train_tokens"] for row in rows} == {
        sum(row["n_tokens"] for row in rows if not row["held_out"])
    }
    assert sum(row["score"] - row["base_score"] for row in rows if row["held_out"]) > 0


def test_packed_piece_checksums_match_token_ids(spark, sample_dir, sample, plain_ids):
    encoded = [
        pa.array([*plain_ids(text), 2], pa.uint32()).to_numpy()
        for text in sample["text"].to_pylist()
    ]
    pieces = collect_rows(queries.packed_pieces(spark, sample_dir))
    assert sum(piece["length"] for piece in pieces) == sum(map(len, encoded))
    assert assert_gapless(pieces, 4096) <= sum(map(len, encoded)) / 4096 + 2
    for piece in pieces:
        ids = encoded[piece["doc_id"]]
        assert piece["doc_tokens"] == len(ids)
        assert piece["ids_crc32"] == zlib.crc32(
            ids[piece["start"] :][: piece["length"]]
        )


def test_token_counts_handles_invalid_utf8(spark, tmp_path):
    # The text is intentionally invalid UTF-8.
    spark.sql("SELECT 1 AS doc_id, string(X'61FF20C3') AS text").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert queries.token_counts(spark, str(tmp_path)).first().n_tokens > 0


def test_each_stage_drops_only_expected_rows(spark, tmp_path):
    rng = Random(0)
    clean = [generate_zipf_text(rng, 200) for _ in range(10)]
    low_quality = [None, "too short", "again and " * 50]
    near_duplicates = [edited(rng, clean[2], 1), clean[3].upper()]
    texts = [*clean, *low_quality, *clean[:2], *near_duplicates]
    docs = documents(
        spark, texts, ids=[*range(14), 1, 15, 16], source=["a", None] * 8 + ["b"]
    )
    docs = with_conflicting_columns(docs, "kept", "size", "content", "length")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    pieces_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "stages"))

    stage_dfs = [
        spark.read.parquet(str(tmp_path / "stages" / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.dtypes == docs.dtypes for df in stage_dfs)
    extra_ids = [
        sorted(row["doc_id"] for row in collect_rows(df.exceptAll(stage_dfs[-1])))
        for df in stage_dfs[:-1]
    ]
    assert extra_ids == [[1, 13, 15, 16], [15, 16]]
    assert {
        doc_id: row["text"] for doc_id, row in collect_by_id(stage_dfs[-1]).items()
    } == dict(enumerate(clean))
    assert sorted(collect_by_id(pieces_df)) == list(range(10))


def test_failed_pipeline_resumes_from_last_completed_stage(
    spark, tmp_path, monkeypatch
):
    conditions = {"first": "doc_id > 0", "second": "assert_true(doc_id != 3) IS NULL"}
    calls = []

    def run_filter_stage(name, spark, docs, data_dir):
        calls.append(name)
        return docs.filter(conditions[name])

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, partial(run_filter_stage, name)) for name in conditions],
    )
    run = partial(corpus_pipeline.run, spark, str(tmp_path), str(tmp_path / "stages"))
    documents(spark, list("abcde")).write.parquet(str(tmp_path / "documents.parquet"))
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        run()

    conditions["second"] = "doc_id != 3"
    for _ in range(2):
        assert sorted(collect_by_id(run())) == [1, 2, 4]
    assert calls == ["first", "second", "second"]

    documents(spark, ["f"], ids=[5]).write.parquet(
        str(tmp_path / "documents.parquet"), mode="append"
    )
    with pytest.raises(ValueError, match="other documents"):
        run()
