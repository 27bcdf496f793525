"""Test that every operator returns the same rows when its input tasks fail and are retried."""

from random import Random

import pytest
from pyspark import TaskContext

from dealvault.llm.exact_dedup import mark_copies
from dealvault.llm.host_quality import judge_documents
from dealvault.llm.jaccard_join import similar_groups
from dealvault.llm.language_model import score_documents, train_model
from dealvault.llm.licences import scan_files
from dealvault.llm.packing import chunk_documents, pack_pieces
from dealvault.llm.queries import (
    EOS_TOKEN_ID,
    SENTENCEPIECE_MODEL,
    TOKENIZER,
    URL_RULES,
)
from dealvault.llm.sentence_pieces import encode_documents
from dealvault.llm.token_counts import count_tokens
from dealvault.llm.url_filter import classify_urls
from dealvault.llm.warc import ArchiveLayout, read_archives, write_archives
from dealvault.session import resolve_job_dir, materialize
from tests.llm.corpus import documents, edited, generate_zipf_text
from tests.support.results import to_multiset, prefetch_results


def scores(docs):
    return score_documents(docs, train_model(docs)).selectExpr(
        "doc_id", "n_known", "train_tokens", "round(score, 1)"
    )


def archives(docs):
    archive_dir = resolve_job_dir(docs.sparkSession, None)
    pages_df = docs.selectExpr("doc_id AS page_id", "url", "text AS html")
    write_archives(pages_df, archive_dir, layout=ArchiveLayout(segment_bytes=200))
    return read_archives(docs.sparkSession, archive_dir).select(
        "page_id", "record_type", "status", "payload_digest"
    )


def counts(docs):
    return count_tokens(docs, TOKENIZER, chunk_chars=256, overlap_chars=64)


def sequences(docs):
    return pack_pieces(
        chunk_documents(docs, TOKENIZER, EOS_TOKEN_ID, capacity=128), capacity=128
    )


def pieces(docs):
    return encode_documents(docs, SENTENCEPIECE_MODEL).selectExpr(
        "doc_id", "string(ids)", "parity"
    )


def verdicts(docs):
    return classify_urls(docs.withColumnRenamed("doc_id", "page_id"), URL_RULES).select(
        "page_id", "rule", "verdict"
    )


def inject_task_failures(df):
    """Pass rows through unchanged, failing each task's first attempt after it emits partial output."""

    def fail_first_attempt(batches):
        for batch in batches:
            if TaskContext.get().attemptNumber() == 0:
                yield batch[: len(batch) // 2 + 1]
                raise ConnectionError("a failure that is made up for the test")
            yield batch

    return df.mapInArrow(fail_first_attempt, df.schema)


@pytest.fixture(scope="module")
def results(request, spark):
    rng = Random(0)
    texts = [generate_zipf_text(rng, rng.randrange(20, 150)) for _ in range(40)]
    texts += [
        *texts[:5],
        *(edited(rng, text, 1) for text in texts[5:15]),
        None,
        "MIT License",
    ]
    urls = [
        f"https://site{i}.{rng.choice(['com', 'net', 'org'])}/fr/"
        for i in range(len(texts))
    ]
    paths = [*(f"src/{i}.txt" for i in range(len(texts) - 1)), "LICENSE"]
    hosts = rng.choices("ab", k=len(texts))
    docs = materialize(
        documents(spark, texts, url=urls, path=paths, repo=hosts, source=hosts)
    )
    yield from prefetch_results(
        request,
        lambda operator: (
            to_multiset(operator(docs)),
            to_multiset(operator(inject_task_failures(docs))),
        ),
    )


@pytest.mark.parametrize(
    "operator",
    [
        scores,
        archives,
        counts,
        mark_copies,
        sequences,
        scan_files,
        pieces,
        similar_groups,
        judge_documents,
        verdicts,
    ],
)
def test_task_retries_do_not_drop_or_duplicate_rows(request, results, operator):
    baseline, retried = results[request.node.nodeid].result()
    assert baseline and retried == baseline
