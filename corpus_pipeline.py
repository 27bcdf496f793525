"""From raw documents to packed training data: quality rules, exact and near deduplication, packing.

    spark-submit corpus_pipeline.py DATA_DIR LOCATION

Each stage reads the full output of the previous stage. The first three only filter rows, leaving
values and columns unchanged. See the operator each stage calls for its handling of nulls, duplicate
rows and empty tables. After an interruption, the same command resumes from the last completed stage.
"""

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

from dealvault.llm.exact_dedup import drop_exact_duplicates
from dealvault.llm.host_quality import drop_low_quality_documents
from dealvault.llm.jaccard_join import drop_near_duplicates
from dealvault.llm.packing import chunk_documents, pack_pieces
from dealvault.llm.queries import (
    EOS_TOKEN_ID,
    SEQUENCE_TOKENS,
    TOKENIZER,
    read_table,
    with_checksums,
)
from dealvault.llm.shingles import SimilaritySettings
from dealvault.session import build_session, resolve_job_dir
from dealvault.sources.files import ImmutableFileStore


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with null, short or repetitive text, and those from mostly low-quality sources."""
    return drop_low_quality_documents(docs, host="source")


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, including fully duplicated rows, keeping the smallest id."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster documents at 80% Jaccard similarity of five-word shingles and keep the smallest id per cluster."""
    return drop_near_duplicates(docs, SimilaritySettings(words=5, percent=80))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's chunks with their token ids and positions in the training sequences."""
    return pack_pieces(
        with_checksums(chunk_documents(docs, TOKENIZER, EOS_TOKEN_ID, SEQUENCE_TOKENS)),
        SEQUENCE_TOKENS,
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, location: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, writing each under ``location`` (default: the shared directory).

    When a stage completes, the marker file ``_finished/<stage>`` records its output directory, and reruns in
    the same ``location`` skip the stage. A rerun raises ValueError if the ``documents`` files have changed.
    """
    job_dir = resolve_job_dir(spark, location)
    docs = read_table(spark, sf_dir, "documents")
    markers = ImmutableFileStore(spark, f"{job_dir}/_finished")
    if location:
        _validate_input_digest(docs, markers)
    for name, stage in STAGES:
        if not markers.names(name):
            target = _get_unused_stage_name(ImmutableFileStore(spark, job_dir), name)
            stage(spark, docs, sf_dir).write.parquet(f"{job_dir}/{target}")
            markers.create(name, target.encode())
        docs = spark.read.parquet(f"{job_dir}/{markers.read_last(name).decode()}")
    return docs


def _validate_input_digest(docs: DataFrame, markers: ImmutableFileStore) -> None:
    files = docs.select(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    ).distinct()
    digest = str(files.agg(bit_xor(xxhash64(*files.columns))).first()[0]).encode()
    if not markers.names("input"):
        markers.create("input", digest)
    elif markers.read_last("input") != digest:
        raise ValueError(
            "the location holds stages that were made from other documents; take a new one"
        )


def _get_unused_stage_name(store: ImmutableFileStore, name: str) -> str:
    """Return the stage name, with a random suffix if an interrupted run left partial output under it."""
    return f"{name}-{uuid.uuid4().hex[:12]}" if store.names(name) else name


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument(
        "location",
        help="a folder for the stages' results: a new one, or that of a stopped run",
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir, arguments.location)
