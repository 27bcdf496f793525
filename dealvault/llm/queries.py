"""Queries that run each operator on its full input table in a data directory, using production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from dealvault.llm.exact_dedup import mark_copies
from dealvault.llm.host_quality import judge_documents
from dealvault.llm.jaccard_join import similar_groups
from dealvault.llm.language_model import score_documents, train_model
from dealvault.llm.licences import scan_files
from dealvault.llm.packing import chunk_documents, pack_pieces
from dealvault.llm.sentence_pieces import encode_documents
from dealvault.llm.shingles import SimilaritySettings
from dealvault.llm.token_counts import count_tokens
from dealvault.llm.url_filter import UrlRule, classify_urls
from dealvault.llm.warc import read_archives, resolve_revisits, write_archives
from dealvault.session import resolve_job_dir

TOKENIZER = "word_bpe_49k.json"
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
TOKEN_LIMIT = 2048
SEQUENCE_TOKENS = 4096
EOS_TOKEN_ID = 2
URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)

# DuckDB equivalent of ``exact_copies``.
EXACT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    row_number() OVER (copies ORDER BY doc_id DESC NULLS LAST) = 1 AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language model with one seventh of the documents held out, then score every document."""
    docs_df = read_table(spark, data_dir, "documents")
    is_held_out = (crc32(col("doc_id").cast("string")) % 7).eqNullSafe(2)
    scores_df = score_documents(docs_df, train_model(docs_df.filter(~is_held_out)))
    return scores_df.select(
        "doc_id", is_held_out.alias("held_out"), *scores_df.columns[1:]
    )


def archived_pages(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write all pages to WARC and read back their metadata. Revisits report the original response's payload."""
    archive_dir = resolve_job_dir(spark, location)
    write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    records_df = read_archives(spark, archive_dir).withColumn(
        "payload_bytes", length("payload").cast("bigint")
    )
    return resolve_revisits(
        records_df.drop("payload", "file"), "page_id", "payload_bytes", "payload_digest"
    ).selectExpr(
        "page_id",
        "coalesce(payload_bytes, original.payload_bytes) AS payload_bytes",
        "coalesce(payload_digest, original.payload_digest) AS payload_digest",
        "record_type",
        "original.page_id AS refers_to",
        "segments",
        "status",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document and flag documents that exceed the model's context length."""
    counts_df = count_tokens(read_table(spark, data_dir, "documents"), TOKENIZER)
    return counts_df.selectExpr(
        "doc_id",
        "n_bytes",
        "n_tokens",
        f"n_tokens > {TOKEN_LIMIT} AS over_limit",
        "n_chunks",
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag exact duplicates, marking the latest document (largest id) in each group as kept."""
    return mark_copies(read_table(spark, data_dir, "documents"), keep="largest")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences and return each piece's placement with a checksum of its token ids."""
    pieces_df = chunk_documents(
        read_table(spark, data_dir, "documents"),
        TOKENIZER,
        EOS_TOKEN_ID,
        SEQUENCE_TOKENS,
    )
    return pack_pieces(with_checksums(pieces_df).drop("ids"), SEQUENCE_TOKENS)


def with_checksums(pieces_df: DataFrame) -> DataFrame:
    return pieces_df.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "ids",
    )


def file_licences(
    spark: SparkSession, data_dir: str, table: str = "files"
) -> DataFrame:
    """Detect the licence of each file in a table of source files (doc_id, repo, path, text)."""
    return scan_files(read_table(spark, data_dir, table))


def sentence_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document, checking parity with the sentencepiece library and round-trip decoding."""
    return encode_documents(
        read_table(spark, data_dir, "documents"), SENTENCEPIECE_MODEL
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates transitively, using an 85% Jaccard threshold on four-word shingles."""
    return similar_groups(
        read_table(spark, data_dir, "documents"),
        SimilaritySettings(words=4, percent=85),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document using the quality rules and the overall quality of its source."""
    return judge_documents(read_table(spark, data_dir, "documents"), host="source")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked."""
    return classify_urls(read_table(spark, data_dir, "pages"), URL_RULES)


QUERIES = (
    language_model_scores,
    archived_pages,
    token_counts,
    exact_copies,
    packed_pieces,
    file_licences,
    sentence_piece_ids,
    near_copies,
    quality_verdicts,
    url_verdicts,
)
