"""Write pages to WARC archives, and read archives that may contain segmented records.

A record's segments can be spread across files in any order. The reader groups them by origin
record id, sorts them, validates completeness and total length, and then decodes the HTTP
response's chunked transfer encoding. Only segmented records are shuffled.
"""

import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    expr,
    isnull,
    length,
    lit,
    sha1,
    sha2,
    size,
    sort_array,
    struct,
    when,
)

from dealvault.llm import warc_records
from dealvault.llm.runtime import (
    flat_map,
    to_id_column,
    store_with_row_ids,
    to_text_column,
)
from dealvault.llm.warc_records import Fields
from dealvault.operators.joins import MaterializedLookup
from dealvault.session import materialize

ARCHIVE_SUFFIX = ".warc.gz"
HTTP_RESPONSE_CONTENT_TYPE = "application/http; msgtype=response"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNSAFE_FIELD_CHAR_PATTERN = re.compile(r"[\x00-\x20\x7f]")
SHA1_FIELD_PATTERN = re.compile(r"(?i)sha-?1:([A-Z2-7]{32})")
# Maps the reader's output columns to WARC header fields.
FIELD_COLUMNS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "page_id": "warc-page-id",
    "url": "warc-target-uri",
    "date": "warc-date",
    "content_type": "content-type",
    "refers_to": "warc-refers-to",
    "stated_digest": "warc-payload-digest",
}
SEGMENT_COLUMNS = {
    "origin_id": "warc-segment-origin-id",
    "number": "warc-segment-number",
    "total_length": "warc-segment-total-length",
}
METADATA_COLUMNS = ["file", *FIELD_COLUMNS]


@dataclass(frozen=True)
class ArchiveLayout:
    """Limits on bytes per HTTP chunk, bytes per segment and records per file, which together bound file size."""

    chunk_bytes: int = 4096
    segment_bytes: int = 16384
    file_records: int = 4096

    def __post_init__(self) -> None:
        if (
            min(self.chunk_bytes, self.segment_bytes, self.file_records) < 1
            or self.segment_bytes > 2**23
        ):
            raise ValueError("sizes must be positive, and a segment 8 MiB at most")


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    layout: ArchiveLayout = ArchiveLayout(),
) -> None:
    """Write one record per row of ``pages`` (page_id, url, html) to ``*.warc.gz`` files in a new directory.

    Payloads are deduplicated: among rows with identical html, exactly one becomes a response record, namely
    the one with the largest (page_id, url), even if that row is duplicated. The rest become revisit records
    that refer to it. Null html is treated as empty, null ids sort lowest, and the header for a null id or url
    is omitted. Whitespace in URLs is percent-encoded. Extra columns are ignored, and empty input produces
    archives with no records.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = coalesce(col("html").cast("binary"), lit(b"")).alias("payload")
    hashed_pages = pages.select(
        sha2(payload, 256).alias("content"),
        to_id_column("page_id"),
        to_text_column("url").alias("url"),
        payload,
    )
    deduplicated = hashed_pages.groupBy("content").agg(
        F.max(struct("page_id", "url", "payload")).alias("page")
    )
    responses = flat_map(
        deduplicated.select("content", "page.*"),
        lambda page: _build_response_records(page, date, layout),
        "gz binary",
    )
    revisits = flat_map(
        _select_revisit_rows(hashed_pages),
        lambda page: _build_revisit_records(page, date),
        "gz binary",
    )
    # Spark's text writer preserves raw bytes, supports every storage backend, and commits each task once.
    # The line separator restores each gzip member's last byte: the high byte of its size field, which is always 0.
    gzip_members = responses.union(revisits).selectExpr(
        "string(substring(gz, 1, length(gz) - 1))"
    )
    gzip_members.write.option("maxRecordsPerFile", layout.file_records).text(
        output_dir, compression="none", lineSep="\0"
    )
    _rename_archive_files(pages.sparkSession, output_dir)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``*.warc`` and ``*.warc.gz`` files in ``path`` into one row per logical record.

    Returns file, the ``FIELD_COLUMNS``, the segment count, status, payload and payload_digest (base32 SHA-1).
    The status is ``ok`` or one of these errors, for which the payload is null: ``damaged_archive`` (one row
    per corrupt region of a file), ``missing_segment``, ``conflicting_segments``, ``wrong_length``,
    ``bad_framing`` or ``wrong_digest``. The declared digest may cover either the decoded payload or, as many
    crawlers write it, the raw chunked body. Segments are deduplicated, and a segment with no origin or record
    id gets its own ``missing_segment`` row. Revisit records have no payload. Each task holds one file in
    memory at a time.
    """
    files = spark.read.load(
        path, format="binaryFile", pathGlobFilter="*.{warc,warc.gz}"
    ).select("path", "content")
    metadata_schema = ", ".join(f"{name} string" for name in METADATA_COLUMNS)
    segment_schema = ", ".join(f"{name} string" for name in SEGMENT_COLUMNS)
    records = flat_map(
        files,
        _parse_physical_records,
        f"{metadata_schema}, {segment_schema}, block binary",
    )
    can_reassemble = expr(
        "number IS NOT NULL AND coalesce(origin_id, record_id) IS NOT NULL"
    )
    status = (
        when(isnull("block"), "damaged_archive")
        .when(isnull("number"), "ok")
        .otherwise("missing_segment")
    )
    standalone_records = (
        records.filter(~can_reassemble)
        .withColumns({"segments": lit(1), "status": status})
        .drop(*SEGMENT_COLUMNS)
    )
    logical_records = standalone_records.unionByName(
        reassemble_segments(records.filter(can_reassemble))
    )
    output_schema = f"{metadata_schema}, segments int, status string, payload binary, payload_digest string"
    return flat_map(logical_records, _decode_record, output_schema).withColumn(
        "page_id", col("page_id").try_cast("bigint")
    )


def reassemble_segments(segments: DataFrame) -> DataFrame:
    """Concatenate each first segment and its continuations into one record with the first segment's metadata.

    Segments are deduplicated map-side before the shuffle, so a group is only as large as its record.
    """
    segment_number = col("number").try_cast("int").alias("number")
    grouped = segments.groupBy(coalesce("origin_id", "record_id").alias("origin")).agg(
        F.min(struct(segment_number, *METADATA_COLUMNS)).alias("first"),
        array_distinct(sort_array(collect_set(struct(segment_number, "block")))).alias(
            "parts"
        ),
        F.max(col("total_length").try_cast("bigint")).alias("total_length"),
    )
    block = concat_ws("", col("parts.block").cast("array<string>")).cast("binary")
    assembled = grouped.withColumns(
        {"numbers": array_distinct("parts.number"), "block": block}
    )
    status = (
        when(size("numbers") < size("parts"), "conflicting_segments")
        .when(
            expr("total_length IS NULL OR numbers != sequence(1, size(numbers))"),
            "missing_segment",
        )
        .when(length("block") != col("total_length"), "wrong_length")
        .otherwise("ok")
    )
    metadata_cols = (
        col("origin" if name == "record_id" else f"first.{name}").alias(name)
        for name in METADATA_COLUMNS
    )
    return assembled.select(
        *metadata_cols,
        size("numbers").alias("segments"),
        status.alias("status"),
        "block",
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct with ``columns`` from the record each revisit refers to, or null if it is missing."""
    records = materialize(records)
    referenced_ids = MaterializedLookup(
        records.filter("record_type = 'revisit'")
        .selectExpr("refers_to AS record_id")
        .distinct()
    )
    originals_by_id = referenced_ids.add_to(
        records, ["record_id"], "left_semi"
    ).groupBy(col("record_id").alias("refers_to"))
    return MaterializedLookup(
        originals_by_id.agg(F.max(struct(*columns)).alias("original"))
    ).add_to(records, ["refers_to"])


def _select_revisit_rows(hashed_pages: DataFrame) -> DataFrame:
    """Return the duplicate rows for each content hash, without payloads and with the response row as ``original``."""
    metadata_cols = [
        "content",
        "page_id",
        "url",
        sha1("payload").alias("sha1"),
        length("payload").alias("bytes"),
    ]
    visits = store_with_row_ids(hashed_pages.select(*metadata_cols), "visit")
    original = F.max(struct("page_id", "url", "visit")).alias("original")
    duplicates = MaterializedLookup(
        visits.groupBy("content")
        .agg(original, count("*").alias("visits"))
        .filter("visits > 1")
    )
    return duplicates.add_to(visits, ["content"], "inner").filter(
        "visit != original.visit"
    )


def _build_response_records(
    page: dict, date: str, layout: ArchiveLayout
) -> Iterator[dict]:
    block = warc_records.format_chunked_response(page["payload"], layout.chunk_bytes)
    origin_id = _make_record_id(page["content"], page["page_id"], date)
    fields = _build_header_fields(
        "response", origin_id, page, date
    ) | _build_payload_fields(page, warc_records.sha1_base32(page["payload"]))
    offsets = range(0, len(block), layout.segment_bytes)
    for segment_number, offset in enumerate(offsets, 1):
        if segment_number > 1:
            fields = _build_header_fields(
                "continuation", _make_record_id(origin_id, segment_number), page, date
            )
            fields["WARC-Segment-Origin-ID"] = origin_id
            fields["WARC-Segment-Total-Length"] = (
                len(block) if segment_number == len(offsets) else None
            )
        fields["WARC-Segment-Number"] = segment_number if len(offsets) > 1 else None
        yield {
            "gz": warc_records.format_record(
                fields, block[offset : offset + layout.segment_bytes]
            )
        }


def _build_revisit_records(page: dict, date: str) -> Iterator[dict]:
    original_id = _make_record_id(page["content"], page["original"]["page_id"], date)
    fields = _build_header_fields(
        "revisit",
        _make_record_id(original_id, page["page_id"], page["visit"]),
        page,
        date,
    )
    fields |= _build_payload_fields(
        page, warc_records.base32(bytes.fromhex(page["sha1"]))
    )
    fields |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": original_id}
    yield {
        "gz": warc_records.format_record(
            fields, warc_records.format_response_headers(page["bytes"])
        )
    }


def _build_header_fields(
    record_type: str, record_id: str, page: dict, date: str
) -> Fields:
    url = (
        UNSAFE_FIELD_CHAR_PATTERN.sub(lambda match: quote(match[0]), page["url"])
        or None
    )
    return {
        "WARC-Type": record_type,
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": url,
    }


def _build_payload_fields(page: dict, digest: str) -> Fields:
    return {
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": HTTP_RESPONSE_CONTENT_TYPE,
    }


def _make_record_id(*parts: object) -> str:
    """Return a deterministic record id that is stable across task retries."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(parts)).urn}>"


def _parse_physical_records(file: dict) -> Iterator[dict]:
    columns = FIELD_COLUMNS | SEGMENT_COLUMNS
    for fields, block in warc_records.parse_archive(file["content"]):
        yield {"file": file["path"], "block": block} | {
            name: fields.get(field) for name, field in columns.items()
        }


def _decode_record(record: dict) -> Iterator[dict]:
    block = record.pop("block")
    if record["status"] == "ok" and record["record_type"] != "revisit":
        record |= _extract_payload(record, block)
    yield record


def _extract_payload(record: dict, block: bytes) -> dict:
    is_http = (record["content_type"] or "").lower().startswith("application/http")
    try:
        payload = warc_records.decode_http_payload(block) if is_http else block
    except ValueError:
        return {"status": "bad_framing"}
    digest = warc_records.sha1_base32(payload)
    header_match = SHA1_FIELD_PATTERN.fullmatch(record["stated_digest"] or "")
    if header_match and header_match[1].upper() != digest:
        raw_body = warc_records.extract_http_body(block) if is_http else block
        if header_match[1].upper() != warc_records.sha1_base32(raw_body):
            return {"status": "wrong_digest"}
    return {"payload": payload, "payload_digest": digest}


def _rename_archive_files(spark: SparkSession, output_dir: str) -> None:
    """Rename Spark's ``.txt`` part files to ``.warc.gz`` so that other tools recognise them."""
    sc = spark.sparkContext
    hadoop_path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")
    fs = hadoop_path(output_dir).getFileSystem(sc._jsc.hadoopConfiguration())
    listing = fs.listStatusIterator(hadoop_path(output_dir))
    while listing.hasNext():
        file_path = listing.next().getPath()
        stem, txt_suffix, _ = file_path.getName().rpartition(".txt")
        if txt_suffix and not fs.rename(
            file_path, hadoop_path(output_dir, stem + ARCHIVE_SUFFIX)
        ):
            raise OSError(f"cannot rename {file_path.toString()}")
