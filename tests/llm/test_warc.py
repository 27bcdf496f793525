"""Test WARC write/read round trips and parsing of intentionally corrupted archives."""

import base64
import gzip
import hashlib
import zlib
from collections import Counter
from itertools import groupby
from random import Random

import pytest

from dealvault.llm.warc import (
    ArchiveLayout,
    read_archives,
    resolve_revisits,
    write_archives,
)
from dealvault.llm.warc_records import decode_http_payload, parse_archive, sha1_base32
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    generate_zipf_text,
    collect_rows,
    table,
    with_conflicting_columns,
)

SMALL_LAYOUT = ArchiveLayout(chunk_bytes=7, segment_bytes=200, file_records=40)
CHUNKED_HEAD = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"
MESSAGE = (
    CHUNKED_HEAD
    + b"5;note=x\r\nhello\r\nA\r\n,\r\n0\r\nWARC\r\n0\r\nTrailer: y\r\n\r\n"
)
PAYLOAD = b"hello,\r\n0\r\nWARC"


def record(block, **fields):
    headers = "".join(
        f"WARC-{name.replace('_', '-')}: {value}\r\n" for name, value in fields.items()
    )
    content_type = "Content-Type: application/http;\r\n msgtype=response\r\n" * (
        fields["Type"] == "response"
    )
    return (
        f"WARC/1.0\r\n{headers}{content_type}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def segments(record_id, message=MESSAGE, total=None, **fields):
    continuation = {"Type": "continuation", "Segment_Origin_ID": record_id}
    return [
        record(
            message[:20],
            Type="response",
            Record_ID=record_id,
            Segment_Number=1,
            **fields,
        ),
        record(message[20:50], Segment_Number=2, **continuation),
        record(
            message[50:],
            Segment_Number=3,
            Segment_Total_Length=total or len(message),
            **continuation,
        ),
    ]


@pytest.fixture(scope="module")
def archived(spark, tmp_path_factory):
    htmls = [
        *EDGE_CASE_TEXTS,
        "WARC/1.1\r\n\r\n0\r\n\r\n",
        generate_zipf_text(Random(0), 3000),
    ] * 2
    urls = [None, "http://a.example/x y\r\nWARC-Type: forged"]
    urls += [f"http://a.example/{page_id}" for page_id in range(2, len(htmls))]
    archive_dir = tmp_path_factory.mktemp("archives") / "new"
    pages_df = table(spark, page_id=range(len(htmls)), url=urls, html=htmls)
    write_archives(
        with_conflicting_columns(pages_df, "payload", "content", "text"),
        str(archive_dir),
        layout=SMALL_LAYOUT,
    )
    return archive_dir, [(html or "").encode() for html in htmls]


def test_reassembles_payloads_from_segments_across_files(spark, archived):
    archive_dir, payloads = archived
    rows_by_id = collect_by_id(
        resolve_revisits(read_archives(spark, str(archive_dir)), "page_id", "payload"),
        "page_id",
    )
    assert len(rows_by_id) == len(payloads)
    assert (
        max(row["segments"] for row in rows_by_id.values()) > SMALL_LAYOUT.file_records
    )
    assert [rows_by_id[page_id]["url"] for page_id in (0, 1)] == [
        None,
        "http://a.example/x%20y%0D%0AWARC-Type:%20forged",
    ]
    last_id_by_payload = {payload: page_id for page_id, payload in enumerate(payloads)}
    for page_id, payload in enumerate(payloads):
        row, digest = (
            rows_by_id[page_id],
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        assert (row["status"], row["stated_digest"]) == ("ok", f"sha1:{digest}")
        if page_id == last_id_by_payload[payload]:
            assert (row["record_type"], row["payload"], row["payload_digest"]) == (
                "response",
                payload,
                digest,
            )
        else:
            assert (row["record_type"], row["original"]) == (
                "revisit",
                {"page_id": last_id_by_payload[payload], "payload": payload},
            )


def test_each_record_is_a_separate_gzip_member(archived):
    files = list(archived[0].glob("*.warc.gz"))
    assert len(files) > 3
    for content in (file.read_bytes() for file in files):
        while content:
            decompressor = zlib.decompressobj(wbits=31)
            headers, _, body = decompressor.decompress(content).partition(b"\r\n\r\n")
            assert (
                decompressor.eof
                and headers.startswith(b"WARC/1.1\r\n")
                and body.endswith(b"\r\n\r\n")
            )
            assert headers.endswith(b"Content-Length: %d" % (len(body) - 4))
            content = decompressor.unused_data


def test_duplicate_rows_and_null_ids_each_produce_a_record(spark, tmp_path):
    pages_df = table(
        spark,
        page_id=[3, 3, None, None, None],
        url=[None] * 5,
        html=["a", "a", "a", "b", "b"],
    )
    write_archives(pages_df, str(tmp_path / "new"))
    rows = collect_rows(read_archives(spark, str(tmp_path / "new")))
    record_counts = Counter((row["page_id"], row["record_type"]) for row in rows)
    assert record_counts == {
        (3, "response"): 1,
        (3, "revisit"): 1,
        (None, "response"): 1,
        (None, "revisit"): 2,
    }
    assert len({row["record_id"] for row in rows}) == 5


def test_errors_are_reported_and_isolated_per_record(spark, tmp_path):
    records = [
        *segments("whole"),
        *segments("twice") * 2,
        *segments("often") * 3000,
        *segments(
            "digest as sent",
            Payload_Digest=f"sha1:{sha1_base32(MESSAGE.removeprefix(CHUNKED_HEAD))}",
        ),
        *(
            record(b"of no record", Type="continuation", Segment_Number=number)
            for number in (2, 3)
        ),
        *segments("no start")[1:],
        *segments("no middle")[::2],
        *segments("no end")[:2],
        *segments("short", total=5),
        *segments("torn") + segments("torn", MESSAGE.upper()),
        *segments("unframed", MESSAGE.replace(b"5;", b"6;")),
        *segments("altered", Payload_Digest="sha1:" + "A" * 32),
    ]
    Random(0).shuffle(records)
    (tmp_path / "a.warc").write_bytes(b"".join(records[::2]) + b"no record")
    (tmp_path / "b.warc.gz").write_bytes(
        gzip.compress(b"".join(records[1::2])) + gzip.compress(records[0])[:30]
    )
    rows = collect_rows(read_archives(spark, str(tmp_path)))
    assert Counter(
        (row["record_id"], row["status"], row["payload"]) for row in rows
    ) == {
        ("whole", "ok", PAYLOAD): 1,
        ("twice", "ok", PAYLOAD): 1,
        ("often", "ok", PAYLOAD): 1,
        ("digest as sent", "ok", PAYLOAD): 1,
        (None, "missing_segment", None): 2,
        ("no start", "missing_segment", None): 1,
        ("no middle", "missing_segment", None): 1,
        ("no end", "missing_segment", None): 1,
        ("short", "wrong_length", None): 1,
        ("torn", "conflicting_segments", None): 1,
        ("unframed", "bad_framing", None): 1,
        ("altered", "wrong_digest", None): 1,
        (None, "damaged_archive", None): 2,
    }


def numbered_records():
    """Return content blocks, ranging from empty to several buffers long, and their WARC records."""
    blocks = [
        generate_zipf_text(Random(n_words), n_words).encode()
        for n_words in (40, 0, 60_000, 3000, 900, 1)
    ]
    return blocks, [
        record(block, Type="resource", Record_ID=record_id)
        for record_id, block in enumerate(blocks)
    ]


@pytest.mark.parametrize("store", [bytes, gzip.compress])
@pytest.mark.parametrize("spoilt", [{0}, {2}, {2, 3}, {0, 4}])
def test_parser_recovers_after_truncated_record(store, spoilt):
    blocks, records = numbered_records()
    stored_records = [store(data) for data in records]
    content = b"".join(
        data[: len(data) // 2] if i in spoilt else data
        for i, data in enumerate(stored_records)
    )
    expected = [None if i in spoilt else block for i, block in enumerate(blocks)]
    assert [block for _, block in parse_archive(content)] == [
        block for block, _ in groupby(expected)
    ]


def test_bit_flip_corrupts_only_affected_gzip_member():
    blocks, records = numbered_records()
    before, member, after = (
        b"".join(map(gzip.compress, part))
        for part in (records[:4], records[4:5], records[5:])
    )
    for offset in range(12, len(member), 37):
        corrupted = member[:offset] + bytes([member[offset] ^ 1]) + member[offset + 1 :]
        assert [block for _, block in parse_archive(before + corrupted + after)] == [
            *blocks[:4],
            None,
            *blocks[5:],
        ]


def test_parses_padded_gzip_members_with_arbitrary_boundaries():
    blocks, records = numbered_records()
    uncompressed = b"".join(records)
    content = b"\0\0".join(
        gzip.compress(uncompressed[start : start + 999])
        for start in range(0, len(uncompressed) + 999, 999)
    )
    assert [block for _, block in parse_archive(content + b"\0")] == blocks


def test_non_chunked_body_is_returned_unchanged():
    assert (
        decode_http_payload(b"HTTP/1.0 200 OK\n\nTransfer-Encoding: chunked\n")
        == b"Transfer-Encoding: chunked\n"
    )


@pytest.mark.parametrize(
    "body",
    [b"", b"5\r\nhello\r\n", b"5\r\nhell", b"-1\r\n", b"ffffffffffffffffffff\r\nx\r\n"],
)
def test_rejects_malformed_chunks(body):
    with pytest.raises(ValueError):
        decode_http_payload(CHUNKED_HEAD + body)
