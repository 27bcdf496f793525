"""Exact token counts for texts of any length, using overlapping chunks.

A tokenizer needs about a hundred times a text's size in memory and encodes it on a single core.
Large texts are therefore split into overlapping chunks that are encoded across the cluster.
Tokens near a chunk's edges may be wrong, so adjacent chunks are merged at an *anchor*: a
pre-tokenizer word boundary where both chunks agree on the position and on the token ids of the
words on either side, and which is far enough from both edges that no special token can have
been split.

Merging at an anchor is exact. No token spans two words, and the pre-tokenizer scans from left to
right without lookbehind. By induction from the previous anchor, the left chunk is correct up to
this one, so the right chunk starts a word where the full text does and is correct from there on.

A chunk boundary without an anchor is retried with a wider overlap. If the maximum overlap still
has none, a single word spans it, and the two chunks are combined.
"""

from bisect import bisect, bisect_left
from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_position,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    every,
    floor,
    get,
    lag,
    least,
    length,
    lit,
    octet_length,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)
from tokenizers import Tokenizer
from xxhash import xxh3_64_intdigest

from dealvault.llm.encoding import load_encoder, load_tokenizer, broadcast_tokenizer
from dealvault.llm.runtime import (
    flat_map,
    to_id_column,
    map_texts,
    get_shuffle_partitions,
    store_with_row_ids,
    to_text_column,
)
from dealvault.operators.columns import with_columns_no_pushdown
from dealvault.operators.joins import MaterializedLookup
from dealvault.session import materialize

OVERLAP_GROWTH_FACTOR = 4
# Minimum characters between an anchor and a chunk edge; raised to the longest special token's length if larger.
MIN_GUARD = 8
ANCHORS_SCHEMA = "array<struct<key: bigint, surplus: bigint>>"
CHUNK_BOUNDARY_SCHEMA = "struct<at: bigint, reach: bigint>"


def count_tokens(
    docs: DataFrame,
    tokenizer_name: str,
    folder: str | None = None,
    chunk_chars: int = 32_768,
    overlap_chars: int = 256,
) -> DataFrame:
    """Count the tokens in each row of ``docs``, returning doc_id, n_bytes, n_tokens and n_chunks.

    ``tokenizer_name`` identifies a ``.json`` file in ``folder``. Counts match encoding each text in one piece
    without adding special tokens, regardless of ``chunk_chars`` and ``overlap_chars``. Texts up to
    ``chunk_chars`` long are encoded as one chunk and never shuffled. Null text is treated as empty, duplicate
    rows and null ids are preserved, extra columns are ignored, and empty input produces empty output.
    """
    if not 2 <= overlap_chars <= chunk_chars // 2:
        raise ValueError("the overlap must be from two characters to half a chunk")
    tokenizer_bc = broadcast_tokenizer(docs.sparkSession, tokenizer_name, folder)
    texts = docs.select(to_id_column(), to_text_column()).withColumn(
        "n_bytes", octet_length("text").cast("bigint")
    )
    is_large = (col("n_bytes") > chunk_chars) & (length("text") > chunk_chars)

    def count_batch_tokens(batch: pa.Array) -> dict:
        return {
            "n_tokens": pc.list_value_length(
                load_encoder(tokenizer_bc.value)(batch)
            ).cast(pa.int64())
        }

    small_counts = map_texts(
        texts.filter(~is_large), count_batch_tokens, "n_tokens bigint"
    ).withColumn("n_chunks", lit(1))
    large_docs = store_with_row_ids(texts.filter(is_large), "row")
    large_counts = MaterializedLookup(
        _count_in_chunks(
            large_docs.select("row", "text"),
            tokenizer_bc,
            chunk_chars,
            overlap_chars // 2,
        )
    )
    return small_counts.unionByName(
        large_counts.add_to(large_docs.drop("text"), ["row"]).drop("row")
    )


def encode_chunk(
    tokenizer: Tokenizer, text: str, chunk_offset: int, head_chars: int, tail_chars: int
) -> dict:
    """Encode the chunk at ``chunk_offset`` and return its token count and the anchors in its head and tail overlaps.

    An anchor's ``surplus`` is the number of tokens between it and the chunk edge, which merging discards.
    """
    encoding = tokenizer.encode(text, add_special_tokens=False)
    token_ids = encoding.ids
    guard_chars = max(
        [MIN_GUARD, *map(len, map(str, tokenizer.get_added_tokens_decoder().values()))]
    )
    word_starts = np.flatnonzero(np.diff(encoding.word_ids, prepend=-1)).tolist()

    def get_char_offset(token_index: int) -> int:
        return encoding.token_to_chars(token_index)[0]

    def find_anchors(start: int, end: int, edge_index: int) -> list[dict]:
        candidates = word_starts[
            bisect_left(word_starts, start + guard_chars, key=get_char_offset) : bisect(
                word_starts, end - guard_chars, key=get_char_offset
            )
        ]
        anchors = []
        for prev_index, index, next_index in zip(
            candidates, candidates[1:], candidates[2:]
        ):
            signature = (
                [
                    chunk_offset + get_char_offset(i)
                    for i in (prev_index, index, next_index)
                ],
                token_ids[prev_index:index],
                token_ids[index:next_index],
            )
            anchors.append(
                {
                    "key": xxh3_64_intdigest(repr(signature)) >> 1,
                    "surplus": abs(index - edge_index),
                }
            )
        return anchors

    head = find_anchors(0, head_chars, 0)
    tail = find_anchors(len(text) - tail_chars, len(text), len(token_ids))
    return {"tokens": len(token_ids), "head": head, "tail": tail}


def _count_in_chunks(
    large_docs: DataFrame, tokenizer_bc: Broadcast, chunk_chars: int, half_overlap: int
) -> DataFrame:
    """Return n_tokens and n_chunks for each ``row``, retrying texts that have a chunk boundary with no anchor."""
    num_chars = col("chars")
    num_chunks = ceil(col("chars") / chunk_chars)
    initial_boundaries = transform(
        sequence(lit(1), num_chunks - 1),
        lambda i: struct(floor(i * num_chars / num_chunks), lit(half_overlap)).cast(
            CHUNK_BOUNDARY_SCHEMA
        ),
    )
    pending = with_columns_no_pushdown(large_docs, chars=length("text")).select(
        "row", "text", initial_boundaries.alias("seams")
    )
    completed = []
    while True:
        merged = materialize(
            _merge_chunk_counts(
                _encode_chunks(pending, tokenizer_bc), widest_reach=chunk_chars // 4
            )
        )
        completed.append(merged.filter("proven").select("row", "n_tokens", "n_chunks"))
        failed = MaterializedLookup(merged.filter("NOT proven").select("row", "seams"))
        if not failed.tally.rows:
            return reduce(DataFrame.union, completed)
        pending = failed.add_to(large_docs, ["row"], "inner")


def _encode_chunks(texts: DataFrame, tokenizer_bc: Broadcast) -> DataFrame:
    """Split texts into chunks and return each chunk's start boundary (``seam``) and ``encode_chunk`` result."""

    def split_document(document: dict) -> Iterator[dict]:
        text = document["text"]
        for boundary, next_boundary in pairwise(
            [{"at": 0, "reach": 0}, *document["seams"], {"at": len(text), "reach": 0}]
        ):
            chunk = text[
                boundary["at"]
                - boundary["reach"] : next_boundary["at"]
                + next_boundary["reach"]
            ]
            yield {
                "row": document["row"],
                "seam": boundary,
                "tail_chars": 2 * next_boundary["reach"],
                "text": chunk,
            }

    def encode(chunk: dict) -> Iterator[dict]:
        offset = chunk["seam"]["at"]
        half_overlap = chunk["seam"]["reach"]
        tokenizer = load_tokenizer(tokenizer_bc.value)
        yield chunk | encode_chunk(
            tokenizer,
            chunk["text"],
            offset - half_overlap,
            2 * half_overlap,
            chunk["tail_chars"],
        )

    chunks = flat_map(
        texts,
        split_document,
        f"row bigint, seam {CHUNK_BOUNDARY_SCHEMA}, tail_chars bigint, text string",
    )
    repartitioned = chunks.repartition(
        get_shuffle_partitions(texts.sparkSession), "row", "seam"
    )
    return flat_map(
        repartitioned,
        encode,
        f"row bigint, seam {CHUNK_BOUNDARY_SCHEMA}, tokens bigint, head {ANCHORS_SCHEMA}, tail {ANCHORS_SCHEMA}",
    )


def _merge_chunk_counts(chunks: DataFrame, widest_reach: int) -> DataFrame:
    """Aggregate chunk token counts for each text.

    The count is valid only if every boundary has an anchor (``proven``). Otherwise, ``seams`` holds the
    boundaries to retry with.
    """
    paired = chunks.withColumn(
        "left", lag("tail").over(Window.partitionBy("row").orderBy("seam"))
    )
    paired = paired.withColumn(
        "anchor", get(array_intersect("left.key", "head.key"), 0)
    )
    left_surplus, right_surplus = (
        get(
            f"{side}.surplus",
            (array_position(f"{side}.key", col("anchor")) - 1).cast("int"),
        )
        for side in ("left", "head")
    )
    is_first = col("seam.at") == 0
    has_anchor = col("anchor").isNotNull()
    half_overlap = col("seam.reach")
    widened_boundary = col("seam").withField(
        "reach", least(half_overlap * OVERLAP_GROWTH_FACTOR, lit(widest_reach))
    )
    retry_boundary = when(has_anchor, col("seam")).when(
        ~is_first & (half_overlap < widest_reach), widened_boundary
    )
    return paired.groupBy("row").agg(
        every(is_first | has_anchor).alias("proven"),
        F.sum(col("tokens") - coalesce(left_surplus + right_surplus, lit(0))).alias(
            "n_tokens"
        ),
        count("*").alias("n_chunks"),
        sort_array(collect_list(retry_boundary)).alias("seams"),
    )
