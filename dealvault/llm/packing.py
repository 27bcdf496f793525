"""Pack documents into training sequences with minimal padding and no unnecessary splits.

A document is split only at multiples of the sequence length. The histogram of piece lengths, whose
row count is bounded by the sequence length, is solved as a cutting-stock problem. The pieces are
then ranked globally by length, and each rank range is assigned to the sequences of its pattern.
Planning uses only keys and lengths; the tokens are written once and joined back at the end.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    broadcast,
    col,
    collect_list,
    concat_ws,
    desc,
    expr,
    lit,
    rpad,
    sort_array,
    struct,
    when,
)

from dealvault.llm.cutting_stock import solve_cutting_stock, build_size_classes
from dealvault.llm.encoding import load_encoder, broadcast_tokenizer
from dealvault.llm.runtime import (
    Batches,
    to_id_column,
    map_batches,
    store_with_row_ids,
    iter_text_blocks,
    to_text_column,
)
from dealvault.llm.words import counts_to_bounds, bounds_to_group_ids
from dealvault.operators.joins import MaterializedLookup
from dealvault.operators.sequences import with_window_columns, position
from dealvault.session import create_local_df

ID_TYPE = np.dtype("<u4")
PIECE_COLUMNS = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)
SLOT_COLUMNS = dict.fromkeys(
    ("size", "first_rank", "last_rank", "per_sequence", "first_sequence"), "bigint"
)


def chunk_documents(
    docs_df: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = 4096,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split the ids into pieces of ``capacity`` plus a remainder.

    Returns doc_id, start (the piece's token offset in the document), length, doc_tokens, and the ids as
    little-endian unsigned 32-bit integers. ``tokenizer_file`` is a ``.json`` file in ``tokenizer_dir``.
    A null or empty text yields only ``end_id``. Duplicate rows are each encoded, a null doc_id is
    preserved, extra columns are ignored, and empty input produces empty output.
    """
    tokenizer_broadcast = broadcast_tokenizer(
        docs_df.sparkSession, tokenizer_file, tokenizer_dir
    )

    def chunk_batches(batches: Batches) -> Batches:
        for block in iter_text_blocks(batches):
            yield _build_piece_batch(
                block["doc_id"],
                load_encoder(tokenizer_broadcast.value)(block["text"]),
                end_id,
                capacity,
            )

    return map_batches(
        docs_df.select(to_id_column(), to_text_column()), chunk_batches, PIECE_COLUMNS
    )


def pack_pieces(
    pieces_df: DataFrame, capacity: int = 4096, max_sizes: int = 384
) -> DataFrame:
    """Assign each piece (doc_id, start, length) a dense, zero-based sequence_id and an offset in that sequence.

    The linear program has one row per size class. With more than ``max_sizes`` distinct lengths, pieces are
    rounded up to the next size class, which costs a few padding tokens; offsets use the actual lengths.
    Ties on length are broken by doc_id and start. Raises ValueError if a piece is empty or too long.
    """
    stored_df = store_with_row_ids(pieces_df.drop("sequence_id", "offset"), "_piece")
    placements_df = _places(
        stored_df.select("_piece", "doc_id", "start", "length"), capacity, max_sizes
    )
    return (
        MaterializedLookup(placements_df)
        .add_to(stored_df, ["_piece"], "inner")
        .drop("_piece")
    )


def assemble_sequences(
    packed_df: DataFrame, capacity: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with sequence_id, n_tokens, the piece start offsets, and the padded ids.

    A sequence is padded to ``capacity`` unless its length is a power of two.
    """
    sequences_df = packed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct("offset", "ids"))).alias("pieces"),
    )
    n_tokens = col("n_tokens")
    padded_length = when(bit_count(n_tokens) == 1, n_tokens).otherwise(capacity)
    ids = concat_ws("", col("pieces.ids").cast("array<string>")).cast("binary")
    padded_ids = rpad(
        ids,
        (padded_length * ID_TYPE.itemsize).cast("int"),
        lit(np.array(pad_id, ID_TYPE).tobytes()),
    )
    return sequences_df.select(
        "sequence_id",
        n_tokens,
        col("pieces.offset").alias("offsets"),
        padded_ids.alias("ids"),
    )


def _build_piece_batch(
    doc_ids: pa.Array, encoded: pa.ListArray, end_id: int, capacity: int
) -> pa.RecordBatch:
    doc_ends = encoded.offsets.to_numpy()[1:]
    ids = np.insert(encoded.values.to_numpy(), doc_ends, end_id).astype(ID_TYPE)
    doc_tokens = np.diff(doc_ends, prepend=0).astype(np.int64) + 1
    piece_bounds = counts_to_bounds(-(-doc_tokens // capacity))
    doc_idx = bounds_to_group_ids(piece_bounds)
    start = (np.arange(len(doc_idx)) - piece_bounds[doc_idx]) * capacity
    length = np.minimum(doc_tokens[doc_idx] - start, capacity)
    offsets = (counts_to_bounds(length) * ID_TYPE.itemsize).astype(np.int32)
    binary_ids = pa.Array.from_buffers(
        pa.binary(), len(length), [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
    )
    metadata = {
        "doc_id": doc_ids.take(doc_idx),
        "start": start,
        "length": length,
        "doc_tokens": doc_tokens[doc_idx],
    }
    return pa.record_batch(metadata | {"ids": binary_ids})


def _places(pieces_df: DataFrame, capacity: int, max_sizes: int) -> DataFrame:
    sizes, demand = build_size_classes(
        *_collect_length_histogram(pieces_df, capacity), max_sizes
    )
    slots_df = create_local_df(
        pieces_df.sparkSession,
        _build_slots(sizes, solve_cutting_stock(sizes, demand, capacity)),
        SLOT_COLUMNS,
    )
    ranked_df = with_window_columns(
        pieces_df, [], ["length", "doc_id", "start", "_piece"], rank=position()
    )
    # Safe to broadcast: there are at most sizes * patterns slots, and neither grows with the corpus.
    joined_df = ranked_df.withColumn("size", _lookup_size_class(sizes)).join(
        broadcast(slots_df), "size"
    )
    assigned_df = joined_df.filter("rank BETWEEN first_rank AND last_rank").selectExpr(
        "_piece",
        "length",
        "rank",
        "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
    )
    cumulative_length = F.sum("length").over(
        Window.partitionBy("sequence_id").orderBy(desc("rank"))
    )
    return assigned_df.select(
        "_piece", "sequence_id", (cumulative_length - col("length")).alias("offset")
    )


def _collect_length_histogram(pieces_df: DataFrame, capacity: int) -> np.ndarray:
    """Return the distinct piece lengths in ascending order, along with their counts."""
    valid_length = when(col("length").between(1, capacity), col("length"))
    counts = dict(pieces_df.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(
            f"{counts[None]} pieces do not have from 1 to {capacity} tokens"
        )
    return np.array(sorted(counts.items()), np.int64).reshape(-1, 2).T


def _lookup_size_class(sizes: np.ndarray) -> Column:
    """Map a piece's length to the smallest size class that fits it."""
    size_by_length = np.repeat(sizes, np.diff(sizes, prepend=0))
    return expr(
        f"bigint(element_at(array({', '.join(map(str, size_by_length))}), int(length)))"
    )


def _build_slots(sizes: np.ndarray, plan: list[tuple[np.ndarray, int]]) -> list[tuple]:
    """Build ``SLOT_COLUMNS`` rows that assign a rank range (by ascending length) to each size and pattern."""
    first_sequence_ids = counts_to_bounds(
        np.array([n_sequences for _, n_sequences in plan], np.int64)
    ).tolist()
    slots, last_rank = [], 0
    for size_idx, size in enumerate(sizes.tolist()):
        for (pattern, n_sequences), first_sequence_id in zip(plan, first_sequence_ids):
            if per_sequence := int(pattern[size_idx]):
                slots.append(
                    (
                        size,
                        last_rank + 1,
                        last_rank + per_sequence * n_sequences,
                        per_sequence,
                        first_sequence_id,
                    )
                )
                last_rank += per_sequence * n_sequences
    return slots
