"""Word shingle sets, and a pre-filter that prunes sets that cannot be similar to any other.

Each shingle is stored as a 64-bit hash of its words. For two texts of a million words each, the
probability that a hash collision inflates their intersection by one is about 1 in 20 million.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, floor
from xxhash import xxh3_128_digest

from dealvault.llm.runtime import (
    to_id_column,
    map_texts,
    store,
    store_with_row_ids,
    to_text_column,
)
from dealvault.llm.words import Words, counts_to_bounds, to_list_array, hash_windows
from dealvault.operators.joins import MaterializedLookup, semi_join

# Size of a set's parity bitmap, in 64-bit words.
BITMAP_WORDS = 8
# Sample size, as a multiple of the most unshared shingles a set can have and still meet the threshold.
COUNTED_MARGIN = 1.6
# Low bits dropped before counting. Collisions only make shingles look shared, so they cause no false negatives.
UNCOUNTED_BITS = 16


@dataclass(frozen=True)
class SimilaritySettings:
    """Shingle width (``words``) and the minimum Jaccard similarity (``percent``) for two sets to match."""

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 1 <= self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the percentage must be from 1 to 100"
            )

    def least_overlap(self, size: Column) -> Column:
        """Return the minimum number of shingles that a set of this size must share with any match."""
        return floor((size * self.percent + 99) / 100)

    def suffices(self, overlap: Column, size: Column, other_size: Column) -> Column:
        return 100 * overlap >= self.percent * (size + other_size - overlap)


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text after ASCII lowercasing.

    A text with at least one word but fewer than ``width`` produces a single shingle.
    """
    words = Words.of(pc.ascii_lower(texts))
    # Zero-pad each text so that windows never cross into the next one and short texts fill a whole window.
    padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], width - 1), 0)
    window_hashes = hash_windows(padded, width).view(np.int64)
    starts = words.bounds[:-1] + np.arange(len(texts)) * (width - 1)
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    return [
        _sorted_unique(window_hashes[start : start + count])
        for start, count in zip(starts.tolist(), counts.tolist())
    ]


def summarise_shingle_sets(
    docs: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return doc_id, shingle set ``size``, ``counted`` and ``copy_of`` for each row.

    ``counted`` is a sample of the shingles: those whose hashes fall in a fixed range shared by all sets.
    ``copy_of`` is the smallest doc_id with the same 128-bit set fingerprint, or null if the row has no id
    or no words.
    """
    sample_fraction = min(COUNTED_MARGIN * (100 - similarity.percent) / 100, 1)
    max_hash = max(math.floor(sample_fraction * 2**64) - 1, 0) - 2**63

    def summarise_batch(texts: pa.Array) -> dict:
        shingle_sets = build_shingle_sets(texts, similarity.words)
        return {
            "size": [len(shingles) for shingles in shingle_sets],
            "fingerprint": [xxh3_128_digest(shingles) for shingles in shingle_sets],
            "counted": _concat_to_list_array(
                [
                    shingles[shingles <= max_hash] >> UNCOUNTED_BITS
                    for shingles in shingle_sets
                ]
            ),
        }

    schema = "size bigint, fingerprint binary, counted array<bigint>"
    summaries = store(
        map_texts(
            docs.select(to_id_column(), to_text_column()), summarise_batch, schema
        )
    )
    fingerprint_stats = summaries.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("rows")
    )
    copy_of = expr(
        "if(size > 0 AND doc_id IS NOT NULL, coalesce(first, doc_id), NULL) AS copy_of"
    )
    duplicates = MaterializedLookup(fingerprint_stats.filter("rows > 1").drop("rows"))
    return duplicates.add_to(summaries, ["fingerprint"]).select(
        "doc_id", "size", "counted", copy_of
    )


def find_candidate_sets(
    docs: DataFrame, summaries: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return set_id, doc_id, size, shingles and bitmap for each distinct set that could match another.

    A set is pruned only if so many of its sampled shingles are unique to it that the rest cannot
    reach the threshold. This loses no matches and keeps most of a corpus out of the similarity join.
    """
    distinct_sets = summaries.filter("doc_id = copy_of")
    by_shingle = distinct_sets.select(
        "doc_id", explode("counted").alias("shingle")
    ).groupBy("shingle")
    unshared_shingles = by_shingle.agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("sets")
    ).filter("sets = 1")
    sizes = distinct_sets.selectExpr("doc_id", "size", "size AS shareable")
    # If a doc_id has several texts, compare their total shareable count with the overlap the smallest set needs.
    by_doc = sizes.unionByName(
        unshared_shingles.selectExpr("doc_id", "NULL AS size", "-1 AS shareable")
    ).groupBy("doc_id")
    candidate_flags = by_doc.agg(
        (F.sum("shareable") >= similarity.least_overlap(F.min("size"))).alias(
            "linkable"
        )
    )

    def build_set_columns(texts: pa.Array) -> dict:
        shingle_sets = build_shingle_sets(texts, similarity.words)
        bitmaps = [_build_parity_bitmap(shingles) for shingles in shingle_sets]
        return {
            "size": [len(shingles) for shingles in shingle_sets],
            "shingles": _concat_to_list_array(shingle_sets),
            "bitmap": _concat_to_list_array(bitmaps),
        }

    candidate_docs = semi_join(
        docs.select(to_id_column(), "text"),
        candidate_flags.filter("linkable").select("doc_id"),
    )
    schema = "size bigint, shingles array<bigint>, bitmap array<bigint>"
    return store_with_row_ids(
        map_texts(
            candidate_docs.select("doc_id", to_text_column()), build_set_columns, schema
        ).filter("size > 0"),
        "set_id",
    )


def _sorted_unique(shingles: np.ndarray) -> np.ndarray:
    ordered = np.sort(shingles)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def _concat_to_list_array(arrays: list[np.ndarray]) -> pa.ListArray:
    return to_list_array(
        np.concatenate(arrays), counts_to_bounds([len(array) for array in arrays])
    )


def _build_parity_bitmap(shingles: np.ndarray) -> np.ndarray:
    """Build a bitmap in which each shingle flips one bit.

    The Hamming distance between two bitmaps is a lower bound on the size of their sets' symmetric difference.
    """
    num_bits = 64 * BITMAP_WORDS
    return np.packbits(np.bincount(shingles % num_bits, minlength=num_bits) % 2).view(
        np.int64
    )
