"""Sort-based exact deduplication using only Spark built-in functions.

The corpus is range-partitioned using sampled bounds. Spark's external sort makes duplicates within
a range adjacent, and each row's full content is compared with the previous row's. Equality never
depends on a hash.

A range bound may fall inside a duplicate group, so even a skewed group holding a third of the corpus
is spread across ranges in proportion to its size. Each such range contributes one row to a small
final aggregation that merges the parts. The texts are shuffled once.
"""

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    exists,
    inline,
    lag,
    lit,
    lower,
    lpad,
    regexp_replace,
    row_number,
    rpad,
    sha2,
    size,
    struct,
    substring,
    trim,
    unhex,
    when,
    xxhash64,
)

from dealvault.llm.runtime import get_shuffle_partitions
from dealvault.operators.columns import with_columns_no_pushdown
from dealvault.operators.joins import MaterializedLookup
from dealvault.session import materialize

Normaliser = Callable[[Column], Column]
KeepStrategy = Literal["smallest", "largest"]

# The sort key has a fixed width, so range bounds stay small regardless of text length. It consists of
# a content prefix, a content hash to spread texts that share a prefix, and a doc_id hash that acts
# as a salt to spread duplicates.
PREFIX_BYTES = 16
HASH_BYTES = 8
CONTENT_KEY_BYTES = PREFIX_BYTES + HASH_BYTES
SORT_KEY_BYTES = CONTENT_KEY_BYTES + HASH_BYTES
# Use several ranges per shuffle partition to reduce skew when ranges are hashed to partitions.
RANGES_PER_PARTITION = 8
MAX_RANGES = 2**17
SAMPLES_PER_RANGE = 20


def unchanged(text: Column) -> Column:
    return text


def folded(text: Column) -> Column:
    """Normalise text by collapsing whitespace, trimming and lowercasing."""
    return lower(trim(regexp_replace(text, r"\s+", " ")))


def mark_copies(
    docs: DataFrame, normalise: Normaliser = unchanged, keep: KeepStrategy = "smallest"
) -> DataFrame:
    """Return doc_id, keep_id, group_size, kept and text_sha256 (of the normalised text) for each row.

    In each group of equal normalised texts, exactly one row is flagged ``kept``: the one with the
    smallest or largest doc_id, per ``keep``, even if that id is duplicated. Null text is treated as
    empty, and null ids rank last. Other columns are ignored, and empty input produces empty output.
    """
    flagged_df = _flag_duplicates(
        docs.select("doc_id", "text"), normalise, keep, carry=False
    )
    return flagged_df.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def drop_exact_duplicates(
    docs: DataFrame, normalise: Normaliser = unchanged, keep: KeepStrategy = "smallest"
) -> DataFrame:
    """Return the rows that ``mark_copies`` flags as ``kept``, with all original columns unchanged."""
    return (
        _flag_duplicates(docs, normalise, keep, carry=True)
        .filter("kept")
        .select("row.*")
    )


def _flag_duplicates(
    docs: DataFrame, normalise: Normaliser, keep: KeepStrategy, carry: bool
) -> DataFrame:
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    doc_id = col("row.doc_id").cast("bigint")
    content = normalise(coalesce(col("row.text").cast("string"), lit(""))).cast(
        "binary"
    )
    keep_priority = struct(
        doc_id.isNull(), doc_id if keep == "smallest" else bitwise_not(doc_id)
    )
    partitioned_df = _partition_by_range(
        docs.select(struct("*").alias("row")), content, doc_id
    )
    runs = _label_runs(
        partitioned_df.withColumns(
            {"doc_id": doc_id, "content": content, "merit": keep_priority}
        )
    )
    # Retain the large columns only on the first row of each run.
    payload_columns = {
        "content": when(col("leads") & col("at_splitter"), col("content")),
        "row": when(col("leads") & lit(carry), col("row")),
    }
    return _merge_split_runs(
        materialize(runs.withColumns(payload_columns).transform(_with_run_totals))
    )


def _partition_by_range(df: DataFrame, content: Column, doc_id: Column) -> DataFrame:
    """Assign a ``range`` and repartition by it. Only content flagged ``at_splitter`` can span ranges."""

    def binary_hash(*columns: Column) -> Column:
        return unhex(lpad(F.hex(xxhash64(*columns)), 2 * HASH_BYTES, "0"))

    prefix = rpad(substring(content, 1, PREFIX_BYTES), PREFIX_BYTES, lit(b"\0"))
    sort_key = concat(prefix, binary_hash(content), binary_hash(doc_id)).alias("place")
    bounds = _sample_range_bounds(df, sort_key)
    packed_bounds = lit(b"".join(bounds))

    def get_bound(index: Column, width: int) -> Column:
        return substring(packed_bounds, (index - 1) * SORT_KEY_BYTES + 1, width)

    def advance_binary_search(index: Column, step: Column) -> Column:
        next_index = index + step
        can_advance = (next_index <= len(bounds)) & (
            get_bound(next_index, SORT_KEY_BYTES) <= col("place")
        )
        return when(can_advance, next_index).otherwise(index)

    steps = lit([2**bit for bit in range(len(bounds).bit_length(), -1, -1)])
    df = with_columns_no_pushdown(
        with_columns_no_pushdown(df, place=sort_key),
        range=aggregate(steps, lit(0), advance_binary_search),
    )
    is_at_bound = exists(
        array(col("range"), col("range") + 1),
        lambda index: get_bound(index, CONTENT_KEY_BYTES)
        == substring("place", 1, CONTENT_KEY_BYTES),
    )
    return df.select("row", "range", is_at_bound.alias("at_splitter")).repartition(
        "range"
    )


def _sample_range_bounds(df: DataFrame, sort_key: Column) -> list[bytes]:
    """Pick up to ``MAX_RANGES`` evenly spaced sort keys from a sample. They affect partitioning, not results."""
    num_ranges = min(
        get_shuffle_partitions(df.sparkSession) * RANGES_PER_PARTITION, MAX_RANGES
    )
    sample_df = df.sample(
        min(1.0, num_ranges * SAMPLES_PER_RANGE / max(df.count(), 1)), seed=0
    ).select(sort_key)
    numbered_df = sample_df.withColumn(
        "number", row_number().over(Window.orderBy("place"))
    )
    bounds_df = numbered_df.filter(col("number") % SAMPLES_PER_RANGE == 0)
    return sorted({bytes(row.place) for row in bounds_df.take(MAX_RANGES)})


def _label_runs(partitioned_df: DataFrame) -> DataFrame:
    """Sort each range and number its runs of equal content. ``leads`` flags each run's top-ranked row."""
    range_window = Window.partitionBy("range").orderBy("content", "merit")
    flagged_df = partitioned_df.withColumn(
        "leads", ~col("content").eqNullSafe(lag("content").over(range_window))
    )
    run_id = count_if("leads").over(
        range_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return flagged_df.withColumn("run", run_id).withColumn(
        "text_sha256", when(col("leads"), sha2("content", 256))
    )


def _with_run_totals(runs: DataFrame) -> DataFrame:
    run_window = Window.partitionBy("range", "run")
    aggregates = {
        "run_size": count("*"),
        "run_keep_id": F.max(when(col("leads"), col("doc_id"))),
        "text_sha256": F.max("text_sha256"),
    }
    return runs.withColumns(
        {name: expr.over(run_window) for name, expr in aggregates.items()}
    )


def _merge_split_runs(runs: DataFrame) -> DataFrame:
    """Merge runs split across range bounds by comparing their first rows (about two per range)."""
    groups_df = (
        runs.filter("leads AND at_splitter")
        .groupBy("content")
        .agg(
            F.min(struct("merit", "range", "doc_id")).alias("best"),
            F.sum("run_size").alias("joined_size"),
            collect_list(struct("range", "run")).alias("parts"),
        )
    )
    split_run_lookup = MaterializedLookup(
        groups_df.filter(size("parts") > 1).select(
            inline("parts"), "best", "joined_size"
        )
    )
    result_columns = {
        "keep_id": coalesce("best.doc_id", "run_keep_id"),
        "group_size": coalesce("joined_size", "run_size"),
        "kept": col("leads") & (coalesce("best.range", "range") == col("range")),
    }
    return split_run_lookup.add_to(runs, ["range", "run"]).withColumns(result_columns)
