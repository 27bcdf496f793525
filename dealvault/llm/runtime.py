"""Shared Spark helpers for reading text columns, running Arrow functions and materializing results."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import dealvault
from dealvault.session import resolve_job_dir, get_shared_dir
from dealvault.sources.files import ImmutableFileStore

Batches = Iterable[pa.RecordBatch]

# Text is processed in blocks of about this size so that intermediate arrays fit in the CPU cache.
BLOCK_BYTES = 2**20

_ship_library_lock = threading.Lock()


def to_text_column(column: str = "text") -> Column:
    """Prepare a text column for Python code, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit(""))).alias("text")


def to_id_column(column: str = "doc_id") -> Column:
    return col(column).cast("bigint").alias(column)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run ``mapInArrow``, shipping this library first so that executors do not need it installed."""
    with _ship_library_lock:
        _ship_library(df.sparkSession, get_shared_dir(df.sparkSession))
    return df.mapInArrow(func, schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.Array], dict],
    added_schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each block of texts, replacing the ``text`` column with the columns in ``added_schema``."""

    def process_batches(batches: Batches) -> Batches:
        for block in iter_text_blocks(batches, block_bytes):
            passthrough_columns = {
                name: block[name] for name in block.schema.names if name != "text"
            }
            yield pa.record_batch(passthrough_columns | func(block["text"]))

    passthrough_fields = [
        f"{name} {dtype}" for name, dtype in df.dtypes if name != "text"
    ]
    return map_batches(
        df, process_batches, ", ".join([*passthrough_fields, added_schema])
    )


def flat_map(
    df: DataFrame, func: Callable[[dict], Iterable[dict]], schema: str
) -> DataFrame:
    """Flat-map ``func`` over large rows, flushing the output in batches of about ``BLOCK_BYTES``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Batches) -> Batches:
        buffer, buffered_bytes = [], 0
        for output_row in (
            output_row
            for batch in batches
            for row in batch.to_pylist()
            for output_row in func(row)
        ):
            buffer.append(output_row)
            buffered_bytes += sum(
                len(value)
                for value in output_row.values()
                if isinstance(value, (bytes, str))
            )
            if buffered_bytes >= BLOCK_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return map_batches(df, process_batches, schema)


def iter_text_blocks(
    batches: Batches, block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into blocks of ``block_bytes`` of text, exceeded by at most one row."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + 1
        block_starts = np.flatnonzero(
            np.diff((np.cumsum(sizes) - sizes) // block_bytes, prepend=-1)
        )
        for start, n_rows in zip(
            block_starts, np.diff(block_starts, append=len(batch))
        ):
            yield batch.slice(start, n_rows)


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet in the shared directory, so it is computed once and reads can prune columns."""
    output_dir = resolve_job_dir(df.sparkSession, None)
    df.write.parquet(output_dir, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(output_dir)


def store_with_row_ids(df: DataFrame, id_column: str) -> DataFrame:
    """Materialize ``df`` with a unique id per row, including duplicates. Later retries cannot change the ids."""
    return store(df.withColumn(id_column, monotonically_increasing_id()))


def collect_most_frequent(counts_df: DataFrame, limit: int) -> pa.Table:
    """Collect up to ``limit`` rows with the highest ``count``, including either all or none of any tied rows.

    The cutoff is computed from the histogram of counts. Sorting with a limit would instead send
    ``limit`` rows from every partition to a single node.
    """
    histogram_df = (
        counts_df.groupBy("count")
        .agg(count("*").alias("rows"))
        .orderBy(desc("count"))
        .limit(limit)
    )
    cumulative_df = histogram_df.withColumn(
        "rows", F.sum("rows").over(Window.orderBy(desc("count")))
    )
    min_count = cumulative_df.where(col("rows") <= limit).agg(F.min("count")).first()[0]
    return counts_df.where(col("count") >= lit(min_count)).toArrow()


def get_shuffle_partitions(spark: SparkSession) -> int:
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


@cache
def _ship_library(spark: SparkSession, folder: str) -> None:
    """Add the library to the executors' Python path, unless it was already submitted as an archive."""
    package_dir = Path(dealvault.__file__).parent
    file_store = ImmutableFileStore(spark, folder)
    zip_name = "dealvault-library.zip"
    if not package_dir.is_dir() or file_store.names(zip_name):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source_path in package_dir.rglob("*.py"):
            archive.writestr(
                source_path.relative_to(package_dir.parent).as_posix(),
                source_path.read_bytes(),
            )
    file_store.create(zip_name, buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder}/{zip_name}")
