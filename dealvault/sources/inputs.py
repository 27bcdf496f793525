"""Readers for the warehouse's input tables, which always apply the declared schemas.

An input directory contains one ``<table>.parquet`` per table in ``schemas.INPUT_TABLES``. Each may be a
single file or a landing directory.
"""

import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, unix_millis

from dealvault.functions.times import from_epoch_millis
from dealvault.schemas import INPUT_TABLES, to_ddl
from dealvault.session import create_local_df
from dealvault.sources.files import ImmutableFileStore
from dealvault.sources.tables import Table

# Maps each topic partition to the next offset to read.
PartitionOffsets = Mapping[int, int]

TOPIC_PARTITIONS = 3
# Sentinel for a partition's earliest offset in Spark's Kafka source.
EARLIEST = -2


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table.

    If ``data_dir`` is also a warehouse directory, ``stg_products`` is read from its staging table, and any
    rows the warehouse has appended to the change log are unioned with the landed rows.
    """
    if not (stored_table := Table.find(spark, f"{data_dir}/{table}")):
        return read_landed(spark, data_dir, table)
    df = stored_table.read().selectExpr(*INPUT_TABLES[table])
    return (
        df
        if table == "stg_products"
        else df.union(read_landed(spark, data_dir, table, optional=True))
    )


def read_landed(
    spark: SparkSession, data_dir: str, table: str, optional: bool = False
) -> DataFrame:
    """Read ``<table>.parquet``, or return an empty DataFrame if it is missing and ``optional`` is set."""
    if optional and not ImmutableFileStore(spark, data_dir).names(f"{table}.parquet"):
        return create_local_df(spark, [], INPUT_TABLES[table])
    return spark.read.schema(to_ddl(INPUT_TABLES[table])).parquet(
        f"{data_dir}/{table}.parquet"
    )


def stream_input(
    spark: SparkSession,
    data_dir: str,
    table: str,
    start_offsets: PartitionOffsets | None = None,
) -> DataFrame:
    """Read an input table as a file stream, optionally skipping messages before ``start_offsets``.

    If the session has ``spark.dealvault.topic.*`` settings, ``cdc_messages`` is read from Kafka instead.
    Those settings are passed as Kafka source options, such as ``subscribe``.
    """
    if table == "cdc_messages" and (options := get_kafka_options(spark, start_offsets)):
        return from_kafka_records(spark.readStream.load(format="kafka", **options))
    # The file source requires a directory or glob; the braces turn a single file name into a glob.
    stream_df = stream_files(spark, f"{data_dir}/{{{table}.parquet}}", table)
    return stream_df.filter(~before(start_offsets)) if start_offsets else stream_df


def before(offsets: PartitionOffsets) -> Column:
    """Build a predicate for messages before their partition's offset, in a form that allows row group pruning."""
    predicates = (
        f"partition_id = {partition:d} AND msg_offset < {offset:d}"
        for partition, offset in offsets.items()
    )
    return expr(" OR ".join(predicates) or "false")


def stream_files(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Stream the files in ``path`` using an input table's schema.

    The session setting ``spark.dealvault.maxFilesPerBatch`` limits the files per micro-batch. If unset,
    each batch processes all pending files.
    """
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    reader = spark.readStream.schema(to_ddl(INPUT_TABLES[table])).option(
        "maxFileAge", "36500d"
    )
    if files_per_batch := spark.conf.get("spark.dealvault.maxFilesPerBatch", None):
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def get_kafka_options(
    spark: SparkSession, start_offsets: PartitionOffsets | None = None
) -> dict[str, str]:
    """Return the Kafka source options, or an empty dict if no topic is configured.

    The source requires a starting offset for every partition; ``spark.dealvault.topicPartitions`` sets the count.
    """
    prefix = "spark.dealvault.topic."
    options = {
        key.removeprefix(prefix): value
        for key, value in spark.conf.getAll.items()
        if key.startswith(prefix)
    }
    if options and start_offsets:
        partitions = range(
            int(
                spark.conf.get("spark.dealvault.topicPartitions", None)
                or TOPIC_PARTITIONS
            )
        )
        offsets = dict.fromkeys(partitions, EARLIEST) | dict(start_offsets)
        options["startingOffsets"] = json.dumps({options["subscribe"]: offsets})
    return options and {"startingOffsets": "earliest"} | options


def from_kafka_records(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka source records to the ``cdc_messages`` schema."""
    return kafka_df.select(
        col("key").cast("string").alias("msg_key"),
        col("value").cast("string").alias("msg_value"),
        col("partition").cast("bigint").alias("partition_id"),
        col("offset").alias("msg_offset"),
        from_epoch_millis(unix_millis("timestamp")).alias("msg_timestamp"),
    )
