"""Capture inserts into the source table as change log rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from dealvault.schemas import BUSINESS_COLUMNS, INPUT_TABLES, to_ddl
from dealvault.session import resolve_job_dir
from dealvault.sources.inputs import stream_input


def capture_inserts(products: DataFrame, root: str) -> str:
    """Append a stream of source rows to the captured change log under ``root`` and return its path.

    An insert does not indicate whether the product already existed, so each is logged as an update.
    The log needs a dedicated folder because Spark's file sink records the files of completed batches
    in its metadata, and readers see only those files.
    """
    output_path = f"{root}/captured_changes"
    changes = products.select(
        *BUSINESS_COLUMNS,
        lit("u").alias("operation_type"),
        col("updated_at").alias("change_timestamp"),
    )
    writer = changes.writeStream.format("parquet").trigger(availableNow=True)
    writer.start(
        output_path, checkpointLocation=f"{output_path}/_checkpoint"
    ).awaitTermination()
    return output_path


def change_capture_stream(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Capture every row inserted into the source table and return the change log."""
    output_path = capture_inserts(
        stream_input(spark, data_dir, "products"), resolve_job_dir(spark, location)
    )
    return spark.read.schema(to_ddl(INPUT_TABLES["product_changes_log"])).parquet(
        output_path
    )
