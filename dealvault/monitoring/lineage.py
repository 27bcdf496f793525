"""Lineage of each product's current version from source to staging."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, when

from dealvault.cdc.messages import UPSERT, has_status, read_decoded
from dealvault.functions.hashing import content_digest
from dealvault.schemas import PRODUCT_ID, UPSERT_OPERATIONS
from dealvault.sources.inputs import read_input
from dealvault.sources.products import read_current_products

# Ordered from the last pipeline stage to the first.
STAGE_TIMESTAMP_COLUMNS = {
    "staging": "staged_at",
    "topic": "delivered_at",
    "change_log": "logged_at",
    "source": "updated_at",
}


def product_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each product's current content was first logged, delivered and staged, and its furthest stage."""
    changes = read_input(spark, data_dir, "product_changes_log").filter(
        col("operation_type").isin(UPSERT_OPERATIONS)
    )

    def select_stage_events(df: DataFrame, timestamp: Column) -> DataFrame:
        return df.select(PRODUCT_ID, content_digest().alias("content"), timestamp)

    stage_events = [
        select_stage_events(read_current_products(spark, data_dir), col("updated_at")),
        select_stage_events(changes, col("change_timestamp").alias("logged_at")),
        select_stage_events(
            read_decoded(spark, data_dir).filter(has_status(UPSERT)),
            expr("msg_timestamp AS delivered_at"),
        ),
        select_stage_events(
            read_input(spark, data_dir, "stg_products"),
            col("load_date").alias("staged_at"),
        ),
    ]
    furthest_stage = coalesce(
        *(
            when(col(time_col).isNotNull(), stage)
            for stage, time_col in STAGE_TIMESTAMP_COLUMNS.items()
        )
    )
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), stage_events)
        .groupBy(PRODUCT_ID, "content")
        .agg(
            *(
                F.min(time_col).alias(time_col)
                for time_col in reversed(STAGE_TIMESTAMP_COLUMNS.values())
            )
        )
        .filter(col("updated_at").isNotNull())
        .withColumn("furthest_stage", furthest_stage)
        .drop("content")
    )
