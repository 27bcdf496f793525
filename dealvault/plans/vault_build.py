"""Build the raw vault from staging, either in full or incrementally."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bit_xor, col, count_if, lit, posexplode, when

from dealvault.session import resolve_job_dir, create_local_df
from dealvault.sources.inputs import read_input
from dealvault.vault.history import HISTORY_TABLE
from dealvault.vault.models import HUB_PRODUCT, MODELS, SAT_PRODUCT
from dealvault.vault.staging import materialize_monthly_loads
from dealvault.vault.warehouse import Warehouse

LAYERS = [*dict.fromkeys(model.layer for model in MODELS), "history"]
REFRESH_REPORT = {
    "run_month": "string",
    "table_name": "string",
    "rows_added": "bigint",
    "rows_after": "bigint",
}


def build_vault(
    warehouse: Warehouse, staged_df: DataFrame, layer: str | None = None
) -> None:
    """Build all layers, or one of ``LAYERS``, and raise if key or referential integrity checks fail."""
    if layer is None:
        warehouse.build(staged_df)
    elif layer == "history":
        warehouse.rebuild_history()
    elif layer in LAYERS:
        warehouse.extend(staged_df, [model for model in MODELS if model.layer == layer])
    else:
        raise ValueError(f"the layer must be one of {LAYERS}, not {layer!r}")
    warehouse.verify()


def compute_control_totals(tables: dict[str, DataFrame]) -> DataFrame:
    """Return each table's row count, distinct key count, and checksums of its distinct keys and hash diffs."""
    keys_by_table = {model.name: model.keys for model in MODELS} | {
        HISTORY_TABLE: SAT_PRODUCT.keys,
        "stg_products": HUB_PRODUCT.keys,
    }
    hash_dfs = (
        df.select(
            lit(name).alias("table_name"),
            posexplode(array(*keys_by_table[name][:2])).alias("part", "hash"),
        )
        for name, df in tables.items()
    )
    is_key = col("part") == 0
    placeholders_df = create_local_df(
        next(iter(tables.values())).sparkSession,
        [(name,) for name in tables],
        {"table_name": "string"},
    )
    return (
        reduce(DataFrame.union, hash_dfs)
        .groupBy("table_name", "part", "hash")
        .count()
        .unionByName(placeholders_df, allowMissingColumns=True)
        .groupBy("table_name")
        .agg(
            F.sum(when(is_key, col("count")).otherwise(0)).alias("row_count"),
            count_if(is_key).alias("key_count"),
            bit_xor(when(is_key, col("hash"))).alias("key_xor"),
            bit_xor(when(~is_key, col("hash"))).alias("diff_xor"),
        )
    )


def vault_full_build(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    layer: str | None = None,
) -> DataFrame:
    """Build the hubs, link, satellites and history, or a single layer, and return control totals per table."""
    warehouse = Warehouse(spark, resolve_job_dir(spark, location))
    build_vault(warehouse, read_input(spark, data_dir, "stg_products"), layer)
    return compute_control_totals(warehouse.read_vault())


def vault_incremental_refresh(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Refresh the vault once per load month, and return the number of rows each run added to each table."""
    warehouse = Warehouse(spark, resolve_job_dir(spark, location))
    report = []
    for month, staged_df, prior_loads in materialize_monthly_loads(
        read_input(spark, data_dir, "stg_products")
    ):
        for model, load in warehouse.refresh(staged_df, prior_loads).items():
            report.append((month, model.name, load.row_count, load.table.stored_rows()))
    return create_local_df(spark, report, REFRESH_REPORT)
