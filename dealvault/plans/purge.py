"""Apply the deletes that the CDC consumer records but does not execute."""

from pyspark.sql import DataFrame, SparkSession

from dealvault.cdc.messages import ACCEPTED_STATUSES, DELETE, has_status, read_decoded
from dealvault.functions.hashing import vault_hash
from dealvault.operators.picking import last_by
from dealvault.plans.vault_build import compute_control_totals
from dealvault.schemas import CHANGE_ORDER, PRODUCT_ID
from dealvault.session import resolve_job_dir
from dealvault.vault.staging import bootstrap_staging
from dealvault.vault.warehouse import Warehouse


def find_deleted_products(decoded_df: DataFrame) -> DataFrame:
    """Return the products whose latest change, by change time and then arrival order, is a delete."""
    changes_df = decoded_df.filter(has_status(*ACCEPTED_STATUSES)).select(
        PRODUCT_ID, *CHANGE_ORDER, "status"
    )
    deleted_df = last_by(changes_df, [PRODUCT_ID], CHANGE_ORDER).filter(
        has_status(DELETE)
    )
    return deleted_df.select(PRODUCT_ID, vault_hash("product_hash_key"))


def deleted_product_purge(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Purge deleted products from staging and the vault, and return each table's row counts before and after.

    Deals remain in the deal hub. Purged rows remain in superseded files until the directories listed
    by the ``compact`` command are removed.
    """
    warehouse = Warehouse(spark, resolve_job_dir(spark, location))
    bootstrap_staging(data_dir, warehouse.staging)
    warehouse.catch_up()
    before_df = _totals(warehouse).selectExpr("table_name", "row_count AS rows_before")
    warehouse.erase(find_deleted_products(read_decoded(spark, data_dir)))
    warehouse.verify()
    return before_df.join(
        _totals(warehouse).selectExpr(
            "table_name", "row_count AS rows_after", "key_xor"
        ),
        "table_name",
    )


def _totals(warehouse: Warehouse) -> DataFrame:
    """Return control totals for the current table snapshots, regardless of when the result is evaluated."""
    return compute_control_totals(
        warehouse.read_vault() | {"stg_products": warehouse.staging.read()}
    )
