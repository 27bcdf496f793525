"""The persisted warehouse: a staging table and the vault loaded from it."""

import logging
from collections import Counter
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, xxhash64

from dealvault.operators.joins import filter_new_keys, semi_join
from dealvault.schemas import PRODUCT_ID, STAGING_TYPES
from dealvault.session import run_concurrently, materialize
from dealvault.sources.compaction import remove_rows
from dealvault.sources.files import ImmutableFileStore
from dealvault.sources.inputs import read_input
from dealvault.sources.tables import Layout, Load, Table
from dealvault.vault import integrity
from dealvault.vault.history import (
    HISTORY_TABLE,
    build_history,
    compute_history_changes,
    history_table,
    mended_history,
)
from dealvault.vault.models import (
    HUB_DEAL,
    HUB_PRODUCT,
    LINK_PRODUCT_DEAL,
    MODELS,
    PRODUCT_VERSION_KEY,
    SAT_PRODUCT,
    SAT_REVENUE,
    Model,
    Transform,
)
from dealvault.vault.staging import (
    product_deal_pairs,
    product_versions,
    staging_table,
    retractions_table,
)

log = logging.getLogger(__name__)


class Warehouse:
    """The tables of one warehouse, stored under a single root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.staging = staging_table(spark, root)
        self.withdrawals = retractions_table(spark, root)
        self.history = history_table(spark, root)
        self.tables = {
            model: Table(spark, f"{root}/{model.name}", Layout(model.keys))
            for model in MODELS
        }

    def read(self, model: Model) -> DataFrame:
        return self.tables[model].read()

    def read_vault(self) -> dict[str, DataFrame]:
        """Return all existing vault tables, keyed by name."""
        vault = {
            model.name: table.read()
            for model, table in self.tables.items()
            if table.exists
        }
        return vault | (
            {HISTORY_TABLE: self.history.merged()} if self.history.exists else {}
        )

    def staged_links(self) -> DataFrame:
        """Return the link rows, excluding pairs that a backfill removed from staging. The vault retains those."""
        links = self.read(LINK_PRODUCT_DEAL)
        if not self.staging.progress.get("backfilled"):
            return links
        join_keys = list(LINK_PRODUCT_DEAL.keys)
        return links.join(
            self.staging.read().select(*join_keys).distinct(), join_keys, "left_semi"
        )

    def create_views(self) -> None:
        """Register temp views over the current state of staging, its two normalised views and the vault."""
        views = self.read_vault()
        if self.staging.exists:
            staged = views["stg_products"] = self.staging.read()
            views |= {
                "stg_product": product_versions(staged),
                "stg_product_deals": product_deal_pairs(staged),
            }
        for name, df in views.items():
            df.createOrReplaceTempView(name)

    def extend(
        self, staged: DataFrame, models: Sequence[Model] = MODELS
    ) -> dict[Model, Load]:
        """Load the staged rows into each model's table, appending only rows with new keys."""
        views = self._views(staged, models)
        loads = run_concurrently(
            self.spark,
            [partial(self._write, model, views[model.view]) for model in models],
        )
        return {model: load.commit() for model, load in zip(models, loads)}

    def refresh(
        self, staged: DataFrame, processed: DataFrame, **progress: object
    ) -> dict[Model, Load]:
        """Load all tables as ``extend`` would over ``processed`` and ``staged``, and update the history.

        ``processed`` holds the rows from previous runs; only those whose versions recur in ``staged``
        can affect the result. Tables are written concurrently but committed in order: hubs, link,
        satellites, history. If interrupted, rerunning the same call adds the missing rows.
        """
        views = self._views(staged, MODELS, self._with_earlier_loads(staged, processed))
        writes = [partial(self._write, model, views[model.view]) for model in MODELS]
        writes.append(
            lambda: self.history.write(
                compute_history_changes(self.history, views[SAT_PRODUCT.view])
            )
        )
        *loads, history_load = run_concurrently(self.spark, writes)
        committed = {model: load.commit() for model, load in zip(MODELS, loads)}
        history_load.commit(**progress)
        log.info(
            "vault rows added: %s",
            {model.name: load.row_count for model, load in committed.items()},
        )
        return committed

    def build(self, staged: DataFrame) -> None:
        """Append new rows to all tables and fully rebuild the history."""
        if self.tables[SAT_PRODUCT].exists:
            self.extend(staged)
            self.rebuild_history()
        else:
            self.refresh(staged, staged.limit(0))

    def catch_up(self) -> None:
        """Apply the staging inserts and retractions committed since the last completed catch-up."""
        applied_version = self.history.progress.get("staging_version", 0)
        latest_version = self.staging.version
        # Create the tables even if the initial load is empty.
        if self.staging.stored_rows(applied_version) or (
            latest_version and not self.history.exists
        ):
            self.refresh(
                self.staging.read(applied_version),
                self.staging.read_through(applied_version),
                staging_version=latest_version,
            )
        applied_version = self.history.progress.get("withdrawals_version", 0)
        latest_version = self.withdrawals.version
        if self.withdrawals.stored_rows(applied_version):
            self._withdraw(
                self.withdrawals.read(applied_version),
                withdrawals_version=latest_version,
            )

    def update_from(self, data_dir: str) -> None:
        """Run ``catch_up``, or load from the staging data in ``data_dir`` if the warehouse has no staging table."""
        if self.staging.exists:
            self.catch_up()
        else:
            self.extend(read_input(self.spark, data_dir, "stg_products"))

    def erase(self, product_keys: DataFrame) -> None:
        """Delete all rows for the given product hash keys, from child tables before their parents."""
        product_keys = materialize(product_keys.select("product_hash_key"))
        link_keys = semi_join(self.read(LINK_PRODUCT_DEAL), product_keys).select(
            *LINK_PRODUCT_DEAL.keys
        )
        keys_by_table = {
            self.staging: product_keys,
            self.history: product_keys,
            self.tables[SAT_PRODUCT]: product_keys,
        }
        keys_by_table[self.tables[SAT_REVENUE]] = link_keys
        run_concurrently(
            self.spark,
            [
                partial(remove_rows, table, keys)
                for table, keys in keys_by_table.items()
            ],
        )
        for model in (LINK_PRODUCT_DEAL, HUB_PRODUCT):
            remove_rows(self.tables[model], product_keys)

    def rebuild_history(self) -> None:
        """Overwrite the history with a full rebuild from the product satellite."""
        self.history.replace(build_history(self.read(SAT_PRODUCT)))

    def verify(self) -> None:
        """Raise ``IntegrityError`` if the vault has duplicate keys or orphaned rows.

        A marker file records each combination of table versions that passes, so it is not checked again.
        """
        markers = ImmutableFileStore(self.spark, f"{self.root}/_verified")
        marker_name = "-".join(
            str(table.version) for table in (*self.tables.values(), self.history)
        )
        if not markers.names(marker_name) and (vault := self.read_vault()):
            integrity.verify(vault)
            markers.create(marker_name, b"")

    def _with_earlier_loads(self, staged: DataFrame, processed: DataFrame) -> DataFrame:
        """Union ``staged`` with the rows of ``processed`` whose versions recur in it."""
        if not self.history.exists:
            return staged
        # This fingerprint is equal for all rows of a version, and much cheaper than the vault hashes.
        fingerprint = xxhash64(
            PRODUCT_ID, coalesce("product_name", lit("")), "price", "revenue"
        ).alias("version")
        recurring = semi_join(
            processed.select(*STAGING_TYPES, fingerprint), staged.select(fingerprint)
        )
        return staged.select(*STAGING_TYPES).union(recurring.select(*STAGING_TYPES))

    def _withdraw(self, retracted: DataFrame, **progress: object) -> None:
        """Retract rows from the vault as if they had never been staged. Every step is idempotent."""
        staged = SAT_REVENUE.view(self.staging.read())
        for model in (SAT_PRODUCT, SAT_REVENUE):
            keys = retracted.select(*model.keys)
            remove_rows(self.tables[model], keys)
            # Reload any remaining staged rows that share a key with a retracted row.
            self.extend(semi_join(staged, keys), [model])
        remove_rows(self.history, retracted.select(*PRODUCT_VERSION_KEY))
        child_models = {
            LINK_PRODUCT_DEAL: SAT_REVENUE,
            HUB_PRODUCT: LINK_PRODUCT_DEAL,
            HUB_DEAL: LINK_PRODUCT_DEAL,
        }
        for model, child_model in child_models.items():
            unreferenced_keys = filter_new_keys(
                retracted.select(*model.keys), self.tables[child_model], model.keys
            )
            remove_rows(self.tables[model], unreferenced_keys)
        remaining = product_versions(
            semi_join(staged, retracted.select(*PRODUCT_VERSION_KEY))
        )
        self.history.append(
            mended_history(
                self.history, retracted.select("product_hash_key"), remaining
            ),
            **progress,
        )

    def _views(
        self,
        staged: DataFrame,
        models: Sequence[Model],
        versions_input: DataFrame | None = None,
    ) -> dict[Transform, DataFrame]:
        """Build the models' staging views, materializing shared views so they are computed only once."""
        ref_counts = Counter(model.view for model in models)

        def build_view(view: Transform) -> DataFrame:
            df = view(
                versions_input
                if view is product_versions and versions_input is not None
                else staged
            )
            return materialize(df) if ref_counts[view] > 1 else df

        return dict(
            zip(
                ref_counts,
                run_concurrently(
                    self.spark, [partial(build_view, view) for view in ref_counts]
                ),
            )
        )

    def _write(self, model: Model, view: DataFrame) -> Load:
        table = self.tables[model]
        new_rows = filter_new_keys(
            model.rows(view), table, model.keys + model.hashed_from
        )
        return table.write(new_rows.withColumn("run_no", lit(table.version + 1)))
