"""Alerts for large price increases and decreases in the CDC stream.

Messages are processed in arrival order, ignoring any older than the product's latest change so far.
The reference price therefore comes from that latest change. It is a running maximum, which
``with_window_columns`` computes in chunks to handle products with any number of messages.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from dealvault.cdc.messages import (
    ACCEPTED_STATUSES,
    UPSERT,
    decode,
    deduplicate_messages,
    has_status,
)
from dealvault.operators.columns import ensure_min_partitions
from dealvault.operators.joins import filter_new_keys, semi_join
from dealvault.operators.picking import last_by
from dealvault.operators.sequences import with_window_columns, preceding_max
from dealvault.schemas import ARRIVAL_ORDER, MESSAGE_ID, PRODUCT_ID
from dealvault.session import resolve_job_dir, materialize
from dealvault.sources.inputs import stream_input
from dealvault.sources.merging import MergeOnReadTable, make_aggregate_merge
from dealvault.sources.tables import Layout, Table
from dealvault.streaming.batches import MicroBatch, consume

ALERT_PERCENT = 30
ALERT_COLUMNS = [*MESSAGE_ID, PRODUCT_ID, "change_time", "old_price", "new_price"]


def price_events(messages: DataFrame) -> DataFrame:
    """Return one price event per distinct upsert or delete. Deletes have a null price."""
    price = when(has_status(UPSERT), col("price")).alias("price")
    return deduplicate_messages(
        decode(messages).filter(has_status(*ACCEPTED_STATUSES)),
        PRODUCT_ID,
        "change_time",
        price,
    )


def detect_price_jumps(events: DataFrame, percent: int = ALERT_PERCENT) -> DataFrame:
    """Return events whose price differs from the reference price by at least the given percentage."""
    latest_prior_event = preceding_max(struct("change_time", *ARRIVAL_ORDER, "price"))
    old_price = col("newest.price")
    new_price = col("price")
    return (
        with_window_columns(
            events, [PRODUCT_ID], ARRIVAL_ORDER, newest=latest_prior_event
        )
        .filter(col("change_time") >= col("newest.change_time"))
        .filter(
            (old_price > 0)
            & (F.abs(new_price - old_price) * 100 >= old_price * percent)
        )
        .select(
            *MESSAGE_ID,
            PRODUCT_ID,
            "change_time",
            old_price.alias("old_price"),
            new_price.alias("new_price"),
        )
    )


class PriceMonitor:
    """Maintains the alerts, the latest event per product and the full event log.

    A batch normally needs only the latest event for each of its products. If a message precedes
    an already processed one in arrival order, that product's events are replayed, and alerts
    that are no longer valid are retracted by a row with ``sign`` -1.
    """

    def __init__(self, spark: SparkSession, root: str, percent: int = ALERT_PERCENT):
        self.percent = percent
        self.alerts = MergeOnReadTable(
            spark, f"{root}/price_alerts", _drop_retracted_alerts, Layout(MESSAGE_ID)
        )
        self.newest = MergeOnReadTable(
            spark,
            f"{root}/remembered_prices",
            _latest_per_product,
            Layout([PRODUCT_ID]),
        )
        self.events = Table(spark, f"{root}/price_events", Layout(MESSAGE_ID))

    def process(self, batch: MicroBatch) -> None:
        events = materialize(
            price_events(
                filter_new_keys(
                    ensure_min_partitions(batch.rows), self.events, MESSAGE_ID
                )
            )
        )
        batch.store(
            {
                self.alerts: (
                    self._alert_changes(events)
                    if self.events.exists
                    else self._raised(events)
                ),
                self.newest: events.withColumn("last_arrival", struct(*ARRIVAL_ORDER)),
                self.events: events,
            }
        )

    def _alert_changes(self, events: DataFrame) -> DataFrame:
        latest_events = materialize(self.newest.merged(events.select(PRODUCT_ID)))
        first_arrivals = events.groupBy(PRODUCT_ID).agg(
            F.min(struct(*ARRIVAL_ORDER)).alias("first_arrival")
        )
        products_to_replay = (
            first_arrivals.join(latest_events, PRODUCT_ID)
            .filter("first_arrival < last_arrival")
            .select(PRODUCT_ID)
        )
        prior_events = (
            latest_events.drop("last_arrival")
            .unionByName(semi_join(self.events.read(), products_to_replay))
            .distinct()
        )
        retractions = self.alerts.merged(products_to_replay).withColumn(
            "sign", -col("sign")
        )
        return self._raised(events.unionByName(prior_events)).unionByName(retractions)

    def _raised(self, events: DataFrame) -> DataFrame:
        return detect_price_jumps(events, self.percent).withColumn("sign", lit(1))


def stream_price_alerts(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    percent: int = ALERT_PERCENT,
) -> DataFrame:
    """Emit an alert whenever a product's price changes by ``percent`` or more, and return all alerts."""
    monitor = PriceMonitor(spark, resolve_job_dir(spark, location), percent)
    consume(
        stream_input(spark, data_dir, "cdc_messages"), monitor.alerts, monitor.process
    )
    old_price = col("old_price")
    new_price = col("new_price")
    return monitor.alerts.merged().select(
        *ALERT_COLUMNS,
        ((new_price - old_price).cast("double") / old_price).alias("change_ratio"),
    )


def _latest_per_product(events: DataFrame) -> DataFrame:
    return last_by(
        events,
        [PRODUCT_ID],
        ["change_time", *ARRIVAL_ORDER],
        last_arrival=F.max("last_arrival"),
    )


def _drop_retracted_alerts(alerts: DataFrame) -> DataFrame:
    return make_aggregate_merge(ALERT_COLUMNS, sign=F.sum)(alerts).filter(
        col("sign") != 0
    )
