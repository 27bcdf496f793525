"""Integration tests for loads, syncs, corrections and purges on the same persisted warehouse."""

import json
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from dealvault.cdc.resync import source_resync
from dealvault.cdc.topic import consumer_lag
from dealvault.functions.times import HIGH_DATE
from dealvault.marts.sales import mart_deal_month
from dealvault.plans.change_flow import cdc_vault_sync
from dealvault.plans.onboarding import initial_load
from dealvault.plans.purge import deleted_product_purge
from dealvault.plans.recovery import warehouse_catch_up
from dealvault.plans.replay import CorrectionProcessor, quarantine_replay
from dealvault.sources.inputs import read_input, get_kafka_options
from dealvault.streaming.consumer import ChangeConsumer
from dealvault.streaming.new_attributes import sat_new_attributes
from dealvault.vault.warehouse import Warehouse
from tests.support.results import to_multiset
from tests.support.rows import (
    BASE_TIME,
    commit,
    make_correction,
    append_inputs,
    make_message,
    at_minute,
    product,
    record,
    rule,
    write_inputs,
)
from tests.support.warehouses import (
    CHEAP,
    SOAP,
    sizes,
    inject_commit_failure,
    table_versions,
)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "out"))


def test_superseded_change_is_fully_retracted_despite_interruption(
    spark, tmp_path, warehouse
):
    rules = [rule(brand, 1, "brand", "EQUALS", brand) for brand in ("Early", "Late")]
    data_dir = write_inputs(
        tmp_path / "in",
        cdc_messages=[make_message(2, product(brand="Late"))],
        deal_rules=rules,
    )
    cdc_vault_sync(spark, data_dir, warehouse.root)
    append_inputs(data_dir, cdc_messages=[make_message(1, product(brand="Early"))])
    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        inject_commit_failure(patch, "link_product_deal", version=3)
        cdc_vault_sync(spark, data_dir, warehouse.root)
    cdc_vault_sync(spark, data_dir, warehouse.root)
    assert set(sizes(warehouse).values()) == {1}
    assert warehouse.history.merged().select("brand", "load_date").collect() == [
        ("Early", at_minute(1))
    ]
    assert mart_deal_month(spark, warehouse.root).select("deal_name").collect() == [
        ("Early",)
    ]


def test_sync_after_initial_load_skips_overlap_and_clears_consumer_lag(
    spark, tmp_path, warehouse
):
    changes = [
        product(1),
        product(2, brand=None),
        product(3, change_timestamp=at_minute(61)),
    ]
    data_dir = write_inputs(
        tmp_path / "in",
        products=[product(1), product(2), product(3)],
        cdc_messages=[
            make_message(offset, change) for offset, change in enumerate(changes)
        ],
        consumer_offsets=[commit("vault_loader", 0, 0), commit("audit", 0, 1)],
        deal_rules=[SOAP],
    )

    def get_lag_by_group():
        return dict(
            consumer_lag(spark, data_dir, warehouse.root)
            .select("group_id", "unread")
            .collect()
        )

    initial_load(spark, data_dir, warehouse.root, load_time=at_minute(60))
    assert get_lag_by_group() == {"vault_loader": 3, "audit": 2}
    assert sorted(
        cdc_vault_sync(spark, data_dir, warehouse.root)
        .select("product_base_id")
        .collect()
    ) == [(2,), (3,)]
    assert warehouse.staging.read().count() == 5
    assert get_lag_by_group() == {"vault_loader": 0, "audit": 2}


def test_sync_into_input_directory_preserves_existing_staged_rows(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path,
        stg_products=[product(1)],
        cdc_messages=[make_message(0, product(2))],
        deal_rules=[SOAP],
    )
    cdc_vault_sync(spark, data_dir, location=data_dir)
    assert read_input(spark, data_dir, "stg_products").count() == 2


def test_kafka_options_set_starting_offsets(spark):
    session = spark.newSession()
    assert get_kafka_options(session, {0: 5}) == {}
    session.conf.set("spark.dealvault.topic.subscribe", "changes")
    assert get_kafka_options(session) == {
        "subscribe": "changes",
        "startingOffsets": "earliest",
    }
    offsets = json.loads(get_kafka_options(session, {0: 5, 2: 9})["startingOffsets"])
    assert offsets == {"changes": {"0": 5, "1": -2, "2": 9}}


def test_backlog_is_processed_in_runs_and_earlier_run_takes_precedence(
    spark, tmp_path, warehouse
):
    messages = [
        make_message(1, product(1)),
        make_message(5, product(2), arrival=at_minute(90)),
        make_message(6, product(3)),
        make_message(70, product(2), arrival=at_minute(80), partition=1),
    ]
    data_dir = write_inputs(
        tmp_path / "in",
        stg_products=[product(9)],
        cdc_messages=messages * 2,
        consumer_offsets=[commit("vault_loader", 0, 2)],
        deal_rules=[SOAP],
    )
    assert sorted(
        warehouse_catch_up(
            spark, data_dir, warehouse.root, pauses=[at_minute(10)]
        ).collect()
    ) == [
        (1, 0, 2, 7, 2, 0, 2, 3),
        (1, 1, None, None, 1, 1, 0, 3),
        (2, 0, 7, 7, 0, 0, 0, 3),
        (2, 1, None, 71, 1, 0, 0, 3),
    ]
    versions = table_versions(warehouse)
    warehouse_catch_up(spark, data_dir, warehouse.root)
    assert table_versions(warehouse) == versions


def test_interrupted_replay_stages_each_correction_once_and_marks_message_released(
    spark, tmp_path, warehouse
):
    # The first four messages and the first correction are intentionally malformed.
    messages = [
        make_message(offset, value)
        for offset, value in enumerate(["{", "[", "x", "y", product(1)])
    ]
    payloads = [
        (0, "{{"),
        (0, product(2)),
        (0, product(3)),
        (1, product(2)),
        (2, product(operation_type="d")),
        (4, None),
    ]
    corrections = [
        make_correction(correction_id, offset, payload)
        for correction_id, (offset, payload) in enumerate(payloads)
    ]
    data_dir = write_inputs(
        tmp_path / "in",
        cdc_messages=messages,
        cdc_corrections=corrections * 2,
        deal_rules=[SOAP, CHEAP],
    )
    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        inject_commit_failure(patch, "sync_passed_changes", version=2)
        quarantine_replay(spark, data_dir, warehouse.root)
    append_inputs(
        data_dir, cdc_corrections=[corrections[1], make_correction(6, 1, product(4))]
    )
    outcomes_df = quarantine_replay(spark, data_dir, warehouse.root).orderBy(
        "correction_id"
    )
    assert outcomes_df.select("outcome", "staged_rows").collect() == [
        ("still_rejected", 0),
        ("accepted", 2),
        ("already_released", 0),
        ("duplicate", 0),
        ("delete_recorded", 0),
        ("not_quarantined", 0),
        ("already_released", 0),
    ]
    consumer = ChangeConsumer.of(spark, warehouse.root, data_dir)
    quarantined_df = (
        CorrectionProcessor(consumer).quarantine().select("msg_value", "released_by")
    )
    assert dict(quarantined_df.collect()) == {"{": 1, "[": 3, "x": 4, "y": None}
    assert (warehouse.staging.read().count(), consumer.deletes.read().count()) == (4, 1)
    assert sizes(warehouse)["link_product_deal"] == 4
    assert table_versions(warehouse)["published_offsets"] == 1


def test_purge_resumes_after_interruption_and_is_idempotent(spark, tmp_path, warehouse):
    changes = [
        product(1, operation_type="d"),
        product(2, change_timestamp=at_minute(1)),
        product(2, operation_type="d"),
    ]
    data_dir = write_inputs(
        tmp_path / "in",
        stg_products=[product(1), product(1, deal_name="Only one"), product(2)],
        cdc_messages=[
            make_message(offset, change) for offset, change in enumerate(changes)
        ],
    )
    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        inject_commit_failure(patch, "link_product_deal", version=2)
        deleted_product_purge(spark, data_dir, warehouse.root)
    row_counts = dict(
        deleted_product_purge(spark, data_dir, warehouse.root)
        .select("table_name", "rows_after")
        .collect()
    )
    assert (
        row_counts == dict.fromkeys(row_counts, 1) | {"hub_deal": 2}
        and len(row_counts) == 7
    )
    versions = table_versions(warehouse)
    assert (
        deleted_product_purge(spark, data_dir, warehouse.root)
        .filter("rows_before != rows_after")
        .isEmpty()
    )
    assert table_versions(warehouse) == versions


def test_resync_appends_to_change_log_and_is_idempotent(spark, tmp_path):
    products = [
        product(1),
        product(2, brand=None),
        product(4),
        product(5),
        product(6, updated_at=at_minute(1)),
    ]
    changes = [product(1), product(2), product(3, change_timestamp=at_minute(9))]
    changes += [product(5, operation_type="d"), product(6, operation_type="d")]
    data_dir = write_inputs(tmp_path, products=products, product_changes_log=changes)
    repairs_df = source_resync(spark, data_dir, data_dir, time=at_minute(5))
    assert sorted(
        repairs_df.select(
            "product_base_id", "operation_type", "change_timestamp"
        ).collect()
    ) == [
        (2, "u", at_minute(5)),
        (3, "d", at_minute(9) + timedelta(seconds=1)),
        (4, "c", at_minute(5)),
        (6, "c", at_minute(5)),
    ]
    assert source_resync(spark, data_dir, data_dir).isEmpty()
    assert read_input(spark, data_dir, "product_changes_log").count() == 9


def test_late_upsert_splits_validity_interval_of_new_attribute(spark, tmp_path):
    def make_upsert(minute, **extra_fields):
        return make_message(
            minute,
            json.dumps(
                {
                    "after": record(product(change_timestamp=at_minute(minute)))
                    | extra_fields
                }
            ),
        )

    data_dir = write_inputs(
        tmp_path / "in",
        cdc_messages=[make_upsert(minute, badge="new") for minute in (0, 2, 4)],
    )
    sat_new_attributes(spark, data_dir, str(tmp_path / "out"))
    append_inputs(data_dir, cdc_messages=[make_upsert(3, badge=None, sizes=[1.5])])
    intervals_df = sat_new_attributes(spark, data_dir, str(tmp_path / "out")).drop(
        "product_base_id", "product_hash_key"
    )
    assert to_multiset(intervals_df) == Counter(
        [
            ("badge", 1, "new", BASE_TIME, at_minute(3)),
            ("badge", 2, "new", at_minute(4), HIGH_DATE),
            ("sizes", 1, "[1.5]", at_minute(3), at_minute(4)),
        ]
    )
