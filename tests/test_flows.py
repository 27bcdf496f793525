"""Tests for the warehouse state that pipelines produce, their idempotency and their failure recovery."""

from collections import Counter
from datetime import datetime

import pytest

from dealvault.catalog import jobs
from dealvault.cdc.change_log import Topic, decode_published_changes
from dealvault.cli import main
from dealvault.functions.times import now
from dealvault.plans.change_flow import cdc_vault_sync
from dealvault.plans.handover import initial_to_cdc_handover
from dealvault.plans.onboarding import deal_backfill, initial_load
from dealvault.plans.vault_build import (
    LAYERS,
    vault_full_build,
    vault_incremental_refresh,
)
from dealvault.sources.inputs import read_input
from dealvault.sources.tables import Table
from dealvault.streaming.consumer import ChangeConsumer
from dealvault.streaming.rule_reload import stream_rule_reload
from dealvault.vault.history import find_affected_versions
from dealvault.vault.integrity import IntegrityError, find_violations
from dealvault.vault.models import HUB_PRODUCT
from dealvault.vault.staging import bulk_load, product_versions
from dealvault.vault.warehouse import Warehouse
from tests.support.catalogue import generate_edge_case_catalogue
from tests.support.results import (
    assert_matches_reference,
    to_multiset,
    prefetch_results,
    run_with_reference_options,
)
from tests.support.rows import (
    make_df,
    append_inputs,
    make_message,
    at_minute,
    product,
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

KEY_COLUMNS = (
    "product_hash_key bigint, deal_hash_key bigint, product_deal_hash_key bigint"
)
IDEMPOTENT_JOBS = [
    "business_vault_mart",
    "cdc_delete_records",
    "change_log_publish",
    "dim_product_deals",
    "hub_deal_load",
    "hub_product_load",
    "link_product_deal_load",
    "quarantine_replay",
    "sat_product_deal_load",
    "sat_product_history",
    "sat_product_load",
    "sat_product_merged",
    "scd4_current_history_merge",
    "topic_compaction",
    "vault_full_build",
    "warehouse_go_live",
]


@pytest.fixture(scope="module")
def second_runs(request, spark, odd_dir, tmp_path_factory):
    def assert_idempotent(name):
        location = str(tmp_path_factory.mktemp(f"{name}_twice"))
        run_with_reference_options(spark, name, odd_dir, location=location)
        assert_matches_reference(
            run_with_reference_options(
                spark, name, odd_dir, location=location
            ).toArrow(),
            name,
            odd_dir,
        )

    yield from prefetch_results(request, assert_idempotent)


def test_interrupted_initial_load_resumes_without_staging_duplicates(spark, tmp_path):
    products = [
        product(1),
        product(2, product_name="Tea"),
        product(2, product_name="Tea", price=12),
    ]
    data_dir = write_inputs(
        tmp_path / "in",
        products=products,
        stg_products=[product(1)],
        deal_rules=[SOAP, CHEAP],
    )
    warehouse = Warehouse(spark, str(tmp_path / "out"))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        inject_commit_failure(patch, "link_product_deal", version=2)
        initial_load(spark, data_dir, warehouse.root)
    initial_load(spark, data_dir, warehouse.root)
    staged_df = warehouse.staging.read().select("product_base_id", "deal_name")
    assert to_multiset(staged_df) == Counter([(1, "Soap"), (1, "Cheap"), (2, "Cheap")])
    assert list(sizes(warehouse).values()) == [2, 2, 3, 3, 3, 2]

    versions = table_versions(warehouse)
    assert initial_load(spark, data_dir, warehouse.root).isEmpty()
    assert table_versions(warehouse) == versions


def test_retried_initial_load_still_fails_on_integrity_violation(spark, tmp_path):
    data_dir = write_inputs(tmp_path / "in", products=[product(1)], deal_rules=[SOAP])
    warehouse = Warehouse(spark, str(tmp_path / "out"))
    start_time = now()
    assert (
        start_time
        <= initial_load(spark, data_dir, warehouse.root).first().load_date
        <= now()
    )
    warehouse.tables[HUB_PRODUCT].append(warehouse.read(HUB_PRODUCT))
    for _ in range(2):
        with pytest.raises(IntegrityError, match="duplicate_hub_key"):
            initial_load(spark, data_dir, warehouse.root)


def test_hash_key_collision_fails_integrity_check_instead_of_dropping_product(
    spark, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.extend(make_df(spark, "stg_products", [product(1)]), [HUB_PRODUCT])
    warehouse.tables[HUB_PRODUCT].replace(
        warehouse.read(HUB_PRODUCT).replace(1, 2, "product_business_key")
    )
    warehouse.extend(make_df(spark, "stg_products", [product(1)]), [HUB_PRODUCT])
    with pytest.raises(IntegrityError, match="duplicate_hub_key"):
        warehouse.verify()


def test_deal_first_seen_by_sync_can_still_load_history(spark, tmp_path, caplog):
    products = [product(1), product(2)]
    messages = [make_message(0, product(1))]
    data_dir = write_inputs(
        tmp_path / "in", products=products, cdc_messages=messages, deal_rules=[SOAP]
    )
    location = str(tmp_path / "out")
    cdc_vault_sync(spark, data_dir, location)
    assert initial_load(spark, data_dir, location).isEmpty()
    assert "'Soap' has changes but was never loaded" in caplog.text
    assert [
        initial_load(spark, data_dir, location, deal="Soap").count() for _ in range(2)
    ] == [2, 0]


def test_change_capture_keeps_existing_log_rows_readable(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path, products=[product(1)], product_changes_log=[product(2), product(3)]
    )
    assert (
        jobs()["change_capture_stream"](spark, data_dir, location=data_dir).count() == 1
    )
    assert read_input(spark, data_dir, "product_changes_log").count() == 2


def test_repeated_backfill_replaces_only_edited_deals_and_flat_mart_matches_staging(
    spark, tmp_path
):
    data_dir = write_inputs(
        tmp_path / "in",
        products=[product(1), product(2, price=5)],
        stg_products=[
            product(9, deal_name=name) for name in ("Soap", "Cheap", "Dropped")
        ],
        deal_rules=[SOAP, CHEAP, rule("Dropped", 1, "price", "EQUALS", "10")],
        deal_rules_next=[SOAP, rule("Cheap", 1, "price", "LESS_THAN", "6")],
    )
    warehouse = Warehouse(spark, str(tmp_path / "out"))
    initial_load(spark, data_dir, warehouse.root)
    for _ in range(2):
        deal_backfill(spark, data_dir, warehouse.root)
        staged_df = warehouse.staging.read().select("product_base_id", "deal_name")
        assert to_multiset(staged_df) == Counter([(9, "Soap"), (2, "Cheap")])
    assert to_multiset(
        jobs()["dim_product_deals"](spark, data_dir, warehouse.root).select(
            *staged_df.columns
        )
    ) == to_multiset(staged_df)


def test_vault_can_be_built_layer_by_layer_but_not_out_of_order(
    spark, odd_dir, tmp_path
):
    with pytest.raises(IntegrityError, match="link_without_product"):
        vault_full_build(spark, odd_dir, str(tmp_path), layer="links")
    for layer in LAYERS:
        totals_df = vault_full_build(spark, odd_dir, str(tmp_path), layer=layer)
    assert_matches_reference(totals_df.toArrow(), "vault_full_build", odd_dir)


def test_detects_all_integrity_violation_types(spark):
    def make_keys_df(*values):
        return spark.createDataFrame([(value,) * 3 for value in values], KEY_COLUMNS)

    parents = {
        "hub_product": make_keys_df(1, 1),
        "hub_deal": make_keys_df(1, 1),
        "link_product_deal": make_keys_df(1, 2, 2),
    }
    satellites = dict.fromkeys(
        ["sat_product_current", "sat_product_deal_current", "sat_product_history"],
        make_keys_df(1, 3),
    )
    assert sorted(find_violations(parents | satellites).collect()) == [
        ("duplicate_deal_key", 1, 2),
        ("duplicate_hub_key", 1, 2),
        ("duplicate_link_key", 2, 2),
        ("history_without_product", 3, 1),
        ("link_without_deal", 2, 2),
        ("link_without_product", 2, 2),
        ("satellite_without_link", 3, 1),
        ("satellite_without_product", 3, 1),
    ]


@pytest.mark.parametrize("in_order", [True, False])
def test_incremental_history_matches_full_rebuild(spark, odd_dir, tmp_path, in_order):
    warehouse = Warehouse(spark, str(tmp_path))
    rows = generate_edge_case_catalogue()["stg_products"]
    if in_order:
        rows.sort(key=lambda row: row["load_date"])
    for start in range(0, len(rows), 150):
        bulk_load(
            make_df(spark, "stg_products", rows[start : start + 150]), warehouse.staging
        )
        warehouse.catch_up()
    assert_matches_reference(
        warehouse.history.merged().toArrow(), "sat_product_history", odd_dir
    )


def test_monthly_refresh_uses_record_sources_from_earlier_months(spark, tmp_path):
    staged_rows = [
        product(load_date=datetime(2025, 1, 5), record_source="initial_load"),
        product(),
    ]
    vault_incremental_refresh(
        spark,
        write_inputs(tmp_path / "in", stg_products=staged_rows),
        str(tmp_path / "out"),
    )
    history_df = Warehouse(spark, str(tmp_path / "out")).history.merged()
    assert history_df.select("load_date", "record_source").collect() == [
        (at_minute(0), "initial_load")
    ]


def test_new_version_affects_only_tail_of_long_history(spark, tmp_path):
    def make_versions_df(*minutes):
        return make_df(
            spark,
            "stg_products",
            [product(price=minute, load_date=at_minute(minute)) for minute in minutes],
        )

    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.refresh(make_versions_df(*range(0, 1000, 2)), make_versions_df())
    assert (
        find_affected_versions(
            warehouse.history, product_versions(make_versions_df(1000))
        ).count()
        == 2
    )
    assert (
        find_affected_versions(
            warehouse.history, product_versions(make_versions_df(995))
        ).count()
        == 4
    )


def test_sync_persists_rejects_deletes_and_counts_and_is_idempotent(spark, tmp_path):
    # The fifth message is intentionally malformed.
    values = [
        product(1),
        product(1),
        product(1, price=12),
        product(1, operation_type="d"),
        "{",
        None,
    ]
    messages = [make_message(offset, value) for offset, value in enumerate(values)]
    data_dir = write_inputs(
        tmp_path / "in", cdc_messages=messages * 2, deal_rules=[SOAP, CHEAP]
    )
    warehouse = Warehouse(spark, str(tmp_path / "out"))
    for _ in range(2):
        cdc_vault_sync(spark, data_dir, warehouse.root)
    consumer = ChangeConsumer(spark, warehouse.root, rules=None)
    assert consumer.quarantine.read().select("msg_value", "reason").collect() == [
        ("{", "malformed")
    ]
    assert consumer.deletes.read().select(
        "product_base_id", "msg_offset"
    ).collect() == [(1, 3)]
    assert dict(
        consumer.deal_counts.read().select("deal_name", "staged_rows").collect()
    ) == {"Soap": 2, "Cheap": 1}
    status_counts = dict(
        consumer.message_counts.read().select("status", "messages").collect()
    )
    assert status_counts == {"upsert": 3, "delete": 1, "malformed": 1, "tombstone": 1}
    assert list(sizes(warehouse).values()) == [1, 2, 2, 2, 3, 2]
    assert {
        table.version for table in Table.all_in(spark, warehouse.root).values()
    } == {1}


def test_poll_picks_up_new_rows_at_watermark_timestamp(spark, tmp_path):
    topic = Topic(spark, str(tmp_path / "topic"), partitions=1)
    for rows in (
        [product(5)],
        [product(5), product(2), product(1, change_timestamp=at_minute(1))],
        [],
    ):
        append_inputs(tmp_path, product_changes_log=rows)
        topic.poll(read_input(spark, str(tmp_path), "product_changes_log"))
    published_df = decode_published_changes(topic.table.read()).select(
        "msg_offset", "product_base_id"
    )
    assert sorted(published_df.collect()) == [(0, 5), (1, 2), (2, 5), (3, 1)]


def test_late_rows_below_watermark_are_reported_and_can_be_published(
    spark, tmp_path, caplog
):
    topic = Topic(spark, str(tmp_path / "topic"))
    for rows in (
        [product(1), product(2, change_timestamp=at_minute(9))],
        [product(1), product(3)],
    ):
        append_inputs(tmp_path, product_changes_log=rows)
        topic.poll(log_df := read_input(spark, str(tmp_path), "product_changes_log"))
    assert (
        topic.table.progress["late_rows"] == 2
        and "2 rows were logged below the mark" in caplog.text
    )
    topic.publish(topic.missed(log_df))
    assert to_multiset(
        decode_published_changes(topic.table.read()).select(*log_df.columns)
    ) == to_multiset(log_df)


def test_edited_rules_apply_to_later_batches_only(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path / "in", product_changes_log=[product(1)], deal_rules=[SOAP]
    )
    stream_rule_reload(spark, data_dir, str(tmp_path / "out"))
    append_inputs(data_dir, product_changes_log=[product(2)], deal_rules=[CHEAP])
    totals_df = stream_rule_reload(spark, data_dir, str(tmp_path / "out"))
    assert dict(totals_df.select("deal_name", "changes").collect()) == {
        "Soap": 2,
        "Cheap": 1,
    }


def test_handover_persists_watermark_and_dropped_overlap_count(spark, tmp_path):
    early_timestamps = dict.fromkeys(
        ["updated_at", "change_timestamp"], datetime(2025, 4, 14, 12)
    )
    changes = [
        product(1, **early_timestamps),
        product(1, **early_timestamps),
        product(1, brand=None, **early_timestamps),
    ]
    data_dir = write_inputs(
        tmp_path / "in", products=changes[:1], product_changes_log=changes
    )
    assert initial_to_cdc_handover(spark, data_dir, str(tmp_path)).count() == 2
    progress = Table(spark, str(tmp_path / "product_feed")).progress
    assert progress == {"handover_mark": "2025-04-15T00:00:00", "overlap_dropped": 1}
    with pytest.raises(ValueError, match="before the mark"):
        initial_to_cdc_handover(spark, data_dir, capture_from=datetime(2025, 4, 16))


def test_reports_read_warehouse_staging_table_in_input_directory(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path,
        products=[product(1), product(2)],
        stg_products=[product(1)],
        deal_rules=[CHEAP],
    )
    initial_load(spark, data_dir, location=data_dir)
    summary_df = jobs()["mart_deal_month"](spark, data_dir)
    assert dict(summary_df.select("deal_name", "products").collect()) == {
        "Soap": 1,
        "Cheap": 2,
    }


def test_cli_loads_compacts_and_queries_warehouse(spark, tmp_path, capsys, monkeypatch):
    monkeypatch.setattr("dealvault.cli.build_session", lambda master: spark)
    append_inputs(
        tmp_path / "in", products=[product(1), product(2)], deal_rules=[CHEAP]
    )
    location_args = ["--location", str(tmp_path / "out")]
    main(
        [
            "initial_load",
            "--data-dir",
            str(tmp_path / "in"),
            "--load-time",
            "2025-08-02T03:00",
            *location_args,
        ]
    )
    assert "2025-08-02 03:00:00" in capsys.readouterr().out
    main(["compact", *location_args])
    query = """SELECT deal_business_key, count(*) AS links
        FROM hub_deal JOIN link_product_deal USING (deal_hash_key) GROUP BY 1"""
    main(
        ["sql", "--query", query, "--output", str(tmp_path / "result"), *location_args]
    )
    assert spark.read.parquet(str(tmp_path / "result")).collect() == [("Cheap", 2)]
