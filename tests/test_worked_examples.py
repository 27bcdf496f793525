"""Test marts and reports on small datasets against manually calculated results."""

from collections import Counter
from datetime import date, datetime

import pytest

from dealvault.catalog import jobs
from dealvault.functions.times import HIGH_DATE
from tests.support.results import to_multiset
from tests.support.rows import (
    BASE_TIME,
    commit,
    make_message,
    at_minute,
    product,
    rule,
    write_inputs,
)
from tests.support.warehouses import CHEAP

APRIL = datetime(2025, 4, 20)
JUNE = datetime(2025, 6, 2)
TEA_PRODUCT = {
    "product_name": "Tea",
    "category": " DRINKS",
    "brand": None,
    "shop_name": "Kiosk",
    "price": 4,
}
# Final revenue for deal A: product 1 has 100 in April and 150 in May, 2 has 50 in May, and 3 has 100 in April.
SALES = [
    product(1, deal_name="A", sale_month="2025-04", load_date=APRIL),
    product(1, deal_name="A", revenue=999, quantity=99),
    *[
        product(
            1, deal_name="A", revenue=150, quantity=15, price=12, load_date=at_minute(1)
        )
    ]
    * 2,
    product(2, deal_name="A", revenue=50, quantity=5, load_date=JUNE, **TEA_PRODUCT),
    product(2, deal_name="B", revenue=0, quantity=0, load_date=JUNE, **TEA_PRODUCT),
    product(3, deal_name="A", sale_month="2025-04", load_date=APRIL),
]
EXPECTED_SALES_MARTS = {
    "mart_deal_month": [
        ("A", "2025-04", 2, 2, 200, 20, 10.0),
        ("A", "2025-05", 2, 2, 200, 20, 10.0),
        ("B", "2025-05", 1, 0, 0, 0, None),
    ],
    "mart_category_rollup": [
        ("A", "deal", None, None, 3, 400, 40),
        ("A", "category", "body care", None, 2, 350, 35),
        ("A", "brand", "body care", "quenzo", 2, 350, 35),
        ("A", "category", "drinks", None, 1, 50, 5),
        ("A", "brand", "drinks", "", 1, 50, 5),
        ("B", "deal", None, None, 1, 0, 0),
        ("B", "category", "drinks", None, 1, 0, 0),
        ("B", "brand", "drinks", "", 1, 0, 0),
    ],
    "mart_shop_share": [
        ("A", "Corner shop", 2, 350, 1, 0.875, 0.875),
        ("A", "Kiosk", 1, 50, 2, 0.125, 1.0),
        ("B", "Kiosk", 1, 0, 1, None, None),
    ],
    "mart_top_products": [
        ("A", "2025-04", 1, 1, "Mint soap", 100, 10, 0.5),
        ("A", "2025-04", 2, 3, "Mint soap", 100, 10, 0.5),
        ("A", "2025-05", 1, 1, "Mint soap", 150, 15, 0.75),
        ("A", "2025-05", 2, 2, "Tea", 50, 5, 0.25),
        ("B", "2025-05", 1, 2, "Tea", 0, 0, None),
    ],
    "mart_revenue_growth": [
        ("A", "2025-04", 200, 0, None, 200, 0, 0),
        ("A", "2025-05", 200, 200, 0.0, 50, 100, 50),
        ("B", "2025-05", 0, 0, None, 0, 0, 0),
    ],
    "revenue_at_historic_price": [
        ("A", "2025-04", 2, 0, 200, 200),
        ("A", "2025-05", 1, 1, 150, 180),
        ("B", "2025-05", 0, 1, 0, 0),
    ],
    "deal_pair_overlap": [("A", "B", 3, 1, 1, 0.333333333)],
    "deal_families": [("A", 3, "A", 2, 3), ("B", 1, "A", 2, 3)],
    "deal_load_summary": [
        ("A", "cdc_kafka", 6, APRIL, JUNE),
        ("B", "cdc_kafka", 1, JUNE, JUNE),
    ],
}


@pytest.fixture
def result(spark, tmp_path):
    def run_job(job_name, *columns, options=None, **tables):
        return to_multiset(
            jobs()[job_name](
                spark, write_inputs(tmp_path, **tables), **options or {}
            ).select(*columns or "*")
        )

    return run_job


@pytest.mark.parametrize("name", EXPECTED_SALES_MARTS)
def test_sales_mart_matches_expected_rows(result, name):
    assert result(name, stg_products=SALES) == Counter(EXPECTED_SALES_MARTS[name])


def test_dim_product_deals_can_skip_deleted_products(result):
    changes = [
        product(2, operation_type="d"),
        product(3, operation_type="d"),
        product(3, change_timestamp=JUNE),
    ]
    columns = "product_base_id", "linked_since", "price", "sale_month", "revenue"
    actual = result(
        "dim_product_deals",
        *columns,
        options={"skip_deleted": True},
        stg_products=SALES,
        product_changes_log=changes
    )
    assert actual == Counter(
        [(1, APRIL, 12, "2025-05", 150), (3, APRIL, 10, "2025-04", 100)]
    )


def test_business_vault_mart_merges_relistings_and_excludes_ended_links(result):
    actual = result(
        "business_vault_mart",
        stg_products=SALES,
        products=[product(1), product(3)],
        product_changes_log=[product(1, price=99), product(2, **TEA_PRODUCT)],
        deal_rules=[rule("A", 1, "price", "LESS_THAN", "20")],
    )
    assert actual == Counter(
        [
            ("A", 1, 1, 1, 100, 10, 3, "Mint soap", 10),
            ("A", 2, 1, 0, 50, 5, 2, "Tea", 4),
        ]
    )


def test_pit_snapshot_uses_latest_product_load_across_deals(result):
    first_of_may = datetime(2025, 5, 1)
    first_of_june = datetime(2025, 6, 1)
    staged = [
        product(load_date=first_of_may),
        product(deal_name="B"),
        product(load_date=JUNE),
    ]
    columns = "snapshot_time", "revenue_load_date", "product_load_date"
    assert result("pit_monthly_snapshots", *columns, stg_products=staged) == Counter(
        [
            (first_of_may, first_of_may, first_of_may),
            (first_of_june, first_of_may, BASE_TIME),
            (first_of_june, BASE_TIME, BASE_TIME),
        ]
    )


def test_satellite_adds_version_for_reverted_price_but_not_unchanged_price(result):
    staged = [
        product(price=price, load_date=at_minute(minute))
        for minute, price in enumerate([5, 5, 6, 5])
    ]
    columns = "version_no", "price", "load_date", "load_end_date", "sightings"
    assert result("sat_changes_only", *columns, stg_products=staged * 2) == Counter(
        [
            (1, 5, BASE_TIME, at_minute(2), 2),
            (2, 6, at_minute(2), at_minute(3), 1),
            (3, 5, at_minute(3), HIGH_DATE, 1),
        ]
    )


@pytest.fixture
def comings_and_goings():
    changes = [("c", 5), ("u", 6), ("u", 50), ("u", 5), ("x", 50), ("d", 5), ("c", 5)]
    return [
        product(operation_type=op, price=price, change_timestamp=at_minute(minute))
        for minute, (op, price) in enumerate(changes)
    ]


def test_link_effectivity_ends_on_rule_mismatch_or_delete(result, comings_and_goings):
    columns = "spell_no", "valid_from", "valid_to", "end_reason"
    assert result(
        "link_effectivity",
        *columns,
        product_changes_log=comings_and_goings,
        deal_rules=[CHEAP]
    ) == Counter(
        [
            (1, BASE_TIME, at_minute(2), "unmatched"),
            (2, at_minute(3), at_minute(5), "deleted"),
            (3, at_minute(6), HIGH_DATE, None),
        ]
    )


def test_active_product_status_ends_only_on_delete(result, comings_and_goings):
    columns = "period_no", "status", "valid_from", "valid_to"
    assert result(
        "sat_product_status", *columns, product_changes_log=comings_and_goings
    ) == Counter(
        [
            (1, "active", BASE_TIME, at_minute(5)),
            (2, "deleted", at_minute(5), at_minute(6)),
            (3, "active", at_minute(6), HIGH_DATE),
        ]
    )


def test_consumer_lag_uses_latest_commit_even_after_offset_rewind(result):
    messages = [make_message(offset, None) for offset in (10, 12, 12, 20)] + [
        make_message(3, None, partition=1)
    ]
    commits = [
        commit("a", 0, 21),
        commit("a", 0, 11, JUNE),
        commit("b", 0, 2),
        commit("b", 1, 4),
        commit("b", 7, 1),
    ]
    assert result(
        "consumer_lag", cdc_messages=messages, consumer_offsets=commits
    ) == Counter(
        [
            ("a", 0, 11, 21, 10, 2, at_minute(12), False, True),
            ("a", 1, None, 4, 1, 1, at_minute(3), False, True),
            ("b", 0, 2, 21, 11, 3, at_minute(10), True, True),
            ("b", 1, 4, 4, 0, 0, None, False, True),
        ]
    )


def test_volume_alerts_trigger_only_above_three_times_or_below_one_third_of_mean(
    result,
):
    volumes = {
        "Spike": [1] * 7 + [4],
        "Busy": [1] * 7 + [3],
        "Silent": [1] * 7,
        "Young": [0, 7, 0, 0, 0, 0, 0, 90],
    }
    staged = [
        product(deal_name=deal, load_date=datetime(2025, 5, day))
        for deal, daily_counts in volumes.items()
        for day, row_count in enumerate(daily_counts, start=1)
        for _ in range(row_count)
    ]
    assert result("load_volume_alerts", stg_products=staged) == Counter(
        [
            ("Spike", date(2025, 5, 8), 4, 7, "spike"),
            ("Silent", date(2025, 5, 8), 0, 7, "drop"),
        ]
    )


def test_lineage_tracks_only_current_product_version(result):
    actual = result(
        "product_lineage",
        products=[
            product(1),
            product(2),
            product(2, price=12, updated_at=JUNE),
            product(3),
        ],
        product_changes_log=[product(1, change_timestamp=at_minute(1)), product(2)],
        cdc_messages=[make_message(2, product(1)), make_message(3, product(1))],
        stg_products=[product(2), product(3, load_date=at_minute(4))],
    )
    assert actual == Counter(
        [
            (1, BASE_TIME, at_minute(1), at_minute(2), None, "topic"),
            (2, JUNE, None, None, None, "source"),
            (3, BASE_TIME, None, None, at_minute(4), "staging"),
        ]
    )
