"""Tests for partition pruning in the monthly incremental refresh."""

import re
from datetime import datetime

from dealvault.plans.vault_build import vault_incremental_refresh
from dealvault.vault.warehouse import Warehouse
from tests.support.results import to_multiset
from tests.support.rows import make_df, product, write_inputs


def test_refresh_scans_current_month_once_and_prunes_later_months(
    spark, tmp_path, capsys, monkeypatch
):
    dates = [
        datetime(2024, 12, 31, 23, 59, 59),
        datetime(2025, 1, 1),
        datetime(2025, 1, 1),
        datetime(2025, 3, 9),
    ]
    rows = [product(load_date=date) for date in dates]
    refresh_calls = []
    monkeypatch.setattr(
        Warehouse, "refresh", lambda warehouse, *args: refresh_calls.append(args) or {}
    )
    vault_incremental_refresh(spark, write_inputs(tmp_path, stg_products=rows))
    for (staged_df, history_df), (start, end) in zip(
        refresh_calls, [(0, 1), (1, 3), (3, 4)], strict=True
    ):
        assert to_multiset(staged_df) == to_multiset(
            make_df(spark, "stg_products", rows[start:end])
        )
        assert to_multiset(history_df) == to_multiset(
            make_df(spark, "stg_products", rows[:start])
        )
        for df in (staged_df, history_df):
            df.explain("formatted")
            assert re.search(r"PartitionFilters:.*month", capsys.readouterr().out)
