"""Tests for the per-row cost of assigning row numbers to changes in log order."""

import re

from dealvault.operators import sequences
from dealvault.schemas import LOG_ORDER
from tests.support.rows import make_df, at_minute, product


def test_sort_key_is_built_once_regardless_of_range_boundary_count(
    spark, capsys, monkeypatch
):
    monkeypatch.setattr(sequences, "UNSLICED_ROWS", 5)
    changes_df = make_df(
        spark,
        "product_changes_log",
        [product(key, change_timestamp=at_minute(key)) for key in range(1, 200)],
    )
    numbered_df = sequences.with_window_columns_allow_ties(
        changes_df, [], LOG_ORDER, row_no=sequences.position()
    )
    numbered_df.explain("formatted")
    assert len(re.findall(r"struct\(change_timestamp", capsys.readouterr().out)) == 1
    assert numbered_df.filter("row_no = product_base_id").count() == 199
