"""Test that backfill cost does not scale as O(staged rows * edited deals)."""

from dealvault.plans.onboarding import deal_backfill
from tests.support.rows import product, rule, write_inputs


def test_backfill_counts_retained_rows_without_deriving_partition_names(
    spark, tmp_path, capsys, monkeypatch
):
    edited_deals = ["A", "B", "C"]
    data_dir = write_inputs(
        tmp_path / "in",
        products=[product(1)],
        stg_products=[product(9, deal_name=name) for name in (*edited_deals, "Kept")]
        * 2,
        deal_rules_next=[
            rule(name, 1, "price", "EQUALS", "10") for name in edited_deals
        ],
    )
    dataframe_cls = type(spark.range(0))
    original_collect = dataframe_cls.collect
    monkeypatch.setattr(
        dataframe_cls,
        "collect",
        lambda df: df.explain("formatted") or original_collect(df),
    )
    report = deal_backfill(spark, data_dir, str(tmp_path / "out")).collect()
    query_plans = capsys.readouterr().out
    assert "collect_set" in query_plans and "regexp_replace" not in query_plans
    assert sorted(report) == [
        *((name, True, 2, 1, 1, 1) for name in edited_deals),
        ("Kept", False, 2, 2, 0, 0),
    ]
