"""Tests for which CDC changes are deduplicated against the initial load."""

from dealvault.operators.joins import MaterializedLookup
from dealvault.plans.handover import warehouse_go_live
from tests.support.rows import make_message, at_minute, product, write_inputs
from tests.support.warehouses import SOAP


def test_changes_after_watermark_are_staged_without_joining_initial_load(
    spark, tmp_path, monkeypatch
):
    changes = [
        product(),
        product(price=5),
        *(
            product(price=minute, change_timestamp=at_minute(minute))
            for minute in (20, 30)
        ),
    ]
    messages = [make_message(offset, change) for offset, change in enumerate(changes)]
    data_dir = write_inputs(
        tmp_path / "in", products=[product()], cdc_messages=messages, deal_rules=[SOAP]
    )
    join_input_counts = []
    original_add_to = MaterializedLookup.add_to

    def spy_add_to(lookup, df, keys, *args):
        if "digest" in keys:
            join_input_counts.append(df.count())
        return original_add_to(lookup, df, keys, *args)

    monkeypatch.setattr(MaterializedLookup, "add_to", spy_add_to)
    links_df = warehouse_go_live(
        spark, data_dir, str(tmp_path / "out"), mark=at_minute(0)
    )
    assert links_df.select("initial_rows", "cdc_rows", "overlap_dropped").collect() == [
        (1, 3, 1)
    ]
    assert join_input_counts == [2]
