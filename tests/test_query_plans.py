"""Tests for physical plan properties that determine performance at scale."""

import re

import pytest

from dealvault.catalog import jobs
from dealvault.cdc.messages import UPSERT, decode, has_status
from dealvault.cdc.records import build_change_records, with_deals
from dealvault.cdc.topic import compact_messages
from dealvault.operators.joins import semi_join
from dealvault.rules.book import RuleBook
from dealvault.sources.inputs import read_input
from dealvault.sources.tables import Table, deal_layout
from dealvault.vault.staging import get_latest_attributes, prepare_staging_rows

# The JVM does not JIT-compile methods whose bytecode exceeds this size.
JIT_LIMIT_BYTES = 8000


@pytest.fixture
def plan(capsys):
    def capture_plan(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def staging_of_messages(spark, odd_dir):
    upserts_df = decode(read_input(spark, odd_dir, "cdc_messages")).filter(
        has_status(UPSERT)
    )
    return prepare_staging_rows(
        build_change_records(with_deals(upserts_df, RuleBook.read(spark, odd_dir)))
    )


def test_messages_are_parsed_once_and_tagged_without_shuffle_or_python_udf(
    plan, staging_of_messages
):
    plan_text = plan(staging_of_messages)
    assert (
        len(
            re.findall(
                r"from_json\(StructField\(sealed,ArrayType\(StructType", plan_text
            )
        )
        == 1
    )
    assert not re.search("Exchange|Join|Python", plan_text)


def test_codegen_methods_stay_under_jit_limit(plan, staging_of_messages):
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", plan(staging_of_messages, "codegen")
    )
    assert max(map(int, method_sizes)) < JIT_LIMIT_BYTES


def test_single_deal_predicates_are_pushed_down(spark, odd_dir, plan):
    assert re.search(
        r"PushedFilters:.*\(price,7.01\)",
        plan(jobs()["extract_single_deal"](spark, odd_dir)),
    )


def test_semi_join_pushes_down_key_range(spark, odd_dir, plan):
    df = semi_join(
        read_input(spark, odd_dir, "cdc_messages"),
        spark.range(30, 40).toDF("msg_offset"),
    )
    assert re.search(r"PushedFilters:.*\(msg_offset,30\).*\(msg_offset,39\)", plan(df))


def test_single_deal_read_prunes_other_partitions(spark, odd_dir, tmp_path, plan):
    table = Table(spark, str(tmp_path), deal_layout())
    table.append(read_input(spark, odd_dir, "stg_products"))
    assert re.search(
        r"PartitionFilters:.*Cheap.*deal_name_folder",
        plan(table.read(partitions=["Cheap"])),
    )


def test_latest_price_query_prunes_description_column(spark, odd_dir, plan):
    assert "product_description" not in plan(
        get_latest_attributes(read_input(spark, odd_dir, "stg_products"), "price")
    )


def test_topic_compaction_shuffles_by_key_and_never_by_message_body(
    spark, odd_dir, plan
):
    plan_text = plan(
        compact_messages(read_input(spark, odd_dir, "cdc_messages")), "simple"
    )
    assert "Exchange" in plan_text and not re.search("Exchange.*msg_value", plan_text)


@pytest.mark.parametrize(
    "name", ["latest_product_version", "history_as_of", "stg_product_normalized"]
)
def test_versions_are_partially_aggregated_before_single_shuffle(
    spark, odd_dir, plan, name
):
    plan_text = plan(jobs()[name](spark, odd_dir), "simple")
    assert plan_text.count("Exchange") == 1
    assert "partial_max" in plan_text.partition("Exchange")[2]
