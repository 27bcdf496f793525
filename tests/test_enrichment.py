"""Evaluate the ML enrichment jobs on held-out products."""

from collections import Counter

import pyarrow.parquet
import pytest

from dealvault.enrichment.labels import brand_enrichment, category_enrichment
from tests.support.results import to_multiset
from tests.support.rows import product, write_inputs

LABELS_SQL = r"""SELECT product_base_id, lower(trim(category, E' \t\r\n')),
    nullif(nullif(lower(trim(brand, E' \t\r\n')), ''), 'no brand') FROM current_products"""
MEMBERSHIP_SQL = """SELECT product_base_id, deal_name FROM current_products JOIN batch_tags ON content_id = md5_number(content)
    UNION SELECT product_base_id, deal_name FROM stg_products"""


@pytest.fixture(scope="module")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


def read_rows(data_dir, table):
    return pyarrow.parquet.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def test_category_accuracy_far_exceeds_majority_class_baseline(spark, sample_dir):
    predictions = category_enrichment(spark, sample_dir).collect()
    correct_count = sum(
        row.predicted_category == row.filed_category for row in predictions
    )
    majority_class_count = max(
        Counter(row.filed_category for row in predictions).values()
    )
    assert (correct_count - majority_class_count) / len(predictions) >= 0.5


def test_most_held_out_brands_are_predicted_correctly(spark, sample_dir):
    predictions = (
        brand_enrichment(spark, sample_dir).filter("known_brand IS NOT NULL").collect()
    )
    assert (
        sum(row.predicted_brand == row.known_brand for row in predictions)
        / len(predictions)
        >= 0.7
    )


@pytest.mark.parametrize(
    ("job", "column", "label"),
    [
        (category_enrichment, "category", "filed_category"),
        (brand_enrichment, "brand", "known_brand"),
    ],
)
def test_neither_held_out_labels_nor_row_order_affect_predictions(
    spark, sample_dir, tmp_path, job, column, label
):
    rows = [
        row if row["product_base_id"] % 5 else row | {column: "Other"}
        for row in read_rows(sample_dir, "products")
    ]
    relabelled_dir = write_inputs(tmp_path, products=reversed(rows))
    assert to_multiset(job(spark, relabelled_dir).drop(label)) == to_multiset(
        job(spark, sample_dir).drop(label)
    )


def test_product_without_known_features_falls_back_to_majority_category(
    spark, tmp_path
):
    featureless_row = product(
        5, product_name="", product_description="", brand=None, price=0
    )
    data_dir = write_inputs(
        tmp_path,
        products=[product(1), product(2), product(3, category="Tea"), featureless_row],
    )
    assert category_enrichment(spark, data_dir).collect() == [
        (5, "body care", "body care", pytest.approx(2 / 3))
    ]
