"""Normalise and validate the conditions in a rule workbook."""

from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    forall,
    lit,
    size,
    split,
    transform,
    upper,
    when,
)

from dealvault.functions.text import NUMBER_PATTERN, trimmed
from dealvault.schemas import BUSINESS_COLUMNS, NUMERIC_COLUMNS
from dealvault.sources.inputs import read_input
from dealvault.sources.workbook import read_rules

TEXT_OPERATORS = ["STARTS_WITH", "ENDS_WITH", "CONTAINS"]
RANGE_OPERATORS = ["GREATER_THAN", "LESS_THAN", "BETWEEN"]
# Ordered from cheapest and most selective to most expensive.
OPERATORS = ["EQUALS", "IN", *RANGE_OPERATORS, *TEXT_OPERATORS]
LIST_OPERATORS = ["IN", "BETWEEN"]


def clean_conditions(rules_df: DataFrame) -> DataFrame:
    """Return a normalised condition for each sheet row that has both a column and an operator.

    ``operands`` holds the single value, or the trimmed items of a list. ``fault`` holds the reason a
    condition cannot be evaluated. An invalid condition never affects other deals.
    """
    return rules_df.dropna(subset=["rule_column", "rule_operator"]).select(
        *_condition_columns()
    )


@cache
def _condition_columns() -> list[Column | str]:
    column = trimmed("rule_column")
    operator = upper(trimmed("rule_operator"))
    value = col("rule_value")
    items = transform(split(value, ","), trimmed)
    operands = when(operator.isin(LIST_OPERATORS), items).otherwise(array(value))
    is_numeric = column.isin(NUMERIC_COLUMNS)
    is_type_mismatch = when(is_numeric, operator.isin(TEXT_OPERATORS)).otherwise(
        operator.isin(RANGE_OPERATORS)
    )
    fault = (
        when(~operator.isin(OPERATORS), "unknown_operator")
        .when(~column.isin(BUSINESS_COLUMNS), "unknown_column")
        .when(value.isNull(), "null_value")
        .when(is_type_mismatch, "wrong_type")
        .when((operator == "BETWEEN") & (size(operands) != 2), "bad_value")
        .when(
            is_numeric
            & ~forall(operands, lambda operand: operand.rlike(NUMBER_PATTERN)),
            "bad_value",
        )
    )
    return [
        "deal_name",
        "seq",
        column.alias("rule_column"),
        operator.alias("rule_operator"),
        value,
        coalesce(upper(trimmed("logical_operator")), lit("AND")).alias(
            "logical_operator"
        ),
        operands.alias("operands"),
        fault.alias("fault"),
    ]


def rule_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each condition with its validation error, if any, and whether its whole deal is valid."""
    conditions_df = clean_conditions(read_rules(spark, data_dir)).drop("operands")
    return conditions_df.withColumn(
        "deal_sound", count("fault").over(Window.partitionBy("deal_name")) == 0
    )


def new_deal_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each deal as new (not yet staged), loaded, or retired (no longer in the workbook)."""
    conditions_df = clean_conditions(read_rules(spark, data_dir))
    staged_df = read_input(spark, data_dir, "stg_products")
    counts_df = (
        conditions_df.select("deal_name", lit(True).alias("is_rule"))
        .union(staged_df.select("deal_name", lit(False)))
        .groupBy("deal_name")
        .agg(
            count_if("is_rule").alias("conditions"),
            count_if(~col("is_rule")).alias("staged_rows"),
        )
    )
    status = (
        when(col("staged_rows") == 0, "new")
        .when(col("conditions") == 0, "retired")
        .otherwise("loaded")
    )
    return counts_df.select(
        "deal_name", status.alias("status"), "conditions", "staged_rows"
    )
