"""A noisy-OR classifier that stores its model as a DataFrame to scale with label and feature cardinality.

The predictive power of a feature (trait) for a label ranges from 0 to 1 and measures how far
P(label | feature) exceeds the label's prior. A product's features are treated as independent causes,
and the most probable label is predicted. Training only needs counts, and inference is a single join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expm1,
    log1p,
    struct,
    try_divide,
)

from dealvault.operators.joins import lookup
from dealvault.schemas import PRODUCT_ID
from dealvault.session import materialize

# Weaker features are ignored, which limits each feature to at most five labels.
MIN_PREDICTIVE_POWER = 0.2
# Pseudocount of unlabelled products added to each feature's total to down-weight rare features.
SMOOTHING = 2


def weight(power: Column) -> Column:
    """Convert predictive power to an additive log-space weight. Decimals keep sums order-independent."""
    return (-log1p(-power)).cast("decimal(8,6)").alias("weight")


def compute_label_priors(train_df: DataFrame) -> DataFrame:
    """Return each label's relative frequency in the training data as ``share``."""
    counts_df = materialize(train_df.groupBy("label").count())
    return counts_df.select(
        "label",
        (col("count") / counts_df.select(F.sum("count")).scalar()).alias("share"),
    )


def learn(train_df: DataFrame, priors_df: DataFrame) -> DataFrame:
    """Fit a ``weight`` for each predictive feature-label pair from the ``traits`` and ``label`` columns."""
    counts_df = (
        train_df.select(explode("traits").alias("trait"), "label")
        .groupBy("trait", "label")
        .count()
    )
    totals_df = counts_df.groupBy("trait").agg(F.sum("count").alias("seen"))
    count = col("count")
    total = col("seen")
    prior = col("share")
    power = coalesce(try_divide(count - total * prior, 1 - prior), count) / (
        total + SMOOTHING
    )
    return (
        lookup(
            lookup(counts_df, totals_df, ["trait"], "inner").filter(
                count >= total * MIN_PREDICTIVE_POWER
            ),
            priors_df,
            ["label"],
            "inner",
        )
        .filter(power >= MIN_PREDICTIVE_POWER)
        .select("trait", "label", weight(power))
    )


def predict(products_df: DataFrame, model_df: DataFrame) -> DataFrame:
    """Return a ``predicted`` label and a ``confidence`` below 1 for each product with a feature in the model."""
    features_df = products_df.select(PRODUCT_ID, explode("traits").alias("trait"))
    scores_df = (
        lookup(features_df, model_df, ["trait"], "inner")
        .groupBy(PRODUCT_ID, "label")
        .agg(F.sum("weight").alias("weight"))
    )
    max_score = F.max("weight").cast("double")
    return scores_df.groupBy(PRODUCT_ID).agg(
        F.max(struct("weight", "label"))["label"].alias("predicted"),
        (-expm1(-max_score) * max_score / F.sum("weight")).alias("confidence"),
    )
