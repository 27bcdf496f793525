"""Predict a product's category and brand from its other listing attributes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, pmod, struct

from dealvault.enrichment import traits
from dealvault.enrichment.classifier import compute_label_priors, learn, predict, weight
from dealvault.functions.text import normalise_label
from dealvault.schemas import PRODUCT_ID
from dealvault.session import materialize
from dealvault.sources.products import read_current_products

# Products are assigned to folds by id modulo this value. One fold is held out at a time.
NUM_FOLDS = 5
# Predictive power of a known brand appearing in the product name, even if the brand is rare.
MENTION_PREDICTIVE_POWER = 0.98


def category_enrichment(spark: SparkSession, data_dir: str, fold: int = 0) -> DataFrame:
    """Return the listed and predicted category of each product in a fold, training on the other folds."""
    features = traits.combine_traits(
        traits.words("name", "product_name"),
        traits.extract_bigrams("name", "product_name"),
        traits.words("description", "product_description"),
        traits.value("brand", traits.known_brand()),
        traits.bucketize_price(),
    )
    products_df = _read_labelled_products(
        spark, data_dir, normalise_label("category"), features
    )
    train_df = products_df.filter(~_is_in_fold(fold))
    holdout_df = products_df.filter(_is_in_fold(fold))
    priors_df = compute_label_priors(train_df)
    majority_class = priors_df.select(F.max(struct("share", "label"))).scalar()
    return holdout_df.join(
        predict(holdout_df, learn(train_df, priors_df)), PRODUCT_ID, "left"
    ).select(
        PRODUCT_ID,
        col("label").alias("filed_category"),
        coalesce("predicted", majority_class["label"]).alias("predicted_category"),
        coalesce("confidence", majority_class["share"]).alias("confidence"),
    )


def brand_enrichment(spark: SparkSession, data_dir: str, fold: int = 0) -> DataFrame:
    """Predict brands for unbranded products and, for evaluation, for one held-out fold."""
    features = traits.combine_traits(
        traits.words("name", "product_name"),
        traits.extract_bigrams("name", "product_name"),
        traits.value("category", normalise_label("category")),
        traits.value("shop", col("shop_name")),
    )
    products_df = _read_labelled_products(
        spark, data_dir, traits.known_brand(), features
    )
    is_target = col("label").isNull() | _is_in_fold(fold)
    train_df = products_df.filter(~is_target)
    targets_df = products_df.filter(is_target)
    priors_df = compute_label_priors(train_df)
    mentions_df = priors_df.select(
        explode(traits.value("name", col("label"))),
        "label",
        weight(lit(MENTION_PREDICTIVE_POWER)),
    )
    return targets_df.join(
        predict(targets_df, learn(train_df, priors_df).union(mentions_df)),
        PRODUCT_ID,
        "left",
    ).select(
        PRODUCT_ID,
        col("label").alias("known_brand"),
        col("predicted").alias("predicted_brand"),
    )


def _read_labelled_products(
    spark: SparkSession, data_dir: str, label: Column, features: Column
) -> DataFrame:
    return materialize(
        read_current_products(spark, data_dir).select(
            PRODUCT_ID, label.alias("label"), features
        )
    )


def _is_in_fold(fold: int) -> Column:
    return pmod(PRODUCT_ID, lit(NUM_FOLDS)) == fold
