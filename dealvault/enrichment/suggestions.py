"""Suggest products that are similar to a deal's members but do not match its rules.

To avoid pairwise product comparisons, each deal is summarised as a profile: the few features (traits)
that distinguish its members from the catalogue. Products are then joined to the profiles by feature.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_intersect,
    array_join,
    col,
    collect_list,
    count,
    desc,
    explode,
    log,
    row_number,
    sort_array,
    struct,
    when,
)

from dealvault.enrichment import traits
from dealvault.functions.text import normalise_label
from dealvault.operators.joins import lookup, semi_join
from dealvault.rules.book import RuleBook, with_rule_columns
from dealvault.rules.predicates import Dialect
from dealvault.schemas import LINK, PRODUCT_ID
from dealvault.session import materialize, materialize_with_count
from dealvault.sources.inputs import read_input
from dealvault.sources.products import read_current_products

# Minimum support among a deal's members, and minimum lift over the catalogue, for a feature to be
# included in the profile. The feature must also occur in at least two members.
MIN_MEMBER_SHARE = 0.1
MIN_LIFT = 2
# Minimum fraction of the profile's weight that a suggested product's features must cover.
MIN_SIMILARITY = 0.2


def build_deal_profiles(
    products_df: DataFrame, product_count: int, members_df: DataFrame
) -> DataFrame:
    """Return each deal's distinctive features, with ``weight`` and ``weight_without_brand`` each summing to 1.

    A feature is weighted by its contribution to the members' divergence from the catalogue.
    """
    member_features_df = members_df.join(
        products_df.select(PRODUCT_ID, "traits"), PRODUCT_ID
    )
    deal_sizes_df = member_features_df.groupBy("deal_name").agg(
        count("traits").alias("members")
    )
    baseline_df = (
        _explode_traits(products_df)
        .groupBy("trait")
        .agg((count("*") / product_count).alias("overall"))
    )
    support = col("count") / col("members")
    lift = col("count") / col("members") / col("overall")
    repeated_df = (
        _explode_traits(member_features_df)
        .groupBy("deal_name", "trait")
        .count()
        .filter(col("count") > 1)
    )
    frequent_df = lookup(repeated_df, deal_sizes_df, ["deal_name"], "inner").filter(
        support >= MIN_MEMBER_SHARE
    )
    weight = (support * log(lift)).cast("decimal(8,6)")
    weights = {
        "weight": weight,
        "weight_without_brand": when(~col("trait").startswith("brand:"), weight),
    }
    normalised_weights = (
        (expr / F.sum(expr).over(Window.partitionBy("deal_name"))).alias(name)
        for name, expr in weights.items()
    )
    return (
        lookup(frequent_df, baseline_df, ["trait"], "inner")
        .filter(lift >= MIN_LIFT)
        .select("deal_name", "trait", *normalised_weights)
    )


def find_similar_non_members(
    products_df: DataFrame, profiles_df: DataFrame, members_df: DataFrame, top: int
) -> DataFrame:
    """Return the ``top`` non-members per deal, ranked by the fraction of profile weight they match."""
    # Score unbranded listings on their other features, since a missing brand is a common reason for failing the rules.
    candidates_df = products_df.select(
        PRODUCT_ID, "traits", traits.known_brand().isNull().alias("unbranded")
    )
    rank = row_number().over(
        Window.partitionBy("deal_name").orderBy(desc("similarity"), PRODUCT_ID)
    )
    return (
        lookup(_explode_traits(candidates_df), profiles_df, ["trait"], "inner")
        .groupBy(*LINK)
        .agg(
            F.expr(
                "double(round(sum(if(unbranded, weight_without_brand, weight)), 4)) AS similarity"
            )
        )
        .filter(col("similarity") >= MIN_SIMILARITY)
        .join(members_df, LINK, "left_anti")
        .withColumn("suggestion_rank", rank)
        .filter(col("suggestion_rank") <= top)
    )


def with_explanations(
    suggestions_df: DataFrame,
    products_df: DataFrame,
    profiles_df: DataFrame,
    rule_book: RuleBook,
) -> DataFrame:
    """Add listing details, features shared with the deal and failed rule conditions to each suggestion."""
    features_by_weight = sort_array(collect_list(struct("weight", "trait")), asc=False)[
        "trait"
    ]
    listings_df = suggestions_df.join(
        semi_join(products_df, suggestions_df.select(PRODUCT_ID)), PRODUCT_ID
    )
    with_profile_df = listings_df.join(
        profiles_df.groupBy("deal_name").agg(features_by_weight.alias("profile")),
        "deal_name",
    )
    return with_rule_columns(
        with_profile_df, failed_seqs=rule_book.failures_of("deal_name", Dialect.BATCH)
    ).select(
        "deal_name",
        "suggestion_rank",
        PRODUCT_ID,
        "product_name",
        "category",
        "brand",
        "price",
        "similarity",
        array_join(array_intersect("profile", "traits"), "; ").alias("shared_traits"),
        "failed_seqs",
    )


def suggest_members(
    current_df: DataFrame, staged_df: DataFrame, rule_book: RuleBook, top: int
) -> DataFrame:
    """Suggest products for each deal in the rule book by similarity to its staged or rule-matched members."""
    features = traits.combine_traits(
        traits.words("name", "product_name"),
        traits.value("brand", traits.known_brand()),
        traits.value("category", normalise_label("category")),
        traits.value("shop", col("shop_name")),
        traits.bucketize_price(),
    )
    products_df, product_count = materialize_with_count(
        current_df.select("*", features)
    )
    staged_members_df = staged_df.select(*LINK).filter(
        array_contains(rule_book.names(), col("deal_name"))
    )
    members_df = materialize(
        rule_book.tag(products_df, Dialect.BATCH)
        .select(*LINK)
        .union(staged_members_df)
        .distinct()
    )
    profiles_df = materialize(
        build_deal_profiles(products_df, product_count, members_df)
    )
    return with_explanations(
        materialize(
            find_similar_non_members(products_df, profiles_df, members_df, top)
        ),
        products_df,
        profiles_df,
        rule_book,
    )


def deal_member_suggestions(
    spark: SparkSession, data_dir: str, top: int = 20
) -> DataFrame:
    """List products similar to each deal's members for review, with shared features and failed conditions."""
    staged_df = read_input(spark, data_dir, "stg_products")
    return suggest_members(
        read_current_products(spark, data_dir),
        staged_df,
        RuleBook.read(spark, data_dir),
        top,
    )


def _explode_traits(df: DataFrame) -> DataFrame:
    return df.withColumn("trait", explode("traits")).drop("traits")
