"""Extract the features (traits) used to compare products, encoded as ``kind:value`` strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    concat,
    floor,
    lit,
    log2,
    lower,
    regexp_extract_all,
    transform,
    when,
)

from dealvault.functions.text import normalise_label

NO_BRAND_VALUES = ["", "no brand"]
WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def known_brand() -> Column:
    """Return the trimmed, lowercased brand, or null if the listing is unbranded."""
    return when(
        ~normalise_label("brand").isin(NO_BRAND_VALUES), normalise_label("brand")
    )


def value(kind: str, column: Column) -> Column:
    """Return a single-feature array, or an empty array if the value is null."""
    return array_compact(array(concat(lit(f"{kind}:"), column)))


def words(kind: str, text_col: str) -> Column:
    """Return one feature per word in the text column."""
    return _found(kind, text_col, f"({WORD_PATTERN})")


def extract_bigrams(kind: str, text_col: str) -> Column:
    """Return one feature per word bigram, since most Vietnamese terms are written as two words."""
    return _found(
        kind,
        text_col,
        rf"(?<![\p{{L}}\p{{M}}\p{{N}}])(?=({WORD_PATTERN} {WORD_PATTERN}))",
    )


def bucketize_price() -> Column:
    """Return a price bucket feature, with bucket boundaries at powers of two."""
    return value("price from", F.pow(2, floor(log2("price"))).cast("bigint"))


def combine_traits(*features: Column) -> Column:
    return array_distinct(concat(*features)).alias("traits")


def _found(kind: str, text_col: str, pattern: str) -> Column:
    matches = regexp_extract_all(lower(text_col), lit(pattern))
    return transform(matches, lambda term: concat(lit(f"{kind}:"), term))
