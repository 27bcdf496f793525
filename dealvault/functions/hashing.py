"""Data Vault hash keys and hash diffs.

Hashes are computed from typed values, so a product hashes the same whether it comes from a batch
load or a CDC message, regardless of how the message formats its numbers.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    conv,
    lit,
    md5,
    sha2,
    struct,
    substring,
    to_json,
    unhex,
)

from dealvault.schemas import BUSINESS_COLUMNS, PRODUCT_ID, STAGING_TYPES

# Each hash is the first 15 hex digits (60 bits) of the MD5 of its columns, concatenated with "||".
HEX_DIGITS = 15
SEPARATOR = "||"
HASHED_COLUMNS = {
    "product_hash_key": [PRODUCT_ID],
    "deal_hash_key": ["deal_name"],
    "product_deal_hash_key": [PRODUCT_ID, "deal_name"],
    "product_hash_diff": ["product_name", "price", "revenue"],
    "revenue_hash_diff": ["revenue", "sale_month", "quantity"],
}
HASH_KEYS = ["product_hash_key", "deal_hash_key", "product_deal_hash_key"]
STAGED_HASHES = [*HASH_KEYS, "product_hash_diff"]


def hash_value(value: Column) -> Column:
    """Return the 60-bit vault hash of a value cast to string."""
    return conv(substring(md5(value.cast("string")), 1, HEX_DIGITS), 16, 10).cast(
        "bigint"
    )


def hashed_text(name: str) -> Column:
    """Build the input string for a hash in ``HASHED_COLUMNS``. Nulls become empty strings."""
    parts = (
        col(column).cast(STAGING_TYPES[column]).cast("string")
        for column in HASHED_COLUMNS[name]
    )
    return concat_ws(SEPARATOR, *(coalesce(part, lit("")) for part in parts))


@cache
def vault_hash(name: str) -> Column:
    """Return the expression for a hash in ``HASHED_COLUMNS``, aliased to ``name``."""
    return hash_value(hashed_text(name)).alias(name)


def with_hashes(rows: DataFrame, *names: str) -> DataFrame:
    """Add the named hash columns, skipping any that already exist."""
    existing_columns = set(rows.columns)
    return rows.select(
        "*", *(vault_hash(name) for name in names if name not in existing_columns)
    )


def content_digest() -> Column:
    """Return a 32-byte SHA-256 digest of all business columns for equality checks.

    Comparing digests instead of full rows avoids shuffling names and descriptions.
    """
    # Adding zero normalises -0.0 to 0.0, so equal ratings hash the same.
    rating = (col("product_rating") + 0.0).alias("product_rating")
    content = struct(
        *(rating if name == "product_rating" else name for name in BUSINESS_COLUMNS)
    )
    return unhex(sha2(to_json(content), 256))
