"""Hash collision audit for the vault.

Hashes are 60 bits wide, so the first collision is expected at about a billion distinct inputs. Two
products or links with the same hash key would be silently merged.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    get,
    lit,
    posexplode,
)

from dealvault.functions.hashing import (
    HASHED_COLUMNS,
    HEX_DIGITS,
    hash_value,
    hashed_text,
)
from dealvault.sources.inputs import read_input


def hash_collision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report distinct staged inputs, observed collisions and expected collisions per hash type."""
    hash_inputs = posexplode(array(*map(hashed_text, HASHED_COLUMNS))).alias(
        "kind", "text"
    )
    input_count = count("*")
    return (
        read_input(spark, data_dir, "stg_products")
        .select(hash_inputs)
        .distinct()
        .groupBy(get(lit(list(HASHED_COLUMNS)), "kind").alias("hash_name"))
        .agg(
            input_count.alias("inputs"),
            (input_count - count_distinct(hash_value(col("text")))).alias("collisions"),
            (
                input_count.cast("double") * (input_count - 1) / 2 / 16**HEX_DIGITS
            ).alias("expected_collisions"),
        )
    )
