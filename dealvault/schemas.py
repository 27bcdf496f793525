"""Column groups and schema definitions shared across the warehouse."""

PRODUCT_ID = "product_base_id"

# The columns that describe one version of a product. Sorting by these columns, in this order and
# with nulls first, defines the "content order" used as the final tie-breaker.
BUSINESS_TYPES = {
    "product_base_id": "bigint",
    "product_name": "string",
    "product_description": "string",
    "category": "string",
    "brand": "string",
    "product_rating": "float",
    "product_image": "string",
    "shop_name": "string",
    "shop_link": "string",
    "revenue": "decimal(18,2)",
    "sale_month": "string",
    "price": "decimal(18,2)",
    "quantity": "bigint",
}
BUSINESS_COLUMNS = list(BUSINESS_TYPES)
TEXT_COLUMNS = [
    name for name, data_type in BUSINESS_TYPES.items() if data_type == "string"
]
NUMERIC_COLUMNS = [name for name in BUSINESS_COLUMNS if name not in TEXT_COLUMNS]

# Month-to-date sales measures, as opposed to descriptive product attributes.
MEASURE_COLUMNS = ["revenue", "sale_month", "quantity"]
ATTRIBUTE_COLUMNS = [
    name for name in BUSINESS_COLUMNS if name not in (PRODUCT_ID, *MEASURE_COLUMNS)
]

LINK = [PRODUCT_ID, "deal_name"]

# Upserts with equal values in these columns are treated as duplicates.
FINGERPRINT_COLUMNS = [PRODUCT_ID, "product_name", "price", "revenue", "sale_month"]

MESSAGE_ID = ["partition_id", "msg_offset"]
ARRIVAL_ORDER = ["msg_timestamp", *MESSAGE_ID]
CHANGE_ORDER = ["change_time", *ARRIVAL_ORDER]
LOG_ORDER = ["change_timestamp", "operation_type", *BUSINESS_COLUMNS]
STAGING_ORDER = ["load_date", "product_hash_diff", *BUSINESS_COLUMNS]

# Create, update and snapshot read events carry a product's new state; a delete removes the product.
UPSERT_OPERATIONS = ["c", "u", "r"]
DELETE_OPERATION = "d"
OPERATIONS = [*UPSERT_OPERATIONS, DELETE_OPERATION]

# Values of record_source.
INITIAL_LOAD = "initial_load"
CHANGE_FEED = "cdc_kafka"
CHANGE_FEED_DELETE = "cdc_kafka_delete"

# Placeholder deal name under which ledgers count deletes, since deletes bypass the deal rules.
NO_DEAL = "unknown"

# Data type for sums of monetary amounts.
AMOUNT_TOTAL_TYPE = "decimal(28,2)"

RULE_TYPES = {
    "deal_name": "string",
    "seq": "bigint",
    "rule_column": "string",
    "rule_operator": "string",
    "rule_value": "string",
    "logical_operator": "string",
}
STAGING_TYPES = {
    **BUSINESS_TYPES,
    "deal_name": "string",
    "load_date": "timestamp_ntz",
    "record_source": "string",
}
MESSAGE_TYPES = {
    "msg_key": "string",
    "msg_value": "string",
    "partition_id": "bigint",
    "msg_offset": "bigint",
    "msg_timestamp": "timestamp_ntz",
}

INPUT_TABLES = {
    "products": {
        **BUSINESS_TYPES,
        "created_at": "timestamp_ntz",
        "updated_at": "timestamp_ntz",
    },
    "product_changes_log": {
        **BUSINESS_TYPES,
        "operation_type": "string",
        "change_timestamp": "timestamp_ntz",
    },
    "stg_products": STAGING_TYPES,
    "deal_rules": RULE_TYPES,
    "deal_rules_next": RULE_TYPES,
    "cdc_messages": MESSAGE_TYPES,
    "cdc_corrections": {
        "correction_id": "bigint",
        "partition_id": "bigint",
        "msg_offset": "bigint",
        "msg_value": "string",
        "submitted_at": "timestamp_ntz",
    },
    "consumer_offsets": {
        "group_id": "string",
        "partition_id": "bigint",
        "committed_offset": "bigint",
        "commit_timestamp": "timestamp_ntz",
    },
}


def to_ddl(column_types: dict[str, str]) -> str:
    """Convert a column-to-type mapping into a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in column_types.items())
