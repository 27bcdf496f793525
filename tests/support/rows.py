"""Builders for input rows. All names, text and figures are synthetic test data."""

import json
import uuid
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow
import pyarrow.parquet

from dealvault.functions.times import EPOCH
from dealvault.schemas import BUSINESS_COLUMNS, INPUT_TABLES, to_ddl

ARROW_TYPES = {
    "bigint": pyarrow.int64(),
    "string": pyarrow.string(),
    "float": pyarrow.float32(),
    "decimal(18,2)": pyarrow.decimal128(18, 2),
    "timestamp_ntz": pyarrow.timestamp("us"),
}
BASE_TIME = datetime(2025, 5, 10)


def at_minute(minute):
    return BASE_TIME + timedelta(minutes=minute)


def product(product_id=1, **columns):
    """Build a product row covering the source, change log and staging schemas."""
    row = {
        "product_base_id": product_id,
        "product_name": "Mint soap",
        "product_description": "A bar.",
        "category": "Body Care",
        "brand": "Quenzo",
        "product_rating": 4.5,
        "product_image": None,
        "shop_name": "Corner shop",
        "shop_link": None,
        "revenue": 100,
        "sale_month": "2025-05",
        "price": 10,
        "quantity": 10,
        "operation_type": "u",
        "deal_name": "Soap",
        "record_source": "cdc_kafka",
        **dict.fromkeys(
            ["created_at", "updated_at", "change_timestamp", "load_date"], BASE_TIME
        ),
        **columns,
    }
    return row | {
        name: Decimal(row[name]).quantize(Decimal("0.01"))
        for name in ("revenue", "price")
    }


def rule(deal_name, seq, column, operator, value, connector="AND"):
    return dict(
        zip(
            INPUT_TABLES["deal_rules"],
            (deal_name, seq, column, operator, value, connector),
        )
    )


def record(row):
    """Convert a row to a CDC message record, serializing decimal amounts as strings."""
    epoch_ms = (row["change_timestamp"] - EPOCH) // timedelta(milliseconds=1)
    return json.loads(
        json.dumps({name: row[name] for name in BUSINESS_COLUMNS}, default=str)
    ) | {"change_timestamp": epoch_ms}


def envelope(row):
    op = row["operation_type"]
    return json.dumps({"op": op, "before" if op == "d" else "after": record(row)})


def make_message(offset, value, arrival=None, partition=0, key=None):
    """Build a CDC message from a raw payload or from a row, which is wrapped in an envelope.

    By default, consecutive offsets arrive one minute apart.
    """
    payload = envelope(value) if isinstance(value, dict) else value
    return dict(
        zip(
            INPUT_TABLES["cdc_messages"],
            (key, payload, partition, offset, arrival or at_minute(offset)),
        )
    )


def make_correction(correction_id, offset, value, submitted_at=None, partition=0):
    """Build a correction that replaces a message's payload.

    By default, corrections are submitted one minute apart, a day after the messages.
    """
    payload = envelope(value) if isinstance(value, dict) else value
    fields = (
        correction_id,
        partition,
        offset,
        payload,
        submitted_at or at_minute(1440 + correction_id),
    )
    return dict(zip(INPUT_TABLES["cdc_corrections"], fields))


def commit(group, partition, offset, time=BASE_TIME):
    return dict(zip(INPUT_TABLES["consumer_offsets"], (group, partition, offset, time)))


def make_arrow_table(table, rows):
    schema = pyarrow.schema(
        {name: ARROW_TYPES[dtype] for name, dtype in INPUT_TABLES[table].items()}
    )
    return pyarrow.Table.from_pylist(list(rows), schema)


def make_df(spark, table, rows):
    return spark.createDataFrame(
        make_arrow_table(table, rows), to_ddl(INPUT_TABLES[table])
    )


def append_inputs(data_dir, **tables):
    """Append the given rows to each input table as one new Parquet file."""
    for table, rows in tables.items():
        table_dir = Path(data_dir, f"{table}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        pyarrow.parquet.write_table(
            make_arrow_table(table, rows), table_dir / f"{uuid.uuid4().hex}.parquet"
        )


def write_inputs(data_dir, **tables):
    """Write the given rows to an input directory and return its path. Unspecified tables are created empty."""
    append_inputs(data_dir, **dict.fromkeys(INPUT_TABLES, ()) | tables)
    return str(data_dir)
