"""Declared schemas of the raw export and of the layers built from it."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _s(*fields: StructField) -> StructType:
    return StructType(list(fields))


def _f(name: str, dtype) -> StructField:
    return StructField(name, dtype, True)


# Only the raw fields the jobs read.  Reading with this schema ignores every
# other field of the export, and Parquet column pruning skips them on disk.
RAW_EVENT_SCHEMA = _s(
    _f("event_date", StringType()),
    _f("event_timestamp", LongType()),
    _f("event_name", StringType()),
    _f(
        "event_params",
        ArrayType(
            _s(
                _f("key", StringType()),
                _f("value", _s(_f("string_value", StringType()), _f("int_value", LongType()))),
            )
        ),
    ),
    _f("user_pseudo_id", StringType()),
    _f("ecommerce", _s(_f("transaction_id", StringType()), _f("purchase_revenue_in_usd", DoubleType()))),
    _f(
        "items",
        ArrayType(
            _s(
                _f("item_id", StringType()),
                _f("item_name", StringType()),
                _f("item_category", StringType()),
                _f("price_in_usd", DoubleType()),
                _f("quantity", LongType()),
                _f("item_revenue_in_usd", DoubleType()),
            )
        ),
    ),
    _f("traffic_source", _s(_f("source", StringType()), _f("medium", StringType()), _f("name", StringType()))),
    _f(
        "device",
        _s(
            _f("category", StringType()),
            _f("operating_system", StringType()),
            _f("web_info", _s(_f("browser", StringType()))),
        ),
    ),
    _f("geo", _s(_f("country", StringType()), _f("city", StringType()))),
)

# The flat staging table: one row per hit, 20 typed columns.
STAGED_EVENT_COLUMNS = [
    ("event_date", "string"),
    ("event_timestamp", "timestamp"),
    ("event_name", "string"),
    ("user_pseudo_id", "string"),
    ("session_id", "bigint"),
    ("session_number", "bigint"),
    ("page_location", "string"),
    ("page_title", "string"),
    ("engagement_time_msec", "bigint"),
    ("session_engaged", "string"),
    ("transaction_id", "string"),
    ("revenue_usd", "double"),
    ("traffic_source", "string"),
    ("traffic_medium", "string"),
    ("traffic_campaign", "string"),
    ("device_category", "string"),
    ("operating_system", "string"),
    ("browser", "string"),
    ("country", "string"),
    ("city", "string"),
]
STAGED_EVENT_DDL = ", ".join(f"{n} {t}" for n, t in STAGED_EVENT_COLUMNS)

# Session attributes resolved per session as the greatest value (binary order).
SESSION_ATTRIBUTES = [
    "traffic_source",
    "traffic_medium",
    "traffic_campaign",
    "device_category",
    "operating_system",
    "browser",
    "country",
    "city",
]

# The five purchase-funnel steps, in funnel order.
FUNNEL_STEPS = ["session_start", "view_item", "add_to_cart", "begin_checkout", "purchase"]

SESSION_KEY = ["user_pseudo_id", "session_id"]
