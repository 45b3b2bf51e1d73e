"""Column contracts of the lake tables and the one function that applies them.

Every event table starts with the same seven-column envelope.  Conforming casts
the contract's columns in place -- ids and attributes to text, the three time
columns to ``timestamp`` -- and passes any other column through with its type
and position, so a new source column reaches the lake untouched.  Conforming is
idempotent: a conformed table conforms to itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Envelope columns shared by the four event tables.
ENVELOPE_TEXT = ("id", "ref_id", "track_id", "session_id")
ENVELOPE_TIME = ("timestamp", "data_date", "effective_date")

# Table-specific columns that the lake stores as text.
TABLE_TEXT_COLUMNS: dict[str, tuple[str, ...]] = {
    "product_info": (
        "event_id", "interaction_type", "site_number", "type", "r42_product_brand",
        "r42_product_name", "r42_price_option", "user_agent", "url", "r42_price",
        "r42_product_size", "r42_product_id", "r42_product_colour"),
    "page_view": (
        "event_id", "interaction_type", "site_number", "type", "keywords", "cx_id", "url",
        "site", "category", "content", "sub_category1", "sub_category2", "language",
        "channel", "cart_product_lists", "private_id2", "utm_source", "utm_medium",
        "utm_term", "referrer_url", "name", "utm_campaign"),
    "conversion": (
        "event_id", "interaction_type", "site_number", "type", "r42_product_size",
        "r42_product_price", "r42_product_status", "r42_product_name",
        "r42_product_duration", "r42_product_id", "r42_product_brand", "r42_product_lists",
        "r42_payment_status", "r42_page_type", "r42_total_price", "r42_order_id",
        "r42_payment_method_type", "r42_payment_method_brand"),
    "event_performance": (
        "site_id", "engagement_type", "event_type", "ad_id", "line_item_id", "au_id",
        "creative_id", "content_name", "content_ids", "content_category", "partner_name",
        "content_subcategory2", "action", "currency", "content_subcategory", "order_id",
        "value", "bucket_size"),
}

# Columns of the identity feed read as text.
IDENTITY_TEXT_COLUMNS = ("trackId", "partnerNumber", "partnerCookie")


class ContractError(ValueError):
    """A table has no contract, or lacks a column its contract requires."""


def contract_columns(table: str) -> tuple[tuple[str, ...], tuple[str, ...]]:
    """(text columns, timestamp columns) of a table's contract."""
    if table not in TABLE_TEXT_COLUMNS:
        raise ContractError(f"no column contract for table {table!r}")
    return ENVELOPE_TEXT + TABLE_TEXT_COLUMNS[table], ENVELOPE_TIME


def conform_columns(df: DataFrame, text: tuple[str, ...], time: tuple[str, ...] = ()) -> DataFrame:
    """Cast ``text`` columns to string and ``time`` columns to timestamp, in
    place, in a single projection; other columns pass through."""
    missing = [c for c in (*text, *time) if c not in df.columns]
    if missing:
        raise ContractError(f"missing contract columns: {', '.join(missing)}")
    text_set, time_set = set(text), set(time)
    out = []
    for name in df.columns:
        c = F.col(f"`{name}`")
        if name in text_set:
            c = c.cast("string")
        elif name in time_set:
            c = c.try_cast("timestamp")
        out.append(c.alias(name))
    return df.select(*out)


def conform(df: DataFrame, table: str) -> DataFrame:
    """Apply a table's column contract (see module docstring)."""
    text, time = contract_columns(table)
    return conform_columns(df, text, time)


def conform_envelope(df: DataFrame) -> DataFrame:
    return conform_columns(df, ENVELOPE_TEXT, ENVELOPE_TIME)


def conform_product_info(df: DataFrame) -> DataFrame:
    return conform(df, "product_info")


def conform_page_view(df: DataFrame) -> DataFrame:
    return conform(df, "page_view")


def conform_conversion(df: DataFrame) -> DataFrame:
    return conform(df, "conversion")


def conform_event_performance(df: DataFrame) -> DataFrame:
    return conform(df, "event_performance")


def conform_identity(df: DataFrame) -> DataFrame:
    return conform_columns(df, IDENTITY_TEXT_COLUMNS)
