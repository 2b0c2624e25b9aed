"""Shared schemas and the constants that define the sources' record contracts."""

from __future__ import annotations

from pyspark.sql import types as T

# Source names, in load order; the position is the source rank used to break
# arrival ties across sources.
MARKET = "coingecko"
CSV = "csv"
FEED = "rss_feed"
SOURCE_ORDER = (MARKET, CSV, FEED)

NEWS_SYMBOL = "NEWS"
ENTITY_TYPE = "cryptocurrency"
PRIMARY_SOURCE = MARKET

# Top-level fields a market record is expected to carry (the registered market contract).
MARKET_EXPECTED_FIELDS = (
    "id", "symbol", "name", "current_price", "market_cap", "total_volume",
    "price_change_percentage_24h", "last_updated",
)
MARKET_SCHEMA_NAME = f"{MARKET}_schema"
REGISTERED_CONTRACTS = {MARKET_SCHEMA_NAME: MARKET_EXPECTED_FIELDS}

# Fields that each source's records are expected to carry.
SOURCE_FIELDS = {
    MARKET: MARKET_EXPECTED_FIELDS,
    CSV: ("id", "symbol", "name", "price", "market_cap", "volume_24h", "price_change_24h", "timestamp"),
    FEED: ("id", "url", "title", "content_text", "content_html", "date_published", "authors", "image"),
}

# Market record: required string fields, the timestamp field, optional measures.
MARKET_REQUIRED_STRINGS = ("id", "symbol", "name")
MARKET_TIME_FIELD = "last_updated"
MARKET_MEASURES = ("current_price", "market_cap", "total_volume", "price_change_percentage_24h")

# CSV record: required cells, the timestamp cell, optional measure cells.
CSV_REQUIRED_CELLS = ("id", "symbol", "name")
CSV_TIME_CELL = "timestamp"
CSV_MEASURES = ("price", "market_cap", "volume_24h", "price_change_24h")

# Feed item: required strings (date_published must also be an ISO date-time),
# optional strings, and the optional authors list.
FEED_REQUIRED_STRINGS = ("id", "url", "title", "date_published")
FEED_OPTIONAL_STRINGS = ("content_text", "content_html", "image")

# Stored column rules of the coin table: (precision, scale) per measure and the
# maximum length of the text columns, in code points.
MEASURE_TYPES = {
    "current_price": (20, 8),
    "market_cap": (30, 2),
    "volume_24h": (30, 2),
    "price_change_24h": (10, 4),
}
TEXT_LIMITS = {"external_id": 100, "symbol": 20, "name": 200}
MEASURES = tuple(MEASURE_TYPES)

# Known symbols and their canonical names, used to name new master entities.
KNOWN_SYMBOL_NAMES = {
    "BTC": "Bitcoin",
    "ETH": "Ethereum",
    "BNB": "Binance Coin",
    "XRP": "XRP",
    "ADA": "Cardano",
    "SOL": "Solana",
    "DOGE": "Dogecoin",
    "DOT": "Polkadot",
    "MATIC": "Polygon",
    "AVAX": "Avalanche",
}

# Drift thresholds: missing ratio above one half, extra ratio above three tenths,
# or any rename candidate scoring at least 0.7 counts as drift.
MISSING_RATIO_LIMIT = (1, 2)
EXTRA_RATIO_LIMIT = (3, 10)
RENAME_THRESHOLD = 0.7
DRIFT_SAMPLE_SIZE = 10

COIN_COLUMNS = (
    "source", "external_id", "symbol", "name", "current_price", "market_cap",
    "volume_24h", "price_change_24h", "last_updated",
)

COIN_SCHEMA = T.StructType([
    T.StructField("source", T.StringType(), False),
    T.StructField("external_id", T.StringType(), False),
    T.StructField("symbol", T.StringType(), False),
    T.StructField("name", T.StringType(), True),
    T.StructField("current_price", T.DecimalType(20, 8), True),
    T.StructField("market_cap", T.DecimalType(30, 2), True),
    T.StructField("volume_24h", T.DecimalType(30, 2), True),
    T.StructField("price_change_24h", T.DecimalType(10, 4), True),
    T.StructField("last_updated", T.TimestampType(), False),
])

# Landed tables and their columns.
LANDING_TABLES = {
    "market_pages": ("page_id", "batch_id", "page", "fetched_at", "status_code", "body"),
    "csv_lines": ("file_name", "line_no", "landed_at", "line"),
    "feed_pages": ("fetch_id", "fetched_at", "status_code", "body"),
    "run_events": ("event_id", "run_id", "source", "status", "records_processed", "records_failed",
                   "duration_seconds", "error_message", "started_at", "completed_at", "recorded_at"),
    "drift_logs": ("log_id", "source", "run_id", "schema_name", "confidence_score", "missing_fields",
                   "extra_fields", "fuzzy_matches", "warnings", "detected_at"),
    "etl_checkpoints": ("source", "last_cursor", "last_successful_run", "records_processed", "status",
                        "error_message", "updated_at"),
    "master_entities": ("canonical_symbol", "canonical_name", "entity_type", "primary_source",
                        "created_at", "updated_at"),
}
