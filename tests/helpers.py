"""Builders of small landed tables for tests."""

from __future__ import annotations

import json
from datetime import datetime, timezone

UTC = timezone.utc


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def market_pages(spark, pages):
    """pages: (page_id, batch_id, page, fetched_at text, status, body: list | str)."""
    rows = [(pid, b, p, ts(t), st, body if isinstance(body, str) else json.dumps(body))
            for pid, b, p, t, st, body in pages]
    return spark.createDataFrame(rows, "page_id bigint, batch_id bigint, page int, fetched_at timestamp, "
                                       "status_code int, body string")


def csv_lines(spark, files):
    """files: {file_name: [line, ...]} landed at one time."""
    rows = [(f, i + 1, ts("2026-10-01T00:00:00"), line) for f, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, landed_at timestamp, line string")


def feed_pages(spark, fetches):
    """fetches: (fetch_id, fetched_at text, status, body: dict | str)."""
    rows = [(fid, ts(t), st, body if isinstance(body, str) else json.dumps(body)) for fid, t, st, body in fetches]
    return spark.createDataFrame(rows, "fetch_id bigint, fetched_at timestamp, status_code int, body string")


def coin(id_, symbol="btc", name="Bitcoin", price=45000.0, cap=850000000000, vol=28000000000, change=2.5,
         updated="2025-12-08T10:00:00Z", **extra):
    rec = {"id": id_, "symbol": symbol, "name": name, "current_price": price, "market_cap": cap,
           "total_volume": vol, "price_change_percentage_24h": change, "last_updated": updated}
    rec.update(extra)
    return {k: v for k, v in rec.items() if v is not ...}
