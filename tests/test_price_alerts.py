"""Alerts over quotes made up here, read at once and page by page."""

import random
from datetime import timedelta

from tidemark.streaming.price_alerts import PriceAlerts

from helpers import coin, market_pages, ts

START = ts("2026-09-01T00:00:00")


def quoted(minute):
    return (START + timedelta(minutes=minute)).isoformat().replace("+00:00", "Z")


def made_up_pages(rng, n):
    """Pages in order of arrival, with late, repeated and unusable quotes."""
    pages = []
    for i in range(n):
        quotes = [coin(rng.choice("abc"), price=rng.choice([100.0, 105.0, 105.01, 95.0, 94.99, 0, None]),
                       updated=quoted(max(0, 3 * i + rng.randint(-9, 9)))) for _ in range(4)] + [coin(7, price=1.0), coin("d", updated="soon")]
        at = (START + timedelta(hours=i // 2)).replace(tzinfo=None).isoformat()
        pages.append((i, i // 3, i % 3 + 1, at, 500 if i % 7 == 6 else 200, quotes))
    return pages


def expected(pages):
    newest, alerts = {}, []
    for _, _, _, _, status, quotes in pages:
        for q in quotes if status == 200 else []:
            if q["id"] not in ("a", "b", "c") or not q["current_price"]:
                continue
            last = newest.get(q["id"])
            if last and q["last_updated"] <= last["last_updated"]:
                continue
            if last and abs(round(100 * q["current_price"]) - round(100 * last["current_price"])) * 20 > round(100 * last["current_price"]):
                alerts.append((q["id"], q["last_updated"], q["current_price"], last["last_updated"], last["current_price"]))
            newest[q["id"]] = q
    return sorted(alerts)


def test_stops_and_batch_sizes_change_nothing(spark, scratch):
    pages = made_up_pages(random.Random(5), 24)
    market_pages(spark, [*pages, pages[3]]).coalesce(1).write.parquet(f"{scratch}/whole/market_pages.parquet")
    found = {"whole": PriceAlerts(spark, f"{scratch}/whole", f"{scratch}/whole-state").run()}
    for low in range(0, 24, 8):  # lands bit by bit, with a new start each time
        for at in (low, low + 4):
            market_pages(spark, pages[at : at + 4] + pages[at : at + 1]).coalesce(1).write.mode("append").parquet(f"{scratch}/parts/market_pages.parquet")
        found["parts"] = PriceAlerts(spark, f"{scratch}/parts", f"{scratch}/parts-state").run(max_files_per_trigger=1)
    text = lambda t: t.isoformat() + "Z"
    for rows in found.values():
        got = rows.collect()
        assert sorted((r.external_id, text(r.quoted_at), float(r.price), text(r.previous_at), float(r.previous_price)) for r in got) == expected(pages)
        assert all(abs(r.change_pct - (float(r.price) / float(r.previous_price) - 1) * 100) < 1e-9 for r in got)
    assert len(expected(pages)) > 5
