"""The stored coin table: loads write only the parts they touch, and listings read nothing else."""

import pytest
from pyspark.sql import functions as F

from tidemark.operators import listings

from helpers import coin, ts


def files_of(coins):
    return {file.removeprefix("file:") for file in coins.inputFiles()}


def coins_at(spark, times):
    rows = [("csv", f"id{i:03}", None if t is None else ts(t)) for i, t in enumerate(times)]
    found = spark.createDataFrame(rows, "source string, external_id string, last_updated timestamp")
    return found.select("*", *[F.lit(None).cast("string").alias(c) for c in listings.COIN if c not in found.columns])


def test_deep_pages_equal_plain_ones(spark):
    times = [f"2026-09-0{1 + i % 3}T0{i % 2}:00:0{i % 5}.{i % 4}00000" for i in range(60)]
    times += ["2026-09-02T01:00:01"] * 23 + ["1969-12-31T23:59:58.500000"] * 3 + [None] * 6
    coins = coins_at(spark, times).cache()
    whole = [(r.source, r.external_id) for r in coins.orderBy(*listings.newest_first()).collect()]
    for page in (1, 2, 5, 8, 12, 13, 14):
        got = listings.deep_page(coins, page, 7).orderBy("position").collect()
        start = (page - 1) * 7
        assert [(r.position, r.source, r.external_id) for r in got] == [
            (start + i, *key) for i, key in enumerate(whole[start : start + 7], 1)]
    assert listings.last_page(coins, 7).count() == len(times) % 7 == 1
    assert listings.last_page(coins.limit(0)).count() == 0
    with pytest.raises(ValueError):
        listings.deep_page(coins, 0)
