import json
import os
from datetime import datetime

import pytest

from vitrine.operators.quality import quality_before_after
from vitrine.sources import api, parquet_gold


def _pages(spark, pages):
    schema = ("extract_id long, endpoint string, page_offset long, page_limit int, http_status int, "
              "fetched_at timestamp_ntz, body string")
    return spark.createDataFrame(pages, schema)


def _body(start, n):
    return json.dumps([{"transaction_id": f"T{start + i}", "valor": None if i == 0 else str(i), "extra": "x"}
                       for i in range(n)])


def test_paged_scan_skips_failures_repeats_and_stops_on_short_page(spark):
    t = datetime(2025, 1, 1)
    pages = [
        (1, "transactions", 0, 3, 503, t, None),
        (1, "transactions", 0, 3, 200, t.replace(minute=1), _body(0, 3)),
        (1, "transactions", 3, 3, 200, t.replace(minute=2), _body(3, 3)),
        (1, "transactions", 3, 3, 200, t.replace(minute=3), _body(100, 3)),
        (1, "transactions", 6, 3, 200, t.replace(minute=4), _body(6, 2)),
        (1, "transactions", 9, 3, 200, t.replace(minute=5), _body(9, 3)),
        (2, "transactions", 0, 3, 200, t, _body(50, 3)),
        (2, "transactions", 3, 3, 200, t, "[]"),
    ]
    recs = api.paged_records(_pages(spark, pages), "transactions", ["transaction_id", "valor", "canal"]).collect()
    got = sorted((r["extract_id"], r["pos"], r["transaction_id"]) for r in recs)
    assert got == [(1, i, f"T{i}") for i in range(8)] + [(2, i, f"T{50 + i}") for i in range(3)]
    assert all(r["canal"] is None for r in recs)
    assert {r["valor"] for r in recs if r["pos"] in (0, 3)} == {None}


def test_gold_parquet_prunes_months(spark, tmp_dir):
    fact = spark.createDataFrame([(1, 20240105, 1.0), (2, 20240210, 2.0)], "sale_key long, date_key int, valor double")
    other = spark.createDataFrame([(1,)], "k int")
    tables = {n: other for n in parquet_gold.GOLD_TABLES}
    tables["fact_sales"] = fact
    parquet_gold.write_gold(tables, tmp_dir)
    back = parquet_gold.read_gold(spark, tmp_dir)["fact_sales"]
    assert sorted(back.columns) == sorted(fact.columns)
    month = parquet_gold.read_fact_month(spark, tmp_dir, 2024, 2)
    assert [r["sale_key"] for r in month.collect()] == [2]
    plan = month._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan
