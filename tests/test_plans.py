"""Plan checks: pruned scans, pushed filters, no Python in the hot path, no single-task windows."""

from pyspark.sql import functions as F

from vitrine.operators import clean, marts
from vitrine.operators.ordering import surrogate_keys
from vitrine.plans.gold import build_star, star_for
from vitrine.sources.landing import read_bronze_businesses, read_bronze_sales, read_table, spread


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_marts_aggregate_before_joining(spark, small_dir):
    s = star_for(spark, small_dir)
    p = plan(marts.mart_monthly_revenue(s["fact_sales"], s["dim_time"]))
    assert "BroadcastHashJoin" in p or "BroadcastExchange" in p
    assert "ReadSchema: struct<date_key:int,valor:double>" in p
    join_at = p.index("BroadcastHashJoin") if "BroadcastHashJoin" in p else p.index("BroadcastExchange")
    assert "HashAggregate" in p[join_at:]


def test_no_python_evaluation_in_cleaning(spark, small_dir):
    p = plan(clean.clean_transactions(read_bronze_sales(spark, small_dir)))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF"):
        assert marker not in p


def test_first_row_dedup_limits_before_shuffle(spark):
    df = spark.range(0, 1000).select((F.col("id") % 10).cast("string").alias("k"), F.col("id").alias("ingest_order"))
    p = plan(clean.keep_first(df.repartition(4), "k"))
    assert "WindowGroupLimit" in p and "Partial" in p


def test_numbering_reads_the_stored_order_not_the_input(spark):
    df = spark.range(0, 3000).select((F.col("id") * 7 % 3001).alias("o"))
    p = plan(surrogate_keys(df, "o", "k", partitions=6))
    assert "Range (" not in p and "rangepartitioning" not in p
    # Only the offsets, one row per partition, go through a window.
    assert p.count("Window [") == 1 and "BroadcastHashJoin" in p


def test_fact_scan_reads_only_needed_columns(spark, small_dir):
    s = star_for(spark, small_dir)
    text = s["fact_sales"].groupBy("canal").agg(F.sum("valor"))._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<valor:double,canal:string>" in text


def test_star_build_sorts_shares_of_the_sales_not_input_splits(spark, small_dir, tmp_dir, monkeypatch):
    plans, real = [], clean.clean_transactions
    monkeypatch.setattr(clean, "clean_transactions", lambda bronze: plans.append(plan(real(bronze))) or real(bronze))
    build_star(spark, read_bronze_businesses(spark, small_dir), read_table(spark, small_dir, "txn_raw").repartition(8), tmp_dir)
    assert plans[0].count("Exchange ") == 1 and plans[0].index("Exchange ") > plans[0].rindex("Sort [")


def test_few_splits_are_spread_by_their_size(spark):
    assert "REPARTITION_BY_COL" in plan(spread(spark.range(0, 10, 1, 1), "id"))
