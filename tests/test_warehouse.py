import os
from datetime import datetime

from pyspark.sql import functions as F

from vitrine.operators import star
from vitrine.operators.clean import clean_businesses
from vitrine.operators.joins import estimated_bytes, lookup_join
from vitrine.operators.ordering import surrogate_keys
from vitrine.operators.star import dim_business, dim_category, fact_sales
from vitrine.plans import warehouse as w
from vitrine.plans.gold import star_for
from vitrine.sources.landing import read_bronze_sales, read_table
from vitrine.streaming import sales as stream_sales

from test_clean import businesses


def test_create_reset_and_run_log(spark, tmp_dir):
    wh = w.Warehouse(spark, tmp_dir)
    wh.create()
    assert {r["tabela"]: r["registros"] for r in wh.counts().collect()} == {n: 0 for n in w.WAREHOUSE_TABLES}
    w.append_run_log(wh, "carga", "OK", 1234, 12.346, "x" * 600, now=datetime(2025, 1, 2, 3, 4, 5))
    w.append_run_log(wh, "carga", None, None, None, None)
    log = wh.read("pipeline_executions").orderBy("execution_id").collect()
    assert [r["execution_id"] for r in log] == [1, 2]
    assert log[0]["duracao_seg"] == 12.35 and len(log[0]["detalhes"]) == 500
    assert log[0]["data_execucao"] == "2025-01-02 03:04:05"
    wh.create()
    assert wh.read("pipeline_executions").count() == 2
    wh.create(reset=True)
    assert wh.read("pipeline_executions").count() == 0


def test_dimension_is_insert_only(spark, tmp_dir):
    wh = w.Warehouse(spark, tmp_dir)
    wh.create()
    first = clean_businesses(businesses(spark, [(1, "B1", "alfa", None, "SP", None), (2, "B2", "beta", None, "SP", None)]))
    wh.replace("dim_business", dim_business(first, dim_category(first)))
    second = clean_businesses(businesses(spark, [(3, "B3", "gama", None, "RJ", None), (4, "B1", "alfa renamed", None, "SP", None)]))
    batch = dim_business(second, dim_category(second))
    assert w.insert_new_rows(wh, "dim_business", batch, "business_id", "business_key")
    assert not w.insert_new_rows(wh, "dim_business", batch, "business_id", "business_key")
    got = {r["business_id"]: (r["business_key"], r["nome"]) for r in wh.read("dim_business").collect()}
    assert got == {"B1": (1, "Alfa"), "B2": (2, "Beta"), "B3": (3, "Gama")}


def test_empty_batch_keeps_fact(spark, small_dir, tmp_dir):
    wh = w.Warehouse(spark, tmp_dir)
    wh.create()
    s = star_for(spark, small_dir)
    wh.replace("dim_business", s["dim_business"])
    kept = s["clean_transactions"]
    assert w.refresh_fact(wh, kept, "b1")
    before = wh.read("fact_sales").count()
    assert not w.refresh_fact(wh, kept.limit(0), "b2")
    assert wh.read("fact_sales").count() == before == kept.count()


def test_conform_schema_kinds(spark):
    df = spark.createDataFrame([(1, 2.0, 2.5, datetime(2020, 1, 2), True)],
                               "business_key long, num_funcionarios double, categoria_key double, "
                               "data_abertura timestamp_ntz, x boolean")
    r = w.conform_schema(df, "dim_business").first()
    assert (r["business_key"], r["num_funcionarios"], r["categoria_key"], r["data_abertura"], r["x"]) == (
        1, 2, None, "2020-01-02", "true")


def test_stream_equals_batch_cleaning_across_restart(spark, small_dir, tmp_dir):
    raw = read_table(spark, small_dir, "txn_raw")
    stamps = sorted(r[0] for r in raw.select("data_ingestao").distinct().collect())
    cut = stamps[len(stamps) // 2]
    src, out, ckpt = (os.path.join(tmp_dir, n) for n in ("in", "out", "ckpt"))
    raw.where(F.col("data_ingestao") <= cut).coalesce(1).write.parquet(os.path.join(src, "a"))
    stream_sales.run_sales_stream(spark, os.path.join(src, "*"), raw.schema, out, ckpt)
    raw.where(F.col("data_ingestao") > cut).coalesce(1).write.parquet(os.path.join(src, "b"))
    stream_sales.run_sales_stream(spark, os.path.join(src, "*"), raw.schema, out, ckpt)
    got = sorted(tuple(r) for r in stream_sales.clean_sales_table(spark, out).select("transaction_id", "valor").collect())
    from vitrine.operators.clean import clean_transactions
    exp = sorted(tuple(r) for r in clean_transactions(read_bronze_sales(spark, small_dir)).select("transaction_id", "valor").collect())
    assert got == exp
    daily = {r["dia"]: r["qtd_vendas"] for r in stream_sales.daily_kpis_table(spark, out).collect()}
    assert sum(daily.values()) == len(exp)


def test_fact_keys_resolve_against_stored_dimension(spark, small_dir, tmp_dir):
    s = star_for(spark, small_dir)
    wh = w.Warehouse(spark, tmp_dir)
    wh.create()
    shifted = s["dim_business"].withColumn("business_key", F.col("business_key") + 100)
    wh.replace("dim_business", shifted)
    w.refresh_fact(wh, s["clean_transactions"], "b")
    keys = {r[0] for r in wh.read("fact_sales").select("business_key").distinct().collect()}
    assert min(keys) > 100
    assert fact_sales(s["clean_transactions"], s["dim_business"], "b").count() == wh.read("fact_sales").count()


def test_fact_is_not_shuffled_for_its_business_keys(spark, small_dir, tmp_dir, monkeypatch):
    s = star_for(spark, small_dir)
    wh = w.Warehouse(spark, tmp_dir)
    wh.create()
    wh.replace("dim_business", s["dim_business"].withColumn("business_key", F.col("business_key") + 100))
    sizes = []

    def recorded(fact, dim, *args):
        sizes.append(estimated_bytes(dim))
        return lookup_join(fact, dim, *args)

    monkeypatch.setattr(w, "lookup_join", recorded)
    assert w.replace_fact(wh, s["fact_sales"], s["dim_business"], "b")
    # The keys count by what they take, not by the product of the two tables they come from.
    assert max(sizes) <= 2 * estimated_bytes(s["dim_business"])
    keys = {r[0]: r[1] for r in s["fact_sales"].select("sale_key", "business_key").collect()}
    assert {r[0]: r[1] - 100 for r in wh.read("fact_sales").select("sale_key", "business_key").collect()} == keys


def test_only_the_columns_of_the_fact_are_sorted(spark, small_dir, monkeypatch):
    s = star_for(spark, small_dir)
    moved = []

    def recorded(df, *args, **kwargs):
        moved.extend(df.columns)
        return surrogate_keys(df, *args, **kwargs)

    monkeypatch.setattr(star, "surrogate_keys", recorded)
    assert fact_sales(s["clean_transactions"], s["dim_business"], "b").count() == s["clean_transactions"].count()
    assert "transaction_id" in moved and "data_ingestao" not in moved
