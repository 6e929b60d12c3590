"""Loads, streams and written tables stopped half-way, started again, and extended by later deliveries."""

import os

import pytest
from pyspark.sql import functions as F

from vitrine.operators.clean import clean_transactions
from vitrine.plans import gold
from vitrine.sources.landing import read_bronze_sales, read_table
from vitrine.streaming import sales


class Stopped(Exception):
    pass


def stop_at(monkeypatch, module, name, call):
    """Let ``module.name`` fail half-way through its call number ``call``, leaving an incomplete folder."""
    real, calls = getattr(module, name), []

    def broken(df, path):
        calls.append(path)
        if len(calls) == call:
            df.limit(1).write.parquet(f"{path}/v000099")
            os.remove(f"{path}/v000099/_SUCCESS")
            raise Stopped
        return real(df, path)

    monkeypatch.setattr(module, name, broken)


def fact_rows(df):
    return sorted(tuple(r) for r in df.select("transaction_id", "business_id", "business_key", "date_key", "valor").collect())


@pytest.fixture(scope="module")
def whole_fact(spark, small_dir):
    star = gold.star_for(spark, small_dir)
    return fact_rows(star["fact_sales"].join(star["clean_transactions"].select("transaction_id", "business_id"), "transaction_id"))


def test_stream_of_loads_cut_into_files_in_any_order(spark, small_dir, tmp_dir, monkeypatch):
    raw = read_table(spark, small_dir, "txn_raw")
    source, out, checkpoint = (os.path.join(tmp_dir, n) for n in ("in", "out", "checkpoint"))
    parts = raw.withColumn("part", F.pmod(F.hash("ingest_order"), F.lit(3)))
    for k in range(3):
        parts.where(F.col("part") == k).drop("part").coalesce(1).write.parquet(os.path.join(source, f"d{k}"))
    with monkeypatch.context() as patch:
        stop_at(patch, sales, "write_version", 4)
        with pytest.raises(Exception, match="Stopped"):
            sales.run_sales_stream(spark, os.path.join(source, "*"), raw.schema, out, checkpoint)
    sales.run_sales_stream(spark, os.path.join(source, "*"), raw.schema, out, checkpoint)
    expected = clean_transactions(read_bronze_sales(spark, small_dir)).select("transaction_id", "data_venda", "valor").collect()
    got = sales.clean_sales_table(spark, out).select("transaction_id", "data_venda", "valor").collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, expected))
    days = {}
    for r in expected:
        days.setdefault(r.data_venda.date(), []).append(r.valor)
    daily = {r.dia: r for r in sales.daily_kpis_table(spark, out).collect()}
    assert {d: r.qtd_vendas for d, r in daily.items()} == {d: len(v) for d, v in days.items()}
    assert all(abs(daily[d].receita - sum(v)) < 0.01 for d, v in days.items())


def test_batches_compare_only_repeated_sales(spark, small_dir, tmp_dir):
    raw = read_table(spark, small_dir, "txn_raw")
    for k in range(2):
        sales.process_batch(spark, tmp_dir, raw.where(F.col("ingest_order") % 2 == k), k)
    table = sales.clean_sales_table(spark, tmp_dir)
    expected = clean_transactions(read_bronze_sales(spark, small_dir)).select("transaction_id", "valor").collect()
    assert sorted(map(tuple, table.select("transaction_id", "valor").collect())) == sorted(map(tuple, expected))
    # Sales of one batch are read as stored; only those that both batches brought are grouped.
    moved = table.where("valor is not null")._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" not in moved and "LeftAnti" in moved


def test_new_landing_files_lead_to_a_new_star(spark, small_dir, tmp_dir):
    read_table(spark, small_dir, "biz_raw").write.parquet(os.path.join(tmp_dir, "biz_raw.parquet"))
    raw, target = read_table(spark, small_dir, "txn_raw"), os.path.join(tmp_dir, "txn_raw.parquet")
    raw.where("ingest_order % 2 = 0").write.parquet(target)
    before = gold.star_for(spark, tmp_dir)["fact_sales"].count()
    raw.where("ingest_order % 2 = 1").write.mode("append").parquet(target)
    assert gold.star_for(spark, tmp_dir)["fact_sales"].count() > before
