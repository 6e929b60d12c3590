"""Jobs for data stewards over the landing tables: what to repair at the source, and what changed there."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators import stewardship
from vitrine.plans import reference_sql as ref
from vitrine.plans.gold import star_for
from vitrine.schemas import ORDER
from vitrine.session import scratch_path
from vitrine.sources.files import write_version
from vitrine.sources.landing import read_bronze_businesses, read_bronze_sales


def save_rejects(bronze_biz: DataFrame, bronze_txn: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Store every raw row that cleaning removes, with all its fields and ``motivo``, below ``root``.

    Returns all removed rows (tabela, id, ingest_order, motivo) and their number
    per table and reason.
    """
    spark = bronze_biz.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        return spark.read.parquet(write_version(df, os.path.join(root, name)))

    biz, txn = (stored(df.withColumn("_row", F.monotonically_increasing_id()), name)
                for df, name in ((bronze_biz, "raw_businesses"), (bronze_txn, "raw_transactions")))
    removed = {"businesses": (stewardship.business_removals(biz), "business_id"),
               "transactions": (stewardship.sale_removals(txn, biz), "transaction_id")}
    parts = [stored(df.where("motivo is not null").drop("_row"), f"removed_{name}").select(
        F.lit(name).alias("tabela"), F.col(key).alias("id"), ORDER, "motivo") for name, (df, key) in removed.items()]
    rows = parts[0].unionByName(parts[1])
    counts = spark.read.parquet(write_version(
        rows.groupBy("tabela", "motivo").agg(F.count(F.lit(1)).alias("registros")), os.path.join(root, "removed_counts")))
    return rows, counts


def cleaning_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row that cleaning removes, with the first reason that applies."""
    rows, _ = save_rejects(read_bronze_businesses(spark, data_dir), read_bronze_sales(spark, data_dir),
                           scratch_path(spark, "rejects"))
    return rows


def business_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored history of every business: its attributes with the time in which they were valid."""
    history = stewardship.business_history(read_bronze_businesses(spark, data_dir))
    return spark.read.parquet(write_version(history, scratch_path(spark, "business-history")))


def sales_as_registered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales with the name and place that their business had on the day of the sale."""
    return stewardship.sales_as_registered(star_for(spark, data_dir)["clean_transactions"], business_history(spark, data_dir))


def sales_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales whose latest valid copy differs from the one the warehouse keeps."""
    return stewardship.sales_corrections(read_bronze_sales(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load month, how many sales came more than two days late."""
    return stewardship.late_arrivals(read_bronze_sales(spark, data_dir))


def invalid_cnpj_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Businesses whose tax id, as last delivered, fails validation."""
    return stewardship.invalid_tax_ids(read_bronze_businesses(spark, data_dir))


# Reference SQL (DuckDB, over the landing tables as views) stating what each job returns.
CLEANING_REJECTS_SQL = "WITH " + ref.CLEAN_CTE + (
    ", biz AS (SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY ingest_order) AS n FROM bronze_biz), "
    "txn AS (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingest_order) AS n FROM bronze_txn) "
    "SELECT * FROM (SELECT 'businesses' AS tabela, business_id AS id, ingest_order, "
    "CASE WHEN business_id IS NULL THEN 'id_nulo' WHEN n > 1 THEN 'repetida' END AS motivo FROM biz UNION ALL "
    "SELECT 'transactions', transaction_id, ingest_order, CASE WHEN transaction_id IS NULL THEN 'id_nulo' "
    "WHEN n > 1 THEN 'repetida' WHEN " + ref.date("data_venda") + " IS NULL THEN 'data_invalida' "
    "WHEN coalesce(" + ref.money("valor") + ", 0) <= 0 THEN 'valor_invalido' "
    "WHEN business_id IS NULL OR business_id NOT IN (SELECT business_id FROM clean_biz) THEN 'orfa' END FROM txn) "
    "WHERE motivo IS NOT NULL")
_STANDARD_BUSINESSES = (
    "SELECT business_id, " + ref.title("nome") + " AS nome, CASE WHEN " + ref.cnpj_valid("cnpj") + " THEN "
    + ref.cnpj_digits("cnpj") + " END AS cnpj, " + ref.norm("categoria") + " AS categoria, " + ref.norm("setor")
    + " AS setor, " + ref.norm("cidade") + " AS cidade, upper(" + ref.norm("estado") + ") AS estado, "
    + ref.norm("endereco") + " AS endereco, " + ref.date("data_abertura") + " AS data_abertura, "
    + ref.num("num_funcionarios") + " AS num_funcionarios, email, telefone, data_ingestao, ingest_order "
    "FROM bronze_biz WHERE business_id IS NOT NULL")
_ATTRIBUTES = ", ".join(f"{c} := {c}" for c in stewardship.TRACKED)
BUSINESS_HISTORY_SQL = "WITH " + ref.BRONZE_CTE + (
    f", std AS ({_STANDARD_BUSINESSES}), seen AS (SELECT *, lag(struct_pack({_ATTRIBUTES})) OVER w AS before, "
    "row_number() OVER w AS n FROM std WINDOW w AS (PARTITION BY business_id ORDER BY ingest_order)), "
    f"starts AS (SELECT * FROM seen WHERE n = 1 OR before IS DISTINCT FROM struct_pack({_ATTRIBUTES})) "
    "SELECT business_id, CAST(row_number() OVER v AS INTEGER) AS versao, " + ", ".join(stewardship.TRACKED)
    + ", data_ingestao AS valido_de, lead(data_ingestao) OVER v AS valido_ate FROM starts "
    "WINDOW v AS (PARTITION BY business_id ORDER BY ingest_order)")
SALES_AS_REGISTERED_SQL = "WITH " + ref.STAR_CTE + f", history AS ({BUSINESS_HISTORY_SQL}), " + (
    "sales AS (SELECT transaction_id, business_id, CAST(data_venda AS DATE) AS data, valor FROM kept), "
    "chosen AS (SELECT s.transaction_id, coalesce(max(h.versao) FILTER (CAST(h.valido_de AS DATE) <= s.data), 1) AS versao "
    "FROM sales s JOIN history h USING (business_id) GROUP BY s.transaction_id) "
    "SELECT s.transaction_id, s.business_id, s.data, h.versao, h.nome, h.cidade, h.estado, " + ref.region("h.estado")
    + " AS regiao, s.valor FROM sales s JOIN chosen c USING (transaction_id) "
    "JOIN history h ON h.business_id = s.business_id AND h.versao = c.versao")
SALES_CORRECTIONS_SQL = "WITH " + ref.BRONZE_CTE + (
    ", raw AS (SELECT transaction_id, ingest_order, " + ref.date("data_venda") + " AS dia, " + ref.money("valor") + " AS valor, "
    "upper(" + ref.norm("canal") + ") AS canal, " + ref.num("avaliacao") + " AS nota FROM bronze_txn "
    "WHERE transaction_id IS NOT NULL), std AS (SELECT transaction_id, ingest_order, valor, canal, "
    "CASE WHEN nota BETWEEN 1 AND 5 THEN nota END AS avaliacao, coalesce(dia IS NOT NULL AND valor > 0, false) AS valid, "
    "row_number() OVER (PARTITION BY transaction_id ORDER BY ingest_order) AS n FROM raw), "
    "new AS (SELECT * FROM std WHERE valid QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingest_order DESC) = 1), "
    "kept AS (SELECT * FROM std WHERE valid AND n = 1) "
    "SELECT transaction_id, k.valor, k.canal, k.avaliacao, w.valor AS valor_novo, w.canal AS canal_novo, "
    "w.avaliacao AS avaliacao_nova, w.valor - coalesce(k.valor, 0) AS diferenca FROM new w LEFT JOIN kept k USING (transaction_id) "
    "WHERE k.n IS NULL OR k.valor IS DISTINCT FROM w.valor OR k.canal IS DISTINCT FROM w.canal "
    "OR k.avaliacao IS DISTINCT FROM w.avaliacao")
LATE_ARRIVALS_SQL = "WITH " + ref.CLEAN_CTE + (
    ", d AS (SELECT year(data_ingestao) AS ano, month(data_ingestao) AS mes, "
    "CAST(data_ingestao AS DATE) - CAST(data_venda AS DATE) > 2 AS late FROM clean_txn) "
    "SELECT CAST(ano AS INTEGER) AS ano, CAST(mes AS INTEGER) AS mes, count(*) AS qtd_vendas, "
    "count(*) FILTER (late) AS qtd_atrasadas, count(*) FILTER (late) / count(*) AS share FROM d GROUP BY ano, mes")
INVALID_CNPJ_REPORT_SQL = "WITH " + ref.BRONZE_CTE + (
    ", last AS (SELECT * FROM bronze_biz WHERE business_id IS NOT NULL "
    "QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY ingest_order DESC) = 1) "
    "SELECT business_id, nome, cnpj, " + ref.cnpj_digits("cnpj") + " AS cnpj_digitos FROM last "
    "WHERE " + ref.norm("cnpj") + " <> '' AND NOT " + ref.cnpj_valid("cnpj"))
