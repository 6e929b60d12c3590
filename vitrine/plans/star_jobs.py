"""Star-schema jobs: each returns one table of the star built from the landing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators import star
from vitrine.plans import reference_sql as ref
from vitrine.plans.gold import STAR_TABLES, star_for


def table_counts(tables: dict, names: list[str]) -> DataFrame:
    """One row per table with its row count, as one plan (counts of written tables read file metadata)."""
    parts = [tables[n].agg(F.count(F.lit(1)).alias("registros")).select(F.lit(n).alias("tabela"), "registros")
             for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def transform_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the seven star tables; one row per table with its row count."""
    built = star_for(spark, data_dir)
    return table_counts(built.tables, STAR_TABLES)


def dim_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return star_for(spark, data_dir)["dim_category"]


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return star_for(spark, data_dir)["dim_time"]


def dim_business(spark: SparkSession, data_dir: str) -> DataFrame:
    return star_for(spark, data_dir)["dim_business"]


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return star_for(spark, data_dir)["fact_sales"]


def business_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return star_for(spark, data_dir)["business_metrics"].orderBy(F.col("receita_total").desc())


def sales_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    s = star_for(spark, data_dir)
    return star.sales_wide(s["fact_sales"], s["dim_business"], s["dim_category"], s["dim_time"])


# Reference SQL (DuckDB, over the landing tables as views) stating what each table holds.
_MONTHS = ("['Janeiro', 'Fevereiro', 'Março', 'Abril', 'Maio', 'Junho', 'Julho', 'Agosto', 'Setembro', "
           "'Outubro', 'Novembro', 'Dezembro']")
_DAYS = "['Segunda', 'Terça', 'Quarta', 'Quinta', 'Sexta', 'Sábado', 'Domingo']"
_CATEGORIES = (", cats AS (SELECT row_number() OVER (ORDER BY categoria) AS category_key, categoria, "
               "arg_min(setor, ingest_order) AS setor FROM clean_biz GROUP BY categoria) ")
DIM_CATEGORY_SQL = "WITH " + ref.STAR_CTE + _CATEGORIES + "SELECT category_key, categoria, setor FROM cats"
DIM_TIME_SQL = "WITH " + ref.STAR_CTE + (
    ", days AS (SELECT DISTINCT CAST(data_venda AS DATE) AS d FROM kept) "
    "SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, strftime(d, '%Y-%m-%d') AS data, "
    "CAST(year(d) AS INTEGER) AS ano, CAST(month(d) AS INTEGER) AS mes, CAST(day(d) AS INTEGER) AS dia, "
    "CAST(quarter(d) AS INTEGER) AS trimestre, CAST(isodow(d) - 1 AS INTEGER) AS dia_semana, "
    f"{_MONTHS}[month(d)] AS nome_mes, {_DAYS}[isodow(d)] AS nome_dia_semana, isodow(d) >= 6 AS fim_semana "
    "FROM days")
DIM_BUSINESS_SQL = "WITH " + ref.STAR_CTE + _CATEGORIES + (
    "SELECT b.business_key, b.business_id, b.nome, b.cnpj, b.categoria, c.category_key AS categoria_key, "
    "b.cidade, b.estado, b.regiao, b.endereco, b.data_abertura, b.num_funcionarios, b.email, b.telefone "
    "FROM dim_business b LEFT JOIN cats c USING (categoria)")
BUSINESS_METRICS_SQL = "WITH " + ref.STAR_CTE + (
    "SELECT f.business_key, sum(f.valor) AS receita_total, count(*) AS qtd_vendas, avg(f.valor) AS ticket_medio, "
    "avg(f.avaliacao) AS avaliacao_media, max(f.date_key) AS ultima_venda, b.nome, b.categoria, b.cidade, b.estado, "
    "b.regiao FROM fact f JOIN dim_business b USING (business_key) GROUP BY ALL")
SALES_WIDE_SQL = "WITH " + ref.STAR_CTE + _CATEGORIES + (
    "SELECT f.transaction_id, b.business_id, b.nome, b.categoria, c.setor, b.cidade, b.estado, b.regiao, "
    "CAST(k.data_venda AS DATE) AS data, CAST(year(k.data_venda) AS INTEGER) AS ano, "
    "CAST(month(k.data_venda) AS INTEGER) AS mes, CAST(isodow(k.data_venda) - 1 AS INTEGER) AS dia_semana, "
    "isodow(k.data_venda) >= 6 AS fim_semana, f.valor, f.quantidade, f.avaliacao, f.forma_pagamento, f.canal "
    "FROM fact f JOIN kept k USING (transaction_id) JOIN dim_business b USING (business_key) "
    "LEFT JOIN cats c ON c.categoria = b.categoria")
