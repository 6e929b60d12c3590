"""Mart jobs over the star built from the landing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.operators import marts
from vitrine.plans import reference_sql as ref
from vitrine.operators.quality import quality_before_after
from vitrine.operators.star import sales_wide
from vitrine.plans.gold import star_for
from vitrine.sources.landing import read_bronze_businesses, read_bronze_sales, read_table


def mart_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.mart_kpis(star_for(spark, data_dir)["fact_sales"])


def mart_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    s = star_for(spark, data_dir)
    return marts.mart_monthly_revenue(s["fact_sales"], s["dim_time"])


def mart_business_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    s = star_for(spark, data_dir)
    return marts.mart_business_ranking(s["fact_sales"], s["dim_business"])


def mart_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    s = star_for(spark, data_dir)
    return marts.mart_category_sales(s["fact_sales"], s["dim_business"], s["dim_category"])


def mart_city_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    s = star_for(spark, data_dir)
    return marts.mart_city_sales(s["fact_sales"], s["dim_business"])


def mart_payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.mart_payment_mix(star_for(spark, data_dir)["fact_sales"])


def mart_channel_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.mart_channel_mix(star_for(spark, data_dir)["fact_sales"])


def mart_weekday_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    s = star_for(spark, data_dir)
    return marts.mart_weekday_seasonality(s["fact_sales"], s["dim_time"])


def mart_month_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    s = star_for(spark, data_dir)
    return marts.mart_month_seasonality(s["fact_sales"], s["dim_time"])


def mart_rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.mart_rating_distribution(star_for(spark, data_dir)["fact_sales"])


def mart_recent_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.mart_recent_runs(read_table(spark, data_dir, "run_log"))


def headline_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    s = star_for(spark, data_dir)
    wide = sales_wide(s["fact_sales"], s["dim_business"], s["dim_category"], s["dim_time"])
    checks = quality_before_after(read_bronze_businesses(spark, data_dir), read_bronze_sales(spark, data_dir),
                                  s["clean_businesses"], s["clean_transactions"])
    return marts.headline_stats(wide, checks.where("etapa = 'depois'"))


# Reference SQL (DuckDB, over the landing tables as views) stating what each mart returns.
_MONTHS = ("['Janeiro', 'Fevereiro', 'Março', 'Abril', 'Maio', 'Junho', 'Julho', 'Agosto', 'Setembro', "
           "'Outubro', 'Novembro', 'Dezembro']")
_DAYS = "['Segunda', 'Terça', 'Quarta', 'Quinta', 'Sexta', 'Sábado', 'Domingo']"
_STAR = "WITH " + ref.STAR_CTE + ", f AS (SELECT *, strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS d FROM fact) "
MART_KPIS_SQL = _STAR + (
    "SELECT count(*) AS total_vendas, round(sum(valor), 2) AS receita_total, round(avg(valor), 2) AS ticket_medio, "
    "count(DISTINCT business_key) AS negocios_ativos, round(avg(avaliacao), 2) AS avaliacao_media, "
    "strftime(min(d), '%Y-%m-%d') AS primeira_venda, strftime(max(d), '%Y-%m-%d') AS ultima_venda FROM f")
MART_MONTHLY_REVENUE_SQL = _STAR + (
    f"SELECT CAST(year(d) AS INTEGER) AS ano, CAST(month(d) AS INTEGER) AS mes, {_MONTHS}[month(d)] AS nome_mes, "
    "round(sum(valor), 2) AS receita, count(*) AS qtd_vendas, round(avg(valor), 2) AS ticket_medio "
    "FROM f GROUP BY ALL ORDER BY ano, mes")
MART_BUSINESS_RANKING_SQL = _STAR + (
    "SELECT b.business_key, b.nome, b.categoria, b.cidade, b.estado, count(*) AS qtd_vendas, "
    "round(sum(f.valor), 2) AS receita_total, round(avg(f.valor), 2) AS ticket_medio, "
    "round(avg(f.avaliacao), 2) AS avaliacao_media FROM f JOIN dim_business b USING (business_key) GROUP BY ALL")
MART_CITY_SALES_SQL = _STAR + (
    "SELECT b.cidade, b.estado, b.regiao, count(*) AS qtd_vendas, round(sum(f.valor), 2) AS receita_total "
    "FROM f JOIN dim_business b USING (business_key) GROUP BY ALL ORDER BY receita_total DESC")
MART_PAYMENT_MIX_SQL = _STAR + (
    "SELECT forma_pagamento, count(*) AS qtd_vendas, round(sum(valor), 2) AS receita_total FROM f "
    "GROUP BY ALL ORDER BY receita_total DESC")
MART_CHANNEL_MIX_SQL = _STAR + (
    "SELECT canal, count(*) AS qtd_vendas, round(sum(valor), 2) AS receita_total FROM f "
    "GROUP BY ALL ORDER BY receita_total DESC")
MART_WEEKDAY_SEASONALITY_SQL = _STAR + (
    f"SELECT CAST(isodow(d) - 1 AS INTEGER) AS dia_semana, {_DAYS}[isodow(d)] AS nome_dia_semana, "
    "count(*) AS qtd_vendas, round(sum(valor), 2) AS receita_total FROM f GROUP BY ALL ORDER BY dia_semana")
MART_MONTH_SEASONALITY_SQL = _STAR + (
    f"SELECT CAST(month(d) AS INTEGER) AS mes, {_MONTHS}[month(d)] AS nome_mes, count(*) AS qtd_vendas, "
    "round(sum(valor), 2) AS receita_total FROM f GROUP BY ALL ORDER BY mes")
MART_RATING_DISTRIBUTION_SQL = _STAR + (
    "SELECT CAST(round(avaliacao) AS DOUBLE) AS avaliacao, count(*) AS qtd_vendas FROM f "
    "WHERE avaliacao IS NOT NULL GROUP BY ALL ORDER BY avaliacao")
MART_RECENT_RUNS_SQL = ("SELECT execution_id, data_execucao, etapa, status, registros, duracao_seg "
                        "FROM run_log ORDER BY execution_id DESC LIMIT 50")
