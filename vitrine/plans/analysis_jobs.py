"""Dashboard analysis jobs over the star built from the landing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.operators import analyses as a
from vitrine.operators.star import sales_wide
from vitrine.plans import reference_sql as ref
from vitrine.plans import star_jobs
from vitrine.plans.gold import star_for


def _wide(spark: SparkSession, data_dir: str) -> DataFrame:
    s = star_for(spark, data_dir)
    return sales_wide(s["fact_sales"], s["dim_business"], s["dim_category"], s["dim_time"])


def filtered_kpis(spark: SparkSession, data_dir: str, categorias=("ALIMENTOS", "COMERCIO"), cidades=(),
                  inicio: str = "2023-01-01", fim: str = "2023-12-31") -> DataFrame:
    """KPIs of food and retail sales in 2023 by default."""
    return a.filtered_kpis(_wide(spark, data_dir), list(categorias), list(cidades), inicio, fim)


def top_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    s = star_for(spark, data_dir)
    return a.top_businesses(s["fact_sales"], s["dim_business"])


def category_month_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.category_month_heatmap(_wide(spark, data_dir))


def revenue_rating_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.revenue_rating_profile(star_for(spark, data_dir)["business_metrics"])


def pareto_80_20(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.pareto_80_20(star_for(spark, data_dir)["business_metrics"])


def weekday_vs_weekend(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.weekday_vs_weekend(_wide(spark, data_dir))


def channel_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.channel_evolution(_wide(spark, data_dir))


def mom_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.mom_trend(_wide(spark, data_dir))


def sales_by_region_month(spark: SparkSession, data_dir: str) -> DataFrame:
    s = star_for(spark, data_dir)
    return a.sales_by_region_month(s["fact_sales"], s["dim_business"])


def business_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.business_churn(star_for(spark, data_dir)["business_metrics"])


def ticket_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.ticket_distribution(_wide(spark, data_dir))


# Reference SQL (DuckDB, over the landing tables as views) stating what each analysis returns.
_WIDE = "WITH " + star_jobs.SALES_WIDE_SQL[len("WITH "):].replace("SELECT f.transaction_id", ", w AS (SELECT f.transaction_id", 1) + ") "
TOP_BUSINESSES_SQL = "WITH " + ref.STAR_CTE + (
    ", m AS (SELECT business_key, sum(valor) AS receita_total, count(*) AS qtd_vendas FROM fact GROUP BY ALL) "
    "SELECT CAST(row_number() OVER (ORDER BY receita_total DESC, business_key) AS INTEGER) AS posicao, "
    "m.business_key, b.nome, m.receita_total, m.qtd_vendas FROM m JOIN dim_business b USING (business_key) "
    "ORDER BY posicao LIMIT 10")
CATEGORY_MONTH_HEATMAP_SQL = _WIDE + (
    ", seen AS (SELECT DISTINCT categoria FROM w), months AS (SELECT CAST(range AS INTEGER) AS mes FROM range(1, 13)) "
    "SELECT c.categoria, m.mes, coalesce(sum(w.valor), 0.0) AS receita FROM seen c CROSS JOIN months m "
    "LEFT JOIN w ON w.categoria = c.categoria AND w.mes = m.mes GROUP BY ALL")
WEEKDAY_VS_WEEKEND_SQL = _WIDE + (
    "SELECT fim_semana, count(*) AS qtd_vendas, sum(valor) AS receita, avg(valor) AS ticket_medio, "
    "count(DISTINCT data) AS dias, sum(valor) / count(DISTINCT data) AS receita_por_dia FROM w GROUP BY fim_semana")
CHANNEL_EVOLUTION_SQL = _WIDE + (
    ", c AS (SELECT ano, mes, canal, sum(valor) AS receita FROM w GROUP BY ano, mes, canal) "
    "SELECT ano, mes, canal, receita, receita / sum(receita) OVER (PARTITION BY ano, mes) AS share FROM c")
MOM_TREND_SQL = _WIDE + (
    ", m AS (SELECT ano, mes, sum(valor) AS receita, ano * 12 + mes - 1 AS i FROM w GROUP BY ano, mes) "
    "SELECT a.ano, a.mes, a.receita, p.receita AS receita_anterior, "
    "CASE WHEN p.receita <> 0 THEN (a.receita - p.receita) / p.receita END AS variacao "
    "FROM m a LEFT JOIN m p ON p.i = a.i - 1 ORDER BY a.ano, a.mes")
PARETO_80_20_SQL = "WITH " + ref.STAR_CTE + (
    ", m AS (SELECT business_key, sum(valor) AS receita_total FROM fact GROUP BY ALL), "
    "r AS (SELECT row_number() OVER (ORDER BY receita_total DESC, business_key) AS posicao, business_key, "
    "receita_total, sum(receita_total) OVER (ORDER BY receita_total DESC, business_key ROWS UNBOUNDED PRECEDING) "
    "AS cum, sum(receita_total) OVER () AS total FROM m) "
    "SELECT posicao, business_key, receita_total, cum / total AS share_acumulada, "
    "(cum - receita_total) / total < 0.8 AS pareto FROM r")
FILTERED_KPIS_SQL = _WIDE + (
    ", k AS (SELECT * FROM w WHERE categoria IN ('ALIMENTOS', 'COMERCIO') "
    "AND data BETWEEN DATE '2023-01-01' AND DATE '2023-12-31') "
    "SELECT count(*) AS total_vendas, round(sum(valor), 2) AS receita_total, round(avg(valor), 2) AS ticket_medio, "
    "count(DISTINCT business_id) AS negocios_ativos, round(avg(avaliacao), 2) AS avaliacao_media, "
    "strftime(min(data), '%Y-%m-%d') AS primeira_venda, strftime(max(data), '%Y-%m-%d') AS ultima_venda FROM k")
SALES_BY_REGION_MONTH_SQL = "WITH " + ref.STAR_CTE + (
    " SELECT b.regiao, CAST(f.date_key / 10000 AS INTEGER) AS ano, CAST((f.date_key // 100) % 100 AS INTEGER) AS mes, "
    "count(*) AS qtd_vendas, sum(f.valor) AS receita FROM fact f JOIN dim_business b USING (business_key) "
    "GROUP BY b.regiao, CAST(f.date_key / 10000 AS INTEGER), CAST((f.date_key // 100) % 100 AS INTEGER) "
    "ORDER BY 1, 2, 3")
