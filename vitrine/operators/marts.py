"""Revenue, ranking and seasonality marts over the sales star.

Every mart first aggregates the fact on the key it joins by (date, business),
which collapses even a hot business to one row per map task, and only then
joins the small aggregate to a dimension. Money and ratings are rounded half
away from zero to two decimals at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.operators.joins import lookup_join


def _money(c) -> F.Column:
    return F.round(c, 2)


def date_text(date_key_col) -> F.Column:
    """'yyyy-MM-dd' of an integer yyyyMMdd key; null for none."""
    k = F.col(date_key_col) if isinstance(date_key_col, str) else date_key_col
    text = F.format_string("%04d-%02d-%02d", (k / 10000).cast("int"), ((k / 100) % 100).cast("int"), k % 100)
    return F.when(k.isNotNull(), text)


def _per_day(fact: DataFrame) -> DataFrame:
    return fact.groupBy("date_key").agg(F.count(F.lit(1)).alias("_n"), F.sum("valor").alias("_v"))


def _per_business(fact: DataFrame) -> DataFrame:
    return fact.groupBy("business_key").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("valor").alias("_v"),
        F.sum("avaliacao").alias("_r"),
        F.count("avaliacao").alias("_rn"),
    )


def mart_kpis(fact: DataFrame) -> DataFrame:
    """One row of headline figures over all sales (one aggregate over the fact)."""
    agg = fact.agg(
        F.count(F.lit(1)).alias("total_vendas"),
        F.sum("valor").alias("_v"),
        F.avg("valor").alias("_t"),
        F.count_distinct("business_key").alias("negocios_ativos"),
        F.avg("avaliacao").alias("_r"),
        F.min("date_key").alias("_d0"),
        F.max("date_key").alias("_d1"),
    )
    return agg.select(
        "total_vendas",
        _money("_v").alias("receita_total"),
        _money("_t").alias("ticket_medio"),
        "negocios_ativos",
        _money("_r").alias("avaliacao_media"),
        date_text("_d0").alias("primeira_venda"),
        date_text("_d1").alias("ultima_venda"),
    )


def mart_monthly_revenue(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Revenue, count and mean ticket per calendar month, in time order."""
    days = lookup_join(_per_day(fact), calendar.select("date_key", "ano", "mes", "nome_mes"), "date_key")
    return (
        days.groupBy("ano", "mes", "nome_mes")
        .agg(F.sum("_v").alias("_v"), F.sum("_n").alias("qtd_vendas"))
        .select(
            "ano", "mes", "nome_mes",
            _money("_v").alias("receita"),
            "qtd_vendas",
            _money(F.col("_v") / F.col("qtd_vendas")).alias("ticket_medio"),
        )
        .orderBy("ano", "mes")
    )


def mart_business_ranking(fact: DataFrame, businesses: DataFrame) -> DataFrame:
    """Per-business count, revenue, mean ticket and mean rating with name and place (no order)."""
    attrs = businesses.select("business_key", "nome", "categoria", "cidade", "estado")
    joined = lookup_join(_per_business(fact), attrs, "business_key")
    return joined.select(
        "business_key", "nome", "categoria", "cidade", "estado",
        F.col("_n").alias("qtd_vendas"),
        _money("_v").alias("receita_total"),
        _money(F.col("_v") / F.col("_n")).alias("ticket_medio"),
        _money(F.try_divide(F.col("_r"), F.col("_rn"))).alias("avaliacao_media"),
    )


def mart_category_sales(fact: DataFrame, businesses: DataFrame, categories: DataFrame) -> DataFrame:
    """Count, revenue and mean ticket per category and sector, largest revenue first."""
    per_biz = lookup_join(_per_business(fact), businesses.select("business_key", "categoria_key"), "business_key")
    cats = categories.select(F.col("category_key").alias("categoria_key"), "categoria", "setor")
    joined = lookup_join(per_biz, cats, "categoria_key")
    return (
        joined.groupBy("categoria", "setor")
        .agg(F.sum("_n").alias("qtd_vendas"), F.sum("_v").alias("_v"))
        .select(
            "categoria", "setor", "qtd_vendas",
            _money("_v").alias("receita_total"),
            _money(F.col("_v") / F.col("qtd_vendas")).alias("ticket_medio"),
        )
        .orderBy(F.col("receita_total").desc(), "categoria")
    )


def mart_city_sales(fact: DataFrame, businesses: DataFrame) -> DataFrame:
    """Count and revenue per city, state and region, largest revenue first."""
    attrs = businesses.select("business_key", "cidade", "estado", "regiao")
    joined = lookup_join(_per_business(fact), attrs, "business_key")
    return (
        joined.groupBy("cidade", "estado", "regiao")
        .agg(F.sum("_n").alias("qtd_vendas"), F.sum("_v").alias("_v"))
        .select("cidade", "estado", "regiao", "qtd_vendas", _money("_v").alias("receita_total"))
        .orderBy(F.col("receita_total").desc(), "cidade", "estado", "regiao")
    )


def _mix(fact: DataFrame, column: str) -> DataFrame:
    return (
        fact.groupBy(column)
        .agg(F.count(F.lit(1)).alias("qtd_vendas"), _money(F.sum("valor")).alias("receita_total"))
        .orderBy(F.col("receita_total").desc(), column)
    )


def mart_payment_mix(fact: DataFrame) -> DataFrame:
    """Count and revenue per payment method, largest revenue first."""
    return _mix(fact, "forma_pagamento")


def mart_channel_mix(fact: DataFrame) -> DataFrame:
    """Count and revenue per sales channel, largest revenue first."""
    return _mix(fact, "canal")


def _calendar_mix(fact: DataFrame, calendar: DataFrame, keys: list[str]) -> DataFrame:
    days = lookup_join(_per_day(fact), calendar.select("date_key", *keys), "date_key")
    return (
        days.groupBy(*keys)
        .agg(F.sum("_n").alias("qtd_vendas"), _money(F.sum("_v")).alias("receita_total"))
        .orderBy(keys[0])
    )


def mart_weekday_seasonality(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Count and revenue per weekday, Monday (0) first."""
    return _calendar_mix(fact, calendar, ["dia_semana", "nome_dia_semana"])


def mart_month_seasonality(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Count and revenue per month of the year across all years."""
    return _calendar_mix(fact, calendar, ["mes", "nome_mes"])


def mart_rating_distribution(fact: DataFrame) -> DataFrame:
    """Number of rated sales per whole-number rating (half away from zero)."""
    return (
        fact.where(F.col("avaliacao").isNotNull())
        .groupBy(F.round("avaliacao", 0).alias("avaliacao"))
        .agg(F.count(F.lit(1)).alias("qtd_vendas"))
        .orderBy("avaliacao")
    )


def mart_recent_runs(run_log: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` most recent run-log records, newest first, without their details."""
    return (
        run_log.orderBy(F.col("execution_id").desc())
        .limit(n)
        .select("execution_id", "data_execucao", "etapa", "status", "registros", "duracao_seg")
    )


def headline_stats(wide: DataFrame, after_checks: DataFrame) -> DataFrame:
    """Sales count, revenue, distinct businesses and passed/total after-cleaning checks."""
    ok, total = after_checks.agg(
        F.count_if(F.col("status") == "PASS"), F.count(F.lit(1))).first()
    return wide.agg(
        F.count(F.lit(1)).alias("qtd_vendas"),
        F.sum("valor").alias("receita"),
        F.count_distinct("business_id").alias("negocios"),
        F.lit(ok).cast("long").alias("checks_ok"),
        F.lit(total).cast("long").alias("checks_total"),
    )
