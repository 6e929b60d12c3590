"""Star schema: category, calendar and business dimensions, the sales fact,
per-business metrics and the wide sales table.

Surrogate keys come from ``ordered_numbering`` (no single-task window).
Dimension lookups go through ``lookup_join`` (checked broadcast).
Aggregations that feed joins are computed before the join.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.calendar_pt import month_name, weekday_name
from vitrine.functions.dates import date_key
from vitrine.functions.numeric import unit_ticket
from vitrine.functions.regions import state_to_region
from vitrine.operators.joins import lookup_join
from vitrine.operators.ordering import surrogate_keys
from vitrine.schemas import ORDER


def batch_stamp(now: datetime | None = None) -> str:
    """Run batch id, ``yyyyMMdd_HHmmss`` in UTC."""
    return (now or datetime.now(timezone.utc)).strftime("%Y%m%d_%H%M%S")


def dim_category(clean_biz: DataFrame) -> DataFrame:
    """One row per cleaned categoria; setor of its first business; keys in code-point order."""
    cats = clean_biz.groupBy("categoria").agg(F.min_by("setor", F.col(ORDER)).alias("setor"))
    keyed = surrogate_keys(cats, "categoria", "category_key")
    return keyed.select("category_key", "categoria", "setor")


def dim_time(kept_sales: DataFrame) -> DataFrame:
    """One row per observed sale date with calendar parts and Portuguese names."""
    days = kept_sales.select(F.to_date("data_venda").alias("d")).distinct()
    wd = F.weekday("d")
    return days.select(
        date_key("d").alias("date_key"),
        F.date_format("d", "yyyy-MM-dd").alias("data"),
        F.year("d").alias("ano"),
        F.month("d").alias("mes"),
        F.dayofmonth("d").alias("dia"),
        F.quarter("d").alias("trimestre"),
        wd.alias("dia_semana"),
        month_name(F.month("d")).alias("nome_mes"),
        weekday_name(wd).alias("nome_dia_semana"),
        (wd >= 5).alias("fim_semana"),
    )


def dim_business(clean_biz: DataFrame, categories: DataFrame) -> DataFrame:
    """Business dimension: keys in load order, category key and region."""
    keyed = surrogate_keys(clean_biz, ORDER, "business_key")
    with_cat = lookup_join(keyed, categories.select("categoria", F.col("category_key").alias("categoria_key")),
                           "categoria", "left")
    return with_cat.select(
        "business_key", "business_id", "nome", "cnpj", "categoria", "categoria_key", "cidade", "estado",
        state_to_region("estado").alias("regiao"),
        "endereco", "data_abertura", "num_funcionarios", "email", "telefone",
    )


def fact_rows(numbered_sales: DataFrame, businesses: DataFrame, batch_id: str) -> DataFrame:
    """Fact rows of numbered sales: business key looked up by business_id."""
    keys = businesses.select("business_id", "business_key")
    joined = lookup_join(numbered_sales, keys, "business_id", "left")
    return joined.select(
        "sale_key",
        "transaction_id",
        "business_key",
        date_key("data_venda").alias("date_key"),
        "valor",
        "quantidade",
        unit_ticket("valor", "quantidade").alias("ticket_medio"),
        "forma_pagamento",
        "canal",
        "avaliacao",
        F.lit(batch_id).alias("batch_id"),
    )


def fact_sales(kept_sales: DataFrame, businesses: DataFrame, batch_id: str, start: int = 1) -> DataFrame:
    """Sales fact with ``sale_key`` numbered from ``start`` in load order.

    The stored sales are numbered first and get their business keys after, so
    the lookup join runs once.
    """
    needed = kept_sales.select("transaction_id", "business_id", "data_venda", "valor", "quantidade", "forma_pagamento",
                               "canal", "avaliacao", ORDER)
    return fact_rows(surrogate_keys(needed, ORDER, "sale_key", start=start), businesses, batch_id)


def business_metrics(fact: DataFrame, businesses: DataFrame) -> DataFrame:
    """Per-business revenue, count, mean ticket, mean rating and last sale date key (unrounded)."""
    per_business = fact.groupBy("business_key").agg(
        F.sum("valor").alias("receita_total"),
        F.count(F.lit(1)).alias("qtd_vendas"),
        F.avg("valor").alias("ticket_medio"),
        F.avg("avaliacao").alias("avaliacao_media"),
        F.max("date_key").alias("ultima_venda"),
    )
    attrs = businesses.select("business_key", "nome", "categoria", "cidade", "estado", "regiao")
    return lookup_join(per_business, attrs, "business_key", "left").select(
        "business_key", "receita_total", "qtd_vendas", "ticket_medio", "avaliacao_media", "ultima_venda",
        "nome", "categoria", "cidade", "estado", "regiao",
    )


def sales_wide(fact: DataFrame, businesses: DataFrame, categories: DataFrame, calendar: DataFrame) -> DataFrame:
    """Each fact row with its business, category (by name) and calendar attributes."""
    biz = businesses.select("business_key", "business_id", "nome", "categoria", "cidade", "estado", "regiao")
    cat = categories.select("categoria", "setor")
    cal = calendar.select("date_key", F.to_date("data").alias("data"), "ano", "mes", "dia_semana", "fim_semana")
    wide = lookup_join(fact, biz, "business_key", "left")
    wide = lookup_join(wide, cat, "categoria", "left")
    wide = lookup_join(wide, cal, "date_key", "left")
    return wide.where(F.col("data").isNotNull()).select(
        "transaction_id", "business_id", "nome", "categoria", "setor", "cidade", "estado", "regiao",
        "data", "ano", "mes", "dia_semana", "fim_semana", "valor", "quantidade", "avaliacao",
        "forma_pagamento", "canal",
    )
