"""Dashboard analyses over the wide sales table and the business metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.operators.joins import lookup_join
from vitrine.operators.ordering import ordered_numbering
from vitrine.operators.profiling import grouped_histogram
from vitrine.operators.ranks import exact_median


def filter_sales(wide: DataFrame, categorias: list[str] | None = None, cidades: list[str] | None = None,
                 inicio: str | None = None, fim: str | None = None) -> DataFrame:
    """Rows of the chosen categories and cities within an inclusive date period (empty list: no filter)."""
    out = wide
    if categorias:
        out = out.where(F.col("categoria").isin(categorias))
    if cidades:
        out = out.where(F.col("cidade").isin(cidades))
    if inicio:
        out = out.where(F.col("data") >= F.lit(inicio).cast("date"))
    if fim:
        out = out.where(F.col("data") <= F.lit(fim).cast("date"))
    return out


def filtered_kpis(wide: DataFrame, categorias=None, cidades=None, inicio=None, fim=None) -> DataFrame:
    """Headline figures of the filtered sales, rounded like the KPI mart."""
    rows = filter_sales(wide, categorias, cidades, inicio, fim)
    return rows.agg(
        F.count(F.lit(1)).alias("total_vendas"),
        F.round(F.sum("valor"), 2).alias("receita_total"),
        F.round(F.avg("valor"), 2).alias("ticket_medio"),
        F.count_distinct("business_id").alias("negocios_ativos"),
        F.round(F.avg("avaliacao"), 2).alias("avaliacao_media"),
        F.date_format(F.min("data"), "yyyy-MM-dd").alias("primeira_venda"),
        F.date_format(F.max("data"), "yyyy-MM-dd").alias("ultima_venda"),
    )


def top_businesses(fact: DataFrame, businesses: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` businesses with the highest unrounded revenue, ties by key."""
    per_biz = fact.groupBy("business_key").agg(F.sum("valor").alias("receita_total"),
                                              F.count(F.lit(1)).alias("qtd_vendas"))
    order = [F.col("receita_total").desc(), F.col("business_key").asc()]
    top = per_biz.orderBy(*order).limit(n)
    # The top side holds at most ``n`` rows, so it is the side that is broadcast.
    named = businesses.select("business_key", "nome").join(F.broadcast(top), "business_key")
    ranked = named.withColumn("posicao", F.row_number().over(Window.orderBy(*order)))
    return ranked.select(F.col("posicao").cast("int"), "business_key", "nome", "receita_total", "qtd_vendas")


def category_month_heatmap(wide: DataFrame) -> DataFrame:
    """Revenue per category and month of the year, zero for months without sales."""
    months = [F.coalesce(F.sum(F.when(F.col("mes") == m, F.col("valor"))), F.lit(0.0)) for m in range(1, 13)]
    return wide.groupBy("categoria").agg(F.array(*months).alias("_receitas")).select(
        "categoria", F.posexplode("_receitas").alias("_mes", "receita")).select(
        "categoria", (F.col("_mes") + 1).alias("mes"), "receita")


def revenue_rating_profile(metrics: DataFrame) -> DataFrame:
    """Quadrant of each business by revenue and mean rating against the exact medians."""
    med_receita = exact_median(metrics, "receita_total")
    med_aval = exact_median(metrics, "avaliacao_media")

    def side(c: str, med) -> F.Column:
        if med is None:
            return F.lit(None).cast("string")
        return F.when(F.col(c) >= F.lit(med), "alta").otherwise("baixa")

    quadrant = F.when(F.col("avaliacao_media").isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(side("receita_total", med_receita), F.lit("_"), side("avaliacao_media", med_aval)))
    return metrics.select("business_key", "receita_total", "avaliacao_media", quadrant.alias("quadrante"))


def pareto_80_20(metrics: DataFrame, share: float = 0.8) -> DataFrame:
    """Cumulative revenue share from the largest business down; flags the fewest reaching ``share``."""
    total = F.lit(metrics.agg(F.sum("receita_total")).first()[0])
    ranked = ordered_numbering(
        metrics.select("business_key", "receita_total"),
        [("receita_total", False), ("business_key", True)],
        position="posicao", value="receita_total", running="_cum",
    )
    cum_share = F.col("_cum") / total
    before = (F.col("_cum") - F.col("receita_total")) / total
    return ranked.select(
        F.col("posicao").cast("long"), "business_key", "receita_total",
        cum_share.alias("share_acumulada"), (before < F.lit(share)).alias("pareto"),
    )


def weekday_vs_weekend(wide: DataFrame) -> DataFrame:
    """Count, revenue, mean ticket, distinct sale days and revenue per day by weekend flag."""
    return wide.groupBy("fim_semana").agg(
        F.count(F.lit(1)).alias("qtd_vendas"),
        F.sum("valor").alias("receita"),
        F.avg("valor").alias("ticket_medio"),
        F.count_distinct("data").alias("dias"),
    ).withColumn("receita_por_dia", F.col("receita") / F.col("dias"))


def channel_evolution(wide: DataFrame) -> DataFrame:
    """Monthly revenue per channel and its share of the month."""
    per = wide.groupBy("ano", "mes", "canal").agg(F.sum("valor").alias("receita"))
    months = per.groupBy("ano", "mes").agg(F.sum("receita").alias("_mes"))
    return per.join(months, ["ano", "mes"]).select(
        "ano", "mes", "canal", "receita", (F.col("receita") / F.col("_mes")).alias("share"))


def mom_trend(wide: DataFrame) -> DataFrame:
    """Monthly revenue with the change against the calendar month before."""
    months = wide.groupBy("ano", "mes").agg(F.sum("valor").alias("receita")).withColumn(
        "_idx", F.col("ano") * 12 + F.col("mes") - 1)
    # One row per calendar month, so one ordered window holds them all.
    before = Window.orderBy("_idx")
    joined = months.withColumn("receita_anterior", F.when(
        F.lag("_idx").over(before) == F.col("_idx") - 1, F.lag("receita").over(before)))
    return joined.select(
        "ano", "mes", "receita", "receita_anterior",
        F.when(F.col("receita_anterior") != 0,
               (F.col("receita") - F.col("receita_anterior")) / F.col("receita_anterior")).alias("variacao"),
    ).orderBy("ano", "mes")


def sales_by_region_month(fact: DataFrame, businesses: DataFrame) -> DataFrame:
    """Count and revenue per region and calendar month (aggregated per business first)."""
    per = fact.groupBy("business_key", (F.col("date_key") / 100).cast("int").alias("_ym")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("valor").alias("_v"))
    joined = lookup_join(per, businesses.select("business_key", "regiao"), "business_key", "left")
    return joined.groupBy("regiao", (F.col("_ym") / 100).cast("int").alias("ano"),
                          (F.col("_ym") % 100).cast("int").alias("mes")).agg(
        F.sum("_n").alias("qtd_vendas"), F.sum("_v").alias("receita")).orderBy("regiao", "ano", "mes")


def business_churn(metrics: DataFrame, days: int = 90) -> DataFrame:
    """Businesses whose last sale is more than ``days`` days before the latest sale of all."""
    last = F.to_date(F.col("ultima_venda").cast("string"), "yyyyMMdd")
    latest = metrics.agg(F.max("ultima_venda")).first()[0]
    if latest is None:
        return metrics.select("business_key", "nome", last.alias("ultima_venda"),
                              F.lit(None).cast("int").alias("dias_sem_venda"), "receita_total").limit(0)
    gap = F.datediff(F.to_date(F.lit(str(latest)), "yyyyMMdd"), last)
    return metrics.where(gap > days).select(
        "business_key", "nome", last.alias("ultima_venda"), gap.alias("dias_sem_venda"), "receita_total")


def ticket_distribution(wide: DataFrame, bins: int = 20) -> DataFrame:
    """Equal-width histogram of sale amounts per category."""
    values = wide.select(F.col("categoria").alias("coluna"), F.col("valor").alias("v"))
    return grouped_histogram(values, bins).withColumnRenamed("coluna", "categoria")
