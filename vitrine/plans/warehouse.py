"""A Parquet warehouse of seven declared tables with atomic replaces and appends.

Each table is a folder of numbered segments: ``v000003-base`` holds a whole
table, ``v000004-delta`` rows appended after it. A segment is visible once
Spark has committed it (its ``_SUCCESS`` marker exists). A table is its
latest committed base plus the committed deltas numbered after it, so a
replacement or an append is written beside the current segments and becomes
visible in one step: readers never see a half-written table, and a stopped
load leaves the previous state in place. Older segments are left untouched.
"""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.operators import marts, quality, star
from vitrine.operators.joins import lookup_join
from vitrine.operators.ordering import surrogate_keys
from vitrine.schemas import DECLARED_KINDS, WAREHOUSE_TABLES
from vitrine.session import scratch_path
from vitrine.sources.files import list_dirs, path_exists

LAYERS = [
    ("bronze", "stg_businesses"), ("bronze", "stg_transactions"), ("silver", "dim_category"),
    ("silver", "dim_time"), ("silver", "dim_business"), ("gold", "fact_sales"),
]
DETAILS_LIMIT = 500


class Warehouse:
    """The stored tables below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _segments(self, name: str, committed: bool = True) -> list[str]:
        folder = os.path.join(self.root, name)
        names = [v for v in list_dirs(self.spark, folder) if v.startswith("v") and "-" in v]
        if committed:
            names = [v for v in names if path_exists(self.spark, os.path.join(folder, v, "_SUCCESS"))]
        return sorted(names)

    def current(self, name: str) -> list[str]:
        """Paths of the segments that make up the table now (empty when it does not exist)."""
        segs = self._segments(name)
        bases = [i for i, v in enumerate(segs) if v.endswith("-base")]
        if not bases:
            return []
        return [os.path.join(self.root, name, v) for v in segs[bases[-1]:]]

    def exists(self, name: str) -> bool:
        return bool(self.current(name))

    def read(self, name: str) -> DataFrame:
        paths = self.current(name)
        if not paths:
            raise FileNotFoundError(f"warehouse table {name} does not exist")
        return self.spark.read.schema(WAREHOUSE_TABLES[name]).parquet(*paths)

    def _write_segment(self, name: str, df: DataFrame, kind: str) -> None:
        segs = self._segments(name, committed=False)
        nxt = int(segs[-1][1:7]) + 1 if segs else 1
        path = os.path.join(self.root, name, f"v{nxt:06d}-{kind}")
        to_declared(df, WAREHOUSE_TABLES[name]).write.parquet(path)

    def replace(self, name: str, df: DataFrame) -> None:
        """Make ``df`` the whole table (declared column order and types)."""
        self._write_segment(name, df, "base")

    def append(self, name: str, df: DataFrame) -> None:
        """Add the rows of ``df`` to the table (creating it when absent)."""
        self._write_segment(name, df, "delta" if self.exists(name) else "base")

    def create(self, reset: bool = False) -> None:
        """Create missing tables empty; with ``reset``, start every table (run log included) empty."""
        for name, schema in WAREHOUSE_TABLES.items():
            if reset or not self.exists(name):
                self.replace(name, self.spark.createDataFrame([], schema))

    def _count(self, name: str, *labels) -> DataFrame:
        """One row (labels..., registros) counting a table; a missing table counts 0."""
        cols = [F.lit(v).alias(k) for k, v in labels]
        if not self.exists(name):
            return self.spark.range(1).select(*cols, F.lit(0).cast("long").alias("registros"))
        return self.read(name).agg(F.count(F.lit(1)).alias("registros")).select(*cols, "registros")

    def _union(self, parts: list[DataFrame]) -> DataFrame:
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def counts(self) -> DataFrame:
        """Row counts of the seven tables (a missing table counts 0), as one lazy plan."""
        return self._union([self._count(n, ("tabela", n)) for n in WAREHOUSE_TABLES])

    def lineage(self) -> DataFrame:
        """Row counts per layer: bronze staging, silver dimensions, gold fact, as one lazy plan."""
        return self._union([self._count(n, ("camada", layer), ("tabela", n)) for layer, n in LAYERS])

    def tables(self) -> dict:
        return {n: self.read(n) for n in WAREHOUSE_TABLES if self.exists(n)}


def to_declared(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Columns of ``schema`` in order, cast to their declared types (absent columns null)."""
    return df.select(*[
        (F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ])


def conform_schema(df: DataFrame, table: str) -> DataFrame:
    """Coerce columns to the warehouse's declared kinds before a relational load.

    integer: a whole-number value becomes that integer, anything else null
    (booleans become 0/1); real: a double; text: unchanged text, dates and
    timestamps as ``yyyy-MM-dd``. Undeclared columns count as text.
    """
    kinds = DECLARED_KINDS.get(table, {})
    cols = []
    for f in df.schema.fields:
        c, kind = F.col(f.name), kinds.get(f.name, "text")
        if kind == "integer":
            if isinstance(f.dataType, (T.BooleanType, T.IntegralType)):
                v = c.cast("long")
            else:
                d = c.try_cast("double")
                v = F.when((d == F.floor(d)) & (F.abs(d) < 9.2e18), d.cast("long"))
        elif kind == "real":
            v = c.try_cast("double")
        elif isinstance(f.dataType, (T.DateType, T.TimestampType, T.TimestampNTZType)):
            v = F.date_format(c, "yyyy-MM-dd")
        else:
            v = c.cast("string")
        cols.append(v.alias(f.name))
    return df.select(*cols)


def reload_staging(wh: Warehouse, raw_biz: DataFrame, raw_txn: DataFrame) -> None:
    """Replace both staging tables with this run's raw rows, repeats included."""
    wh.replace("stg_businesses", raw_biz)
    wh.replace("stg_transactions", raw_txn)


def insert_new_rows(wh: Warehouse, name: str, batch: DataFrame, natural_key: str, key: str | None) -> bool:
    """Append rows of unseen natural keys; stored rows never change.

    New surrogate keys continue after the stored maximum, in the order of
    the batch's own keys. Returns whether anything was appended.
    """
    stored = wh.read(name)
    new = lookup_join(batch, stored.select(natural_key).distinct(), natural_key, "left_anti")
    if new.isEmpty():
        return False
    if key:
        start = (stored.agg(F.max(key)).first()[0] or 0) + 1
        new = surrogate_keys(new.withColumnRenamed(key, "_batch_key"), "_batch_key", key, start=start)
    wh.append(name, new)
    return True


def load_dimensions(wh: Warehouse, dims: dict) -> None:
    """Insert-only load of the three dimensions; categories first, then businesses re-keyed to them."""
    insert_new_rows(wh, "dim_category", dims["dim_category"], "categoria", "category_key")
    insert_new_rows(wh, "dim_time", dims["dim_time"], "date_key", None)
    cats = wh.read("dim_category").select("categoria", F.col("category_key").alias("_stored_cat"))
    biz = lookup_join(dims["dim_business"], cats, "categoria", "left").withColumn(
        "categoria_key", F.col("_stored_cat")).drop("_stored_cat")
    insert_new_rows(wh, "dim_business", biz, "business_id", "business_key")


def refresh_fact(wh: Warehouse, kept_sales: DataFrame, batch_id: str) -> bool:
    """Replace the stored fact with this batch's, business keys taken from the stored dimension.

    An empty batch keeps the stored fact. Returns whether the fact was replaced.
    """
    if kept_sales.isEmpty():
        return False
    fact = star.fact_sales(kept_sales, wh.read("dim_business"), batch_id)
    wh.replace("fact_sales", fact)
    return True


def replace_fact(wh: Warehouse, fact: DataFrame, businesses: DataFrame, batch_id: str) -> bool:
    """Replace the stored fact with a built one, whose business keys are those of ``businesses``.

    The keys are translated to the stored dimension by business_id; nothing else
    of the fact is computed again. An empty fact keeps the stored one. Returns
    whether the fact was replaced.
    """
    if fact.isEmpty():
        return False
    stored = wh.read("dim_business").select("business_id", F.col("business_key").alias("_stored_key"))
    keys = businesses.select("business_id", "business_key").join(stored, "business_id").drop("business_id")
    # Stored, because the size of a join is only guessed, far too high, and the fact would then be shuffled for it.
    path = scratch_path(wh.spark, "business-keys")
    keys.write.parquet(path)
    translated = lookup_join(fact, wh.spark.read.parquet(path), "business_key", "left").withColumn("business_key", F.col("_stored_key"))
    wh.replace("fact_sales", translated.withColumn("batch_id", F.lit(batch_id)))
    return True


def append_run_log(wh: Warehouse, etapa: str, status: str, registros: int | None, duracao_seg: float | None,
                   detalhes: str | None, now: datetime | None = None) -> bool:
    """Append one stage record with the next id; a failure only warns and returns False."""
    try:
        log = wh.read("pipeline_executions") if wh.exists("pipeline_executions") else None
        last = log.agg(F.max("execution_id")).first()[0] if log is not None else None
        row = [(
            (last or 0) + 1,
            (now or datetime.now()).strftime("%Y-%m-%d %H:%M:%S"),
            etapa, status, registros,
            round(duracao_seg, 2) if duracao_seg is not None else None,
            detalhes[:DETAILS_LIMIT] if detalhes is not None else None,
        )]
        wh.append("pipeline_executions", wh.spark.createDataFrame(row, WAREHOUSE_TABLES["pipeline_executions"]))
        return True
    except Exception as exc:  # the log must never fail the calling job
        import warnings
        warnings.warn(f"run log append failed: {exc}")
        return False


VIEW_NAMES = {
    "vw_kpis_gerais": "mart_kpis",
    "vw_receita_mensal": "mart_monthly_revenue",
    "vw_ranking_negocios": "mart_business_ranking",
    "vw_vendas_por_categoria": "mart_category_sales",
    "vw_vendas_por_cidade": "mart_city_sales",
    "vw_formas_pagamento": "mart_payment_mix",
    "vw_canais": "mart_channel_mix",
    "vw_sazonalidade_dia": "mart_weekday_seasonality",
    "vw_sazonalidade_mes": "mart_month_seasonality",
    "vw_avaliacoes": "mart_rating_distribution",
    "vw_linhagem": "mart_lineage",
    "vw_ultimas_execucoes": "mart_recent_runs",
    "vw_qualidade_dados": "quality_gold_audit",
    "vw_totais_tabelas": "mart_table_totals",
}


def mart_frames(wh: Warehouse) -> dict:
    """Every mart and quality view over the stored tables, by view name."""
    fact, biz, cat, cal = (wh.read(n) for n in ("fact_sales", "dim_business", "dim_category", "dim_time"))
    return {
        "vw_kpis_gerais": marts.mart_kpis(fact),
        "vw_receita_mensal": marts.mart_monthly_revenue(fact, cal),
        "vw_ranking_negocios": marts.mart_business_ranking(fact, biz),
        "vw_vendas_por_categoria": marts.mart_category_sales(fact, biz, cat),
        "vw_vendas_por_cidade": marts.mart_city_sales(fact, biz),
        "vw_formas_pagamento": marts.mart_payment_mix(fact),
        "vw_canais": marts.mart_channel_mix(fact),
        "vw_sazonalidade_dia": marts.mart_weekday_seasonality(fact, cal),
        "vw_sazonalidade_mes": marts.mart_month_seasonality(fact, cal),
        "vw_avaliacoes": marts.mart_rating_distribution(fact),
        "vw_linhagem": wh.lineage(),
        "vw_ultimas_execucoes": marts.mart_recent_runs(wh.read("pipeline_executions")),
        "vw_qualidade_dados": quality.quality_gold_audit(fact, biz, cal),
        "vw_totais_tabelas": wh.counts(),
    }


def register_marts(wh: Warehouse) -> dict:
    """Register every view as a temporary view for ``spark.sql``; registering again replaces them."""
    frames = mart_frames(wh)
    for view, df in frames.items():
        df.createOrReplaceTempView(view)
    return frames
