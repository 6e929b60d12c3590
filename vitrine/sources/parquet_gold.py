"""Gold tables as Parquet folders for the marts and the dashboard.

The fact is partitioned by year and month of its sale date, so a read of
one month lists and opens only that month's folder (partition pruning).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.sources.files import claim_folder, path_exists

GOLD_TABLES = ["fact_sales", "dim_business", "dim_category", "dim_time", "business_metrics"]
FACT_PARTITIONS = ["ano_venda", "mes_venda"]


def write_gold(tables: dict, root: str) -> None:
    """Replace ``root/<table>`` with each gold table; the fact partitioned by sale month."""
    for name in GOLD_TABLES:
        df = tables[name]
        path = os.path.join(root, name)
        if name == "fact_sales":
            parts = df.withColumn("ano_venda", (F.col("date_key") / 10000).cast("int")).withColumn(
                "mes_venda", ((F.col("date_key") / 100) % 100).cast("int"))
            claim_folder(df.sparkSession, path)
            parts.write.mode("overwrite").partitionBy(*FACT_PARTITIONS).parquet(path)
        else:
            claim_folder(df.sparkSession, path)
            df.write.mode("overwrite").parquet(path)


def read_gold(spark: SparkSession, root: str, names: list[str] | None = None) -> dict:
    """The gold tables written by ``write_gold`` (fact without its partition columns)."""
    out = {}
    for name in names or GOLD_TABLES:
        df = spark.read.parquet(os.path.join(root, name))
        if name == "fact_sales":
            df = df.drop(*FACT_PARTITIONS)
        out[name] = df
    return out


def read_fact_month(spark: SparkSession, root: str, year: int, month: int) -> DataFrame:
    """Fact rows of one sale month; only that partition folder is read."""
    fact = spark.read.parquet(os.path.join(root, "fact_sales"))
    return fact.where((F.col("ano_venda") == year) & (F.col("mes_venda") == month)).drop(*FACT_PARTITIONS)


def has_gold(spark: SparkSession, root: str) -> bool:
    return all(path_exists(spark, os.path.join(root, n, "_SUCCESS")) for n in GOLD_TABLES)
