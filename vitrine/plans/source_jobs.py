"""Source, sink and load-step jobs that read the landing tables directly."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions import formatting
from vitrine.operators.clean import clean_transactions
from vitrine.operators.defects import inject_defects as corrupt
from vitrine.operators.defects import sales_rules
from vitrine.plans import etl
from vitrine.plans.gold import STAR_TABLES, star_for
from vitrine.plans.star_jobs import table_counts
from vitrine.plans.warehouse import conform_schema as conform
from vitrine.schemas import SALES_RAW_FIELDS
from vitrine.session import scratch_path
from vitrine.sources.api import paged_records
from vitrine.sources.delimited import write_csv_bundle
from vitrine.sources.landing import read_bronze_sales, read_table
from vitrine.sources.parquet_gold import GOLD_TABLES, read_gold, write_gold


def paged_json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales records of the paged API log in offset order."""
    recs = paged_records(read_table(spark, data_dir, "api_pages"), "transactions")
    return recs.select("extract_id", "pos", *SALES_RAW_FIELDS)


def source_select(spark: SparkSession, data_dir: str, fonte: str = "auto") -> DataFrame:
    """Raw sales of the chosen source with their load order and origin."""
    return etl.raw_sales_of(spark, data_dir, fonte)


def extract_to_bronze(spark: SparkSession, data_dir: str, fonte: str = "csv") -> DataFrame:
    """Save the raw tables as bronze in a new folder; one row per bronze table."""
    return etl.extract_to_bronze(spark, data_dir, scratch_path(spark, "bronze"), fonte)


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the raw tables and an empty table as CSV folders; report what was written."""
    txn = read_table(spark, data_dir, "txn_raw")
    bundle = {"biz_raw": read_table(spark, data_dir, "biz_raw"), "txn_raw": txn, "vazia": txn.limit(0)}
    return write_csv_bundle(bundle, scratch_path(spark, "csv"))


def parquet_gold_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the gold tables as Parquet (fact by sale month) and count them read back."""
    root = scratch_path(spark, "gold")
    write_gold(star_for(spark, data_dir).tables, root)
    return table_counts(read_gold(spark, root), GOLD_TABLES)


def api_star_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """The star built from the paged API source; one row per table with its row count."""
    return table_counts(star_for(spark, data_dir, source="api").tables, STAR_TABLES)


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """The business dimension coerced to the warehouse's declared kinds."""
    return conform(star_for(spark, data_dir)["dim_business"], "dim_business")


def format_ptbr_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business metrics with Brazilian display text for revenue and counts."""
    m = star_for(spark, data_dir)["business_metrics"]
    return m.select(
        "business_key",
        formatting.format_brl("receita_total").alias("receita_brl"),
        formatting.format_int("qtd_vendas").alias("qtd_fmt"),
        formatting.format_brl_short("receita_total").alias("receita_curta"),
    )


def inject_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned sales corrupted again at the default rates, as text, with duplicates appended."""
    sales = clean_transactions(read_bronze_sales(spark, data_dir))
    key = F.xxhash64("transaction_id")
    return corrupt(sales, F.abs(key % F.lit(1_000_003)), sales_rules())


