"""Column standardisation jobs: each reads one landing column and returns one
row per distinct stored value (null included once) with its standard form.

The distinct values are found by a distributed aggregate, so a value repeated
across millions of rows is parsed once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions import cnpj, dates, numeric, regions, text
from vitrine.plans import reference_sql as ref
from vitrine.operators.clean import clean_transactions
from vitrine.sources.landing import read_bronze_sales, read_table


def _distinct(spark: SparkSession, data_dir: str, table: str, column: str) -> DataFrame:
    return read_table(spark, data_dir, table).select(column).distinct()


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business names with white space collapsed and trimmed; null gives ''."""
    return _distinct(spark, data_dir, "biz_raw", "nome").select("nome", text.normalize_text("nome").alias("nome_norm"))


def normalize_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business names title-cased per run of letters after white-space normalisation."""
    return _distinct(spark, data_dir, "biz_raw", "nome").select("nome", text.normalize_name("nome").alias("nome_title"))


def cnpj_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tax ids reduced to their first 14 ASCII digits."""
    return _distinct(spark, data_dir, "biz_raw", "cnpj").select("cnpj", cnpj.cnpj_digits("cnpj").alias("cnpj_digitos"))


def cnpj_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tax ids flagged by the two mod-11 check digits."""
    d = _distinct(spark, data_dir, "biz_raw", "cnpj").withColumn("_d", cnpj.cnpj_digits("cnpj"))
    return d.select("cnpj", cnpj.digits_are_valid("_d").alias("valido"))


def cnpj_complete_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct 12-digit bases of the stored tax ids, completed with check digits and masked."""
    digits = read_table(spark, data_dir, "biz_raw").select(cnpj.cnpj_digits("cnpj").alias("d"))
    bases = digits.where(F.length("d") >= 12).select(F.substring("d", 1, 12).alias("base")).distinct()
    full = bases.withColumn("cnpj", cnpj.complete_cnpj("base"))
    return full.select("base", "cnpj", cnpj.mask_cnpj("cnpj").alias("cnpj_mascarado"))


def parse_mixed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale date text parsed by the first fitting layout."""
    d = _distinct(spark, data_dir, "txn_raw", "data_venda")
    return d.select("data_venda", dates.parse_mixed_dates("data_venda").alias("data"))


def parse_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount text parsed as plain decimals or Brazilian money."""
    d = _distinct(spark, data_dir, "txn_raw", "valor")
    return d.select("valor", numeric.parse_money("valor").alias("valor_num"))


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity text read as a plain decimal number."""
    d = _distinct(spark, data_dir, "txn_raw", "quantidade")
    return d.select("quantidade", numeric.coerce_numeric("quantidade").alias("quantidade_num"))


def null_out_of_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating text read as a number and cleared outside 1 to 5."""
    d = _distinct(spark, data_dir, "txn_raw", "avaliacao").withColumn("_n", numeric.coerce_numeric("avaliacao"))
    return d.select("avaliacao", numeric.null_out_of_range("_n", 1.0, 5.0).alias("avaliacao_num"))


def state_to_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """State codes mapped to their region."""
    d = _distinct(spark, data_dir, "biz_raw", "estado")
    return d.select("estado", regions.state_to_region("estado").alias("regiao"))


def unit_ticket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount per unit of each cleaned sale (orphan sales included)."""
    sales = clean_transactions(read_bronze_sales(spark, data_dir))
    return sales.select("transaction_id", "valor", "quantidade",
                        numeric.unit_ticket("valor", "quantidade").alias("ticket_medio"))


# Reference SQL (DuckDB, over the landing tables as views) stating what each job returns.
NORMALIZE_TEXT_SQL = f"SELECT nome, {ref.norm('nome')} AS nome_norm FROM (SELECT DISTINCT nome FROM biz_raw)"
NORMALIZE_CASE_SQL = f"SELECT nome, {ref.title('nome')} AS nome_title FROM (SELECT DISTINCT nome FROM biz_raw)"
CNPJ_NORMALIZE_SQL = f"SELECT cnpj, {ref.cnpj_digits('cnpj')} AS cnpj_digitos FROM (SELECT DISTINCT cnpj FROM biz_raw)"
CNPJ_VALIDATE_SQL = f"SELECT cnpj, {ref.cnpj_valid('cnpj')} AS valido FROM (SELECT DISTINCT cnpj FROM biz_raw)"
PARSE_MIXED_DATES_SQL = (f"SELECT data_venda, {ref.date('data_venda')} AS data "
                         "FROM (SELECT DISTINCT data_venda FROM txn_raw)")
PARSE_MONEY_SQL = f"SELECT valor, {ref.money('valor')} AS valor_num FROM (SELECT DISTINCT valor FROM txn_raw)"
COERCE_NUMERIC_SQL = (f"SELECT quantidade, {ref.num('quantidade')} AS quantidade_num "
                      "FROM (SELECT DISTINCT quantidade FROM txn_raw)")
NULL_OUT_OF_RANGE_SQL = (f"SELECT avaliacao, CASE WHEN {ref.num('avaliacao')} BETWEEN 1 AND 5 "
                         f"THEN {ref.num('avaliacao')} END AS avaliacao_num FROM (SELECT DISTINCT avaliacao FROM txn_raw)")
STATE_TO_REGION_SQL = f"SELECT estado, {ref.region('estado')} AS regiao FROM (SELECT DISTINCT estado FROM biz_raw)"
UNIT_TICKET_SQL = ("WITH " + ref.CLEAN_CTE + " SELECT transaction_id, valor, quantidade, "
                   "CASE WHEN quantidade > 0 THEN valor / quantidade ELSE valor END AS ticket_medio FROM clean_txn")
