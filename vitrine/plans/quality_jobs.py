"""Data-quality jobs over the landing tables and the star."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.numeric import parse_money
from vitrine.operators import quality as q
from vitrine.plans import reference_sql as ref
from vitrine.plans.gold import star_for
from vitrine.session import scratch_path
from vitrine.sources.files import write_version
from vitrine.sources.landing import read_bronze_businesses, read_bronze_sales
from vitrine.sources.report import build_report, save_report

_RESULT = q.CHECK_COLUMNS


def check_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    biz = read_bronze_businesses(spark, data_dir)
    return q.run_checks(biz, q.completeness_checks(biz, q.BUSINESS_COMPLETENESS)).select(*_RESULT)


def check_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    txn = read_bronze_sales(spark, data_dir)
    return q.run_checks(txn, [q.uniqueness_check(txn, "transaction_id")]).select(*_RESULT)


def check_non_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    txn = read_bronze_sales(spark, data_dir)
    return q.run_checks(txn, [q.non_negative_check("valor_num", parse_money(F.col("valor")))]).select(*_RESULT)


def check_range(spark: SparkSession, data_dir: str) -> DataFrame:
    txn = read_bronze_sales(spark, data_dir)
    return q.run_checks(txn, [q.range_check(txn, "avaliacao", 1, 5)]).select(*_RESULT)


def check_cnpj(spark: SparkSession, data_dir: str) -> DataFrame:
    biz = read_bronze_businesses(spark, data_dir)
    return q.run_checks(biz, q.cnpj_check(biz)).select(*_RESULT)


def check_referential(spark: SparkSession, data_dir: str) -> DataFrame:
    txn, biz = read_bronze_sales(spark, data_dir), read_bronze_businesses(spark, data_dir)
    return q.referential_check(txn, biz).select(*_RESULT)


def quality_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.quality_suite(read_bronze_businesses(spark, data_dir), read_bronze_sales(spark, data_dir))


def quality_before_after(spark: SparkSession, data_dir: str, report_folder: str | None = None) -> DataFrame:
    """The sixteen checks before and after cleaning; also saves them as a report document.

    Reports go to ``report_folder``, by default a new folder of the session's scratch space.
    """
    s = star_for(spark, data_dir)
    checks = q.quality_before_after(read_bronze_businesses(spark, data_dir), read_bronze_sales(spark, data_dir),
                                    s["clean_businesses"], s["clean_transactions"])
    stored = spark.read.parquet(write_version(checks, scratch_path(spark, "checks")))
    save_report(build_report(stored), report_folder or scratch_path(spark, "quality"))
    return stored


def quality_gold_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    s = star_for(spark, data_dir)
    return q.quality_gold_audit(s["fact_sales"], s["dim_business"], s["dim_time"])


def constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.constraint_audit(star_for(spark, data_dir).tables)


# Reference SQL (DuckDB, over the landing tables as views) stating what each check returns.
def _check_sql(table: str, check: str, coluna: str, violations: str, limite: str, detalhe: str) -> str:
    return (f"WITH {ref.BRONZE_CTE}, v AS (SELECT {violations} AS violacoes, count(*) AS total FROM {table}) "
            f"SELECT '{check}' AS \"check\", '{coluna}' AS coluna, CASE WHEN violacoes = 0 THEN 'PASS' ELSE 'FAIL' END "
            f"AS status, CAST(violacoes AS VARCHAR) AS valor, '{limite}' AS limite, {detalhe} AS detalhe, "
            "violacoes, total FROM v")


CHECK_COMPLETENESS_SQL = " UNION ALL ".join(
    f"(WITH {ref.BRONZE_CTE}, v AS (SELECT count(*) FILTER (WHERE {c} IS NULL) AS violacoes, count(*) AS total "
    f"FROM bronze_biz) SELECT 'Completude (sem nulos)' AS \"check\", '{c}' AS coluna, "
    "CASE WHEN total > 0 AND violacoes / total <= 0.05 THEN 'PASS' ELSE 'FAIL' END AS status, "
    "CASE WHEN total > 0 THEN printf('%.2f%%', 100.0 * violacoes / total) ELSE 'nan%' END AS valor, "
    "'≤ 5%' AS limite, violacoes || ' de ' || total || ' registros' AS detalhe, violacoes, total FROM v)"
    for c in q.BUSINESS_COMPLETENESS)
CHECK_UNIQUENESS_SQL = _check_sql(
    "bronze_txn", "Unicidade (sem duplicados)", "transaction_id",
    "count(*) - count(DISTINCT coalesce(transaction_id, chr(0)))", "0", "'coluna transaction_id'")
CHECK_NON_NEGATIVE_SQL = _check_sql(
    "bronze_txn", "Consistência (sem negativos)", "valor_num", f"count(*) FILTER (WHERE {ref.money('valor')} < 0)",
    "0", "'valores negativos em valor_num'")
CHECK_RANGE_SQL = _check_sql(
    "bronze_txn", "Faixa válida (1-5)", "avaliacao",
    f"count(*) FILTER (WHERE {ref.num('avaliacao')} NOT BETWEEN 1 AND 5)", "0", "'valores fora de [1, 5]'")
CHECK_CNPJ_SQL = _check_sql(
    "bronze_biz", "Formato (CNPJ válido)", "cnpj",
    f"count(*) FILTER (WHERE cnpj IS NOT NULL AND {ref.strip('cnpj')} <> '' AND NOT {ref.cnpj_valid('cnpj')})",
    "0", "'CNPJs com dígito verificador incorreto'")
CHECK_REFERENTIAL_SQL = _check_sql(
    "bronze_txn", "Integridade referencial", "business_id",
    "count(*) FILTER (WHERE business_id IS NULL OR business_id NOT IN "
    "(SELECT business_id FROM bronze_biz WHERE business_id IS NOT NULL))",
    "0", "'transações sem negócio correspondente'")


def _suite_sql(biz: str, txn: str, valor_text: str) -> str:
    """The sixteen checks over two relations, one SELECT per check, in suite order."""
    def completeness(table: str, column: str) -> str:
        return (f"SELECT 'Completude (sem nulos)', '{column}', CASE WHEN count(*) > 0 AND "
                f"count(*) FILTER (WHERE {column} IS NULL) / count(*) <= 0.05 THEN 'PASS' ELSE 'FAIL' END, "
                f"CASE WHEN count(*) > 0 THEN printf('%.2f%%', 100.0 * count(*) FILTER (WHERE {column} IS NULL) "
                f"/ count(*)) ELSE 'nan%' END, '≤ 5%', (count(*) FILTER (WHERE {column} IS NULL)) || ' de ' || "
                f"count(*) || ' registros', count(*) FILTER (WHERE {column} IS NULL), count(*) FROM {table}")

    def counted(table: str, check: str, column: str, violations: str, detail: str) -> str:
        return (f"SELECT '{check}', '{column}', CASE WHEN {violations} = 0 THEN 'PASS' ELSE 'FAIL' END, "
                f"CAST({violations} AS VARCHAR), '0', '{detail}', {violations}, count(*) FROM {table}")

    parts = [completeness(biz, c) for c in q.BUSINESS_COMPLETENESS]
    parts.append(counted(biz, "Unicidade (sem duplicados)", "business_id",
                         "(count(*) - count(DISTINCT coalesce(business_id, chr(0))))", "coluna business_id"))
    parts.append(counted(biz, "Formato (CNPJ válido)", "cnpj",
                         f"count(*) FILTER (WHERE cnpj IS NOT NULL AND {ref.strip('cnpj')} <> '' "
                         f"AND NOT {ref.cnpj_valid('cnpj')})", "CNPJs com dígito verificador incorreto"))
    parts += [completeness(txn, c) for c in q.SALES_COMPLETENESS]
    parts.append(counted(txn, "Unicidade (sem duplicados)", "transaction_id",
                         "(count(*) - count(DISTINCT coalesce(transaction_id, chr(0))))", "coluna transaction_id"))
    parts.append(counted(txn, "Consistência (sem negativos)", "valor_num",
                         f"count(*) FILTER (WHERE {ref.money(valor_text)} < 0)", "valores negativos em valor_num"))
    parts.append(counted(txn, "Faixa válida (1-5)", "avaliacao",
                         f"count(*) FILTER (WHERE {ref.num('CAST(avaliacao AS VARCHAR)')} NOT BETWEEN 1 AND 5)",
                         "valores fora de [1, 5]"))
    parts.append(counted(txn, "Integridade referencial", "business_id",
                         f"count(*) FILTER (WHERE business_id IS NULL OR business_id NOT IN "
                         f"(SELECT business_id FROM {biz} WHERE business_id IS NOT NULL))",
                         "transações sem negócio correspondente"))
    cols = '"check", coluna, status, valor, limite, detalhe, violacoes, total'
    return " UNION ALL ".join(f"SELECT {i} AS ordem, * FROM ({sql}) AS c{i}({cols})"
                              for i, sql in enumerate(parts, start=1))


QUALITY_SUITE_SQL = (f"WITH {ref.BRONZE_CTE} SELECT CAST(ordem AS INTEGER) AS ordem, \"check\", coluna, status, valor, "
                     f"limite, detalhe, violacoes, total FROM ({_suite_sql('bronze_biz', 'bronze_txn', 'valor')})")
QUALITY_BEFORE_AFTER_SQL = (
    f"WITH {ref.STAR_CTE} SELECT etapa, CAST(ordem AS INTEGER) AS ordem, \"check\", coluna, status, valor, limite, "
    "detalhe, violacoes, total FROM ("
    f"SELECT 'antes' AS etapa, * FROM ({_suite_sql('bronze_biz', 'bronze_txn', 'valor')}) UNION ALL "
    f"SELECT 'depois' AS etapa, * FROM ({_suite_sql('clean_biz', 'kept', 'CAST(valor AS VARCHAR)')}))")
