from pyspark.sql import functions as F

from vitrine.operators import quality
from vitrine.schemas import BUSINESS_RAW_FIELDS, SALES_RAW_FIELDS


def biz_frame(spark, rows):
    """Made-up register rows: (business_id, nome, cnpj, categoria, cidade, estado)."""
    full = [r + (None,) * (len(BUSINESS_RAW_FIELDS) - 6) for r in rows]
    order = ["business_id", "nome", "cnpj", "categoria", "cidade", "estado"] + [
        f for f in BUSINESS_RAW_FIELDS if f not in ("business_id", "nome", "cnpj", "categoria", "cidade", "estado")]
    return spark.createDataFrame(full, ", ".join(f"{f} string" for f in order))


def txn_frame(spark, rows):
    """Made-up sales rows: (transaction_id, business_id, data_venda, valor, avaliacao)."""
    full = [r + (None,) * 3 for r in rows]
    order = ["transaction_id", "business_id", "data_venda", "valor", "avaliacao", "quantidade", "forma_pagamento",
             "canal"]
    assert set(order) == set(SALES_RAW_FIELDS)
    return spark.createDataFrame(full, ", ".join(f"{f} string" for f in order))


def test_suite_rows_and_texts(spark):
    biz = biz_frame(spark, [("B1", "A", "11222333000181", "x", "c", "SP"), ("B1", None, "11222333000182", "x", "c", "SP"),
                            ("B2", "C", "", "x", "c", None), (None, "D", None, "x", "c", "SP")])
    txn = txn_frame(spark, [("T1", "B1", "2024-01-01", "R$ -1,00", "7"), ("T1", None, None, "5", "4"),
                            (None, "B9", "2024-01-01", "abc", "x")])
    rows = {r["ordem"]: r for r in quality.quality_suite(biz, txn).collect()}
    assert sorted(rows) == list(range(1, 17))
    assert rows[1]["coluna"] == "business_id" and rows[1]["valor"] == "25.00%" and rows[1]["status"] == "FAIL"
    assert rows[1]["detalhe"] == "1 de 4 registros" and rows[1]["limite"] == "≤ 5%"
    assert rows[7]["check"] == "Unicidade (sem duplicados)" and rows[7]["violacoes"] == 1
    assert rows[8]["violacoes"] == 1 and rows[8]["detalhe"] == "CNPJs com dígito verificador incorreto"
    assert rows[13]["violacoes"] == 1 and rows[13]["valor"] == "1"
    assert rows[14]["coluna"] == "valor_num" and rows[14]["violacoes"] == 1
    assert rows[15]["check"] == "Faixa válida (1-5)" and rows[15]["violacoes"] == 1
    assert rows[16]["violacoes"] == 2 and rows[16]["total"] == 3


def test_null_keys_count_as_one_value_and_empty_table_fails(spark):
    txn = txn_frame(spark, [(None, "B", "d", "1", "1"), (None, "B", "d", "1", "1"), ("T", "B", "d", "1", "1")])
    r = quality.run_checks(txn, [quality.uniqueness_check(txn, "transaction_id")]).first()
    assert r["violacoes"] == 1
    empty = txn.limit(0)
    r = quality.run_checks(empty, quality.completeness_checks(empty, ["transaction_id"])).first()
    assert r["status"] == "FAIL" and r["total"] == 0


def test_limit_is_inclusive(spark):
    rows = [(f"B{i}", "n", None if i < 2 else "11222333000181", "c", "x", "SP") for i in range(40)]
    biz = biz_frame(spark, rows)
    r = [x for x in quality.business_checks(biz).collect() if x["coluna"] == "cnpj" and x["check"].startswith("Comp")][0]
    assert r["valor"] == "5.00%" and r["status"] == "PASS"


def test_missing_table_skips_its_checks(spark):
    biz = biz_frame(spark, [("B1", "A", "11222333000181", "x", "c", "SP")])
    assert quality.quality_suite(biz, None).count() == 8


def test_gold_audit_and_constraints(spark):
    fact = spark.createDataFrame(
        [(1, "T1", 1, 20240101, 10.0, 4.0), (2, "T1", 9, 20240102, -1.0, 7.0), (3, "T3", None, 20240101, 5.0, None)],
        "sale_key long, transaction_id string, business_key long, date_key int, valor double, avaliacao double")
    biz = spark.createDataFrame([(1, "B1", None), (2, "B2", None)], "business_key long, business_id string, categoria_key long")
    cal = spark.createDataFrame([(20240101,)], "date_key int")
    audit = {r["check_sql"]: r["quantidade"] for r in quality.quality_gold_audit(fact, biz, cal).collect()}
    assert audit == {"fato_sem_negocio": 2, "fato_sem_data": 1, "fato_valor_invalido": 1,
                     "fato_avaliacao_fora_faixa": 1, "duplicados_transaction_id": 1, "dimensao_sem_fato": 1}
    cat = spark.createDataFrame([(1, "a")], "category_key long, categoria string")
    tables = {"dim_category": cat, "dim_time": cal, "dim_business": biz,
              "fact_sales": fact.withColumn("date_key", F.col("date_key"))}
    got = {(r["tabela"], r["restricao"]): r["violacoes"] for r in quality.constraint_audit(tables).collect()}
    assert got[("fact_sales", "unique")] == 1 and got[("fact_sales", "fk_business_key")] == 1
    assert got[("fact_sales", "fk_date_key")] == 1 and got[("dim_business", "pk")] == 0


def test_keys_are_dealt_before_they_are_grouped(spark):
    txn = txn_frame(spark, [(k, "B", "d", "1", "1") for k in (None, "T1", None, "T2", "T1", None, "T1")])
    suite = quality.run_checks(txn, [quality.uniqueness_check(txn, "transaction_id")])
    assert suite.first()["violacoes"] == 4
    fact = txn.selectExpr("transaction_id", "1L sale_key", "1L business_key", "1 date_key", "1D valor", "1D avaliacao")
    biz = spark.createDataFrame([(1, "B", None)], "business_key long, business_id string, categoria_key long")
    cal = spark.createDataFrame([(1,)], "date_key int")
    cat = spark.createDataFrame([(1, "a")], "category_key long, categoria string")
    gold = quality.quality_gold_audit(fact, biz, cal)
    assert {r["check_sql"]: r["quantidade"] for r in gold.collect()}["duplicados_transaction_id"] == 5
    audit = quality.constraint_audit({"dim_category": cat, "dim_time": cal, "dim_business": biz, "fact_sales": fact})
    found = {r["restricao"]: r["violacoes"] for r in audit.where("tabela = 'fact_sales'").collect()}
    assert found["pk"] == 6 and found["unique"] == 5 and found["not_null"] == 3
    # A distinct count would group the keys of a whole input split, and several in one aggregate copy every row.
    for df in (suite, gold, audit):
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        assert "distinct" not in plan.lower() and "Expand" not in plan and "RepartitionByExpression" in plan
