from datetime import datetime

from pyspark.sql import functions as F

from vitrine.operators import clean
from vitrine.schemas import BUSINESS_RAW_FIELDS, SALES_RAW_FIELDS

T0 = datetime(2024, 1, 1, 2, 0, 0)


def businesses(spark, rows):
    """Made-up business rows: (order, business_id, nome, cnpj, estado, data_abertura)."""
    full = []
    for order, bid, nome, cnpj, estado, aberto in rows:
        vals = {f: None for f in BUSINESS_RAW_FIELDS}
        vals.update(business_id=bid, nome=nome, cnpj=cnpj, estado=estado, data_abertura=aberto,
                    categoria="alimentos", setor="Alimentos & Bebidas", cidade=" Recife ")
        full.append(tuple(vals[f] for f in BUSINESS_RAW_FIELDS) + (T0, order))
    schema = ", ".join(f"{f} string" for f in BUSINESS_RAW_FIELDS) + ", data_ingestao timestamp_ntz, ingest_order long"
    return spark.createDataFrame(full, schema)


def sales(spark, rows):
    """Made-up sale rows: (order, transaction_id, business_id, data_venda, valor, avaliacao, canal)."""
    full = []
    for order, tid, bid, data, valor, aval, canal in rows:
        vals = {f: None for f in SALES_RAW_FIELDS}
        vals.update(transaction_id=tid, business_id=bid, data_venda=data, valor=valor, avaliacao=aval,
                    canal=canal, quantidade="2", forma_pagamento="pix")
        full.append(tuple(vals[f] for f in SALES_RAW_FIELDS) + (T0, order))
    schema = ", ".join(f"{f} string" for f in SALES_RAW_FIELDS) + ", data_ingestao timestamp_ntz, ingest_order long"
    return spark.createDataFrame(full, schema)


def test_clean_businesses_dedup_case_and_invalid_ids(spark):
    df = businesses(spark, [
        (1, "B1", "padaria  do  joão", "11.222.333/0001-81", "pe", "2020-05-01"),
        (2, "B1", "renamed later", "11222333000181", "PE", "2020-05-01"),
        (3, "B2", "MERCADO LIMA", "11222333000182", " sp ", "05/01/2019"),
        (4, "B3", None, None, None, "31/02/2019"),
        (5, None, "sem id", None, None, None),
    ])
    out = {r["business_id"]: r for r in clean.clean_businesses(df).collect()}
    assert set(out) == {"B1", "B2", "B3"}
    assert out["B1"]["nome"] == "Padaria Do João" and out["B1"]["cnpj"] == "11222333000181"
    assert out["B2"]["cnpj"] is None and out["B2"]["estado"] == "SP"
    assert out["B2"]["data_abertura"] == datetime(2019, 1, 5)
    assert out["B3"]["nome"] == "" and out["B3"]["data_abertura"] is None and out["B3"]["estado"] == ""
    assert out["B1"]["cidade"] == "Recife"


def test_clean_transactions_first_copy_decides(spark):
    df = sales(spark, [
        (1, "T1", "B1", "2024-01-05", "10.00", "4.5", "delivery"),
        (2, "T1", "B1", "2024-01-05", "99.00", "4.5", "online"),
        (3, "T2", "B1", "2024-01-06", "-5", "3", "online"),
        (4, "T3", "B1", "", "5", "3", "online"),
        (5, "T4", "B2", "05/01/2024", "R$ 1.234,56", "9", " loja  física "),
        (6, "T5", "B1", "2024-01-07", "0", "3", "online"),
        (7, "T6", "B1", "bad", "5", "3", "online"),
        (8, "T6", "B1", "2024-01-08", "5", "3", "online"),
        (9, None, "B1", "2024-01-08", "5", "3", "online"),
    ])
    out = {r["transaction_id"]: r for r in clean.clean_transactions(df).collect()}
    assert set(out) == {"T1", "T4"}
    assert out["T1"]["valor"] == 10.0 and out["T1"]["canal"] == "DELIVERY"
    assert out["T4"]["avaliacao"] is None and out["T4"]["valor"] == 1234.56 and out["T4"]["canal"] == "LOJA FÍSICA"
    assert out["T4"]["data_venda"] == datetime(2024, 1, 5)


def test_dedup_does_not_depend_on_partitioning(spark):
    rows = [(i, f"T{i % 7}", "B1", "2024-01-05", str(i), "3", "x") for i in range(1, 200)]
    df = sales(spark, rows)
    a = sorted(tuple(r) for r in clean.keep_first(df, "transaction_id").select("transaction_id", "ingest_order").collect())
    shuffled = df.repartition(7, F.rand(3)).sortWithinPartitions(F.desc("ingest_order"))
    b = sorted(tuple(r) for r in clean.keep_first(shuffled, "transaction_id").select("transaction_id", "ingest_order").collect())
    assert a == b == [(f"T{i % 7}", i) for i in sorted(range(1, 8), key=lambda i: f"T{i % 7}")]


def test_drop_orphans_exact_match(spark):
    s = spark.createDataFrame([("T1", "B1"), ("T2", "b1"), ("T3", None), ("T4", "B2 ")], "transaction_id string, business_id string")
    b = spark.createDataFrame([("B1",), ("B2",), (None,)], "business_id string")
    assert [r["transaction_id"] for r in clean.drop_orphans(s, b).collect()] == ["T1"]


def test_filter_valid_sales_keeps_repeats(spark):
    df = sales(spark, [(1, "T1", "B1", "2024-01-05", "1", "3", "x"), (2, "T1", "B1", "2024-01-05", "1", "3", "x"),
                       (3, "T2", "B1", None, "1", "3", "x"), (4, "T3", "B1", "2024-01-05", "NaN", "3", "x")])
    assert clean.filter_valid_sales(df).count() == 2
