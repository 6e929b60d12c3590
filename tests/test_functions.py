from datetime import datetime

import pytest
from pyspark.sql import functions as F

from vitrine.functions import cnpj, dates, formatting, numeric, regions, text


def one_col(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_missing_tokens_exact_and_case_sensitive(spark):
    vals = ["", "#N/A", "NA", "null", "None", "nan", "-nan", "1.#IND", " NA", "Null", "x"]
    got = one_col(spark, vals, text.null_missing_tokens)
    assert got == [None] * 8 + [" NA", "Null", "x"]


def test_normalize_text_unicode_whitespace(spark):
    vals = ["  a\t\tb  ", "x  y", "l1\nl2", None, " z　"]
    assert one_col(spark, vals, text.normalize_text) == ["a b", "x y", "l1 l2", "", "z"]


def test_title_case_after_any_non_letter(spark):
    vals = ["lava-rápido ME", "d'água 3m", "  JOÃO  da silva", None]
    assert one_col(spark, vals, text.normalize_name) == ["Lava-Rápido Me", "D'Água 3M", "João Da Silva", ""]


@pytest.mark.parametrize("value,ok", [
    ("11222333000181", True), ("11.222.333/0001-81", True), (" 11.222.333/0001-81 ", True),
    ("11222333000182", False), ("00000000000000", False), ("12345", False), (None, False), ("", False),
    ("112223330001810", True),
])
def test_cnpj_validation(spark, value, ok):
    assert one_col(spark, [value], cnpj.cnpj_is_valid) == [ok]


def test_cnpj_digits_and_completion(spark):
    assert one_col(spark, ["11.222.333/0001-81", None, "ab1c2"], cnpj.cnpj_digits) == ["11222333000181", "", "12"]
    full = one_col(spark, ["112223330001"], cnpj.complete_cnpj)[0]
    assert full == "11222333000181"
    assert one_col(spark, [full], cnpj.mask_cnpj) == ["11.222.333/0001-81"]


@pytest.mark.parametrize("value,expected", [
    ("2024-01-05", datetime(2024, 1, 5)), ("2024/1/5", datetime(2024, 1, 5)),
    ("5/1/2024", datetime(2024, 1, 5)), ("05-01-2024", datetime(2024, 1, 5)),
    ("05/01/68", datetime(2068, 1, 5)), ("05/01/69", datetime(1969, 1, 5)),
    ("2024-01-05 7:08:09", datetime(2024, 1, 5, 7, 8, 9)), ("  2024-01-05  ", datetime(2024, 1, 5)),
    ("31/02/2024", None), ("2024-01-05T10:11:12", None), ("01/13/2024", None), ("", None), (None, None),
    ("2024-01-05 24:00:00", None), ("nan", None), ("20240105", None),
])
def test_parse_mixed_dates(spark, value, expected):
    assert one_col(spark, [value], dates.parse_mixed_dates) == [expected]


@pytest.mark.parametrize("value,expected", [
    ("R$ 1.234,56", 1234.56), ("89.90", 89.9), ("12,5", 12.5), ("1.234", 1.234), ("1,234.56", 1.23456),
    ("-5.00", -5.0), ("0", 0.0), ("", None), ("   ", None), ("abc", None), ("12d", None), ("NaN", None),
    ("inf", None), ("1_000", None), ("R$", None), ("-", None), (None, None), ("1e3", 1000.0),
])
def test_parse_money(spark, value, expected):
    assert one_col(spark, [value], numeric.parse_money) == [expected]


@pytest.mark.parametrize("value,expected", [
    ("2", 2.0), ("2.0", 2.0), (" 3 ", 3.0), ("1,5", None), ("", None), ("dois", None), ("-1", -1.0),
    (".5", 0.5), ("inf", None), ("nan", None), (None, None),
])
def test_coerce_numeric(spark, value, expected):
    assert one_col(spark, [value], numeric.coerce_numeric) == [expected]


def test_rating_range_and_unit_ticket(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (5.0,), (5.5,), (None,)], "r double")
    assert [r[0] for r in df.select(numeric.null_out_of_range("r")).collect()] == [None, 1.0, 5.0, None, None]
    df = spark.createDataFrame([(10.0, 4.0), (10.0, 0.0), (10.0, None), (10.0, -1.0)], "v double, q double")
    assert [r[0] for r in df.select(numeric.unit_ticket("v", "q")).collect()] == [2.5, 10.0, 10.0, 10.0]


def test_state_to_region(spark):
    assert one_col(spark, [" se ", "sp", None, "XX", "df", ""], regions.state_to_region) == [
        "NE", "SE", "OUTROS", "OUTROS", "CO", "OUTROS"]


def test_brazilian_formats(spark):
    df = spark.createDataFrame([(1234.56, 1234), (1_234_567.0, 12), (345_678.0, 0), (89.4, 5), (None, None),
                                (0.125, 1)], "v double, n long")
    rows = df.select(formatting.format_brl("v"), formatting.format_int("n"), formatting.format_brl_short("v")).collect()
    assert [tuple(r) for r in rows] == [
        ("R$ 1.234,56", "1.234", "R$ 1 mil"), ("R$ 1.234.567,00", "12", "R$ 1,2 mi"),
        ("R$ 345.678,00", "0", "R$ 346 mil"), ("R$ 89,40", "5", "R$ 89"), ("—", "—", "—"),
        ("R$ 0,12", "1", "R$ 0"),
    ]
