"""Column functions on written-out cases and by laws over many generated values (one Spark job each)."""

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from vitrine.functions import cnpj, dates, numeric, text


def _apply(spark, values, fn):
    df = spark.createDataFrame([(k, v) for k, v in enumerate(values)], "k int, v string")
    return [r[1] for r in sorted(df.select("k", fn(F.col("v"))).collect())] if values else []


def _check(spark, fn, cases):
    assert dict(zip(cases, _apply(spark, list(cases), fn), strict=True)) == cases


def test_written_out_cases(spark):
    _check(spark, numeric.parse_money, {
        "10": 10.0, "12.5": 12.5, "12,5": 12.5, "R$ 1.234,56": 1234.56, "1.234.567,8": 1234567.8, "-3": -3.0, "R$": None,
        "": None, "12d": None, "NaN": None, "1_000": None, ".5": 0.5, "5.": 5.0, "-": None, "1,2,3": None})
    _check(spark, numeric.coerce_numeric, {"7": 7.0, " 7.5 ": 7.5, "1e2": 100.0, "+4": 4.0, "1,5": None, "inf": None, "two": None, "": None})
    _check(spark, dates.parse_mixed_dates, {
        "2024-02-29": datetime(2024, 2, 29), "2023-02-29": None, "2024/01/05": datetime(2024, 1, 5), "31/12/2023": datetime(2023, 12, 31),
        "5-1-2024": datetime(2024, 1, 5), "05/01/24": datetime(2024, 1, 5), " 2024-01-05 10:20:30 ": datetime(2024, 1, 5, 10, 20, 30),
        "13/13/2024": None, "": None, "soon": None})
    _check(spark, text.normalize_name, {"  pão  DE\tqueijo ": "Pão De Queijo", "d'água e-mail": "D'Água E-Mail", "a1b": "A1B", "": ""})


def test_every_written_date_reads_back(spark):
    pick = random.Random(3)
    days = [datetime(1990, 1, 1) + timedelta(days=pick.randrange(20_000)) for _ in range(500)]
    for layout in ("%Y-%m-%d", "%Y/%m/%d", "%d/%m/%Y", "%d-%m-%Y"):
        assert _apply(spark, [d.strftime(layout) for d in days], dates.parse_mixed_dates) == days


def test_formatted_money_reads_back(spark):
    pick = random.Random(4)
    cents = [pick.randrange(10 ** pick.randint(1, 10)) for _ in range(1000)]
    written = [f"R$ {c // 100:,}".replace(",", ".") + f",{c % 100:02d}" for c in cents]
    assert all(abs(v - c / 100) < 1e-6 for v, c in zip(_apply(spark, written, numeric.parse_money), cents, strict=True))


def test_completed_ids_are_valid_and_one_changed_digit_is_not(spark):
    pick = random.Random(5)
    bases = [f"{pick.randrange(10 ** 12):012d}" for _ in range(500)]
    whole = _apply(spark, bases, cnpj.complete_cnpj)
    assert all(w.startswith(b) and len(w) == 14 for w, b in zip(whole, bases, strict=True))
    assert all(_apply(spark, whole, cnpj.cnpj_is_valid))
    # The last digit is a function of the others, so another last digit can't be valid.
    assert not any(_apply(spark, [w[:-1] + str((int(w[-1]) + 1) % 10) for w in whole], cnpj.cnpj_is_valid))
    _check(spark, cnpj.cnpj_is_valid, {"11.222.333/0001-81": True, "11222333000182": False, "00000000000000": False, "1122": False})
