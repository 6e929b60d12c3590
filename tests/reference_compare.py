"""Compare a Spark result with a DuckDB reference query over the same landing tables."""

import math
import os
from datetime import date, datetime

import duckdb

TABLES = ["biz_raw", "txn_raw", "api_pages", "run_log"]


def duck(data_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, date):
        return datetime(v.year, v.month, v.day)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, int):
        return float(v)
    return v


def same_rows(spark_rows, duck_rows, money_tol=0.0101):
    """Multiset equality; floats equal within rounding of cents or 1e-9 relative."""
    def key(row):
        return tuple((v is None, round(v, 1) if isinstance(v, float) else str(v)) for v in row)
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=key)
    b = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=key)
    if len(a) != len(b):
        return False, f"row counts {len(a)} != {len(b)}"
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) or isinstance(v, float):
                if u is None or v is None:
                    if u is not v:
                        return False, f"{x} != {y}"
                elif not (math.isclose(u, v, rel_tol=1e-9, abs_tol=1e-9) or abs(u - v) <= money_tol):
                    return False, f"{x} != {y}"
            elif u != v:
                return False, f"{x} != {y}"
    return True, ""
