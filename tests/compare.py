"""Compare a Spark result with a DuckDB reference result as multisets.

Rows are compared after normalising values: decimals and floats as floats
within a relative tolerance, dates as ISO text, NULL equal to NULL.  Column
names must match; column order does not matter.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ["ticket_sales", "station_codes", "discount_rates"]


def duckdb_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir}/{table}.parquet')")
    return con


def run_reference(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (decimal.Decimal, float, int)) and not isinstance(v, bool):
        f = float(v)
        return None if math.isnan(f) else f
    if isinstance(v, (dt.date, dt.datetime)):
        return v.isoformat()
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, v) if isinstance(v, str) else (2, str(v)) if isinstance(v, bool) else (3, v) for v in row)


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def compare(
    spark_names: list[str], spark_rows: list, ref_names: list[str], ref_rows: list, rel: float = 1e-6, abs_tol: float = 1e-6
) -> list[str]:
    """Differences between the two results (empty when they agree)."""
    problems = []
    if sorted(spark_names) != sorted(ref_names):
        return [f"columns differ: spark={spark_names} reference={ref_names}"]
    order = [ref_names.index(n) for n in spark_names]
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    right = sorted((tuple(_norm(r[i]) for i in order) for r in ref_rows), key=_key)
    if len(left) != len(right):
        problems.append(f"row counts differ: spark={len(left)} reference={len(right)}")
    for a, b in zip(left, right):
        if not all(_close(x, y, rel, abs_tol) for x, y in zip(a, b)):
            problems.append(f"spark {a} != reference {b}")
            if len(problems) > 5:
                break
    return problems
