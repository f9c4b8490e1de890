"""Row comparison of a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import math

TABLES = ("train_cohort", "score_cohort", "members", "transactions", "user_logs")


def duck(tables_dir: str):
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if hasattr(v, "item") and not isinstance(v, (list, tuple)):
        v = v.item()
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "date") and callable(v.date) and type(v).__name__ in ("Timestamp", "datetime"):
        return v.date()
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((1, ""))
        elif isinstance(v, float):
            out.append((0, f"{v:.9g}"))
        else:
            out.append((0, str(v)))
    return out


def rows_equal(a, b, rel=1e-9, abs_tol=1e-9):
    if len(a) != len(b):
        return False, f"row count {len(a)} != {len(b)}"
    a = sorted(a, key=_key)
    b = sorted(b, key=_key)
    for i, (ra, rb) in enumerate(zip(a, b)):
        for j, (x, y) in enumerate(zip(ra, rb)):
            if x is None or y is None:
                if x is not y:
                    return False, f"row {i} col {j}: {x!r} != {y!r}"
            elif isinstance(x, float) or isinstance(y, float):
                if not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol):
                    return False, f"row {i} col {j}: {x!r} != {y!r}"
            elif x != y:
                return False, f"row {i} col {j}: {x!r} != {y!r}\n{ra}\n{rb}"
    return True, ""


def spark_rows(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def duck_rows(tables_dir: str, sql: str):
    con = duck(tables_dir)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


def assert_matches_sql(df, sql: str, tables_dir: str):
    names, expected = duck_rows(tables_dir, sql)
    assert df.columns == names, f"columns {df.columns} != {names}"
    ok, why = rows_equal(spark_rows(df), expected)
    assert ok, why
