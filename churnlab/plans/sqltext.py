"""Text fragments for the DuckDB statements that state what a query returns.

Each query module keeps its statement as a top-level constant beside the
query; tests run it with DuckDB over the same Parquet tables (registered as
views under their table names) and compare. These helpers only spell common
expressions once, in DuckDB's dialect.
"""

from __future__ import annotations

AS_OF_DATE = "DATE '2017-03-31'"


def date_or_null(v: str) -> str:
    """The date spelled by yyyymmdd integer ``v``, NULL otherwise."""
    return (f"CASE WHEN {v} BETWEEN 10101 AND 99991231 THEN "
            f"CAST(try_strptime(lpad(CAST({v} AS VARCHAR), 8, '0'), '%Y%m%d') AS DATE) END")


def decoded(v: str) -> str:
    """The date spelled by yyyymmdd integer ``v``, the reference date otherwise."""
    return f"COALESCE({date_or_null(v)}, {AS_OF_DATE})"


def is_invalid(v: str) -> str:
    """True for a non-NULL ``v`` that spells no date."""
    return (f"({v} IS NOT NULL AND NOT COALESCE({v} BETWEEN 10101 AND 99991231 AND "
            f"try_strptime(lpad(CAST({v} AS VARCHAR), 8, '0'), '%Y%m%d') IS NOT NULL, FALSE))")


def days_before_as_of(d: str) -> str:
    return f"CAST(date_diff('day', {d}, {AS_OF_DATE}) AS INTEGER)"


def days_after_as_of(d: str) -> str:
    return f"CAST(date_diff('day', {AS_OF_DATE}, {d}) AS INTEGER)"


def months_before_as_of(d: str) -> str:
    return f"CAST(floor(date_diff('day', {d}, {AS_OF_DATE}) / 30.0) AS INTEGER)"


def clean_age(bd: str) -> str:
    return f"CAST(CASE WHEN {bd} IS NULL THEN 25 WHEN {bd} < 18 THEN 18 WHEN {bd} > 70 THEN 70 ELSE {bd} END AS INTEGER)"


def nan_null(x: str) -> str:
    return f"CASE WHEN isnan({x}) THEN NULL ELSE {x} END"


# Per-member usage aggregates over the whole user_logs table.
USAGE_AGG = f"""
  SELECT msno, max(date) AS date, count(date) AS ulogs_count,
         CAST(sum(num_25) AS BIGINT) AS num_25, CAST(sum(num_50) AS BIGINT) AS num_50,
         CAST(sum(num_985) AS BIGINT) AS num_985, CAST(sum(num_unq) AS BIGINT) AS num_unq,
         sum({nan_null('total_secs')}) AS total_secs
  FROM user_logs GROUP BY msno"""

# Per-member maximum payment date, joined back to every row on that date
# (null-safe, so a member whose dates are all NULL keeps all its rows).
LAST_DAY_ROWS = """
  SELECT t.* FROM transactions t
  JOIN (SELECT msno, max(transaction_date) AS md FROM transactions GROUP BY msno) m
    ON t.msno = m.msno AND t.transaction_date IS NOT DISTINCT FROM m.md"""
