"""Feature matrices: one builder, five presets.

A matrix is the cohort left-joined to the member profile, to the member's
last-day payment rows and to its usage aggregates, then projected to the
preset's columns. Training presets keep every last-day payment row (ties
multiply a member's rows); scoring presets keep one row per member.

Plan shape: usage is reduced by a partial aggregate before its shuffle. Payments
come last: they are counted per member first, and members with very many
last-day rows are split over several tasks of the join. The member-level side
has one row per member, and ``transactions`` is read twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from churnlab import AS_OF
from churnlab.operators import aggregates, blocks
from churnlab.sources import schemas
from churnlab.sources.tables import ChurnTables, load_tables


@dataclass(frozen=True)
class MatrixPreset:
    name: str
    cohort: str
    columns: tuple[str, ...]
    one_row_per_member: bool
    usage_cap: int = aggregates.USAGE_CAP


def _names(schema) -> tuple[str, ...]:
    return tuple(schema.fieldNames())


LINEAR = MatrixPreset("linear", "train_cohort", _names(schemas.LINEAR_MATRIX), False)
FOREST = MatrixPreset("forest", "train_cohort", _names(schemas.FOREST_MATRIX), False)
WIDE = MatrixPreset("wide", "score_cohort", _names(schemas.WIDE_MATRIX), True)
COMPACT = MatrixPreset("compact", "score_cohort", _names(schemas.COMPACT_MATRIX), True)

# What the models fitted on the training matrices need, one row per scoring member.
SCORING = MatrixPreset("scoring", "score_cohort",
                       tuple(c for c in LINEAR.columns if c != "is_churn") + ("gender", "num_985"), True)

PRESETS = {p.name: p for p in (LINEAR, FOREST, WIDE, COMPACT, SCORING)}


def matrix_expressions(as_of: str = AS_OF, usage_cap: int = aggregates.USAGE_CAP):
    from pyspark.sql import functions as F

    exprs = {"msno": F.col("msno"), "is_churn": F.col("is_churn")}
    exprs.update(blocks.member_expressions(as_of))
    exprs.update(blocks.payment_expressions(as_of))
    exprs.update(blocks.usage_expressions(usage_cap))
    return exprs


def join_blocks(tables: ChurnTables, one_row_per_member: bool = False) -> DataFrame:
    """Cohort left-joined to the member profile, the usage aggregates and, last, the
    last-day payment rows (all of them, or one per member)."""
    members = tables.members.select(*blocks.MEMBER_COLUMNS)
    usage = aggregates.usage_aggregates(tables.user_logs)
    base = tables.cohort.join(members, "msno", "left").join(usage, "msno", "left")
    return blocks.join_last_day_payments(base, tables.transactions, one_row_per_member)


def build_matrix(tables: ChurnTables, preset: MatrixPreset = LINEAR,
                 as_of: str = AS_OF) -> DataFrame:
    """The preset's feature matrix over ``tables`` (cohort as given)."""
    base = join_blocks(tables, preset.one_row_per_member)
    exprs = matrix_expressions(as_of, preset.usage_cap)
    return base.select(*[exprs[c].alias(c) for c in preset.columns])


def matrix_from_dir(spark: SparkSession, tables_dir: str, preset: MatrixPreset,
                    as_of: str = AS_OF) -> DataFrame:
    return build_matrix(load_tables(spark, tables_dir, preset.cohort), preset, as_of)


def train_matrix_linear(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric training matrix: one row per training member and last-day payment."""
    return matrix_from_dir(spark, tables_dir, LINEAR)


def train_matrix_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forest training matrix: raw categories, last-payment details, expiry, usage sums."""
    return matrix_from_dir(spark, tables_dir, FOREST)


def score_matrix_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scoring matrix, one row per scoring member, with an unknown-channel flag."""
    return matrix_from_dir(spark, tables_dir, WIDE)


def score_matrix_compact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unlabelled compact scoring matrix, one row per scoring member."""
    return matrix_from_dir(spark, tables_dir, COMPACT)


# ---------------------------------------------------------------- statements

def _matrix_sql(cohort: str, columns: tuple[str, ...], one_row_per_member: bool) -> str:
    from churnlab.plans.sqltext import (
        LAST_DAY_ROWS, USAGE_AGG, clean_age, days_after_as_of, days_before_as_of, decoded,
        months_before_as_of)

    exprs = {
        "msno": "c.msno", "is_churn": "c.is_churn", "bd": clean_age("m.bd"),
        "gender": "m.gender", "registered_via": "m.registered_via",
        "gen_male": "CASE WHEN m.gender = 'male' THEN 1 ELSE 0 END",
        "gen_female": "CASE WHEN m.gender = 'female' THEN 1 ELSE 0 END",
        "gen_unk": "CASE WHEN m.gender IN ('male', 'female') THEN 0 ELSE 1 END",
        "reg_via_unk": "CASE WHEN m.registered_via IN (3, 4, 7, 9, 13) THEN 0 ELSE 1 END",
        "months_since_reg": months_before_as_of(decoded("m.registration_init_time")),
        "days_since_last_trans": days_before_as_of(decoded("t.transaction_date")),
        "texpdate": decoded("t.membership_expire_date"),
        "days2texp": days_after_as_of(decoded("t.membership_expire_date")),
        "lcount": "CAST(least(COALESCE(u.ulogs_count, 0), 25) AS INTEGER)",
    }
    for c in ("payment_plan_days", "is_auto_renew", "is_cancel", "actual_amount_paid",
              "payment_method_id"):
        exprs[c] = f"t.{c}"
    for c in ("num_25", "num_50", "num_985", "num_unq", "total_secs"):
        exprs[c] = f"u.{c}"
    last = LAST_DAY_ROWS
    if one_row_per_member:
        last = (f"SELECT * FROM ({LAST_DAY_ROWS}) QUALIFY row_number() OVER (PARTITION BY msno "
                "ORDER BY payment_plan_days ASC NULLS LAST, actual_amount_paid ASC NULLS LAST) = 1")
    select = ",\n       ".join(f"{exprs[c]} AS {c}" for c in columns)
    return f"""
SELECT {select}
FROM {cohort} c
LEFT JOIN members m ON c.msno = m.msno
LEFT JOIN ({last}) t ON c.msno = t.msno
LEFT JOIN ({USAGE_AGG}) u ON c.msno = u.msno"""


TRAIN_MATRIX_LINEAR_SQL = _matrix_sql("train_cohort", LINEAR.columns, False)
TRAIN_MATRIX_FOREST_SQL = _matrix_sql("train_cohort", FOREST.columns, False)
SCORE_MATRIX_WIDE_SQL = _matrix_sql("score_cohort", WIDE.columns, True)
SCORE_MATRIX_COMPACT_SQL = _matrix_sql("score_cohort", COMPACT.columns, True)
