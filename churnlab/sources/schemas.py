"""Declared schemas of the raw tables and of the feature matrices.

Raw tables are read by column name and cast to these types, so files with
extra columns or columns in another order still load. Matrix schemas give the
column order of each matrix and are used to restore types when a matrix is
read back from CSV.
"""

from __future__ import annotations

from pyspark.sql import types as T


_TYPES = {"STRING": T.StringType(), "INT": T.IntegerType(), "LONG": T.LongType(),
          "DOUBLE": T.DoubleType(), "DATE": T.DateType(), "BOOLEAN": T.BooleanType()}


def _schema(spec: str) -> T.StructType:
    """``"name TYPE, ..."`` to a nullable StructType (no session needed)."""
    fields = []
    for item in spec.split(","):
        name, type_name = item.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


COHORT = _schema("msno STRING, is_churn INT")

MEMBERS = _schema(
    "msno STRING, city INT, bd INT, gender STRING, registered_via INT, "
    "registration_init_time INT")

TRANSACTIONS = _schema(
    "msno STRING, payment_method_id INT, payment_plan_days INT, plan_list_price INT, "
    "actual_amount_paid INT, is_auto_renew INT, transaction_date INT, "
    "membership_expire_date INT, is_cancel INT")

USER_LOGS = _schema(
    "msno STRING, date INT, num_25 INT, num_50 INT, num_75 INT, num_985 INT, "
    "num_100 INT, num_unq INT, total_secs DOUBLE")

RAW_TABLES = {
    "train_cohort": COHORT,
    "score_cohort": COHORT,
    "members": MEMBERS,
    "transactions": TRANSACTIONS,
    "user_logs": USER_LOGS,
}

LINEAR_MATRIX = _schema(
    "msno STRING, is_churn INT, bd INT, gen_male INT, gen_female INT, gen_unk INT, "
    "months_since_reg INT, days_since_last_trans INT, payment_plan_days INT, "
    "actual_amount_paid INT, lcount INT, num_unq LONG, total_secs DOUBLE")

FOREST_MATRIX = _schema(
    "msno STRING, is_churn INT, bd INT, gender STRING, months_since_reg INT, "
    "registered_via INT, days_since_last_trans INT, payment_plan_days INT, "
    "is_auto_renew INT, is_cancel INT, actual_amount_paid INT, payment_method_id INT, "
    "texpdate DATE, days2texp INT, lcount INT, num_25 LONG, num_50 LONG, num_985 LONG, "
    "num_unq LONG, total_secs DOUBLE")

WIDE_MATRIX = _schema(
    "msno STRING, is_churn INT, bd INT, gen_male INT, gen_female INT, gen_unk INT, "
    "months_since_reg INT, reg_via_unk INT, days_since_last_trans INT, "
    "payment_plan_days INT, actual_amount_paid INT, lcount INT, num_unq LONG, "
    "total_secs DOUBLE")

COMPACT_MATRIX = _schema(
    "msno STRING, bd INT, days_since_last_trans INT, payment_plan_days INT, "
    "actual_amount_paid INT, lcount INT, num_unq LONG, total_secs DOUBLE")
