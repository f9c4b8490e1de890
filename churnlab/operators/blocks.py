"""Feature blocks keyed by member: member profile, last-day payments, usage.

Each block is a plain DataFrame keyed by ``msno``. A matrix is a chain of
left joins from the cohort onto these blocks; all joins share the key, so
every input is shuffled once and the joins line up on the same partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlab import AS_OF
from churnlab.functions import dates, encoding
from churnlab.operators import latest

MEMBER_COLUMNS = ("msno", "bd", "gender", "registered_via", "registration_init_time")

PAYMENT_COLUMNS = ("payment_method_id", "payment_plan_days", "plan_list_price",
                   "actual_amount_paid", "is_auto_renew", "transaction_date",
                   "membership_expire_date", "is_cancel")


def member_expressions(as_of: str = AS_OF) -> dict[str, Column]:
    """Member features, as expressions over a cohort left-joined to members."""
    regdate = dates.decode_yyyymmdd("registration_init_time", as_of)
    exprs = {
        "bd": encoding.clean_age("bd"),
        "gender": F.col("gender"),
        "registered_via": F.col("registered_via"),
        "registration_init_time": F.col("registration_init_time"),
        "regdate": regdate,
        "days_since_reg": dates.days_since(regdate, as_of),
        "months_since_reg": dates.months_since(regdate, as_of),
    }
    exprs.update(encoding.gender_flags("gender"))
    exprs.update(encoding.channel_flags("registered_via"))
    return exprs


def payment_expressions(as_of: str = AS_OF) -> dict[str, Column]:
    """Last-payment features, as expressions over a cohort left-joined to the
    member's last-day payment rows (NULL payment columns when it has none)."""
    last = dates.decode_yyyymmdd("transaction_date", as_of)
    texp = dates.decode_yyyymmdd("membership_expire_date", as_of)
    exprs = {c: F.col(c) for c in PAYMENT_COLUMNS}
    exprs.update({
        "last_tdate": last,
        "days_since_last_trans": dates.days_since(last, as_of),
        "pmethod_41": encoding.equals_flag("payment_method_id", 41),
        "pmethod_oth": encoding.not_equals_flag("payment_method_id", 41),
        "plan_days_30": encoding.equals_flag("payment_plan_days", 30),
        "plan_days_oth": encoding.not_equals_flag("payment_plan_days", 30),
        "texpdate": texp,
        "days2texp": dates.days_until(texp, as_of),
    })
    return exprs


def usage_expressions(cap: int = 25) -> dict[str, Column]:
    """Usage features, as expressions over a cohort left-joined to usage aggregates."""
    count = F.coalesce(F.col("ulogs_count"), F.lit(0)).cast("long")
    return {
        "ulogs_count": count,
        "lcount": encoding.capped_count(count, cap),
        "num_25": F.col("num_25"), "num_50": F.col("num_50"), "num_985": F.col("num_985"),
        "num_unq": F.col("num_unq"), "total_secs": F.col("total_secs"),
    }


def join_last_day_payments(base: DataFrame, transactions: DataFrame,
                           one_per_member: bool = False) -> DataFrame:
    """``base`` (one row per member) left-joined to the payment rows on each member's last
    payment day.

    All of them (ties and repeats kept), or with ``one_per_member`` the one
    smallest in (payment_plan_days, actual_amount_paid), NULL last.
    """
    tx = transactions.select("msno", *PAYMENT_COLUMNS)
    if one_per_member:
        return base.join(latest.latest_row(tx, "msno", "transaction_date",
                                           tie_break=("payment_plan_days", "actual_amount_paid")), "msno", "left")
    return latest.join_rows(base, tx, "msno", "transaction_date")
