"""Column encodings of member and payment attributes.

Every flag is 0 or 1 and never NULL: a missing input counts as "not equal".
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sign-up channels that get a flag of their own; any other value, or none, is
# "unknown".
CHANNELS = (3, 4, 7, 9, 13)

# Gender spellings recognised by the one-hot encoding, matched exactly.
GENDERS = ("male", "female")

# Age imputation and clamping bounds.
AGE_MISSING = 25
AGE_MIN = 18
AGE_MAX = 70


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def flag(predicate: Column) -> Column:
    """1 where the predicate holds, 0 where it is false or NULL."""
    return F.when(predicate, 1).otherwise(0)


def equals_flag(c, value) -> Column:
    """1 iff the column equals ``value``; NULL gives 0."""
    return _col(c).eqNullSafe(F.lit(value)).cast("int")


def not_equals_flag(c, value) -> Column:
    """1 - equals_flag: NULL gives 1."""
    return (1 - equals_flag(c, value)).cast("int")


def one_hot(c, values, prefix: str, unknown: str | None = "unk") -> dict[str, Column]:
    """Flags ``<prefix><v>`` for a fixed vocabulary, plus ``<prefix><unknown>``
    for anything else (NULL included), so the flags always sum to 1.

    Returns ``{name: column}`` in vocabulary order, the unknown flag last.
    """
    col = _col(c)
    flags = {f"{prefix}{v}": equals_flag(col, v) for v in values}
    if unknown is not None:
        known = F.coalesce(col.isin(*values), F.lit(False))
        flags[f"{prefix}{unknown}"] = flag(~known)
    return flags


def gender_flags(c="gender") -> dict[str, Column]:
    """``gen_male``, ``gen_female``, ``gen_unk``: exact, case-sensitive matches."""
    return one_hot(c, GENDERS, "gen_")


def gender_sign(c="gender") -> Column:
    """female -1, male 1, else 0, comparing the lower-cased text (no trimming)."""
    low = F.lower(_col(c))
    return (F.when(low == "female", -1).when(low == "male", 1).otherwise(0)).cast("int")


def channel_flags(c="registered_via") -> dict[str, Column]:
    """``reg_via_3`` ... ``reg_via_13`` and ``reg_via_unk``."""
    return one_hot(c, CHANNELS, "reg_via_")


def clean_age(c="bd", missing: int = AGE_MISSING, low: int = AGE_MIN,
              high: int = AGE_MAX) -> Column:
    """Impute a missing age, then clamp. Imputation first: ``least``/``greatest``
    skip NULL, so a bare clamp would turn a missing age into ``low``."""
    return F.least(F.greatest(F.coalesce(_col(c), F.lit(missing)), F.lit(low)),
                   F.lit(high)).cast("int")


def capped_count(c, cap: int, missing: int = -1) -> Column:
    """A count capped at ``cap``; ``missing`` for NULL."""
    return F.least(F.coalesce(_col(c), F.lit(missing)), F.lit(cap)).cast("int")


def nan_to_null(c) -> Column:
    """Floating NaN becomes NULL, so aggregates skip it like a missing value."""
    col = _col(c)
    return F.nanvl(col, F.lit(None).cast("double"))
