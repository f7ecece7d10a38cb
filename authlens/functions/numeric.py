"""Column expressions for guarded arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Replacement values for non-finite model features.
POS_INF_VALUE = 1e9
NEG_INF_VALUE = -1e9


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double, 0.0 when den is 0 or either side is null."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def high_risk(failures: Column) -> Column:
    """Estimated high-risk attempts: failures x 0.3 rounded half to even, at least 0."""
    return F.greatest(F.lit(0), F.bround(failures.cast("double") * F.lit(0.3), 0).cast("long"))


def finite(x: Column) -> Column:
    """Double with null and NaN as 0, +inf as 1e9 and -inf as -1e9; finite values unchanged."""
    d = x.cast("double")
    return (
        F.when(d.isNull() | F.isnan(d), F.lit(0.0))
        .when(d == F.lit(float("inf")), F.lit(POS_INF_VALUE))
        .when(d == F.lit(float("-inf")), F.lit(NEG_INF_VALUE))
        .otherwise(d)
    )
