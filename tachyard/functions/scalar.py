"""Small scalar column functions used across the jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN becomes NULL; other values, NULL included, pass unchanged."""
    x = _col(c)
    return F.when(~F.isnan(x), x)


def round_half_even(c) -> Column:
    """Round to a whole number, exact halves to the even neighbour, as a
    DOUBLE; no clamping."""
    return F.bround(_col(c), 0).cast("double")


def classify(prob, threshold: float = 0.5) -> Column:
    """1 when the probability is strictly above the threshold, else 0."""
    return F.when(_col(prob) > F.lit(threshold), 1).otherwise(0).cast("int")


def class_name(pred, positive: str = "Failure", negative: str = "Normal") -> Column:
    """Name of a 0/1 class."""
    return F.when(_col(pred) == 1, F.lit(positive)).when(_col(pred) == 0, F.lit(negative))


def maintenance_flag(rate, threshold) -> Column:
    """1 when the rate is strictly above the threshold, else 0."""
    return F.when(_col(rate) > _col(threshold), 1).otherwise(0).cast("int")


def prefix_payload(c, prefix: str = "Processed: ") -> Column:
    """Prepend a marker text to a payload; the result is no longer JSON."""
    return F.concat(F.lit(prefix), _col(c).cast("string"))


def in_range(c, lo, hi, as_float: bool = True) -> Column:
    """Inclusive range test at FLOAT precision; NULL and NaN fail."""
    x = _col(c)
    lo_l = F.lit(lo).cast("float") if as_float else F.lit(lo)
    hi_l = F.lit(hi).cast("float") if as_float else F.lit(hi)
    return F.coalesce(x.isNotNull() & ~F.isnan(x) & (x >= lo_l) & (x <= hi_l), F.lit(False))


def strictly_outside(c, lo, hi, as_float: bool = True) -> Column:
    """True when a present value is strictly below ``lo`` or above ``hi``;
    NULL and NaN give False."""
    x = _col(c)
    lo_l = F.lit(lo).cast("float") if as_float else F.lit(lo)
    hi_l = F.lit(hi).cast("float") if as_float else F.lit(hi)
    return F.coalesce(x.isNotNull() & ~F.isnan(x) & ((x < lo_l) | (x > hi_l)), F.lit(False))


def flag_quartile_fence(ones, n, k: float) -> Column:
    """Upper fence ``q3 + k*(q3 - q1)`` of a multiset of ``n`` 0/1 flags
    holding ``ones`` ones, with linearly interpolated quartiles.

    With ``z = n - ones`` zeros the sorted flags are z zeros then ones, so the
    p-quantile at position ``p*(n-1)`` is ``clamp(p*(n-1) - z + 1, 0, 1)``.
    """
    n_ = _col(n).cast("double")
    z = n_ - _col(ones).cast("double")

    def q(p):
        return F.least(F.greatest(F.lit(p) * (n_ - F.lit(1.0)) - z + F.lit(1.0), F.lit(0.0)), F.lit(1.0))

    q1, q3 = q(0.25), q(0.75)
    return q3 + F.lit(float(k)) * (q3 - q1)
