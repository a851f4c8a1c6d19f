"""Exact decimal rounding and guarded ratios.

Money is kept in decimals from parse to output, so results never depend on how
Spark splits or orders the rows. Ratios are rounded half away from zero from the
exact quotient: the quotient is never materialised at a finite scale first, which
would round twice.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Operand type for ratios: wide enough for network totals at petabyte scale
# (19 integer digits) and exact for every fact column (at most 9 decimals).
_OPERAND = "decimal(28,9)"


def round_half_up(col: Column, scale: int = 2) -> Column:
    """Round a decimal half away from zero; the result is DECIMAL(38, scale)."""
    return F.round(col, scale).cast(f"decimal(38,{scale})")


def ratio_half_up(num: Column, den: Column, factor: int = 1, scale: int = 2) -> Column:
    """factor * num / den rounded half away from zero to `scale` places, exactly.

    Null when either side is null or the divisor is zero. Computed as an integral
    division of scaled operands, q = (2|a| + |b|) div 2|b| with a = num * factor *
    10^scale and b = den, then signed; no intermediate rounding happens. The result
    is DECIMAL(38, scale).
    """
    n = num.cast(_OPERAND)
    d = den.cast(_OPERAND)
    a = n * F.lit(factor * 10**scale).cast("decimal(18,0)")
    two = F.lit(2).cast("decimal(1,0)")
    q = F.call_function("div", two * F.abs(a) + F.abs(d), two * F.abs(d))
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    unit = F.lit(10**-scale if scale else 1).cast(f"decimal({scale + 1},{scale})")
    value = (signed.cast("decimal(20,0)") * unit).cast(f"decimal(38,{scale})")
    return F.when(d != 0, value)


def mean_half_up(total: Column, count: Column, scale: int = 2) -> Column:
    """Exact mean total / count, rounded half away from zero; null for no values."""
    return ratio_half_up(total, count, 1, scale)


def safe_divide(num: Column, den: Column) -> Column:
    """num / den as a double, null on a zero or null divisor."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))
