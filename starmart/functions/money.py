"""Exact money arithmetic.

Spark keeps at most six fractional digits when it divides two decimals, so
``round(a / b * 100, 2)`` can round twice (12.3449996 -> 12.345000 -> 12.35).
``round_div`` rounds the exact quotient once, half away from zero, using
integral division on the decimal operands.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_div(numerator: Column | str, denominator: Column | str, scale: int = 2) -> Column:
    """``numerator / denominator`` rounded half away from zero to ``scale`` places.

    NULL when the denominator is NULL or 0.  The result is ``decimal(38, scale)``.
    """
    a, b = _col(numerator), _col(denominator)
    factor = 2 * 10**scale
    q = F.call_function("div", F.abs(a) * F.lit(factor) + F.abs(b), F.abs(b) * F.lit(2))
    signed = F.when((a < 0) != (b < 0), -q).otherwise(q)
    unit = F.lit(Decimal(1).scaleb(-scale)) if scale else F.lit(1)
    value = (signed.cast(T.DecimalType(38, 0)) * unit).cast(T.DecimalType(38, scale))
    return F.when(b != 0, value)


def pct(numerator: Column | str, denominator: Column | str, scale: int = 2) -> Column:
    """Percentage ``100 * numerator / denominator``, rounded once."""
    return round_div(_col(numerator) * F.lit(100), denominator, scale)


def round_half_up(c: Column | str, scale: int = 2) -> Column:
    """Round half away from zero to ``decimal(38, scale)``."""
    return F.round(_col(c), scale).cast(T.DecimalType(38, scale))


def currency_text(c: Column | str) -> Column:
    """Dollar text with comma thousands and two decimals: ``$1,234.50``, ``-$3.00``."""
    x = _col(c)
    digits = F.format_number(F.round(F.abs(x), 2), 2)
    return F.when(x.isNotNull(), F.concat(F.when(x < 0, F.lit("-$")).otherwise(F.lit("$")), digits))
