"""Exact money arithmetic as JVM-side Column expressions.

Money is ``decimal(19,4)`` and discounts are ``decimal(5,4)``; nothing goes
through floating point. Multiplications are arranged so the exact product fits
in 38 digits, and rounding happens once, half up, at the end.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(19,4)"


def _one() -> Column:
    return F.lit(Decimal("1"))


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def exact_line_amount(quantity: Column | str, unit_price: Column | str, discount: Column | str) -> Column:
    """``quantity * unit_price * (1 - discount)`` with no rounding at all.

    Quantity is widened to ``decimal(10,4)`` so a short and a fact quantity of
    ``decimal(18,4)`` give the same exact ``decimal(37,12)`` product.
    """
    q = _c(quantity).cast("decimal(10,4)")
    p = _c(unit_price).cast(MONEY_TYPE)
    d = _c(discount).cast("decimal(5,4)")
    return q * p * (_one() - d)


def line_total(quantity: Column | str, unit_price: Column | str, discount: Column | str) -> Column:
    """Line total rounded half up to 4 decimals, as money."""
    return F.round(exact_line_amount(quantity, unit_price, discount), 4).cast(MONEY_TYPE)


def extended_price(quantity: Column | str, unit_price: Column | str, discount: Column | str) -> Column:
    """Line amount rounded half up to 2 decimals and stored as money."""
    return F.round(exact_line_amount(quantity, unit_price, discount), 2).cast(MONEY_TYPE)


def exact_discount_amount(quantity: Column | str, unit_price: Column | str, discount: Column | str) -> Column:
    """``discount * unit_price * quantity`` exactly (scale 12)."""
    q = _c(quantity).cast("decimal(10,4)")
    return _c(discount).cast("decimal(5,4)") * _c(unit_price).cast(MONEY_TYPE) * q


def round_money(x: Column, scale: int = 4) -> Column:
    """Round half up to ``scale`` decimals and store as money."""
    return F.round(x, scale).cast(MONEY_TYPE)


def money_div(a: Column | str, b: Column | str) -> Column:
    """``a / b`` truncated toward zero at 4 decimals; null when ``b`` is 0 or null.

    Spark's decimal division rounds at its result scale, so the quotient is
    first floored on absolute values and then corrected by one step when the
    rounding pushed it past the exact value; the result equals integer
    division of the unscaled values.
    """
    a, b = _c(a), _c(b)
    bn = F.nullif(b, F.lit(0))
    aa, bb = F.abs(a), F.abs(bn)
    q = F.floor(aa / bb, 4)
    q = F.when(q * bb > aa, q - F.lit(Decimal("0.0001"))).otherwise(q)
    sign = F.when((a < 0) != (bn < 0), F.lit(Decimal("-1"))).otherwise(_one())
    return (q * sign).cast(MONEY_TYPE)


def percent_2dp(ratio: Column) -> Column:
    """A ratio already truncated at 4 decimals, times 100, rounded to 2 decimals."""
    return F.round(ratio * F.lit(100), 2).cast("decimal(19,2)")
