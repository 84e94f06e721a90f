"""Rounding helpers that stay inside Spark's generated code.

Two rounding rules occur in the service:

* decimal results (stored rates and cell means) round half away from zero, as a
  database does for DECIMAL columns;
* values shown to users are doubles rounded like C's ``printf("%.nf")``: the exact
  binary value of the double decides, ties go to the even digit.  So 0.15 shows as
  0.1, because the double nearest 0.15 lies just below it.

Spark's ``round``/``bround`` work on the shortest decimal form of a double and
disagree with ``printf`` in a few percent of ties, so :func:`printf_round` computes
the exact product ``x * 10**n`` as the sum of two doubles (Dekker's product) and
decides the tie from the error term.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Veltkamp's splitting constant for doubles: 2**27 + 1.
_SPLIT = 134217729.0


def _split(x: Column) -> tuple[Column, Column]:
    t = x * F.lit(_SPLIT)
    hi = t - (t - x)
    return hi, x - hi


def printf_round(col: Column, places: int) -> Column:
    """Round a double to ``places`` decimals from its exact binary value.

    Gives the double nearest to the text ``printf("%.{places}f", x)``; NaN and null
    pass through.
    """
    x = col.cast("double")
    scale = float(10 ** places)
    p = x * F.lit(scale)
    x_hi, x_lo = _split(x)
    s = F.lit(scale)
    s_hi, s_lo = _split(s)
    # p + err == x * scale exactly.
    err = ((x_hi * s_hi - p) + x_hi * s_lo + x_lo * s_hi) + x_lo * s_lo
    f = F.floor(p).cast("double")
    frac = p - f
    odd = F.pmod(f, F.lit(2.0)) == F.lit(1.0)
    up = (frac > 0.5) | ((frac == 0.5) & ((err > 0) | ((err == 0) & odd)))
    rounded = (f + F.when(up, F.lit(1.0)).otherwise(F.lit(0.0))) / s
    return F.when(F.isnan(x), x).otherwise(rounded)


def exact_quotient(total: Column, count: Column) -> Column:
    """``total / count`` as a decimal(38,20): exact far past any rounding boundary.

    ``total`` may be an integer or a two-decimal sum up to 10**18.
    """
    return total.cast("decimal(20,2)") / count.cast("decimal(20,0)")


def whole_quotient(total: Column, count: Column) -> Column:
    """``total / count`` of whole numbers as a long, rounded half away from zero, exactly.

    Below 2**53 the quotient of two doubles never reaches a whole number that the exact one
    doesn't, so no decimals are needed there.
    """
    size = F.abs(total.cast("long"))
    near = F.floor((size * 2 + count) / (count * 2))
    exact = F.round(total.cast("decimal(20,0)") / count.cast("decimal(20,0)"), 0).cast("long")
    return F.when((size <= 10**15) & count.between(1, 10**15), F.when(total < 0, -near).otherwise(near)).otherwise(exact)


def hundredths(whole: Column) -> Column:
    """A number of hundredths as a decimal with two places."""
    return whole.cast("decimal(18,0)") * F.lit(Decimal("0.01"))
