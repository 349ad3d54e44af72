"""Numeric column helpers: half-even rounding, exact fixed-point text, and tolerant number parsing.

All of them are built from Spark SQL built-ins, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonescan.functions.text import strip_text

INF = float("inf")

# Veltkamp splitter for IEEE doubles (2**27 + 1): splits a double into two halves whose products are exact.
_SPLITTER = 134217729.0


def round_even(x: Column, digits: int) -> Column:
    """Round to ``digits`` decimals with ties to even on the scaled value: rint(x * 10^d) / 10^d."""
    scale = float(10**digits)
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def _split(a: Column) -> tuple[Column, Column]:
    c = a * F.lit(_SPLITTER)
    hi = c - (c - a)
    return hi, a - hi


def _split_const(b: float) -> tuple[float, float]:
    c = b * _SPLITTER
    hi = c - (c - b)
    return hi, b - hi


def _exact_product(a: Column, b: float) -> tuple[Column, Column]:
    """Return (p, e) with p = fl(a*b) and p + e == a*b exactly.

    For b = 2 the product is exact.  For b = 20, 20a = 16a + 4a with both terms exact, so the
    rounded sum and its error (Knuth's two-sum) give it in a few operations.  Any other b uses
    Dekker's two-product.
    """
    if b == 2.0:
        return a * F.lit(2.0), F.lit(0.0)
    if b == 20.0:
        x, y = a * F.lit(16.0), a * F.lit(4.0)
        s = x + y
        bb = s - x
        return s, (x - (s - bb)) + (y - bb)
    p = a * F.lit(b)
    ah, al = _split(a)
    bh, bl = _split_const(b)
    e = ((ah * F.lit(bh) - p) + ah * F.lit(bl) + al * F.lit(bh)) + al * F.lit(bl)
    return p, e


def signed_negative(x: Column) -> Column:
    """True when ``x`` carries a minus sign in fixed-point text: below zero, -0.0 or -inf (not NaN)."""
    return (x < 0) | ((x == 0) & x.cast("string").startswith("-"))


def _fixed_text(x: Column, p: Column, e: Column, digits: int) -> Column:
    scale = 10**digits
    # t = 2 * 10^d * |x| = p + e exactly.  The answer is the integer nearest to t / 2.  rint(p / 2)
    # is right unless p is an odd integer (t / 2 sits on a tie in double precision): then the sign
    # of the exact remainder e decides, and only e == 0 is a true tie (ties go to even).
    on_tie = F.pmod(p, F.lit(2.0)) == 1
    r = F.when(on_tie & (e > 0), (p + 1) / 2).when(on_tie & (e < 0), (p - 1) / 2).otherwise(F.rint(p / 2)).cast("long")
    if digits > 0:
        body = F.concat(
            (r / F.lit(scale)).cast("long").cast("string"),
            F.lit("."),
            F.lpad(F.pmod(r, F.lit(scale)).cast("string"), digits, "0"),
        )
    else:
        body = r.cast("string")
    negative = signed_negative(x)
    # Past 2**52 a double has no fractional digits left to round; print its integral value.
    big = F.format_string(f"%.{digits}f", x)
    return (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(x), F.lit("nan"))
        .when(x == F.lit(INF), F.lit("inf"))
        .when(x == F.lit(-INF), F.lit("-inf"))
        .when(p >= F.lit(2.0**52), big)
        .when(negative, F.concat(F.lit("-"), body))
        .otherwise(body)
    )


def format_fixed(x: Column, digits: int) -> Column:
    """Text of ``x`` with ``digits`` decimals, rounded from the exact binary value (ties to even).

    This is what C's and Python's ``%.Nf`` produce: 0.15 is stored as 0.1499999..., so it becomes
    "0.1", and an exact tie such as 12.25 becomes "12.2".  Java's formatter rounds the shortest
    decimal text half-up instead, so ``format_string`` alone would disagree on such values.
    Negative values keep their sign even when they round to zero ("-0.0"); NaN and infinities
    print as "nan", "inf" and "-inf".  For a large input expression prefer ``with_fixed_text``,
    which computes the intermediate values once.
    """
    p, e = _exact_product(F.abs(x), float(2 * 10**digits))
    return _fixed_text(x, p, e, digits)


def with_fixed_text(df: DataFrame, value: str, name: str, digits: int) -> DataFrame:
    """``df`` plus column ``name`` = ``format_fixed(value, digits)``, staged in two projections.

    The exact product is computed once into helper columns, so the text expression refers to
    them instead of repeating the value's expression many times over.
    """
    p_col, e_col = f"_{name}_p", f"_{name}_e"
    p, e = _exact_product(F.abs(F.col(value)), float(2 * 10**digits))
    staged = df.withColumn(p_col, p).withColumn(e_col, e)
    return staged.withColumn(name, _fixed_text(F.col(value), F.col(p_col), F.col(e_col), digits)).drop(p_col, e_col)


_DECIMAL = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def parse_number(text: Column) -> Column:
    """Parse free text as a double the way a CSV reader of numbers does.

    Surrounding white space is removed; plain decimals and exponent literals parse; 'nan' and
    'inf'/'infinity' (any case, optional sign) give NaN and infinities; anything else
    ('', 'N/A', '1,234.50', a dash) gives NULL.
    """
    t = strip_text(text)
    low = F.lower(t)
    return (
        F.when(t.rlike(_DECIMAL), t.try_cast("double"))
        .when(low.isin("nan", "+nan", "-nan"), F.lit(float("nan")))
        .when(low.isin("inf", "+inf", "infinity", "+infinity"), F.lit(INF))
        .when(low.isin("-inf", "-infinity"), F.lit(-INF))
        .otherwise(F.lit(None).cast("double"))
    )


def finite(x: Column) -> Column:
    """True for a non-null, non-NaN, finite double."""
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(INF))
