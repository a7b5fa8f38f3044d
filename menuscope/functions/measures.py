"""Exact means and the four fixed price bands."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Price bands: inclusive upper bounds in euros and their labels, cheapest first.
PRICE_BANDS = [(8, "Low Price"), (10, "Medium Price"), (13, "High Price"),
               (None, "Very High Price")]
BAND_COUNT_COLUMNS = ["low_price_count", "medium_price_count", "high_price_count",
                      "very_high_price_count"]


def _whole(c: Column) -> Column:
    return c.cast("decimal(38,0)")


def round_ratio(numerator: Column, denominator: Column, places: int) -> Column:
    """numerator / denominator of two whole numbers, rounded half away from zero.

    Computed with whole-number arithmetic: a decimal quotient that Spark has
    already rounded to a few places could turn a value just below a half into
    one above it. NULL when the denominator is 0 or NULL.
    """
    num, den = _whole(numerator), _whole(denominator)
    a = _whole(F.lit(2) * F.abs(num) * F.lit(10 ** places) + den)
    b = _whole(F.lit(2) * den)
    units = _whole((a - a % b) / b)  # exact: a - a % b is a multiple of b
    signed = F.when(num < 0, -units).otherwise(units)
    step = F.lit(Decimal(1).scaleb(-places))
    return F.when(den != 0, signed * step)


def exact_mean(c: Column | str, places: int, scale: int = 4) -> Column:
    """Aggregate: exact mean of decimal ``c`` with ``scale`` places, rounded half
    away from zero to ``places``.

    Spark's ``avg`` on decimals rounds to the input scale + 4 before any final
    rounding; the sum of unscaled values over the count is exact.
    """
    c = F.col(c) if isinstance(c, str) else c
    unscaled = F.sum(c) * F.lit(10 ** scale)
    return round_ratio(unscaled, F.count(c) * F.lit(10 ** scale), places)


def price_band(price: Column | str) -> Column:
    """Band label of a price; bounds are inclusive and compared exactly."""
    price = F.col(price) if isinstance(price, str) else price
    expr = None
    for bound, label in PRICE_BANDS:
        if bound is None:
            return expr.otherwise(F.lit(label))
        cond = price <= F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def price_band_of_mean(total: Column, count: Column) -> Column:
    """Band of the unrounded mean total/count, compared as total <= bound * count."""
    expr = None
    for bound, label in PRICE_BANDS:
        if bound is None:
            return expr.otherwise(F.lit(label))
        cond = total <= F.lit(bound) * count
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def price_band_counts(price: Column | str) -> list[Column]:
    """Aggregates: items per band, as four columns that add up to the priced rows."""
    price = F.col(price) if isinstance(price, str) else price
    counts, low = [], None
    for (bound, _), name in zip(PRICE_BANDS, BAND_COUNT_COLUMNS):
        cond = F.lit(True) if low is None else price > F.lit(low)
        if bound is not None:
            cond = cond & (price <= F.lit(bound))
        counts.append(F.count_if(price.isNotNull() & cond).alias(name))
        low = bound
    return counts
