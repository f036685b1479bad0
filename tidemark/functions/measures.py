"""Exact decimal measures for prices and volumes.

Prices and volumes arrive as doubles. Summing doubles makes the rounded mean
depend on summation order (and so on partitioning), and a half-cent mean can
round either way. The measures below cast each value to a decimal that holds
its shortest decimal form exactly, aggregate in decimal arithmetic (partial
aggregation still applies), round half up, and return doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 20 integer digits and 18 fractional digits: enough for the shortest form of
# prices from fractions of a cent to millions, and sums over ~10^15 trades.
EXACT_DECIMAL = "decimal(38,18)"


def exact(col: Column | str) -> Column:
    """The value as a decimal; null, and so left out of means and totals, from 10^20 on."""
    return (F.col(col) if isinstance(col, str) else col).try_cast(EXACT_DECIMAL)


def rounded_mean(col: Column | str, places: int = 2) -> Column:
    """Mean of the non-null values, exact, rounded half up; null if none."""
    return F.round(F.avg(exact(col)), places).cast("double")


def rounded_total(col: Column | str, places: int = 5) -> Column:
    """Sum of the non-null values, exact, rounded half up; null if none."""
    return F.round(F.sum(exact(col)), places).cast("double")


def round_half_up(col: Column | str, places: int) -> Column:
    """Round a double half up on its shortest decimal form."""
    return F.round(exact(col), places).cast("double")


def plain_decimal_text(col: Column | str) -> Column:
    """Shortest round-trip decimal of a double in plain notation, at least one
    digit after the point: 105.0, 0.052341, 0.00001, 12345678.0."""
    c = F.col(col) if isinstance(col, str) else col
    shortest = c.cast("string")
    plain = (F.when(F.abs(c) >= F.lit(1e7), shortest.cast("decimal(38,10)"))
             .otherwise(shortest.cast("decimal(38,30)")).cast("string"))
    trimmed = F.regexp_replace(plain, r"(\.\d*?)0+$", "$1")
    return F.when(c.isNull(), F.lit(None)).otherwise(F.regexp_replace(trimmed, r"\.$", ".0"))
