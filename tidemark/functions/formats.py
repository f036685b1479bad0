"""Readable text for alerts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.measures import plain_decimal_text


def alert_message(symbol: Column, pct: Column, previous: Column, current: Column,
                  timestamp: Column) -> Column:
    """'ALERT: Stock S price changed by 5.26% from 95.0 to 100.0 at timestamp T.'

    The percentage is rounded half up to exactly two decimals; prices print as
    their shortest plain decimal; missing values print as None.
    """
    pct_text = F.round(pct.cast("decimal(38,18)"), 2).cast("decimal(38,2)").cast("string")
    none = F.lit("None")
    return F.concat(
        F.lit("ALERT: Stock "), F.coalesce(symbol, none),
        F.lit(" price changed by "), F.coalesce(pct_text, none),
        F.lit("% from "), F.coalesce(plain_decimal_text(previous), none),
        F.lit(" to "), F.coalesce(plain_decimal_text(current), none),
        F.lit(" at timestamp "), F.coalesce(timestamp.cast("string"), none),
        F.lit("."),
    )
