"""Daily price bars from CSV text records.

A record is ``symbol,date,open,high,low,close,volume,close_usd``. Valid
records have exactly eight fields after trimming white space (a trailing
carriage return included) around the record and each field, a non-empty
symbol that is not the header word, an ISO date, and plain decimal numbers.
``close_usd`` is read from the record, never computed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NUMBER_FIELDS = ["open", "high", "low", "close", "volume", "close_usd"]
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
HEADER_WORD = "symbol"


def _strip(col) -> F.Column:
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def classify_bar_records(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """Parse every record: msg_id, received_at, the raw value, the typed bar
    fields (null where invalid) and ``valid``."""
    fields = F.split(_strip(F.col(value_col)), ",", -1)
    f = [_strip(F.get(F.col("_f"), i)) for i in range(8)]
    date_ok = f[1].rlike(ISO_DATE) & F.try_to_date(f[1], "yyyy-MM-dd").isNotNull()
    nums_ok = [f[i].rlike(PLAIN_NUMBER) for i in range(2, 8)]
    valid = (F.col(value_col).isNotNull() & (F.size("_f") == 8) & (f[0] != "") & (f[0] != HEADER_WORD)
             & date_ok)
    for ok in nums_ok:
        valid = valid & ok
    valid = F.coalesce(valid, F.lit(False))
    return (messages.select("msg_id", "received_at", F.col(value_col).alias("value"), fields.alias("_f"))
            .select("msg_id", "received_at", "value", valid.alias("valid"),
                    f[0].alias("symbol"), F.try_to_date(f[1], "yyyy-MM-dd").alias("date"),
                    *[f[i].try_cast("double").alias(NUMBER_FIELDS[i - 2]) for i in range(2, 8)]))


def valid_bars(classified: DataFrame) -> DataFrame:
    """One bar per (symbol, date) from the latest valid record (received_at, then msg_id)."""
    good = classified.where("valid")
    latest = good.groupBy("symbol", "date").agg(
        F.max_by(F.struct(*NUMBER_FIELDS, "msg_id"), F.struct("received_at", "msg_id")).alias("_b"))
    return latest.select("symbol", "date", *[F.col("_b").getField(c).alias(c) for c in NUMBER_FIELDS],
                         F.col("_b").getField("msg_id").alias("msg_id"))


def quarantined_bars(classified: DataFrame) -> DataFrame:
    """Records that do not parse, with msg_id and raw text."""
    return classified.where(~F.col("valid")).select("msg_id", "received_at", "value")


def bar_price_checks(bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """Bars whose prices contradict each other: one row per (bar, issue).

    Issues: ``high_below_low``; ``high_below_open_close`` (high under open or
    close); ``low_above_open_close`` (low over open or close); and
    ``close_usd_differs`` when the instrument is quoted in USD but close_usd is
    not the close. Symbols match instruments exactly.
    """
    from tidemark.operators.sizing import broadcast_if_small
    usd = broadcast_if_small(instruments.where(F.col("quote_currency") == "USD").select("symbol").distinct())
    flagged = bars.join(usd.withColumn("_usd", F.lit(True)), "symbol", "left")
    issues = F.array(
        F.when(F.col("high") < F.col("low"), F.lit("high_below_low")),
        F.when(F.col("high") < F.greatest("open", "close"), F.lit("high_below_open_close")),
        F.when(F.col("low") > F.least("open", "close"), F.lit("low_above_open_close")),
        F.when(F.coalesce(F.col("_usd"), F.lit(False)) & (F.col("close_usd") != F.col("close")),
               F.lit("close_usd_differs")),
    )
    return (flagged.select("symbol", "date", "msg_id", "open", "high", "low", "close", "close_usd",
                           F.explode(F.filter(issues, lambda x: x.isNotNull())).alias("issue")))
