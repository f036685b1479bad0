"""News parsing, text cleaning, corpus features, split and bars."""

import math

import pytest
from pyspark.sql import functions as F
from tidemark.functions.text import clean_text
from tidemark.operators import bars
from tidemark.sources.tables import read_table


def test_clean_text_examples(spark):
    df = spark.createDataFrame([("Café's U.S. year-end 3.5% x_y",), ("",), ("ΣΑΣ ½ a b",)], "t string")
    got = [r.c for r in df.select(clean_text(F.col("t")).alias("c")).collect()]
    assert got == ["cafés us yearend 35 x_y", "", "σας ½ a b"]
    twice = df.select(clean_text(clean_text(F.col("t"))).alias("c")).collect()
    assert [r.c for r in twice] == got


def test_bar_records(spark):
    rows = [(1, "symbol,date,open,high,low,close,volume,close_usd"),
            (2, " ABC,2024-01-02,1.5,2,1,1.75,100,1.75\r"),
            (3, "ABC,2024-01-02,1.6,2,1,1.8,100,1.8"),
            (4, "ABC,2024-01-03,N/A,2,1,1.8,100,1.8"),
            (5, "ABC,01/03/2024,1,2,1,1.8,100,1.8"),
            (6, "ABC,2024-01-04,1,2,1,1.8,\"1,000\",1.8"),
            (7, "ABC,2024-01-05,1,2,1,1.8,100"),
            (8, None), (9, ""), (10, "XYZ,2024-02-30,1,2,1,1.8,100,1.8")]
    df = spark.createDataFrame([(m, f"2026-03-02 00:00:{m:02d}", v) for m, v in rows],
                               "msg_id bigint, received_at string, value string") \
        .withColumn("received_at", F.to_timestamp("received_at"))
    classified = bars.classify_bar_records(df)
    good = [(r.symbol, str(r.date), r.open, r.msg_id) for r in bars.valid_bars(classified).collect()]
    assert good == [("ABC", "2024-01-02", 1.6, 3)]
    assert sorted(r.msg_id for r in bars.quarantined_bars(classified).collect()) == [1, 4, 5, 6, 7, 8, 9, 10]
