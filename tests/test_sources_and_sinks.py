"""Round trips through the file sources and sinks, in fresh folders."""

import os

from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.sources import messages, sinks
from tidemark.sources.workspace import run_dir, shared_dir


def test_labelled_csv_with_multiline_text(spark, scratch):
    # Made-up labelled news lines for the test, one spanning two lines with quotes.
    path = os.path.join(scratch, "labelled.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write('Description,Sentiment,Extra\n')
        f.write('"Profit rose, ""strongly""\nacross units",positive,x\n')
        f.write('Shares flat,neutral,y\n')
        f.write(',negative,z\n')
    rows = messages.read_labelled_news_csv(spark, path).collect()
    assert {(r.description, r.sentiment) for r in rows} == {
        ('Profit rose, "strongly"\nacross units', "positive"), ("Shares flat", "neutral"), (None, "negative")}


def test_tick_csv_round_trip(spark, scratch):
    ticks = spark.createDataFrame([("BINANCE X:1", 1, 63102.76, 1e-05), ("A", 2, None, 0.0)], schemas.TICK)
    path = os.path.join(scratch, "ticks")
    ticks.write.option("header", "true").csv(path)
    back = messages.read_ticks_csv(spark, path)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, ticks.collect()), key=str)


def test_document_export_appends_and_counts(spark, scratch):
    df = spark.createDataFrame([("A", 1, 2.0, None)] * 3, schemas.TICK)
    path = os.path.join(scratch, "collection")
    assert sinks.export_documents(df, path) == 3
    assert sinks.export_documents(df, path) == 3
    assert spark.read.json(path).count() == 6
    assert sinks.export_documents(df.where("false"), os.path.join(scratch, "empty")) == 0
    assert not os.path.exists(os.path.join(scratch, "empty"))


def test_json_messages_round_trip(spark):
    df = spark.createDataFrame([("A", 1, None, 2.5)], schemas.TICK)
    text = sinks.to_json_messages(df).collect()[0].value
    assert text == '{"symbol":"A","timestamp":1,"price":null,"volume":2.5}'
    back = sinks.to_json_messages(df).select(F.from_json("value", schemas.TICK).alias("t")).select("t.*")
    assert back.collect() == df.collect()


def test_run_folders_are_new_under_the_shared_folder(spark):
    base = shared_dir(spark)
    a, b = run_dir(spark, "job"), run_dir(spark, "job")
    assert a != b and a.startswith(base) and b.startswith(base)


def test_stored_ticks_prune_days(spark, scratch):
    from tidemark.sources.tables import read_stored_ticks
    day = 86_400_000
    rows = [(1, 1, 10.0, "A", d * day + 5, 1.0) for d in range(20_500, 20_505)]
    df = spark.createDataFrame(rows, "msg_id bigint, position int, price double, symbol string, "
                                     "timestamp bigint, volume double")
    df.withColumn("trade_date", F.to_date(F.timestamp_millis("timestamp"))) \
        .write.partitionBy("trade_date").parquet(f"{scratch}/ticks")
    picked = read_stored_ticks(spark, f"{scratch}/ticks", 20_501 * day, 20_503 * day)
    assert sorted(r.timestamp for r in picked.collect()) == [20_501 * day + 5, 20_502 * day + 5]
    plan = picked._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(trade_date" in plan
