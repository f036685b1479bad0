"""tidemark: market trades and financial news analytics on Apache Spark.

The package turns raw trade and news messages into stored ticks, trade
statistics, price alerts, chart statistics and news sentiment, with batch
DataFrame jobs and Structured Streaming jobs that share the same operators.

Layout:
    sources/    readers and writers for landed messages, tables and sinks
    functions/  column expressions (exact decimal measures, text cleaning, formats)
    operators/  DataFrame -> DataFrame operators
    streaming/  Structured Streaming jobs built from the operators
    plans/      jobs that read a folder of tables and run one operator chain
"""

__version__ = "0.1.0"
