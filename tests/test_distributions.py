"""Chart statistics on the small hand-made series and on laws over real tables."""

import math

import pytest
from pyspark.sql import functions as F

from tests.support import data_dir
from tidemark.operators import distributions, tables
from tidemark.sources.tables import read_table


@pytest.fixture()
def series(spark):
    # One symbol, prices 1..5 and 100, volumes falling 6..1.
    rows = [("S", t, p, v) for t, p, v in zip(range(1, 7), [1.0, 2.0, 3.0, 4.0, 5.0, 100.0], [6.0, 5.0, 4.0, 3.0, 2.0, 1.0])]
    return spark.createDataFrame(rows, "symbol string, timestamp bigint, price double, volume double")


def test_histogram(series):
    got = [r["count"] for r in distributions.price_histogram(series).orderBy("bin").collect()]
    assert len(got) == 30 and got[0] == 4 and got[1] == 1 and got[-1] == 1 and sum(got) == 6


def test_histogram_constant_and_empty(spark):
    const = spark.createDataFrame([("S", 1, 7.0, 1.0)] * 3, "symbol string, timestamp bigint, price double, volume double")
    rows = distributions.price_histogram(const).orderBy("bin").collect()
    assert rows[0].lower == 6.5 and rows[-1].upper == pytest.approx(7.5) and sum(r["count"] for r in rows) == 3
    empty = spark.createDataFrame([("S", 1, None, 1.0)], "symbol string, timestamp bigint, price double, volume double")
    assert distributions.price_histogram(empty).count() == 0


def test_density(series):
    rows = distributions.price_density(series).orderBy("point").collect()
    assert len(rows) == 200
    assert rows[0].density == pytest.approx(0.011963, abs=1e-6)
    assert rows[-1].density == pytest.approx(0.002428, abs=1e-6)
    assert rows[0].scaled_density == pytest.approx(rows[0].density * 6 * 99 / 30)


def test_box_stats(series):
    r = distributions.price_box_stats(series).collect()[0]
    assert (r.q1, r.median, r.q3) == (2.25, 3.5, 4.75)
    assert (r.lower_fence, r.upper_fence) == (-1.5, 8.5)
    assert (r.whisker_low, r.whisker_high, r.outliers, r.n) == (1.0, 5.0, 1, 6)
    assert [o.price for o in distributions.price_outliers(series).collect()] == [100.0]


def test_correlation(series, spark):
    got = {(r.col_a, r.col_b): r.correlation for r in distributions.correlation_matrix(series).collect()}
    assert got[("timestamp", "price")] == pytest.approx(0.681215, abs=1e-6)
    assert got[("timestamp", "volume")] == pytest.approx(-1.0)
    assert got[("price", "volume")] == pytest.approx(-0.681215, abs=1e-6)
    flat = series.withColumn("volume", series.volume * 0)
    got = {(r.col_a, r.col_b): r.correlation for r in distributions.correlation_matrix(flat).collect()}
    assert got[("price", "volume")] is None and got[("volume", "volume")] is None
    assert got[("price", "price")] == 1.0


def test_approx_box_stats_ranks_within_tolerance(spark):
    ticks = read_table(spark, data_dir("sf0.01"), "tick_history")
    exact = {r.symbol: r for r in distributions.price_box_stats(ticks).collect()}
    approx = distributions.price_box_stats_approx(ticks).collect()
    prices = {}
    for r in ticks.where("symbol IS NOT NULL AND price IS NOT NULL").select("symbol", "price").collect():
        prices.setdefault(r.symbol, []).append(r.price)
    assert len(approx) == len(exact)
    for r in approx:
        values = sorted(prices[r.symbol])
        n = len(values)
        assert r.n == n
        for p, q in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            lo = values.index(q)
            hi = n - 1 - values[::-1].index(q)
            target = p * (n - 1)
            assert lo - 0.01 * n - 1e-9 <= target <= hi + 0.01 * n + 1e-9


def test_sample_is_repeatable_and_bounded(spark):
    points = tables.price_volume_points(read_table(spark, data_dir("sf0.01"), "tick_history"))
    first = sorted(map(tuple, tables.sample_rows(points, 0.01, 42).collect()))
    again = sorted(map(tuple, tables.sample_rows(points.repartition(5), 0.01, 42).collect()))
    assert first == again
    n = points.count()
    assert abs(len(first) - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1
    full = {}
    for r in points.collect():
        full[tuple(r)] = full.get(tuple(r), 0) + 1
    kept = {}
    for r in first:
        kept[r] = kept.get(r, 0) + 1
    assert all(kept[k] <= full[k] for k in kept)


def test_identical_rows_are_drawn_independently(spark):
    df = spark.createDataFrame([("S", 1.0, 1.0)] * 4000, "symbol string, volume double, price double")
    k = tables.sample_rows(df, 0.25, 7).count()
    assert abs(k - 1000) <= 4 * math.sqrt(4000 * 0.25 * 0.75) + 1


def test_large_copy_groups_are_chunked(spark):
    df = spark.createDataFrame([("S", 1.0, 1.0)] * 3000 + [("T", 2.0, 2.0)] * 10,
                               "symbol string, volume double, price double")
    small_chunks = sorted(map(tuple, tables.sample_rows(df, 0.3, 5, copy_chunk=7).collect()))
    one_chunk = sorted(map(tuple, tables.sample_rows(df, 0.3, 5).collect()))
    assert small_chunks == one_chunk
    assert abs(len(one_chunk) - 903) <= 4 * math.sqrt(3010 * 0.3 * 0.7) + 1


def test_exact_quantiles_match_brute_force_across_partitions(spark):
    """Groups of all sizes, so that every width of bracket is used, with few and with many different values."""
    import numpy as np
    rng = np.random.default_rng(11)
    groups = {f"n{n}": rng.normal(100, 20, n).round(places) for n in (1, 2, 5, 6, 150, 199, 201, 230, 1999, 2001, 5003, 30_001) for places in (0, 6)[n % 2:][:1]}
    groups |= {"steps": rng.integers(0, 3, 25_000).astype(float), "one": np.full(2500, 7.0), "skewed": rng.pareto(0.5, 4000)}
    rows = spark.createDataFrame([(k, float(v)) for k, values in groups.items() for v in values], "k string, v double").repartition(7)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        got = {r.k: r for r in distributions.exact_quantiles(rows, "k", "v", [0.25, 0.5, 0.75], ["q1", "median", "q3"], accuracy=1000).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert set(got) == set(groups)
    for k, values in groups.items():
        assert got[k].n == len(values)
        assert [got[k].q1, got[k].median, got[k].q3] == pytest.approx(list(np.percentile(values, [25, 50, 75])), rel=1e-12)


def test_quantiles_of_many_symbols_sort_no_rows(spark):
    """Aggregates that keep objects sort their rows once a task meets over 128 groups; plain counts don't."""
    ticks = spark.range(3000).selectExpr("concat('S', id % 300) AS symbol", "id AS timestamp", "id / 7 AS price", "1D AS volume")
    box = distributions.price_box_stats(ticks)
    assert "ObjectHashAggregate" not in box._jdf.queryExecution().executedPlan().toString()
    assert box.count() == 300


def test_quantiles_of_odd_values(spark):
    """Made-up values: both signs, zeros, very small and very large ones, infinity and NaN, which sorts last."""
    values = [float("-inf"), -1e300, -2.5, -1e-310, -0.0, 0.0, 5e-324, 1e-9, 1.0, 1.0000001, 3.0, 1e308, float("inf"), float("nan")]
    places = [i / (len(values) - 1) for i in range(len(values))]
    rows = spark.createDataFrame([("k", v) for v in values] + [("k", None), (None, 1.0)], "k string, v double").repartition(3)
    got = distributions.exact_quantiles(rows, "k", "v", [0.0, *places[1:-1], 1.0], [f"p{i}" for i in range(len(values))]).collect()
    assert len(got) == 1 and got[0].n == len(values)
    assert got[0].p0 == float("-inf") and math.isnan(got[0][f"p{len(values) - 1}"])
    assert got[0].p2 == pytest.approx(-2.5) and got[0].p10 == pytest.approx(3.0)
