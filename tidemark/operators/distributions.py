"""Statistics behind the exploration charts: histogram, density curve, box plot,
outliers and correlations.

Each works on the whole tick table. Global scalars (min, max, count, standard
deviation) are computed by one partial aggregation and used as scalar
subqueries; per-symbol quantiles are selected by counting.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.sizing import broadcast_if_few_keys

HISTOGRAM_BINS = 30
# Bandwidths beyond which a Gaussian kernel term underflows to 0.0 (38.6 suffices).
KERNEL_REACH = 40.0
DENSITY_POINTS = 200
WHISKER = 1.5
# Steps of the scale on which values are counted, for each factor of e.
STEPS = 4096
QUARTILES = [0.25, 0.5, 0.75]


def _range_columns(prices: DataFrame) -> DataFrame:
    """One row: lo, hi (widened by 0.5 each way for a constant column) and n."""
    lo, hi = F.min("price"), F.max("price")
    return prices.agg(
        F.when(lo == hi, lo - 0.5).otherwise(lo).alias("lo"),
        F.when(lo == hi, hi + 0.5).otherwise(hi).alias("hi"),
        F.count("price").alias("n"),
    )


def price_histogram(ticks: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Equal-width price counts over all symbols; half-open bins, the last closed.

    Every bin 1..bins is returned (empty ones with 0); no rows without prices.
    """
    spark = ticks.sparkSession
    prices = ticks.select("price").where(F.col("price").isNotNull())
    rng = _range_columns(prices).select(F.struct("lo", "hi").alias("r")).scalar()
    lo, hi = rng.getField("lo"), rng.getField("hi")
    width = (hi - lo) / F.lit(float(bins))
    bin_of = F.least(F.floor((F.col("price") - lo) / width) + 1, F.lit(bins)).cast("int")
    counts = prices.select(bin_of.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return (grid.join(F.broadcast(counts), "bin", "left")
            .where(lo.isNotNull())
            .select("bin",
                    (lo + (F.col("bin") - 1) * width).alias("lower"),
                    (lo + F.col("bin") * width).alias("upper"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")))


def price_density(ticks: DataFrame, points: int = DENSITY_POINTS,
                  bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Gaussian kernel density of prices on ``points`` grid points (Scott's bandwidth).

    Repeated prices are combined first, so the work is grid points times
    distinct prices; each task sums into at most ``points`` partial rows.
    ``scaled_density`` is the curve at the histogram's count scale.
    """
    spark = ticks.sparkSession
    prices = ticks.select("price").where(F.col("price").isNotNull())
    summary = prices.agg(F.struct(F.min("price").alias("lo"), F.max("price").alias("hi"),
                                  F.count("price").alias("n"),
                                  F.stddev_samp("price").alias("sd")).alias("s")).scalar()
    lo, hi, n, sd = (summary.getField(f) for f in ("lo", "hi", "n", "sd"))
    h = sd * F.pow(n.cast("double"), F.lit(-0.2))
    step = (hi - lo) / F.lit(float(points - 1))
    distinct = prices.groupBy("price").agg(F.count(F.lit(1)).alias("w"))
    # exp(-z^2 / 2) is exactly 0.0 in double arithmetic once |z| > 38.6, so
    # each price only visits the grid points within KERNEL_REACH bandwidths:
    # the sums are unchanged and the work drops from points x prices.
    reach = F.lit(KERNEL_REACH) * h
    first = F.greatest(F.lit(1), F.coalesce(
        F.ceil(F.try_divide(F.col("price") - reach - lo, step)) + 1, F.lit(1)).cast("int"))
    last = F.least(F.lit(points), F.coalesce(
        F.floor(F.try_divide(F.col("price") + reach - lo, step)) + 1, F.lit(points)).cast("int"))
    near = F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<int>"))
    contributions = (distinct.select("price", "w", F.explode(near).alias("point"))
                     .select("point", (F.col("w") * F.exp(
                         -F.pow(F.try_divide(lo + (F.col("point") - 1) * step - F.col("price"), h), 2) / 2)).alias("k")))
    sums = contributions.groupBy("point").agg(F.sum("k").alias("k"))
    grid = spark.range(1, points + 1).select(F.col("id").cast("int").alias("point"))
    density = F.try_divide("k", n * h * F.lit(math.sqrt(2 * math.pi)))
    return (grid.join(F.broadcast(sums.select(F.col("point").cast("int").alias("point"), "k")), "point", "left")
            .withColumn("k", F.coalesce(F.col("k"), F.lit(0.0)))
            .where((n >= 2) & (sd > 0))
            .select("point", (lo + (F.col("point") - 1) * step).alias("price"),
                    density.alias("density"),
                    (density * n * (hi - lo) / F.lit(float(bins))).alias("scaled_density")))


def _price_counts(ticks: DataFrame) -> DataFrame:
    return (ticks.where(F.col("symbol").isNotNull() & F.col("price").isNotNull())
            .groupBy("symbol", "price").agg(F.count(F.lit(1)).alias("w")))


def _box_from_quartiles(counts: DataFrame, quartiles: DataFrame, whisker: float) -> DataFrame:
    """Fences, whisker ends and outlier counts per symbol from its quartiles."""
    q = (quartiles
         .withColumn("iqr", F.col("q3") - F.col("q1"))
         .withColumn("lower_fence", F.col("q1") - F.lit(whisker) * F.col("iqr"))
         .withColumn("upper_fence", F.col("q3") + F.lit(whisker) * F.col("iqr")))
    inside_low = F.col("price") >= F.col("lower_fence")
    inside_high = F.col("price") <= F.col("upper_fence")
    fences = broadcast_if_few_keys(q.select("symbol", "lower_fence", "upper_fence"), counts, "symbol")
    ends = (counts.join(fences, "symbol")
            .groupBy("symbol").agg(
                F.min(F.when(inside_low, F.col("price"))).alias("_min_in"),
                F.max(F.when(inside_high, F.col("price"))).alias("_max_in"),
                F.sum(F.when(~inside_low | ~inside_high, F.col("w")).otherwise(0)).alias("outliers")))
    return (q.join(ends, "symbol")
            .select("symbol", "n", "q1", "median", "q3", "iqr", "lower_fence", "upper_fence",
                    F.least("q1", "_min_in").alias("whisker_low"),
                    F.greatest("q3", "_max_in").alias("whisker_high"),
                    F.col("outliers").cast("bigint").alias("outliers")))


def _value_step(value: str, accuracy: int) -> Column:
    """Which step of a logarithmic scale a value is on; larger values are never on a lower step."""
    v = F.col(value).cast("double")
    # Logarithms of doubles lie between -745 and 710; NaN sorts last and shares the highest step with infinity.
    step = F.floor((F.least(F.ln(F.abs(v)), F.lit(710.0)) + 750) * accuracy)
    return F.when(v == 0, F.lit(0)).when(v > 0, step).otherwise(-step).cast("bigint")


def exact_quantiles(rows: DataFrame, key: str, value: str, probabilities: list[float], names: list[str],
                    accuracy: int = STEPS) -> DataFrame:
    """Exact quantiles per key by linear interpolation between order statistics (position p * (n - 1) from 0), and ``n``.

    Each wanted rank is selected, not found by sorting all values. Values are first counted on a logarithmic scale, whose
    steps are 1 / ``accuracy`` of a value wide. The counts tell on which step a rank lies and how many values are below it.
    One more pass gathers the values of these steps, and only these are put in order. Both passes keep
    plain counts, so a task's memory depends on the spread of the values, not on the number of rows.
    """
    step = _value_step(value, accuracy)
    found = rows.where(F.col(key).isNotNull() & F.col(value).isNotNull())
    up_to = Window.partitionBy(key).orderBy("_step").rowsBetween(Window.unboundedPreceding, 0)
    steps = (found.groupBy(key, step.alias("_step")).agg(F.count(F.lit(1)).alias("_w"))
             .select(key, "_step", "_w", F.sum("_w").over(up_to).alias("_end"), F.sum("_w").over(Window.partitionBy(key)).alias("n")))

    def holds(rank):
        return (rank < F.col("_end")) & (rank >= F.col("_end") - F.col("_w"))
    positions = [F.lit(p) * (F.col("n") - 1) for p in probabilities]
    brackets = steps.groupBy(key, "n").agg(*[column for i, position in enumerate(positions) for column in (
        F.max(F.when(holds(F.floor(position)), F.col("_step"))).alias(f"_from{i}"),
        F.max(F.when(holds(F.ceil(position)), F.col("_step"))).alias(f"_to{i}"),
        F.max(F.when(holds(F.floor(position)), F.col("_end") - F.col("_w"))).alias(f"_below{i}"))])
    brackets = broadcast_if_few_keys(brackets, rows, key)
    inside = [F.col("_step").between(F.col(f"_from{i}"), F.col(f"_to{i}")) for i in range(len(probabilities))]
    places = F.array(*[F.when(near, F.struct(F.lit(i).alias("q"), F.col(f"_below{i}").alias("below"))) for i, near in enumerate(inside)])
    counted = (found.select(key, F.col(value).alias("_at"), step.alias("_step")).join(brackets, key).where(reduce(or_, inside))
               .select(key, "n", "_at", F.explode(places).alias("_place")).where("_place IS NOT NULL")
               .groupBy(key, "n", "_place.q", "_place.below", "_at").agg(F.count(F.lit(1)).alias("_w")))
    up_to = Window.partitionBy(key, "q").orderBy("_at").rowsBetween(Window.unboundedPreceding, 0)
    position = F.element_at(F.array(*map(F.lit, probabilities)), F.col("q") + 1) * (F.col("n") - 1)
    ranked = counted.select(key, "n", "q", "_at", "_w", (F.col("below") + F.sum("_w").over(up_to)).alias("_end"), position.alias("_position"))
    below, above = F.floor("_position"), F.ceil("_position")
    found = ranked.groupBy(key, "n", "q", "_position").agg(*[
        F.max(F.when(holds(rank), F.col("_at"))).alias(name) for rank, name in ((below, "_low"), (above, "_high"))])
    quantile = F.when(below == above, F.col("_low")).otherwise((above - F.col("_position")) * F.col("_low") + (F.col("_position") - below) * F.col("_high"))
    return found.groupBy(key, "n").agg(*[F.max(F.when(F.col("q") == i, quantile)).alias(name) for i, name in enumerate(names)])


def _priced(ticks: DataFrame) -> DataFrame:
    return ticks.where(F.col("symbol").isNotNull() & F.col("price").isNotNull()).select("symbol", "price")


def price_box_stats(ticks: DataFrame, whisker: float = WHISKER) -> DataFrame:
    """Exact box-plot statistics of price per symbol (linear interpolation quartiles).

    Prices are read three times, for the counts, the ranks and the fences. Each time they are combined within their tasks,
    so neither a hot symbol's rows nor its distinct prices are sorted or gather in one task.
    """
    prices = _priced(ticks)
    quartiles = exact_quantiles(prices, "symbol", "price", QUARTILES, ["q1", "median", "q3"])
    return _box_from_quartiles(prices.withColumn("w", F.lit(1)), quartiles.select("symbol", "n", "q1", "median", "q3"), whisker)


def price_box_stats_approx(ticks: DataFrame, whisker: float = WHISKER,
                           accuracy: int = 10_000) -> DataFrame:
    """Box-plot statistics with sketch quartiles (rank error about n / accuracy).

    Quartiles come from mergeable quantile sketches, so no group ever holds its
    values; fences, whiskers and outlier counts are then exact for those quartiles.
    """
    valid = ticks.where(F.col("symbol").isNotNull() & F.col("price").isNotNull())
    quartiles = (valid.groupBy("symbol")
                 .agg(F.count(F.lit(1)).alias("n"),
                      F.percentile_approx("price", QUARTILES, accuracy).alias("_q"))
                 .select("symbol", "n", *[F.col("_q")[i].alias(c) for i, c in enumerate(["q1", "median", "q3"])]))
    return _box_from_quartiles(_price_counts(ticks), quartiles, whisker)


def price_outliers(ticks: DataFrame, whisker: float = WHISKER) -> DataFrame:
    """Ticks strictly outside their symbol's box-plot fences.

    The fence table has one row per symbol and is broadcast unless there are very
    many symbols, so the ticks of a hot symbol stay where they are.
    """
    fences = price_box_stats(ticks, whisker).select("symbol", "lower_fence", "upper_fence")
    fences = broadcast_if_few_keys(fences, ticks, "symbol")
    return (ticks.where(F.col("symbol").isNotNull() & F.col("price").isNotNull())
            .join(fences, "symbol")
            .where((F.col("price") < F.col("lower_fence")) | (F.col("price") > F.col("upper_fence")))
            .select("symbol", "timestamp", "price", "volume", "lower_fence", "upper_fence"))


def correlation_matrix(df: DataFrame, columns: Sequence[str] = ("timestamp", "price", "volume")) -> DataFrame:
    """Pearson correlation of every ordered pair of columns, diagonal included.

    Each pair uses the rows where both values are present. Fewer than two such
    rows, or zero variance, gives null. One aggregation computes every pair.
    """
    aggs = []
    for a in columns:
        for b in columns:
            both = F.col(a).isNotNull() & F.col(b).isNotNull()
            xa = F.when(both, F.col(a).cast("double"))
            xb = F.when(both, F.col(b).cast("double"))
            if a == b:
                # A column with itself: exactly 1 when it varies, null otherwise.
                r = F.when(F.stddev_samp(xa) > 0, F.lit(1.0))
            else:
                r = F.try_divide(F.covar_samp(xa, xb), F.stddev_samp(xa) * F.stddev_samp(xb))
            # Clamp rounding noise into [-1, 1]; least/greatest skip nulls, so guard them.
            clamped = F.when(r.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))
            aggs.append(clamped.alias(f"{a}\u0001{b}"))
    wide = df.agg(*aggs)
    pairs = F.array(*[F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                               F.col(f"`{a}\u0001{b}`").alias("correlation"))
                      for a in columns for b in columns])
    return wide.select(F.inline(pairs))


def symbol_correlation(ticks: DataFrame, bucket_ms: int = 3_600_000, least_spread: float = 1e-9) -> DataFrame:
    """The correlation of hourly price changes for every pair of symbols with a change in at least two of the same hours.

    An hour's price is the mean of its prices. A change needs a price other than 0 in the hour directly before. The
    correlation is null if either symbol's changes in the common hours lie within ``least_spread`` of each other.

    Ticks are combined to a row per symbol and hour first; the changes of an hour are then paired. Their number grows with the
    hours covered and with the square of the number of symbols, as the result does, but not with the number of trades.
    """
    hourly = (ticks.where("symbol IS NOT NULL AND price IS NOT NULL AND timestamp IS NOT NULL")
              .groupBy("symbol", F.floor(F.col("timestamp") / bucket_ms).alias("hour")).agg(F.avg("price").alias("price")))
    order = Window.partitionBy("symbol").orderBy("hour")
    before = F.when(F.lag("hour").over(order) == F.col("hour") - 1, F.lag("price").over(order))
    changes = (hourly.withColumn("before", before).where("before <> 0")
               .select("hour", "symbol", (F.col("price") / F.col("before") - 1).alias("change")))
    a, b = (changes.select("hour", F.col("symbol").alias(f"symbol_{side}"), F.col("change").alias(side)) for side in "ab")
    spread = F.least(*[F.max(side) - F.min(side) for side in "ab"])
    found = F.try_divide(F.covar_samp("a", "b"), F.stddev_samp("a") * F.stddev_samp("b"))
    # Rounding can take a perfect correlation just beyond 1.
    correlation = F.when(spread > least_spread, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), found)))
    pairs = a.join(b, "hour").where("symbol_a < symbol_b").groupBy("symbol_a", "symbol_b")
    return pairs.agg(F.count(F.lit(1)).alias("hours"), correlation.alias("correlation")).where("hours >= 2")
