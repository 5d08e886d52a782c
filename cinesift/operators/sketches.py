"""Approximate answers in bounded memory: distinct raters, vote quantiles and heavy hitters.

All three aggregate with Spark's built-in mergeable sketches, so each task keeps a bounded summary
per group and only summaries cross the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Log2 of the HyperLogLog register count: 2^14 registers give about 0.8% relative standard error.
# Small sets are held as exact coupon lists, so counts under a few thousand come out exact.
HLL_LG_K = 14
# Relative rank error of the quantile summaries is 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Most values that Spark's frequent-items sketch can track.
MOST_COUNTERS = 1_000_000


def distinct_per_group(df: DataFrame, key: str, value: str, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per ``key``: estimated distinct ``value`` count (``raters``) and exact row count."""
    return df.groupBy(key).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col(value), lg_k)).cast("bigint").alias("raters"),
        F.count(F.lit(1)).alias("rows"),
    )


def quantiles_per_group(
    df: DataFrame, key: str, value: str, qs: tuple[float, ...] = (0.5, 0.9), accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Per ``key``: exact row count ``n`` and approximate quantiles of ``value`` named ``p50``,
    ``p90`` and so on. Null values are left out."""
    present = df.where(F.col(value).isNotNull())
    agg = present.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(F.col(value), list(qs), accuracy).alias("_q"),
    )
    names = [f"p{round(q * 100)}" for q in qs]
    return agg.select(key, "n", *[F.col("_q")[i].cast("bigint").alias(n) for i, n in enumerate(names)])


def heavy_hitters(df: DataFrame, key: str, k: int = 20, counters: int = 10_000) -> DataFrame:
    """The ``k`` most frequent non-null ``key`` values with estimated counts ``n_est``.

    Uses Spark's frequent-items sketch (``approx_top_k``): each task folds its rows into a summary
    tracking at most ``counters`` values, summaries are merged, and the merged one names the top
    ``k``. Every estimate is within about 3.5 N / ``counters`` of the true count, so every value
    whose count exceeds the k-th largest by twice that bound is returned.
    """
    if counters > MOST_COUNTERS:
        raise ValueError(f"the sketch tracks at most {MOST_COUNTERS} values, not {counters}")
    present = df.where(F.col(key).isNotNull()).select(F.col(key).cast("string").alias("_key"))
    top = present.agg(F.expr(f"approx_top_k(_key, {int(k)}, {int(counters)})").alias("_top"))
    items = top.select(F.explode("_top").alias("_it"))
    return items.select(F.col("_it.item").alias(key), F.col("_it.count").cast("bigint").alias("n_est"))
