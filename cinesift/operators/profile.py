"""Profiles of the source tables: frequency tables, summaries, histograms and samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinesift.operators.relational import top_k, with_position


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Rows per distinct value (null its own value), most common first, ties by value with null
    last, numbered 1..n."""
    counts = df.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    return with_position(counts, [F.desc("n"), F.asc_nulls_last("value")]).select(
        F.col("value").cast("string").alias("value"), "n", "position"
    )


def count_of_counts(akas: DataFrame, key: str = "titleId") -> DataFrame:
    """How many keys have exactly n rows, for every n that occurs."""
    per_key = akas.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return per_key.groupBy("n").agg(F.count(F.lit(1)).alias("titles"))


def akas_summary(akas: DataFrame) -> DataFrame:
    """Per title: alternative-title rows, sorted distinct regions, rows with a region, and whether
    India is among them."""
    region = F.col("region")
    return akas.groupBy(F.col("titleId").alias("tconst")).agg(
        F.count(F.lit(1)).alias("n"),
        F.array_join(F.array_sort(F.collect_set(region)), ",").alias("regions"),
        F.count(region).alias("n_regions"),
        F.coalesce(F.bool_or(region == F.lit("IN")), F.lit(False)).alias("india"),
    )


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    return df.select(column).distinct()


def log_histogram(values: DataFrame, column: str, max_value: int | None = None) -> DataFrame:
    """Occupied base-10 bins of positive values (at most ``max_value`` when set).

    The bin is found with integer comparisons against powers of ten, so values such as 1000 land in
    bin 3 without floating-point error.
    """
    v = F.col(column)
    cond = v > 0
    if max_value is not None:
        cond = cond & (v <= F.lit(max_value))
    bin_expr = F.lit(0)
    for b in range(1, 19):
        bin_expr = F.when(v >= F.lit(10**b), F.lit(b)).otherwise(bin_expr)
    return (
        values.where(cond)
        .groupBy(bin_expr.cast("int").alias("bin"))
        .agg(F.count(F.lit(1)).alias("n"))
        .select("bin", F.pow(F.lit(10), F.col("bin")).cast("bigint").alias("lower"), "n")
    )


def head_tail(df: DataFrame, order: list[str], n: int = 10_000, end: str = "head") -> DataFrame:
    """The first or last ``n`` rows in ``order``, numbered from 1 in that order."""
    if end not in ("head", "tail"):
        raise ValueError("end must be 'head' or 'tail'")
    if end == "head":
        return top_k(df, n, [F.asc(c) for c in order])
    tail = top_k(df, n, [F.desc(c) for c in order]).drop("position")
    return top_k(tail, n, [F.asc(c) for c in order])


def ranked(df: DataFrame, order: list[Column]) -> DataFrame:
    """Every row numbered 1..n in ``order``."""
    return with_position(df, order)
