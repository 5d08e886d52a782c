"""Generic relational steps: first row per key, global positions, batches, appends and size-checked
key joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinesift.config import BROADCAST_KEY_LIMIT
from cinesift.functions.columns import batch_number


def keep_first(df: DataFrame, key: str | Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """The whole first row of each key under ``order``; later rows of the key are dropped.

    ``row_number() == 1`` is planned as a group limit that already trims each key to one row before
    the shuffle, so a key holding many rows does not land whole in one task.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def with_position(df: DataFrame, order: Sequence[Column | str], name: str = "position") -> DataFrame:
    """Add a 1-based ``name`` column numbering every row in ``order``, which must be total.

    The rows are range-partitioned and sorted within partitions, then written once as a checkpoint so
    that partition contents are fixed. Each row's position is its index within its partition plus the
    number of rows in earlier partitions. Only one small row per partition is aggregated, so no single
    task ever holds the whole table.
    """
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint(eager=True)
    pid = F.spark_partition_id()
    tagged = ordered.withColumn("_pid", pid).withColumn(
        "_idx", F.monotonically_increasing_id() - pid.cast("long") * F.lit(1 << 33)
    )
    offsets = (
        tagged.groupBy("_pid")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn(
            "_off",
            F.coalesce(
                F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
            ),
        )
        .select("_pid", "_off")
    )
    # One row per partition: the number of partitions bounds this side.
    out = tagged.join(F.broadcast(offsets), "_pid").withColumn(name, (F.col("_off") + F.col("_idx") + 1).cast("bigint"))
    return out.drop("_pid", "_idx", "_off")


def top_k(df: DataFrame, k: int, order: Sequence[Column | str], name: str = "position") -> DataFrame:
    """The first ``k`` rows in ``order`` with positions 1..k. Planned as a per-task top-k followed by
    a merge of at most ``k`` rows per task, never a full sort."""
    if k <= 0:
        return df.limit(0).withColumn(name, F.lit(None).cast("bigint"))
    head = df.orderBy(*order).limit(k)
    # At most k rows reach this window.
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def assign_batches(df: DataFrame, batch_size: int, position: str = "position", name: str = "batch") -> DataFrame:
    """Cut an ordered list into consecutive batches of ``batch_size``; the last may be short."""
    if batch_size <= 0:
        raise ValueError("batch_size must be positive")
    return df.withColumn(name, batch_number(position, batch_size))


def append_by_name(left: DataFrame, right: DataFrame) -> DataFrame:
    """Rows of ``left`` then ``right``, matched by column name; missing columns are null and
    repeats are kept."""
    return left.unionByName(right, allowMissingColumns=True)


def project(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select and order named columns."""
    return df.select(*columns)


def _key_side(keys: DataFrame, key: str, alias: str, unique: bool) -> DataFrame:
    side = keys.select(F.col(key).alias(alias))
    return side if unique else side.distinct()


def filter_by_keys(
    df: DataFrame,
    keys: DataFrame,
    key: str,
    keep: bool,
    n_keys: int | None = None,
    limit: int = BROADCAST_KEY_LIMIT,
    unique: bool = False,
) -> DataFrame:
    """Keep (``keep=True``) or drop the rows of ``df`` whose ``key`` appears in ``keys``.

    Keys match null-safely, so a null key is one value like any other. ``keys`` is broadcast only when
    its known key count ``n_keys`` is within ``limit``; otherwise the join shuffles on the key and
    adaptive execution splits any skewed partition. ``unique`` says the keys are already distinct.
    """
    side = _key_side(keys, key, "_key", unique)
    if n_keys is not None and n_keys <= limit:
        side = F.broadcast(side)
    how = "left_semi" if keep else "left_anti"
    return df.join(side, df[key].eqNullSafe(side["_key"]), how)
