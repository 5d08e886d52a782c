"""Process documents in the order of their ids, spread over tasks by ranges of ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_LOWEST = -(1 << 63)


def id_cuts(df: DataFrame, id_col: str, parts: int) -> list[int]:
    """At most `parts` - 1 ids that cut the ids into ranges of about equal row counts."""
    if parts < 2:
        return []
    shares = [i / parts for i in range(1, parts)]
    found = df.select(F.percentile_approx(F.col(id_col), shares, 20 * parts)).first()[0]
    return sorted(set(found or []))


def range_of(id_col: str, cuts: list[int]) -> Column:
    """Number of the range that holds an id, ascending; a null id counts as the lowest."""
    if not cuts:
        return F.lit(0)
    bounds = F.array(*[F.lit(int(c)).cast("long") for c in cuts])
    return F.size(F.filter(bounds, lambda c: c < F.coalesce(F.col(id_col), F.lit(_LOWEST))))


def shuffle_parts(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def in_descending_order(df: DataFrame, id_col: str, tie_col: str) -> DataFrame:
    """Deal rows to tasks by ranges of ids, sorted from the highest id down (ties by `tie_col`).

    The successor of a range's last row lies in another range, so its row is dealt there a second
    time, at the end and with `borrowed` true. The successor of the very last row is the first one.
    Where several rows share that id, the first borrowed row is the successor.
    """
    parts = shuffle_parts(df)
    ranged = df.withColumn("_range", range_of(id_col, id_cuts(df, id_col, parts)))
    known = F.coalesce(F.col(id_col), F.lit(_LOWEST))
    tops = {r[0]: r[1] for r in ranged.groupBy("_range").agg(F.max(known)).collect()}
    filled = sorted(tops)
    follows = {r: filled[(i + 1) % len(filled)] for i, r in enumerate(filled)}
    size = max(filled, default=0) + 1
    top = F.array(*[F.lit(tops.get(r, _LOWEST)).cast("long") for r in range(size)])
    to = F.array(*[F.lit(follows.get(r, 0)) for r in range(size)])
    place = lambda r, borrowed: F.struct(r.alias("range"), F.lit(borrowed).alias("borrowed"))
    own = place(F.col("_range"), False)
    places = F.when(
        known == F.get(top, F.col("_range")), F.array(own, place(F.get(to, F.col("_range")), True))
    ).otherwise(F.array(own))
    return (
        ranged.withColumn("_place", F.explode(places))
        .select(*df.columns, F.col("_place.range").alias("_range"), F.col("_place.borrowed").alias("borrowed"))
        .repartitionById(max(parts, size), F.col("_range"))
        .drop("_range")
        .sortWithinPartitions("borrowed", F.col(id_col).desc_nulls_last(), tie_col)
    )
