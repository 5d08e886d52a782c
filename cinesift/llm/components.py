"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinesift.config import shared_dir


def _attach_smallest(links: DataFrame) -> DataFrame:
    """Point each `a`'s neighbours `b` at the smallest of them and `a` itself."""
    smallest = links.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return links.join(smallest, "a")


def components(links: DataFrame) -> DataFrame:
    """`id` and `root` (the smallest id reachable, never the id itself) from links `a`, `b`.

    Ids without a link to a smaller one are their own root and have no row. Each pass links ids to
    smaller neighbours until every id hangs on its root; the number of passes grows with the logarithm
    of the longest chain. Passes are checkpointed, so a lost executor costs one pass.
    """
    shared_dir(links.sparkSession)
    now = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    now = now.distinct().checkpoint()
    state = None
    while True:
        both = now.union(now.select("b", "a"))
        large = _attach_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        small = _attach_smallest(large)
        now = (
            small.select(F.col("b").alias("a"), F.col("m").alias("b"))
            .union(small.select("a", "m"))
            .where("a <> b")
            .distinct()
            .checkpoint()
        )
        digest = now.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))"), F.expr("bit_xor(hash(b, a))")).first()
        if digest == state:
            return now.select(F.col("a").alias("id"), F.col("b").alias("root"))
        state = digest
