"""The difference between two versions of a table, as rows that later jobs can read or apply."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def changes_between(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """One row per key that only one version holds, or whose rows differ.

    ``change`` is added, removed or changed. ``changed_columns`` names the columns that differ, and is empty for added and
    removed keys. The other columns hold the new row, all null for a removed key. Null equals null. Keys must be unique
    in each version; a null key is a key like any other. The columns of ``new`` count; an old version without one of them
    is taken to hold nulls there.
    """
    columns = [c for c in new.columns if c != key]
    types = dict(new.dtypes)
    before = [F.col(c) if c in old.columns else F.lit(None).cast(types[c]).alias(c) for c in columns]
    was = old.select(F.col(key).alias("_key"), F.struct(*before).alias("_old"))
    now = new.select(F.col(key), F.struct(*columns).alias("_new"))
    both = now.join(was, now[key].eqNullSafe(was["_key"]), "full")
    differs = [F.when(~F.col("_old")[c].eqNullSafe(F.col("_new")[c]), F.lit(c)) for c in columns]
    kept = F.col("_old").isNotNull() & F.col("_new").isNotNull()
    change = F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed").otherwise("changed")
    named = F.when(kept, F.array_compact(F.array(*differs))).otherwise(F.array().cast("array<string>"))
    found = both.select(
        F.when(F.col("_new").isNull(), F.col("_key")).otherwise(F.col(key)).alias(key),
        change.alias("change"), named.alias("changed_columns"), *[F.col("_new")[c].alias(c) for c in columns],
    )
    return found.where((F.col("change") != "changed") | (F.size("changed_columns") > 0))


def apply_changes(old: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """The new version, from the old one and the rows of ``changes_between``."""
    touched = changes.select(F.col(key).alias("_key"))
    untouched = old.join(touched, old[key].eqNullSafe(touched["_key"]), "left_anti")
    columns = [c for c in changes.columns if c not in ("change", "changed_columns")]
    return untouched.unionByName(changes.where("change <> 'removed'").select(*columns), allowMissingColumns=True).select(*columns)
