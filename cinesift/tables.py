"""Loading the project's tables from a folder of Parquet files, with their fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinesift.schemas import TABLE_SCHEMAS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` and cast it to the library's schema.

    Parquet keeps column pruning and filter pushdown; the casts are no-ops when the file already holds
    the declared types.
    """
    df = spark.read.parquet(table_path(folder, name))
    schema = TABLE_SCHEMAS.get(name)
    if schema is None:
        return df
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
