"""Delimited text dumps read with fixed schemas.

The catalog dumps are gzipped TSV with a header and ``\\N`` for null. Quoting is turned off, since a
title may start with an unclosed double quote, which would otherwise swallow the fields after it.
Fields are trimmed and empty fields read as null. A gzip file is not splittable and is read by one
task, so large dumps should be converted to Parquet once (``convert_to_parquet``) and read from
there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cinesift.schemas import CSV_SCHEMAS, TSV_SCHEMAS


def read_tsv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A tab-separated dump (plain or gzipped) with a header line, typed by ``schema``."""
    return (
        spark.read.schema(schema)
        .option("sep", "\t")
        .option("header", True)
        .option("nullValue", "\\N")
        .option("quote", "")
        .option("escape", "")
        .option("ignoreLeadingWhiteSpace", True)
        .option("ignoreTrailingWhiteSpace", True)
        .option("mode", "PERMISSIVE")
        .option("encoding", "UTF-8")
        .csv(path)
    )


def read_dump(spark: SparkSession, path: str, dump: str) -> DataFrame:
    """One of the catalog dumps by its public name, e.g. ``title.basics`` or ``name.basics``."""
    if dump not in TSV_SCHEMAS:
        raise ValueError(f"unknown dump {dump!r}; expected one of {', '.join(TSV_SCHEMAS)}")
    return read_tsv(spark, path, TSV_SCHEMAS[dump])


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A comma-separated file with a header and double-quote quoting, typed by ``schema``. Ids that
    look numeric but are text (such as ``0114709``) keep their leading zeros."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("encoding", "UTF-8")
        .csv(path)
    )


def read_rating_file(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """One of the rating-log files: ``links``, ``ratings``, ``movies`` or ``tags``."""
    if kind not in CSV_SCHEMAS:
        raise ValueError(f"unknown rating file {kind!r}; expected one of {', '.join(CSV_SCHEMAS)}")
    return read_csv(spark, path, CSV_SCHEMAS[kind])


def convert_to_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write a dump once as Parquet and return it as written, so later reads split and prune columns. Rows are
    spread over files of similar size, since one task reads a whole gzip file."""
    df.hint("rebalance").write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
