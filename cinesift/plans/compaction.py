"""Merge the many small batches of the enrichment store into few files."""

from __future__ import annotations

import logging
import math

from pyspark.sql import SparkSession

from cinesift.plans.enrich import StoreLayout, holds_batches

log = logging.getLogger(__name__)

FILE_BYTES = 128 * 1024 * 1024


def compact_store(spark: SparkSession, store_root: str, file_bytes: int = FILE_BYTES) -> int:
    """Merge the committed batches of the newest generation and return the number of files that readers open now.

    The merged rows are written beside the batches, and one small file then names the batches that they replace.
    Readers take either the batches or the merged rows, so they see every row once at any time, also if a merge
    stops halfway; the next one starts again. Nothing is deleted, and batches committed later are read as before.
    """
    layout = StoreLayout(spark, store_root)
    g = layout.readable_generation()
    if g is None:
        return 0
    parts, paths = layout.live_paths(g)
    if len(paths) > 1 or any(map(holds_batches, paths)):
        files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", True)
        sizes = files.load(paths).selectExpr("sum(length)").first()[0]
        files = max(1, math.ceil((sizes or 0) / file_bytes))
        layout.write_merged(layout.read_paths(paths).repartition(files), g, parts)
        log.info("merged %d batches of the store into %d files", len(parts), files)
    return len(layout.read(g).inputFiles())
