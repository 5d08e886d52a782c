"""File digests: which staged inputs are missing or differ from their published MD5.

Files up to ``whole_file_limit`` bytes are hashed by Spark's ``binaryFile`` source with the built-in
``md5``; larger files (``binaryFile`` cannot hold more than 2 GB in one value) are hashed in chunks
inside a pandas batch function over the table of paths. Both run on executors.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WHOLE_FILE_LIMIT = 512 * 1024 * 1024
_CHUNK = 8 * 1024 * 1024


def _relative(path_col, root: str):
    """File path relative to ``root``, whatever URI scheme the listing uses."""
    root = root.rstrip("/").split(":", 1)[-1].lstrip("/")
    stripped = F.regexp_replace(path_col, r"^[a-zA-Z][a-zA-Z0-9+.-]*:/*", "")
    return F.regexp_replace(stripped, "^" + _escape(root) + "/", "")


def _escape(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() and ch not in "/_-" else ch for ch in text)


def file_digests(spark: SparkSession, root: str, whole_file_limit: int = WHOLE_FILE_LIMIT) -> DataFrame:
    """``file_name`` (relative to ``root``) and lowercase hex ``md5`` of every file below it."""
    chunk_size = _CHUNK

    # Defined here so that it is shipped to the executors by value, with no import of this package.
    def chunked_md5(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import hashlib
        from urllib.parse import quote

        import pyarrow.fs as pafs

        for batch in batches:
            digests = []
            for path in batch["path"]:
                fs, inner = pafs.FileSystem.from_uri(quote(path if "://" in path else path.replace("file:", "file://", 1), safe="/:@"))
                h = hashlib.md5()
                with fs.open_input_stream(inner) as stream:
                    while chunk := stream.read(chunk_size):
                        h.update(chunk)
                digests.append(h.hexdigest())
            yield pd.DataFrame({"path": batch["path"], "md5": digests})

    listing = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root)
    small = listing.where(F.col("length") <= whole_file_limit).select("path", F.md5("content").alias("md5"))
    large_paths = listing.where(F.col("length") > whole_file_limit).select("path")
    # Listing reads no file content; the Python pass is planned only when a large file exists.
    if large_paths.limit(1).count() > 0:
        small = small.unionByName(large_paths.mapInPandas(chunked_md5, "path string, md5 string"))
    return small.select(_relative(F.col("path"), root).alias("file_name"), "md5")


def changed_files(manifest: DataFrame, digests: DataFrame) -> DataFrame:
    """Per manifest name: its actual digest and ``missing``, ``changed`` or ``current``.

    ``manifest`` has ``file_name`` and ``expected_md5``; digests compare without regard to case.
    Files outside the manifest are ignored.
    """
    d = digests.select("file_name", F.col("md5").alias("actual_md5"))
    j = manifest.join(d, "file_name", "left")
    status = (
        F.when(F.col("actual_md5").isNull(), F.lit("missing"))
        .when(F.lower(F.col("actual_md5")) != F.lower(F.col("expected_md5")), F.lit("changed"))
        .otherwise(F.lit("current"))
    )
    return j.select("file_name", "expected_md5", "actual_md5", status.alias("status"))


def parse_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Lines of ``<md5>  <name>``: the digest is the text before the first two-space separator and
    the name the rest. Lines without the separator keep their text as ``file_name`` and are flagged
    ``malformed``, blank lines too."""
    lines = spark.read.text(path)
    has_sep = F.instr(F.col("value"), "  ") > 0
    return lines.select(
        F.when(has_sep, F.regexp_extract("value", r"^(.*?)  ", 1)).alias("expected_md5"),
        F.when(has_sep, F.regexp_extract("value", r"^.*?  (.*)$", 1)).otherwise(F.col("value")).alias("file_name"),
        (~has_sep).alias("malformed"),
    )


class ManifestMismatch(Exception):
    """Raised by a strict manifest check that found failing lines."""


def verify_manifest(
    spark: SparkSession, manifest_path: str, root: str, strict: bool = False
) -> DataFrame:
    """Every manifest line that fails: ``malformed``, ``missing`` or ``mismatch``. An empty result
    means the staged files verify; with ``strict`` a non-empty result raises."""
    parsed = parse_manifest(spark, manifest_path)
    d = file_digests(spark, root).select("file_name", F.col("md5").alias("actual_md5"))
    j = parsed.join(d, "file_name", "left")
    status = (
        F.when(F.col("malformed"), F.lit("malformed"))
        .when(F.col("actual_md5").isNull(), F.lit("missing"))
        .when(F.lower(F.col("actual_md5")) != F.lower(F.col("expected_md5")), F.lit("mismatch"))
    )
    out = j.select(
        "file_name", "expected_md5", F.when(~F.col("malformed"), F.col("actual_md5")).alias("actual_md5"),
        status.alias("status"),
    ).where(F.col("status").isNotNull())
    if strict:
        bad = out.limit(20).collect()
        if bad:
            shown = "; ".join(f"{r.file_name}: {r.status}" for r in bad)
            raise ManifestMismatch(f"{out.count()} lines fail, among them {shown}")
    return out
