"""Near-duplicates by SimHash: documents whose 64-bit fingerprints differ in at most three bits.

Fingerprints meet in the middle. Each one emits all its variants within half the distance; two that
lie within the distance share a variant. For a distance of three, one side needs one flipped bit and
the other two. Such a pair differs in parity, so only fingerprints with an even number of ones emit
two-bit variants; and two of three differing bits lie in the same half of the fingerprint, so only
those are emitted.

All that share a variant at one bit or less are within two bits of each other, and a two-bit variant is
within three bits of those. So each variant links its members to one of its near members, a star
instead of all pairs, and no link between groups is lost. At most 1,057 different fingerprints can
share a variant, however many copies a document has, because equal fingerprints are merged first.

Fingerprints without any neighbour skip the expensive step: of six blocks of bits, three differing bits
leave three blocks intact, so one whose 20 choices of three blocks are all unique has no partner.

Texts without words have the fingerprint zero and are linked like any other. A row without an id is
known by its text inside, and its group has no id if all its members lack one. Rows that repeat an id
count as one document.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinesift.config import shared_dir
from cinesift.llm.components import components
from cinesift.llm.words import in_pieces

SHINGLE_WORDS = 3
MAX_BITS = 3
_BLOCKS = (11, 11, 11, 11, 10, 10)
_UNNAMED = 1 << 62  # keys of rows without an id start here, above all ids


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Each bit is the majority of that bit among the hashes of all shingles, repeats included."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    n = min(shingle_words, len(words))
    joined = map(b" ".join, zip(*(words[i:] for i in range(n)), strict=False))
    hashes = np.array([xxhash.xxh64_intdigest(s, 42) for s in joined], dtype="<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def document_key(id_col: str, text_col: str) -> Column:
    """The id, or for rows without one a number above all ids made from the text."""
    by_text = F.lit(_UNNAMED) + F.xxhash64(text_col).bitwiseAND(F.lit((1 << 62) - 1))
    return F.coalesce(F.col(id_col).cast("long"), by_text)


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _masks(values: list[int]) -> Column:
    return F.array(*[F.lit(_signed(v)).cast("long") for v in values])


def _with_neighbours(prints: DataFrame) -> DataFrame:
    """Drop fingerprints that no other can be close to."""
    ends = np.cumsum((0, *_BLOCKS)).tolist()
    blocks = [(1 << b) - (1 << a) for a, b in zip(ends, ends[1:], strict=False)]
    kept = [a | b | c for a, b, c in combinations(blocks, 3)]
    keys = prints.select("bits", F.explode(_masks(kept)).alias("mask"))
    single = keys.groupBy("mask", F.col("bits").bitwiseAND(F.col("mask")).alias("key")).agg(
        F.count("*").alias("n"), F.min("bits").alias("bits")
    )
    alone = single.where("n = 1").groupBy("bits").count().where(F.col("count") == len(kept))
    return prints.join(alone, "bits", "left_anti")


def _links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links `a`, `b` between first documents (`doc`) of fingerprints (`bits`) that are close."""
    near = [0, *(1 << i for i in range(64))]
    pairs = [(1 << i) | (1 << j) for half in (0, 32) for i, j in combinations(range(half, half + 32), 2)]
    flips = _masks(near)
    if max_bits == 3:
        flips = F.when(F.bit_count("bits") % 2 == 0, _masks(near + pairs)).otherwise(flips)
    variants = prints.select("doc", "bits", F.explode(flips).alias("flip")).select(
        "doc",
        "bits",
        F.col("bits").bitwiseXOR(F.col("flip")).alias("variant"),
        (F.bit_count("flip") < 2).alias("near"),
    )
    hub = F.min(F.when(F.col("near"), F.struct("doc", "bits"))).over(Window.partitionBy("variant"))
    return (
        variants.withColumn("hub", hub)
        .where(F.bit_count(F.col("bits").bitwiseXOR(F.col("hub.bits"))).between(1, max_bits))
        .select(F.col("doc").alias("a"), F.col("hub.doc").alias("b"))
    )


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """Per row of `docs`: `key` (see `document_key`), `text_hash`, `bits` (the fingerprint) and `component`, the
    smallest key reachable over links."""
    if max_bits not in (2, 3):
        raise ValueError("the distance is two or three bits")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches):
            found = [fingerprint(t, shingle_words) for t in batch.column("text").to_pylist()]
            bits = pa.array(np.array(found, dtype=np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("text_hash"), bits], names=["key", "text_hash", "bits"])

    shared_dir(docs.sparkSession)
    rows = docs.select(document_key(id_col, text_col).alias("key"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text"))
    rows = rows.mapInArrow(run, "key long, text_hash long, bits long").checkpoint()
    prints = rows.groupBy("bits").agg(F.min("key").alias("doc"))
    roots = components(_links(_with_neighbours(prints), max_bits))
    found = prints.join(roots, prints["doc"] == roots["id"], "left")
    found = found.select("bits", F.coalesce("root", "doc").alias("component"))
    return rows.join(found, "bits").select("key", "text_hash", "bits", "component")


def as_id(key: str) -> Column:
    """A key as the id it stands for; null for rows that had none."""
    return F.when(F.col(key) < _UNNAMED, F.col(key))


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of `docs` without near-duplicates: of each group the one with the smallest id stays.

    Rows that repeat an id with another text are documents of their own."""
    first = near_duplicates(docs, id_col, text_col).where("key = component").select("key", "text_hash")
    named = docs.select(F.struct("*").alias("row"), document_key(id_col, text_col).alias("key"), F.xxhash64(text_col).alias("text_hash"))
    return named.join(first, ["key", "text_hash"], "left_semi").dropDuplicates(["key", "text_hash"]).select("row.*")
