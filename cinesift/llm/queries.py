"""The operators of this package applied to whole tables, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinesift.config import scratch_path
from cinesift.llm import (
    alignment, fingerprints, html, language, leaks, mixing, resampling, secrets, sharding, simhash, spans, tokens, urls,
)

PAGE_RULES = (
    urls.Rule("allow", "com/"),
    urls.Rule("block", "example.com/en/"),
    urls.Rule("allow", "www.example.com/en/"),
    urls.Rule("block", "net/es/"),
    urls.Rule("block", "net/fr/"),
)
# Files in the folder that TOKENIZER_DIR names.
TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER, PIECE_TOKENIZER = "byte_bpe_50k.json", "piece_bpe_32k.model"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """How alike each document is to an edited copy of itself and to the next document."""
    return fingerprints.compare_with_next(_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document repeat an earlier passage of 20 words, and a digest of the rest."""
    kept = spans.remove_repeats(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept"), 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints of three-word shingles differ in at most three bits."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"))
    return found.select(
        simhash.as_id("key").alias("doc_id"),
        F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"),
        simhash.as_id("component").alias("component_id"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from four fifths of the labelled ones."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    net = language.train_on(docs.where(~held_out))
    return language.predict(docs, net, {"doc_id": F.col("doc_id"), "held_out": held_out})


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages to keep, judged by their addresses alone."""
    return urls.judge_pages(_table(spark, folder, "pages"), PAGE_RULES)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article on each web page, without what surrounds it."""
    found = html.extract_text(_table(spark, folder, "pages").select("page_id", "url", "html"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item, whole or edited."""
    return leaks.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Documents in 24 shards of equal row counts, with equal texts side by side and those that share sentences
    in one shard where there is room."""
    docs = _table(spark, folder, "documents")
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
        sharding.sentence_links(text).alias("sentences"),
    )
    dealt = sharding.assign_shards(rows, "doc_id", F.struct("text_hash", "text_crc32", "size"), 24, F.col("sentences"))
    return dealt.select(
        "row.doc_id", "row.size", "row.text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix takes that weighs sources 5, 2 and 1 in turn."""
    docs = _table(spark, folder, "documents").select("doc_id", "source", "text")
    sized = docs.select("doc_id", "source", mixing.word_count("text").alias("words"))
    mixed = mixing.mix(sized, size=F.col("words"))
    return mixed.select("row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def token_file(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written as a token file, and what the file holds of each."""
    return written_tokens(spark, _table(spark, folder, "documents"))


def written_tokens(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Write `docs` as a new token file below the shared folder and read it back."""
    path = scratch_path(spark, "tokens")
    tokens.write_tokens(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    return tokens.read_tokens(spark, path)


def drawn_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The twentieth of the documents that looks most like the benchmark, and the scores of all."""
    ranked = resampling.rank_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return ranked.select("doc_id", "n_features", "weight", "score", "rank")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds passwords, keys and tokens."""
    found = secrets.find_secrets(_table(spark, folder, "documents"), {"doc_id": F.col("doc_id")})
    return secrets.summarize(found, "doc_id")


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in each document."""
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (BYTE_TOKENIZER, PIECE_TOKENIZER)]
    return alignment.align_documents(_table(spark, folder, "documents"), *files, {"doc_id": F.col("doc_id")})
