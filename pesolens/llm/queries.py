"""Training-data jobs over a data folder: each reads its whole table and returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pesolens.llm import (
    captures,
    credentials,
    decontamination,
    katz,
    language,
    mixing,
    quality,
    shingle_join,
    token_blocks,
    topk,
)
from pesolens.llm.storage import new_folder
from pesolens.sources.tables import table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer_file() -> str:
    """The byte-level BPE vocabulary, in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_block_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token blocks, read them back, and give each document's place and checksum."""
    path = new_folder(spark, "token-blocks")
    token_blocks.write_token_blocks(_table(spark, data_dir, "documents"), path, tokenizer_file())
    return token_blocks.read_token_blocks(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources of all documents to their target weights; words taken of each document."""
    mixed = mixing.mix_sources(_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "starts")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages found in each document, and whether they make up 5% of its words."""
    found = decontamination.find_contamination(
        _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark")
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        decontamination.is_contaminated().alias("contaminated"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang", held_out.alias("held_out"))
    model = language.fit(docs.filter("NOT held_out"), "text", "lang")
    found = language.predict(docs.select("doc_id", "text", "held_out"), model)
    return found.select("doc_id", "held_out", "lang_pred", "score")


def document_credentials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document, with how many look live and how many are copied examples."""
    found = credentials.find_credentials(_table(spark, data_dir, "documents"))

    def spans(rows):
        return F.array_join(F.transform(rows, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def count(condition):
        return F.size(F.filter("findings", condition)).cast("long")

    def of_kind(kind):
        return count(lambda x: x["kind"] == kind).alias(f"n_{kind}")

    base = F.filter("findings", lambda x: x["kind"] != "mixed")
    return found.select(
        "doc_id",
        *map(of_kind, ("assign", "access", "hex")),
        F.sha2(spans(base), 256).alias("base_sha256"),
        spans(F.col("findings")).alias("spans"),
        count(lambda x: x["live"]).alias("n_live"),
        count(lambda x: ~x["live"]).alias("n_copied"),
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a backoff model learned from four fifths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    scored = katz.score_texts(docs, ~held_out)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def page_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as web archives, read them back, and give each capture's payload and type."""
    path = new_folder(spark, "archives")
    captures.write_archive(_table(spark, data_dir, "pages"), path)
    found = captures.assemble(captures.read_archive(spark, path, contents=False))

    def page(record_id):
        return F.regexp_extract(record_id, r":(-?\d+)>$", 1).cast("long")

    return found.select(
        page(F.col("capture_id")).alias("page_id"),
        F.col("response.length").alias("payload_bytes"),
        F.col("response.digest").alias("payload_digest"),
        F.col("response.type").alias("record_type"),
        page(F.col("response.refers_to")).alias("refers_to"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all vectors."""
    vectors = _table(spark, data_dir, "embeddings")
    return topk.search(vectors.filter(F.col("vec_id") % 50 == 0), vectors)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality and toxicity of every document; ``keep`` tells good documents that are not toxic."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    rated = quality.rate_documents(docs, labels, label_cols=("quality", "toxic"))
    quality_is, toxicity = F.col("quality.posterior"), F.col("toxic.posterior")
    return rated.select(
        "doc_id", *[F.col(f"quality.{c}").alias(c) for c in ("evidence", "host_rate", "path_rate")],
        quality_is.alias("quality"), toxicity.alias("toxicity"), ((quality_is >= 0.5) & (toxicity < 0.5)).alias("keep"),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their four-word shingles."""
    return shingle_join.link_documents(_table(spark, data_dir, "documents"), words=4, percent=85)
