"""Turn a table of raw documents into token blocks for training a language model.

Documents without a recognisable language go, then all but one of each group of near copies, then
documents that hold benchmark passages.  What is left is mixed by source and written as token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pesolens.llm import decontamination, language, mixing, shingle_join, token_blocks
from pesolens.llm.queries import tokenizer_file
from pesolens.llm.storage import new_folder, written
from pesolens.sources.tables import table_path


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in one of the languages that the labelled ones teach."""
    return language.keep_identified(docs, language.fit(docs, "text", "lang"))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares at least 80% of its five-word shingles."""
    return shingle_join.one_of_each_group(docs, words=5, percent=80)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents of which less than 5% are passages of the benchmark."""
    return decontamination.remove_contaminated(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as the weights of the sources ask for: not at all, once or twice."""
    return mixing.take_documents(docs, mixing.mix_sources(docs))


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token ids of all texts, read them back, and return each document's place and checksum."""
    path = new_folder(spark, "training-tokens")
    token_blocks.write_token_blocks(docs, path, tokenizer_file())
    return token_blocks.read_token_blocks(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


STAGES = [
    ("language identification", identify_language),
    ("near-copy removal", remove_near_copies),
    ("benchmark decontamination", remove_benchmark_passages),
    ("source mixing", mix_sources),
    ("token output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each starts from the written rows of the one before."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
