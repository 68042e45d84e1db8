"""From raw documents to token files: filter, deduplicate, decontaminate, mix and tokenize a corpus.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame; ``folder``
holds the other tables (``labels``, ``benchmark``).  All stages but the last
return the columns of the documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from flowlens.llm.decontamination import without_items
from flowlens.llm.jaccard_join import one_of_each
from flowlens.llm.mixing import mix_sources
from flowlens.llm.quality import keep_good
from flowlens.llm.token_files import token_digests, tokenize_to_files
from flowlens.session import fresh_folder, stored


def filter_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return keep_good(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return without_items(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents of small sources, at most twice, so that large ones weigh less."""
    return mix_sources(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write token files and return each document's place in them."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_digests(tokenize_to_files(docs, tokenizer, fresh_folder(spark, "token-files")))


STAGES = [
    ("quality rules", filter_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_to_weights),
    ("token files", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``, each written out before the next."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
