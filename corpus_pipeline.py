"""From raw documents to packed training sequences.

Each stage takes what the one before kept, and is written to the shared work
folder before the next one reads it, so a stage that fails can be run again by
itself. All stages but the last return documents with all their columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import (boilerplate, contamination, documents, near_duplicates, packing,
                            quality, tokens)
from ledgerline.session import work_dir


#: Bytes of words that each worker remembers for packing, beside what the other stages leave in it.
WORD_MEMORY = 16 << 20


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that the quality model, fitted on the labelled documents, rejects."""
    return quality.without_bad_texts(docs, documents.read(spark, sf_dir, "labels"))


def without_site_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out lines that a source repeats on many of its pages."""
    return boilerplate.drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return contamination.without_contaminated(docs, documents.read(spark, sf_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every piece of every document in a training sequence."""
    return packing.pack_documents(docs, tokens.tokenizer_path(packing.TOKENIZER), memory=WORD_MEMORY)


STAGES = [
    ("quality classifier", good_quality),
    ("line dedup", without_site_lines),
    ("near-duplicate removal", one_of_each_group),
    ("benchmark decontamination", without_benchmarks),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``; returns what the last one made."""
    folder = work_dir(spark, "corpus")
    docs = documents.read(spark, sf_dir)
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/stage-{number}")
        docs = spark.read.parquet(f"{folder}/stage-{number}")
    return docs
