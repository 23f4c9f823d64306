"""A training corpus from raw documents, in five stages.

Each stage takes (spark, docs, root) and returns a DataFrame. ``docs`` is what the
stage before it kept; ``root`` holds the labels and the benchmark. All stages but the
last return the columns of ``docs``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantline.llm import contamination, mixing, packing, quality, simhash
from plantline.session import work_dir
from plantline.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.keep_good(docs, quality.train_quality(docs, read_table(spark, root, "labels")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.drop_near_copies(docs, shingle=3, distance=3)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return contamination.drop_contaminated(docs, read_table(spark, root, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Each document as often as its source's weight asks for."""
    return mixing.repeat_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Packed sequences of token ids."""
    return packing.pack_sequences(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality", keep_good_documents),
    ("near_copies", drop_near_copies),
    ("benchmark", drop_benchmark_passages),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the stored documents; each is written to shared storage and read again."""
    folder = work_dir(spark, "corpus")
    data = read_table(spark, root, "documents")
    for name, stage in STAGES:
        stage(spark, data, root).write.parquet(f"{folder}/{name}")
        data = spark.read.parquet(f"{folder}/{name}")
    return data
