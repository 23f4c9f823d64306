"""Each operator applied to its whole stored table.

Every function takes (spark, root), where ``root`` holds ``documents``,
``labels``, ``benchmark`` and ``embeddings`` as Parquet datasets.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantline.llm import (
    contamination,
    language,
    licenses,
    manifest,
    mixing,
    packing,
    quality,
    repeats,
    search,
    sharding,
    simhash,
    tokens,
    vectors,
)
from plantline.session import work_dir
from plantline.sources.tables import read_table


def _fold(of: int) -> Column:
    """A document's fold, 0 to ``of`` - 1, by the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string")) % of


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document by a classifier trained on three of four folds; the third fold is held out."""
    docs = read_table(spark, root, "documents")
    model = quality.train_quality(docs, read_table(spark, root, "labels").where(_fold(4) != 2))
    scored = quality.score_quality(docs, model)
    return scored.select("doc_id", (_fold(4) == 2).alias("held_out"), "score", "predicted")


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, at most three differing bits."""
    return simhash.simhash_groups(read_table(spark, root, "documents"), shingle=3, distance=3)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How often each document is taken when sources weigh 3, 1 and 2 in turn and share 1.5 times all words."""
    return mixing.mix_sources(read_table(spark, root, "documents"))


def license_labels(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices of every document."""
    return licenses.scan_licenses(read_table(spark, root, "documents"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document by profiles of four of five folds; the first fold is held out."""
    docs = read_table(spark, root, "documents")
    found = language.identify_language(docs, language.language_profiles(docs.where(_fold(5) != 0)))
    return found.select("doc_id", (_fold(5) == 0).alias("held_out"), "lang_pred", "score")


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Length of every document in tokens of the 50k byte-level vocabulary."""
    return tokens.count_tokens(read_table(spark, root, "documents"), _tokenizer("byte_bpe_50k.json"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents as packed training sequences of 2,048 token ids."""
    return packing.pack_sequences(read_table(spark, root, "documents"), _tokenizer("byte_bpe_50k.tiktoken"))


def embedding_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all embeddings within their label, at a cosine of 0.93."""
    return vectors.embedding_groups(read_table(spark, root, "embeddings"))


def benchmark_hits(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that stand in a ten-word passage of the benchmark."""
    return contamination.find_benchmark_passages(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that occur twice or more."""
    return repeats.remove_repeats(read_table(spark, root, "documents"), length=400)


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten best of all documents for every benchmark item."""
    return search.search(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"), k=10)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents written to 24 shards of nearly equal bytes; size and checksum are those of the texts written."""
    shards = sharding.shard_documents(read_table(spark, root, "documents"), work_dir(spark, "shards"), shards=24)
    return shards.select(
        "document.doc_id",
        sharding.document_size("document.text").alias("size"),
        F.crc32(F.coalesce("document.text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def document_proofs(spark: SparkSession, root: str) -> DataFrame:
    """A proof for every document, checked against a copy in which every third text has lost its capital letters."""
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    tampered = F.when(_fold(3) == 0, manifest.leaf_hash(*columns[:-1], lowered))
    docs = read_table(spark, root, "documents").withColumn("tampered_leaf", tampered)
    proven = manifest.prove_rows(manifest.build_manifest(docs, columns, "lang", carry=["tampered_leaf"]))
    siblings = F.array_join(F.flatten("proof.others"), "")
    checked = proven.withColumn("folded_root", manifest.folded(F.coalesce("tampered_leaf", "leaf"), F.col("proof")))
    return checked.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        F.sha2(siblings, 256).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
