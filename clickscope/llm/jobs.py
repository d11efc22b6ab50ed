"""Corpus jobs: each reads the tables of a folder and returns its whole result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..runtime import table_path
from .credentials import KINDS as CREDENTIAL_KINDS
from .credentials import find_credentials
from .credentials import span_list as credential_list
from .langid import identify_languages, labelled_samples
from .manifest import build_manifest, check_rows, record_digest
from .mixing import mix_sources
from .neighbours import nearest_neighbours
from .packing import pack_documents
from .passages import shared_passages
from .privacy import KINDS, find_personal_data, span_list
from .quality import score_quality, train_quality
from .repetition import repetition_rules
from .sharding import shard_documents
from .simhash import near_duplicates
from .whitening import whiten


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def _fold(folds: int) -> Column:
    """Fold of a document, from a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def rank_file() -> str:
    """The 50,257-token byte-level vocabulary in the folder of the environment variable TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def simhash_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document and the group of near-copies it belongs to."""
    return near_duplicates(_read(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a third of the labels is held out to measure accuracy."""
    documents = _read(spark, tables_dir, "documents")
    samples = labelled_samples(documents.where(_fold(3) != 1), "text", "lang", ["doc_id"])
    rows = documents.select("doc_id", (_fold(3) == 1).alias("held_out"), "text")
    return identify_languages(rows, samples, keep=["doc_id", "held_out"])


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    return nearest_neighbours(_read(spark, tables_dir, "embeddings"))


def repetitive_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repetition measures of every document and whether the quality rules keep it."""
    return repetition_rules(_read(spark, tables_dir, "documents"), keep=["doc_id"])


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pieces of all documents, packed into sequences of 1,024 tokens that share one mixture of sources."""
    return pack_documents(_read(spark, tables_dir, "documents"), rank_file())


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document in a mixture that lifts small sources."""
    return mix_sources(_read(spark, tables_dir, "documents"), keep=["doc_id", "source"])


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document among eight shards, and its shard among nine."""
    shards = shard_documents(_read(spark, tables_dir, "documents"))
    return shards.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds personal data, with counts by kind."""
    found = find_personal_data(_read(spark, tables_dir, "documents"), keep=["doc_id"])
    counts = [
        F.size(F.filter("certain", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")
        for kind in KINDS
    ]
    digest = F.sha2(span_list(F.col("certain")).cast("binary"), 256).alias("base_sha256")
    return found.select("doc_id", *counts, digest, span_list(F.col("spans")).alias("spans"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of fifty words or more that documents share with other documents."""
    return shared_passages(_read(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; a quarter of the labels is held out to measure accuracy."""
    documents = _read(spark, tables_dir, "documents")
    labels = _read(spark, tables_dir, "labels").where(_fold(4) != 2)
    weights = train_quality(documents, labels, "doc_id", "text", "quality")
    rows = documents.select("doc_id", (_fold(4) == 2).alias("held_out"), "text")
    return score_quality(rows, weights, keep=["doc_id", "held_out"])


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 32 principal components of every embedding, each scaled to variance 1."""
    return whiten(_read(spark, tables_dir, "embeddings"), "vec_id", "embedding")


MANIFEST_COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]


def verified_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checks every document against the manifest of its table.

    To show that a change is found, documents whose id has an even checksum are
    checked without the line breaks of their text.
    """
    documents = _read(spark, tables_dir, "documents")
    changed = F.when(_fold(2) == 0, F.replace(F.col("text"), F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    claimed = record_digest([changed if name == "text" else F.col(name) for name in MANIFEST_COLUMNS])
    rows = documents.withColumn("claimed", claimed)
    manifest = build_manifest(rows, "source", "doc_id", MANIFEST_COLUMNS, keep=["doc_id", "claimed"])
    return check_rows(manifest, "claimed", keep=["doc_id"])


def leaked_credentials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds secrets, with counts of what the strict patterns find."""
    found = find_credentials(_read(spark, tables_dir, "documents"), keep=["doc_id"])
    counts = [F.size(F.filter("certain", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in CREDENTIAL_KINDS]
    digest = F.sha2(credential_list(F.col("certain")).cast("binary"), 256).alias("base_sha256")
    return found.select("doc_id", *counts, digest, credential_list(F.col("spans")).alias("spans"))
