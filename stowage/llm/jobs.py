"""The text and vector operators applied to whole tables.

Each job takes ``(spark, source_dir)`` and reads the Parquet tables
``documents``, ``labels``, ``pages`` and ``embeddings`` below that folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.llm import (
    embedding_dedup, html_text, license_scan, ngram_model, packing, quality_model, quality_rules, simhash,
    source_mix, subword_sampling, toxicity, whitening,
)
from stowage.llm.common import fold_of
from stowage.sources.tables import table_path

LM_HELD_OUT = 1
LABELS_HELD_OUT = 0
LEAST_QUALITY = 0.3
LEAST_TOXIC = 0.5


def _read(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, name))


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _training_labels(spark: SparkSession, source_dir: str, column: str) -> DataFrame:
    """Labels of all documents outside the held-out fold."""
    return _read(spark, source_dir, "labels").where(fold_of(F.col("doc_id")) != LABELS_HELD_OUT).select(
        "doc_id", F.col(column).alias("label"))


def _with_decision(scored: DataFrame, least: float) -> DataFrame:
    return scored.select("doc_id", (fold_of(F.col("doc_id")) == LABELS_HELD_OUT).alias("held_out"), "score",
                         (F.col("score") >= least).cast("int").alias("predicted"))


def score_language(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log-probability of every document under a three-word model of four fifths of them."""
    held_out = fold_of(F.col("doc_id")) == LM_HELD_OUT
    docs = _read(spark, source_dir, "documents").select("doc_id", "text", (~held_out).alias("trains"))
    return ngram_model.score_texts(docs, order=3).select(
        "doc_id", (~F.col("trains")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def group_near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return simhash.simhash_components(_read(spark, source_dir, "documents"), shingle_words=3, radius=2)


def quality_model_of(spark: SparkSession, source_dir: str, docs: DataFrame) -> quality_model.QualityModel:
    return quality_model.fit_quality(docs, _training_labels(spark, source_dir, "quality"))


def classify_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Learned quality score of every document."""
    docs = _read(spark, source_dir, "documents")
    model = quality_model_of(spark, source_dir, docs)
    return _with_decision(quality_model.score_quality(docs, model), LEAST_QUALITY)


def find_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return license_scan.scan_licenses(_read(spark, source_dir, "documents"))


def classify_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Learned toxicity score of every document."""
    docs = _read(spark, source_dir, "documents")
    model = toxicity.fit_toxicity(docs, _training_labels(spark, source_dir, "toxic"))
    return _with_decision(toxicity.score_toxicity(docs, model), LEAST_TOXIC)


def pack_table(docs: DataFrame) -> DataFrame:
    return packing.pack(docs, _tokenizer("word_bpe_49k.json"), window=2048, end_id=1)


def pack_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents in training sequences of at most 2048 tokens."""
    return pack_table(_read(spark, source_dir, "documents"))


def extract_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of all web pages."""
    return html_text.extract_text(_read(spark, source_dir, "pages"))


def sample_segmentations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Two different sampled segmentations of every document, as checksums of their ids."""
    sampled = subword_sampling.sample_segmentations(
        _read(spark, source_dir, "documents"), _tokenizer("piece_bpe_32k.model"), samples=2, seed=13)
    return sampled.select("doc_id", "sample", F.octet_length("ids").alias("n_bytes"), F.crc32("ids").alias("ids_crc32"),
                          "log_prob", "inclusion", "round_trip")


def rate_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule-based quality counts and verdict of every document."""
    return quality_rules.rate_quality(_read(spark, source_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def link_near_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate links and components of all embeddings."""
    return embedding_dedup.near_vectors(_read(spark, source_dir, "embeddings"), least=0.98)


def mix_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that a mix of all sources, weighted 5, 2 and 1 in turn, takes from every document."""
    return source_mix.mix_sources(_read(spark, source_dir, "documents"), pattern=(5, 2, 1))


def whiten_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """All embeddings on their first four principal components, with unit variance."""
    return whitening.whiten(_read(spark, source_dir, "embeddings"), scale=256, components=4)
