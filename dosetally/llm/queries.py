"""Queries that run each operator with production settings on a full table in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dosetally.llm.bpe import BytePairTokenizer, encode_texts
from dosetally.llm.embeddings import group_similar_embeddings
from dosetally.llm.language_model import score_texts, train_language_model
from dosetally.llm.licences import scan_licences
from dosetally.llm.mixing import balanced_weights, mix_sources
from dosetally.llm.quality_classifier import (
    ClassifierSettings,
    score_quality,
    train_quality_classifier,
)
from dosetally.llm.quality_rules import apply_quality_rules
from dosetally.llm.simhash import group_by_simhash
from dosetally.llm.substrings import remove_repeated_passages
from dosetally.llm.tables import filter_positive_docs, read_corpus_table
from dosetally.llm.warc import read_warc, resolve_revisits, write_warc
from dosetally.workspace import scratch_path


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word passages and return word counts and a hash of the remaining text."""
    deduplicated = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents")
    )
    # Skip single spaces, which make up most of the whitespace and need no replacement.
    whitespace_pattern = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
    normalised_text = F.trim(
        F.regexp_replace(F.coalesce("kept_text", F.lit("")), whitespace_pattern, " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and near-duplicate group, linked at Hamming distance <= 3."""
    groups = group_by_simhash(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in a balanced source mix, or nulls if it is excluded."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "source")
    return mix_sources(docs, balanced_weights(docs))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quality metrics and flags, using positively labelled documents as the trusted set."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    trusted = filter_positive_docs(docs, read_corpus_table(spark, data_dir, "labels"))
    scored = apply_quality_rules(docs, trusted)
    return scored.select(*scored.drop("text", "log_ratio").columns, "log_ratio")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's quality probability, holding out 20% of the labels from training."""
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", "n_chars"
    )
    held_out = _in_fold(0)
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    settings = ClassifierSettings(metadata=("n_chars",))
    model = train_quality_classifier(docs, labels.select("doc_id", "quality"), settings)
    scored = score_quality(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's declared licences and the most restrictive one."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return scan_licences(docs).drop("text")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability, holding out 20% of the documents from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(1)
    model = train_language_model(docs.filter(~held_out))
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.vocabulary.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and hashes of its token ids and decoded bytes."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return encode_texts(
        docs, BytePairTokenizer.from_file(), packed=True, round_trip=True
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's matches at cosine similarity >= 0.95, duplicate group and keep flag."""
    return group_similar_embeddings(read_corpus_table(spark, data_dir, "embeddings"))


def warc_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write pages as WARC to ``output`` or a new scratch directory, then read the records back."""
    archive_dir = output or scratch_path(spark, "archive")
    write_warc(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    return resolve_revisits(read_warc(spark, archive_dir))


QUERIES = (
    substring_dedup,
    simhash_dedup,
    source_mix,
    quality_rules,
    quality_scores,
    licence_scan,
    language_model_scores,
    bpe_round_trip,
    embedding_dedup,
    warc_round_trip,
)


def _in_fold(fold: int) -> Column:
    """Check whether a document hashes to the given fold out of five. Null ids match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(fold)
