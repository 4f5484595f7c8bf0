"""Schemas and readers for the corpus Parquet tables, stored under one data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dosetally.operators.joins import broadcast_if_small
from dosetally.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
}
DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def filter_positive_docs(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the documents whose quality label is 1."""
    positive_ids = labels.filter(F.col("quality") == 1).select("doc_id")
    return docs.join(broadcast_if_small(positive_ids), "doc_id", "semi")
