"""Corpus pipeline: quality filtering, deduplication, source mixing and tokenization.

Each stage reads the previous stage's output. Results are checkpointed to Parquet and read back,
so losing an executor requires recomputing at most part of one stage.

Stages have a fixed output schema, so extra input columns are always dropped. Empty input produces
empty output. Nulls in ``doc_id``, ``lang`` and ``n_chars`` are preserved.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dosetally.llm.bpe import BytePairTokenizer, encode_texts
from dosetally.llm.mixing import balanced_weights, mix_sources
from dosetally.llm.quality_rules import apply_quality_rules
from dosetally.llm.simhash import drop_near_duplicates
from dosetally.llm.substrings import remove_repeated_passages
from dosetally.llm.tables import (
    DOCUMENT_COLUMNS,
    filter_positive_docs,
    read_corpus_table,
)
from dosetally.session import build_session
from dosetally.sources.stored import SnapshotTable, write_snapshot
from dosetally.workspace import scratch_path


def filter_by_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that pass the quality rules, using positively labelled ones as the reference.

    Rules apply to the full text. Null and empty texts are dropped as too short, and duplicate rows
    get the same result.
    """
    reference_docs = filter_positive_docs(
        docs, read_corpus_table(spark, data_dir, "labels")
    )
    return (
        apply_quality_rules(docs, reference_docs)
        .filter("kept")
        .select(DOCUMENT_COLUMNS)
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of SimHash near-duplicates.

    The full text is hashed. Null and empty texts form one cluster, and duplicate rows are removed.
    """
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove duplicate 35-word passages, dropping documents whose words are all removed.

    The full text is searched. Null and short texts are unchanged, and identical rows count as
    duplicates.
    """
    deduped_df = remove_repeated_passages(docs.select(DOCUMENT_COLUMNS))
    is_unchanged = F.col("n_removed") == 0
    n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("kept_text"))
    retained_df = deduped_df.filter(
        is_unchanged | (F.col("n_removed") < F.col("n_words"))
    )
    updated_df = retained_df.withColumns(
        {"text": F.col("kept_text"), "n_chars": n_chars}
    )
    return updated_df.select(DOCUMENT_COLUMNS)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Select documents for the most balanced source mix, ordered by mix position.

    Null is treated as a separate source. Each row counts once, regardless of its text or id.
    """
    mixed_df = mix_sources(docs.select(DOCUMENT_COLUMNS), balanced_weights(docs))
    selected_df = mixed_df.filter(F.col("mix_position").isNotNull())
    return selected_df.orderBy("mix_position").select(DOCUMENT_COLUMNS)


def encode_to_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace each document's text with its token ids and offsets.

    Texts are not truncated. Null and empty texts yield no tokens, and duplicate rows are preserved.
    """
    return encode_texts(
        docs.select(DOCUMENT_COLUMNS), BytePairTokenizer.from_file()
    ).drop("text")


STAGES = [
    ("quality_rules", filter_by_quality),
    ("simhash_near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_weights),
    ("bpe_encoding", encode_to_tokens),
]


def run(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``data_dir`` and return the final result.

    Each stage writes a table under ``output``, which defaults to a new shared scratch path.
    Rerunning with the same ``output`` resumes after the last completed stage.
    """
    output = output or scratch_path(spark, "corpus")
    docs = read_corpus_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        table = SnapshotTable(spark, f"{output}/{name}")
        if not table.folders():
            write_snapshot(stage(spark, docs, data_dir), str(table.path))
        docs = table.read()
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder that holds the documents and their labels"
    )
    parser.add_argument("output", help="the folder for the stages' tables")
    run(build_session(), **vars(parser.parse_args()))
