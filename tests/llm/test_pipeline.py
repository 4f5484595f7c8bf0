"""Test the corpus pipeline on known cases, all queries on empty tables, and the CLI."""

from collections import Counter

import pytest
from pyspark.sql.types import StructType

import corpus_pipeline
from dosetally.llm.__main__ import main
from dosetally.llm.bpe import BytePairTokenizer, decode_tokens
from dosetally.llm.queries import QUERIES
from dosetally.llm.tables import DOCUMENT_COLUMNS, SCHEMAS
from dosetally.sources.stored import SnapshotTable
from dosetally.workspace import run_concurrently
from tests.llm.support import EDGE_CASE_TEXTS, generate_prose, with_conflicting_columns
from tests.support import data_dir, make_df

STAGES = dict(corpus_pipeline.STAGES)


def write_corpus(spark, corpus_dir, **tables):
    for name, schema in SCHEMAS.items():
        df = spark.createDataFrame(tables.get(name, []), schema)
        df.coalesce(1).write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


@pytest.fixture(scope="module")
def empty_folder(spark, tmp_path_factory):
    return write_corpus(spark, tmp_path_factory.mktemp("corpus"))


def test_pipeline_applies_every_stage_and_resumes_on_rerun(
    spark, tmp_path, monkeypatch
):
    passage = generate_prose(60, 1000)
    long_text = generate_prose(5_000, 1001, "ba de fi go lu ma ne pi ro su ta vu")
    texts = {n: generate_prose(80, n) for n in range(200)} | {
        200: "too short",
        201: " ".join(f"{word} |" for word in generate_prose(400, 1002).split()),
        202: generate_prose(80, 0),
        203: long_text,
        204: f"{long_text} ba",
        205: f"{generate_prose(50, 205)} {passage}",
        206: f"{passage}\n{generate_prose(50, 206)}",
        207: f"{generate_prose(40, 1003)} {generate_prose(40, 1004)}",
        208: f"{generate_prose(40, 1004)} x {generate_prose(300, 1005)} y {generate_prose(40, 1003)}",
    }
    docs = [
        (n, t, "en", "hot" if 0 < n <= 160 else "rare", len(t))
        for n, t in texts.items()
    ]
    corpus_dir = write_corpus(
        spark, tmp_path, documents=docs, labels=[(n, 1, 0) for n in range(100)]
    )
    encoded = corpus_pipeline.run(spark, corpus_dir, f"{tmp_path}/out")

    tables = [
        SnapshotTable(spark, f"{tmp_path}/out/{name}").read()
        for name in list(STAGES)[:4]
    ]
    assert all(
        table.schema == StructType.fromDDL(SCHEMAS["documents"]) for table in tables
    )
    filtered, deduped, trimmed, mixed = (
        {row.doc_id: row for row in table.collect()} for table in tables
    )
    assert texts.keys() - filtered.keys() == {200, 201}
    assert filtered.keys() - deduped.keys() == {202, 204}
    assert deduped.keys() - trimmed.keys() == {207}
    changed = {n: row.text for n, row in trimmed.items() if row.text != texts[n]}
    assert changed == {
        205: f"{generate_prose(50, 205)} ",
        206: generate_prose(50, 206),
        208: f"x {generate_prose(300, 1005)} y ",
    }
    assert all(row.n_chars == len(row.text) for row in trimmed.values())
    # With 5:2 weights, the rare source's 6 blocks cover three full periods plus two slots.
    assert Counter(row.source for row in mixed.values()) == {
        "hot": (3 * 5 + 2) * 8,
        "rare": 44,
    }
    decoded = decode_tokens(encoded, BytePairTokenizer.from_file()).collect()
    assert {r.doc_id: r.decoded.decode() for r in decoded} == {
        n: r.text for n, r in mixed.items()
    }

    monkeypatch.setattr(corpus_pipeline, "STAGES", [(name, None) for name in STAGES])
    assert corpus_pipeline.run(spark, corpus_dir, f"{tmp_path}/out").count() == len(
        mixed
    )


@pytest.mark.parametrize(("name", "n_rows"), list(zip(STAGES, [3, 9, 10, 12, 12])))
def test_stage_handles_edge_case_rows_and_extra_columns(
    spark, empty_folder, name, n_rows
):
    rows = [
        (n, text, None, None, None)
        for n, text in enumerate([*EDGE_CASE_TEXTS, generate_prose(60, 1)])
    ]
    rows += [rows[-1], (None, generate_prose(2_000, 2), "en", "web", -1)]
    docs = with_conflicting_columns(make_df(spark, SCHEMAS["documents"], rows))
    result = STAGES[name](spark, docs, empty_folder)
    assert name == "bpe_encoding" or result.columns == DOCUMENT_COLUMNS
    assert len(result.collect()) == n_rows


def test_empty_tables_produce_empty_results(spark, empty_folder):
    jobs = [corpus_pipeline.run, *QUERIES]
    actions = [lambda job=job: job(spark, empty_folder).collect() for job in jobs]
    assert run_concurrently(spark, *actions) == [[]] * len(jobs)


def test_cli_writes_full_result_and_rejects_existing_output(spark, tmp_path):
    argv = ["embedding_dedup", data_dir("sf0.001"), f"{tmp_path}/groups"]
    main(argv)
    output_df = spark.read.parquet(f"{tmp_path}/groups")
    assert (output_df.columns, output_df.count()) == (
        ["vec_id", "n_links", "component_id", "kept"],
        500,
    )
    with pytest.raises(FileExistsError):
        main(argv)
