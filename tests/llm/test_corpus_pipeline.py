"""Corpus pipeline tests: each planted document is filtered at the expected stage, and every stage handles edge cases."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col, when

import corpus_pipeline
from patronage.operators.columns import create_local_df
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    collect_by_key,
    prose,
    split_words,
)
from tests.support import simulate_executor_loss

STORY = prose(200, 900)
PASSAGE = prose(201, 55)
QUESTION = prose(202, 14)
CLEAN_DOCUMENTS = {doc_id: prose(doc_id, 120) for doc_id in range(20, 30)}
PLANTED_DOCUMENTS = {
    1: STORY,
    2: STORY,
    3: f"{STORY} more",
    4: f"{prose(203, 80)} {PASSAGE}",
    5: f"{prose(204, 80)} here\n{PASSAGE}\n{prose(205, 80)}",
    6: f"{prose(206, 80)} {QUESTION} {prose(207, 80)}",
    7: "12 34 !!",
    8: "это совсем другой язык, которого модель не знает",
    9: PASSAGE,
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    input_dir = tmp_path_factory.mktemp("pipeline")
    docs_df = make_documents_df(
        spark, [*PLANTED_DOCUMENTS.items(), *CLEAN_DOCUMENTS.items()]
    ).withColumn("lang", when(col("doc_id") >= 20, "en"))
    docs_df.write.parquet(str(input_dir / "documents.parquet"))
    benchmark_df = create_local_df(
        spark, [(1, QUESTION), (2, "two words")], "item_id bigint, text string"
    )
    benchmark_df.write.parquet(str(input_dir / "benchmark.parquet"))
    return str(input_dir)


@pytest.fixture
def executors_lost_after_each_step(spark, monkeypatch):
    """Simulate executor loss after every Parquet write or checkpoint, so that only data in shared storage survives."""

    def with_executor_loss(method):
        def wrapper(*args, **kwargs):
            result = method(*args, **kwargs)
            simulate_executor_loss(spark)
            return result

        return wrapper

    df = spark.range(0)
    for cls, method_name in ((type(df), "checkpoint"), (type(df.write), "parquet")):
        monkeypatch.setattr(
            cls, method_name, with_executor_loss(getattr(cls, method_name))
        )


@pytest.mark.usefixtures("executors_lost_after_each_step")
def test_stages_filter_planted_documents_and_rerun_skips_completed_stages(
    spark, folder, tmp_path
):
    pieces_df = corpus_pipeline.run(spark, folder, str(tmp_path))
    stage_outputs = [
        collect_by_key(spark.read.parquet(str(tmp_path / "corpus" / name)))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    stage_inputs = [PLANTED_DOCUMENTS | CLEAN_DOCUMENTS, *stage_outputs]
    assert [
        before.keys() - after.keys()
        for before, after in zip(stage_inputs, stage_outputs)
    ] == [{7, 8}, {2, 3}, {9}, {6}]
    expected = {
        1: STORY,
        4: PLANTED_DOCUMENTS[4],
        5: PLANTED_DOCUMENTS[5].replace(f"{PASSAGE}\n", ""),
        **CLEAN_DOCUMENTS,
    }
    assert {doc_id: row.text for doc_id, row in stage_outputs[-1].items()} == expected
    assert all(row.n_chars == len(row.text) for row in stage_outputs[-1].values())
    assert {piece.doc_id for piece in pieces_df.collect()} == expected.keys()

    mtimes = {
        path: path.stat().st_mtime_ns for path in Path(tmp_path).rglob("*.parquet")
    }
    assert (
        corpus_pipeline.run(spark, folder, str(tmp_path)).count() == pieces_df.count()
    )
    assert {
        path: path.stat().st_mtime_ns for path in Path(tmp_path).rglob("*.parquet")
    } == mtimes


@pytest.mark.parametrize(
    ("name", "wordless_kept"),
    [
        ("language_id", 0),
        ("simhash_near_dedup", 1),
        ("substring_dedup", 3),
        ("benchmark_decontamination", 3),
    ],
)
def test_filtering_stages_handle_edge_cases_and_empty_input(
    spark, folder, odd_docs, odd_texts, name, wordless_kept
):
    stage = dict(corpus_pipeline.STAGES)[name]
    result_df = stage(spark, odd_docs, folder)
    rows_by_id = collect_by_key(result_df)
    assert result_df.dtypes == odd_docs.dtypes
    assert (
        len(odd_texts) - 12 < len(rows_by_id) and rows_by_id.keys() < odd_texts.keys()
    )
    assert (
        sum(not split_words(row.text or "") for row in rows_by_id.values())
        == wordless_kept
    )
    assert max(len(row.text or "") for row in rows_by_id.values()) > 100_000
    assert all(
        row[column] == column
        for row in rows_by_id.values()
        for column in CONFLICTING_COLUMNS
    )
    assert stage(spark, odd_docs.limit(0), folder).collect() == []


def test_packing_stage_handles_edge_cases_and_empty_input(
    spark, folder, odd_docs, odd_texts
):
    pieces = corpus_pipeline.pack_sequences(spark, odd_docs, folder).collect()
    assert {piece.doc_id for piece in pieces} == odd_texts.keys()
    assert all(len(piece.ids) == 4 * piece.length for piece in pieces)
    assert (
        corpus_pipeline.pack_sequences(spark, odd_docs.limit(0), folder).collect() == []
    )
