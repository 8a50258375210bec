"""End-to-end tests for the corpus pipeline on synthetic clean, duplicate and low-quality texts."""

import pytest
from pyspark import TaskContext

import corpus_pipeline
from tests.building import create_df
from tests.comparing import assert_same_rows
from tests.llm.corpora import prose, with_conflicting_columns
from textwarden.llm import corpus
from textwarden.llm.corpus import stored

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CLEAN_TEXTS = {doc_id: " ".join(prose(doc_id, 200)) for doc_id in range(40)}
LOW_QUALITY_TEXTS = {
    100 + doc_id: text.upper().replace(" ", "!! ")
    for doc_id, text in CLEAN_TEXTS.items()
}
UNIQUE_TEXT = " ".join(prose(999, 200)[1:])
EXACT, NEAR, QUOTING = 200, 201, 202
DUPLICATE_TEXTS = {
    EXACT: CLEAN_TEXTS[0].capitalize(),
    NEAR: f"{CLEAN_TEXTS[1]} and more",
    QUOTING: f"{' '.join(prose(2, 60))} {UNIQUE_TEXT}",
}


def write_corpus_folder(spark, folder, texts: list[tuple], labels: list[tuple]) -> str:
    rows = [
        (doc_id, text, None, "web", text and len(text) or None)
        for doc_id, text in texts
    ]
    create_df(spark, DOCUMENTS_SCHEMA, rows).write.parquet(
        f"{folder}/documents.parquet"
    )
    create_df(spark, "doc_id long, quality int", labels).write.parquet(
        f"{folder}/labels.parquet"
    )
    return str(folder)


def inject_task_failure(df):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("staged loss of a task")

    return df.mapInArrow(fail_on_first_attempt, df.schema)


def test_each_stage_removes_expected_content_despite_task_failures(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_KEYS", 0)
    labels = [
        (doc_id, int(doc_id in CLEAN_TEXTS))
        for doc_id in CLEAN_TEXTS | LOW_QUALITY_TEXTS
    ]
    folder = write_corpus_folder(
        spark,
        tmp_path,
        list((CLEAN_TEXTS | LOW_QUALITY_TEXTS | DUPLICATE_TEXTS).items()),
        labels,
    )
    docs_df, expected = (
        spark.read.parquet(f"{folder}/documents.parquet"),
        CLEAN_TEXTS | DUPLICATE_TEXTS,
    )
    expected_changes = [{}, {EXACT: None}, {NEAR: None}, {QUOTING: UNIQUE_TEXT}]
    for (_, stage), change in zip(corpus_pipeline.STAGES, expected_changes):
        docs_df, expected = (
            stored(stage(spark, inject_task_failure(docs_df), folder)),
            expected | change,
        )
        expected_rows = [
            (doc_id, text, None, "web", len(text))
            for doc_id, text in expected.items()
            if text
        ]
        assert_same_rows(docs_df, expected_rows)
    pieces_df = corpus_pipeline.pack_sequences(
        spark, inject_task_failure(docs_df), folder
    )
    assert_same_rows(pieces_df.select("doc_id"), docs_df.select("doc_id"))


def test_handles_nulls_duplicate_rows_and_conflicting_columns(spark, tmp_path):
    texts = [
        (None, "a"),
        (1, None),
        (2, ""),
        (3, "b"),
        (3, "b"),
        (4, "long " * 200_000),
    ]
    folder = write_corpus_folder(spark, tmp_path, texts, labels=[(None, None)])
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    docs_df = with_conflicting_columns(
        docs_df, "score", "kept", "component_id", "n_removed", "spans", "ids", "a.b"
    )
    input_columns = docs_df.columns
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_columns
        docs_df = stored(stage(spark, docs_df, folder))
    assert_same_rows(
        docs_df.select("doc_id", "length"), [(None, 2), (1, 1), (3, 2), (4, 2)]
    )


@pytest.mark.parametrize("texts", [[], [(5, "one text")]], ids=["no rows", "one row"])
def test_pipeline_runs_end_to_end(spark, tmp_path, texts):
    pieces_df = corpus_pipeline.run(
        spark, write_corpus_folder(spark, tmp_path, texts, labels=[])
    )
    assert_same_rows(pieces_df.select("doc_id"), [row[:1] for row in texts])
