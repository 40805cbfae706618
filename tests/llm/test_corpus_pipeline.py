"""Tests for the corpus pipeline stages. The injected documents, including the toxic text, are synthetic."""

from pyspark.sql.functions import lit

import corpus_pipeline
from tests.helpers import assert_rows_equal, make_dataframe, save_tables
from tests.llm.samples import CONFLICTING_COLUMNS, EDGE_CASE_ROWS
from wardlake.sources.datasets import read_table
from wardlake.sources.scratch import materialize


def test_each_stage_drops_its_injected_document_and_preserves_remaining_rows(
    spark, data_dir
):
    source_docs = read_table(spark, data_dir, "documents")
    clean_docs = source_docs.join(
        read_table(spark, data_dir, "labels").filter("toxic = 0 AND quality = 1"),
        "doc_id",
        "left_semi",
    )
    text = " ".join(
        clean_docs.filter("lang = 'en' AND n_chars > 2000")
        .orderBy("doc_id")
        .first()
        .text.split()[::-1]
    )
    injected_texts = {
        "toxicity": f"idiot {text} scum moron",
        "language_id": "1234 5678 ###",
        "exact_dedup": text.replace(" ", "", 200),
        "near_dedup": f"{text} and so on",
    }
    injected_ids = {stage: 10_001 + index for index, stage in enumerate(injected_texts)}
    edge_cases = [(doc_id and -abs(doc_id), text) for doc_id, text in EDGE_CASE_ROWS]
    rows = [
        *edge_cases,
        *[(10_000, text)] * 2,
        *((injected_ids[stage], injected_texts[stage]) for stage in injected_texts),
    ]
    docs = source_docs.unionByName(
        make_dataframe(spark, rows, "doc_id bigint, text string"),
        allowMissingColumns=True,
    )
    docs = docs.select(
        "*", *(lit("theirs").alias(name) for name in CONFLICTING_COLUMNS)
    )
    *filters, (_, pack) = corpus_pipeline.STAGES
    assert [name for name, _ in filters] == list(injected_texts)
    for name, stage in filters:
        filtered_docs = materialize(stage(spark, docs, data_dir))
        assert (
            filtered_docs.columns == docs.columns
            and filtered_docs.exceptAll(docs).isEmpty()
        )
        assert_rows_equal(
            filtered_docs.filter("doc_id > 10000").select("doc_id"),
            [
                (doc_id,)
                for doc_id in injected_ids.values()
                if doc_id > injected_ids[name]
            ],
        )
        if name == "language_id":
            assert (
                clean_docs.join(filtered_docs, "doc_id", "left_anti").count()
                <= 0.02 * clean_docs.count()
            )
        docs = filtered_docs
    assert docs.filter("doc_id = 10000").count() == 1
    assert_rows_equal(
        pack(spark, docs, data_dir).filter("start = 0").select("doc_id"),
        docs.select("doc_id"),
    )


def test_empty_input_produces_empty_output(spark, data_dir, tmp_path):
    input_dir = save_tables(
        tmp_path,
        **{
            name: read_table(spark, data_dir, name).limit(0)
            for name in ("documents", "labels")
        },
    )
    result = corpus_pipeline.run(spark, input_dir)
    assert result.isEmpty() and "sequence_id" in result.columns
