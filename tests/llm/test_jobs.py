"""Tests for the report jobs on sample tables and the pipeline on a corpus with injected defects."""

import random
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ladlework.llm import jobs, tokens
from ladlework.llm.corpus import read_table
from ladlework.llm.jaccard.sql import NEAR_COPY_COMPONENTS
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    SHORT_TEXT,
    add_insults,
    junk,
    prose,
    table,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows

LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"
ITEMS_SCHEMA = "item_id bigint, text string"
CLEAN, JUNK, TOXIC, COPIES, LEAKS = (
    range(start, start + 60) for start in range(0, 500, 100)
)


def write_corpus(spark, data_dir, documents, labels, benchmark):
    with_conflicting_columns(table(spark, documents)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    table(spark, labels, LABELS_SCHEMA).write.parquet(f"{data_dir}/labels.parquet")
    table(spark, benchmark, ITEMS_SCHEMA).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_components_match_reference_sql(spark, sample_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
        expected = conn.sql(NEAR_COPY_COMPONENTS).fetchall()
    assert_same_rows(jobs.near_copy_components(spark, sample_dir), expected)


@pytest.mark.parametrize(
    "job, truth, right, least",
    [
        (jobs.document_languages, "documents", "lang_pred = lang", 0.98),
        (jobs.document_quality, "labels", "predicted = quality", 0.97),
        (jobs.document_toxicity, "labels", "predicted = toxic", 0.93),
    ],
)
def test_accuracy_on_held_out_documents(spark, sample_dir, job, truth, right, least):
    ground_truth = read_table(spark, sample_dir, truth)
    labeled_predictions = (
        job(spark, sample_dir).filter("held_out").join(ground_truth, "doc_id")
    )
    assert labeled_predictions.agg(F.avg(F.expr(right).cast("int"))).first()[0] >= least


def test_each_stage_drops_only_its_target_documents(spark, tmp_path, monkeypatch):
    draw = random.Random(0)
    item = prose(draw, 30)
    texts = {
        doc_id: prose(draw, draw.randint(150, 300))
        for doc_id in [*CLEAN, *TOXIC, *LEAKS]
    }
    texts |= {doc_id: junk(draw, 100) for doc_id in JUNK}
    texts |= {doc_id: add_insults(draw, texts[doc_id]) for doc_id in TOXIC}
    texts |= {doc_id: texts[doc_id % 10] + " more" * (doc_id % 3) for doc_id in COPIES}
    texts |= {doc_id: f"{texts[doc_id]} {item}" for doc_id in LEAKS}
    labels = [
        (doc_id, int(doc_id not in JUNK), int(doc_id in TOXIC))
        for doc_id in texts
        if doc_id % 4
    ]
    labels += [(doc_id, 1, 0) for doc_id, _ in EDGE_CASE_ROWS] + [(1, None, None)]
    rows = [*texts.items(), *EDGE_CASE_ROWS]
    data_dir = write_corpus(
        spark, tmp_path / "in", rows, labels, [(1, item), (None, None)]
    )

    result = corpus_pipeline.run(spark, data_dir, f"{tmp_path}/out")
    dropped_by_stage = []
    remaining_rows = Counter(rows)
    for name, _ in corpus_pipeline.STAGES[:-1]:
        stage_output = spark.read.parquet(f"{tmp_path}/out/{name}")
        assert stage_output.dtypes == read_table(spark, data_dir, "documents").dtypes
        input_rows = remaining_rows
        remaining_rows = Counter(
            (row.doc_id, row.text) for row in stage_output.collect()
        )
        assert remaining_rows <= input_rows
        dropped_by_stage.append(input_rows - remaining_rows)
    expected_dropped = [
        Counter((doc_id, texts[doc_id]) for doc_id in doc_ids)
        for doc_ids in (JUNK, TOXIC, COPIES, LEAKS)
    ]
    expected_dropped[2].update([(9007, SHORT_TEXT), (None, SHORT_TEXT)])
    assert [
        dropped_by_stage[0] - Counter(EDGE_CASE_ROWS),
        *dropped_by_stage[1:],
    ] == expected_dropped
    decoded = tokens.decode(result, tokens.load_model()).select("doc_id", "text")
    assert_same_rows(decoded, remaining_rows.elements())

    non_callable_stages = [(name, None) for name, _ in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", non_callable_stages)
    assert (
        corpus_pipeline.run(spark, data_dir, f"{tmp_path}/out").count()
        == remaining_rows.total()
    )


def test_pipeline_handles_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [], [])).collect()
        == []
    )
