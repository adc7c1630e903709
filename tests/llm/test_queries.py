"""Test the corpus queries and pipeline on sample tables and empty tables."""

import subprocess
import sys

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.udf import UserDefinedFunction

import corpus_pipeline
from linernotes.llm import queries, sql
from linernotes.sources.tables import table_path
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.llm.corpus import make_edge_case_rows, make_documents, prose

TABLES = ("documents", "pages", "labels", "benchmark")
QUERIES = [
    queries.page_texts,
    queries.toxicity_scores,
    queries.archived_pages,
    queries.quality_verdicts,
    queries.simhash_components,
    queries.stored_tokens,
    queries.benchmark_leaks,
    queries.predicted_languages,
    queries.packed_pieces,
    queries.deduplicated_lines,
]


@pytest.fixture(scope="module")
def empty_corpus(spark, sample_dir, tmp_path_factory):
    corpus_dir = str(tmp_path_factory.mktemp("corpus"))
    for name in TABLES:
        empty_df = queries.read_corpus_table(spark, sample_dir, name).limit(0)
        empty_df.write.parquet(table_path(corpus_dir, name))
    return corpus_dir


@pytest.mark.parametrize("query", [*QUERIES, corpus_pipeline.run])
def test_returns_no_rows_for_empty_tables(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


@pytest.mark.parametrize("query", QUERIES)
def test_query_covers_all_keys_and_udfs_unpickle_without_package(
    spark, sample_dir, query, monkeypatch, tmp_path
):
    udf_functions = []
    create_judf = UserDefinedFunction._create_judf
    monkeypatch.setattr(
        UserDefinedFunction,
        "_create_judf",
        lambda udf, f: udf_functions.append(f) or create_judf(udf, f),
    )
    result_df = query(spark, sample_dir)
    key_col = result_df.columns[0]
    source_df = queries.read_corpus_table(
        spark, sample_dir, "pages" if key_col == "page_id" else "documents"
    )
    assert_rows_equal(result_df.select(key_col).distinct(), source_df.select(key_col))

    monkeypatch.setattr("pyspark.Broadcast.__reduce__", lambda _: (tuple, ()))
    unpickle_script = "import pickle, sys; sys.modules['linernotes'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", unpickle_script],
        input=cloudpickle.dumps(udf_functions),
        check=True,
    )


@pytest.mark.parametrize("name", ["archived_pages", "deduplicated_lines"])
def test_query_matches_sql(spark, sample_dir, name):
    result_df = getattr(queries, name)(spark, sample_dir)
    assert_matches_sql(result_df, getattr(sql, name.upper()), sample_dir)


def test_quality_predictions_match_held_out_labels(spark, sample_dir):
    labels_df = queries.read_corpus_table(spark, sample_dir, "labels")
    predictions_df = (
        queries.quality_verdicts(spark, sample_dir)
        .filter("not base_failed")
        .drop("quality")
    )
    is_correct = F.col("kept") == (F.col("quality") == 1)
    assert (
        predictions_df.join(labels_df, "doc_id")
        .agg(F.avg(is_correct.cast("int")))
        .first()[0]
        > 0.99
    )


def test_language_accuracy_on_held_out_documents(spark, sample_dir):
    docs_df = queries.read_corpus_table(spark, sample_dir, "documents")
    held_out_df = (
        queries.predicted_languages(spark, sample_dir)
        .filter("held_out")
        .join(docs_df, "doc_id")
    )
    assert (
        held_out_df.agg(
            F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))
        ).first()[0]
        > 0.98
    )


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    item = prose(70, 30)
    notice = "Subscribe to our newsletter today."
    single_line_text = prose(71, 3000).replace("\n", " ")
    injected_rows = [
        *[(500 + n, f"{notice}\n{prose(60 + n)}") for n in range(3)],
        (600, single_line_text),
        (601, f"{single_line_text} Appended."),
        (700, f"{prose(72)} {item.upper()} {prose(73)}"),
        (800, " | ".join(prose(74).split())),
    ]
    docs_df = make_documents(spark, make_edge_case_rows() + injected_rows).withColumn(
        "n_chars", F.lit(0).cast("long")
    )
    docs_df.write.parquet(table_path(str(tmp_path), "documents"))
    benchmark_df = spark.createDataFrame([(1, item)], "item_id long, text string")
    benchmark_df.write.parquet(table_path(str(tmp_path), "benchmark"))

    dropped_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = stage(spark, docs_df, str(tmp_path)).checkpoint()
        assert filtered_df.dtypes == docs_df.dtypes
        dropped_df = docs_df.select("doc_id").exceptAll(filtered_df.select("doc_id"))
        dropped_ids_by_stage.append({doc_id for (doc_id,) in dropped_df.collect()})
        docs_df = filtered_df
    assert dropped_ids_by_stage == [{*range(11), None, 800}, set(), {100, 601}, {700}]
    assert_rows_equal(
        docs_df.filter(F.col("text").contains(notice)).select("doc_id"), [(502,)]
    )
    assert docs_df.filter("n_chars <> length(text)").isEmpty()
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert_rows_equal(
        packed_df.filter("start = 0").select("doc_id"), docs_df.select("doc_id")
    )


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[1:]])
def test_downstream_stages_handle_edge_case_rows(spark, sample_dir, stage):
    assert (
        len(
            stage(
                spark, make_documents(spark, make_edge_case_rows()), sample_dir
            ).collect()
        )
        >= 40
    )
