import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from tests.llm.corpus import (
    Docs,
    documents,
    replace_random_words,
    make_edge_case_docs,
    make_prose,
    to_sorted_tuples,
    words,
)

BENCHMARK_ITEM = make_prose(30, 7000)
CLEAN_DOCS = [(doc_id, make_prose(80 + doc_id, doc_id)) for doc_id in range(120)]
# The menu-style documents and the password are synthetic test data.
LOW_QUALITY_DOCS = [
    (doc_id, " | ".join(words(doc_id - 100, doc_id))) for doc_id in range(200, 260)
]
DOC_WITH_SECRET = (
    302,
    f"{make_prose(50, 302)} password=madeup123 {make_prose(50, 303)}",
)


def write_input_tables(spark, data_dir, rows: Docs, labels: list[tuple]) -> str:
    docs = documents(spark, rows).withColumn("n_chars", length("text").cast("long"))
    docs.write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_pipeline_applies_all_stages_and_keeps_clean_documents(
    spark, tmp_path, piece_library
):
    dropped_docs = [
        (300, CLEAN_DOCS[5][1]),
        (301, replace_random_words(CLEAN_DOCS[90][1], 1, 0)),
        (303, f"{make_prose(60, 304)} {BENCHMARK_ITEM}"),
    ]
    labels = [(doc_id, 1) for doc_id, _ in CLEAN_DOCS] + [
        (doc_id, 0) for doc_id, _ in LOW_QUALITY_DOCS
    ]
    data_dir = write_input_tables(
        spark,
        tmp_path,
        [*CLEAN_DOCS, *LOW_QUALITY_DOCS, *dropped_docs, DOC_WITH_SECRET],
        labels,
    )
    expected_docs = [
        *CLEAN_DOCS,
        (302, DOC_WITH_SECRET[1].replace("password=madeup123", "[REDACTED]")),
    ]
    expected = [(doc_id, piece_library.encode(text)) for doc_id, text in expected_docs]
    assert to_sorted_tuples(
        corpus_pipeline.run(spark, data_dir).select("doc_id", "ids")
    ) == to_sorted_tuples(expected)


@pytest.fixture(scope="module")
def odd_folder(spark, tmp_path_factory):
    return write_input_tables(
        spark,
        tmp_path_factory.mktemp("corpus"),
        [*make_edge_case_docs(), DOC_WITH_SECRET],
        [],
    )


@pytest.mark.parametrize(
    "name, dropped",
    [("quality", 0), ("near_duplicates", 3), ("decontamination", 0), ("secrets", 0)],
)
def test_stage_handles_edge_case_rows_and_preserves_schema(
    spark, odd_folder, name, dropped
):
    docs = spark.read.parquet(f"{odd_folder}/documents.parquet")
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs, odd_folder)
    rows = result_df.collect()
    assert result_df.dtypes == docs.dtypes
    assert len(rows) == docs.count() - dropped
    assert all(
        row.n_chars == (None if row.text is None else len(row.text)) for row in rows
    )


def test_tokenization_stage_encodes_all_edge_case_rows(
    spark, odd_folder, piece_library
):
    encoded_df = corpus_pipeline.encode_pieces(
        spark, documents(spark, make_edge_case_docs()), odd_folder
    )
    expected = [
        (doc_id, piece_library.encode(text or ""))
        for doc_id, text in make_edge_case_docs()
    ]
    assert to_sorted_tuples(encoded_df.select("doc_id", "ids")) == to_sorted_tuples(
        expected
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_input_tables(spark, tmp_path, [], [])).count()
        == 0
    )
