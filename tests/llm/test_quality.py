import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    documents,
    make_edge_case_docs,
    make_prose,
    to_sorted_tuples,
    words,
)
from touchline.llm.kernels.boosting import Boosting, sigmoid
from touchline.llm.kernels.text_statistics import statistics_matrix, text_statistics
from touchline.llm.labels import in_fold, sample_labelled_docs
from touchline.llm.quality import filter_by_quality, score_quality, train_quality

LABELS_SCHEMA = "doc_id long, label int"


def make_text(doc_id: int) -> str:
    """Generate prose, or for every fourth ID synthetic low-quality text: a menu, symbol noise or repeated words."""
    if doc_id % 4:
        return make_prose(20 + doc_id % 150, doc_id)
    noise_template = ("{0} |", "{0}%%%", "{0} {0} {0}")[doc_id % 3]
    return " ".join(map(noise_template.format, words(20 + doc_id % 150, doc_id)))


@pytest.fixture(scope="module")
def forest(spark):
    docs = documents(
        spark,
        [(doc_id, make_text(doc_id)) for doc_id in range(400)] + make_edge_case_docs(),
    )
    return train_quality(
        docs,
        spark.createDataFrame(
            [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(400)], LABELS_SCHEMA
        ),
    )


def test_filter_drops_held_out_low_quality_docs_and_preserves_prose(spark, forest):
    docs = documents(spark, [(doc_id, make_text(doc_id)) for doc_id in range(400, 700)])
    filtered_df = filter_by_quality(docs, forest)
    assert filtered_df.dtypes == docs.dtypes
    assert to_sorted_tuples(filtered_df) == to_sorted_tuples(
        docs.filter("doc_id % 4 > 0")
    )


def test_edge_case_scores_match_single_text_scoring(spark, forest):
    rows = make_edge_case_docs()
    expected = [
        (doc_id, forest.probabilities(statistics_matrix(pa.array([text or ""]))).item())
        for doc_id, text in rows
    ]
    assert to_sorted_tuples(
        score_quality(documents(spark, rows), forest)
    ) == to_sorted_tuples(expected)
    assert all(0 <= score <= 1 for _, score in expected)


def test_empty_training_data_yields_neutral_model(spark):
    empty_docs = documents(spark, [])
    empty_labels = spark.createDataFrame([], LABELS_SCHEMA)
    neutral_model = train_quality(empty_docs, empty_labels)
    assert (
        score_quality(empty_docs, neutral_model).count()
        == filter_by_quality(empty_docs, neutral_model).count()
        == 0
    )
    assert to_sorted_tuples(
        score_quality(documents(spark, [(1, "a")]), neutral_model)
    ) == [(1, 0.5)]


def test_sample_respects_limit_and_excludes_invalid_labels(spark):
    docs = documents(
        spark,
        [(1, "a"), (1, "b"), (2, None), (3, "c"), (4, "d"), (5, "e"), (None, "f")],
    )
    label_rows = [
        (1, 1),
        (1, 1),
        (2, 0),
        (3, 0),
        (3, 1),
        (4, None),
        (5, 7),
        (6, 1),
        (None, 1),
    ]
    labels = spark.createDataFrame(label_rows, LABELS_SCHEMA)
    assert to_sorted_tuples(sample_labelled_docs(docs, labels, 10)) == [
        (1, 1, "b"),
        (2, 0, ""),
    ]
    assert sample_labelled_docs(docs, labels, 1).count() == 1


def test_folds_are_assigned_by_crc32_of_doc_id(spark):
    ids = [-5, *range(20), None]
    held_out = (
        documents(spark, [(doc_id, "") for doc_id in ids])
        .filter(in_fold(3, 1))
        .select("doc_id")
    )
    assert {row.doc_id for row in held_out.collect()} == {
        n for n in ids[:-1] if zlib.crc32(b"%d" % n) % 3 == 1
    }


def test_text_statistics_match_hand_computed_values():
    actual = text_statistics(pa.array(["Go", "Go Go |\nend.\nend.", "end."]))
    expected = {
        "words": 5,
        "echoed_words": 0.4,
        "symbol_words": 0.2,
        "repeated_lines": 1 / 3,
        "word_length": 2.6,
    }
    assert {name: actual[name][1] for name in expected} == pytest.approx(expected)


def test_detects_symbol_noise_at_end_of_long_text():
    assert text_statistics(pa.array([make_prose(50_000, 1) + " ###" * 30]))[
        "symbol_stretch"
    ].tolist() == [24]


def test_boosting_learns_feature_interaction_and_matches_naive_tree_traversal():
    rows = np.random.default_rng(0).normal(size=(3000, 4)).astype(np.float32)
    labels = ((rows[:, 0] > 0.3) != (rows[:, 2] > -0.2)).astype(int)
    forest = Boosting().fit(rows[:2000], labels[:2000])
    assert ((forest.probabilities(rows[2000:]) >= 0.5) == labels[2000:]).mean() > 0.98

    def traverse_tree(
        row: np.ndarray,
        features: np.ndarray,
        thresholds: np.ndarray,
        leaves: np.ndarray,
    ) -> float:
        node = 0
        while node < len(features):
            node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
        return leaves[node - len(features)]

    trees = list(zip(forest.features, forest.thresholds, forest.leaves))
    margins = [
        forest.prior + sum(traverse_tree(row, *tree) for tree in trees)
        for row in rows[:30]
    ]
    np.testing.assert_allclose(
        forest.probabilities(rows[:30]), sigmoid(np.array(margins))
    )
