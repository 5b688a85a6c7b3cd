import random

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
from touchline.llm.kernels.gru import ForwardPass, init_weights
from touchline.llm.kernels.lexicon import WindowedTexts
from touchline.llm.toxicity import score_toxicity, train_toxicity

LABELS_SCHEMA = "doc_id long, label int"
# Synthetic toxic words. The last is a template for words that share a stem but have different suffixes.
TOXIC_WORDS = ("grobnik", "Zwurfel!", "plonkz", "fjordz{}")


def make_text(doc_id: int) -> str:
    """Generate a text, inserting toxic words for every fifth ID."""
    rng = random.Random(doc_id)
    doc_words = words(30 + doc_id % 170, doc_id)
    for suffix in words(3 * (doc_id % 5 == 0), -doc_id - 1):
        doc_words.insert(
            rng.randrange(len(doc_words)), rng.choice(TOXIC_WORDS).format(suffix)
        )
    return " ".join(doc_words)


@pytest.fixture(scope="module")
def model(spark):
    docs = documents(
        spark,
        [(doc_id, make_text(doc_id)) for doc_id in range(500)] + make_edge_case_docs(),
    )
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(500)] + [
        (9001, 1),
        (9002, 0),
        (9007, 0),
        (9004, None),
    ]
    return train_toxicity(docs, spark.createDataFrame(labels, LABELS_SCHEMA))


def test_classifies_held_out_docs(spark, model):
    held_out = documents(
        spark, [(doc_id, make_text(doc_id)) for doc_id in range(500, 1000)]
    )
    scores = score_toxicity(held_out, model).collect()
    assert (
        np.mean([score >= 0.5 for doc_id, score in scores if doc_id % 5 == 0]) >= 0.97
    )
    assert np.mean([score >= 0.5 for doc_id, score in scores if doc_id % 5]) <= 0.01


def test_detects_toxic_words_and_spelling_variants_anywhere_in_long_text(model):
    clean_text = make_prose(5000, 1)
    toxic_text = " grobnik plonkz zwurfel "
    texts = [
        clean_text,
        toxic_text + clean_text,
        clean_text + toxic_text + clean_text,
        clean_text + toxic_text,
        clean_text + " fjordzqq fjordzyx grobnikz",
    ]
    assert (model.scores(pa.array(texts)) >= 0.5).tolist() == [
        False,
        True,
        True,
        True,
        True,
    ]


def test_edge_case_scores_match_single_text_scoring(spark, model):
    actual = to_sorted_tuples(
        score_toxicity(documents(spark, make_edge_case_docs()), model)
    )
    expected = to_sorted_tuples(
        [
            (doc_id, model.scores(pa.array([text or ""])).item())
            for doc_id, text in make_edge_case_docs()
        ]
    )
    assert [doc_id for doc_id, _ in actual] == [doc_id for doc_id, _ in expected]
    assert [score for _, score in actual] == pytest.approx(
        [score for _, score in expected], abs=1e-5
    )
    assert {(9001, 0.0), (9002, 0.0), (9003, 0.0)} <= set(actual)


def test_training_without_both_classes_yields_no_model_and_zero_scores(spark):
    docs = documents(spark, [(1, "a b"), (2, "c d")])
    empty_docs = documents(spark, [])
    labels = spark.createDataFrame([(1, 0), (2, 0)], LABELS_SCHEMA)
    assert train_toxicity(docs, labels) is train_toxicity(empty_docs, labels) is None
    assert to_sorted_tuples(score_toxicity(docs, None)) == [(1, 0.0), (2, 0.0)]
    assert score_toxicity(empty_docs, None).count() == 0


@pytest.mark.parametrize("count, windows", [(1, 1), (32, 1), (33, 2), (56, 2), (57, 3)])
def test_sliding_windows_overlap_and_cover_all_words(count, windows):
    doc_words = [f"w{i}" for i in range(count)]
    texts = WindowedTexts(pa.array([" ".join(doc_words), "next"]))
    assert texts.window_bounds.tolist() == [0, windows, windows + 1]
    assert [texts.window_text(i).split() for i in range(windows)] == [
        doc_words[24 * i :][:32] for i in range(windows)
    ]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(0, 0.6, values.shape)
        for name, values in init_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 3, 4))
    logit_grads = rng.normal(size=4)
    weight_grads, input_grads = ForwardPass(weights, inputs, training=True).gradients(
        logit_grads
    )
    for values, gradient in [
        (inputs, input_grads),
        *((weights[name], weight_grads[name]) for name in weights),
    ]:
        for index in np.ndindex(values.shape):
            losses = []
            for delta in (1e-6, -2e-6):
                values[index] += delta
                losses.append(ForwardPass(weights, inputs).logits @ logit_grads)
            values[index] += 1e-6
            assert gradient[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-6
            )
