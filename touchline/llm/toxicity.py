"""Toxicity classification with a bidirectional recurrent network applied to sliding windows of text."""

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from touchline.llm.batches import Columns, map_slices, valid_utf8_text
from touchline.llm.kernels.lexicon import WindowedTexts, count_by_label
from touchline.llm.kernels.window_classifier import (
    TrainingConfig,
    WindowClassifier,
    top_k_windows,
)
from touchline.llm.labels import sample_labelled_docs
from touchline.session import materialize_step

SLICE_BYTES = 2 * 2**20
# Maximum length of a training window, which bounds memory use in the training loop.
_WINDOW_CHARACTERS = 2000
# Pseudo-count that smooths each term's counts towards the overall rate.
_PRIOR_COUNT = 10
# Log-likelihood ratio at which a term's weight is shrunk by half; roughly the level reached by chance alone.
_SHRINKAGE_HALF_POINT = 12


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    config: TrainingConfig = TrainingConfig(),
) -> WindowClassifier | None:
    """Train a toxicity classifier on ``labels`` (``doc_id``, ``label``), where label 1 means toxic.

    Training uses a sample of at most ``max_rows`` labelled documents; see ``sample_labelled_docs`` for
    how null, duplicate and conflicting labels are handled. Spark counts words and character n-grams
    to select the vocabulary. In each of two rounds, executors then scan the full texts and select
    the four highest-scoring windows of each, and the network is trained on those in NumPy. The
    second round therefore acts as hard example mining.

    Returns ``None`` unless both labels occur on texts that contain words.
    """
    sample = materialize_step(
        sample_labelled_docs(docs, labels, max_rows).select(
            "doc_id", "label", valid_utf8_text()
        )
    )
    (toxic_share,) = sample.selectExpr(
        "try_divide(sum(label * octet_length(text)), sum(octet_length(text)))"
    ).first()
    if toxic_share in (None, 0, 1):
        return None
    model = config.untrained(
        *_select_informative_terms(sample, toxic_share, config.vocabulary_size)
    )
    score_windows = model.window_evidence
    for _ in range(2):
        bags = _build_window_bags(sample, score_windows)
        if len(bags["label"].unique()) < 2:
            return None
        model = config.improved(
            model, bags["windows"].combine_chunks(), bags["label"].to_numpy()
        )
        score_windows = model.window_logits
    return model


def score_toxicity(docs: DataFrame, model: WindowClassifier | None) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the probability from 0 to 1 that its text is toxic.

    Sliding windows of 32 words with a stride of 24 cover the full text. Every window is scored and
    the top four are summed, so surrounding benign text never dilutes toxic content. The score
    depends only on the text: duplicate rows get the same score and null ids are allowed. Texts that
    are null, empty or have no words score 0, as do all texts when ``model`` is ``None``. All other
    columns are ignored, regardless of name. Empty input produces no rows.
    """

    def score_batch(ids: pa.Array, texts: pa.Array) -> Columns:
        return ids, np.zeros(len(ids)) if model is None else model.scores(texts)

    texts = docs.select(col("doc_id").cast("long"), valid_utf8_text())
    return map_slices(texts, score_batch, "doc_id long, score double", SLICE_BYTES)


def _select_informative_terms(
    sample: DataFrame, toxic_share: float, vocabulary_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys and shrunken log odds ratios of the words and n-grams most associated with the label."""

    def count_terms(labels: pa.Array, texts: pa.Array) -> Columns:
        keys, clean_counts, toxic_counts = count_by_label(
            WindowedTexts(texts), labels.to_numpy()
        )
        return keys.view(np.int64), clean_counts, toxic_counts

    partial_counts = map_slices(
        sample.drop("doc_id"),
        count_terms,
        "key long, clean long, toxic long",
        SLICE_BYTES,
    )
    class_shares = {"toxic": toxic_share, "clean": 1 - toxic_share}
    log_likelihood_ratio = " + ".join(
        f"if({name} > 0, {name} * ln({name} / (clean + toxic) / {share}D), 0)"
        for name, share in class_shares.items()
    )
    odds_ratio = " / ".join(
        f"({name} / {share}D + {_PRIOR_COUNT})" for name, share in class_shares.items()
    )
    top_terms = (
        partial_counts.groupBy("key")
        .agg(*(F.sum(name).alias(name) for name in class_shares))
        .filter("clean + toxic > 1")
        .withColumn("surprise", expr(log_likelihood_ratio))
        .orderBy(desc("surprise"), "key")
        .limit(vocabulary_size)
        .selectExpr(
            "key",
            f"ln({odds_ratio}) * (1 - 1 / (1 + pow(surprise / {_SHRINKAGE_HALF_POINT}, 3))) AS evidence",
        )
        .toArrow()
    )
    return top_terms["key"].to_numpy().view(np.uint64), top_terms["evidence"].to_numpy()


def _build_window_bags(
    sample: DataFrame, score_windows: Callable[[WindowedTexts], np.ndarray]
) -> pa.Table:
    """Return the ``label`` and highest-scoring ``windows`` of each sampled document that contains words."""

    def select_top_windows(
        ids: pa.Array, labels: pa.Array, text_column: pa.Array
    ) -> Columns:
        texts = WindowedTexts(text_column)
        top_indices, bounds = top_k_windows(score_windows(texts), texts.window_bounds)
        bags = (
            map(texts.window_text, top_indices[start:end])
            for start, end in pairwise(bounds)
        )
        return (
            ids,
            labels,
            [[text for text in bag if len(text) <= _WINDOW_CHARACTERS] for bag in bags],
        )

    bags = map_slices(
        sample,
        select_top_windows,
        "doc_id long, label int, windows array<string>",
        SLICE_BYTES,
    )
    return bags.filter("size(windows) > 0").toArrow().sort_by("doc_id")
