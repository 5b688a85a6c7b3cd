"""A quality classifier using gradient-boosted trees on document-level text statistics."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from touchline.llm.batches import Columns, map_slices
from touchline.llm.kernels.boosting import Boosting, Forest, empty_forest
from touchline.llm.kernels.text_statistics import statistics_matrix
from touchline.llm.kernels.texts import flatten_lists, list_array
from touchline.llm.labels import sample_labelled_docs
from touchline.llm.rows import to_internal_columns, restore_original_columns


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 50_000,
    boosting: Boosting = Boosting(),
) -> Forest:
    """Train a quality classifier on ``labels`` (``doc_id``, ``label``), where 1 means high quality.

    Executors extract a few dozen features from each of at most ``max_rows`` sampled documents, and
    the trees are fitted to those features. See ``sample_labelled_docs`` for how null, duplicate and
    conflicting labels are handled. With no labels, the model scores every text 0.5.
    """
    sample_df = sample_labelled_docs(docs, labels, max_rows)
    training_table = (
        map_slices(
            sample_df,
            _extract_feature_columns,
            "doc_id long, label int, statistics array<float>",
        )
        .toArrow()
        .sort_by("doc_id")
    )
    if not training_table.num_rows:
        return empty_forest()
    features, _ = flatten_lists(training_table["statistics"].combine_chunks())
    return boosting.fit(
        features.reshape(training_table.num_rows, -1),
        training_table["label"].to_numpy(),
    )


def score_quality(docs: DataFrame, model: Forest) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the probability that its text is high quality.

    The score depends only on the full text, so duplicate rows get the same score and null ids are
    allowed. Null text is scored as an empty string. Other columns are ignored regardless of
    name, and empty input returns no rows.
    """

    def score_batch(ids: pa.Array, texts: pa.Array) -> Columns:
        return ids, model.probabilities(statistics_matrix(texts))

    return map_slices(
        docs.selectExpr("bigint(doc_id)", "text"),
        score_batch,
        "doc_id long, score double",
    )


def filter_by_quality(
    docs: DataFrame, model: Forest, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, whose quality score is at least ``threshold``."""
    internal_df = to_internal_columns(docs)
    text_index = internal_df.columns.index("text")

    def filter_batch(*columns: pa.Array) -> Columns:
        meets_threshold = (
            model.probabilities(statistics_matrix(columns[text_index])) >= threshold
        )
        return [column.filter(meets_threshold) for column in columns]

    return restore_original_columns(
        map_slices(internal_df, filter_batch, internal_df.schema), docs
    )


def _extract_feature_columns(
    ids: pa.Array, labels: pa.Array, texts: pa.Array
) -> Columns:
    features = statistics_matrix(texts)
    return (
        ids,
        labels,
        list_array(features.ravel(), np.arange(len(features) + 1) * features.shape[1]),
    )
