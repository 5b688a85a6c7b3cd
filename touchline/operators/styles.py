"""Cross-league playing style models: training on style tags and labelling teams.

Each model is small, with one vector per style. It is collected to the driver, subject to a size
limit, and serialized with the tasks that apply it.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, lit

from touchline.functions.expressions import EPSILON, array_of_columns
from touchline.functions.formulas import FEATURES
from touchline.functions.udfs import call_kernel, call_matrix_kernel
from touchline.kernels import pca
from touchline.kernels import styles as kernel
from touchline.kernels.kmeans import MAX_ITERATIONS
from touchline.keys import TEAM_KEY
from touchline.operators.groups import aggregate
from touchline.operators.points import MAX_TASK_ROWS, group_points

MAX_STYLES = 10_000
# Shrinkage of the pooled covariance towards a scaled identity matrix, which keeps it invertible.
SHRINKAGE = 0.05


def with_style_tags(
    scores: DataFrame, tags: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join the analysts' ``style_tag`` onto the teams, ignoring duplicate tags."""
    # Force a sort-merge join: tags scale with the teams, but compress so well that Spark would broadcast millions.
    return scores.join(
        tags.select(*TEAM_KEY, "style_tag").distinct().hint("merge"), TEAM_KEY, how
    )


def is_latest_season(scores: DataFrame) -> Column:
    """Return a predicate that matches rows from the latest season in ``scores``."""
    return col("season") == lit(scores.selectExpr("max(season)").first()[0])


def assign_to_centres(
    scores: DataFrame, centres: DataFrame, label_col: str = "cluster"
) -> DataFrame:
    """Add the nearest centre's ``label_col`` and the ``distance`` to it. Ties go to the smaller label.

    All other columns of ``centres`` are treated as features, so a stored model defines its input columns.
    """
    feature_cols = [name for name in centres.columns if name != label_col]
    centre_rows = _collect_style_rows(
        centres.selectExpr(label_col, f"{array_of_columns(feature_cols)} AS centre")
    )
    labels = _array_literal(
        [row[label_col] for row in centre_rows],
        centres.schema[label_col].dataType.simpleString(),
    )
    return _with_nearest_centre(
        scores,
        feature_cols,
        np.array([row.centre for row in centre_rows]),
        labels,
        label_col,
    )


def fit_kmeans_from_tags(
    teams: DataFrame,
    max_iterations: int = MAX_ITERATIONS,
    task_rows: int = MAX_TASK_ROWS,
) -> DataFrame:
    """Assign tagged and untagged teams a ``style_cluster`` using k-means seeded from ``style_tag``.

    Lloyd's algorithm starts from the per-tag means and runs until the assignment stops changing.
    Each iteration is one pass over the blocks. Their partial sums are added in a fixed order, so
    the same assignment gives exactly the same centres.
    """
    tag_means = _compute_tag_means(teams)
    previous_centres = centres = np.array([row.mean for row in tag_means])
    if tag_means:
        points = group_points(teams, by=[], task_rows=task_rows)
        for _ in range(max_iterations):
            cluster_sums = points.pooled_sum(
                call_kernel(kernel.tally, "array<double>", "vector", centres=centres)
            )
            previous_centres = centres
            centres = kernel.update_centres(centres, cluster_sums)
            if np.array_equal(previous_centres, centres):
                break
    labels = _array_literal([row.style_tag for row in tag_means], "string")
    labelled = _with_nearest_centre(
        teams, FEATURES, centres, labels, "style_cluster", previous_centres
    )
    return labelled.select(*TEAM_KEY, "style_tag", "style_cluster", "distance")


def predict_styles(
    training: DataFrame, teams: DataFrame, task_rows: int = MAX_TASK_ROWS
) -> DataFrame:
    """Add ``predicted_style`` to ``teams`` using linear discriminant analysis (LDA) on tagged ``training`` rows.

    Many features are correlated, which misleads a nearest-centroid classifier. LDA accounts for
    the correlation and still needs only the class means and one covariance matrix.
    """
    tagged = training.filter("style_tag IS NOT NULL")
    tag_means = _compute_tag_means(tagged)
    if not tag_means:
        return teams.limit(0).withColumn("predicted_style", lit(None).cast("string"))
    points = group_points(tagged, by=[], task_rows=task_rows)
    count, overall_mean, total_cov = pca.covariance_from_moments(
        points.pooled_sum(call_kernel(pca.moments, "array<double>", "vector"))
    )
    means = np.array([row.mean for row in tag_means])
    priors = np.array([row.teams for row in tag_means]) / count
    within_cov = total_cov - (means - overall_mean).T * priors @ (means - overall_mean)
    shrinkage_target = np.eye(len(within_cov)) * max(
        within_cov.diagonal().mean(), EPSILON
    )
    weights = np.linalg.solve(
        (1 - SHRINKAGE) * within_cov + SHRINKAGE * shrinkage_target, means.T
    )
    intercepts = np.log(priors) - (means.T * weights).sum(0) / 2
    predicted_index = call_matrix_kernel(
        kernel.best_score,
        "int",
        array_of_columns(FEATURES),
        weights=weights,
        offsets=intercepts,
    )
    return teams.withColumn(
        "predicted_style",
        _array_literal([row.style_tag for row in tag_means], "string")[predicted_index],
    )


def _compute_tag_means(teams: DataFrame) -> list[Row]:
    mean_expr = f"array({', '.join(f'avg({name})' for name in FEATURES)}) AS mean"
    return _collect_style_rows(
        aggregate(
            teams.filter("style_tag IS NOT NULL"),
            ["style_tag"],
            mean_expr,
            "count(*) AS teams",
        )
    )


def _collect_style_rows(styles: DataFrame) -> list[Row]:
    rows = styles.take(MAX_STYLES + 1)
    if len(rows) > MAX_STYLES:
        raise ValueError(f"A style model holds at most {MAX_STYLES} styles")
    return sorted(rows)


def _array_literal(values: list, element_type: str) -> Column:
    return lit(values).cast(f"array<{element_type}>")


def _with_nearest_centre(
    df: DataFrame,
    feature_cols: Sequence[str],
    centres: np.ndarray,
    labels: Column,
    label_col: str,
    assignment_centres: np.ndarray | None = None,
) -> DataFrame:
    model = {
        "centres": centres,
        "borders": centres if assignment_centres is None else assignment_centres,
    }
    nearest = call_matrix_kernel(
        kernel.label, "at int, distance double", array_of_columns(feature_cols), **model
    )
    assigned = (df if len(centres) else df.limit(0)).withColumn("nearest", nearest)
    return assigned.select(
        "*", labels[col("nearest.at")].alias(label_col), "nearest.distance"
    ).drop("nearest")
