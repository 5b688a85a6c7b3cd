import numpy as np
import pytest
from tests.builders import make_blobs, make_feature_table, make_shuffled_df
from touchline.operators.points import group_points

AXES = ["tsne1", "tsne2"]


def test_lower_row_limit_splits_points_into_smaller_blocks(spark):
    points = group_points(
        make_shuffled_df(
            spark,
            make_feature_table({"large": make_blobs(90), "small": make_blobs(10)}),
        )
    )
    assert points.limited_to(90) is points
    repacked = points.limited_to(60)
    assert (repacked.whole.count(), repacked.split.count(), repacked.sizes.rows) == (
        1,
        3,
        100,
    )
