from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    documents,
    make_edge_case_docs,
    make_prose,
    to_sorted_tuples,
)
from touchline.llm.sharding import (
    fisher_yates_permutation,
    shuffle_into_shards,
    write_shards,
)

ROWS = [(doc_id, make_prose(5 + doc_id % 9, doc_id)) for doc_id in range(2000)]


def assert_balanced_and_contiguous(sharded_df, shards: int) -> None:
    slots_by_shard = [
        sorted(group.slot)
        for _, group in sharded_df.select("shard", "slot").toPandas().groupby("shard")
    ]
    assert len(slots_by_shard) == shards
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)
    assert max(map(len, slots_by_shard)) - min(map(len, slots_by_shard)) <= 1


def test_written_shards_contain_each_row_once_in_slot_order(spark, tmp_path):
    docs = documents(spark, ROWS + make_edge_case_docs())
    stored_df = write_shards(docs, str(tmp_path / "shards"), 7)
    assert to_sorted_tuples(stored_df.drop("shard", "slot")) == to_sorted_tuples(
        docs.drop("shard", "slot")
    )
    assert_balanced_and_contiguous(stored_df, 7)
    for file in Path(tmp_path, "shards").glob("shard=*/*.parquet"):
        assert (np.diff(pq.ParquetFile(file).read()["slot"].to_numpy()) > 0).all()


def test_order_is_random_and_depends_on_seed_not_partitioning(spark):
    docs = documents(spark, ROWS, clashing=False)
    baseline_order, repartitioned_order, reseeded_order = (
        [
            row.doc_id
            for row in shuffle_into_shards(df, 4, seed)
            .orderBy("shard", "slot")
            .collect()
        ]
        for df, seed in ((docs, 1), (docs.repartition(5), 1), (docs, 2))
    )
    assert baseline_order == repartitioned_order
    assert (
        np.abs(
            np.corrcoef([baseline_order, reseeded_order, range(len(ROWS))]) - np.eye(3)
        ).max()
        < 0.1
    )


def test_duplicate_rows_are_distributed_across_all_shards(spark):
    docs = documents(spark, ROWS + [(-1, "again")] * 1000)
    sharded_df = shuffle_into_shards(docs, 4, bucket_bytes=2**14).cache()
    assert to_sorted_tuples(sharded_df.drop("shard", "slot")) == to_sorted_tuples(
        docs.drop("shard", "slot")
    )
    assert_balanced_and_contiguous(sharded_df, 4)
    assert all(
        200 < count < 300
        for _, count in sharded_df.where("doc_id = -1")
        .groupBy("shard")
        .count()
        .collect()
    )


@pytest.mark.parametrize("count", [0, 3])
def test_fewer_rows_than_shards_leaves_empty_shards(spark, tmp_path, count):
    stored_rows = write_shards(
        documents(spark, ROWS[:count]), str(tmp_path / "shards"), 16
    ).collect()
    assert [row.slot for row in stored_rows] == [0] * count
    assert len({row.shard for row in stored_rows}) == count


def test_fisher_yates_permutations_are_uniformly_distributed():
    rng = np.random.default_rng(0)
    counts = Counter(tuple(fisher_yates_permutation(3, rng)) for _ in range(12_000))
    assert len(counts) == 6
    assert all(1850 < count < 2150 for count in counts.values())
