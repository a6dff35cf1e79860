"""Tests for sharding with a weighted hash tree."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tenderlake.llm.sharding import Shard, ShardTree, assign_shards, write_shards
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    sort_rows,
    make_edge_case_documents,
)
from tests.rows import values

TREE = ShardTree.even(regions=3, racks_per_region=2, shards_per_rack=2)


def assign_to_shards(spark, **trees: ShardTree) -> pd.DataFrame:
    shard_cols = [
        tree.shard_of(F.col("id")).alias(name) for name, tree in trees.items()
    ]
    return spark.range(40_000).select(*shard_cols).toPandas()


def test_keys_are_distributed_by_shard_weight(spark):
    weights = {0: 4.0, 5: 0.0, 11: 0.5}
    shares = assign_to_shards(spark, shard=TREE.reweighted(weights)).shard.value_counts(
        normalize=True
    )
    expected = {
        shard_id: weights.get(shard_id, 1) / 13.5
        for shard_id in range(12)
        if shard_id != 5
    }
    assert shares.to_dict() == pytest.approx(expected, abs=0.008)


def test_keys_move_only_to_subtree_with_increased_weight(spark):
    moved = assign_to_shards(spark, old=TREE, new=TREE.reweighted({0: 3.0})).query(
        "old != new"
    )
    for shards_per_subtree in (4, 2):
        cross_subtree = moved[
            moved.old // shards_per_subtree != moved.new // shards_per_subtree
        ]
        assert set(cross_subtree.new // shards_per_subtree) == {0}
        moved = moved.drop(cross_subtree.index)
    assert set(zip(moved.old, moved.new)) == {(1, 0)}


def test_adding_shard_moves_only_its_share_of_keys(spark):
    grown_once = TREE.grown(Shard(12, "region-0", "rack-0"))
    grown_twice = grown_once.grown(Shard(13, "region-0", "rack-0"))
    assignments = assign_to_shards(
        spark, first=TREE, once=grown_once, twice=grown_twice
    )
    for before, after, new_shard in (("first", "once", 12), ("once", "twice", 13)):
        moved = assignments[before] != assignments[after]
        assert set(assignments[after][moved]) == {new_shard}
        assert moved.mean() == pytest.approx(1 / (new_shard + 1), abs=0.005)


@pytest.mark.parametrize("weights", [[], [0.0], [1.0, -1.0], [1.0, 1.0, 1.0]])
def test_tree_rejects_duplicate_shards_and_invalid_weights(weights):
    with pytest.raises(ValueError):
        ShardTree(
            tuple(Shard(n % 2, "a", "b", weight) for n, weight in enumerate(weights))
        )


def test_slots_are_contiguous_under_skew_and_independent_of_partitioning(as_if_large):
    docs_df = make_documents((doc_id,) for doc_id in [*range(600), *[7] * 300])
    assignments = values(assign_shards(docs_df, TREE), "shard", "slot", "doc_id")
    for shard in range(12):
        slots = [slot for shard_id, slot, _ in assignments if shard_id == shard]
        assert slots == list(range(len(slots)))
    assert len(assignments) == 900
    assert assignments == values(
        assign_shards(docs_df.repartition(5), TREE), "shard", "slot", "doc_id"
    )


def test_edge_case_rows_are_sharded_by_id_and_written_unchanged(spark, tmp_path):
    assignments = values(
        assign_shards(make_edge_case_documents(), TREE), "doc_id", "shard"
    )
    assert len(assignments) == len(EDGE_CASE_ROWS) and len(set(assignments)) == len(
        dict(assignments)
    )

    write_shards(make_edge_case_documents(), TREE, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert values(written_df, "doc_id", "shard") == assignments
    assert values(written_df, "doc_id", "text", "lang", "source") == sort_rows(
        EDGE_CASE_ROWS
    )


def test_empty_input(spark):
    assert assign_shards(make_documents([]), TREE).isEmpty()
