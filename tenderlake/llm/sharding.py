"""Sharding by hierarchical weighted rendezvous hashing, using built-in Spark functions.

A key is routed from the root through a region and a rack to a shard. At each level, every child
gets an exponentially distributed score from a hash of the key and the child's name, with its
weight as the rate, and the lowest score is selected. A score depends on nothing else, so a key
can only move into or out of a subtree whose weight has changed.
"""

import json
from collections import Counter, defaultdict
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlake.operators.ordered import OrderedGroups


@dataclass(frozen=True)
class Shard:
    """A leaf of the shard tree. Shards added together share a ``generation``."""

    number: int
    region: str
    rack: str
    weight: float = 1.0
    generation: int = 0

    @property
    def path(self) -> tuple:
        return self.generation, self.region, self.rack, self.number


@dataclass(frozen=True)
class ShardTree:
    """A region, rack and shard hierarchy that distributes keys in proportion to shard weight."""

    shards: tuple[Shard, ...]

    def __post_init__(self) -> None:
        weights = [shard.weight for shard in self.shards]
        if len({shard.number for shard in self.shards}) < len(weights):
            raise ValueError("two shards have the same number")
        if not any(weights) or min(weights) < 0:
            raise ValueError("no weight may be negative, and one must be positive")

    @classmethod
    def even(
        cls, regions: int, racks_per_region: int, shards_per_rack: int
    ) -> "ShardTree":
        """Build a tree of equally weighted shards, numbered from zero."""
        shards = []
        for number in range(regions * racks_per_region * shards_per_rack):
            region, rack = divmod(number // shards_per_rack, racks_per_region)
            shards.append(Shard(number, f"region-{region}", f"rack-{rack}"))
        return cls(tuple(shards))

    def reweighted(self, weights: dict[int, float]) -> "ShardTree":
        """Return a tree with the given shard weights updated. A weight of zero drains a shard."""
        shards = (
            replace(old, weight=weights.get(old.number, old.weight))
            for old in self.shards
        )
        return ShardTree(tuple(shards))

    def grown(self, *shards: Shard) -> "ShardTree":
        """Return a tree with added shards. Only their proportional share of the keys moves.

        Increasing a rack's weight would also move keys to its existing shards. To avoid this, new
        shards form a generation that is scored separately at the root, leaving other weights as is.
        """
        generation = 1 + max(shard.generation for shard in self.shards)
        return ShardTree(
            (*self.shards, *(replace(new, generation=generation) for new in shards))
        )

    def shard_of(self, key: Column) -> Column:
        """Return the shard number for an integer key. All null keys map to the same shard."""
        key_hash = F.xxhash64(key.cast("long"))

        def score_child(child: Column) -> Column:
            uniform = (
                F.shiftrightunsigned(F.xxhash64(key_hash, child["name"]), 11) + 1
            ) / 2.0**53
            return F.struct(
                (-F.ln(uniform) / child["weight"]).alias("wait"), child["place"]
            )

        node_id = F.lit(0)
        for level in self._levels():
            # Use one literal per level, which the optimizer parses once.
            schema = "array<array<struct<name string, weight double, place int>>>"
            children = F.from_json(F.lit(json.dumps(level)), schema)[node_id]
            node_id = F.array_min(F.transform(children, score_child))["place"]
        return node_id

    def _levels(self) -> list[list[list[dict]]]:
        """Return each level's nodes, grouped by parent. A leaf's ``place`` is its shard number."""
        active_shards = sorted(
            (shard.path, shard.weight) for shard in self.shards if shard.weight
        )
        height = len(self.shards[0].path)
        levels = []
        for depth in range(1, height + 1):
            weights, children = Counter(), defaultdict(list)
            for path, weight in active_shards:
                weights[path[:depth]] += weight
            for index, (path, weight) in enumerate(weights.items()):
                node_id = path[-1] if depth == height else index
                children[path[:-1]].append(
                    {"name": repr(path), "weight": weight, "place": node_id}
                )
            levels.append(list(children.values()))
        return levels


def assign_shards(
    docs: DataFrame, tree: ShardTree, *extra_columns: Column
) -> DataFrame:
    """Return each row's ``doc_id``, ``extra_columns``, ``shard`` and ``slot`` within the shard.

    The shard depends only on the id and the tree. Slots are consecutive from zero, in a
    deterministic pseudorandom order. Large shards are numbered in parallel across tasks.

    Rows with the same id, including null, share a shard and get adjacent slots. The text has no
    effect, even if it is null, empty or long. Empty input gives an empty result.
    """
    sharded = docs.select(
        F.struct("doc_id", *extra_columns).alias("given"),
        tree.shard_of(F.col("doc_id")).alias("shard"),
        F.xxhash64("doc_id").alias("turn"),
        F.monotonically_increasing_id().alias("place"),
    )
    shard_groups = OrderedGroups.of(sharded, ["shard"], ["turn", "place"])
    return shard_groups.sum_before(slot=F.lit(1)).rows.select(
        "given.*", "shard", "slot"
    )


def write_shards(docs: DataFrame, tree: ShardTree, path: str) -> None:
    """Write a new Parquet dataset partitioned by ``shard``, replacing that column if present."""
    sharded = docs.withColumn("shard", tree.shard_of(F.col("doc_id")))
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
