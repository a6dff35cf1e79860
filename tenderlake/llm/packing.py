"""Pack pieces of documents into training sequences by best-fit decreasing."""

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlake.operators.snapshot import materialize

SHARD_PIECES = 50_000


class BestFitPacker:
    """Best-fit bin packer that indexes open bins by remaining capacity in a segment tree.

    Leaf ``r`` represents the bins with remaining capacity ``r``, and each node stores the maximum
    remaining capacity in its subtree. Searches and updates take O(log capacity) time.
    """

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.opened = 0
        self._first_leaf = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._first_leaf)
        self._bins: dict[int, list[int]] = defaultdict(list)

    def place(self, length: int) -> tuple[int, int]:
        """Place a piece in the best-fitting bin, or a new one, and return (bin id, offset)."""
        if not length or not 0 < length <= self.capacity:
            raise ValueError(
                f"a piece must have 1 to {self.capacity} tokens, not {length}"
            )
        if remaining := self._tightest(length):
            bin_id = self._bins[remaining].pop()
            self._refresh(remaining)
        else:
            bin_id, remaining = self.opened, self.capacity
            self.opened += 1
        if remaining > length:
            self._bins[remaining - length].append(bin_id)
            self._refresh(remaining - length)
        return bin_id, self.capacity - remaining

    def _tightest(self, length: int) -> int:
        if self._most_room[1] < length:
            return 0
        node = 1
        while node < self._first_leaf:
            node = 2 * node + (self._most_room[2 * node] < length)
        return node - self._first_leaf

    def _refresh(self, remaining: int) -> None:
        tree = self._most_room
        node = self._first_leaf + remaining
        tree[node] = remaining if self._bins[remaining] else 0
        while node := node // 2:
            tree[node] = tree[2 * node + 1] or tree[2 * node]


def pack(
    pieces: DataFrame, capacity: int, pieces_per_shard: int = SHARD_PIECES
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, replacing those columns if present.

    A piece is any row with a ``length`` from 1 to ``capacity``, such as those produced by
    ``tokens.tokenize_into_pieces``. Pieces are hash-partitioned into shards of about
    ``pieces_per_shard``, so each shard has the corpus's length distribution and packs nearly as
    efficiently. Spark sorts each shard by descending length, and a task streams through it with
    only the open bins in memory.

    Pieces are never split or dropped, and offsets are contiguous. Ties in length keep input
    order, and duplicate rows are packed individually. Empty input gives an empty result.
    """
    pieces = pieces.drop("sequence_id", "offset")
    row_id = F.monotonically_increasing_id().alias("place")
    rows = materialize(pieces.select(F.struct("*").alias("piece"), "length", row_id))
    num_shards = max(1, math.ceil(rows.count() / pieces_per_shard))
    sharded = rows.withColumn("shard", F.pmod(F.xxhash64("place"), F.lit(num_shards)))
    ordered = sharded.repartition("shard").sortWithinPartitions(
        "shard", F.desc("length"), "place"
    )
    schema = (
        rows.select("piece").schema.add("sequence_id", "long").add("offset", "long")
    )
    packed = ordered.mapInArrow(partial(_pack_shards, capacity=capacity), schema)
    return packed.select("piece.*", "sequence_id", "offset")


def build_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its token ``ids``, ``doc_ids`` and ``offsets``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    token_ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .select("sequence_id", token_ids, "parts.doc_id", "parts.offset")
        .toDF("sequence_id", "ids", "doc_ids", "offsets")
    )


def _pack_shards(
    batches: Iterator[pa.RecordBatch], capacity: int
) -> Iterator[pa.RecordBatch]:
    current_shard = None
    packer = BestFitPacker(capacity)
    for batch in batches:
        sequence_ids, offsets = [], []
        for shard, length in zip(
            batch["shard"].to_pylist(), batch["length"].to_pylist()
        ):
            if shard != current_shard:
                current_shard = shard
                packer = BestFitPacker(capacity)
            bin_id, offset = packer.place(length)
            sequence_ids.append(shard << 32 | bin_id)
            offsets.append(offset)
        arrays = [pa.array(column, pa.int64()) for column in (sequence_ids, offsets)]
        yield pa.record_batch(
            [batch["piece"], *arrays], ["piece", "sequence_id", "offset"]
        )
