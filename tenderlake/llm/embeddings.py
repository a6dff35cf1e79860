"""Find near-duplicate vectors: retrieve candidates from several Hamming tables, then rerank.

Only binary codes are shuffled to the tables; full vectors are joined only to entries that have a
candidate. Each pair is evaluated in the first table where it collides, so its link is counted
once. Pairs are never materialized as rows: tasks emit each vector's link count and one edge of a
spanning forest.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlake.llm.batches import slice_by_group, to_list_array, map_groups, to_matrix
from tenderlake.llm.corpus import bounded_sample
from tenderlake.llm.graph import (
    EDGE_SCHEMA,
    label_connected_components,
    reduce_to_star_edges,
)
from tenderlake.llm.quantisation import HammingIndex, fit_index
from tenderlake.operators.skew import skew_join
from tenderlake.operators.snapshot import materialize

MIN_COSINE = 0.9
RECALL = 0.99
SAMPLE_ROWS = 4_000
BLOCK_ROWS = 512
MAX_HUBS = 256

_BUCKET_ROWS = 128
_MIN_KEY_BITS = 4
_MIN_HUB_SAMPLES = 8
# A tile is a pair of blocks from the same bucket, or one block paired with itself.
_TILE_KEYS = ["table", "key", "low", "high"]


def find_embedding_duplicates(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    recall: float = RECALL,
    sample_rows: int = SAMPLE_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Link the rows (``vec_id``, ``embedding``) whose cosine similarity is at least ``min_cosine``.

    Returns, for every row, ``vec_id``, ``n_links`` (the number of directly linked rows),
    ``component_id`` (the smallest id in its connected component) and ``kept`` (whether the two ids
    are equal). Every link is verified in double precision. The index is fitted on at most
    ``sample_rows`` vectors to achieve ``recall`` for pairs at the threshold, and higher recall for
    more similar pairs. All rows are indexed.

    Identical vectors are indexed once. Dense clusters in the sample become *hubs*: regions small
    enough that all their members are linked, and so can be counted without pairwise comparison.
    Any other bucket with more than ``block_rows`` vectors is compared in blocks across many tasks.

    A vector that is null, empty or zero, or has a null or non-finite component, has no links.
    Shorter vectors are zero-padded. Rows with duplicate or null ids are treated as separate rows,
    and ``component_id`` is null only if every id in the component is null. Empty input returns an
    empty result.
    """
    vector = F.col("embedding")
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    is_valid = is_finite & F.exists(vector, lambda x: x != 0)
    digest = F.struct(
        F.xxhash64(vector).alias("one"), F.xxhash64(F.lit(1), vector).alias("two")
    )
    hashed_df = vectors.select(
        "vec_id", "embedding", F.when(is_valid, digest).alias("digest")
    )
    valid_df = hashed_df.where(F.col("digest").isNotNull())
    nodes = materialize(
        valid_df.groupBy("digest")
        .agg(
            F.first("embedding").alias("embedding"),
            F.count("*").alias("copies"),
            F.min("vec_id").alias("label"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    result = hashed_df.where(F.col("digest").isNull()).select(
        "vec_id",
        F.lit(0).cast("long").alias("n_links"),
        F.col("vec_id").alias("component_id"),
    )
    num_nodes, dimension = nodes.agg(F.count("*"), F.max(F.size(vector))).first()
    if num_nodes:
        padding = F.array_repeat(F.lit(0).cast("float"), dimension - F.size(vector))
        nodes = nodes.withColumn("embedding", F.concat(vector, padding))
        sample = bounded_sample(nodes, F.col("digest"), num_nodes, sample_rows).select(
            vector
        )
        unit_vectors = _l2_normalize(sample.toArrow()["embedding"])
        key_bits = max(_MIN_KEY_BITS, round(math.log2(num_nodes / _BUCKET_ROWS)))
        index = fit_index(unit_vectors, min_cosine, recall, key_bits)
        encoded_df = _encode(
            nodes, index, _find_hub_centres(unit_vectors, min_cosine), min_cosine
        )
        links = _find_links(
            _assign_tiles(encoded_df, block_rows), nodes, index, min_cosine
        )
        clustered_df = skew_join(
            valid_df.drop("embedding"),
            _assign_clusters(nodes, encoded_df, links),
            ["digest"],
        )
        result = result.union(clustered_df.select("vec_id", "n_links", "label"))
    return result.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def _encode(
    nodes: DataFrame, index: HammingIndex, hub_centres: np.ndarray, min_cosine: float
) -> DataFrame:
    """Compute each node's binary ``code``, bucket ``keys`` and ``hub`` id (zero for no hub)."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit_vectors = _l2_normalize(batch["embedding"])
            codes = index.codes(unit_vectors)
            hub_threshold = np.full(
                (len(unit_vectors), 1), _compute_hub_threshold(min_cosine)
            )
            hub = np.hstack([hub_threshold, unit_vectors @ hub_centres.T]).argmax(
                axis=1
            )
            keys = index.keys(codes)
            columns = [
                batch["node"],
                batch["copies"],
                hub,
                to_list_array(codes),
                to_list_array(keys),
            ]
            yield pa.record_batch(columns, ["node", "copies", "hub", "code", "keys"])

    schema = "node long, copies long, hub long, code array<long>, keys array<long>"
    return materialize(
        nodes.select("node", "copies", "embedding").mapInArrow(encode_batches, schema)
    )


def _assign_tiles(encoded_df: DataFrame, block_rows: int) -> DataFrame:
    """Replicate each node to every hash table, and to every tile that includes its ``block``.

    An oversized bucket has separate blocks for each hub. Blocks of the same hub are never paired.
    """
    entries = encoded_df.select(
        "node", "hub", "code", F.posexplode("keys").alias("table", "key")
    )
    blocks_per_hub = F.collect_list(
        F.struct("hub", F.ceil(F.col("count") / block_rows))
    )
    oversized_buckets = materialize(
        entries.groupBy("table", "key", "hub")
        .count()
        .groupBy("table", "key")
        .agg(
            F.map_from_entries(blocks_per_hub).alias("blocks"),
            F.sum("count").alias("size"),
        )
        .where(F.col("size") > block_rows)
        .drop("size")
    )

    def get_block_ids(hub: Column) -> Column:
        first_block = F.shiftleft(hub, 32)
        return F.sequence(first_block, first_block + F.col("blocks")[hub] - 1)

    hub = F.col("hub")
    block_id = F.shiftleft(hub, 32) + F.pmod(F.xxhash64("node"), F.col("blocks")[hub])
    other_hubs = F.filter(
        F.map_keys("blocks"), lambda other: (other != hub) | (hub == 0)
    )
    return (
        skew_join(entries, oversized_buckets, ["table", "key"], "left")
        .withColumn(
            "partner",
            F.explode_outer(F.flatten(F.transform(other_hubs, get_block_ids))),
        )
        .withColumns(
            {"block": F.zeroifnull(block_id), "partner": F.zeroifnull("partner")}
        )
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
        .drop("blocks", "partner")
    )


def _find_links(
    tiles: DataFrame, nodes: DataFrame, index: HammingIndex, min_cosine: float
) -> DataFrame:
    """Return, per tile, each linked ``node`` with its ``n_links`` and a reachable ``other`` node."""
    candidates = map_groups(
        tiles, _TILE_KEYS, partial(_retrieve, index=index), tiles.schema
    )
    candidate_vectors = candidates.join(
        nodes.select("node", "copies", "embedding"), "node"
    )
    rerank = partial(_rerank, index=index, min_cosine=min_cosine)
    return materialize(
        map_groups(
            candidate_vectors, _TILE_KEYS, rerank, f"{EDGE_SCHEMA}, n_links long"
        )
    )


def _assign_clusters(
    nodes: DataFrame, encoded_df: DataFrame, links: DataFrame
) -> DataFrame:
    """Return each distinct vector's ``digest``, ``n_links`` and ``label`` (its cluster's min id)."""
    hub_members = encoded_df.where("hub > 0")
    hub_sizes = hub_members.groupBy("hub").agg(F.sum("copies").alias("size"))
    # Each hub is a virtual graph node with a negative id. There are at most MAX_HUBS to broadcast.
    hub_links = hub_members.join(F.broadcast(hub_sizes), "hub").selectExpr(
        "node", "-hub", "size - copies"
    )
    links = links.union(hub_links)
    degrees = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    labels = label_connected_components(
        nodes.select("node", "label"), links.select("node", "other")
    )
    n_links = F.zeroifnull("n_links") + F.col("copies") - 1
    clustered_df = (
        nodes.drop("label").join(labels, "node").join(degrees, "node", "left")
    )
    return materialize(clustered_df.select("digest", n_links.alias("n_links"), "label"))


def _iter_candidates(
    tiles: pa.Table, index: HammingIndex
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the left and right row indices and a pair mask for each tile that has candidates."""
    codes = to_matrix(tiles["code"])
    keys = index.keys(codes)
    words = codes.view(np.uint64).T
    table, low, high, block, hub = (
        tiles[name].to_numpy() for name in ("table", "low", "high", "block", "hub")
    )
    for tile in slice_by_group(tiles, _TILE_KEYS):
        row_indices = np.arange(tile.start, tile.stop)
        left = row_indices[block[tile] == low[tile]]
        right = row_indices[block[tile] == high[tile]]
        hamming_distance = np.zeros((len(left), len(right)), np.uint16)
        for word in words:
            hamming_distance += np.bitwise_count(word[left, None] ^ word[right])
        pair_mask = hamming_distance <= index.radius
        if low[tile.start] == high[tile.start]:
            pair_mask = np.triu(pair_mask, 1)
        left_mask = pair_mask.any(axis=1)
        right_mask = pair_mask.any(axis=0)
        left = left[left_mask]
        right = right[right_mask]
        pair_mask = pair_mask[np.ix_(left_mask, right_mask)]
        pair_mask &= (hub[left, None] != hub[right]) | (hub[right] == 0)
        for earlier_keys in keys.T[: table[tile.start]]:
            pair_mask &= earlier_keys[left, None] != earlier_keys[right]
        if pair_mask.any():
            yield left, right, pair_mask


def _retrieve(tiles: pa.Table, index: HammingIndex) -> pa.Table:
    """Return the entries that have a candidate in their tile."""
    has_candidate = np.zeros(len(tiles), bool)
    for left, right, pair_mask in _iter_candidates(tiles, index):
        has_candidate[left[pair_mask.any(axis=1)]] = has_candidate[
            right[pair_mask.any(axis=0)]
        ] = True
    return tiles.filter(has_candidate)


def _rerank(tiles: pa.Table, index: HammingIndex, min_cosine: float) -> pa.Table:
    vectors = _rescale(tiles["embedding"])
    norms = np.linalg.norm(vectors, axis=1)
    node = tiles["node"].to_numpy()
    copies = tiles["copies"].to_numpy()
    other = node.copy()
    n_links = np.zeros(len(tiles), np.int64)
    for left, right, pair_mask in _iter_candidates(tiles, index):
        cosines = vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
        pair_mask &= cosines >= min_cosine
        n_links[left] += pair_mask @ copies[right]
        n_links[right] += copies[left] @ pair_mask
        left_indices, right_indices = np.nonzero(pair_mask)
        linked, roots = reduce_to_star_edges(left[left_indices], right[right_indices])
        other[linked] = node[roots]
    return pa.table({"node": node, "other": other, "n_links": n_links}).filter(
        n_links > 0
    )


def _compute_hub_threshold(min_cosine: float) -> float:
    """Return the minimum cosine similarity between a hub's centre and its members.

    Vectors within half the threshold angle of the same centre are all linked to each other.
    """
    return math.sqrt((1 + min_cosine) / 2) + 1e-9


def _find_hub_centres(sample: np.ndarray, min_cosine: float) -> np.ndarray:
    """Return the normalized centroids of the largest dense clusters in the sample."""
    hub_threshold = _compute_hub_threshold(min_cosine)
    adjacency = np.vstack(
        [chunk @ sample.T >= hub_threshold for chunk in np.array_split(sample, 16)]
    )
    neighbour_counts = adjacency.sum(axis=1)
    is_unassigned = np.ones(len(sample), bool)
    centres = []
    while len(centres) < MAX_HUBS and neighbour_counts.max() >= _MIN_HUB_SAMPLES:
        is_member = adjacency[neighbour_counts.argmax()] & is_unassigned
        vector_sum = sample[is_member].sum(axis=0)
        centres.append(vector_sum / np.linalg.norm(vector_sum))
        neighbour_counts -= adjacency[:, is_member].sum(axis=1)
        is_unassigned &= ~is_member
    return np.reshape(centres, (-1, sample.shape[1]))


def _rescale(embeddings: pa.Array) -> np.ndarray:
    """Convert to doubles, scaled exactly by powers of two to avoid over- or underflow in norms."""
    vectors = to_matrix(embeddings).astype(np.float64)
    return np.ldexp(vectors, -np.frexp(abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_normalize(embeddings: pa.Array) -> np.ndarray:
    vectors = _rescale(embeddings)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
