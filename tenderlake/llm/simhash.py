"""SimHash near-duplicate detection, using a similarity join on segment popcounts.

Each fingerprint is split into segments whose popcounts are the coordinates of a grid point.
Flipping one bit moves the point by one step, so the Manhattan distance between two points is a
lower bound on their fingerprints' Hamming distance. Each point is replicated to the cells within
half the maximum distance, so any pair in range shares a cell, where it is compared exactly.
"""

from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlake.llm.batches import map_groups
from tenderlake.llm.corpus import row_key, take_rows, text_bytes
from tenderlake.llm.graph import (
    EDGE_SCHEMA,
    label_connected_components,
    reduce_to_star_edges,
)
from tenderlake.operators.skew import skew_join
from tenderlake.operators.snapshot import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
MAX_PER_POINT = 64
HASH_SEED = 42

# Bits per segment, from the coarsest grid to the finest, where each point is one fingerprint.
_SEGMENT_BITS = (4, 2, 1)
_HASHES_PER_BATCH = 2**15


def find_simhash_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_per_point: int = MAX_PER_POINT,
) -> DataFrame:
    """Cluster texts by transitively linking fingerprints within Hamming distance ``max_distance``.

    Returns, for every row, ``doc_id``, ``fingerprint`` (64 bits, as a long) and ``component_id``,
    the smallest id in its cluster. No matching pair is missed. Fingerprints are deduplicated before
    the join, and grid points with more than ``max_per_point`` of them are split on a finer grid.

    Null and blank texts have fingerprint zero and are clustered normally. Null ids sort last,
    duplicate rows are preserved, and empty input gives an empty result.
    """
    clusters = _assign_clusters(docs, shingle_words, max_distance, max_per_point)
    result = clusters.select("key.doc_id", "node", "label.doc_id")
    return result.toDF("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the full row with the smallest id in each ``find_simhash_duplicates`` cluster."""
    clusters = _assign_clusters(docs, shingle_words, max_distance, MAX_PER_POINT)
    is_representative = F.col("key") == F.col("label")
    return take_rows(
        docs, clusters, row_key(), copies=F.max(is_representative.cast("int"))
    )


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the signed 64-bit SimHash: the bits set in over half the shingles' XXH64 hashes.

    Only ASCII letters are lowercased. A text with too few words is treated as a single shingle.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*[words[shift:] for shift in range(width)]))
    hashes = map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    while batch := b"".join(islice(hashes, _HASHES_PER_BATCH)):
        bit_counts += (
            np.unpackbits(np.frombuffer(batch, np.uint8))
            .reshape(-1, 64)
            .sum(0, np.uint16)
        )
    majority = 2 * bit_counts > len(words) - width + 1
    return int.from_bytes(np.packbits(majority).tobytes(), signed=True)


def find_hamming_links(
    nodes: DataFrame, max_distance: int, max_per_point: int
) -> DataFrame:
    """Return edges between the distinct longs in ``node``.

    The edges give the same connected components as all pairs within ``max_distance`` bits.
    """
    radius = (max_distance + 1) // 2
    verify = partial(_verify_candidates, max_distance=max_distance)
    edge_dfs = []
    for bits in _SEGMENT_BITS:
        points = nodes.select("node", _popcounts(F.col("node"), bits).alias("cell"))
        candidates = _explode_neighbour_cells(points, bits, radius)
        dense = (
            points.groupBy("cell")
            .count()
            .where(F.col("count") > max_per_point)
            .select("cell")
        )
        if dense.isEmpty():
            edge_dfs.append(map_groups(candidates, ["cell"], verify, EDGE_SCHEMA))
            break
        hot_cells = materialize(
            _explode_neighbour_cells(dense, bits, radius).distinct()
        )
        edge_dfs.append(
            map_groups(
                skew_join(candidates, hot_cells, ["cell"], "anti"),
                ["cell"],
                verify,
                EDGE_SCHEMA,
            )
        )
        nodes = materialize(
            skew_join(candidates, hot_cells, ["cell"], "semi").select("node").distinct()
        )
    return reduce(DataFrame.union, edge_dfs)


def _assign_clusters(
    docs: DataFrame, shingle_words: int, max_distance: int, max_per_point: int
) -> DataFrame:
    """Return each row's ``key``, fingerprint (``node``) and smallest cluster key (``label``)."""

    @F.arrow_udf("long")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    rows = materialize(
        docs.select(row_key(), fingerprint_udf(text_bytes())).toDF("key", "node")
    )
    nodes = materialize(rows.groupBy("node").agg(F.min("key").alias("label")))
    clusters = label_connected_components(
        nodes, find_hamming_links(nodes, max_distance, max_per_point)
    )
    return skew_join(rows, clusters, ["node"])


def _popcounts(value: Column, bits: int) -> Column:
    """Encode a fingerprint's grid point as a long by replacing each segment with its popcount."""
    counts = [
        F.shiftleft(
            F.bit_count(_extract_segment(value, shift, bits)).cast("long"), shift
        )
        for shift in range(0, 64, bits)
    ]
    return reduce(lambda left, right: left.bitwiseOR(right), counts)


def _explode_neighbour_cells(points: DataFrame, bits: int, radius: int) -> DataFrame:
    """Replicate each row to every ``cell`` within Manhattan distance ``radius`` of its own."""
    cell = F.col("cell")
    neighbours = [cell]
    for shift in range(0, 64, bits):
        count = _extract_segment(cell, shift, bits)
        for new_count in (count - 1, count + 1):
            neighbour = cell.bitwiseXOR(F.shiftleft(count.bitwiseXOR(new_count), shift))
            neighbours.append(F.when(new_count.between(0, bits), neighbour))
    for step in range(radius):
        points = points.withColumn("cell", F.explode(F.array(*neighbours))).dropna()
        points = points.distinct() if step else points
    return points


def _extract_segment(value: Column, shift: int, bits: int) -> Column:
    return F.shiftrightunsigned(value, shift).bitwiseAND(2**bits - 1)


def _verify_candidates(visits: pa.Table, max_distance: int) -> pa.Table:
    """Check exact Hamming distances within each cell and reduce matching pairs to star edges."""
    cell = visits["cell"].to_numpy()
    node = visits["node"].to_numpy()
    left, right = [node[:0]], [node[:0]]
    rows = np.arange(len(visits))
    for lag in range(1, len(visits)):
        rows = rows[rows >= lag]
        rows = rows[cell[rows] == cell[rows - lag]]
        if not rows.size:
            break
        bit_diffs = (node[rows] ^ node[rows - lag]).view(np.uint64)
        matches = rows[np.bitwise_count(bit_diffs) <= max_distance]
        left.append(node[matches])
        right.append(node[matches - lag])
    return pa.table(
        [*reduce_to_star_edges(np.concatenate(left), np.concatenate(right))],
        ["node", "other"],
    )
