"""Binary codes for unit vectors by iterative quantisation (Gong and Lazebnik, 2011)."""

import math
from dataclasses import dataclass, replace

import numpy as np

_MAX_COMPONENTS = 256
_ROTATION_STEPS = 20
_MIN_CODE_BITS = 256
_MAX_CODE_BITS = 4096
_PROBES = 4_000
# Centring balances the bits but widens the angles between vectors, so the shift is capped.
_MAX_SHIFT = 0.5


@dataclass(frozen=True)
class HammingIndex:
    """Parameters for encoding vectors as binary codes and selecting candidate pairs.

    Each of the first ``tables`` substrings of ``key_bits`` bits is a hash table key. Two vectors
    are candidates if they share a key in any table and their Hamming distance is at most ``radius``.
    """

    centre: np.ndarray
    projection: np.ndarray
    key_bits: int = 0
    tables: int = 1
    radius: int = 0

    def bits(self, unit_vectors: np.ndarray) -> np.ndarray:
        return (unit_vectors - self.centre).astype(np.float32) @ self.projection > 0

    def codes(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each vector's binary code, packed into longs."""
        return np.packbits(self.bits(unit_vectors), axis=1).view(np.int64)

    def keys(self, codes: np.ndarray) -> np.ndarray:
        """Return each code's key in each hash table."""
        bits = np.unpackbits(codes.view(np.uint8), axis=1)[
            :, : self.tables * self.key_bits
        ]
        return bits.reshape(len(codes), self.tables, self.key_bits) @ 2 ** np.arange(
            self.key_bits
        )


def fit_index(
    sample: np.ndarray, min_cosine: float, recall: float, key_bits: int, seed: int = 0
) -> HammingIndex:
    """Fit an index, adding rotations of the principal components until the code is long enough.

    Recall is measured on worst-case probe pairs: sample vectors and copies rotated to a cosine
    similarity of exactly ``min_cosine``. The index uses the fewest tables that reach ``recall``.
    If the maximum code length allows too few tables, keys are shortened, which enlarges buckets.
    """
    rng = np.random.default_rng(seed)
    mean = sample.mean(axis=0)
    centre = mean / max(1, np.linalg.norm(mean) / _MAX_SHIFT)
    centred = sample - centre
    components = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -_MAX_COMPONENTS:]
    # Probe with held-out vectors, since fitting moves training vectors away from the hyperplanes.
    training = centred[::2] @ components
    held_out = sample[1::2] if len(sample) > 1 else sample
    probes = _generate_probe_pairs(held_out, centred, min_cosine, rng)

    index = HammingIndex(centre, np.empty((len(centre), 0), np.float32))
    while True:
        if (code_bits := index.projection.shape[1]) < _MAX_CODE_BITS:
            normals = _fit_hyperplanes(
                training, components, max(_MIN_CODE_BITS, code_bits), rng
            )
            index = replace(
                index,
                projection=np.hstack([index.projection, normals], dtype=np.float32),
            )
            bit_diffs = index.bits(probes[0]) != index.bits(probes[1])
        else:
            key_bits -= 1
        if num_tables := _count_required_tables(bit_diffs, key_bits, recall):
            distances = bit_diffs.sum(axis=1)
            radius = math.ceil(distances.max() + distances.std())
            return replace(index, key_bits=key_bits, tables=num_tables, radius=radius)


def learn_rotation(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Learn a rotation that aligns the points with the vertices of the binary hypercube.

    Starting from a random rotation, alternate between assigning points to their nearest vertices
    and solving the orthogonal Procrustes problem for the best-fitting rotation.
    """
    rotation = np.linalg.qr(rng.normal(size=(points.shape[1],) * 2)).Q
    for _ in range(_ROTATION_STEPS):
        u, _, vt = np.linalg.svd(points.T @ np.sign(points @ rotation))
        rotation = u @ vt
    return rotation


def _fit_hyperplanes(
    points: np.ndarray,
    components: np.ndarray,
    num_planes: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Return ``num_planes`` hyperplane normals, using as many independent rotations as needed."""
    rotations = [
        learn_rotation(points, rng) for _ in range(0, num_planes, points.shape[1])
    ]
    return components @ np.hstack(rotations)[:, :num_planes]


def _generate_probe_pairs(
    unit_vectors: np.ndarray,
    centred: np.ndarray,
    cosine: float,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """Generate pairs at the given cosine similarity, offset along directions of data variance."""
    anchors = rng.choice(unit_vectors, _PROBES)
    noise = rng.normal(scale=0.5 / math.sqrt(unit_vectors.shape[1]), size=anchors.shape)
    orthogonal = rng.choice(centred, _PROBES) + noise
    orthogonal -= anchors * np.vecdot(orthogonal, anchors)[:, None]
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-12)
    return anchors, cosine * anchors + math.sqrt(1 - cosine**2) * orthogonal


def _count_required_tables(
    bit_diffs: np.ndarray, key_bits: int, recall: float
) -> int | None:
    if not key_bits:
        return 1
    num_tables = bit_diffs.shape[1] // key_bits
    key_diffs = (
        bit_diffs[:, : num_tables * key_bits]
        .reshape(-1, num_tables, key_bits)
        .any(axis=2)
    )
    meets_recall = np.logical_or.accumulate(~key_diffs, axis=1).mean(axis=0) >= recall
    return int(meets_recall.argmax()) + 1 if meets_recall.any() else None
