"""Tests for embedding-based near-duplicate detection."""

import math

import numpy as np
import pytest

from tenderlake.llm.embeddings import find_embedding_duplicates
from tenderlake.llm.quantisation import fit_index, learn_rotation
from tests.llm.corpora import naive_connected_components, with_conflicting_columns
from tests.rows import create_df, values

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_to_cosines(
    unit_vectors: np.ndarray, cosines: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal = l2_normalize(
        orthogonal - unit_vectors * np.vecdot(orthogonal, unit_vectors)[:, None]
    )
    return (
        cosines[:, None] * unit_vectors + np.sqrt(1 - cosines**2)[:, None] * orthogonal
    )


def actual_and_expected_duplicates(
    vectors: np.ndarray, **kwargs
) -> tuple[list[tuple], np.ndarray]:
    vectors = vectors.astype(np.float32).astype(float)
    adjacency = l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.9
    np.fill_diagonal(adjacency, False)
    vectors_df = create_df(VECTOR_SCHEMA, list(enumerate(vectors.tolist())))
    return values(find_embedding_duplicates(vectors_df, **kwargs)), adjacency


def test_learned_rotation_is_orthogonal_and_improves_quantisation():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(2000, 8)) * np.arange(1, 9)
    rotation = learn_rotation(points, rng)
    assert np.allclose(rotation @ rotation.T, np.eye(8))
    assert abs(points @ rotation).sum() > 1.1 * abs(points).sum()


def test_hash_bits_are_balanced_for_data_with_nonzero_mean():
    sample = l2_normalize(np.random.default_rng(0).normal(0.5, 1, size=(2000, 32)))
    bit_means = fit_index(sample, 0.9, 0.99, key_bits=8).bits(sample).mean(axis=0)
    assert abs(bit_means - 0.5).max() < 0.08


@pytest.mark.parametrize(("dimension", "lean"), [(64, 0), (300, 0.7)])
def test_high_recall_and_no_false_positives_near_threshold(spark, dimension, lean):
    rng = np.random.default_rng(3)
    base_vectors = l2_normalize(rng.normal(lean, 1, size=(1500, dimension)))
    rotated_vectors = rotate_to_cosines(
        base_vectors, rng.uniform(0.895, 0.91, len(base_vectors)), rng
    )
    actual, adjacency = actual_and_expected_duplicates(
        np.vstack([base_vectors, 3 * rotated_vectors]), sample_rows=1000
    )
    n_links = np.array([row[1] for row in actual])
    assert (n_links <= adjacency.sum(axis=1)).all()
    assert n_links.sum() >= 0.97 * adjacency.sum() > 1500


@pytest.mark.parametrize("sample_rows", [4000, 10], ids=["hubs", "blocks"])
def test_link_counts_are_exact_for_dense_clusters(as_if_large, sample_rows):
    rng = np.random.default_rng(5)
    centre = l2_normalize(rng.normal(size=(1, 64)))
    cluster = rotate_to_cosines(
        centre.repeat(150, axis=0), rng.uniform(0.96, 1, 150), rng
    )
    background = l2_normalize(rng.normal(size=(200, 64)))
    vectors = rng.permutation(
        np.vstack([cluster, cluster[:20], background, background[:1].repeat(90, 0)])
    )
    actual, adjacency = actual_and_expected_duplicates(
        vectors, recall=0.9995, sample_rows=sample_rows, block_rows=32
    )
    labels = naive_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    assert actual == [
        (n, adjacency[n].sum(), labels[n], n == labels[n]) for n in range(len(vectors))
    ]


def test_transitively_linked_vectors_form_one_cluster(spark):
    angles = np.radians([0, 20, 40, 60, 100, 200])
    actual, _ = actual_and_expected_duplicates(
        np.column_stack([np.cos(angles), np.sin(angles)])
    )
    assert [row[1:3] for row in actual] == [
        (1, 0),
        (2, 0),
        (2, 0),
        (1, 0),
        (0, 4),
        (0, 5),
    ]


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    valid_rows = [
        (10, [1e300, 0.0]),
        (11, [1e-300]),
        (11, [1e-300]),
        (None, [1.0, 0.1]),
        (None, [-1.0]),
    ]
    vectors_df = create_df(
        "vec_id long, embedding array<double>",
        [*enumerate(invalid_vectors), *valid_rows],
    )
    assert values(find_embedding_duplicates(with_conflicting_columns(vectors_df))) == [
        (None, 0, None, True),
        (None, 3, 10, False),
        *[(vec_id, 0, vec_id, True) for vec_id in range(len(invalid_vectors))],
        (10, 3, 10, True),
        *[(11, 3, 10, False)] * 2,
    ]


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [2.0])]])
def test_handles_empty_and_single_row_input(spark, rows):
    assert values(find_embedding_duplicates(create_df(VECTOR_SCHEMA, rows))) == [
        (1, 0, 1, True)
    ] * len(rows)
