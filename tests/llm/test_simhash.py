"""Tests for SimHash fingerprints and the grid join."""

import random
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

import pytest
import xxhash

from tenderlake.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    find_hamming_links,
    find_simhash_duplicates,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    naive_connected_components,
    make_edge_case_documents,
    random_words,
    words_of,
)
from tests.rows import create_df, values


def to_signed_int64(bits: int) -> int:
    return (bits + 2**63) % 2**64 - 2**63


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def reference_simhash(text: str | None) -> int:
    words = words_of(
        (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    )
    shingles = (
        [words[i : i + 3] for i in range(max(1, len(words) - 2))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return to_signed_int64(
        sum(1 << bit for bit in range(64) if bit_counts[bit] > len(hashes) / 2)
    )


def test_fingerprint_matches_reference_implementation():
    for text in [
        "a",
        "A b",
        "a b c d",
        "É é É é É",
        *(row[1] for row in EDGE_CASE_ROWS),
    ]:
        assert fingerprint((text or "").encode()) == reference_simhash(text)


@pytest.mark.parametrize(
    ("max_distance", "max_per_point"), [(1, 64), (2, 64), (2, 1), (3, 64)]
)
def test_grid_join_components_match_brute_force(spark, max_distance, max_per_point):
    rng = random.Random(max_distance)
    fingerprints = set()
    for centre in [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(80))]:
        for num_flips in (0, rng.randrange(1, 5), rng.randrange(1, 5)):
            fingerprints.add(
                to_signed_int64(
                    centre ^ sum(1 << bit for bit in rng.sample(range(64), num_flips))
                )
            )
    # Set one bit per pair so that distinct fingerprints collide in the two coarser grids.
    for _ in range(40):
        fingerprints.add(
            to_signed_int64(
                sum(rng.choice((1, 2)) << 2 * pair for pair in range(24, 32))
            )
        )

    nodes_df = create_df("node long", [(value,) for value in fingerprints])
    edges = values(find_hamming_links(nodes_df, max_distance, max_per_point))
    expected = [
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= max_distance
    ]
    assert naive_connected_components(
        fingerprints, edges
    ) == naive_connected_components(fingerprints, expected)


def test_transitive_near_duplicates_form_one_component(as_if_large):
    rng = random.Random(7)
    texts = ["a crowd of equal texts"] * 50
    for _ in range(5):
        words = random_words(rng, 600)
        for edit in range(12):
            words[rng.randrange(600)] = f"edit{edit}"
            texts.append(" ".join(words))
    rng.shuffle(texts)
    fingerprints = [reference_simhash(text) for text in texts]
    ids = range(len(texts))
    edges = [
        (a, b)
        for a, b in combinations(ids, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 2
    ]
    component_ids = naive_connected_components(ids, edges)
    assert any(
        hamming_distance(fingerprints[doc_id], fingerprints[component_ids[doc_id]]) > 2
        for doc_id in ids
    )

    result_df = find_simhash_duplicates(make_documents(enumerate(texts)))
    assert values(result_df) == [
        (doc_id, fingerprints[doc_id], component_ids[doc_id]) for doc_id in ids
    ]


def test_edge_case_rows(spark):
    assert values(
        find_simhash_duplicates(make_edge_case_documents()), "doc_id", "component_id"
    ) == [
        (None, None),
        (None, 1),
        (-(2**63), -(2**63)),
        *[(doc_id, 1) for doc_id in (1, 2, 3)],
        *[(4, 4)] * 3,
    ]


def test_drop_near_duplicates_keeps_one_full_row_per_component(spark):
    deduped_df = drop_near_duplicates(make_edge_case_documents())
    assert deduped_df.dtypes == make_edge_case_documents().dtypes
    assert values(deduped_df, "doc_id") == [None, -(2**63), 1, 4, 4]


def test_empty_input(spark):
    assert find_simhash_duplicates(make_documents([])).isEmpty()
