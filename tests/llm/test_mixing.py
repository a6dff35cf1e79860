"""Tests for balanced sampling with the cube method and the data mixing built on it."""

import random

import numpy as np
import pytest

from tenderlake.llm.cube import fly, run_landing_phase
from tenderlake.llm.mixing import (
    apply_mix,
    named_weights,
    plan_mix,
    round_robin_weights,
)
from tests.llm.corpora import make_documents, make_edge_case_documents
from tests.rows import values


@pytest.mark.parametrize("spread", [0, 1.5])
@pytest.mark.parametrize("units", [1, 3, 40, 3000])
def test_flight_phase_preserves_totals_and_leaves_at_most_two_fractional_units(
    units, spread
):
    rng = np.random.default_rng(units)
    sizes = -np.sort(-rng.lognormal(5, spread, units).round())
    inclusion_probs = rng.random(units)
    flight_probs = fly(inclusion_probs, sizes, rng)
    assert ((flight_probs >= 0) & (flight_probs <= 1)).all() and (
        flight_probs % 1 > 0
    ).sum() <= 2
    assert (flight_probs.sum(), flight_probs @ sizes) == pytest.approx(
        (inclusion_probs.sum(), inclusion_probs @ sizes)
    )
    selection = run_landing_phase(flight_probs, sizes)
    assert (
        set(selection) <= {0, 1}
        and abs((selection - inclusion_probs) @ sizes) <= sizes[0] / 2 + 1e-6
    )


def test_flight_phase_preserves_inclusion_probabilities_in_expectation():
    rng = np.random.default_rng(0)
    sizes = np.array([900.0, 80, 70, 20, 20, 20, 20])
    inclusion_probs = np.linspace(0.2, 0.8, 7)
    outcomes = [fly(inclusion_probs, sizes, rng) for _ in range(1500)]
    assert np.mean(outcomes, axis=0) == pytest.approx(inclusion_probs, abs=0.045)


def test_plan_balances_word_and_document_counts_across_blocks_and_is_deterministic(
    as_if_large,
):
    rng = random.Random(1)
    sources = rng.choices(["hot", "mid", "small"], [6, 3, 1], k=1200)
    docs_df = make_documents(
        (n, "w " * rng.randint(1, 60), None, s) for n, s in enumerate(sources)
    )
    weight_fn = named_weights({"hot": 2, "mid": 2, "small": 1})
    plan_df = plan_mix(docs_df, weight_fn, block_rows=40).drop("key")

    plan_pdf = plan_df.toPandas()
    for name, source_pdf in plan_pdf.groupby("source"):
        target_words = plan_pdf["size"].sum() * (0.2 if name == "small" else 0.4)
        sampling_rate = target_words / source_pdf["size"].sum()
        assert source_pdf.target.to_numpy() == pytest.approx(target_words)
        assert abs(source_pdf.taken.sum() - target_words) <= 30
        assert abs(source_pdf.copies.sum() - sampling_rate * len(source_pdf)) < 2
        assert set(source_pdf.copies) == {int(sampling_rate), int(sampling_rate) + 1}
    assert values(plan_df) == values(
        plan_mix(docs_df.repartition(5), weight_fn, block_rows=40).drop("key")
    )


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    sizes = {"B": 1000, "a": 100, "é": 10, None: 90}
    docs_df = make_documents(
        (n, "w " * size, None, name) for n, (name, size) in enumerate(sizes.items())
    )
    targets = dict(
        values(plan_mix(docs_df, round_robin_weights([1, 2, 3])), "source", "target")
    )
    assert targets == pytest.approx({"B": 600, "a": 300, "é": 30, None: 270})


def test_plans_and_applies_mix_for_each_edge_case_row(spark):
    docs_df = make_edge_case_documents()
    plan_df = plan_mix(docs_df, named_weights({"a": 1, "b": 1, None: 1}))
    rows = values(plan_df, "source", "size", "copies")
    assert rows[:3] == [(None, 0, 0), (None, 0, 0), ("", 0, 0)]
    assert rows[6:] == [("a", 70_000, 1), ("b", 5, 3), ("b", 6, 3)]

    mixed_df = apply_mix(docs_df, plan_df)
    assert mixed_df.dtypes == docs_df.dtypes
    expected_ids = [
        doc_id
        for doc_id, copies in values(plan_df, "doc_id", "copies")
        for _ in range(copies)
    ]
    assert values(mixed_df, "doc_id") == expected_ids


def test_handles_empty_input(spark):
    assert plan_mix(make_documents([]), round_robin_weights([1, 2])).isEmpty()
