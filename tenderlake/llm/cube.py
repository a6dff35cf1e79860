"""The cube method of balanced sampling (Deville and Tillé, 2004) for two constraints.

The units' inclusion probabilities form a point in the unit cube, and a sample is one of its
vertices. The flight phase is a random walk towards a vertex within the null space of the
constraints, which preserves the expected number of units and their expected total size. It ends
when at most two probabilities are fractional, and the landing phase rounds those.
"""

from itertools import product

import numpy as np

CONSTRAINTS = 2

_TARGETED_STEPS = 200
_MAX_FLIGHTS = 8
_ROUNDING_TOLERANCE = 1e-9


def draw(
    chances: np.ndarray, sizes: np.ndarray, random: np.random.Generator
) -> np.ndarray:
    """Draw a balanced sample by running the flight and landing phases.

    With few units, a very large one can stay fractional and cause a large rounding error. The
    draw is therefore retried if it misses the total size by more than the mean unit size.
    """
    samples_by_error = {}
    for _ in range(_MAX_FLIGHTS):
        sample = run_landing_phase(fly(chances, sizes, random), sizes)
        samples_by_error[abs((sample - chances) @ sizes)] = sample
        if min(samples_by_error) <= sizes.mean():
            break
    return samples_by_error[min(samples_by_error)]


def fly(
    chances: np.ndarray, sizes: np.ndarray, random: np.random.Generator
) -> np.ndarray:
    """Run the flight phase until at most two inclusion probabilities are fractional.

    Units must be sorted by descending size. Each unit's expected outcome equals its input
    probability.
    """
    chances = chances.copy()
    # Balance the largest unit against the rest first, leaving small units for the landing phase.
    for _ in range(_TARGETED_STEPS):
        indices = _find_fractional_indices(chances)
        if len(indices) <= CONSTRAINTS or sizes[indices[1]] == sizes[indices[-1]]:
            break
        direction = _compute_null_space_direction(chances[indices], sizes[indices])
        chances[indices] = _take_random_step(
            chances[indices][None], direction[None], random
        )[0]
    # Any three units have a nontrivial null space, so each triple can resolve one of its units.
    while len(indices := _find_fractional_indices(chances)) > CONSTRAINTS:
        triples = indices[: len(indices) // 3 * 3].reshape(-1, 3)
        directions = np.cross(sizes[triples], np.ones(3))
        directions[~directions.any(axis=1)] = (1, -1, 0)
        chances[triples] = _take_random_step(chances[triples], directions, random)
    return chances


def run_landing_phase(chances: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Round the fractional probabilities to minimize the error in total size, then in count."""
    indices = _find_fractional_indices(chances)

    def compute_rounding_errors(vertex: tuple) -> tuple[float, float]:
        error = np.array(vertex) - chances[indices]
        return abs(error @ sizes[indices]), abs(error.sum())

    sample = chances.copy()
    sample[indices] = min(
        product((0, 1), repeat=len(indices)), key=compute_rounding_errors
    )
    return sample


def _find_fractional_indices(chances: np.ndarray) -> np.ndarray:
    return np.flatnonzero((chances > 0) & (chances < 1))


def _compute_null_space_direction(chances: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the null-space direction that raises the first unit and changes the others least."""
    variances = chances[1:] * (1 - chances[1:])
    centred_sizes = sizes - np.average(sizes[1:], weights=variances)
    coefficients = 1 / variances.sum() + centred_sizes[0] * centred_sizes[1:] / np.sum(
        variances * centred_sizes[1:] ** 2
    )
    return np.concatenate([[1], -variances * coefficients])


def _take_random_step(
    chances: np.ndarray, directions: np.ndarray, random: np.random.Generator
) -> np.ndarray:
    """Move each row forward or backward to a face of the cube, with zero expected displacement."""
    with np.errstate(divide="ignore"):
        max_forward = (
            np.where(directions > 0, 1 - chances, chances) / abs(directions)
        ).min(axis=1)
        max_backward = (
            np.where(directions > 0, chances, 1 - chances) / abs(directions)
        ).min(axis=1)
    step = np.where(
        random.random(len(chances)) * (max_forward + max_backward) < max_backward,
        max_forward,
        -max_backward,
    )
    updated = chances + step[:, None] * directions
    return np.where(
        abs(updated - updated.round()) < _ROUNDING_TOLERANCE, updated.round(), updated
    )
