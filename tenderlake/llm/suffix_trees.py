"""Task-level duplicate detection: select suffixes and search their subtree.

The suffix tree is sparse. Of the suffixes that start inside a window of words, it stores only the
one with the lowest prefix hash, the window's *anchor* (its minimizer). Identical windows have
their anchors at the same offset, so they fall under the same tree node and also match on the words
before the anchor. Consecutive windows usually share an anchor and are grouped into one *run*.
"""

import zlib
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_32_BITS_MASK = np.uint64(2**32 - 1)


def build_anchored_runs(
    texts: list[bytes], window: int, prefix_words: int
) -> dict[str, np.ndarray]:
    """Group the windows of each text into runs that share an anchor.

    A run covers ``windows`` windows beginning at word ``start`` of text ``row``. Its anchor is
    ``lead`` words after ``start``, and ``prefix`` hashes the ``prefix_words`` words at the anchor.
    """
    word_lists = [text.split() for text in texts]
    lengths = np.fromiter(map(len, word_lists), np.int64)
    text_starts = np.cumsum(lengths) - lengths
    word_hashes = np.fromiter(
        map(zlib.crc32, chain(*word_lists, [b""] * window)), np.uint64
    )
    prefix_hashes = np.zeros(len(word_hashes) - prefix_words + 1, np.uint64)
    for shift in range(prefix_words):
        prefix_hashes += word_hashes[shift : shift + len(prefix_hashes)]
        prefix_hashes *= _HASH_MULTIPLIER

    # Pack the position into the low 32 bits so the minimum gives the argmin (leftmost on ties).
    minimizers = prefix_hashes & ~_LOW_32_BITS_MASK | np.arange(
        len(prefix_hashes), dtype=np.uint64
    )
    covered = 1
    n_candidates = window - prefix_words + 1
    while step := min(covered, n_candidates - covered):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        covered += step

    row = np.repeat(np.arange(len(texts)), lengths)
    window_starts = np.flatnonzero(
        np.arange(len(row)) + window <= (text_starts + lengths)[row]
    )
    anchors = (minimizers[window_starts] & _LOW_32_BITS_MASK).astype(np.int64)
    run_boundaries = np.flatnonzero(np.diff(anchors, prepend=-1))
    run_starts = window_starts[run_boundaries]
    return {
        "row": row[run_starts],
        "start": (run_starts - text_starts[row[run_starts]]).astype(np.int32),
        "windows": np.diff(run_boundaries, append=len(window_starts)).astype(np.int32),
        "lead": (anchors[run_boundaries] - run_starts).astype(np.int32),
        "prefix": prefix_hashes[anchors[run_boundaries]].view(np.int64),
    }


class SuffixTree:
    """A compacted trie of paths, stored as sorted leaves and a longest common prefix array."""

    def __init__(self, paths: np.ndarray):
        self._leaves = np.argsort(paths.view(f"V{paths[0].nbytes}").ravel())
        differs = paths[self._leaves[1:]] != paths[self._leaves[:-1]]
        self._fork_depths = np.where(
            differs.any(axis=1), differs.argmax(axis=1), paths.shape[1]
        )

    def nodes(self, depth: int) -> np.ndarray:
        """Return the id of each path's shallowest node that is at least ``depth`` words deep."""
        node_ids = np.zeros(len(self._leaves), np.int64)
        node_ids[self._leaves[1:]] = np.cumsum(self._fork_depths < depth)
        return node_ids


def search_subtrees(runs: pa.Table, window: int, next_prefix_words: int) -> pa.Table:
    """Return runs of windows that also occur under a smaller ``owner``, plus unresolved runs.

    If a prefix was salted into several ``parts``, a window that first occurs here may still have
    a duplicate in another bucket. These unresolved windows are re-anchored with prefixes of
    ``next_prefix_words`` words, and only their runs have an ``excerpt``.
    """
    is_duplicate = _find_duplicate_windows(runs, window)
    is_window = np.arange(window) < runs["windows"].to_numpy()[:, None]
    is_unresolved = is_window & ~is_duplicate & (runs["parts"].to_numpy()[:, None] > 1)

    def mask_to_ranges(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rows = np.flatnonzero(mask.any(axis=1))
        offsets = mask[rows].argmax(axis=1)
        return rows, offsets, window - mask[rows, ::-1].argmax(axis=1) - offsets

    def slice_excerpts(
        rows: np.ndarray, offsets: np.ndarray, n_windows: np.ndarray
    ) -> list[bytes]:
        slices = zip(
            runs["excerpt"].take(rows).to_pylist(),
            offsets,
            offsets + n_windows + window - 1,
        )
        return [b" ".join(excerpt.split()[start:end]) for excerpt, start, end in slices]

    def build_run_table(
        rows: np.ndarray, offsets: np.ndarray, n_windows: np.ndarray, **extra_cols
    ) -> pa.Table:
        start = runs["start"].to_numpy()[rows] + offsets
        doc_keys = {name: runs[name].take(rows) for name in ("owner", "content")}
        return pa.table(
            dict(
                doc_keys,
                start=np.int32(start),
                windows=np.int32(n_windows),
                **extra_cols,
            )
        )

    rows, offsets, n_windows = mask_to_ranges(is_unresolved)
    new_runs = build_anchored_runs(
        slice_excerpts(rows, offsets, n_windows), window, next_prefix_words
    )
    ranges = (
        rows[new_runs["row"]],
        offsets[new_runs["row"]] + new_runs["start"],
        new_runs["windows"],
    )
    excerpts = pa.array(slice_excerpts(*ranges), pa.binary())
    unresolved = build_run_table(
        *ranges, lead=new_runs["lead"], prefix=new_runs["prefix"], excerpt=excerpts
    )
    # All windows in a run overlap at its anchor, so the duplicates form one contiguous span.
    return pa.concat_tables(
        [unresolved, build_run_table(*mask_to_ranges(is_duplicate))],
        promote_options="default",
    )


def _find_duplicate_windows(runs: pa.Table, window: int) -> np.ndarray:
    """Return a (run, window) mask of the windows that also occur under a smaller owner.

    The suffixes under an internal node share a right-maximal repeat. A second tree, built from the
    words before the anchors, extends it to the left, and it is a duplicate if the two depths add
    up to the window length. The words themselves are compared, not their hashes.
    """
    words = pc.split_pattern(runs["excerpt"].combine_chunks(), " ")
    word_ids = words.values.dictionary_encode().indices.to_numpy()
    offsets = words.offsets.to_numpy()
    owner, lead, n_windows = (
        runs[name].to_numpy() for name in ("owner", "lead", "windows")
    )

    def build_paths(steps: np.ndarray) -> np.ndarray:
        positions = (offsets[:-1] + lead)[:, None] + steps
        in_bounds = (positions >= offsets[:-1, None]) & (positions < offsets[1:, None])
        return np.where(in_bounds, word_ids.take(positions, mode="clip"), -1)

    forward_tree = SuffixTree(build_paths(np.arange(window)))
    backward_tree = SuffixTree(build_paths(-1 - np.arange(lead.max() + 1)))
    is_duplicate = np.zeros((len(runs), window), bool)
    for n_before in range(lead.max() + 1):
        rows = np.flatnonzero((n_before <= lead) & (lead - n_before < n_windows))
        nodes = (
            forward_tree.nodes(window - n_before)[rows] * len(runs)
            + backward_tree.nodes(n_before)[rows]
        )
        _, group_ids = np.unique(nodes, return_inverse=True)
        min_owners = np.full(len(rows), owner.max())
        np.minimum.at(min_owners, group_ids, owner[rows])
        is_duplicate[rows, lead[rows] - n_before] = owner[rows] > min_owners[group_ids]
    return is_duplicate
