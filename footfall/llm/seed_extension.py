"""Vectorised steps of substring deduplication: anchor winnowing and seed extension."""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from footfall.llm.words import Words


@dataclass(frozen=True)
class Anchors:
    """Winnowed word n-grams: hashes (`seeds`), positions (`places`) and the windows selecting them.

    The windows of anchor i start at word positions `first_windows[i]` through `last_windows[i]`.
    """

    seeds: np.ndarray
    places: np.ndarray
    first_windows: np.ndarray
    last_windows: np.ndarray


def winnow(words: Words, window: int, seed_words: int) -> Anchors:
    """Select the leftmost n-gram with the minimum hash in each window of words.

    The selection depends only on the window's words, so identical windows have the same anchor at
    the same offset, while a run of adjacent windows shares one anchor.
    """
    hashes = words.gram_hashes(seed_words)
    min_hashes = hashes.copy()
    positions = np.arange(len(hashes))
    ngrams_per_window = window - seed_words + 1
    covered = 1
    while covered < ngrams_per_window:
        step = min(covered, ngrams_per_window - covered)
        right_is_smaller = min_hashes[step:] < min_hashes[:-step]
        positions[:-step] += right_is_smaller * (positions[step:] - positions[:-step])
        min_hashes[:-step] = np.minimum(min_hashes[step:], min_hashes[:-step])
        covered += step

    starts = np.flatnonzero(words.remaining() >= window)
    anchors = positions[starts]
    run_start = np.flatnonzero(np.diff(anchors, prepend=-1))
    run_end = np.flatnonzero(np.diff(anchors, append=-1))
    return Anchors(
        hashes[anchors[run_start]],
        anchors[run_start],
        starts[run_start],
        starts[run_end],
    )


def _align_contexts(
    contexts: Words, offsets: np.ndarray, flank: int, window: int
) -> np.ndarray:
    """Return a row of word codes per context, padded with -1 and anchored at column `flank`."""
    width = flank + window
    padded = np.pad(contexts.codes(), (flank, width))
    rows = sliding_window_view(padded, width)[contexts.bounds[:-1] + offsets]
    positions = np.arange(width) - (flank - offsets)[:, None]
    return np.where(
        (positions >= 0) & (positions < contexts.counts()[:, None]), rows, -1
    )


def _leading_run_length(mask: np.ndarray) -> np.ndarray:
    """Count the leading true values in each row."""
    return np.pad(mask, ((0, 0), (0, 1))).argmin(axis=1)


def extend_seeds(
    seeds: np.ndarray,
    contexts: Words,
    offsets: np.ndarray,
    window: int,
    seed_words: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Find the windows shared by anchor occurrences without an all-pairs comparison.

    Each context contains the windows of one occurrence, with `offsets` words before its anchor. The
    first occurrence of a seed is the pivot, and every other occurrence's match against it is
    extended left and right. Windows inside a match are duplicates. A window that spans a mismatch
    can only match an occurrence with the same word at the same mismatch position, so those
    occurrences are regrouped under an extended seed. This repeats until only pivots remain.

    Returns two boolean matrices: which windows are repeated, and which are the first occurrence of
    their content. Each has one row per context and one column per window start, with the anchor's
    own position in the last column.
    """
    flank = window - seed_words
    codes = _align_contexts(contexts, offsets, flank, window)
    columns = np.arange(flank + 1)
    # Difference arrays: each range adds +1 at its first column and -1 after its last.
    repeated, first_seen = np.zeros((2, len(seeds), flank + 2), np.int32)

    def add_ranges(
        diff: np.ndarray, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> None:
        non_empty = starts <= ends
        np.add.at(diff, (rows[non_empty], starts[non_empty]), 1)
        np.add.at(diff, (rows[non_empty], ends[non_empty] + 1), -1)

    starts = flank - offsets
    ranges = np.stack(
        [seeds, np.arange(len(seeds)), starts, starts + contexts.counts() - window]
    )
    while ranges.size:
        _, pivot_indices, groups = np.unique(
            ranges[0], return_index=True, return_inverse=True
        )
        add_ranges(first_seen, *ranges[1:, pivot_indices])
        non_pivot = pivot_indices[groups] != np.arange(len(groups))
        groups, (rows, starts, ends) = groups[non_pivot], ranges[1:, non_pivot]
        pivots = ranges[1, pivot_indices[groups]]

        matches = codes[rows] == codes[pivots]
        left = flank - 1 - _leading_run_length(matches[:, :flank][:, ::-1])
        right = flank + _leading_run_length(matches[:, flank:])
        shared = np.maximum(starts, left + 1), np.minimum(ends, right - window)
        add_ranges(repeated, rows, *shared)
        add_ranges(repeated, pivots, *shared)

        left_ranges = [groups, left, rows, starts, np.minimum(ends, left)]
        right_ranges = [
            groups,
            right,
            rows,
            np.maximum(shared[0], right - window + 1),
            ends,
        ]
        remaining = np.hstack([left_ranges, right_ranges])
        groups, mismatches, rows, starts, ends = remaining[
            :, remaining[3] <= remaining[4]
        ]
        next_seeds = (groups * codes.shape[1] + mismatches) * codes.size + codes[
            rows, mismatches
        ]
        ranges = np.stack([next_seeds, rows, starts, ends])

    return (
        repeated.cumsum(axis=1)[:, columns] > 0,
        first_seen.cumsum(axis=1)[:, columns] > 0,
    )
