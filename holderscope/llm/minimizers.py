"""Minimizers: fingerprints shared by identical text windows and by most adjacent windows.

A window's minimizer is its short substring with the smallest hash (Schleimer, Wilkerson and
Aiken, 2003, "Winnowing"). Identical windows always have the same minimizer, and a whole run of
consecutive windows can be shuffled as one row.
"""

from collections.abc import Iterator

import numpy as np

HASH_MULTIPLIER = 0x9E3779B97F4A7C15
# Scan text in slices that fit in the CPU cache and whose offsets fit in 16 bits.
SLICE_WINDOWS = 2**15
MAX_WINDOW = 2**14


def find_minimizer_runs(
    data: np.ndarray, offsets: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Group the windows of concatenated texts into runs that share a minimizer.

    Returns, per run, the text index, the offset of the first window in ``data``, the window count
    and the minimizer's 64-bit hash. Each window in a run contains the minimizer at a different
    offset, so the windows within a run are all distinct.
    """
    num_windows = len(data) - window + 1
    if num_windows <= 0:
        return tuple(np.zeros((4, 0), np.int64))
    slices = (
        _find_slice_runs(data, offset, window)
        for offset in range(0, num_windows, SLICE_WINDOWS)
    )
    change_points, positions, hashes = map(np.concatenate, zip(*slices))
    is_new_run = np.diff(positions, prepend=-1) != 0
    change_points = change_points[is_new_run]
    hashes = hashes[is_new_run]
    start = np.sort(np.concatenate([change_points, offsets[offsets < num_windows]]))
    text_index = np.searchsorted(offsets, start, "right") - 1
    count = (
        np.minimum(
            np.append(start[1:], num_windows), offsets[text_index + 1] - window + 1
        )
        - start
    )
    text_index, start, count = (
        values[count > 0] for values in (text_index, start, count)
    )
    return (
        text_index,
        start,
        count,
        hashes[np.searchsorted(change_points, start, "right") - 1].view(np.int64),
    )


def _find_slice_runs(
    data: np.ndarray, offset: int, window: int
) -> tuple[np.ndarray, ...]:
    """Return the start offset, minimizer position and minimizer hash of each run in one slice."""
    ngram_size = max(3 * window // 8, 1)
    hashes = data[offset : offset + SLICE_WINDOWS + window - 1].astype(np.uint64)
    for step in doubling_steps(1, ngram_size):
        hashes = (
            hashes[:-step] * np.uint64(pow(HASH_MULTIPLIER, step, 2**64))
            + hashes[step:]
        )
    hashes *= np.uint64(HASH_MULTIPLIER)
    minima = (hashes >> 48).astype(np.uint32) << 16 | np.arange(
        len(hashes), dtype=np.uint32
    )
    for step in doubling_steps(1, window - ngram_size + 1):
        minima = np.minimum(minima[:-step], minima[step:])
    change_points = np.append(0, np.flatnonzero(minima[1:] != minima[:-1]) + 1)
    positions = (minima[change_points] & 0xFFFF).astype(np.int64)
    return offset + change_points, offset + positions, hashes[positions]


def doubling_steps(width: int, target: int) -> Iterator[int]:
    """Yield the increments that grow ``width`` to ``target``, at most doubling it each step."""
    while width < target:
        yield (step := min(width, target - width))
        width += step
