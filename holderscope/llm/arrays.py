"""NumPy and Arrow helpers for the code that runs inside tasks."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def flatten_strings(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings end to end, and where each starts, followed by the total."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def unflatten_strings(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The reverse of :func:`flat_bytes`, without copying the bytes."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each item starts if they are laid end to end, followed by the total."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The members of several integer ranges, one range after the other."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices whose sizes, apart from that of their last item, stay below a limit."""
    starts = np.unique(lengths_to_offsets(sizes)[:-1] // limit, return_index=True)[1]
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    )


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, limit: int
) -> Iterator[pa.RecordBatch]:
    """Batches with about ``limit`` bytes in a column, which bounds the arrays made from them."""
    for batch in batches:
        for rows in slice_by_size(np.diff(flatten_strings(batch[column])[1]), limit):
            yield batch[rows]


def columns(rows: pa.RecordBatch | pa.Table, *names: str) -> list[np.ndarray]:
    """The named columns, which must have no nulls."""
    return [rows[name].to_numpy() for name in names]


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], column: str, limit: int
) -> Iterator[tuple[pa.RecordBatch, bool]]:
    """Recut a sorted partition between the groups of a column: rows, and whether they are whole.

    The first and the last group may go on in another partition, and one of more than ``limit``
    rows comes in several parts. Each such part is given on its own, and marked as not whole.
    """
    held, continues = [], True
    for batch in filter(len, batches):
        rows = pa.concat_batches([*held, batch])
        keys = rows[column].to_numpy()
        if last := np.searchsorted(keys, keys[-1]):
            first = np.searchsorted(keys, keys[0], "right") if continues else 0
            parts = (rows[:first], False), (rows[first:last], True)
            yield from (part for part in parts if len(part[0]))
            continues = False
        held = [rows[last:]]
        if len(held[0]) > limit:
            yield held.pop(), False
            continues = True
    yield from ((rows, False) for rows in held)


def merge_spans(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of half-open spans as maximal spans, in order."""
    start, end = np.sort(start), np.sort(end)
    opens = np.ones(len(start), bool)
    opens[1:] = start[1:] > end[:-1]
    return start[opens], end[np.roll(opens, -1)]
