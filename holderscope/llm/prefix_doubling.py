"""Rank the suffixes of a corpus by their leading bytes using distributed prefix doubling.

If all suffixes are ranked by their first h bytes, the pair of ranks at p and p + h ranks them by
their first 2h bytes (Manber and Myers, 1993). Each pass sorts these pairs in Spark, reranks them,
and discards suffixes that have become unique (Dementiev et al., 2008).

Three optimizations keep each pass far below one row per byte:

- The rank of a group of equal prefixes is its minimum position, which is also what deduplication
  needs. Within a repeated passage, position and rank then increase together.
- Rows are therefore run-length encoded: each holds ``length`` consecutive suffixes starting at
  ``position``, with consecutive ranks starting at ``rank``.
- Identical runs in a batch are sorted as one row, with their relative offsets in ``copies``.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holderscope.functions.numbers import or_zero
from holderscope.llm.arrays import (
    lengths_to_offsets,
    columns,
    unflatten_strings,
    flatten_strings,
    concat_ranges,
    split_batches_by_bytes,
    rebatch_by_group,
)
from holderscope.llm.minimizers import doubling_steps, find_minimizer_runs
from holderscope.operators.joins import (
    lookup_join,
    aggregate_by_keys,
    with_group_aggregates,
)
from holderscope.sources.storage import materialize, release_materialized

# A position packs the block number into its high bits and the offset into this many low bits.
OFFSET_BITS = 16
MAX_COPIES = 64
BATCH_BYTES = 2**22
RUN_COLUMNS = ("position", "length", "rank")
RUN_SCHEMA = "position long, length long, rank long, copies array<long>"
RANK_PAIR_SCHEMA = (
    "position long, length long, rank long, next_rank long, copies array<long>"
)

# Run lengths and a key matrix with one row per suffix. Equal keys must receive equal ranks.
SortKeys = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class PrefixDoubling:
    """Tuning parameters for the suffix sort. None of them affects the result."""

    # Number of bytes compared directly in the first pass.
    seed_bytes: int = 32
    # Approximate number of runs from one bucket that a task ranks at a time.
    part_runs: int = 2**14
    # Skewed buckets are split across tasks in ranges of 2 ** spread_bits blocks.
    spread_bits: int = 16

    def rank(self, blocks: DataFrame, prefix_length: int) -> DataFrame:
        """Rank suffixes by their first ``prefix_length`` bytes and return the ranks as runs.

        ``blocks`` must have a ``block`` number and a ``bytes`` column. Suffixes end at the block
        boundary. Suffixes that are too short or known to be unique are omitted.
        """
        width = min(self.seed_bytes, prefix_length)
        runs, materialized_dfs = self._rerank(
            _build_initial_runs(blocks, width),
            lambda rows: _initial_sort_keys(rows, width),
        )
        for offset in doubling_steps(width, prefix_length):
            pairs = materialize(_build_rank_pairs(_explode_copies(runs), offset))
            release_materialized(*materialized_dfs)
            # If the halves first occur ``offset`` apart, the combined prefix first occurs there
            # too, so its rank is unchanged.
            rank_gap = F.col("next_rank") - F.col("rank")
            runs = pairs.filter(rank_gap == offset).select(*RUN_COLUMNS, "copies")
            materialized_dfs = [pairs]
            bucket = F.xxhash64(F.shiftright("rank", OFFSET_BITS), rank_gap)
            unresolved = pairs.filter(rank_gap != offset).withColumn("bucket", bucket)
            if not unresolved.isEmpty():
                reranked, dependencies = self._rerank(unresolved, _pair_sort_keys)
                runs = runs.union(reranked)
                materialized_dfs = materialized_dfs + dependencies
        runs = materialize(_explode_copies(runs))
        release_materialized(*materialized_dfs)
        return runs

    def _rerank(
        self, runs: DataFrame, get_sort_keys: Callable[[pa.RecordBatch], SortKeys]
    ) -> tuple[DataFrame, list[DataFrame]]:
        """Return the reranked runs and the materialized DataFrames they depend on.

        Equal sort keys must be in the same ``bucket``.
        """
        part_runs = self.part_runs

        def rank_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rows, is_complete in rebatch_by_group(batches, "bucket", part_runs):
                yield from _rank_sorted(rows, get_sort_keys(rows), is_complete)

        block_range = F.shiftright("position", OFFSET_BITS + self.spread_bits)
        ranked = materialize(
            runs.repartitionByRange("bucket", block_range)
            .sortWithinPartitions("bucket", "position")
            .mapInArrow(
                rank_partition, f"{RUN_SCHEMA}, bucket long, part long, key binary"
            )
        )
        new_runs = ranked.filter("key IS NULL")
        key_ranks = ranked.filter("key IS NOT NULL")
        has_multiple_parts = F.min("part") < F.max("part")
        split_buckets = materialize(
            aggregate_by_keys(key_ranks, ["bucket"], spread=has_multiple_parts).filter(
                "spread"
            )
        )
        if not split_buckets.isEmpty():
            new_runs = _reconcile_split_buckets(new_runs, key_ranks, split_buckets)
        return new_runs.select(*RUN_COLUMNS, "copies"), [ranked, split_buckets]


def _reconcile_split_buckets(
    runs: DataFrame, key_ranks: DataFrame, split_buckets: DataFrame
) -> DataFrame:
    """Reconcile the independently ranked parts of split buckets using the minimum rank per key."""
    min_ranks = with_group_aggregates(
        lookup_join(key_ranks, split_buckets, ["bucket"], "semi"),
        ["key"],
        first=F.min("rank"),
    )
    corrections = min_ranks.filter("first < rank").selectExpr(
        "part AS part", "rank AS old", "first"
    )
    runs_by_part = (
        lookup_join(runs, split_buckets, ["bucket"], "semi")
        .select("part", *RUN_COLUMNS, "copies")
        .groupBy("part")
    )
    reconciled = runs_by_part.cogroup(corrections.groupBy("part")).applyInArrow(
        _apply_rank_corrections, RUN_SCHEMA
    )
    return (
        lookup_join(runs, split_buckets, ["bucket"], "anti")
        .select(reconciled.columns)
        .union(reconciled)
    )


def _explode_copies(runs: DataFrame) -> DataFrame:
    exploded = runs.select(*RUN_COLUMNS, F.explode_outer("copies").alias("distance"))
    return exploded.withColumn(
        "position", F.col("position") + or_zero("distance")
    ).select(*RUN_COLUMNS)


def _build_initial_runs(blocks: DataFrame, width: int) -> DataFrame:
    """Group suffixes into runs by minimizer; ``bytes`` covers their ``width``-byte prefixes."""

    def extract_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "bytes", BATCH_BYTES):
            data, offsets = flatten_strings(batch["bytes"])
            row_indices, start, run_lengths, bucket = find_minimizer_runs(
                data, offsets, width
            )
            position = (
                (batch["block"].to_numpy()[row_indices] << OFFSET_BITS)
                + start
                - offsets[row_indices]
            )
            byte_lengths = run_lengths + width - 1
            padded = sliding_window_view(np.pad(data, (0, 2 * width)), 2 * width)[start]
            run_bytes = unflatten_strings(
                padded[np.arange(2 * width) < byte_lengths[:, None]],
                lengths_to_offsets(byte_lengths),
            )
            runs = pa.record_batch(
                {"bucket": bucket, "position": position, "bytes": run_bytes}
            )
            yield _deduplicate_runs(runs, run_bytes)

    return blocks.mapInArrow(
        extract_runs, "bucket long, position long, bytes binary, copies array<long>"
    )


def _initial_sort_keys(rows: pa.RecordBatch, width: int) -> SortKeys:
    data, offsets = flatten_strings(rows["bytes"])
    length = np.diff(offsets) - width + 1
    return length, sliding_window_view(data, width)[concat_ranges(offsets[:-1], length)]


def _pair_sort_keys(rows: pa.RecordBatch) -> SortKeys:
    length, *ranks = columns(rows, "length", "rank", "next_rank")
    return length, np.stack([concat_ranges(rank, length) for rank in ranks], axis=1)


def _build_rank_pairs(runs: DataFrame, offset: int) -> DataFrame:
    """Pair each suffix's ``rank`` with the ``next_rank`` found ``offset`` bytes ahead.

    The result is encoded as runs in which both ranks are consecutive.
    """

    def pair_ranks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _ in rebatch_by_group(batches, "block", 2**OFFSET_BITS):
            position, length, rank, _ = _merge_adjacent_runs(
                *columns(rows, *RUN_COLUMNS, "block")
            )
            end = position + length
            rank_delta = rank - position
            boundaries = np.sort(
                np.concatenate([position, end, position - offset, end - offset])
            )
            start, next_start, size = (
                boundaries[:-1],
                boundaries[:-1] + offset,
                np.diff(boundaries),
            )
            run_indices, next_indices = (
                np.searchsorted(position, pos, "right") - 1
                for pos in (start, next_start)
            )
            both_ranked = (
                (size > 0)
                & (run_indices >= 0)
                & (start < end[run_indices])
                & (next_start < end[next_indices])
            )
            pair_columns = [
                start,
                size,
                start + rank_delta[run_indices],
                next_start + rank_delta[next_indices],
            ]
            pair_columns = [values[both_ranked] for values in pair_columns]
            dedup_keys = _rows_to_binary(np.stack(pair_columns[1:], axis=1))
            yield _deduplicate_runs(
                pa.record_batch(pair_columns, [*RUN_COLUMNS, "next_rank"]), dedup_keys
            )

    return (
        runs.withColumn("block", F.shiftright("position", OFFSET_BITS))
        .repartition("block")
        .sortWithinPartitions("position")
        .mapInArrow(pair_ranks, RANK_PAIR_SCHEMA)
    )


def _deduplicate_runs(runs: pa.RecordBatch, dedup_keys: pa.Array) -> pa.RecordBatch:
    """Collapse duplicate runs into their first occurrence. Singletons have null ``copies``."""
    codes = dedup_keys.dictionary_encode().indices.to_numpy()
    position = runs["position"].to_numpy()
    order = np.lexsort((position, codes))
    codes, position = codes[order], position[order]
    index_in_group = np.arange(len(codes)) - np.searchsorted(codes, codes)
    group_starts = np.flatnonzero(index_in_group % MAX_COPIES == 0)
    counts = np.diff(group_starts, append=len(codes))
    distances = (position - np.repeat(position[group_starts], counts))[
        np.repeat(counts > 1, counts)
    ]
    offsets = lengths_to_offsets(np.where(counts > 1, counts, 0))
    copies = pa.ListArray.from_arrays(offsets, distances, mask=pa.array(counts == 1))
    return runs.take(order[group_starts]).append_column("copies", copies)


def _rank_sorted(
    rows: pa.RecordBatch, sort_keys: SortKeys, is_complete: bool
) -> Iterator[pa.RecordBatch]:
    """Rank complete buckets, or rank one partial bucket and also emit its distinct keys."""
    length, keys = sort_keys
    row_indices = np.repeat(np.arange(len(rows)), length)
    position = concat_ranges(rows["position"].to_numpy(), length)
    encoded_keys = _rows_to_binary(keys).dictionary_encode()
    codes = encoded_keys.indices.to_numpy()
    # Dictionary codes follow first-occurrence order, and positions increase within a bucket.
    first_positions = position[np.diff(np.maximum.accumulate(codes), prepend=-1) > 0]
    is_unique = (np.bincount(codes)[codes] == 1) & np.asarray(rows["copies"].is_null())[
        row_indices
    ]
    keep_mask = ~(is_unique & is_complete)
    null_scalar = pa.scalar(None, pa.int64())
    part_labels = (
        [null_scalar, null_scalar]
        if is_complete
        else [rows["bucket"][0], rows["position"][0]]
    )

    def build_batch(
        runs: list[np.ndarray], copies: pa.Array, key: pa.Array
    ) -> pa.RecordBatch:
        label_columns = (pa.repeat(value, len(key)) for value in part_labels)
        names = [*RUN_COLUMNS, "copies", "bucket", "part", "key"]
        return pa.record_batch([*runs, copies, *label_columns, key], names)

    *runs, source_indices = _merge_adjacent_runs(
        position[keep_mask],
        1,
        first_positions[codes[keep_mask]],
        row_indices[keep_mask],
    )
    yield build_batch(
        runs,
        rows["copies"].take(source_indices),
        pa.nulls(len(source_indices), pa.binary()),
    )
    if not is_complete:
        null_copies = pa.nulls(len(first_positions), rows["copies"].type)
        yield build_batch(
            [first_positions, np.ones_like(first_positions), first_positions],
            null_copies,
            encoded_keys.dictionary,
        )


def _apply_rank_corrections(runs: pa.Table, corrections: pa.Table) -> pa.Table:
    """Replace the local ranks in one part of a split bucket with their global ranks."""
    start, length, local_rank = columns(runs, *RUN_COLUMNS)
    old_ranks, new_ranks = columns(corrections.sort_by("old"), "old", "first")
    row_indices = np.repeat(np.arange(len(runs)), length)
    rank = concat_ranges(local_rank, length)
    needs_update = np.isin(rank, old_ranks)
    rank[needs_update] = new_ranks[np.searchsorted(old_ranks, rank[needs_update])]
    *corrected, source_indices = _merge_adjacent_runs(
        concat_ranges(start, length), 1, rank, row_indices
    )
    return pa.table(
        [*corrected, runs["copies"].take(source_indices)],
        names=[*RUN_COLUMNS, "copies"],
    )


def _merge_adjacent_runs(
    position: np.ndarray, length: np.ndarray | int, rank: np.ndarray, source: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge consecutive runs that share a source and are contiguous in both position and rank."""
    end = position + length
    rank_delta = rank - position
    is_start = np.ones(len(position), bool)
    is_start[1:] = (
        (position[1:] != end[:-1]) | (np.diff(rank_delta) != 0) | (np.diff(source) != 0)
    )
    return (
        position[is_start],
        end[np.roll(is_start, -1)] - position[is_start],
        rank[is_start],
        source[is_start],
    )


def _rows_to_binary(matrix: np.ndarray) -> pa.Array:
    width = matrix.shape[1] * matrix.itemsize
    return unflatten_strings(
        matrix.ravel().view(np.uint8), np.arange(len(matrix) + 1) * width
    )
