"""Exact substring deduplication: remove byte sequences that occur earlier in the corpus.

The goal follows Lee et al. (2022), "Deduplicating training data makes language models better".
Suffixes are ranked by prefix doubling, and a suffix whose rank differs from its position starts a
duplicate. Hashes never determine a match; they only prune provably unique text before the sort.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holderscope.llm.arrays import (
    flatten_strings,
    merge_spans,
    concat_ranges,
    split_batches_by_bytes,
)
from holderscope.llm.documents import (
    DOC_KEY_COLUMNS,
    with_document_key,
    restore_input_columns,
    text_or_empty,
)
from holderscope.llm.minimizers import MAX_WINDOW, find_minimizer_runs
from holderscope.llm.prefix_doubling import OFFSET_BITS, PrefixDoubling
from holderscope.operators.joins import lookup_join, shuffle_join, aggregate_by_keys
from holderscope.operators.ranking import add_global_row_number
from holderscope.sources.storage import materialize, release_materialized

# Long spans are ranked in overlapping blocks so that a single document cannot overload a task.
BLOCK_WINDOWS = 2 ** (OFFSET_BITS - 1)
BATCH_BYTES = 2**23
SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
DEDUPED_TEXT_SCHEMA = (
    "struct<kept: binary, spans: array<struct<start: long, end: long>>>"
)


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = 100,
    suffix_ranker: PrefixDoubling = PrefixDoubling(),
) -> DataFrame:
    """Remove every byte covered by a substring of length ``min_bytes`` that also occurs earlier.

    An earlier occurrence has a smaller ``doc_id``, or a smaller offset in the same text, where the
    two may overlap. Matches are found in the original input and never span documents.

    Adds ``n_bytes``, ``n_removed``, the merged ``removed_spans`` as byte offsets, and
    ``kept_bytes``. ``text`` is replaced by the remaining text, with a Unicode replacement character
    wherever a removal splits a character. Null texts are treated as empty, so nothing is removed
    from them. Texts may be of any length. See :mod:`holderscope.llm.documents` for the handling of
    ids, duplicate rows and other columns.
    """
    if not 0 < min_bytes <= MAX_WINDOW:
        raise ValueError(f"min_bytes must be from 1 to {MAX_WINDOW}, not {min_bytes}")
    keyed_docs = with_document_key(docs)
    content = text_or_empty().cast("binary")
    texts = keyed_docs.select(*DOC_KEY_COLUMNS, content.alias("bytes"))
    candidate_blocks = materialize(
        _build_candidate_blocks(_find_candidate_windows(texts, min_bytes), min_bytes)
    )
    block_spans = add_global_row_number(
        candidate_blocks, [*DOC_KEY_COLUMNS, "start"], "block"
    )
    blocks = materialize(_extract_block_bytes(texts, block_spans))
    ranks = suffix_ranker.rank(blocks, min_bytes)

    block_id = F.shiftright("position", OFFSET_BITS)
    duplicates = ranks.filter("rank < position").withColumn("block", block_id)
    start = F.col("start") + F.col("position") % 2**OFFSET_BITS
    span = F.struct(
        start.alias("start"), (start + F.col("length") + min_bytes - 1).alias("end")
    )
    duplicate_spans = aggregate_by_keys(
        lookup_join(duplicates, block_spans, ["block"], "inner"),
        DOC_KEY_COLUMNS,
        spans=F.collect_list(span),
    )
    duplicate_spans = materialize(duplicate_spans)
    release_materialized(candidate_blocks, blocks, ranks)

    dedup_result = F.arrow_udf(_remove_spans, DEDUPED_TEXT_SCHEMA)(
        F.when(F.isnotnull("spans"), content), "spans"
    )
    kept_bytes = F.coalesce("cut.kept", content)
    return restore_input_columns(
        shuffle_join(keyed_docs, duplicate_spans, DOC_KEY_COLUMNS, "left").withColumn(
            "cut", dedup_result
        ),
        text=F.make_valid_utf8(kept_bytes.cast("string")),
        n_bytes=F.length(content).cast("long"),
        n_removed=(F.length(content) - F.length(kept_bytes)).cast("long"),
        removed_spans=F.col("cut.spans"),
        kept_bytes=kept_bytes,
    )


def _find_candidate_windows(texts: DataFrame, window_size: int) -> DataFrame:
    """Find runs of windows whose minimizer occurs more than once. Only these can be duplicates."""

    def extract_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "bytes", BATCH_BYTES):
            data, offsets = flatten_strings(batch["bytes"])
            row_idx, starts, run_lengths, minimizers = find_minimizer_runs(
                data, offsets, window_size
            )
            _, first_idx, counts = np.unique(
                minimizers, return_index=True, return_counts=True
            )
            # Only the first occurrence in a batch is partitioned by its minimizer. The rest are
            # already known to repeat, so their keys are salted to avoid skew.
            partition_keys = minimizers + starts + 1
            is_repeated = np.ones(len(row_idx), bool)
            partition_keys[first_idx], is_repeated[first_idx] = (
                minimizers[first_idx],
                counts > 1,
            )
            packed_runs = (starts - offsets[row_idx]) << OFFSET_BITS | run_lengths
            doc_keys = [batch[name].take(row_idx) for name in DOC_KEY_COLUMNS]
            yield pa.record_batch(
                [*doc_keys, packed_runs, partition_keys, is_repeated],
                [*DOC_KEY_COLUMNS, "run", "route", "repeated"],
            )

    # Sort the input so that a retried task produces the same batches and partition keys.
    runs = texts.sortWithinPartitions(*DOC_KEY_COLUMNS).mapInArrow(
        extract_runs, "id long, variant int, run long, route long, repeated boolean"
    )
    runs_with_counts = runs.withColumn(
        "copies", F.count("*").over(Window.partitionBy("route"))
    )
    return runs_with_counts.filter("repeated OR copies > 1").select(
        *DOC_KEY_COLUMNS, "run"
    )


def _build_candidate_blocks(candidates: DataFrame, window_size: int) -> DataFrame:
    """Return ``start`` and ``end`` offsets of blocks that hold each candidate window exactly once."""

    def split_into_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            run_offsets, run_lengths = np.divmod(
                batch["runs"].flatten().to_numpy(), 2**OFFSET_BITS
            )
            run_starts = (
                pc.list_parent_indices(batch["runs"]).to_numpy() << 32
            ) + run_offsets
            span_starts, span_ends = merge_spans(
                run_starts, run_starts + run_lengths + window_size - 1
            )
            n_blocks = -(-(span_ends - span_starts - window_size + 1) // BLOCK_WINDOWS)
            starts = (
                np.repeat(span_starts, n_blocks)
                + concat_ranges(np.zeros_like(n_blocks), n_blocks) * BLOCK_WINDOWS
            )
            ends = np.minimum(
                starts + BLOCK_WINDOWS + window_size - 1, np.repeat(span_ends, n_blocks)
            )
            doc_keys = [batch[name].take(starts >> 32) for name in DOC_KEY_COLUMNS]
            yield pa.record_batch(
                [*doc_keys, starts % 2**32, ends % 2**32],
                [*DOC_KEY_COLUMNS, "start", "end"],
            )

    runs_by_doc = aggregate_by_keys(
        candidates, DOC_KEY_COLUMNS, runs=F.collect_set("run")
    )
    return runs_by_doc.mapInArrow(
        split_into_blocks, "id long, variant int, start long, end long"
    )


def _extract_block_bytes(texts: DataFrame, block_spans: DataFrame) -> DataFrame:
    def slice_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = flatten_strings(batch["bytes"])
            doc_offsets = offsets[pc.list_parent_indices(batch["places"]).to_numpy()]
            block_ids, starts, ends = batch["places"].flatten().flatten()
            spans = zip(doc_offsets + starts.to_numpy(), doc_offsets + ends.to_numpy())
            block_bytes = pa.array(
                (data[start:end].tobytes() for start, end in spans), pa.binary()
            )
            yield pa.record_batch({"block": block_ids, "bytes": block_bytes})

    spans_by_doc = aggregate_by_keys(
        block_spans,
        DOC_KEY_COLUMNS,
        places=F.collect_list(F.struct("block", "start", "end")),
    )
    texts_with_spans = texts.dropDuplicates(list(DOC_KEY_COLUMNS)).join(
        spans_by_doc.hint("merge"), list(DOC_KEY_COLUMNS)
    )
    return texts_with_spans.select("bytes", "places").mapInArrow(
        slice_blocks, "block long, bytes binary"
    )


def _remove_spans(texts: pa.Array, covered: pa.Array) -> pa.Array:
    """Remove the ``covered`` spans from each text; return the remaining bytes and merged spans."""
    kept_bytes = [None] * len(texts)
    merged_spans = [[]] * len(texts)
    for row_idx in np.flatnonzero(texts.is_valid()):
        starts, ends = merge_spans(
            *(field.to_numpy() for field in covered[row_idx].values.flatten())
        )
        text = texts[row_idx].as_py()
        kept_bytes[row_idx] = b"".join(
            text[start:end] for start, end in zip([0, *ends], [*starts, len(text)])
        )
        merged_spans[row_idx] = list(zip(starts.tolist(), ends.tolist()))
    fields = [pa.array(kept_bytes, pa.binary()), pa.array(merged_spans, SPANS_TYPE)]
    return pa.StructArray.from_arrays(fields, ["kept", "spans"])
