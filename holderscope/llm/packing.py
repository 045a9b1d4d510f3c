"""Pack documents into training sequences using best-fit decreasing bin packing.

Implements Ding et al. (2024), "Fewer truncations improve language modeling". A document is split
only if it exceeds the sequence length. The three steps are :func:`tokenize_and_chunk`,
:func:`pack_pieces` and :func:`assemble_sequences`.
"""

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holderscope.llm.arrays import (
    lengths_to_offsets,
    unflatten_strings,
    flatten_strings,
    concat_ranges,
    split_batches_by_bytes,
)
from holderscope.llm.documents import (
    select_id_and_text,
    restore_input_columns,
    prefix_input_columns,
)
from holderscope.llm.pretokens import BATCH_BYTES, PreTokenLookup, load_tokenizer
from holderscope.operators.joins import lookup_join, aggregate_by_keys
from holderscope.operators.ranking import add_global_row_number
from holderscope.sources.storage import materialize

TOKEN_ID_BYTES = 4
PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"


def tokenize_and_chunk(
    docs: DataFrame,
    max_seq_len: int,
    tokenizer_path: str | None = None,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each row, append ``eos_id``, and split into full-length chunks and a remainder.

    Each chunk has ``doc_id``, ``start`` (its token offset in the document), ``length``,
    ``doc_tokens`` and ``ids`` (little-endian 32-bit integers). A null or empty text yields only
    the EOS token. Each row is treated as a separate document, even if its ID is null or
    duplicated. Other columns are ignored.
    """
    tokenizer = load_tokenizer(tokenizer_path)
    # Use only the per-worker caches, so the texts are scanned just once.
    encoder = PreTokenLookup(
        docs.sparkSession, tokenizer, _serialize_token_ids, object, table_slots=1
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", BATCH_BYTES):
            encoded, piece_indices, piece_offsets = encoder.resolve(batch["text"])
            data, byte_offsets = flatten_strings(
                pa.array(encoded, pa.large_binary()).take(piece_indices)
            )
            token_offsets = byte_offsets[piece_offsets] // TOKEN_ID_BYTES
            ids = np.insert(data.view("<u4"), token_offsets[1:], eos_id)
            token_counts = np.diff(token_offsets) + 1
            chunk_counts = -(-token_counts // max_seq_len)
            row_indices = np.repeat(np.arange(len(batch)), chunk_counts)
            start = (
                concat_ranges(np.zeros_like(chunk_counts), chunk_counts) * max_seq_len
            )
            length = np.minimum(token_counts[row_indices] - start, max_seq_len)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "start": start,
                    "length": length,
                    "doc_tokens": token_counts[row_indices],
                    "ids": unflatten_strings(
                        ids.view(np.uint8), lengths_to_offsets(length) * TOKEN_ID_BYTES
                    ),
                }
            )

    return select_id_and_text(docs).mapInArrow(tokenize_partition, PIECE_SCHEMA)


def pack_pieces(
    chunks: DataFrame, max_seq_len: int, pool_size: int = 8192
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` in that sequence, contiguous from 0.

    Chunks are randomly assigned to fixed-size pools of ``pool_size`` to avoid skew from large
    sources or long documents, and each pool is packed longest chunk first. This step shuffles only
    the lengths. Ties are broken by the random assignment order, which is independent of the
    partitioning. Sequence IDs have gaps between pools.
    """
    indexed_chunks = materialize(
        prefix_input_columns(chunks).withColumn(
            "piece", F.monotonically_increasing_id()
        )
    )
    shuffle_key = F.xxhash64("input_doc_id", "input_start")
    lengths = indexed_chunks.select(shuffle_key, "input_length", "piece").toDF(
        "lot", "length", "piece"
    )
    shuffled = add_global_row_number(lengths, lengths.columns, "place")

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by([("length", "descending"), ("place", "ascending")])
        bin_ids, offsets = np.array(
            pack_best_fit(pool["length"].to_pylist(), max_seq_len)
        ).T
        first_id = pool["pool"][0].as_py() * pool_size
        return pa.table(
            {"piece": pool["piece"], "sequence": first_id + bin_ids, "offset": offsets}
        )

    pools = shuffled.withColumn("pool", F.expr(f"(place - 1) div {pool_size}")).groupBy(
        "pool"
    )
    assignments = pools.applyInArrow(
        pack_pool, "piece long, sequence long, offset long"
    )
    packed_chunks = lookup_join(indexed_chunks, assignments, ["piece"], "inner")
    return restore_input_columns(
        packed_chunks, sequence_id=F.col("sequence"), offset=F.col("offset")
    )


def assemble_sequences(
    packed_chunks: DataFrame, max_seq_len: int, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with padded ``ids``, ``n_tokens`` and ``pieces`` metadata.

    Sequences whose length is a power of two can be batched as is, so they are not padded.
    """
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "start", "length", "ids"))
    )
    sequences = aggregate_by_keys(
        packed_chunks, ["sequence_id"], pieces=sorted_chunks, n_tokens=F.sum("length")
    )
    pad_length = F.when(F.bit_count("n_tokens") == 1, 0).otherwise(
        max_seq_len - F.col("n_tokens")
    )
    padding = F.substring(
        F.lit(_serialize_token_ids([pad_id] * max_seq_len)),
        1,
        pad_length.cast("int") * TOKEN_ID_BYTES,
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, chunk_ids: F.concat(acc, chunk_ids)
    )
    return sequences.select(
        "sequence_id",
        F.concat(ids, padding).alias("ids"),
        "n_tokens",
        F.transform("pieces", lambda chunk: chunk.dropFields("ids")).alias("pieces"),
    )


def pack_best_fit(lengths: list[int], capacity: int) -> list[tuple[int, int]]:
    """Place each item, in order, in the fullest bin that fits it; return (bin ID, offset) pairs."""
    if max(lengths, default=0) > capacity:
        raise ValueError(
            f"a piece of {max(lengths)} tokens cannot fit a sequence of {capacity}"
        )
    open_bins = FreeSpaceTree(capacity)
    n_bins = 0
    assignments = []
    for length in lengths:
        bin_id, free_space = open_bins.take_tightest(length) or (n_bins, capacity)
        n_bins = max(n_bins, bin_id + 1)
        assignments.append((bin_id, capacity - free_space))
        if free_space > length:
            open_bins.put(bin_id, free_space - length)
    return assignments


class FreeSpaceTree:
    """A max segment tree for best-fit bin lookup, with one leaf per amount of free space."""

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._windows = [[] for _ in range(capacity + 1)]

    def put(self, bin_id: int, free_space: int) -> None:
        """Insert a bin with the given free space."""
        self._windows[free_space].append(bin_id)
        self._set(free_space, free_space)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for ``length`` as (bin ID, free space), or None if no bin fits."""
        if self._most_room[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most_room[2 * node] < length)
        free_space = node - self._leaves
        bin_id = self._windows[free_space].pop()
        if not self._windows[free_space]:
            self._set(free_space, 0)
        return bin_id, free_space

    def _set(self, free_space: int, value: int) -> None:
        node = self._leaves + free_space
        self._most_room[node] = value
        while node := node // 2:
            self._most_room[node] = max(
                self._most_room[2 * node], self._most_room[2 * node + 1]
            )


def _serialize_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
