"""Find the most frequent pre-tokens across a whole corpus in bounded memory.

Each task reduces its texts to one summary with a fixed number of counters (Misra and Gries,
1982). Merging preserves the error bound (Agarwal et al., 2012, "Mergeable summaries"), so the
summaries are combined by tree aggregation and no rows are shuffled by pre-token.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from holderscope.llm.arrays import split_batches_by_bytes
from holderscope.llm.documents import text_or_empty
from holderscope.llm.pretokens import KEY_BYTES, build_boundary_table, split_texts

# A summary with this many counters takes at most 2.3 MB.
MAX_COUNTERS = 2**16
# Approximate number of summaries per merge, and the maximum collected to the driver.
FAN_IN = 16
BATCH_BYTES = 2**22
SUMMARY_SCHEMA = "pieces array<binary>, counts array<long>"

# Distinct pieces and their counts.
PieceCounts = tuple[pa.Array, pa.Array]


def find_frequent_pretokens(
    docs: DataFrame, tokenizer: Tokenizer, max_counters: int = MAX_COUNTERS
) -> pa.Array:
    """Return up to ``max_counters`` pre-tokens in descending order of estimated frequency.

    The result includes every pre-token that fits in a table key and accounts for more than
    ``1 / (max_counters + 1)`` of all occurrences, regardless of its position in the corpus. Null
    and empty texts are ignored, duplicate rows are each counted, and an empty table returns an
    empty array. Only the ``text`` column is read.
    """
    boundary_table = build_boundary_table(tokenizer)

    def count_pieces(texts: pa.Array) -> PieceCounts:
        counts = pc.value_counts(split_texts(texts, boundary_table)[0])
        fits_key = pc.less(pc.binary_length(counts.field("values")), KEY_BYTES)
        return tuple(counts.filter(fits_key).flatten())

    def summarize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sub_batches = split_batches_by_bytes(batches, "text", BATCH_BYTES)
        yield _merge_counts(
            (count_pieces(batch["text"]) for batch in sub_batches), max_counters
        )

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_counts = (
            (batch["pieces"].flatten(), batch["counts"].flatten()) for batch in batches
        )
        yield _merge_counts(partial_counts, max_counters)

    texts = docs.select(text_or_empty("text").alias("text"))
    summaries = texts.mapInArrow(summarize, SUMMARY_SCHEMA)
    num_partitions = texts.rdd.getNumPartitions()
    while num_partitions > FAN_IN:
        num_partitions = -(-num_partitions // FAN_IN)
        summaries = summaries.repartition(num_partitions).mapInArrow(
            merge, SUMMARY_SCHEMA
        )
    [merged] = merge(summaries.toArrow().to_batches())
    order = pc.array_sort_indices(merged["counts"].flatten(), order="descending")
    return merged["pieces"].flatten().take(order)


def _merge_counts(
    partial_counts: Iterable[PieceCounts], max_counters: int
) -> pa.RecordBatch:
    """Merge counts into one row, decrementing all until at most ``max_counters`` stay positive."""
    pieces, counts = pa.array([], pa.binary()), np.zeros(0, np.int64)
    for batch_pieces, batch_counts in partial_counts:
        encoded = pa.concat_arrays(
            [pieces, batch_pieces.cast(pa.binary())]
        ).dictionary_encode()
        counts = np.bincount(encoded.indices, np.append(counts, batch_counts)).astype(
            np.int64
        )
        if len(counts) > max_counters:
            counts -= np.partition(counts, -max_counters - 1)[-max_counters - 1]
        pieces, counts = encoded.dictionary.filter(counts > 0), counts[counts > 0]
    list_arrays = [
        pa.ListArray.from_arrays([0, len(pieces)], values)
        for values in (pieces, counts)
    ]
    return pa.record_batch(list_arrays, ["pieces", "counts"])
