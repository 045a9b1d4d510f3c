"""Exact map-side token counts, computed by summing the token count of each pre-token."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from holderscope.llm.arrays import (
    lengths_to_offsets,
    flatten_strings,
    split_batches_by_bytes,
)
from holderscope.llm.documents import select_id_and_text
from holderscope.llm.frequent_pretokens import find_frequent_pretokens
from holderscope.llm.pretokens import (
    BATCH_BYTES,
    CACHE_SLOTS,
    TABLE_SLOTS,
    PreTokenLookup,
    load_tokenizer,
)


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    table_slots: int = TABLE_SLOTS,
    cache_slots: int = CACHE_SLOTS,
    frequent: pa.Array | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and the tokenizer's exact ``n_tokens`` for each row.

    No BOS or EOS token is added and no text is truncated; a special token's string inside a text
    counts as that token. ``table_slots`` and ``cache_slots`` limit the size of the broadcast table
    and each worker's cache, and only affect performance. Null and empty texts have zero counts.
    Null ids and duplicate rows are counted like any other row, and other columns are ignored.

    The broadcast table holds the ``frequent`` pre-tokens, found by an initial pass over all texts.
    Supply the result of :func:`find_frequent_pretokens` for a similar corpus to skip that pass.
    """
    tokenizer = load_tokenizer(tokenizer_path)
    if frequent is None:
        frequent = find_frequent_pretokens(docs, tokenizer)
    lookup = PreTokenLookup(
        docs.sparkSession, tokenizer, len, np.int32, frequent, table_slots, cache_slots
    )

    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", BATCH_BYTES):
            lengths, pretoken_idx, doc_offsets = lookup.resolve(batch["text"])
            n_tokens = np.diff(lengths_to_offsets(lengths[pretoken_idx])[doc_offsets])
            n_bytes = np.diff(flatten_strings(batch["text"])[1])
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "n_bytes": n_bytes, "n_tokens": n_tokens}
            )

    return select_id_and_text(docs).mapInArrow(
        count_batch_tokens, "doc_id long, n_bytes long, n_tokens long"
    )
