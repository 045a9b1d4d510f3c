"""Near-duplicate detection based on the Hamming distance between SimHash fingerprints."""

from collections.abc import Callable
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from holderscope.llm.documents import (
    DOC_KEY_COLUMNS,
    with_document_key,
    restore_input_columns,
    text_or_empty,
)
from holderscope.llm.pigeonring import find_hamming_pairs
from holderscope.operators.components import find_connected_components
from holderscope.operators.joins import (
    lookup_join,
    shuffle_join,
    aggregate_by_keys,
    with_group_aggregates,
)
from holderscope.operators.selection import select_first_per_key
from holderscope.sources.storage import materialize

HASH_SEED = 42
HASH_BATCH_SIZE = 2**15


def find_near_duplicate_groups(
    docs: DataFrame, shingle_size: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, a 64-bit ``fingerprint`` and the group's ``component_id`` for each row.

    Groups are the connected components formed by linking fingerprints within a Hamming distance of
    ``max_distance``. Each is labelled with its smallest id, which is null only if all its ids are.
    Texts with no words, including nulls, have a zero fingerprint and are grouped like any other.
    Duplicate rows are preserved, and other columns are ignored.
    """
    assignments = _assign_duplicate_groups(docs, shingle_size, max_distance)
    labelled = with_group_aggregates(
        assignments, ["group"], component_id=F.min("doc_id")
    )
    return labelled.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one full row per group: the one with the smallest id, even if duplicated."""
    assignments = _assign_duplicate_groups(docs, shingle_size, max_distance)
    canonical_keys = materialize(
        aggregate_by_keys(
            assignments, ["group"], key=F.min(F.struct(*DOC_KEY_COLUMNS))
        ).select("key.*")
    )
    canonical_docs = shuffle_join(
        with_document_key(docs), canonical_keys, DOC_KEY_COLUMNS, "semi"
    )
    tiebreaker = F.to_json(F.struct("*").dropFields("input_text"))
    return restore_input_columns(
        select_first_per_key(
            canonical_docs.withColumn("others", tiebreaker), DOC_KEY_COLUMNS, ["others"]
        )
    )


def fingerprint_shingles(
    text: Column, shingle_size: int, reduce_fn: Callable[[np.ndarray], int]
) -> Column:
    """Reduce the XXH64 hashes of a text's word shingles, duplicates included, to 64 bits.

    Only ASCII letters are lowercased. A text with fewer than ``shingle_size`` words forms a single
    shingle, and a text with no words has a zero fingerprint.
    """

    def fingerprint_text(content: bytes) -> int:
        if not (words := content.lower().split()):
            return 0
        shingles = zip(
            *(words[offset:] for offset in range(min(shingle_size, len(words))))
        )
        hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED))
        return reduce_fn(np.fromiter(hashes, np.uint64).view(np.int64))

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint_text(content.as_py()) for content in texts], pa.int64()
        )

    return F.arrow_udf(fingerprint_batch, "long")(text.cast("binary"))


def _majority_bits(hashes: np.ndarray) -> int:
    """Return the bitwise majority: the bits set in more than half of the hashes."""
    bit_counts = np.zeros(64, np.int64)
    for offset in range(0, len(hashes), HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[offset : offset + HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0]


def _assign_duplicate_groups(
    docs: DataFrame, shingle_size: int, max_distance: int
) -> DataFrame:
    """Assign a ``group`` to each row. The pair search only considers distinct fingerprints."""
    fingerprint = fingerprint_shingles(
        text_or_empty(), shingle_size, _majority_bits
    ).alias("fingerprint")
    doc_id = F.col("input_doc_id").alias("doc_id")
    fingerprints = materialize(
        with_document_key(docs).select(doc_id, *DOC_KEY_COLUMNS, fingerprint)
    )
    components = find_connected_components(
        find_hamming_pairs(fingerprints, max_distance)
    )
    labelled = lookup_join(
        fingerprints,
        components.withColumnRenamed("node", "fingerprint"),
        ["fingerprint"],
    )
    return labelled.withColumn("group", F.coalesce("target", "fingerprint"))
