"""Find all pairs of 64-bit fingerprints within a small Hamming distance by pigeonring filtering.

The bits are partitioned into a ring of m segments. If two fingerprints differ in at most d bits,
there is a starting segment from which every chain of l consecutive segments contains at most
l * d / m differing bits (Qin and Xiao, 2018, "Pigeonring: a principle for faster thresholded
similarity search").

With m = 2d + 1, these thresholds are 0, 0, 1, 1, 2, 2 and so on. The first two segments must
therefore match, as must either the third or the fourth. The three matching segments form the
bucket key, and the thresholds for longer chains prune each bucket's candidate pairs before the
full Hamming distance is computed.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from holderscope.operators.joins import lookup_join, aggregate_by_keys
from holderscope.sources.schemas import BIGINT, make_schema
from holderscope.sources.storage import (
    create_literal_df,
    materialize,
    release_materialized,
)

ALL_BITS = -1
# Keeps the broadcast chain table below a million rows at every search depth.
MAX_HAMMING_DISTANCE = 3
CHAIN_SCHEMA = make_schema(ring=BIGINT, free=BIGINT, prefixes=ArrayType(BIGINT))
BUCKET_KEYS = ["ring", "free", "key"]


def find_hamming_pairs(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int = 64
) -> DataFrame:
    """Return pairs (``node``, ``other``) of distinct fingerprints within ``max_distance``.

    The result may contain duplicate pairs. Buckets larger than ``max_bucket_size``, such as those
    from large near-duplicate clusters, are subdivided before pairing, using a new ring over the
    bits outside their key. No pairs are lost, and the search terminates because f free bits allow
    only 2 ** f fingerprints.
    """
    if not 0 <= max_distance <= MAX_HAMMING_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {MAX_HAMMING_DISTANCE}")
    n_segments = 2 * max_distance + 1
    needs_split = (F.col("size") > max_bucket_size) & (F.bit_count("free") > n_segments)
    initial_ring = F.lit(ALL_BITS).cast("long").alias("ring")
    pending = materialize(fingerprints.select("fingerprint", initial_ring).distinct())
    rings, pair_dfs = [ALL_BITS], []
    while rings:
        chain_rows = [
            (ring, *chain)
            for ring in rings
            for chain in _generate_chains(ring, n_segments)
        ]
        chains = create_literal_df(fingerprints.sparkSession, chain_rows, CHAIN_SCHEMA)
        bucketed = _find_candidate_buckets(pending, chains)
        release_materialized(pending)
        pair_dfs.append(
            _find_pairs_within_distance(
                bucketed.filter(~needs_split), chains, max_distance
            )
        )
        pending = bucketed.filter(needs_split).select(
            "fingerprint", F.col("free").alias("ring")
        )
        pending = pending.distinct()
        rings = [ring for (ring,) in pending.select("ring").distinct().collect()]
    return reduce(DataFrame.union, pair_dfs)


def _generate_chains(
    ring_mask: int, n_segments: int
) -> Iterator[tuple[int, list[int]]]:
    """Yield the non-key bitmask and chain prefix masks for each starting segment and key choice."""
    bits = [bit for bit in range(64) if ring_mask >> bit & 1]
    segment_masks = [
        sum(1 << int(bit) for bit in segment)
        for segment in np.array_split(bits, n_segments)
    ]
    for start in range(n_segments):
        chain = segment_masks[start:] + segment_masks[:start]
        prefix_masks = [_to_signed_int64(mask) for mask in accumulate(chain)]
        for third_key_segment in chain[2:4] if n_segments > 3 else [0]:
            yield _to_signed_int64(sum(chain[2:]) - third_key_segment), prefix_masks


def _find_candidate_buckets(fingerprints: DataFrame, chains: DataFrame) -> DataFrame:
    """Assign fingerprints to buckets, add the bucket ``size``, and drop singleton buckets."""
    key = F.col("fingerprint").bitwiseAND(F.bitwise_not("free"))
    keyed = fingerprints.join(F.broadcast(chains.drop("prefixes")), "ring").withColumn(
        "key", key
    )
    candidate_buckets = aggregate_by_keys(keyed, BUCKET_KEYS, size=F.count("*")).filter(
        "size > 1"
    )
    return materialize(lookup_join(keyed, candidate_buckets, BUCKET_KEYS, "inner"))


def _find_pairs_within_distance(
    bucketed: DataFrame, chains: DataFrame, max_distance: int
) -> DataFrame:
    n_segments = 2 * max_distance + 1
    left = bucketed.join(F.broadcast(chains), ["ring", "free"])
    right = bucketed.select(*BUCKET_KEYS, F.col("fingerprint").alias("other"))
    diff_bits = F.col("fingerprint").bitwiseXOR(F.col("other"))
    is_candidate = F.col("fingerprint") < F.col("other")
    for chain_length in range(3, n_segments):
        chain_distance = F.bit_count(
            diff_bits.bitwiseAND(F.col("prefixes")[chain_length - 1])
        )
        is_candidate &= chain_distance <= chain_length * max_distance // n_segments
    pairs = left.join(right, BUCKET_KEYS)
    matches = pairs.filter(is_candidate & (F.bit_count(diff_bits) <= max_distance))
    return matches.select(F.col("fingerprint").alias("node"), "other")


def _to_signed_int64(mask: int) -> int:
    return mask - (mask >> 63 << 64)
