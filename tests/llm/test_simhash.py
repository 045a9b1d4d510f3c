"""Tests that SimHash fingerprints, pairs and groups match a brute-force reference."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from holderscope.llm.pigeonring import find_hamming_pairs
from holderscope.llm.queries import simhash_groups
from holderscope.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from holderscope.sources.schemas import BIGINT, make_schema
from holderscope.sources.storage import create_literal_df
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    deduplicate_and_sort,
    make_sentence,
    split_words,
    load_texts,
)

WORDS = split_words(make_sentence(1, 700))
# Each sliding-window text shifts by one word, so the first and last are only linked transitively.
TEXTS = [
    *EDGE_CASE_TEXTS,
    *((i, " ".join(WORDS[i : i + 600])) for i in range(60)),
    (100, "Two\tWORDS"),
    (101, "two words"),
    (102, "É É É"),
    (103, "é é é"),
]


def fingerprint(text):
    words = split_words(re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""))
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_simhash(texts):
    simhashes = {
        doc_id: fingerprint(text) for doc_id, text in deduplicate_and_sort(texts)
    }
    group_by_doc = {}
    for root_id in simhashes:
        queue = [] if root_id in group_by_doc else [root_id]
        for doc_id in queue:
            unvisited = simhashes.keys() - group_by_doc.keys()
            neighbors = [
                i
                for i in unvisited
                if (simhashes[i] ^ simhashes[doc_id]).bit_count() <= 2
            ]
            group_by_doc |= dict.fromkeys(neighbors, root_id)
            queue += neighbors
    return [(doc_id, simhashes[doc_id], group_by_doc[doc_id]) for doc_id, _ in texts]


@pytest.mark.parametrize("distance, bucket_limit", [(0, 64), (1, 64), (2, 4), (3, 64)])
def test_finds_all_pairs_in_skewed_buckets(spark, distance, bucket_limit):
    rng = random.Random(distance)
    centers = [rng.getrandbits(64) for _ in range(3)]
    bit_flips = [
        rng.sample(range(64) if i % 2 else range(50, 64), i % 5) for i in range(900)
    ]
    simhashes = sorted(
        {
            (rng.choice(centers) ^ sum(1 << b for b in bits)) - 2**63
            for bits in bit_flips
        }
    )
    simhashes_df = create_literal_df(
        spark, zip(simhashes), make_schema(fingerprint=BIGINT)
    )
    pairs = combinations(simhashes, 2)
    expected = {(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= distance}
    assert (
        set(find_hamming_pairs(simhashes_df, distance, bucket_limit).collect())
        == expected
    )


def test_groups_transitive_near_duplicates_with_edge_cases(spark):
    expected = brute_force_simhash(TEXTS)
    simhashes = {doc_id: simhash for doc_id, simhash, _ in expected}
    assert any(
        (simhash ^ simhashes[group_id]).bit_count() > 2
        for _, simhash, group_id in expected
    )
    rows = find_near_duplicate_groups(documents(spark, TEXTS)).collect()
    assert Counter(
        (i, simhash % 2**64, group_id) for i, simhash, group_id in rows
    ) == Counter(expected)

    deduped = drop_near_duplicates(documents(spark, TEXTS)).collect()
    assert Counter(row.doc_id for row in deduped) == Counter(
        {group_id for _, _, group_id in expected}
    )
    assert_extra_columns_preserved(deduped)


def test_empty_input(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_simhash_groups_on_sample_dataset(spark, small):
    groups = brute_force_simhash(load_texts(small))
    expected = [
        (doc_id, f"{simhash:016x}", group_id) for doc_id, simhash, group_id in groups
    ]
    assert sorted(simhash_groups(spark, small).collect()) == expected
