"""Tests that source mixing meets its targets, both overall and throughout the schedule."""

from collections import Counter
from fractions import Fraction

import pytest

from holderscope.llm.mixing import allocate_capped_targets, mix_sources
from holderscope.llm.queries import alternating_weights, source_mix
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    make_sentence,
    split_words,
    load_texts,
)

SOURCES = ("web", "web", "web", "web", "web", "Zines", "web", "books", None, "web")
TEXTS = [(i, make_sentence(i, 5 + i % 37)) for i in range(300)]


def test_redistributes_excess_until_no_cap_is_exceeded():
    assert allocate_capped_targets([5, 2, 1, 0], [10, 50, 900, 900], Fraction(100)) == [
        10,
        50,
        40,
        0,
    ]
    assert allocate_capped_targets([1, 1], [3, 0], Fraction(100)) == [3, 0]
    with pytest.raises(ValueError):
        allocate_capped_targets([-1], [3], Fraction(1))


def test_respects_targets_and_caps_with_edge_cases(spark):
    texts = [*TEXTS, *EDGE_CASE_TEXTS]
    mixture = mix_sources(
        documents(spark, texts, SOURCES), alternating_weights, block_size=64
    )
    rows = mixture.usage.collect()
    assert Counter(row[:2] for row in rows) == Counter(
        (i, len(split_words(t))) for i, t in texts
    )
    assert all(0 <= row.taken <= 3 * row.size for row in rows)
    for source in set(SOURCES):
        source_rows = [row for row in rows if SOURCES[(row.doc_id or 0) % 10] == source]
        assert {row.source_size for row in source_rows} == {
            sum(row.size for row in source_rows)
        }
        assert sum(row.taken for row in source_rows) == round(source_rows[0].target)
        assert (source_rows[0].target == 3 * source_rows[0].source_size) == (
            source != "web"
        )
    assert sum(row.taken for row in rows) == sum(row.size for row in rows)

    mixed_rows = mixture.documents.collect()
    expected_ids = [
        r.doc_id for r in rows if r.size for _ in range(int(r.taken / r.size + 0.5))
    ]
    assert Counter(row.doc_id for row in mixed_rows) == Counter(expected_ids)
    assert_extra_columns_preserved(mixed_rows)


def test_every_schedule_prefix_matches_target_mix(spark, configure):
    weights = {"web": 6, "books": 1, None: 1}
    docs_df = documents(spark, TEXTS, SOURCES)
    pieces = sorted(mix_sources(docs_df, weights, block_size=16).schedule.collect())
    slot_sizes, source_by_slot = Counter(), {}
    for piece in pieces:
        assert piece.offset == slot_sizes[piece.slot]
        slot_sizes[piece.slot] += piece.length
        source = SOURCES[piece.doc_id % 10]
        assert source_by_slot.setdefault(piece.slot, source) == source
    assert sum(size != 16 for size in slot_sizes.values()) <= len(weights)
    word_positions = [
        (p.doc_id, p.epoch, p.start + i) for p in pieces for i in range(p.length)
    ]
    assert len(set(word_positions)) == len(word_positions)
    source_order = list(source_by_slot.values())
    assert set(source_order) == set(weights)
    for end in range(1, len(source_order)):
        assert all(
            abs(source_order[:end].count(s) - end * w / 8) < 4
            for s, w in weights.items()
        )

    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rerun_df = mix_sources(docs_df.repartition(5), weights, block_size=16).schedule
    assert sorted(rerun_df.collect()) == pieces


@pytest.mark.parametrize("texts", [[], [(1, None), (2, "")]])
def test_corpus_without_words_has_zero_usage(spark, texts):
    mixture = mix_sources(documents(spark, texts), alternating_weights)
    assert sorted(mixture.usage.collect()) == [
        (doc_id, 0, 0, 0.0, 0) for doc_id, _ in texts
    ]


def test_source_mix_on_sample_dataset(spark, small):
    rows = source_mix(spark, small).collect()
    expected_sizes = [
        (doc_id, len(split_words(text))) for doc_id, text in load_texts(small)
    ]
    assert sorted(row[:2] for row in rows) == expected_sizes
    sampled_words = Counter()
    for row in rows:
        sampled_words[row.source_size, row.target] += row.taken
    assert all(
        abs(count - target) <= 0.5 for (_, target), count in sampled_words.items()
    )
    uncapped_targets = {target for size, target in sampled_words if target < 3 * size}
    assert {
        round(target / min(uncapped_targets), 9) for target in uncapped_targets
    } == {1, 2, 5}
