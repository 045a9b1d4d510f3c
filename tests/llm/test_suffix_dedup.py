"""Tests that prefix-doubling deduplication matches a brute-force sliding-window reference."""

import random
import re
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holderscope.llm.arrays import flatten_strings, rebatch_by_group
from holderscope.llm.minimizers import find_minimizer_runs
from holderscope.llm.prefix_doubling import PrefixDoubling
from holderscope.llm.queries import repeated_passages
from holderscope.llm.suffix_dedup import remove_repeated_passages
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    deduplicate_and_sort,
    make_sentence,
    load_texts,
)


def brute_force_suffix_dedup(texts, width):
    seen, results = set(), {}
    for doc_id, text in deduplicate_and_sort(texts):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for pos in range(len(data) - width + 1):
            if data[pos : pos + width] in seen:
                removal_mask[pos : pos + width] = b"x" * width
            seen.add(data[pos : pos + width])
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results[doc_id] = (
            kept_bytes,
            [match.span() for match in re.finditer(b"x+", removal_mask)],
            len(data),
        )
    return results


def assert_matches_brute_force(rows, texts, width):
    expected = brute_force_suffix_dedup(texts, width)
    assert len(rows) == len(texts)
    for row in rows:
        assert (row.kept_bytes, row.removed_spans, row.n_bytes) == expected[row.doc_id]
        assert row.n_removed == row.n_bytes - len(row.kept_bytes)


def test_removes_duplicate_passages_with_edge_cases(spark):
    passage = make_sentence(1, 80).encode("ascii", "ignore").decode()
    long_text = dict(EDGE_CASE_TEXTS)[904]
    texts = [
        *EDGE_CASE_TEXTS,
        (1, passage),
        (2, f"<{passage[:99]}>"),
        (3, f"[{passage[10:110]}]"),
        (4, make_sentence(2, 30) + passage[200:260]),
        (5, passage[260:320] + make_sentence(3, 30)),
        (6, "a" * 350),
        (7, "é文" * 70),
        (8, make_sentence(4, 25) * 3),
        (1000, long_text[5:70_000] + "edit" + long_text[70_000:]),
    ]
    rows = remove_repeated_passages(documents(spark, texts)).collect()
    assert_matches_brute_force(rows, texts, 100)
    assert_extra_columns_preserved(rows)
    removed_counts = {row.doc_id: row.n_removed for row in rows}
    assert [removed_counts[doc_id] for doc_id in (1, 2, 3, 5, 6, 905)] == [
        0,
        0,
        100,
        0,
        349,
        0,
    ]
    assert {row.text for row in rows if row.doc_id in (3, 900)} == {"[]", ""}


@pytest.mark.usefixtures("many_partitions")
def test_handles_buckets_split_across_partitions(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "40"})
    rng = random.Random(0)
    texts = [
        (i, "".join(rng.choices("aaab", k=rng.randint(0, 60)))) for i in range(120)
    ]
    sorter = PrefixDoubling(seed_bytes=4, part_runs=25, spread_bits=0)
    assert_matches_brute_force(
        remove_repeated_passages(documents(spark, texts), 13, sorter).collect(),
        texts,
        13,
    )


def test_empty_input(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_repeated_passages_on_sample_dataset(spark, small):
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (kept_bytes, spans, size) in brute_force_suffix_dedup(
            load_texts(small), 100
        ).items()
    ]
    assert sorted(repeated_passages(spark, small).collect()) == expected


@settings(deadline=None)
@given(st.lists(st.text("ab", max_size=40)), st.integers(1, 12))
def test_every_window_is_in_one_run_and_equal_windows_share_a_minimizer(texts, width):
    data, offsets = flatten_strings(pa.array(texts, pa.string()))
    minimizers, positions = {}, []
    for row, start, count, minimizer in zip(*find_minimizer_runs(data, offsets, width)):
        windows = {
            data[pos : pos + width].tobytes() for pos in range(start, start + count)
        }
        assert len(windows) == count
        assert all(
            minimizers.setdefault(window, minimizer) == minimizer for window in windows
        )
        positions += [(row, pos - offsets[row]) for pos in range(start, start + count)]
    assert positions == [
        (i, pos) for i, t in enumerate(texts) for pos in range(len(t) - width + 1)
    ]


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 8), min_size=1).map(sorted),
    st.integers(1, 5),
    st.integers(1, 5),
)
def test_rebatch_flags_only_complete_interior_groups(keys, batch_size, limit):
    groups = rebatch_by_group(
        pa.table({"key": keys}).to_batches(batch_size), "key", limit
    )
    batches = [(rows["key"].to_pylist(), is_complete) for rows, is_complete in groups]
    assert [key for batch, _ in batches for key in batch] == keys
    for batch, is_complete in batches:
        assert len(batch) <= limit + batch_size
        if is_complete:
            assert all(batch.count(key) == keys.count(key) for key in batch)
            assert keys[0] < batch[0] and batch[-1] < keys[-1]
        else:
            assert len(set(batch)) == 1
