"""Tests that line chunking is shift-invariant and only exact duplicate chunks are removed."""

import pytest
from pyspark.sql import functions as F

from holderscope.llm import line_dedup
from holderscope.llm.documents import text_or_empty
from holderscope.llm.line_dedup import (
    line_chunks,
    remove_repeated_chunks,
    split_lines_keeping_blanks,
)
from holderscope.llm.queries import deduplicated_lines
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    deduplicate_and_sort,
    make_paragraphs,
    make_sentence,
    split_words,
    load_texts,
)

PASSAGE = make_paragraphs(1, 40)
TEXTS = [
    *EDGE_CASE_TEXTS,
    (1, PASSAGE),
    *(
        (i, f"{make_paragraphs(i, i)}\n{PASSAGE}\n{make_paragraphs(50 + i, 2)}")
        for i in range(2, 7)
    ),
    (10, make_paragraphs(10, 7).replace("\n", "\n \n") + "\n"),
    (11, make_paragraphs(10, 7).replace("\n", "\n \n") + "\n"),
    (12, make_sentence(12, 30)),
    (13, make_sentence(12, 30)),
    (14, "\n".join([make_paragraphs(14, 20)] * 2)),
]


def collect_chunks(spark, texts):
    return dict(
        documents(spark, texts)
        .select("doc_id", line_chunks(text_or_empty("text")))
        .collect()
    )


def collect_deduplicated_texts(spark, texts):
    return dict(
        remove_repeated_chunks(documents(spark, texts))
        .select("doc_id", "text")
        .collect()
    )


def brute_force_line_dedup(texts, window=2):
    first_seen, results = {}, {}
    for doc_id, text in deduplicate_and_sort(texts):
        lines = (text or "").split("\n")
        nonblank_indices = [i for i, line in enumerate(lines) if split_words(line)]
        boundaries = [0, *(i + 1 for i in nonblank_indices[:-1]), len(lines)]
        removed_indices, chunks_removed = set(), 0
        for start in range(len(nonblank_indices) - window + 1):
            chunk = tuple(lines[i] for i in nonblank_indices[start : start + window])
            first_doc_id, first_start = first_seen.setdefault(chunk, (doc_id, start))
            if first_doc_id != doc_id or first_start + window <= start:
                removed_indices.update(
                    range(boundaries[start], boundaries[start + window])
                )
                chunks_removed += 1
        remaining_lines = [
            line for i, line in enumerate(lines) if i not in removed_indices
        ]
        results[doc_id] = (
            "\n".join(remaining_lines) if chunks_removed else text
        ), chunks_removed
    return results


def test_chunks_span_multiple_lines_and_are_shift_invariant(spark):
    chunks = collect_chunks(spark, TEXTS)
    lines = dict(
        documents(spark, TEXTS)
        .select("doc_id", split_lines_keeping_blanks(text_or_empty("text")))
        .collect()
    )
    for doc_id, text in TEXTS:
        assert "\n".join(lines[doc_id]) == (text if split_words(text) else "")
        assert len(chunks[doc_id]) == len(lines[doc_id][1:])
        assert all(
            sum(bool(line.strip()) for line in c.split("\n")) > 1
            for c in chunks[doc_id]
        )
    assert len(chunks[1]) > 8
    assert all(
        set(chunks[1][2:-1]) <= set(chunks[shifted_id]) for shifted_id in range(2, 7)
    )


@pytest.mark.parametrize("hashes_collide", [False, True])
def test_keeps_only_first_occurrence_of_each_chunk(spark, monkeypatch, hashes_collide):
    if hashes_collide:
        monkeypatch.setattr(line_dedup, "chunk_hash", lambda chunk: F.length(chunk) % 2)
    rows = remove_repeated_chunks(documents(spark, TEXTS)).collect()
    expected = brute_force_line_dedup(TEXTS)
    assert len(rows) == len(TEXTS)
    assert all((row.text, row.n_chunks_removed) == expected[row.doc_id] for row in rows)
    assert_extra_columns_preserved(rows)
    chars_removed = {
        row.doc_id: row.n_chars_removed for row in rows if row.n_chars_removed
    }
    assert set(chars_removed) == {2, 3, 4, 5, 6, 11, 14}
    assert chars_removed[2] == len(PASSAGE) + 1
    assert expected[11][0] == ""


@pytest.mark.parametrize("length", range(2, 7))
def test_fully_removes_short_duplicate_passage_at_any_offset(spark, length):
    passage = make_paragraphs(1, length)
    surrounding_texts = {
        i: (make_paragraphs(i, i % 5), make_paragraphs(50 + i, i % 4))
        for i in range(2, 22)
    }
    texts = [
        (i, "\n".join(filter(None, (prefix, passage, suffix))))
        for i, (prefix, suffix) in surrounding_texts.items()
    ]
    expected = {
        i: "\n".join(filter(None, parts)) for i, parts in surrounding_texts.items()
    }
    assert collect_deduplicated_texts(spark, [(1, passage), *texts]) == {
        1: passage,
        **expected,
    }


def test_ignores_blank_lines_when_matching_duplicates(spark):
    texts = [
        (1, "a\nb"),
        (2, "c\n\n \na\nb\n\nd"),
        (3, "\na\n\t\nb\n\n"),
        (4, "e\n\na\n\nf\n"),
    ]
    assert collect_deduplicated_texts(spark, texts) == {
        **dict(texts),
        2: "c\n\nd",
        3: "",
    }


def test_keeps_only_first_chunk_of_repeated_line(spark):
    def repeat_line(count):
        return "\n".join([make_sentence(1, 12)] * count)

    texts = [
        (1, repeat_line(100)),
        (2, f"a\n{repeat_line(101)}\nb"),
        (3, "c\nd\n" * 50 + "e"),
        (4, "f\nf\nf"),
    ]
    assert collect_deduplicated_texts(spark, texts) == {
        1: repeat_line(2),
        2: "a\nb",
        3: "c\nd\ne",
        4: "f\nf\nf",
    }


def test_keeps_duplicate_passages_shorter_than_window(spark):
    texts = [(1, "a\nb\nc"), (2, "d\na\nb\ne"), (3, "f\na\nb\nc\ng")]
    rows = (
        remove_repeated_chunks(documents(spark, texts), 3)
        .select("doc_id", "text")
        .collect()
    )
    assert dict(rows) == {**dict(texts), 3: "f\ng"}


def test_treats_different_texts_with_same_id_as_separate_documents(spark):
    texts = [(1, PASSAGE), (2, PASSAGE), (2, make_paragraphs(2, 40)), (None, PASSAGE)]
    rows = (
        remove_repeated_chunks(documents(spark, texts))
        .select("doc_id", "text")
        .collect()
    )
    assert set(rows) == {texts[0], (2, ""), texts[2], (None, "")}


def test_handles_empty_input(spark):
    assert remove_repeated_chunks(documents(spark, [])).collect() == []


def test_matches_brute_force_on_sample_dataset(spark, small):
    actual = {
        row.doc_id: row[1:3] for row in deduplicated_lines(spark, small).collect()
    }
    assert actual == brute_force_line_dedup(load_texts(small))
