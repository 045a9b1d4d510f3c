"""Tests for removing low-quality lines and filtering documents by how much is removed."""

import re
from collections import Counter

import pyarrow.parquet as pq

from holderscope.llm.quality import LINE_RULES, clean_documents
from holderscope.llm.queries import quality_verdicts
from tests.compare import get_physical_plan
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    make_paragraphs,
    make_sentence,
    split_words,
    load_texts,
)

BASE_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
BODY = make_paragraphs(1, 4)
# Synthetic web page lines, mapped to the rule each one fails (None if it passes).
LINES = {
    "Home | News | About us | Contact.": "navigation",
    "Shop > Garden > Tools": "navigation",
    "  Read more...": "navigation",
    "© 2020 Example. All Rights Reserved.": "boilerplate",
    "Cheap garden tools": "punctuation",
    "BUY!! NOW!! really!!": "punctuation",
    "win### big$$$ today.": "punctuation",
    "Is it true?! He went home, to read more.": None,
    "The value |x| is never negative, whatever the sign of the number that it is taken of.": None,
    f"{make_sentence(2, 50)} The privacy policy was debated.": None,
    "文字文字。": None,
    " ": None,
}


def compute_base_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 20 or 100 * len(repeated) > 30 * len(words),
    )


def test_rules_apply_to_each_line_independently(spark):
    texts = [(i, f"{line}\n{BODY}") for i, line in enumerate(LINES)]
    rows = sorted(clean_documents(documents(spark, texts)).collect())
    for row, rule in zip(rows, LINES.values(), strict=True):
        assert [name for name in LINE_RULES if row[f"n_{name}_lines"]] == (
            [rule] if rule else []
        )
        assert row.clean_text == (BODY if rule else row.text)
        assert row.kept


def test_metrics_and_filter_flags_with_edge_cases(spark):
    menu = " | ".join(split_words(make_sentence(3, 60)))
    texts = [
        *EDGE_CASE_TEXTS,
        (1, f"{BODY}\n{menu}"),
        (2, "again " * 40 + "."),
        (3, f"{make_sentence(4, 8)}\n{BODY}\n{make_sentence(4, 8)}\n\n\nNo.\nNo."),
        (4, f"{BODY}\n{BODY}"),
        (5, make_sentence(5, 19)),
        (6, make_sentence(6, 20)),
    ]
    cleaned_df = clean_documents(
        documents(spark, texts).selectExpr("*", "'old' AS KEPT")
    )
    rows = cleaned_df.collect()
    assert len(rows) == len(texts)
    assert all(
        tuple(row[name] for name in BASE_METRIC_COLUMNS)
        == compute_base_metrics(row.text)
        for row in rows
    )
    assert {row.doc_id for row in rows if not row.kept} == {
        1,
        2,
        4,
        5,
        900,
        901,
        902,
        903,
    }
    assert_extra_columns_preserved(rows)
    assert not re.search("Python|Exchange", get_physical_plan(cleaned_df))


def test_empty_input(spark):
    assert clean_documents(documents(spark, [])).collect() == []


def test_quality_verdicts_on_sample_dataset(spark, medium):
    rows_by_id = {row.doc_id: row for row in quality_verdicts(spark, medium).collect()}
    for doc_id, text in load_texts(medium):
        assert tuple(
            rows_by_id[doc_id][name] for name in BASE_METRIC_COLUMNS
        ) == compute_base_metrics(text)
    labels = pq.read_table(f"{medium}/labels.parquet").to_pylist()
    labeled_rows = [(rows_by_id[label["doc_id"]], label["quality"]) for label in labels]
    confusion_matrix = Counter(
        (label, row.kept) for row, label in labeled_rows if not row.base_failed
    )
    assert confusion_matrix[1, False] <= 0.005 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]


def test_ngrams_matching_only_alternate_words_are_not_duplicates(spark):
    texts = [(1, " ".join(f"and w{i}" for i in range(40))), (2, "and w " * 40)]
    rows = (
        clean_documents(documents(spark, texts))
        .select("doc_id", "n_repeat_words")
        .collect()
    )
    assert sorted(rows) == [(1, 0), (2, 80)]
