"""Line-level quality filtering: remove non-prose lines, then flag low-quality documents.

All logic uses row-level column expressions, so it needs no shuffle or Python worker.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holderscope.llm.documents import (
    WORD_PATTERN,
    index_range,
    with_document_key,
    bind_once,
    restore_input_columns,
    text_or_empty,
    with_columns_no_inline,
    split_words,
)

SYMBOL_PATTERN = r"[#*$%&|<>]"
SENTENCE_MARK_PATTERN = r"[.!?:;…。！？؟।]"
PUNCTUATION_RUN_PATTERN = r"[!?#*$%&~^=_+]{2,}"
MENU_SEPARATOR_PATTERN = r"[|»›•·]|\s[>/]\s"
# Common link and button labels, matched against the whole line.
MENU_LABELS = (
    "home",
    "menu",
    "search",
    "log in",
    "sign in",
    "sign up",
    "next",
    "previous",
    "read more",
    "back to top",
    "skip to content",
    "share this",
)
# Phrases from legal footers, consent banners and placeholders, matched anywhere in a short line.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "privacy policy",
    "terms of use",
    "terms of service",
    "cookie policy",
    "uses cookies",
    "use cookies",
    "enable javascript",
    "subscribe to our newsletter",
    "lorem ipsum",
)
LINE_RULES = ("navigation", "boilerplate", "punctuation")


@dataclass(frozen=True)
class QualityRules:
    """Line and document quality thresholds. The ``*_share`` fields are percentages."""

    # Minimum separator count and maximum average words per item for a line to count as a menu.
    menu_separators: int = 2
    menu_item_words: int = 4
    # Longer lines are treated as prose even if they contain a boilerplate phrase.
    boilerplate_chars: int = 200
    # Maximum runs such as "!!" or "###" per 100 words in a line. A single run is always allowed.
    max_punctuation_runs: int = 30
    min_words: int = 20
    repeat_window: int = 8
    max_repeated_share: int = 30
    max_lost_share: int = 50


def clean_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add ``clean_text``, a ``kept`` flag and the underlying quality metrics to each document.

    ``n_navigation_lines``, ``n_boilerplate_lines`` and ``n_punctuation_lines`` count removed lines
    by the first rule they fail, and ``lost_chars`` counts their characters. Blank lines are
    preserved. The following metrics are computed before cleaning:

    - ``n_words``, ``word_chars`` (characters in words) and ``n_symbols``;
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words covered by a repeated n-gram, including its first occurrence;
    - ``base_failed``: the text is too short or too repetitive.

    A document is kept unless it fails the base check or cleaning removes too much text. Null and
    empty texts have zero counts and are rejected. Rows of any length are evaluated independently,
    so null ids and duplicate rows need no special handling.
    """
    text = text_or_empty()
    classified_lines = F.transform(
        F.split(text, "\n"),
        lambda line: F.struct(
            line.alias("text"), _first_failed_rule(line, rules).alias("failed")
        ),
    )
    df = with_columns_no_inline(
        with_document_key(docs), words=split_words(text), lines=classified_lines
    )
    non_blank_lines = F.filter("lines.text", lambda line: line.rlike(WORD_PATTERN))
    passed_lines = F.filter("lines", lambda line: line["failed"].isNull())
    failed_lines = F.filter("lines", lambda line: line["failed"].isNotNull())

    def count_failures(rule: str) -> Column:
        return F.size(F.filter("lines.failed", lambda name: name == rule)).cast("long")

    df = with_columns_no_inline(
        df,
        n_words=F.size("words").cast("long"),
        n_repeat_words=_count_repeated_ngram_words(
            F.col("words"), rules.repeat_window
        ).cast("long"),
        lost_chars=F.length(F.array_join(failed_lines["text"], "")).cast("long"),
    )
    base_failed = (df.n_words < rules.min_words) | (
        100 * df.n_repeat_words > rules.max_repeated_share * df.n_words
    )
    exceeds_removal_limit = 100 * df.lost_chars > rules.max_lost_share * F.length(
        text
    ).cast("long")
    return restore_input_columns(
        df,
        n_words=df.n_words,
        word_chars=F.length(F.concat_ws("", "words")).cast("long"),
        n_symbols=F.regexp_count(text, F.lit(SYMBOL_PATTERN)).cast("long"),
        n_dup_lines=bind_once(non_blank_lines, _count_duplicates).cast("long"),
        n_repeat_words=df.n_repeat_words,
        base_failed=base_failed,
        kept=~base_failed & ~exceeds_removal_limit,
        **{f"n_{rule}_lines": count_failures(rule) for rule in LINE_RULES},
        lost_chars=df.lost_chars,
        clean_text=F.concat_ws("\n", passed_lines["text"]),
    )


def _first_failed_rule(line: Column, rules: QualityRules) -> Column:
    """Return the name of the first rule the line fails, or null if it passes them all."""
    n_words, n_separators, n_punctuation_runs = (
        F.regexp_count(line, F.lit(pattern)).cast("long")
        for pattern in (WORD_PATTERN, MENU_SEPARATOR_PATTERN, PUNCTUATION_RUN_PATTERN)
    )
    is_menu = (n_separators >= rules.menu_separators) & (
        n_words - n_separators <= rules.menu_item_words * (n_separators + 1)
    )
    is_short = F.length(line) <= rules.boilerplate_chars
    is_menu_label = line.rlike(rf"(?iU)^\W*({'|'.join(MENU_LABELS)})\W*$")
    has_boilerplate = line.rlike(f"(?i){'|'.join(BOILERPLATE_PHRASES)}")
    is_noisy = (n_punctuation_runs > 1) & (
        100 * n_punctuation_runs > rules.max_punctuation_runs * n_words
    )
    return (
        F.when(~line.rlike(WORD_PATTERN), F.lit(None))
        .when(is_menu | (is_short & is_menu_label), "navigation")
        .when(is_short & has_boilerplate, "boilerplate")
        .when(~line.rlike(SENTENCE_MARK_PATTERN) | is_noisy, "punctuation")
    )


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _count_repeated_ngram_words(words: Column, ngram_size: int) -> Column:
    """Count the words covered by repeated n-grams. Sorting keeps this O(n log n) for long texts.

    As a fast path, hash every second word of each n-gram: distinct hashes imply distinct n-grams.
    This rules out repeats in most texts, so full n-grams are only built and compared for the rest.
    """

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, idx: Column) -> Column:
            return ngram["words"].isin(
                *(F.get(sorted_ngrams, idx + offset)["words"] for offset in (-1, 1))
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        lengths = F.transform(
            starts, lambda start, idx: F.least(F.get(starts, idx + 1) - start, size_col)
        )
        return F.aggregate(lengths, F.lit(0), lambda acc, x: acc + x)

    def hash_alternate_words(idx: Column) -> Column:
        return F.xxhash64(*(words[idx + offset] for offset in range(0, ngram_size, 2)))

    def build_ngram(idx: Column) -> Column:
        ngram = F.concat_ws(" ", F.slice(words, idx + 1, size_col))
        return F.struct(ngram.alias("words"), idx.alias("start"))

    size_col = F.lit(ngram_size)
    starts = index_range(F.size(words) - ngram_size + 1)
    duplicate_starts = bind_once(
        F.sort_array(F.transform(starts, build_ngram)), find_duplicate_starts
    )
    return F.when(
        _count_duplicates(F.transform(starts, hash_alternate_words)) == 0, 0
    ).otherwise(bind_once(duplicate_starts, count_covered_words))
