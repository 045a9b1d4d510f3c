"""Deduplicate runs of lines across a corpus using a sliding window.

A chunk starts at every line, so chunks overlap and depend only on their own lines. A duplicate
passage is therefore detected in full, regardless of the surrounding text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holderscope.llm.documents import (
    DOC_KEY_COLUMNS,
    index_range,
    with_document_key,
    bind_once,
    restore_input_columns,
    text_or_empty,
    with_columns_no_inline,
)
from holderscope.operators.joins import (
    lookup_join,
    shuffle_join,
    aggregate_by_keys,
    with_group_aggregates,
)
from holderscope.sources.storage import materialize, release_materialized

# Matches the next non-blank line, plus the blank lines before it and any that end the text.
LINE_PATTERN = r"\G(?:\A|\n)(\s*+\S[^\n]*+(?:\s*+\z)?)"


def remove_repeated_chunks(docs: DataFrame, window: int = 2) -> DataFrame:
    """Remove from ``text`` each run of ``window`` or more lines that also occurs earlier.

    An earlier occurrence has a smaller ``doc_id`` or precedes the run in the same text without
    overlapping it. The first occurrence of a line is therefore always kept, and a long run of
    identical lines shrinks to ``window`` lines. Candidates are found by hash and confirmed by exact
    byte comparison. Blank lines are not compared; they are kept or removed with the following line,
    or with the last line if they end the text.

    Adds ``n_chunks_removed``, which counts overlapping chunks separately, and ``n_chars_removed``.
    Null, empty and single-line texts of any length are unchanged, and a text with all its lines
    removed becomes empty. For the handling of ids, duplicate rows and extra columns, see
    :mod:`holderscope.llm.documents`.
    """
    keyed_docs = with_document_key(docs)
    chunks = line_chunks(text_or_empty(), window)
    candidate_positions = _with_duplicate_hash_positions(keyed_docs, chunks)
    # Shuffle the chunk text only for chunks with a duplicate hash.
    indexed_chunks = bind_once(
        chunks,
        lambda array: F.transform("places", lambda i: _make_indexed_chunk(i, array[i])),
    )
    candidates = materialize(
        shuffle_join(keyed_docs, candidate_positions, DOC_KEY_COLUMNS).select(
            *DOC_KEY_COLUMNS, F.inline(indexed_chunks)
        )
    )
    occurrences = with_group_aggregates(
        candidates, ["chunk"], first=F.min(F.struct(*DOC_KEY_COLUMNS, "place"))
    )
    # In a run of identical lines, skip chunks that overlap the first occurrence so it stays intact.
    duplicates = occurrences.filter(
        F.struct(*DOC_KEY_COLUMNS, (F.col("place") - window).alias("place"))
        >= F.col("first")
    )
    duplicate_positions = materialize(
        aggregate_by_keys(duplicates, DOC_KEY_COLUMNS, places=F.collect_set("place"))
    )
    release_materialized(candidate_positions, candidates)

    def drop_duplicate_lines(lines: Column) -> Column:
        drop_indices = F.flatten(
            F.transform("places", lambda i: F.sequence(i, i + window - 1))
        )
        keep_indices = F.array_except(index_range(F.size(lines)), drop_indices)
        return F.concat_ws("\n", F.transform(keep_indices, lambda i: lines[i]))

    deduplicated = bind_once(
        split_lines_keeping_blanks(text_or_empty()), drop_duplicate_lines
    )
    text = F.when(F.isnull("places"), F.col("input_text")).otherwise(deduplicated)
    return restore_input_columns(
        with_columns_no_inline(
            shuffle_join(keyed_docs, duplicate_positions, DOC_KEY_COLUMNS, "left"),
            text=text,
        ),
        text=F.col("text"),
        n_chunks_removed=F.coalesce(F.array_size("places"), F.lit(0)).cast("long"),
        n_chars_removed=(
            F.length(text_or_empty()) - F.length(text_or_empty("text"))
        ).cast("long"),
    )


def line_chunks(text: Column, window: int = 2) -> Column:
    """Return every chunk of ``window`` consecutive lines in order, ignoring blank lines."""

    def build_chunks(lines: Column) -> Column:
        starts = index_range(F.size(lines) - window + 1)
        return F.transform(
            starts, lambda i: F.concat_ws("\n", F.slice(lines, i + 1, window))
        )

    return bind_once(
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S")), build_chunks
    )


def split_lines_keeping_blanks(text: Column) -> Column:
    """Split into non-blank lines with blank lines attached; joining on newlines restores the text."""
    return F.regexp_extract_all(text, F.lit(LINE_PATTERN), 1)


def chunk_hash(chunk: Column) -> Column:
    """Return the hash used to find candidate duplicate chunks."""
    return F.xxhash64(chunk)


def _with_duplicate_hash_positions(keyed_docs: DataFrame, chunks: Column) -> DataFrame:
    """Return, per document, the positions (``places``) of chunks whose hash occurs more than once."""
    hashes = F.posexplode(F.transform(chunks, chunk_hash)).alias("place", "hash")
    hashed = materialize(keyed_docs.select(*DOC_KEY_COLUMNS, hashes))
    duplicate_hashes = aggregate_by_keys(hashed, ["hash"], copies=F.count("*")).filter(
        "copies > 1"
    )
    positions = aggregate_by_keys(
        lookup_join(hashed, duplicate_hashes, ["hash"], "semi"),
        DOC_KEY_COLUMNS,
        places=F.collect_set("place"),
    )
    positions = materialize(positions)
    release_materialized(hashed)
    return positions


def _make_indexed_chunk(position: Column, chunk: Column) -> Column:
    return F.struct(position.alias("place"), chunk.alias("chunk"))
