"""Tests that token counts and packed sequences match tokenizing each full text directly."""

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holderscope.llm.frequent_pretokens import FAN_IN, find_frequent_pretokens
from holderscope.llm.packing import (
    assemble_sequences,
    pack_best_fit,
    tokenize_and_chunk,
    pack_pieces,
)
from holderscope.llm.pretokens import (
    build_boundary_table,
    encode_piece,
    load_tokenizer,
    split_texts,
)
from holderscope.llm.queries import document_token_counts, packed_pieces
from holderscope.llm.token_counts import count_tokens
from tests.compare import get_physical_plan
from tests.llm.samples import EDGE_CASE_TEXTS, documents, make_sentence, load_texts

TOKENIZER = load_tokenizer()
SPLIT_TABLE = build_boundary_table(TOKENIZER)
WHITESPACE_CHARS = " \n\t\r\x0b\x1c\x85\xa0 ᠎   　"
TEXT_FRAGMENTS = [
    *WHITESPACE_CHARS,
    "  ",
    "\n\n",
    *"as1'.,!<|>_àÀ文🙂",
    "'re",
    "the",
    "<|endoftext|>",
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    (1, "It's 3.14,  they're  <|endoftext|> done\n\n"),
    (2, "x" * 5000),
]


def encode(text, tokenizer=TOKENIZER):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def unpack_token_ids(data):
    return np.frombuffer(data, "<u4").tolist()


@settings(deadline=None, max_examples=500)
@given(st.lists(st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), max_size=3))
def test_splits_only_at_pretoken_boundaries(texts):
    def pretokenize(text):
        return [
            pretoken for pretoken, _ in TOKENIZER.pre_tokenizer.pre_tokenize_str(text)
        ]

    pieces, offsets = split_texts(pa.array(texts, pa.string()), SPLIT_TABLE)
    for text, start, end in zip(texts, offsets, offsets[1:]):
        text_pieces = pieces[start:end].to_pylist()
        assert [
            pretoken
            for piece in text_pieces
            for pretoken in pretokenize(piece.decode())
        ] == pretokenize(text)
        assert [
            i for piece in text_pieces for i in encode_piece(TOKENIZER, piece, True)
        ] == encode(text)


def test_encoding_matches_tokenizer_when_pretokenizer_is_skipped():
    for word in (f" a{chr(code_point)}e" for code_point in range(0x900)):
        assert encode_piece(TOKENIZER, word.encode(), True) == encode(word)


@pytest.mark.parametrize(
    "name, slots",
    [("byte_bpe_50k.json", 10_000), ("byte_bpe_50k.json", 1), ("word_bpe_49k.json", 9)],
)
def test_token_counts_are_independent_of_cache_sizes(spark, name, slots):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    tokenizer = load_tokenizer(path)
    counts_df = count_tokens(documents(spark, TEXTS), path, slots, slots)
    expected = [
        (i, len((t or "").encode()), len(encode(t, tokenizer))) for i, t in TEXTS
    ]
    assert Counter(counts_df.collect()) == Counter(expected)
    assert "Exchange" not in get_physical_plan(counts_df)


@pytest.mark.parametrize("tasks", [1, 2 * FAN_IN + 1])
def test_finds_frequent_pretokens_at_end_of_last_text(spark, tasks):
    last_text = make_sentence(99, 3000) + " often" * 2000 + " also" * 500
    texts = [
        *((i, make_sentence(i, 50)) for i in range(60)),
        (60, None),
        (61, ""),
        (99, last_text),
    ]
    pretokens = find_frequent_pretokens(
        documents(spark, texts).repartition(tasks), TOKENIZER, 20
    )
    assert pretokens[:2].to_pylist() == [b" often", b" also"]
    assert len(pretokens) <= 20


@pytest.mark.parametrize("texts", [[], [(1, None), (2, "")]])
def test_empty_corpus_has_no_frequent_pretokens(spark, texts):
    assert find_frequent_pretokens(documents(spark, texts), TOKENIZER).to_pylist() == []


def test_accepts_frequent_pretokens_from_another_corpus(spark):
    counts_df = count_tokens(
        documents(spark, TEXTS), frequent=pa.array([b" done", b",", b" unseen"])
    )
    actual = Counter((row.doc_id, row.n_tokens) for row in counts_df.collect())
    assert actual == Counter((doc_id, len(encode(text))) for doc_id, text in TEXTS)


def test_token_counts_on_sample_dataset(spark, small):
    sizes = [
        (i, len(text.encode()), len(encode(text))) for i, text in load_texts(small)
    ]
    expected = [(*size, size[2] > 512) for size in sizes]
    assert sorted(document_token_counts(spark, small).collect()) == expected


@given(st.lists(st.integers(1, 20)).map(lambda lengths: sorted(lengths, reverse=True)))
def test_best_fit_selects_fullest_bin_with_capacity(lengths):
    bin_loads = Counter()
    for length, (bin_id, offset) in zip(
        lengths, pack_best_fit(lengths, 20), strict=True
    ):
        best_fit_load = max(
            (load for load in bin_loads.values() if load + length <= 20), default=0
        )
        assert offset == bin_loads[bin_id] == best_fit_load
        bin_loads[bin_id] += length


def test_rejects_piece_longer_than_sequence():
    with pytest.raises(ValueError):
        pack_best_fit([21], 20)


@pytest.mark.usefixtures("many_partitions")
def test_sequences_contain_each_token_exactly_once(spark):
    texts = [*TEXTS, *((i, make_sentence(i, 1 + i % 23)) for i in range(10, 400))]
    pieces_df = tokenize_and_chunk(documents(spark, texts), 48)
    pieces_df = pieces_df.selectExpr("*", "7 AS piece", "8 AS offset")
    packed_df = pack_pieces(pieces_df, 48, pool_size=700)
    actual = Counter()
    for sequence in assemble_sequences(packed_df, 48, pad_id=9).collect():
        ids, end = unpack_token_ids(sequence.ids), 0
        for piece in sequence.pieces:
            assert piece.offset == end
            end += piece.length
            actual[piece.doc_id, piece.start, *ids[piece.offset : end]] += 1
        assert end == sequence.n_tokens <= 48
        assert ids[end:] == ([] if end.bit_count() == 1 else [9] * (48 - end))
    encoded = [(doc_id, [*encode(text), 0]) for doc_id, text in texts]
    assert actual == Counter(
        (doc_id, pos, *ids[pos : pos + 48])
        for doc_id, ids in encoded
        for pos in range(0, len(ids), 48)
    )
    rows = packed_df.collect()
    assert {row.piece for row in rows} == {7}
    assert Counter(
        pack_pieces(pieces_df.repartition(4), 48, pool_size=700).collect()
    ) == Counter(rows)


def test_packs_sample_dataset_with_little_padding(spark, small):
    ids_by_doc = {doc_id: [*encode(text), 0] for doc_id, text in load_texts(small)}
    seq_lengths = defaultdict(int)
    for piece in packed_pieces(spark, small).collect():
        token_ids = np.array(
            ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length], "<u4"
        )
        assert (piece.ids_crc32, piece.doc_tokens) == (
            zlib.crc32(token_ids),
            len(ids_by_doc[piece.doc_id]),
        )
        seq_lengths[piece.sequence_id] += piece.length
    assert max(seq_lengths.values()) == 1024
    assert (
        sum(map(len, ids_by_doc.values()))
        == sum(seq_lengths.values())
        > 0.97 * 1024 * len(seq_lengths)
    )


def test_empty_input(spark):
    assert count_tokens(documents(spark, [])).collect() == []
    assert pack_pieces(tokenize_and_chunk(documents(spark, []), 8), 8).collect() == []
