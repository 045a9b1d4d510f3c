"""Exact tokenization that caches encoded pre-tokens instead of encoding every occurrence.

A byte-level BPE tokenizer first splits text into pre-tokens (roughly words) and never merges
across them. Tasks split the text with NumPy and look up the pieces in two cache tiers: a broadcast
hash table of frequent pre-tokens, then a local cache that lives as long as the Python worker. The
tokenizer is called only when both miss. Pre-tokens are never shuffled, and neither tier affects
the result.
"""

import json
import os
from collections.abc import Callable
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from holderscope.llm.arrays import unflatten_strings, flatten_strings

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
TABLE_SLOTS = 2**18
CACHE_SLOTS = 2**20
# A key holds a piece's bytes and length. Pieces that do not fit are never cached.
KEY_BYTES = 24
KEY_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
BATCH_BYTES = 2**20
EMPTY_PIECES = pa.array([], pa.binary())

# Byte-level vocabularies map unprintable bytes to consecutive code points starting at U+0100.
UNPRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
]
BYTE_TO_CODEPOINT = [
    256 + UNPRINTABLE_BYTES.index(b) if b in UNPRINTABLE_BYTES else b
    for b in range(256)
]
# Below this code point, all current Unicode versions classify letters identically.
STABLE_LETTER_LIMIT = "\u0800"


def load_tokenizer(path: str | None = None) -> Tokenizer:
    """Load a tokenizer (from ``TOKENIZER_DIR`` by default) with truncation and padding disabled."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def is_plain_byte_level(config: dict) -> bool:
    """Check for standard byte-level splitting with no normalizer or conflicting added tokens."""

    def is_wordlike(text: str) -> bool:
        return all(character.isalpha() or character == " " for character in text)

    expected = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
    token_conflicts = (
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or is_wordlike(token["content"])
        for token in config["added_tokens"]
    )
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        expected.items() <= pre_tokenizer.items()
        and not config["normalizer"]
        and not any(token_conflicts)
    )


def build_boundary_table(tokenizer: Tokenizer) -> np.ndarray:
    """Build a lookup table marking the byte pairs that always form a pre-token boundary.

    Boundaries occur before whitespace that follows a visible character, and before punctuation
    that follows a letter or digit. Omitting a boundary is always safe, so tokenizers that are not
    plain byte-level get no boundaries and encode whole texts.
    """
    boundary_table = np.zeros((256, 256), bool)
    config = json.loads(tokenizer.to_str())
    if not is_plain_byte_level(config):
        return boundary_table
    alphanumeric = [code for code in range(128) if chr(code).isalnum()]
    boundary_table[np.ix_(range(0x21, 256), list(b" \t\n\r"))] = True
    boundary_table[np.ix_(alphanumeric, list(b'!"#$%&()*+,-./:;<=>?@[]_{|}'))] = True
    for token in config["added_tokens"]:
        token_bytes = list(token["content"].encode())
        boundary_table[token_bytes[:-1], token_bytes[1:]] = False
    return boundary_table


def split_texts(
    texts: pa.Array, boundary_table: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of pieces and each text's offset into it, ending with the total count."""
    data, text_offsets = flatten_strings(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = boundary_table.ravel().take(
        data[:-1].astype(np.uint16) << 8 | data[1:]
    )
    # Detect non-ASCII whitespace by its second-to-last byte to avoid splitting a whitespace run.
    multibyte_indices = np.flatnonzero(is_boundary[2:] & (data[1:] >= 0x80))
    is_boundary[
        multibyte_indices[
            np.isin(data[multibyte_indices], (0x80, 0x81, 0x9A, 0xA0, 0xC2))
        ]
        + 2
    ] = False
    is_boundary[text_offsets] = True
    piece_offsets = np.flatnonzero(is_boundary)
    return unflatten_strings(data, piece_offsets), np.searchsorted(
        piece_offsets, text_offsets
    )


def encode_piece(tokenizer: Tokenizer, piece: bytes, is_byte_level: bool) -> list[int]:
    """Return a piece's token IDs. A plain word is one pre-token, so it skips pre-tokenization."""
    text = piece.decode()
    if (
        is_byte_level
        and text.removeprefix(" ").isalpha()
        and max(text) < STABLE_LETTER_LIMIT
    ):
        byte_level_text = piece.decode("latin-1").translate(BYTE_TO_CODEPOINT)
        return [token.id for token in tokenizer.model.tokenize(byte_level_text)]
    return tokenizer.encode(text, add_special_tokens=False).ids


class PieceHashTable(NamedTuple):
    """A direct-mapped hash table that stores full keys and values in two flat arrays.

    A collision evicts the existing entry.
    """

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def empty(cls, n_slots: int, kind: type) -> Self:
        """Create an empty table whose values have the NumPy dtype ``kind``."""
        return cls(
            np.zeros((n_slots, KEY_BYTES // 8), np.uint64), np.zeros(n_slots, kind)
        )

    def put(self, pieces: pa.Array, values: np.ndarray) -> None:
        """Insert the pieces that fit in a key. If several hash to the same slot, keep the first."""
        cacheable_indices = np.flatnonzero(
            pc.binary_length(pieces).to_numpy() < KEY_BYTES
        )
        keys, slots = self._locate(pieces.take(cacheable_indices))
        slots, first_indices = np.unique(slots, return_index=True)
        self.keys[slots], self.values[slots] = (
            keys[first_indices],
            values[cacheable_indices[first_indices]],
        )

    def get(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return one value per piece and the indices of misses, whose values are undefined."""
        keys, slots = self._locate(pieces)
        return self.values[slots], np.flatnonzero(
            (self.keys.take(slots, 0) != keys).any(axis=1)
        )

    def _locate(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = flatten_strings(pieces)
        length = np.minimum(np.diff(offsets), KEY_BYTES)
        keys = sliding_window_view(np.pad(data, (0, KEY_BYTES)), KEY_BYTES)[
            offsets[:-1]
        ]
        keys *= np.tri(KEY_BYTES + 1, KEY_BYTES, -1, np.uint8).take(length, 0)
        keys[:, -1] = length
        keys = keys.view(np.uint64)
        return keys, (keys @ KEY_MULTIPLIERS >> 32) * len(self.values) >> 32


class PreTokenLookup:
    """A cached mapping from each pre-token to ``value_fn`` applied to its token IDs.

    Create it once on the driver and use it in tasks. The broadcast table has ``table_slots`` slots
    and is prepopulated with the leading entries of ``frequent``.
    """

    def __init__(
        self,
        spark: SparkSession,
        tokenizer: Tokenizer,
        value_fn: Callable[[list[int]], object],
        kind: type,
        frequent: pa.Array = EMPTY_PIECES,
        table_slots: int = TABLE_SLOTS,
        cache_slots: int = CACHE_SLOTS,
    ) -> None:
        self._cuts = build_boundary_table(tokenizer)
        self._summarize = value_fn
        self._kind = kind
        self._cache_slots = cache_slots
        table = PieceHashTable.empty(table_slots, kind)
        frequent = frequent[: table_slots // 2]
        table.put(frequent, self._encode(tokenizer, frequent))
        # Each worker deserializes a broadcast only once, so the empty list can hold its cache.
        self._shared = spark.sparkContext.broadcast((tokenizer, tuple(table), []))

    def resolve(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the distinct pieces' values, each piece's index into them, and text offsets."""
        tokenizer, table, worker_state = self._shared.value
        if not worker_state:
            worker_state.append(PieceHashTable.empty(self._cache_slots, self._kind))
        [cache] = worker_state
        pieces, offsets = split_texts(texts, self._cuts)
        dict_encoded = pieces.dictionary_encode()
        values, table_misses = PieceHashTable(*table).get(dict_encoded.dictionary)
        values[table_misses], cache_misses = cache.get(
            dict_encoded.dictionary.take(table_misses)
        )
        missing_indices = table_misses[cache_misses]
        values[missing_indices] = self._encode(
            tokenizer, dict_encoded.dictionary.take(missing_indices)
        )
        cache.put(
            dict_encoded.dictionary.take(missing_indices), values[missing_indices]
        )
        return values, dict_encoded.indices.to_numpy(), offsets

    def _encode(self, tokenizer: Tokenizer, pieces: pa.Array) -> np.ndarray:
        is_byte_level = bool(self._cuts.any())
        piece_bytes = pieces.to_numpy(zero_copy_only=False)
        encoded = (
            encode_piece(tokenizer, piece, is_byte_level) for piece in piece_bytes
        )
        return np.fromiter(map(self._summarize, encoded), self._kind, len(pieces))
