"""Encode batches of text as token ids using a ``tokenizers`` JSON file.

Most words in a corpus are repeats. When a tokenizer is known to encode each word independently,
each worker caches the results and calls the library only on cache misses.
"""

from __future__ import annotations

import json
import re
from array import array
from codecs import charmap_decode
from collections.abc import Callable, Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from cardtide.llm.batches import RaggedArray

# Per-worker cache size: log2 of the slot count, and the limit on cached ids. About 60 MB in total.
_SLOT_BITS = 20
_MAX_CACHED_IDS = 6_000_000

# A cache key is three 64-bit words: up to 23 bytes of the piece, plus its length.
_KEY_BYTES = 23
_KEY_MASKS = (np.tri(_KEY_BYTES + 1, k=-1, dtype=np.uint8) * 255).view("<u8").T.copy()
_HASH_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)

_MAX_FILE_BYTES = 64 * 2**20
# A lookup uses about 200 bytes of memory per piece, so very long texts are looked up in chunks.
_PIECES_AT_ONCE = 2**18

# Latin letters with an optional leading space: a single split-pattern match in any Unicode version.
_PLAIN_WORD = re.compile(rb" ?(?:[A-Za-z]+|\xC3[^\x97\xB7]|[\xC4-\xC8][\x80-\xBF])++")

# Byte-level vocabularies map non-printable bytes to the characters starting at U+0100.
_NON_PRINTABLE_BYTES = [*range(33), *range(127, 161), 173]
_BYTE_TO_UNICODE = "".join(
    chr(256 + _NON_PRINTABLE_BYTES.index(b) if b in _NON_PRINTABLE_BYTES else b)
    for b in range(256)
)


class PieceCache:
    """Direct-mapped cache of token ids for short pieces of text, with vectorised batch lookups.

    Each piece hashes to one slot and evicts the previous entry. The slot stores the piece's bytes
    as its key, so a hash collision causes a cache miss but never returns the wrong ids.
    """

    def __init__(self, slot_bits: int = _SLOT_BITS, capacity: int = _MAX_CACHED_IDS):
        self._slots = np.zeros((2**slot_bits, len(_HASH_MULTIPLIERS) + 1), np.uint64)
        self._shift = np.uint64(64 - slot_bits)
        self._capacity = capacity
        self._ids = array("I")

    def recall(
        self,
        data: bytes,
        offsets: np.ndarray,
        encode_piece: Callable[[bytes], list[int]],
    ) -> RaggedArray:
        """Return the token ids of each piece of ``data`` between consecutive ``offsets``.

        ``encode_piece`` is called once for each distinct piece that is not in the cache.
        """
        if len(self._ids) > self._capacity:
            self._slots[:], self._ids = 0, array("I")
        lengths = np.diff(offsets)
        keys = _keys(data, offsets[:-1], np.minimum(lengths, _KEY_BYTES))
        slots = (sum(map(np.multiply, keys, _HASH_MULTIPLIERS)) >> self._shift).astype(
            np.intp
        )
        *cached_keys, spans = self._slots.take(slots, axis=0).T
        is_miss = np.any(
            [lengths > _KEY_BYTES, *map(np.not_equal, cached_keys, keys)], axis=0
        )

        misses = np.flatnonzero(is_miss)
        missed_pieces = _to_piece_array(data, offsets).take(misses).dictionary_encode()
        bounds = [len(self._ids)]
        for piece in missed_pieces.dictionary.to_numpy(zero_copy_only=False).tolist():
            self._ids.fromlist(encode_piece(piece))
            bounds.append(len(self._ids))
        # A span stores the offset of a piece's first id in its high 32 bits and the count in the low 32.
        spans[misses] = ((np.array(bounds)[:-1] << 32) + np.diff(bounds))[
            missed_pieces.indices
        ]
        to_insert = misses[lengths[misses] <= _KEY_BYTES]
        to_insert = to_insert[np.unique(slots[to_insert], return_index=True)[1]]
        self._slots[slots[to_insert]] = np.column_stack(
            [column[to_insert] for column in (*keys, spans)]
        )

        starts, sizes = np.divmod(spans.astype(np.int64), 2**32)
        cached = RaggedArray.of_sizes(np.asarray(self._ids), sizes)
        positions = np.repeat(starts - cached.bounds[:-1], sizes) + np.arange(
            cached.bounds[-1]
        )
        return RaggedArray(cached.values[positions], cached.bounds)


class TextEncoder:
    """Encodes each text to the same token ids that ``tokenizers`` produces for the full text.

    Special tokens are not added, and special-token strings in the input are treated as ordinary
    text. Truncation and padding settings in the tokenizer file are ignored.
    """

    def __init__(self, definition: str):
        self._definition = definition
        self._by_words = _is_gpt2_style_bpe(json.loads(definition))

    @classmethod
    def from_file(cls, path: str) -> TextEncoder:
        """Load the tokenizer's JSON file from the driver's local filesystem."""
        if Path(path).stat().st_size > _MAX_FILE_BYTES:
            raise ValueError(f"{path} is too large to be sent to every executor")
        return cls(Path(path).read_text(encoding="utf-8"))

    def encode(self, texts: Sequence[bytes]) -> RaggedArray:
        """Return the token ids of UTF-8 texts. Invalid bytes are replaced with U+FFFD."""
        texts = [text.decode(errors="replace").encode() for text in texts]
        if not self._by_words:
            ids = [np.array(self._ask_library(text), np.uint32) for text in texts]
            return RaggedArray.of_sizes(
                np.concatenate([np.empty(0, np.uint32), *ids]), [*map(len, ids)]
            )
        data, offsets, first_piece_indices = _split_texts(texts)
        ids = [np.empty(0, np.uint32)]
        sizes = [np.empty(0, np.int32)]
        for start in range(0, len(offsets) - 1, _PIECES_AT_ONCE):
            chunk_offsets = offsets[start : start + _PIECES_AT_ONCE + 1]
            chunk_ids = self._memory.recall(
                data[chunk_offsets[0] : chunk_offsets[-1]],
                chunk_offsets - chunk_offsets[0],
                self._learn,
            )
            ids.append(chunk_ids.values)
            sizes.append(chunk_ids.sizes.astype(np.int32))
        piece_ids = RaggedArray.of_sizes(np.concatenate(ids), np.concatenate(sizes))
        return RaggedArray(piece_ids.values, piece_ids.bounds[first_piece_indices])

    @cached_property
    def _memory(self) -> PieceCache:
        return PieceCache()

    @cached_property
    def _merge(self) -> Callable:
        return self._tokenizer.model.tokenize

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _ask_library(self, text: bytes) -> list[int]:
        return self._tokenizer.encode(text.decode(), add_special_tokens=False).ids

    def _learn(self, piece: bytes) -> list[int]:
        """Encode an uncached piece. Plain words go directly to the BPE model, which is twice as fast."""
        if _PLAIN_WORD.fullmatch(piece):
            return [
                token.id
                for token in self._merge(
                    charmap_decode(piece, None, _BYTE_TO_UNICODE)[0]
                )
            ]
        return self._ask_library(piece)


def _is_gpt2_style_bpe(definition: dict) -> bool:
    """Return whether this is plain byte-level BPE with full byte coverage and GPT-2 pre-tokenisation."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    return bool(
        (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and sum(len(token) == 1 for token in model["vocab"]) >= 256
        and all(token["special"] for token in definition.get("added_tokens", ()))
    )


def _split_texts(texts: Sequence[bytes]) -> tuple[bytes, np.ndarray, np.ndarray]:
    """Return the concatenated texts, the piece offsets, and the index of each text's first piece.

    Texts are split where a visible character is followed by a space or line feed, where a letter is
    followed by a visible ASCII non-letter, and after a lone line feed. No token spans these
    boundaries, because the split pattern ends a match at each of them and has no lookbehind.
    """
    data = b"".join(texts)
    codes = np.frombuffer(data, np.uint8)
    is_visible = (codes > 32) & (codes < 127)
    is_letter = ((codes | 32) - ord("a")) < 26
    # These are the UTF-8 lead bytes of U+00C0 to U+07FF, a range that contains no whitespace.
    ends_visible_char = is_visible | np.roll((codes >= 0xC3) & (codes <= 0xDF), 1)
    is_boundary = np.zeros(len(codes) + 1, bool)
    is_boundary[1:-1] = ends_visible_char[:-1] & (
        (codes[1:] == ord(" ")) | (codes[1:] == ord("\n"))
    )
    is_boundary[1:-1] |= is_letter[:-1] & is_visible[1:] & ~is_letter[1:]
    is_boundary[2:-1] |= (
        ends_visible_char[:-2] & (codes[1:-1] == ord("\n")) & is_visible[2:]
    )
    text_offsets = np.cumsum([0, *map(len, texts)])
    is_boundary[text_offsets] = True
    piece_offsets = np.flatnonzero(is_boundary)
    return data, piece_offsets, np.searchsorted(piece_offsets, text_offsets)


def _to_piece_array(data: bytes, offsets: np.ndarray) -> pa.LargeBinaryArray:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _keys(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> list[np.ndarray]:
    uint64_windows = np.ndarray(len(data) + 17, "<u8", data + bytes(24), strides=(1,))
    words = [
        uint64_windows[starts + 8 * i] & masks[lengths]
        for i, masks in enumerate(_KEY_MASKS)
    ]
    words[-1] |= lengths.astype(np.uint64) << np.uint64(56)
    return words
