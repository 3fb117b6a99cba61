"""Byte-level BPE encoding and decoding of DataFrames, using ranks from a ``.tiktoken`` file.

Both operations work row by row, without a shuffle. Only the vocabulary is broadcast.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardtide.llm.batches import (
    Batches,
    RaggedArray,
    iter_chunks,
    map_batches,
    to_utf8_bytes,
)
from cardtide.llm.pre_tokens import SPLIT_PATTERN, split
from cardtide.llm.rank_queue import merge_pairs

# Entry count and pre-token length limits for each worker's token ID cache (about 100 MB).
_REMEMBERED_PIECES = 600_000
_REMEMBERED_LENGTH = 48

_MAX_RANK_FILE_BYTES = 64 * 2**20
_REPLACEMENT = "\N{REPLACEMENT CHARACTER}".encode()


class Tokenizer:
    """A byte-level BPE tokenizer that encodes and decodes batches of texts."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a rank for each of the 256 bytes"
            )
        self._ranks = ranks
        self._size = max(ranks.values()) + 1
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [tokens_by_rank.get(rank, _REPLACEMENT) for rank in range(self._size + 1)]
        )
        self._pattern = pattern
        self._known: dict[bytes, bytes] = {}

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> Tokenizer:
        """Load a file on the driver that has one Base64 token and its rank per line."""
        if Path(path).stat().st_size > _MAX_RANK_FILE_BYTES:
            raise ValueError(f"{path} is too large to be sent to every executor")
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, texts: Sequence[str]) -> pa.ListArray:
        """Encode each text as token IDs, merging each distinct pre-token only once."""
        pieces = split(texts, self._pattern)
        dict_encoded = pieces.values.dictionary_encode()
        distinct_pieces = dict_encoded.dictionary.to_numpy(
            zero_copy_only=False
        ).tolist()
        cache_misses = [piece for piece in distinct_pieces if piece not in self._known]
        self._learn(cache_misses)
        encoded_pieces = pa.array(
            [*map(self._known.get, distinct_pieces)], pa.binary()
        ).take(dict_encoded.indices)
        self._forget(cache_misses)
        packed_ids = pc.binary_join(
            pa.ListArray.from_arrays(pieces.offsets, encoded_pieces), b""
        ).to_pylist()
        ids = np.frombuffer(b"".join(packed_ids), np.int32)
        return RaggedArray.of_sizes(
            ids, [len(buffer) // ids.itemsize for buffer in packed_ids]
        ).to_arrow()

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of token IDs to bytes."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            np.where((flat_ids >= 0) & (flat_ids < self._size), flat_ids, self._size)
        )
        offsets = pc.subtract(ids.offsets, ids.offsets[0])
        return pc.binary_join(pa.ListArray.from_arrays(offsets, tokens), b"")

    def _learn(self, pieces: list[bytes]) -> None:
        pieces_to_merge = []
        for piece in pieces:
            if piece in self._ranks:
                self._known[piece] = array("i", [self._ranks[piece]]).tobytes()
            else:
                pieces_to_merge.append(piece)
        merged_ids = merge_pairs(pieces_to_merge, self._ranks, self._size)
        self._known.update(
            zip(pieces_to_merge, (array("i", ids).tobytes() for ids in merged_ids))
        )

    def _forget(self, new_pieces: list[bytes]) -> None:
        """Evict long pre-tokens and, if the cache is full, the newest: frequent ones come early."""
        for piece in new_pieces:
            if len(piece) > _REMEMBERED_LENGTH:
                del self._known[piece]
        if len(self._known) > _REMEMBERED_PIECES:
            for _ in range(len(self._known) - _REMEMBERED_PIECES * 3 // 4):
                self._known.popitem()


def encode(
    docs_df: DataFrame,
    rank_file: str,
    pattern: str = SPLIT_PATTERN,
    round_trip: bool = False,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return ``doc_id`` and the ``token_ids`` of the full text for each row, including duplicates.

    There are no special tokens. Null or empty text produces no IDs, and invalid UTF-8 is replaced
    with U+FFFD. With ``round_trip``, a ``decoded`` column is computed in the same pass. Extra
    columns are dropped unless listed in ``keep``, and empty input produces no rows. A very long
    run without whitespace needs about 25 bytes of memory per input byte.
    """
    tokenizer_bc = _broadcast_tokenizer(docs_df, rank_file, pattern)

    def encode_batches(batches: Batches) -> Batches:
        for chunk in iter_chunks(batches):
            texts = [
                text.decode(errors="replace") for text in chunk["text"].to_pylist()
            ]
            columns = {
                "doc_id": chunk["doc_id"],
                "token_ids": tokenizer_bc.value.encode(texts),
            }
            if round_trip:
                columns["decoded"] = tokenizer_bc.value.decode(columns["token_ids"])
            yield pa.record_batch(columns | {name: chunk[name] for name in keep})

    texts_df = docs_df.select(
        F.col("doc_id").cast("long"), to_utf8_bytes().alias("text"), *keep
    )
    fields = [
        "doc_id long",
        "token_ids array<int>",
        *(["decoded binary"] if round_trip else []),
    ]
    fields += [f"{name} {dtype}" for name, dtype in texts_df.dtypes[2:]]
    return map_batches(texts_df, encode_batches, ", ".join(fields))


def decode(encoded_df: DataFrame, rank_file: str) -> DataFrame:
    """Return ``doc_id`` and the bytes ``decoded`` from ``token_ids`` for each row.

    A null array decodes to empty bytes. A null or out-of-vocabulary ID decodes to U+FFFD.
    """
    tokenizer_bc = _broadcast_tokenizer(encoded_df, rank_file, SPLIT_PATTERN)

    def decode_batches(batches: Batches) -> Batches:
        for batch in batches:
            decoded = tokenizer_bc.value.decode(batch["token_ids"])
            yield pa.record_batch({"doc_id": batch["doc_id"], "decoded": decoded})

    ids = F.coalesce(F.col("token_ids").cast("array<int>"), F.array()).alias(
        "token_ids"
    )
    token_ids_df = encoded_df.select(F.col("doc_id").cast("long"), ids)
    return map_batches(token_ids_df, decode_batches, "doc_id long, decoded binary")


def _broadcast_tokenizer(
    rows: DataFrame, rank_file: str, pattern: str
) -> Broadcast[Tokenizer]:
    """Broadcast the tokenizer so that each worker reuses its cache across tasks."""
    return rows.sparkSession.sparkContext.broadcast(
        Tokenizer.from_file(rank_file, pattern)
    )
