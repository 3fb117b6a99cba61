"""Read and write a tokenised corpus as Simple-8b encoded binary files, sorted by document id.

::

    <path>/tokens/part-*    self-contained token files, each holding whole documents
    <path>/index            Parquet: each file's offset in the token stream and its doc id range

Files are little-endian, and every section is padded to a multiple of eight bytes::

    header      ten 64-bit integers, the fields of :class:`Header`
    doc_ids     one 64-bit integer per non-null doc id; documents with a null id come last
    bounds      64-bit: the number of tokens before each document, followed by the total
    offsets     64-bit: the number of words and escapes before each block, followed by the totals
    words       see :mod:`cardtide.llm.simple8b`
    escapes     ``escape_bytes`` bytes each
    checksum    CRC-32 of all preceding sections, stored in 64 bits
    end mark    the eight characters ``SIMPLE8B``

Files are written with Spark's built-in writer, so any shared storage works and failed or duplicate
task attempts leave no orphaned files. The texts are shuffled once, to range-partition by doc id.
"""

from __future__ import annotations

import zlib
from collections.abc import Buffer, Iterator, Sequence
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardtide.llm import simple8b
from cardtide.llm.batches import (
    Batches,
    RaggedArray,
    iter_chunks,
    map_batches,
    to_utf8_bytes,
)
from cardtide.llm.frames import releasing_shuffles
from cardtide.llm.token_ids import TextEncoder
from cardtide.operators.skew import broadcast_if_small
from cardtide.scratch import staged

FILE_TOKENS = 2**23

_END_MARK = b"SIMPLE8B"
_VERSION = 1
_LONG = np.dtype("<i8")
_IDS_AT_ONCE = 2**18
_FILES_BY_NAME = 1000
_TASK_DIGITS = 5


class Header(NamedTuple):
    """Token file header. The file starts ``offset`` tokens into partition ``part`` of the corpus."""

    version: int
    block_ids: int
    part: int
    offset: int
    n_documents: int
    n_named: int
    n_tokens: int
    n_words: int
    n_escapes: int
    escape_bytes: int


class TokenFile(NamedTuple):
    """The sections of a token file. Can be used in a training loop without Spark."""

    header: Header
    doc_ids: np.ndarray
    bounds: np.ndarray
    ids: simple8b.PackedIds

    @classmethod
    def of(
        cls, doc_ids: np.ndarray, tokens: RaggedArray, part: int = 0, offset: int = 0
    ) -> TokenFile:
        ids = simple8b.pack(tokens.values)
        counts = (
            len(tokens.sizes),
            len(doc_ids),
            ids.count,
            len(ids.words),
            len(ids.escapes),
        )
        header = Header(
            _VERSION,
            simple8b.IDS_PER_BLOCK,
            part,
            offset,
            *counts,
            ids.escapes.itemsize,
        )
        return cls(header, doc_ids, tokens.bounds, ids)

    @classmethod
    def parse(cls, content: bytes) -> TokenFile:
        """Parse a file, raising ``ValueError`` if it is truncated, corrupt or in another format."""
        view = memoryview(content).cast("B")
        remaining, footer = view[:-16], view[-16:]
        if footer != _checksum(remaining) + _END_MARK:
            raise ValueError("not a whole and undamaged token file")

        def read_section(count: int, dtype: np.dtype | str = _LONG) -> np.ndarray:
            nonlocal remaining
            section = np.frombuffer(remaining, dtype, count)
            remaining = remaining[section.nbytes :]
            return section

        header = Header(*read_section(len(Header._fields)).tolist())
        if header[:2] != (_VERSION, simple8b.IDS_PER_BLOCK):
            raise ValueError("the token file is from another release")
        doc_ids, bounds = read_section(header.n_named), read_section(
            header.n_documents + 1
        )
        offsets = read_section(
            2 * (-(-header.n_tokens // header.block_ids) + 1)
        ).reshape(-1, 2)
        words = read_section(header.n_words, "<u8")
        escapes = read_section(header.n_escapes, f"<u{header.escape_bytes}")
        ids = simple8b.PackedIds(header.n_tokens, words, escapes, offsets)
        return cls(header, doc_ids, bounds, ids)

    def to_bytes(self, end_mark: bytes = _END_MARK) -> bytes:
        _, words, escapes, offsets = self.ids
        long_sections = (np.array(section, _LONG) for section in (*self[:3], offsets))
        unsigned_sections = (
            np.asarray(section, f"<u{section.itemsize}") for section in (words, escapes)
        )
        sections = [*long_sections, *unsigned_sections, bytes(-escapes.nbytes % 8)]
        return b"".join([*sections, _checksum(*sections), end_mark])

    def documents(self, start: int, stop: int) -> RaggedArray:
        """Return the token ids of the documents at positions ``[start, stop)`` in this file."""
        bounds = self.bounds[start : stop + 1]
        return RaggedArray(self.ids.unpack(bounds[0], bounds[-1]), bounds - bounds[0])


def write(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    file_tokens: int = FILE_TOKENS,
) -> DataFrame:
    """Tokenise each text in full, append ``end_id``, write to a new directory, and return the index.

    A file is closed after the document that brings it to ``file_tokens``, so long texts are never
    split across files. A null or empty text is encoded as just ``end_id``. Duplicate rows are kept.
    Rows with the same doc id are ordered by a hash of their text, and null ids sort last. Other
    columns are ignored, and empty input produces an empty index.
    """
    if not 0 <= end_id < 2**31 or file_tokens < 1:
        raise ValueError(
            "end_id must fit a 32-bit integer, and file_tokens must be positive"
        )
    spark = docs.sparkSession
    encoder = spark.sparkContext.broadcast(TextEncoder.from_file(tokenizer_file))

    def pack_files(batches: Batches) -> Batches:
        for file in _build_token_files(batches, encoder.value, end_id, file_tokens):
            yield pa.record_batch({"content": [file.to_bytes(end_mark=b"")]})

    contents_df = map_batches(_sort_by_id(docs), pack_files, "content binary")
    # The text writer outputs each row's bytes unchanged, then the line separator (the end mark).
    writer = contents_df.select(F.col("content").cast("string")).write.option(
        "maxRecordsPerFile", 1
    )
    with releasing_shuffles(spark):
        writer.text(f"{path}/tokens", compression="none", lineSep=_END_MARK.decode())
    with staged(_read_file_metadata(spark, path)) as metadata_df:
        _with_start_offsets(metadata_df).write.parquet(f"{path}/index")
    return index(spark, path)


def index(spark: SparkSession, path: str) -> DataFrame:
    """Return each ``file`` with its ``start`` in the token stream, counts, and first and last doc id."""
    return spark.read.parquet(f"{path}/index")


def read(
    spark: SparkSession,
    path: str,
    between: tuple[int, int] | None = None,
    as_bytes: bool = False,
) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` in the token stream, ``n_tokens`` and ``token_ids``.

    If ``between`` is given, only the files and blocks covering that inclusive doc id range are
    decoded. If ``as_bytes`` is true, token ids are returned as a buffer of little-endian 32-bit
    integers that can be viewed as a tensor. Raises ``FileNotFoundError`` if a required file is missing.
    """

    def decode(batches: Batches) -> Batches:
        for _, file in _parse_token_files(batches):
            yield from _read_document_batches(file, between, as_bytes)

    index_df = index(spark, path)
    ids_type = "binary" if as_bytes else "array<int>"
    schema = f"part long, doc_id long, offset long, n_tokens long, token_ids {ids_type}"
    decoded_df = map_batches(_select_files(index_df, path, between), decode, schema)
    part_offsets_df = index_df.groupBy("part").agg(F.min("start").alias("base"))
    return decoded_df.join(broadcast_if_small(part_offsets_df), "part").selectExpr(
        "doc_id", "base + offset AS start", "n_tokens", "token_ids"
    )


def _checksum(*sections: Buffer) -> bytes:
    return reduce(lambda crc, section: zlib.crc32(section, crc), sections, 0).to_bytes(
        8, "little"
    )


def _sort_by_id(docs: DataFrame) -> DataFrame:
    """Range-partition and sort by doc id, salting with the source partition to avoid duplicate skew."""
    texts_df = docs.select(
        F.col("doc_id").cast("long"), to_utf8_bytes().alias("text")
    ).withColumns({"text_key": F.xxhash64("text"), "origin": F.spark_partition_id()})
    sort_keys = F.asc_nulls_last("doc_id"), "text_key"
    sorted_df = texts_df.repartitionByRange(*sort_keys, "origin").sortWithinPartitions(
        *sort_keys
    )
    return sorted_df.select(F.spark_partition_id().alias("part"), "doc_id", "text")


def _build_token_files(
    batches: Batches, encoder: TextEncoder, end_id: int, file_tokens: int
) -> Iterator[TokenFile]:
    buffer, n_buffered, offset = [], 0, 0

    def flush(part: int) -> TokenFile:
        doc_ids, ids, sizes = map(np.concatenate, zip(*buffer))
        buffer.clear()
        return TokenFile.of(doc_ids, RaggedArray.of_sizes(ids, sizes), part, offset)

    for chunk in iter_chunks(batches):
        part, encoded = chunk["part"][0].as_py(), encoder.encode(
            chunk["text"].to_pylist()
        )
        ids = np.insert(encoded.values, encoded.bounds[1:], end_id)
        ids = ids.astype(np.min_scalar_type(ids.max()))
        bounds = encoded.bounds + np.arange(chunk.num_rows + 1)
        start = 0
        while start < chunk.num_rows:
            stop = min(
                np.searchsorted(bounds, bounds[start] + file_tokens - n_buffered),
                chunk.num_rows,
            )
            non_null_doc_ids = chunk["doc_id"][start:stop].drop_null().to_numpy()
            token_slice = ids[bounds[start] : bounds[stop]]
            buffer.append(
                (non_null_doc_ids, token_slice, np.diff(bounds[start : stop + 1]))
            )
            n_buffered = n_buffered + len(token_slice)
            start = stop
            if n_buffered >= file_tokens:
                yield flush(part)
                n_buffered, offset = 0, offset + n_buffered
    if buffer:
        yield flush(part)


def _select_files(
    index_df: DataFrame, path: str, between: tuple[int, int] | None
) -> DataFrame:
    """Load the files that overlap ``between`` (all files if ``None``), raising if any is missing.

    The check against the index uses only file names and does not read file content.
    """
    patterns = [""]
    if between is not None:
        low, high = between
        index_df = index_df.where(
            (F.col("last_doc_id") >= low) & (F.col("first_doc_id") <= high)
        )
        patterns = _file_glob_patterns(index_df)
    existing_df = _files(index_df.sparkSession, path).select("file")
    if missing := index_df.join(existing_df, "file", "anti").first():
        raise FileNotFoundError(f"{path} has lost the token file {missing.file}")
    return _files(index_df.sparkSession, path, patterns)


def _file_glob_patterns(index_df: DataFrame) -> list[str]:
    """Return globs for consecutive files: exact names if there are few, otherwise a task id range."""
    names = [row.file for row in index_df.take(_FILES_BY_NAME + 1)]
    if len(names) <= _FILES_BY_NAME:
        return names
    tasks_df = index_df.selectExpr("int(split(file, '-')[1]) AS task")
    first_task, last_task = tasks_df.agg(F.min("task"), F.max("task")).first()
    return [f"part-{{{','.join(_range_glob_patterns(first_task, last_task + 1))}}}-*"]


def _range_glob_patterns(start: int, stop: int) -> Iterator[str]:
    """Yield compact globs matching exactly ``[start, stop)``, zero-padded as in Spark file names."""
    while start < stop:
        n_wildcards = max(
            n
            for n in range(_TASK_DIGITS)
            if start % 10**n == 0 and start + 10**n <= stop
        )
        digits = f"{start:0{_TASK_DIGITS}d}"
        yield digits[: len(digits) - n_wildcards] + "?" * n_wildcards
        start += 10**n_wildcards


def _files(
    spark: SparkSession, path: str, patterns: Sequence[str] = ("",)
) -> DataFrame:
    """Load the token files matching ``patterns``, skipping empty files left by tasks with no rows."""
    paths = [f"{path}/tokens/{pattern}" for pattern in patterns or [""]]
    files_df = spark.read.format("binaryFile").load(paths).where(F.lit(bool(patterns)))
    return files_df.where("length > 0").selectExpr(
        "substring_index(path, '/', -1) AS file", "content"
    )


def _parse_token_files(batches: Batches) -> Iterator[tuple[str, TokenFile]]:
    for batch in batches:
        for name, content in zip(batch["file"].to_pylist(), batch["content"]):
            try:
                yield name, TokenFile.parse(content.as_buffer())
            except ValueError as error:
                raise ValueError(f"{name}: {error}") from error


def _read_file_metadata(spark: SparkSession, path: str) -> DataFrame:
    """Collect per-file metadata by reading the files back, which also verifies their integrity."""
    header_fields = "part", "offset", "n_documents", "n_tokens"
    numeric_columns = *header_fields, "first_doc_id", "last_doc_id"

    def extract_metadata(batches: Batches) -> Batches:
        for name, file in _parse_token_files(batches):
            doc_id_range = (
                file.doc_ids[[0, -1]] if file.header.n_named else (None, None)
            )
            values = (
                *(getattr(file.header, field) for field in header_fields),
                *doc_id_range,
            )
            columns = (pa.array([value], pa.int64()) for value in values)
            yield pa.record_batch(
                [pa.array([name]), *columns], ["file", *numeric_columns]
            )

    schema = ", ".join(["file string", *(f"{name} long" for name in numeric_columns)])
    return map_batches(_files(spark, path), extract_metadata, schema)


def _with_start_offsets(metadata_df: DataFrame) -> DataFrame:
    """Replace each file's partition-relative ``offset`` with its global ``start``.

    The unpartitioned window is safe because it has only one row per write task.
    """
    totals_df = metadata_df.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    base_offset = F.sum("total").over(Window.orderBy("part")) - F.col("total")
    joined_df = metadata_df.join(
        totals_df.select("part", base_offset.alias("base")), "part"
    )
    return joined_df.selectExpr("* EXCEPT (base, offset)", "base + offset AS start")


def _read_document_batches(
    file: TokenFile, between: tuple[int, int] | None, as_bytes: bool
) -> Batches:
    header = file.header
    start_doc, stop_doc = 0, header.n_documents
    if between:
        start_doc, stop_doc = map(file.doc_ids.searchsorted, between, ("left", "right"))
    null_doc_ids = pa.nulls(header.n_documents - header.n_named, pa.int64())
    doc_ids = pa.concat_arrays([pa.array(file.doc_ids), null_doc_ids])
    batch_starts = np.flatnonzero(
        np.diff(file.bounds[start_doc:stop_doc] // _IDS_AT_ONCE, prepend=-1)
    )
    for start, stop in pairwise([*(start_doc + batch_starts), stop_doc]):
        ids, bounds = file.documents(start, stop)
        tokens = RaggedArray(ids.astype("<i4"), bounds)
        token_column = (
            [doc_tokens.tobytes() for doc_tokens in tokens.split()]
            if as_bytes
            else tokens.to_arrow()
        )
        yield pa.record_batch(
            {
                "part": np.full(stop - start, header.part),
                "doc_id": doc_ids[start:stop],
                "offset": header.offset + file.bounds[start:stop],
                "n_tokens": tokens.sizes,
                "token_ids": token_column,
            }
        )
