"""Token ids of whole documents, written as compressed binary files and read back.

Documents are range-partitioned in the order wanted; each partition becomes one file of
segments, each segment holding whole documents, their ids coded in blocks by
:mod:`~basketry.llm.range_coder`.  Every block has a checksum over its ids, so a
damaged file raises instead of giving wrong ids.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.files import opened, replacing
from basketry.llm.range_coder import Frequencies, decode, encode
from basketry.llm.tokens import parts
from basketry.session import freeze

SEGMENT = 1 << 20  # ids after which a segment is closed; with one batch of texts, it bounds what a task holds
BLOCK = 1024
TEXT_BYTES = 1 << 21  # encoded at once; a longer text is encoded alone
MOST_WORDS = 500_000  # distinct words that a task remembers
COMPARED = 20  # texts of every task that are also encoded whole


def write_ids(docs: DataFrame, tokenizer_file: str, out_dir: str, end_id: int = 1, order: str | None = None) -> DataFrame:
    """Encode every text, end it with ``end_id``, and write all ids in ascending doc_id order.

    ``order`` names another column to write the documents by, such as their place
    in a shuffled mix.  Returns the index of the files: (file, segment, offset,
    n_bytes, n_ids).  A null or empty text is its end id alone; rows with a null
    doc_id come first, and repeated rows are all kept.  A tokenizer whose tokens
    cross white space is refused.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = f.read()  # sent along, as executors may not have the file

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file = f"ids-{TaskContext.get().partitionId():06d}.bin"
        index, offset = [], 0
        with replacing(f"{out_dir}/{file}") as out:
            for docs_part, ids in _segments(batches, tokenizer, end_id):
                data = _pack(docs_part, ids)
                out.write(data)
                index.append((file, len(index), offset, len(data), len(ids)))
                offset += len(data)
        yield pa.record_batch([pa.array([row[i] for row in index], kind) for i, kind in enumerate(
            (pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))], INDEX)

    place = F.col(order or "doc_id").cast("long").alias("place")
    ordered = (docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"), place)
               .repartitionByRange(F.col("place").asc_nulls_first())
               .sortWithinPartitions(F.col("place").asc_nulls_first(), "text").drop("place"))
    return freeze(ordered.mapInArrow(write, "file string, segment int, offset long, n_bytes long, n_ids long"))


INDEX = ["file", "segment", "offset", "n_bytes", "n_ids"]


def read_ids(index: DataFrame, out_dir: str) -> DataFrame:
    """(doc_id, start, ids) of every document in the files.

    ``start`` counts the ids of all documents before it; ``ids`` holds its own
    as little-endian unsigned 32-bit integers.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            system, path = opened(f"{out_dir}/{row['file']}")
            with system.open_input_file(path) as f:
                docs_part, ids = _unpack(f.read_at(row["n_bytes"], row["offset"]))
            ends = np.cumsum(docs_part.column("n").to_numpy())
            data = pa.Array.from_buffers(pa.large_binary(), len(ends), [
                None, pa.py_buffer(np.concatenate([[0], ends * 4]).astype(np.int64)), pa.py_buffer(ids.astype("<u4"))])
            starts = pa.array(row["start"] + np.concatenate([[0], ends[:-1]]).astype(np.int64))
            whole = pa.record_batch([docs_part.column("doc_id"), starts, data], ["doc_id", "start", "ids"])
            for i in range(0, whole.num_rows, 2000):
                part = whole.slice(i, 2000)
                yield part.set_column(2, "ids", part.column("ids").cast(pa.binary()))

    files = index.groupBy("file").agg(F.sum("n_ids").alias("file_ids"))  # one row per write task
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("file_ids").over(before), F.lit(0)).alias("file_start"))
    inside = Window.partitionBy("file").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    placed = index.join(files, "file").select(
        *INDEX, (F.col("file_start") + F.coalesce(F.sum("n_ids").over(inside), F.lit(0))).alias("start"))
    segments = max(1, index.count())  # a number, or adaptive execution would read these few short rows in one task
    return placed.repartitionByRange(segments, "file", "segment").mapInArrow(read, "doc_id long, start long, ids binary")


def _segments(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Runs of whole documents (doc_id, n) with all their ids."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
    from tokenizers import Tokenizer

    known = _Words(Tokenizer.from_str(tokenizer), end_id)
    doc_ids, lengths, ids, held, compared = [], [], [], 0, False
    for batch in batches:
        for start, rows in parts(batch.column("text"), TEXT_BYTES):
            part = batch.slice(start, rows)
            got, n = _encoded(known, part.column("text"))
            if not compared:
                _compare(known.encoder, part.column("text").slice(0, COMPARED).to_pylist(), got, n)
                compared = True
            doc_ids.append(part.column("doc_id"))
            lengths.append(n)
            ids.append(got)
            held += len(got)
            if held >= SEGMENT:
                yield _joined(doc_ids, lengths, ids)
                doc_ids, lengths, ids, held = [], [], [], 0
    if held:
        yield _joined(doc_ids, lengths, ids)


def _compare(encoder, texts: list[str], ids: np.ndarray, lengths: np.ndarray) -> None:
    """Raise unless encoding word by word gave what encoding whole texts gives."""
    whole = encoder.encode_batch_fast(texts, add_special_tokens=False)
    stops = np.cumsum(lengths)
    for one, stop, n in zip(whole, stops, lengths, strict=False):
        if one.ids != ids[stop - n: stop - 1].tolist():
            raise ValueError("the tokenizer's tokens cross white space, so texts cannot be encoded word by word")


def _joined(doc_ids: list, lengths: list, ids: list) -> tuple[pa.RecordBatch, np.ndarray]:
    table = pa.record_batch([pa.concat_arrays(doc_ids), pa.array(np.concatenate(lengths))], ["doc_id", "n"])
    return table, np.concatenate(ids)


class _Words:
    """The ids of every distinct word met so far, one after another; entry 0 is the end of a text."""

    def __init__(self, encoder, end_id: int):
        self.encoder, self.end = encoder, np.array([end_id], np.int32)
        self.forget()

    def forget(self) -> None:
        self.number: dict[str, int] = {}
        self.pool, self.size = self.end, np.ones(1, np.int64)

    def look_up(self, words: list[str]) -> np.ndarray:
        if len(self.number) > MOST_WORDS:
            self.forget()
        new = [w for w in words if w not in self.number]
        codes = [e.ids for e in self.encoder.encode_batch_fast(new, add_special_tokens=False)]
        self.number.update(zip(new, range(len(self.size), len(self.size) + len(new)), strict=True))
        sizes = np.fromiter(map(len, codes), np.int64, len(codes))
        self.size = np.concatenate([self.size, sizes])
        self.pool = np.concatenate([self.pool, np.fromiter(chain.from_iterable(codes), np.int32, sizes.sum())])
        return np.fromiter(map(self.number.__getitem__, words), np.int64, len(words))


def _encoded(known: _Words, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The ids of some texts, one after another, and how many each has.

    No token crosses white space, so each distinct word is encoded once.
    """
    split = pc.ascii_split_whitespace(texts)
    words = split.flatten().dictionary_encode()
    numbers = known.look_up(words.dictionary.to_pylist())
    ends = np.diff(split.offsets.to_numpy()).cumsum()
    word = np.insert(numbers[words.indices.to_numpy()], ends, 0)
    n = known.size[word]
    stops = np.cumsum(n)
    first = (np.cumsum(known.size) - known.size)[word]
    ids = known.pool[np.repeat(first - (stops - n), n) + np.arange(stops[-1])]
    return ids, np.diff(stops[ends + np.arange(len(ends))], prepend=0)


def _pack(docs_part: pa.RecordBatch, ids: np.ndarray) -> bytes:
    counts = np.bincount(ids)
    symbols = np.flatnonzero(counts)
    ranks, counts = np.searchsorted(symbols, np.arange(len(counts)))[ids], counts[symbols]
    codes = encode(ranks, Frequencies(symbols, counts), BLOCK)
    sums = [zlib.crc32(ids[i: i + BLOCK].astype("<u4")) for i in range(0, len(ids), BLOCK)]
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, docs_part.schema) as out:
        out.write_batch(docs_part)
    gaps = np.diff(symbols, prepend=0)
    tables = [zlib.compress(a.astype("<u4").tobytes(), 1) for a in (gaps, counts)]
    pieces = [sink.getvalue().to_pybytes(), *tables, np.array(sums, "<u4").tobytes(),
              np.array([len(c) for c in codes], "<u4").tobytes(), b"".join(codes)]
    return struct.pack("<6Q", *map(len, pieces)) + b"".join(pieces)


def _unpack(data: bytes) -> tuple[pa.RecordBatch, np.ndarray]:
    sizes = struct.unpack_from("<6Q", data)
    ends = 48 + np.cumsum(sizes)
    docs_part, *arrays, codes = [data[end - size: end] for size, end in zip(sizes, ends, strict=True)]
    arrays[:2] = map(zlib.decompress, arrays[:2])
    gaps, counts, sums, lengths = (np.frombuffer(a, "<u4").astype(np.int64) for a in arrays)
    symbols = np.cumsum(gaps)
    stops = np.cumsum(lengths)
    ids = symbols[decode([codes[b - n: b] for n, b in zip(lengths, stops, strict=True)], int(counts.sum()),
                         Frequencies(symbols, counts), BLOCK)]
    for i, want in enumerate(sums):
        if zlib.crc32(ids[i * BLOCK: (i + 1) * BLOCK].astype("<u4")) != want:
            raise ValueError(f"block {i} of a token file does not match its checksum")
    return pa.ipc.open_stream(docs_part).read_next_batch(), ids
