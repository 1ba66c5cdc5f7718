"""Find likely near copies inside groups of texts by small sketches of their shingles.

A text's sketch has one bit for each of many slots: whether an odd number of its
different shingles falls there.  Two sketches differ in at most as many bits as
the texts differ in shingles, and hardly fewer while slots are plenty.  So a pair
whose sketches differ in more bits than near copies may differ in shingles is
ruled out for certain, and nearly every pair left is one.

A group's texts are packed into blocks, and a matrix product compares two blocks
at once.  Pairs that are ruled out never become rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SLOTS = 16       # slots for each shingle of a text, at least
BLOCK = 512      # texts compared at once
SKETCH = "id long, level int, distinct int, total int, bits binary"


def sketch(bags: DataFrame) -> DataFrame:
    """(id, level, distinct, total, bits) of (id, shingles, counts); texts with 2**level slots."""
    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, shingles, counts in zip(*batch.columns, strict=True):
                found = shingles.values.to_numpy().view(np.uint64)
                level = max(9, int(SLOTS * len(found) - 1).bit_length())
                slots = np.bincount((found & np.uint64((1 << level) - 1)).astype(np.int64), minlength=1 << level) & 1
                often = counts.values.to_numpy()  # only their proportions matter
                total = -(-int(often.sum()) // int(often.min())) if len(often) else len(found)
                rows.append((text.as_py(), level, len(found), total, np.packbits(slots.astype(np.uint8)).tobytes()))
            yield pa.record_batch([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(
                (pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.binary()))], ["id", "level", "distinct", "total", "bits"])
    return bags.mapInArrow(fold, SKETCH)


def likely_pairs(grouped: DataFrame, sketches: DataFrame, threshold: float, every: bool) -> DataFrame:
    """(a, b), a < b: pairs of one group (bucket, id, class) and two classes that may reach ``threshold``.

    All of them if ``every``; otherwise each text's closest one, which is enough to
    join classes that have many links between them.
    """
    members = grouped.join(sketches, "id")
    blocks = F.ceil(F.count("*").over(Window.partitionBy("bucket")) / BLOCK)
    packed = (members.withColumn("block", F.pmod(F.xxhash64("id"), blocks)).groupBy("bucket", "level", "block")
              .agg(F.collect_list(F.struct("id", "class", "distinct", "total", "bits")).alias("texts")))
    place = F.struct("level", "block")
    left = packed.select("bucket", place.alias("place"), F.col("texts").alias("left"))
    right = packed.select("bucket", place.alias("other"), F.col("texts").alias("right"))
    pairs = left.join(right, "bucket").where("place <= other")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for one, two in zip(*batch.columns, strict=True):
                a, b, apart = _compared(_Block(one.values), _Block(two.values), threshold, every)
                yield pa.record_batch([pa.array(a), pa.array(b), pa.array(apart)], ["a", "b", "apart"])

    found = pairs.select("left", "right").mapInArrow(compare, "a long, b long, apart double")
    if not every:
        found = found.groupBy("a").agg(F.min_by("b", F.struct("apart", "b")).alias("b"))
    return found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


class _Block:
    """The texts of one block as arrays."""

    def __init__(self, texts: pa.StructArray):
        self.id, self.cls, self.distinct, self.total = (texts.field(i).to_numpy() for i in range(4))
        self.bits = np.frombuffer(b"".join(texts.field(4).to_pylist()), np.uint8).reshape(len(texts), -1)


def _compared(x: _Block, y: _Block, threshold: float, every: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(a, b, apart) of the pairs that may reach the threshold; each text's closest, unless ``every``."""
    width = min(x.bits.shape[1], y.bits.shape[1])
    left, right = (np.unpackbits(_folded(block.bits, width), axis=1).astype(np.float32) for block in (x, y))
    differ = left.sum(axis=1)[:, None] + right.sum(axis=1) - 2 * (left @ right.T)
    once = (x.total == x.distinct)[:, None] & (y.total == y.distinct)
    both = x.total[:, None] + y.total
    # Let a text have a share p of its shingles that the other lacks, and the other a share q.  Their similarity is
    # (1 - p)(1 - q) / (1 - pq) at most, so that p + q is 2 (1 - s) / (1 + s) at most for a similarity of s.
    most = np.where(once, both, 2 * np.maximum(x.total[:, None], y.total)) * (1 - threshold) / (1 + threshold)
    apart = np.where((differ <= most + 1e-6) & (x.cls[:, None] != y.cls), differ / both, np.inf)
    if every:
        i, j = np.nonzero(np.isfinite(apart))
        return x.id[i], y.id[j], apart[i, j]
    i, j = np.arange(len(x.id)), apart.argmin(axis=1)
    k, m = apart.argmin(axis=0), np.arange(len(y.id))
    a, b, near = np.concatenate([x.id[i], y.id[m]]), np.concatenate([y.id[j], x.id[k]]), np.concatenate([apart[i, j], apart[k, m]])
    near_ones = np.isfinite(near)
    return a[near_ones], b[near_ones], near[near_ones]


def _folded(bits: np.ndarray, width: int) -> np.ndarray:
    """The same sketches with fewer slots: a slot's parity is that of the slots that fall together."""
    while bits.shape[1] > width:
        half = bits.shape[1] // 2
        bits = bits[:, :half] ^ bits[:, half:]
    return bits
