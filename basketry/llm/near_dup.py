"""Near-duplicate classes by ProbMinHash sketches, banding and exact verification.

Texts are bags of five-word shingles, weighted by how often each occurs.  Two
texts are near copies if their probability Jaccard similarity, which for
unrepeated shingles is the plain Jaccard similarity, reaches a threshold.

1. ProbMinHash: every shingle sends a Poisson stream of arrivals, at a rate of
   its weight, to random registers; a register keeps the shingle that came
   first.  A stream ends as soon as it is later than every register's first.
   Two texts agree in a register with a probability of their similarity.
2. Texts that agree in all registers of a band share a bucket.  Exact copies
   are one text from here on, whatever their number.
3. In every bucket each text is paired with one centre, the text with the most
   company over all its buckets.  Verified pairs are joined into classes.
4. In buckets that still hold texts of several classes, sketches of their shingles
   find the pairs that may be near copies.  Each text's closest one is verified and
   classes are joined, as long as most of these are; then every pair that is left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm import differences
from basketry.llm.common import sized, words
from basketry.llm.components import connected_components
from basketry.session import freeze

SHINGLE = 5
BANDS, ROWS = 25, 5  # similarity 0.8 shares a bucket with probability 0.99995, 0.2 with 0.008
REGISTERS = BANDS * ROWS
WORDS_AT_ONCE = 1 << 18


def near_duplicate_classes(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """(doc_id, class_id, links) for every row of ``docs`` (doc_id, text).

    ``class_id`` is the smallest doc_id of the document's class and ``links``
    the number of verified links its text has to different texts.  Exact copies
    are always of one class.  A text of one to four words is a single shingle.
    Null and blank texts have no shingles and stand alone, as do rows with a
    null doc_id, whose class is null.
    """
    docs = docs.select("doc_id", "text")
    sketched = docs.select("doc_id", F.md5("text").alias("digest"), _word_hashes().alias("words"))
    sketches = freeze(sketched.mapInArrow(
        _sketch, "doc_id long, digest string, bands array<long>"))
    texts = sketches.where("doc_id is not null and size(bands) > 0")
    firsts = freeze(texts.groupBy("digest").agg(
        F.min("doc_id").alias("id"), F.min("bands").alias("bands")))

    buckets = _buckets(firsts)
    near = buckets.where("id <> centre").select(F.col("centre").alias("a"), F.col("id").alias("b")).distinct()
    links = _verified(docs, freeze(near), threshold)
    links = freeze(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    links, labels = _with_strays(docs, buckets, links, threshold)

    degree = links.select("a").union(links.select("b")).groupBy(F.col("a").alias("id")).agg(F.count("*").alias("links"))
    classes = (firsts.select("digest", "id").join(labels, "id", "left").join(degree, "id", "left")
               .select("digest", F.coalesce("component", "id").alias("class_id"), "links"))
    return (
        sketches.select("doc_id", F.when(F.size("bands") > 0, F.col("digest")).alias("digest"))
        .join(classes, "digest", "left")
        .select("doc_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("class_id", "doc_id")).alias("class_id"),
                F.coalesce("links", F.lit(0)).alias("links"))
    )


def _word_hashes() -> Column:
    return F.transform(words(F.col("text")), lambda w: F.xxhash64(w))


def _buckets(firsts: DataFrame) -> DataFrame:
    """(bucket, id, centre) for every text in a bucket that holds more than one."""
    rows = firsts.select("id", F.explode("bands").alias("bucket"))
    shared = freeze(rows.join(rows.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1"), "bucket"))
    company = shared.groupBy("id").agg(F.sum("n").alias("company"))
    centres = (shared.join(company, "id").groupBy("bucket")
               .agg(F.max_by("id", F.struct("company", -F.col("id"))).alias("centre")))
    return freeze(shared.select("bucket", "id").join(centres, "bucket"))


def _with_strays(docs: DataFrame, buckets: DataFrame, links: DataFrame, threshold: float) -> tuple[DataFrame, DataFrame]:
    """All links, and the classes they make, once no pair that may be similar is left untested between two classes.

    Only buckets with texts of several classes are carried from round to round,
    and a round joins the classes that it links, not the texts in them.
    """
    labels = connected_components(links)
    mixed = _mixed_buckets(buckets.join(labels, "id", "left").select("bucket", "id", F.coalesce("component", "id").alias("class")))
    sketches = freeze(differences.sketch(_shingle_bags(docs, mixed.select("id").distinct())))
    every = False
    while not mixed.isEmpty():
        pairs = freeze(differences.likely_pairs(mixed, sketches, threshold, every))
        found = _verified(docs, pairs, threshold)
        links = freeze(links.union(found))
        if every:
            break
        every = 2 * found.count() <= pairs.count()  # else few classes are left to join after a few rounds
        if not found.isEmpty():
            of = lambda end: mixed.select(F.col("id").alias(end), F.col("class").alias(f"class_{end}")).distinct()
            joined = connected_components(found.join(of("a"), "a").join(of("b"), "b").select(
                F.col("class_a").alias("a"), F.col("class_b").alias("b"))).withColumnRenamed("id", "class")
            mixed = _mixed_buckets(mixed.join(joined, "class", "left").select(
                "bucket", "id", F.coalesce("component", "class").alias("class")))
    return links, connected_components(links)


def _mixed_buckets(classed: DataFrame) -> DataFrame:
    """The rows (bucket, id, class) of the buckets that hold more than one class."""
    several = classed.groupBy("bucket").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low < high")
    return freeze(classed.join(several.select("bucket"), "bucket"))


def _shingle_bags(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """(id, shingles, counts) of the texts with these ids."""
    ids = freeze(ids.select(F.col(ids.columns[0]).alias("doc_id")))
    return (docs.where("doc_id is not null").join(sized(ids), "doc_id", "leftsemi")
            .select("doc_id", _word_hashes().alias("words")).dropDuplicates(["doc_id"])
            .mapInArrow(_bags, "id long, shingles array<long>, counts array<int>"))


def _verified(docs: DataFrame, pairs: DataFrame, threshold: float) -> DataFrame:
    """The pairs (a, b), of a saved table, whose exact similarity reaches the threshold."""
    bags = _shingle_bags(docs, pairs.select("a").union(pairs.select("b")).distinct())
    side = lambda end: bags.select(F.col("id").alias(end), F.struct("shingles", "counts").alias(f"bag_{end}"))
    both = pairs.join(side("b"), "b").join(side("a"), "a").select(
        "a", "b", "bag_a.shingles", "bag_a.counts", F.col("bag_b.shingles").alias("shingles_b"),
        F.col("bag_b.counts").alias("counts_b"))

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [_rows(batch.column(i)) for i in range(2, 6)]
            hit = [similarity(*bags) >= threshold for bags in zip(*columns, strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(hit, pa.bool_()))

    return freeze(both.mapInArrow(check, "a long, b long"))


def _rows(lists: pa.ListArray) -> list[np.ndarray]:
    offsets, flat = lists.offsets.to_numpy(), lists.values.to_numpy()
    return [flat[i:j] for i, j in zip(offsets[:-1], offsets[1:], strict=True)]


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's distinct shingles in order, with their counts if any occurs twice."""
    for batch in batches:
        found = [np.unique(_shingled(w.view(np.uint64), np.array([len(w)]))[0].view(np.int64), return_counts=True)
                 for w in _rows(batch.column(1))]
        counts = [c if len(c) and c.max() > 1 else c[:0] for _, c in found]
        yield pa.record_batch([batch.column(0), pa.array([s for s, _ in found], pa.list_(pa.int64())),
                               pa.array(counts, pa.list_(pa.int32()))], ["id", "shingles", "counts"])


def similarity(x: np.ndarray, x_counts: np.ndarray, y: np.ndarray, y_counts: np.ndarray) -> float:
    """Exact probability Jaccard similarity of two bags: distinct shingles in order, and counts (none: all one)."""
    if not len(x_counts) and not len(y_counts):
        at = np.searchsorted(x, y)
        shared = int((x[np.minimum(at, len(x) - 1)] == y).sum())
        return shared / (len(x) + len(y) - shared)
    every = np.union1d(x, y)
    a, b = np.zeros(len(every)), np.zeros(len(every))
    a[np.searchsorted(every, x)] = x_counts if len(x_counts) else 1
    b[np.searchsorted(every, y)] = y_counts if len(y_counts) else 1
    shared = (a > 0) & (b > 0)
    with np.errstate(divide="ignore"):
        ratio = a / b
    total = 0.0
    for r in np.unique(ratio[shared]):
        high, at = ratio >= r, shared & (ratio == r)
        total += (1 / (a[high].sum() / a[at] + b[~high].sum() / b[at])).sum()
    return total


def _shingled(flat: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The shingles of texts whose word hashes follow each other in ``flat``, and each one's text.

    A text of fewer than five words is one shingle.
    """
    owner = np.repeat(np.arange(len(lengths)), lengths)
    left = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(flat))  # words from here to the text's end
    hashed = np.zeros(len(flat), np.uint64)
    for i in range(SHINGLE):
        here = np.flatnonzero(left > i)
        hashed[here] += _mixed(flat[here + i] + np.uint64(i + 1))
        hashed = _mixed(hashed)
    whole = (left >= SHINGLE) | (left == lengths[owner])
    return hashed[whole], owner[whole]


def _mixed(x: np.ndarray) -> np.ndarray:
    """The splitmix64 finaliser: a bijection on 64 bits that spreads every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The band keys of each text; an empty list for a text without words."""
    for batch in batches:
        start = 0
        lengths = np.diff(batch.column("words").offsets.to_numpy())
        while start < batch.num_rows:
            n = max(1, int(np.searchsorted(np.cumsum(lengths[start:]), WORDS_AT_ONCE, side="right")))
            part = batch.slice(start, n)
            start += n
            bands = _lists(_banded(_registers(part.column("words"))), lengths[start - n: start] > 0)
            yield pa.record_batch([part.column("doc_id"), part.column("digest"), bands], ["doc_id", "digest", "bands"])


def _lists(rows: np.ndarray, full: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(full * rows.shape[1])]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, rows[full].ravel().view(np.int64))


def _registers(texts: pa.ListArray) -> np.ndarray:
    """One row per text: the shingle that each register saw first."""
    lengths = np.diff(texts.offsets.to_numpy())
    flat = texts.flatten().to_numpy().view(np.uint64)
    first = np.zeros((len(lengths), REGISTERS), np.uint64)
    if not len(flat):
        return first
    flat, owner = _shingled(flat, lengths)
    order = np.lexsort((flat, owner))
    flat, owner = flat[order], owner[order]
    new = np.ones(len(flat), bool)
    new[1:] = (flat[1:] != flat[:-1]) | (owner[1:] != owner[:-1])
    at = np.flatnonzero(new)
    weight = np.diff(np.append(at, len(flat)))
    shingle, owner = flat[at], owner[at]

    soonest = np.full(first.size, np.inf)
    first = first.ravel()
    time, step = np.zeros(len(shingle)), 0
    while len(shingle):
        step += 1
        draw = _mixed(shingle + np.uint64(step * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF))
        time = time - np.log(((draw >> np.uint64(11)) + np.uint64(1)) * 2.0**-53) / weight
        slot = owner * REGISTERS + (_mixed(draw) % np.uint64(REGISTERS)).astype(np.int64)
        np.minimum.at(soonest, slot, time)
        won = soonest[slot] == time
        first[slot[won]] = shingle[won]
        latest = soonest.reshape(-1, REGISTERS).max(axis=1)
        on = time < latest[owner]
        shingle, owner, weight, time = shingle[on], owner[on], weight[on], time[on]
    return first.reshape(-1, REGISTERS)


def _banded(first: np.ndarray) -> np.ndarray:
    """A key for each band of registers."""
    keys = np.zeros((len(first), BANDS), np.uint64)
    for r in range(ROWS):
        keys = _mixed(keys + first[:, r: BANDS * ROWS: ROWS] + np.arange(BANDS, dtype=np.uint64))
    return keys
