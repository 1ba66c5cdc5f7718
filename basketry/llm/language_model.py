"""Score texts with a context-mixing language model learned from the corpus.

A text is spelled as the steps of a Huffman tree over its characters.  Four
predictors guess each step from the last 1, 2, 4 and 6 characters, hashed into
tables of how often either way was taken in all training texts.  A gate, which
of the longer contexts have been seen, chooses the weights that add up the
guesses on the logistic scale; weights are learned online from all training
texts, by many tasks at once.  A last table corrects the mixture where it was
too sure or too shy.

Beside it stands a plain word-frequency score, to compare with.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.session import freeze

ORDERS = (1, 2, 4, 6)
SLOT_BITS = 20           # steps told apart per predictor: the size of all tables is fixed
PART = 1 << 16           # table entries that travel in one row
CHARS_AT_ONCE = 1 << 19
LEFT_OUT = 1 << 17       # characters that are taken out of the tables together while weights are learned from them
END, ESCAPE = 0, 0x110000
RARE_BITS = 21           # a character outside the tree is spelled as a number
CORRECTIONS = 48


def score_texts(docs: DataFrame, held_out: Column, common: int = 200_000) -> DataFrame:
    """The log10 probability of every text under a plain and a context-mixing model.

    ``docs`` has doc_id and text; where ``held_out`` is true, or null, the text
    is not learned from.  A-Z are read in lower case and white space as one
    space; words and one end per text are its tokens.  Returns doc_id, held_out,
    n_tokens, n_known (tokens that training texts hold), train_tokens,
    base_score (by smoothed token frequency), score, and bits_per_byte.

    All counts, the characters that shape the tree and the mixing weights come
    from all training texts.  Rows with equal ids are scored as one document; a
    null text is its end alone.
    """
    docs = docs.select("doc_id", F.coalesce(held_out, F.lit(True)).alias("held_out"), F.coalesce("text", F.lit("")).alias("text"))
    train = docs.where("not held_out")
    counted = freeze(train.select("text").mapInArrow(_counts, "is_char boolean, token long, n long")
                     .groupBy("is_char", "token").agg(F.sum("n").alias("n")))
    counts = counted.where("not is_char").drop("is_char")
    total = counts.agg(F.sum("n"), F.count("*")).first()
    n_train, n_distinct = total[0] or 0, total[1]
    known = counts.orderBy(F.desc("n"), "token").limit(common).toPandas().sort_values("token").to_numpy(np.int64)

    # As many rows as there are characters in Unicode, at most.
    tree = _Tree({r["token"]: r["n"] for r in counted.where("is_char").collect()})
    seen = _gathered(train, tree)
    model = _Model(tree, seen, *_fitted(train, tree, seen))

    spread = n_train + 0.5 * (n_distinct + 1)
    shared = docs.sparkSession.sparkContext.broadcast((model, known, spread))
    read = lambda rare: docs.mapInArrow(lambda batches: _scored(batches, *shared.value, rare),
                           "doc_id long, held_out boolean, token long, n long, n_known long, base double, score double, bytes long")
    base = lambda n: F.log10((n + 0.5) / F.lit(spread))
    # Only tokens beyond the common ones travel to be looked up, so no token is on many rows.
    looked_up = (read(True).select("doc_id", "token", "n").join(counts.withColumnRenamed("n", "c"), "token", "left")
                 .groupBy("doc_id").agg(F.sum(F.when(F.col("c").isNotNull(), F.col("n")).otherwise(0)).alias("more_known"),
                                        F.sum(F.col("n") * base(F.coalesce("c", F.lit(0)))).alias("more_base")))
    texts = read(False).groupBy("doc_id").agg(
        F.max("held_out").alias("held_out"), *[F.sum(c).alias(c) for c in ("n", "n_known", "base", "score", "bytes")])
    return texts.join(looked_up.withColumnRenamed("doc_id", "_id"), F.col("doc_id").eqNullSafe(F.col("_id")), "left").select(
        "doc_id", "held_out", F.col("n").alias("n_tokens"),
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(n_train).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("more_base", F.lit(0.0))).alias("base_score"), "score",
        (-F.col("score") * float(np.log2(10)) / F.greatest("bytes", F.lit(1))).alias("bits_per_byte"))


class _Text:
    """Some texts as one run of characters: lower case, a space after every word, END after every text."""

    def __init__(self, texts: pa.Array):
        length = pc.utf8_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
        chars = np.frombuffer("".join(texts.to_pylist()).encode("utf-32-le"), np.uint32)
        chars = chars + np.uint32(32) * ((chars >= 65) & (chars <= 90))
        inside = (chars != 32) & ((chars < 9) | (chars > 13))
        owner = np.repeat(np.arange(len(length)), length)[inside]
        at = np.flatnonzero(inside)
        first = np.ones(len(at), bool)
        first[1:] = (np.diff(at) > 1) | (np.diff(owner) > 0)
        self.chars, self.word = chars[inside], np.cumsum(first) - 1
        self.start = np.flatnonzero(first)
        self.word_owner = owner[self.start]
        self.words = np.bincount(self.word_owner, minlength=len(length))
        ends = np.append(self.start[1:], len(self.chars))
        spaced = np.insert(self.chars, ends, 32) if len(self.start) else self.chars
        size = np.bincount(owner, minlength=len(length)) + self.words
        self.run = np.insert(spaced, np.cumsum(size), END)
        self.size = size + 1

    def tokens(self) -> np.ndarray:
        """A hash of each word."""
        if not len(self.start):
            return np.zeros(0, np.int64)
        place = (np.arange(len(self.chars)) - self.start[self.word]).astype(np.uint64)
        return np.add.reduceat(_mixed(self.chars.astype(np.uint64) | (place << np.uint64(21))), self.start).view(np.int64)


END_TOKEN = 0


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30)) ^ np.uint64(0x5851F42D4C957F2D)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _chunks(texts: pa.Array, most: int = CHARS_AT_ONCE) -> Iterator[tuple[int, int]]:
    """Runs of texts of a bounded length together; one longer text is a run of its own."""
    size = np.cumsum(pc.utf8_length(texts).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(size):
        before = size[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(size, before + most, side="right")))
        yield start, stop
        start = stop


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each token, and each character, stands in the texts of a batch."""
    for batch in batches:
        found, chars = [np.full(batch.num_rows, END_TOKEN)], np.zeros(ESCAPE, np.int64)
        for a, b in _chunks(batch.column(0)):
            text = _Text(batch.column(0).slice(a, b - a))
            found.append(text.tokens())
            chars += np.bincount(text.run, minlength=ESCAPE)
        token, n = np.unique(np.concatenate(found), return_counts=True)
        char = np.flatnonzero(chars)
        is_char = np.arange(len(token) + len(char)) >= len(token)
        yield pa.record_batch([pa.array(is_char), pa.array(np.append(token, char)), pa.array(np.append(n, chars[char]))],
                              ["is_char", "token", "n"])


class _Tree:
    """A Huffman tree over characters: for each, the nodes on its way and the turns taken.

    ``seen`` counts the characters, or lists the texts to count them in.
    """

    def __init__(self, seen: dict[int, int] | list[str]):
        if not isinstance(seen, dict):
            seen = dict(Counter(ord(c) for text in seen for c in text))
        seen = {END: 1, ESCAPE: 1} | seen
        heap = [(n, c) for c, n in seen.items()]
        heapq.heapify(heap)
        above: dict[int, tuple[int, int]] = {}  # the node over a character, or over node k as -k, and the turn from there
        for node in range(1, len(heap)):
            (n, left), (m, right) = heapq.heappop(heap), heapq.heappop(heap)
            above[left], above[right] = (node, 0), (node, 1)
            heapq.heappush(heap, (n + m, -node))

        def way(at: int) -> list[tuple[int, int]]:
            steps = []
            while at in above:
                steps.append(above[at])
                at = -above[at][0]
            return steps[::-1]

        self.symbols = np.array(sorted(seen), np.uint32)
        steps = [way(int(c)) for c in self.symbols]
        self.size = np.array([len(s) for s in steps])
        self.first = np.cumsum(self.size) - self.size
        self.node, self.turn = (np.array([s[k] for taken in steps for s in taken], np.uint32) for k in (0, 1))

    def steps(self, text: _Text) -> tuple[list[np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
        """Table entries per predictor, turns, the steps of each character, and which are outside the tree."""
        run = text.run
        symbol = np.minimum(np.searchsorted(self.symbols, run), len(self.symbols) - 1)
        outside = self.symbols[symbol] != run
        symbol[outside] = len(self.symbols) - 1
        size = self.size[symbol]
        stops = np.cumsum(size)
        step = np.repeat(self.first[symbol] - (stops - size), size) + np.arange(stops[-1])
        node = self.node[step] * np.uint32(0x9E3779B1)
        place = np.arange(len(run)) - np.repeat(np.cumsum(text.size) - text.size, text.size)
        context, slots = np.zeros(len(run), np.uint32), []
        for back in range(1, max(ORDERS) + 1):
            before = np.zeros(len(run), np.uint32)
            before[back:] = run[:-back] + np.uint32(1)
            context = (context + before * (place >= back)) * np.uint32(0x85EBCA6B)
            context ^= context >> np.uint32(15)
            if back in ORDERS:
                mixed = (np.repeat(context, size) ^ node) * np.uint32(0xC2B2AE35)
                slots.append(mixed >> np.uint32(32 - SLOT_BITS))
        return slots, self.turn[step], size, outside


def _gathered(train: DataFrame, tree: _Tree) -> np.ndarray:
    """How often each table entry saw either turn, over all training texts."""
    entries = len(ORDERS) << (SLOT_BITS + 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((len(ORDERS), 2 << SLOT_BITS), np.int64)
        for batch in batches:
            for a, b in _chunks(batch.column(0)):
                slots, turn, *_ = tree.steps(_Text(batch.column(0).slice(a, b - a)))
                for k, slot in enumerate(slots):
                    seen[k] += np.bincount(slot << np.uint32(1) | turn, minlength=2 << SLOT_BITS)
        yield from parts({p: row for p, row in enumerate(seen.reshape(-1, PART)) if row.any()})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, data in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                sums[part] = sums.get(part, 0) + np.frombuffer(data.as_buffer(), np.int64)
        yield from parts(sums)

    def parts(rows: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        for part, row in rows.items():
            yield pa.record_batch([pa.array([part]), pa.array([row.tobytes()])], ["part", "seen"])

    schema = "part long, seen binary"
    found = train.select("text").mapInArrow(count, schema)
    for keys in (["part", F.spark_partition_id() % 64], ["part"]):  # sums of sums, so no task reads from all others
        found = found.repartition(*keys).mapInArrow(add, schema)
    table = np.zeros((entries // PART, PART), np.float32)
    for row in found.toLocalIterator():  # as many rows as the tables have parts
        table[row["part"]] = np.frombuffer(row["seen"], np.int64)
    return table.reshape(len(ORDERS), -1, 2)


def _fitted(train: DataFrame, tree: _Tree, seen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The gated weights, and how often each size of the mixture was met and was right, from all training texts.

    Every task learns online from its own texts by Newton steps, with tables that
    have not seen the texts at hand.  The tasks' weights are averaged, each by how
    firmly its texts settle them (the curvature of their likelihood).
    """
    n = len(ORDERS)
    shared = train.sparkSession.sparkContext.broadcast((tree, seen))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, seen = shared.value
        fit = _Fit()
        for batch in batches:
            for a, b in _chunks(batch.column(0), LEFT_OUT):
                slots, turn, *_ = tree.steps(_Text(batch.column(0).slice(a, b - a)))
                guesses = []
                for slot, table in zip(slots, seen, strict=True):
                    own = np.bincount(slot << np.uint32(1) | turn, minlength=2 << SLOT_BITS).astype(np.float32)
                    guesses.append(_guess(table.take(slot, axis=0) - own.reshape(-1, 2).take(slot, axis=0)))
                fit.learn(guesses, turn)
        yield pa.record_batch([pa.array(np.arange(len(sums := fit.sums()))), pa.array(sums)], ["place", "value"])

    summed = train.select("text").mapInArrow(learn, "place long, value double").groupBy("place").agg(F.sum("value")).collect()
    total = np.zeros(len(_Fit().sums()))
    for place, value in summed:  # a few hundred numbers
        total[place] = value
    shared.destroy()
    curve, firm, met, right = np.split(total, np.cumsum([4 * n * n, 4 * n, CORRECTIONS]))
    return _Fit.solved(curve.reshape(4, n, n), firm.reshape(4, n)), met, right


class _Fit:
    """Logistic regression of the turns on the guesses, for each gate, learned as the texts go by."""

    START, PRIOR = 0.3, 10.0

    def __init__(self):
        n = len(ORDERS)
        self.weight = np.full((4, n), self.START)
        self.curve = np.zeros((4, n, n))
        self.met, self.right = np.zeros(CORRECTIONS), np.zeros(CORRECTIONS)

    def learn(self, guesses: list[np.ndarray], turn: np.ndarray, at_once: int = 1 << 15) -> None:
        gate = _gate(guesses)
        for i in range(0, len(turn), at_once):
            some, part, taken = np.stack([g[i:i + at_once] for g in guesses], 1), gate[i:i + at_once], turn[i:i + at_once]
            for g in range(4):
                at = np.flatnonzero(part == g)
                if not len(at):
                    continue
                x, y = some[at], taken[at]
                mixture = x @ self.weight[g].astype(np.float32)
                bucket, p = _bucket(mixture), 1 / (1 + np.exp(-mixture))
                self.met += np.bincount(bucket, minlength=CORRECTIONS)
                self.right += np.bincount(bucket, y, minlength=CORRECTIONS)
                self.curve[g] += x.T @ (x * (p * (1 - p))[:, None])
                self.weight[g] += np.linalg.solve(self.curve[g] + self.PRIOR * np.eye(len(ORDERS)), x.T @ (y - p))

    def sums(self) -> np.ndarray:
        """What adds up over tasks: curvature, the weights times it, and the counts for the correction."""
        return np.concatenate([self.curve.ravel(), np.einsum("gij,gj->gi", self.curve, self.weight).ravel(), self.met, self.right])

    @classmethod
    def solved(cls, curve: np.ndarray, firm: np.ndarray) -> np.ndarray:
        prior = cls.PRIOR * np.eye(len(ORDERS))
        return np.stack([np.linalg.solve(c + prior, f + cls.PRIOR * cls.START) for c, f in zip(curve, firm, strict=True)])


def _guess(seen: np.ndarray) -> np.ndarray:
    """The log odds of the second turn where either was taken this often."""
    return np.log((seen[:, 1] + np.float32(0.4)) / (seen[:, 0] + np.float32(0.4)))


def _gate(guesses: list[np.ndarray]) -> np.ndarray:
    """Which of the longer contexts lean either way."""
    return (guesses[2] != 0) + 2 * (guesses[3] != 0).astype(np.int8)


def _bucket(mixture: np.ndarray) -> np.ndarray:
    return np.clip((mixture + 12) * ((CORRECTIONS - 1) / 24) + 0.5, 0, CORRECTIONS - 1).astype(np.int8)


class _Model:
    """The predictors' tables, the gated weights and the correction of their sum."""

    def __init__(self, tree: _Tree, seen: np.ndarray, weight: np.ndarray, met: np.ndarray, right: np.ndarray):
        self.tree, self.weight = tree, weight.astype(np.float32)
        self.guess = [_guess(table) for table in seen]
        prior = 50 / (1 + np.exp(-np.linspace(-12, 12, CORRECTIONS)))
        self.correct = np.log((right + prior) / (met - right + 50 - prior)).astype(np.float32)

    def _inputs(self, slots: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
        guesses = [g.take(s) for g, s in zip(self.guess, slots, strict=True)]
        return guesses, _gate(guesses)

    def _mix(self, guesses: list[np.ndarray], gate: np.ndarray) -> np.ndarray:
        return sum(self.weight[:, k].take(gate) * g for k, g in enumerate(guesses))

    def score(self, text: _Text) -> np.ndarray:
        """log10 of each text's probability."""
        slots, turn, size, outside = self.tree.steps(text)
        mixture = self._mix(*self._inputs(slots))
        refined = (mixture + self.correct.take(_bucket(mixture))) * np.float32(0.5)
        cost = np.logaddexp(np.float32(0), np.where(turn == 1, -refined, refined))
        of_char = np.add.reduceat(cost, np.cumsum(size) - size, dtype=np.float64) / np.log(10)
        of_char += outside * (RARE_BITS * np.log10(2))
        return -np.add.reduceat(of_char, np.cumsum(text.size) - text.size)


def _scored(batches: Iterator[pa.RecordBatch], model: _Model, known: np.ndarray, spread: float,
            rare: bool) -> Iterator[pa.RecordBatch]:
    """A row per text with its figures, as far as common tokens tell, or with ``rare`` a row per text and other token."""
    for batch in batches:
        for a, b in _chunks(batch.column("text")):
            part = batch.slice(a, b - a)
            text = _Text(part.column("text"))
            rows = np.arange(part.num_rows)
            token = np.concatenate([text.tokens(), np.full(len(rows), END_TOKEN)])
            owner = np.concatenate([text.word_owner, rows])
            at = np.minimum(np.searchsorted(known[:, 0], token), max(len(known) - 1, 0))
            common = known[at, 0] == token if len(known) else np.zeros(len(token), bool)
            if rare:
                found, n = np.unique(np.stack([owner[~common], token[~common]]), axis=1, return_counts=True)
                yield _rows(part, found[0], found[1], n)
                continue
            base = np.log10((known[at[common], 1] + 0.5) / spread)
            sums = lambda values=None: np.bincount(owner[common], values, minlength=len(rows))
            yield _rows(part, rows, None, text.words + 1, sums(), sums(base), model.score(text),
                        pc.binary_length(part.column("text")).to_numpy(zero_copy_only=False))


def _rows(part: pa.RecordBatch, rows: np.ndarray, token=None, *figures) -> pa.RecordBatch:
    kinds = {"n": pa.int64(), "n_known": pa.int64(), "base": pa.float64(), "score": pa.float64(), "bytes": pa.int64()}
    given = [pa.array(f).cast(kind, safe=False) for f, kind in zip(figures, kinds.values(), strict=False)]
    given += [pa.nulls(len(rows), kind) for kind in list(kinds.values())[len(given):]]
    take = pa.array(rows)
    return pa.record_batch([part.column("doc_id").take(take), part.column("held_out").take(take),
                            pa.nulls(len(rows), pa.int64()) if token is None else pa.array(token), *given],
                           ["doc_id", "held_out", "token", *kinds])
