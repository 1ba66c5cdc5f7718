"""Phrases whose words belong together, from a suffix tree built in independent parts.

1. All words are counted.  Suffixes are split vertically, by their first word,
   into groups that each fit a memory budget; a word with more suffixes than
   that is split further by the word that follows it.
2. Every task cuts its suffixes to the longest phrase, counts equal ones and
   sends them to their group.
3. Each group sorts its suffixes, which lays out its subtree: a node is a run of
   suffixes with the same beginning, and its count the total of the run's leaves.
4. Frequent nodes are scored by how much more often they occur than their parts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.common import sized
from basketry.llm.tokens import parts, tokenise
from basketry.session import freeze, keep

BREAKS = b".,;:!?\n\x0b\x0c\r"
SEEDS = ("basketry words 0", "basketry words 1", "basketry words 2", "basketry words 3")
NO_LANGUAGE = "und"


def mine_phrases(docs: DataFrame, longest: int = 3, least: int = 10, covered: int = 50, top: int = 2000,
                 budget: int = 1 << 20) -> DataFrame:
    """The ``top`` phrases of each language: (lang, rank, phrase, a, l, r, n, score).

    ``docs`` has text and lang (null: ``und``).  A-Z are read in lower case; a
    phrase is 2 to ``longest`` words without one of ``.,;:!?`` or a line break
    between them, with at least ``least`` occurrences.  Of all its cuts in two,
    the one with the lowest score counts (ties: the earliest): the whole millionths of
    a * a / (l * r), for occurrences a of the phrase and l and r of its parts.  A
    phrase goes if ``covered`` per cent of its occurrences or more lie inside
    those of one longer phrase.  n counts the language's words.  Ties rank by
    occurrences, then by phrase.  Null and blank texts have no words, and
    repeated rows count repeatedly.

    About ``budget`` different suffixes are held in memory at once.
    """
    docs = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text")
    words, seed = _numbered_words(docs)
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    groups = 1 + sum(row.n for row in totals.collect()) // budget
    # At most one word for each budget of words in the corpus, so fewer than there are groups.
    hot = np.array([row.key for row in words.where(F.col("n") > budget).select("key").distinct().collect()], np.int64)

    frequent = freeze(words.where(F.col("n") >= least).select("lang", "key", "word", "n"))
    suffixes = docs.mapInArrow(_suffixes(longest, groups, hot, seed),
                               "group long, lang string, keys array<long>, n array<long>")
    nodes = freeze(suffixes.groupBy("group").applyInArrow(_subtree(longest, least), "lang string, keys array<long>, a long"))
    counts = nodes.union(frequent.select("lang", F.array("key"), "n"))
    best = _without_covered(_weakest_cut(nodes, counts), nodes, covered)

    first = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    best = best.withColumn("rank", F.rank().over(first)).where(F.col("rank") <= top)
    spelled = (best.select("lang", "keys", F.posexplode("keys").alias("at", "key"))
               .join(sized(frequent.select("lang", "key", "word")), ["lang", "key"])
               .groupBy("lang", "keys").agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("words"))
               .select("lang", "keys", F.array_join("words.word", " ").alias("phrase")))
    ranked = best.join(spelled, ["lang", "keys"]).withColumn(
        "rank", F.row_number().over(first.orderBy(F.desc("score"), F.desc("a"), "phrase")).cast("long"))
    return (ranked.where(F.col("rank") <= top).join(F.broadcast(totals), "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def _numbered_words(docs: DataFrame) -> tuple[DataFrame, str]:
    """(lang, word, key, n) of all words, cached, and the seed that gives each word of a language its own key."""
    for seed in SEEDS:
        words = keep(docs.mapInArrow(_counted(seed), "lang string, word string, key long, n long")
                     .groupBy("lang", "word", "key").agg(F.sum("n").alias("n")))
        if words.groupBy("lang", "key").count().where("count > 1").isEmpty():
            return words, seed
        words.unpersist()
    raise ValueError("different words share a key under every seed")


def _counted(seed: str):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words, codes, _ in _by_language(batches):
            yield pa.record_batch([pa.repeat(lang, len(words)), words, pa.array(_keys(words, seed)),
                                   pa.array(np.bincount(codes, minlength=len(words)))], ["lang", "word", "key", "n"])
    return count


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Scalar, pa.Array, np.ndarray, np.ndarray]]:
    """Language, distinct words, the number of every word in them, and the phrase-bound piece each word is in."""
    for batch in batches:
        for start, rows in parts(batch.column(1)):
            langs, texts = batch.slice(start, rows).columns
            for lang in langs.unique():
                tokens = tokenise(texts.filter(pc.equal(langs, lang)), BREAKS, b" \t", lower=True)
                if len(tokens.opens):
                    codes, words = tokens.encoded()
                    yield lang, words, codes, np.cumsum(tokens.opens)


def _keys(words: pa.Array, seed: str) -> np.ndarray:
    """A 64-bit number for each word, never 0, which stands for no word."""
    keys = pd.util.hash_array(words.to_numpy(zero_copy_only=False), hash_key=seed, categorize=False)
    return np.maximum(keys, np.uint64(1)).view(np.int64)


def _suffixes(longest: int, groups: int, hot: np.ndarray, seed: str):
    """Equal suffixes of each part, counted and dealt to groups; a row holds one group's, key by key."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words, codes, piece in _by_language(batches):
            suffix = np.zeros((longest, len(codes)), np.int32)  # word numbers from 1; 0 is the piece's end
            for i in range(min(longest, len(codes))):
                suffix[i, : len(codes) - i] = np.where(piece[i:] == piece[: len(codes) - i], codes[i:] + 1, 0)
            suffix = suffix[:, suffix[1] > 0]  # single words are counted already
            suffix = suffix[:, np.lexsort(suffix[::-1])]
            starts = np.flatnonzero(_changes(suffix))
            n = np.diff(np.append(starts, suffix.shape[1]))
            keys = np.concatenate([[0], _keys(words, seed)])[suffix[:, starts]]
            prefix = keys[0].view(np.uint64) + np.where(np.isin(keys[0], hot), keys[1], 0).view(np.uint64)
            group = (prefix % np.uint64(groups)).astype(np.int64)
            order = np.argsort(group, kind="stable")
            edges = np.flatnonzero(_changes(group[None, order]))
            ends = np.append(edges[1:], len(order))
            keys, n = keys[:, order], n[order]
            yield pa.record_batch([
                pa.array(group[order][edges]), pa.repeat(lang, len(edges)),
                pa.array([keys[:, i:j].ravel() for i, j in zip(edges, ends, strict=True)], pa.list_(pa.int64())),
                pa.ListArray.from_arrays(pa.array(np.append(edges, len(order)).astype(np.int32)), pa.array(n)),
            ], ["group", "lang", "keys", "n"])
    return deal


def _subtree(longest: int, least: int):
    """The frequent nodes, of two words and more, of the subtree that one group's suffixes make."""
    def build(group: pa.Table) -> pa.Table:
        langs = group.column("lang").combine_chunks().dictionary_encode()
        rows = [r for chunk in group.column("keys").chunks for r in _rows(chunk)]
        sizes = np.array([len(r) // longest for r in rows])
        suffix = np.concatenate([np.repeat(langs.indices.to_numpy(), sizes)[None],
                                 np.concatenate([r.reshape(longest, -1) for r in rows], axis=1)])
        n = np.concatenate([chunk.flatten().to_numpy() for chunk in group.column("n").chunks])
        order = np.lexsort(suffix[::-1])
        suffix, n = suffix[:, order], n[order]
        found = []
        for depth in range(2, longest + 1):
            starts = np.flatnonzero(_changes(suffix[: depth + 1]))
            total = np.add.reduceat(n, starts)
            starts, total = (a[(total >= least) & (suffix[depth, starts] != 0)] for a in (starts, total))
            keys = pa.ListArray.from_arrays(pa.array(np.arange(len(starts) + 1, dtype=np.int32) * depth),
                                            pa.array(suffix[1: depth + 1, starts].T.ravel()))
            found.append(pa.table([langs.dictionary.take(pa.array(suffix[0, starts])), keys, pa.array(total)], ["lang", "keys", "a"]))
        return pa.concat_tables(found)
    return build


def _rows(lists: pa.ListArray) -> list[np.ndarray]:
    offsets, flat = lists.offsets.to_numpy(), lists.values.to_numpy()
    return [flat[i:j] for i, j in zip(offsets[:-1], offsets[1:], strict=True)]


def _changes(sorted_columns: np.ndarray) -> np.ndarray:
    """Which entries differ from the one before them; the first always does."""
    new = np.ones(sorted_columns.shape[1], bool)
    new[1:] = (sorted_columns[:, 1:] != sorted_columns[:, :-1]).any(axis=0)
    return new


def _weakest_cut(nodes: DataFrame, counts: DataFrame) -> DataFrame:
    """Each phrase with the counts of its parts at the cut that scores lowest."""
    cuts = nodes.select("*", F.explode(F.sequence(F.lit(1), F.size("keys") - 1)).alias("k"))
    cuts = cuts.select("*", F.slice("keys", F.lit(1), F.col("k")).alias("left"),
                       F.slice("keys", F.col("k") + 1, F.size("keys")).alias("right"))
    part = lambda side, name: counts.select("lang", F.col("keys").alias(side), F.col("a").alias(name))
    cuts = cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"])
    # Up to 38 digits are exact: enough for phrases that occur ten thousand billion times.
    a, lr = "cast(a as decimal(15, 0))", "cast(l as decimal(15, 0)) * cast(r as decimal(15, 0))"
    score = F.expr(f"(cast({a} * {a} as decimal(31, 0)) * 1000000) div ({lr})")
    lowest = cuts.groupBy("lang", "keys").agg(F.min(F.struct(score.alias("score"), "k", "l", "r", "a")).alias("cut"))
    return lowest.select("lang", "keys", "cut.a", "cut.l", "cut.r", "cut.score")


def _without_covered(phrases: DataFrame, nodes: DataFrame, covered: int) -> DataFrame:
    """The phrases that do not mostly occur inside one longer phrase."""
    size = F.size("keys")
    inner = nodes.where(size > 2).select("lang", "a", "keys", F.explode(F.sequence(F.lit(2), size - 1)).alias("m"))
    inner = inner.select("lang", "a", "keys", "m", F.explode(F.sequence(F.lit(1), size - F.col("m") + 1)).alias("i"))
    most = (inner.select("lang", F.slice("keys", F.col("i"), F.col("m")).alias("keys"), "a")
            .groupBy("lang", "keys").agg(F.max("a").alias("longer")))
    return (phrases.join(most, ["lang", "keys"], "left")
            .where(100 * F.coalesce("longer", F.lit(0)) < covered * F.col("a")).drop("longer"))
