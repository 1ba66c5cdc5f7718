"""Which language a text is in, by averaged subword embeddings and a linear softmax.

A text's words, in lower-case bytes with a space on either side, are cut into
overlapping subwords of 2 to 4 bytes, each hashed to a row of an embedding table.
The average of its rows, through a linear layer and a softmax, gives a
probability for every language.  Table and layer are trained by stochastic
gradient descent; texts kept out of the training then set a temperature, so that
probabilities are as high as the model is right, and the one to reject below.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.tokens import parts, tokenise

UNKNOWN = "und"
BUCKETS = 1 << 15
SIZES = (2, 3, 4)
WIDTH = 16
NO_LETTERS = bytes(b for b in range(128) if not chr(b).isalpha())


class LanguageModel(NamedTuple):
    languages: list[str]
    table: np.ndarray    # an embedding for every bucket
    layer: np.ndarray    # from an embedding to the languages
    bias: np.ndarray
    temperature: float
    surest_wrong: float  # below this probability, too many predictions are wrong


def fit(docs: DataFrame, most_texts: int = 4000, epochs: int = 6, rate: float = 1.0, right: float = 0.99) -> LanguageModel:
    """Learn from ``docs`` (text, lang); rows without a language or a letter teach nothing.

    At most ``most_texts`` different texts are used, as many of each language:
    those with the smallest hashes.  A fifth of them calibrates the model, so that
    of the predictions it is sure of, a share of ``right`` is.
    """
    known = docs.select("lang", "text", F.xxhash64("text").alias("hash")).where("lang is not null").where(_has_letter())
    texts = known.select("lang", "hash").distinct()
    languages = sorted(row.lang for row in texts.select("lang").distinct().collect())
    each = max(1, most_texts // max(1, len(languages)))
    by_hash = Window.partitionBy("lang").orderBy("hash")
    last = (texts.withColumn("place", F.row_number().over(by_hash)).where(F.col("place") <= each)
            .groupBy("lang").agg(F.max("hash").alias("last")))
    chosen = known.join(F.broadcast(last), "lang").where("hash <= last").select("lang", "hash", "text")
    rows = (chosen.mapInArrow(_bags, "lang string, hash long, subwords array<int>, shares array<float>")
            .dropDuplicates(["lang", "hash"]).orderBy("hash", "lang").toArrow())
    return _trained(rows, languages, epochs, rate, right)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score, sure) for every row of ``docs`` (doc_id, text).

    ``score`` is the calibrated probability of the predicted language.  ``sure``
    is false where predictions of such a score are wrong too often: reject those.
    Null texts and texts without a letter are ``und``, with a score of 0.
    """
    scores = (model.table @ model.layer).astype(np.float32)  # the average of scores is the score of the average
    model = model._replace(table=None, layer=None)           # not sent to the tasks

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array([*model.languages, UNKNOWN], pa.string())
        for batch in batches:
            for start, rows in parts(batch.column(1)):
                part = batch.slice(start, rows)
                best, score = _predicted(part.column(1), scores, model)
                nothing = ~part.column(2).to_numpy(zero_copy_only=False) | (len(model.languages) == 0)
                best[nothing], score[nothing] = len(model.languages), 0.0
                yield pa.record_batch([part.column(0), names.take(pa.array(best)), pa.array(score),
                                       pa.array(~nothing & (score >= model.surest_wrong))],
                                      ["doc_id", "lang_pred", "score", "sure"])

    return docs.select("doc_id", "text", F.coalesce(_has_letter(), F.lit(False))).mapInArrow(
        predict, "doc_id long, lang_pred string, score double, sure boolean")


def _has_letter():
    return F.col("text").rlike(r"\p{L}")


def _subwords(letters: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every subword of packed words, and the word it is of."""
    size = np.diff(ends)
    flat = np.full(len(letters) + len(size) + 1, ord(" "), np.uint64)
    flat[np.arange(len(letters)) + np.repeat(np.arange(1, len(size) + 1), size)] = letters
    owner = np.repeat(np.arange(len(size)), size + 1)
    left = np.repeat(ends[1:] + np.arange(1, len(size) + 1), size + 1) - np.arange(len(owner))  # bytes to the closing space
    hashed, buckets, owners = flat[:-1] + np.uint64(1), [], []
    for m in range(2, max(SIZES) + 1):
        whole = left >= m - 1
        hashed, owner, left = hashed[: len(flat) - m + 1], owner[: len(flat) - m + 1], left[: len(flat) - m + 1]
        whole = whole[: len(flat) - m + 1]
        hashed = hashed * np.uint64(0x9E3779B97F4A7C15) + flat[m - 1:] + np.uint64(1)
        if m in SIZES:
            mixed = hashed[whole] ^ (hashed[whole] >> np.uint64(32))
            buckets.append((mixed * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(49)).astype(np.int64))
            owners.append(owner[whole])
    return np.concatenate(buckets), np.concatenate(owners)


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's distinct subwords with their shares of all its subwords."""
    for batch in batches:
        for i in range(batch.num_rows):
            tokens = tokenise(batch.column(2).slice(i, 1), spaces=NO_LETTERS, lower=True)
            found, n = np.unique(_subwords(tokens.letters, tokens.ends)[0], return_counts=True)
            yield pa.record_batch([batch.column(0).slice(i, 1), batch.column(1).slice(i, 1),
                                   pa.array([found.astype(np.int32)], pa.list_(pa.int32())),
                                   pa.array([(n / n.sum()).astype(np.float32)], pa.list_(pa.float32()))],
                                  ["lang", "hash", "subwords", "shares"])


def _trained(rows: pa.Table, languages: list[str], epochs: int, rate: float, right: float) -> LanguageModel:
    random = np.random.default_rng(0)
    table = random.uniform(-1, 1, (BUCKETS, WIDTH)).astype(np.float32) / WIDTH
    layer, bias = np.zeros((WIDTH, len(languages)), np.float32), np.zeros(len(languages), np.float32)
    truth = np.searchsorted(languages, rows.column("lang").to_numpy(zero_copy_only=False)) if len(rows) else np.zeros(0, int)
    bags = [(s.values.to_numpy(), w.values.to_numpy()[:, None])
            for s, w in zip(rows.column("subwords"), rows.column("shares"), strict=True)]
    apart = np.arange(len(bags)) % 5 == 4
    lessons = np.flatnonzero(~apart)
    for epoch in range(epochs):
        pace = rate * (1 - epoch / epochs)
        for i in random.permutation(lessons):
            subwords, shares = bags[i]
            middle = (table[subwords] * shares).sum(axis=0)
            wrong = _softmax(middle @ layer + bias)
            wrong[truth[i]] -= 1
            back = layer @ wrong
            layer -= pace * np.outer(middle, wrong)
            bias -= pace * 0.1 * wrong
            # An average changes little with any one row, so each moves by its share of a fixed number of rows.
            table[subwords] -= pace * np.minimum(shares * BUCKETS / 64, 1) * back
    guesses = np.array([(table[s] * w).sum(axis=0) @ layer + bias for s, w in (bags[i] for i in np.flatnonzero(apart))])
    return LanguageModel(languages, table, layer, bias, *_calibrated(guesses, truth[apart], right))


def _calibrated(guesses: np.ndarray, truth: np.ndarray, right: float) -> tuple[float, float]:
    """The temperature that makes held-back texts likeliest, and the lowest score to trust."""
    if not len(truth):
        return 1.0, 0.0
    def loss(temperature: float) -> float:
        return -np.log(np.maximum(_softmax(guesses / temperature)[np.arange(len(truth)), truth], 1e-12)).mean()
    temperature = float(min(np.geomspace(0.05, 20, 120), key=loss))
    scores = _softmax(guesses / temperature)
    order = np.argsort(-scores.max(axis=1), kind="stable")
    hits = np.cumsum(scores.argmax(axis=1)[order] == truth[order]) / np.arange(1, len(truth) + 1)
    good = np.flatnonzero(hits >= right)
    if not len(good):
        return temperature, 1.0
    return temperature, 0.0 if good[-1] == len(truth) - 1 else float(scores.max(axis=1)[order[good[-1]]])


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def _predicted(texts: pa.Array, scores: np.ndarray, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Each text's most probable language and its probability."""
    rows, n = len(texts), len(model.languages)
    tokens = tokenise(texts, spaces=NO_LETTERS, lower=True)
    total, count = np.zeros((rows, n)), np.zeros(rows)
    if len(tokens.opens) and n:
        codes, words = tokens.encoded()
        ends = np.frombuffer(words.buffers()[1], np.int32)[: len(words) + 1].astype(np.int64)
        buckets, owner = _subwords(np.frombuffer(words.buffers()[2], np.uint8)[: ends[-1]], ends)
        text = np.repeat(np.arange(rows), tokens.per_text)
        count = np.bincount(text, weights=np.bincount(owner, minlength=len(words))[codes], minlength=rows)
        for k in range(n):
            word = np.bincount(owner, weights=scores[buckets, k], minlength=len(words))
            total[:, k] = np.bincount(text, weights=word[codes], minlength=rows)
    if not n:
        return np.zeros(rows, np.int64), np.zeros(rows)
    probability = _softmax((total / np.maximum(count, 1)[:, None] + model.bias) / model.temperature)
    return probability.argmax(axis=1), probability.max(axis=1)
