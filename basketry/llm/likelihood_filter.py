"""Quality rules: plain text figures, then how much a text reads like trusted documents.

Word and symbol n-grams are hashed into a fixed number of buckets.  Two
multinomials over the buckets, one counted on trusted documents and one on the
whole corpus, give every bucket a log ratio; a document's mean log ratio says
how much likelier its n-grams are in trusted text than anywhere, whatever its
length.  A fixed threshold decides for every document, so nothing is left to
chance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.common import SPACES, let, shingle_hashes, sized, whole_row, words
from basketry.session import freeze

TOKEN = r"\p{L}+|[^\p{L}\s]+"
WINDOW = 5


def judge(docs: DataFrame, trusted: DataFrame, min_ratio: float = -0.1, buckets: int = 1 << 16) -> DataFrame:
    """Judge every document; returns ``doc`` (its whole row), the figures, ``ratio``, ``base_failed`` and ``kept``.

    ``trusted`` lists the doc_id of trusted documents, which all count towards the
    target.  ``min_ratio`` is the least mean log ratio (in nats) that is kept.  A null or blank text has
    no words and fails; repeated rows are judged, and counted, each.
    """
    weights = freeze(_bucket_weights(docs, trusted, buckets))
    ratio = let(_ngrams(F.col("text"), buckets), lambda grams: F.aggregate(
        grams, F.lit(0.0), lambda total, g: total + F.get("weights", g)) / F.greatest(F.size(grams), F.lit(1)))
    return (
        docs.select(whole_row(docs, "doc"), F.coalesce("text", F.lit("")).alias("text"),
                    weights.scalar().alias("weights"))
        .select("doc", text_figures(F.col("text")).alias("f"), ratio.alias("ratio"))
        .select("doc", "f.*", "ratio")
        .withColumn("base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))
        .withColumn("kept", ~F.col("base_failed") & (F.col("ratio") >= min_ratio))
    )


def text_figures(text: Column) -> Column:
    """Counts over a whole text, as one struct of longs.

    ``word_chars`` are code points in words, ``n_symbols`` the characters
    ``#*$%&|<>``, ``n_dup_lines`` lines with a word that equal an earlier line,
    ``n_repeat_words`` words inside a five-word window that occurs twice or more.
    """
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    return let(words(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        let(shingle_hashes(w, WINDOW), _words_in_repeats).cast("long").alias("n_repeat_words")))


def _words_in_repeats(windows: Column) -> Column:
    """How many words the windows that occur more than once cover together."""
    def covered(placed: Column) -> Column:
        same = lambda i, j: F.get(placed, i)["window"] == F.get(placed, j)["window"]
        repeated = F.filter(F.transform(placed, lambda x, i: F.when(
            F.coalesce(same(i, i - 1), F.lit(False)) | F.coalesce(same(i, i + 1), F.lit(False)), x["at"])),
            lambda at: at.isNotNull())
        return let(F.sort_array(repeated), lambda at: F.aggregate(
            F.transform(at, lambda a, i: F.least(F.lit(WINDOW), F.coalesce(F.get(at, i + 1) - a, F.lit(WINDOW)))),
            F.lit(0), lambda total, n: total + n))

    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("window"), i.alias("at"))))
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(let(placed, covered))


def _ngrams(text: Column, buckets: int) -> Column:
    """The buckets of all single tokens and pairs of neighbours, in lower case."""
    tokens = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(TOKEN), F.lit(0))
    bucket = lambda *t: F.pmod(F.xxhash64(*t), F.lit(buckets)).cast("int")
    return let(tokens, lambda t: F.concat(
        F.transform(t, lambda x: bucket(x)),
        F.transform(F.slice(t, 2, F.greatest(F.size(t) - 1, F.lit(0))), lambda x, i: bucket(F.get(t, i), x))))


def _bucket_weights(docs: DataFrame, trusted: DataFrame, buckets: int) -> DataFrame:
    """One row with an array: each bucket's log probability in trusted documents less that in all."""
    chosen = freeze(trusted.select(F.col("doc_id").alias("_id")).where("_id is not null").distinct())
    grams = (docs.select("doc_id", "text").join(sized(chosen), F.col("doc_id") == F.col("_id"), "left")
             .select(F.col("_id").isNotNull().cast("long").alias("is_target"),
                     F.explode(_ngrams(F.col("text"), buckets)).alias("bucket")))
    counts = grams.groupBy("bucket").agg(F.sum("is_target").alias("target"), F.count(F.lit(1)).alias("raw"))
    every = docs.sparkSession.range(buckets).select(F.col("id").cast("int").alias("bucket")).join(counts, "bucket", "left")
    count = lambda c: F.coalesce(F.col(c), F.lit(0)) + 0.5
    lined_up = F.array_sort(F.collect_list(F.struct("bucket", count("target").alias("t"), count("raw").alias("r"))))
    totals = every.agg(lined_up.alias("c"), F.sum(count("target")).alias("all_t"), F.sum(count("raw")).alias("all_r"))
    return totals.select(F.transform("c", lambda x: F.log(x["t"] / F.col("all_t")) - F.log(x["r"] / F.col("all_r"))).alias("w"))
