"""Find benchmark items inside documents, whatever surrounds them.

Texts are compared as lower-case letter and digit runs, so case, punctuation
and table markup hide nothing.

1. A window as long as an item is laid on a document wherever one of the item's
   five-word shingles occurs, at the item's own offset.  A passage similar
   enough to report always shares such a shingle.
2. Each window and each item gets a 64-bit SimHash of its words.  The
   fingerprints are cut into eight blocks; two that differ in at most 15 bits
   agree in some block up to one bit, so an equi-join on blocks, with every
   one-bit variant on the item's side, finds all pairs within that radius.
3. The weighted Jaccard similarity of the shingles decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.common import let, shingle_hashes, sized
from basketry.session import freeze

BLOCKS, RADIUS = 8, 15


def find_leaks(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8) -> DataFrame:
    """(doc_id, item_id, start, similarity) of every benchmark item found in a document.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text.  ``start`` is
    the word at which the item's best window begins (the first of equals).
    Items or documents without text or id match nothing, and repeated rows
    count once.  An item of one to four words is found only as a whole document.
    """
    items = freeze(benchmark.where("item_id is not null").select("item_id", _tokens().alias("words"))
                   .where("size(words) > 0").dropDuplicates(["item_id"])
                   .withColumn("shingles", shingle_hashes(F.col("words"))).withColumn("n", F.size("words")))
    seeds = freeze(items.select("n", F.posexplode("shingles").alias("offset", "shingle")).distinct())

    docs = docs.where("doc_id is not null").select("doc_id", "text")
    places = docs.select("doc_id", F.posexplode(shingle_hashes(_tokens())).alias("at", "shingle"))
    windows = freeze(places.join(sized(seeds), "shingle")
                     .select("doc_id", (F.col("at") - F.col("offset")).alias("start"), "n").distinct())

    ids = freeze(windows.select("doc_id").distinct())
    found = (docs.join(sized(ids), "doc_id", "leftsemi").dropDuplicates(["doc_id"])
             .select("doc_id", _tokens().alias("words")).join(sized(windows), "doc_id"))
    begin = F.greatest("start", F.lit(0))
    end = F.least(F.col("start") + F.col("n"), F.size("words"))
    found = freeze(found.select("doc_id", begin.alias("start"), "n", F.slice("words", begin + 1, end - begin).alias("words"))
                   .withColumn("shingles", shingle_hashes(F.col("words"))).withColumn("print", simhash(F.col("words"))))

    prints = items.withColumn("item_print", simhash(F.col("words"))).select(
        "item_id", "n", F.col("shingles").alias("item_shingles"), "item_print")
    prints = prints.withColumn("block", F.explode(_blocks(F.col("item_print"), variants=True)))
    close = F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS
    alike = (found.withColumn("block", F.explode(_blocks(F.col("print")))).join(prints, ["n", "block"]).where(close)
             .select("doc_id", "item_id", "start",
                     weighted_jaccard(F.col("shingles"), F.col("item_shingles")).alias("similarity")))
    best = F.max(F.struct("similarity", (-F.col("start")).alias("before"))).alias("best")
    return (alike.where(F.col("similarity") >= threshold).groupBy("doc_id", "item_id").agg(best)
            .select("doc_id", "item_id", (-F.col("best.before")).alias("start"), "best.similarity"))


def _tokens() -> Column:
    return F.filter(F.split(F.lower(F.coalesce("text", F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def simhash(words: Column) -> Column:
    """64 bits, each set if more than half of the words' hashes have it set."""
    def bits(h: Column) -> Column:
        ones = lambda i: F.aggregate(h, F.lit(0), lambda n, x: n + F.getbit(x, i).cast("int"))
        return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), lambda out, i: out.bitwiseOR(
            F.when(2 * ones(i) > F.size(h), F.call_function("shiftleft", F.lit(1).cast("long"), i))
            .otherwise(F.lit(0).cast("long"))))
    return let(F.transform(words, lambda w: F.xxhash64(w)), bits)


def _blocks(fingerprint: Column, variants: bool = False) -> Column:
    """The eight bytes of a fingerprint, each with its place; ``variants`` adds all that differ in one bit."""
    flips = [0, *(1 << b for b in range(8))] if variants else [0]
    return F.array(*[F.shiftrightunsigned(fingerprint, 8 * i).bitwiseAND(F.lit(255)).bitwiseXOR(F.lit(f)) + 256 * i
                     for i in range(BLOCKS) for f in flips])


def weighted_jaccard(a: Column, b: Column) -> Column:
    """Similarity of two arrays as bags: shared occurrences over all occurrences."""
    times = lambda bag, x: F.size(F.filter(bag, lambda y: y == x))
    shared = F.aggregate(F.array_intersect(a, b), F.lit(0), lambda n, x: n + F.least(times(a, x), times(b, x)))
    return let(shared, lambda s: s / (F.size(a) + F.size(b) - s))
