"""Replace personal data by surrogates of the same type, format, script and gender.

A mail address, number, network address or token is moved by a keyed permutation
of its own format, so that two of them never share a surrogate and none stays as
it is, however crowded the format.  A name gets made-up syllables, one for all
texts; a made-up name that two names share, or that is a real name of the corpus,
is drawn again with one more syllable until all are distinct.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.common import let, sized, whole_row
from basketry.session import BROADCAST_ROW_LIMIT, freeze

LETTER = r"\p{L}\p{N}_"
# Forms of address in front of a name, by the gender that they state.
FEMALE = ["Mrs", "Ms", "Miss", "Frau", "Señora", "Madame", "Госпожа"]
MALE = ["Mr", "Sir", "Herr", "Señor", "Monsieur", "Господин"]
TITLE = rf"(?:{'|'.join([*FEMALE, *MALE])})\.? "
# Syllables that made-up names are built from, by script; female names end in the last one given.
SYLLABLES = {"latin": (["bel", "dor", "fen", "gar", "hol", "kas", "lin", "mar", "nel", "ros", "tam", "vik"], "a"),
             "cyrillic": (["бел", "дор", "вен", "гар", "хол", "кас", "лин", "мар", "нел", "рос", "там", "вик"], "а")}
IP = r"\d{1,3}(?:\.\d{1,3}){3}"
PATTERN = rf"(?<![{LETTER}.+-])(?:" + "|".join([
    rf"[{LETTER}.+-]++@(?:[{LETTER}-]+\.)+\p{{L}}{{2,}}",                                # mail address
    rf"{IP}(?![{LETTER}]|\.\d)",                                                         # network address
    rf"(?:\+\d{{1,3}}[ .-]?)?\(?\d{{3}}\)?[ .-]\d{{3}}[ .-]\d{{4}}(?![{LETTER}])",       # telephone
    rf"\+\d{{1,3}}(?:[ .-]?\(?\d{{2,5}}\)?){{2,5}}(?![{LETTER}])",                       # telephone abroad
    rf"[A-Z]{{2}}\d{{2}}(?: ?[A-Z0-9]{{4}}){{3,7}}(?: ?[A-Z0-9]{{1,3}})?(?![{LETTER}])", # bank account
    rf"\d{{3}}-\d{{2}}-\d{{4}}(?![{LETTER}])",                                           # social security
    rf"\d{{4}}[ -]\d{{4}}[ -]\d{{4}}[ -]\d{{1,7}}(?![{LETTER}])",                        # payment card in groups
    rf"\d{{9,19}}(?![{LETTER}])",                                                        # card, account or identity number
    rf"(?=[a-fA-F]*\d)[0-9a-fA-F]{{32,}}(?![{LETTER}])",                                 # access token
    rf"{TITLE}\p{{Lu}}\p{{L}}+(?: \p{{Lu}}\p{{L}}+)?",                                   # name after a form of address
]) + ")"
WORD = r"\p{Lu}\p{L}+"
WITH_WORDS = rf"{PATTERN}|(?<![{LETTER}]){WORD}"  # also any capitalised word, as it may repeat a name
# First and last sign of the runs of signs that a permutation stays in: digits and lower-case letters by script.
SIGNS = ["09", "az", "ßö", "øÿ", "αω", "ая", "ѐџ", "את", "ءي", "अह", "กฮ", "ぁゖ", "ァヺ", "一鿿", "가힣"]
SIGNS = [(ord(first), ord(last)) for first, last in SIGNS]
HEXADECIMAL = [(ord("0"), ord("9")), (ord("a"), ord("f"))]
OCTETS = [(1, 9), (10, 99), (100, 255), (256, 999)]
STEPS = [1, 2, 3, 4]


def replace_entities(docs: DataFrame, key: str) -> DataFrame:
    """Rewrite every text; returns ``doc`` (the row as it was), ``text`` and ``n_entities``.

    The secret ``key`` decides the surrogates, so tables rewritten with one key
    stay linkable.  First and family names are replaced each by its own surrogate,
    also where they recur in the text without a form of address; the first form of
    address beside a name decides its gender in that text.  Texts without entities
    are returned as they are, null as null.  Repeated texts are rewritten alike.
    """
    names = _names_by_text(docs, key)
    rows = docs.select(whole_row(docs, "doc"), F.col("text"), F.md5("text").alias("digest"))
    pattern = F.when(F.col("names").isNull(), PATTERN).otherwise(WITH_WORDS)
    found = F.regexp_extract_all(F.coalesce("text", F.lit("")), pattern, F.lit(0))
    rows = rows.join(names, "digest", "left").select("doc", "text", pattern.alias("pattern"), let(found, lambda all_found: F.struct(
        all_found.alias("old"), F.transform(all_found, lambda m: _replaced(m, F.col("names"), key)).alias("new"))).alias("found"))
    text = F.array_join(F.transform(F.split("text", F.col("pattern"), -1), lambda part, i: F.concat(
        part, F.coalesce(F.get("found.new", i), F.lit("")))), "")
    changed = F.filter("found.new", lambda new, i: new != F.get("found.old", i))
    return rows.select("doc", F.when(F.size("found.old") == 0, F.col("text")).otherwise(text).alias("text"),
                       F.size(changed).alias("n_entities"))


def _names_by_text(docs: DataFrame, key: str) -> DataFrame:
    """(digest, names): for every text with a form of address, a map from each name to what replaces it."""
    mentions = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(PATTERN), F.lit(0))
    titled = docs.select(F.md5("text").alias("digest"), F.filter(mentions, lambda m: m.rlike(f"^{TITLE}")).alias("found"))
    titled = (titled.where("size(found) > 0").groupBy("digest").agg(F.first("found").alias("found"))
              .select("digest", F.posexplode("found").alias("at", "mention")))
    gender = F.when(F.col("mention").rlike(rf"^(?:{'|'.join(FEMALE)})\.? "), "female ").otherwise("male ")
    script = F.when(F.col("name").rlike(r"\p{IsCyrillic}"), "cyrillic").otherwise("latin")
    named = freeze(titled.select("digest", "at", "mention", F.explode(F.split(_untitled(F.col("mention")), " ")).alias("name"))
                   .groupBy("digest", "name").agg(F.min_by(F.concat(gender, script), "at").alias("kind"))
                   .withColumn("entity", F.lower("name")))
    table = surrogate_table(named.select("kind", "entity").distinct(), key)
    pair = F.struct("name", F.initcap("surrogate"))
    names = freeze(named.join(sized(table), ["kind", "entity"]).groupBy("digest").agg(
        F.map_from_entries(F.collect_list(pair)).alias("names")))
    return F.broadcast(names) if named.count() <= BROADCAST_ROW_LIMIT else names


def surrogate_table(names: DataFrame, key: str) -> DataFrame:
    """(kind, entity, surrogate) for distinct lower-case names, all surrogates distinct and none a name."""
    drawn = freeze(names.withColumn("draw", F.lit(0)).withColumn("surrogate", _made_up_name(key)))
    while True:
        first = drawn.groupBy("kind", "surrogate").agg(F.min("entity").alias("owner"), F.count("*").alias("n")).where("n > 1")
        taken = drawn.select(F.col("entity").alias("surrogate"))
        clash = freeze(
            drawn.join(first, ["kind", "surrogate"]).where("entity <> owner").select("kind", "entity")
            .union(drawn.join(taken, "surrogate", "leftsemi").select("kind", "entity")).distinct())
        if clash.isEmpty():
            return drawn.select("kind", "entity", "surrogate")
        again = drawn.join(clash.withColumn("clashes", F.lit(1)), ["kind", "entity"], "left").select(
            "kind", "entity", (F.col("draw") + F.coalesce("clashes", F.lit(0))).alias("draw"))
        drawn = freeze(again.withColumn("surrogate", _made_up_name(key)))


def _made_up_name(key: str) -> Column:
    """Three syllables, and one more for every ``draw``, picked by a keyed hash of the name."""
    def built(seed: Column, script: str) -> Column:
        parts, female = SYLLABLES[script]
        parts = F.array(*map(F.lit, parts))
        name = F.transform(F.sequence(F.lit(0), F.col("draw") + 2), lambda i: F.get(parts, F.pmod(_number(seed, i), F.size(parts))))
        return F.concat(F.array_join(name, ""), F.when(F.col("kind").startswith("female"), female).otherwise(""))
    seed = F.sha2(F.concat_ws("|", F.lit(key), "kind", "entity", "draw"), 512)
    return let(seed, lambda s: F.when(F.col("kind").endswith("cyrillic"), built(s, "cyrillic")).otherwise(built(s, "latin")))


def _number(seed: Column, i: Column) -> Column:
    """The i-th of 31 numbers below 65,536 in a hexadecimal hash; they repeat after that."""
    return F.conv(F.substr(seed, 4 * F.pmod(i, F.lit(31)) + 1, F.lit(4)), 16, 10).cast("int")


def _untitled(mention: Column) -> Column:
    return F.regexp_replace(mention, f"^{TITLE}", "")


def _replaced(mention: Column, names: Column, key: str) -> Column:
    """What is written for a mention; a capitalised word that is no name of the text stays."""
    known = lambda name: F.coalesce(F.try_element_at(names, name), name)
    titled = F.concat(F.regexp_extract(mention, f"^{TITLE}", 0),
                      F.array_join(F.transform(F.split(_untitled(mention), " "), known), " "))
    return (F.when(mention.rlike(f"^{WORD}$"), known(mention)).when(mention.rlike(f"^{TITLE}"), titled)
            .otherwise(_permuted(mention, key)))


def _permuted(mention: Column, key: str) -> Column:
    """Another address, number or token of the same format, in the mention's notation.

    Notations of one entity give notations of one surrogate.  Numbers as long as
    those of payment cards keep their check digit right, or as wrong as it was.
    """
    def number(entity: Column) -> Column:
        body = F.substr(entity, F.lit(1), F.length(entity) - 1)
        checked = let(_moved_signs(body, SIGNS, key), lambda b: F.concat(b, F.pmod(
            _luhn_sum(entity) - _luhn_sum(F.concat(b, F.lit("0"))), F.lit(10)).cast("string")))
        return F.when(entity.rlike(r"^\d{13,19}$"), checked).otherwise(_moved_signs(entity, SIGNS, key))

    def grouped(signs: Column) -> Column:
        before = lambda i: F.length(F.regexp_replace(F.substr(mention, F.lit(1), i), r"[^\p{L}\p{N}]", ""))
        return F.array_join(F.transform(F.split(mention, ""), lambda c, i: F.when(
            c.rlike(r"[\p{L}\p{N}]"), F.substr(signs, before(i) + 1, F.lit(1))).otherwise(c)), "")

    octets = F.transform(F.split(mention, r"\."), lambda octet: octet.cast("int"))
    bare = F.lower(F.regexp_replace(mention, r"[^\p{L}\p{N}]", ""))
    new = (F.when(mention.contains("@"), F.concat(_moved_signs(F.lower(mention), SIGNS, key), F.lit(".example.com")))
           .when(mention.rlike(f"^{IP}$"), F.array_join(_moved(octets, OCTETS, key).cast("array<string>"), "."))
           .when(mention.rlike(r"^[0-9a-fA-F]{32,}$"), _moved_signs(F.lower(mention), HEXADECIMAL, key))
           .otherwise(let(let(bare, number), grouped)))
    return F.when(mention.rlike(r"\p{Lu}") & ~mention.rlike(r"\p{Ll}"), F.upper(new)).otherwise(new)


def _moved_signs(text: Column, ranges: list[tuple[int, int]], key: str) -> Column:
    codes = _moved(F.transform(F.split(text, ""), F.ascii), ranges, key)
    return F.decode(F.unhex(F.array_join(F.transform(codes, lambda c: F.lpad(F.hex(c), 8, "0")), "")), "UTF-32")


def _moved(codes: Column, ranges: list[tuple[int, int]], key: str) -> Column:
    """A keyed permutation of number arrays that leaves none as it is; every number stays in its range.

    Each step moves every other number by a hash of those between them, which can be
    undone.  All numbers then move on by one, and the steps are undone: as moving on
    by one has no fixed point, neither has the whole.  Numbers outside all ranges stay.
    """
    def along(code: Column, by: Column) -> Column:
        moved = code
        for first, last in ranges:
            moved = F.when(code.between(first, last), first + F.pmod(code - first + by, F.lit(last - first + 1))).otherwise(moved)
        return moved

    def step(now: Column, number: Column) -> Column:
        moves = lambda i: F.pmod(i + number, F.lit(2)) == 0
        others = F.array_join(F.filter(now, lambda _, i: ~moves(i)).cast("array<string>"), ",")
        seed = F.sha2(F.concat_ws("|", F.lit(key), F.abs(number).cast("string"), others), 512)
        by = lambda s, i: F.when(number > 0, _number(s, i)).otherwise(-_number(s, i))
        hashed = let(seed, lambda s: F.transform(now, lambda c, i: F.when(moves(i), along(c, by(s, i))).otherwise(c)))
        return F.when(number == 0, F.transform(now, lambda c: along(c, F.lit(1)))).otherwise(hashed)

    steps = [*STEPS, 0, *[-number for number in reversed(STEPS)]]
    return F.aggregate(F.array(*map(F.lit, steps)), codes, step)


def _luhn_sum(digits: Column) -> Column:
    """The weighted digit sum that payment card numbers make a multiple of ten."""
    def value(d: Column, i: Column) -> Column:
        n = d.cast("int") * F.when(F.pmod(i, F.lit(2)) == 1, 2).otherwise(1)
        return F.when(n > 9, n - 9).otherwise(n)
    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), value), F.lit(0), lambda a, b: a + b)
