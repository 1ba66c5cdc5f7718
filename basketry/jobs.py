"""Ready-to-run jobs over a folder of tables.

Each job takes ``(spark, data_dir)``, reads the tables it needs from
``{data_dir}/{table}.parquet`` and returns a DataFrame.  Jobs that also save
files write them to a fresh folder under the shared checkpoint folder unless
an ``out_dir`` is given.  Thresholds are the defaults of the library:
support 0.01, confidence 0.2, k = 10, a cap of 50 consequents per antecedent,
a popularity pool of 30 and an 80/20 split by basket id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import baskets as B
from basketry.operators import evaluate as E
from basketry.operators import features as X
from basketry.operators import mining as M
from basketry.operators import quarantine as Q
from basketry.operators import ranker as R
from basketry.operators import recommend as P
from basketry.operators import rules as RU
from basketry.plans import evaluation as EV
from basketry.plans import explain as EX
from basketry.plans import mining as PM
from basketry.plans import time_split as TS
from basketry.session import keep, scratch_path
from basketry.sources import readers as IO
from basketry.sources import writers as W

MIN_SUPPORT = 0.01
MIN_CONFIDENCE = 0.2
K = 10
CAP = 50
POOL = 30
EXPLAIN_K = 5
TRAIN_FRACTION = 0.8
SEED = 42
REPORT_ROWS = 100
SAMPLE_DRAWS = 5


def _table(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def till_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw till_lines table with its fixed schema."""
    return IO.read_till_lines(spark, _table(data_dir, "till_lines"))


def list_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The basket_lists table cleaned to one canonical basket per id, cached."""
    return keep(B.canonical_baskets(IO.read_baskets_parquet(spark, _table(data_dir, "basket_lists"))))


def saved_rule_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule_texts table parsed, NaN lift dropped, identical rows once."""
    raw = spark.read.schema(IO.RULE_TEXT_SCHEMA).parquet(_table(data_dir, "rule_texts"))
    return keep(RU.saved_rules(IO.parse_rule_texts(raw)))


def _mined(spark, data_dir, one_item_consequents=False):
    """(itemsets, rules with twelve measures) mined from the cleaned list baskets."""
    baskets = list_baskets(spark, data_dir)
    return M.mine_rules(baskets, MIN_SUPPORT, MIN_CONFIDENCE, one_item_consequents=one_item_consequents)


def _one_consequent_mined(spark, data_dir):
    """Mined rules with a one-item consequent, exposed as ``consequent``."""
    _, rules = _mined(spark, data_dir, one_item_consequents=True)
    return RU.single_consequent_rules(rules)


def _evaluation(spark, data_dir, single_antecedent=False):
    """Split the list baskets by id and learn rules and the popularity pool on the training part."""
    return EV.prepare_evaluation(list_baskets(spark, data_dir), TRAIN_FRACTION, MIN_SUPPORT, MIN_CONFIDENCE,
                                 single_antecedent, CAP, POOL)


# ---- baskets and items -------------------------------------------------------------------

def build_baskets(spark, data_dir):
    """Receipts from till lines as sorted, distinct item lists."""
    return B.build_baskets(till_lines(spark, data_dir))


def item_popularity(spark, data_dir):
    """Per item, the number of list baskets holding it."""
    return B.item_popularity(list_baskets(spark, data_dir))


def top_popular_items(spark, data_dir):
    """The 3k most popular items, ranked by basket count, ties by smaller item."""
    return B.top_popular_items(list_baskets(spark, data_dir), 3 * K)


def encode_baskets(spark, data_dir):
    """Each list basket as sorted positions in the code-point-ordered vocabulary, plus its size."""
    return B.encode_baskets(list_baskets(spark, data_dir))


def sort_transactions(spark, data_dir):
    """Kept till lines numbered by till time (missing last), then receipt id, then line."""
    return B.sort_transactions(till_lines(spark, data_dir))


def item_time_profile(spark, data_dir):
    """Per item, the time of day and day type of its till line with the highest line_no."""
    return B.item_time_profile(till_lines(spark, data_dir))


def leave_one_out(spark, data_dir):
    """One case per item of every list basket of two or more items, that item held out."""
    return B.leave_one_out(list_baskets(spark, data_dir))


def ordered_split(spark, data_dir):
    """Each list basket labelled train (the lowest 80% of ids) or test."""
    return B.ordered_split(list_baskets(spark, data_dir), TRAIN_FRACTION).select("basket_id", "part")


def dataset_summary(spark, data_dir):
    """Counts of baskets, itemsets, rules, train and test baskets and cases in one row."""
    baskets = list_baskets(spark, data_dir)
    n = baskets.count()
    itemsets, rules = M.mine_rules(baskets, MIN_SUPPORT, MIN_CONFIDENCE, n_baskets=n)
    n_train = int(TRAIN_FRACTION * n)
    _, test = B.split_parts(baskets, TRAIN_FRACTION)
    dens = E.case_denominators(test)
    counts = itemsets.agg(F.count(F.lit(1)).alias("n_itemsets")).crossJoin(
        rules.agg(F.count(F.lit(1)).alias("n_rules")))
    return counts.crossJoin(dens).select(
        F.lit(n).cast("long").alias("n_baskets"), "n_itemsets", "n_rules",
        F.lit(n_train).cast("long").alias("n_train"), F.lit(n - n_train).cast("long").alias("n_test"),
        F.col("all_cases").alias("n_cases"))


# ---- readers, parsers and writers --------------------------------------------------------

def read_transactions(spark, data_dir):
    """Till lines typed for the jobs, the till time parsed day first; bad times become null."""
    return IO.read_transactions(spark, _table(data_dir, "till_lines"))


def parse_timestamps(spark, data_dir):
    """Per distinct line_no, the till time parsed day first (null when unreadable)."""
    lines = till_lines(spark, data_dir).dropDuplicates(["line_no"])
    return IO.transactions_from_lines(lines).select("line_no", "date_time")


def quarantine_till_lines(spark, data_dir, out_dir=None):
    """Till lines with faults, named; saves usable lines, and unusable ones apart with their faults."""
    checked = keep(Q.line_faults(till_lines(spark, data_dir)))
    base = out_dir or scratch_path(spark, "till-lines")
    checked.where("usable").drop("faults", "usable").write.parquet(f"{base}/usable")
    checked.where("not usable").drop("usable").write.parquet(f"{base}/unusable")
    return checked.where(F.size("faults") > 0).select("line_no", "faults", "usable")


def clean_items(spark, data_dir):
    """Per distinct line_no, the item name stripped of outer white space, case kept."""
    return B.clean_items(till_lines(spark, data_dir))


def read_baskets_parquet(spark, data_dir):
    """The basket_lists table as stored, item column chosen by name."""
    return IO.read_baskets_parquet(spark, _table(data_dir, "basket_lists"))


def read_baskets_csv(spark, data_dir):
    """The basket_texts table with its list text parsed into arrays (null when unreadable)."""
    return IO.read_baskets_csv(spark, _table(data_dir, "basket_texts"), fmt="parquet")


def read_rules(spark, data_dir):
    """The rule_texts table parsed into item arrays and twelve measures; unreadable rules dropped."""
    return IO.read_rules(spark, _table(data_dir, "rule_texts"), fmt="parquet")


def write_baskets_parquet(spark, data_dir, out_dir=None):
    """Save the cleaned list baskets as Parquet and return them as read back."""
    path = out_dir or scratch_path(spark, "baskets-parquet")
    return W.write_baskets_parquet(list_baskets(spark, data_dir), path)


def write_baskets_csv(spark, data_dir, out_dir=None):
    """Save the cleaned list baskets as CSV with Python-style list text."""
    path = out_dir or scratch_path(spark, "baskets-csv")
    return W.write_baskets_csv(list_baskets(spark, data_dir), path)


def write_itemsets(spark, data_dir, out_dir=None):
    """Save the frequent itemsets of the list baskets as CSV, by descending support."""
    itemsets = M.frequent_itemsets(list_baskets(spark, data_dir), MIN_SUPPORT)
    return W.write_itemsets(itemsets, out_dir or scratch_path(spark, "itemsets"))


def write_rules(spark, data_dir, out_dir=None):
    """Save the mined rules with all fourteen columns as CSV, in lift then confidence order."""
    _, rules = _mined(spark, data_dir)
    return W.write_rules(keep(rules), out_dir or scratch_path(spark, "rules"))


# ---- mining ------------------------------------------------------------------------------

def frequent_itemsets(spark, data_dir):
    """Every itemset held by at least 1% of the list baskets, with count and support."""
    return M.frequent_itemsets(list_baskets(spark, data_dir), MIN_SUPPORT)


def association_rules(spark, data_dir):
    """Every split of a frequent itemset into antecedent -> consequent with confidence >= 0.2."""
    itemsets = M.frequent_itemsets(list_baskets(spark, data_dir), MIN_SUPPORT)
    return M.association_rules(itemsets, MIN_CONFIDENCE)


def rule_metrics(spark, data_dir):
    """The mined rules with all twelve interest measures."""
    return _mined(spark, data_dir)[1]


def prepare_baskets(spark, data_dir, out_dir=None):
    """Receipt baskets from till lines, saved as Parquet and as list text; returns the table."""
    return PM.prepare_baskets(spark, _table(data_dir, "till_lines"), out_dir or scratch_path(spark, "prepare"))


def mine_basket_rules(spark, data_dir, out_dir=None):
    """Itemsets and rules of the list baskets, both saved as CSV; returns the rules."""
    return PM.mine_basket_rules(list_baskets(spark, data_dir), out_dir or scratch_path(spark, "mine"),
                                MIN_SUPPORT, MIN_CONFIDENCE)


def transactions_to_rules(spark, data_dir, out_dir=None):
    """Receipt baskets from till lines, saved, then mined into rules with twelve measures."""
    return PM.transactions_to_rules(spark, _table(data_dir, "till_lines"), out_dir or scratch_path(spark, "t2r"),
                                    MIN_SUPPORT, MIN_CONFIDENCE)


def popularity_by_day_type(spark, data_dir):
    """Items ranked by receipts holding them, separately for weekday and weekend receipts."""
    receipts = B.receipts_with_label(till_lines(spark, data_dir), "weekday_weekend", "day_type")
    return B.popularity_by_label(receipts, "day_type")


def rules_by_period(spark, data_dir):
    """Rules mined separately for the receipts of each time of day."""
    return PM.rules_by_period(till_lines(spark, data_dir), MIN_SUPPORT, MIN_CONFIDENCE)


def store_level_rules(spark, data_dir):
    """Rules mined separately for the receipts of each café, of at least five of them."""
    cafes = spark.read.parquet(_table(data_dir, "receipt_cafes"))
    return PM.rules_by_cafe(till_lines(spark, data_dir), cafes, MIN_SUPPORT, MIN_CONFIDENCE).drop("n_baskets")


def remeasure_saved_rules(spark, data_dir):
    """Saved rules beside their support, confidence and lift on the current list baskets."""
    raw = spark.read.schema(IO.RULE_TEXT_SCHEMA).parquet(_table(data_dir, "rule_texts"))
    return M.remeasure_rules(IO.parse_rule_texts(raw), list_baskets(spark, data_dir), ["basket_id"])


def text_baskets_to_rules(spark, data_dir):
    """Rules with twelve measures mined from the baskets saved as list text."""
    texts = IO.read_basket_texts(spark, _table(data_dir, "basket_texts"))
    baskets = keep(IO.clean_basket_texts(texts))
    return M.mine_rules(baskets, MIN_SUPPORT, MIN_CONFIDENCE)[1]


# ---- rule tables -------------------------------------------------------------------------

def single_consequent_rules(spark, data_dir):
    """Saved rules whose consequent is one item, that item exposed as text."""
    return RU.single_consequent_rules(saved_rule_table(spark, data_dir)).select(
        "antecedents", "consequent", "support", "confidence", "lift")


def single_antecedent_rules(spark, data_dir):
    """Mined one-consequent rules whose antecedent is a single item."""
    rules = RU.single_antecedent_rules(_one_consequent_mined(spark, data_dir))
    return rules.select("antecedent", "consequent", "confidence", "lift")


def positive_rules(spark, data_dir):
    """Mined one-consequent rules with lift strictly above 1."""
    return RU.positive_rules(_one_consequent_mined(spark, data_dir)).select(
        "antecedents", "consequent", "confidence", "lift")


def score_rules(spark, data_dir):
    """Positive one-consequent rules scored 0.7 * lift + 0.3 * confidence."""
    scored = RU.score_rules(RU.positive_rules(_one_consequent_mined(spark, data_dir)))
    return scored.select("antecedents", "consequent", "score")


def label_rules(spark, data_dir):
    """Saved one-consequent rules with their lift label."""
    rules = RU.label_rules(RU.single_consequent_rules(saved_rule_table(spark, data_dir)))
    return rules.select("antecedents", "consequent", "lift", "label")


def rank_rules(spark, data_dir):
    """Saved rules numbered by lift, then confidence, descending."""
    return RU.rank_rules(saved_rule_table(spark, data_dir)).select(
        "rank", "antecedents", "consequents", "confidence", "lift")


def top_rules_per_antecedent(spark, data_dir):
    """Per antecedent, the 50 best consequents of positive mined rules by score."""
    scored = RU.recommendation_rules(_one_consequent_mined(spark, data_dir))
    return RU.top_rules_per_antecedent(scored, CAP).select(
        "antecedents", "rank", F.col("consequent").alias("item"), "score")


def strong_rules_report(spark, data_dir):
    """The strongest mined one-consequent rules with their lift label."""
    rules = RU.label_rules(_one_consequent_mined(spark, data_dir))
    top = rules.orderBy(F.desc("lift"), F.desc("confidence"), F.asc("antecedents"), F.asc("consequent")).limit(
        REPORT_ROWS)
    return RU.rank_rules(top.drop("consequents").withColumn("consequents", F.array("consequent"))).select(
        "rank", "antecedents", "consequent", "confidence", "lift", "label")


# ---- recommenders ------------------------------------------------------------------------

def _basket_contexts(baskets: DataFrame) -> DataFrame:
    """List baskets as recommender input: the whole basket is the context."""
    return baskets.select("basket_id", F.col("items").alias("context"))


def match_rules(spark, data_dir):
    """Every (basket, positive one-consequent rule) pair: antecedent in the basket, consequent not."""
    baskets = list_baskets(spark, data_dir)
    rules = RU.positive_rules(_one_consequent_mined(spark, data_dir)).select("antecedents", "consequent")
    return P.match_rules(_basket_contexts(baskets), keep(rules), ["basket_id"]).select(
        "basket_id", "antecedents", "consequent")


def mined_recommendation_rules(spark, data_dir):
    """The rules that recommendations fire, mined from the list baskets."""
    _, mined = _mined(spark, data_dir, one_item_consequents=True)
    return keep(RU.top_rules_per_antecedent(RU.recommendation_rules(mined), CAP))


def recommend_by_rules(spark, data_dir):
    """Up to ten items per list basket, each scored by the best firing mined rule."""
    rules = mined_recommendation_rules(spark, data_dir)
    return P.recommend_by_rules(_basket_contexts(list_baskets(spark, data_dir)), rules, ["basket_id"], K)


def recommend_by_popularity(spark, data_dir):
    """The ten most popular items (from a pool of 30) not already in each list basket."""
    baskets = list_baskets(spark, data_dir)
    return P.recommend_by_popularity(_basket_contexts(baskets), keep(B.popular_pool(baskets, 3 * K)),
                                     ["basket_id"], K)


def recommend_for_receipts(spark, data_dir):
    """Receipts from raw till lines, rules mined on them, ten recommendations per receipt."""
    receipts = keep(B.build_baskets(till_lines(spark, data_dir)))
    _, mined = M.mine_rules(receipts, MIN_SUPPORT, MIN_CONFIDENCE, one_item_consequents=True)
    capped = keep(RU.top_rules_per_antecedent(RU.recommendation_rules(mined), CAP))
    contexts = receipts.select("transaction_id", F.col("items").alias("context"))
    return P.recommend_by_rules(contexts, capped, ["transaction_id"], K)


def recommend_from_saved_rules(spark, data_dir):
    """Up to ten items per list basket from the saved rules, scored and capped per antecedent."""
    saved = saved_rule_table(spark, data_dir)
    capped = keep(RU.top_rules_per_antecedent(RU.recommendation_rules(saved), CAP))
    return P.recommend_by_rules(_basket_contexts(list_baskets(spark, data_dir)), capped, ["basket_id"], K)


def _saved_one_consequent(spark, data_dir):
    """Saved one-consequent rules with the measures explanations show, cached."""
    return keep(RU.single_consequent_rules(saved_rule_table(spark, data_dir)).select(
        "antecedents", "consequent", "confidence", "lift"))


def explain_recommendations(spark, data_dir):
    """Per list basket, the five best firing saved rules with rounded measures and a lift label."""
    return P.explain_recommendations(_basket_contexts(list_baskets(spark, data_dir)),
                                     _saved_one_consequent(spark, data_dir), ["basket_id"], EXPLAIN_K)


def recommendation_status(spark, data_dir):
    """Per list basket, whether saved rules fire and whether a shown one has rounded lift above 1."""
    return P.recommendation_status(_basket_contexts(list_baskets(spark, data_dir)),
                                   _saved_one_consequent(spark, data_dir), ["basket_id"], EXPLAIN_K)


def explain_saved_rules(spark, data_dir, out_dir=None):
    """Explanations per basket; the per-basket status is saved beside them as CSV."""
    explanations, status = EX.explain_saved_rules(list_baskets(spark, data_dir),
                                                  _saved_one_consequent(spark, data_dir), EXPLAIN_K)
    status.write.mode("overwrite").option("header", True).csv(out_dir or scratch_path(spark, "status"))
    return explanations


def explain_text_baskets(spark, data_dir):
    """Explanations, five rules per basket, for the baskets saved as list text."""
    texts = IO.read_basket_texts(spark, _table(data_dir, "basket_texts"))
    baskets = keep(IO.clean_basket_texts(texts).select("transaction", F.col("items").alias("context")))
    return P.explain_recommendations(baskets, _saved_one_consequent(spark, data_dir), ["transaction"], EXPLAIN_K)


# ---- evaluation --------------------------------------------------------------------------

def hit_at_k(spark, data_dir):
    """Per leave-one-out test case the rule recommender answers: is the held-out item in its top ten."""
    setup = _evaluation(spark, data_dir)
    return EV.rule_scores(setup, K).select("basket_id", "held_out", "hit")


def average_precision_at_k(spark, data_dir):
    """Per test case the popularity recommender answers: hit and reciprocal rank of the held-out item."""
    setup = _evaluation(spark, data_dir)
    return E.popularity_case_scores(setup.cases, setup.pool, K).select("basket_id", "held_out", "hit", "apk")


def evaluation_cases(spark, data_dir):
    """Per test case and model (rules, popularity): hit, average precision and context size."""
    setup = _evaluation(spark, data_dir)
    return EV.case_scores(setup, K).select("basket_id", "held_out", "model", "hit", "apk", "context_size")


def evaluation_summary(spark, data_dir):
    """Per model, mean hit and mean average precision over the cases it answered."""
    return E.evaluation_summary(EV.case_scores(_evaluation(spark, data_dir), K))


def recommendation_coverage(spark, data_dir):
    """Per model, answered cases over two denominators of leave-one-out cases."""
    setup = _evaluation(spark, data_dir)
    return E.recommendation_coverage(EV.case_scores(setup, K), setup.test)


def evaluate_rules_and_popularity(spark, data_dir, out_dir=None):
    """Rules against popularity: hit rate, MAP at ten and coverage; per-case results saved as CSV."""
    setup = _evaluation(spark, data_dir)
    scores = keep(EV.case_scores(setup, K).select(
        "basket_id", "held_out", "model", "hit", "apk", "context_size"))
    result = EV.compare_rules_and_popularity(setup, K)
    base = out_dir or scratch_path(spark, "evaluation")
    W.write_evaluation(scores, result, f"{base}/cases", f"{base}/summary")
    return result


def evaluate_on_time_split(spark, data_dir, out_dir=None):
    """Rules and popularity learned from earlier receipts, tested on later ones; per-case results saved as CSV."""
    receipts = TS.receipts_in_time_order(till_lines(spark, data_dir)).select("basket_id", "items")
    setup = EV.prepare_evaluation(receipts)
    result = EV.compare_rules_and_popularity(setup, K).drop("case_coverage")
    base = out_dir or scratch_path(spark, "time-split")
    W.write_evaluation(EV.case_scores(setup, K), result, f"{base}/cases", f"{base}/summary")
    return result


def evaluate_time_aware_popularity(spark, data_dir):
    """Whether popularity by day type or time of day beats plain popularity on later receipts."""
    return TS.compare_time_aware_popularity(till_lines(spark, data_dir), K)


def evaluate_single_antecedent_rules(spark, data_dir):
    """As the rule and popularity summary, with rules restricted to one-item antecedents."""
    setup = _evaluation(spark, data_dir, single_antecedent=True)
    return E.evaluation_summary(EV.case_scores(setup, K))


def evaluate_counting_unanswered(spark, data_dir):
    """Rules against popularity with every test case counted; unanswered ones score 0."""
    setup = _evaluation(spark, data_dir)
    total = E.case_denominators(setup.test).first()["all_cases"]
    summary = E.evaluation_summary(EV.case_scores(setup, K), total)
    base = setup.cases.sparkSession.createDataFrame([(m,) for m in EV.MODELS], "model string")
    return base.join(summary, "model", "left").select(
        "model", F.lit(total).cast("long").alias("n_cases"),
        F.coalesce("hit_rate", F.lit(0.0)).alias("hit_rate"), F.coalesce("map_at_k", F.lit(0.0)).alias("map_at_k"))


def write_evaluation(spark, data_dir, out_dir=None):
    """Save the per-case scores and the per-model summary as CSV; returns the per-case scores."""
    setup = _evaluation(spark, data_dir)
    scores = keep(EV.case_scores(setup, K).select(
        "basket_id", "held_out", "model", "hit", "apk", "context_size"))
    base = out_dir or scratch_path(spark, "evaluation")
    return W.write_evaluation(scores, E.evaluation_summary(scores), f"{base}/cases", f"{base}/summary")


# ---- ranker ------------------------------------------------------------------------------

def _profile(spark, data_dir):
    """The item time profile from the till lines, cached."""
    return keep(B.item_time_profile(till_lines(spark, data_dir)))


def _train_cases(setup):
    """Leave-one-out cases of the training baskets, read straight from the cached baskets."""
    return B.leave_one_out(setup.train)


def candidate_items(spark, data_dir):
    """Per test case, every training item not in its context."""
    setup = _evaluation(spark, data_dir)
    vocab = keep(B.vocabulary(setup.train))
    return X.candidate_items(setup.cases, vocab, ["basket_id", "held_out"])


def time_flags(spark, data_dir):
    """Every item of every list basket with its four 0/1 time-of-day and weekend flags."""
    items = list_baskets(spark, data_dir).select("basket_id", F.explode("items").alias("item"))
    return X.time_flags(items, _profile(spark, data_dir), "item")


def rule_features(spark, data_dir):
    """Per training case, the rule features of its held-out item given the rest of the basket."""
    setup = _evaluation(spark, data_dir)
    cases = _train_cases(setup).select("basket_id", "held_out", F.col("held_out").alias("candidate"),
                                       F.col("context_size").cast("double").alias("context_size"))
    feats = X.case_features(cases, setup.train, setup.rules)
    return feats.select("basket_id", "held_out", *X.RULE_FEATURES, "context_size")


def negative_samples(spark, data_dir):
    """Per training case, up to three seeded random training items not in the basket."""
    setup = _evaluation(spark, data_dir)
    vocab = keep(B.vocabulary(setup.train))
    return X.negative_samples(_train_cases(setup), vocab, 3, SEED)


def training_examples(spark, data_dir):
    """Labelled ranker examples: held-out items as positives, sampled items as negatives, eleven features."""
    setup = _evaluation(spark, data_dir)
    vocab = keep(B.vocabulary(setup.train))
    return X.training_examples(setup.train, setup.rules, vocab, _profile(spark, data_dir), 3, SEED)


def train_ranker(spark, data_dir):
    """Fit the ranker; one row per optimiser iteration with its objective."""
    setup = _evaluation(spark, data_dir)
    model, _, _ = EV.fit_ranker(setup, _profile(spark, data_dir), seed=SEED)
    history = R.training_history(model)
    return spark.createDataFrame([(i, float(v)) for i, v in enumerate(history)], "iteration int, objective double")


def ranker_validation(spark, data_dir):
    """Loss and accuracy of a ranker fitted on the first 90% of examples, on both parts."""
    setup = _evaluation(spark, data_dir)
    vocab = keep(B.vocabulary(setup.train))
    examples = X.training_examples(setup.train, setup.rules, vocab, _profile(spark, data_dir), 3, SEED)
    return R.validation_report(examples, 0.9, SEED)


def feature_importance(spark, data_dir):
    """The eleven ranker features ranked by mean absolute first-layer weight."""
    setup = _evaluation(spark, data_dir)
    model, _, _ = EV.fit_ranker(setup, _profile(spark, data_dir), seed=SEED)
    ranked = sorted(R.first_layer_importance(model), key=lambda p: (-p[1], p[0]))
    return spark.createDataFrame([(i + 1, f, w) for i, (f, w) in enumerate(ranked)],
                                 "rank int, feature string, importance double")


def recommend_by_model(spark, data_dir):
    """Ten items per test case by the fitted ranker's probability over all candidate items."""
    setup = _evaluation(spark, data_dir)
    model, _, vocab = EV.fit_ranker(setup, _profile(spark, data_dir), seed=SEED)
    keys = ["basket_id", "held_out"]
    found = R.case_candidates(setup.test, setup.rules)
    return R.ranked_rows(R.ranked_candidates(found, setup.rules, vocab, model, keys, K), keys)


def sample_predictions(spark, data_dir):
    """The ranker's top five for five seeded draws of test baskets, one item held out."""
    setup = _evaluation(spark, data_dir)
    model, _, vocab = EV.fit_ranker(setup, _profile(spark, data_dir), seed=SEED)
    return EX.sample_predictions(setup.test, setup.rules, vocab, model, SAMPLE_DRAWS, 5, SEED)


def evaluate_recommenders(spark, data_dir):
    """Rules, popularity and the learned ranker compared by hit rate, MAP at ten and coverage."""
    setup = _evaluation(spark, data_dir)
    return EV.compare_recommenders(setup, _profile(spark, data_dir), K, SEED)


def evaluate_ranker(spark, data_dir, out_dir=None):
    """Every test case under the ranker, with and without the items' time profile.

    Saves these cases with those of rules and popularity, and the mean hit and
    average precision of each model and setting, as CSV.
    """
    setup = _evaluation(spark, data_dir)
    cases = keep(EV.ranker_by_profile(setup, _profile(spark, data_dir), K, SEED))
    every = cases.unionByName(EV.case_scores(setup, K), allowMissingColumns=True)
    means = every.groupBy("model", "time_profile").agg(
        F.count("*").alias("n_cases"), F.avg("hit").alias("hit_rate"), F.avg("apk").alias("map_at_k"))
    base = out_dir or scratch_path(spark, "ranker-cases")
    W.write_evaluation(every, means, f"{base}/cases", f"{base}/summary")
    return cases.select("basket_id", "held_out", "time_profile", "hit", "apk", "context_size")
