"""Reference SQL (DuckDB dialect) for the jobs in ``basketry.jobs``.

Each constant states, in plain SQL over the same tables registered as views
(``till_lines``, ``basket_lists``, ``basket_texts``, ``rule_texts``), what the
job of the same name returns.  The test suite runs both and compares them.
The SQL favours clarity over speed: itemsets are found level by level with
brute-force containment counts, and rules match baskets by a nested loop.
"""

from __future__ import annotations

# Characters stripped from item names, as in basketry.functions.text, in RE2 syntax.
_WS = r"[ \t\n\x0B\f\r\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_QUOTED = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*\""""
_BODY = rf"\s*(?:(?:{_QUOTED})\s*(?:,\s*(?:{_QUOTED})\s*)*(?:,\s*)?)?"
_LITERAL = rf"(?s)\s*(?:(?:{_QUOTED})|\({_BODY}\)|\[{_BODY}\]|\{{{_BODY}\}}|set\(\s*\))\s*"

_MAX_LEVEL = 8
MIN_SUPPORT = 0.01
MIN_CONFIDENCE = 0.2


def _sq(text: str) -> str:
    """Quote text as a SQL string literal."""
    return "'" + text.replace("'", "''") + "'"


def _strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g')"


def _parse_names(expr: str) -> str:
    """Names of a Python-style literal, unquoted and unescaped; NULL if not a literal."""
    names = (f"list_transform(regexp_extract_all({expr}, {_sq('(?s)' + _QUOTED)}), "
             f"lambda t: regexp_replace(t[2:-2], '(?s)\\\\(.)', '\\1', 'g'))")
    return f"CASE WHEN regexp_full_match({expr}, {_sq(_LITERAL)}) THEN {names} END"


_BASKETS = f"""
raw_baskets AS (
  SELECT basket_id, any_value(items) AS items FROM basket_lists GROUP BY basket_id),
baskets AS (
  SELECT basket_id,
         list_sort(list_distinct(list_filter(list_transform(items, lambda x: {_strip('x')}),
                                              lambda x: x IS NOT NULL AND x <> ''))) AS items
  FROM raw_baskets WHERE items IS NOT NULL)"""

_LINES = f"""
kept_lines AS (
  SELECT line_no, "transaction" AS transaction_id, {_strip('item')} AS item,
         date_time, period_day, weekday_weekend
  FROM till_lines
  WHERE "transaction" IS NOT NULL AND item IS NOT NULL AND {_strip('item')} <> '')"""

_SPLIT = """
numbered AS (SELECT *, row_number() OVER (ORDER BY basket_id) AS pos, count(*) OVER () AS n FROM baskets),
train AS (SELECT basket_id, items FROM numbered WHERE pos <= floor(0.8 * n)),
test AS (SELECT basket_id, items FROM numbered WHERE pos > floor(0.8 * n)),
cases AS (
  SELECT basket_id, held_out, list_filter(items, lambda x: x <> held_out) AS context,
         len(items) - 1 AS context_size
  FROM (SELECT basket_id, items, unnest(items) AS held_out FROM test WHERE len(items) >= 2))"""

_SAVED = f"""
parsed_rules AS (
  SELECT list_sort(list_distinct(list_filter(list_transform({_parse_names('antecedents')}, lambda x: {_strip('x')}),
                                              lambda x: x <> ''))) AS antecedents,
         list_sort(list_distinct(list_filter(list_transform({_parse_names('consequents')}, lambda x: {_strip('x')}),
                                              lambda x: x <> ''))) AS consequents,
         antecedent_support, consequent_support, support, confidence, lift, representativity, leverage,
         conviction, zhangs_metric, jaccard, certainty, kulczynski
  FROM rule_texts),
saved_rules AS (
  -- NaN is tested on the text form: a plain isnan() filter on a Parquet column is
  -- answered from column statistics that ignore NaN.
  SELECT DISTINCT * FROM parsed_rules
  WHERE len(antecedents) > 0 AND len(consequents) > 0 AND lower(coalesce(lift::VARCHAR, '')) <> 'nan'),
saved_one AS (
  SELECT antecedents, consequents[1] AS consequent, support, confidence, lift
  FROM saved_rules WHERE len(consequents) = 1)"""


def _mining(source: str, prefix: str, min_support: float = MIN_SUPPORT,
            min_confidence: float = MIN_CONFIDENCE) -> str:
    """CTEs ``{prefix}_itemsets(itemset, freq, support)`` and ``{prefix}_rules``."""
    levels = [f"""
{prefix}_n AS (SELECT count(*) AS n FROM {source}),
{prefix}_l1 AS (
  SELECT [item] AS itemset, count(*) AS freq
  FROM (SELECT unnest(items) AS item FROM {source}) GROUP BY item
  HAVING count(*)::DOUBLE / (SELECT n FROM {prefix}_n) >= {min_support}::DOUBLE)"""]
    for k in range(2, _MAX_LEVEL + 1):
        levels.append(f"""
{prefix}_c{k} AS (
  SELECT DISTINCT list_concat(a.itemset, [b.itemset[-1]]) AS itemset
  FROM {prefix}_l{k - 1} a JOIN {prefix}_l{k - 1} b
    ON a.itemset[1:-2] = b.itemset[1:-2] AND a.itemset[-1] < b.itemset[-1]),
{prefix}_l{k} AS (
  SELECT c.itemset, count(*) AS freq FROM {prefix}_c{k} c JOIN {source} s ON list_has_all(s.items, c.itemset)
  GROUP BY c.itemset
  HAVING count(*)::DOUBLE / (SELECT n FROM {prefix}_n) >= {min_support}::DOUBLE)""")
    union = " UNION ALL ".join(f"SELECT * FROM {prefix}_l{k}" for k in range(1, _MAX_LEVEL + 1))
    return ",".join(levels) + f""",
{prefix}_itemsets AS (
  SELECT itemset, freq, freq::DOUBLE / (SELECT n FROM {prefix}_n)::DOUBLE AS support FROM ({union})),
{prefix}_splits AS (
  SELECT list_filter(itemset, lambda x, i: ((mask >> (i - 1)) & 1) = 1) AS antecedents,
         list_filter(itemset, lambda x, i: ((mask >> (i - 1)) & 1) = 0) AS consequents,
         support AS s
  FROM (SELECT itemset, support, unnest(range(1, (1 << len(itemset)) - 1)) AS mask
        FROM {prefix}_itemsets WHERE len(itemset) >= 2)),
{prefix}_raw_rules AS (
  SELECT sp.antecedents, sp.consequents, ia.support AS a, ic.support AS c, sp.s
  FROM {prefix}_splits sp
  JOIN {prefix}_itemsets ia ON ia.itemset = sp.antecedents
  JOIN {prefix}_itemsets ic ON ic.itemset = sp.consequents
  WHERE sp.s / ia.support >= {min_confidence}::DOUBLE),
{prefix}_rules AS (
  SELECT antecedents, consequents, a AS antecedent_support, c AS consequent_support, s AS support,
         s / a AS confidence, (s / a) / c AS lift, 1.0::DOUBLE AS representativity,
         s - a * c AS leverage,
         CASE WHEN s / a >= 1.0 THEN 'inf'::DOUBLE ELSE (1.0 - c) / (1.0 - s / a) END AS conviction,
         CASE WHEN greatest(s * (1.0 - a), a * (c - s)) = 0 THEN 0.0::DOUBLE
              ELSE (s - a * c) / greatest(s * (1.0 - a), a * (c - s)) END AS zhangs_metric,
         s / (a + c - s) AS jaccard,
         CASE WHEN c = 1.0 THEN 0.0::DOUBLE ELSE (s / a - c) / (1.0 - c) END AS certainty,
         (s / a + s / c) / 2.0 AS kulczynski
  FROM {prefix}_raw_rules),
{prefix}_positive AS (
  SELECT antecedents, consequents[1] AS consequent, confidence, lift, support,
         0.7::DOUBLE * lift + 0.3::DOUBLE * confidence AS score
  FROM {prefix}_rules WHERE len(consequents) = 1 AND lift > 1.0),
{prefix}_capped AS (
  SELECT * FROM {prefix}_positive
  QUALIFY row_number() OVER (PARTITION BY antecedents ORDER BY score DESC, consequent) <= 50)"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(p.strip() for p in parts)


_ALL = _mining("baskets", "m")
_TRAIN = _mining("train", "t")

_LABEL = """CASE WHEN lift > 1.0 THEN '✅ Strongly Recommended'
     WHEN lift >= 0.9 AND lift <= 1.0 THEN '⚠️ Weakly Associated'
     ELSE '🚫 Not Recommended' END"""

_RULE_RECS = """
rule_recs AS (
  SELECT basket_id, held_out, context_size, item, row_number() OVER (
           PARTITION BY basket_id, held_out ORDER BY score DESC, item) AS rank
  FROM (SELECT c.basket_id, c.held_out, c.context_size, r.consequent AS item, max(r.score) AS score
        FROM cases c JOIN t_capped r
          ON list_has_all(c.context, r.antecedents) AND NOT list_contains(c.context, r.consequent)
        GROUP BY ALL)
  QUALIFY rank <= 10),
rule_scores AS (
  SELECT basket_id, held_out, 'rules' AS model,
         max(CASE WHEN item = held_out THEN 1.0 ELSE 0.0 END) AS hit,
         max(CASE WHEN item = held_out THEN 1.0 / rank ELSE 0.0 END) AS apk, context_size
  FROM rule_recs GROUP BY basket_id, held_out, context_size)"""

_POP_RECS = """
pool AS (
  SELECT list(item ORDER BY basket_count DESC, item) AS pool FROM (
    SELECT item, count(*) AS basket_count FROM (SELECT unnest(items) AS item FROM train)
    GROUP BY item ORDER BY basket_count DESC, item LIMIT 30)),
pop_recs AS (
  SELECT c.basket_id, c.held_out, c.context_size,
         list_filter(p.pool, lambda x: NOT list_contains(c.context, x))[1:10] AS recs
  FROM cases c, pool p),
pop_scores AS (
  SELECT basket_id, held_out, 'popularity' AS model,
         CASE WHEN list_position(recs, held_out) > 0 THEN 1.0 ELSE 0.0 END AS hit,
         CASE WHEN list_position(recs, held_out) > 0 THEN 1.0 / list_position(recs, held_out) ELSE 0.0 END AS apk,
         context_size
  FROM pop_recs WHERE len(recs) > 0)"""

BUILD_BASKETS = _with(_LINES) + """
SELECT transaction_id, list_sort(list_distinct(list(item))) AS items FROM kept_lines GROUP BY transaction_id"""

ITEM_POPULARITY = _with(_BASKETS) + """
SELECT item, count(*) AS basket_count FROM (SELECT unnest(items) AS item FROM baskets) GROUP BY item"""

TOP_POPULAR_ITEMS = _with(_BASKETS) + """
SELECT row_number() OVER (ORDER BY basket_count DESC, item)::INTEGER AS rank, item, basket_count
FROM (SELECT item, count(*) AS basket_count FROM (SELECT unnest(items) AS item FROM baskets) GROUP BY item)
QUALIFY rank <= 30"""

ENCODE_BASKETS = _with(_BASKETS) + """,
vocab AS (SELECT item, (row_number() OVER (ORDER BY item) - 1)::INTEGER AS idx
          FROM (SELECT DISTINCT unnest(items) AS item FROM baskets)),
positions AS (
  SELECT e.basket_id, list_sort(list(v.idx) FILTER (WHERE v.idx IS NOT NULL)) AS indices
  FROM (SELECT basket_id, unnest(items) AS item FROM baskets) e JOIN vocab v ON v.item = e.item
  GROUP BY e.basket_id)
SELECT b.basket_id, coalesce(p.indices, []::INTEGER[]) AS indices,
       (SELECT count(*) FROM vocab)::INTEGER AS vocab_size
FROM baskets b LEFT JOIN positions p ON p.basket_id = b.basket_id"""

SORT_TRANSACTIONS = _with(_LINES) + """,
one AS (SELECT line_no, any_value(transaction_id) AS transaction_id, any_value(date_time) AS date_time
        FROM kept_lines GROUP BY line_no),
parsed AS (
  SELECT line_no, transaction_id,
         CASE WHEN regexp_full_match(date_time, '\\d{2}-\\d{2}-\\d{4} \\d{2}:\\d{2}(:\\d{2})?')
              THEN coalesce(try_strptime(date_time, '%d-%m-%Y %H:%M:%S'), try_strptime(date_time, '%d-%m-%Y %H:%M'))
         END AS date_time
  FROM one)
SELECT row_number() OVER (ORDER BY date_time ASC NULLS LAST, transaction_id, line_no) AS seq,
       line_no, transaction_id, date_time
FROM parsed"""

ITEM_TIME_PROFILE = f"""
SELECT item, last.p AS period_day, last.w AS weekday_weekend
FROM (SELECT item, arg_max({{'p': period_day, 'w': weekday_weekend}}, line_no) AS last
      FROM (SELECT line_no, {_strip('item')} AS item, period_day, weekday_weekend FROM till_lines)
      WHERE item IS NOT NULL AND item <> ''
      GROUP BY item)"""

PARSE_TIMESTAMPS = """
SELECT line_no,
       CASE WHEN regexp_full_match(date_time, '\\d{2}-\\d{2}-\\d{4} \\d{2}:\\d{2}(:\\d{2})?')
            THEN coalesce(try_strptime(date_time, '%d-%m-%Y %H:%M:%S'), try_strptime(date_time, '%d-%m-%Y %H:%M'))
       END AS date_time
FROM (SELECT line_no, any_value(date_time) AS date_time FROM till_lines GROUP BY line_no)"""

CLEAN_ITEMS = f"""
SELECT line_no, {_strip('item')} AS item
FROM (SELECT line_no, any_value(item) AS item FROM till_lines GROUP BY line_no)"""

READ_BASKETS_PARQUET = "SELECT basket_id, items FROM basket_lists"

READ_BASKETS_CSV = f'SELECT "transaction", {_parse_names("items")} AS items FROM basket_texts'

LEAVE_ONE_OUT = _with(_BASKETS) + """
SELECT basket_id, held_out, list_filter(items, lambda x: x <> held_out) AS context, (len(items) - 1)::INTEGER AS context_size
FROM (SELECT basket_id, items, unnest(items) AS held_out FROM baskets WHERE len(items) >= 2)"""

ORDERED_SPLIT = _with(_BASKETS) + """
SELECT basket_id, CASE WHEN row_number() OVER (ORDER BY basket_id) <= floor(0.8 * count(*) OVER ())
                       THEN 'train' ELSE 'test' END AS part
FROM baskets"""

FREQUENT_ITEMSETS = _with(_BASKETS, _ALL) + """
SELECT itemset, freq, support FROM m_itemsets"""

ASSOCIATION_RULES = _with(_BASKETS, _ALL) + """
SELECT antecedents, consequents, antecedent_support, consequent_support, support, confidence FROM m_rules"""

RULE_METRICS = _with(_BASKETS, _ALL) + """
SELECT * FROM m_rules"""

WRITE_RULES = RULE_METRICS

WRITE_ITEMSETS = _with(_BASKETS, _ALL) + """
SELECT itemset, support FROM m_itemsets"""

SINGLE_ANTECEDENT_RULES = _with(_BASKETS, _ALL) + """
SELECT antecedents[1] AS antecedent, consequents[1] AS consequent, confidence, lift
FROM m_rules WHERE len(consequents) = 1 AND len(antecedents) = 1"""

POSITIVE_RULES = _with(_BASKETS, _ALL) + """
SELECT antecedents, consequent, confidence, lift FROM m_positive"""

SCORE_RULES = _with(_BASKETS, _ALL) + """
SELECT antecedents, consequent, score FROM m_positive"""

TOP_RULES_PER_ANTECEDENT = _with(_BASKETS, _ALL) + """
SELECT antecedents, row_number() OVER (PARTITION BY antecedents ORDER BY score DESC, consequent)::INTEGER AS rank,
       consequent AS item, score
FROM m_positive QUALIFY rank <= 50"""

STRONG_RULES_REPORT = _with(_BASKETS, _ALL) + f"""
SELECT row_number() OVER (ORDER BY lift DESC, confidence DESC, antecedents, consequents)::INTEGER AS rank,
       antecedents, consequents[1] AS consequent, confidence, lift, {_LABEL} AS label
FROM m_rules WHERE len(consequents) = 1
QUALIFY rank <= 100"""

MATCH_RULES = _with(_BASKETS, _ALL) + """
SELECT b.basket_id, r.antecedents, r.consequent
FROM baskets b JOIN m_positive r
  ON list_has_all(b.items, r.antecedents) AND NOT list_contains(b.items, r.consequent)"""

RECOMMEND_BY_RULES = _with(_BASKETS, _ALL) + """
SELECT basket_id, row_number() OVER (PARTITION BY basket_id ORDER BY score DESC, item)::INTEGER AS rank, item, score
FROM (SELECT b.basket_id, r.consequent AS item, max(r.score) AS score
      FROM baskets b JOIN m_capped r
        ON list_has_all(b.items, r.antecedents) AND NOT list_contains(b.items, r.consequent)
      GROUP BY ALL)
QUALIFY rank <= 10"""

RECOMMEND_BY_POPULARITY = _with(_BASKETS) + """,
pool AS (
  SELECT list(item ORDER BY basket_count DESC, item) AS pool FROM (
    SELECT item, count(*) AS basket_count FROM (SELECT unnest(items) AS item FROM baskets)
    GROUP BY item ORDER BY basket_count DESC, item LIMIT 30))
SELECT basket_id, generate_subscripts(recs, 1)::INTEGER AS rank, unnest(recs) AS item
FROM (SELECT b.basket_id, list_filter(p.pool, lambda x: NOT list_contains(b.items, x))[1:10] AS recs
      FROM baskets b, pool p)"""

DATASET_SUMMARY = _with(_BASKETS, _ALL) + """
SELECT (SELECT count(*) FROM baskets) AS n_baskets,
       (SELECT count(*) FROM m_itemsets) AS n_itemsets,
       (SELECT count(*) FROM m_rules) AS n_rules,
       floor(0.8 * (SELECT count(*) FROM baskets))::BIGINT AS n_train,
       ((SELECT count(*) FROM baskets) - floor(0.8 * (SELECT count(*) FROM baskets)))::BIGINT AS n_test,
       (SELECT coalesce(sum(len(items)), 0) FROM (
          SELECT items, row_number() OVER (ORDER BY basket_id) AS pos, count(*) OVER () AS n FROM baskets)
        WHERE pos > floor(0.8 * n) AND len(items) >= 2)::BIGINT AS n_cases"""

_EVAL = (_BASKETS, _SPLIT, _TRAIN, _RULE_RECS, _POP_RECS)

HIT_AT_K = _with(*_EVAL) + """
SELECT basket_id, held_out, hit FROM rule_scores"""

AVERAGE_PRECISION_AT_K = _with(*_EVAL) + """
SELECT basket_id, held_out, hit, apk FROM pop_scores"""

EVALUATION_CASES = _with(*_EVAL) + """
SELECT basket_id, held_out, model, hit, apk, context_size FROM rule_scores
UNION ALL
SELECT basket_id, held_out, model, hit, apk, context_size FROM pop_scores"""

WRITE_EVALUATION = EVALUATION_CASES

EVALUATION_SUMMARY = _with(*_EVAL) + """,
all_scores AS (SELECT * FROM rule_scores UNION ALL SELECT * FROM pop_scores)
SELECT model, count(*) AS n_cases, avg(hit) AS hit_rate, avg(apk) AS map_at_k
FROM all_scores GROUP BY model"""

RECOMMENDATION_COVERAGE = _with(*_EVAL) + """,
all_scores AS (SELECT * FROM rule_scores UNION ALL SELECT * FROM pop_scores),
dens AS (SELECT coalesce(sum(greatest(len(items) - 1, 0)), 0) AS pair_slots,
                coalesce(sum(CASE WHEN len(items) >= 2 THEN len(items) ELSE 0 END), 0) AS all_cases FROM test),
models AS (SELECT unnest(['rules', 'popularity']) AS model)
SELECT m.model, coalesce(a.answered, 0) AS answered,
       CASE WHEN d.pair_slots > 0 THEN coalesce(a.answered, 0)::DOUBLE / d.pair_slots ELSE 0.0 END AS coverage,
       CASE WHEN d.all_cases > 0 THEN coalesce(a.answered, 0)::DOUBLE / d.all_cases ELSE 0.0 END AS case_coverage
FROM models m CROSS JOIN dens d
LEFT JOIN (SELECT model, count(*) AS answered FROM all_scores GROUP BY model) a ON a.model = m.model"""

EVALUATE_RULES_AND_POPULARITY = _with(*_EVAL) + """,
all_scores AS (SELECT * FROM rule_scores UNION ALL SELECT * FROM pop_scores),
dens AS (SELECT coalesce(sum(greatest(len(items) - 1, 0)), 0) AS pair_slots,
                coalesce(sum(CASE WHEN len(items) >= 2 THEN len(items) ELSE 0 END), 0) AS all_cases FROM test),
models AS (SELECT unnest(['rules', 'popularity']) AS model),
summary AS (SELECT model, count(*) AS n_cases, avg(hit) AS hit_rate, avg(apk) AS map_at_k
            FROM all_scores GROUP BY model)
SELECT m.model, coalesce(s.n_cases, 0) AS n_cases, coalesce(s.hit_rate, 0.0) AS hit_rate,
       coalesce(s.map_at_k, 0.0) AS map_at_k,
       CASE WHEN d.pair_slots > 0 THEN coalesce(s.n_cases, 0)::DOUBLE / d.pair_slots ELSE 0.0 END AS coverage,
       CASE WHEN d.all_cases > 0 THEN coalesce(s.n_cases, 0)::DOUBLE / d.all_cases ELSE 0.0 END AS case_coverage
FROM models m CROSS JOIN dens d LEFT JOIN summary s ON s.model = m.model"""

EVALUATE_COUNTING_UNANSWERED = _with(*_EVAL) + """,
all_scores AS (SELECT * FROM rule_scores UNION ALL SELECT * FROM pop_scores),
total AS (SELECT count(*) AS n FROM cases),
models AS (SELECT unnest(['rules', 'popularity']) AS model)
SELECT m.model, t.n AS n_cases,
       coalesce((SELECT sum(hit) FROM all_scores s WHERE s.model = m.model), 0) / t.n AS hit_rate,
       coalesce((SELECT sum(apk) FROM all_scores s WHERE s.model = m.model), 0) / t.n AS map_at_k
FROM models m, total t"""

EVALUATE_SINGLE_ANTECEDENT_RULES = EVALUATION_SUMMARY.replace(
    "FROM t_positive\n  QUALIFY", "FROM t_positive WHERE len(antecedents) = 1\n  QUALIFY")

CANDIDATE_ITEMS = _with(_BASKETS, _SPLIT) + """,
vocab AS (SELECT DISTINCT unnest(items) AS item FROM train)
SELECT c.basket_id, c.held_out, v.item AS candidate
FROM cases c, vocab v WHERE NOT list_contains(c.context, v.item)"""

RULE_FEATURES = _with(_BASKETS, _SPLIT, _TRAIN) + """,
train_cases AS (
  SELECT basket_id, held_out, list_filter(items, lambda x: x <> held_out) AS context
  FROM (SELECT basket_id, items, unnest(items) AS held_out FROM train WHERE len(items) >= 2))
SELECT c.basket_id, c.held_out,
       coalesce(max(r.lift), 0.0) AS max_lift, coalesce(max(r.confidence), 0.0) AS max_conf,
       coalesce(max(r.support), 0.0) AS max_support, count(r.lift)::DOUBLE AS num_rules,
       coalesce(max(len(r.antecedents)), 0)::DOUBLE AS antecedent_size,
       0.7::DOUBLE * coalesce(max(r.lift), 0.0) + 0.3::DOUBLE * coalesce(max(r.confidence), 0.0) AS rule_score,
       len(c.context)::DOUBLE AS context_size
FROM train_cases c LEFT JOIN t_positive r
  ON r.consequent = c.held_out AND list_has_all(c.context, r.antecedents)
GROUP BY c.basket_id, c.held_out, c.context"""

TIME_FLAGS = _with(_BASKETS) + f""",
profile AS (
  SELECT item, last.p AS period_day, last.w AS weekday_weekend
  FROM (SELECT item, arg_max({{'p': period_day, 'w': weekday_weekend}}, line_no) AS last
        FROM (SELECT line_no, {_strip('item')} AS item, period_day, weekday_weekend FROM till_lines)
        WHERE item IS NOT NULL AND item <> '' GROUP BY item))
SELECT b.basket_id, b.item,
       CASE WHEN p.period_day = 'morning' THEN 1.0 ELSE 0.0 END AS is_morning,
       CASE WHEN p.period_day = 'afternoon' THEN 1.0 ELSE 0.0 END AS is_afternoon,
       CASE WHEN p.period_day = 'night' THEN 1.0 ELSE 0.0 END AS is_night,
       CASE WHEN p.weekday_weekend = 'weekend' THEN 1.0 ELSE 0.0 END AS is_weekend
FROM (SELECT basket_id, unnest(items) AS item FROM baskets) b LEFT JOIN profile p ON p.item = b.item"""

NEGATIVE_SAMPLES = _with(_BASKETS, _SPLIT) + """,
train_cases AS (
  SELECT basket_id, held_out, items
  FROM (SELECT basket_id, items, unnest(items) AS held_out FROM train WHERE len(items) >= 2)),
vocab AS (SELECT item, row_number() OVER (ORDER BY item) - 1 AS idx
          FROM (SELECT DISTINCT unnest(items) AS item FROM train)),
draws AS (
  SELECT basket_id, held_out, items, d AS draw,
         ('0x' || substr(md5(concat_ws('|', '42', basket_id::VARCHAR, held_out, d::VARCHAR)), 1, 8))::BIGINT
           % (SELECT count(*) FROM vocab) AS idx
  FROM train_cases, range(1, 4) t(d))
SELECT d.basket_id, d.held_out, d.draw::INTEGER AS draw, v.item AS candidate
FROM draws d JOIN vocab v ON v.idx = d.idx
WHERE NOT list_contains(d.items, v.item)"""

READ_RULES = f"""
WITH parsed AS (
  SELECT list_sort(list_distinct(list_filter(list_transform({_parse_names('antecedents')}, lambda x: {_strip('x')}),
                                              lambda x: x <> ''))) AS antecedents,
         list_sort(list_distinct(list_filter(list_transform({_parse_names('consequents')}, lambda x: {_strip('x')}),
                                              lambda x: x <> ''))) AS consequents,
         * EXCLUDE (antecedents, consequents)
  FROM rule_texts)
SELECT * FROM parsed WHERE len(antecedents) > 0 AND len(consequents) > 0"""

SINGLE_CONSEQUENT_RULES = _with(_SAVED) + """
SELECT antecedents, consequent, support, confidence, lift FROM saved_one"""

LABEL_RULES = _with(_SAVED) + f"""
SELECT antecedents, consequent, lift, {_LABEL} AS label FROM saved_one"""

RANK_RULES = _with(_SAVED) + """
SELECT row_number() OVER (ORDER BY lift DESC, confidence DESC, antecedents, consequents, antecedent_support,
                                   consequent_support, support, representativity, leverage, conviction,
                                   zhangs_metric, jaccard, certainty, kulczynski)::INTEGER AS rank,
       antecedents, consequents, confidence, lift
FROM saved_rules"""

RECOMMEND_FROM_SAVED_RULES = _with(_BASKETS, _SAVED) + """,
best AS (SELECT antecedents, consequent, max(0.7::DOUBLE * lift + 0.3::DOUBLE * confidence) AS score
         FROM saved_one WHERE lift > 1.0 GROUP BY antecedents, consequent),
capped AS (SELECT * FROM best
           QUALIFY row_number() OVER (PARTITION BY antecedents ORDER BY score DESC, consequent) <= 50)
SELECT basket_id, row_number() OVER (PARTITION BY basket_id ORDER BY score DESC, item)::INTEGER AS rank, item, score
FROM (SELECT b.basket_id, r.consequent AS item, max(r.score) AS score
      FROM baskets b JOIN capped r
        ON list_has_all(b.items, r.antecedents) AND NOT list_contains(b.items, r.consequent)
      GROUP BY ALL)
QUALIFY rank <= 10"""

_EXPLAIN_BODY = f"""
SELECT {{key}}, row_number() OVER (PARTITION BY {{key}}
                                 ORDER BY lift DESC, confidence DESC, antecedents, consequent)::INTEGER AS rank,
       array_to_string(antecedents, ' + ') AS antecedent, consequent,
       round(confidence, 3) AS confidence, round(lift, 3) AS lift, {_LABEL} AS label
FROM (SELECT b.{{key}}, r.* FROM {{source}} b JOIN saved_one r
        ON list_has_all(b.items, r.antecedents) AND NOT list_contains(b.items, r.consequent))
QUALIFY rank <= 5"""

EXPLAIN_RECOMMENDATIONS = _with(_BASKETS, _SAVED) + _EXPLAIN_BODY.format(key="basket_id", source="baskets")

EXPLAIN_SAVED_RULES = EXPLAIN_RECOMMENDATIONS

EXPLAIN_TEXT_BASKETS = _with(_SAVED) + f""",
text_baskets AS (
  SELECT "transaction",
         list_sort(list_distinct(list_filter(list_transform(names, lambda x: {_strip('x')}), lambda x: x <> ''))) AS items
  FROM (SELECT "transaction", {_parse_names('items')} AS names FROM basket_texts) WHERE names IS NOT NULL)
""" + _EXPLAIN_BODY.format(key='"transaction"', source="text_baskets")

RECOMMENDATION_STATUS = _with(_BASKETS, _SAVED) + """,
fired AS (
  SELECT b.basket_id, r.lift,
         row_number() OVER (PARTITION BY b.basket_id
                            ORDER BY r.lift DESC, r.confidence DESC, r.antecedents, r.consequent) AS pos
  FROM baskets b JOIN saved_one r
    ON list_has_all(b.items, r.antecedents) AND NOT list_contains(b.items, r.consequent))
SELECT b.basket_id,
       CASE WHEN count(f.pos) = 0 THEN 'no_rules'
            WHEN bool_or(f.pos <= 5 AND round(f.lift, 3) > 1.0) THEN 'recommended'
            ELSE 'none_strong' END AS status,
       count(f.pos) AS n_matched
FROM baskets b LEFT JOIN fired f ON f.basket_id = b.basket_id
GROUP BY b.basket_id"""

TEXT_BASKETS_TO_RULES = _with(f"""
baskets AS (
  SELECT "transaction" AS basket_id,
         list_sort(list_distinct(list_filter(list_transform(names, lambda x: {_strip('x')}), lambda x: x <> ''))) AS items
  FROM (SELECT "transaction", {_parse_names('items')} AS names FROM basket_texts) WHERE names IS NOT NULL)""",
                              _ALL) + """
SELECT * FROM m_rules"""

_RECEIPTS = f"""
baskets AS (
  SELECT "transaction" AS basket_id, list_sort(list_distinct(list({_strip('item')}))) AS items
  FROM till_lines WHERE "transaction" IS NOT NULL AND item IS NOT NULL AND {_strip('item')} <> ''
  GROUP BY "transaction")"""

TRANSACTIONS_TO_RULES = _with(_RECEIPTS, _ALL) + """
SELECT * FROM m_rules"""

MINE_BASKET_RULES = RULE_METRICS

PREPARE_BASKETS = BUILD_BASKETS

RECOMMEND_FOR_RECEIPTS = _with(_RECEIPTS, _ALL) + """
SELECT basket_id AS transaction_id,
       row_number() OVER (PARTITION BY basket_id ORDER BY score DESC, item)::INTEGER AS rank, item, score
FROM (SELECT b.basket_id, r.consequent AS item, max(r.score) AS score
      FROM baskets b JOIN m_capped r
        ON list_has_all(b.items, r.antecedents) AND NOT list_contains(b.items, r.consequent)
      GROUP BY ALL)
QUALIFY rank <= 10"""

WRITE_BASKETS_PARQUET = _with(_BASKETS) + """
SELECT basket_id, items FROM baskets"""


def _receipts_with_label(column: str, name: str) -> str:
    """CTE ``labelled_receipts(basket_id, items, {name})``: the label of each receipt's earliest labelled line."""
    label = f"nullif(lower({_strip(column)}), '')"
    return f"""
labelled_lines AS (
  SELECT line_no, "transaction" AS basket_id, {_strip('item')} AS item, {label} AS label
  FROM till_lines WHERE "transaction" IS NOT NULL AND item IS NOT NULL AND {_strip('item')} <> ''),
labelled_receipts AS (
  SELECT basket_id, list_sort(list_distinct(list(item))) AS items,
         arg_min(label, line_no) FILTER (WHERE label IS NOT NULL) AS {name}
  FROM labelled_lines GROUP BY basket_id)"""


POPULARITY_BY_DAY_TYPE = _with(_receipts_with_label("weekday_weekend", "day_type")) + """,
totals AS (SELECT day_type, count(*) AS n FROM labelled_receipts WHERE day_type IS NOT NULL GROUP BY day_type),
counts AS (
  SELECT day_type, item, count(*) AS basket_count
  FROM (SELECT day_type, unnest(items) AS item FROM labelled_receipts WHERE day_type IS NOT NULL)
  GROUP BY day_type, item)
SELECT c.day_type, row_number() OVER (PARTITION BY c.day_type ORDER BY c.basket_count DESC, c.item)::INTEGER AS rank,
       c.item, c.basket_count, c.basket_count::DOUBLE / t.n::DOUBLE AS share
FROM counts c JOIN totals t USING (day_type)"""

# The time-of-day labels of the till lines, as the till exports them.
_PERIODS = ("morning", "afternoon", "evening", "night")

RULES_BY_PERIOD = _with(
    _receipts_with_label("period_day", "period"),
    *[f"r_{p} AS (SELECT basket_id, items FROM labelled_receipts WHERE period = '{p}')" for p in _PERIODS],
    *[_mining(f"r_{p}", f"p_{p}") for p in _PERIODS],
) + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{p}' AS period, (SELECT n FROM p_{p}_n) AS n_baskets, * FROM p_{p}_rules" for p in _PERIODS)

QUARANTINE_TILL_LINES = f"""
WITH lines AS (SELECT DISTINCT * FROM till_lines),
checked AS (
  SELECT line_no, list_filter([
    CASE WHEN date_time IS NULL OR NOT regexp_full_match(date_time, '\\d{{2}}-\\d{{2}}-\\d{{4}} \\d{{2}}:\\d{{2}}(:\\d{{2}})?')
           OR coalesce(try_strptime(date_time, '%d-%m-%Y %H:%M'), try_strptime(date_time, '%d-%m-%Y %H:%M:%S')) IS NULL
         THEN 'date_time' END,
    CASE WHEN item IS NULL OR {_strip('item')} = '' THEN 'item' END,
    CASE WHEN period_day IS NULL OR {_strip('period_day')} = '' THEN 'period_day' END,
    CASE WHEN "transaction" IS NULL THEN 'transaction' END,
    CASE WHEN weekday_weekend IS NULL OR {_strip('weekday_weekend')} = '' THEN 'weekday_weekend' END],
    lambda x: x IS NOT NULL) AS faults
  FROM lines)
SELECT line_no, faults, NOT list_has_any(faults, ['item', 'transaction']) AS usable FROM checked WHERE len(faults) > 0"""

REMEASURE_SAVED_RULES = _with(_BASKETS, _SAVED) + """,
rules AS (
  SELECT antecedents, consequents, list_concat(antecedents, consequents) AS every,
         max(CASE WHEN lower(confidence::VARCHAR) <> 'nan' THEN confidence END) AS saved_confidence,
         max(CASE WHEN lower(lift::VARCHAR) <> 'nan' THEN lift END) AS saved_lift
  FROM parsed_rules WHERE len(antecedents) > 0 AND len(consequents) > 0 GROUP BY ALL),
counted AS (
  SELECT r.*, (SELECT count(*) FROM baskets) AS n,
         (SELECT count(*) FROM baskets WHERE list_has_all(items, r.antecedents)) AS a,
         (SELECT count(*) FROM baskets WHERE list_has_all(items, r.consequents)) AS c,
         (SELECT count(*) FROM baskets WHERE list_has_all(items, r.every)) AS s
  FROM rules r)
SELECT antecedents, consequents, saved_confidence, saved_lift, s AS basket_count, s::DOUBLE / nullif(n, 0) AS support,
       s::DOUBLE / nullif(a, 0) AS confidence,
       (s::DOUBLE / nullif(a, 0)) / nullif(c::DOUBLE / nullif(n, 0), 0) AS lift
FROM counted"""
