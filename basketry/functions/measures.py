"""Rule interest measures, scores and labels as column expressions.

The measures follow their textbook definitions, evaluated in doubles in the
order written so that results are reproducible bit for bit.  ANSI mode makes a
double division by zero an error, so each edge case is guarded explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STRONG_LABEL = "✅ Strongly Recommended"
WEAK_LABEL = "⚠️ Weakly Associated"
NOT_RECOMMENDED_LABEL = "🚫 Not Recommended"

# Default weights of the rule score: 0.7 * lift + 0.3 * confidence.
LIFT_WEIGHT = 0.7
CONFIDENCE_WEIGHT = 0.3

MEASURE_COLUMNS = [
    "antecedent_support", "consequent_support", "support", "confidence", "lift",
    "representativity", "leverage", "conviction", "zhangs_metric", "jaccard",
    "certainty", "kulczynski",
]


def _d(value: float) -> Column:
    return F.lit(float(value)).cast("double")


def rule_measures(a: Column, c: Column, s: Column) -> list[Column]:
    """The twelve measures from antecedent, consequent and rule support.

    conviction is +inf at confidence 1; zhangs_metric is 0 when its
    denominator is 0; certainty is 0 when the consequent is in every basket.
    """
    one = _d(1.0)
    confidence = s / a
    lift = confidence / c
    leverage = s - a * c
    conviction = F.when(confidence >= one, _d(float("inf"))).otherwise((one - c) / (one - confidence))
    zhang_den = F.greatest(s * (one - a), a * (c - s))
    zhangs = F.when(zhang_den == 0, _d(0.0)).otherwise(leverage / zhang_den)
    jaccard = s / (a + c - s)
    certainty = F.when(c == one, _d(0.0)).otherwise((confidence - c) / (one - c))
    kulczynski = (s / a + s / c) / _d(2.0)
    return [
        a.alias("antecedent_support"), c.alias("consequent_support"), s.alias("support"),
        confidence.alias("confidence"), lift.alias("lift"), _d(1.0).alias("representativity"),
        leverage.alias("leverage"), conviction.alias("conviction"), zhangs.alias("zhangs_metric"),
        jaccard.alias("jaccard"), certainty.alias("certainty"), kulczynski.alias("kulczynski"),
    ]


def rule_score(lift: Column | str = "lift", confidence: Column | str = "confidence",
               lift_weight: float = LIFT_WEIGHT, confidence_weight: float = CONFIDENCE_WEIGHT) -> Column:
    """Weighted sum of lift and confidence used to rank consequents."""
    lc = F.col(lift) if isinstance(lift, str) else lift
    cc = F.col(confidence) if isinstance(confidence, str) else confidence
    return _d(lift_weight) * lc + _d(confidence_weight) * cc


def lift_label(lift: Column | str = "lift") -> Column:
    """Strong above 1, weak from 0.9 to 1 inclusive, otherwise not recommended."""
    lc = F.col(lift) if isinstance(lift, str) else lift
    return (
        F.when(lc > _d(1.0), F.lit(STRONG_LABEL))
        .when((lc >= _d(0.9)) & (lc <= _d(1.0)), F.lit(WEAK_LABEL))
        .otherwise(F.lit(NOT_RECOMMENDED_LABEL))
    )
