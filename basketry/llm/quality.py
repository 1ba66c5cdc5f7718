"""Quality classifier: document evidence shrunk towards what its site and path look like.

A logistic regression on word and symbol presence gives each document's own
evidence.  Grouped sums of that evidence give every site (``host``) and every
section of a site (``path``) a posterior rate of good documents; a section with
few documents leans on its site, and a site with few documents on the whole
corpus.  How strongly they lean is estimated from the spread between groups.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.common import sized, whole_row
from basketry.session import freeze, keep

TOKEN = r"\p{L}+|[^\p{L}\s]+"


def fit_evidence(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000,
                 features: int = 1 << 16, l1: float = 0.0002) -> PipelineModel:
    """Fit the document classifier on at most ``max_labelled`` labelled rows.

    A document is good if its ``quality`` is 1 and it is not ``toxic``.  The rows
    are the first by a hash of their id, so reruns take the same ones.  Rows
    with a null id or quality are not used.  Without both kinds of label the
    evidence of every document is neutral (see :func:`classify`).
    """
    chosen = (
        labels.select("doc_id", "quality", F.coalesce("toxic", F.lit(0)).alias("toxic"))
        .where(F.col("doc_id").isNotNull() & F.col("quality").isNotNull())
        .groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("toxic").alias("toxic"))
        .select("doc_id", ((F.col("quality") == 1) & (F.col("toxic") == 0)).cast("double").alias("good"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    )
    train = keep(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
                 .join(F.broadcast(chosen), "doc_id").select("text", "good").repartition(8))
    stages = [
        RegexTokenizer(inputCol="text", outputCol="_tokens", pattern=TOKEN, gaps=False),
        HashingTF(inputCol="_tokens", outputCol="_features", numFeatures=features, binary=True),
        LogisticRegression(featuresCol="_features", labelCol="good", probabilityCol="_p",
                           rawPredictionCol="_raw", predictionCol="_pred",
                           elasticNetParam=1.0, regParam=l1, maxIter=50, standardization=False),
    ]
    kinds = train.select("good").distinct().count()
    model = Pipeline(stages=stages if kinds == 2 else stages[:2]).fit(train)
    train.unpersist()
    return model


def classify(docs: DataFrame, model: PipelineModel, host: Column, path: Column,
             threshold: float = 0.5) -> DataFrame:
    """Judge every document; returns ``doc`` (its whole row) with the figures behind the verdict.

    ``evidence`` is the classifier's probability from the text alone, ``prior``
    the rate of good documents expected in its path, ``probability`` both
    combined, ``accepted`` whether that reaches ``threshold``.  A null or empty
    text is judged by the model's intercept; null hosts and paths form groups of
    their own; an empty table gives an empty result.
    """
    scored = docs.select(whole_row(docs, "doc"), F.coalesce("text", F.lit("")).alias("text"),
                         F.coalesce(host.cast("string"), F.lit("")).alias("host"),
                         F.coalesce(path.cast("string"), F.lit("")).alias("path"))
    scored = model.transform(scored)
    own = vector_to_array("_p")[1] if "_p" in scored.columns else F.lit(0.5)
    scored = scored.select("doc", "host", "path", own.alias("evidence"))

    groups = freeze(scored.groupBy("host", "path").agg(F.count(F.lit(1)).alias("n"), F.sum("evidence").alias("good")))
    rates, overall = _posterior_rates(groups)
    probability = F.lit(1.0) / (F.lit(1.0) + F.exp(_logit(F.lit(overall)) - _logit("prior") - _logit("evidence")))
    return (
        scored.join(sized(freeze(rates)), ["host", "path"])
        .select("doc", "evidence", "prior", probability.alias("probability"))
        .withColumn("accepted", F.col("probability") >= threshold)
    )


def _posterior_rates(groups: DataFrame) -> tuple[DataFrame, float]:
    """The shrunk rate of good documents per (host, path), and the rate over all."""
    total = groups.agg(F.sum("good").alias("good"), F.sum("n").alias("n")).first()
    overall = (total["good"] + 1.0) / (total["n"] + 2.0) if total["n"] else 0.5
    hosts = groups.groupBy("host").agg(F.sum("n").alias("host_n"), F.sum("good").alias("host_good"))
    k = _prior_strength(hosts, "host_n", "host_good", F.lit(overall))
    hosts = hosts.select("host", ((F.col("host_good") + k * overall) / (F.col("host_n") + k)).alias("host_rate"))
    paths = groups.join(hosts, "host")
    k = _prior_strength(paths, "n", "good", F.col("host_rate"))
    rate = (F.col("good") + F.lit(k) * F.col("host_rate")) / (F.col("n") + k)
    return paths.select("host", "path", rate.alias("prior")), overall


def _prior_strength(groups: DataFrame, n: str, good: str, parent: Column) -> float:
    """How many documents a group's parent counts for, by the method of moments.

    The spread of group rates around their parent, less what chance alone
    explains, is the variance of a beta prior; its weight is the answer, kept
    within 1 and 10,000.
    """
    rate = F.col(good) / F.col(n)
    row = groups.agg(
        F.avg(parent * (1 - parent)).alias("unit"),
        F.avg(F.pow(rate - parent, 2) - parent * (1 - parent) / F.col(n)).alias("between"),
    ).first()
    if not row["unit"] or row["between"] <= 0:
        return 10_000.0
    return min(10_000.0, max(1.0, row["unit"] / row["between"] - 1.0))


def _logit(p: Column | str) -> Column:
    p = F.greatest(F.lit(1e-9), F.least(F.lit(1 - 1e-9), F.col(p) if isinstance(p, str) else p))
    return F.log(p / (1 - p))
