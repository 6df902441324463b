"""Mixing documents to target weights with soft domain membership, in DataFrame functions only.

A classifier trained on a labelled table gives every document a posterior over
domains. Each document then gets a rate, the expected number of times it is used,
such that the expected token total of every domain meets its target as closely as
least squares allows and no rate is negative. The rates are fitted by projected
gradient steps; a step needs one small sum per domain over all documents, and only
those sums reach the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.llm.storage import stored


def features_of(text: Column) -> Column:
    """A text's words in lower case and its different runs of other signs; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    return F.concat(F.array_remove(F.split(F.lower(text), r"[^\p{L}]+"), ""), F.array_distinct(F.array_remove(F.split(text, r"[\p{L}\s]+"), "")))


def telling_words(rows: DataFrame, share: float, max_words: int) -> list[str]:
    """The words in at least ``share`` of all ``words`` lists, at most ``max_words``; runs of over 100 signs are no words."""
    least = share * rows.count()
    found = rows.select(F.explode(F.array_distinct("words")).alias("word")).where(F.length("word") <= 100).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return [r.word for r in found.where(F.col("n") >= least).orderBy(F.desc("n"), "word").limit(max_words).select("word").collect()]


def train_domains(docs: DataFrame, labelled: DataFrame, max_rows: int = 20_000, word_share: float = 0.0015, max_words: int = 1 << 16) -> PipelineModel:
    """A text classifier for the domains of ``labelled`` (doc_id, domain).

    Fits on at most about ``max_rows`` labelled documents, picked by a hash of
    doc_id, and on the ``max_words`` most common words that ``word_share`` of them have.
    Rows with null domain teach nothing; null texts count as empty.
    Raises ``ValueError`` if nothing is labelled.
    """
    labelled = labelled.where(F.col("domain").isNotNull()).select("doc_id", "domain")
    total = labelled.count()
    if not total:
        raise ValueError("no labelled documents to learn from")
    picked = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < 1_000_000 * max_rows / total)
    rows = stored(docs.select("doc_id", features_of(F.col("text")).alias("words")).join(picked, "doc_id"))
    vocabulary = telling_words(rows, word_share, max_words) or [""]  # a word that no text has
    steps = [
        StringIndexer(inputCol="domain", outputCol="label", stringOrderType="alphabetAsc"),
        CountVectorizerModel.from_vocabulary(vocabulary, inputCol="words", outputCol="features", binary=True),
        LogisticRegression(regParam=0.001, elasticNetParam=1.0, maxIter=40, family="multinomial", standardization=False),
    ]
    return Pipeline(stages=steps).fit(rows)


def domain_posteriors(docs: DataFrame, model: PipelineModel) -> tuple[DataFrame, list[str]]:
    """``(doc_id, n_tokens, posterior)`` for every row, and the domains in the posterior's order.

    Null and empty texts have no tokens and the classifier's prior.
    """
    indexer, vectors, classifier = model.stages
    rows = docs.select("doc_id", features_of(F.col("text")).alias("words"))
    scored = classifier.transform(vectors.transform(rows))
    return scored.select("doc_id", F.size("words").cast("double").alias("n_tokens"), vector_to_array("probability").alias("posterior")), list(indexer.labels)


def _sums(rows: DataFrame, values: list[Column]) -> np.ndarray:
    found = rows.agg(*(F.sum(v).alias(f"s{i}") for i, v in enumerate(values))).first()
    return np.array([x or 0.0 for x in found])


def fit_rates(posteriors: DataFrame, domains: list[str], weights: dict[str, float], tokens: float | None = None, stay: float = 0.01, in_full: str | None = None) -> DataFrame:
    """``posteriors`` with a column ``rate``: how often each document is used.

    ``weights`` gives each domain's target share of ``tokens`` (shares are scaled to
    sum to 1; domains left out get none). By default ``tokens`` is the most that
    meets the shares without using the domain in shortest supply more often than
    once. With ``in_full`` it is what uses that domain once and whole; no document is
    then used more than once, and a domain too scarce for its share falls short of it.
    ``stay`` then draws documents to what their domains need on average, not to once.
    The rates minimise the squared distance of the expected totals from their
    targets; ``stay`` weighs the wish to use every document once, which decides among
    equal fits and keeps a target that posteriors cannot reach from emptying others.

    Every step follows the gradient, scaled by the domains' overlap among documents
    in use, and projects negative rates to 0. All steps so far sum to one number per
    domain, so a document's rate never needs to be stored. Raises ``RuntimeError`` if
    the fit does not settle. An empty table stays empty.
    """
    posteriors, count = stored(posteriors), range(len(domains))
    member = [F.col("posterior")[i] for i in count]
    supply = _sums(posteriors, [F.col("n_tokens") * p for p in member])
    shares = np.array([weights.get(d, 0.0) for d in domains])
    if shares.min() < 0 or not shares.sum():
        raise ValueError("weights must be nonnegative, and one of them positive")
    shares = shares / shares.sum()
    if in_full is not None:
        whole = domains.index(in_full)
        wanted = np.minimum(supply, shares * supply[whole] / shares[whole])
    else:
        wanted = shares * (tokens if tokens is not None else (supply[shares > 0] / shares[shares > 0]).min())
    start = np.zeros(len(domains)) if in_full is None else 1 - wanted / np.where(supply > 0, supply, 1.0)
    moved, pull = start, stay * max(float(supply.sum()), 1.0)
    for _ in range(200):
        rate = F.greatest(F.lit(0.0), F.lit(1.0) - sum((F.lit(float(m)) * p for m, p in zip(moved, member, strict=True)), F.lit(0.0)))
        rated = posteriors.withColumn("rate", rate)
        used = F.when(F.col("rate") > 0, F.col("n_tokens")).otherwise(0.0)
        sums = _sums(rated, [F.col("rate") * F.col("n_tokens") * p for p in member] + [used * member[i] * member[j] for i in count for j in count])
        gradient = sums[: len(domains)] - wanted - pull * (moved - start)
        step = np.linalg.solve(sums[len(domains) :].reshape(len(domains), -1) + pull * np.eye(len(domains)), gradient)
        if np.abs(step).max() < 1e-6:
            return rated if in_full is None else rated.withColumn("rate", F.least("rate", F.lit(1.0)))
        moved = moved + step
    raise RuntimeError("the mixing rates did not settle")


def draw(docs: DataFrame, rates: DataFrame, certain: float = 0.1) -> DataFrame:
    """The rows of ``docs`` as often as ``rates`` (doc_id, rate) says, on average.

    A hash of doc_id decides about the fraction, so a rerun draws the same rows.
    Rates within ``certain`` of a whole number are rounded, so that documents of a
    domain used in full are not lost by chance; none is rounded to 0, which would empty
    a domain that is used seldom. Documents without a rate go; of several rates for one
    doc_id the highest counts.
    """
    whole = F.round("rate")
    rate = F.when((whole > 0) & (F.abs(F.col("rate") - whole) <= certain), whole).otherwise(F.col("rate"))
    chance = F.pmod(F.xxhash64("doc_id", F.lit("draw")), F.lit(1_000_000)) / 1_000_000
    times = rates.groupBy("doc_id").agg(F.max("rate").alias("rate")).select("doc_id", F.floor(rate + chance).cast("int").alias("times")).where("times > 0")
    used = docs.join(times, "doc_id").withColumn("times", F.explode(F.sequence(F.lit(1), "times")))
    return used.select(*docs.columns)
