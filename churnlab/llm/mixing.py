"""Rates at which documents enter a mixture whose domains hold given shares of all tokens."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlab.llm.common import id_and_text
from churnlab.session import materialize


@dataclass(frozen=True)
class DomainModel:
    """A classifier of texts by the words in them, and the domains in the order of its classes."""

    stages: PipelineModel
    domains: list[str]

    def posteriors(self, rows: DataFrame, text: Column) -> DataFrame:
        """``rows`` as the struct ``row``, with ``n_tokens`` (words) and ``posterior``, an array."""
        found = self.stages.transform(rows.select(F.struct("*").alias("row"), words(text).alias("all_words"))
                                      .withColumn("words", F.array_distinct("all_words")))
        return found.select("row", F.size("all_words").cast("long").alias("n_tokens"),
                            (vector_to_array("probability") if self.domains else F.array().cast("array<double>")).alias("posterior"))


def words(text: Column) -> Column:
    """Runs of letters and digits, in lower case."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def fit_domains(docs: DataFrame, labelled: DataFrame, sample_rows: int = 6_000, vocabulary: int = 30_000) -> DomainModel:
    """Fit logistic regression of the domain on the presence of words.

    ``labelled`` has doc_id and domain (text); rows with a null in either are left out. At most
    ``sample_rows`` of them, picked by a hash of the id, are used, and the ``vocabulary``
    words that most of those hold, three documents at least. Without a labelled document
    the model knows no domain.
    """
    known = labelled.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("domain").cast("string").alias("domain"))
    picked = known.dropna().orderBy(F.xxhash64("doc_id"), "doc_id", "domain").limit(sample_rows)
    rows = id_and_text(docs).join(F.broadcast(picked), "doc_id")  # sample_rows small rows, so no text is shuffled
    rows = materialize(rows.select("domain", F.array_distinct(words(F.col("text"))).alias("words")).repartition(8), "labelled-words")
    domains = sorted(r["domain"] for r in rows.select("domain").distinct().collect())
    if not domains:
        return DomainModel(PipelineModel([]), [])
    common = (rows.select(F.explode("words").alias("word")).groupBy("word").count().where("count >= 3")
              .orderBy(F.desc("count"), "word").limit(vocabulary).collect())
    # Where no word is common, the empty one, which no text has, leaves the domains' frequencies.
    seen = CountVectorizerModel.from_vocabulary([r["word"] for r in common] or [""], "words", "features", binary=True)
    number = F.array_position(F.array(*map(F.lit, domains)), F.col("domain")).cast("double") - 1
    model = LogisticRegression(labelCol="label", family="multinomial", regParam=0.002, elasticNetParam=1.0, maxIter=60,
                               standardization=False).fit(seen.transform(rows.withColumn("label", number)))
    return DomainModel(PipelineModel([seen, model]), domains)


def _rate(steps: list[np.ndarray], posterior: Column) -> Column:
    """The rate after the given gradient steps, each followed by the projection to 0 or more."""
    move = lambda g: reduce(Column.__add__, (F.get(posterior, k) * float(x) for k, x in enumerate(g)))
    return reduce(lambda r, g: F.greatest(F.lit(0.0), r - move(g)), steps, F.lit(1.0))


def fit_rates(known: DataFrame, domains: list[str], shares: dict[str, float], turns: int = 50, tolerance: float = 1e-6) -> list[np.ndarray]:
    """Gradient steps that lead every document from rate 1 to its rate in the mixture.

    ``known`` has n_tokens and posterior. The expected tokens of domain k are the sum of rate
    x n_tokens x posterior[k]; nonnegative rates are sought with the totals that ``shares``
    ask for, as a least-squares problem solved by projected gradients. The domain with the
    largest share keeps its present total, so the mixture grows or shrinks by the others.
    Errors are weighted by the inverse of the domains' overlap, which lets one step suffice
    where no rate meets zero. Every turn is one aggregation that returns one number for each
    domain; a rate follows from the posterior and the steps, so none is stored. Where
    ``shares`` asks for none of the domains, all rates stay 1.
    """
    n = len(domains)
    if not any(shares.get(d, 0.0) > 0 for d in domains):
        return []
    part = lambda k: F.get("posterior", k)
    total = lambda c: F.coalesce(F.sum(c), F.lit(0.0))
    wanted = np.array([shares.get(d, 0.0) for d in domains])
    found = known.agg(*[total(F.col("n_tokens") * part(i) * part(j)) for i in range(n) for j in range(n)]).first()
    overlap = np.array(found, float).reshape(n, n)
    main, now = int(wanted.argmax()), overlap.sum(1)
    target = wanted / wanted[main] * now[main]
    inverse, steps = np.linalg.pinv(overlap, rcond=1e-12), []
    for _ in range(turns):
        error = now - target
        if np.abs(error).max() <= tolerance * max(1.0, target.sum()):
            break
        steps.append(inverse @ error)
        rate = _rate(steps, F.col("posterior"))
        now = np.array(known.agg(*[total(rate * F.col("n_tokens") * part(k)) for k in range(n)]).first(), float)
    return steps


def copies(rate: Column, doc_id: Column) -> Column:
    """The rate rounded up or down by a hash of the id, so that the expected number is the rate."""
    chance = F.pmod(F.xxhash64(doc_id, F.lit("copies")), F.lit(1 << 52)) / float(1 << 52)
    return F.floor(rate + chance).cast("int")


def mixture_rates(docs: DataFrame, labelled: DataFrame, shares: dict[str, float]) -> DataFrame:
    """doc_id, n_tokens (words), a column p_<domain> for each domain, rate and n_copies.

    Every document belongs to every domain with the probability that a classifier of the
    ``labelled`` rows (doc_id, domain) gives it; see ``fit_rates`` for the rates. Null and
    empty texts have no tokens and the rate of their posterior. Repeated rows stay, other
    columns are ignored. Where no document is labelled, as in an empty ``docs``, there is no
    p_<domain> and every rate is 1.
    """
    model = fit_domains(docs, labelled)
    rows = id_and_text(docs)
    known = materialize(model.posteriors(rows, F.col("text")).select(F.col("row.doc_id").alias("doc_id"), "n_tokens", "posterior"), "posteriors")
    rate = _rate(fit_rates(known, model.domains, shares), F.col("posterior"))
    return known.select("doc_id", "n_tokens", *[F.get("posterior", k).alias(f"p_{d}") for k, d in enumerate(model.domains)],
                        rate.alias("rate"), copies(rate, F.col("doc_id")).alias("n_copies"))


def mix(docs: DataFrame, labelled: DataFrame, shares: dict[str, float]) -> DataFrame:
    """The rows of ``docs``, each as often as ``mixture_rates`` says, with all their columns."""
    model = fit_domains(docs, labelled)
    found = model.posteriors(docs, F.col("text"))
    steps = fit_rates(materialize(found.select("n_tokens", "posterior"), "posteriors"), model.domains, shares)
    times = copies(_rate(steps, F.col("posterior")), F.col("row.doc_id"))
    return found.select("row", F.explode(F.array_repeat(F.lit(0), times)).alias("i")).select("row.*")
