"""Document quality from a document's own form and the sites it comes from.

A logistic classifier gives evidence from the text. Its mean over each host, and over each section
of a host, is an empirical Bayes estimate: sites with few documents are drawn towards the level
above them, by a strength that is estimated from how much the sites differ. The document's evidence
is then combined with the prior of its section.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.llm.components import stored
from eventlake.llm.samples import labelled_sample
from eventlake.sources.tables import read_table

#: Labelled documents that the classifier is fitted on, at most.
TRAINING_ROWS = 50_000
NEVER = 1e-4


def _share(text: Column, other: str) -> Column:
    """The share of characters left after removing the pattern ``other``."""
    return F.length(F.regexp_replace(text, other, "")) / F.greatest(F.length(text), F.lit(1))


def form(text: Column) -> list[Column]:
    """Measures of a text's form; all defined for NULL and empty texts."""
    text = F.coalesce(text, F.lit(""))
    words = F.split(text, r"\s+")
    count = F.size(words)
    return [
        _share(text, r"[^|%*$&#@<>{}=_~^\\]+"),
        _share(text, r"[^!?]+"),
        _share(text, r"[^\p{Lu}]+"),
        _share(text, r"[^0-9]+"),
        _share(text, r"[^.,;:]+"),
        F.size(F.array_distinct(words)) / F.sqrt(count),
        F.size(F.array_distinct(words)) / count,
        F.log1p(F.length(text)),
        F.length(text) / count,
    ]


def _expand(x: np.ndarray) -> np.ndarray:
    return np.hstack([x, np.minimum(x, 0) ** 2, np.maximum(x, 0) ** 2])


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, rounds: int = 25) -> np.ndarray:
    """Weights (the last one the intercept) by Newton's method."""
    x = np.hstack([x, np.ones((len(x), 1))])
    weights, penalty = np.zeros(x.shape[1]), np.diag([ridge] * (x.shape[1] - 1) + [1e-6])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (y - p) - penalty @ weights
        weights += np.linalg.solve((x * (p * (1 - p) + 1e-9)[:, None]).T @ x + penalty, slope)
    return weights


class FormClassifier:
    """A logistic classifier over the measures of ``form``."""

    def __init__(self, labelled: DataFrame, text_col: str = "text", label_col: str = "quality"):
        """Fit on ``labelled``; of its texts only the measures reach the driver. See :func:`labelled_documents`."""
        rows = np.array(
            labelled.filter(F.col(label_col).isNotNull())
            .select(F.col(label_col).cast("double"), *form(F.col(text_col))).toPandas(), dtype=float,
        ).reshape(-1, len(form(F.lit(""))) + 1)
        x, y = rows[:, 1:], rows[:, 0]
        self.mean = x.mean(axis=0) if len(x) else np.zeros(x.shape[1])
        self.scale = x.std(axis=0) + 1e-3 if len(x) else np.ones(x.shape[1])
        self.weights = fit_logistic(_expand((x - self.mean) / self.scale), y) if len(x) else np.zeros(3 * x.shape[1] + 1)

    def log_odds(self, measures: list[Column]) -> Column:
        z = [F.greatest(F.lit(-8.0), F.least(F.lit(8.0), (m - F.lit(float(a))) / float(b))) for m, a, b in zip(measures, self.mean, self.scale)]
        terms = z + [F.least(v, F.lit(0.0)) * F.least(v, F.lit(0.0)) for v in z] + [F.greatest(v, F.lit(0.0)) * F.greatest(v, F.lit(0.0)) for v in z]
        total = F.lit(float(self.weights[-1]))
        for term, weight in zip(terms, self.weights):
            total = total + term * float(weight)
        return F.greatest(F.lit(-20.0), F.least(F.lit(20.0), total))


def _logit(p: Column) -> Column:
    p = F.greatest(F.lit(NEVER), F.least(F.lit(1 - NEVER), p))
    return F.log(p / (1 - p))


def _strength(groups: DataFrame, mean: str, prior: str) -> float:
    """How many documents a level's prior is worth: little where sites differ more than chance explains."""
    x = groups.filter("n > 1").agg(
        F.sum(F.col("n") * F.pow(F.col(mean) - F.col(prior), F.lit(2))), F.sum("n"), F.sum("spread"), F.count("*")
    ).first()
    if not x[1]:
        return 1.0
    within, between = x[2] / x[1], max(0.0, x[0] - x[3] * x[2] / x[1]) / x[1]
    return float(min(1e6, max(1.0, within / between if between else 1e6)))


def site_priors(evidence: DataFrame) -> DataFrame:
    """Expected quality of every section (host, path), shrunk towards its host and all documents.

    ``evidence`` has host, path and ``p``, the classifier's probability. Also returns ``overall``.
    """
    sums = [F.sum("p").alias("total"), F.count("*").alias("n"), (F.var_pop("p") * F.count("*")).alias("spread")]
    paths = stored(evidence.groupBy("host", "path").agg(*sums), "sections")
    overall = paths.agg(F.sum("total") / F.sum("n")).first()[0] or 0.5
    hosts = evidence.groupBy("host").agg(*sums).withColumn("mean", F.col("total") / F.col("n")).withColumn("overall", F.lit(overall))
    hosts = stored(hosts, "hosts")
    k = _strength(hosts, "mean", "overall")
    hosts = hosts.select("host", "overall", ((F.col("total") + k * F.col("overall")) / (F.col("n") + k)).alias("host_prior"))
    paths = paths.join(hosts, "host").withColumn("mean", F.col("total") / F.col("n"))
    k = _strength(paths, "mean", "host_prior")
    return paths.select("host", "path", "overall", "host_prior", ((F.col("total") + k * F.col("host_prior")) / (F.col("n") + k)).alias("path_prior"))


def judge(docs: DataFrame, classifier: FormClassifier, host_col: str = "source", path_col: str = "lang", text_col: str = "text") -> DataFrame:
    """``docs`` with ``evidence`` (from the text alone), ``host_prior``, ``path_prior`` and ``quality_score``.

    Scores lie between 0 and 1; from 0.5 on a document is worth keeping. Documents without a host
    or path form a site of their own; NULL texts are judged as empty ones. Existing columns of
    these names are replaced.
    """
    own = ["evidence", "host_prior", "path_prior", "quality_score"]
    sited = docs.drop(*own).withColumns({
        "_host": F.coalesce(F.col(host_col).cast("string"), F.lit("")), "_path": F.coalesce(F.col(path_col).cast("string"), F.lit("")),
        "_odds": classifier.log_odds(form(F.col(text_col))),
    })
    odds_to_p = 1 / (1 + F.exp(-F.col("_odds")))
    priors = stored(site_priors(sited.select(F.col("_host").alias("host"), F.col("_path").alias("path"), odds_to_p.alias("p"))), "priors")
    joined = sited.join(priors.withColumnsRenamed({"host": "_host", "path": "_path", "overall": "_overall"}), ["_host", "_path"])
    score = F.col("_odds") + _logit(F.col("path_prior")) - _logit(F.col("_overall"))
    return joined.withColumns({"evidence": odds_to_p, "quality_score": 1 / (1 + F.exp(-score))}).select(*(c for c in docs.columns if c not in own), *own)


def labelled_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents with their ``quality``, about ``TRAINING_ROWS`` at most, for fitting a classifier."""
    return labelled_sample(docs, labels, "quality", TRAINING_ROWS)


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document and whether to keep it."""
    docs = read_table(spark, source_dir, "documents")
    classifier = FormClassifier(labelled_documents(docs, read_table(spark, source_dir, "labels")))
    return judge(docs, classifier).select(
        "doc_id", "source", "evidence", "host_prior", "path_prior", "quality_score", (F.col("quality_score") >= 0.5).alias("kept")
    )
