"""Quality classifier that weighs a document's own evidence with that of its site.

A logistic regression on plain text statistics judges each document. Sites differ
in how much junk they hold, so the share of good documents is estimated per host
and per path below it, by hierarchical empirical Bayes: every level is drawn
towards the level above, the more so the fewer documents it has. How strongly is
read off the data, from how much the hosts differ beyond chance. The document's
odds are then multiplied by how much better or worse the other documents of its path
are than the corpus.

The regression is fitted on a bounded sample of labelled documents. Scores and
site statistics cover all documents and stay in the JVM.

Defined results for odd input: a null text counts as empty; null hosts and paths
are sites of their own; labels that are null or without a document are ignored;
without labels of both kinds the fit fails with an error; rows that repeat a
document get equal results; an empty table of documents gives an empty result;
further columns are not read.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.rows import bounded_sample, key
from fleetlake.llm.words import words
from fleetlake.session import materialize

MAX_LABELLED = 20_000
RIDGE = 1.0


def features(docs: DataFrame, id_col: str, text_col: str, host_col: str, path_col: str) -> DataFrame:
    """(doc, host, path, x): the statistics of each text as an array."""
    text = F.col("text")
    size = F.greatest(F.length("text"), F.lit(1))
    share = lambda pattern: F.length(F.regexp_replace("text", F.lit(f"[^{pattern}]+"), F.lit(""))) / size
    tokens = docs.select(key(docs, id_col, text_col).alias("doc"), F.col(host_col).cast("string").alias("host"),
                         F.col(path_col).cast("string").alias("path"),
                         F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text")).withColumn(
        "w", words(text)).withColumn("lines", F.filter(F.split("text", "\n"), lambda x: F.trim(x) != ""))
    n_words, n_lines = F.greatest(F.size("w"), F.lit(1)), F.greatest(F.size("lines"), F.lit(1))
    return tokens.select("doc", "host", "path", F.array(
        F.log1p(F.size("w")), F.length("text") / n_words, share(r"#*$%&|<>"), share(r"\p{Lu}"), share("!?"), share(r"\d"),
        share(".,;:"), F.size(F.array_distinct("w")) / n_words, F.size(F.array_distinct("lines")) / n_lines,
        F.log1p(n_words / n_lines)).cast("array<double>").alias("x"))


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = RIDGE, steps: int = 30) -> tuple[np.ndarray, float]:
    """Weights and intercept of a ridge logistic regression on raw features, by Newton's method."""
    mean, spread = x.mean(axis=0), x.std(axis=0) + 1e-9
    scaled = np.hstack([(x - mean) / spread, np.ones((len(x), 1))])
    beta, penalty = np.zeros(scaled.shape[1]), np.full(scaled.shape[1], ridge)
    penalty[-1] = 1e-6
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(scaled @ beta, -30, 30)))
        step = np.linalg.solve((scaled * (p * (1 - p))[:, None]).T @ scaled + np.diag(penalty),
                               scaled.T @ (y - p) - penalty * beta)
        beta += step
        if np.abs(step).max() < 1e-8:
            break
    weights = beta[:-1] / spread
    return weights, float(beta[-1] - weights @ mean)


def logit(p: Column) -> Column:
    return F.log(p / (1 - p))


def score(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
          path_col: str = "lang", label_col: str = "quality", max_labelled: int = MAX_LABELLED) -> DataFrame:
    """(doc, own, host_quality, path_quality, quality, kept): probabilities that a document is good."""
    scored = materialize(features(docs, id_col, text_col, host_col, path_col), "quality")
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("y")).where("y is not null")
    sample = bounded_sample(scored.join(known, F.col("doc.id") == F.col("id")).select("doc", "x", "y"), F.col("doc"),
                            max_labelled).toPandas()
    if scored.isEmpty():
        weights, intercept = np.zeros(1), 0.0
    elif sample["y"].nunique() < 2:
        raise ValueError("the classifier needs labelled documents of both kinds")
    else:
        weights, intercept = fit_logistic(np.array(sample["x"].tolist()), sample["y"].to_numpy())
    linear = F.aggregate(F.zip_with("x", F.array(*[F.lit(float(w)) for w in weights]), lambda a, b: a * b),
                         F.lit(intercept), lambda total, z: total + z)
    own = scored.select("doc", "host", "path", (1 / (1 + F.exp(-F.greatest(F.lit(-12.0), F.least(
        F.lit(12.0), linear))))).alias("own"))

    paths = materialize(own.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum("own").alias("good")), "quality")
    hosts = paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    overall = hosts.agg(F.sum("n"), F.sum("good")).first()
    mean = min(max((overall[1] or 0.0) / (overall[0] or 1), 1e-3), 1 - 1e-3)

    def strength(level: DataFrame) -> float:
        """How many documents the level above is worth: the more alike the groups, the more."""
        row = level.where("n > 1").agg(F.count("*"), F.sum("n"), F.sum(F.col("n") * F.pow(
            F.col("good") / F.col("n") - mean, F.lit(2)))).first()
        groups, total, spread = row[0], row[1] or 0, row[2] or 0.0
        between = (spread - groups * mean * (1 - mean)) / total if total else 0.0
        return min(max(mean * (1 - mean) / between - 1, 1.0), 1e4) if between > 0 else 1e4

    at_host, at_path = strength(hosts), strength(paths)
    sites = paths.alias("p").join(hosts.select(F.col("host").alias("of"), F.col("n").alias("host_n"), F.col("good").alias(
        "host_good")), F.col("p.host").eqNullSafe(F.col("of"))).drop("of")
    # A document's own score is evidence of its own already, so its site is judged by the others.
    others = lambda good, n, weight, prior: (F.col(good) - F.col("own") + weight * prior) / (F.col(n) - 1 + weight)
    judged = own.alias("d").join(sites.alias("s"), F.col("d.host").eqNullSafe(F.col("s.host"))
                                 & F.col("d.path").eqNullSafe(F.col("s.path"))).withColumn(
        "host_quality", others("host_good", "host_n", at_host, F.lit(mean))).withColumn(
        "path_quality", others("good", "n", at_path, F.col("host_quality")))
    combined = 1 / (1 + F.exp(-(logit(F.col("own")) + logit(F.col("path_quality")) - logit(F.lit(mean)))))
    return judged.select("doc", "own", "host_quality", "path_quality", combined.alias("quality"),
                         (combined >= 0.5).alias("kept"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the probability that it is good."""
    return score(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet")).select(
        F.col("doc.id").alias("doc_id"), "own", "host_quality", "path_quality", "quality", "kept")
