"""Classifiers for a column of zeros and ones: fitted, saved, compared and explained."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablescope.functions.naming import col
from tablescope.learning.features import FEATURES, Input, inputs, preparation
from tablescope.operators.ranks import with_rank
from tablescope.session import materialize, new_output_path

LABEL, PROBABILITY = "__label", "__probability"
#: In the order in which equally good ones are chosen.
CANDIDATES = ("constant", "linear", "trees")
#: Probabilities are limited to so far from 0 and 1 before they are judged.
CLOSEST = 1e-6
#: A task of a fit holds about so many rows: trees keep each as some 2 kB of numbers.
TASK_ROWS = 100_000

_OUTPUT = {"featuresCol": FEATURES, "labelCol": LABEL, "probabilityCol": PROBABILITY, "rawPredictionCol": "__raw", "predictionCol": "__prediction"}


def label_value(name: str) -> Column:
    """0 or 1 where the cell is one of the two, else null."""
    value = col(name).cast("string").try_cast("double")
    return F.when(value.isin(0.0, 1.0), value)


def estimator(candidate: str) -> LogisticRegression | RandomForestClassifier:
    if candidate == "linear":
        return LogisticRegression(regParam=0.1, maxIter=100, tol=1e-7, **_OUTPUT)
    return RandomForestClassifier(numTrees=20, maxDepth=5, minInstancesPerNode=10, seed=1, **_OUTPUT)


def share_model(share: float) -> SQLTransformer:
    """Gives every row the same probability."""
    return SQLTransformer(statement=f"SELECT *, {share!r}D AS {PROBABILITY} FROM __THIS__")


def probability(scored: DataFrame) -> Column:
    """The probability of 1 in what a model returned."""
    if scored.schema[PROBABILITY].dataType.simpleString() == "double":
        return F.col(PROBABILITY)
    return vector_to_array(PROBABILITY)[1]


@dataclass
class Classifier:
    """A fitted model with its preparation, as saved at ``path``."""

    path: str
    columns: list[Input]

    def score(self, df: DataFrame) -> DataFrame:
        """``df`` with its prepared columns and ``probability``, by the saved model."""
        scored = PipelineModel.load(self.path).transform(df)
        return scored.withColumn("probability", probability(scored))


def _counts(labelled: DataFrame) -> tuple[int, float | None]:
    """How many rows have a label, and the share of 1 among them."""
    n, share = labelled.agg(F.count(LABEL), F.avg(LABEL)).first()
    return n, share


def in_tasks(features: DataFrame, rows: int) -> DataFrame:
    """``features``, saved in parts of about ``TASK_ROWS`` if its ``rows`` are more.

    Files hold features in little room, so Spark would read millions of rows in one task."""
    tasks = math.ceil(rows / TASK_ROWS)
    return features if tasks <= 1 else materialize(features.repartition(tasks))


def fit_classifier(df: DataFrame, label: str, candidate: str = "linear") -> Classifier:
    """Learns ``label`` from the other columns of the rows where it is 0 or 1, and
    saves the model under the shared folder.

    If all labelled rows agree, every row gets that label's probability of one, and
    without any labelled row one half.
    """
    columns = inputs(df, {label})
    path = new_output_path(df.sparkSession, "classifier")
    labelled = df.withColumn(LABEL, label_value(label)).where(f"{LABEL} IS NOT NULL")
    prepare = preparation(df, columns)
    n, share = _counts(labelled)
    if candidate == "constant" or share in (None, 0.0, 1.0):
        fitted = share_model(0.5 if share is None else share)
    else:
        rows = new_output_path(df.sparkSession, "features")
        prepare.transform(labelled).select(FEATURES, LABEL).write.parquet(rows)  # read in every pass of the fit
        fitted = estimator(candidate).fit(in_tasks(df.sparkSession.read.parquet(rows), n))
    PipelineModel([*prepare.stages, fitted]).save(path)
    return Classifier(path, columns)


def cross_validate(df: DataFrame, label: str, group: str, folds: int = 5) -> DataFrame:
    """(candidate, fold, label, probability): what each of ``CANDIDATES`` predicts for every
    row of ``df`` whose ``label`` is 0 or 1, written as a table.

    Rows are dealt into folds by ``group``, or by all of their cells where it is missing,
    and a fold is scored by models fitted to the others, so that no row helps to score
    one of its own group. The constant candidate gives the share of 1 over all rows.
    """
    spark = df.sparkSession
    path = new_output_path(spark, "validation")
    key = F.coalesce(F.xxhash64(F.when(col(group).isNotNull(), col(group))), F.lit(0))
    dealt = F.when(col(group).isNotNull(), key).otherwise(F.xxhash64(*[col(c) for c in df.columns]))
    rows = df.withColumn(LABEL, label_value(label)).withColumn("fold", F.pmod(dealt, F.lit(folds)).cast("int")).where(f"{LABEL} IS NOT NULL")
    prepare = preparation(df, inputs(df, {label}))
    prepare.transform(rows).select(FEATURES, LABEL, "fold").write.parquet(f"{path}/features")
    features = spark.read.parquet(f"{path}/features")
    n, share = _counts(features)
    features = in_tasks(features, n)
    for candidate in CANDIDATES:
        for fold in range(folds):
            others, own = features.where(F.col("fold") != fold), features.where(F.col("fold") == fold)
            learnt = share if candidate == "constant" else _counts(others)[1]
            if candidate == "constant" or learnt in (None, 0.0, 1.0):
                model = share_model(0.5 if learnt is None else learnt)
            else:
                model = estimator(candidate).fit(others)
            scored = model.transform(own)
            scored.select("fold", F.col(LABEL).alias("label"), probability(scored).alias("probability")).write.parquet(f"{path}/scores/candidate={candidate}/part={fold}")
    scores = spark.read.schema("fold int, label double, probability double, candidate string, part int").parquet(f"{path}/scores")
    return scores.select("candidate", "fold", "label", "probability")


def compare_candidates(scores: DataFrame) -> DataFrame:
    """(candidate, rows, log_loss, auc, selected) from what ``cross_validate`` returned.

    The area under the ROC curve counts pairs of a 1 and a 0 that are scored in the right
    order, ties as half; it is null if one label does not occur. The lowest log
    loss is selected, the first of ``CANDIDATES`` among equals. Without rows every
    candidate has 0 rows, no figures, and the first is selected.
    """
    limited = F.greatest(F.lit(CLOSEST), F.least(F.lit(1 - CLOSEST), F.col("probability")))
    right = F.when(F.col("label") == 1, limited).otherwise(1 - limited)
    losses = scores.groupBy("candidate").agg(F.count("*").alias("rows"), F.avg(-F.log(right)).alias("log_loss"))
    ones, zeros = F.count_if(F.col("label") == 1).alias("ones"), F.count_if(F.col("label") == 0).alias("zeros")
    ranked = with_rank(scores.groupBy("candidate", "probability").agg(ones, zeros), ["candidate"], "probability", ["zeros"])
    ordered = F.sum(F.col("ones") * (F.col("zeros_before") + F.col("zeros") / 2))
    areas = ranked.groupBy("candidate").agg(F.try_divide(ordered, F.sum("ones").cast("double") * F.sum("zeros")).alias("auc"))
    found = {r.candidate: r for r in losses.join(areas, "candidate").collect()}  # one row for each candidate
    loss = lambda c: found[c].log_loss if c in found else math.inf
    best = min(CANDIDATES, key=loss)
    rows = [(c, found[c].rows if c in found else 0, found[c].log_loss if c in found else None, found[c].auc if c in found else None, c == best) for c in CANDIDATES]
    return scores.sparkSession.createDataFrame(rows, "candidate string, rows bigint, log_loss double, auc double, selected boolean")


def explain_scores(model: Classifier, scored: DataFrame) -> DataFrame:
    """``scored``, from a linear model's ``score``, with ``base`` and ``contributions``: how much
    each column moved the logarithm of the row's odds away from the base.

    A column's contribution depends on its cell alone and averages 0 over all
    rows, so base and contributions add up to the logarithm of the odds.
    """
    fitted = PipelineModel.load(model.path).stages[-1]
    if isinstance(fitted, SQLTransformer):
        raise ValueError("a model that gives every row the same probability has nothing to explain")
    weights, at, parts = fitted.coefficients.toArray().tolist(), 0, []
    for c in model.columns:
        own = weights[at : at + c.size]
        at += c.size
        if c.number:
            parts.append(sum((F.col(p) * w for p, w in zip(c.prepared, own)), F.lit(0.0)))
        else:
            parts.append(F.array(*[F.lit(w) for w in own])[F.col(c.prepared[0]).cast("int")])
    path = new_output_path(scored.sparkSession, "contributions")
    scored.withColumn("__parts", F.array(*parts)).write.parquet(path)
    rows = scored.sparkSession.read.parquet(path)
    means = {r.i: r.m for r in rows.select(F.posexplode("__parts").alias("i", "x")).groupBy("i").agg(F.avg("x").alias("m")).collect()}
    means = [means.get(i, 0.0) for i in range(len(parts))]
    centred = F.zip_with("__parts", F.array(*[F.lit(m) for m in means]), lambda x, m: x - m)
    contributions = F.map_from_arrays(F.array(*[F.lit(c.name) for c in model.columns]), centred)
    return rows.withColumn("base", F.lit(float(fitted.intercept) + sum(means))).withColumn("contributions", contributions).drop("__parts")
