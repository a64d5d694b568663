"""Jobs that predict which accounts of the export leave: ``churned`` is 1 for those that did."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.learning.classifier import LABEL, compare_candidates, cross_validate, explain_scores, fit_classifier, label_value
from tablescope.operators.duplicates import drop_duplicate_rows
from tablescope.plans.export import typed_export
from tablescope.session import new_output_path

TARGET = "churned"
ACCOUNT = "account_ref"


def _written(df: DataFrame, name: str) -> DataFrame:
    path = new_output_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def score_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Every export row with its probability of churn, written as a table."""
    typed = typed_export(spark, folder)
    scored = fit_classifier(typed, TARGET).score(typed)
    prediction = (F.col("probability") >= 0.5).cast("int").alias("prediction")
    return _written(scored.select("source_file", ACCOUNT, F.col(TARGET).cast("double").alias(TARGET), "probability", prediction), "churn_scores")


def select_churn_model(spark: SparkSession, folder: str) -> DataFrame:
    """How well each candidate predicts rows of accounts it has not seen. The best one is
    fitted to all rows and saved."""
    rows = drop_duplicate_rows(typed_export(spark, folder))
    labelled = _written(rows.where(label_value(TARGET).isNotNull()), "labelled_accounts")
    compared = compare_candidates(cross_validate(labelled, TARGET, ACCOUNT))
    fit_classifier(labelled, TARGET, compared.where("selected").first().candidate)
    return compared


def explain_churn_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every export row's probability of churn, and what each column added to it; no rows
    if the labels do not differ."""
    typed = typed_export(spark, folder)
    if typed.select(label_value(TARGET).alias(LABEL)).agg(F.count_distinct(LABEL)).first()[0] < 2:
        return spark.createDataFrame([], "source_file string, account_ref string, probability double, base double, contributions map<string,double>")
    model = fit_classifier(typed, TARGET)
    explained = explain_scores(model, model.score(typed))
    return _written(explained.select("source_file", ACCOUNT, "probability", "base", "contributions"), "explained_churn_scores")
