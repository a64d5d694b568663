"""Classifiers on small made-up tables whose labels follow from the cells, and on the export."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablescope.learning import classifier
from tablescope.learning.classifier import compare_candidates, cross_validate, explain_scores, fit_classifier
from tablescope.plans import churn

SCHEMA = "account string, fee double, plan string, active boolean, left double"


def accounts(n, seed=0):
    r = random.Random(seed)
    rows = []
    for i in range(n):
        fee, plan = r.choice([None, float("inf"), float("nan"), *[r.uniform(1, 100) for _ in range(20)]]), r.choice(["a", "b", None])
        odds = (2 if plan == "a" else -1) + (1 if fee and fee > 50 else -1)
        rows.append((f"acc-{i // 3}" if i % 10 else None, fee, plan, r.choice([True, False, None]), float(r.random() < 1 / (1 + math.exp(-odds)))))
    return rows


@pytest.fixture(scope="module")
def table(spark):
    return spark.createDataFrame(accounts(1500), SCHEMA)


def test_scores_and_their_explanation(spark, table):
    model = fit_classifier(table, "left")
    new = spark.createDataFrame([(None, None, None, None, None), ("never seen", -1e300, "new", True, 7.0)], SCHEMA)
    rows = explain_scores(model, model.score(table.union(new))).collect()
    assert len(rows) == 1502 and all(0 < r.probability < 1 for r in rows)
    labelled = [r for r in rows if r.left in (0, 1)]
    assert abs(np.mean([r.probability - r.left for r in labelled])) < 0.02
    assert np.mean([r.probability for r in labelled if r.plan == "a"]) > 0.2 + np.mean([r.probability for r in labelled if r.plan == "b"])
    for r in rows:
        assert math.isclose(r.base + sum(r.contributions.values()), math.log(r.probability / (1 - r.probability)), abs_tol=1e-9)
    for name in ("account", "fee", "plan", "active"):
        assert abs(np.mean([r.contributions[name] for r in rows])) < 1e-9
        cells = {}
        assert all(math.isclose(cells.setdefault(str(r[name]), r.contributions[name]), r.contributions[name], abs_tol=1e-12) for r in rows)


def test_candidates_on_unseen_accounts(table):
    scores = cross_validate(table, "left", "account")
    rows = scores.collect()
    found = {r.candidate: r for r in compare_candidates(scores).collect()}
    assert [c for c, r in found.items() if r.selected] == [min(found, key=lambda c: found[c].log_loss)] != ["constant"]
    for name, r in found.items():
        own = [s for s in rows if s.candidate == name]
        ones, zeros = ([s.probability for s in own if s.label == y] for y in (1, 0))
        pairs = np.subtract.outer(ones, zeros)
        assert r.rows == 1500 and math.isclose(r.auc, (pairs > 0).mean() + (pairs == 0).mean() / 2)
        assert math.isclose(r.log_loss, -np.mean(np.log(np.clip([*ones, *[1 - p for p in zeros]], 1e-6, 1 - 1e-6))))
    assert found["constant"].auc == 0.5 and found["linear"].auc > 0.65


def test_one_label_or_none(table):
    assert {r.probability for r in fit_classifier(table.where("left = 1"), "left").score(table.limit(3)).collect()} == {1.0}
    assert {r.probability for r in fit_classifier(table.limit(0), "left").score(table.limit(3)).collect()} == {0.5}
    empty = compare_candidates(cross_validate(table.limit(0), "left", "account")).collect()
    assert [(r.rows, r.log_loss, r.auc, r.selected) for r in empty] == [(0, None, None, True), (0, None, None, False), (0, None, None, False)]


@pytest.mark.parametrize("which", ["medium", "odd"])
def test_churn_scores_of_the_export(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = churn.score_accounts(spark, folder).collect()
    assert len(rows) == spark.read.parquet(f"{folder}/export_rows.parquet").count()
    assert all(0 <= r.probability <= 1 and r.prediction == (r.probability >= 0.5) for r in rows)
    known = [r for r in rows if r.churned in (0, 1)]
    share = np.mean([r.churned for r in known])
    assert abs(np.mean([r.probability for r in known]) - share) < 0.02
    loss = -np.mean([math.log(r.probability if r.churned else 1 - r.probability) for r in known])
    assert loss <= 1.01 * -(share * math.log(share) + (1 - share) * math.log(1 - share))


def test_a_fit_reads_few_rows_in_each_task(spark, monkeypatch):
    monkeypatch.setattr(classifier, "TASK_ROWS", 100)
    rows = spark.range(1000).coalesce(1)
    parts = classifier.in_tasks(rows, 1000).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in parts) == 1000 and max(r["count"] for r in parts) < 200
