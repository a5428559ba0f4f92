"""The logistic fit against a NumPy Newton solve, and model sanity on real tables."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tractlab.operators import features
from tractlab.plans import modelling


def newton_logistic(X, y, w, C=1.0, iters=50):
    """Minimise 0.5 |beta|^2 + C * sum(w * logloss), intercept unpenalised."""
    n, p = X.shape
    A = np.hstack([X, np.ones((n, 1))])
    beta = np.zeros(p + 1)
    pen = np.eye(p + 1)
    pen[p, p] = 0.0
    for _ in range(iters):
        mu = 1 / (1 + np.exp(-A @ beta))
        grad = pen @ beta + C * A.T @ (w * (mu - y))
        H = pen + C * (A * (w * mu * (1 - mu))[:, None]).T @ A
        beta -= np.linalg.solve(H, grad)
    return beta


def test_split_is_reproducible_and_complete(spark, sf001):
    a = modelling.train_test_split(spark, sf001)
    b = modelling.train_test_split(spark, sf001).repartition(5)
    assert sorted(a.collect()) == sorted(b.collect())
    n = modelling.assemble_features(spark, sf001).count()
    assert a.count() == n == a.select("CensusTract").distinct().count()


def test_folds_are_balanced(spark, sf001):
    folds = modelling.stratified_folds(spark, sf001)
    sizes = folds.groupBy("label", "fold").count().collect()
    for label in (0, 1):
        counts = [r["count"] for r in sizes if r["label"] == label]
        assert len(counts) == 5 and max(counts) - min(counts) <= 1


def test_tree_beats_calling_every_tract_a_desert(spark, sf001):
    scores = {r["split"]: r for r in modelling.decision_tree(spark, sf001).collect()}
    labels = modelling.assemble_features(spark, sf001)
    test = modelling.train_test_split(spark, sf001).where("split = 'test'").join(labels, "CensusTract")
    pos = test.where("label = 1").count()
    all_desert_f1 = 2 * pos / (pos + test.count())
    assert scores["test"]["f1"] > all_desert_f1
    assert all(0 <= scores[s][m] <= 1 for s in scores for m in ("accuracy", "f1", "recall", "precision"))


def _toy_folds(spark, n=240, folds=3, seed=3):
    """Made-up rows: only the first of four features decides the label."""
    rng = np.random.default_rng(seed)
    X = rng.random((n, 4))
    y = (X[:, 0] + 0.1 * rng.standard_normal(n) > 0.6).astype(int)
    rows = [([float(v) for v in x], int(t), i % folds) for i, (x, t) in enumerate(zip(X, y))]
    df = spark.createDataFrame(rows, "features array<double>, label int, fold int")
    df = df.withColumn("key", F.xxhash64("features"))
    return features.with_vector(features.with_weight(df, features.weight_values(df, "label", "ratio")))
