"""Desert classifiers: features, split, scaling, weights, fits and scores.

All jobs share one preparation: distinct labelled tracts with complete
features, a seeded hash split, and min-max ranges fitted on training rows
only. Fitted tables are checkpointed once, and every model reads them from there.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractlab import presets
from tractlab.operators import evaluate, features, impute, models, selection
from tractlab.operators.sorting import global_positions, group_positions
from tractlab.operators.transform import label_desert
from tractlab.plans.common import labelled_tracts
from tractlab.session import checkpoint_dir, output_path
from tractlab.sources.tables import load_tracts

KEY = presets.KEY
FEATURES = list(presets.FEATURES)


def _assembled(spark: SparkSession, folder: str) -> DataFrame:
    df = labelled_tracts(spark, folder, FEATURES)
    return features.assemble_features(df, KEY, FEATURES, presets.LABEL)


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """(CensusTract, features, label) for tracts with every feature present."""
    return _assembled(spark, folder)


def _split(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    checkpoint_dir(spark)
    return features.assign_split(_assembled(spark, folder), KEY, seed).checkpoint(eager=True)


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """(CensusTract, split): a seeded 80/20 split by tract code."""
    return features.assign_split(_assembled(spark, folder), KEY, 42).select(KEY, "split")


def scaled_split(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """The split rows with features scaled to the training rows' ranges."""
    split = _split(spark, folder, seed)
    ranges = features.feature_ranges(split.where(F.col("split") == "train"), size=len(FEATURES))
    return features.minmax_scale(split, ranges)


def minmax_scale(spark: SparkSession, folder: str) -> DataFrame:
    """(CensusTract, split, features) scaled on training rows only."""
    return scaled_split(spark, folder).select(KEY, "split", "features")


def class_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Balanced weights and the negative-to-positive ratio per class."""
    return features.class_weights(_assembled(spark, folder))


def _folds(rows: DataFrame) -> DataFrame:
    """The training rows of ``rows`` with a fold each."""
    return features.stratified_folds(rows.where(F.col("split") == "train"), KEY, "label", 5, 42)


def _train_folds(spark: SparkSession, folder: str) -> DataFrame:
    return _folds(scaled_split(spark, folder))


def stratified_folds(spark: SparkSession, folder: str) -> DataFrame:
    """(CensusTract, label, fold): five class-balanced folds of the training tracts."""
    return _train_folds(spark, folder).select(KEY, "label", "fold")


def _balanced(df: DataFrame) -> DataFrame:
    return features.with_weight(df, features.weight_values(df, "label", "balanced"))


def _ratio(df: DataFrame) -> DataFrame:
    return features.with_weight(df, features.weight_values(df, "label", "ratio"))


def _fit_logistic(rows: DataFrame):
    """The logistic model of all ``rows``, and the feature ranges that scale its input."""
    checkpoint_dir(rows.sparkSession)
    rows = rows.checkpoint(eager=True)
    ranges = features.feature_ranges(rows, size=len(FEATURES))
    return models.logistic(_balanced(features.with_vector(features.minmax_scale(rows, ranges)))), ranges


def logistic_regression(spark: SparkSession, folder: str) -> DataFrame:
    """(feature, coefficient) of the class-weighted L2 logistic model on all tracts."""
    return models.coefficients(spark, _fit_logistic(_assembled(spark, folder))[0], FEATURES)


def coefficient_ranking(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """Features by signed coefficient, the top and bottom n marked."""
    coefs = logistic_regression(spark, folder).where(F.col("feature") != "(intercept)")
    ranked = global_positions(coefs, [F.col("coefficient").desc(), F.col("feature").asc()])
    total = len(FEATURES)
    return ranked.select(
        "feature", "coefficient", F.col("position").cast("int").alias("position"),
        (F.col("position") <= n).alias("top"), (F.col("position") > total - n).alias("bottom"))


def _prepared(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    return features.with_vector(scaled_split(spark, folder, seed))


def _score(model, rows: DataFrame) -> DataFrame:
    preds = models.predict(model, rows, ["split", "label"])
    return evaluate.classification_scores(preds)


def batch_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted class of every tract from the logistic model fitted on training rows."""
    rows = _prepared(spark, folder)
    model = models.logistic(_balanced(rows.where(F.col("split") == "train")))
    return models.predict(model, rows, [KEY, "split", "label"])


def decision_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of a weighted Gini tree of depth 5 on each split."""
    rows = _prepared(spark, folder)
    model = models.decision_tree(_balanced(rows.where(F.col("split") == "train")))
    return _score(model, rows)


def random_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of a weighted 100-tree forest on each split."""
    rows = _prepared(spark, folder)
    train = _balanced(rows.where(F.col("split") == "train"))
    return evaluate.classification_scores(models.forest_predictions(train, rows, ["split", "label"]))


def _boosted_model(train: DataFrame):
    s = presets.BOOST_SETTINGS
    return models.boosted(_ratio(train), rounds=s["max_iter"], max_depth=s["max_depth"],
                          step_size=s["step_size"], subsample=s["subsampling_rate"],
                          feature_subset=s["feature_subset"])


def boosted_trees(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of 130 boosted trees of depth 4 on each split."""
    rows = _prepared(spark, folder)
    return _score(_boosted_model(rows.where(F.col("split") == "train")), rows)


def select_features_rfe(spark: SparkSession, folder: str) -> DataFrame:
    """(feature, rank, selected) from recursive elimination with five-fold F1."""
    return selection.select_features_rfe(spark, _train_folds(spark, folder), FEATURES)


def _selected(spark: SparkSession, folds: DataFrame) -> list[int]:
    chosen = {r["feature"] for r in selection.select_features_rfe(spark, folds, FEATURES).where("selected").collect()}
    return [i for i, name in enumerate(FEATURES) if name in chosen]


def _refit_scores(spark: SparkSession, folder: str, positions: list[int], seed: int) -> DataFrame:
    checkpoint_dir(spark)
    rows = _assembled(spark, folder).withColumn(
        "features", F.array(*[F.col("features")[i] for i in positions]))
    split = features.assign_split(rows, KEY, seed).checkpoint(eager=True)
    ranges = features.feature_ranges(split.where(F.col("split") == "train"), size=len(positions))
    scaled = features.with_vector(features.minmax_scale(split, ranges))
    model = models.logistic(_balanced(scaled.where(F.col("split") == "train")))
    return _score(model, scaled)


def refit_selected(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of the logistic model refitted on the selected features, split seed 2020."""
    return _refit_scores(
        spark, folder, _selected(spark, _train_folds(spark, folder)), 2020)


def _grid(spark: SparkSession, folds: DataFrame):
    return selection.grid_search(spark, _ratio(folds), KEY, presets.BOOST_GRID, folds=5)


def grid_search(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Mean five-fold accuracy of each of the 540 boosting settings; the best marked.

    The best setting's model, refitted on all training rows, is saved to the new
    folder ``path`` or beside the session's other outputs.
    """
    scores, model, _ = _grid(spark, _train_folds(spark, folder).checkpoint(eager=True))
    model.save(path or output_path(spark, "tuned_trees"))
    return scores


def _compare(spark: SparkSession, folder: str, summary: Callable[[DataFrame], DataFrame]) -> list[tuple]:
    """``(model, *row)`` for each row that ``summary`` makes of a model's predictions.

    ``summary`` gets ``split``, ``label`` and ``prediction`` and returns a few
    rows. One split, scaling and set of folds serve all six models, which are
    fitted side by side.
    """
    rows = _prepared(spark, folder)
    train = rows.where(F.col("split") == "train")
    balanced = _balanced(train)
    folds = _folds(rows).checkpoint(eager=True)

    def selected() -> DataFrame:
        positions = _selected(spark, folds)
        sliced = rows.withColumn("features", F.array(*[F.col("features")[i] for i in positions]))
        sliced = features.with_vector(sliced)
        return predicted(models.logistic(_balanced(sliced.where(F.col("split") == "train"))), sliced)

    def predicted(model, on: DataFrame = rows) -> DataFrame:
        return models.predict(model, on, ["split", "label"])

    fits = {
        "logistic": lambda: predicted(models.logistic(balanced)),
        "logistic_selected": selected,
        "tree": lambda: predicted(models.decision_tree(balanced)),
        "forest": lambda: models.forest_predictions(balanced, rows, ["split", "label"]),
        "boosted": lambda: predicted(_boosted_model(train)),
        "boosted_tuned": lambda: predicted(_grid(spark, folds)[1]),
    }
    with ThreadPoolExecutor(max_workers=len(fits)) as pool:
        found = list(pool.map(lambda fit: summary(fit()).collect(), fits.values()))
    return [(name, *row) for name, part in zip(fits, found) for row in part]


def desert_model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy, F1, recall and precision of the six classifiers on both splits."""
    columns = ["split", "accuracy", "f1", "recall", "precision"]
    return spark.createDataFrame(
        _compare(spark, folder, lambda preds: evaluate.classification_scores(preds).select(columns)),
        "model string, split string, accuracy double, f1 double, recall double, precision double")


def model_confusion_matrices(spark: SparkSession, folder: str) -> DataFrame:
    """Test tracts by true and predicted class for each of the six classifiers."""

    def named(column: str):
        return F.when(F.col(column) == 1, "Food Desert").otherwise("Not Food Desert")

    def cells(preds: DataFrame) -> DataFrame:
        found = evaluate.confusion_matrix(preds.where(F.col("split") == "test"))
        return found.select(named("label"), named("prediction"), "count")

    return spark.createDataFrame(
        _compare(spark, folder, cells),
        "model string, true_label string, predicted_label string, count bigint")


def feature_importance(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """How much the boosted model's test F1 drops when one feature's values are shuffled.

    A feature's values are dealt anew among the test tracts in the order of a
    seeded hash, all features in one pass.
    """
    rows = _prepared(spark, folder)
    model = _boosted_model(rows.where(F.col("split") == "train"))
    test = global_positions(rows.where(F.col("split") == "test"), [F.col(KEY)])
    values = test.select(KEY, F.posexplode("features").alias("at", "value"))
    order = [F.xxhash64(F.lit(seed), "at", KEY), F.col(KEY)]
    dealt = group_positions(values, ["at"], order).select("at", "value", "position")
    changed = F.transform("features", lambda x, i: F.when(i == F.col("at"), F.col("value")).otherwise(x))
    shuffled = features.with_vector(test.join(dealt, "position").withColumn("features", changed))
    f1 = evaluate.classification_scores(models.predict(model, test, ["label"]), by=[]).first()["f1"]
    scores = evaluate.classification_scores(models.predict(model, shuffled, ["at", "label"]), by=["at"])
    names = F.array(*map(F.lit, FEATURES))
    drops = scores.select(
        F.get(names, F.col("at")).alias("feature"), F.lit(f1).alias("f1"), F.col("f1").alias("f1_shuffled"),
        (F.lit(f1) - F.col("f1")).alias("importance"))
    ranked = global_positions(drops, [F.col("importance").desc(), F.col("feature")])
    return ranked.select("feature", "f1", "f1_shuffled", "importance", F.col("position").cast("int").alias("rank"))


def classify_open_tracts(spark: SparkSession, folder: str) -> DataFrame:
    """The logistic model's class of tracts whose missing flags leave their label open.

    It is fitted on all other tracts. A feature that an open tract lacks takes its
    county's fill; without one, probability and prediction are NULL.
    """
    flags = [*presets.DESERT_ACCESS_FLAGS, presets.DESERT_VEHICLE_FLAG]
    df = load_tracts(spark, folder, [presets.COUNTY, *FEATURES, *flags])
    first, second, vehicle = (F.col(c) == 1 for c in flags)
    # SQL's three-valued logic: NULL just where the missing flags decide.
    undecided = ((first | second) & vehicle).isNull()
    known = features.assemble_features(label_desert(df.where(~undecided)), KEY, FEATURES, presets.LABEL)
    model, ranges = _fit_logistic(known)

    lacking = impute.lightly_missing(df.select(KEY, *FEATURES), exclude=[KEY])
    fills = impute.fit_fills(df, lacking, [presets.COUNTY])
    filled = impute.apply_fills(df.where(undecided), fills, lacking, [presets.COUNTY])
    rows = filled.select(KEY, F.array(*[F.col(c).cast("double") for c in FEATURES]).alias("features"))
    rows = features.minmax_scale(rows, ranges)
    complete = ~F.exists("features", lambda x: x.isNull())
    scored = model.transform(features.with_vector(rows.where(complete))).select(
        KEY, vector_to_array("probability")[1].alias("probability"))
    scored = scored.unionByName(rows.where(~complete).select(KEY), allowMissingColumns=True)
    return scored.select(KEY, "probability", (F.col("probability") > 0.5).cast("int").alias("prediction"))
