"""What the modelling jobs promise, on the tract tables."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tractlab import presets
from tractlab.operators import stats
from tractlab.plans import modelling, profiling, reports
from tractlab.sources.tables import load_tracts

KEY = presets.KEY


@pytest.fixture(scope="module")
def held_out(spark, sf001):
    """Test tracts per class."""
    rows = modelling.train_test_split(spark, sf001).where("split = 'test'").join(
        modelling.assemble_features(spark, sf001), KEY)
    return dict(rows.groupBy("label").count().collect())


@pytest.fixture(scope="module")
def all_desert_f1(held_out):
    return 2 * held_out[1] / (2 * held_out[1] + held_out[0])


def test_forest_beats_calling_every_tract_a_desert(spark, sf001, all_desert_f1):
    scores = {r["split"]: r for r in modelling.random_forest(spark, sf001).collect()}
    assert set(scores) == {"train", "test"}
    assert scores["test"]["f1"] > all_desert_f1


def test_refit_uses_only_the_chosen_features(spark, sf001, all_desert_f1):
    found = {}
    for name in ("lahunvhalfshare", "NUMGQTRS"):
        rows = modelling._refit_scores(spark, sf001, [presets.FEATURES.index(name)], 2020)
        found[name] = {r["split"]: r["f1"] for r in rows.collect()}
        assert set(found[name]) == {"train", "test"}
    assert found["lahunvhalfshare"]["train"] > max(found["NUMGQTRS"]["train"], all_desert_f1)


def test_importance_starts_from_the_boosted_score(spark, sf001, all_desert_f1):
    rows = modelling.feature_importance(spark, sf001).collect()
    boosted = {r["split"]: r["f1"] for r in modelling.boosted_trees(spark, sf001).collect()}
    assert {r["f1"] for r in rows} == {boosted["test"]} and boosted["test"] > all_desert_f1
    assert sorted(r["feature"] for r in rows) == sorted(presets.FEATURES)
    ranked = sorted(rows, key=lambda r: (-r["importance"], r["feature"]))
    assert [r["rank"] for r in ranked] == list(range(1, len(rows) + 1))
    assert all(r["importance"] == r["f1"] - r["f1_shuffled"] for r in rows)


def test_confusion_matrices_cover_the_test_tracts(spark, sf001, held_out, all_desert_f1):
    names = ["Not Food Desert", "Food Desert"]
    models = {}
    for r in modelling.model_confusion_matrices(spark, sf001).collect():
        cell = names.index(r["true_label"]), names.index(r["predicted_label"])
        models.setdefault(r["model"], {})[cell] = r["count"]
    assert len(models) == 6
    for cells in models.values():
        assert len(cells) == 4
        assert {t: cells[t, 0] + cells[t, 1] for t in (0, 1)} == held_out
        assert 2 * cells[1, 1] / (2 * cells[1, 1] + cells[0, 1] + cells[1, 0]) > all_desert_f1


def test_coefficients_are_ranked_by_sign_and_size(spark, sf001):
    rows = sorted(modelling.coefficient_ranking(spark, sf001).collect(), key=lambda r: r["position"])
    values = [r["coefficient"] for r in rows]
    assert len(rows) == len(presets.FEATURES) and values == sorted(values, reverse=True)
    assert [r["top"] for r in rows] == [i < 5 for i in range(len(rows))]
    assert [r["bottom"] for r in rows] == [i >= len(rows) - 5 for i in range(len(rows))]


def test_open_tracts_are_those_that_missing_flags_decide(spark, sf001):
    flags = ["LILATracts_halfAnd10", "LILATracts_1And20", "HUNVFlag"]
    want = set()
    for key, *values in load_tracts(spark, sf001, flags).collect():
        outcomes = {(a or b) and h for a in _options(values[0]) for b in _options(values[1])
                    for h in _options(values[2])}
        if len(set(map(bool, outcomes))) == 2:
            want.add(key)
    rows = modelling.classify_open_tracts(spark, sf001).collect()
    assert {r[KEY] for r in rows} == want and len(rows) == len(want) > 0
    for r in rows:
        assert (r["probability"] is None) == (r["prediction"] is None)
        assert r["probability"] is None or r["prediction"] == int(r["probability"] > 0.5)


def _options(flag):
    return (0, 1) if flag is None else (flag,)


def test_trend_band_equals_resampling(spark):
    rng = np.random.default_rng(4)
    x = rng.uniform(0, 10, 400)
    y = 2 * x + rng.normal(0, 3, 400)
    df = spark.createDataFrame([(i, float(a), float(b), 1) for i, (a, b) in enumerate(zip(x, y))],
                               "k long, x double, y double, t int")
    band = stats.trend_band(df, "k", "x", "y", "t", boots=1000, points=5).orderBy("point").collect()
    at = np.linspace(x.min(), x.max(), 5)
    lines = []
    for _ in range(1000):
        drawn = rng.integers(0, 400, 400)
        lines.append(np.polyval(np.polyfit(x[drawn], y[drawn], 1), at))
    low, high = np.quantile(lines, [0.025, 0.975], axis=0)
    fit = np.polyval(np.polyfit(x, y, 1), at)
    assert [r["fit"] for r in band] == pytest.approx(fit)
    width = high - low
    assert np.all(np.abs([r["lower"] for r in band] - low) < 0.2 * width)
    assert np.all(np.abs([r["upper"] for r in band] - high) < 0.2 * width)


def test_approximate_summary_is_close_to_the_exact_one(spark, sf001):
    exact = {r["column"]: r for r in profiling.column_summary(spark, sf001).collect()}
    values = load_raw(spark, sf001)
    for r in profiling.approx_column_summary(spark, sf001).collect():
        distinct = exact[r["column"]]["distinct"]
        assert abs(r["distinct_approx"] - distinct) <= max(1, 0.05 * distinct)
        assert _rank_error(values[r["column"]], r["median_approx"], 0.5) < 0.01


def test_approximate_quartiles_are_close_in_rank(spark, sf001):
    values = load_tracts(spark, sf001).toPandas()
    for r in profiling.approx_box_stats(spark, sf001).collect():
        for name, share in (("q1_approx", 0.25), ("median_approx", 0.5), ("q3_approx", 0.75)):
            assert _rank_error(values[r["column"]], r[name], share) < 0.01


def load_raw(spark, folder):
    return spark.read.parquet(f"{folder}/tract_atlas.parquet").toPandas()


def _rank_error(values, found, share):
    """How far ``share`` lies outside the ranks that equal values of ``found`` take."""
    values = values.dropna()
    return max((values < found).mean() - share, share - (values <= found).mean(), 0)


def test_quality_check_sets_faulty_tracts_aside(spark, sf001, tmp_path):
    faults = profiling.tract_quality_check(spark, sf001, str(tmp_path / "out"))
    clean, faulty = (spark.read.parquet(str(tmp_path / "out" / part)) for part in ("clean", "faulty"))
    tracts = load_tracts(spark, sf001, [])
    assert sorted(faulty.select(KEY).collect()) == sorted(faults.select(KEY).distinct().collect())
    assert sorted(clean.select(KEY).union(faulty.select(KEY)).collect()) == sorted(tracts.collect())


def test_county_rates_plan_without_sorting(spark, sf001):
    plan = reports.county_desert_rates(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan
