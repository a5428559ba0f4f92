"""Small hand-built inputs with known answers, NULLs and ties included."""

import pytest
from pyspark.sql import functions as F

from tractlab.operators import compare, features, impute, knn, profile, stats, transform
from tractlab.operators.geo import key_matches


def test_missing_thresholds(spark):
    rows = []
    nulls = {"a": 0, "b": 3, "c": 4, "d": 5, "e": 10}
    for i in range(10):
        rows.append(tuple(None if i < nulls[c] else float(i) for c in "abcde"))
    df = spark.createDataFrame(rows, "a double, b double, c double, d double, e double")
    assert set(profile.column_names(profile.sparse_columns(df, 50))) == {"d", "e"}
    pruned = profile.prune_sparse(df, 50)
    assert pruned.columns == ["a", "b", "c"]
    assert set(profile.column_names(profile.missing_between(pruned, 0, 30))) == {"a", "b"}
    assert profile.column_names(profile.missing_above(pruned, 30)) == ["c"]


def test_nan_counts_as_missing(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (None,)], "x double")
    rep = profile.missing_report(df).first()
    assert rep["missing"] == 2 and rep["missing_pct"] == pytest.approx(200 / 3)


def test_column_kinds(spark):
    df = spark.createDataFrame(
        [(0, 5, 1, 7), (1, 9, 2, 7), (None, 5, 3, 7)], "a int, b int, c int, d int")
    kinds = {r["column"]: r["kind"] for r in profile.column_kinds(df).collect()}
    assert kinds == {"a": "binary", "b": "binary", "c": "continuous", "d": "neither"}


@pytest.mark.parametrize("values,fill,skew", [([1, 2, 10, None], 2.0, 1.6523),
                                              ([1, 9, 10, None], 20 / 3, -1.6523)])
def test_skew_rule(spark, values, fill, skew):
    df = spark.createDataFrame([(i, None if v is None else float(v)) for i, v in enumerate(values)],
                               "k long, x double")
    got = impute.impute_global(df, "k", ["x"]).collect()
    assert len(got) == 1 and got[0]["value"] == pytest.approx(fill)
    fits = impute.fit_fills(df, ["x"]).first()
    assert fits["skew"] == pytest.approx(skew, abs=1e-4)


def test_small_groups_and_null_key(spark):
    rows = [(0, "g1", 1.0), (1, "g1", 5.0), (2, "g1", None),
            (3, "g2", 4.0), (4, "g2", 4.0), (5, "g2", 4.0), (6, "g2", None),
            (7, "g3", None), (8, "g3", None), (9, None, 7.0), (10, None, None)]
    df = spark.createDataFrame(rows, "k long, g string, x double")
    got = {r["k"]: r["value"] for r in impute.impute_by_group(df, "k", ["x"], ["g"]).collect()}
    assert got == {2: 3.0, 6: 4.0}
    filled = {r["k"]: r["x"] for r in impute.apply_fills(df, impute.fit_fills(df, ["x"], ["g"]), ["x"], ["g"]).collect()}
    assert filled[9] == 7.0 and filled[10] is None and filled[7] is None and filled[0] == 1.0


def test_knn_fixture(spark):
    rows = [(1, 0.0, 0.0, None), (2, 1.0, 1.0, 10.0), (3, None, 2.0, 20.0),
            (4, 9.0, 9.0, 90.0), (5, None, None, None)]
    df = spark.createDataFrame(rows, "k long, a double, b double, c double")
    got = {(r["k"], r["column"]): r["value"] for r in knn.knn_fill(df, "k", ["a", "b", "c"], k=2).collect()}
    assert got[(1, "c")] == pytest.approx(15.0)
    assert got[(3, "a")] == pytest.approx(0.5)
    assert got[(5, "a")] == pytest.approx(10 / 3)
    assert got[(5, "b")] == pytest.approx(3.0)
    assert got[(5, "c")] == pytest.approx(40.0)
    assert len(got) == 5


def test_label_rule(spark):
    rows = [(1, 0, 1), (0, 1, 1), (1, 1, 0), (0, 0, 1), (None, 1, 1), (1, 1, None)]
    df = spark.createDataFrame(rows, "LILATracts_halfAnd10 int, LILATracts_1And20 int, HUNVFlag int")
    got = [r["is_desert"] for r in transform.label_desert(df).collect()]
    assert got == [1, 1, 0, 0, 1, 0]


def test_key_padding(spark):
    tracts = spark.createDataFrame([(1001020100,), (123456789012,)], "CensusTract long")
    bounds = spark.createDataFrame([("01001020100",)], "GEOID string")
    got = {r["CensusTract"]: (r["GEOID"], r["matched"]) for r in key_matches(tracts, bounds).collect()}
    assert got[1001020100] == ("01001020100", True)
    assert got[123456789012] == ("123456789012", False)
    unpadded = key_matches(tracts, bounds, width=None).where("matched").count()
    assert unpadded == 0


def test_rates(spark):
    counts = spark.createDataFrame([("a", 1, 31), ("b", 23, 137), ("c", 2, 0), ("d", 0, 3)],
                                   "County string, desert_yes long, desert_no long")
    got = {r["County"]: r["rate"] for r in compare.with_rate(counts).collect()}
    assert got == {"a": 3.12, "b": 14.37, "c": 100.0, "d": 0.0}
    null_side = {r["County"]: r["rate"] for r in compare.with_rate(counts, one_sided="null").collect()}
    assert null_side["c"] is None and null_side["d"] is None


def test_rounded_median(spark):
    df = spark.createDataFrame([("x", 2.0), ("x", 3.0), ("y", 3.0), ("y", 4.0), ("z", None)],
                               "g string, v double")
    got = {r["g"]: r["m"] for r in compare.group_median(df, "g", "v", "m").collect()}
    assert got == {"x": 2.0, "y": 4.0, "z": None}


def test_recode_touches_named_columns_only(spark):
    df = spark.createDataFrame([(0, 5), (1, 1)], "flag int, n int")
    got = [tuple(r) for r in transform.recode_values(df, ["flag"]).collect()]
    assert got == [("No", 5), ("Yes", 1)]


def test_box_stats_and_outliers(spark):
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate([1, 2, 3, 4, 5, 100])], "k long, v double")
    box = profile.box_stats(df, ["v"]).first()
    assert (box["q1"], box["median"], box["q3"]) == (2.25, 3.5, 4.75)
    assert (box["whisker_low"], box["whisker_high"]) == (1.0, 5.0)
    out = profile.box_outliers(df, "k", ["v"]).collect()
    assert [r["value"] for r in out] == [100.0]


def test_correlation_and_trend(spark):
    df = spark.createDataFrame([(1.0, 1.0, 2.0), (2.0, 1.0, 1.0), (3.0, 1.0, 6.0), (4.0, 1.0, None)],
                               "x double, y double, z double")
    r = {(row["a"], row["b"]): row["r"] for row in stats.correlation_matrix(df, ["x", "y", "z"]).collect()}
    assert r[("x", "z")] == pytest.approx(0.755929, abs=1e-6)
    assert r[("z", "x")] == r[("x", "z")]
    assert r[("x", "y")] is None and r[("x", "x")] == 1.0
    trend = compare.class_trend(df.withColumn("t", F.lit(1)), x="x", y="z", target="t").first()
    assert trend["slope"] == pytest.approx(2.0) and trend["intercept"] == pytest.approx(-1.0)


def test_scaling_uses_training_range(spark):
    train = spark.createDataFrame([([1.0, 7.0],), ([3.0, 7.0],)], "features array<double>")
    test = spark.createDataFrame([([5.0, 7.0],)], "features array<double>")
    ranges = features.feature_ranges(train)
    assert features.minmax_scale(test, ranges).first()["features"] == [2.0, 0.0]


def test_class_weights(spark):
    df = spark.createDataFrame([(0,)] * 8 + [(1,)] * 2, "label int")
    got = {r["label"]: (r["balanced"], r["ratio"]) for r in features.class_weights(df).collect()}
    assert got == {0: (0.625, 1.0), 1: (2.5, 4.0)}


def _preds(spark, tp, fn, fp, tn):
    rows = [(1, 1)] * tp + [(1, 0)] * fn + [(0, 1)] * fp + [(0, 0)] * tn
    return spark.createDataFrame([("test", a, b) for a, b in rows], "split string, label int, prediction int")


def test_correlation_of_a_narrow_spread_far_from_other_rows(spark):
    from tractlab.operators import stats
    rows = [(100000.0, 1.0), (100000.01, 2.0), (100000.02, 3.0)] + [(0.0, None)] * 3
    df = spark.createDataFrame(rows, "x double, y double").repartition(4)
    found = {(r["a"], r["b"]): r["r"] for r in stats.correlation_matrix(df, ["x", "y"]).collect()}
    assert found["x", "y"] == pytest.approx(1.0) and found["y", "x"] == found["x", "y"]


def test_trend_band_encloses_its_line_and_ignores_layout(spark):
    from tractlab.operators import stats
    # Made-up rows around y = 2 x + 1.
    rows = [(i, i / 10, 2 * i / 10 + 1 + (-1) ** i * 0.3, i % 2) for i in range(200)]
    df = spark.createDataFrame(rows, "id long, x double, y double, t int")
    bands = [
        {(r["target_value"], r["point"]): r for r in
         stats.trend_band(df.repartition(n), "id", "x", "y", "t", boots=200, points=5).collect()}
        for n in (1, 6)
    ]
    assert len(bands[0]) == 10
    for at, r in bands[0].items():
        assert r["lower"] <= r["fit"] + 1e-9 and r["fit"] - 1e-9 <= r["upper"]
        assert r["upper"] - r["lower"] < 1.0
        assert bands[1][at]["lower"] == pytest.approx(r["lower"], abs=1e-9)


def test_pruned_table_lacks_the_sparse_columns_only(spark, sf0001, tmp_path):
    from tractlab.plans import profiling
    from tractlab.sources.tables import read_table
    source = read_table(spark, sf0001, "tract_atlas")
    sparse = {r["column"] for r in profiling.prune_sparse_columns(spark, sf0001).collect()}
    pruned = profiling.pruned_tracts(spark, sf0001, str(tmp_path / "pruned"))
    assert sparse and pruned.columns == [c for c in source.columns if c not in sparse]
    assert pruned.count() == source.count()


def test_repaired_county_names_need_no_repair(spark, odd, tmp_path):
    from tractlab.plans import cleaning
    from tractlab.sources.versions import current_table
    assert cleaning.county_name_repair(spark, odd, str(tmp_path / "names")).count() > 0
    repaired = current_table(spark, str(tmp_path / "names"))
    source = spark.read.parquet(f"{odd}/tract_atlas.parquet").distinct()
    assert repaired.drop("County").exceptAll(source.drop("County")).count() == 0
    assert repaired.count() == source.count()
    repaired.write.parquet(str(tmp_path / "again" / "tract_atlas.parquet"))
    assert cleaning.county_name_repair(spark, str(tmp_path / "again")).count() == 0
