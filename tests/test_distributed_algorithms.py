"""Rank-based quantiles, positions and grid KNN against brute force in NumPy."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tractlab.operators import impute, knn, quantiles
from tractlab.operators.quantiles import exact_quantiles
from tractlab.operators.sorting import global_positions, group_positions


@pytest.mark.parametrize("partitions", [1, 6])
def test_exact_quantiles_match_numpy_with_a_hot_group(spark, partitions):
    rng = np.random.default_rng(7)
    rows = []
    for i in range(3000):
        g = "hot" if i % 3 else f"g{i % 7}"
        v = float(rng.integers(0, 50)) if i % 5 else float(rng.normal())
        rows.append((g, v))
    rows += [("lonely", 4.0), ("nulls", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    probs = [0.25, 0.5, 0.75]
    found = exact_quantiles(df, ["g"], "v", probs, partitions=partitions).collect()
    got = {r["g"]: (r["q0"], r["q1"], r["q2"]) for r in found}
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    assert set(got) == set(groups)
    for g, vals in groups.items():
        want = np.quantile(np.array(vals), probs)
        assert got[g] == pytest.approx(tuple(want), abs=1e-12)


def test_group_medians_rank_only_large_groups(spark, monkeypatch):
    """Groups of up to 100 rows are sorted whole; only the group "hot" is ranked across tasks."""
    rng = np.random.default_rng(11)
    groups = ["hot"] * 500 + [f"g{i % 8}" for i in range(401)] + ["lonely", "empty", None]
    rows = [(g, None if g == "empty" or i % 7 == 0 else float(rng.normal()), int(rng.integers(0, 9)))
            for i, g in enumerate(groups)]
    rows[3] = ("hot", float("nan"), 4)
    rows[600] = (groups[600], float("nan"), None)
    df = spark.createDataFrame(rows, "g string, ab double, c int").repartition(5)
    ranked = []

    def recorded(long, *args, **kwargs):
        ranked.extend(r["g"] for r in long.select("g").distinct().collect())
        return exact_quantiles(long, *args, **kwargs)

    monkeypatch.setattr(quantiles, "exact_quantiles", recorded)
    found = quantiles.group_medians(df, ["g"], ["ab", "c"], task_values=200).collect()
    want = {}
    for g in set(groups) - {None}:
        for i, c in enumerate(["ab", "c"], start=1):
            values = [r[i] for r in rows if r[0] == g and r[i] is not None and r[i] == r[i]]
            if values:
                want[g, c] = pytest.approx(np.median(values), abs=1e-12)
    assert {(r["g"], r["column"]): r["median"] for r in found} == want
    assert len(found) == len(want)
    assert ranked == ["hot"]

    fills = impute.fit_fills(df, ["ab", "c"], ["g"])
    assert {(r["g"], r["column"]): r["median"] for r in fills.collect()} == want
    assert ranked == ["hot"]


def test_positions_are_dense_and_ordered(spark):
    rows = [(i, float(i % 13) if i % 4 else None) for i in range(500)]
    df = spark.createDataFrame(rows, "k long, v double")
    order = [F.col("v").desc_nulls_last(), F.col("k").asc()]
    got = [(r["k"], r["position"]) for r in global_positions(df, order, partitions=4).orderBy("position").collect()]
    want = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))
    assert [k for k, _ in got] == [k for k, _ in want]
    assert [p for _, p in got] == list(range(1, 501))
    per = group_positions(df.withColumn("g", F.col("k") % 3), ["g"], [F.col("k")], partitions=4)
    for r in per.collect():
        assert r["position"] == r["k"] // 3 + 1


def brute_knn(rows, cols, k, block=None):
    """Reference KNN in plain Python: sqrt(p/m * ss) over shared columns."""
    p = len(cols)
    out = {}
    means = {}
    for j in range(p):
        vals = [r[1][j] for r in rows if r[1][j] is not None]
        means[j] = sum(vals) / len(vals)
    for key, vals, blk in rows:
        for j in range(p):
            if vals[j] is not None:
                continue
            cands = []
            pool = [r for r in rows if blk is None or block is None or r[2] == blk]
            for dkey, dv, _ in pool:
                if dkey == key or dv[j] is None:
                    continue
                shared = [i for i in range(p) if vals[i] is not None and dv[i] is not None]
                if not shared:
                    continue
                d2 = p / len(shared) * sum((vals[i] - dv[i]) ** 2 for i in shared)
                cands.append((d2, dkey, dv[j]))
            cands.sort()
            if cands:
                out[(key, j)] = sum(c[2] for c in cands[:k]) / len(cands[:k])
            elif block is not None and blk is not None:
                bvals = [r[1][j] for r in pool if r[1][j] is not None]
                out[(key, j)] = sum(bvals) / len(bvals) if bvals else means[j]
            else:
                out[(key, j)] = means[j]
    return out


@pytest.mark.parametrize("blocked", [False, True])
def test_grid_knn_matches_brute_force(spark, blocked):
    rng = np.random.default_rng(3)
    rows = []
    for key in range(400):
        vals = []
        for j in range(3):
            if rng.random() < 0.35:
                vals.append(None)
            elif key % 10 == 0:
                vals.append(5.0)  # a heavily repeated point
            else:
                vals.append(float(rng.integers(0, 30)))
        blk = None if key % 37 == 0 else f"b{key % 4}"
        rows.append((key, vals, blk))
    df = spark.createDataFrame([(k, b, *v) for k, v, b in rows], "k long, blk string, a double, b double, c double")
    got = knn.knn_fill(df, "k", ["a", "b", "c"], k=5, block=["blk"] if blocked else [])
    got = {(r["k"], ["a", "b", "c"].index(r["column"])): r["value"] for r in got.collect()}
    want = brute_knn(rows, ["a", "b", "c"], 5, block="blk" if blocked else None)
    assert set(got) == set(want)
    for cell, v in want.items():
        assert got[cell] == pytest.approx(v), cell


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_tiered_cleaning_agrees_with_its_parts(spark, which):
    import os

    from tests.conftest import data_root
    from tractlab.operators import profile
    from tractlab.plans import imputation
    from tractlab.sources.tables import load_tracts
    folder = os.path.join(data_root(), which)
    if not os.path.isdir(folder):
        pytest.skip(f"no {which} tables")
    key = "CensusTract"
    src = load_tracts(spark, folder)
    out = imputation.clean_tiered(spark, folder)
    sparse = set(profile.column_names(profile.sparse_columns(src)))
    assert out.columns == [c for c in src.columns if c not in sparse]
    assert out.count() == src.count() == out.select(key).distinct().count()

    numeric = profile.numeric_columns(out, exclude=[key])
    before = src.select(key, *[F.col(f"`{c}`").cast("double").alias(c) for c in numeric]) \
        .unpivot([key], numeric, "column", "before")
    after = out.select(key, *[F.col(f"`{c}`").cast("double").alias(c) for c in numeric]) \
        .unpivot([key], numeric, "column", "after")
    both = before.join(after, [key, "column"])
    # Present values are never changed.
    assert both.where(F.col("before").isNotNull() & ~F.col("before").eqNullSafe(F.col("after"))).count() == 0
    # Gaps of lightly missing columns take exactly the county fills.
    fills = imputation.impute_by_county(spark, folder)
    got = fills.join(both, [key, "column"])
    assert got.count() == fills.count()
    assert got.where(F.abs(F.col("value") - F.col("after"))
                     > 1e-9 * F.greatest(F.lit(1.0), F.abs("value"))).count() == 0


@pytest.mark.parametrize("width", [1, 2])
def test_knn_compares_pairs_in_line_with_rows(spark, width):
    """Ten times the donors and queries give about ten times the compared pairs."""

    def compared(n):
        spread = [F.exp(4 * F.rand(seed)) for seed in range(width)]
        points = spark.range(2 * n).select(
            F.lit(0).alias("_search"), F.lit(width).alias("_q"), F.array(*spread).alias("_x"),
            F.when(F.col("id") < n, F.col("id")).alias("_dkey"), F.col("id").cast("double").alias("_dval"))
        placed = knn.packed(points, ["_search"], width, 10).checkpoint()
        donors, queries = placed.where("_dkey is not null"), placed.where("_dkey is null")
        pairs = knn.beside(queries, donors, ["_search"])
        if width == 1:
            return pairs.count()
        best = knn.nearest(pairs, ["_search"], width, 5)
        return pairs.count() + knn.within_reach(best, donors, ["_search"], width, width, 5).count()

    few, many = compared(2_000), compared(20_000)
    assert few < 100 * 2_000
    assert many < 13 * few


def test_missing_shares_count_copies_once(spark):
    """Seventy columns, so that their gaps need more than one word; tract 1 comes twice."""
    names = [f"c{i}" for i in range(70)]
    rows = [(k, *[None if (i + k) % 3 == 0 else float("nan") if i == 69 else float(k) for i in range(70)])
            for k in (1, 1, 2, 3, 4)]
    df = spark.createDataFrame(rows, "k long, " + ", ".join(f"{c} double" for c in names))
    want = impute.missing_shares(df.distinct(), ["k"])
    assert impute.missing_shares(df, ["k"], key="k") == want
    assert want["c0"] == 25.0 and want["c69"] == 100.0


def test_neighbour_fills_read_only_their_columns(spark, sf0001, monkeypatch):
    from tractlab.plans import imputation
    read = []
    monkeypatch.setattr(knn, "knn_fill", lambda df, key, columns, **_: read.append((df.columns, columns)))
    imputation.impute_knn(spark, sf0001)
    imputation.impute_knn_by_county(spark, sf0001)
    (plain, columns), (blocked, _) = read
    assert columns and plain == ["CensusTract", *columns]
    assert blocked == ["CensusTract", "State", "County", *columns]
