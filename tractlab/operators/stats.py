"""Pairwise correlation and the bootstrap band of a per-class trend line."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractlab.session import checkpoint_dir

_MOMENTS = ("n", "mx", "my", "sxx", "syy", "sxy", "lx", "hx", "ly", "hy")


def _pair_moments(p: int):
    """Per Arrow batch, the moments behind Pearson r of every column pair.

    Over the rows where both columns are present: the count, both means, the
    sums of squares and products about those means, and both ranges. Each pair
    is centred on its own rows, so columns of a narrow spread lose no digits.
    """

    def run(batches):
        for pdf in batches:
            x = pdf.to_numpy(dtype="float64", na_value=np.nan)
            for j in range(p):
                rows = x[~np.isnan(x[:, j])]
                if not len(rows):
                    continue
                left, right = rows[:, : j + 1], rows[:, j : j + 1]
                both = ~np.isnan(left)
                n = both.sum(axis=0)
                count = np.maximum(n, 1)
                mx = np.where(both, left, 0.0).sum(axis=0) / count
                my = np.where(both, right, 0.0).sum(axis=0) / count
                dx, dy = np.where(both, left - mx, 0.0), np.where(both, right - my, 0.0)
                found = pd.DataFrame({
                    "i": np.arange(j + 1, dtype="int32"), "j": np.int32(j), "n": n.astype(float),
                    "mx": mx, "my": my, "sxx": (dx * dx).sum(axis=0), "syy": (dy * dy).sum(axis=0),
                    "sxy": (dx * dy).sum(axis=0),
                    "lx": np.where(both, left, np.inf).min(axis=0),
                    "hx": np.where(both, left, -np.inf).max(axis=0),
                    "ly": np.where(both, right, np.inf).min(axis=0),
                    "hy": np.where(both, right, -np.inf).max(axis=0)})
                yield found[found["n"] > 0]

    return run


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(a, b, r) for every ordered pair, the diagonal included.

    Pearson r over rows where both values are present; NULL when fewer than
    two such rows or either side is constant there. Each batch is reduced to
    one small row per column pair with numpy (no per-row pair records). Spark
    finds each pair's means over all batches, moves the batches' moments to
    them and adds them up.
    """
    cols = list(columns)
    p = len(cols)
    vals = [F.col(f"`{c}`").cast("double") for c in cols]
    vals = [F.when(~F.isnan(v), v) for v in vals]
    wide = df.select(*[v.alias(f"_v{i}") for i, v in enumerate(vals)])
    schema = "i int, j int, " + ", ".join(f"{c} double" for c in _MOMENTS)
    checkpoint_dir(df.sparkSession)
    # Written, as both the means and the sums about them are taken from it.
    parts = wide.mapInPandas(_pair_moments(p), schema).checkpoint(eager=True)
    weighted = [(F.sum(F.col("n") * F.col(m)) / F.sum("n")).alias(f"all_{m}") for m in ("mx", "my")]
    means = parts.groupBy("i", "j").agg(*weighted)
    dx, dy = F.col("mx") - F.col("all_mx"), F.col("my") - F.col("all_my")
    sums = parts.join(means, ["i", "j"]).groupBy("i", "j").agg(
        F.sum("n").alias("n"),
        F.sum(F.col("sxx") + F.col("n") * dx * dx).alias("sxx"),
        F.sum(F.col("syy") + F.col("n") * dy * dy).alias("syy"),
        F.sum(F.col("sxy") + F.col("n") * dx * dy).alias("sxy"),
        ((F.min("lx") < F.max("hx")) & (F.min("ly") < F.max("hy"))).alias("vary"))
    cxx, cyy, cxy = F.col("sxx"), F.col("syy"), F.col("sxy")
    ok = F.col("vary") & (cxx > 0) & (cyy > 0)
    raw = cxy / (F.sqrt(cxx) * F.sqrt(cyy))
    r = F.when(ok, F.when(F.col("i") == F.col("j"), F.lit(1.0))
               .otherwise(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), raw))))
    upper = sums.select("i", "j", r.alias("r"))
    # Both orientations of each pair from the one aggregate, not a second plan.
    same = F.struct(F.col("i").alias("i"), F.col("j").alias("j"), F.col("r").alias("r"))
    swapped = F.struct(F.col("j").alias("i"), F.col("i").alias("j"), F.col("r").alias("r"))
    both = upper.select(F.explode(F.when(F.col("i") == F.col("j"), F.array(same))
                                  .otherwise(F.array(same, swapped))).alias("_e")).select("_e.*")
    names = F.array(*[F.lit(c) for c in cols])
    # Pairs without any common row still appear, with NULL r.
    every = df.sparkSession.range(p * p, numPartitions=1).select(
        (F.col("id") / p).cast("int").alias("i"), (F.col("id") % p).cast("int").alias("j"))
    return (every.join(both, ["i", "j"], "left")
            .select(F.element_at(names, F.col("i") + 1).alias("a"),
                    F.element_at(names, F.col("j") + 1).alias("b"), "r", "i", "j"))


def correlation_pairs(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The strict lower triangle: pairs whose first column comes later in the order."""
    full = correlation_matrix(df, columns)
    return full.where(F.col("i") > F.col("j")).select("a", "b", "r")


#: Cumulative probabilities of a Poisson(1) count of 0, 1, 2, ...
_POISSON = np.cumsum([math.exp(-1.0) / math.factorial(k) for k in range(13)])
_BAND_ROWS = 1024


def _replicate_sums(boots: int, seed: int):
    """Per Arrow batch and target, the weighted sums of every replicate.

    A row's weights come from a hash of the seed, the replicate and the row's
    own hash, so they don't depend on how rows are laid out.
    """
    steps = (np.arange(1, boots + 1, dtype=np.uint64) + np.uint64(seed) * np.uint64(boots)) \
        * np.uint64(0x9E3779B97F4A7C15)

    def weights(rows: np.ndarray) -> np.ndarray:
        z = rows.astype(np.int64).view(np.uint64)[:, None] + steps
        z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        uniform = (z >> np.uint64(11)).astype(float) / (1 << 53)
        return np.searchsorted(_POISSON, uniform, "right").astype(float)

    def run(batches):
        for batch in batches:
            for target, rows in batch.groupby("target"):
                x, y = rows["x"].to_numpy(), rows["y"].to_numpy()
                terms = np.stack([np.ones(len(x)), x, y, x * x, x * y])
                total = np.zeros((5, boots))
                for k in range(0, len(x), _BAND_ROWS):
                    part = slice(k, k + _BAND_ROWS)
                    total += terms[:, part] @ weights(rows["row"].to_numpy()[part])
                out = pd.DataFrame(total.T, columns=["sw", "sx", "sy", "sxx", "sxy"])
                yield out.assign(target=target, boot=np.arange(boots))

    return run


def trend_band(
    df: DataFrame,
    key: str,
    x: str,
    y: str,
    target: str,
    boots: int = 1000,
    points: int = 100,
    level: float = 0.95,
    seed: int = 0,
) -> DataFrame:
    """Per target value: the least-squares line of y on x and its bootstrap band.

    Each replicate reweights rows by Poisson(1) counts drawn from a hash of
    (seed, replicate, key), the usual distributed stand-in for resampling
    with replacement. Each batch is reduced to one row of weighted sums per
    class and replicate, so rows are never copied. At each of ``points`` x
    values across the class's range the band is the central ``level`` interval
    of the replicate predictions.
    """
    base = df.where(F.col(target).isNotNull() & F.col(x).isNotNull() & F.col(y).isNotNull()
                    & ~F.isnan(x) & ~F.isnan(y)).select(target, key, F.col(x).cast("double").alias("_x"),
                                                        F.col(y).cast("double").alias("_y"))
    # Moved to the mean of x, which keeps the sums of squares small.
    middle = base.agg(F.avg("_x")).first()[0] or 0.0
    sums = (base.select(F.col(target).cast("long").alias("target"), F.xxhash64(key).alias("row"),
                        (F.col("_x") - middle).alias("x"), F.col("_y").alias("y"))
            .mapInPandas(_replicate_sums(boots, seed), "target long, boot int, sw double, sx double, "
                                                       "sy double, sxx double, sxy double")
            .groupBy(F.col("target").alias(target), F.col("boot").alias("_b"))
            .agg(*[F.sum(c).alias(c) for c in ("sw", "sx", "sy", "sxx", "sxy")]))
    den = F.col("sw") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.try_divide(F.col("sw") * F.col("sxy") - F.col("sx") * F.col("sy"), den)
    fits = sums.select(target, "_b", slope.alias("_slope"), "sw", "sx", "sy").select(
        target, "_b", "_slope",
        ((F.col("sy") - F.col("_slope") * F.col("sx")) / F.col("sw")).alias("_icpt"))
    line = base.groupBy(target).agg(
        F.min("_x").alias("_lo"), F.max("_x").alias("_hi"),
        F.regr_slope("_y", "_x").alias("slope"), F.regr_intercept("_y", "_x").alias("intercept"))
    step = (F.col("_hi") - F.col("_lo")) / F.lit(max(points - 1, 1))
    grid = line.select(target, "slope", "intercept",
                       F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"),
                       "_lo", step.alias("_step")).withColumn("x", F.col("_lo") + F.col("point") * F.col("_step"))
    preds = grid.join(fits, target).withColumn("_yhat", F.col("_icpt") + F.col("_slope") * (F.col("x") - middle))
    tail = (1.0 - level) / 2.0
    band = preds.groupBy(target, "point", "x", "slope", "intercept").agg(
        F.percentile("_yhat", F.array(F.lit(tail), F.lit(1.0 - tail))).alias("_q"))
    return band.select(
        F.col(target).cast("int").alias("target_value"), F.col("point").cast("int"), "x",
        (F.col("intercept") + F.col("slope") * F.col("x")).alias("fit"),
        F.col("_q")[0].alias("lower"), F.col("_q")[1].alias("upper"))
