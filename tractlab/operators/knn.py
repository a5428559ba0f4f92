"""Exact k-nearest-neighbour imputation without comparing all pairs.

Semantics (as in Troyanskaya et al., 2001): over the p target columns, the
distance between rows a and b uses the m columns both have,
``sqrt(p / m * sum((a - b)^2))``, and is undefined when m = 0. A gap in
column c takes the mean of c over the k nearest rows that have c and a
defined distance, ties broken by the smaller key; with no such row it takes
the column mean (or, when searching within blocks, the block mean first).

How it runs on Spark:

* Rows are split by their pattern of present columns. For recipients of one
  pattern that lack c, all donors that share the same columns with them form a
  *search*; every search runs in the same jobs.
* The donors of a search are sorted into leaves of 2k neighbouring points
  (sort-tile-recursive packing, Leutenegger et al., 1997): slabs along the first
  column, slabs along the next one inside them, and so on. Leaves keep their
  size however many donors there are and however their values are spread.
* A query point meets the donors of its own leaf and of the leaves beside it. On
  one column these hold its k nearest donors for certain. On several columns
  their k-th distance is a reach: the point then descends a tree of bounding
  boxes over the leaves, and only boxes within its reach are opened.
* Identical donor points keep only their k smallest keys, and identical
  query points are searched once, so a value shared by a large share of
  rows neither multiplies the join nor lands in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tractlab.operators.sorting import running_counts
from tractlab.session import checkpoint_dir

#: Boxes that one box of the next level holds.
_CHILDREN = 16


def _mask(columns: Sequence[str]) -> Column:
    m = F.lit(0)
    for i, c in enumerate(columns):
        m = m + F.when(F.col(f"`{c}`").isNotNull(), F.lit(1 << i)).otherwise(F.lit(0))
    return m


def _searches(masks: Sequence[int], p: int) -> list[tuple[int, int, int, list[int], list[int]]]:
    """(search, column, recipient mask, shared columns, donor masks) for the patterns present."""
    donors: dict[tuple[int, int, int], list[int]] = {}
    for c in range(p):
        for s in masks:
            for d in masks:
                if not s >> c & 1 and d >> c & 1 and s & d:
                    donors.setdefault((c, s, s & d), []).append(d)
    return [(i, c, s, [j for j in range(p) if shared >> j & 1], found)
            for i, ((c, s, shared), found) in enumerate(donors.items())]


def knn_fill(
    df: DataFrame,
    key: str,
    columns: Sequence[str],
    k: int = 5,
    block: Sequence[str] = (),
) -> DataFrame:
    """(key, column, value) for every gap in ``columns``, filled by exact KNN.

    ``df`` must hold one row per key. With ``block``, donors must share the
    block values of the recipient; recipients with a NULL block value search
    all rows. Fills fall back to the block mean, then the column mean.
    """
    cols = list(columns)
    block = list(block)
    p = len(cols)
    checkpoint_dir(df.sparkSession)

    base = df.select(key, *block, *[F.col(f"`{c}`").cast("double").alias(c) for c in cols])
    base = base.select(key, *block, *[F.when(~F.isnan(c), F.col(c)).alias(c) for c in cols])
    base = base.select("*", F.array(*[F.col(c) for c in cols]).alias("_vals"),
                       _mask(cols).alias("_mask"))
    # Several jobs below read these few columns; write them once.
    base = base.checkpoint(eager=True)

    # At most 2^p patterns, whatever the number of rows.
    searches = _searches(sorted(r[0] for r in base.select("_mask").distinct().collect()), p)
    gaps = (base.select(key, *block, "_mask",
                        F.posexplode(F.array(*[F.col(c).isNull() for c in cols])).alias("_c", "_gap"))
            .where("_gap").drop("_gap"))

    found = None
    if searches and block:
        has_block = F.lit(True)
        for b in block:
            has_block = has_block & F.col(b).isNotNull()
        blocked = base.where(has_block)
        found = _search(blocked, blocked, key, block, searches, p, k)
        found = found.unionByName(_search(base, base.where(~has_block), key, [], searches, p, k))
    elif searches:
        found = _search(base, base, key, [], searches, p, k)

    col_means = base.agg(*[F.avg(c).alias(f"_mean{i}") for i, c in enumerate(cols)])
    means = col_means.select(F.posexplode(F.array(*[F.col(f"_mean{i}") for i in range(p)]))
                             .alias("_c", "_global"))
    res = gaps.join(F.broadcast(means), "_c")
    if found is not None:
        res = res.join(found, [key, "_c"], "left")
    else:
        res = res.withColumn("_knn", F.lit(None).cast("double"))
    fallback = F.col("_global")
    if block:
        block_means = (base.groupBy(*block)
                       .agg(F.array(*[F.avg(c) for c in cols]).alias("_bm"))
                       .select(*block, F.posexplode("_bm").alias("_c", "_block")))
        res = res.join(block_means, [*block, "_c"], "left")
        fallback = F.coalesce(F.col("_block"), F.col("_global"))
    names = F.array(*[F.lit(c) for c in cols])
    return res.select(
        key, F.element_at(names, F.col("_c") + 1).alias("column"),
        F.coalesce(F.col("_knn"), fallback).alias("value"))


def _search(donor_rows, recipient_rows, key, block, searches, p, k) -> DataFrame:
    """(key, _c, _knn): the mean over the k nearest donors, where donors exist."""
    width = max(len(shared) for _, _, _, shared, _ in searches)
    # Searches on fewer columns get constant ones in front.
    rows = [(i, c, s, [-1] * (width - len(shared)) + shared, len(shared), donors)
            for i, c, s, shared, donors in searches]
    spaces = donor_rows.sparkSession.createDataFrame(
        rows, "_search int, _c int, _s int, _dims array<int>, _q int, _donors array<int>")
    group = ["_search", *block]
    point = F.transform("_dims", lambda d: F.when(d < 0, 0.0).otherwise(F.get("_vals", d)))

    donors = donor_rows.join(spaces.withColumn("_mask", F.explode("_donors")), "_mask").select(
        *group, "_q", point.alias("_x"), F.col(key).alias("_dkey"),
        F.get("_vals", F.col("_c")).alias("_dval"))
    # Identical donor points: only the k smallest keys can ever be chosen.
    same_point = Window.partitionBy(*group, "_x").orderBy("_dkey")
    donors = donors.withColumn("_r", F.row_number().over(same_point)).where(F.col("_r") <= k).drop("_r")
    recipients = recipient_rows.join(spaces.withColumnRenamed("_s", "_mask"), "_mask").select(
        key, "_c", *group, "_q", point.alias("_x"))
    queries = recipients.select(*group, "_q", "_x").distinct()

    best = _best_donors(donors.unionByName(queries, allowMissingColumns=True), group, width, p, k)

    # A recipient has one search per set of columns that it shares with donors.
    merged = recipients.join(best, [*group, "_x"]).groupBy(key, "_c").agg(
        F.slice(F.array_sort(F.flatten(F.collect_list("_best"))), 1, k).alias("_best"))
    total = F.aggregate("_best", F.lit(0.0), lambda acc, b: acc + b["_dval"])
    return merged.select(key, "_c", (total / F.size("_best")).alias("_knn"))


def nearest_row(rows: DataFrame, others: DataFrame, key: str, point: str, width: int) -> DataFrame:
    """``rows`` with ``nearest``: the key of the closest of ``others``, ties by the smaller key.

    ``point`` is an array of ``width`` coordinates in both tables. ``nearest`` is
    NULL only when ``others`` is empty.
    """
    fixed = [F.lit(0).alias("_search"), F.lit(width).alias("_q")]
    donors = others.groupBy(F.col(point).alias("_x")).agg(F.min(key).alias("_dkey")).select(
        *fixed, "_x", "_dkey", F.lit(0.0).alias("_dval"))
    queries = rows.select(*fixed, F.col(point).alias("_x")).distinct()
    points = donors.unionByName(queries, allowMissingColumns=True)
    best = _best_donors(points, ["_search"], width, width, 1)
    found = best.select(F.col("_x").alias(point), F.get("_best", F.lit(0))["_dkey"].alias("nearest"))
    return rows.join(found, point, "left")


def _best_donors(points: DataFrame, group: Sequence[str], width: int, p: int, k: int) -> DataFrame:
    """The k nearest donors of every query among ``points``, as ``_best``."""
    placed = packed(points, group, width, 2 * k)
    donors, queries = placed.where("_dkey is not null"), placed.where("_dkey is null")
    best = nearest(beside(queries, donors, group), group, p, k)
    if width > 1:
        best = nearest(within_reach(best, donors, group, width, p, k), group, p, k)
    return best


def packed(points: DataFrame, group: Sequence[str], width: int, leaf: int) -> DataFrame:
    """Add the leaf number ``_leaf`` of each donor, and of the place where each query falls.

    ``points`` holds donors and queries, which have no ``_dkey``, at ``_x``, an
    array of ``width`` coordinates of which the last ``_q`` count. Leaves are
    numbered per group from 0 and hold ``leaf`` donors each but for the last.
    """
    donor = F.col("_dkey").isNotNull()
    slabs: list[str] = []
    for i in range(width - 1):
        order = [F.get("_x", F.lit(i)), F.col("_dkey")]
        points = running_counts(points, [*group, *slabs], order, donor)
        if i == 0:
            points = points.withColumn("_n", F.col("total")).where("_n > 0")
        side = F.ceil(F.pow(F.col("_n") / leaf, 1 / F.col("_q")))
        rest = width - 1 - i
        slab = F.when(F.col("_q") <= rest, 0).otherwise(F.floor(F.col("before") / (leaf * F.pow(side, F.lit(rest)))))
        slabs.append(f"_slab{i}")
        points = points.withColumn(slabs[-1], slab).drop("before", "total")
    order = [*map(F.col, slabs), F.get("_x", F.lit(width - 1)), F.col("_dkey")]
    points = running_counts(points, group, order, donor)
    return points.withColumn("_leaf", F.floor(F.col("before") / leaf)).drop("before", "total", "_n", *slabs)


def beside(queries: DataFrame, donors: DataFrame, group: Sequence[str]) -> DataFrame:
    """Each query with the donors of its own leaf and of the two beside it."""
    around = queries.select(*group, "_q", "_x", F.explode(
        F.sequence(F.col("_leaf") - 1, F.col("_leaf") + 1)).alias("_leaf"))
    return _with_donors(around, donors, group)


def within_reach(
    best: DataFrame, donors: DataFrame, group: Sequence[str], width: int, p: int, k: int
) -> DataFrame:
    """Each query with the donors of all leaves that are no farther than its k-th best so far."""
    lows = [F.min(F.get("_x", F.lit(i))) for i in range(width)]
    highs = [F.max(F.get("_x", F.lit(i))) for i in range(width)]
    boxes = donors.groupBy(*group, "_leaf").agg(F.array(*lows).alias("_low"), F.array(*highs).alias("_high"))
    levels = [boxes.checkpoint(eager=True)]
    last = levels[0].agg(F.max("_leaf")).first()[0] or 0
    while last > 0:
        last //= _CHILDREN
        lows = [F.min(F.get("_low", F.lit(i))) for i in range(width)]
        highs = [F.max(F.get("_high", F.lit(i))) for i in range(width)]
        levels.append(levels[-1].groupBy(*group, F.floor(F.col("_leaf") / _CHILDREN).alias("_leaf"))
                      .agg(F.array(*lows).alias("_low"), F.array(*highs).alias("_high")))

    reach = F.coalesce(F.get("_best", F.lit(k - 1))["_d2"], F.lit(float("inf")))
    opened = best.select(*group, "_q", "_x", reach.alias("_reach"), F.lit(0).cast("long").alias("_leaf"))
    closest = F.zip_with("_x", F.zip_with("_low", "_high", lambda lo, hi: F.struct(lo.alias("lo"), hi.alias("hi"))),
                         lambda x, b: F.greatest(b["lo"], F.least(b["hi"], x)))
    for level in reversed(levels[:-1]):
        inner = level.withColumnRenamed("_leaf", "_inner").withColumn(
            "_leaf", F.floor(F.col("_inner") / _CHILDREN))
        opened = (opened.join(inner, [*group, "_leaf"])
                  .where(_distance2(F.col("_x"), closest, p) <= F.col("_reach"))
                  .select(*group, "_q", "_x", "_reach", F.col("_inner").alias("_leaf")))
    return _with_donors(opened, donors, group)


def _with_donors(queries: DataFrame, donors: DataFrame, group: Sequence[str]) -> DataFrame:
    return queries.join(
        donors.select(*group, "_leaf", F.col("_x").alias("_dx"), "_dkey", "_dval"), [*group, "_leaf"])


def _distance2(a: Column, b: Column, p: int) -> Column:
    """The squared distance, scaled from the ``_q`` columns compared to all p."""
    squares = F.zip_with(a, b, lambda x, y: (x - y) * (x - y))
    return F.lit(float(p)) / F.col("_q") * F.aggregate(squares, F.lit(0.0), lambda acc, x: acc + x)


def nearest(pairs: DataFrame, group: Sequence[str], p: int, k: int) -> DataFrame:
    """Per query point its k nearest donors as ``_best``, nearest first."""
    ranked = pairs.withColumn("_d2", _distance2(F.col("_x"), F.col("_dx"), p))
    order = Window.partitionBy(*group, "_q", "_x").orderBy("_d2", "_dkey")
    top = ranked.withColumn("_r", F.row_number().over(order)).where(F.col("_r") <= k)
    return top.groupBy(*group, "_q", "_x").agg(
        F.array_sort(F.collect_list(F.struct("_d2", "_dkey", "_dval"))).alias("_best"))
