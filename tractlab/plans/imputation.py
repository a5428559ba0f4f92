"""Imputation jobs over the distinct tracts: skew-aware fills and KNN."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractlab import presets
from tractlab.operators import impute, knn, profile, transform
from tractlab.session import checkpoint_dir, output_path
from tractlab.sources.tables import load_tracts, read_table

KEY = presets.KEY
COUNTY = presets.COUNTY


def impute_global(spark: SparkSession, folder: str) -> DataFrame:
    """Fill gaps of lightly missing columns with the column's skew-aware fill."""
    df = load_tracts(spark, folder)
    cols = impute.lightly_missing(df, exclude=[KEY])
    return impute.impute_global(df, KEY, cols)


def impute_by_county(spark: SparkSession, folder: str) -> DataFrame:
    """Fill gaps of lightly missing columns with each county's skew-aware fill."""
    checkpoint_dir(spark)
    df = load_tracts(spark, folder).checkpoint(eager=True)
    cols = impute.lightly_missing(df, exclude=[KEY])
    return impute.impute_by_group(df, KEY, cols, [COUNTY])


def _heavily_missing(spark: SparkSession, folder: str) -> list[str]:
    return impute.heavily_missing(read_table(spark, folder, "tract_atlas"), exclude=[KEY], key=KEY)


def impute_knn(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Fill gaps of heavily missing columns from the k nearest tracts."""
    cols = _heavily_missing(spark, folder)
    return knn.knn_fill(load_tracts(spark, folder, cols), KEY, cols, k=k)


def impute_knn_by_county(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """KNN fill with donors searched only within the tract's own state and county."""
    cols, block = _heavily_missing(spark, folder), [presets.STATE, COUNTY]
    return knn.knn_fill(load_tracts(spark, folder, [*block, *cols]), KEY, cols, k=k, block=block)


def clean(df: DataFrame, key: str = KEY, group: str = COUNTY, k: int = 5,
          use_knn: bool = True) -> DataFrame:
    """Treat each column by its missing share.

    At least 50% missing: dropped. Up to 30%: filled per group by the
    skew-aware rule. Still above 30% when measured again: filled from the
    k nearest rows. Note that 0/1 flags can receive fractional fills.
    """
    checkpoint_dir(df.sparkSession)
    # Every step reads the rows again; finding the distinct ones each time would cost more than the steps.
    df = df.checkpoint(eager=True)
    # One aggregate gives every column's missing share; both the columns to
    # drop and the lightly missing ones are read from it.
    shares = {r["column"]: r["missing_pct"] or 0.0
              for r in profile.missing_report(df).select("column", "missing_pct").collect()}
    pruned = df.drop(*[c for c, pct in shares.items() if pct >= 50.0])
    light = [c for c in profile.numeric_columns(pruned, exclude=[key]) if 0.0 < shares[c] <= 30.0]
    fills = impute.fit_fills(pruned, light, [group])
    filled = impute.apply_fills(pruned, fills, light, [group]).checkpoint(eager=True)
    if not use_knn:
        return filled
    heavy = [c for c, pct in impute.missing_shares(filled, exclude=[key]).items() if pct > 30.0]
    if not heavy:
        return filled
    cells = knn.knn_fill(filled, key, heavy, k=k)
    wide = cells.groupBy(key).pivot("column", heavy).agg(F.first("value"))
    wide = wide.select(key, *[F.col(f"`{c}`").alias(f"_knn_{i}") for i, c in enumerate(heavy)])
    joined = filled.join(wide, key, "left")
    pos = {c: i for i, c in enumerate(heavy)}
    return joined.select(*[
        F.coalesce(F.col(f"`{c}`").cast("double"), F.col(f"_knn_{pos[c]}")).alias(c) if c in pos
        else F.col(f"`{c}`") for c in filled.columns])


def clean_tiered(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct tracts cleaned tier by tier: drop, fill by county, fill by KNN."""
    return clean(load_tracts(spark, folder))


def tract_prepare(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Clean, label and trim the tract table, write it, and return it read back."""
    cleaned = clean(load_tracts(spark, folder))
    prepared = transform.drop_redundant(transform.label_desert(cleaned))
    out = path or output_path(spark, "tract_prepare")
    prepared.write.parquet(out)
    return spark.read.parquet(out)
