"""County and class reports of the food-desert analysis."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tractlab import presets
from tractlab.functions.columns import nulls_for_nan
from tractlab.operators import compare, stats
from tractlab.operators.geo import attach_boundaries
from tractlab.operators.transform import fill_constant, recode_values, rename_columns
from tractlab.plans.common import labelled_tracts
from tractlab.sources.tables import read_table

COUNTY = presets.COUNTY
#: Columns of the income-poverty lines.
TREND = [presets.INCOME, presets.POVERTY, "LILATracts_halfAnd10"]


def class_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct tracts in each desert class."""
    df = labelled_tracts(spark, folder, [])
    return compare.class_counts(df).select(
        F.col("is_desert").cast("int").alias("is_desert"), "tracts")


def class_count_melt(spark: SparkSession, folder: str) -> DataFrame:
    """Tracts per class in long form, classes named No and Yes."""
    counts = class_counts(spark, folder)
    long = counts.unpivot(["is_desert"], ["tracts"], "variable", "value")
    long = long.withColumn("variable", F.lit("count"))
    return recode_values(long, ["is_desert"]).select(
        "is_desert", "variable", F.col("value").cast("bigint").alias("value"))


def county_desert_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Desert and non-desert tracts per county and the desert rate in percent."""
    df = labelled_tracts(spark, folder, [COUNTY])
    return compare.with_rate(compare.group_class_counts(df, COUNTY))


def state_county_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Desert counts and rate per (State, County), keeping namesakes apart."""
    df = labelled_tracts(spark, folder, [presets.STATE, COUNTY])
    return compare.with_rate(compare.group_class_counts(df, [presets.STATE, COUNTY]))


def top_counties_by_rate(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k counties with the highest desert rate."""
    rates = county_desert_rates(spark, folder)
    return compare.top_k(rates, [F.col("rate").desc(), F.col(COUNTY).asc()], k)


def top_counties_by_count(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k counties with the most desert tracts."""
    rates = county_desert_rates(spark, folder)
    return compare.top_k(rates, [F.col("desert_yes").desc(), F.col(COUNTY).asc()], k)


def county_mean_poverty(spark: SparkSession, folder: str) -> DataFrame:
    """Unweighted mean poverty rate per county."""
    df = labelled_tracts(spark, folder, [COUNTY, presets.POVERTY])
    return compare.group_mean(df, COUNTY, presets.POVERTY, "mean_poverty")


def county_median_income(spark: SparkSession, folder: str) -> DataFrame:
    """Median family income per county, rounded half to even."""
    df = labelled_tracts(spark, folder, [COUNTY, presets.INCOME])
    return compare.group_median(df, COUNTY, presets.INCOME, "median_income")


def top_counties_by_poverty(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k counties with the highest mean poverty rate."""
    means = county_mean_poverty(spark, folder).where(F.col("mean_poverty").isNotNull())
    return compare.top_k(means, [F.col("mean_poverty").desc(), F.col(COUNTY).asc()], k)


def top_counties_by_income(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k counties with the highest rounded median family income."""
    med = county_median_income(spark, folder).where(F.col("median_income").isNotNull())
    return compare.top_k(med, [F.col("median_income").desc(), F.col(COUNTY).asc()], k)


def county_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Tract count, desert counts and rate, mean poverty and median income per county."""
    df = labelled_tracts(spark, folder, [COUNTY, presets.POVERTY, presets.INCOME])
    base = df.where(F.col(COUNTY).isNotNull())
    counts = base.groupBy(COUNTY).agg(
        F.count(F.lit(1)).alias("tracts"),
        F.count_if(F.col("is_desert") == 1).alias("desert_yes"),
        F.count_if(F.col("is_desert") == 0).alias("desert_no"),
        F.avg(presets.POVERTY).alias("mean_poverty"))
    counts = compare.with_rate(counts)
    med = compare.group_median(base, COUNTY, presets.INCOME, "median_income")
    return counts.join(med, COUNTY, "left").select(
        COUNTY, "tracts", "desert_yes", "desert_no", "rate", "mean_poverty", "median_income")


def class_means(spark: SparkSession, folder: str) -> DataFrame:
    """Mean income, no-vehicle share and food-aid share per desert class."""
    return compare.class_means_long(labelled_tracts(spark, folder, presets.CLASS_MEASURES))


def class_side_by_side(spark: SparkSession, folder: str) -> DataFrame:
    """The two classes' means of each measure, one column per class."""
    return compare.class_side_by_side(labelled_tracts(spark, folder, presets.CLASS_MEASURES))


def demographic_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Mean half-mile low-access share of seven groups per desert class."""
    return compare.demographic_profile(labelled_tracts(spark, folder, [column for _, column in presets.DEMOGRAPHIC_GROUPS]))


def class_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares line of poverty rate on income per value of LILATracts_halfAnd10."""
    return compare.class_trend(labelled_tracts(spark, folder, TREND))


def _correlation_columns(df: DataFrame) -> list[str]:
    from tractlab.operators.profile import numeric_columns
    from tractlab.operators.transform import drop_redundant
    trimmed = drop_redundant(df)
    return [c for c in numeric_columns(trimmed, exclude=[presets.KEY, presets.LABEL])] + [presets.LABEL]


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson r of every pair of the trimmed table's numeric measures and the label."""
    df = labelled_tracts(spark, folder)
    return stats.correlation_matrix(df, _correlation_columns(df)).select("a", "b", "r")


def correlation_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Each pair once, without the diagonal: the lower triangle of the matrix."""
    df = labelled_tracts(spark, folder)
    return stats.correlation_pairs(df, _correlation_columns(df))


def class_trend_band(spark: SparkSession, folder: str, boots: int = 1000) -> DataFrame:
    """The income-poverty line per LILATracts_halfAnd10 class with its 95% bootstrap band."""
    df = labelled_tracts(spark, folder, TREND)
    return stats.trend_band(df, presets.KEY, presets.INCOME, presets.POVERTY,
                            "LILATracts_halfAnd10", boots=boots)


def county_food_environment(spark: SparkSession, folder: str) -> DataFrame:
    """Per county FIPS code: desert counts and rate beside the workbook's store and access measures.

    The county code is the tract code without its last six digits. Tract
    counts are aggregated first (one row per county), so the join with the
    county sheets is between two county-sized tables.
    """
    df = labelled_tracts(spark, folder, ["Pop2010"]).withColumn(
        "FIPS", F.floor(F.col(presets.KEY) / 1_000_000).cast("bigint"))
    counts = df.groupBy("FIPS").agg(
        F.count(F.lit(1)).alias("tracts"), F.sum("Pop2010").cast("bigint").alias("population"),
        F.count_if(F.col(presets.LABEL) == 1).alias("desert_yes"),
        F.count_if(F.col(presets.LABEL) == 0).alias("desert_no"))
    counts = compare.with_rate(counts)
    stores = read_table(spark, folder, "env_stores").select(
        F.col("FIPS").cast("bigint").alias("FIPS"), "GROC16", "SUPERC16", "CONVS16")
    access = read_table(spark, folder, "env_access").select(
        F.col("FIPS").cast("bigint").alias("FIPS"), "PCT_LACCESS_POP15", "LACCESS_HHNV15")
    out = counts.join(stores, "FIPS", "left").join(access, "FIPS", "left")
    per_1000 = F.try_divide(F.col("GROC16") * F.lit(1000.0), F.col("population").cast("double"))
    return out.select("FIPS", "tracts", "population", "desert_yes", "desert_no", "rate",
                      "GROC16", "SUPERC16", "CONVS16", "PCT_LACCESS_POP15", "LACCESS_HHNV15",
                      per_1000.alias("grocery_per_1000"))


def desert_population(spark: SparkSession, folder: str) -> DataFrame:
    """People, homes and land, in all and in food deserts, of the nation, its states and counties.

    A tract without a boundary adds no land. ``State`` and ``County`` are empty
    where a row covers all of them; tracts without a county are in no county row.
    """
    tracts = labelled_tracts(spark, folder, [presets.STATE, COUNTY, "Pop2010", "OHU2010"])
    land = read_table(spark, folder, "tract_boundaries").select("GEOID", "ALAND")
    rows = attach_boundaries(tracts, land)
    desert = F.col(presets.LABEL) == 1

    def both(column: str, total: str, part: str) -> list[Column]:
        inside = F.sum(F.when(desert, F.col(column)))
        return [F.coalesce(F.sum(column), F.lit(0)).alias(total), F.coalesce(inside, F.lit(0)).alias(part)]

    sums = rows.rollup(presets.STATE, COUNTY).agg(
        F.grouping_id().alias("_level"), *both("Pop2010", "people", "desert_people"),
        *both("OHU2010", "homes", "desert_homes"), *both("ALAND", "land", "desert_land"))
    county, state = F.col("_level") == 0, F.col("_level") == 1
    return sums.where(~county | F.col(COUNTY).isNotNull()).select(
        F.when(county, "county").when(state, "state").otherwise("nation").alias("level"),
        F.when(county | state, F.col(presets.STATE)).otherwise("").alias(presets.STATE),
        F.when(county, F.col(COUNTY)).otherwise("").alias(COUNTY),
        "people", "desert_people",
        F.try_divide(100.0 * F.col("desert_people"), F.col("people")).alias("desert_pct"),
        "homes", "desert_homes",
        (F.col("land") / 1_000_000).alias("land_km2"), (F.col("desert_land") / 1_000_000).alias("desert_land_km2"))


def store_change_by_desert(spark: SparkSession, folder: str) -> DataFrame:
    """Stores of each kind in 2011 and 2016, by whether their county has food deserts.

    A county counts for a kind if both years are known. Counties without any tract
    are ``Unknown``; the 15 rows appear even if no county falls on them.
    """
    code = F.floor(F.col(presets.KEY) / 1_000_000).cast("bigint")
    counties = labelled_tracts(spark, folder, []).groupBy(code.alias("FIPS")).agg(
        F.max(presets.LABEL).alias("desert"))
    counties = recode_values(counties, ["desert"])
    sheet = nulls_for_nan(read_table(spark, folder, "env_stores")).join(counties, "FIPS", "left")
    sheet = sheet.fillna("Unknown", ["desert"])
    parts = []
    for kind in presets.STORE_KINDS:
        years = {f"{kind}11": "stores_2011", f"{kind}16": "stores_2016"}
        parts.append(rename_columns(sheet.select("desert", *years), years).dropna()
                     .select(F.lit(kind).alias("store"), "*"))
    sums = reduce(DataFrame.unionByName, parts).groupBy("store", "desert").agg(
        F.count(F.lit(1)).alias("counties"), F.sum("stores_2011").alias("stores_2011"),
        F.sum("stores_2016").alias("stores_2016"))
    every = spark.createDataFrame([(k, d) for k in presets.STORE_KINDS for d in ("Yes", "No", "Unknown")],
                                  "store string, desert string")
    out = fill_constant(every.join(sums, ["store", "desert"], "left"), 0)
    change = F.try_divide(100 * (F.col("stores_2016") - F.col("stores_2011")), F.col("stores_2011"))
    return out.withColumn("change_pct", change)
