"""Labels for web addresses from people's reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractlab.sources.tables import read_table


def url_quality_labels(spark: SparkSession, folder: str) -> DataFrame:
    """(page_id, url, bad): pages whose votes for one side outnumber the other's.

    Each distinct review with ``bad`` 1 or 0 is a vote. Pages with exactly the same
    URL share their votes; a page without a URL has its own. Votes are summed
    per page and per URL before any join, so a page with many reviews is one row.
    """
    reviews = read_table(spark, folder, "url_reviews").distinct()
    votes = reviews.where(F.col("bad").isin(0, 1)).groupBy("page_id").agg(
        F.sum(2 * F.col("bad") - 1).alias("votes"))
    pages = read_table(spark, folder, "url_pages").distinct().join(votes, "page_id", "left")
    by_url = pages.where(F.col("votes").isNotNull()).groupBy("url").agg(F.sum("votes").alias("shared"))
    balance = F.when(F.col("url").isNull(), F.col("votes")).otherwise(F.col("shared"))
    return pages.join(by_url, "url", "left").where(balance != 0).select(
        "page_id", "url", (balance > 0).cast("int").alias("bad"))
