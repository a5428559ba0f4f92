"""Removal of lines that an earlier document has too.

Known lines are kept as sorted runs of their hashes, in levels. A new batch of
documents is merged against all runs, what none of them holds becomes a run of
its own, and when a level is full its runs are merged into one of the next
level. A run is a bucketed table, so merging a batch against it moves the batch
only. Everything is expressed in DataFrame operations.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tractlab.llm.storage import materialise
from tractlab.session import scratch_path

#: Code points from which on a line counts as repeated.
MIN_LENGTH = 10
#: Runs of a level that are merged into one run of the next.
FANOUT = 3
#: Batches that a whole table is taken in.
BATCHES = 4

_BLANKS = " \t\n\x0b\f\r"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HASH = ["h1", "h2"]


def _lower_ascii(text: Column) -> Column:
    """``text`` with A to Z in lower case; the short way is right for plain ASCII."""
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        F.translate(text, _CAPITALS, _CAPITALS.lower())
    )


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_hashes(documents: DataFrame) -> DataFrame:
    """Every line of at least `MIN_LENGTH` code points, as 96 bits of hash.

    Blanks around a line and the case of A to Z don't count. Returns ``doc_id``,
    ``text_hash``, ``position``, ``h1`` and ``h2``; rows with a null ``doc_id``
    have no lines.
    """
    line = F.trim(F.col("line"), F.lit(_BLANKS))
    return (
        documents.where(F.col("doc_id").isNotNull())
        .select(
            "doc_id",
            F.xxhash64("text").alias("text_hash"),
            F.posexplode(_lines(_lower_ascii(F.col("text")))).alias("position", "line"),
        )
        .select("doc_id", "text_hash", "position", line.alias("line"))
        .where(F.length("line") >= MIN_LENGTH)
        .select(
            "doc_id",
            "text_hash",
            "position",
            F.xxhash64("line").alias("h1"),
            F.hash("line").alias("h2"),
        )
    )


class LineRuns:
    """The lines seen so far, as sorted runs in levels.

    Runs are tables of a database of their own in the shared folder.
    """

    def __init__(self, spark: SparkSession, fanout: int = FANOUT):
        self.spark, self.fanout = spark, fanout
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = []
        self._database = f"line_runs_{uuid.uuid4().hex}"
        self._written = 0
        path = scratch_path(spark, self._database)
        spark.sql(f"CREATE DATABASE {self._database} LOCATION '{path}'")

    def _write(self, lines: DataFrame) -> str:
        name = f"{self._database}.run_{self._written}"
        self._written += 1
        lines.write.bucketBy(self.buckets, *_HASH).sortBy(*_HASH).saveAsTable(name)
        return name

    def add(self, lines: DataFrame) -> DataFrame:
        """The lines among ``lines`` that no run holds, each with its smallest ``doc_id``.

        They are written as a new run, which is returned.
        """
        new = lines.groupBy(*_HASH).agg(F.min("doc_id").alias("owner"))
        for name in (name for level in self.levels for name in level):
            new = new.join(self.spark.table(name), _HASH, "left_anti")
        name = self._write(new)
        self._place(name, 0)
        return self.spark.table(name)

    def _place(self, name: str, level: int) -> None:
        """Add a run to a level; a full level is merged into a run of the next."""
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(name)
        if len(self.levels[level]) == self.fanout:
            runs = map(self.spark.table, self.levels[level])
            merged = reduce(DataFrame.unionByName, runs).repartition(self.buckets, *_HASH)
            self.levels[level] = []
            self._place(self._write(merged), level + 1)

    def held(self) -> DataFrame:
        """All lines seen so far, each with the smallest ``doc_id`` of its first batch."""
        names = (name for level in self.levels for name in level)
        return reduce(DataFrame.unionByName, map(self.spark.table, names))

    def drop(self) -> None:
        """Delete all runs."""
        self.spark.sql(f"DROP DATABASE {self._database} CASCADE")


def drop_repeated_lines(
    documents: DataFrame, *, batches: int = BATCHES, fanout: int = FANOUT
) -> DataFrame:
    """Every document without the lines that a document of smaller ``doc_id`` has.

    ``documents`` needs ``doc_id`` (a number) and ``text``; other columns are
    ignored. Returns ``doc_id``, ``text`` with the remaining lines joined by a
    line feed, ``n_lines`` (before dropping) and ``n_dropped``, a row for each
    input row.

    - Blanks around a line and the case of A to Z don't count. Lines of fewer
      than `MIN_LENGTH` code points always stay, and so do repeats within the
      first document.
    - A null or empty text is one empty line.
    - Rows with the same ``doc_id`` count as one document. A row with a null
      ``doc_id`` keeps its lines and takes none from others.
    """
    spark = documents.sparkSession
    documents = documents.select("doc_id", "text")
    bounds = _bounds(documents, batches)
    batch = sum((F.col("doc_id") > b).cast("int") for b in bounds) if bounds else F.lit(0)
    lines = materialise(line_hashes(documents).withColumn("batch", batch), "line-hashes")
    runs = LineRuns(spark, fanout)
    for k in range(len(bounds) + 1):
        runs.add(lines.where(F.col("batch") == k))
    first = runs.held().withColumnRenamed("owner", "doc_id")
    # The key of a document is part of the join, so a common line is spread over all tasks.
    repeated = lines.join(first, [*_HASH, "doc_id"], "left_anti")
    dropped = materialise(
        repeated.groupBy("doc_id", "text_hash").agg(F.collect_set("position").alias("dropped")),
        "repeated-lines",
    )
    runs.drop()
    rows = documents.withColumn("text_hash", F.xxhash64("text")).join(
        dropped, ["doc_id", "text_hash"], "left"
    )
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("dropped"))
    text = F.array_join(F.transform(kept, lambda k: F.get("lines", k)), "\n")
    whole = F.coalesce("text", F.lit(""))
    return rows.withColumn("lines", _lines(F.col("text"))).select(
        "doc_id",
        F.when(F.col("dropped").isNull(), whole).otherwise(text).alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
    )


def _bounds(documents: DataFrame, batches: int) -> list:
    """Values of ``doc_id`` that cut the table into about equal batches."""
    shares = [k / batches for k in range(1, batches)]
    if not shares:
        return []
    found = documents.agg(F.percentile_approx("doc_id", shares).alias("at")).first()["at"]
    return sorted(set(found or []))
