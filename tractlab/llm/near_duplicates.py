"""Near-duplicate documents by MinHash with tensored banding.

Two texts are linked when the Jaccard similarity of their word-shingle sets
reaches a threshold. A table key of locality-sensitive hashing joins several
minhashes. Instead of drawing them afresh for each of many tables, two small
collections of half keys are computed and every pair of one half from each
collection forms a table: m + m half keys give m * m tables, so the number of
minhashes is about the square root of what independent tables need.

A half key that occurs in one document only can't be part of a collision, so
halves are matched before they are paired; documents without a relative leave
at that point.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractlab.llm.components import connected_components
from tractlab.llm.storage import materialise, unused_name
from tractlab.llm.words import ShingleSets, WordHashes, shingle_set

HALF_MINHASHES = 3
MISS = 1e-4
_BLOCK = 1024


def halves_per_side(similarity: float, miss: float = MISS, size: int = HALF_MINHASHES) -> int:
    """Half keys per collection so that a pair at ``similarity`` escapes all
    tables with a probability of at most ``miss``."""
    matched = similarity**size
    return 1 if matched >= 1 else math.ceil(math.log(miss / 2) / math.log1p(-matched))


def half_keys(shingles: np.ndarray, sides: int, seeds: np.ndarray) -> np.ndarray:
    """``2 * sides`` half keys of a shingle set, each over its own minhashes."""
    least = np.full(len(seeds), np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), _BLOCK):
        block = shingles[None, start : start + _BLOCK] * seeds[:, None]
        np.minimum(least, block.min(axis=1), out=least)
    parts = least.reshape(2 * sides, -1)
    out = np.arange(1, 2 * sides + 1, dtype=np.uint64)
    for column in parts.T:
        out = (out ^ column) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(31)
    return out.view(np.int64)


def _signatures(shingle_words: int, sides: int):
    seeds = np.random.default_rng(20_240_229).integers(
        0, 2**63, 2 * sides * HALF_MINHASHES, np.uint64
    ) * np.uint64(2) + np.uint64(1)

    @F.pandas_udf("n_shingles long, digest binary, halves array<long>")
    def signed(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = WordHashes()
        for batch in texts:
            rows = []
            for text in batch:
                found = shingle_set(text, shingle_words, known)
                if len(found):
                    digest = xxhash.xxh3_128_digest(found.tobytes())
                    rows.append((len(found), digest, half_keys(found, sides, seeds)))
                else:
                    rows.append((0, None, None))
            yield pd.DataFrame(rows, columns=["n_shingles", "digest", "halves"])

    return signed


def _compared(shingle_words: int):
    @F.pandas_udf("size_a long, size_b long, common long")
    def compared(pairs: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        sets = ShingleSets(shingle_words)
        for left, right in pairs:
            rows = []
            for one, other in zip(left, right, strict=True):
                one, other = sets[one], sets[other]
                common = len(np.intersect1d(one, other, assume_unique=True))
                rows.append((len(one), len(other), common))
            yield pd.DataFrame(rows, columns=["size_a", "size_b", "common"], dtype="int64")

    return compared


def _exploded(shingle_words: int):
    @F.pandas_udf("array<long>")
    def exploded(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = WordHashes()
        for batch in texts:
            yield pd.Series([shingle_set(t, shingle_words, known).view(np.int64) for t in batch])

    return exploded


def near_duplicates(
    documents: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = 5,
    min_percent: int = 80,
) -> DataFrame:
    """Group documents linked by a shingle similarity of ``min_percent`` or more.

    Returns one row per key: the key, ``n_shingles``, ``component_id`` (the
    smallest key reachable over links), ``kept`` (true for that smallest
    document) and ``n_rows``, the rows that share the key. ``key`` must be an
    integer column.

    - Texts with equal shingle sets are collapsed first and compared once.
    - Null, empty and blank texts have no shingles and are linked to nothing.
    - Rows with a null key are linked to nothing: null ``component_id``, kept.
    - Rows that share a key count as one document, the one with most shingles.
    - Other columns are ignored; an empty table gives an empty result.

    Every link is confirmed on the full shingle sets. A pair right at the
    threshold escapes all tables with a probability of at most ``MISS``, more
    similar pairs far less often.
    """
    sides = halves_per_side(min_percent / 100)
    signed = materialise(
        documents.select(
            F.col(key).cast("long").alias("id"),
            _signatures(shingle_words, sides)(F.col(text)).alias("s"),
        ).select("id", "s.*"),
        "signatures",
    )
    usable = signed.where(F.col("id").isNotNull() & F.col("digest").isNotNull())
    copies = usable.groupBy("digest").agg(F.min("id").alias("rep"))
    reps = usable.join(
        copies.select(F.col("rep").alias("id"), "digest"), ["id", "digest"], "left_semi"
    )
    members = materialise(_table_members(reps, sides), "table-members")

    texts = materialise(
        documents.select(F.col(key).cast("long").alias("id"), F.col(text).alias("body")).join(
            members.select("id").distinct(), "id", "left_semi"
        ).where(F.col("body").isNotNull()),
        "candidate-texts",
    )
    sizes = reps.select("id", F.col("n_shingles").alias("size"))
    compared = _compared(shingle_words)

    def measured(pairs: DataFrame) -> DataFrame:
        """The pairs ``(a, b)`` with both sizes and their ``common`` shingles."""
        return (
            pairs.join(texts.toDF("a", "text_a"), "a")
            .join(texts.toDF("b", "text_b"), "b")
            .select("a", "b", compared("text_a", "text_b").alias("c"))
            .select("a", "b", "c.*")
        )

    union = F.col("size_a") + F.col("size_b") - F.col("common")
    similar = 100 * F.col("common") >= min_percent * union

    first = members.groupBy("table_key").agg(F.min("id").alias("b"))
    nearest = (
        members.join(first, "table_key")
        .where(F.col("id") != F.col("b"))
        .groupBy(F.col("id").alias("a"))
        .agg(F.min("b").alias("b"))
    )
    links = materialise(measured(nearest).where(similar).select("a", "b"), "links")
    found = connected_components(links)
    # What is left lies between components. First each document meets the most
    # typical one beside it, then every pair that still could be similar.
    rows = _between(reps, members, found, sides)
    own = materialise(_own_shingles(rows, texts, shingle_words), "own-shingles")
    typical = materialise(_typical(rows, own), "typical")
    near_typical = materialise(
        measured(
            rows.join(typical, "half")
            .where(F.col("id") != F.col("typical"))
            .select(F.col("id").alias("a"), F.col("typical").alias("b"))
            .distinct()
        ),
        "near-typical",
    )
    links = links.unionByName(near_typical.where(similar).select("a", "b"))
    found = connected_components(links)
    rows = _between(reps, members, found, sides)
    pairs = _possible(rows, typical, near_typical, own, sizes, min_percent)
    rest = measured(pairs).where(similar).select("a", "b")
    found = connected_components(links.unionByName(materialise(rest, "links")))

    # Written first, so that the join below can split the rows of a hot digest.
    classes = materialise(
        copies.join(found.withColumnRenamed("node", "rep"), "rep", "left").select(
            "digest", F.coalesce("component", "rep").alias("class")
        ),
        "copy-classes",
    )
    # One row per key, and rows without a key each for themselves.
    keyed = signed.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.max(F.struct("n_shingles", "digest")).alias("s"), F.count("*").alias("n_rows")
    ).select("id", "s.*", "n_rows")
    keyless = signed.where(F.col("id").isNull()).select(
        F.col("id").alias(key), "n_shingles",
        F.lit(None).cast("long").alias("component_id"), F.lit(True).alias("kept"),
        F.lit(1).cast("long").alias("n_rows"),
    )
    component = F.coalesce("class", "id")
    return (
        keyed.join(classes, "digest", "left")
        .select(
            F.col("id").alias(key), "n_shingles", component.alias("component_id"),
            (component == F.col("id")).alias("kept"), "n_rows",
        )
        .unionByName(keyless)
    )


def drop_near_duplicates(documents: DataFrame, *, key: str = "doc_id", **options) -> DataFrame:
    """One document of each group of near duplicates, with all its columns.

    The document with the smallest key stays, once if its row is repeated.
    Rows with a null key stay. ``options`` are those of `near_duplicates`.
    """
    other = unused_name(documents)
    groups = near_duplicates(documents, key=key, **options).select(
        F.col(key).alias(other), "kept", "n_rows"
    )
    # Written first, so that Spark knows its size when it picks the join.
    marked = materialise(groups.where("not kept or n_rows > 1"), "marked")
    same = documents[key] == marked[other]
    single = documents.join(marked, same, "left_anti")
    repeated = marked.where(marked["kept"])
    if repeated.isEmpty():
        return single
    return single.unionByName(documents.join(repeated, same, "left_semi").dropDuplicates([key]))


def _table_members(reps: DataFrame, sides: int) -> DataFrame:
    """``(table_key, id)`` for every table key that two documents share."""
    halves = reps.select("id", F.posexplode("halves").alias("slot", "half"))
    shared = halves.groupBy("half").agg(F.count("*").alias("n")).where("n > 1").select("half")
    paired = (
        halves.join(shared, "half")
        .groupBy("id")
        .agg(
            F.collect_list(F.when(F.col("slot") < sides, F.col("half"))).alias("one"),
            F.collect_list(F.when(F.col("slot") >= sides, F.col("half"))).alias("two"),
        )
        .select("id", F.explode("one").alias("one"), "two")
        .select("id", "one", F.explode("two").alias("two"))
        .select("id", F.xxhash64("one", "two").alias("table_key"))
    )
    paired = materialise(paired, "table-keys")
    hit = (
        paired.groupBy("table_key")
        .agg(F.count("*").alias("n"))
        .where("n > 1")
        .select("table_key")
    )
    return paired.join(hit, "table_key")


def _between(
    reps: DataFrame, members: DataFrame, found: DataFrame, sides: int
) -> DataFrame:
    """Half keys of the first collection that several components share.

    One row per half key and document, with the document's component and both
    collections of half keys. Components that are connected already need no
    further comparison inside, so a large group of copies adds nothing here.
    """
    placed = (
        reps.join(members.select("id").distinct(), "id", "left_semi")
        .join(found.withColumnRenamed("node", "id"), "id", "left")
        .select(
            "id",
            F.coalesce("component", "id").alias("component"),
            F.slice("halves", 1, sides).alias("one"),
            F.slice("halves", sides + 1, sides).alias("two"),
        )
        .select("*", F.posexplode("one").alias("slot", "half"))
    )
    split = (
        placed.groupBy("half")
        .agg(F.min("component").alias("low"), F.max("component").alias("high"))
        .where("low < high")
        .select("half", "low")
    )
    return materialise(placed.join(split, "half"), "between-components")


def _own_shingles(rows: DataFrame, texts: DataFrame, shingle_words: int) -> DataFrame:
    """How many shingles each document of ``rows`` shares with none of the others."""
    return (
        texts.join(rows.select("id").distinct(), "id", "left_semi")
        .select("id", F.explode(_exploded(shingle_words)("body")).alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("id").alias("id"), F.count("*").alias("n"))
        .where("n = 1")
        .groupBy("id")
        .agg(F.count("*").alias("own"))
    )


def _typical(rows: DataFrame, own: DataFrame) -> DataFrame:
    """For each half key its document with the fewest shingles of its own."""
    return (
        rows.join(own, "id", "left")
        .groupBy("half")
        .agg(F.min_by("id", F.coalesce("own", F.lit(0))).alias("typical"))
    )


def _possible(
    rows: DataFrame,
    typical: DataFrame,
    near_typical: DataFrame,
    own: DataFrame,
    sizes: DataFrame,
    min_percent: int,
) -> DataFrame:
    """Pairs of different components that share a table and could be similar.

    Seen from a typical document, each text is a set of edits: shingles gained
    and lost. Two texts differ in the edits that they don't share, and can't
    share an edit that only one text has. This bounds their difference from
    below without comparing them. The bound never drops a true link, and few
    pairs pass it in large groups of loosely related texts. A pair is given
    once, at the first half key that it shares.
    """
    edits = near_typical.select(
        F.col("a").alias("id"),
        F.col("b").alias("typical"),
        (F.col("size_a") + F.col("size_b") - 2 * F.col("common")).alias("edits"),
    )
    rows = (
        rows.join(typical, "half")
        .join(edits, ["id", "typical"], "left")
        .join(own, "id", "left")
        .join(sizes, "id")
        .select(
            "half", "low", "slot", "id", "component", "one", "two", "size",
            F.coalesce("edits", F.lit(0)).alias("edits"),
            # The typical document has no edits, so none that could be shared.
            F.when(F.col("id") == F.col("typical"), 0)
            .otherwise(F.col("edits") - F.coalesce("own", F.lit(0)))
            .alias("common_edits"),
        )
    )
    columns = ("id", "component", "one", "two", "size", "edits", "common_edits")
    other = rows.select("half", *(F.col(c).alias(f"{c}_b") for c in columns))
    differ = F.col("edits") + F.col("edits_b") - 2 * F.least("common_edits", "common_edits_b")
    both = F.col("size") + F.col("size_b")
    earlier = F.arrays_overlap(
        F.slice("one", F.lit(1), F.col("slot")), F.slice("one_b", F.lit(1), F.col("slot"))
    )
    return (
        rows.where(F.col("component") > F.col("low"))
        .join(other, "half")
        .where(F.col("component") > F.col("component_b"))
        .where(100 * (both - differ) >= min_percent * (both + differ))
        .where(F.arrays_overlap("two", "two_b") & ~earlier)
        .select(F.col("id").alias("a"), F.col("id_b").alias("b"))
    )
