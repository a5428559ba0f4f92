"""Licence scan: texts looked up by the digest of their canonical form.

Two copies of a licence differ in case, line breaks, quotes, spelling and
copyright holder. The canonical form removes those differences, so one hash
join finds every known text. Only DataFrame functions are used.
"""

from __future__ import annotations

import csv
from importlib.resources import files

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractlab.llm.licence_texts import LICENCE_TEXTS

#: Spellings that count as equal, as pattern and replacement in lower case.
EQUIVALENT = [
    (r"licence|licens(?=ing|ed\b)", "license"),
    (r"merchantibility", "merchantability"),
    (r"noninfringement|non-infringement", "non infringement"),
    (r"copyright owner", "copyright holder"),
    (r"https://", "http://"),
]
#: A line that names a copyright holder or reserves all rights.
_COPYRIGHT_LINE = (
    r"(?m)^[^\p{L}\p{N}\n]*(?:(?:copyright\b|©|\(c\))[^\n]*(?:©|\(c\)|\b[0-9]{4}\b)[^\n]*"
    r"|(?:©|\(c\))[^\n]*|all rights reserved\W*)$"
)


def canonical_lines(text: Column) -> Column:
    """``text`` in canonical form, with line breaks kept.

    Lower case, equivalent spellings made equal, copyright lines emptied, and
    each run of other characters than letters and digits one blank.
    """
    out = F.lower(text)
    out = F.regexp_replace(out, _COPYRIGHT_LINE, "")
    for pattern, replacement in EQUIVALENT:
        out = F.regexp_replace(out, pattern, replacement)
    return F.regexp_replace(out, r"[^\p{L}\p{N}\n]+", " ")


def _digest(canonical: Column) -> Column:
    return F.sha2(F.trim(F.regexp_replace(canonical, r"\s+", " ")), 256)


def text_digests(known: DataFrame) -> DataFrame:
    """``licence`` and ``digest`` of the texts in ``licence`` and ``body``."""
    return known.select("licence", _digest(canonical_lines(F.col("body"))).alias("digest"))


def long_texts() -> list[tuple[str, str]]:
    """Licence and digest of texts too long to keep in the library.

    They are listed as published, without the appendix on how to apply them,
    and with the appendix's copyright line filled in. The digests hold for
    `canonical_lines` as it is; when that changes, the list has to be made anew
    with `text_digests`.
    """
    with (files("tractlab.llm") / "licence_digests.csv").open(encoding="ascii") as lines:
        return [(row["licence"], row["digest"]) for row in csv.DictReader(lines)]


def find_licences(
    documents: DataFrame,
    known: DataFrame | None = None,
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Documents, and single lines of them, that are a known licence text.

    ``known`` has the columns ``licence`` and ``body``; by default it is the
    library's own list. Returns the key, ``licence``, ``scope`` (``document``
    if the entire text matches, else ``line``), ``line_no`` (from 0, null for
    documents) and ``digest``.

    - Null, empty and blank texts and lines match nothing.
    - Rows stand for themselves: repeated rows give repeated matches, and null
      keys are kept.
    - A text listed under several licences gives a row for each.
    - Other columns are ignored; an empty table gives an empty result.
    """
    if known is None:
        spark = documents.sparkSession
        digests = text_digests(
            spark.createDataFrame(LICENCE_TEXTS, "licence string, body string")
        ).union(spark.createDataFrame(long_texts(), "licence string, digest string"))
    else:
        digests = text_digests(known)
    digests = digests.where(F.col("digest") != F.sha2(F.lit(""), 256)).distinct()
    lines = documents.select(
        F.col(key).alias("_key"), canonical_lines(F.col(text)).alias("canonical")
    ).select("_key", F.split("canonical", "\n").alias("lines"))
    # The entire text goes first; a text of one line is looked up once.
    units = F.when(
        F.size("lines") > 1, F.concat(F.array(F.array_join("lines", " ")), "lines")
    ).otherwise(F.col("lines"))
    return (
        lines.select("_key", F.posexplode(units).alias("unit", "body"))
        .select("_key", "unit", _digest(F.col("body")).alias("digest"))
        .join(digests, "digest")
        .select(
            F.col("_key").alias(key),
            "licence",
            F.when(F.col("unit") == 0, "document").otherwise("line").alias("scope"),
            F.when(F.col("unit") > 0, F.col("unit") - 1).alias("line_no"),
            "digest",
        )
    )
