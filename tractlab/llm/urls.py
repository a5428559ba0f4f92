"""URL filters: host and path rules, and templates learned from labelled URLs.

The longest rule that fits a URL decides. Other URLs are judged by the path
template of their host. The templates of a host form a tree: a segment that
varies (numbers, rare names) becomes a wildcard, and sibling branches whose
labelled URLs are bad about as often as their parent's are merged. The tree goes
as deep as bad pages have others beside them. A template
is rejected when the smoothed share of bad ones among its labelled URLs is
above a limit.

The tree is built on counts per host and path shape, never on single URLs.
Only DataFrame functions are used.
"""

from __future__ import annotations

from functools import reduce
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractlab.llm.storage import materialise

#: A name under this share of its parent's URLs is a variable segment, ...
RARE_SHARE = 0.01
#: ... if the parent has more than this many names.
MANY_NAMES = 20
#: Branches within this many standard errors of their parent are merged.
SIMILAR = 2.0
#: A template starts out with this many pages, of which this share is bad.
PRIOR_WEIGHT = 5.0
PRIOR_BAD = 0.1
MAX_BAD = 0.5


class Rule(NamedTuple):
    """``verdict`` for URLs of ``host`` and its subdomains below ``path``."""

    verdict: str
    host: str
    path: str


def host_of(url: Column) -> Column:
    """What follows the first ``://``, A to Z in lower case; else empty."""
    host = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, upper, upper.lower())


def path_of(url: Column) -> Column:
    """What follows the host, up to a query or fragment; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matched_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """A struct of the longest fitting rule's text and verdict, or null."""
    out = F.lit(None).cast("struct<rule string, verdict string>")
    for rule in sorted(rules, key=lambda r: (len(r.host + r.path), r)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        found = F.struct(
            F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict")
        )
        out = F.when(fits, found).otherwise(out)
    return out


def path_shape(path: Column) -> Column:
    """The path with every run of digits as ``0``."""
    return F.regexp_replace(path, "[0-9]+", "0")


def path_templates(shapes: DataFrame) -> DataFrame:
    """Judge each path shape by its template.

    ``shapes`` has one row per ``host`` and ``shape`` with the number of
    ``pages``, ``labelled`` and ``bad`` ones. Returns host, shape,
    ``template`` and ``rejected``.
    """
    segments = F.split(F.ltrim(F.col("shape"), F.lit("/")), "/")
    tree = shapes.withColumns({"segments": segments, "template": F.lit("")})
    node = ["host", "template"]
    counts = ("pages", "labelled", "bad")
    placed = []
    for level in count():
        named = tree.withColumn("name", F.get("segments", F.lit(level)))
        branches = (
            named.where(F.col("name").isNotNull())
            .groupBy(*node, "name")
            .agg(F.count("*").alias("shapes"), *(F.sum(c).alias(f"{c}_here") for c in counts))
        )
        parents = branches.groupBy(*node).agg(
            F.count("*").alias("names"), *(F.sum(f"{c}_here").alias(f"{c}_all") for c in counts)
        )
        rate = F.col("bad_all") / F.col("labelled_all")
        distance = F.abs(F.col("bad_here") / F.col("labelled_here") - rate)
        error = F.sqrt(rate * (1 - rate) / F.col("labelled_here"))
        rare = (F.col("names") > MANY_NAMES) & (F.col("pages_here") < RARE_SHARE * F.col("pages_all"))
        # Branches without labels give no reason to merge them.
        similar = (F.col("labelled_here") > 0) & (distance <= SIMILAR * error)
        merged = branches.join(parents, node).withColumn(
            "chosen", F.when(rare, "*").when(similar, "~").otherwise(F.col("name"))
        )
        # A merged branch is divided further if it has bad pages beside others.
        sums = merged.groupBy(*node, "chosen").agg(
            F.sum("shapes").alias("shapes"), *(F.sum(f"{c}_here").alias(c) for c in counts)
        )
        divided = (F.col("shapes") > 1) & (F.col("bad") > 0) & (F.col("bad") < F.col("pages"))
        chosen = merged.select(*node, "name", "chosen").join(
            sums.select(*node, "chosen", divided.alias("divided")), [*node, "chosen"]
        )
        grown = F.concat("template", F.lit("/"), "chosen")
        rest = F.when(~F.col("divided") & (F.size("segments") > level + 1), "/**").otherwise("")
        tree = materialise(
            named.join(chosen, [*node, "name"], "left").select(
                *shapes.columns,
                "segments",
                F.coalesce(F.concat(grown, rest), "template").alias("template"),
                F.coalesce("divided", F.lit(False)).alias("divided"),
            ),
            "path-tree",
        )
        placed.append(tree.where("not divided"))
        tree = tree.where("divided").drop("divided")
        if tree.isEmpty():
            break
    tree = reduce(DataFrame.unionByName, placed)
    smoothed = (F.sum("bad") + PRIOR_WEIGHT * PRIOR_BAD) / (F.sum("labelled") + PRIOR_WEIGHT)
    judged = tree.groupBy("host", "template").agg((smoothed > MAX_BAD).alias("rejected"))
    return tree.select("host", "shape", "template").join(judged, ["host", "template"])


def filter_urls(
    pages: DataFrame,
    rules: list[Rule],
    *,
    key: str = "page_id",
    url: str = "url",
    bad: Column | None = None,
) -> DataFrame:
    """A verdict for every URL: the rule's, else its template's.

    ``bad`` is a boolean column of ``pages`` that labels some URLs (null: no
    label). Without it, the URLs that rules decide are the labelled ones.
    ``rules`` is a list kept in the plan, meant for hundreds of entries.

    Returns the key, ``host``, ``path``, ``rule`` (null if none fits),
    ``verdict`` and ``template``. A null URL or one without ``://`` has an
    empty host and path. Rows stand for themselves, so repeated rows and null
    keys are kept. An empty table gives an empty result.
    """
    parts = pages.select(
        F.col(key).alias("_key"),
        host_of(F.col(url)).alias("host"),
        path_of(F.col(url)).alias("path"),
        (F.lit(None).cast("boolean") if bad is None else bad).alias("given"),
    )
    found = matched_rule(F.col("host"), F.col("path"), rules)
    rows = parts.withColumn("found", found).withColumn("shape", path_shape(F.col("path")))
    label = F.col("found.verdict") == "block" if bad is None else F.col("given")
    shapes = materialise(
        rows.groupBy("host", "shape").agg(
            F.count("*").alias("pages"),
            F.count(label).alias("labelled"),
            F.count_if(label).alias("bad"),
        ),
        "path-shapes",
    )
    # Written first, so that Spark knows its size when it picks the join.
    templates = materialise(path_templates(shapes), "path-templates")
    learned = F.when(F.col("rejected"), "block").otherwise("allow")
    return rows.join(templates, ["host", "shape"], "left").select(
        F.col("_key").alias(key),
        "host",
        "path",
        F.col("found.rule").alias("rule"),
        F.coalesce(F.col("found.verdict"), learned).alias("verdict"),
        "template",
    )
