"""Benchmark passages inside documents, found by greedy string tiling.

A test item counts as leaked when tiles (non-overlapping runs of tokens that
occur in the document too) cover most of it. Tiles may come in any order, so
a passage whose sentences were rearranged is still caught.

Only documents that hold a seed (a run of `MIN_TILE` tokens) of some item can
have a tile. A bitmap of the items' seed hashes, of one fixed size however
large the benchmark grows, goes to every task; documents then give up only
the tokens covered by seed hits. That is all the tiling needs, so no text is
shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractlab.llm.storage import materialise, unused_name
from tractlab.llm.words import WordHashes, rolling_hashes

MIN_TILE = 5
MIN_COVERAGE = 0.6
SEED_BITS = 1 << 23
_PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
_TO_TOKENS = bytes.maketrans(
    _PUNCTUATION + b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b" " * len(_PUNCTUATION) + b"abcdefghijklmnopqrstuvwxyz",
)
_BASE, _PRIME = 1_000_003, (1 << 61) - 1
_BREAK = -1


def token_hashes(text: str | None, known: WordHashes) -> np.ndarray:
    """Hashes of the lower-cased tokens; ASCII punctuation separates tokens."""
    tokens = (text or "").encode("utf-8", "surrogatepass").translate(_TO_TOKENS).split()
    return np.fromiter(map(known.__getitem__, tokens), np.uint64, len(tokens))


def _windows(tokens: list[int], size: int) -> Iterator[tuple[int, int]]:
    """Start and Karp-Rabin hash of every window of ``size`` tokens, none of them negative."""
    top = pow(_BASE, size - 1, _PRIME)
    run = value = 0
    for end, token in enumerate(tokens):
        if token < 0:
            run = value = 0
            continue
        if run == size:
            value -= tokens[end - size] * top
        else:
            run += 1
        value = (value * _BASE + token) % _PRIME
        if run == size:
            yield end - size + 1, value


def _common_run(one: list[int], start: int, other: list[int], at: int, step: int) -> int:
    """Equal tokens from ``start`` and ``at`` on, in slices of ``step`` at first."""
    limit, length = min(len(one) - start, len(other) - at), 0
    while step:
        step = min(step, limit - length)
        here, there = start + length, at + length
        if one[here : here + step] == other[there : there + step]:
            length += step
        else:
            step //= 2
    return length


def greedy_tiles(
    item: list[int], document: list[int], min_tile: int = MIN_TILE
) -> list[tuple[int, int, int]]:
    """Tiles ``(start in item, start in document, length)``, longest first.

    Each pass marks the longest common runs that are still free and no shorter
    than the current search length, which is halved when a pass finds none.
    Negative tokens match nothing. A match is only followed from its first token.
    """
    # Marked tokens become negative, and differ between the two sides.
    item = [t if t >= 0 else -2 for t in item]
    document = [t if t >= 0 else -3 for t in document]
    tiles: list[tuple[int, int, int]] = []
    size = max(min_tile, len(item))
    while True:
        starts = defaultdict(list)
        wanted = list(_windows(item, size))
        if wanted:
            for start, value in _windows(document, size):
                starts[value].append(start)
        longest, found = size, []
        for start, value in wanted:
            before = item[start - 1] if start else -2
            for other in starts.get(value, ()):
                if other and document[other - 1] == before:
                    continue
                length = _common_run(item, start, document, other, size)
                if length > longest:
                    longest, found = length, []
                if length == longest:
                    found.append((start, other))
        marked = False
        for start, other in found:
            end, other_end = start + longest, other + longest
            if item[start:end] == document[other:other_end]:
                item[start:end] = [-2] * longest
                document[other:other_end] = [-3] * longest
                tiles.append((start, other, longest))
                marked = True
        if not marked:
            if size == min_tile:
                return tiles
            size = max(min_tile, size // 2)


def _hits(bitmap):
    """Tokens covered by seed hits, with a break between separate runs."""

    @F.pandas_udf("tokens array<long>, seeds array<long>")
    def hits(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = WordHashes()
        bits = np.frombuffer(bitmap.value, np.uint8)
        for batch in texts:
            rows = []
            for text in batch:
                tokens = token_hashes(text, known)
                seeds = rolling_hashes(tokens, MIN_TILE)
                at = (seeds % np.uint64(SEED_BITS)).astype(np.int64)
                hit = np.flatnonzero((bits[at >> 3] >> (at & 7)) & 1)
                if not len(hit):
                    rows.append((None, None))
                    continue
                covered = np.unique((hit[:, None] + np.arange(MIN_TILE)).ravel())
                values = _plain(tokens[covered])
                breaks = np.flatnonzero(np.diff(covered) > 1) + 1
                rows.append(
                    (np.insert(values, breaks, _BREAK), np.unique(seeds[hit]).view(np.int64))
                )
            yield pd.DataFrame(rows, columns=["tokens", "seeds"])

    return hits


def _plain(hashes: np.ndarray) -> np.ndarray:
    """Token hashes as non-negative integers."""
    return (hashes >> np.uint64(1)).view(np.int64)


def _item_tokens():
    @F.pandas_udf("tokens array<long>, seeds array<long>")
    def tokens(texts: pd.Series) -> pd.DataFrame:
        known = WordHashes()
        rows = []
        for text in texts:
            hashes = token_hashes(text, known)
            rows.append((_plain(hashes), rolling_hashes(hashes, MIN_TILE).view(np.int64)))
        return pd.DataFrame(rows, columns=["tokens", "seeds"])

    return tokens


def _tiled():
    @F.pandas_udf("covered int, n_tiles int, longest int")
    def tiled(items: pd.Series, documents: pd.Series) -> pd.DataFrame:
        rows = []
        for item, document in zip(items, documents, strict=True):
            lengths = [t[2] for t in greedy_tiles(item.tolist(), document.tolist())]
            rows.append((sum(lengths), len(lengths), max(lengths, default=0)))
        return pd.DataFrame(rows, columns=["covered", "n_tiles", "longest"], dtype="int32")

    return tiled


def _seed_bitmap(items: DataFrame) -> bytes:
    """One bit per possible seed hash, combined on the executors.

    At most ``SEED_BITS / 32768`` rows of 4 KB reach the driver.
    """
    at = F.pmod(F.conv(F.hex("seed"), 16, 10).cast("decimal(20,0)"), F.lit(SEED_BITS)) + 1
    blocks = (
        items.select(F.explode("seeds").alias("seed"))
        .select(at.cast("long").alias("at"))
        .groupBy(F.bitmap_bucket_number("at").alias("block"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("bits"))
        .collect()
    )
    out = bytearray(SEED_BITS // 8)
    for block, bits in blocks:
        out[(block - 1) * 4096 : block * 4096] = bits
    return bytes(out)


def contaminated_documents(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Document and test item pairs where tiles cover enough of the item.

    Returns the document's key, the item's key, ``item_tokens``, ``covered``
    (tokens of the item under tiles), ``coverage``, ``n_tiles`` and
    ``longest`` (tokens of the longest tile).

    - Null or empty texts match nothing, nor do items of fewer than
      ``MIN_TILE`` tokens, which can't be told from chance.
    - Rows with a null document key are skipped; rows that share a key count
      as one document, with the best coverage of any of them.
    - Repeated items give one row per item key; a null item key is kept.
    - Other columns are ignored; an empty table gives an empty result.
    """
    items = materialise(
        benchmark.select(F.col(item_key).alias("item"), F.col(item_text).alias("body"))
        .distinct()
        .select("item", F.xxhash64("item", "body").alias("item_no"), _item_tokens()("body").alias("t"))
        .select("item", "item_no", "t.*")
        .where(F.size("seeds") > 0),
        "benchmark-seeds",
    )
    bitmap = documents.sparkSession.sparkContext.broadcast(_seed_bitmap(items))
    found = materialise(
        documents.where(F.col(key).isNotNull())
        .select(F.col(key).alias("doc"), _hits(bitmap)(F.col(text)).alias("h"))
        .select("doc", F.expr("uuid()").alias("row"), "h.*")
        .where(F.col("tokens").isNotNull()),
        "seed-hits",
    )
    # Every tile of the item starts at a seed that the document holds as well,
    # so fewer shared seeds than this can't cover enough.
    pairs = (
        found.select("row", F.explode("seeds").alias("seed"))
        .join(items.select("item_no", F.posexplode("seeds").alias("at", "seed")), "seed")
        .groupBy("row", "item_no")
        .agg(F.count("*").alias("shared"))
    )
    size = F.size("item_tokens")
    judged = (
        pairs.join(items.select("item", "item_no", F.col("tokens").alias("item_tokens")), "item_no")
        .where(F.col("shared") * MIN_TILE >= min_coverage * size)
        .join(found.select("row", "doc", "tokens"), "row")
        .select("doc", "item", size.alias("n"), _tiled()("item_tokens", "tokens").alias("t"))
        .where(F.col("t.covered") >= min_coverage * F.col("n"))
        .groupBy("doc", "item")
        .agg(F.max(F.struct((F.col("t.covered") / F.col("n")).alias("coverage"), "n", "t")).alias("m"))
    )
    return judged.select(
        F.col("doc").alias(key),
        F.col("item").alias(item_key),
        F.col("m.n").alias("item_tokens"),
        F.col("m.t.covered").alias("covered"),
        F.col("m.coverage").alias("coverage"),
        F.col("m.t.n_tiles").alias("n_tiles"),
        F.col("m.t.longest").alias("longest"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, *, key: str = "doc_id", **options
) -> DataFrame:
    """The documents without a leaked test item, with all their columns.

    Rows with a null key stay. ``options`` are those of
    `contaminated_documents`.
    """
    leaked = contaminated_documents(documents, benchmark, key=key, **options)
    # Written first, so that Spark knows its size when it picks the join.
    other = unused_name(documents)
    leaked = materialise(leaked.select(F.col(key).alias(other)).distinct(), "leaked")
    return documents.join(leaked, documents[key] == leaked[other], "left_anti")
