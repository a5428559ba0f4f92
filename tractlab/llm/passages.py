"""Passages that repeat across documents, exactly or with small changes.

Word k-mers are sampled so that every common run of `SEED_WORDS` +
`WINDOW` - 1 words shares a seed. Each seed links a document to the smallest
document that has the seed too, not to all of them, so a passage in n
documents gives n - 1 pairs. The seeds of a pair are chained in order, with
gap costs, and the chains aligned word by word, which also finds the ends of
the passage.

Fragments in earlier documents can take all seeds of a longer passage. Seeds
that no passage explains are therefore followed up by whole runs of
`MIN_WORDS` equal words, each linked to the smallest document that has it.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from tractlab.llm.storage import bucketed, materialise
from tractlab.llm.words import WordHashes, rolling_hashes, word_hashes

SEED_WORDS = 8
WINDOW = 12
#: Cost per word of distance between chained seeds, in words gained.
GAP_COST = 0.05
MIN_WORDS = 50
MIN_IDENTITY = 0.8
#: Words that an alignment may skip on either side to find the next match, ...
MAX_SKIP = 8
#: ... which must be this many words long.
RESUME_WORDS = 3
#: Cost of a skipped word in equal words; at `MIN_IDENTITY` both balance.
SKIP_COST = 4
#: An alignment grows no further when its score is this far below its best.
MAX_DROP = SKIP_COST * MIN_WORDS
#: Words on both sides of a pair's seeds that are compared at first.
REACH = 48
#: A seed is common if more than one in so many rows has it.
COMMON_SHARE = 100_000

#: Start in one text, start in the other, and length of a run of equal words.
Run = tuple[int, int, int]
Passage = tuple[int, int, int, int, float]


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over every window of ``width`` values."""
    out, covered = values, 1
    while covered < width:
        step = min(covered, width - covered)
        out = pick(out[:-step], out[step:])
        covered += step
    return out


def sample_seeds(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and positions of the k-mers that are smallest in some window.

    A k-mer that comes up again is given at each position, in order. Within
    `WINDOW` words, where only periodic text repeats one, the first is enough.
    """
    hashes = rolling_hashes(words, SEED_WORDS)
    if len(hashes) > WINDOW:
        least = _sliding(hashes, WINDOW, np.minimum)
        edge = np.zeros(WINDOW - 1, np.uint64)
        reached = _sliding(np.concatenate([edge, least, edge]), WINDOW, np.maximum)
        at = np.flatnonzero(reached == hashes)
    else:
        at = np.flatnonzero(hashes == hashes.min()) if len(hashes) else np.empty(0, np.int64)
    at = at[np.lexsort((at, hashes[at]))]
    found, block = hashes[at], at // WINDOW
    again = (found[1:] == found[:-1]) & (block[1:] == block[:-1])
    kept = np.concatenate([np.ones(min(1, len(at)), bool), ~again])
    return found[kept], at[kept]


def chain_seeds(matches: list[tuple[int, int]]) -> list[list[tuple[int, int]]]:
    """Collinear chains of seed matches ``(here, there)``, best first.

    A chain's score is `SEED_WORDS` for each seed less `GAP_COST` for each
    word of distance in both texts. The best predecessor is the largest
    prefix maximum in a Fenwick tree over positions ``there``.
    """
    matches = sorted(set(matches))
    columns = sorted({there for _, there in matches})
    tree: list[tuple[float, int]] = [(0.0, -1)] * (len(columns) + 1)
    scores, before = [], []
    waiting: list[int] = []

    def add(k: int) -> None:
        here, there = matches[k]
        entry = (scores[k] + GAP_COST * (here + there), k)
        at = bisect_left(columns, there) + 1
        while at < len(tree):
            if tree[at][1] < 0 or entry > tree[at]:
                tree[at] = entry
            at += at & -at

    for k, (here, there) in enumerate(matches):
        # Seeds at the same position here can't follow each other.
        if waiting and matches[waiting[0]][0] < here:
            for earlier in waiting:
                add(earlier)
            waiting = []
        best, source = 0.0, -1
        at = bisect_left(columns, there)
        while at:
            value, owner = tree[at]
            gain = value - GAP_COST * (here + there)
            if owner >= 0 and gain > best:
                best, source = gain, owner
            at -= at & -at
        scores.append(SEED_WORDS + best)
        before.append(source)
        waiting.append(k)
    chains, used = [], set()
    for k in sorted(range(len(matches)), key=lambda k: -scores[k]):
        chain = []
        while k >= 0 and k not in used:
            used.add(k)
            chain.append(matches[k])
            k = before[k]
        if chain:
            chains.append(chain[::-1])
    return chains


def _equal(one: np.ndarray, other: np.ndarray) -> int:
    """Number of equal words from the start of both."""
    limit, done, step = min(len(one), len(other)), 0, 64
    while done < limit:
        end = min(limit, done + step)
        unequal = one[done:end] != other[done:end]
        if unequal.any():
            return done + int(unequal.argmax())
        done, step = end, 2 * step
    return limit


def _extend(one: np.ndarray, other: np.ndarray) -> list[Run]:
    """Runs of equal words, aligned from the start of both.

    They may be separated by up to `MAX_SKIP` words on either side. The
    alignment ends where no run follows, or `MAX_DROP` below its best score.
    """
    runs: list[Run] = []
    a = b = score = best = 0
    while True:
        run = _equal(one[a:], other[b:])
        if run:
            runs.append((a, b, run))
        a, b, score = a + run, b + run, score + run
        best = max(best, score)
        if best - score > MAX_DROP or min(len(one) - a, len(other) - b) < RESUME_WORDS:
            return runs
        here = one[a : a + MAX_SKIP + RESUME_WORDS].tolist()
        there = other[b : b + MAX_SKIP + RESUME_WORDS].tolist()
        resumed = [
            (x + y, x, y)
            for x in range(len(here) - RESUME_WORDS + 1)
            for y in range(len(there) - RESUME_WORDS + 1)
            if here[x] == there[y] and here[x : x + RESUME_WORDS] == there[y : y + RESUME_WORDS]
        ]
        if not resumed:
            return runs
        _, x, y = min(resumed)
        a, b, score = a + x, b + y, score - SKIP_COST * max(x, y)


def _backwards(one: np.ndarray, other: np.ndarray) -> list[Run]:
    """Like `_extend`, from the end of both."""
    runs = _extend(one[::-1], other[::-1])
    return [(len(one) - a - n, len(other) - b - n, n) for a, b, n in reversed(runs)]


def _between(one: np.ndarray, other: np.ndarray, deeper: bool = True) -> list[Run]:
    """Runs of equal words in a gap, from both its ends and then in its middle."""
    ahead = _extend(one, other)
    a, b = (ahead[-1][0] + ahead[-1][2], ahead[-1][1] + ahead[-1][2]) if ahead else (0, 0)
    behind = [(a + x, b + y, n) for x, y, n in _backwards(one[a:], other[b:])]
    c, d = behind[0][:2] if behind else (len(one), len(other))
    middle: list[Run] = []
    if deeper and min(c - a, d - b) >= RESUME_WORDS:
        _, x, y = np.intersect1d(
            rolling_hashes(one[a:c], RESUME_WORDS),
            rolling_hashes(other[b:d], RESUME_WORDS),
            return_indices=True,
        )
        if len(x):
            points = chain_seeds(list(zip((x + a).tolist(), (y + b).tolist(), strict=True)))[0]
            for (e, f), (g, h) in pairwise([*points, (c, d)]):
                runs = _between(one[e:g], other[f:h], deeper=False)
                middle += [(e + x, f + y, n) for x, y, n in runs]
    return ahead + middle + behind


def _path(one: np.ndarray, other: np.ndarray, chain: list[tuple[int, int]]) -> list[Run]:
    """Runs of equal words through all of a chain and beyond both its ends."""
    here, there = chain[0]
    runs = _backwards(one[:here], other[:there])
    a, b = here, there
    for here, there in chain:
        if runs and (here < a or there < b):
            continue
        run = _equal(one[here:], other[there:])
        if not run:
            continue
        runs += [(a + x, b + y, n) for x, y, n in _between(one[a:here], other[b:there])]
        runs.append((here, there, run))
        a, b = here + run, there + run
    runs += [(a + x, b + y, n) for x, y, n in _extend(one[a:], other[b:])]
    joined = runs[:1]
    for x, y, n in runs[1:]:
        before = joined[-1]
        if (before[0] + before[2], before[1] + before[2]) == (x, y):
            joined[-1] = (*before[:2], before[2] + n)
        else:
            joined.append((x, y, n))
    return joined


def _parts(runs: list[Run]) -> Iterator[Passage]:
    """Parts of an alignment that are long and equal enough.

    The part with the most equal words less unequal ones comes first, then
    those to its left and right, so weak stretches around a part or between
    two don't hide it.
    """
    a, b, n = np.array(runs).T
    total = np.concatenate([[0], np.cumsum(n)])
    waiting = [(0, len(runs))]
    while waiting:
        low, high = waiting.pop()
        best = None
        for k in range(low, high):
            if a[high - 1] + n[high - 1] - a[k] < MIN_WORDS:
                break
            length = a[k:high] + n[k:high] - a[k]
            longest = np.maximum(length, b[k:high] + n[k:high] - b[k])
            matched = total[k + 1 : high + 1] - total[k]
            fits = (length >= MIN_WORDS) & (matched >= MIN_IDENTITY * longest)
            if fits.any():
                score = np.where(fits, 2 * matched - longest, -1)
                end = int(score.argmax())
                if best is None or score[end] > best[0]:
                    best = score[end], k, k + end, matched[end] / longest[end]
        if best:
            _, k, end, identity = best
            yield (
                int(a[k]), int(a[end] + n[end]), int(b[k]), int(b[end] + n[end]), float(identity)
            )
            waiting += [(low, k), (end + 1, high)]


def align(
    one: np.ndarray,
    other: np.ndarray,
    chains: list[list[tuple[int, int]]],
    paths: list[list[Run]] | None = None,
) -> list[Passage]:
    """Passages ``(start, end, other start, other end, identity)`` around chains.

    Each chain is aligned as a whole, with the gaps between its seeds. Seeds
    that lie in a passage or an alignment already found are part of it. The
    alignments are added to ``paths``, if given.
    """
    found: list[Passage] = []
    aligned: dict[int, list[tuple[int, int]]] = {}

    def known(here: int, there: int) -> bool:
        return any(a <= here < b for a, b in aligned.get(there - here, ())) or any(
            p[0] <= here < p[1] and p[2] <= there < p[3] for p in found
        )

    for chain in chains:
        left = [seed for seed in chain if not known(*seed)]
        if not left:
            continue
        runs = _path(one, other, left)
        if not runs:
            continue
        if paths is not None:
            paths.append(runs)
        for a, b, n in runs:
            aligned.setdefault(b - a, []).append((a, a + n))
        for new in _parts(runs):
            if not any(
                p[0] <= new[0] and new[1] <= p[1] and p[2] <= new[2] and new[3] <= p[3]
                for p in found
            ):
                found.append(new)
    return found


def _seeds():
    @F.pandas_udf("seeds array<long>, at array<int>")
    def seeds(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = WordHashes()
        for batch in texts:
            rows = [sample_seeds(word_hashes(text, known)) for text in batch]
            yield pd.DataFrame(
                [(h.view(np.int64), at.astype(np.int32)) for h, at in rows], columns=["seeds", "at"]
            )

    return seeds


def _dense(at: np.ndarray) -> Iterator[tuple[int, int]]:
    """First and last start of the `MIN_WORDS`-word runs that shared seeds can fill.

    A common run has a common seed in each `WINDOW` k-mers, so shared seeds
    further apart don't belong to one.
    """
    at = np.unique(at)
    reach = WINDOW - 1
    for group in np.split(at, np.flatnonzero(np.diff(at) > WINDOW) + 1):
        if len(group):
            first = max(0, int(group[0]) - reach)
            last = int(group[-1]) + reach + SEED_WORDS - MIN_WORDS
            if first <= last:
                yield first, last


def _uncovered(at: np.ndarray, passages: Iterable[tuple[int, int]]) -> np.ndarray:
    """Which seeds lie in none of the ``(start, end)`` passages."""
    out = np.ones(len(at), bool)
    for start, end in passages:
        out &= (at < start) | (at + SEED_WORDS > end)
    return out


@F.pandas_udf(ArrayType(IntegerType()))
def _unexplained(seeds: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.Series:
    """Seeds of possible passages that hold a seed outside all passages found."""
    out = []
    for at, start, end in zip(seeds, starts, ends, strict=True):
        at = np.unique(at)
        loose = at[_uncovered(at, zip(start, end, strict=True))]
        kept = np.zeros(len(at), bool)
        for first, last in _dense(at) if len(loose) else ():
            inside = loose[(loose >= first) & (loose + SEED_WORDS <= last + MIN_WORDS)]
            for seed in inside.tolist():
                low, high = np.searchsorted(at, [seed - MIN_WORDS, seed + MIN_WORDS])
                kept[low:high] = True
        out.append(at[kept].astype(np.int32))
    return pd.Series(out, dtype=object)


def _full_runs():
    @F.pandas_udf("runs array<long>, at array<int>")
    def full_runs(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        known = WordHashes()
        for seeds, texts in batches:
            rows = []
            for at, text in zip(seeds, texts, strict=True):
                hashes = rolling_hashes(word_hashes(text, known), MIN_WORDS)
                starts = [np.arange(a, min(b + 1, len(hashes))) for a, b in _dense(at)]
                start = np.concatenate([np.empty(0, np.int64), *starts]).astype(np.int32)
                start = np.unique(start)
                rows.append((hashes[start].view(np.int64), start))
            yield pd.DataFrame(rows, columns=["runs", "at"])

    return full_runs


_PASSAGE = "start int, end int, other_start int, other_end int, identity double"
_PASSAGES = f"array<struct<{_PASSAGE.replace(' ', ':').replace(',:', ',')}>>"
_STRETCH = "words string, first int, before boolean, after boolean"


def _stretch():
    """The words around the seeds of a pair, the first one's number, and whether more precede or follow."""

    @F.pandas_udf(_STRETCH)
    def stretch(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        last, words = None, []
        for seeds, texts in batches:
            rows = []
            for at, text in zip(seeds, texts, strict=True):
                if text != last:  # the pairs of a document follow each other
                    last, words = text, text.encode("utf-8", "surrogatepass").split()
                low = max(0, int(at.min()) - REACH)
                high = int(at.max()) + SEED_WORDS + REACH
                part = b" ".join(words[low:high]).decode("utf-8", "surrogatepass")
                rows.append((part, low, low > 0, high < len(words)))
            yield pd.DataFrame(rows, columns=[f.split()[0] for f in _STRETCH.split(", ")])

    return stretch


def _at_edge(paths: list[list[Run]], size: int, side: int, before: bool, after: bool) -> bool:
    """Whether an alignment could look beyond a stretch of ``size`` words that ends inside its text."""
    seen = MAX_SKIP + RESUME_WORDS
    return any(
        (before and runs[0][side] < seen) or (after and runs[-1][side] + runs[-1][2] + seen > size)
        for runs in paths
    )


def _aligned():
    @F.pandas_udf(f"passages {_PASSAGES}, cut boolean")
    def aligned(
        batches: Iterator[tuple[pd.Series, pd.Series, pd.DataFrame, pd.DataFrame]],
    ) -> Iterator[pd.DataFrame]:
        known = WordHashes()
        names = [field.split()[0] for field in _PASSAGE.split(", ")]
        for here, there, ones, others in batches:
            out = []
            sides = (frame.itertuples(index=False, name=None) for frame in (ones, others))
            for a, b, one, other in zip(here, there, *sides, strict=True):
                (text, low, *ends), (other_text, other_low, *other_ends) = one, other
                words, other_words = word_hashes(text, known), word_hashes(other_text, known)
                seeds = zip((a - low).tolist(), (b - other_low).tolist(), strict=True)
                paths: list[list[Run]] = []
                found = align(words, other_words, chain_seeds(list(seeds)), paths)
                cut = _at_edge(paths, len(words), 0, *ends) or _at_edge(
                    paths, len(other_words), 1, *other_ends
                )
                moved = [
                    (s + low, e + low, t + other_low, f + other_low, same)
                    for s, e, t, f, same in found
                ]
                out.append(([dict(zip(names, p, strict=True)) for p in moved], cut))
            yield pd.DataFrame(out, columns=["passages", "cut"])

    return aligned


def _first_holders(sampled: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The smallest document of each seed that several have, and the common ones of these seeds.

    A common seed is in more than one of `COMMON_SHARE` rows, so there are fewer than that.
    """
    first = materialise(
        sampled.groupBy("seed")
        .agg(
            F.min(F.struct("id", "at")).alias("least"),
            F.max("id").alias("last"),
            F.count("*").alias("n"),
        )
        .where("least.id < last")
        .select("seed", F.col("least.id").alias("other"), F.col("least.at").alias("there"), "n"),
        "first-holders",
    )
    common = first.where(F.col("n") > sampled.count() / COMMON_SHARE).select("seed")
    return first.drop("n"), common


def _by_seed(sampled: DataFrame, table: DataFrame, common: DataFrame) -> DataFrame:
    """``sampled`` joined with ``table`` by seed; rows of common seeds stay where they are."""
    common = F.broadcast(common)
    rare = sampled.join(common, "seed", "left_anti").join(table, "seed")
    return rare.unionByName(
        sampled.join(F.broadcast(table.join(common, "seed", "left_semi")), "seed")
    )


def _linked(sampled: DataFrame, first: DataFrame, common: DataFrame) -> DataFrame:
    """Pairs of a document and the smallest one that shares a seed, with all such seeds."""
    return (
        _by_seed(sampled, first, common)
        .where(F.col("id") != F.col("other"))
        .groupBy("id", "other")
        .agg(F.collect_list(F.struct("at", "there", "seed")).alias("m"))
    )


def _places() -> Column:
    """The places of a pair's seeds in both texts, without the seeds."""
    return F.struct(F.col("m.at").alias("at"), F.col("m.there").alias("there"))


def _compared(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """Passages ``p`` of the pairs ``id`` and ``other``.

    Only the words around the seeds of a pair are moved. Where an alignment
    reaches their edge, the pair is compared again with both whole texts.
    """
    others = texts.toDF("other", "other_body")

    def whole(text: str) -> Column:
        no = F.lit(False)
        return F.struct(
            F.col(text).alias("words"), F.lit(0).alias("first"), no.alias("before"), no.alias("after")
        )

    def compared(chosen: DataFrame, one: Column, other: Column) -> DataFrame:
        # The stretch of one text is cut before the pair moves on to the other's.
        return (
            chosen.join(texts, "id")
            .select("id", "other", "m", one.alias("one"))
            .join(others, "other")
            .select("id", "other", "m", "one", other.alias("two"))
            .select("id", "other", _aligned()("m.at", "m.there", "one", "two").alias("r"))
            .select("id", "other", "r.*")
        )

    near = materialise(
        compared(pairs, _stretch()("m.at", "body"), _stretch()("m.there", "other_body")),
        "near-seeds",
    )
    again = pairs.join(near.where("cut").select("id", "other"), ["id", "other"], "left_semi")
    found = near.where("not cut").unionByName(compared(again, whole("body"), whole("other_body")))
    return found.select("id", "other", F.explode("passages").alias("p"))


def repeated_passages(
    documents: DataFrame, *, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Passages of `MIN_WORDS` words or more that an earlier document has too.

    Returns one row per passage: the key, ``start`` and ``end`` (word numbers,
    end exclusive), ``other`` (the smallest key that shares the seed or run),
    ``other_start``, ``other_end`` and ``identity``, the share of equal words.
    ``key`` must be an integer column.

    - Null texts and texts of fewer than `SEED_WORDS` words have no passage.
    - Rows with a null key are skipped. Rows that share a key are one document
      with several texts, never compared with each other.
    - Repeats inside one document are not reported.
    - An edited passage without `MIN_WORDS` equal words in a row is missed if
      fragments in earlier documents hold all its seeds.
    - Other columns are ignored; an empty table gives an empty result.
    """
    rows = documents.select(F.col(key).cast("long").alias("id"), F.col(text).alias("body")).where(
        F.col("id").isNotNull() & F.col("body").isNotNull()
    )
    sampled = materialise(
        rows.select("id", _seeds()("body").alias("s"))
        .select("id", F.explode(F.arrays_zip("s.seeds", "s.at")).alias("s"))
        .select("id", F.col("s.seeds").alias("seed"), F.col("s.at").alias("at")),
        "seeds",
    )
    first, common = _first_holders(sampled)
    pairs = materialise(_linked(sampled, first, common), "passage-pairs")
    with bucketed(rows.dropDuplicates(["id"]), "id") as texts:
        places = pairs.withColumn("m", _places())
        found = materialise(_compared(texts, places), "passages")
        links = _links_of_runs(texts, sampled, common, pairs, found)
        more = _compared(texts, materialise(links, "run-pairs"))
        more = materialise(more.join(found, ["id", "other", "p"], "left_anti"), "more-passages")
    return found.unionByName(more).select(
        F.col("id").alias(key), "p.start", "p.end", "other", "p.other_start", "p.other_end",
        "p.identity",
    )


def _links_of_runs(
    texts: DataFrame, sampled: DataFrame, common: DataFrame, pairs: DataFrame, found: DataFrame
) -> DataFrame:
    """Pairs that share a run of `MIN_WORDS` words which no passage in ``found`` explains.

    Fragments in earlier documents can take all seeds of a longer passage. Where
    seeds are left unexplained, whole runs link documents: whoever has one has a
    passage.
    """
    nothing = F.lit(None).cast("int")
    loose = (
        pairs.select("id", F.col("m.at").alias("at"), nothing.alias("start"), nothing.alias("end"))
        .unionByName(
            found.select("id", F.lit(None).cast("array<int>").alias("at"), "p.start", "p.end")
        )
        .groupBy("id")
        .agg(
            F.flatten(F.collect_list("at")).alias("at"),
            F.collect_list("start").alias("start"),
            F.collect_list("end").alias("end"),
        )
        .select("id", F.explode(_unexplained("at", "start", "end")).alias("at"))
    )
    shared = pairs.select("id", F.inline("m")).select("id", "at", "seed")
    seeds = materialise(
        shared.join(materialise(loose, "loose-seeds"), ["id", "at"]).select("seed").distinct(),
        "open-seeds",
    )
    holders = materialise(
        _by_seed(sampled, seeds, common).groupBy("id").agg(F.collect_list("at").alias("at")),
        "seed-holders",
    )
    runs = materialise(
        holders.join(texts, "id")
        .select("id", _full_runs()("at", "body").alias("s"))
        .select("id", F.explode(F.arrays_zip("s.runs", "s.at")).alias("s"))
        .select("id", F.col("s.runs").alias("seed"), F.col("s.at").alias("at")),
        "full-runs",
    )
    covered = found.groupBy("id").agg(F.collect_list("p").alias("p"))
    return (
        materialise(_linked(runs, *_first_holders(runs)), "run-links")
        .join(covered, "id", "left")
        .withColumn(
            "m",
            F.filter(
                "m",
                lambda m: ~F.exists(
                    F.coalesce("p", F.array().cast(covered.schema["p"].dataType)),
                    lambda p: (p["start"] <= m["at"]) & (m["at"] + MIN_WORDS <= p["end"]),
                ),
            ),
        )
        .where(F.size("m") > 0)
        .select("id", "other", _places().alias("m"))
    )
