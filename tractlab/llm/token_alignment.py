"""Alignment of two tokenizers over a corpus.

A text is encoded twice, by a byte-level BPE and by a SentencePiece model. The
byte offsets at which tokens of both end cut the two sequences into groups that
cover the same bytes; tokens of one group are linked. How many documents link a
pair of ids says which token of one vocabulary stands for which of the other,
for instance to carry embeddings over to a new tokenizer.

Both models are read once and broadcast; their size doesn't depend on the data.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractlab.llm.storage import materialise

#: How a byte-level BPE splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pairs of ids whose counts are broadcast at most; rarer ones are joined.
FREQUENT_PAIRS = 1 << 18
#: Links of a group beyond which equal ids in it are merged before pairing.
WIDE_GROUP = 1 << 12
#: Result bytes after which a task hands over a batch.
BATCH_BYTES = 1 << 24

ALIGNED = (
    "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, "
    "groups string, pairs array<long>, times array<long>"
)
LOOKED_UP = "row long, n_best long, count_sum long, rare array<long>, rare_times array<long>"


def _byte_characters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = sorted(set(range(256)) - set(printable))
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class ByteTokenizer:
    """A byte-level BPE from the text of its JSON file; ids follow merge order."""

    def __init__(self, definition: str):
        data = json.loads(definition)
        vocabulary, special = data["model"]["vocab"], {t["content"] for t in data["added_tokens"]}
        byte_of = _byte_characters()
        ids = {
            bytes(map(byte_of.__getitem__, entry)): number
            for entry, number in vocabulary.items()
            if entry not in special
        }
        merged = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)]
                  for m in data["model"]["merges"]]
        if any(a >= b for a, b in zip(merged, merged[1:])):
            raise ValueError("the ids of this vocabulary don't follow its merges")
        self._encoding = tiktoken.Encoding(
            "byte-level", pat_str=SPLIT, mergeable_ranks=ids, special_tokens={}
        )
        self.pieces = [b""] * (max(vocabulary.values()) + 1)
        for piece, number in ids.items():
            self.pieces[number] = piece

    def encode(self, text: str) -> list[int]:
        """Ids of a space and ``text``."""
        return self._encoding.encode_ordinary(" " + text)


class PieceTokenizer:
    """A SentencePiece model from the bytes of its file; it adds the first space itself."""

    def __init__(self, definition: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=definition)
        self.pieces = [self._bytes(k) for k in range(self._model.get_piece_size())]

    def _bytes(self, number: int) -> bytes:
        piece = self._model.id_to_piece(number)
        if self._model.is_byte(number):
            return bytes([int(piece[1:-1], 16)])
        return piece.replace("▁", " ").encode()

    def encode(self, text: str) -> list[int]:
        """Ids of a space and ``text``."""
        return self._model.encode(text)


def shared_ends(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many tokens of each side lie before every offset where both end.

    Both arrays rise and have the same last offset. Where the sequences differ,
    the side that is behind advances until both end together. From there on
    ``second`` is ``first`` at a new shift of the index for as long as they run one
    to one, so ever longer slices are compared and skipped whole.
    """
    a, b, total = first.tolist(), second.tolist(), len(first)
    a.append(-1)  # the two ends differ, so no stretch runs past them
    b.append(-2)
    i = j = 0
    starts_a, starts_b, lengths = [], [], []
    while i < total:
        x, y = a[i], b[j]
        while x != y:
            if x < y:
                i += 1
                x = a[i]
            else:
                j += 1
                y = b[j]
        i += 1
        j += 1
        starts_a.append(i)
        starts_b.append(j)
        step = 1
        while a[i : i + step] == b[j : j + step]:
            i += step
            j += step
            step *= 2
        while step > 1:
            step //= 2
            if a[i : i + step] == b[j : j + step]:
                i += step
                j += step
        lengths.append(i - starts_a[-1] + 1)
    sizes = np.array(lengths)
    within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return np.repeat(starts_a, sizes) + within, np.repeat(starts_b, sizes) + within


def _linked_pairs(
    a: np.ndarray, b: np.ndarray, ends_a: np.ndarray, ends_b: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Distinct linked pairs, as ``a * 2**32 + b``, and how often each is linked."""
    sizes_a, sizes_b = np.diff(ends_a, prepend=0), np.diff(ends_b, prepend=0)
    wide = sizes_a * sizes_b > WIDE_GROUP
    found, times = [], []
    for k in np.flatnonzero(wide):
        ids_a, n_a = np.unique(a[ends_a[k] - sizes_a[k] : ends_a[k]], return_counts=True)
        ids_b, n_b = np.unique(b[ends_b[k] - sizes_b[k] : ends_b[k]], return_counts=True)
        found.append(((ids_a << 32)[:, None] + ids_b).ravel())
        times.append((n_a[:, None] * n_b).ravel())
    # Every token of A meets the tokens of B in its group, one after the other.
    partners = np.repeat(np.where(wide, 0, sizes_b), sizes_a)
    starts = np.repeat(ends_b - sizes_b, sizes_a)
    offsets = np.arange(partners.sum()) - np.repeat(np.cumsum(partners) - partners, partners)
    found.append((np.repeat(a, partners) << 32) + b[np.repeat(starts, partners) + offsets])
    times.append(np.ones(len(found[-1]), np.int64))
    pairs, where = np.unique(np.concatenate(found), return_inverse=True)
    return pairs, np.bincount(where, np.concatenate(times), len(pairs)).astype(np.int64)


class Aligner:
    """Aligns single texts under two tokenizers."""

    def __init__(self, byte_definition: str, piece_definition: bytes):
        self.a, self.b = ByteTokenizer(byte_definition), PieceTokenizer(piece_definition)
        self.lengths_a = np.array([len(p) for p in self.a.pieces])
        self.lengths_b = np.array([len(p) for p in self.b.pieces])
        # Written form of each id, followed by what comes after it in a group.
        self.written = [
            f"{number}{mark}"
            for size, marks in ((len(self.a.pieces), ",|"), (len(self.b.pieces), ",;"))
            for number in range(size)
            for mark in marks
        ]

    def __call__(self, text: str | None) -> tuple | None:
        """Counts, written groups, and linked pairs with their number of links.

        None for a null or empty text, and for one that the piece model doesn't
        give back byte by byte; a byte-level BPE always does.
        """
        if not text:
            return None
        ids_b = self.b.encode(text)
        if b"".join(map(self.b.pieces.__getitem__, ids_b)) != b" " + text.encode():
            return None
        a, b = np.array(self.a.encode(text)), np.array(ids_b)
        ends_a, ends_b = shared_ends(np.cumsum(self.lengths_a[a]), np.cumsum(self.lengths_b[b]))
        pairs, times = _linked_pairs(a, b, ends_a, ends_b)
        groups = self._written(a, b, ends_a, ends_b)
        return len(a), len(b), len(ends_a), int(times.sum()), groups, pairs, times

    def _written(self, a, b, ends_a, ends_b) -> str:
        """``a1,a2|b1;a3|b2,b3``: the ids of each group, A before B."""
        sizes_a, sizes_b = np.diff(ends_a, prepend=0), np.diff(ends_b, prepend=0)
        codes_a, codes_b = 2 * a, 2 * (b + len(self.a.pieces))
        codes_a[ends_a - 1] += 1
        codes_b[ends_b - 1] += 1
        out = np.empty(len(a) + len(b), np.int64)
        out[np.arange(len(a)) + np.repeat(ends_b - sizes_b, sizes_a)] = codes_a
        out[np.arange(len(b)) + np.repeat(ends_a, sizes_b)] = codes_b
        return "".join(map(self.written.__getitem__, out.tolist()))[:-1]


@lru_cache(maxsize=1)
def _aligner(byte_definition: str, piece_definition: bytes) -> Aligner:
    return Aligner(byte_definition, piece_definition)


def align_tokens(documents: DataFrame, byte_bpe: str, piece_model: str) -> DataFrame:
    """Token groups and linked id pairs of every document.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.
    ``byte_bpe`` and ``piece_model`` are paths on the machine that calls this.
    Returns one row per input row: ``row`` (a number of its own), ``doc_id``,
    ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``groups`` (ids as
    ``a1,a2|b1;a3|b2,b3``), and the distinct linked pairs as ``pairs``
    (A's id times 2**32 plus B's) with their number of links in ``times``.

    Null and empty texts, and texts that a tokenizer doesn't give back byte by
    byte, have zeros, no groups and no pairs. Repeated rows and null keys are
    rows like any other.
    """
    with open(byte_bpe, encoding="utf-8") as f, open(piece_model, "rb") as g:
        models = documents.sparkSession.sparkContext.broadcast((f.read(), g.read()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align = _aligner(*models.value)
        for batch in batches:
            rows: list[tuple] = []
            held = 0
            for row, doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                found = align(text) or (0, 0, 0, 0, "", [], [])
                rows.append((row, doc_id, *found))
                held += len(found[4]) + 16 * len(found[5])
                if held > BATCH_BYTES:
                    yield _batch(rows)
                    rows, held = [], 0
            if rows:
                yield _batch(rows)

    keyed = documents.select(
        F.monotonically_increasing_id().alias("row"),
        F.col("doc_id").cast("long").alias("doc_id"),
        "text",
    )
    return keyed.mapInArrow(run, ALIGNED)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64()] * 6 + [pa.string()] + [pa.list_(pa.int64())] * 2
    names = [part.split()[0] for part in ALIGNED.split(", ")]
    columns = [pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)]
    return pa.RecordBatch.from_arrays(columns, names)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``pair`` and ``documents``: how many rows of ``aligned`` link each pair of ids."""
    return (
        aligned.select(F.explode("pairs").alias("pair"))
        .groupBy("pair")
        .agg(F.count("*").alias("documents"))
    )


def _frequent_from(counts: DataFrame, most: int) -> int:
    """The smallest power of two that at most ``most`` pairs reach as their count."""
    sizes = (
        counts.groupBy(F.floor(F.log2("documents")).cast("int").alias("size"))
        .count()
        .orderBy(F.desc("size"))
        .collect()
    )
    held, least = 0, 1 << 62
    for size, pairs in sizes:
        held += pairs
        if held > most:
            break
        least = 1 << size
    return least


def _looked_up(
    batch: pa.RecordBatch, pairs: np.ndarray, documents: np.ndarray, highest: np.ndarray
) -> pa.RecordBatch:
    """Sums over the frequent pairs of each row, and its rare pairs as they are."""
    rows, lists, times_lists = batch.columns
    found, times = (x.flatten().to_numpy(zero_copy_only=False) for x in (lists, times_lists))
    ends = np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False), dtype=np.int64)
    ends = np.concatenate([[0], ends])

    def per_row(values: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(values)])[ends])

    at = np.searchsorted(pairs, found)
    known = at < len(pairs)
    known[known] = pairs[at[known]] == found[known]
    counts = np.zeros(len(found), np.int64)
    counts[known] = documents[at[known]]
    best = known & (counts == highest[found >> 32])
    rare_ends = np.concatenate([[0], np.cumsum(per_row(~known))]).astype(np.int32)
    return pa.RecordBatch.from_arrays(
        [
            rows,
            pa.array(per_row(times * best)),
            pa.array(per_row(times * counts)),
            pa.ListArray.from_arrays(rare_ends, found[~known]),
            pa.ListArray.from_arrays(rare_ends, times[~known]),
        ],
        [field.split()[0] for field in LOOKED_UP.split(", ")],
    )


def link_support(
    aligned: DataFrame, counts: DataFrame, frequent_pairs: int = FREQUENT_PAIRS
) -> DataFrame:
    """How well the corpus supports the links of each row of ``aligned``.

    ``counts`` is what ``pair_counts`` gives. Both are read several times, so
    write them first. Returns ``row``, ``n_best``, the number of links whose pair
    has the highest count of all pairs with the same id of A, and ``count_sum``,
    the sum of the counts over all links. A row without links has zeros.

    Counts of the most frequent pairs are broadcast, ``frequent_pairs`` of them at
    most, and so is the highest count of each id of A, which the vocabulary
    bounds. The remaining pairs, none of them frequent, are looked up by a join.
    """
    spark = aligned.sparkSession
    least = _frequent_from(counts, frequent_pairs)
    head = counts.where(F.col("documents") >= least).toPandas().sort_values("pair")
    highest = counts.groupBy(F.shiftright("pair", 32).alias("a")).agg(F.max("documents"))
    best = np.zeros(1, np.int64)
    if len(rows := highest.toPandas().to_numpy(np.int64)):
        best = np.zeros(rows[:, 0].max() + 1, np.int64)
        best[rows[:, 0]] = rows[:, 1]
    known = spark.sparkContext.broadcast(
        (head["pair"].to_numpy(np.int64), head["documents"].to_numpy(np.int64), best)
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _looked_up(batch, *known.value)

    looked_up = materialise(
        aligned.select("row", "pairs", "times").mapInArrow(run, LOOKED_UP), "link-support"
    )
    rare = (
        looked_up.select("row", F.explode(F.arrays_zip("rare", "rare_times")).alias("link"))
        .select("row", F.col("link.rare").alias("pair"), F.col("link.rare_times").alias("times"))
        .join(counts.where(F.col("documents") < least), "pair")
    )
    highest_of = highest.toDF("a", "highest")
    rare = rare.join(F.broadcast(highest_of), F.shiftright("pair", 32) == F.col("a"))
    sums = rare.groupBy("row").agg(
        F.sum(F.when(F.col("documents") == F.col("highest"), F.col("times"))).alias("more_best"),
        F.sum(F.col("documents") * F.col("times")).alias("more"),
    )
    return looked_up.join(sums, "row", "left").select(
        "row",
        (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more", F.lit(0))).alias("count_sum"),
    )
