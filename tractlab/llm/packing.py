"""Best-fit packing of documents into training sequences, with conflicts.

A bin is one training sequence of at most `CAPACITY` words. It never holds two
copies or near copies of one text or two members of one cluster, nor more than
`PER_SOURCE` pieces of one source. Documents are placed longest first, each into
the fullest bin that has room and no conflict.
"""

from __future__ import annotations

import re
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractlab.llm.near_groups import near_groups
from tractlab.llm.words import WordHashes

CAPACITY = 2048
PER_SOURCE = 8
#: Documents packed together; bounds memory and the search for a bin.
BATCH = 4096
_WORD = re.compile(r"[^\x20\x09-\x0D]+")

PACKED = (
    "bin_id long, n_words int, doc_ids array<long>, piece_nos array<int>, "
    "piece_words array<int>, texts array<string>"
)


def cut(text: str, capacity: int) -> list[tuple[str, int]]:
    """Pieces of at most ``capacity`` words and their word counts.

    Joined together the pieces are the text: blanks go with the word before
    them, leading blanks with the first.
    """
    count = len(text.encode("utf-8", "surrogatepass").split())
    if count <= capacity:
        return [(text, count)]
    starts = [m.start() for k, m in enumerate(_WORD.finditer(text)) if k % capacity == 0]
    starts[0] = 0
    ends = [*starts[1:], len(text)]
    sizes = [min(capacity, count - k * capacity) for k in range(len(starts))]
    return [(text[a:b], n) for a, b, n in zip(starts, ends, sizes, strict=True)]


class Bins:
    """Open bins in order of residual room, with bitmaps of what they hold."""

    def __init__(self, capacity: int, per_source: int):
        self.capacity, self.per_source = capacity, per_source
        self.by_room: list[tuple[int, int]] = []
        self.held: list[list] = []
        self.copies: list[int] = []
        #: For each bin, level k: sources of which it holds more than k pieces.
        self.sources: list[list[int]] = []

    def place(self, piece, size: int, copy_bits: int, source_bit: int) -> int:
        """Put ``piece`` into the tightest compatible bin; a new one if none is."""
        at = bisect_left(self.by_room, (size, -1))
        while at < len(self.by_room):
            room, chosen = self.by_room[at]
            if not (self.copies[chosen] & copy_bits or self.sources[chosen][-1] & source_bit):
                del self.by_room[at]
                break
            at += 1
        else:
            room, chosen = self.capacity, len(self.held)
            self.held.append([])
            self.copies.append(0)
            self.sources.append([0] * self.per_source)
        self.held[chosen].append(piece)
        self.copies[chosen] |= copy_bits
        for level, bits in enumerate(self.sources[chosen]):
            if not bits & source_bit:
                self.sources[chosen][level] |= source_bit
                break
        if room > size:
            insort(self.by_room, (room - size, chosen))
        return chosen


def _bits(values: list, least: int) -> dict:
    """A bit for each value that occurs more than ``least`` times."""
    common = [v for v, n in Counter(values).items() if v is not None and n > least]
    return {v: 1 << k for k, v in enumerate(common)}


def pack(
    rows: list[tuple], capacity: int, per_source: int, known: WordHashes | None = None
) -> list[list[tuple]]:
    """Bins of pieces ``(key, piece number, words, text)`` of ``(key, text, source, cluster)`` rows."""
    groups = near_groups([row[1] for row in rows], known or WordHashes())
    members = Counter(groups)
    pieces = []
    for (key, text, source, cluster), group in zip(rows, groups, strict=True):
        near = ("near", group) if members[group] > 1 else None
        chosen = None if cluster is None else ("cluster", cluster)
        for number, (part, size) in enumerate(cut(text, capacity)):
            copy = xxhash.xxh3_128_intdigest(part.encode("utf-8", "surrogatepass"))
            pieces.append((size, key, number, part, source, (copy, near, chosen)))
    pieces.sort(key=lambda p: -p[0])
    copy_bits = _bits([value for p in pieces for value in p[5]], 1)
    source_bits = _bits([p[4] for p in pieces], per_source)
    bins = Bins(capacity, per_source)
    for size, key, number, part, source, alike in pieces:
        bits = 0
        for value in alike:
            bits |= copy_bits.get(value, 0)
        bins.place((key, number, size, part), size, bits, source_bits.get(source, 0))
    return bins.held


def pack_documents(
    documents: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    cluster: str | None = None,
    capacity: int = CAPACITY,
    per_source: int = PER_SOURCE,
) -> DataFrame:
    """One row per training sequence of at most ``capacity`` words.

    Returns ``bin_id``, ``n_words`` and, for the pieces in their order,
    ``doc_ids``, ``piece_nos``, ``piece_words`` and ``texts``. Documents over
    ``capacity`` words are cut; their pieces joined by number give the text.

    Each partition is packed by itself, `BATCH` documents at a time, so
    nothing is shuffled and no source or group of copies meets in one task.
    Near copies (`near_groups`) never share a sequence, nor do documents with the
    same value in the column ``cluster``, if one is named.

    - Null texts count as empty. Texts without words take no room but keep
      their place in some bin, so every document is in the result.
    - A null source or cluster conflicts with nothing; a null key is kept as null.
    - Repeated rows are copies and go to different bins.
    - Other columns are ignored; an empty table gives an empty result.
    """

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        next_bin = TaskContext.get().partitionId() << 40
        known = WordHashes()
        for batch in batches:
            for start in range(0, len(batch), BATCH):
                part = batch.iloc[start : start + BATCH]
                keys = part["id"].astype(object).where(part["id"].notna(), None)
                groups = part["cluster"].astype(object).where(part["cluster"].notna(), None)
                rows = zip(keys, part["body"], part["origin"], groups, strict=True)
                bins = pack(list(rows), capacity, per_source, known)
                yield pd.DataFrame(
                    [
                        (
                            next_bin + n,
                            sum(p[2] for p in held),
                            [None if p[0] is None else int(p[0]) for p in held],
                            *([p[k] for p in held] for k in (1, 2, 3)),
                        )
                        for n, held in enumerate(bins)
                    ],
                    columns=[field.split()[0] for field in PACKED.split(", ")],
                )
                next_bin += len(bins)

    return documents.select(
        F.col(key).cast("long").alias("id"),
        F.coalesce(F.col(text), F.lit("")).alias("body"),
        F.col(source).cast("string").alias("origin"),
        (F.col(cluster) if cluster else F.lit(None)).cast("string").alias("cluster"),
    ).mapInPandas(packed, PACKED)
