"""Quality rules: repetition counts and compression bands.

Text that compresses far better than prose of its length repeats itself; text
that hardly compresses is encoded or random data. Both are read off the ratio
of raw to Zstandard-compressed size, over the whole text and over fixed
chunks, against limits that depend on the length.
"""

from __future__ import annotations

from collections import Counter
from typing import NamedTuple

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Band(NamedTuple):
    """Allowed ratios for texts of at least ``min_bytes`` UTF-8 bytes."""

    min_bytes: int
    lowest: float
    highest: float


#: Short texts compress little whatever they say, so the lower limit starts
#: at 500 bytes; the longer a text, the more ordinary prose repeats itself.
BANDS = (
    Band(0, 0.0, 3.0),
    Band(500, 1.15, 3.0),
    Band(2_000, 1.35, 4.0),
    Band(16_000, 1.45, 5.0),
)
CHUNK_BYTES = 4096
#: A text fails when more than this share of its chunks is out of band.
BAD_CHUNK_SHARE = 0.2
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW_WORDS = 5
SYMBOLS = "#*$%&|<>"

RESULT = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, ratio double, bad_chunk_share double"
)


def out_of_band(size: int, ratio: float, bands: tuple[Band, ...] = BANDS) -> bool:
    """Whether ``ratio`` lies outside the limits for texts of ``size`` bytes."""
    band = max((b for b in bands if b.min_bytes <= size), key=lambda b: b.min_bytes)
    return not band.lowest <= ratio <= band.highest


def repeated_words(words: list, window: int = WINDOW_WORDS) -> int:
    """Words inside ``window``-word windows that occur twice or more."""
    windows = list(zip(*(words[k:] for k in range(window)), strict=False))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    covered = reached = 0
    for start, found in enumerate(windows):
        if counts[found] > 1:
            covered += start + window - max(reached, start)
            reached = start + window
    return covered


def duplicate_lines(raw: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in raw.split(b"\n") if line.split()]
    return len(lines) - len(set(lines))


def _judge(text: str | None, compress) -> tuple:
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.split()
    joined = b"".join(words)
    n_words = len(words)
    chars = len(joined.decode("utf-8", "surrogatepass"))
    symbols = sum(raw.count(s) for s in SYMBOLS.encode())
    repeated = repeated_words(words)
    failed = n_words < MIN_WORDS or 100 * repeated > MAX_REPEATED_PERCENT * n_words
    if not raw:
        return n_words, chars, symbols, 0, repeated, failed, False, None, None
    ratio = len(raw) / len(compress(raw))
    chunks = [raw[k : k + CHUNK_BYTES] for k in range(0, len(raw), CHUNK_BYTES)]
    if len(chunks) == 1:
        bad = float(out_of_band(len(raw), ratio))
    else:
        bad = sum(out_of_band(len(c), len(c) / len(compress(c))) for c in chunks) / len(chunks)
    kept = not failed and not out_of_band(len(raw), ratio) and bad <= BAD_CHUNK_SHARE
    return n_words, chars, symbols, duplicate_lines(raw), repeated, failed, kept, ratio, bad


def _judged(texts: pd.Series) -> pd.DataFrame:
    compress = zstandard.ZstdCompressor(level=3).compress
    names = [field.split()[0] for field in RESULT.split(", ")]
    return pd.DataFrame([_judge(text, compress) for text in texts], columns=names)


def quality_verdict(text: Column) -> Column:
    """A struct of counts, ratios and the verdict ``kept`` for each text.

    Null and empty texts have no words, so they fail with null ratios. Every
    text is read whole and judged by itself; rows never meet, so repeated
    rows get equal verdicts and no row is shuffled.
    """
    return F.pandas_udf(_judged, RESULT)(text)


def quality_report(documents: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its key and the fields of `quality_verdict`.

    Other columns are not read, whatever their names. An empty table gives an
    empty report.
    """
    return documents.select(key, quality_verdict(F.col(text)).alias("q")).select(key, "q.*")


def keep_good(documents: DataFrame, *, text: str = "text") -> DataFrame:
    """The documents that pass the quality rules, with all their columns."""
    return documents.where(quality_verdict(F.col(text))["kept"])
