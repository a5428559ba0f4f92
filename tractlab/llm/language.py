"""Language identification: multinomial naive Bayes over character n-grams.

N-grams of one to three lower-cased characters are hashed into a fixed number
of buckets, so the model is one sparse matrix of log probabilities whose size
depends on the number of languages alone. It is broadcast, and each text is scored
by multiplying it with the counts of the text's n-grams.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKET_BITS = 16
LONGEST_GRAM = 3
SMOOTHING = 0.5
#: About this many texts of each language are read to fit the model.
TEXTS_PER_LANGUAGE = 4_000
UNKNOWN = "und"

_LETTER = re.compile(r"[^\W\d_]")
_SLICE = 1 << 18
#: Languages that a task counts side by side before it hands over their counts.
_HELD_LANGUAGES = 64


def gram_buckets(text: str) -> Iterator[np.ndarray]:
    """Buckets of all n-grams of ``text``, in slices of bounded size."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    for start in range(0, len(codes), _SLICE):
        part = codes[start : start + _SLICE + LONGEST_GRAM - 1]
        grams = np.zeros(len(part), np.uint32)
        for size in range(1, LONGEST_GRAM + 1):
            # Each n-gram is counted in the slice that holds its first character.
            count = min(_SLICE, len(part) - size + 1)
            if count <= 0:
                break
            grams = (grams[: len(part) - size + 1] + part[size - 1 :]) * np.uint32(2_654_435_761)
            grams ^= grams >> np.uint32(15)
            yield (grams[:count] * np.uint32(size * 2 + 1)) >> np.uint32(32 - BUCKET_BITS)


@dataclass(frozen=True)
class LanguageModel:
    """Log probabilities of n-gram buckets, sparse over buckets and languages.

    ``base`` is the log probability of a bucket that no text of a language has.
    Buckets that some text has gain on it: those of bucket b lie at ``starts[b]``
    to ``starts[b + 1]`` in ``owners`` (language numbers) and ``gains``.
    """

    languages: tuple[str, ...]
    priors: np.ndarray
    base: np.ndarray
    starts: np.ndarray
    owners: np.ndarray
    gains: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its posterior probability.

        Null and texts without a letter are `UNKNOWN` with score 0.
        """
        if not self.languages or not text or not _LETTER.search(text):
            return UNKNOWN, 0.0
        counts = np.zeros(1 << BUCKET_BITS, np.int64)
        for buckets in gram_buckets(text):
            counts += np.bincount(buckets, minlength=len(counts))
        used = np.flatnonzero(counts)
        sizes = self.starts[used + 1] - self.starts[used]
        cells = np.arange(sizes.sum()) + np.repeat(self.starts[used] - np.cumsum(sizes) + sizes, sizes)
        gained = self.gains[cells] * np.repeat(counts[used], sizes)
        scores = self.priors + counts.sum() * self.base
        scores += np.bincount(self.owners[cells], gained, len(scores))
        best = int(scores.argmax())
        return self.languages[best], float(1 / np.exp(scores - scores[best]).sum())


def fit_language_model(
    labelled: DataFrame,
    *,
    text: str = "text",
    lang: str = "lang",
    texts_per_language: int = TEXTS_PER_LANGUAGE,
) -> LanguageModel:
    """Fit on a sample of about ``texts_per_language`` texts of each language.

    The sample is picked by a hash of the text, so it is the same in every
    run. Every label is learned, however rare. Rows with a null text or label are
    skipped. Without any labelled row the model knows no language and answers
    `UNKNOWN`.
    """
    rows = labelled.select(F.col(text).alias("body"), F.col(lang).alias("label")).where(
        F.col("body").isNotNull() & F.col("label").isNotNull()
    )
    counts = {label: n for label, n in rows.groupBy("label").count().collect()}
    languages = tuple(sorted(counts))
    share = np.array([counts[name] for name in languages], float)
    numbered = labelled.sparkSession.createDataFrame(
        [(name, k, min(1.0, texts_per_language / counts[name])) for k, name in enumerate(languages)],
        "label string, language int, share double",
    )

    def grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: dict[int, np.ndarray] = {}
        for batch in batches:
            for body, language in zip(batch["body"], batch["language"], strict=True):
                if language not in seen and len(seen) == _HELD_LANGUAGES:
                    yield _cells(seen)
                    seen.clear()
                total = seen.setdefault(language, np.zeros(1 << BUCKET_BITS, np.int64))
                for buckets in gram_buckets(body):
                    total += np.bincount(buckets, minlength=len(total))
        if seen:
            yield _cells(seen)

    sample = rows.join(F.broadcast(numbered), "label").where(
        F.pmod(F.xxhash64("body"), F.lit(1_000_000)) < 1_000_000 * F.col("share")
    )
    found = (
        sample.select("body", "language")
        .mapInPandas(grams, "language int, bucket int, n long")
        .groupBy("language", "bucket")
        .agg(F.sum("n").alias("n"))
        .toPandas()
        .sort_values("bucket")
    )
    owners, n = found["language"].to_numpy(np.int32), found["n"].to_numpy(float)
    totals = np.bincount(owners, n, len(languages)) + SMOOTHING * (1 << BUCKET_BITS)
    return LanguageModel(
        languages,
        np.log(share / share.sum()),
        np.log(SMOOTHING / totals),
        np.searchsorted(found["bucket"], np.arange((1 << BUCKET_BITS) + 1)),
        owners,
        np.log(n / SMOOTHING + 1).astype(np.float32),
    )


def _cells(seen: dict[int, np.ndarray]) -> pd.DataFrame:
    """One row for each language and bucket that is not empty."""
    parts = [(k, np.flatnonzero(total)) for k, total in seen.items()]
    return pd.concat(
        pd.DataFrame({"language": k, "bucket": used, "n": seen[k][used]}) for k, used in parts
    )


def language_of(text: Column, model: LanguageModel, labelled: DataFrame) -> Column:
    """A struct of ``lang_pred`` and ``score`` for each whole text.

    Null and texts without a letter are `UNKNOWN` with score 0. The model is
    broadcast through the session of ``labelled``.
    """
    shared = labelled.sparkSession.sparkContext.broadcast(model)

    def predicted(texts: pd.Series) -> pd.DataFrame:
        rows = [shared.value.predict(t) for t in texts]
        return pd.DataFrame(rows, columns=["lang_pred", "score"])

    return F.pandas_udf(predicted, "lang_pred string, score double")(text)
