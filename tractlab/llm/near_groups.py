"""Near copies among a few thousand texts that one task holds."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from tractlab.llm.words import WordHashes, shingle_set

SHINGLE_WORDS = 5
MIN_PERCENT = 80


def near_groups(texts: Sequence[str], known: WordHashes) -> list[int]:
    """A group number for each text; texts that are near copies share one.

    Two texts are near copies if they share `MIN_PERCENT` of their distinct
    shingles of `SHINGLE_WORDS` words. With shingles ordered from rare to common,
    such texts have one in common among the first fifth of each, so only texts
    that meet there are compared. Texts of one group aren't compared again. A text
    without words is a group of its own.
    """
    sets = [shingle_set(text, SHINGLE_WORDS, known) for text in texts]
    sizes = np.array([len(s) for s in sets])
    group = list(range(len(sets)))
    if not sizes.sum():
        return group

    def root(k: int) -> int:
        while group[k] != k:
            group[k] = group[group[k]]
            k = group[k]
        return k

    shingle, holder = _rare_shingles(sets, sizes)
    compared: set[tuple[int, int]] = set()
    for holders in np.split(holder, np.flatnonzero(np.diff(shingle)) + 1):
        if len(holders) < 2:
            continue
        # Texts met so far under this shingle, by the group they were in.
        met: dict[int, list[int]] = {}
        for k in holders.tolist():
            for other, members in list(met.items()):
                for member in members:
                    if root(k) == root(member):
                        break
                    pair = (member, k)
                    if pair not in compared:
                        compared.add(pair)
                        if _alike(sets[k], sets[member]):
                            group[root(k)] = root(member)
                            break
            met.setdefault(root(k), []).append(k)
    return [root(k) for k in range(len(sets))]


def _rare_shingles(sets: list[np.ndarray], sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rarest fifth of each text's shingles and whose they are, in order of shingles.

    Arrays over all shingles are let go as soon as possible, since they outweigh the texts.
    """
    _, ordered, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(count), np.int64)
    rank[np.argsort(count, kind="stable")] = np.arange(len(count))
    del count
    ordered = rank[ordered]
    del rank
    ordered += np.repeat(np.arange(len(sets)) << 40, sizes)
    ordered.sort()
    kept = sizes - -(-MIN_PERCENT * sizes // 100) + (sizes > 0)
    starts = np.cumsum(sizes) - sizes
    place = np.arange(kept.sum()) + np.repeat(starts - np.cumsum(kept) + kept, kept)
    first = ordered[place]
    del ordered, place
    shingle, holder = first & ((1 << 40) - 1), first >> 40
    by_shingle = np.argsort(shingle, kind="stable")
    return shingle[by_shingle], holder[by_shingle]


def _alike(one: np.ndarray, other: np.ndarray) -> bool:
    small, large = sorted((len(one), len(other)))
    if 100 * small < MIN_PERCENT * large:
        return False
    common = len(np.intersect1d(one, other, assume_unique=True))
    return 100 * common >= MIN_PERCENT * (small + large - common)
