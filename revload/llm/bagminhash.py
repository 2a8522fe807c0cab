"""BagMinHash signatures: minimum hashes of weighted sets.

Every element of a bag owns a stream of random points in time, the same in
every text. Its weight decides which of them count: weights are cut into
dyadic levels (0, 1], (1, 2], (2, 4] ..., each level has a Poisson process of
its own whose rate is its length, and in the highest level only points up to the
weight count. Each point falls on one of the signature's places, which keeps its
earliest point. Two texts then agree in a place with probability equal to their
weighted Jaccard similarity. A text is done once no later point can change it.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import xxhash

SHINGLE = 5
_WORD = re.compile(r"\S+")
_STEP = 0x9E3779B97F4A7C15


def shingle_bag(text: str) -> Counter:
    """The runs of five words with their counts; a shorter text is one run."""
    words = _WORD.findall(text)
    if not words:
        return Counter()
    return Counter(zip(*(words[k:] for k in range(SHINGLE)))) if len(words) >= SHINGLE else Counter([tuple(words)])


def similarity(a: Counter, b: Counter) -> float:
    """Weighted Jaccard similarity of two bags; 1 for two empty ones."""
    shared = sum(min(n, b[s]) for s, n in a.items() if s in b)
    total = a.total() + b.total() - shared
    return shared / total if total else 1.0


def _mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit numbers (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _unit(x: np.ndarray) -> np.ndarray:
    return ((x >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0 ** 53


def weighted_shingles(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, hash and count of every distinct shingle of ``texts``."""
    hashes: dict[str, int] = {}
    owners, runs = [], []
    for at, text in enumerate(texts):
        words = _WORD.findall(text)
        if not words:
            continue
        for word in set(words).difference(hashes):
            hashes[word] = xxhash.xxh64_intdigest(word)
        series = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
        width = min(SHINGLE, len(words))
        run = np.zeros(len(words) - width + 1, np.uint64)
        for k in range(width):
            run = run * np.uint64(_STEP) + series[k:k + len(run)]
        runs.append(_mix(run))
        owners.append(np.full(len(run), at, np.int64))
    if not runs:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
    owner, run = np.concatenate(owners), np.concatenate(runs)
    order = np.lexsort((run, owner))
    owner, run = owner[order], run[order]
    first = np.flatnonzero(np.r_[True, (owner[1:] != owner[:-1]) | (run[1:] != run[:-1])])
    return owner[first], run[first], np.diff(np.r_[first, len(run)])


def signatures(texts: list[str], places: int) -> np.ndarray:
    """A row of ``places`` 32-bit numbers per text; zeros for a text without words."""
    owner, element, weight = weighted_shingles(texts)
    earliest = np.full((len(texts), places), np.inf)
    # One stream for each element and dyadic level below its weight.
    streams = [(owner, element, np.zeros(len(owner)), np.ones(len(owner)), weight)]
    low = 1
    while (above := weight > low).any():
        streams.append((owner[above], _mix(element[above] + np.uint64(low)), np.full(above.sum(), float(low)),
                        np.full(above.sum(), float(low)), weight[above]))
        low *= 2
    text, stream, base, length, top = (np.concatenate(c) for c in zip(*streams))
    time, step = np.zeros(len(text)), 0
    while len(text):
        step = (step + _STEP) % 2 ** 64
        drawn = _mix(stream + np.uint64(step))
        time = time - np.log(_unit(drawn)) / length
        place = (_mix(drawn + np.uint64(1)) % np.uint64(places)).astype(np.int64)
        counts = base + length * _unit(_mix(drawn + np.uint64(2))) <= top
        np.minimum.at(earliest.reshape(-1), text[counts] * places + place[counts], time[counts])
        alive = time < earliest.max(axis=1)[text]
        text, stream, base, length, top, time = (c[alive] for c in (text, stream, base, length, top, time))
    # Single precision hides last-bit differences between processors.
    return np.where(np.isinf(earliest), 0, earliest).astype(np.float32).view(np.int32)
