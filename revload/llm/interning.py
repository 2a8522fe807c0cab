"""An open-addressed table in NumPy that interns the word runs of a batch of texts."""

from __future__ import annotations

from zlib import crc32

import numpy as np
import xxhash

#: ASCII letters in lower case; bytes that belong to no word become a space.
_FOLDED = np.array([b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)], np.uint8)
#: The five 64-bit primes of xxHash, in their order.
_P1, _P2, _P3, _P4, _P5 = (np.uint64(p) for p in (
    11400714785074694791, 14029467366897019727, 1609587929392839161, 9650029242287828579, 2870177450012600261))
#: Runs of more bytes are hashed and compared one by one.
SHORT = 31


def _turned(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))


class Words:
    """The words of several texts, one space apart in ``data``, with their places and texts."""

    def __init__(self, texts: list[str | None]) -> None:
        raw = [(t or "").encode("utf-8", "replace") for t in texts]
        # A space after each text keeps its last word apart from the next text.
        folded = _FOLDED[np.frombuffer(b" ".join([b"", *raw, b""]), np.uint8)]
        inside = folded != 32
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        starts, ends = edges[::2], edges[1::2]
        self.text = np.searchsorted(np.cumsum([1, *(len(r) + 1 for r in raw)]), starts, "right") - 1
        # Every word byte stays, and the one space behind each word; eight more bytes let any place be read as a number.
        inside[ends] = True
        self.data = np.concatenate([folded[inside], np.zeros(8, np.uint8)])
        self.end = np.cumsum(ends - starts + 1) - 1
        self.start = self.end - (ends - starts)

    def runs(self, first: int, last: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and text of the words ``first`` to ``last`` - 1, and of each with the word after it."""
        start, end, text = self.start[first:last], self.end[first:last + 1], self.text[first:last + 1]
        pairs = np.flatnonzero(text[1:] == text[:last - first][:len(text) - 1])
        return (np.concatenate([start, start[pairs]]), np.concatenate([end[:len(start)], end[pairs + 1]]),
                np.concatenate([text[:len(start)], text[pairs]]))


class SlotTable:
    """Distinct byte runs of ``data``, each in a slot with its bucket and count.

    The xxhash64 of a run says where to look for it; a slot is its own only if all bytes
    agree, else the next slot is tried. All runs take each step together. ``slot`` has the
    slot of every run, so values kept by slot can be gathered for the runs.
    """

    def __init__(self, data: np.ndarray, start: np.ndarray, end: np.ndarray, buckets: int) -> None:
        self.data, self.start, self.size = data, start, end - start
        self.eights = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
        keys = self._hashes()
        room = 1 << max(4, int(2 * len(start)).bit_length())
        owner = np.full(room, -1, np.int64)
        at = (keys & np.uint64(room - 1)).astype(np.int64)
        self.slot, open_runs = np.empty(len(start), np.int64), np.arange(len(start))
        while len(open_runs):
            free = owner[at] < 0
            owner[at[free]] = open_runs[free]  # of several runs at one free slot, the last gets it
            there = owner[at]
            mine = keys[there] == keys[open_runs]
            mine[mine] = self._equal(there[mine], open_runs[mine])
            self.slot[open_runs[mine]] = at[mine]
            open_runs, at = open_runs[~mine], (at[~mine] + 1) & (room - 1)
        self.count = np.bincount(self.slot, minlength=room)
        used = np.flatnonzero(owner >= 0)
        self.bucket, view = np.zeros(room, np.int64), memoryview(data)
        starts = start[owner[used]]
        self.bucket[used] = [crc32(view[a:b]) % buckets for a, b in zip(starts.tolist(), end[owner[used]].tolist())]

    def _hashes(self) -> np.ndarray:
        """xxhash64 of every run; runs of equal length are hashed together."""
        keys = np.empty(len(self.start), np.uint64)
        order = np.argsort(np.minimum(self.size, SHORT + 1).astype(np.uint8), kind="stable")
        sizes = np.minimum(self.size[order], SHORT + 1)
        cuts = np.flatnonzero(np.diff(sizes, prepend=-1, append=-1))
        for low, high in zip(cuts[:-1], cuts[1:]):
            these, size = order[low:high], int(sizes[low])
            if size > SHORT:
                view, ends = memoryview(self.data), self.start[these] + self.size[these]
                keys[these] = [xxhash.xxh64_intdigest(view[a:b]) for a, b in zip(self.start[these].tolist(), ends.tolist())]
                continue
            at, rest = self.start[these], size
            key = np.full(len(these), _P5 + np.uint64(size))
            while rest >= 8:
                key = _turned(key ^ (_turned(self.eights[at] * _P2, 31) * _P1), 27) * _P1 + _P4
                at, rest = at + 8, rest - 8
            if rest >= 4:
                key = _turned(key ^ ((self.eights[at] & np.uint64(0xFFFFFFFF)) * _P1), 23) * _P2 + _P3
                at, rest = at + 4, rest - 4
            for _ in range(rest):
                key = _turned(key ^ (self.data[at].astype(np.uint64) * _P5), 11) * _P1
                at = at + 1
            key = (key ^ (key >> np.uint64(33))) * _P2
            key = (key ^ (key >> np.uint64(29))) * _P3
            keys[these] = key ^ (key >> np.uint64(32))
        return keys

    def _equal(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether the bytes of the runs ``left`` and ``right`` agree, pair by pair."""
        size = self.size[left]
        same = size == self.size[right]
        a, b = self.start[left], self.start[right]
        for k in range(0, SHORT + 1, 8):
            more = np.flatnonzero(same & (size > k) & (a != b))
            unlike = self.eights[a[more] + k] ^ self.eights[b[more] + k]
            # Bytes behind the end of a run don't count; the first byte is the lowest.
            unlike <<= (np.maximum(8 - (size[more] - k), 0) * 8).astype(np.uint64)
            same[more] = unlike == 0
        for i in np.flatnonzero(same & (size > SHORT) & (a != b)):
            same[i] = np.array_equal(self.data[a[i]:a[i] + size[i]], self.data[b[i]:b[i] + size[i]])
        return same
