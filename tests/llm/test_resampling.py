"""Importance resampling against a plain version. All texts are made up."""

import math
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest
import xxhash

from revload.llm import resampling
from revload.llm.interning import SlotTable, Words

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ODD = ["Hello, World hello WORLD", None, "", "é Über x", "a" * 50 + " b " + "a" * 50, "!!", "one", " lead  trail ", "日本語のテキスト、長い" * 9,
       "[Z]@`{9}/:"]


def features(text):
    words = WORD.findall(re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
    return words + [b" ".join(pair) for pair in zip(words, words[1:])]


@pytest.mark.parametrize("at_once", [1, 3, 1 << 17])
def test_every_run_is_interned_once(monkeypatch, at_once):
    monkeypatch.setattr(resampling, "WORDS_AT_ONCE", at_once)
    found = [Counter() for _ in ODD]
    for table, texts in resampling._tables(ODD, 100):
        runs = [table.data[s:s + n].tobytes() for s, n in zip(table.start, table.size)]
        assert [int(k) for k in table._hashes()] == [xxhash.xxh64_intdigest(r) for r in runs]
        assert [table.bucket[s] for s in table.slot] == [crc32(r) % 100 for r in runs]
        assert len(set(table.slot)) == len(set(runs)) and all(table.count[s] == runs.count(r) for r, s in zip(runs, table.slot))
        for text, run in zip(texts, runs):
            found[text][run] += 1
    assert found == [Counter(features(t)) for t in ODD]


def test_equal_keys_with_other_bytes_stay_apart(monkeypatch):
    monkeypatch.setattr(SlotTable, "_hashes", lambda self: np.zeros(len(self.start), np.uint64))
    words = Words(["b a b aa a"])
    table = SlotTable(words.data, *words.runs(0, 5)[:2], 10)
    assert len(set(table.slot)) == 7 and sorted(table.count[table.count > 0]) == [1, 1, 1, 1, 1, 2, 2]


def expected(rows, target, percent, least):
    s, t = (np.bincount([crc32(f) % 10_000 for text in texts for f in features(text)], minlength=10_000) for texts in ([r[1] for r in rows], target))
    gain = [math.floor(1000 * math.log((b + 1) * (s.sum() + 10_000) / ((a + 1) * (t.sum() + 10_000)))) for a, b in zip(s, t)]
    result = []
    for doc_id, text in rows:
        found = features(text)
        weight = sum(gain[crc32(f) % 10_000] for f in found) // max(1, len(found))
        h = int(sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        result.append((doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))))
    able = sorted((r for r in result if (r[1] + 1) // 2 >= least), key=lambda r: (-r[3], r[0]))
    rank = {r[0]: k + 1 for k, r in enumerate(able[:percent * len(able) // 100])}
    return sorted((*r, rank.get(r[0])) for r in result)


def test_equals_plain_version(spark, documents):
    rng = np.random.default_rng(1)
    text = lambda n, words: " ".join(f"w{int(w)}" for w in rng.integers(0, words, n))
    rows = [(i, text(int(rng.integers(0, 60)), 40 if i % 3 else 9)) for i in range(400)] + [(1000 + i, t) for i, t in enumerate(ODD)]
    target = [text(30, 9) for _ in range(20)] + [None]
    goal = spark.createDataFrame([(str(i), t) for i, t in enumerate(target)], "item_id string, text string")
    got = resampling.resample(documents(rows), goal).select("doc_id", "n_features", "weight", "score", "rank").collect()
    want = expected(rows, target, 25, 20)
    assert sorted(map(tuple, got)) == want
    # What resembles the target is drawn more often.
    drawn = [r[0] for r in want if r[4]]
    assert sum(i % 3 == 0 for i in drawn) > len(drawn) / 2


def test_odd_tables(spark, documents):
    goal = spark.createDataFrame([("1", "a b")], "item_id string, text string")
    assert resampling.resample(documents([]), goal).count() == 0
    long = " ".join(["word"] * 50)
    got = resampling.resample(documents([(5, long)] * 4 + [(None, long), (6, None)]), goal.limit(0), percent=60).collect()
    assert len(got) == 6 and sorted(r["rank"] for r in got if r["rank"]) == [1, 2, 3]
    clashing = documents([(1, long)]).selectExpr("*", "1 rank", "2 score", "3 weight", "4 level")
    assert resampling.resample(clashing, goal).count() == 1
