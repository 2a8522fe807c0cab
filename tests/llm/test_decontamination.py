import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from revload.llm.decontamination import contamination, index_benchmark, proximity


def brute_force(docs, benchmark, length=10):
    """Looks up every window of every item in every document."""
    cut = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = [(str(i), w[s:s + length]) for i, t in benchmark for w in [cut(t)] if w for s in range(max(1, len(w) - length + 1))]
    rows = []
    for doc_id, text in docs:
        words, hit, items = cut(text), set(), set()
        for item, window in windows:
            for s in range(len(words) - len(window) + 1):
                if words[s:s + len(window)] == window:
                    hit |= set(range(s, s + len(window)))
                    items.add(item)
        rows.append((doc_id, len(words), len(hit), len(items), sorted(items), bool(hit)))
    return rows


@pytest.mark.parametrize("seed", range(3))
def test_equals_brute_force(spark, documents, seed):
    """Made-up texts over few words, so that phrases repeat, overlap and nearly match."""
    rng = random.Random(seed)
    text = lambda n: "".join(rng.choice(["Der", "der", "x1", "É", "é", "und", "a"]) + rng.choice([" ", ", ", "\n", "__"]) for _ in range(n))
    items = [(i, text(rng.choice([1, 2, 3, 9, 10, 11, 14]))) for i in range(10)] + [(10, None), (11, "..."), (3, "x1 x1 x1 x1 x1")]
    docs = [(i, text(rng.choice([0, 3, 60]))) for i in range(25)]
    docs += [(100 + i, f"Oh {items[i][1]} {items[i + 1][1]}") for i in range(9)] + [(7, "other der"), (200, None), (201, ""), (202, "a " * 3000)]
    docs += docs[-6:-3] * 2 + [(None, "der a")]
    got = contamination(documents(docs).withColumn("n_words", F.lit("old")).withColumn("pos", F.lit(0)),
                        spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(repr, (tuple(r) for r in got.drop("mark").collect()))) == sorted(map(repr, brute_force(docs, items)))


def test_empty_tables(spark, documents):
    items = spark.createDataFrame([], "item_id long, text string")
    assert contamination(documents([]), items).count() == 0
    assert [r.n_hit for r in contamination(documents([(1, "a b")]), items).collect()] == [0]


def test_changed_passages_are_found_by_proximity(spark, documents):
    """Made-up words; every ten-word run of the passage has an inserted or replaced word."""
    item = [f"q{i}" for i in range(40)]
    replaced = [f"new{i}" if i % 8 == 5 else w for i, w in enumerate(item)]
    inserted = [x for i, w in enumerate(item) for x in ([w, f"more{i}"] if i % 8 == 5 else [w])]
    docs = documents([(1, "a b " + " ".join(replaced)), (2, "c " + " ".join(inserted)), (3, " d e f ".join(item)), (None, "q1 q2")])
    items = spark.createDataFrame([(5, " ".join(item))], "item_id long, text string")
    indexed = index_benchmark(docs, items)
    assert not any(r.contaminated for r in contamination(docs, items, indexed=indexed).collect())
    assert {(r.doc_id, r.item_id) for r in proximity(docs, items, indexed=indexed).collect()} == {(1, "5"), (2, "5")}


def test_proximity_equals_brute_force(spark, documents):
    """Made-up texts over few words."""
    rng = random.Random(4)
    text = lambda n: " ".join(rng.choice("abcdefghijklmnopq") for _ in range(n))
    items, docs = [(i, text(rng.choice([1, 2, 5, 10, 13]))) for i in range(12)], [(i, text(rng.choice([0, 4, 50]))) for i in range(30)]
    docs += docs[:3]
    want = set()
    for doc_id, words in ((d, t.split()) for d, t in docs):
        for item, run in ((str(i), t.split()[s:s + 10]) for i, t in items for s in range(max(1, len(t.split()) - 9))):
            spans = (Counter(words[s:s + len(run) + 3]) for s in range(len(words)))
            if any((span & Counter(run)).total() >= math.ceil(0.8 * len(run)) for span in spans):
                want.add((doc_id, item))
    got = proximity(documents(docs), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in got} == want
