import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from revload.llm import near_duplicates as module
from revload.llm.bagminhash import shingle_bag, signatures, similarity
from revload.llm.near_duplicates import near_duplicates


@pytest.mark.parametrize("edits", [3, 15, 60])
def test_signatures_estimate_weighted_similarity(edits):
    rng = random.Random(edits)
    words = [str(i) for i in range(200)] + [str(i) for i in range(60)] * 5
    changed = list(words)
    for i in rng.sample(range(len(words)), edits):
        changed[i] = f"x{i}"
    a, b = " ".join(words), " ".join(changed)
    left, right = signatures([a, b], 20_000)
    assert abs(np.mean(left == right) - similarity(shingle_bag(a), shingle_bag(b))) < 0.015
    # A text's signature doesn't depend on what it is signed with.
    assert (signatures([b], 64) == signatures(["", a, b], 64)[2]).all()


def classes_by_brute_force(rows):
    """Compares all texts with each other and joins the linked ones."""
    bags = [shingle_bag(t or "") for _, t in rows]
    group = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        if similarity(bags[i], bags[j]) >= 0.8 and group[i] != group[j]:
            old, new = group[j], group[i]
            group = [new if g == old else g for g in group]
    smallest = {g: min(rows[i][0] for i in range(len(rows)) if group[i] == g) for g in group}
    return sorted((rows[i][0], smallest[group[i]]) for i in range(len(rows)))


@pytest.mark.parametrize("block_bytes", [module.BLOCK_BYTES, 40_000])
def test_classes_equal_brute_force(documents, monkeypatch, block_bytes):
    """Made-up texts: a large group around one original, chains of edits, copies and odd rows; also with crowded bands cut into blocks."""
    monkeypatch.setattr(module, "BLOCK_BYTES", block_bytes)
    rng = random.Random(8)
    text = lambda n: [f"w{rng.randint(0, 5000)}" for _ in range(n)]

    def edited(words, share):
        return [f"e{rng.randint(0, 10**9)}" if rng.random() < share else w for w in words]

    hub, rows = text(200), []
    rows += [" ".join(edited(hub, rng.choice([0.01, 0.02, 0.03, 0.045]))) for _ in range(150)] + [" ".join(hub)]
    chain = text(150)
    for _ in range(12):
        chain = edited(chain, 0.015)
        rows.append(" ".join(chain))
    rows += [" ".join(text(rng.randint(1, 90))) for _ in range(60)] + ["same text"] * 40 + ["a b", "a b c", "", None, " ", "x " * 40_000]
    rng.shuffle(rows)
    rows = list(enumerate(rows))
    rows.append(rows[7])
    out = near_duplicates(documents(rows).withColumn("class_id", F.lit("old")).withColumn("node", F.lit(1)))
    got = out.collect()
    assert sorted((r.doc_id, r.class_id) for r in got) == classes_by_brute_force(rows)
    assert all(r.kept == (r.doc_id == r.class_id) for r in got)


def test_without_links_and_without_rows(documents):
    got = near_duplicates(documents([(4, "one text"), (None, "another text")])).collect()
    assert {(r.doc_id, r.class_id, r.kept) for r in got} == {(4, 4, True), (None, None, True)}
    assert near_duplicates(documents([])).count() == 0


def test_crowded_band_of_several_classes(spark, monkeypatch):
    """One band holds three made-up groups and single texts, far more than a block takes; links of earlier comparisons are kept."""
    monkeypatch.setattr(module, "BLOCK_BYTES", 3_000)
    rng = random.Random(2)
    rows = []
    for group, size in enumerate([40, 15, 6, 1, 1, 1]):
        words = [f"g{group}w{i}" for i in range(60)]
        for _ in range(size):
            at = rng.randrange(60)
            rows.append((len(rows), group, " ".join(words[:at] + [f"e{rng.random()}"] + words[at + 1:])))
    texts = spark.createDataFrame([(n, len(t), t) for n, _, t in rows], "node long, bytes long, text string")
    # The first two of the second group were linked before.
    members = spark.createDataFrame([(7, n, 40 if n == 41 else n) for n, _, _ in rows], "band long, node long, class long")
    links = module.link_bands(members, texts)
    before = spark.createDataFrame([(40, 41)], "left long, right long")
    found = {r["node"]: r["class"] for r in module.components(links.unionByName(before)).collect()}
    bags = [shingle_bag(t) for _, _, t in rows]
    joined = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        if (similarity(bags[i], bags[j]) >= 0.8 or (i, j) == (40, 41)) and joined[i] != joined[j]:
            low, high = sorted((joined[i], joined[j]))
            joined = [low if g == high else g for g in joined]
    assert [found.get(n, n) for n in range(len(rows))] == joined
    assert len(set(joined)) >= 6
