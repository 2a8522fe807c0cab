from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from revload.llm.sharding import communication_matrix, hypergeometric, shuffle_into_shards


def test_every_row_gets_one_slot_and_shards_are_equal(documents):
    rows = [(i, f"text {i % 7}") for i in range(997)] + [(None, None), (5, "text 5"), (5, "text 5")]
    docs = documents(rows).repartition(7).withColumn("shard", F.lit("old")).withColumn("row", F.lit(1))
    out = shuffle_into_shards(docs, shards=16, chunk_rows=20)
    assert out.columns == ["doc_id", "text", "lang", "source", "n_chars", "row", "shard", "slot"]
    got = out.collect()
    assert Counter((r.doc_id, r.text) for r in got) == Counter(rows)
    sizes = Counter(r.shard for r in got)
    assert len(sizes) == 16 and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, n in sizes.items():
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(n))


def test_empty_table(documents):
    assert shuffle_into_shards(documents([])).count() == 0


def test_order_is_uniform(documents):
    """Neighbours in the input are no closer than chance in the output."""
    got = shuffle_into_shards(documents([(i, "x") for i in range(4000)]), shards=4, chunk_rows=100).collect()
    place = {r.doc_id: r.shard * 1000 + r.slot for r in got}
    gaps = [abs(place[i] - place[i + 1]) for i in range(3999)]
    assert 1200 < np.mean(gaps) < 1460  # a third of 4000 by chance


def test_matrix_has_exact_margins():
    matrix = communication_matrix([5, 0, 1000, 37, 4], 8, seed=3)
    assert [sum(r) for r in matrix] == [5, 0, 1000, 37, 4]
    assert {sum(c) for c in zip(*matrix)} <= {130, 131}


def test_hypergeometric_follows_its_law():
    rng = np.random.default_rng(1)
    for good, bad, draws in [(30, 70, 20), (3, 5, 8), (2 * 10**10, 3 * 10**10, 10**6)]:
        drawn = np.array([hypergeometric(rng, good, bad, draws) for _ in range(3000)], float)
        share = good / (good + bad)
        spread = (draws * share * (1 - share) * (good + bad - draws) / (good + bad - 1)) ** 0.5
        assert abs(drawn.mean() - draws * share) <= 4 * spread / 3000 ** 0.5
        assert abs(drawn.std() - spread) <= 0.06 * spread
