"""The stages of the corpus pipeline, each alone. All texts are made up."""

import random
from collections import Counter

import pytest

import corpus_pipeline as pipeline


def words(name, n=60, edited=False):
    return " ".join("edited" if edited and i == 0 else f"{name}{i}" for i in range(n))


def test_good_texts_stay_whole(spark, documents):
    rng = random.Random(4)
    vocabulary = ["".join(rng.choice("aeioulnrst") for _ in range(rng.choice([2, 3, 5, 6, 8]))) for _ in range(3000)]
    prose = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n)) + "."
    rows = [(i, prose(rng.randint(25, 400)), "en", "a") for i in range(300)]
    odd = [(None, prose(60), None, None), (3, *rows[3][1:]), (400, prose(9_000), "en", "a")]
    bad = [(500, None), (501, ""), (502, prose(19)), (503, (prose(12) + " ") * 9), *((600 + i, prose(90).replace(" ", "### ")) for i in range(20))]
    docs = documents(rows + odd + bad).selectExpr("doc_id", "text", "lang", "source", "n_chars", "'x' AS n_words", "1 AS x")
    got = pipeline.keep_good_texts(spark, docs, "")
    assert got.columns == docs.columns and {r.n_words for r in got.collect()} == {"x"}
    assert Counter((r.doc_id, r.text) for r in got.collect()) == Counter(r[:2] for r in rows + odd)
    assert pipeline.keep_good_texts(spark, documents([]), "").count() == 0


def test_one_document_of_each_class_stays(spark, documents):
    """Ids are null or repeated, and some texts are null."""
    rows = [(None, words("a")), (None, words("a")), (None, words("b")), (None, words("b")), (None, words("b", edited=True)),
            (1, words("c")), (1, words("c")), (1, words("d")), (1, words("d")), (1, words("d", edited=True)),
            (None, words("e")), (7, words("e", edited=True)), (2, None), (2, None), (3, "")]
    got = sorted((r.doc_id or 0, (r.text or "none").split()[-1]) for r in pipeline.keep_one_of_each(spark, documents(rows), "").collect())
    assert got == [(0, "a59"), (0, "b59"), (1, "c59"), (1, "d59"), (2, "none"), (7, "e59")]


@pytest.fixture
def folder(spark, tmp_path):
    spark.createDataFrame([("q1", words("q", 30)), ("q2", None)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_benchmark_passages_go(spark, documents, folder):
    clean = [(1, words("a")), (1, words("a")), (2, None), (None, ""), (3, words("q", 9))]
    rows = clean + [(1, "so " + words("q", 12)), (None, words("q", 30)), (None, words("q", 30))]
    got = pipeline.drop_contaminated(spark, documents(rows), folder).collect()
    assert Counter((r.doc_id, r.text) for r in got) == Counter(clean)


def test_mix_follows_the_weights(spark, documents):
    rows = [(i, words("a", 50), "en" if i % 2 else "de", "web") for i in range(400)] + [(None, None, None, None), (401, "", "en", "web")]
    docs = documents(rows)
    got = pipeline.mix_sources(spark, docs, "")
    share = Counter(r.lang for r in got.collect() if r.text)
    assert got.columns == docs.columns
    assert abs(share["en"] / share["de"] - 0.55 / 0.15) < 0.2 and abs(sum(share.values()) - 400) <= 4


def test_shards_hold_every_row_once(spark, documents, tmp_path):
    rows = [(i, f"text {i % 7}") for i in range(500)] + [(None, None), (5, "text 5"), (6, "")]
    documents(rows).repartition(5).write.parquet(f"{tmp_path}/docs")
    got = pipeline.shard(spark, spark.read.parquet(f"{tmp_path}/docs"), "").collect()
    assert Counter((r.doc_id, r.text) for r in got) == Counter(rows)
    sizes = Counter(r.shard for r in got)
    assert len(sizes) == 16 and max(sizes.values()) - min(sizes.values()) <= 1
