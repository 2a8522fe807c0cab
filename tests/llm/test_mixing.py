from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from revload.llm.mixing import leaf_budgets, mix_to_weights
from revload.llm.queries import mixture_tree


def water_fill(budget, capacity, weight):
    """Gives by weight, round after round, until the budget or all capacities are used."""
    given, open_ = dict.fromkeys(capacity, 0.0), {k for k in capacity if capacity[k] and weight[k]}
    while open_ and budget > 1e-9:
        total, left = sum(weight[k] for k in open_), budget
        for k in sorted(open_):
            part = min(left * weight[k] / total, capacity[k] - given[k])
            given[k] += part
            budget -= part
        open_ = {k for k in open_ if capacity[k] - given[k] > 1e-9}
    return given


def test_shortages_go_to_siblings_first(spark):
    leaves = {("web", "en"): 100, ("web", "de"): 10, ("web", None): 50, ("books", "en"): 30, ("books", "de"): 5, ("junk", "en"): 70}
    df = spark.createDataFrame([(*k, v) for k, v in leaves.items()], "domain string, lang string, tokens long")
    weights = {"domain": {"web": 0.5, "books": 0.5}, "lang": {"en": 0.5, "de": 0.5}}
    got = {(r.domain, r.lang): r.given for r in leaf_budgets(df, weights, budget_share=1.0, max_epochs=2).collect()}
    # Names without weight take nothing; books can't take half of 265, so web gets the rest.
    top = water_fill(265, {"web": 220, "books": 70}, {"web": 0.5, "books": 0.5})
    for domain in ("web", "books"):
        below = water_fill(top[domain], {k: 2 * leaves[domain, k] for k in ("en", "de")}, {"en": 1, "de": 1})
        for lang, tokens in below.items():
            assert got[domain, lang] == pytest.approx(tokens)
    assert len(got) == 4


def test_epochs_fill_the_budget(documents):
    rows = [(i, "w " * (i % 50 + 1), "en" if i % 4 else "de", "a" if i % 3 else None) for i in range(900)]
    rows += [(1000, None, "en", "a"), (1001, "", "en", "a"), (1, "w w", "en", "a"), (1002, "w " * 40_000, "fr", "a"), (1003, "w", None, "b")]
    docs = documents(rows).withColumn("tokens", F.lit("old")).withColumn("bucket", F.lit(2))
    tree = {"language": (F.col("lang"), {"en": 0.2, "de": 0.8}), "origin": (F.col("source"), None)}
    out = mix_to_weights(docs, tree, budget_share=0.3, max_epochs=3)
    assert out.columns == ["doc_id", "text", "lang", "source", "n_chars", "bucket", "language", "origin", "tokens", "epoch"]
    got = out.collect()
    used, available, longest = Counter(), Counter(), defaultdict(int)
    for r in got:
        used[r.lang, r.source] += r.tokens
    for _, text, lang, source in rows:
        available[lang, source] += len((text or "").split())
        longest[lang, source] = max(longest[lang, source], len((text or "").split()))
    leaves = docs.sparkSession.createDataFrame([(*k, v) for k, v in available.items()], "language string, origin string, tokens long")
    budgets = {(r.language, r.origin): r.given for r in leaf_budgets(leaves, {"language": tree["language"][1], "origin": None}, 0.3, 3).collect()}
    assert set(used) == set(budgets) and {"en", "de"} == {k[0] for k in used}
    for leaf, given in budgets.items():
        assert given - longest[leaf] <= used[leaf] <= given + 1e-6
    passes = defaultdict(set)
    for r in got:
        passes[r.doc_id, r.text].add(r.epoch)
    assert all(p == set(range(1, len(p) + 1)) and len(p) <= 3 for p in passes.values())
    assert mix_to_weights(docs.limit(0), tree).count() == 0


def test_other_languages_stay_in_the_mix(documents):
    rows = [(i, f"w{i} " * 20, "en", "a") for i in range(200)] + [(1000 + i, f"v{i} " * 20, lang, "a") for i, lang in enumerate([None, "pl", "", "EN"])]
    got = mix_to_weights(documents(rows), mixture_tree()).collect()
    assert {r.language for r in got} == {"en", "other"}
    assert {r.doc_id for r in got if r.language == "other"} == {1000, 1001, 1002, 1003}
