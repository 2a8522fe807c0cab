import random
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from revload.llm.quality import judge_quality, text_counts

#: The white space that ends a word; other Unicode spaces don't.
SPACES = " \t\n\x0b\x0c\r"


def split(text):
    for space in SPACES:
        text = text.replace(space, " ")
    return [w for w in text.split(" ") if w]


@settings(max_examples=500, deadline=None)
@given(st.text(["a", "b", " ", "\n", " ", "#", "é"], max_size=80))
def test_counts_equal_their_definitions(text):
    words = split(text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if split(line)]
    assert text_counts(text) == (len(words), len("".join(words)), text.count("#"), sum(lines[i] in lines[:i] for i in range(len(lines))),
                                 len(repeated), sum(len(w) <= 3 for w in words), sum(a == b for a, b in zip(words, words[1:])))


def test_outliers_go_and_prose_stays(documents):
    """Made-up prose in two languages, a few texts full of symbols, and rows with missing fields."""
    rng = random.Random(4)
    vocabulary = ["".join(rng.choice("aeioulnrst") for _ in range(rng.choice([2, 3, 5, 6, 8]))) for _ in range(3000)]
    prose = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n)) + "."
    rows = [(i, prose(rng.randint(25, 400)), rng.choice(["en", "de"]), rng.choice("aaab")) for i in range(600)]
    rows += [(1000 + i, prose(90).replace(" ", "### "), "en", "a") for i in range(60)]
    rows += [(2000, None, "en", "a"), (2001, "", None, None), (2002, prose(19), "en", "a"), (2003, prose(60), None, "new"),
             (2004, prose(30_000), "en", "a"), (2005, (prose(12) + " ") * 9, "en", "b"), (3, rows[3][1], *rows[3][2:]), (None, prose(80), "en", None)]
    out = judge_quality(documents(rows).withColumn("kept", F.lit("old")).withColumn("distance", F.lit(0)))
    got = {(r.doc_id, r.n_words): r for r in out.collect()}
    assert Counter(r.doc_id for r in out.collect()) == Counter(r[0] for r in rows)
    rejected = {k[0] for k, r in got.items() if not r.kept}
    assert rejected == {1000 + i for i in range(60)} | {2000, 2001, 2002, 2005}
    assert {k[0] for k, r in got.items() if r.base_failed} == {2000, 2001, 2002, 2005}
    assert judge_quality(documents([])).count() == 0
