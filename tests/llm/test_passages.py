import random

from pyspark.sql import functions as F

from revload.llm.passages import shared_passages


def test_pasted_passages_are_found_and_clean_texts_left_alone(documents):
    """Made-up prose; passages of 55 to 80 words are pasted between any two words, some edited in their first sentence."""
    rng = random.Random(6)
    sentence = lambda: " ".join(f"w{rng.randint(0, 4000)}" for _ in range(rng.randint(3, 14))) + "."

    def prose(n):
        words = []
        while len(words) < n:
            words += sentence().split()
        return words

    rows, pasted = [], []
    for i in range(120):
        rows.append((i, " ".join(prose(rng.randint(30, 300)))))
    for p in range(20):
        passage = prose(rng.randint(55, 80))
        for copy in range(3):
            text, words = prose(120), list(passage)
            if copy == 2:
                words[1] = "edited"
            at = rng.randint(0, len(text))
            doc_id = 1000 + 10 * p + copy
            rows.append((doc_id, " ".join(text[:at] + words + text[at:])))
            pasted.append((doc_id, at, at + len(words), 1000 + 10 * p))
    line = " ".join(prose(12)) + "\n"
    rows += [(3000 + i, line + " ".join(prose(60))) for i in range(30)]  # a short common line is no passage
    rows += [(4000, None), (4001, ""), (4002, "x"), (None, rows[0][1]), (5, rows[5][1]), (4003, "word " * 20_000)]
    got = shared_passages(documents(rows).withColumn("start", F.lit(0)).withColumn("mark", F.lit(0))).collect()
    assert {r.doc_id for r in got} == {p[0] for p in pasted}
    for doc_id, start, end, first in pasted:
        found = [r for r in got if r.doc_id == doc_id]
        assert all(start <= r.first_word + 14 and r.end_word <= end + 14 for r in found)
        assert all(r.removed == (doc_id != first) and r.kept_in == first for r in found)


def test_copies_and_empty_table(documents):
    text = " ".join(f"w{i}." for i in range(100))
    got = shared_passages(documents([(2, text), (1, text), (3, text + "\n" + text[::-1])])).collect()
    assert sorted((r.doc_id, r.first_word, r.removed) for r in got) == [(1, 0, False), (2, 0, True), (3, 0, True)]
    assert shared_passages(documents([])).count() == 0


def test_ends_are_exact_wherever_a_passage_stands(documents):
    """Made-up words; passages of 40 to 60 words stand deep inside text without any punctuation, every third with an edited word in the middle."""
    rng = random.Random(8)
    words = lambda n: [f"v{rng.randint(0, 10 ** 6)}" for _ in range(n)]
    rows, want = [], set()
    for p in range(60):
        passage = words(52 if p % 3 == 2 else rng.randint(40, 60))
        for copy in range(2):
            before, inside = words(rng.randint(0, 700)), list(passage)
            if copy and p % 3 == 2:
                inside[26] = "edited"
            rows.append((2 * p + copy, " ".join(before + inside + words(rng.randint(0, 90)))))
            want.add((2 * p + copy, len(before), len(before) + len(passage), copy == 1, 2 * p))
    assert {tuple(r) for r in shared_passages(documents(rows)).collect()} == want


def test_every_link_counts(documents):
    """A passage of documents 2 and 3 of which document 1 has only a short piece, and common sentences in another order each time."""
    passage, lines = [f"p{i}" for i in range(45)], [[f"s{k}x{i}" for i in range(15)] for k in range(6)]
    rows = [(1, " ".join(["a"] + passage[8:36] + [f"b{i}" for i in range(50)])), (2, " ".join(["c"] + passage + ["d"])), (3, " ".join(["e"] + passage + ["f"]))]
    rows += [(10 + k, " ".join(w for j in range(6) for w in [*lines[(j * (k + 1) + k) % 7 % 6], f"only{k}in{j}", f"o{k}n{j}", f"n{k}m{j}"])) for k in range(5)]
    got = {tuple(r) for r in shared_passages(documents(rows)).collect()}
    assert {r for r in got if r[0] < 10} == {(2, 1, 46, False, 2), (3, 1, 46, True, 2)}
    assert not {r for r in got if r[0] >= 10}


def test_short_passages_inside_sentences(documents):
    """Made-up prose; four sentences of 13 words are pasted inside another sentence."""
    rng = random.Random(3)
    sentences = lambda n: [w for _ in range(n) for w in [*[f"u{rng.randint(0, 10 ** 6)}" for _ in range(12)], f"u{rng.randint(0, 10 ** 6)}."]]
    rows, want = [], set()
    for p in range(0, 80, 2):
        passage = sentences(4)
        for doc_id in (p, p + 1):
            host, at = sentences(9), rng.randint(1, 110)
            rows.append((doc_id, " ".join(host[:at] + passage + host[at:])))
            want.add((doc_id, at, at + 52, doc_id > p, p))
    assert {tuple(r) for r in shared_passages(documents(rows)).collect()} == want
