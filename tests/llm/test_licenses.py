import random
import re

import pytest
from pyspark.sql import functions as F

from revload.llm.licenses import NOTICES, find_licenses


def test_notices_are_found_wherever_they_stand(documents):
    """Made-up texts with a notice at a random place; near misses and odd rows have none."""
    rng = random.Random(2)
    text = lambda n: " ".join(rng.choice("the of license under version public work is terms".split()) for _ in range(n))
    rows, want = [], set()
    for name, wordings in NOTICES.items():
        for wording in wordings:
            for before in (0, 3, 700):
                rows.append((len(rows), f"{text(before)}\n{wording.upper()} {text(rng.randint(0, 90))}"))
                want.add((len(rows) - 1, name, before))
    rows += [(900, None), (901, ""), (902, "MIT License"), (903, "Licensed under the terms of CC"), (904, text(30_000)),
             (905, "the Free Software Foundation; either version 2 of the License"), rows[0], (None, "Released under the MIT License.")]
    got = find_licenses(documents(rows).withColumn("license", F.lit("old")).withColumn("start", F.lit(0))).collect()
    assert {(r.doc_id, r.license, r.word) for r in got} == want | {(None, "MIT", 0)}
    assert len(got) == len(want) + 1 and all(r.containment == 1 for r in got)


def test_partial_notice_counts_by_containment(documents):
    words = NOTICES["BSD"][0].split()
    rows = [(1, "x " * 50 + " ".join(words[:20])), (2, " ".join(words[:12]))]
    got = find_licenses(documents(rows)).collect()
    assert [(r.doc_id, r.license, r.word) for r in got] == [(1, "BSD", 50)]
    assert find_licenses(documents([])).count() == 0


def tokens(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def scan(text, containment=0.8):
    """The licences whose notices a text holds, by comparing every notice with every stretch of its length."""
    runs = lambda w: [tuple(w[i:i + 5]) for i in range(len(w) - 4)]
    held, found = runs(tokens(text)), {}
    for name, notices in NOTICES.items():
        for notice in notices:
            sought = set(runs(tokens(notice)))
            numbers = {r for r in sought if any(w.isdigit() for w in r)}
            for at in range(len(held)):
                window = set(held[at:at + len(sought)])
                share = len(sought & window) / len(sought)
                if held[at] in sought and share >= containment and numbers <= window:
                    found.setdefault(at, set()).add((share, name))
    return found


@pytest.mark.parametrize("text", [
    "licensed under the GNU General Public License, version {}", "licensed under the GNU Lesser General Public License, version {}.",
    "Licensed under the Apache License, Version {}.0", "Licensed under CC BY {}.0.", "Licensed under the Mozilla Public License, version {}.0."])
def test_another_version_is_another_licence(documents, text):
    known = {name: NOTICES[name] for name in NOTICES}
    rows = [(v, text.format(v)) for v in range(1, 10)]
    want = {v for v, t in rows if any(" ".join(tokens(n)) == " ".join(tokens(t)) for notices in known.values() for n in notices)}
    assert {r.doc_id for r in find_licenses(documents(rows)).collect()} == want and want


def test_equals_a_scan_of_every_stretch(documents):
    """Notices with a few words dropped, changed or joined to other ones, in made-up text."""
    rng, rows = random.Random(5), []
    every = [n for notices in NOTICES.values() for n in notices]
    for i in range(300):
        words = rng.choice(every).split()
        for _ in range(rng.randint(0, 2)):
            words[rng.randrange(len(words))] = rng.choice(["", "other", "3", "the"])
        filler = [rng.choice("the of license under version public work is terms".split()) for _ in range(rng.randint(0, 60))]
        rows.append((i, " ".join(filler + words + ["and"] * rng.randint(0, 9))))
    got = {}
    for r in find_licenses(documents(rows)).collect():
        got.setdefault(r.doc_id, set()).add(r.license)
    for i, text in rows:
        names = {name for ties in scan(text).values() for _, name in ties}
        assert got.get(i, set()) <= names and bool(names) == (i in got), (text, names, got.get(i))
