"""Vector codes against a plain version in whole numbers. All vectors are made up."""

from hashlib import sha256

import numpy as np
import pytest

from revload.llm import vector_codes

KIND = "vec_id long, embedding array<float>, label int"


def plain_codes(rows, parts, entries, rounds):
    rows = sorted(((i, [int(np.floor(4096 * float(np.float32(x)))) for x in v], lab) for i, v, lab in rows), key=lambda r: r[:2])
    width = len(rows[0][1]) // parts
    pieces = [[tuple(v[p * width:(p + 1) * width]) for _, v, _ in rows] for p in range(parts)]
    books = [list(piece[:entries]) for piece in pieces]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda piece, book: [min(range(len(book)), key=lambda e: (far(x, book[e]), e)) for x in piece]
    for _ in range(rounds):
        for piece, book in zip(pieces, books):
            chosen = nearest(piece, book)
            for e in range(len(book)):
                mine = [x for x, c in zip(piece, chosen) if c == e]
                if mine:
                    book[e] = tuple(sum(c) // len(mine) for c in zip(*mine))
    codes = [nearest(piece, book) for piece, book in zip(pieces, books)]
    errors = [sum(far(pieces[p][i], books[p][codes[p][i]]) for p in range(parts)) for i in range(len(rows))]
    totals = {}
    for (_, _, label), error in zip(rows, errors):
        totals[label] = totals.get(label, 0) + error
    digest = sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    return sorted((r[0], "".join(f"{codes[p][i]:02x}" for p in range(parts)), errors[i], totals[r[2]], digest) for i, r in enumerate(rows))


def compressed(spark, rows, **settings):
    table = vector_codes.compress(spark.createDataFrame(rows, KIND).repartition(3), **settings)
    return sorted(map(tuple, table.select("vec_id", "code", "error", "label_error", "codebooks_sha256").collect()))


def test_equals_plain_version(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 16))
    rows = [(int(i), [float(x) for x in centres[i % 6] + 0.2 * rng.normal(size=16)], None if i % 7 == 0 else int(i % 3)) for i in range(700)]
    rows += [(2000 + i, rows[0][1], 1) for i in range(150)]  # a hot vector
    assert compressed(spark, rows) == plain_codes(rows, 8, 16, 6)
    assert compressed(spark, rows, parts=4, entries=5, rounds=2) == plain_codes(rows, 4, 5, 2)


def test_unusable_vectors_have_no_row(spark):
    good = [(i, [0.25 * i, -0.3] * 4, 1) for i in range(5)]
    odd = [(10, None, 1), (11, [None] + [0.0] * 7, 1), (12, [float("nan")] * 8, 1), (13, [float("-inf")] * 8, None), (14, [], 1), (15, [1.0], 1)]
    assert compressed(spark, good + odd) == plain_codes(good, 8, 16, 6)
    assert compressed(spark, odd[:5]) == [] and compressed(spark, []) == []
    repeated = good + good[:2]
    assert compressed(spark, repeated) == plain_codes(repeated, 8, 16, 6)


def test_shortlists_never_lose_the_nearest_entry():
    rng = np.random.default_rng(8)
    for width in (1, 3, 8, 30):
        values = rng.integers(-50, 50, (500, width))
        blocks, order = vector_codes._blocks(values)
        entries = rng.integers(-50, 50, (16, width))
        chosen, distance = blocks.codes(entries)
        every = ((values[order][:, None] - entries) ** 2).sum(axis=2)
        assert (chosen == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()


def test_hilbert_order_keeps_neighbours_together():
    grid = np.array([(x, y) for x in range(16) for y in range(16)])
    path = grid[vector_codes.hilbert_order(grid)]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_huge_components_are_refused():
    with pytest.raises(ValueError):
        vector_codes.whole_numbers(np.array([[1e9]]))
