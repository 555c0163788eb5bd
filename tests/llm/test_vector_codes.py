"""Vector codes against plain integer arithmetic, one vector at a time."""

import math

import numpy as np
import pytest

from mentorloom.llm import vector_codes as vc


def plain_codes(rows):
    """The codebooks and codes by the definition, in Python integers."""
    kept = sorted((i, [math.floor(1024 * x) for x in v]) for i, v in rows
                  if v is not None and all(x is not None and math.isfinite(x) for x in v))
    size = len(kept[0][1]) // 4
    parts = [[v[k * size:(k + 1) * size] for _, v in kept] for k in range(4)]
    out = []
    for own in parts:
        book = [list(p) for p in own[:256]]

        def choose(p, book=book):
            return min((sum((a - b) ** 2 for a, b in zip(p, e)), i) for i, e in enumerate(book))

        for _ in range(4):
            chosen = [choose(p)[1] for p in own]
            for i in set(chosen):
                mine = [p for p, c in zip(own, chosen) if c == i]
                book[i] = [sum(col) // len(mine) for col in zip(*mine)]
        out.append((book, [choose(p) for p in own]))
    codes = {i: ([out[k][1][n][1] for k in range(4)], sum(out[k][1][n][0] for k in range(4))) for n, (i, _) in enumerate(kept)}
    return codes, [b for b, _ in out]


@pytest.mark.parametrize("scale", [1.0, 4e4, 1e6], ids=["32-bit", "64-bit", "wider"])
def test_equals_plain_arithmetic(spark, scale):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(9, 12))
    rows = [(i * 3, [float(np.float32(x)) for x in scale * (centres[i % 9] + 0.3 * rng.normal(size=12))]) for i in range(320)]
    rows += [(1, None), (2, [1.0] * 11 + [None]), (4, [math.nan] * 12), (5, [math.inf] + [0.0] * 11), (7, rows[0][1]), (8, [0.0] * 12)]
    df = spark.createDataFrame([(*r, "made up", 1) for r in rows], "vec_id long, embedding array<float>, code string, label int")
    got, books = vc.compress(df)
    codes, want = plain_codes(rows)
    assert [b.tolist() for b in books.entries] == want
    assert {r.vec_id: (r.code, r.error) for r in got.collect()} == codes


def test_no_vectors_and_few(spark):
    empty = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    assert vc.compress(empty)[0].count() == 0
    one = spark.createDataFrame([(1, [0.5] * 4), (1, [0.5] * 4)], "vec_id long, embedding array<float>")
    got, books = vc.compress(one)
    assert [(r.code, r.error) for r in got.collect()] == [([0] * 4, 0)] * 2
    assert vc.decode([0] * 4, books).tolist() == [0.5] * 4


def test_transform_is_ordered_by_sign_changes():
    base = vc.walsh(np.eye(16, dtype=np.int64)).T
    assert [(np.diff(row) != 0).sum() for row in base] == list(range(16))
    assert (base @ base.T == 16 * np.eye(16)).all()
