"""Near duplicates against all pairs, and the posterior against a simulation."""

import os
import random

import numpy as np
import pytest

from mentorloom.llm import minhash_dedup


def plain_groups(docs, width, percent):
    """Components over all pairs of sets of word shingles."""
    sets, root = {}, {}
    for i, text in docs:
        words = "".join(c.lower() if c.isascii() else c for c in text or "")
        for c in "\t\n\v\f\r":
            words = words.replace(c, " ")
        words = [w for w in words.split(" ") if w]
        sets[i] = {tuple(words[k:k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
        root[i] = i

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for k, i in enumerate(ids):
        for j in ids[:k]:
            both = len(sets[i] & sets[j])
            if both and 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both):
                a, b = sorted((top(i), top(j)))
                root[b] = a
    return {i: (len(sets[i]), top(i), top(i) == i) for i in ids}


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_equals_all_pairs(spark, sample):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], sample, "documents.parquet"))
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in minhash_dedup.near_duplicates(docs, 2, 80).collect()}
    assert got == plain_groups([tuple(r) for r in docs.select("doc_id", "text").collect()], 2, 80)


@pytest.mark.parametrize("pairs", [8, 0], ids=["one hub", "more hubs"])
def test_groups_of_edited_copies_and_odd_rows(spark, monkeypatch, pairs):
    """Made-up texts: edits of three originals that are mostly too far from one another to be
    linked directly, repeated rows, empty and short texts, columns with names used inside."""
    monkeypatch.setattr(minhash_dedup, "PAIRS_PER_NODE", pairs)
    monkeypatch.setattr(minhash_dedup, "SENT_IDS", pairs)
    rng = random.Random(3)
    rows = []
    for base in range(3):
        words = [f"w{base}x{i}" for i in range(60)]
        for _ in range(25):
            copy = list(words)
            for at in rng.sample(range(60), rng.randint(0, 5)):
                copy[at] = f"edit{rng.random()}"
            rows.append((len(rows) + 10, " ".join(copy)))
    rows += [(1, None), (2, ""), (3, " \t"), (4, "one"), (5, "ONE"), (6, "one two")]
    docs = spark.createDataFrame([(*r, 1, 2, 3) for r in [*rows, rows[0], (None, "one"), (None, None)]],
                                 "doc_id long, text string, node int, band int, one int")
    got = minhash_dedup.near_duplicates(docs, 2, 80).collect()
    assert len(got) == len(rows) + 3
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got if r.doc_id} == plain_groups(rows, 2, 80)
    assert all(r.component_id is None and r.kept for r in got if r.doc_id is None)
    assert minhash_dedup.near_duplicates(docs.limit(0)).count() == 0


def test_similar_pairs_are_rarely_dropped():
    rng = np.random.default_rng(1)
    similarity = rng.random(2_000_000)
    for compared in (16, 128):
        matches = rng.binomial(compared, similarity)
        need = minhash_dedup.least_matches(compared, 0.8, miss=0.01)
        chance = [(similarity[matches == m] >= 0.8).mean() for m in (need - 1, need)]
        assert chance[0] < 0.013 and chance[1] > 0.007
