"""Source distances against the formula, term by term."""

import os
import re
from collections import Counter, defaultdict

import pytest

from mentorloom.llm import source_audit
from mentorloom.llm.texts import LOWER


def plain_audit(docs, top=10):
    held, seen = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in docs:
        terms = re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", (text or "").encode().translate(LOWER).decode())
        held[lang or ""].update(set(terms))
        seen[lang or "", source or ""].update(terms)
    out = set()
    for lang in held:
        kept = [t for t, n in held[lang].items() if n >= 10]
        groups = {s: c for (g, s), c in seen.items() if g == lang}

        def share(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 2) // (total + 2 * len(kept)) for t in kept}

        p, q = {s: share(c) for s, c in groups.items()}, share(sum(groups.values(), Counter()))
        for s in groups:
            pairs = [(-sum((p[s][t] - p[o][t]) ** 2 // (p[s][t] + p[o][t]) for t in kept), o) for o in groups if o != s]
            terms = [(-((p[s][t] - q[t]) ** 2 // (p[s][t] + q[t])), t) for t in kept if groups[s][t] and p[s][t] > q[t]]
            for part, rows in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, s, part, item, -v, i + 1) for i, (v, item) in enumerate(rows)}
    return out


@pytest.mark.parametrize("cells", [1 << 20, 500], ids=["one block", "many blocks"])
@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_equals_the_formula(spark, monkeypatch, sample, cells):
    monkeypatch.setattr(source_audit, "CELLS", cells)
    monkeypatch.setattr(source_audit, "FRONT", 5000)
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], sample, "documents.parquet"))
    got = {tuple(r) for r in source_audit.audit_sources(docs).collect()}
    assert got == plain_audit([tuple(r) for r in docs.select("lang", "source", "text").collect()])


def test_odd_rows(spark):
    """Made-up rows: null and empty values, a group without terms, ties, clashing column names."""
    rows = [("xx", "a", "Tie tie Öl")] * 6 + [("xx", "b", "tie öl ÖL")] * 6 + [("xx", None, None), (None, "a", ""), (None, None, "one")]
    docs = spark.createDataFrame([(*r, 1, 2, 3) for r in rows], "lang string, source string, text string, n int, term int, total int")
    got = {tuple(r) for r in source_audit.audit_sources(docs).collect()}
    assert got == plain_audit(rows)
    assert ("", "", "pair", "a", 0, 1) in got
    assert source_audit.audit_sources(docs.limit(0)).count() == 0
