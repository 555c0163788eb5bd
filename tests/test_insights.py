"""Standing, related courses, retention, skill supply, the word index and merged
accounts, each against a plain version over whole sample tables."""

import os
import unicodedata
from collections import Counter, defaultdict

import pytest
from oracle import assert_same_rows, duck

from mentorloom.operators import accounts, insights, messaging, related, reputation, word_index
from mentorloom.schema import UNIQUE
from mentorloom.sources.tables import Tables
from sequential import load

SAMPLES = ["sf0.01", "odd"]


@pytest.fixture(params=SAMPLES)
def base(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.mark.parametrize("job,sql", [
    (related.related_courses, related.RELATED_COURSES_SQL), (insights.user_retention, insights.USER_RETENTION_SQL),
    (insights.skill_gap, insights.SKILL_GAP_SQL), (messaging.reply_times, messaging.REPLY_TIMES_SQL)],
    ids=["related", "retention", "gap", "replies"])
def test_equals_plain_sql(spark, base, job, sql):
    assert_same_rows(job(Tables.load(spark, base)), duck(base), sql)


def test_courses_of_a_busy_learner_are_paired_in_groups(spark, monkeypatch, sf001):
    monkeypatch.setattr(related, "GROUP", 3)
    assert_same_rows(related.related_courses(Tables.load(spark, sf001)), duck(sf001), related.RELATED_COURSES_SQL)


def solved_reputation(base):
    """The standing equation solved as written, by repeated substitution."""
    users, skills, given = load(base, "users"), load(base, "skillshowcase"), defaultdict(Counter)
    for e in load(base, "skill_endorsements").values():
        owner = skills.get(e["skill_id"], {}).get("user_id")
        if e["rating"] in range(1, 6) and owner in users and e["endorser_id"] in users and owner != e["endorser_id"]:
            given[e["endorser_id"]][owner] += e["rating"]
    r = dict.fromkeys(users, 1.0)
    for _ in range(200):
        idle = sum(v for u, v in r.items() if u not in given) / len(users)
        new = dict.fromkeys(users, 0.15 + 0.85 * idle)
        for a, to in given.items():
            total = sum(to.values())
            for b, w in to.items():
                new[b] += 0.85 * r[a] * w / total
        r = new
    return r


def test_reputation_solves_its_equation(spark, base):
    want = solved_reputation(base)
    rows = reputation.user_reputation(Tables.load(spark, base)).collect()
    assert len(rows) == len(want)
    assert all(abs(r.reputation / want[r.user_id] - 1) < 1e-6 for r in rows)
    assert abs(sum(r.reputation for r in rows) / len(rows) - 1) < 1e-6


def plain_words(text):
    word, out = "", []
    for c in text + " ":
        if unicodedata.category(c)[0] in "LMN":
            word += c
        elif word:
            out.append(word.lower())
            word = ""
    return out


def test_index_equals_reading_every_text(spark, base, scratch):
    users, skills, want = load(base, "users"), load(base, "skillshowcase"), Counter()
    rows = [("users", u, ("first_name", "last_name", "bio")) for u in users.values()]
    rows += [("skills", s, ("title", "description", "category")) for s in skills.values() if s["user_id"] in users]
    rows += [("courses", c, ("title", "description", "category")) for c in load(base, "courses").values() if c["is_active"]]
    rows += [("opportunities", o, ("title", "description")) for o in load(base, "opportunities").values() if o["is_active"]]
    for entity, row, columns in rows:
        for text in [row[c] for c in columns] + (row.get("required_skills") or []):
            want.update((w, entity, row["id"]) for w in plain_words(text or ""))
    index = word_index.write_index(word_index.search_index(Tables.load(spark, base)), scratch + "/i", bucket_rows=2000)
    assert {(r.word, r.entity, r.id): r.occurrences for r in index.collect()} == want

    def stored(root):
        return sum(os.path.getsize(os.path.join(d, f)) for d, _, files in os.walk(root) for f in files)

    hits = word_index.look_up(spark, scratch + "/i", "Data")
    assert {(r.entity, r.id, r.occurrences) for r in hits.collect()} == {
        (e, i, n) for (w, e, i), n in want.items() if w == "data"}
    plan = hits._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(bucket" in plan and "EqualTo(word,data)" in plan
    folders = os.scandir(scratch + "/i/words")
    assert max(stored(f.path) for f in folders if f.is_dir()) < stored(scratch + "/i") / 5
    both = word_index.find_rows(spark, scratch + "/i", "data; SCIENCE")
    has = defaultdict(set)
    for w, e, i in want:
        has[w].add((e, i))
    assert {(r.entity, r.id) for r in both.collect()} == has["data"] & has["science"]
    assert word_index.find_rows(spark, scratch + "/i", " - ").count() == 0


def merged_one_by_one(base):
    """Which rows a merge affects, by changing plain dicts."""
    users, first, into, out = load(base, "users"), {}, {}, {}
    for i in sorted(users):
        person = users[i]["email"].strip(" ").lower()
        if person and first.setdefault(person, i) != i:
            into[i] = first[person]
            out["users", i] = "merged"
    for name, columns in accounts.USER_COLUMNS.items():
        rows, groups, moved = load(base, name), defaultdict(list), set()
        for i, row in rows.items():
            for c in columns:
                if row[c] in into:
                    row[c] = into[row[c]]
                    moved.add(i)
            pair = tuple(row[c] for c in UNIQUE.get(name, ()))
            if pair and None not in pair:
                groups[pair].append(i)
        out.update({(name, i): "repointed" for i in moved})
        for ids in groups.values():
            if moved & set(ids):
                for i in sorted(ids)[1:]:
                    out[name, i] = "dropped"
    return out, into


def test_merge_equals_changing_rows_one_by_one(spark, base, scratch):
    want, into = merged_one_by_one(base)
    merge = accounts.merge_accounts(Tables.load(spark, base))
    assert {(r.table_name, r.id): r.outcome for r in merge.affected.collect()} == want
    assert {"merged", "dropped", "repointed"} <= set(want.values())
    accounts.write_merge(merge, scratch + "/m")
    again = accounts.merge_accounts(Tables.load(spark, scratch + "/m", copies_removed=True))
    assert again.affected.count() == 0
    for name, columns in accounts.USER_COLUMNS.items():
        for c in columns:
            left = load(base, name)
            kept = {r["id"]: r[c] for r in spark.read.parquet(f"{scratch}/m/{name}.parquet").select("id", c).collect()}
            assert kept == {i: into.get(r[c], r[c]) for i, r in left.items() if want.get((name, i)) != "dropped"}
