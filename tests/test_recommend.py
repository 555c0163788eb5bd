import pytest

from mentorloom.operators import recommend as r
from mentorloom.sources.tables import Tables

from oracle import assert_same_rows, duck

CASES = [
    ("recommend_courses", r.recommend_courses, r.RECOMMEND_COURSES_SQL),
    ("recommend_mentors", r.recommend_mentors, r.RECOMMEND_MENTORS_SQL),
    ("recommend_opportunities", r.recommend_opportunities, r.RECOMMEND_OPPORTUNITIES_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_matches_all_pairs_oracle(spark, name, fn, sql, sf):
    import os

    base = os.path.join(os.environ["TEST_DATA_DIR"], sf)
    t = Tables.load(spark, base)
    assert_same_rows(fn(t), duck(base), sql)


@pytest.mark.parametrize("fn", [r.recommend_courses, r.recommend_mentors,
                                r.recommend_opportunities])
def test_plan_has_no_cartesian_product(spark, sf0001, fn):
    t = Tables.load(spark, sf0001)
    plan = fn(t)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
