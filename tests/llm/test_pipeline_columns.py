"""The near-duplicate stage on tables whose columns have names that it uses itself."""

import corpus_pipeline


def test_clashing_columns_and_repeated_rows(spark):
    text = " ".join(f"w{i}" for i in range(40))
    rows = [(1, text, 1, 2, 3), (2, text, 1, 2, 3), (3, "other words here", 1, 2, 3), (3, "other words here", 1, 2, 3), (4, None, 1, 2, 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, again int, copy int, Times int")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 4]


def test_each_text_is_searched_once(spark):
    items = spark.createDataFrame([("i", "a b c d e f g h i j k")], "item_id string, text string")
    docs = spark.createDataFrame([(1, "x a b c d e f g h i j k y z")], "doc_id long, text string")
    from mentorloom.llm import contamination

    kept = contamination.decontaminate(docs, items, most_covered=0.9)
    assert [r.text.split() for r in kept.collect()] == [["x", "y", "z"]]
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert plan.count("overlaps(") == 1
