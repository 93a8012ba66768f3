"""Repeated rows are found without holding every row whole."""

from wayline.operators.diff import duplicate_rows


def test_only_rows_with_a_repeated_hash_are_grouped_whole(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (1, None), (1, None), (None, "a"), (2, "b")], "n int, s string")
    found = duplicate_rows(rows, ["n", "s"])
    assert {tuple(r) for r in found.collect()} == {(1, "a", 2), (1, None, 2)}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate [n#") < plan.index("Join LeftSemi") < plan.index("Aggregate [_row_hash#")
