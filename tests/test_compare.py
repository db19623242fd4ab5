"""Comparison of tables as multisets of rows."""

from __future__ import annotations

from shopmarts.operators.compare import multiset_difference, same_rows


def test_equal_tables_do_not_exchange_their_rows(spark):
    rows = spark.range(5000).selectExpr("id div 2 AS k", "string(id % 7) AS t")
    found = multiset_difference(rows, rows.repartition(3))
    assert found.collect() == []
    final = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "EmptyRelation" in final and "hashpartitioning(k" not in final


def test_differences_that_hashes_or_sums_could_miss(spark):
    def table(*rows):
        return spark.createDataFrame(rows, "a bigint, b bigint, c double")

    one = table((None, 5, 0.0), (1, 2, 1.5), (1, 2, 1.5))
    assert same_rows(one, table((1, 2, 1.5), (None, 5, -0.0), (1, 2, 1.5)))
    assert not same_rows(one, table((5, None, 0.0), (1, 2, 1.5), (1, 2, 1.5)))
    twice = multiset_difference(one, table((None, 5, 0.0), (1, 2, 1.5), (None, None, None))).collect()
    assert {tuple(r) for r in twice} == {(1, 2, 1.5, 1), (None, None, None, -1)}
    nested = [spark.sql(f"SELECT array({v}) AS v") for v in ("NULL, 5", "5, NULL")]
    assert not same_rows(*nested)
