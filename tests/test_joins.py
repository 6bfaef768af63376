import pytest

from opsframe.operators.joins import STRATEGIES, join_with_strategy
from opsframe.sources.tables import read_table


@pytest.mark.parametrize("strategy", [None, *STRATEGIES])
def test_every_strategy_gives_the_same_rows(spark, sf0001, strategy):
    lines = read_table(spark, sf0001, "lineitem").select("l_orderkey", "l_linenumber", "l_quantity")
    orders = read_table(spark, sf0001, "orders").select("o_orderkey", "o_custkey").withColumnRenamed("o_orderkey", "l_orderkey")
    plain = sorted(map(tuple, lines.join(orders, "l_orderkey").collect()))
    hinted = join_with_strategy(lines, orders, ["l_orderkey"], strategy=strategy)
    assert sorted(map(tuple, hinted.collect())) == plain
    if strategy == "merge":
        assert "SortMergeJoin" in hinted._jdf.queryExecution().executedPlan().toString()
