"""Check every query that has a SQL definition against DuckDB, using tables with edge-case rows."""

import pytest

from tallyweave.plans.catalog import QUERIES, get_sql_definition
from tallyweave.sources.scratch import materialize
from tests.support.compare import assert_matches_sql, recorded_plans

UNSCALABLE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


@pytest.mark.parametrize("name", [name for name in QUERIES if get_sql_definition(name)])
def test_query_matches_sql_definition(spark, odd_tables, name):
    with recorded_plans() as plans:
        result_df = QUERIES[name](spark, odd_tables)
    assert_matches_sql(result_df, get_sql_definition(name), odd_tables)
    plans.append(result_df._jdf.queryExecution().executedPlan().toString())
    assert not [
        operator
        for operator in UNSCALABLE_OPERATORS
        for plan in plans
        if operator in plan
    ]


def test_records_plans_for_materialized_results(spark):
    with recorded_plans() as plans:
        materialize(spark.range(2).crossJoin(spark.range(2).toDF("other")))
    assert [operator for operator in UNSCALABLE_OPERATORS if operator in plans[0]]
