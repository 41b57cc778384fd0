"""Check that queries match their SQL definitions and use no cross joins or Python UDFs."""

import re

import pytest

from aerotally.catalogue import discover_queries
from aerotally.definitions import get_sql_definition
from tests.support import assert_matches_sql, get_physical_plan

QUERIES_WITH_SQL = {
    name: query
    for name, query in discover_queries().items()
    if get_sql_definition(query)
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_definition(spark, data_dir, name):
    query = QUERIES_WITH_SQL[name]
    result_df = query(spark, data_dir)
    assert_matches_sql(result_df, get_sql_definition(query), data_dir)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", get_physical_plan(result_df)
    )
