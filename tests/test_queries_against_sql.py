"""Every catalog query with reference SQL must return exactly the same result as that SQL in DuckDB."""

import pytest
from daytally.plans.catalog import all_queries
from daytally.plans.common import get_expected_sql
from daytally.sources import store
from tests.comparing import assert_matches_sql

QUERIES_WITH_SQL = {
    name: query for name, query in all_queries().items() if get_expected_sql(query)
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_query_matches_reference_sql(spark, request, tables, name):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(
        QUERIES_WITH_SQL[name](spark, data_dir),
        get_expected_sql(QUERIES_WITH_SQL[name]),
        data_dir,
    )
