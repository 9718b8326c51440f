"""Compare every query that has a SQL equivalent against DuckDB."""

import pytest

from ratebook import queries
from ratebook.queries.listing import get_all_queries
from ratebook.queries.statements import load_sql_statements
from tests.support.compare import assert_matches_sql

STATEMENTS = load_sql_statements(queries)


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(spark, folder, name):
    assert_matches_sql(get_all_queries()[name](spark, folder), STATEMENTS[name], folder)
