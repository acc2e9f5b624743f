"""Tests that each query with a companion SQL file returns the same result as that SQL statement."""

from __future__ import annotations

from pathlib import Path

import stratamart
from stratamart.queries import all_queries, get_sql_statement
from tests.support import assert_matches_sql, runs

QUERIES_WITH_SQL = {
    name: query for name, query in all_queries().items() if get_sql_statement(query)
}


def test_every_sql_file_has_matching_query():
    assert sorted(
        file.stem for file in Path(stratamart.__file__).parent.glob("*/*.sql")
    ) == sorted(QUERIES_WITH_SQL)


@runs(*QUERIES_WITH_SQL.values())
def test_query_result_matches_sql(query, result_table, data_dir):
    assert_matches_sql(result_table, data_dir, get_sql_statement(query))
