import pytest

from tests.support import assert_same_rows, run_sql
from tillstar.llm import queries
from tillstar.llm.statements import sql_statements


@pytest.mark.parametrize("name", sorted(sql_statements()))
def test_query_matches_reference_sql(spark, sample_dir, name):
    assert_same_rows(
        getattr(queries, name)(spark, sample_dir),
        run_sql(sample_dir, sql_statements()[name]),
    )
