"""Test the corpus queries expressible in SQL against their SQL definitions, on tables with nulls."""

import duckdb
import pytest

from fairtally.definitions import get_sql_definition
from fairtally.llm.queries import benchmark_overlap, nearest_embeddings
from tests.support import to_multiset


@pytest.mark.parametrize("query", [benchmark_overlap, nearest_embeddings])
def test_result_matches_sql_definition(spark, sample, odd, query):
    folder = odd or sample
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "embeddings"):
            connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        expected = connection.sql(get_sql_definition(query.__name__))
        result_df = query(spark, folder)
        assert (result_df.columns, to_multiset(result_df)) == (
            expected.columns,
            to_multiset(expected.fetchall()),
        )
