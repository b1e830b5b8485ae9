"""Compare the corpus jobs that can be expressed in SQL with their DuckDB reference queries."""

import pytest

from tableferry.llm import queries, queries_sql
from tests.support import assert_matches_sql, data_dir

REFERENCE_QUERIES = {
    queries.repeated_passage_removal: (
        queries_sql.WORDS_OUTSIDE_REPEATED_PASSAGES,
        "sf0.001",
    ),
    queries.url_verdicts: (queries_sql.URL_VERDICTS, "sf0.1"),
    queries.warc_round_trip: (queries_sql.ARCHIVED_PAGES, "sf0.01"),
}


@pytest.mark.parametrize("query", REFERENCE_QUERIES, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, query):
    sql, scale = REFERENCE_QUERIES[query]
    assert_matches_sql(query(spark, data_dir(scale)), data_dir(scale), sql)
