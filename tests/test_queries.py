"""Test that every query with a reference SQL statement exactly matches that statement's result."""

from functools import partial

import pytest

from martwright.cli import QUERIES
from martwright.concurrency import run_concurrently
from martwright.plans.statements import SQL_DIRS, load_statement
from tests.support import assert_matches_sql

QUERIES_WITH_REFERENCE_SQL = sorted(
    {file.stem for folder in SQL_DIRS for file in folder.glob("*.sql")} & set(QUERIES)
)


@pytest.fixture(scope="module")
def cases(spark, sample_dir, awkward_dir, empty_dir):
    """Return (session, input directory) pairs. Edge-case tables use large-table join strategies."""
    no_broadcast_session = spark.newSession()
    no_broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return [
        (spark, sample_dir),
        (no_broadcast_session, awkward_dir),
        (spark, empty_dir),
    ]


@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
def test_query_matches_reference_sql_on_sample_edge_case_and_empty_tables(
    spark, cases, name
):
    def check_query(session, input_dir):
        assert_matches_sql(
            QUERIES[name](session, input_dir), load_statement(name), input_dir
        )

    run_concurrently(spark, *(partial(check_query, *case) for case in cases))
