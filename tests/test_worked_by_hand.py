"""Test queries on small synthetic inputs against hand-computed results."""

import pytest

from forecourt.catalog import all_queries
from tests.support import assert_same_rows, run_cases_concurrently, write_tables
from tests.worked_examples import EXAMPLES

QUERIES = all_queries()


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("worked")

    def run_query(name):
        return QUERIES[name](
            spark, write_tables(root / name, **EXAMPLES[name][0])
        ).collect()

    return run_cases_concurrently(run_query, EXAMPLES)


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_matches_hand_computed_rows(results, name):
    assert_same_rows(results[name].result(), EXAMPLES[name][1])
