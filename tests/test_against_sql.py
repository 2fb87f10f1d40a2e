"""Compare each query with its DuckDB reference SQL on edge-case rows and empty tables."""

from itertools import product

import pytest

from forecourt.catalog import all_queries
from tests import awkward
from tests.support import (
    assert_same_rows,
    run_cases_concurrently,
    run_sql,
    get_reference_sql,
    write_tables,
)

QUERIES = {
    name: query for name, query in all_queries().items() if get_reference_sql(query)
}
CASES = list(product(["awkward", "empty"], QUERIES))


@pytest.fixture(scope="module")
def folders(tmp_path_factory, data_root):
    root = tmp_path_factory.mktemp("tables")
    return {
        "awkward": write_tables(
            root / "awkward",
            **awkward.load_tables_with_edge_cases(data_root / "sf0.001")
        ),
        "empty": write_tables(root / "empty"),
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    def run_query(case):
        tables, name = case
        result_df = QUERIES[name](spark, folders[tables])
        return result_df.columns, result_df.collect()

    selected = [
        item.callspec for item in request.session.items if item.parent is request.node
    ]
    return run_cases_concurrently(
        run_query, [(case.params["tables"], case.params["name"]) for case in selected]
    )


@pytest.mark.parametrize(("tables", "name"), CASES)
def test_query_matches_reference_sql(results, folders, tables, name):
    actual_columns, actual = results[tables, name].result()
    expected_columns, expected = run_sql(
        get_reference_sql(QUERIES[name]), folders[tables]
    )
    assert actual_columns == expected_columns
    assert expected or tables == "empty"
    assert_same_rows(actual, expected)
