"""Test every named query on sample, edge-case and degenerate tables, against any reference SQL."""

from __future__ import annotations

from functools import partial
from importlib import import_module
from importlib.util import find_spec

import pytest

from starcast.plans.catalogue import QUERIES
from tests.comparison import assert_same_table, collect_all, run_sql


def statement_of(name: str) -> str | None:
    module_name = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(import_module(module_name), name.upper(), None)
        if find_spec(module_name)
        else None
    )


QUERIES_WITH_SQL = sorted(filter(statement_of, QUERIES))
QUERIES_WITHOUT_SQL = sorted(QUERIES.keys() - QUERIES_WITH_SQL)


@pytest.fixture(scope="module")
def results(spark, request):
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    return collect_all(
        {
            (case["name"], case["folder"]): partial(
                QUERIES[case["name"]], spark, request.getfixturevalue(case["folder"])
            )
            for case in selected_cases
        }
    )


@pytest.mark.parametrize(
    "folder", ["small_dir", "awkward_dir", "untrained_dir", "empty_dir"]
)
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(results, request, name, folder):
    expected = run_sql(statement_of(name), request.getfixturevalue(folder))
    assert_same_table(results[name, folder].result(), expected)


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_returns_rows_iff_input_is_nonempty(results, name, folder):
    assert (results[name, folder].result().num_rows > 0) == (folder != "empty_dir")
