"""Check that every query with an exact result matches its reference SQL statement."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from listwright import queries
from tests.messy_tables import generate_messy_tables
from tests.support import (
    LARGE_TABLE_CONF,
    RUN,
    assert_matches_sql,
    settings,
    write_tables,
)

QUERIES = queries.get_queries_by_name()
STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}


@pytest.fixture(scope="module", params=["medium", "messy"])
def comparisons(request, spark):
    """Compare each selected query with its SQL and return the futures by query name.

    A single query leaves cores idle, so four run concurrently. The sample tables use the
    default configuration, and the messy tables use the large-table configuration.
    """
    folder = request.getfixturevalue(f"{request.param}_folder")
    tests = (
        item for item in request.session.items if "comparisons" in item.fixturenames
    )
    names = dict.fromkeys(item.callspec.params["name"] for item in tests)

    def compare(name):
        assert_matches_sql(QUERIES[name](spark, folder), STATEMENTS[name], folder)

    with settings(spark, LARGE_TABLE_CONF if request.param == "messy" else {}):
        with ThreadPoolExecutor(4) as pool:
            return {name: pool.submit(compare, name) for name in names}


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_sql(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize(
    "name",
    [
        "segments_refresh",
        "member_exclusions",
        "member_beneficiaries",
        "daily_refresh_strict",
    ],
)
def test_query_matches_sql_with_nulls_in_exclusion_lists(spark, tmp_path, name):
    tables = generate_messy_tables(seed=2, blocking_nulls=True)
    tables["address_lists"].append({"list_name": "crm_blocked", "email": None})
    folder = write_tables(tmp_path, tables)
    assert_matches_sql(QUERIES[name](spark, folder), STATEMENTS[name], folder)


@pytest.mark.parametrize(
    "name",
    [
        "daily_refresh",
        "daily_refresh_strict",
        "daily_refresh_restart",
        "daily_refresh_test_mode",
    ],
)
def test_daily_queries_return_no_rows_when_upstream_is_stale(spark, tmp_path, name):
    stale_ledger = [{"job": "crm_load", "last_run_at": RUN.at.replace(day=30)}]
    folder = write_tables(
        tmp_path, {**generate_messy_tables(seed=3), "run_ledger": stale_ledger}
    )
    result = QUERIES[name](spark, folder)
    assert result.isEmpty()
    assert_matches_sql(result, STATEMENTS[name], folder)


@pytest.mark.parametrize(
    "name",
    ["suppression_counts", "cohort_counts", "crm_integrity_report", "holders_per_day"],
)
def test_reports_keep_their_rows_when_tables_are_empty(spark, empty_folder, name):
    assert_matches_sql(
        QUERIES[name](spark, empty_folder), STATEMENTS[name], empty_folder
    )


def test_only_estimates_models_and_linkage_lack_reference_sql():
    approximate_modules = (queries.estimates, queries.predictions)
    exact_queries = {
        name
        for name, query in QUERIES.items()
        if inspect.getmodule(query) not in approximate_modules
    }
    assert exact_queries - STATEMENTS.keys() == {
        "partner_fuzzy_linkage",
        "typed_form_linkage",
    }
