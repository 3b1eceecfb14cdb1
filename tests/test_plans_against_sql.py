"""Every plan expressible in SQL returns the same rows as its reference SQL statement."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from edgelog.plans import analytics, decoding, loading, networks, reports, sql, streams
from tests.support import assert_same_rows, query, routes_for_huge_tables, run_to_arrow

STATEMENTS = sql.load_statements()
MODULES = (analytics, decoding, loading, networks, reports, streams)


def get_plan(name: str):
    (module,) = (module for module in MODULES if hasattr(module, name))
    return getattr(module, name)


@pytest.fixture(scope="module")
def results_as_if_huge(spark, odd):
    with routes_for_huge_tables(spark), ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(run_to_arrow, get_plan(name), spark, odd)
            for name in STATEMENTS
        }


@pytest.mark.parametrize("name", STATEMENTS)
def test_plan_matches_reference_sql(run, folder, name):
    assert_same_rows(run(get_plan(name)), query(folder, STATEMENTS[name]))


@pytest.mark.parametrize("name", STATEMENTS)
def test_plan_matches_reference_sql_with_shuffled_and_salted_joins(
    results_as_if_huge, odd, name
):
    expected = query(odd, STATEMENTS[name])
    assert expected, "the odd tables should give every plan something to return"
    assert_same_rows(results_as_if_huge[name].result().to_pylist(), expected)
