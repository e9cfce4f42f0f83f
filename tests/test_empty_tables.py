"""Test that every query handles empty input tables."""

import pytest

from tallyweave.plans.catalog import QUERIES
from tests.support.compare import assert_rows
from tests.support.tables import write_tables

EXPECTED_ROWS_FOR_EMPTY_INPUT = {
    "follower_hit_rate": [(k, 0, 0, None) for k in (1, 5, 10, 20)],
    "approx_triangle_count": [(0, 0, 0, 0.0)],
}


@pytest.fixture(scope="module")
def empty_tables(small_tables, tmp_path_factory):
    return write_tables(small_tables, tmp_path_factory.mktemp("empty_tables"), {})


@pytest.mark.parametrize("name", QUERIES)
def test_query_on_empty_tables(spark, empty_tables, name):
    assert_rows(
        QUERIES[name](spark, empty_tables), EXPECTED_ROWS_FOR_EMPTY_INPUT.get(name, [])
    )
