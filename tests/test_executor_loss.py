"""Results must not change when shuffle output is lost and Spark recomputes it.

These tests cover the queries that depend on partition IDs.
"""

import pytest

from tallyhouse.queries.catalog import QUERIES
from tests.support.compare import assert_same_rows
from tests.support.duck import run_reference_query
from tests.support.losses import check_with_shuffle_loss

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.mark.parametrize(
    "name", ["surrogate_keys", "load_fact_deliveries", "courier_statement_lines"]
)
def test_recomputed_stages_return_same_rows(spark, unruly_dir, name):
    expected = run_reference_query(name, unruly_dir)
    check_with_shuffle_loss(
        spark, lambda: assert_same_rows(QUERIES[name](spark, unruly_dir), expected)
    )
