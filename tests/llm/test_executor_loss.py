"""Test that corpus operators that rank, number or write rows stay deterministic when shuffle output is lost."""

from collections import Counter

import pytest

from tallyhouse.llm import queries
from tests.support.losses import check_with_shuffle_loss

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.mark.parametrize(
    "query", [queries.packed_documents, queries.archived_pages, queries.repeated_lines]
)
def test_results_are_unchanged_after_stage_recomputation(spark, samples, query):
    def collect_rows():
        return Counter(query(spark, f"{samples}/sf0.001").collect())

    def assert_matches_baseline():
        assert collect_rows() == baseline

    baseline = collect_rows()
    check_with_shuffle_loss(spark, assert_matches_baseline)
