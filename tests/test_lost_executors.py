"""Test that salted, sliced and iterative queries return the same rows under executor loss."""

import pytest

from tests.helpers import LARGE_INPUT_CONFIG, assert_same_rows, losing_executors, values
from tillwatch.queries import run_query


@pytest.mark.parametrize(
    "name", ["reconcile_layers", "stratified_folds", "fraud_account_groups"]
)
def test_executor_loss_does_not_change_results(spark, awkward_dir, configure, name):
    expected = values(run_query(spark, name, awkward_dir))
    configure(LARGE_INPUT_CONFIG)
    with losing_executors(spark):
        assert_same_rows(values(run_query(spark, name, awkward_dir)), expected)
