"""Tests for transaction keys, features and train/test splits on small hand-written ledgers."""

import pytest

from tests.helpers import create_df, create_ledger_df, values
from tillwatch.plans import features, leakage, matching, splits


def collect_ordered_values(df, column):
    return [value for _, value in sorted(values(df, "row_id", column))]


def test_keys_format_amounts_with_two_decimals_and_no_exponent(spark):
    amounts = {
        1e7: "10000000.00",
        12_345_678.91: "12345678.91",
        0.125: "0.13",
        -0.0: "0.00",
    }
    ledger_df = create_ledger_df(
        spark, *({"amount": amount, "nameorig": "C|1"} for amount in amounts)
    )
    keys = collect_ordered_values(features.batch_features(ledger_df), "txn_key")
    assert keys == [f"C|1|C2|400|{text}" for text in amounts.values()]


def test_key_repair_rewrites_only_text_after_last_delimiter(spark):
    rows = [
        ("a|b|1|1.25E7", 1.25e7),
        ("a|1.0|1.0", 1.0),
        ("no bar", 2.5),
        ("a|b|1", None),
    ]
    df = create_df(spark, "txn_key string, amount double", rows)
    repaired_keys = {key for key, _ in values(matching.with_repaired_key(df))}
    assert repaired_keys == {"a|b|1|12500000.00", "a|1.0|1.00", "2.50", "a|b|1"}


def test_amount_to_balance_ratio_is_null_when_undefined(spark):
    ledger_df = create_ledger_df(
        spark, *({"oldbalanceorg": balance} for balance in (99.0, 0.0, -1.0, None))
    )
    ratios = collect_ordered_values(
        features.batch_features(ledger_df), "amount_to_balance_ratio"
    )
    assert ratios == [1.0, 100.0, None, None]


def test_batch_features_count_scored_types_and_study_features_count_all(spark):
    txn_types = ["PAYMENT", "TRANSFER", "transfer", None, "CASH_OUT"]
    ledger_df = create_ledger_df(
        spark, *({"txn_type": txn_type} for txn_type in txn_types), {"step": None}
    )
    assert collect_ordered_values(
        features.batch_features(ledger_df), "dest_txn_count_so_far"
    ) == [0, 1]
    assert collect_ordered_values(
        features.build_study_features(ledger_df), "dest_txn_count_so_far"
    ) == [1, 4]


def test_step_ties_break_by_sender_in_batch_and_by_row_id_in_study(spark):
    ledger_df = create_ledger_df(
        spark, *({"nameorig": name} for name in "bBb"), {"step": 1}
    )
    assert collect_ordered_values(
        features.batch_features(ledger_df), "dest_txn_count_so_far"
    ) == [2, 1, 3, 0]
    assert collect_ordered_values(
        features.build_study_features(ledger_df), "dest_txn_count_so_far"
    ) == [1, 2, 3, 0]


def test_risk_encoding_does_not_leak_labels_from_same_or_later_steps(spark):
    history = [(1, 1), (1, 0), (2, None), (2, 1), (3, 0)]
    ledger_df = create_ledger_df(
        spark, *({"step": step, "isfraud": label} for step, label in history)
    )
    risks = collect_ordered_values(
        features.with_risk_encoding(ledger_df, "txn_type", "risk"), "risk"
    )
    assert risks == [None, None, 0.5, 0.5, pytest.approx(2 / 3)]


def test_steps_at_int32_bounds_do_not_overflow(spark):
    ledger_df = create_ledger_df(spark, {"step": -(2**31)}, {"step": 2**31 - 1})
    assert collect_ordered_values(
        features.with_rolling_txn_count(ledger_df), "recent_count"
    ) == [0, 0]
    assert collect_ordered_values(
        features.with_time_since_last(ledger_df), "steps_since_last"
    ) == [None, 2**32 - 1]


def test_threshold_is_fitted_on_signed_errors_and_applied_to_absolute_errors(spark):
    errors = [(-500, 0), (0, 0), (10, 0), (9000, 1)]
    overrides = (
        {"newbalancedest": 100.0 - error, "isfraud": label} for error, label in errors
    )
    ledger_df = create_ledger_df(spark, *overrides, {"newbalancedest": None})
    threshold = leakage.fit_error_threshold(ledger_df)
    assert threshold == pytest.approx(9.8)
    assert collect_ordered_values(
        leakage.with_error_flag(ledger_df, threshold), "dest_error_flag"
    ) == [1, 0, 1, 1, 0]


def test_time_split_respects_step_boundaries_and_computes_weights_without_fraud(spark):
    ledger_df = create_ledger_df(
        spark, *({"step": step} for step in (1, 2, 2, 2, 2, 2, 2, 2, 2, 3))
    )
    summary = values(
        splits.summarize_time_split(ledger_df), "side", "n_rows", "class_weight"
    )
    assert summary == [("test", 1, 1.0), ("train", 9, 9.0)]


@pytest.mark.parametrize("last_step", [7, 50, 743])
def test_walk_forward_test_sets_cover_each_later_row_once(spark, last_step):
    ledger_df = create_ledger_df(
        spark, *({"step": step} for step in range(1, last_step + 1))
    )
    folds = values(
        splits.build_walk_forward_folds(ledger_df),
        "fold",
        "train_size",
        "test_size",
        "skipped",
    )
    total_sizes = [train_size + test_size for _, train_size, test_size, _ in folds]
    assert total_sizes == [
        *(train_size for _, train_size, _, _ in folds[1:]),
        last_step,
    ]
    assert all(skipped for *_, skipped in folds)
