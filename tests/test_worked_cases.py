"""Tests for reports on small synthetic datasets with manually calculated expected results."""

import pytest

from tests.helpers import create_df, create_ledger_df, make_staged_record, values
from tillwatch import schemas
from tillwatch.plans.matching import GRID_BINS
from tillwatch.queries import run_query

# Key, speed score, batch score and label. Key "a" is duplicated in the speed layer.
SCORES = [
    ("a", 1.0, 1.0, 1),
    ("b", 0.5, 0.0, 0),
    ("c", 0.0, 0.5, 1),
    ("d", 0.0, 0.0, None),
]


@pytest.fixture
def report(spark, at):
    def run(query_name, *columns, **tables):
        for table_name, df in tables.items():
            df.write.parquet(at(f"{table_name}.parquet"))
        return values(run_query(spark, query_name, at("")), *columns)

    return run


@pytest.fixture
def layers(spark):
    speed_rows = [
        {"txn_key": key, "fraud_probability": p, "is_flagged": int(p >= 0.5)}
        for key, p, _, _ in [*SCORES, SCORES[0]]
    ]
    columns = ("txn_key", "batch_fraud_probability", "batch_is_flagged", "isfraud")
    batch_rows = [
        dict(zip(columns, (key, p, int(p >= 0.5), label)))
        for key, _, p, label in SCORES
    ]
    return {
        "speed_scores": create_df(spark, schemas.SPEED_SCORES, speed_rows),
        "batch_scores": create_df(spark, schemas.BATCH_SCORES, batch_rows),
    }


def test_counts_transactions_per_origin_and_destination_account(spark, report):
    ledger_df = create_ledger_df(spark, {}, {}, {"nameorig": "C2", "namedest": None})
    counts = report("account_txn_counts", txn_history=ledger_df)
    assert counts == [
        ("destination", "C2", 2),
        ("origin", "C1", 2),
        ("origin", "C2", 1),
    ]


def test_staging_report_counts_in_progress_malformed_and_valid_lines(spark, report):
    valid_record = make_staged_record()
    lines = [
        *[("16", "a", valid_record)] * 2,
        ("16", "a", "{"),
        ("16", ".b", valid_record),
        ("17", ".c", ""),
    ]
    staged_df = create_df(spark, schemas.STAGED_LINES, lines)
    folder_counts = report("staging_folder_report", staged_lines=staged_df)
    assert folder_counts == [("16", 4, 1, 1, 2), ("17", 1, 1, 0, 0)]


def test_batch_summary_counts_unlabelled_rows_in_total_but_not_as_fraud(report, layers):
    assert report("batch_table_summary", **layers) == [(4, 2)]


def test_agreement_grid_counts_score_pairs_per_cell(report, layers):
    mid_bin, top_bin = GRID_BINS // 2, GRID_BINS - 1
    expected = [
        (0, 0, 1, 0, 0),
        (0, mid_bin, 1, 1, 1),
        (mid_bin, 0, 1, 1, 0),
        (top_bin, top_bin, 2, 0, 2),
    ]
    assert report("score_agreement_grid", **layers) == expected


def test_best_threshold_may_allow_false_positives(report, layers):
    best_thresholds = report(
        "best_flag_thresholds", "layer", "threshold", "f1", **layers
    )
    assert best_thresholds == [
        ("batch", 0.5, 1.0),
        ("speed", 0.0, pytest.approx(6 / 7)),
    ]
