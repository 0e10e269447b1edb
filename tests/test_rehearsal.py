"""Test the pipeline end to end on a synthetic ledger."""

from tests.helpers import LARGE_INPUT_CONFIG, create_ledger_df, values
from tillwatch.jobs import rehearsal
from tillwatch.plans import features
from tillwatch.plans.splits import time_split
from tillwatch.sources.datasets import LEDGER


def test_speed_and_batch_layers_share_materialized_holdout(
    spark, at, models, configure, monkeypatch
):
    configure(LARGE_INPUT_CONFIG)
    train_rows = [{"step": step} for step in range(1, 18)]
    excluded_rows = [
        {"namedest": None},
        {"step": None},
        {"newbalancedest": None},
        {"txn_type": "DEBIT"},
    ]
    holdout_rows = [{"isfraud": 1}, {"isfraud": 1}, {"namedest": "", "isfraud": None}]
    create_ledger_df(spark, *train_rows, *excluded_rows, *holdout_rows).write.parquet(
        at("ledger")
    )

    input_dfs = []

    def capture_input(module, name):
        original_func = getattr(module, name)
        monkeypatch.setattr(
            module,
            name,
            lambda *args: input_dfs.append(args[0]) or original_func(*args),
        )

    capture_input(rehearsal, "send_rows")
    capture_input(features, "count_earlier_rows")
    pairs_df = rehearsal.rehearse(spark, at("ledger"), models, at("workspace"), 1, 2)

    assert values(
        pairs_df, "txn_key", "true_label", "speed_dest_count", "batch_dest_count"
    ) == [
        *(
            ("C1|C2|400|100.00", 1, speed, batch)
            for speed in (0, 1)
            for batch in (17, 18)
        ),
        ("C1||400|100.00", None, 0, 0),
    ]
    replay_input_df, batch_input_df = input_dfs
    assert (replay_input_df.count(), batch_input_df.count()) == (3, 4)
    assert set(replay_input_df.inputFiles()) == set(batch_input_df.inputFiles())
    assert not any(at("ledger") in file for file in replay_input_df.inputFiles())


def test_holdout_features_match_full_ledger_features(spark, awkward_dir, either_way):
    ledger_df = LEDGER.read(spark, awkward_dir)
    ledger_df = ledger_df.union(ledger_df.filter("row_id % 5 = 0"))
    split = time_split(ledger_df)
    holdout_df = features.build_holdout_features(
        ledger_df.filter(split.test), ledger_df.filter(split.train)
    )
    expected_df = features.batch_features(ledger_df).filter(split.test)
    assert holdout_df.dtypes == expected_df.dtypes
    assert values(holdout_df) == values(expected_df) != []
