"""Transaction-level matching of speed layer and batch layer scores.

The only join key is ``txn_key``, which is not unique. A *pair* is a speed row and a batch row
with the same key. Pairs are generated only when they are the output; see ``comparison`` for the
metrics that are computed without them.
"""

from pyspark.sql import DataFrame

from tillwatch.functions.features import REPAIRED_TXN_KEY
from tillwatch.functions.sql import as_flag, aliased_columns, parse_expressions
from tillwatch.operators.differences import count_pairs_by_difference
from tillwatch.operators.joins import salted_join
from tillwatch.operators.windows import with_row_number

PAIR_COLUMNS = (
    "txn_key",
    "true_label",
    "speed_probability",
    "speed_flagged",
    "batch_probability",
    "batch_flagged",
    "speed_dest_count",
    "batch_dest_count",
)

GRID_BINS = 20

_DEST_COUNTS = ("speed_dest_count", "batch_dest_count")
_DISAGREE = as_flag("speed_flagged != batch_flagged")


def join_layers(speed: DataFrame, batch: DataFrame) -> DataFrame:
    """Return all pairs, with both layers' scores and the ledger's label."""
    return salted_join(
        _select_speed_columns(speed), _select_batch_columns(batch), ["txn_key"]
    ).select(*PAIR_COLUMNS)


def with_agreement(matched: DataFrame) -> DataFrame:
    """Add flag agreement, the destination count difference and an ``outcome`` for plotting."""
    agreement_columns = parse_expressions(
        agree="int(speed_flagged = batch_flagged)",
        dest_count_gap="batch_dest_count - speed_dest_count",
        outcome="""CASE WHEN true_label = 1 THEN 'fraud'
            WHEN speed_flagged = batch_flagged THEN 'agree' ELSE 'disagree' END""",
    )
    return matched.withColumns(agreement_columns)


def find_disagreements(speed: DataFrame, batch: DataFrame) -> DataFrame:
    """Return pairs flagged by only one layer. Joining on the flag avoids generating other pairs."""
    batch_keyed = _select_batch_columns(batch).withColumns(
        parse_expressions(speed_flagged="1 - batch_flagged")
    )
    matched = salted_join(
        _select_speed_columns(speed), batch_keyed, ["txn_key", "speed_flagged"]
    )
    flagged_by = "if(speed_flagged = 1, 'speed', 'batch') AS flagged_by"
    return matched.selectExpr(flagged_by, *PAIR_COLUMNS)


def find_missed_frauds(speed: DataFrame, batch: DataFrame) -> DataFrame:
    """Return fraud pairs missed by at least one layer, without generating other pairs."""
    speed_flag_keys = parse_expressions(
        speed_flagged="explode(if(batch_flagged = 0, array(0, 1), array(0)))"
    )
    frauds = (
        _select_batch_columns(batch)
        .filter("true_label = 1")
        .withColumns(speed_flag_keys)
    )
    matched = salted_join(
        _select_speed_columns(speed), frauds, ["txn_key", "speed_flagged"]
    )
    missed_by = """CASE WHEN batch_flagged = 1 THEN 'speed'
        WHEN speed_flagged = 1 THEN 'batch' ELSE 'both' END AS missed_by"""
    false_negatives = matched.selectExpr(missed_by, *PAIR_COLUMNS)
    return false_negatives.drop("true_label", "speed_flagged", "batch_flagged")


def compute_disagreement_by_count_gap(speed: DataFrame, batch: DataFrame) -> DataFrame:
    """Compute the flag disagreement rate by difference in the layers' destination counts."""
    speed_rows = _select_speed_columns(speed).drop("speed_probability")
    batch_rows = _select_batch_columns(batch).drop("batch_probability", "true_label")
    agg_exprs = aliased_columns(
        n_pairs="sum(n_pairs)", n_disagree=f"sum({_DISAGREE} * n_pairs)"
    )
    return (
        count_pairs_by_difference(speed_rows, batch_rows, "txn_key", *_DEST_COUNTS)
        .groupBy(*aliased_columns(dest_count_gap="difference"))
        .agg(*agg_exprs)
        .withColumns(parse_expressions(disagreement_rate="n_disagree / n_pairs"))
    )


def compute_score_grid(
    speed: DataFrame, batch: DataFrame, n_bins: int = GRID_BINS
) -> DataFrame:
    """Count pairs, frauds and disagreements in a 2D histogram of speed score by batch score.

    Each side is pre-aggregated by key, bin and flag, so even a hot key contributes at most
    ``2 * n_bins`` rows per side to the join.
    """

    def aggregate_by_bin(df: DataFrame, layer: str, **count_exprs: str) -> DataFrame:
        bin_no = aliased_columns(
            **{
                f"{layer}_bin": f"least(int({layer}_probability * {n_bins}), {n_bins - 1})"
            }
        )
        return df.groupBy("txn_key", *bin_no, f"{layer}_flagged").agg(
            *aliased_columns(**count_exprs)
        )

    speed_counts = aggregate_by_bin(
        _select_speed_columns(speed), "speed", speed_rows="count(*)"
    )
    batch_counts = aggregate_by_bin(
        _select_batch_columns(batch),
        "batch",
        batch_rows="count(*)",
        frauds="count_if(true_label = 1)",
    )
    agg_exprs = aliased_columns(
        n_pairs="sum(speed_rows * batch_rows)",
        n_disagree=f"sum({_DISAGREE} * speed_rows * batch_rows)",
        n_fraud="sum(speed_rows * frauds)",
    )
    return (
        speed_counts.join(batch_counts, "txn_key")
        .groupBy("speed_bin", "batch_bin")
        .agg(*agg_exprs)
    )


def with_repaired_key(scores: DataFrame) -> DataFrame:
    return scores.withColumns(parse_expressions(txn_key=REPAIRED_TXN_KEY))


def match_one_to_one(speed: DataFrame, batch: DataFrame) -> DataFrame:
    """Join the layers on key and row number within the key, dropping unmatched rows."""
    speed_order = [
        "speed_dest_count",
        "transaction_id",
        "speed_probability",
        "speed_flagged",
    ]
    label_nulls_last = "coalesce(true_label, 2)"
    batch_order = [
        "batch_dest_count",
        "batch_probability",
        "batch_flagged",
        label_nulls_last,
    ]
    speed_rows = _select_speed_columns(speed, "transaction_id")
    speed_rows = with_row_number(speed_rows, ["txn_key"], speed_order, "occurrence")
    batch_rows = with_row_number(
        _select_batch_columns(batch), ["txn_key"], batch_order, "occurrence"
    )
    matched = speed_rows.join(batch_rows, ["txn_key", "occurrence"])
    return matched.select("txn_key", "occurrence", *PAIR_COLUMNS[1:])


def find_key_mismatches(speed: DataFrame, batch: DataFrame) -> DataFrame:
    """Find keys that identify the same transaction but are formatted differently in each layer."""

    def count_key_variants(scores: DataFrame, layer: str) -> DataFrame:
        key_counts = scores.groupBy(
            *aliased_columns(repaired_key=REPAIRED_TXN_KEY), "txn_key"
        ).count()
        return key_counts.toDF("repaired_key", f"{layer}_key", f"{layer}_rows")

    return (
        count_key_variants(speed, "speed")
        .join(count_key_variants(batch, "batch"), "repaired_key")
        .filter("speed_key != batch_key")
        .select("repaired_key", "speed_key", "batch_key", "speed_rows", "batch_rows")
    )


def _select_speed_columns(speed: DataFrame, *extra_columns: str) -> DataFrame:
    return speed.selectExpr(
        "txn_key",
        "fraud_probability AS speed_probability",
        "is_flagged AS speed_flagged",
        "dest_txn_count_so_far AS speed_dest_count",
        *extra_columns,
    )


def _select_batch_columns(batch: DataFrame) -> DataFrame:
    return batch.selectExpr(
        "txn_key",
        "isfraud AS true_label",
        "batch_fraud_probability AS batch_probability",
        "batch_is_flagged AS batch_flagged",
        "dest_txn_count_so_far AS batch_dest_count",
    )
