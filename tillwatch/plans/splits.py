"""Train/test splits and cross-validation folds for labelled data."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, percentile

from tillwatch.functions.sql import literal, aliased_columns, parse_expressions
from tillwatch.operators.sizing import materialize_if_large
from tillwatch.operators.windows import count_earlier_rows

TRAIN_SHARE = 0.8
N_FOLDS = 5
N_REPEATS = 2
MIN_TEST_FRAUDS = 5
SEED = 42


@dataclass(frozen=True)
class Split:
    """SQL predicates that select the training and test rows."""

    train: str
    test: str


def split_step(df: DataFrame, train_share: float = TRAIN_SHARE) -> float | None:
    """Return the exact, interpolated ``train_share`` quantile of ``step``, or None if empty."""
    return _compute_step_quantile(
        df.groupBy("step").agg(*aliased_columns(n="count(*)")), train_share
    )


def split_at(step: float | None) -> Split:
    return Split(train=f"step <= {literal(step)}", test=f"step > {literal(step)}")


def time_split(df: DataFrame) -> Split:
    """Return a chronological 80/20 train/test split that keeps each step's rows together."""
    return split_at(split_step(df))


def summarize_time_split(df: DataFrame) -> DataFrame:
    """Summarize the step range, size, fraud rate and class weight of the training and test sets."""
    step_counts = _count_by_step(df)
    cutoff_step = _compute_step_quantile(step_counts, TRAIN_SHARE)
    agg_exprs = aliased_columns(
        split_step=f"double({literal(cutoff_step)})",
        first_step="min(step)",
        last_step="max(step)",
        n_rows="sum(n)",
        n_fraud="sum(frauds)",
        fraud_rate="sum(frauds) / sum(n)",
        class_weight="sum(n - frauds) / greatest(sum(frauds), 1)",
    )
    return step_counts.groupBy(
        *aliased_columns(side=f"if({split_at(cutoff_step).train}, 'train', 'test')")
    ).agg(*agg_exprs)


def build_walk_forward_folds(df: DataFrame, n_folds: int = N_FOLDS) -> DataFrame:
    """Build expanding-window folds by splitting the steps into ``n_folds + 1`` equal periods.

    Each fold tests on one period after the first and trains on all earlier periods. It is marked
    as skipped if its test period has too few frauds to evaluate a model.
    """
    step_counts = _count_by_step(df)
    min_step, max_step = map(
        literal, step_counts.agg(F.min("step"), F.max("step")).first()
    )
    period_length = f"(double({max_step}) - {min_step}) / {n_folds + 1}"
    bounds = parse_expressions(
        train_end=f"{min_step} + fold * {period_length}",
        test_end=f"{min_step} + (fold + 1) * {period_length}",
    )
    split = fold_split("train_end", "test_end")

    def sum_if(condition: str, column: str) -> str:
        return f"sum(if({condition}, {column}, 0))"

    def build_fraud_rate_expr(condition: str) -> str:
        return f"try_divide({sum_if(condition, 'frauds')}, {sum_if(condition, 'n')})"

    agg_exprs = aliased_columns(
        train_size=sum_if(split.train, "n"),
        test_size=sum_if(split.test, "n"),
        test_frauds=sum_if(split.test, "frauds"),
        train_fraud_rate=build_fraud_rate_expr(split.train),
        test_fraud_rate=build_fraud_rate_expr(split.test),
        skipped=f"{sum_if(split.test, 'frauds')} < {MIN_TEST_FRAUDS}",
    )
    per_fold = step_counts.selectExpr("*", f"explode(sequence(1, {n_folds})) AS fold")
    return per_fold.withColumns(bounds).groupBy("fold", *bounds).agg(*agg_exprs)


def fold_split(train_end: str, test_end: str) -> Split:
    return Split(
        train=f"step <= {train_end}", test=f"step > {train_end} AND step <= {test_end}"
    )


def with_stratified_fold(
    df: DataFrame, n_folds: int = N_FOLDS, n_repeats: int = N_REPEATS, seed: int = SEED
) -> DataFrame:
    """Replicate each row once per ``repeat_no`` and assign it a stratified ``fold``.

    Each label's rows are ordered by a hash of ``row_id`` and assigned round-robin, so its fold
    sizes differ by at most one and do not depend on partitioning or input order.
    """
    repeated = df.selectExpr("*", f"explode(sequence(1, {n_repeats})) AS repeat_no")
    hash_order = [f"xxhash64(row_id, repeat_no, {seed})", "row_id"]
    ranked = count_earlier_rows(repeated, ["repeat_no", "isfraud"], hash_order, "fold")
    return ranked.withColumns(parse_expressions(fold=f"int(fold % {n_folds} + 1)"))


def _count_by_step(df: DataFrame) -> DataFrame:
    return materialize_if_large(
        df.groupBy("step").agg(*aliased_columns(n="count(*)", frauds="sum(isfraud)"))
    )


def _compute_step_quantile(step_counts: DataFrame, level: float) -> float | None:
    # Spark's exact percentile is safe here: the input has only one row per hour of history.
    return step_counts.agg(percentile("step", level, col("n"))).first()[0]
