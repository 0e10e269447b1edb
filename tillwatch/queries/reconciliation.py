"""Queries that reconcile speed layer scores with batch scores and ground truth labels."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.jobs import reconcile
from tillwatch.jobs.batch_layer import summarize_scores
from tillwatch.jobs.rehearsal import rehearse
from tillwatch.plans import comparison, labels, matching
from tillwatch.sources.datasets import (
    BATCH_SCORES,
    IN_SERVICE,
    LEDGER,
    MODELS,
    SPEED_SCORES,
    SUCCESSOR,
    VERDICTS,
    read_score_tables,
)
from tillwatch.sources.scratch import scratch_location


def reconcile_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join speed and batch scores on the natural key and mark whether they agree."""
    return reconcile.reconcile(spark, *_layer_locations(data_dir))


def reconciliation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the match count, agreement rate and each layer's ranking metrics."""
    return reconcile.summarize(spark, *_layer_locations(data_dir))


def reconcile_one_to_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the layers one-to-one without dropping large amounts or fanning out replayed rows."""
    return reconcile.reconcile_one_to_one(spark, *_layer_locations(data_dir))


def replay_to_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end from a ledger replay and return the reconciled pairs."""
    ledger = LEDGER.location(data_dir)
    model_store = MODELS.location(data_dir)
    workspace = scratch_location(spark, "rehearsal")
    pairs = rehearse(spark, ledger, model_store, workspace, IN_SERVICE, SUCCESSOR)
    return pairs.select(*matching.PAIR_COLUMNS)


def batch_table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and fraud counts of the published batch scores."""
    return summarize_scores(BATCH_SCORES.read(spark, data_dir))


def reconcile_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report join key coverage, including unmatched keys and duplicates that cause fan-out."""
    return comparison.compute_key_coverage(
        comparison.count_by_key(*read_score_tables(spark, data_dir))
    )


def key_format_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions whose join keys differ because the layers format amounts differently."""
    return matching.find_key_mismatches(*read_score_tables(spark, data_dir))


def flag_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate matched transactions by speed and batch layer flags."""
    return comparison.flag_crosstab(
        comparison.count_by_key(*read_score_tables(spark, data_dir))
    )


def layer_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions flagged by only one layer."""
    return matching.find_disagreements(*read_score_tables(spark, data_dir))


def missed_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return false negatives: fraudulent transactions that either layer failed to flag."""
    return matching.find_missed_frauds(*read_score_tables(spark, data_dir))


def count_gap_vs_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure layer disagreement by how much account history the speed layer is missing."""
    return matching.compute_disagreement_by_count_gap(
        *read_score_tables(spark, data_dir)
    )


def score_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 50-bin score histogram for each layer."""
    return comparison.compute_score_histograms(
        comparison.compute_weighted_scores(*read_score_tables(spark, data_dir))
    )


def score_agreement_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 2D histogram of matched speed and batch scores to show where they diverge."""
    return matching.compute_score_grid(*read_score_tables(spark, data_dir))


def confusion_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix, precision, recall and F1 for each layer."""
    return comparison.compute_confusion_metrics(
        comparison.count_by_key(*read_score_tables(spark, data_dir))
    )


def precision_recall_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each layer's full precision-recall curve for threshold selection."""
    weighted_scores = comparison.compute_weighted_scores(
        *read_score_tables(spark, data_dir)
    )
    return comparison.precision_recall_curves(weighted_scores)


def best_flag_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the flag threshold that maximizes F1 for each layer."""
    return comparison.find_best_thresholds(
        comparison.compute_weighted_scores(*read_score_tables(spark, data_dir))
    )


def three_way_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the speed score, batch score and ground truth label for every key in either layer."""
    verdicts = VERDICTS.read(spark, data_dir)
    return labels.build_three_way_comparison(
        *read_score_tables(spark, data_dir), verdicts
    )


def _layer_locations(data_dir: str) -> tuple[str, str]:
    return SPEED_SCORES.location(data_dir), BATCH_SCORES.location(data_dir)
