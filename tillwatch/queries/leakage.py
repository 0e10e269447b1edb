"""Target leakage analysis showing why the production model excludes balance error features."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions.features import LEAKY_FEATURES, MODEL_FEATURES
from tillwatch.plans import leakage
from tillwatch.plans.features import (
    build_study_features,
    filter_study_rows,
    with_row_level_features,
)
from tillwatch.sources.datasets import LEDGER


def balance_error_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute density histograms of origin and destination balance errors by label."""
    return leakage.compute_error_histograms(LEDGER.read(spark, data_dir))


def legit_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact tail quantiles of destination balance errors for legitimate transactions."""
    return leakage.compute_error_quantiles(LEDGER.read(spark, data_dir))


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate tail quantiles of destination balance errors for legitimate rows in one scan."""
    return leakage.estimate_error_quantiles(LEDGER.read(spark, data_dir))


def error_flag_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a balance error threshold and compare its flag rates on fraud and legitimate rows."""
    ledger = LEDGER.read(spark, data_dir)
    return leakage.compute_flag_rates(
        leakage.with_error_flag(ledger, leakage.fit_error_threshold(ledger))
    )


def balance_artifact_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rates of balance artifacts that leak the label."""
    return leakage.compute_artifact_rates(LEDGER.read(spark, data_dir))


def single_feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each study feature's exact univariate ROC AUC; values near 0 or 1 suggest leakage."""
    features_df = build_study_features(LEDGER.read(spark, data_dir))
    return leakage.compute_feature_auc(features_df, [*MODEL_FEATURES, *LEAKY_FEATURES])


def approx_feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a fast approximation of each continuous feature's ROC AUC."""
    features = [
        "amount",
        "amount_to_balance_ratio",
        "orig_balance_error",
        "dest_balance_error",
    ]
    return leakage.estimate_feature_auc(_load_study_rows(spark, data_dir), features)


def leakage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-label distributions and class overlap for potentially leaky features."""
    features = [*LEAKY_FEATURES, "amount_to_balance_ratio"]
    return leakage.compute_class_overlap(_load_study_rows(spark, data_dir), features)


def _load_study_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the study rows with only row-level features, which require no shuffle."""
    return with_row_level_features(filter_study_rows(LEDGER.read(spark, data_dir)))
