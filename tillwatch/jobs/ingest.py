"""Ingest raw CSV files into a typed table and build a ledger from it."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators.windows import with_row_number
from tillwatch.schemas import CSV_FIELDS, get_column_names
from tillwatch.sources.catalog import read_table
from tillwatch.sources.deliveries import (
    read_files,
    read_lines,
    parse_csv_by_header,
    parse_csv_lines,
)
from tillwatch.sources.tables import Load, Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestReport:
    accepted: int
    quarantined: int


def ingest_files(
    spark: SparkSession, source: str, table: str, quarantine: str, extra_fields: int = 0
) -> IngestReport:
    """Load the valid lines of raw CSV files into a typed table.

    Malformed lines go to ``quarantine`` with their file, line number and rejection reason. Both
    tables are overwritten, so the job is idempotent. Some exports have ``extra_fields`` after the
    label, which are ignored.
    """
    return _write_ingested_rows(
        *parse_csv_lines(read_lines(spark, source), extra_fields), table, quarantine
    )


def ingest_exports(
    spark: SparkSession, source: str, table: str, quarantine: str
) -> IngestReport:
    """Load CSV exports with varying schemas into one typed table, matching columns by header.

    Unknown columns are ignored and missing columns are null. Malformed lines go to
    ``quarantine``. The job is idempotent.
    """
    return _write_ingested_rows(
        *parse_csv_by_header(read_files(spark, source)), table, quarantine
    )


def build_ledger(spark: SparkSession, table: str, ledger: str) -> Load:
    """Build a ledger from ingested rows, assigning ``row_id`` by file name and line number."""
    numbered_df = with_row_number(
        read_table(spark, table), [], ["file_name", "line_no"], "row_id"
    )
    return Table(spark, ledger).replace(
        numbered_df.select("row_id", *get_column_names(CSV_FIELDS))
    )


def _write_ingested_rows(
    accepted_df: DataFrame, rejected_df: DataFrame, table: str, quarantine: str
) -> IngestReport:
    report = IngestReport(
        accepted=Table(accepted_df.sparkSession, table).replace(accepted_df).total_rows,
        quarantined=Table(rejected_df.sparkSession, quarantine)
        .replace(rejected_df)
        .total_rows,
    )
    log.info("ingested into %s: %s", table, report)
    return report
