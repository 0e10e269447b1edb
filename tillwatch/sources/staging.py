"""The staging area: scored records stored as JSON Lines, partitioned by the hour of the write."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, regexp_extract
from pyspark.sql.streaming import DataStreamReader

from tillwatch.functions.clock import JSON_TIME_OPTIONS
from tillwatch.functions.sql import aliased_columns
from tillwatch.schemas import STAGED_FIELDS, STAGED_LINES, Field
from tillwatch.sources import json_records
from tillwatch.sources.datasets import create_rate_limited_reader, is_archive
from tillwatch.sources.folders import Folder

# Hourly directories are named like 2024-01-28--16. The pattern captures the last one in a path.
_HOUR_FORMAT = "%Y-%m-%d--%H"
_HOUR_FOLDER_PATTERN = r".*/(\d{4}-\d\d-\d\d--\d\d)/"

_IS_COMMITTED = "NOT startswith(file_name, '.')"

# The scorer also writes each record's source message id. The landing job ignores that field.
_OUTPUT_FIELDS = (Field("msg_id", "msg_id", "bigint"), *STAGED_FIELDS)


def write_scores(
    scored: DataFrame, staging: str, load_id: str, checkpoint: str
) -> None:
    """Write a load of scored records to the current hour's directory, atomically and exactly once.

    The hour is first recorded in the checkpoint directory, so a retry checks the same path.
    """
    staging_dir, checkpoint_dir = (
        Folder(scored.sparkSession, path) for path in (staging, checkpoint)
    )
    [hour] = checkpoint_dir.names(f"hours/{load_id}/*") or [
        f"{datetime.now(UTC):{_HOUR_FORMAT}}"
    ]
    checkpoint_dir.create(f"hours/{load_id}/{hour}")
    load_path = f"{hour}/scored-{load_id}"
    if staging_dir.exists(load_path):
        return
    records = scored.selectExpr(
        *(f"{field.column} AS {field.name}" for field in _OUTPUT_FIELDS)
    )
    with staging_dir.committing(load_path) as pending:
        records.write.options(**JSON_TIME_OPTIONS).json(pending.location)


def read_scores(spark: SparkSession, staging: str) -> DataFrame:
    """Read the records committed by ``write_scores``."""
    schema = ", ".join(f"{field.name} {field.type}" for field in _OUTPUT_FIELDS)
    reader = spark.read.schema(schema).options(**JSON_TIME_OPTIONS)
    records = reader.json(staging, recursiveFileLookup=True, mode="FAILFAST")
    return records.toDF(*(field.column for field in _OUTPUT_FIELDS))


def read_lines(spark: SparkSession, staging: str) -> DataFrame:
    """Read ``folder``, ``file_name`` and ``line_text`` from a staging area or its archive."""
    return _read_text_lines(spark.read, staging)


def stream_lines(spark: SparkSession, staging: str) -> DataFrame:
    """Read the same columns as ``read_lines``, as a stream that picks up new files."""
    return _read_text_lines(
        spark.readStream if is_archive(staging) else create_rate_limited_reader(spark),
        staging,
    )


def parse_committed_records(lines: DataFrame) -> DataFrame:
    """Parse the well-formed records from committed files, whose names have no leading dot."""
    committed_lines = lines.filter(_IS_COMMITTED).drop("file_name")
    return json_records.parse_well_formed(committed_lines, "line_text", STAGED_FIELDS)


def build_folder_report(lines: DataFrame) -> DataFrame:
    """Count the total, uncommitted, malformed and well-formed lines per ``folder``."""
    metrics = aliased_columns(
        n_lines="count(*)",
        n_unfinished=f"count_if(NOT {_IS_COMMITTED})",
        n_malformed=f"count_if({_IS_COMMITTED} AND NOT well_formed)",
        n_records=f"count_if({_IS_COMMITTED} AND well_formed)",
    )
    return (
        json_records.parse_records(lines, "line_text", STAGED_FIELDS)
        .groupBy("folder")
        .agg(*metrics)
    )


def _read_text_lines(
    reader: DataFrameReader | DataStreamReader, staging: str
) -> DataFrame:
    if is_archive(staging):
        return reader.schema(STAGED_LINES).parquet(staging, recursiveFileLookup=True)
    return reader.text(staging, recursiveFileLookup=True).select(
        regexp_extract("_metadata.file_path", _HOUR_FOLDER_PATTERN, 1).alias("folder"),
        col("_metadata.file_name").alias("file_name"),
        col("value").alias("line_text"),
    )
