"""Definitions and readers for the Parquet datasets in a data directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tillwatch import schemas, settings
from tillwatch.sources.tables import Table


@dataclass(frozen=True)
class Dataset:
    name: str
    schema: str

    def location(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(
            *_resolve_data_paths(spark, self.location(data_dir))
        )

    def stream(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Stream the table's current contents in bounded micro-batches, in no particular order."""
        reader = create_rate_limited_reader(spark).schema(self.schema)
        return reader.parquet(self.location(data_dir), recursiveFileLookup=True)

    def read_at(self, spark: SparkSession, location: str) -> DataFrame:
        """Read a file, or a folder recursively, using this dataset's schema."""
        reader = spark.read.schema(self.schema)
        return reader.parquet(
            *_resolve_data_paths(spark, location), recursiveFileLookup=True
        )

    def stream_at(
        self, spark: SparkSession, location: str, bounded: bool = True
    ) -> DataFrame:
        """Stream files as they arrive in a folder, using this dataset's schema.

        ``bounded`` limits the micro-batch size, so files that arrived together may be split
        across micro-batches.
        """
        table = Table(spark, location)
        if table.exists and table.last_load.base_no > 0:
            raise ValueError(
                f"{location} has been rewritten; a stream would see its rows again"
            )
        reader = create_rate_limited_reader(spark) if bounded else spark.readStream
        return reader.schema(self.schema).parquet(location, recursiveFileLookup=True)


LEDGER = Dataset("txn_history", schemas.TXN_HISTORY)
CSV_LINES = Dataset("csv_lines", schemas.CSV_LINES)
MESSAGES = Dataset("txn_messages", schemas.TOPIC_MESSAGES)
MODELS = Dataset("model_nodes", schemas.MODEL_NODES)
SPEED_SCORES = Dataset("speed_scores", schemas.SPEED_SCORES)
STAGED_LINES = Dataset("staged_lines", schemas.STAGED_LINES)
BATCH_SCORES = Dataset("batch_scores", schemas.BATCH_SCORES)
VERDICTS = Dataset("fraud_verdicts", schemas.VERDICTS)

# Version numbers of the two models in a data directory's model store.
IN_SERVICE, SUCCESSOR = 1, 2


def read_score_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the speed-layer and batch-layer score tables."""
    return SPEED_SCORES.read(spark, data_dir), BATCH_SCORES.read(spark, data_dir)


def is_archive(location: str) -> bool:
    """Return whether a location is a Parquet archive of text lines rather than raw text files."""
    return location.rstrip("/").endswith(".parquet")


def create_rate_limited_reader(spark: SparkSession) -> DataStreamReader:
    """Create a stream reader that splits a file backlog into micro-batches, oldest files first."""
    return spark.readStream.option(
        "maxBytesPerTrigger", settings.get_replay_batch_bytes(spark)
    )


def _resolve_data_paths(spark: SparkSession, location: str) -> list[str]:
    """Return the current version's folders for a ``Table``, otherwise the location itself."""
    table = Table(spark, location)
    if not table.exists:
        return [location]
    return [
        table.folder_of(load_no)
        for load_no in range(table.last_load.base_no, table.n_loads)
    ]
