"""Publish and read curated tables in the session catalog, so SQL users can query them by name."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.sources.folders import Folder
from tillwatch.sources.tables import Table


def publish_table(df: DataFrame, name: str, warehouse: str) -> DataFrame:
    """Overwrite the table ``database.table``, creating the database if it does not exist.

    Write ``df`` as a new version of the ``Table`` at ``warehouse/table``, then atomically switch
    the catalog entry to that version, so a failed run leaves the previous version in place.
    Columns may be appended. Any other schema change drops and recreates the catalog entry.
    """
    spark = df.sparkSession
    schema = df.schema.toNullable()
    exists = spark.catalog.tableExists(name)
    if exists and spark.catalog.getTable(name).tableType != "EXTERNAL":
        raise ValueError(
            f"{name} is not an external table; replacing it would delete its data"
        )

    def update_catalog_entry(folder: str) -> None:
        columns = (
            [(c.name, c.dataType) for c in spark.catalog.listColumns(name)]
            if exists
            else []
        )
        if exists and columns == df.dtypes[: len(columns)]:
            if new_fields := schema[len(columns) :]:
                spark.sql(
                    f"ALTER TABLE {_quote_identifier(name)} ADD COLUMNS ({new_fields.toDDL()})"
                )
            spark.sql(
                f"ALTER TABLE {_quote_identifier(name)} SET LOCATION :folder",
                args={"folder": folder},
            )
            return
        _create_database(spark, name, warehouse)
        spark.sql(f"DROP TABLE IF EXISTS {_quote_identifier(name)}")
        spark.catalog.createTable(name, folder, "parquet", schema)

    Table(spark, f"{warehouse}/{name.rpartition('.')[2]}").replace(
        df, hand_over=update_catalog_entry
    )
    return spark.table(name)


def publish_view(spark: SparkSession, query: str, name: str, warehouse: str) -> None:
    """Create or replace the view ``database.view``, creating the database if it does not exist."""
    _create_database(spark, name, warehouse)
    spark.sql(f"CREATE OR REPLACE VIEW {_quote_identifier(name)} AS {query}")


def parquet_table_ref(spark: SparkSession, location: str) -> str:
    """Return the SQL table reference for the Parquet files at a location."""
    return f"parquet.`{Folder(spark, location).qualified.replace('`', '``')}`"


def read_table(spark: SparkSession, source: str) -> DataFrame:
    """Read a ``Table`` or plain Parquet by path, or a table by SQL identifier.

    Identifiers include catalog tables and, with the required connector, references such as
    delta.`/a/path`.
    """
    if "/" not in source or source.endswith("`"):
        return spark.table(source)
    table = Table(spark, source)
    return table.read() if table.exists else spark.read.parquet(source)


def _create_database(spark: SparkSession, name: str, warehouse: str) -> None:
    if database := name.rpartition(".")[0]:
        statement = f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} LOCATION :location"
        spark.sql(statement, args={"location": warehouse})


def _quote_identifier(name: str) -> str:
    return ".".join(f"`{part.replace('`', '``')}`" for part in name.split("."))
