"""Versioned Parquet tables with idempotent loads, so that a job can be rerun after a crash.

Each load is committed atomically as one partition, ``version_no=<n>``, containing its data files
and audit record. Superseded loads are archived in a subdirectory that Spark ignores. Every version
therefore stays readable through this module, while other readers see the current version as plain
partitioned Parquet. A table supports one writer at a time; a concurrent writer fails rather than
overwriting a load.
"""

import hashlib
import json
import uuid
from bisect import bisect_left
from collections.abc import Callable
from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillwatch.operators.reshape import union_by_name
from tillwatch.sources.folders import Folder

_RETIRED = "_retired"
_LOAD_IDS = "_load_ids"
_AUDIT_RECORD = "_audit/load.json"
_AUDIT_COLUMNS = (
    "version_no int, load_id string, operation string, committed_at timestamp, "
    "records_read bigint, rows_written bigint, total_rows bigint"
)


@dataclass(frozen=True)
class Load:
    """Audit record for one load. Its snapshot spans loads ``base_no`` through ``version_no``."""

    version_no: int
    base_no: int
    load_id: str
    operation: str
    committed_at: str
    records_read: int
    rows_written: int
    total_rows: int
    table_schema: dict = field(repr=False)


class Table:
    """A versioned Parquet table. A load whose ID is already committed is not written again.

    Opening the table and committing a load take few storage calls, even with a long history.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._folder = Folder(spark, location)
        upper_bound = 1
        while self._place(upper_bound - 1):
            upper_bound *= 2
        n_loads = bisect_left(
            range(upper_bound - 1), True, key=lambda n: self._place(n) is None
        )
        self.last_load = self.load(n_loads - 1) if n_loads else None

    @property
    def exists(self) -> bool:
        return self.last_load is not None

    @property
    def n_loads(self) -> int:
        return self.last_load.version_no + 1 if self.exists else 0

    def load(self, version_no: int) -> Load:
        if (load_dir := self._place(version_no)) is None:
            raise LookupError(f"{self._folder.location} has no version {version_no}")
        return Load(**json.loads(self._folder.read_text(f"{load_dir}/{_AUDIT_RECORD}")))

    def find_load(self, load_id: str) -> Load | None:
        attempts = map(int, self._folder.names(f"{_load_attempts_dir(load_id)}/*"))
        loads = (
            self.load(version_no)
            for version_no in attempts
            if version_no < self.n_loads
        )
        return next((load for load in loads if load.load_id == load_id), None)

    def read(self, version_no: int | None = None) -> DataFrame:
        """Read the latest or given version. Older rows are null in columns added later."""
        load = self.load(max(self.n_loads - 1, 0) if version_no is None else version_no)
        return self._rows(load.base_no, load)

    def rows_of(self, load: Load) -> DataFrame:
        """Return the rows written by the given load."""
        return self._rows(load.version_no, load)

    def folder_of(self, version_no: int) -> str:
        is_current = version_no >= self.last_load.base_no
        return self._folder.path(
            _partition_dir(version_no) if is_current else self._place(version_no)
        )

    def history(self) -> DataFrame:
        """Return the audit trail, one row per load."""
        partition_glob = f"{{{_partition_dir('*')},{_RETIRED}/{_partition_dir('*')}}}"
        audit_glob = self._folder.path(f"{partition_glob}/{_AUDIT_RECORD}")
        return self.spark.read.schema(_AUDIT_COLUMNS).json(audit_glob)

    def append(
        self, df: DataFrame, load_id: str | None = None, records_read: int | None = None
    ) -> Load:
        """Append rows, creating the table or adding new columns to its schema as needed."""
        load = self._commit("append", df, load_id, records_read)
        self._retire_replaced()
        return load

    def replace(
        self,
        df: DataFrame,
        load_id: str | None = None,
        hand_over: Callable[[str], object] | None = None,
    ) -> Load:
        """Overwrite the table with ``df``.

        ``hand_over`` is called with the new partition's path before the old ones are archived.
        """
        load = self._commit("replace", df, load_id, None)
        if hand_over:
            hand_over(self.folder_of(load.version_no))
        self._retire_replaced()
        return load

    def _commit(
        self,
        operation: str,
        df: DataFrame,
        load_id: str | None,
        records_read: int | None,
    ) -> Load:
        load_id = load_id or uuid.uuid4().hex
        version_no = self.n_loads
        if existing_load := self.find_load(load_id):
            return existing_load
        if self._folder.exists(f"{_RETIRED}/{_partition_dir(version_no)}"):
            raise OSError(
                f"{self._folder.location} has been replaced by another writer"
            )
        schema = df.schema.toNullable()
        rows_retained = 0
        base_no = version_no
        if operation == "append" and self.exists:
            schema = _merge_schemas(
                StructType.fromJson(self.last_load.table_schema), schema
            )
            rows_retained = self.last_load.total_rows
            base_no = self.last_load.base_no

        self._folder.create(f"{_load_attempts_dir(load_id)}/{version_no}")
        with self._folder.committing(_partition_dir(version_no)) as staging_dir:
            df.write.parquet(staging_dir.location)
            rows_written = (
                self.spark.read.schema(schema).parquet(staging_dir.location).count()
            )
            load = Load(
                version_no=version_no,
                base_no=base_no,
                load_id=load_id,
                operation=operation,
                committed_at=datetime.now(UTC).isoformat(),
                records_read=rows_written if records_read is None else records_read,
                rows_written=rows_written,
                total_rows=rows_retained + rows_written,
                table_schema=schema.jsonValue(),
            )
            staging_dir.write_text(_AUDIT_RECORD, json.dumps(asdict(load)))
        self.last_load = load
        return load

    def _retire_replaced(self) -> None:
        """Archive superseded partitions oldest first, so the next load can resume after a crash."""
        start_version = base_no = self.last_load.base_no
        while start_version > 0 and self._folder.exists(
            _partition_dir(start_version - 1)
        ):
            start_version -= 1
        for partition in map(_partition_dir, range(start_version, base_no)):
            self._folder.move(partition, f"{_RETIRED}/{partition}")

    def _place(self, version_no: int) -> str | None:
        candidates = (
            _partition_dir(version_no),
            f"{_RETIRED}/{_partition_dir(version_no)}",
        )
        return next(
            (p for p in candidates if self._folder.exists(f"{p}/{_AUDIT_RECORD}")), None
        )

    def _rows(self, start_version: int, end_load: Load) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(end_load.table_schema))
        return reader.parquet(
            *map(self.folder_of, range(start_version, end_load.version_no + 1))
        )


class UpsertTable:
    """A merge-on-read table that uses ``merge`` to reconcile each key's existing and new rows.

    ``merge`` must give the same result regardless of how rows are batched into loads. Loads are
    appended, then merged at read time. Once the appended rows are at least as numerous as the
    compacted rows, or ``MAX_UNMERGED_LOADS`` is reached, the next load compacts the table. This
    avoids rewriting a large table for every small load.
    """

    MAX_UNMERGED_LOADS = 100

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        merge: Callable[[DataFrame], DataFrame],
    ):
        self.stored = Table(spark, location)
        self._merge = merge

    def upsert(self, changes: DataFrame, load_id: str) -> Load:
        if not self.stored.exists:
            return self.stored.replace(self._merge(changes), load_id)
        last_load = self.stored.last_load
        n_base_rows = self.stored.load(last_load.base_no).rows_written
        is_delta_small = last_load.total_rows - n_base_rows < n_base_rows
        if (
            is_delta_small
            and last_load.version_no - last_load.base_no < self.MAX_UNMERGED_LOADS
        ):
            return self.stored.append(self._merge(changes), load_id)
        return self.stored.replace(
            self._merge(union_by_name([self.stored.read(), changes])), load_id
        )

    def read(self) -> DataFrame:
        df = self.stored.read()
        return df if self.stored.last_load.operation == "replace" else self._merge(df)


def _partition_dir(version_no: int | str) -> str:
    return f"version_no={version_no}"


def _load_attempts_dir(load_id: str) -> str:
    """Return the directory containing a marker for each version this load tried to commit."""
    return f"{_LOAD_IDS}/{hashlib.sha256(load_id.encode()).hexdigest()}"


def _merge_schemas(table: StructType, incoming: StructType) -> StructType:
    table_types = {column.name: column.dataType for column in table}
    for column in incoming:
        if table_types.get(column.name, column.dataType) != column.dataType:
            raise ValueError(
                f"{column.name} cannot change to {column.dataType.simpleString()}"
            )
    return StructType(
        [*table, *(column for column in incoming if column.name not in table_types)]
    )
