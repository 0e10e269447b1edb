"""Convert folders of legacy ARC files to WARC, and read WARC folders as DataFrames.

Conversion takes two passes. The first lists the records so Spark can find duplicate payloads
across all files. The second rewrites each file within a single task, replacing duplicates with
revisit records. Payloads are streamed and never shuffled.

Tasks open files through Arrow, so folders can be on any storage accessible to both Spark and
Arrow: a shared mount, HDFS, S3 or GCS.
"""

import gzip
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, substr
from pyspark.sql.pandas.types import from_arrow_schema

from tillwatch import settings
from tillwatch.functions.sql import aliased_columns
from tillwatch.llm.archive_formats import (
    to_warc_record,
    created,
    digest,
    opened,
    read_arc,
    read_warc,
    record_id,
    split_http,
)
from tillwatch.llm.relational import join_lookup
from tillwatch.operators.reshape import union_by_name
from tillwatch.operators.sizing import materialize_compacted
from tillwatch.sources.folders import Folder
from tillwatch.sources.scratch import materialize

_BATCH_BYTES = 8 << 20
_STRING_COLUMNS = (
    "file",
    "record_id",
    "record_type",
    "url",
    "date",
    "http_headers",
    "payload_digest",
)
_INTEGER_COLUMNS = ("record_no", "payload_bytes")
_COMMON_FIELDS = dict.fromkeys(_STRING_COLUMNS, pa.string()) | dict.fromkeys(
    _INTEGER_COLUMNS, pa.int64()
)
_ARC_RECORD_SCHEMA = pa.schema(_COMMON_FIELDS | {"truncated": pa.bool_()})
_WARC_RECORD_SCHEMA = pa.schema(
    _COMMON_FIELDS
    | {"refers_to": pa.string(), "payload": pa.binary(), "intact": pa.bool_()}
)
_COUNT_COLUMNS = ("n_records", "n_revisits", "n_truncated", "n_unreadable")


def convert_arc(
    spark: SparkSession,
    source: str,
    target: str,
    precedence: str = "-unix_seconds(timestamp(date))",
    min_revisit_bytes: int = 0,
    gzip_level: int = 1,
) -> DataFrame:
    """Convert each plain or gzipped ARC file under ``source`` to ``<file name>.warc.gz``.

    The file header becomes a ``warcinfo`` record, HTTP and DNS responses become ``response``
    records, and everything else becomes a ``resource``. Non-truncated responses with identical
    payloads of at least ``min_revisit_bytes`` (including empty payloads by default) are
    deduplicated: the one with the highest ``precedence`` keeps its payload, and the rest become
    ``revisit`` records referencing it. ``precedence`` is a SQL expression over the columns of
    ``list_arc_records``. It favours the earliest record by default; ties go to the last record in
    file order.

    Corrupt records do not fail the job. Returns one row per ``file`` with ``n_records``,
    ``n_revisits``, ``n_truncated`` and ``n_unreadable`` (the number of skipped byte ranges).
    Reruns produce byte-identical output.
    """
    responses = list_arc_records(spark, source).where(
        f"record_type = 'response' AND NOT truncated AND payload_bytes >= {min_revisit_bytes}"
    )
    candidate_struct = (
        f"struct({precedence} AS precedence, file, record_no, record_id, url, date)"
    )
    candidates = materialize(
        responses.select(
            "payload_digest", "payload_bytes", *aliased_columns(claim=candidate_struct)
        )
    )
    dedup_keys = ["payload_digest", "payload_bytes"]
    originals = candidates.groupBy(*dedup_keys).agg(
        *aliased_columns(original="max(claim)", n_copies="count(*)")
    )
    original_cols = ["original.record_id", "original.url", "original.date"]
    revisits = (
        join_lookup(candidates, originals.where("n_copies > 1"), dedup_keys, "inner")
        .where("claim.record_id != original.record_id")
        .select("claim.file", "claim.record_no", *original_cols)
    )

    folders = Folder(spark, source), Folder(spark, target)
    folders[1].create()
    source, target = (folder.qualified for folder in folders)
    files_and_revisits = union_by_name(
        [_list_files(spark, source), revisits]
    ).repartition(settings.get_shuffle_partitions(spark), "file")
    report = files_and_revisits.groupBy("file").applyInArrow(
        lambda revisits: _convert_file(revisits, source, target, gzip_level),
        "file string, " + ", ".join(f"{column} bigint" for column in _COUNT_COLUMNS),
    )
    return materialize_compacted(report)


def list_arc_records(spark: SparkSession, location: str) -> DataFrame:
    """Return one row per readable ARC record, with its WARC id, type and date."""

    def parse_records(file_name: str, stream) -> Iterator[dict]:
        for record_no, record in enumerate(read_arc(stream)):
            if record:
                headers, payload = split_http(record.block)
                yield {
                    "record_no": record_no,
                    "record_id": record_id(file_name, record_no),
                    "record_type": record.warc_type,
                    "url": record.url,
                    "date": record.date,
                    "http_headers": headers.decode("latin-1"),
                    "payload_digest": digest(payload),
                    "payload_bytes": len(payload),
                    "truncated": record.truncated,
                }

    return _scan_archives(spark, location, parse_records, _ARC_RECORD_SCHEMA)


def read_warc_records(
    spark: SparkSession, location: str, include_payloads: bool = True
) -> DataFrame:
    """Return one row per WARC record, with its ``payload``.

    For revisits, ``refers_to`` identifies the record that holds the payload. ``intact`` indicates
    whether the block matches its declared SHA-1 digest. If ``include_payloads`` is false, payloads
    are still read, measured and verified, but the ``payload`` column is null.
    """

    def parse_records(_: str, stream) -> Iterator[dict]:
        for record_no, (fields, block) in enumerate(read_warc(stream)):
            headers, payload = split_http(block)
            yield {
                "record_no": record_no,
                "record_id": fields.get("warc-record-id"),
                "record_type": fields.get("warc-type"),
                "url": fields.get("warc-target-uri"),
                "date": fields.get("warc-date"),
                "http_headers": headers.decode("latin-1"),
                "payload_digest": fields.get("warc-payload-digest"),
                "refers_to": fields.get("warc-refers-to"),
                "payload_bytes": len(payload),
                "payload": payload if include_payloads else None,
                "intact": fields.get("warc-block-digest") == digest(block),
            }

    return _scan_archives(spark, location, parse_records, _WARC_RECORD_SCHEMA)


def _list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List relative file paths under a fully qualified folder, in size-balanced partitions."""
    listing = spark.read.format("binaryFile").load(folder, recursiveFileLookup=True)
    return listing.select(substr("path", lit(len(folder) + 2)).alias("file"))


def _scan_archives(
    spark: SparkSession, location: str, parse_records: Callable, schema: pa.Schema
) -> DataFrame:
    folder = Folder(spark, location).qualified

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, n_bytes = [], 0
        for file_name in (
            name for batch in batches for name in batch["file"].to_pylist()
        ):
            with opened(f"{folder}/{file_name}") as stream:
                for row in parse_records(file_name, stream):
                    rows.append(row | {"file": file_name})
                    n_bytes += sum(
                        len(v) for v in row.values() if isinstance(v, (str, bytes))
                    )
                    if n_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    return _list_files(spark, folder).mapInArrow(
        read_partition, from_arrow_schema(schema)
    )


def _convert_file(
    revisits: pa.Table, source: str, target: str, gzip_level: int
) -> pa.Table:
    """Convert one ARC file, writing each record as a separate gzip member for indexed access."""
    file_name = revisits["file"][0].as_py()
    counts = Counter()
    originals = {row["record_no"]: row for row in revisits.to_pylist()}
    with opened(f"{source}/{file_name}") as arc, created(
        f"{target}/{file_name}.warc.gz"
    ) as warc:
        for record_no, record in enumerate(read_arc(arc)):
            if record is None:
                counts["n_unreadable"] += 1
                continue
            content = to_warc_record(
                record, record_id(file_name, record_no), originals.get(record_no)
            )
            warc.write(gzip.compress(content, gzip_level, mtime=0))
            counts["n_records"] += 1
            counts["n_revisits"] += record_no in originals
            counts["n_truncated"] += record.truncated
    return pa.table(
        {"file": [file_name], **{column: [counts[column]] for column in _COUNT_COLUMNS}}
    )
