"""Read and validate delivered CSV files of labelled transactions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, broadcast, expr, from_csv, inline

from tillwatch.functions.sql import aliased_columns, parse_expressions
from tillwatch.operators.joins import lookup
from tillwatch.operators.reshape import with_columns_no_inline
from tillwatch.operators.sizing import is_small
from tillwatch.operators.skew import GroupSpec
from tillwatch.schemas import CSV_FIELDS, EXPORT_FIELDS, Field, to_ddl_schema
from tillwatch.sources.datasets import CSV_LINES, is_archive
from tillwatch.sources.scratch import materialize

# Spark's CSV reader accepts stray quotes and parses "NaN" or "1f" as numbers, so lines are
# validated against these patterns first. Possessive quantifiers avoid backtracking on long names.
_TEXT = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_NUMBERS = {
    "int": r"[+-]?\d++",
    "bigint": r"[+-]?\d++",
    "double": r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?",
}
_LABEL = "[01]"
_UNQUOTED = (
    """if(startswith(f, '"'), replace(substring(f, 2, length(f) - 2), '""', '"'), f)"""
)
_FIELDS = f"transform(regexp_extract_all(line_text || ',', r'\\G({_TEXT}),'), f -> {_UNQUOTED})"
_CSV_OPTIONS = {
    "escape": '"',
    # The default, NUL, would be dropped next to a quote. A line feed never occurs within a line.
    "charToEscapeQuoteEscaping": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read ``file_name``, ``line_no`` and ``line_text`` from a directory or its archive."""
    if is_archive(location):
        return CSV_LINES.read_at(spark, location)
    return read_files(spark, location).drop("path")


def read_files(spark: SparkSession, location: str) -> DataFrame:
    """Read the files in a directory as numbered lines, including each file's full ``path``.

    Large files are read in parallel blocks. A line number is the position within the block plus
    the line counts of the file's preceding blocks, which avoids sorting the lines.
    """
    lines = materialize(
        spark.read.text(location, recursiveFileLookup=True).selectExpr(
            "_metadata.file_path AS path",
            "_metadata.file_block_start AS block",
            "monotonically_increasing_id() AS serial",
            "value AS line_text",
        )
    )
    last_line_no = "sum(count(*)) OVER (PARTITION BY path ORDER BY block)"
    offsets = lines.groupBy("path", "block").agg(
        *aliased_columns(shift=f"{last_line_no} - max(serial)")
    )
    return lines.join(materialize(offsets), ["path", "block"]).selectExpr(
        "path",
        "url_decode(replace(substring_index(path, '/', -1), '+', '%2B')) AS file_name",
        "serial + shift AS line_no",
        "line_text",
    )


def parse_csv_lines(
    lines: DataFrame, extra_fields: int = 0
) -> tuple[DataFrame, DataFrame]:
    """Parse CSV lines into typed transactions and rejected lines with a ``reason``.

    Headers and empty lines are skipped, and empty fields become null. ``extra_fields`` is the
    number of fields after the label; they must be present, but their values are ignored.
    """
    patterns = [*map(_build_field_regex, CSV_FIELDS), *[_TEXT] * extra_fields]
    data_lines = lines.filter("line_no > 1 AND line_text != ''")
    step = """btrim(substring_index(line_text, ',', 1), '"')"""
    is_valid_step = f"({step} = '' OR try_cast({step} AS int) IS NOT NULL)"
    is_valid = f"({_line_matches_sql(','.join(patterns))} AND {is_valid_step})"
    reason = f"""CASE
        WHEN NOT {_line_matches_sql(f"{_TEXT}(?:,{_TEXT})*+")} THEN 'bad_quoting'
        WHEN NOT {_line_matches_sql(",".join([_TEXT] * len(patterns)))} THEN 'wrong_field_count'
        ELSE 'wrong_type' END"""
    record = from_csv("line_text", to_ddl_schema(CSV_FIELDS), _CSV_OPTIONS)
    accepted = data_lines.filter(is_valid).select(
        "file_name", "line_no", inline(array(record))
    )
    return accepted, data_lines.filter(f"NOT {is_valid}").withColumn(
        "reason", expr(reason)
    )


def parse_csv_by_header(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse ``read_files`` output like ``parse_csv_lines``, mapping columns by each file's header.

    Columns may appear in any order. Unknown columns are ignored and missing ones are null.
    Accepted rows list their header's column names in ``source_columns``. The lines are parsed
    once, and both DataFrames read the materialized result.
    """
    data_lines = _with_header_positions(lines)
    raw_exprs = {
        f"_{f.column}": f"nullif(get(fields, {f.column}_at), '')" for f in EXPORT_FIELDS
    }
    cast_exprs = {f.column: _cast_field_sql(f"_{f.column}", f) for f in EXPORT_FIELDS}
    cast_failed = " OR ".join(
        f"({name} IS NULL AND _{name} IS NOT NULL)" for name in cast_exprs
    )
    reason = f"""CASE
        WHEN NOT {_line_matches_sql(f"{_TEXT}(?:,{_TEXT})*+")} THEN 'bad_quoting'
        WHEN size(fields) != n_fields THEN 'wrong_field_count'
        WHEN {cast_failed} THEN 'wrong_type' END"""
    extracted = with_columns_no_inline(data_lines, fields=_FIELDS).withColumns(
        parse_expressions(**raw_exprs)
    )
    validated = with_columns_no_inline(
        extracted.withColumns(parse_expressions(**cast_exprs)), reason=reason
    )
    record_cols = [*cast_exprs, "source_columns"]
    line_cols = ["file_name", "line_no", "line_text"]
    rejected_cols = aliased_columns(
        **{name: f"if(reason IS NULL, NULL, {name})" for name in line_cols}
    )
    result = materialize(validated.select(*record_cols, *rejected_cols, "reason"))
    return (
        result.filter("reason IS NULL").select(*record_cols),
        result.filter("reason IS NOT NULL").select(*line_cols, "reason"),
    )


def _with_header_positions(lines: DataFrame) -> DataFrame:
    """Join each data line to the column names and positions from its file's header."""
    positions = {
        f"{f.column}_at": f"int(array_position(names, '{f.name}')) - 1"
        for f in EXPORT_FIELDS
    }
    layout_cols = aliased_columns(
        **positions, n_fields="size(names)", source_columns="array_join(names, ',')"
    )
    headers = lines.filter("line_no = 1").select(
        "path", *aliased_columns(names=_FIELDS)
    )
    layouts = materialize(headers.select("path", *layout_cols))
    data_lines = lines.filter("line_no > 1 AND line_text != ''")
    if not is_small(layouts):
        return lookup(data_lines, layouts, ["path"])
    # A broadcast join does not shuffle the lines, so large files need no skew handling.
    return lookup(data_lines, broadcast(layouts), ["path"], groups=GroupSpec(["path"]))


def _cast_field_sql(text: str, field: Field) -> str:
    """Build SQL that casts an unquoted value to the field's type, or to null if it is invalid."""
    if field.type == "string":
        return text
    return rf"if({text} RLIKE r'\A{_build_field_regex(field)}\z', try_cast({text} AS {field.type}), NULL)"


def _build_field_regex(field: Field) -> str:
    if field.type == "string":
        return _TEXT
    value_pattern = _LABEL if field.column == "isfraud" else _NUMBERS[field.type]
    return f'(?:"(?:{value_pattern})?"|(?:{value_pattern})?)'


def _line_matches_sql(pattern: str) -> str:
    return rf"line_text RLIKE r'\A{pattern}\z'"
