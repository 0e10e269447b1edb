"""Strict JSON parsing and serialization against a declared schema, entirely in the JVM.

A record is well-formed if its text is exactly one JSON object, no required field is missing or
null, and every non-null declared field has the expected type. Undeclared fields are ignored.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import from_json, to_json

from tillwatch.functions.clock import JSON_TIME_OPTIONS
from tillwatch.functions.sql import comma_separated, literal
from tillwatch.operators.reshape import with_columns_no_inline
from tillwatch.schemas import Field

FIELD_STATUSES = ("unreadable", "absent", "null", "wrong_type", "ok")

_CORRUPT_RECORD_COLUMN = "_corrupt"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}
_ISO_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)\z"
)

# Matches an array, object, boolean or number that the parser has coerced to a string.
_MAYBE_NON_STRING_PATTERN = r'\A(?:[\[{"]|(?:true|false|[-+.\deE]++)\z)'


def encode(fields: Sequence[Field]) -> Column:
    """Serialize the fields' columns as a JSON object, including null fields."""
    record = F.expr(
        f"struct({comma_separated(f'{field.column} AS `{field.name}`' for field in fields)})"
    )
    return to_json(record, {**JSON_TIME_OPTIONS, "ignoreNullFields": "false"})


def parse_records(df: DataFrame, json_col: str, fields: Sequence[Field]) -> DataFrame:
    """Add a typed column per field and a ``well_formed`` flag. Malformed input never raises."""
    field_types = {
        f.name: "string" if f.type == "timestamp" else f.type for f in fields
    }
    value_exprs = {field.column: _value(json_col, field) for field in fields}
    checks = ["_whole", *(f"{f.column} IS NOT NULL" for f in fields if f.required)]
    checks += [
        f"({f.column} IS NOT NULL OR {_raw_field_sql(f)} IS NULL)"
        for f in fields
        if not f.required
    ]
    parsed = _with_parsed_record(df, json_col, field_types)
    typed = with_columns_no_inline(
        parsed, **value_exprs, _whole=_is_single_object_sql(json_col)
    )
    return typed.withColumn("well_formed", F.expr(" AND ".join(checks))).drop(
        "_record", "_whole"
    )


def parse_well_formed(
    df: DataFrame, json_col: str, fields: Sequence[Field]
) -> DataFrame:
    """Return only the well-formed records, with a typed column per field."""
    return parse_records(df, json_col, fields).filter("well_formed").drop("well_formed")


def with_field_statuses(
    df: DataFrame, json_col: str, fields: Sequence[Field]
) -> DataFrame:
    """Add ``statuses``, an array with one of ``FIELD_STATUSES`` for each field.

    This is several times slower than ``parse_records``, so use it only on suspect records.
    """
    status_exprs = comma_separated(
        f"""CASE WHEN {_raw_field_sql(field)} IS NULL THEN 'absent'
            WHEN is_variant_null({_raw_field_sql(field)}) THEN 'null'
            WHEN {_variant_has_type_sql(_raw_field_sql(field), field.type)} THEN 'ok'
            ELSE 'wrong_type' END""" for field in fields
    )
    all_unreadable = literal(["unreadable"] * len(fields))
    statuses = f"if({_is_single_object_sql(json_col)}, array({status_exprs}), {all_unreadable})"
    variants = _with_parsed_record(
        df, json_col, {field.name: "variant" for field in fields}
    )
    return with_columns_no_inline(variants, statuses=statuses).drop("_record")


def with_rejection_reason(
    malformed: DataFrame, json_col: str, fields: Sequence[Field]
) -> DataFrame:
    """Add ``reason``: not_json_object, missing_field or wrong_type, in order of precedence."""
    required_statuses = comma_separated(
        f"statuses[{i}]" for i, field in enumerate(fields) if field.required
    )
    reason = f"""CASE WHEN statuses[0] = 'unreadable' THEN 'not_json_object'
        WHEN arrays_overlap(array({required_statuses}), array('absent', 'null')) THEN 'missing_field'
        ELSE 'wrong_type' END"""
    return (
        with_field_statuses(malformed, json_col, fields)
        .withColumn("reason", F.expr(reason))
        .drop("statuses")
    )


def _with_parsed_record(
    df: DataFrame, json_col: str, field_types: dict[str, str]
) -> DataFrame:
    schema = comma_separated(
        f"`{name}` {dtype}"
        for name, dtype in {**field_types, _CORRUPT_RECORD_COLUMN: "string"}.items()
    )
    return df.withColumn("_record", from_json(json_col, schema, _STRICT_JSON_OPTIONS))


def _raw_field_sql(field: Field) -> str:
    return f"_record.`{field.name}`"


def _value(json_col: str, field: Field) -> str:
    """Build SQL that returns the field's value, or null if it has the wrong JSON type.

    The parser validates numbers but coerces any value to a string. The rare string that looks
    like another JSON type is therefore reparsed as a variant, which preserves the original type.
    """
    raw = _raw_field_sql(field)
    if field.type == "timestamp":
        return _parse_timestamp_sql(raw)
    if field.type == "string":
        is_string = _variant_has_type_sql(
            f"variant_get(try_parse_json({json_col}), '$.{field.name}')", "string"
        )
        return f"if({raw} RLIKE r'{_MAYBE_NON_STRING_PATTERN}', if({is_string}, {raw}, NULL), {raw})"
    return raw


def _parse_timestamp_sql(expr: str) -> str:
    return f"if({expr} RLIKE r'{_ISO_TIMESTAMP_PATTERN}', try_cast({expr} AS timestamp), NULL)"


def _variant_has_type_sql(variant: str, dtype: str) -> str:
    """Build a SQL predicate that checks whether a variant holds a value of type ``dtype``."""
    if dtype == "timestamp":
        return f"{_parse_timestamp_sql(f'string({variant})')} IS NOT NULL"
    actual_type = f"schema_of_variant({variant})"
    if dtype == "string":
        return f"{actual_type} = 'STRING'"
    if dtype == "double":
        return f"{actual_type} RLIKE '^(BIGINT|DECIMAL|DOUBLE)'"
    return f"{actual_type} = 'BIGINT' AND try_cast({variant} AS {dtype}) IS NOT NULL"


def _is_single_object_sql(json_col: str) -> str:
    """Build a SQL predicate that checks ``_record`` parsed without errors or trailing content.

    Spark's parsers stop after the first value. The fast path covers the common case where the
    only closing brace is the last character. Otherwise the text is wrapped in an array, followed
    by its own hash: the hash is the second element only if the text was a single value.
    """
    wrapped = (
        f"try_parse_json(format_string('[%s,%s]', {json_col}, xxhash64({json_col})))"
    )
    return f"""CASE WHEN _record IS NULL OR _record.{_CORRUPT_RECORD_COLUMN} IS NOT NULL THEN false
        WHEN octet_length(substring_index({json_col}, '}}', 1)) = octet_length({json_col}) - 1 THEN true
        ELSE try_variant_get({wrapped}, '$[1]', 'bigint') <=> xxhash64({json_col}) END"""
