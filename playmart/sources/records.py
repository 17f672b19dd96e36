"""Validate raw JSON records against a table's schema and cast them to its column types, entirely inside the JVM.

A record is blank, valid or invalid. A valid record is exactly one standard JSON object with no duplicate top-level
keys, whose mapped fields all satisfy these rules:

- a string column accepts a JSON string no longer than the column width in UTF-8 bytes;
- a numeric column accepts an in-range JSON number, quoted or unquoted; "" becomes null; integers must be whole;
- a missing field or JSON null becomes null, and unmapped fields are ignored.

Spark's typed JSON reader cannot be used for this: it keeps only the first of two concatenated objects, accepts
duplicate keys, rejects quoted numbers and coerces numbers to strings.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    coalesce,
    col,
    concat,
    from_json,
    get,
    inline,
    is_valid_utf8,
    json_object_keys,
    lit,
    octet_length,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import StructField, StructType, VariantType

from playmart.functions.sql import quote_literal
from playmart.schemas import SOURCE_FILE, Table
from playmart.sources.manifest import FieldPath

# Validation outcomes. The last three are rejection reasons.
GOOD = "good"
BLANK = "blank"
MALFORMED = "malformed"
TOO_WIDE = "too_wide"
BAD_VALUE = "bad_value"

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
JSON_NUMBER = r"\A-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
JSON_INTEGER = r"\A-?(0|[1-9][0-9]*)\z"
# Columns returned by every raw record reader.
RAW_RECORD_COLUMNS = ["path", "line_no", "record"]


def object_keys(record_col: str) -> Column:
    """Return the top-level keys, including duplicates, if the text is exactly one JSON object; otherwise null.

    Spark's JSON functions stop reading after the first value. To detect trailing content, the text is wrapped in an
    array and followed by a sentinel. It is a single value only if the second parsed element is that sentinel.
    """
    sentinel = F.hash(record_col).cast("string")
    wrapped_json = concat(lit("["), record_col, lit(',{"end":"'), sentinel, lit('"}]'))
    elements = from_json(wrapped_json, "array<struct<end:string>>", STRICT_JSON_OPTIONS)
    return when(get(elements, 1)["end"] == sentinel, json_object_keys(record_col))


def has_unique_keys(keys_col: str) -> Column:
    """Return true if an `object_keys` result is non-null and has no duplicates; otherwise false."""
    return coalesce(
        array_size(array_distinct(keys_col)) == array_size(keys_col), lit(False)
    )


def validate_records(
    records_df: DataFrame, table: Table, paths: Sequence[FieldPath]
) -> DataFrame:
    """Validate each `record`, adding its `outcome`, the first failing `column_name` and the typed columns."""
    return (
        _extract_fields(records_df, table, paths)
        .selectExpr(
            "*",
            *(
                f"{_cast_sql(f'`{name}_text`', data_type)} AS `{name}`"
                for name, data_type in table.columns.items()
            ),
        )
        .selectExpr("*", f"{_validation_sql(table)} AS verdict")
        # The generator keeps the optimizer from inlining all of the parsing into each downstream filter on the outcome.
        .select(*records_df.columns, inline(array("verdict")), *table.columns)
    )


def is_valid_record() -> Column:
    return col("outcome") == GOOD


def is_invalid_record() -> Column:
    return ~col("outcome").isin(GOOD, BLANK)


def select_valid_rows(
    validated_df: DataFrame, table: Table, *extra_cols: Column | str
) -> DataFrame:
    """Return the valid records as table rows, with their source file and any `extra_cols`."""
    return validated_df.filter(is_valid_record()).select(
        *table.columns, col("path").alias(SOURCE_FILE), *extra_cols
    )


def select_quarantine_rows(
    validated_df: DataFrame, table: Table, *extra_cols: Column | str
) -> DataFrame:
    """Return the invalid records in the quarantine schema, with any `extra_cols`."""
    return validated_df.filter(is_invalid_record()).select(
        lit(table.name).alias("table_name"),
        "path",
        "line_no",
        col("outcome").alias("reason"),
        "column_name",
        octet_length("record").cast("bigint").alias("record_bytes"),
        "record",
        *extra_cols,
    )


def _extract_fields(
    records_df: DataFrame, table: Table, paths: Sequence[FieldPath]
) -> DataFrame:
    """Add `is_blank` and `is_well_formed`, plus `<name>_text` and `<name>_given` for each table column."""
    # Use positional aliases because JSON keys can differ only by case, while Spark field names cannot.
    key_aliases = {
        key: f"v{index}"
        for index, key in enumerate(dict.fromkeys(path.key for path in paths))
    }
    field_exprs = [
        expression
        for (name, data_type), path in zip(table.columns.items(), paths, strict=True)
        for expression in _field_text_sql(
            name, data_type, f"found.{key_aliases[path.key]}", path
        )
    ]
    record_flags = {
        "is_blank": ~col("record").rlike(r"[^ \t\r\n]"),
        "is_well_formed": has_unique_keys("keys") & is_valid_utf8("record"),
    }
    parsed_df = _parse_records(records_df, _variant_schema(key_aliases)).withColumn(
        "found", col("found").cast(_variant_schema(key_aliases.values()))
    )
    return parsed_df.withColumns(record_flags).selectExpr(
        *records_df.columns, *record_flags, *field_exprs
    )


def _parse_records(records_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse the `schema` fields of each record into `found`, and add the `keys` that still need validation.

    Nearly every record is a single object with no duplicate keys at any depth. The fast path verifies this and
    extracts the values in one parse, using a sentinel as in `object_keys`. Only records that fail it are parsed again,
    to determine whether they are actually invalid.
    """
    sentinel = F.hash("record").cast("string")
    wrapped_variant = try_parse_json(
        concat(lit("["), "record", lit(',"'), sentinel, lit('"]'))
    )
    is_single_value = try_variant_get("framed", "$[1]", "string") == sentinel
    values = when(is_single_value, try_variant_get("framed", "$[0]", schema.toDDL()))
    is_parsed = col("values").isNotNull()
    return (
        records_df.select(*records_df.columns, wrapped_variant.alias("framed"))
        .select(*records_df.columns, values.alias("values"))
        .select(
            *records_df.columns,
            when(is_parsed, array()).otherwise(object_keys("record")).alias("keys"),
            when(is_parsed, col("values"))
            .otherwise(from_json("record", schema, STRICT_JSON_OPTIONS))
            .alias("found"),
        )
    )


def _variant_schema(names: Iterable[str]) -> StructType:
    return StructType([StructField(name, VariantType()) for name in names])


def _field_text_sql(
    name: str, data_type: str, value_expr: str, path: FieldPath
) -> list[str]:
    """Build SQL expressions that extract a field as text and flag whether it has a non-null value in the record."""
    field_expr = (
        value_expr
        if path.inner == "$"
        else f"try_variant_get({value_expr}, {quote_literal(path.inner)}, 'variant')"
    )
    # An object with duplicate keys cannot be stored as a variant, so its key is present but its parsed value is null.
    has_value_expr = (
        f"CASE WHEN {value_expr} IS NULL THEN array_contains(keys, {quote_literal(path.key)}) "
        f"ELSE {field_expr} IS NOT NULL AND NOT is_variant_null({field_expr}) END"
    )
    # Only JSON strings can be cast to binary, which distinguishes "12" from 12.
    text_expr = f"CAST(try_variant_get({field_expr}, '$', '{'binary' if data_type == 'string' else 'string'}') AS string)"
    return [f"{text_expr} AS `{name}_text`", f"{has_value_expr} AS `{name}_given`"]


def _cast_sql(text_expr: str, data_type: str) -> str:
    """Build SQL that casts a field's text to the column type, returning null if it is invalid or out of range."""
    if data_type == "string":
        return text_expr
    is_number = f"{text_expr} RLIKE {quote_literal(JSON_NUMBER)}"
    as_double = f"try_cast({text_expr} AS double)"
    if data_type == "double":
        return f"CASE WHEN {is_number} AND abs({as_double}) < double('infinity') THEN {as_double} END"
    # decimal(38, 19) fits any 64-bit integer and leaves 19 digits of scale to detect a fractional part.
    as_decimal = f"try_cast({text_expr} AS decimal(38, 19))"
    is_whole = (
        f"{as_decimal} = floor({as_decimal}) AND ({as_decimal} <> 0 OR {as_double} = 0)"
    )
    return (
        f"CASE WHEN {text_expr} RLIKE {quote_literal(JSON_INTEGER)} THEN try_cast({text_expr} AS {data_type}) "
        f"WHEN {is_number} AND {is_whole} THEN try_cast({as_decimal} AS {data_type}) END"
    )


def _validation_sql(table: Table) -> str:
    """Build SQL that returns an (`outcome`, `column_name`) struct for the first matching check."""
    checks = [("is_blank", BLANK, "NULL"), ("NOT is_well_formed", MALFORMED, "NULL")]
    for name in table.columns:
        is_bad_value = (
            f"`{name}` IS NULL AND `{name}_given` AND `{name}_text` IS DISTINCT FROM ''"
        )
        checks.append((is_bad_value, BAD_VALUE, quote_literal(name)))
        if width := table.width(name):
            checks.append(
                (f"octet_length(`{name}`) > {width}", TOO_WIDE, quote_literal(name))
            )
    checks.append(("true", GOOD, "NULL"))
    branches = (
        f"WHEN {condition} THEN named_struct('outcome', '{outcome}', 'column_name', string({column}))"
        for condition, outcome, column in checks
    )
    return f"CASE {' '.join(branches)} END"
