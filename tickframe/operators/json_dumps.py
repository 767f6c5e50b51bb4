"""Convert JSON dumps, each an array of records or a single record, to cell tables or CSV."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_position,
    col,
    concat,
    exists,
    get,
    isnull,
    lit,
    map_keys,
    map_values,
    nullif,
    posexplode,
    reverse,
    schema_of_variant,
    size,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, MapType, VariantType

from tickframe.functions.numeric import finite
from tickframe.functions.text import format_csv_record, parse_strict_json
from tickframe.schemas import STRING

CONVERTED = "converted"

# The map preserves the original key order, and the variant preserves each value's JSON type.
_RECORD_TYPE = MapType(STRING, VariantType())


def parse_dumps(files: DataFrame) -> DataFrame:
    """Parse each ``body`` into ``records`` and a ``header`` of the first record's keys.

    ``status`` is 'converted' or the reason the file cannot be converted: 'unreadable' (invalid JSON
    or not records), 'empty' or 'extra_key' (a later record has a key missing from the first).
    """
    body, records = col("body"), col("records")
    parsed = when(
        body.rlike(r"\A\s*\["), parse_strict_json(body, ArrayType(_RECORD_TYPE))
    ).otherwise(array(parse_strict_json(body, _RECORD_TYPE)))

    def has_extra_key(record: Column) -> Column:
        return size(array_except(map_keys(record), "header")) > 0

    status = (
        when(records.isNull() | exists(records, isnull), "unreadable")
        .when(size(records) == 0, "empty")
        .when(exists(records, has_extra_key), "extra_key")
        .otherwise(CONVERTED)
    )
    return (
        files.select("file_path", parsed.alias("records"))
        .withColumn("header", array_distinct(map_keys(get(records, 0))))
        .withColumn("status", status)
    )


def dumps_to_cells(dumps: DataFrame) -> DataFrame:
    """Explode convertible dumps into one row per cell, with its numeric or non-empty text value."""
    records = dumps.filter(col("status") == CONVERTED).select(
        "file_path", "header", posexplode("records").alias("record_index", "record")
    )
    cells = records.select(
        "*", posexplode("header").alias("column_index", "column_name")
    )
    value = _get_record_value(col("record"), col("column_name"))
    value_type = schema_of_variant(value)
    is_number = value_type.isin("BIGINT", "DOUBLE") | value_type.startswith("DECIMAL")
    return cells.select(
        "file_path",
        (col("record_index") + 1).alias("record_no"),
        (col("column_index") + 1).alias("column_no"),
        "column_name",
        when(is_number, finite(value.cast("double"))).alias("number_value"),
        when(value_type == "STRING", nullif(value.cast("string"), lit(""))).alias(
            "text_value"
        ),
    )


def dumps_to_csv(dumps: DataFrame) -> DataFrame:
    """Format convertible dumps as CSV (``file_path``, ``line_no``, ``line_text``), header first."""

    def format_line(record: Column) -> Column:
        return format_csv_record(
            transform(
                "header", lambda key: _get_record_value(record, key).cast("string")
            )
        )

    lines = concat(
        array(format_csv_record(col("header"))), transform("records", format_line)
    )
    converted = dumps.filter(col("status") == CONVERTED)
    return converted.select(
        "file_path", posexplode(lines).alias("line_no", "line_text")
    )


def _get_record_value(record: Column, key: Column) -> Column:
    """Look up ``key``. For duplicate keys, return the last value, as most JSON parsers do."""
    position_from_end = array_position(reverse(map_keys(record)), key).cast("int")
    return get(map_values(record), size(record) - position_from_end)
