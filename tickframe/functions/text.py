"""Strict JSON parsing and CSV formatting."""

import uuid

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    from_json,
    json_object_keys,
    lit,
    regexp_replace,
    replace,
    size,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType

from tickframe.schemas import BOOLEAN, STRING, struct_of

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}


def parse_strict_json(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as exactly one JSON value of ``data_type``, returning null for anything else.

    On its own, ``from_json`` returns partial results on error and ignores content after the first
    value. Wrapping the text in an envelope object detects both cases. The input cannot close the
    envelope early: the sentinel key is random, and a key count check catches injected keys.
    """
    sentinel_key = f"sealed_{uuid.uuid4().hex}"
    wrapped = concat(lit('{"values":['), text, lit(f'],"{sentinel_key}":true}}'))
    fields = {"values": ArrayType(data_type), sentinel_key: BOOLEAN, "unparsed": STRING}
    has_no_extra_keys = size(json_object_keys(wrapped)) == 2

    def extract_single_value(parsed: Column) -> Column:
        is_valid = (
            parsed[sentinel_key] & parsed["unparsed"].isNull() & has_no_extra_keys
        )
        return when(is_valid & (size(parsed["values"]) == 1), parsed["values"][0])

    # Pass the envelope as a lambda argument so that its values are parsed only once.
    envelope = from_json(wrapped, struct_of(**fields), _STRICT_JSON_OPTIONS)
    return transform(array(envelope), extract_single_value)[0]


def format_csv_record(fields: Column) -> Column:
    """Format an array of strings as one RFC 4180 record. Nulls become empty fields."""

    def escape_field(field: Column) -> Column:
        quoted = concat(lit('"'), replace(field, lit('"'), lit('""')), lit('"'))
        return when(field.rlike('[,"\r\n]'), quoted).otherwise(field)

    line = array_join(transform(fields, escape_field), ",", "")
    # CSV readers skip blank lines, so quote a record that consists of a single empty field.
    return regexp_replace(line, r"\A\z", '""')
