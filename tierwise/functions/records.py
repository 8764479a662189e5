"""Strict parsing of raw JSON records.

Fields are parsed as variants to distinguish the number 7, the string "7" and ``false``.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    parse_json,
    regexp_replace,
    schema_of_variant,
    struct,
    substr,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from tierwise.functions.names import evaluate_once

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}
_UNLIMITED_JSON_OPTIONS = dict.fromkeys(
    ("maxNestingDepth", "maxNumLen", "maxStringLen"), str(2**31 - 1)
)
_STRING_LITERAL_PATTERN = r'"((?:[^"\\]++|\\.)*+"?)'


def parse_record(text: Column, fields: Sequence[str]) -> Column:
    """Parse ``fields`` into a struct, or return null unless the text is exactly one JSON object.

    Variant parsing rejects some valid JSON: duplicate keys in a nested object, very deep nesting
    and very long numbers. On failure, the text is reparsed with its fields as raw strings. These
    are converted to shallow variants holding only what the accessors below need: a scalar, or the
    first two array elements. Only nesting beyond 1,000 levels in a requested field still fails.
    """

    def to_struct(values: Column) -> Column:
        return struct(*[values[index].alias(name) for index, name in enumerate(fields)])

    def to_variants(raw: Column) -> Column:
        values = transform(
            array(*[raw[name] for name in fields]), _parse_shallow_variant
        )
        return when(raw.isNotNull(), evaluate_once(values, to_struct))

    # Prefix every string literal with '$' to distinguish it from other types when read as raw text.
    prefixed_text = regexp_replace(text, _STRING_LITERAL_PATTERN, r'"\$$1')
    raw_fields = _parse_object(
        prefixed_text, fields, "string", "$", **_UNLIMITED_JSON_OPTIONS
    )
    return coalesce(
        _parse_object(text, fields, "variant", ""),
        evaluate_once(raw_fields, to_variants),
    )


def as_integer(field: Column) -> Column:
    """Return the field as a long if it is a JSON integer that fits in 64 bits, else null."""
    return when(schema_of_variant(field) == "BIGINT", field.try_cast("long"))


def as_number(field: Column) -> Column:
    """Return the field as a double if it is a JSON number within double range, else null."""
    is_number = schema_of_variant(field).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    value = field.try_cast("double")
    return when(is_number & (F.abs(value) < float("inf")), value)


def as_string(field: Column) -> Column:
    """Return the field as a string if it is a JSON string, else null."""
    return when(schema_of_variant(field) == "STRING", field.try_cast("string"))


def is_missing(field: Column) -> Column:
    """Check whether the field is absent, ``null`` or ``false``, the ERP's missing-value forms."""
    return field.isNull() | to_json(field).isin("null", "false")


def extract_reference_id(field: Column) -> Column:
    """Extract the ID from a foreign key reference of the form ``7``, ``[7]`` or ``[7, "name"]``."""
    return as_integer(coalesce(try_variant_get(field, "$[0]", "variant"), field))


def extract_reference_name(field: Column) -> Column:
    """Extract the name from a reference of the form ``[7, "name"]``, or return null."""
    name = as_string(try_variant_get(field, "$[1]", "variant"))
    return when(extract_reference_id(field).isNotNull(), name)


def _parse_object(
    text: Column, fields: Sequence[str], kind: str, key_prefix: str, **options
) -> Column:
    """Parse fields whose keys start with ``key_prefix``; null unless the text is one JSON object.

    ``from_json`` ignores anything after the first value. To detect trailing content, the text is
    wrapped in an array and followed by a sentinel element holding the text's hash. The parser
    reads that sentinel as the second element only if nothing follows the object.
    """
    checksum = xxhash64(text).cast("string")
    wrapped_json = concat(
        lit('{"items":['), text, lit(',{"_seal":'), checksum, lit("}]}")
    )
    item_schema = (
        "".join(f"`{key_prefix}{field}` {kind}, " for field in fields) + f"_seal {kind}"
    )

    def extract_valid_record(document: Column) -> Column:
        record = get(document["items"], 0)
        sentinel = get(document["items"], 1)
        is_valid = document["damage"].isNull() & (
            sentinel["_seal"].cast("string") == checksum
        )
        record_struct = struct(
            *[record[key_prefix + field].alias(field) for field in fields]
        )
        return when(is_valid & record.isNotNull(), record_struct)

    schema = f"items array<struct<{item_schema}>>, damage string"
    return evaluate_once(
        from_json(wrapped_json, schema, _STRICT_JSON_OPTIONS | options),
        extract_valid_record,
    )


def _parse_shallow_variant(raw: Column) -> Column:
    def parse_scalar(value: Column) -> Column:
        double_fallback = value.try_cast("double").cast("variant")
        return (
            when(value.startswith("$"), substr(value, lit(2)).cast("variant"))
            .when(value.rlike(r"^[\[{]"), parse_json(lit("{}")))
            .otherwise(coalesce(try_parse_json(value), double_fallback))
        )

    items = transform(
        F.slice(from_json(raw, "array<string>", _UNLIMITED_JSON_OPTIONS), 1, 2),
        parse_scalar,
    )
    return when(raw.startswith("["), items.cast("variant")).otherwise(parse_scalar(raw))
