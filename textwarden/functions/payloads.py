"""Strict parsing of JSON payloads."""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

from textwarden.functions.evaluation import bind
from textwarden.schemas import STRING, struct

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}
# A random key prevents JSON injection: a payload can't close the envelope early and forge the rest.
_SENTINEL = f"seal_{uuid.uuid4().hex}"


def parse_json(body: Column | str, schema: DataType) -> Column:
    """Parse ``body``, returning null unless all of it is well-formed JSON matching ``schema``.

    Missing fields are null and unknown fields are ignored. On its own, ``from_json`` ignores
    trailing content, coerces a single object to a one-element array and returns partial results on
    a schema mismatch. Parsing the body as the only item in an envelope rejects these cases.
    """
    envelope = F.concat(
        F.lit(f'{{"{_SENTINEL}":{{"body":['), body, F.lit(f'],"{_SENTINEL}":[]}}}}')
    )
    envelope_schema = struct(
        **{_SENTINEL: MapType(STRING, ArrayType(schema))}, damage=STRING
    )

    def unwrap_envelope(parsed: Column) -> Column:
        items = F.get(F.map_values(parsed[_SENTINEL]), 0)
        has_expected_keys = F.map_keys(parsed[_SENTINEL]) == F.lit(["body", _SENTINEL])
        return F.when(
            parsed["damage"].isNull() & has_expected_keys & (F.size(items) == 1),
            items[0],
        )

    return bind(
        F.from_json(envelope, envelope_schema, _STRICT_JSON_OPTIONS), unwrap_envelope
    )


def parse_text_records(body: Column | str, record_schema: StructType) -> Column:
    """Parse a JSON array of records with string or string-array fields, or return null if invalid.

    Unlike ``parse_json``, this rejects numbers and objects in string fields instead of coercing
    them to JSON strings.
    """
    array_fields = [
        field.name for field in record_schema if isinstance(field.dataType, ArrayType)
    ]
    string_fields = [name for name in record_schema.names if name not in array_fields]
    variant_type = VariantType()
    variant_fields = dict.fromkeys(string_fields, variant_type) | dict.fromkeys(
        array_fields, ArrayType(variant_type)
    )

    def is_string_or_null(value: Column) -> Column:
        return value.isNull() | F.schema_of_variant(value).isin("STRING", "VOID")

    def is_valid_record(item: Column) -> Column:
        array_values = (F.coalesce(item[name], F.array()) for name in array_fields)
        values = F.concat(
            F.array(*(item[name] for name in string_fields)), *array_values
        )
        return item.isNotNull() & F.forall(values, is_string_or_null)

    return bind(
        parse_json(body, ArrayType(struct(record_schema, **variant_fields))),
        lambda items: F.when(
            F.forall(items, is_valid_record), items.cast(ArrayType(record_schema))
        ),
    )
