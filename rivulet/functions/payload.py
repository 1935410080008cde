"""Message payloads: bytes to text, text to typed columns, and back.

Every function returns a Column built from Spark built-ins, so it runs inside
whole-stage code generation on both batch and streaming plans.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F, types as T
from pyspark.sql.types import DataType, StructType

# Envelope of a message as a broker hands it over; Kafka's own columns are
# renamed to these by rivulet.sources.topics.
ENVELOPE_DDL = ("topic STRING, msg_partition INT, msg_offset BIGINT, msg_ts TIMESTAMP, "
                "msg_key BINARY, value BINARY")


# What Spark's parser allows beyond the JSON standard is turned off.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

PAYLOAD_HASH = "payload hash"


def payload_text(value: Column) -> Column:
    """The payload bytes reinterpreted as text, without any repair."""
    return value.cast("string")


def decode_payload(value: Column) -> Column:
    """UTF-8 text of a payload; each invalid byte sequence becomes U+FFFD.

    NULL stays NULL and empty bytes give an empty string.
    """
    return F.make_valid_utf8(payload_text(value))


def parse_payload(value: Column, schema: StructType | DataType | str) -> Column:
    """Parse a payload as one JSON object against ``schema`` (DDL or type).

    Parsing is permissive: absent, JSON-null, mistyped or undeclared fields
    affect only themselves, names match case-sensitively, and a payload that
    is NULL, not valid UTF-8, not JSON, or not an object yields a struct whose
    fields are all NULL.
    """
    text = payload_text(value)
    # The payload is parsed as the first element of an array whose second one holds a hash of
    # the payload.  Only a single JSON value leaves two elements and the hash in its place; text
    # after the object, even if it closes the array, does not.
    kind = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    marked = T.ArrayType(T.StructType([*kind.fields, T.StructField(PAYLOAD_HASH, T.LongType())]))
    both = F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"{PAYLOAD_HASH}":'), F.xxhash64(text).cast("string"),
                                F.lit("}]")), marked, STRICT_JSON)

    def whole(parsed: Column) -> Column:
        fields = F.struct(*[parsed[0].getField(f.name).alias(f.name) for f in kind.fields])
        return F.when((F.size(parsed) == 2) & (parsed[1].getField(PAYLOAD_HASH) == F.xxhash64(text))
                      & parsed[0].isNotNull(), fields)

    return F.when(F.is_valid_utf8(text), F.transform(F.array(both), whole)[0])


def payload_fields(value: Column) -> Column:
    """The top-level fields of a payload: an array of ``field`` and ``json_type``.

    NULL unless the payload is one JSON object, as in ``parse_payload``.  A field that an
    object repeats is listed once, with the kind of one of its values.
    """
    text = payload_text(value)
    both = F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"{PAYLOAD_HASH}":'), F.xxhash64(text).cast("string"),
                                F.lit("}]")), "ARRAY<MAP<STRING, VARIANT>>", STRICT_JSON)

    def kind(variant: Column) -> Column:
        name = F.schema_of_variant(variant)
        return (F.when(variant.isNull() | (name == "VOID"), "null").when(name == "STRING", "string")
                .when(name == "BOOLEAN", "boolean").when(name.startswith("ARRAY"), "array")
                .when(name.startswith("OBJECT"), "object").otherwise("number"))

    def fields(parsed: Column) -> Column:
        own = F.try_variant_get(F.try_element_at(parsed[1], F.lit(PAYLOAD_HASH)), "$", "bigint")
        listed = F.transform(F.array_distinct(F.map_keys(parsed[0])), lambda name: F.struct(
            name.alias("field"), kind(parsed[0][name]).alias("json_type")))
        return F.when((F.size(parsed) == 2) & (own == F.xxhash64(text)), listed)

    return F.when(F.is_valid_utf8(text), F.transform(F.array(both), fields)[0])


def encode_json(*cols: Column | str) -> Column:
    """One UTF-8 JSON object per row as bytes; NULL fields are omitted."""
    return F.to_json(F.struct(*cols)).cast("binary")
