"""Column functions: payload decoding, permissive JSON parsing and encoding."""

from rivulet.functions.payload import (
    ENVELOPE_DDL,
    decode_payload,
    encode_json,
    parse_payload,
    payload_fields,
    payload_text,
)

__all__ = ["ENVELOPE_DDL", "decode_payload", "encode_json", "parse_payload", "payload_fields", "payload_text"]
