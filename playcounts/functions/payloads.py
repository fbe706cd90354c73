"""Serialization and deserialization of play records as JSON message payloads.

Decoding dominates the cost of any job that reads the topic. Nearly all payloads are "plain": the
four fields in order, as ASCII strings without escapes. These take a substring-based fast path,
which is cheaper than initializing a JSON parser. Only the remaining payloads are fully parsed.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from playcounts.functions.times import matches
from playcounts.schemas import RECORD_FIELDS, RECORD_SCHEMA

_PLAIN_STRING = r'"[ !#-\[\]-~]*"'
_PLAIN_OBJECT = (
    r"\{" + ", ?".join(f'"{name}": ?{_PLAIN_STRING}' for name in RECORD_FIELDS) + r"\}"
)

_WRAPPER_SCHEMA = f"items ARRAY<STRUCT<{RECORD_SCHEMA}>>, unreadable STRING"
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}


def encode_payload() -> Column:
    """Serialize the four record fields as a UTF-8 JSON object, including null fields."""
    return F.to_json(F.struct(*RECORD_FIELDS), {"ignoreNullFields": "false"}).cast(
        "binary"
    )


def parse_unless_plain(value: Column) -> Column:
    """Parse a payload into the wrapper struct for ``parsed_record``, or return null if it is plain.

    ``from_json`` stops after the first value, so it would accept two concatenated messages. To
    detect this, the text is wrapped in an array between two sentinels that contain its checksum.
    They end up at indexes 0 and 2 only if the text is a single value with optional whitespace.
    """
    text = F.coalesce(value.cast("string"), F.lit(""))
    sentinel = F.concat(F.lit('{"user_id":"'), _payload_checksum(value), F.lit('"}'))
    wrapped = F.concat(
        F.lit('{"items":['), F.concat_ws(",", sentinel, text, sentinel), F.lit("]}")
    )
    is_plain = matches(text, _PLAIN_OBJECT)
    return F.when(~is_plain, F.from_json(wrapped, _WRAPPER_SCHEMA, _STRICT_JSON))


def parsed_record(value: Column, parsed: Column) -> Column:
    """Extract the parsed record, or return null unless the payload is one strict JSON object."""
    start_matches, end_matches = (
        F.get(parsed["items"], i)["user_id"] == _payload_checksum(value) for i in (0, 2)
    )
    is_well_formed = (
        parsed.isNotNull() & parsed["unreadable"].isNull() & start_matches & end_matches
    )
    return F.when(
        is_well_formed & F.is_valid_utf8(value.cast("string")),
        F.get(parsed["items"], 1),
    )


def plain_field(value: Column, name: str) -> Column:
    """Extract a field from a plain payload by counting quotes (four per key-value pair)."""
    text = value.cast("string")
    field_index = RECORD_FIELDS.index(name)
    fields_after = len(RECORD_FIELDS) - 1 - field_index
    if field_index < fields_after:
        return F.substring_index(
            F.substring_index(text, '"', 4 * (field_index + 1)), '"', -1
        )
    return F.substring_index(
        F.substring_index(text, '"', -4 * fields_after - 2), '"', 1
    )


def payload_digest(value: Column | str) -> Column:
    """Return the payload's 32-byte SHA-256 digest, used to compare messages."""
    return F.unhex(F.sha2(value, 256))


def _payload_checksum(value: Column) -> Column:
    return F.xxhash64(value).cast("string")
