"""Build, decode and validate chunk events, the JSON messages published for each stored chunk."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    format_string,
    from_json,
    isnull,
    lit,
    struct,
    to_json,
    xxhash64,
)

from quayside.functions.naming import chunk_path, download_url
from quayside.functions.parsing import ISO_TIMESTAMP_PATTERN, parse_timestamp_if_matches
from quayside.operators.dedup import latest_per_key

# Event schema: field names and types, in serialization order.
EVENT_FIELDS = {
    "upload_id": "string",
    "dataset_name": "string",
    "chunk_id": "bigint",
    "filename": "string",
    "chunk_size_mb": "double",
    "row_count": "bigint",
    "file_path": "string",
    "headers": "array<string>",
    "published_at": "timestamp_ntz",
    "api_endpoint": "string",
}
OPTIONAL_FIELDS = ("file_path",)
ROUTING_FIELDS = ("upload_id", "dataset_name", "chunk_id", "api_endpoint")

MESSAGE_ID = ("topic_partition", "topic_offset")
SEND_ORDER = ("sent_at", *MESSAGE_ID)
CHUNK_KEY = ("upload_id", "chunk_id")

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def chunk_events(
    chunks: DataFrame, published_at: Column, folder: str, base_url: str
) -> DataFrame:
    """Build one event per chunk, with the event fields plus ``msg_key`` and ``msg_value`` for the topic."""
    upload_id = col("upload_id")
    filename = col("filename")
    events = chunks.withColumns(
        {
            "row_count": coalesce("row_count", lit(0)),
            "file_path": chunk_path(folder, upload_id, filename),
            "published_at": published_at,
            "api_endpoint": download_url(base_url, upload_id, filename),
        }
    )
    options = {
        "ignoreNullFields": "false",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    }
    payload = to_json(struct(*EVENT_FIELDS), options)
    return events.select(
        upload_id.alias("msg_key"), payload.alias("msg_value"), *EVENT_FIELDS
    )


def decode_events(messages: DataFrame) -> DataFrame:
    """Add the event fields, ``reason`` and ``bad_field`` to each message. Fields with the wrong JSON type are null.

    ``reason`` is null for a valid event, otherwise ``not_json_object``, ``missing_field`` or ``wrong_type``. Supports
    batch and streaming DataFrames and never fails on a malformed message.
    """
    is_present = "_event.{0} IS NOT NULL AND NOT is_variant_null(_event.{0})".format
    required_fields = [name for name in EVENT_FIELDS if name not in OPTIONAL_FIELDS]
    error_cases = [
        "WHEN _event IS NULL THEN array('not_json_object', NULL)",
        *(
            f"WHEN NOT ({is_present(name)}) THEN array('missing_field', '{name}')"
            for name in required_fields
        ),
        *(
            f"WHEN {is_present(name)} AND {name} IS NULL THEN array('wrong_type', '{name}')"
            for name in EVENT_FIELDS
        ),
    ]
    validated = (
        _parse_json_objects(messages)
        .withColumns(
            {
                name: _cast_variant_strict(f"_event.{name}", data_type)
                for name, data_type in EVENT_FIELDS.items()
            }
        )
        .withColumn("_fault", expr(f"CASE {' '.join(error_cases)} END"))
    )
    # The generator blocks predicate pushdown, which would re-parse the message for every field a filter references.
    inline_expr = f"inline(array(struct({', '.join(EVENT_FIELDS)}, _fault[0] AS reason, _fault[1] AS bad_field)))"
    return validated.selectExpr(*messages.columns, inline_expr)


def get_valid_events(messages: DataFrame) -> DataFrame:
    """Return the valid, typed events with their send time, topic partition and offset."""
    return (
        decode_events(messages)
        .filter(isnull("reason"))
        .select(*SEND_ORDER, *EVENT_FIELDS)
    )


def get_latest_events(events: DataFrame) -> DataFrame:
    """Deduplicate valid events to the latest per chunk by send order, dropping replays and earlier versions."""
    return latest_per_key(events, CHUNK_KEY, SEND_ORDER)


def _parse_json_objects(messages: DataFrame) -> DataFrame:
    """Add ``_event``, a struct of variant fields that is null unless the payload is exactly one JSON object.

    Variants preserve the JSON type, which a typed schema would silently coerce. Spark ignores trailing content after
    a JSON document, so the payload is parsed in an array between two sentinels. The sentinels contain the payload's
    own hash, which it cannot forge, and both parse intact only if there is exactly one element between them.
    """
    sentinel = format_string('{"chunk_id":%s}', xxhash64("msg_value"))
    envelope = concat(
        lit('{"items":['),
        sentinel,
        lit(","),
        "msg_value",
        lit(","),
        sentinel,
        lit("]}"),
    )
    fields = ", ".join(f"{name}: variant" for name in EVENT_FIELDS)
    parsed = from_json(
        envelope, f"items array<struct<{fields}>>, corrupt string", _STRICT_JSON_OPTIONS
    )
    is_sentinel = "try_cast(get(_parsed.items, {}).chunk_id AS BIGINT) = xxhash64(msg_value)".format
    event = expr(
        f"IF(_parsed.corrupt IS NULL AND {is_sentinel(0)} AND {is_sentinel(2)}, _parsed.items[1], NULL)"
    )
    return messages.withColumn("_parsed", parsed).withColumn("_event", event)


def _cast_variant_strict(variant: str, data_type: str) -> Column:
    """Cast a variant to ``data_type``, returning null if its JSON type does not match."""
    if data_type == "timestamp_ntz":
        return parse_timestamp_if_matches(
            _cast_variant_strict(variant, "string"), ISO_TIMESTAMP_PATTERN
        )
    schema = f"schema_of_variant({variant})"
    cast_expr = f"try_cast({variant} AS {data_type})"
    type_matches = {
        "string": f"{schema} = 'STRING'",
        "bigint": f"{schema} = 'BIGINT'",
        "double": f"substring_index({schema}, '(', 1) IN ('BIGINT', 'DECIMAL', 'DOUBLE')",
        "array<string>": f"{schema} IN ('ARRAY<STRING>', 'ARRAY<VOID>') AND forall({cast_expr}, x -> x IS NOT NULL)",
    }[data_type]
    return expr(f"CASE WHEN {type_matches} THEN {cast_expr} END")
