"""Profiling and validation of uploads before they are chunked or loaded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_xor,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    expr,
    isnotnull,
    isnull,
    left,
    lit,
    ltrim,
    min_by,
    posexplode,
    posexplode_outer,
    replace,
    rtrim,
    shiftleft,
    shiftright,
    sort_array,
    split,
    struct,
    substring,
    when,
    xxhash64,
)

from quayside.functions import csv
from quayside.functions.naming import parse_chunk_filename, deterministic_uuid
from quayside.functions.parsing import is_full_match
from quayside.functions.text import WHITESPACE, count_data_rows, strip
from quayside.operators import ordered
from quayside.operators.chunking import LINE_ORDER, add_running_line_aggregates
from quayside.operators.keys import join_on
from quayside.operators.records import is_single_line_record, mark_record_boundaries
from quayside.scratch import keep

_RECORD_KEY = ("upload_id", "first_line_no")
_HASH_COLUMNS = ("lane_0", "lane_1")


def compute_content_ids(requests: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute each upload's ``content_id`` and find the earliest upload with the same dataset and lines."""
    digests = _compute_upload_digests(_hash_and_index_lines(lines))
    uploads = requests.join(digests, "upload_id", "left").select(
        "upload_id",
        "received_at",
        deterministic_uuid(
            *map(col, ["dataset_name", "line_count", *_HASH_COLUMNS])
        ).alias("content_id"),
        coalesce("line_count", lit(0)).alias("line_count"),
    )
    uploads = keep(uploads)
    first_upload_id = min_by("upload_id", struct("received_at", "upload_id"))
    first_uploads = uploads.groupBy("content_id").agg(
        first_upload_id.alias("first_upload_id")
    )
    is_duplicate = col("first_upload_id") != col("upload_id")
    return join_on(uploads, first_uploads, ["content_id"]).select(
        "upload_id",
        "content_id",
        "first_upload_id",
        is_duplicate.alias("is_repeat"),
        "line_count",
    )


def check_reassembly(
    uploads: DataFrame, lines: DataFrame, chunk_files: DataFrame
) -> DataFrame:
    """Check that each upload's ``chunk_files``, concatenated in order without headers, exactly match its rows.

    Run this before the uploaded file is discarded. Only line hashes are shuffled.
    """
    text = col("csv_text")
    chunk_lines = chunk_files.select(
        "upload_id",
        parse_chunk_filename(col("filename"))[1].alias("chunk_id"),
        posexplode(
            F.slice(split(text, "\n"), 2, count_data_rows(text).cast("int"))
        ).alias("row", "line_text"),
    )
    stored_lines = chunk_lines.withColumn(
        "line_no", shiftleft("chunk_id", 31) + col("row")
    )
    stored_hashes = _hash_and_index_lines(stored_lines).withColumn(
        "line_index", col("line_index") + 1
    )
    hashes_by_side = {
        "uploaded": _hash_and_index_lines(lines).filter("line_index > 0"),
        "stored": stored_hashes,
    }
    comparison = uploads.select("upload_id")
    for side, hashes in hashes_by_side.items():
        digests = _compute_upload_digests(hashes).select(
            "upload_id", struct("line_count", *_HASH_COLUMNS).alias(side)
        )
        comparison = comparison.join(digests, "upload_id", "left")
    return comparison.select(
        "upload_id",
        *[
            coalesce(f"{side}.line_count", lit(0)).alias(f"rows_{side}")
            for side in hashes_by_side
        ],
        col("uploaded").eqNullSafe(col("stored")).alias("is_complete"),
    )


def profile_columns(lines: DataFrame) -> DataFrame:
    """Compute record, null and distinct counts and the maximum value length for each upload and header column.

    Multiline values are measured line by line and never concatenated, because one unclosed quote turns the rest of
    an upload into a single value. They are compared by 128-bit digest instead.
    """
    in_header = col("in_header")
    value = col("value")
    normalized_lines = _normalize_lines(lines)
    single_line_fields = (
        normalized_lines.filter(is_single_line_record() & (col("line_text") != ""))
        .select(
            "upload_id",
            "in_header",
            posexplode_outer(csv.split_fields(col("line_text"))),
        )
        .select(
            "upload_id", "pos", "in_header", csv.field_value(col("col")).alias("value")
        )
    )
    fields = single_line_fields.unionByName(
        _parse_multiline_fields(normalized_lines), allowMissingColumns=True
    )
    value_counts = fields.groupBy(fields.columns).count()
    # Use the name as a grouping key, because aggregating a string column would make Spark sort all distinct values.
    partial_stats = value_counts.groupBy(
        "upload_id", "pos", "in_header", when(in_header, value).alias("name")
    ).agg(
        F.sum("count").alias("field_count"),
        F.sum(when(value.isNotNull(), col("count"))).alias("filled_count"),
        count(value).alias("distinct_count"),
        F.max(coalesce("digested_length", F.length(value))).alias("max_length"),
    )
    count_columns = ["field_count", "filled_count", "distinct_count"]
    column_stats = partial_stats.groupBy("upload_id", "pos").agg(
        bool_or(in_header).alias("is_named"),
        F.max("name").alias("column_name"),
        *[
            F.max(when(~in_header, col(name))).alias(name)
            for name in [*count_columns, "max_length"]
        ],
    )
    # Every record has a first field, so the maximum field count across columns equals the record count.
    record_count = F.max("field_count").over(Window.partitionBy("upload_id"))
    return (
        column_stats.filter("is_named")
        .fillna(0, count_columns)
        .select(
            "upload_id",
            (col("pos") + 1).alias("column_no"),
            "column_name",
            record_count.alias("record_count"),
            (record_count - col("filled_count")).alias("null_count"),
            "distinct_count",
            "max_length",
        )
    )


def find_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the lines of every malformed record, with the record's ``first_line_no``, ``fault`` and field counts.

    Records are measured line by line and never concatenated, because one unclosed quote turns the rest of an upload
    into a single record.
    """
    candidates = keep(_drop_trivially_valid_lines(lines))
    starts_record = col("starts_record")
    ends_record = col("ends_record")
    text = col("line_text")
    requoted_text = when(starts_record, text).otherwise(concat(lit('"'), text))
    trimmed = when(starts_record, ltrim(text, lit(WHITESPACE))).otherwise(text)
    trimmed = when(ends_record, rtrim(trimmed, lit(WHITESPACE))).otherwise(trimmed)
    records = keep(
        ordered.add_ordered_aggregates(
            candidates,
            _RECORD_KEY,
            LINE_ORDER,
            before={"line_in_record": ordered.count()},
        )
        .groupBy(*_RECORD_KEY)
        .agg(
            (F.sum(csv.count_delimiters(requoted_text)) + 1)
            .cast("int")
            .alias("field_count"),
            bool_or("is_first").alias("is_header"),
            bool_or(ends_record).alias("is_closed"),
            bool_and(_is_empty(text)).alias("is_empty"),
            bit_xor(xxhash64("line_in_record", trimmed)).alias("fingerprint"),
        )
    )
    headers = records.filter("is_header").select(
        "upload_id",
        col("field_count").alias("expected_count"),
        col("fingerprint").alias("header_fingerprint"),
    )
    error_type = (
        when(~col("is_closed"), "unclosed_quote")
        .when(col("is_empty"), "empty")
        .when(col("fingerprint") == col("header_fingerprint"), "repeated_header")
        .when(col("field_count") < col("expected_count"), "too_few_fields")
        .when(col("field_count") > col("expected_count"), "too_many_fields")
    )
    checked_records = join_on(
        records.filter("NOT is_header"), headers, ["upload_id"]
    ).withColumn("fault", error_type)
    return join_on(
        candidates, checked_records.filter(isnotnull("fault")), _RECORD_KEY
    ).select(
        *_RECORD_KEY, "fault", "field_count", "expected_count", "line_no", "line_text"
    )


def _hash_and_index_lines(lines: DataFrame) -> DataFrame:
    hashes = {name: xxhash64(lit(name), "line_text") for name in _HASH_COLUMNS}
    return add_running_line_aggregates(
        lines.withColumns(hashes), line_index=ordered.count()
    )


def _compute_upload_digests(hashed_lines: DataFrame) -> DataFrame:
    """Compute a 128-bit digest per upload by rehashing each line hash with its index and XORing the results.

    This makes the digest sensitive to line order while allowing aggregation in any order.
    """
    hash_aggs = [
        bit_xor(xxhash64(name, "line_index")).alias(name) for name in _HASH_COLUMNS
    ]
    return hashed_lines.groupBy("upload_id").agg(
        count("*").alias("line_count"), *hash_aggs
    )


def _is_empty(line: Column) -> Column:
    return line.isin("", "\r")


def _normalize_lines(lines: DataFrame) -> DataFrame:
    """Mark record boundaries and remove record terminators. The first line is stripped, which may leave it empty."""
    text = col("line_text")
    is_non_empty = ~_is_empty(text)
    is_blank = is_full_match(text, r"\s+") & ~_is_empty(text)
    marked_lines = mark_record_boundaries(
        lines.withColumns(
            {"filled": is_non_empty.cast("int"), "blank": is_blank.cast("int")}
        ),
        filled_before=ordered.total(col("filled")),
        first_is_blank=ordered.first(col("blank")),
        line_index=ordered.count(),
    )
    text = when(isnull("first_is_blank"), strip(text)).otherwise(text)
    text = when(
        col("ends_record") & text.endswith("\r"), left(text, F.length(text) - 1)
    ).otherwise(text)
    in_header = col("filled_before") == coalesce("first_is_blank", lit(0))
    return marked_lines.withColumns({"line_text": text, "in_header": in_header})


def _parse_multiline_fields(normalized_lines: DataFrame) -> DataFrame:
    """Parse multiline records into fields. Outside the header, values that span lines are replaced by digests."""
    starts_record = col("starts_record")
    text = col("line_text")
    record_key = ["upload_id", "quote_pair"]
    requoted_text = when(starts_record, text).otherwise(concat(lit('"'), text))
    derived_columns = {
        "quote_pair": shiftright("odd_before", 1),
        "separators": csv.count_delimiters(requoted_text),
    }
    preceding_aggs = {
        "fields_before": ordered.total(col("separators")),
        "header_lines": ordered.total(col("in_header").cast("int")),
        "opened_at": ordered.greatest(
            expr("IF(starts_record OR separators > 0, line_index, NULL)")
        ),
    }
    lines = normalized_lines.filter(~is_single_line_record()).withColumns(
        derived_columns
    )
    lines = ordered.add_ordered_aggregates(
        lines, record_key, LINE_ORDER, before=preceding_aggs
    )
    fragments = lines.select(
        "*", posexplode(csv.split_fields(requoted_text)).alias("piece_no", "piece")
    )

    starts_field = starts_record | (col("piece_no") > 0)
    ends_field = expr("ends_record OR piece_no < separators")
    raw_text = substring("piece", 2 - starts_field.cast("int"), F.length("piece"))
    unquoted = substring(
        raw_text,
        1 + starts_field.cast("int"),
        F.length(raw_text) - starts_field.cast("int") - ends_field.cast("int"),
    )
    line_in_field = when(starts_field, 0).otherwise(
        col("line_index") - col("opened_at")
    )
    in_header = expr("in_header OR header_lines > 0")

    def summarize(fragment: Column) -> Column:
        hash_aggs = [
            bit_xor(xxhash64(lit(name), line_in_field, fragment))
            for name in _HASH_COLUMNS
        ]
        length = (F.sum(F.length(fragment) + 1) - 1).try_cast("int")
        return struct(
            concat_ws("\n", *hash_aggs).alias("digest"), length.alias("length")
        )

    is_quoted = bool_or(starts_field & raw_text.startswith('"')) & bool_or(
        ends_field & raw_text.endswith('"')
    )
    summary = when(
        is_quoted, summarize(replace(unquoted, lit('""'), lit('"')))
    ).otherwise(summarize(raw_text))
    sorted_fragments = sort_array(
        collect_list(
            when(in_header | starts_field, struct("line_index", raw_text.alias("text")))
        )
    )
    fields = fragments.groupBy(
        *record_key, expr("int(fields_before + piece_no) AS pos")
    ).agg(
        bool_or(in_header).alias("in_header"),
        array_join(sorted_fragments["text"], "\n").alias("spelled"),
        when((count("*") > 1) & ~bool_or(in_header), summary).alias("long"),
    )
    value = coalesce("long.digest", csv.field_value(col("spelled"))).alias("value")
    return fields.select(
        "upload_id",
        "pos",
        "in_header",
        value,
        col("long.length").alias("digested_length"),
    )


def _drop_trivially_valid_lines(lines: DataFrame) -> DataFrame:
    """Drop single-line records that conform to a single-line header. Few lines remain for a well-formed upload."""
    text = col("line_text")
    derived_columns = {
        "separators": csv.count_delimiters(text),
        "text_hash": xxhash64(strip(text)),
    }
    first_line_aggs = {
        f"first_{name}": ordered.first(col(name))
        for name in [*derived_columns, "odd_quotes"]
    }
    conforms_to_header = expr(
        "first_odd_quotes = 0 AND separators = first_separators AND text_hash != first_text_hash"
    )
    open_quote_line_no = ordered.greatest(expr("IF(odd_quotes = 1, line_no, NULL)"))
    return (
        mark_record_boundaries(
            lines.withColumns(derived_columns),
            opened_at=open_quote_line_no,
            **first_line_aggs,
        )
        .withColumn("first_line_no", expr("IF(starts_record, line_no, opened_at)"))
        .withColumn("is_first", isnull("first_odd_quotes"))
        .filter(
            col("is_first")
            | ~(conforms_to_header & is_single_line_record())
            | _is_empty(text)
        )
        .select(
            *_RECORD_KEY,
            *LINE_ORDER,
            "line_text",
            "starts_record",
            "ends_record",
            "is_first",
        )
    )
